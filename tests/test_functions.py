"""Column expressions against plain-Python versions of their rules."""

import json
import operator
import struct
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from functools import reduce
from itertools import product

import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StringType

from flowtable.functions import arrays, binary, clock, maps, numbers, strict_json, text
from flowtable.functions.columns import typed_lit, case_when, match
from tests.helpers import evaluate, make_df, reference_fields, reference_tokens
from tests.odd_tables import INT_MAX, INT_MIN, TEXTS


def all_strings(alphabet: str, longest: int) -> list[str]:
    return [
        "".join(letters)
        for length in range(longest + 1)
        for letters in product(alphabet, repeat=length)
    ]


@pytest.mark.parametrize("delimiter", [" ", "::", "|", "."])
def test_split_drops_only_trailing_empty_fields(delimiter):
    texts = all_strings("ab" + delimiter[0], 6)
    expected = [reference_fields(value, delimiter) for value in texts]
    assert evaluate("string", [*texts, None], text.split_fields("x", delimiter)) == [
        *expected,
        None,
    ]


def test_split_examples():
    lines = ["", "::::", "x:::y", "::a::::b::"]
    assert evaluate("string", lines, text.split_fields("x", "::")) == [
        [""],
        [],
        ["x", ":y"],
        ["", "a", "", "b"],
    ]
    with pytest.raises(ValueError):
        text.split_fields("x", "")


def test_tokens_agree_with_the_tokenizer_of_fitted_pipelines():
    texts = [*filter(None, TEXTS), "", "ΟΔΟΣ İ", "a\x0b\x0cB\t\t"]
    tokenized = Tokenizer(inputCol="x", outputCol="theirs").transform(
        make_df("x string", zip(texts))
    )
    for row in tokenized.withColumn("ours", text.tokenize("x")).collect():
        assert row.ours == row.theirs == reference_tokens(row.x)


def test_code_points_keep_emoji_whole_and_marks_apart():
    assert evaluate("string", ["", "a🌿é"], text.code_points("x")) == [
        [],
        ["a", "🌿", "e", "́"],
    ]


def test_only_spaces_and_control_characters_are_blank():
    assert evaluate("string", ["", " \t\x00", " ", " a"], text.is_blank("x")) == [
        True,
        True,
        False,
        False,
    ]


def test_tuple_text():
    assert evaluate("string", ["a,b", None], text.format_tuple("position", "x")) == [
        "(0,a,b)",
        "(1,null)",
    ]


def test_only_plainly_written_integers_parse():
    good = {"7": 7, "+7": 7, "007": 7, "-0": 0, "9" * 18: 10**18 - 1}
    bad = ["", " 7", "7\n", "1e5", "7.0", "7L", "٣", "+-1", "1" * 19, None]
    assert evaluate("string", [*good, *bad], numbers.parse_number("x")) == [
        *good.values(),
        *[None] * len(bad),
    ]


def test_parsing_respects_padding_and_the_range_of_the_type():
    texts = ["\x01 5\t", " 5", str(INT_MIN), str(INT_MAX + 1)]
    assert evaluate(
        "string", texts, numbers.parse_number("x", IntegerType(), padded=True)
    ) == [5, None, INT_MIN, None]


def test_only_plainly_written_fractions_parse():
    texts = ["4", "-4.5", "NaN", "Infinity", ".5", "4.", "3,5", "4d"]
    assert evaluate("string", texts, numbers.parse_number("x", DoubleType())) == [
        4.0,
        -4.5,
        *[None] * 6,
    ]


def test_exact_sum_does_not_overflow():
    rows = make_df("x bigint", [(2**63 - 1,)] * 5)
    assert rows.agg(numbers.exact_sum("x")).first()[0] == 5 * (2**63 - 1)


def test_mean_sort_key_orders_means_that_doubles_cannot_tell_apart():
    big = 10**17
    means = [
        (Decimal(total), count)
        for total, count in [
            ("1", 3),
            ("2", 6),
            ("-1", 3),
            ("-0.000000001", 7),
            ("0", 1),
        ]
    ]
    means += [
        (Decimal(4 * big + 1), big),
        (Decimal(4 * big + 5), big + 1),
        (Decimal("4.000000001"), 1),
    ]
    key = numbers.mean_sort_key("x.total", "x.n")
    keys = evaluate("struct<total:decimal(28,9),n:bigint>", means, key)
    exact = [Fraction(total) / count for total, count in means]
    for (left_key, left), (right_key, right) in product(zip(keys, exact), repeat=2):
        assert (left_key < right_key) == (left < right)


def test_match_takes_the_first_branch_or_the_default():
    branches = {"vowel": ["a", "e"], "early": ["a", "b"]}
    outcomes = evaluate("string", ["a", "b", "z", None], match("x", branches, "other"))
    assert outcomes == ["vowel", "early", "other", "other"]
    assert evaluate("int", [1], case_when({}, default=5)) == [5]


def test_constant_keeps_large_integers_and_odd_text():
    assert evaluate("int", [0], typed_lit([2**63 - 1, None], "array<bigint>")) == [
        [2**63 - 1, None]
    ]
    assert evaluate("int", [0], typed_lit(["", '"\\', "🌿\x00"], "array<string>")) == [
        ["", '"\\', "🌿\x00"]
    ]


def test_folds_and_reductions_keep_their_direction():
    start = F.lit(10)
    results = F.array(
        arrays.fold_left("x", start, operator.sub),
        arrays.fold_right("x", start, operator.sub),
        arrays.reduce_left("x", operator.sub),
        arrays.reduce_right("x", operator.sub),
    )
    assert evaluate("array<int>", [[1, 2, 3, 4, 5], [9], [], None], results) == [
        [-5, -7, -13, 3],
        [1, -1, 9, 9],
        [10, 10, None, None],
        [None] * 4,
    ]


def test_nesting_equals_reducing_with_a_concatenating_rule():
    lists = [["x"], ["", ""], ["x", "y", "z"], [str(number) for number in range(500)]]
    assert evaluate(
        "array<string>",
        lists,
        F.array(
            arrays.format_reduce_left("x", "L"), arrays.format_reduce_right("x", "R")
        ),
    ) == [
        [
            reduce("L({}, {})".format, words),
            reduce("R({1}, {0})".format, reversed(words)),
        ]
        for words in lists
    ]


@pytest.mark.parametrize("step", [1, 2, -3])
def test_ranges_are_empty_rather_than_reversed(step):
    ends, ahead = range(-7, 9), 1 if step > 0 else -1
    both = F.array(
        arrays.range_until(1, F.col("x"), step), arrays.range_to(1, F.col("x"), step)
    )
    assert evaluate("int", ends, both) == [
        [[*range(1, end, step)], [*range(1, end + ahead, step)]] for end in ends
    ]


def test_sum_over_range_works_in_64_bits():
    squares = arrays.sum_over_range(1, F.col("x"), lambda k: k * k)
    assert evaluate("int", [0, 6, 100_000], squares) == [
        0,
        91,
        sum(k * k for k in range(100_001)),
    ]


def test_value_counts():
    lists = [list(letters) for letters in all_strings("abc", 4)]
    counted = evaluate("array<string>", lists, arrays.value_counts("x"))
    assert [list(map(tuple, counts)) for counts in counted] == [
        sorted(Counter(values).items()) for values in lists
    ]


def test_the_last_write_of_a_key_wins():
    writes = [None, (None, "x"), ("a", "1"), ("a", None), ("A", "2")]
    series = [
        list(chosen) for length in range(4) for chosen in product(writes, repeat=length)
    ]
    assert evaluate(
        "array<struct<k:string,v:string>>", series, maps.map_from_writes("x", "k", "v")
    ) == [dict(write for write in chosen if write and write[0]) for chosen in series]


def test_maps_can_be_updated_and_filtered():
    updated = maps.put_all(
        "x", F.create_map(F.lit("a"), F.lit(5), F.lit("c"), F.lit(0))
    )
    kept = maps.filter_values(updated, lambda value: value > 0)
    assert evaluate(
        "map<string,int>", [[("a", 1), ("b", 2), ("d", None)], []], kept
    ) == [{"a": 5, "b": 2}, {"a": 5}]


def test_integers_are_stored_as_four_big_endian_bytes():
    values = [0, 19, -1, INT_MAX, INT_MIN]
    encoded = binary.to_bytes("x", IntegerType())
    assert evaluate("int", values, encoded) == [
        struct.pack(">i", value) for value in values
    ]
    assert evaluate("int", values, binary.from_bytes(encoded, IntegerType())) == values


def test_undecodable_bytes_give_null():
    ages = [b"24", b"007", b"", b"-1", b"12345", b"\xff", None]
    assert evaluate("binary", ages, binary.from_bytes("x", IntegerType())) == [
        24,
        7,
        *[None] * 5,
    ]
    assert evaluate(
        "binary", ["é".encode(), b"", b"\xc3"], binary.from_bytes("x", StringType())
    ) == ["é", "", None]
    with pytest.raises(TypeError):
        binary.to_bytes("x", DoubleType())


def test_clock_arithmetic_ignores_the_session_time_zone():
    times = [
        datetime(2024, 9, 29, 3, 0, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime.min,
        datetime.max,
    ]
    elapsed = [
        (time - datetime(1970, 1, 1)) // timedelta(microseconds=1) for time in times
    ]
    assert evaluate("timestamp_ntz", times, clock.epoch_micros("x")) == elapsed
    assert (
        evaluate(
            "timestamp_ntz",
            times,
            clock.from_instant(clock.to_instant("x")) == F.col("x"),
        )
        == [True] * 4
    )


def parse_strict_json(document: str):
    def refuse(name: str):
        raise ValueError(name)

    try:
        return json.loads(document, parse_constant=refuse)
    except ValueError:
        return None


def make_mutated_documents() -> list[str]:
    """Made-up documents, each with every single deletion and with troublesome insertions at every place."""
    seeds = [
        '{"a":"x\\"y","b":[1,{"c":null}],"a":-2.5e1}',
        ' [true, "s"] ',
        '{"\\u0061":7,"":{}}',
    ]
    insertions = [
        '"',
        "\\",
        ",",
        "}",
        "]",
        "0",
        "\t",
        "'",
        "NaN",
        "/**/",
        "﻿",
        ',{"end":null}]}',
        ',"end"]}',
    ]
    documents = [
        "",
        "42",
        "null",
        '"x"',
        "{} {}",
        "{},{}",
        "[],[]",
        "null,{}",
        '{}],"values":[{}',
    ]
    for seed in seeds:
        for at in range(len(seed) + 1):
            documents += [
                seed[:at],
                seed[:at] + seed[at + 1 :],
                *(seed[:at] + new + seed[at:] for new in insertions),
            ]
    return documents


def extract_typed_member(name: str, data_type):
    members = strict_json.object_members(strict_json.parse_object("x", [name]))
    return strict_json.typed_value(members[name], data_type)


def test_json_is_read_exactly_as_strictly_as_the_standard_demands():
    documents = make_mutated_documents()
    members = strict_json.object_members(strict_json.parse_object("x"))
    outcomes = evaluate(
        "string",
        documents,
        F.struct(strict_json.member_names(members), strict_json.is_array("x")),
    )
    for document, (names, is_array) in zip(documents, outcomes):
        value = parse_strict_json(document)
        assert names == (sorted(value) if isinstance(value, dict) else None), document
        assert is_array == isinstance(value, list), document


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (StringType(), {'"7"': "7", '""': "", '"\\u00e9\\n"': "é\n"}),
        (IntegerType(), {"7": 7, "-0": 0}),
        (LongType(), {"7": 7, "-0": 0, "2147483648": 2**31}),
        (
            DoubleType(),
            {"7": 7.0, "-0": 0.0, "2147483648": 2.0**31, "7.0": 7.0, "1e1": 10.0},
        ),
        (BooleanType(), {"true": True}),
    ],
)
def test_a_member_counts_only_if_its_last_value_has_the_declared_type(
    data_type, expected
):
    values = [
        '"7"',
        '""',
        '"\\u00e9\\n"',
        "7",
        "-0",
        "2147483648",
        "7.0",
        "1e1",
        "true",
        "null",
        "[7]",
        '{"v":7}',
    ]
    documents = [f'{{"v":1, "v": {value} , "V":2}}' for value in values]
    assert evaluate("string", documents, extract_typed_member("v", data_type)) == [
        expected.get(value) for value in values
    ]


def test_a_string_is_never_taken_for_another_type():
    strings = [
        "7",
        "-7",
        "+7",
        " 7",
        "true",
        "false",
        "null",
        "NaN",
        "[1]",
        "{}",
        "~",
        "~7",
        '"',
        ':"7',
        "a:",
        "",
    ]
    spelled = {json.dumps(string): string for string in strings} | {
        '"\\u0037"': "7",
        "1e999": None,
    }
    documents = [f'{{"a:":"b:","v"\t: {value}}}' for value in spelled]
    members = F.struct(
        *(
            extract_typed_member("v", data_type)
            for data_type in (StringType(), IntegerType(), BooleanType())
        )
    )
    assert evaluate("string", documents, members) == [
        (string, None, None) for string in spelled.values()
    ]


def test_members_that_are_not_declared_are_checked_all_the_same():
    documents = make_mutated_documents()
    members = strict_json.object_members(strict_json.parse_object("x", ["absent"]))
    expected = [isinstance(parse_strict_json(document), dict) for document in documents]
    assert evaluate("string", documents, members.isNotNull()) == expected
