"""Tests for readers and writers, mostly using exact round trips.

All input is synthetic, and some of it is deliberately corrupted.
"""

import re
import uuid
from dataclasses import dataclass
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flowtable.jobs.files import describe_json_columns
from flowtable.operators.partitioning import by_remainder
from flowtable.sources import files, json_lines, text
from flowtable.sources.cells import CELL_SCHEMA, CellTable
from flowtable.sources.generated import generate_integer_range
from flowtable.sources.records import Int32, RecordLayout, as_struct_type
from tests.helpers import (
    to_multiset,
    make_df,
    max_partition_fraction,
    make_lines_df,
    reference_fields,
    write_text_folder,
    read_part_files,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " a ",
    ",",
    '"',
    '""',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "#",
    "﻿a",
    "\x00",
    "é",
    "é",
]


def test_text_lines_round_trip(spark, tmp_path):
    lines = ["﻿marked", "", " ", "a", "a", "\t\x00 ", "x" * 200_000]
    text.write_lines(
        make_df("line string", zip([*lines, None]), partitions=8), str(tmp_path / "out")
    )
    assert to_multiset(text.read_lines(spark, str(tmp_path / "out"))) == to_multiset(
        zip(lines)
    )


def test_read_lines_respects_min_partitions(spark, tmp_path):
    lines_df = text.read_lines(
        spark, write_text_folder(tmp_path / "in", ["a"] * 20), min_partitions=5
    )
    assert lines_df.select(F.spark_partition_id()).distinct().count() == 5


def test_read_ordered_lines_preserves_order_across_files_and_splits(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", "500")
    lines = [f"line {number}" for number in range(400)]
    lines_df = text.read_ordered_lines(
        spark, write_text_folder(tmp_path / "in", lines[:30], lines[30:])
    )
    assert [row.line for row in lines_df.orderBy("line_id").collect()] == lines


def test_write_numbered_files_routes_rows_by_partitioner(spark, tmp_path):
    numbers = [number for number in range(-20, 50) if number % 10 != 4]
    text.write_numbered_files(
        make_df("num int", zip(numbers)), str(tmp_path / "out"), "num", by_remainder, 10
    )
    part_files = read_part_files(tmp_path / "out")
    assert len(part_files) == 9 and all(
        int(line) % 10 == file_no
        for file_no, lines in part_files.items()
        for line in lines
    )
    assert to_multiset(
        text.read_numbered_files(spark, str(tmp_path / "out"))
    ) == to_multiset((n % 10, str(n)) for n in numbers)


def test_numbered_folders_are_written_by_all_tasks(spark, tmp_path):
    numbers = [0] * 30 + list(range(-20, 20))
    text.write_numbered_folders(
        make_df("num int", zip(numbers)), str(tmp_path / "out"), "num", by_remainder, 10
    )
    assert len(list((tmp_path / "out" / "file_no=0").glob("part-*"))) == 3
    assert to_multiset(spark.read.text(str(tmp_path / "out"))) == to_multiset(
        (str(n), n % 10) for n in numbers
    )


def test_untyped_csv_drops_any_number_of_extra_fields(spark, tmp_path):
    input_path = write_text_folder(
        tmp_path / "in",
        ['"a,""b",,c' + ',"x,y",z' * 12_500, '"' + '""' * 50_000 + '",b'],
    )
    assert to_multiset(files.read_untyped_csv(spark, input_path, 3)) == to_multiset(
        [('a,"b', None, "c"), ('"' * 50_000, "b", None)]
    )


def test_describe_json_columns_counts_only_strict_single_object_lines(spark, tmp_path):
    lines = [
        '{"name":"a"}',
        '[{"name":"b"},{"name":"c"}]',
        "{'name':'d'}",
        '{"name":"e"} and more',
    ]
    assert to_multiset(
        describe_json_columns(spark, write_text_folder(tmp_path / "in", lines))
    ) == to_multiset([("name", "string", 1)])


@pytest.mark.parametrize("file_format", files.FORMATS)
def test_tables_round_trip_in_every_format(spark, tmp_path, file_format):
    rows = [
        (None, None, None),
        *((value, index, value) for index, value in enumerate(EDGE_CASE_TEXTS)),
    ]
    df = make_df("first string, number int, last string", rows, partitions=len(rows))
    path = str(tmp_path / "out")
    files.write_table(df, path, file_format)
    assert to_multiset(
        files.read_table(spark, path, file_format, df.schema)
    ) == to_multiset(rows)
    with pytest.raises(FileExistsError):
        files.write_table(df, path, file_format)
    files.write_table(df, path, file_format, mode="append")
    assert to_multiset(
        files.read_table(spark, path, file_format, df.schema)
    ) == to_multiset(rows * 2)


def test_csv_without_multiline_records_is_splittable(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "500")
    input_path = write_text_folder(tmp_path / "in", ['"a,b",,""'] * 400)
    df = files.read_table(
        spark,
        input_path,
        "csv",
        "first string, second string, third string",
        line_breaks=False,
    )
    assert (
        to_multiset(df) == to_multiset([("a,b", None, "")] * 400)
        and max_partition_fraction(df) < 0.25
    )


def test_write_table_never_overwrites(spark, tmp_path):
    path = str(tmp_path / "out")
    files.write_table(spark.range(3), path, "parquet")
    files.write_table(spark.range(5), path, "parquet", mode="ignore")
    with pytest.raises(ValueError, match="errorifexists, append, ignore"):
        files.write_table(spark.range(5), path, "parquet", mode="overwrite")
    assert files.read_table(spark, path, "parquet").count() == 3


def test_describe_json_columns_reports_types_and_non_null_counts(spark, tmp_path):
    lines = [
        '{"a":1,"A":"x","b.c":[1]}',
        '{"a":2.5,"`":{"d":true},"e":null}',
        "{broken",
        "",
    ]
    assert to_multiset(
        describe_json_columns(spark, write_text_folder(tmp_path / "in", lines))
    ) == to_multiset(
        [
            ("a", "double", 2),
            ("A", "string", 1),
            ("b.c", "array<bigint>", 1),
            ("`", "struct<d:boolean>", 1),
            ("e", "string", 0),
        ]
    )
    assert (
        describe_json_columns(
            spark, write_text_folder(tmp_path / "none", ["{}"])
        ).collect()
        == []
    )


def test_read_table_infers_json_schema(spark, tmp_path):
    df = files.read_table(
        spark, write_text_folder(tmp_path / "in", ['{"age":3}', '{"name":"a"}']), "json"
    )
    assert df.dtypes == [("age", "bigint"), ("name", "string")]
    assert to_multiset(df) == to_multiset([(3, None), (None, "a")])


def test_read_table_rejects_unknown_format(spark, tmp_path):
    with pytest.raises(ValueError, match="parquet, json, csv"):
        files.read_table(spark, str(tmp_path), "spreadsheet")


def test_untyped_csv_does_not_cast_or_trim_values(spark, tmp_path):
    input_path = write_text_folder(
        tmp_path / "in", ['007, a ,"x,y",dropped', "", " \t", ",,", "one"]
    )
    expected = [("007", " a ", "x,y"), (None, None, None), ("one", None, None)]
    assert to_multiset(files.read_untyped_csv(spark, input_path, 3)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("count", [0, 3, 52])
def test_integer_range_slices_are_contiguous(spark, count):
    boundaries = [index * count // 5 + 1 for index in range(6)]
    expected = [
        (num, index)
        for index in range(5)
        for num in range(boundaries[index], boundaries[index + 1])
    ]
    assert to_multiset(generate_integer_range(spark, 1, count, 5)) == to_multiset(
        expected
    )


def test_dataclass_ddl_and_struct_type_schemas_are_equivalent():
    @dataclass
    class Reading:
        place: str
        day: Int32
        total: int
        mean: float

    ddl = "place string, day int, total bigint, mean double"
    assert (
        as_struct_type(Reading)
        == as_struct_type(ddl)
        == as_struct_type(StructType.fromDDL(ddl))
    )


def test_record_layout_assigns_first_matching_validation_status():
    layout = RecordLayout(
        "key string, age int, note string",
        extra_fields=False,
        optional_fields=1,
        non_empty=("key",),
    )
    malformed = {
        " \t": "blank",
        "a": "field_count",
        "a,1,b,c": "field_count",
        ",x": "bad_number",
        ",1": "empty_field",
    }
    lines_df = make_lines_df([*malformed, "a,1,,,", " b ,-2,note"]).drop("line_id")
    assert to_multiset(layout.check(lines_df)) == to_multiset(
        [
            *((line, status, None, None, None) for line, status in malformed.items()),
            ("a,1,,,", "ok", "a", 1, None),
            (" b ,-2,note", "ok", " b ", -2, "note"),
        ]
    )
    assert to_multiset(layout.parse(lines_df)) == to_multiset(
        [("a", 1, None), (" b ", -2, "note")]
    )
    assert layout.count_lines(lines_df) == (2, len(malformed))


def reference_record(
    line: str, layout: RecordLayout, fields: list[StructField]
) -> tuple:
    """Return the expected status and field values of a line. Supports only string and tinyint fields."""
    raw_values = reference_fields(line, layout.delimiter)
    values = [
        reference_value(text, field, layout.padded_numbers)
        for text, field in zip(raw_values, fields)
    ]
    violations = {
        "blank": not line.strip(),
        "field_count": len(raw_values) < len(fields) - layout.optional_fields
        or (len(raw_values) > len(fields) and not layout.extra_fields),
        "bad_number": None in values,
        "empty_field": any(
            value == "" and field.name in layout.non_empty
            for value, field in zip(values, fields)
        ),
    }
    status = next(
        (reason for reason, is_violated in violations.items() if is_violated), "ok"
    )
    values = values if status == "ok" else []
    return status, *values, *[None] * (len(fields) - len(values))


def reference_value(
    text: str, field: StructField, allow_padding: bool
) -> str | int | None:
    if field.dataType == StringType():
        return text
    digits = text.strip() if allow_padding else text
    return (
        int(digits)
        if re.fullmatch("[+-]?[0-9]+", digits) and -128 <= int(digits) <= 127
        else None
    )


@pytest.mark.parametrize(
    "layout",
    [
        RecordLayout("a string, b tinyint", "::", non_empty=("a",)),
        RecordLayout(
            "a tinyint, b string, c tinyint",
            "::",
            padded_numbers=True,
            optional_fields=1,
        ),
        RecordLayout(
            "a tinyint, b tinyint", " ", padded_numbers=True, extra_fields=False
        ),
        RecordLayout("a tinyint, b tinyint", "-"),
        RecordLayout(
            "a string, b string, c string", ":", extra_fields=False, optional_fields=2
        ),
    ],
)
def test_record_layout_matches_reference_parser_on_all_short_lines(layout):
    tokens = dict.fromkeys([layout.delimiter, ":", " ", "-", "7"])
    lines = sorted(
        {
            "".join(line)
            for length in range(7)
            for line in product(tokens, repeat=length)
        }
    )
    fields = as_struct_type(layout.schema).fields
    expected = [(line, *reference_record(line, layout, fields)) for line in lines]
    lines_df = make_df("line string", zip(lines))
    assert to_multiset(layout.check(lines_df)) == to_multiset(expected)
    assert to_multiset(layout.parse(lines_df)) == to_multiset(
        row[2:] for row in expected if row[1] == "ok"
    )


def test_single_conflicting_record_widens_inferred_json_type():
    lines = [
        '{"n":1,"i":123456789012345678901234,"b":true,"a":[],"o":{},"z":null,"m":1}'
    ] * 50
    lines += [
        '{"n":1e0,"m":false,"o":null,"N":"x"}',
        '{"i":"broken"',
        '[{"i":"inside an array"}]',
    ]
    assert dict(json_lines.infer_member_types(make_lines_df(lines)).collect()) == {
        "n": "number",
        "i": "integer",
        "b": "boolean",
        "a": "array",
        "o": "object",
        **dict.fromkeys("zmN", "string"),
    }


def test_cell_table_put_adds_versions_and_scan_returns_latest(spark, tmp_path):
    table = CellTable(spark, str(tmp_path / "cells"))
    assert table.scan("info", "name string").collect() == []
    table.append(
        make_df(
            CELL_SCHEMA,
            [("1", "info", "name", datetime(2999, 1, 1), b"ahead of the clock")],
        )
    )
    rows = [(9, "1", "", -1), (2, "1", "a", 5), (4, "2", "é", None)]
    records_df = make_df("at int, row_key string, name string, age int", rows)
    for num_puts in (1, 2):
        assert table.put(records_df, "info", order="at") == 3
        assert to_multiset(table.scan("info", "name string, age int")) == to_multiset(
            [("1", "", -1), ("2", "é", None)]
        )
        assert table.cells().drop("cell_value").distinct().count() == 1 + 6 * num_puts


def test_cell_table_scan_supports_time_travel(spark, tmp_path):
    table = CellTable(spark, str(tmp_path / "cells"))
    versions = [
        ("1", 1, b"first"),
        ("1", 2, None),
        ("1", 3, b"third"),
        ("2", 3, b"new"),
    ]
    table.append(
        make_df(
            CELL_SCHEMA,
            [
                (key, "info", "name", datetime(2020, 1, day), v)
                for key, day, v in versions
            ],
        )
    )
    snapshots = [
        to_multiset(table.scan("info", "name string", as_of=datetime(2020, 1, day)))
        for day in (1, 2, 3)
    ]
    assert snapshots == [
        to_multiset([("1", "first")]),
        to_multiset([("1", None)]),
        to_multiset([("1", "third"), ("2", "new")]),
    ]


@pytest.fixture
def table_name() -> str:
    return f"staff_{uuid.uuid4().hex}"
