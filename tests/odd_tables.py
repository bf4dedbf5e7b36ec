"""Edge-case test data for the twelve input tables, within the limits of their schemas.

All data is synthetic, and much of it is deliberately malformed.
"""

from datetime import datetime, timedelta
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowtable.queries.tables import SCHEMAS

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)
MAX_INTEGER_TEXT = "9" * 18

# Start just before a DST gap: the test time zone skips from 02:45 to 03:45, so some generated local times do not exist.
START = datetime(2024, 9, 29, 2, 30)

TEXTS = [
    None,
    "",
    " ",
    "   ",
    " a  b ",
    "a a a d crop Crop",
    "Spark spark SPARK Sparks",
    "tab\tinside no break",
    "straße é é 🌿 ｖ",
    "﻿marked Spark",
    "x\x00y  ",
    '"quoted", \\slashed\\',
    " ".join(f"w{index % 40}" for index in range(1_500)),
]

LINES = {
    "number_lines": [
        *(
            "",
            " ",
            "7",
            "+7",
            "007",
            "-0",
            "0",
            "0",
            "-13",
            " \t5\x01",
            " 5",
            "1.5",
            "1 2",
            "x",
            "5 ",
        ),
        *(
            MAX_INTEGER_TEXT,
            f"-{MAX_INTEGER_TEXT}",
            f"1{MAX_INTEGER_TEXT}",
            "+-1",
            "٣",
            "-20",
        ),
    ],
    "payment_lines": [
        *(
            "",
            " \t",
            ",,,",
            "order,user,payment,product",
            "1,2,3,4",
            "1,2,3,4",
            "1,2,3,4,,",
            "1,2,3,4,5",
            "1,2,3",
        ),
        *(
            "1,,9,x",
            "01,+2,-7,4",
            "1,2, 3,4",
            '1,2,"3,0",4',
            "1;2;3;4",
            "2,1",
            "1,2,3.5,4",
            "1,2,\\,4",
            "#1,2,3,4",
        ),
        *[f"5,6,{MAX_INTEGER_TEXT},7"] * 11,
    ],
    "rating_lines": [
        *(
            "",
            "user::movie::stars",
            "1::1::5::0",
            "1::01::4::0",
            "x::1::4.5",
            "2::2::4",
            "2::2::4.0",
            "3::3::5::::",
        ),
        *(
            "4::4::4.1",
            "4::4::3.9",
            "5::5::4.000000001",
            "6::6::NaN",
            "6::6::3,5",
            "6:6:5",
            "7::7::-1",
            "8::99::5",
        ),
        *(
            "9::8::5",
            "9::8::5",
            "9::8::5",
            "9::8::1",
            "::9::4.5",
            "1:::1::5",
            "﻿1::2::5",
        ),
    ],
    "movie_lines": [
        *(
            "",
            "::",
            "movie::title",
            "1::One::a|b|a",
            "001::Again::c",
            "1::One::a|b|a",
            "2::Two::|a||",
            "3::::b",
        ),
        *(
            "4::Four",
            "5::Fi:::ve::a",
            "6::",
            "7::Seven::a",
            "8::Eight, (8)::a",
            "9::九::A",
            "10::Unrated::a",
        ),
    ],
    "flower_lines": [
        *(
            "",
            "a b c d species",
            "1 2 3 4",
            "1 2 3 4 ",
            "1  2 3 4 a",
            "NaN 1 1 1 a",
            "1,5 1 1 1 a",
            "1 1 1 1  a",
        ),
        *(
            "1 0 3 4 🌿",
            "2 -0.0 3 4 ｖ",
            "3 -1 3 4 b extra",
            "4 +2 3 4 b ",
            "5 2.0 3 4 B",
            "6 0 3 4 Iris-setosa",
        ),
    ],
}

PERSON_LINES = {
    "profiles": [
        *(
            "",
            " ",
            "42",
            "null",
            '"x"',
            "[]",
            "[1,",
            "{}",
            '{"name":"a"} x',
            '{"age":1,}',
            "{'age':1}",
            '{"age":NaN}',
        ),
        ' {"name":" a,\\"b\\"\\\\\\n","age":-3,"hobby":""} ',
        '{"name":"","age":24,"hobby":"\\u00e9","home":{"age":1}}',
        '{"name":7,"age":"7","Age":7,"tags":[],"size":1}',
        '{"name":null,"age":2147483647,"size":1.5,"nothing":null}',
        '{"name":"🌿","age":2147483648,"ok":true}',
        '{"name":"ｖ","age":25.0,"hobby":3}',
        '{"age":0}',
    ],
    "people": [
        "",
        "name,age",
        "a, 6",
        "a, 6",
        ",7,x",
        " b ,5",
        "c,-1",
        "d,2147483648",
        "e",
        "f,6.0",
    ],
    "staff": [
        "",
        "id:name",
        " 1 :a:f: 30",
        "1::: 2:x",
        f"-{MAX_INTEGER_TEXT}:{'n' * 40_000}:m:1",
        "2:b:m:2147483648",
    ],
    "students": [
        "",
        ",a,f,1",
        "1,old,f,1",
        "1,,,-2",
        "new,é,m,2147483647,x",
        "3,c,m, 4",
        "3,c,m.4",
        " 2,b,f,0",
    ],
}

CELLS = [
    ("1", "info", "name", -1_000, b"long ago"),
    ("1", "info", "name", 0, b"replaced"),
    ("2", "info", "name", 0, b"older"),
    ("2", "info", "name", 1, None),
    ("2", "info", "gender", 0, b""),
    ("2", "info", "age", 0, b"\xff\xff\xff\xfe"),
    ("2", "info", "age", 0, b"\xff\xff\xff\xfe"),
    ("3", "info", "name", 0, b"\xff\xfe"),
    ("3", "info", "age", 0, b"007"),
    ("3", "Info", "gender", 0, b"m"),
    ("4", "tutor", "name", 0, b"someone"),
    ("5", "info", "age", 0, b"1234"),
    ("6", "info", "age", 0, b"-1"),
    ("7", "info", "age", 0, b"7\n"),
    ("new", "info", "name", 10**6, b"from the future"),
]

VERTICES = [
    (1, None, None, None, None),
    (2, "", "a", [], []),
    (3, ' a,"b"\\\r\n', "", [None], [None, {"device": None, "chip": "Quorvex"}]),
    (
        4,
        "#",
        "b",
        [8, None, 3],
        [
            {"device": "VelmoPad", "chip": "Quorvex"},
            {"device": "VelmoPad", "chip": None},
        ],
    ),
    (
        5,
        "é",
        "b",
        [INT_MAX, INT_MIN] * 31,
        [{"device": name, "chip": "a Quorvex"} for name in ("ｖ", "🌿", "", "ｖ")],
    ),
    (6, "alone", "b", list(range(63)), [{"device": "velmopad", "chip": "quorvex"}]),
]

EDGES = [
    (1, 2, "a"),
    (1, 2, "a"),
    (1, 1, None),
    (2, 3, "b"),
    (3, 1, "b"),
    (-9, 4, "c"),
    (4, 2**62, "c"),
    (5, 4, "a"),
]


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> Path:
    """Write all twelve tables as Parquet; tables missing from `rows_by_table` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = StructType.fromDDL(ddl)
        rows = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def write_edge_case_tables(output_dir: Path) -> Path:
    person_lines = [
        (layout, line) for layout, lines in PERSON_LINES.items() for line in lines
    ]
    rows_by_table = {
        name: [
            (7 * index - 20, f"file-{index % 3}", line)
            for index, line in reversed(list(enumerate(lines)))
        ]
        for name, lines in LINES.items()
    }
    rows_by_table |= {
        "topic_messages": _make_messages(),
        "keyed_values": _pairs(),
        "person_lines": [
            (index * 10**16, layout, "file", line)
            for index, (layout, line) in enumerate(person_lines)
        ],
        "student_cells": [
            (*cell_key, START + timedelta(days=days), value)
            for *cell_key, days, value in CELLS
        ],
        "labeled_texts": list(
            zip(range(100), TEXTS + TEXTS[4:6], cycle([0.0, 1.0, None]))
        ),
        "graph_vertices": VERTICES,
        "graph_edges": EDGES,
    }
    return write_tables(output_dir, rows_by_table)


def _make_messages() -> list[tuple]:
    """Build messages arriving at or near batch boundaries, with null, on-time, very late or future event times."""
    arrival_times = [
        START + timedelta(seconds=150 * (index // 3), microseconds=index % 3 // 2)
        for index in range(120)
    ]
    topics = cycle(
        ["replies", "requests", "replies", "alerts", "requests", "requests", "audit"]
    )
    lags = cycle([0, None, 600, 599, 0, 7_200, 1_200, -30, 0, 0, 1_500])
    rows = [
        (
            index,
            topic,
            thread,
            sender,
            None if lag is None else arrival - timedelta(seconds=lag),
            arrival,
            body,
        )
        for index, (arrival, topic, thread, sender, lag, body) in enumerate(
            zip(
                arrival_times,
                topics,
                cycle([1, 1, 1, None, 2]),
                cycle([1, None, 1, 2]),
                lags,
                cycle(TEXTS),
            )
        )
    ]
    return rows[::-1] + rows[::9]


def _pairs() -> list[tuple]:
    pairs = [
        *[("big", INT_MAX)] * 3,
        *[("small", INT_MIN)] * 3,
        *[
            (None, -6),
            (None, -7),
            ("", 5),
            ("", -5),
            ("a", 9),
            ("a", 4),
            ("a", None),
            ("a", 2),
            ("A", 0),
        ],
        *[(" a", 1), ("é", 3), ("é", -3), ("İ", 1), ("valueless", None), ("j", 8)],
    ]
    rows = [
        (index**3 - 50, *pair, START + timedelta(seconds=5 * index**2))
        for index, pair in enumerate(pairs)
    ]
    return rows[::-1]
