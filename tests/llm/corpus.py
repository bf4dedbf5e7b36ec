"""Synthetic documents, embeddings and pages for tests. Some are deliberately malformed."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.helpers import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

_SYLLABLES = {
    "north": "sk tr al ov ik ur st en ja ko".split(),
    "south": "ma lo ri qui ta ne do sa bi é".split(),
}


def generate_text(seed: int, length: int = 60, lang: str = "north") -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(length)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, length, 12)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "Two words",
    "12 345 ... #*$%&|<>",
    "a b c   　x\x85y\x1cz\x00 ",
    "İSTANBUL Kelvin ÉCOLE école école ǅ",
    "🌿🌿 漢字かな交じり文 русский текст ﻿ ￿ \U0010ffff",
    "it's  they'll   I'M\n\n\n  indented\r\nline \n",
    "before  <|endoftext|> after<|endoftext|><s>",
    "same line\nsame line\n \n \nsame line\r\nother",
    "a b c d e a b c d e f a a a a a a",
    "Released UNDER the MIT-license; cc by cc by nc, Apache License, Version 2.0. CC BY-NC",
    "x" * 3_000,
    generate_text(1, 30_000),
]

EDGE_CASE_DOCUMENTS = [
    *((doc_id, text, "north", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    *(
        (100 + seed, generate_text(seed, 40, "south"), "south", None)
        for seed in range(8)
    ),
    (200, generate_text(2), None, "web"),
    (-(2**63), generate_text(2), "north", "web"),
    (None, generate_text(3), "north", "web"),
    (None, None, None, None),
    *[(300, generate_text(4), "north", "web")] * 2,
    (300, generate_text(5), "north", "web"),
]

EDGE_CASE_EMBEDDINGS = [
    *((vec_id, [vec_id % 3 / 4, -0.3, vec_id % 2 / 2]) for vec_id in range(30)),
    (40, None),
    (60, [None, 1.0, 1.0]),
    (80, [float("nan"), 1.0, 1.0]),
    (81, [float("-inf"), 1.0, 1.0]),
    (-20, [0.0, 0.0, 0.0]),
    (None, [9.0, 9.0, 9.0]),
]

EDGE_CASE_PAGES = [
    (0, None, None),
    (1, "", ""),
    *[(None, "https://example.org/", "<article><p>Kept.")] * 2,
    (2, "https://example.org/long", f"<article>{'<p>Many short lines.' * 20_000}"),
]


def make_documents_df(texts, partitions: int = 3) -> DataFrame:
    """Create a DataFrame with a zero-based ``doc_id`` and a ``text`` column."""
    return make_df("doc_id bigint, text string", enumerate(texts), partitions)


def write_corpus(
    folder: Path, docs=(), embeddings=(), pages=(), extra_columns=()
) -> str:
    """Write the documents, embeddings and pages tables as Parquet files, adding ``extra_columns`` to each."""
    string_type = pa.string()
    tables = {
        "documents": (
            docs,
            {
                "doc_id": pa.int64(),
                "text": string_type,
                "lang": string_type,
                "source": string_type,
            },
        ),
        "embeddings": (
            embeddings,
            {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
        ),
        "pages": (
            pages,
            {"page_id": pa.int64(), "url": string_type, "html": string_type},
        ),
    }
    for table_name, (rows, column_types) in tables.items():
        added_columns = [
            column for column in extra_columns if column not in column_types
        ]
        records = [
            dict(zip(column_types, row)) | dict.fromkeys(added_columns, "extra")
            for row in rows
        ]
        schema = pa.schema(column_types | dict.fromkeys(added_columns, string_type))
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{table_name}.parquet"
        )
    return str(folder)
