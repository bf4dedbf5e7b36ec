"""Token counts per section or field, computed from a single encoding of the whole document.

Tokens can cross section boundaries, so encoding sections separately yields different tokens than a model sees.
Instead, token character spans are joined to section spans. Both are in the same row, so the interval join is a
binary search over the sorted token spans and needs no shuffle.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtable.llm.arrays import (
    slice_by_bytes,
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    to_struct_array,
)
from flowtable.llm.byte_bpe import ByteBpe, Encoder
from flowtable.llm.columns import PassthroughColumns, sanitize_text
from flowtable.plans.reuse import compute_once
from flowtable.plans.sizing import repartition_small_input

CROSSING_RULES = ("first", "middle", "last")

_COUNTS_SCHEMA = (
    "doc_tokens long, sections array<struct<section: string, char_start: long, char_end: long, "
    "n_tokens: long, n_crossing: long, token_share: double>>"
)
_BATCH_BYTES = 3 << 20


def line_sections(text: str = "text") -> Column:
    """Split text into sections named 'line', keeping line breaks. Null or empty text yields one empty line."""
    lines = F.regexp_extract_all(sanitize_text(text), F.lit(r"[^\n]*\n|[^\n]+|\A\z"), 0)
    return F.transform(
        lines, lambda line: F.struct(F.lit("line").alias("name"), line.alias("text"))
    )


def field_sections(fields: Sequence[str], separator: str = "\n\n") -> Column:
    """Build one section per column, with 'separator' sections in between. Nulls are treated as empty strings."""
    sections = []
    for name in fields:
        sections += [("separator", F.lit(separator)), (name, sanitize_text(name))]
    return F.array(
        *(
            F.struct(F.lit(name).alias("name"), text.alias("text"))
            for name, text in sections[1:]
        )
    )


def count_tokens(
    docs: DataFrame,
    bpe: ByteBpe,
    sections: Column,
    crossing: str = "last",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row of token counts per section. ``sections`` is an array of (name, text) forming the document.

    ``crossing`` assigns a token that crosses a boundary to the section containing its 'first', 'middle' or 'last'
    character; 'last' assigns a word with a leading space to the word's section. ``n_tokens`` follows that rule,
    while ``token_share`` prorates such tokens by character count. Both sum to ``doc_tokens``.
    ``n_crossing`` counts the tokens only partly inside the section. The other columns are ``section_no`` (0-based),
    ``section`` (the name), ``char_start`` and ``char_end``.

    Null text is treated as empty, and an empty section has no tokens. A row without sections yields one row with
    ``doc_tokens`` 0 and nulls. Documents of any length are encoded whole, duplicate rows are preserved, empty input
    returns no rows, and columns outside ``keep`` are ignored regardless of their names.
    """
    if crossing not in CROSSING_RULES:
        raise ValueError(f"crossing must be one of {CROSSING_RULES}, not {crossing!r}")

    def count_section_tokens(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = None
        for names, section_texts in batches:
            encoder = encoder or Encoder(bpe)
            texts = pc.binary_join(
                section_texts, pa.scalar("", section_texts.type.value_type)
            )
            for rows in slice_by_bytes(texts, _BATCH_BYTES):
                yield _assign_tokens_to_sections(
                    encoder, texts[rows], names[rows], section_texts[rows], crossing
                )

    passthrough = PassthroughColumns(keep)
    df = compute_once(
        repartition_small_input(passthrough.select(docs, parts=sections)),
        parts=F.coalesce("parts", F.array()),
    )
    texts = F.transform(
        "parts.text", lambda text: F.make_valid_utf8(F.coalesce(text, F.lit("")))
    )
    df = df.select(
        *passthrough.aliases,
        F.arrow_udf(count_section_tokens, _COUNTS_SCHEMA)("parts.name", texts).alias(
            "counts"
        ),
    )
    exploded_sections = F.posexplode_outer("counts.sections").alias("section_no", "own")
    df = df.select(*passthrough.aliases, "counts.doc_tokens", exploded_sections)
    return passthrough.restore(df, "section_no", "own.*", "doc_tokens")


def _assign_tokens_to_sections(
    encoder: Encoder,
    texts: pa.Array,
    names: pa.Array,
    section_texts: pa.Array,
    crossing: str,
) -> pa.Array:
    """Count tokens per section, using batch-wide character offsets so that one search covers all sections."""
    ids, token_offsets = encoder.encode(texts)
    starts, ends = encoder.spans(texts, ids)
    section_counts = section_texts.value_lengths().to_numpy()
    boundaries = lengths_to_offsets(pc.utf8_length(section_texts.flatten()).to_numpy())
    anchors = starts + (ends - 1 - starts) * CROSSING_RULES.index(crossing) // 2

    # At most one token crosses a boundary: the first one that ends after it.
    token_indices = np.searchsorted(ends, boundaries, side="right")
    start = np.append(starts, boundaries[-1])[token_indices]
    end = np.append(ends, boundaries[-1] + 1)[token_indices]
    is_crossing = start < boundaries
    spans_section = (
        is_crossing[:-1] & is_crossing[1:] & (token_indices[:-1] == token_indices[1:])
    )
    doc_starts = boundaries[
        lengths_to_offsets(section_counts)[lengths_to_parent_indices(section_counts)]
    ]
    sections = to_struct_array(
        section=names.flatten(),
        char_start=boundaries[:-1] - doc_starts,
        char_end=boundaries[1:] - doc_starts,
        n_tokens=np.diff(np.searchsorted(anchors, boundaries)),
        n_crossing=(is_crossing[:-1].astype(np.int64) + is_crossing[1:] - spans_section)
        * (np.diff(boundaries) > 0),
        token_share=np.diff(token_indices)
        + np.diff((boundaries - start) / (end - start)),
    )
    doc_tokens = np.diff(token_offsets).astype(np.int64)
    return to_struct_array(
        doc_tokens=doc_tokens,
        sections=to_list_array(sections, lengths_to_offsets(section_counts)),
    )
