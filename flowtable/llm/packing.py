"""Pack tokenized documents into fixed-length training sequences with little padding and few splits.

Documents are tokenized once and split into pieces no longer than one sequence. The planner receives only a
histogram of piece lengths. Its placements are joined back to the pieces on their rank by descending length.
Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtable.functions.columns import let
from flowtable.llm.arrays import to_binary_array, slice_by_bytes, flatten_bytes
from flowtable.llm.byte_bpe import ByteBpe, Encoder
from flowtable.llm.columns import PassthroughColumns, named, sanitize_text
from flowtable.llm.pack_plan import Placement, plan_packing
from flowtable.operators.ordering import add_row_numbers
from flowtable.plans.reuse import compute_once
from flowtable.plans.sizing import repartition_small_input
from flowtable.plans.workspace import materialize
from flowtable.sources.generated import create_arrow_dataframe

_ID_TYPE = np.dtype("<u4")
_BATCH_BYTES = 4 << 20


def pack_documents(
    docs: DataFrame,
    bpe: ByteBpe,
    end_id: int,
    sequence_length: int = 2048,
    most_padding: float = 0.002,
    doc_id: str = "doc_id",
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Pack documents, returning one row per piece with its token ``ids``, ``sequence_id`` and ``offset``.

    Each document is encoded as its tokens followed by ``end_id``, for ``doc_tokens`` in total; null or empty text
    yields only ``end_id``. A piece holds ``length`` ids from position ``start``. Every token of every input row
    appears in exactly one piece, including for duplicate rows and rows with a null id. Sequences are numbered from 0
    and have no internal gaps.

    A document that fits in a sequence is split only to keep the padding ratio within ``most_padding``; set it to 1
    to disable such splits. Pieces of equal length are ranked by id, so packing is independent of input partitioning.
    Empty input returns no rows, and columns not in ``keep`` are ignored regardless of their names.
    """
    if sequence_length < 1 or not 0 <= most_padding <= 1:
        raise ValueError(
            "sequence_length must be positive, and most_padding between 0 and 1"
        )
    passthrough = PassthroughColumns(keep)
    # Most vocabularies fit in 16 bits, which halves storage and shuffle size.
    storage_dtype = (
        np.dtype("<u2") if max(bpe.vocabulary_size - 1, end_id) < 1 << 16 else _ID_TYPE
    )
    bytes_per_id = storage_dtype.itemsize

    df = repartition_small_input(
        passthrough.select(docs, id=named(doc_id), text=sanitize_text(text))
    )
    encoded = compute_once(
        df, doc_ids=_encode("text", bpe, end_id, storage_dtype)
    ).drop("text")
    pieces = materialize(_split_into_pieces(encoded, sequence_length, bytes_per_id))

    plan = plan_packing(
        dict(pieces.groupBy("size").count().collect()), sequence_length, most_padding
    )
    sort_keys = (F.desc("size"), "id", "first", "digest")
    ranked = add_row_numbers(
        pieces.select("piece", "size", "id", "first", "digest"),
        *sort_keys,
        name="number",
    )
    placements = _join_placements(
        ranked.select("piece", (F.col("number") - 1).alias("rank")), plan
    )

    packed = pieces.join(placements.hint("shuffle_hash"), "piece")
    ids = _upcast_ids(
        _slice_ids(F.col("stored"), F.col("skip"), F.col("length"), bytes_per_id),
        storage_dtype,
    )
    packed = packed.withColumns({"start": F.col("first") + F.col("skip"), "ids": ids})
    return passthrough.restore(
        packed, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate the output of ``pack_documents`` into one row per sequence.

    Each row has the token ``ids`` and the piece ``lengths`` for building attention masks. A sequence is padded to
    ``sequence_length`` unless its unpadded length is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "parts"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("n_tokens")
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(
            F.lit(np.array(pad_id, _ID_TYPE).tobytes().hex()), pad_length.cast("int")
        )
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return sequences.select(
        "sequence_id",
        F.col("parts.length").alias("lengths"),
        F.concat(ids, padding).alias("ids"),
    )


def _split_into_pieces(encoded: DataFrame, length: int, bytes_per_id: int) -> DataFrame:
    """Explode ``doc_ids`` into numbered pieces, where ``stored`` holds ``size`` ids starting at offset ``first``."""
    with_counts = encoded.withColumn(
        "doc_tokens", (F.octet_length("doc_ids") / bytes_per_id).cast("long")
    )
    starts = F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(length))

    def split_ids(ids: Column) -> Column:
        return F.transform(
            starts,
            lambda start: F.struct(
                start, _slice_ids(ids, start, F.lit(length), bytes_per_id)
            ),
        )

    pieces = with_counts.select(
        "*", F.inline(let(F.col("doc_ids"), split_ids)).alias("first", "stored")
    ).drop("doc_ids")
    size = (F.octet_length("stored") / bytes_per_id).cast("int")
    return pieces.withColumns(
        {
            "size": size,
            "digest": F.xxhash64("stored"),
            "piece": F.monotonically_increasing_id(),
        }
    )


def _join_placements(ranked: DataFrame, plan: list[Placement]) -> DataFrame:
    """Join each ``rank`` to the placements that cover it, binning ranks to turn the range join into an equi-join."""
    block_size = sum(placement.count for placement in plan) // max(len(plan), 1) + 1
    plan_df = create_arrow_dataframe(
        ranked.sparkSession,
        plan,
        ", ".join(f"{name} long" for name in Placement._fields),
    )
    blocks = F.expr(
        f"sequence(first_rank div {block_size}, (first_rank + count - 1) div {block_size})"
    )
    joined = ranked.withColumn("block", F.expr(f"rank div {block_size}")).join(
        plan_df.withColumn("block", F.explode(blocks)), "block"
    )
    return joined.filter("rank >= first_rank AND rank < first_rank + count").selectExpr(
        "piece",
        "skip",
        "length",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def _encode(text: str, bpe: ByteBpe, end_id: int, storage_dtype: np.dtype) -> Column:
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for texts in batches:
            encoder = encoder or Encoder(bpe)
            for row_slice in slice_by_bytes(texts, _BATCH_BYTES):
                ids, offsets = encoder.encode(texts[row_slice])
                terminated_ids = np.insert(
                    ids.astype(storage_dtype), offsets[1:], end_id
                )
                yield to_binary_array(terminated_ids, offsets + np.arange(len(offsets)))

    return F.arrow_udf(encode, "binary")(text)


def _slice_ids(
    ids: Column, offset: Column, length: Column, bytes_per_id: int
) -> Column:
    return ids.substr(
        (offset * bytes_per_id + 1).cast("int"), (length * bytes_per_id).cast("int")
    )


def _upcast_ids(ids: Column, storage_dtype: np.dtype) -> Column:
    def upcast(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch):
                data, offsets = flatten_bytes(batch[row_slice])
                yield to_binary_array(
                    data.view(storage_dtype).astype(_ID_TYPE),
                    offsets // storage_dtype.itemsize,
                )

    return ids if storage_dtype == _ID_TYPE else F.arrow_udf(upcast, "binary")(ids)
