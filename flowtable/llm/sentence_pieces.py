"""SentencePiece encoding and decoding. A max-plus scan distributes the encoding of large documents across tasks.

The state at a chunk boundary is the piece covering the preceding character and its overhang past the boundary.
Each chunk yields a transfer matrix: the weight of the best path from every entry state to every exit state.
Multiplying a document's matrices in max-plus arithmetic determines the state at every boundary, after which each
chunk traces its part of the path independently. A single-chunk document needs only that last step.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtable.llm.arrays import (
    slice_by_bytes,
    flatten_code_points,
    to_list_array,
    lengths_to_offsets,
    slice_by_weight,
    to_struct_array,
)
from flowtable.llm.columns import PassthroughColumns, map_texts, sanitize_text
from flowtable.llm.piece_lattice import PieceLattice
from flowtable.llm.word_memo import WordEncodingCache
from flowtable.plans.sizing import repartition_small_input
from flowtable.plans.workspace import materialize

# A state is (overhang, piece id). A matrix maps (entry, exit) to the best path's weight and state sequence.
State = tuple[int, int]
Matrix = dict[tuple[State, State], tuple[float, list[State]]]

_WORD_BOUNDARY_MARKER = "▁"
_NONCHARACTER = "\uffff"
_CHUNK_TYPE = pa.struct(
    {"before": pa.string(), "body": pa.string(), "after": pa.string()}
)
_TRANSFER_TYPE = pa.struct(
    {
        "entry": pa.list_(pa.int64()),
        "exit": pa.list_(pa.int64()),
        "weight": pa.float64(),
    }
)
_BOUNDARY_SCHEMA = {"row": "long", "chunk_no": "int", "entry": "int", "exit": "int"}
_MATRIX_BATCH_BYTES = 1 << 19
_DECODE_BATCH_IDS = 1 << 20


def encode_pieces(
    docs: DataFrame,
    lattice: PieceLattice,
    chunk_chars: int = 32_768,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode each document, returning one row per input row with its token ``ids`` and chunk count ``n_chunks``.

    For a BPE model the ids match the ``sentencepiece`` library regardless of ``chunk_chars``. For a unigram model
    they can differ only when path scores tie. Null or empty text yields no ids. Duplicate rows are preserved,
    empty input returns no rows, and columns outside ``keep`` are ignored regardless of their names.
    """
    if chunk_chars < 4 * lattice.lengths.max():
        raise ValueError(
            "chunk_chars must be at least four times the length of the longest piece"
        )
    passthrough = PassthroughColumns(keep)
    df = repartition_small_input(passthrough.select(docs, text=sanitize_text(text)))
    is_large = F.length("text") > chunk_chars
    ids = _encode_best_path("text", lattice, normalize=True)
    small_df = df.filter(~is_large).select(
        *passthrough.aliases, F.lit(1).cast("long").alias("n_chunks"), ids.alias("ids")
    )
    encoded = small_df.unionByName(
        _encode_in_chunks(
            df.filter(is_large), passthrough.aliases, lattice, chunk_chars
        )
    )
    if not len(lattice.byte_ids):
        # Without byte fallback, consecutive unknown characters collapse into one token.
        collapsed = F.filter(
            "ids",
            lambda token, i: (token != lattice.unknown)
            | ~token.eqNullSafe(F.get("ids", i - 1)),
        )
        encoded = encoded.withColumn("ids", collapsed)
    return passthrough.restore(encoded, "n_chunks", "ids")


def decode_pieces(ids: Column | str, lattice: PieceLattice) -> Column:
    """Decode a list of token ids to the original text as normalized by the model.

    U+2581, the model's whitespace marker, decodes to a space. Control ids are dropped, out-of-vocabulary ids decode
    to the unknown symbol, invalid UTF-8 bytes to U+FFFD, and a null list to an empty string.
    """
    return _map_id_lists(ids, _make_decoder(lattice), "string")


def with_decoded(ids: Column | str, lattice: PieceLattice) -> Column:
    """Return a struct of the ``ids`` and their ``text``, decoded as in ``decode_pieces``, for round-trip checks.

    Directly after encoding, this needs half as many Python workers: ids referenced only once stay in the same worker.
    """
    decode = _make_decoder(lattice)
    return _map_id_lists(
        ids,
        lambda batch: to_struct_array(ids=batch, text=decode(batch)),
        "ids array<int>, text string",
    )


def _make_decoder(lattice: PieceLattice) -> Callable[[pa.Array], pa.Array]:
    processor = lattice.processor
    unk_id = lattice.unknown
    surface_forms = [
        piece.replace(_WORD_BOUNDARY_MARKER, " ").encode() for piece in lattice.pieces
    ]
    for piece_id in np.flatnonzero(
        processor.is_control(list(range(len(surface_forms))))
    ):
        surface_forms[piece_id] = b""
    for byte_value, piece_id in enumerate(lattice.byte_ids):
        surface_forms[piece_id] = bytes([byte_value])
    surface_forms[unk_id] = processor.decode([unk_id]).encode()
    vocab = pa.array(surface_forms)
    prefix = " " * processor.normalize("a").startswith(_WORD_BOUNDARY_MARKER)

    def decode(batch: pa.Array) -> pa.Array:
        flat_ids = batch.flatten().fill_null(unk_id).to_numpy()
        lengths = batch.value_lengths().fill_null(0).to_numpy()
        pieces = vocab.take(
            np.where((flat_ids >= 0) & (flat_ids < len(vocab)), flat_ids, unk_id)
        )
        texts = pc.binary_join(
            to_list_array(pieces, lengths_to_offsets(lengths)), b""
        ).to_pylist()
        return pa.array(
            [text.decode(errors="replace").removeprefix(prefix) for text in texts],
            pa.string(),
        )

    return decode


def _map_id_lists(
    ids: Column | str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_weight(
                batch.value_lengths().fill_null(0).to_numpy(), _DECODE_BATCH_IDS
            ):
                yield func(batch[row_slice])

    return F.arrow_udf(map_batches, result_type)(ids)


def max_plus(left: Matrix, right: Matrix) -> Matrix:
    """Return the max-plus product of the transfer matrices of two adjacent text spans. The product is associative."""
    product = {}
    for (entry, left_exit), (left_weight, left_states) in left.items():
        for (right_entry, right_exit), (right_weight, right_states) in right.items():
            if (
                left_exit == right_entry
                and left_weight + right_weight
                > product.get((entry, right_exit), (-np.inf,))[0]
            ):
                product[entry, right_exit] = (
                    left_weight + right_weight,
                    left_states + right_states[1:],
                )
    return product


def _encode_in_chunks(
    df: DataFrame, passthrough_cols: list[str], lattice: PieceLattice, chunk_chars: int
) -> DataFrame:
    join_keys = ["row", "chunk_no"]
    df = df.select(
        *passthrough_cols,
        _split_into_chunks("text", lattice, chunk_chars).alias("chunks"),
    )
    chunks = df.withColumn("row", F.monotonically_increasing_id())
    chunks = chunks.select(
        "row", *passthrough_cols, F.posexplode("chunks").alias("chunk_no", "chunk")
    )
    first_chunk_cols = [
        F.when(F.col("chunk_no") == 0, F.col(name)).alias(name)
        for name in passthrough_cols
    ]
    # Materialize the row ids before shuffling on them, so that a task retry cannot change them.
    chunks = materialize(
        chunks.select(*join_keys, "chunk.*", *first_chunk_cols)
    ).repartition(*join_keys)

    matrices = chunks.select(*join_keys, _transfer_matrix(lattice).alias("matrix"))
    boundaries = matrices.groupBy("row").applyInArrow(
        _resolve_chunk_boundaries, ", ".join(map(" ".join, _BOUNDARY_SCHEMA.items()))
    )
    aligned_text = F.expr("concat(substr(body, entry + 1), left(after, exit))")
    joined = chunks.join(boundaries.hint("shuffle_hash"), join_keys)
    encoded = joined.withColumn(
        "ids", _encode_best_path(aligned_text, lattice, normalize=False)
    )
    ids = F.flatten(F.sort_array(F.collect_list(F.struct("chunk_no", "ids")))["ids"])
    passthrough_aggs = [
        F.first(name, ignorenulls=True).alias(name) for name in passthrough_cols
    ]
    return (
        encoded.groupBy("row")
        .agg(*passthrough_aggs, F.count("*").alias("n_chunks"), ids.alias("ids"))
        .drop("row")
    )


def _split_into_chunks(text: str, lattice: PieceLattice, chunk_chars: int) -> Column:
    """Normalize the text and split it into even chunks, with one maximum piece length of context on each side."""
    processor = lattice.processor
    overlap = int(lattice.lengths.max())

    def split_text(text: str) -> list[tuple[str, str, str]]:
        num_chunks = max(-(-len(text) // chunk_chars), 1)
        boundaries = [len(text) * i // num_chunks for i in range(num_chunks + 1)]
        return [
            (text[max(a - overlap, 0) : a], text[a:b], text[b : b + overlap])
            for a, b in pairwise(boundaries)
        ]

    def split_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [split_text(processor.normalize(text)) for text in texts.to_pylist()],
            pa.list_(_CHUNK_TYPE),
        )

    return map_texts(
        text, split_batch, "array<struct<before: string, body: string, after: string>>"
    )


def _transfer_matrix(lattice: PieceLattice) -> Column:
    def compute_matrices(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            for row_slice in slice_by_bytes(columns[1], _MATRIX_BATCH_BYTES):
                chunks = list(
                    zip(*(column[row_slice].to_pylist() for column in columns))
                )
                yield pa.array(
                    _compute_transfers(chunks, lattice), pa.list_(_TRANSFER_TYPE)
                )

    result_type = "array<struct<entry: array<long>, exit: array<long>, weight: double>>"
    return F.arrow_udf(compute_matrices, result_type)("before", "body", "after")


def _compute_transfers(
    chunks: list[tuple[str, str, str]], lattice: PieceLattice
) -> list[list[tuple[State, State, float]]]:
    """Compute the finite entries of each chunk's transfer matrix, up to an additive constant."""
    candidates, texts = [], []
    for chunk_index, (before, body, after) in enumerate(chunks):
        # Text between two split points shared by all paths adds the same weight to every entry, so skip it.
        split_points = (
            np.flatnonzero(lattice.sure_cuts(flatten_code_points([body])[0])[1:-1]) + 1
        )
        if len(split_points):
            body = body[: split_points[0]] + _NONCHARACTER + body[split_points[-1] :]
        for entry in _entry_states(before, body, lattice):
            candidates.append((chunk_index, entry, len(after)))
            texts.append(body[entry[0] :] + after)

    code_points, offsets = flatten_code_points(texts)
    weights, last_ids = lattice.best_paths(
        code_points,
        np.diff(offsets),
        np.array([entry[1] for _, entry, _ in candidates]),
    )
    transfers = [[] for _ in chunks]
    for (chunk_index, entry, overlap), end in zip(candidates, offsets[1:]):
        for overhang, position in enumerate(range(end - overlap - 1, end)):
            if (
                weights[position] > -np.inf
                and lattice.lengths[last_ids[position]] > overhang
            ):
                transfers[chunk_index].append(
                    (entry, (overhang, last_ids[position]), weights[position])
                )
    return transfers


def _entry_states(before: str, body: str, lattice: PieceLattice) -> list[State]:
    states = [] if before[-1:] in lattice.ids else [(0, lattice.unknown)]
    for start in range(len(before)):
        pieces = (
            (overhang, before[start:] + body[:overhang])
            for overhang in range(min(start + 1, len(body)))
        )
        states += [
            (overhang, lattice.ids[piece])
            for overhang, piece in pieces
            if piece in lattice.ids
        ]
    return states


def _resolve_chunk_boundaries(chunks: pa.Table) -> pa.Table:
    """Multiply one document's matrices pairwise and return the best path's overhang at each chunk boundary."""
    chunks, matrices = chunks.sort_by("chunk_no"), []
    for cells in chunks["matrix"].to_pylist():
        state_pairs = [(tuple(cell["entry"]), tuple(cell["exit"])) for cell in cells]
        matrices.append(
            {
                pair: (cell["weight"], list(pair))
                for pair, cell in zip(state_pairs, cells)
            }
        )
    while len(matrices) > 1:
        matrices = [
            *map(max_plus, matrices[::2], matrices[1::2]),
            *matrices[len(matrices) // 2 * 2 :],
        ]
    overhangs = pa.array(
        [overhang for overhang, _ in max(matrices[0].values())[1]], pa.int32()
    )
    return pa.table(
        [chunks["row"], chunks["chunk_no"], overhangs[:-1], overhangs[1:]],
        names=list(_BOUNDARY_SCHEMA),
    )


def _encode_best_path(
    text: Column | str, lattice: PieceLattice, normalize: bool
) -> Column:
    """Encode text that starts and ends on piece boundaries, caching the ids of segments between split points."""

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = WordEncodingCache(lattice.trace_words)
        for batch in batches:
            for row_slice in slice_by_bytes(batch):
                texts = batch[row_slice].to_pylist()
                code_points, offsets = flatten_code_points(
                    list(map(lattice.processor.normalize, texts))
                    if normalize
                    else texts
                )
                yield to_list_array(
                    *cache.encode(code_points, offsets, lattice.sure_cuts(code_points))
                )

    return F.arrow_udf(encode_batches, "array<int>")(text)
