"""Test sequence packing plans, and verify packed token IDs against the ``tokenizers`` library."""

import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flowtable.llm.pack_plan import plan_packing
from flowtable.llm.packing import assemble_sequences, pack_documents
from flowtable.llm.queries import pack_for_training, read_table
from tests.helpers import to_multiset, simulate_executor_loss, read_rows
from tests.llm.corpus import make_documents_df, generate_text


def covered_length(spans: list[tuple[int, int]]) -> int:
    """Return the total length of (start, length) spans, asserting they start at 0 with no gaps or overlaps."""
    end = 0
    for start, length in sorted(spans):
        assert start == end and length > 0
        end += length
    return end


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 16), st.integers(1, 30)),
    st.sampled_from([0, 0.1, 1]),
)
def test_plan_assigns_each_token_once_within_padding_limit(
    histogram, max_padding_ratio
):
    piece_spans = defaultdict(list)
    sequence_spans = defaultdict(list)
    for placement in plan_packing(histogram, 16, max_padding_ratio):
        for idx in range(placement.count):
            sequence_idx, slot = divmod(idx, placement.per_sequence)
            piece_spans[placement.first_rank + idx].append(
                (placement.skip, placement.length)
            )
            sequence_spans[placement.first_sequence + sequence_idx].append(
                (placement.offset + slot * placement.length, placement.length)
            )
    lengths = sorted(Counter(histogram).elements(), reverse=True)
    assert [
        covered_length(piece_spans[rank]) for rank in range(len(piece_spans))
    ] == lengths
    assert all(
        0 < covered_length(sequence_spans[idx]) <= 16
        for idx in range(len(sequence_spans))
    )
    padding = 16 * len(sequence_spans) - sum(lengths)
    assert (
        padding < 16 or padding <= max_padding_ratio * 16 * len(sequence_spans) + 1e-9
    )
    assert max_padding_ratio < 1 or all(
        len(spans) == 1 for spans in piece_spans.values()
    )


def test_assigns_piece_to_shortest_pack():
    assert plan_packing({7: 1, 5: 1, 2: 1}, 10, most_padding=1)[-1][-3:] == (1, 1, 5)


def test_plan_size_does_not_scale_with_piece_count():
    histogram = {length: 10**9 // length for length in range(1, 2_049)}
    assert len(plan_packing(histogram, 2_048, 0.002)) < 50_000


def test_packed_pieces_reconstruct_document_token_ids(spark, corpus, bpe):
    tokenizer = Tokenizer.from_str(bpe.definition)
    expected = Counter()
    for doc_id, text in read_rows(corpus, "documents", "doc_id", "text"):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))

    actual = Counter()
    sequence_spans = defaultdict(list)
    for piece in pack_for_training(read_table(spark, corpus, "documents")).collect():
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (piece.length, piece.ids_crc32) == (len(ids), zlib.crc32(piece.ids))
        doc_key = piece.doc_id, piece.doc_tokens
        actual.update((*doc_key, *token) for token in enumerate(ids, piece.start))
        sequence_spans[piece.sequence_id].append((piece.offset, piece.length))
    assert actual == expected
    assert max(map(covered_length, sequence_spans.values())) <= 2_048 and len(
        sequence_spans
    ) == -(-expected.total() // 2_048)


def test_packing_is_deterministic_across_partitioning_and_executor_loss(
    spark, bpe, no_broadcast
):
    texts = [generate_text(seed, seed % 9) for seed in range(60)] + [
        generate_text(0, 3)
    ] * 30
    packed_dfs = [
        pack_documents(
            make_documents_df(texts, num_partitions), bpe, 1, sequence_length=16
        )
        for num_partitions in (1, 7)
    ]
    rows_before_loss = to_multiset(packed_dfs[0])
    simulate_executor_loss(spark)
    assert (
        to_multiset(packed_dfs[0].select("*"))
        == to_multiset(packed_dfs[1])
        == rows_before_loss
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(bpe):
    pieces_df = pack_documents(
        make_documents_df(["a b c d e", "a b c"]),
        bpe,
        end_id=70_000,
        sequence_length=8,
        most_padding=1,
    )
    rows = sorted(assemble_sequences(pieces_df, pad_id=9, sequence_length=8).collect())
    assert [(row.lengths, np.frombuffer(row.ids, "<u4").tolist()) for row in rows] == [
        ([6], [64, 275, 269, 288, 304, 70_000, 9, 9]),
        ([4], [64, 275, 269, 70_000]),
    ]
