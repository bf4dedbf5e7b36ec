"""Test the max-plus encoder against the ``sentencepiece`` library, and verify lossless round trips."""

import random

import pytest
from sentencepiece import sentencepiece_model_pb2

from flowtable.llm.byte_bpe import resolve_tokenizer_path
from flowtable.llm.piece_lattice import PieceLattice
from flowtable.llm.queries import PIECE_MODEL_FILE, sentence_piece_ids
from flowtable.llm.sentence_pieces import decode_pieces, encode_pieces, max_plus
from tests.helpers import to_multiset, evaluate, read_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text


def make_edge_case_texts() -> list[str]:
    """Build edge-case texts, including some where an early segmentation choice affects tokens many chunks later."""
    rng = random.Random(0)
    repetitive_texts = [
        "a" * 1_001,
        "b" + "a" * 1_000,
        " " * 999,
        "=" * 777,
        "-" * 333 + ">",
        "ab" * 400,
        "thethe" * 99,
    ]
    random_texts = [
        "".join(rng.choices(alphabet, k=700))
        for alphabet in ("ab", "ethan", " e", "*/=-#. \n", "оне ")
    ]
    return [
        *repetitive_texts,
        *random_texts,
        *(text and text[:2_000] * 3 for text in EDGE_CASE_TEXTS),
        generate_text(1).replace(" ", ""),
    ]


@pytest.fixture(scope="module")
def lattice() -> PieceLattice:
    return PieceLattice(resolve_tokenizer_path(PIECE_MODEL_FILE))


def test_token_ids_match_sentencepiece_and_round_trip(spark, corpus, lattice):
    docs = read_rows(corpus, "documents", "doc_id", "text")
    expected = [
        (doc_id, lattice.processor.encode(text or ""), True) for doc_id, text in docs
    ]
    assert to_multiset(
        sentence_piece_ids(spark, corpus).select("doc_id", "ids", "round_trip")
    ) == to_multiset(expected)


@pytest.mark.parametrize("chunk_chars", [64, 101])
def test_token_ids_are_independent_of_chunk_size(lattice, chunk_chars):
    texts = make_edge_case_texts()
    rows = sorted(
        encode_pieces(
            make_documents_df(texts), lattice, chunk_chars, keep=("doc_id", "text")
        ).collect()
    )
    assert [row.text for row in rows] == texts and rows[0].n_chunks >= 10
    assert [row.ids for row in rows] == [
        lattice.processor.encode(text or "") for text in texts
    ]


def test_finds_highest_scoring_segmentation_for_unigram_model(tmp_path):
    # Build a synthetic unigram model: the same pieces with random scores and no byte fallback.
    model = sentencepiece_model_pb2.ModelProto.FromString(
        resolve_tokenizer_path(PIECE_MODEL_FILE).read_bytes()
    )
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback, rng = (
        1,
        False,
        random.Random(0),
    )
    del model.pieces[3:259]
    for piece in model.pieces[3:]:
        piece.score = -rng.randrange(64, 640) / 64
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    unigram_lattice = PieceLattice(tmp_path / "unigram.model")
    texts = make_edge_case_texts()
    processor = unigram_lattice.processor
    for row in encode_pieces(
        make_documents_df(texts), unigram_lattice, chunk_chars=64
    ).collect():
        expected = processor.encode(texts[row.doc_id] or "")
        assert sum(map(processor.get_score, row.ids)) == sum(
            map(processor.get_score, expected)
        )
        assert processor.decode(row.ids) == processor.decode(expected)


def test_max_plus_product_is_associative():
    rng = random.Random(0)
    states = [(0, 1), (1, 2), (2, 3)]
    a, b, c = (
        {(x, y): (rng.randrange(10**6), [x, y]) for x in states for y in states}
        for _ in range(3)
    )
    assert max_plus(max_plus(a, b), c) == max_plus(a, max_plus(b, c))


def test_decode_handles_null_empty_special_and_invalid_ids(lattice):
    hello_ids = lattice.processor.encode("hello")
    byte_token_id = 3 + 0xFF
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [byte_token_id],
        [-5, None, 99_999],
        lattice.processor.encode("a▁b"),
    ]
    assert evaluate("array<int>", id_lists, decode_pieces("x", lattice)) == [
        "",
        "",
        "hello",
        "�",
        "⁇  ⁇  ⁇ ",
        "a b",
    ]
