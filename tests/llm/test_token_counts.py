from __future__ import annotations

import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from nextbuy.llm import jobs, recipe
from nextbuy.llm.token_counts import UnigramLattice, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal


def build_unigram_model(scores: dict[str, float], byte_fallback: bool) -> bytes:
    """Serialize a synthetic unigram model in SentencePiece's protobuf format."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        encode_piece("<s>", 0, 3),
        encode_piece("</s>", 0, 3),
    ]
    pieces += [
        encode_piece(f"<0x{value:02X}>", 0, 6) for value in range(256 * byte_fallback)
    ]
    pieces += [encode_piece(text, score, 1) for text, score in scores.items()]
    return (
        b"".join(pieces)
        + encode_field(2, b"\x18\x01\x98\x02" + bytes([byte_fallback]))
        + encode_field(3, b"")
    )


@pytest.mark.parametrize(
    ("byte_fallback", "spans_words"), [(True, False), (False, False), (False, True)]
)
def test_counts_match_sentencepiece_with_tied_segmentations(
    spark, tmp_path, byte_fallback, spans_words
):
    rng = random.Random(3)
    pieces = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=rng.randint(1, 4)))
        for _ in range(60)
    }
    pieces = sorted(pieces - {"c"} | {"▁"} | ({"a▁b", "▁b▁"} if spans_words else set()))
    scores = {piece: -float(len(piece) + (rng.random() < 0.2)) for piece in pieces}
    (tmp_path / "model").write_bytes(build_unigram_model(scores, byte_fallback))
    texts = [
        "".join(rng.choices("aaabbbcc é<s>", k=rng.randint(1, 60))) for _ in range(400)
    ]
    documents = [*enumerate(texts + EDGE_CASE_TEXTS), (None, "ab"), (0, texts[0])]
    tokenizer = SentencePieceProcessor(model_file=str(tmp_path / "model"))
    expected = [
        (doc_id, len(tokenizer.encode(text or ""))) for doc_id, text in documents
    ]
    assert_rows_equal(
        count_tokens(make_corpus(spark, documents), str(tmp_path / "model")), expected
    )


def test_tie_break_prefers_longest_last_piece_over_fewer_tokens():
    scores = {"a": -1.0, "b": -1.0, "abc": -3.0, "d": -1.0, "cd": -2.0}
    assert UnigramLattice(scores, byte_fallback=False).count("abcd") == 3


@pytest.fixture(scope="module")
def count_by_library():
    processor = SentencePieceProcessor(
        model_file=recipe.tokenizer_path(recipe.COUNTING_TOKENIZER)
    )
    ids = list(range(processor.get_piece_size()))
    model = Unigram(
        list(zip(processor.id_to_piece(ids), processor.get_score(ids))), 0, True
    )
    return lambda text: len(model.tokenize(processor.normalize(text or "")))


def test_counts_match_reference_tokenizer_on_sample_data(
    spark, data_root, count_by_library
):
    documents = read_sample_rows(f"{data_root}/sf0.01", "documents", "doc_id", "text")
    expected = [(doc_id, count_by_library(text)) for doc_id, text in documents]
    assert_rows_equal(jobs.token_counts(spark, f"{data_root}/sf0.01"), expected)


def test_handles_long_texts_edge_cases_and_empty_input(spark, count_by_library):
    model_path = recipe.tokenizer_path(recipe.COUNTING_TOKENIZER)
    texts = [*EDGE_CASE_TEXTS, "a   b ▁▁c  ", "q" * 50_000, generate_text(1, 40_000)]
    expected = [(doc_id, count_by_library(text)) for doc_id, text in enumerate(texts)]
    assert_rows_equal(
        count_tokens(make_corpus(spark, enumerate(texts)), model_path), expected
    )
    assert count_tokens(make_corpus(spark, []), model_path).isEmpty()
