from __future__ import annotations

import re
import tracemalloc
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nextbuy.llm import jobs, recipe, sparse
from nextbuy.llm.alignment import (
    align_tokens,
    aligned_columns,
    link_tokens,
    linked_columns,
    count_token_pairs,
    with_link_support,
)
from nextbuy.llm.sparse import CsrMatrix
from nextbuy.llm.token_links import Alignment, Tokens, align_chunks
from nextbuy.llm.vocabularies import Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

TOKENIZER_FILES = list(map(recipe.tokenizer_path, recipe.ALIGNED_TOKENIZERS))

TEXTS = [
    *EDGE_CASE_TEXTS,
    *[
        " ",
        "a ",
        "  two  spaces",
        "it's <|endoftext|> <s> <0x41> </s>",
        "lost▁here",
        "1234.50\r\n",
    ],
    *[
        "the end of the story",
        "the end",
        "the ending",
        "=" * 300,
        generate_text(0, 20_000),
    ],
]
DOCUMENTS = [*enumerate(TEXTS), (None, "the end"), (3, "x"), (3, "x")]


@cache
def whole_tokenizers() -> tuple:
    a_tokenizer = Tokenizer.from_file(TOKENIZER_FILES[0])
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=TOKENIZER_FILES[1])


def reference_tokens(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Return each tokenizer's token IDs and boundary byte offsets for the unchunked text."""
    a_tokenizer, b_tokenizer = whole_tokenizers()
    a_encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text or "")
    b_bytes = [
        bytes.fromhex(piece[3:5]) if re.fullmatch("<0x..>", piece) else piece.encode()
        for piece in (
            b_tokenizer.id_to_piece(token_id).replace("▁", " ") for token_id in b_ids
        )
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return [([], [0])] * 2
    tokenizations = (a_encoding.ids, a_encoding.tokens), (b_ids, b_bytes)
    return [(ids, [0, *accumulate(map(len, tokens))]) for ids, tokens in tokenizations]


def reference_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    (a_ids, a_offsets), (b_ids, b_offsets) = reference_tokens(text)
    b_indices = {offset: i for i, offset in enumerate(b_offsets)}
    boundaries = [
        (i, b_indices[offset])
        for i, offset in enumerate(a_offsets)
        if offset in b_indices
    ]
    return [
        (a_ids[a:a_end], b_ids[b:b_end])
        for (a, b), (a_end, b_end) in pairwise(boundaries)
    ]


def plain_alignment(text: str | None) -> tuple:
    """Compute both tokenizers' IDs, group end indices and token byte overlaps by brute force."""
    (a_ids, a_offsets), (b_ids, b_offsets) = reference_tokens(text)
    pairs = product(enumerate(pairwise(a_offsets)), enumerate(pairwise(b_offsets)))
    overlaps = [(a, b, min(x[1], y[1]) - max(x[0], y[0])) for (a, x), (b, y) in pairs]
    group_ends = [
        (a_offsets.index(end), b_offsets.index(end))
        for end in a_offsets[1:]
        if end in b_offsets
    ]
    return a_ids, b_ids, group_ends, [overlap for overlap in overlaps if overlap[2] > 0]


def plain_links(text: str | None) -> tuple:
    groups = reference_groups(text)
    links = Counter(pair for group in groups for pair in product(*group))
    token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
    link_counts = [(*pair, count) for pair, count in sorted(links.items())]
    return (
        *token_counts,
        len(groups),
        links.total(),
        serialize_groups(groups),
        link_counts,
    )


def columns_to_rows(columns: list) -> list[tuple]:
    def structs_to_tuples(value):
        if isinstance(value, list):
            return list(map(structs_to_tuples, value))
        return tuple(value.values()) if isinstance(value, dict) else value

    return list(
        zip(*[structs_to_tuples(pa.array(column).to_pylist()) for column in columns])
    )


def serialize_groups(groups: list) -> str:
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def reference_report(documents: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Return the expected per-document report rows and token pair count rows."""
    groups = [reference_groups(text) for _, text in documents]
    links = [
        [pair for group in doc_groups for pair in product(*group)]
        for doc_groups in groups
    ]
    counts = Counter(pair for doc_links in links for pair in set(doc_links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    report = [
        (
            doc_id,
            *[sum(len(group[side]) for group in doc_groups) for side in (0, 1)],
            *[
                len(doc_groups),
                len(doc_links),
                sum(counts[pair] == max_counts[pair[0]] for pair in doc_links),
            ],
            sum(map(counts.get, doc_links)),
            (
                sha256(serialize_groups(doc_groups).encode()).hexdigest()
                if doc_links
                else ""
            ),
        )
        for (doc_id, _), doc_groups, doc_links in zip(documents, groups, links)
    ]
    return report, [
        (*pair, count, count == max_counts[pair[0]]) for pair, count in counts.items()
    ]


@pytest.fixture(scope="module")
def vocabularies() -> list[Vocabulary]:
    return [Vocabulary.of(Path(file).read_bytes()) for file in TOKENIZER_FILES]


def to_csr(matrix: np.ndarray) -> CsrMatrix:
    rows, columns = np.nonzero(matrix)
    indptr = np.searchsorted(rows, np.arange(len(matrix) + 1))
    return CsrMatrix(indptr, columns, matrix[rows, columns], matrix.shape[1])


def matrices(n_rows: st.SearchStrategy):
    return arrays(
        np.int64, st.tuples(n_rows, st.just(6)), elements=st.sampled_from([0, 0, 1, 3])
    )


@settings(deadline=None, database=None)
@given(matrices(st.integers(0, 9)), matrices(st.integers(0, 9)))
def test_sparse_matmul_matches_dense(left, right):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sparse, "_TERMS_AT_ONCE", 7)
        actual = to_csr(left) @ to_csr(right).transposed()
    for name, expected in vars(to_csr(left @ right.T)).items():
        assert np.array_equal(getattr(actual, name), expected)


@settings(deadline=None, database=None)
@given(matrices(st.just(4)), matrices(st.just(4)))
def test_sparse_addition_matches_dense(left, right):
    actual = to_csr(left) + to_csr(right)
    for name, expected in vars(to_csr(left + right)).items():
        assert np.array_equal(getattr(actual, name), expected)


_TEXT_FRAGMENTS = [
    *"aZéß漢🙂×1²'.,|<▁\x00\x1c\x7f\x85\xa0　  \t\n\n\r",
    "  ",
    "'s",
    "'ll",
    "the",
    "<s>",
]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(_TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    ),
    st.sampled_from([1, 7, 30, 10**6]),
)
def test_results_are_independent_of_segmentation_and_chunk_size(
    vocabularies, texts, chunk_bytes
):
    chunks = list(align_chunks(pa.array(texts), *vocabularies, chunk_bytes))
    assert columns_to_rows(linked_columns(chunks, len(texts))) == list(
        map(plain_links, texts)
    )
    assert columns_to_rows(aligned_columns(chunks, len(texts))) == list(
        map(plain_alignment, texts)
    )


def test_text_has_no_tokens_if_any_chunk_fails_to_round_trip(vocabularies):
    texts = [
        generate_text(1, 300),
        f"{generate_text(2, 300)} ▁ {generate_text(3, 300)}",
        "",
        generate_text(4, 300),
    ]
    actual = columns_to_rows(
        linked_columns(align_chunks(pa.array(texts), *vocabularies, 200), 4)
    )
    assert actual == list(map(plain_links, texts))
    assert [bool(row[0]) for row in actual] == [True, False, False, True]


def test_peak_memory_does_not_scale_with_text_length(vocabularies):
    passage, peak_bytes = generate_text(0, 2000), []
    for n_repeats in (20, 400):
        texts = pa.array([" ".join([passage] * n_repeats)])
        tracemalloc.start()
        n_a, *_ = linked_columns(align_chunks(texts, *vocabularies, 100_000), 1)
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert n_a == [n_repeats * plain_links(passage)[0]]
    assert peak_bytes[1] < 1.5 * peak_bytes[0]


def test_large_group_links_are_counted_without_enumerating_pairs(vocabularies):
    # Two synthetic tokenizations of one long word that share no interior token boundary.
    n, (a_token, aa_token) = 200_000, vocabularies[0].encode(pa.array(["a", "aa"]))[0]
    tokenizations = [a_token, *[aa_token] * n], [*[aa_token] * n, a_token]
    tokens = [
        Tokens(vocabularies[0], np.array(ids), np.array([0, n + 1]))
        for ids in tokenizations
    ]
    assert sorted(Alignment(*tokens).links().values) == [1, n, n, n * n]


def test_tokens_overlaps_and_groups_match_reference(spark):
    documents = [row for row in DOCUMENTS if len(row[1] or "") < 1000]
    expected = [(doc_id, *plain_alignment(text)) for doc_id, text in documents]
    actual = align_tokens(
        make_corpus(spark, documents).coalesce(2), *TOKENIZER_FILES
    ).collect()
    assert sorted(actual, key=lambda row: str(row[:2])) == sorted(
        expected, key=lambda r: str(r[:2])
    )


@pytest.mark.parametrize("common_pairs", [5, 10**6])
def test_edge_cases_match_reference_regardless_of_broadcast_size(spark, common_pairs):
    expected_report, expected_pairs = reference_report(DOCUMENTS)
    linked_df = link_tokens(
        make_corpus(spark, DOCUMENTS).coalesce(2), *TOKENIZER_FILES
    ).drop("groups")
    support_df = with_link_support(with_clashing_columns(linked_df), common_pairs)
    actual = support_df.select(*linked_df.columns[:-1], "n_best", "count_sum", "row")
    assert_rows_equal(actual, [(*row[:-1], "row") for row in expected_report])
    assert_rows_equal(count_token_pairs(linked_df), expected_pairs)


@pytest.mark.parametrize("documents", [[], [(1, None), (2, "▁")]])
def test_handles_empty_or_unalignable_input(spark, documents):
    support_df = with_link_support(
        link_tokens(make_corpus(spark, documents), *TOKENIZER_FILES)
    )
    assert_rows_equal(
        support_df, [(doc_id, 0, 0, 0, 0, "", 0, 0) for doc_id, _ in documents]
    )


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.of(Path(recipe.tokenizer_path("word_bpe_49k.json")).read_bytes())


def test_sample_documents_match_reference(spark, data_root):
    documents = read_sample_rows(f"{data_root}/sf0.001", "documents", "doc_id", "text")
    assert_rows_equal(
        jobs.tokenizer_alignment(spark, f"{data_root}/sf0.001"),
        reference_report(documents)[0],
    )
