from __future__ import annotations

import random
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextbuy.llm import cleaning, jobs
from nextbuy.llm.periodic_runs import (
    RunSearchConfig,
    collapse_runs,
    find_runs,
    summarize_runs,
)
from nextbuy.llm.square_catchers import RunDetector
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import assert_rows_equal


def reference_runs(
    words: list, min_words: int = 0, min_repeats: int = 2
) -> list[tuple]:
    """Return (start, length, period) for each run by brute-force comparison at every candidate period."""
    word_ids = np.unique(words, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(word_ids[period:] == word_ids[:-period], 1, 0, False, False)
        )
        for start, end in boundaries.reshape(-1, 2).tolist():
            if end + period - start >= max(min_words, min_repeats * period):
                periods.setdefault((start, end + period - start), period)
    return sorted(
        ((*run, period) for run, period in periods.items()), key=lambda run: run[::2]
    )


def reference_collapse(words: list[str], runs: list[tuple]) -> str:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def reference_report(doc_id: int | None, words: list[str]) -> tuple:
    runs = reference_runs(words, 24, 3)
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    texts = "".join("{},{},{}\n".format(*run) for run in runs), reference_collapse(
        words, runs
    )
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *top_run_stats,
        *(sha256(text.encode()).hexdigest() for text in texts),
    )


def to_run_tuples(runs: np.ndarray) -> list[tuple]:
    return [(start, end - start, period) for start, end, period in runs.tolist()]


def fibonacci_word(length: int) -> list[int]:
    previous, word = [1], [0]
    while len(word) < length:
        previous, word = word, word + previous
    return word


repeated_segments = st.lists(
    st.tuples(st.lists(st.integers(0, 2), max_size=9), st.integers(1, 5))
)


@settings(deadline=None, database=None, max_examples=200)
@given(repeated_segments, st.randoms())
def test_runs_match_brute_force_for_any_chunking(segments, rng):
    words = [word for segment, n_repeats in segments for word in segment * n_repeats]
    detector = RunDetector(max_period=len(words))
    split_points = sorted(rng.choices(range(len(words) + 1), k=3))
    for chunk in np.split(np.array(words, np.int64), split_points):
        detector.append(chunk)
    assert to_run_tuples(detector.runs()) == reference_runs(words)


def test_detector_skips_checks_inside_known_run_and_finds_enclosing_runs(monkeypatch):
    check_counts = []
    original_method = RunDetector._caught

    def count_checks(detector, size, block_ends, suffix_ends):
        check_counts.append(len(suffix_ends))
        return original_method(detector, size, block_ends, suffix_ends)

    monkeypatch.setattr(RunDetector, "_caught", count_checks)
    pattern = [0, 1] * 500 + [2]
    detector = RunDetector(max_period=len(pattern))
    for n_repeats in (1, 2, 3):
        for chunk in np.array_split(pattern, 50):
            detector.append(chunk)
        assert to_run_tuples(detector.runs()) == reference_runs(pattern * n_repeats)
        assert n_repeats > 1 or sum(check_counts) < 3 * len(pattern)


def test_each_run_is_reported_as_soon_as_its_first_square_completes():
    words = fibonacci_word(100) + [0] * 9 + random.Random(1).choices([0, 1], k=60)
    detector = RunDetector(max_period=len(words))
    reported = []
    for n_words, word in enumerate(words, start=1):
        squares = detector.append(np.array([word]))
        assert set(squares["end"]) <= {n_words}
        reported += to_run_tuples(squares)
        assert to_run_tuples(detector.runs()) == reference_runs(words[:n_words])
    first_squares = [
        (start, 2 * period, period) for start, _, period in reference_runs(words)
    ]
    assert sorted(reported) == first_squares


@pytest.mark.parametrize(
    "words",
    [
        fibonacci_word(3000),
        [n.bit_count() % 2 for n in range(8192)],
        [0] * 700 + [1] + [0] * 900 + [1] + [0] * 900 + [1] + [0] * 300,
    ],
    ids=["Fibonacci", "Thue-Morse", "nested"],
)
def test_highly_repetitive_sequences_match_brute_force(words):
    detector = RunDetector(max_period=len(words))
    detector.append(np.array(words))
    assert to_run_tuples(detector.runs()) == reference_runs(words)


def test_edge_case_rows_match_brute_force(spark):
    phrase = generate_text(0, 8)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            "ha " * 23,
            "ha " * 24,
            "ha " * 12,
            "ha\n" * 12,
            "Ha ha " * 12,
            "ha\xa0" * 40,
        ],
        *[
            f"{phrase}\t" * 3,
            f"{phrase} " * 3 + "x",
            f"{generate_text(1, 9)} " * 2 + generate_text(1, 8),
        ],
        "a " * 24 + "b a " * 24 + "c " * 24,
        f"{generate_text(2, 50)} "
        + ("no " * 30 + "yes\x0b") * 4
        + generate_text(3, 50),
        " ".join(map(str, fibonacci_word(600))),
    ]
    documents = [*enumerate(texts), (None, texts[-3]), (8, texts[8]), (8, texts[8])]
    actual = find_runs(make_corpus(spark, documents).coalesce(2))
    assert_rows_equal(
        summarize_runs(actual),
        [reference_report(doc_id, split_words(text)) for doc_id, text in documents],
    )
    [row] = actual.filter("doc_id = 14").collect()
    assert (row.n_words, row.runs, row.collapsed) == (25, [(0, 24, 8)], f"{phrase} x")
    assert summarize_runs(find_runs(make_corpus(spark, []))).isEmpty()


def test_detects_run_spanning_many_chunks_of_long_text(spark):
    prefix, pattern = (
        " ".join(f"{letter}{n}" for n in range(150_000)) for letter in "xy"
    )
    [row] = find_runs(
        make_corpus(spark, [(1, " ".join([prefix, *[pattern] * 5, "end"]))])
    ).collect()
    assert row.runs == [(150_000, 750_000, 150_000)]
    assert row.collapsed == f"{prefix} {pattern} end"


def test_only_texts_with_a_run_are_rewritten(spark):
    docs = make_corpus(spark, [(1, "so\nso  so so"), (2, "so\nso"), (None, None)])
    collapsed = collapse_runs(docs, RunSearchConfig(min_words=4))
    assert collapsed.columns == docs.columns
    assert_rows_equal(
        collapsed.select("doc_id", "text"), [(1, "so"), (2, "so\nso"), (None, None)]
    )
    with pytest.raises(ValueError, match="at least twice"):
        RunSearchConfig(min_repeats=1)


def test_sample_documents_match_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    documents = read_sample_rows(data_dir, "documents", "doc_id", "text")
    expected = [
        reference_report(doc_id, split_words(text)) for doc_id, text in documents
    ]
    assert_rows_equal(jobs.periodic_runs(spark, data_dir), expected)

    def clean_document(doc_id: int, text: str) -> tuple:
        runs = reference_runs(split_words(text))
        text = reference_collapse(split_words(text), runs) if runs else text
        return doc_id, text, len(text)

    actual = cleaning.remove_periodic_runs(spark, data_dir, min_words=2, min_repeats=2)
    assert_rows_equal(
        actual.select("doc_id", "text", "n_chars"),
        [clean_document(*row) for row in documents],
    )
