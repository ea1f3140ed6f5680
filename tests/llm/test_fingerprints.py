from __future__ import annotations

import tracemalloc
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from nextbuy.llm import fingerprints, jobs
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal, rows


def plain_fingerprint(text: str | None) -> str:
    residues = []
    for base, prime in zip(fingerprints.BASES, fingerprints.PRIMES):
        value = 0
        for character in reversed(text or ""):
            value = (value * base + ord(character) + 1) % prime
        residues.append(f"{value:08x}")
    return "".join(residues)


def test_fingerprints_match_polynomial_hash_of_full_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "\x00",
        "\x00\x00",
        "\U0010ffff" * 5000,
        generate_text(1, 30_000),
    ]
    documents = [*enumerate(texts), (None, "x"), (3, "x")]
    expected = [
        (doc_id, len(text or ""), plain_fingerprint(text)) for doc_id, text in documents
    ]
    assert_rows_equal(
        fingerprints.fingerprint_documents(make_corpus(spark, documents)), expected
    )
    assert fingerprints.fingerprint_documents(make_corpus(spark, [])).isEmpty()


def test_sample_documents_have_no_fingerprint_collisions(spark, data_root):
    texts = dict(read_sample_rows(f"{data_root}/sf0.01", "documents", "doc_id", "text"))
    actual = jobs.document_fingerprints(spark, f"{data_root}/sf0.01").collect()
    pairs = {(texts[row.doc_id], row.fingerprint) for row in actual}
    assert (
        len(pairs)
        == len(set(texts.values()))
        == len({row.fingerprint for row in actual})
    )


@settings(deadline=None)
@given(st.text("ab🙂", min_size=1, max_size=30), st.integers(0, 4200), st.data())
def test_extensions_match_linear_scan_at_any_offset(text, padding, data):
    left, right = (data.draw(st.integers(0, len(text))) for _ in range(2))
    hashes = fingerprints.PrefixHashes(["z" * padding, text])
    positions = np.array([[padding + left], [padding + right]])
    forward = hashes.extension(*positions, np.array([len(text) - max(left, right)]))
    backward = hashes.extension(*positions, np.array([min(left, right)]), backward=True)
    assert forward[0] == len(commonprefix([text[left:], text[right:]]))
    assert backward[0] == len(commonprefix([text[:left][::-1], text[:right][::-1]]))


def test_similarity_does_not_double_count_common_prefix_and_suffix(spark):
    pairs = [
        ("abcXdef", "abcYYdef"),
        ("aaaa", "aa"),
        (None, ""),
        ("abc", None),
        ("ab", "ab"),
    ]
    df = spark.createDataFrame(
        [(n, *pair, "clash") for n, pair in enumerate(pairs)],
        "n int, text string, other string, fingerprint string",
    )
    actual = fingerprints.compare_texts(df, ["other"])
    assert rows(
        actual.select("n", "other.prefix", "other.suffix", "other.likeness")
    ) == [
        (0, 3, 3, 0.75),
        (1, 2, 0, 0.5),
        (2, 0, 0, 1.0),
        (3, 0, 0, 0.0),
        (4, 2, 0, 1.0),
    ]
    expected = [tuple(map(plain_fingerprint, pair)) for pair in pairs]
    assert_rows_equal(actual.select("fingerprint", "other.fingerprint"), expected)


def test_longest_common_extensions_at_given_positions(spark):
    positions = [(0, 2), (1, 3), (0, 0), (None, 1), (-1, 0), (99, 0), None]
    df = spark.createDataFrame(
        [
            (1, "ban🙂na", "a ban🙂l", positions),
            (2, None, "a", [(0, 0)]),
            (3, "a", "a", None),
        ],
        "n int, a string, b string, at array<struct<i: int, j: int>>",
    )
    actual = fingerprints.longest_common_extensions(df, "a", "b", "at")
    assert rows(actual) == [(1, [4, 3, 0, 0, 0, 0, 0]), (2, [0]), (3, [])]


def test_long_text_peak_memory_is_under_five_bytes_per_character():
    text = "é" * 19_999_999 + "x"
    tracemalloc.start()
    hashes = fingerprints.PrefixHashes([text])
    extension = hashes.extension(
        np.array([0]), np.array([7]), np.array([len(text) - 7])
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert extension[0] == len(text) - 8
    assert peak < 5 * len(text)
