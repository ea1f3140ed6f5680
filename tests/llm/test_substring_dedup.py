from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from nextbuy.llm import jobs
from nextbuy.llm.difference_cover import build_suffix_array
from nextbuy.llm.substring_dedup import drop_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal


def brute_force_dedup(documents: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in documents]
    counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(documents, texts):
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        deduped = bytes(
            byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(text),
                [run.span() for run in re.finditer(b"x+", mask)],
                deduped,
            )
        )
    return results


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 255]), max_size=120).map(bytes),
    st.integers(1, 130),
)
def test_suffixes_are_sorted_to_the_given_depth(text, depth):
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8), depth).tolist()
    assert sorted(suffix_array) == list(range(len(text)))
    prefixes = [text[i : i + depth] for i in suffix_array]
    assert prefixes == sorted(prefixes)


def test_dedup_matches_brute_force_on_sample_data(spark, data_root):
    documents = read_sample_rows(f"{data_root}/sf0.01", "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped in brute_force_dedup(documents, 200)
    ]
    assert_rows_equal(jobs.substring_dedup(spark, f"{data_root}/sf0.01"), expected)


def test_dedup_handles_edge_cases_overlaps_and_boundary_lengths(spark):
    digits = ["".join(random.Random(n).choices("0123456789", k=200)) for n in range(4)]
    long_text = generate_text(5, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"A{digits[0]}B",
        f"C{digits[0]}D",
        digits[1][1:],
        f"E{digits[1][1:]}",
    ]
    texts += [
        digits[2][:100],
        digits[2][100:],
        digits[2],
        f"é{digits[3]}é è{digits[3]}è",
    ]
    texts += ["y" * 200, "z" * 201, "ab" * 100 + "a", "cd" * 101, "w" * 30_000]
    texts += [long_text, long_text[8000:9000]]
    documents = [
        *enumerate(texts),
        (None, digits[0]),
        (99, generate_text(6, 50)),
        (99, generate_text(6, 50)),
    ]
    assert_rows_equal(
        drop_repeated_passages(make_corpus(spark, documents)),
        brute_force_dedup(documents, 200),
    )
    assert drop_repeated_passages(make_corpus(spark, [])).isEmpty()


def test_spans_are_exact_when_duplicates_exceed_block_size(spark, many_partitions):
    rng = random.Random(4)

    def random_text(alphabet: str, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    passage = "the very same passage again"
    texts = [
        random_text("abcd", 30) + passage + random_text("abcd", 30) for _ in range(400)
    ]
    documents = list(
        enumerate([*texts, *(random_text("xy", 400) for _ in range(30)), "q" * 3000])
    )
    result_df = drop_repeated_passages(
        make_corpus(spark, documents), min_bytes=20, block_bytes=600
    )
    assert_rows_equal(result_df, brute_force_dedup(documents, 20))
