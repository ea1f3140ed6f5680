from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from nextbuy.llm import jobs
from nextbuy.llm.mixing import allocate_capped_shares, golden_stride, mix_sources
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import assert_rows_equal, rows

DOCUMENTS = [
    *[
        (n, generate_text(n, 5 + n % 23), ["b", "B", "é", "b", None][n % 5])
        for n in range(150)
    ],
    *[(200 + n, text, "B") for n, text in enumerate(EDGE_CASE_TEXTS)],
    *[
        (None, generate_text(1, 9), "b"),
        (300, generate_text(2, 9), "b"),
        (300, generate_text(2, 9), "b"),
    ],
    (301, generate_text(3, 3000), "é"),
    (302, None, "wordless"),
]


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    weights = np.array([5.0, 2, 1, 0])
    caps = np.array([10, 55, 100, 100])
    assert allocate_capped_shares(100, weights, caps).tolist() == [10, 55, 35, 0]
    assert allocate_capped_shares(900, weights, caps).tolist() == [10, 55, 100, 0]
    assert allocate_capped_shares(8, weights, caps).tolist() == [5, 2, 1, 0]


@pytest.mark.parametrize("n_slots", [1, 2, 6, 1000, 30_030, 10**6 + 1])
def test_every_schedule_prefix_approximates_source_weights(n_slots):
    stride = golden_stride(n_slots)
    assert math.gcd(stride, n_slots) == 1
    in_source = np.arange(n_slots) * stride % n_slots < n_slots // 3
    assert np.abs(np.cumsum(in_source - in_source.mean())).max() < 6


def reference_targets(sizes: Counter) -> dict[str, Fraction]:
    weights, capped = dict(zip(sorted(sizes), cycle([5, 2, 1]))), {}
    while True:
        remaining_budget = Fraction(3, 2) * sizes.total() - sum(capped.values())
        per_weight = remaining_budget / sum(
            weights[source] for source in weights if source not in capped
        )
        targets = {
            source: capped.get(source, weight * per_weight)
            for source, weight in weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in targets
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def test_sample_sources_meet_targets_and_follow_golden_ratio_schedule(spark, data_root):
    documents = read_sample_rows(
        f"{data_root}/sf0.01", "documents", "doc_id", "text", "source"
    )
    actual = jobs.source_mix(spark, f"{data_root}/sf0.01").collect()
    assert {row.doc_id: row.size for row in actual} == {
        doc_id: len(split_words(text)) for doc_id, text, _ in documents
    }
    sizes, sampled_words = Counter(), Counter()
    for row in actual:
        assert 0 <= row.taken <= 2 * row.size
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = reference_targets(sizes)
    for row in actual:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source], rel=1e-12)
    assert sampled_words == {
        source: round(target) for source, target in targets.items()
    }

    source_by_slot = {span.slot: row.source for row in actual for span in row.slots}
    schedule = [source_by_slot[slot] for slot in range(len(source_by_slot))]
    source_by_block = [
        source
        for source in targets
        for _ in range(math.ceil(sampled_words[source] / 1024))
    ]
    n_slots = len(source_by_block)
    assert any(
        schedule
        == [source_by_block[slot * stride % n_slots] for slot in range(n_slots)]
        for stride in range(n_slots // 3, 4 * n_slots // 5)
    )
    for source in targets:
        in_source = np.array(schedule) == source
        assert np.abs(np.cumsum(in_source - in_source.mean())).max() < 4


def test_each_slot_holds_contiguous_block_from_single_source(spark, many_partitions):
    mix = mix_sources(make_corpus(spark, DOCUMENTS), [5, 2, 1], 1.5, block_words=16)
    slots, words_read = defaultdict(list), Counter()
    for span in mix.schedule.orderBy("slot", "offset").collect():
        assert span.offset == sum(previous.n_words for previous in slots[span.slot])
        assert span.start == words_read[span.row, span.epoch]
        words_read[span.row, span.epoch] += span.n_words
        slots[span.slot].append(span)
    assert sorted(slots) == list(range(len(slots)))
    assert all(len({span.source for span in spans}) == 1 for spans in slots.values())
    partial_block_sources = [
        spans[0].source
        for spans in slots.values()
        if sum(s.n_words for s in spans) != 16
    ]
    assert len(partial_block_sources) == len(set(partial_block_sources))

    allocations = mix.taken().collect()
    assert len(allocations) == len(DOCUMENTS)
    expected_copies = Counter()
    for row in allocations:
        expected_copies[row.doc_id] += row.size and (2 * row.taken + row.size) // (
            2 * row.size
        )
    mixed = mix.whole_documents()
    assert mixed.columns == mix.docs.columns
    assert Counter(row.doc_id for row in mixed.collect()) == expected_copies

    first_spans = [
        span for spans in slots.values() for span in spans if span.start == 0
    ]
    selected_spans = [
        span
        for span in first_spans
        if 2 * words_read[span.row, span.epoch] >= span.size
    ]
    ordered_rows = (
        mix.whole_documents(with_slots=True).select("doc_id", "slot", "epoch").collect()
    )
    assert ordered_rows == [
        (span.doc_id, span.slot, span.epoch) for span in selected_spans
    ]


def test_duplicate_rows_are_pruned_before_text_shuffle(spark):
    mixed = mix_sources(
        make_corpus(spark, [(1, "one and the same", "a")] * 60), [1]
    ).whole_documents()
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert mixed.count() == 60


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark):
    def collect_allocations(docs, seed):
        return rows(mix_sources(docs, {"b": 3, None: 1}, 0.2, seed=seed).taken())

    baseline = collect_allocations(make_corpus(spark, DOCUMENTS), 1)
    assert baseline == collect_allocations(
        make_corpus(spark, DOCUMENTS[::-1]).repartition(3), 1
    )
    assert baseline != collect_allocations(make_corpus(spark, DOCUMENTS), 2)
    assert {row[1] for row in baseline if row[-1]} == {"b", None}


@pytest.mark.parametrize("documents", [[], [(1, None, None), (2, " ", "a")]])
def test_empty_or_blank_corpus_produces_empty_mix(spark, documents):
    mix = mix_sources(make_corpus(spark, documents), [1])
    assert [(row.target, row.taken) for row in mix.taken().collect()] == [(0, 0)] * len(
        documents
    )
    assert mix.whole_documents().isEmpty()


def test_hot_key_replication_is_spread_across_partitions(spark):
    documents = [(1, "a b", "s")] * 103 + [(2, "c", "s")] * 5 + [(3, "d", "s")]
    mixed = mix_sources(make_corpus(spark, documents), [1], 2.0).whole_documents(
        most_in_a_task=10
    )
    assert_rows_equal(mixed.select("doc_id", "text", "source"), documents * 2)
    doc_partitions = mixed.select(
        "doc_id", spark_partition_id().alias("task")
    ).collect()
    assert len({row.task for row in doc_partitions if row.doc_id == 1}) >= 4
