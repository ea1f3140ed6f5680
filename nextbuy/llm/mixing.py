"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated once per epoch and split into blocks with a fixed
word count. The mix is a sequence of slots, one per block. Slot ``i`` is assigned the golden-ratio
point ``i / phi mod 1``, the cumulative weights map that point to a source, and the slot's rank
within that source selects its block. Any contiguous range of the mix therefore approximates the
target proportions, and the full mix matches them to the nearest word.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from nextbuy.llm.batches import (
    flatten_bytes,
    map_texts,
    disable_broadcast,
    deduplicate_by_key,
)
from nextbuy.llm.words import find_words, is_space
from nextbuy.operators.joins import anti_join, semi_join, salted_join
from nextbuy.workspace import stored

# Targets are computed on the driver and broadcast, one row per source.
MAX_SOURCES = 100_000

_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2


@dataclass(frozen=True)
class CorpusMix:
    """A weighted mix of ``docs``, keyed by ``identity``, a hash of id, source and text.

    ``sizes`` has one row per input row, with a ``row`` id, ``doc_id``, ``source``, ``size`` in
    words, and the source's ``source_size`` and ``target``. ``schedule`` defines the reading order:
    each row places ``n_words`` words of a document (``row``, ``doc_id``), beginning at word
    ``start``, at ``offset`` within ``slot``, for the source's ``epoch``. The schedule has
    ``n_slots`` slots of ``block_words`` words.
    """

    docs: DataFrame
    identity: Column
    sizes: DataFrame
    schedule: DataFrame
    n_slots: int
    block_words: int

    def taken(self) -> DataFrame:
        """Return ``sizes`` with each document's sorted ``slots`` and number of words ``taken``."""
        span = struct("slot", "offset", "epoch", "start", "n_words")
        slots = self.schedule.groupBy("row").agg(
            sort_array(collect_list(span)).alias("slots")
        )
        n_sampled = aggregate(
            "slots.n_words", lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        return (
            self.sizes.join(disable_broadcast(slots), "row", "left")
            .withColumn("slots", coalesce("slots", array()))
            .withColumn("taken", n_sampled)
            .drop("row", "identity")
        )

    def whole_documents(
        self, with_slots: bool = False, most_in_a_task: int = 65_536
    ) -> DataFrame:
        """Return the input rows in schedule order, repeated as many times as they are sampled.

        The order is preserved when writing to files. ``with_slots`` adds each copy's starting
        ``slot`` and ``epoch``. The mix truncates at most one copy per source; that copy is included
        if at least half of it is sampled. Identical rows are deduplicated before the join, and keys
        with more than ``most_in_a_task`` copies use a salted join to spread them across tasks.
        """
        position = col("slot") * self.block_words + col("offset")
        copies = stored(
            self.schedule.groupBy("identity", "row", "epoch", "size")
            .agg(F.sum("n_words").alias("taken"), F.min(position).alias("position"))
            .filter(2 * col("taken") >= col("size"))
            .select("identity", "epoch", "position")
        )
        rows = self.docs.select(
            struct("*").alias("row"), self.identity.alias("identity")
        )
        rows = disable_broadcast(deduplicate_by_key(rows, "identity"))
        hot_keys = (
            copies.groupBy("identity").count().filter(col("count") > most_in_a_task)
        )
        if hot_keys.isEmpty():
            mixed = copies.join(rows, "identity")
        else:
            skewed, unskewed = (
                join(copies, hot_keys, "identity") for join in (semi_join, anti_join)
            )
            skewed_joined = salted_join(skewed, rows, "identity", "position", "inner")
            mixed = unskewed.join(rows, "identity").unionByName(skewed_joined)

        n_partitions = int(
            self.docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partition_id = _integer_divide(
            col("position"), self.n_slots * self.block_words // n_partitions + 1
        )
        ordered = mixed.repartitionById(
            n_partitions, partition_id.cast("int")
        ).sortWithinPartitions("position")
        if with_slots:
            row_with_slot = col("row").withField(
                "slot", _integer_divide(col("position"), self.block_words)
            )
            ordered = ordered.withColumn(
                "row", row_with_slot.withField("epoch", col("epoch"))
            )
        return ordered.select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    total_share: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1024,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> CorpusMix:
    """Allocate ``total_share`` times the corpus word count across sources by weight.

    ``weights`` is either a mapping from source to weight (0 if missing) or a list that is cycled
    over the sources in code point order. Each source is capped at ``max_epochs`` epochs, and any
    shortfall is redistributed to the others by weight. Words are delimited by ASCII whitespace.
    The mix depends only on the rows and ``seed``, not on row order or partitioning.

    Rows with a null source form an additional source, which sorts last. A null or empty text has
    size 0 and is never sampled. Every row is a document regardless of its id; rows with the same
    id, source and text are interchangeable. Empty input returns an empty mix.
    """
    if total_share < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "total_share must not be negative, nor max_epochs or block_words below 1"
        )
    source = col(source_column).cast("string")
    text = col(text_column).cast("string")
    identity = xxhash64(id_column, source.isNull(), source, text)
    columns = {
        "doc_id": col(id_column),
        "source": source,
        "identity": identity,
        "text": text,
    }
    texts = docs.select(*[column.alias(name) for name, column in columns.items()])
    word_counts = map_texts(texts, _count_words, "size bigint")
    word_counts = stored(word_counts.withColumn("row", monotonically_increasing_id()))

    plan = _plan_sources(word_counts, weights, total_share, max_epochs)
    sources = broadcast(docs.sparkSession.createDataFrame(plan))
    docs_with_quotas = word_counts.join(sources, col("source").eqNullSafe(col("name")))
    n_blocks = -(-plan["quota"].to_numpy() // block_words)
    slots = _rank_slots(docs.sparkSession, n_blocks)
    blocks = _build_blocks(docs_with_quotas, block_words, seed)
    join_keys = ["source_no", "block"]
    schedule = blocks.join(disable_broadcast(slots), join_keys).drop(*join_keys)
    sizes = docs_with_quotas.select(
        "row", "identity", "doc_id", "source", "size", "source_size", "target"
    )
    return CorpusMix(docs, identity, sizes, schedule, int(n_blocks.sum()), block_words)


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess until no share exceeds its cap."""
    shares = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        proposed = (
            (total - shares[~is_active].sum()) * weights / weights[is_active].sum()
        )
        shares[is_active] = np.minimum(proposed, caps)[is_active]
        if not (is_active & (proposed > caps)).any():
            break
        is_active &= proposed <= caps
    return shares


def golden_stride(n_slots: int) -> int:
    """Return a low-discrepancy stride near ``n_slots / phi`` that is coprime to ``n_slots``.

    The points ``i * stride / n_slots mod 1`` are the golden-ratio sequence on a lattice, so an
    interval receives exactly its share of them. Smaller terms in the continued fraction of
    ``stride / n_slots`` give a more uniform spread; for the golden ratio itself, all terms are 1.
    """

    def sum_partial_quotients(stride: int) -> float:
        larger, smaller, total = n_slots, stride, 0
        while smaller:
            larger, smaller, total = (
                smaller,
                larger % smaller,
                total + larger // smaller,
            )
        return total if larger == 1 else math.inf

    ideal = round(n_slots * _INVERSE_GOLDEN_RATIO)
    candidates = range(max(ideal - 100, 1), ideal + 101)
    return min(
        candidates,
        key=lambda stride: (sum_partial_quotients(stride), abs(stride - ideal)),
    )


def _count_words(texts: pa.Array) -> list[np.ndarray]:
    data, bounds = flatten_bytes(texts)
    return [np.diff(find_words(~is_space(data), bounds).bounds)]


def _plan_sources(
    word_counts: DataFrame,
    weights: Mapping | Sequence[float],
    total_share: float,
    max_epochs: int,
) -> pa.Table:
    """Compute each source's size, target and ``quota`` (the target rounded to whole words)."""
    totals = word_counts.groupBy("source").agg(
        F.sum("size").alias("size"), count("*").alias("n")
    )
    source_stats = totals.orderBy(asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    names = [row.source for row in source_stats]
    weight_by_name = (
        weights if isinstance(weights, Mapping) else dict(zip(names, cycle(weights)))
    )
    source_weights = np.array([weight_by_name.get(name, 0) for name in names], float)
    if not (np.isfinite(source_weights) & (source_weights >= 0)).all():
        raise ValueError("weights must be finite and not negative")
    sizes = np.array([row.size for row in source_stats], np.int64)
    targets = allocate_capped_shares(
        total_share * sizes.sum(), source_weights, max_epochs * sizes
    )
    return pa.table(
        {
            "name": pa.array(names, pa.string()),
            "source_no": np.arange(len(names)),
            "source_size": sizes,
            "target": targets,
            "quota": np.rint(targets).astype(np.int64),
            "n_buckets": pa.array(
                [math.isqrt(row.n) for row in source_stats], pa.int64()
            ),
        }
    )


def _build_blocks(
    docs_with_quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return the document spans that make up each source's numbered blocks, up to its quota."""
    last_epoch = _integer_divide(col("quota") - 1, "source_size").cast("int")
    copies = (
        docs_with_quotas.filter((col("size") > 0) & (col("quota") > 0))
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("draw", xxhash64("identity", "epoch", lit(seed)))
        .withColumn("bucket", pmod("draw", "n_buckets"))
    )
    with_offsets = _with_exclusive_prefix_sum(
        copies, col("size"), ["source_no", "epoch"], ["draw", "row"]
    )
    doc_start = col("epoch") * col("source_size") + col("before")
    doc_end = least(doc_start + col("size"), "quota")
    blocks = sequence(
        _integer_divide(doc_start, block_words),
        _integer_divide(doc_end - 1, block_words),
    )
    block_start = col("block") * block_words
    span_start = greatest(doc_start, block_start)
    span_end = least(doc_end, block_start + block_words)
    return (
        with_offsets.filter(doc_start < col("quota"))
        .withColumn("block", explode(blocks))
        .select(
            *[
                "source_no",
                "block",
                "row",
                "identity",
                "doc_id",
                "source",
                "size",
                "epoch",
            ],
            (span_start - block_start).alias("offset"),
            (span_start - doc_start).alias("start"),
            (span_end - span_start).alias("n_words"),
        )
    )


def _rank_slots(spark: SparkSession, n_blocks: np.ndarray) -> DataFrame:
    """Assign each ``slot`` a source and a ``block``, its rank among that source's slots."""
    cumulative = np.cumsum(n_blocks)
    n_slots = int(n_blocks.sum())
    stride = golden_stride(n_slots)

    def assign_sources(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_no = np.searchsorted(cumulative, batch["point"].to_numpy(), "right")
            yield pa.record_batch({"slot": batch["slot"], "source_no": source_no})

    point = (col("id").cast("decimal(19)") * stride % max(n_slots, 1)).cast("bigint")
    slots = stored(
        spark.range(n_slots)
        .select(col("id").alias("slot"), point.alias("point"))
        .mapInArrow(assign_sources, "slot bigint, source_no bigint")
        .withColumn("bucket", _integer_divide(col("slot"), math.isqrt(n_slots) + 1))
    )
    ranked = _with_exclusive_prefix_sum(slots, lit(1), ["source_no"], ["slot"])
    return ranked.select("slot", "source_no", col("before").alias("block"))


def _with_exclusive_prefix_sum(
    df: DataFrame, value: Column, group_keys: list[str], sort_keys: list[str]
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` within each group.

    Rows are ordered by ``bucket``, then ``sort_keys``. To avoid a window over an entire group, one
    window runs within each bucket and another over the bucket totals. With sqrt(n) buckets for a
    group of n rows, each window partition holds about sqrt(n) rows.
    """

    def exclusive_sum(
        amount: Column, partition_by: list[str], order_by: list[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(amount).over(window) - amount

    bucket_keys = [*group_keys, "bucket"]
    totals = df.groupBy(*bucket_keys).agg(F.sum(value).alias("total"))
    offsets = totals.select(
        *bucket_keys,
        exclusive_sum(col("total"), group_keys, ["bucket"]).alias("before"),
    )
    prefix_sum = col("before") + exclusive_sum(value, bucket_keys, sort_keys)
    return df.join(disable_broadcast(offsets), bucket_keys).withColumn(
        "before", prefix_sum
    )


def _integer_divide(dividend: Column, divisor: str | int) -> Column:
    return call_function(
        "div", dividend, divisor if isinstance(divisor, str) else lit(divisor)
    )
