"""Detect near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute a SetSketch per text and collapse documents with identical shingle sets into one node.
2. Assign nodes that match on a full band of registers to the same LSH bucket.
3. Within each bucket, use the joint likelihood of two sketches to prune pairs that are clearly
   below the threshold. The remaining pairs connect the nodes into candidate clusters.
4. Fetch only the texts in those clusters, once each, and verify links on the full shingle sets.

Bucket and cluster sizes are not capped, and no step materializes all pairs within one. A large
bucket that remains disconnected becomes a single candidate cluster without further checks. Such a
cluster is then split by an exact prefix filter on its rarest shingles, so neither needs an
all-pairs comparison.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)

from nextbuy.llm.batches import (
    to_binary_array,
    expand_indices,
    flatten_bytes,
    select_id_and_text,
    sum_per_item,
    map_texts,
    disable_broadcast,
    deduplicate_by_key,
)
from nextbuy.llm.components import merge_component_labels, with_component_ids
from nextbuy.llm.prefix_filter import find_candidate_groups
from nextbuy.llm.set_sketch import REGISTER_DTYPE, JointLikelihood, compute_sketches
from nextbuy.llm.shingles import overlaps, compute_shingle_sets
from nextbuy.llm.tiles import find_components_within_groups
from nextbuy.llm.words import mix64
from nextbuy.operators.joins import semi_join, union_all
from nextbuy.workspace import stored, materialize_with_cleanup

# A pair is pruned only if its sketch estimate is this many standard errors below the threshold.
_LOG_LIKELIHOOD_MARGIN = 5.0

_SLICE_BYTES = 1 << 17


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity criteria, sketch sizes and block sizes for near-duplicate detection."""

    threshold: float = 0.75
    shingle_words: int = 5
    n_bands: int = 48
    band_registers: int = 5
    block_documents: int = 512
    block_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {self.threshold}"
            )

    @property
    def n_registers(self) -> int:
        return self.n_bands * self.band_registers

    @property
    def miss_chance(self) -> float:
        """Probability that a pair at the threshold shares no band; it falls steeply above that."""
        return (1 - self.threshold**self.band_registers) ** self.n_bands

    def sketch_texts(self, texts: pa.Array) -> list:
        """Return each text's shingle set size, 128-bit set digest and sketch registers."""
        shingles, bounds = compute_shingle_sets(texts, self.shingle_words)
        digest = np.column_stack(
            [sum_per_item(shingles, bounds), sum_per_item(mix64(shingles), bounds)]
        )
        registers = compute_sketches(shingles, bounds, self.n_registers)
        row_bounds = np.arange(len(texts) + 1)
        return [
            np.diff(bounds),
            to_binary_array(digest.ravel(), 2 * row_bounds),
            to_binary_array(registers.ravel(), self.n_registers * row_bounds),
        ]

    def list_shingles(self, texts: pa.Array) -> list:
        shingles, bounds = compute_shingle_sets(texts, self.shingle_words)
        return [pa.ListArray.from_arrays(bounds, shingles.view(np.int64))]

    def link_sketches(
        self, batch: pa.RecordBatch, tile_bounds: np.ndarray, labels: np.ndarray
    ):
        """Link rows within each tile whose sketches indicate they could meet the threshold.

        All tiles are processed together, comparing one pivot row with all later rows per iteration.
        Already connected rows are skipped, so a tile of duplicates needs one round of comparisons.
        """
        registers = (
            flatten_bytes(batch["registers"])[0]
            .view(REGISTER_DTYPE)
            .reshape(-1, self.n_registers)
        )
        sizes = batch["n_shingles"].to_numpy()
        pivots, ends = tile_bounds[:-1], tile_bounds[1:]
        while len(pivots):
            tile, offset = expand_indices(ends - pivots - 1)
            is_disconnected = labels[pivots[tile]] != labels[pivots[tile] + 1 + offset]
            left = pivots[tile[is_disconnected]]
            right = left + 1 + offset[is_disconnected]
            candidates = self._within_reach(
                registers[left], registers[right], sizes[left], sizes[right]
            )
            labels = merge_component_labels(labels, left[candidates], right[candidates])
            is_active = np.bincount(tile[is_disconnected], minlength=len(pivots)) > 0
            pivots = pivots[is_active] + 1
            ends = ends[is_active]
        return labels

    def link_texts(
        self, batch: pa.RecordBatch, tile_bounds: np.ndarray, labels: np.ndarray
    ):
        """Link rows within each tile whose exact Jaccard similarity meets the threshold."""
        shingles, bounds = compute_shingle_sets(batch["text"], self.shingle_words)
        roots = np.arange(len(labels))
        for start, stop in pairwise(tile_bounds.tolist()):
            sizes = np.diff(bounds[start : stop + 1])
            n_shared = overlaps(shingles[bounds[start] : bounds[stop]], sizes)
            is_similar = (
                n_shared / (sizes[:, None] + sizes - n_shared) >= self.threshold
            )
            tile_labels = merge_component_labels(
                np.arange(len(sizes)), *np.nonzero(is_similar)
            )
            roots[start:stop] = start + tile_labels
        return merge_component_labels(labels, np.arange(len(labels)), roots)

    def _within_reach(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ) -> np.ndarray:
        """Return indices of pairs a likelihood-ratio test cannot reject as below the threshold.

        Pairs are prefiltered by set size ratio and matching register count to save estimation work.
        """
        expected = self.n_registers * self.threshold
        min_equal = expected - (_LOG_LIKELIHOOD_MARGIN + 1) * math.sqrt(
            expected * (1 - self.threshold)
        )
        size_ratio = np.minimum(left_size, right_size) / np.maximum(
            left_size, right_size
        )
        n_equal = (left == right).sum(axis=1, dtype=np.uint16)
        pairs = np.flatnonzero((size_ratio >= self.threshold) & (n_equal >= min_equal))
        if not len(pairs):
            return pairs
        likelihood = JointLikelihood(
            left[pairs], right[pairs], left_size[pairs], right_size[pairs]
        )
        estimate = np.minimum(likelihood.estimate(), self.threshold)
        return pairs[
            likelihood.log_at(estimate) - likelihood.log_at(self.threshold)
            <= _LOG_LIKELIHOOD_MARGIN**2 / 2
        ]


def find_near_duplicates(
    docs: DataFrame,
    config: NearDuplicateConfig = NearDuplicateConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Documents are linked if their Jaccard similarity meets the threshold. ``component_id`` is the
    smallest id in the connected component, and that document is kept. Every link is verified on the
    full shingle sets; by default, a pair exactly at the threshold is missed about once in 400,000.

    A null text or one without words has no shingles and is never linked. Each row is evaluated on
    its own text, so duplicate rows get the same result. A null id never identifies a component, and
    its row is kept only if the component has no other id. Other columns are dropped, and empty
    input returns an empty DataFrame. Texts are shingled whole, so memory grows with text length.
    """
    return _mark_duplicates(
        select_id_and_text(docs, id_column, text_column), config
    ).drop("row_hash")


def drop_near_duplicates(
    docs: DataFrame,
    config: NearDuplicateConfig = NearDuplicateConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return the full rows that ``find_near_duplicates`` keeps, deduplicated by id and text.

    ``earlier`` holds the pre-cleaning texts under the same ids. If given, a document is also
    dropped when its earlier text is a near duplicate. Ids that are not in ``docs`` are ignored.
    """
    earlier_texts = earlier and select_id_and_text(earlier, id_column, text_column)
    flagged = _mark_duplicates(
        select_id_and_text(docs, id_column, text_column), config, earlier_texts
    )
    text = coalesce(col(text_column).cast("string"), lit(""))
    rows = docs.select(
        struct("*").alias("row"), xxhash64(id_column, text).alias("row_hash")
    )
    retained = disable_broadcast(flagged.filter("kept"))
    return (
        deduplicate_by_key(rows, "row_hash")
        .join(retained, "row_hash", "left_semi")
        .select("row.*")
    )


def _mark_duplicates(
    texts: DataFrame, config: NearDuplicateConfig, earlier: DataFrame | None = None
) -> DataFrame:
    """Compute the ``find_near_duplicates`` result, plus a ``row_hash`` of each id and text."""

    def build_sketches(df: DataFrame) -> DataFrame:
        schema = "n_shingles bigint, digest binary, registers binary"
        return map_texts(df, config.sketch_texts, schema, slice_bytes=_SLICE_BYTES)

    node_id = xxhash64("doc_id", "text")
    texts = texts.withColumn("node", node_id)
    sketches = all_sketches = stored(build_sketches(texts))
    if earlier:
        earlier = earlier.withColumn("node", node_id)
        current_nodes = disable_broadcast(
            sketches.select("doc_id", "node").toDF("own_id", "own_node")
        )
        has_changed = (col("doc_id") == col("own_id")) & (
            col("node") != col("own_node")
        )
        earlier_sketches = stored(
            build_sketches(earlier).join(current_nodes, has_changed, "left_semi")
        )
        texts, all_sketches = texts.union(earlier), sketches.union(earlier_sketches)
    nodes = stored(
        all_sketches.filter(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles", "registers")
        .agg(F.min("node").alias("node"), F.min("doc_id").alias("doc_id"))
    )
    clusters = materialize_with_cleanup(lambda: _find_candidate_clusters(nodes, config))
    components = materialize_with_cleanup(
        lambda: _verify_clusters(clusters, nodes, texts, config)
    )
    component_lookup = with_component_ids(
        nodes.select("digest", "node", "doc_id"), components, "doc_id"
    )
    component_lookup = component_lookup.select("digest", "component_id")
    labeled = sketches.join(component_lookup, "digest", "left")
    component_id = least("component_id", "doc_id")
    if earlier:
        by_document = earlier_sketches.join(
            disable_broadcast(component_lookup), "digest"
        ).groupBy("doc_id")
        earlier_components = disable_broadcast(
            by_document.agg(F.min("component_id").alias("then"))
        )
        labeled = labeled.join(earlier_components, "doc_id", "left")
        component_id = least(component_id, "then")
    return labeled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
        col("node").alias("row_hash"),
    )


def _find_candidate_clusters(
    nodes: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Find the connected components of pairs that share a band and pass the likelihood test."""
    band_bytes = config.band_registers * REGISTER_DTYPE.itemsize
    band_values = substring("registers", col("band") * band_bytes + 1, band_bytes)
    bands = nodes.withColumn("band", explode(sequence(lit(0), lit(config.n_bands - 1))))
    members = bands.select(
        xxhash64("band", band_values).alias("group"), "node", lit(1).alias("weight")
    )
    payloads = nodes.select("node", "n_shingles", "registers")

    def collapse_large_groups(large_groups: DataFrame) -> DataFrame:
        roots = stored(large_groups.groupBy("group").agg(F.min("root").alias("root")))
        return (
            large_groups.drop("root").join(roots, "group").withColumn("clique", lit(0))
        )

    return find_components_within_groups(
        members,
        payloads,
        config.link_sketches,
        config.block_documents,
        collapse_large_groups,
    )


def _verify_clusters(
    clusters: DataFrame, nodes: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Find the connected components within each candidate cluster using the full shingle sets."""
    weight = greatest(
        "n_shingles", lit(config.block_shingles // config.block_documents)
    )
    roots = clusters.withColumn("node", col("root"))
    members = stored(
        union_all([clusters, roots, nodes.select("node", weight.alias("weight"))])
        .groupBy("node")
        .agg(F.max("root").alias("group"), F.max("weight").alias("weight"))
        .filter(col("group").isNotNull())
    )
    member_texts = stored(semi_join(texts.select("node", "text"), members, "node"))
    payloads = member_texts.repartition("node").distinct()

    def split_large_groups(large_groups: DataFrame) -> DataFrame:
        group_texts = payloads.join(
            disable_broadcast(large_groups.select("group", "node")), "node"
        )
        shingle_sets = map_texts(
            group_texts, config.list_shingles, "elements array<bigint>"
        )
        return large_groups.drop("group").join(
            find_candidate_groups(shingle_sets, config.threshold), "node"
        )

    return find_components_within_groups(
        members, payloads, config.link_texts, config.block_shingles, split_large_groups
    )
