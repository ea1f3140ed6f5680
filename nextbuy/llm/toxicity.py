"""Toxicity scoring with a model trained on confirmed toxic documents and unlabelled text.

No negative labels are required. The model's cues are words and word prefixes that occur far more
often in the positive documents than in the corpus overall. Their weights are fitted with
non-negative positive-unlabelled (PU) learning. A score depends only on the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    log,
    struct,
    xxhash64,
)

from nextbuy.llm.batches import (
    sizes_to_bounds,
    expand_indices,
    flatten_bytes,
    select_id_and_text,
    map_texts,
    find_run_bounds,
    slice_batches,
)
from nextbuy.llm.positive_unlabelled import fit_linear, sigmoid
from nextbuy.llm.words import GAMMA, find_words, hash_spans, in_range
from nextbuy.sources import folders
from nextbuy.workspace import stored

MAX_EXAMPLES = 20_000

# The strongest cues get dedicated weights. The rest share a few more through feature hashing.
OWN_WEIGHTS = 2048
SHARED_WEIGHTS = 256

_ROLES = ("positive", "unlabelled")
_MODEL_FILE = "toxicity.json"

# Byte lengths of the word prefixes used as stems to match inflected forms and compounds.
_STEM_BYTES = range(4, 9)

# Cue selection thresholds: the estimated probability that a document with the cue is toxic, and
# the log-likelihood ratio for the cue being overrepresented in positive documents.
_MIN_PRECISION = 0.3
_MIN_EVIDENCE = 5.0

# L2 regularization strength, relative to the loss of one positive document.
_PENALTY = 0.05

_FILTER_BITS = 18
_TERM_SLICE_BYTES = 1 << 17


@dataclass(frozen=True)
class CueVocabulary:
    """Sorted hashes of the words and word prefixes that a model uses as cues.

    ``features`` maps each cue to a feature index. By default, each cue has its own feature.
    """

    hashes: np.ndarray
    features: np.ndarray | None = None

    def __post_init__(self) -> None:
        features = range(len(self.hashes)) if self.features is None else self.features
        object.__setattr__(self, "features", np.array(features, np.int64))

    @cached_property
    def n_features(self) -> int:
        return int(self.features.max(initial=-1)) + 1

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a text-by-feature matrix of cue counts and the word count of each text."""
        text_idx, terms, n_words = _terms(texts)
        candidates = np.flatnonzero(
            self._filter[(terms >> (64 - _FILTER_BITS)).view(np.int64)]
        )
        text_idx = text_idx[candidates]
        terms = terms[candidates]
        cue_idx = np.searchsorted(self.hashes[:-1], terms)
        flat_idx = (text_idx * self.n_features + self.features[cue_idx])[
            self.hashes[cue_idx] == terms
        ]
        counts = np.bincount(flat_idx, minlength=len(texts) * self.n_features)
        return counts.reshape(len(texts), -1), n_words

    @cached_property
    def _filter(self) -> np.ndarray:
        may_be_cue = np.zeros(1 << _FILTER_BITS, bool)
        may_be_cue[self.hashes >> (64 - _FILTER_BITS)] = True
        return may_be_cue


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model with an intercept, an inverse-length weight and one weight per cue feature."""

    cues: CueVocabulary
    weights: np.ndarray

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as a new version in ``folder``."""
        path = f"{folder}/{folders.next_version_name(spark, folder)}"
        arrays = {
            "cues": self.cues.hashes,
            "features": self.cues.features,
            "weights": self.weights,
        }
        content = {name: values.tolist() for name, values in arrays.items()}
        folders.write_json(spark, f"{path}/{_MODEL_FILE}", content)
        folders.mark_complete(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ToxicityModel:
        """Load the latest complete model version from ``folder``."""
        path = folders.get_latest_complete_version(spark, folder)
        saved = path and folders.read_json(spark, f"{path}/{_MODEL_FILE}")
        if not saved:
            raise FileNotFoundError(f"{folder} holds no toxicity model")
        cues = CueVocabulary(np.array(saved["cues"], np.uint64), saved.get("features"))
        return cls(cues, np.array(saved["weights"], np.float32))

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if score >= 0.5).

        A null or empty text is scored as a text without cues. Ids are passed through, so rows with
        null or duplicate ids are kept. Other columns are dropped, and empty input yields empty
        output. Each text is scored whole, so memory grows with its length.
        """
        texts = select_id_and_text(docs, id_column, text_column)
        return self._scored(texts).withColumn(
            "predicted", (col("score") >= 0.5).cast("int")
        )

    def drop_toxic(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Keep rows that score below 0.5, preserving all columns. Does not shuffle."""
        packed_df = docs.select(
            struct("*").alias("row"), col(text_column).alias("text")
        )
        return self._scored(packed_df).filter(col("score") < 0.5).select("row.*")

    def _scored(self, df: DataFrame) -> DataFrame:
        cues, weights = self.cues, self.weights

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            return [
                sigmoid(
                    (_build_features(*cues.count(texts)) * weights).sum(
                        axis=1, dtype=float
                    )
                )
            ]

        return map_texts(df, score_batch, "score double", slice_bytes=_TERM_SLICE_BYTES)


def train_toxicity_model(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    max_examples: int = MAX_EXAMPLES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train a model with ``toxic_ids`` as positives and ``prior`` as the corpus's toxic fraction.

    Samples up to ``max_examples`` positive documents, and up to as many from the whole corpus, by
    id hash. Only the selected cues and their counts are collected to the driver for fitting.

    Rows with a null id are excluded, and the rest are deduplicated by id. If there are no positive
    documents or no cues, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the prior is a share from 0 to 1, not {prior}")
    texts = select_id_and_text(docs, id_column, text_column)
    examples = _sample_examples(
        texts, toxic_ids.select(col(id_column).alias("doc_id")), max_examples
    )
    cues = _select_cues(examples, prior)
    init_weights = np.zeros(cues.n_features + 2, np.float32)
    init_weights[0] = math.log(max(prior, 1e-9) / max(1 - prior, 1e-9))
    if not len(cues.hashes):
        return ToxicityModel(cues, init_weights)

    def count_cues(texts: pa.Array) -> list:
        counts, n_words = cues.count(texts)
        text_idx, cue_idx = np.nonzero(counts)
        bounds = sizes_to_bounds(np.count_nonzero(counts, axis=1))
        sparse_arrays = pa.array(cue_idx, pa.int16()), pa.array(
            counts[text_idx, cue_idx], pa.int32()
        )
        return [
            *(pa.ListArray.from_arrays(bounds, values) for values in sparse_arrays),
            n_words,
        ]

    schema = "cues array<smallint>, counts array<int>, n_words bigint"
    sparse_counts = map_texts(
        examples, count_cues, schema, slice_bytes=_TERM_SLICE_BYTES
    ).toArrow()
    sparse_counts = sparse_counts.sort_by("doc_id").combine_chunks().to_batches()[0]
    cue_indices, cue_counts = (
        sparse_counts[name].values.to_numpy() for name in ("cues", "counts")
    )
    bounds = sparse_counts["cues"].offsets.to_numpy()
    n_words = sparse_counts["n_words"].to_numpy()
    positive, unlabelled = (
        pc.indices_nonzero(sparse_counts[role]).to_numpy() for role in _ROLES
    )
    penalty = np.full_like(init_weights, _PENALTY * prior / len(positive))
    penalty[0] = 0

    def featurize(rows: np.ndarray) -> np.ndarray:
        text_idx, offsets = expand_indices(bounds[rows + 1] - bounds[rows])
        entry_idx = bounds[rows][text_idx] + offsets
        counts = np.zeros((len(rows), cues.n_features), cue_counts.dtype)
        counts[text_idx, cue_indices[entry_idx]] = cue_counts[entry_idx]
        return _build_features(counts, n_words[rows])

    return ToxicityModel(
        cues, fit_linear(featurize, positive, unlabelled, prior, init_weights, penalty)
    )


def _sample_examples(
    texts: DataFrame, toxic_ids: DataFrame, max_examples: int
) -> DataFrame:
    """Sample training documents and flag each as ``positive``, ``unlabelled`` or both."""

    def sample_ids(ids: DataFrame, role: str) -> DataFrame:
        sample = ids.orderBy(xxhash64("doc_id", lit(role))).limit(max_examples)
        return sample.withColumn(role, lit(True))

    # Deduplicate ids so that a repeated id cannot dominate the sample or skew a task.
    ids = texts.select("doc_id").dropna().distinct()
    positive, unlabelled = map(
        sample_ids, [ids.join(toxic_ids, "doc_id", "left_semi"), ids], _ROLES
    )
    sampled = positive.join(unlabelled, "doc_id", "full").fillna(False)
    max_text = F.max("text").alias("text")
    return stored(
        texts.join(broadcast(sampled), "doc_id")
        .groupBy("doc_id", *_ROLES)
        .agg(max_text)
    )


def _select_cues(examples: DataFrame, prior: float) -> CueVocabulary:
    """Select the terms that are significantly overrepresented in positive documents."""
    n_examples, n_positive, n_unlabelled = examples.agg(
        F.count("*"), *map(count_if, _ROLES)
    ).first()
    if not 0 < n_positive < n_examples:
        return CueVocabulary(np.empty(0, np.uint64))

    def llr_term(observed: Column, fraction: float) -> Column:
        return coalesce(observed * log(observed / (col("n") * fraction)), lit(0.0))

    pos_fraction = n_positive / n_examples
    pos_count = col("positive")
    llr = llr_term(pos_count, pos_fraction) + llr_term(
        col("n") - pos_count, 1 - pos_fraction
    )
    toxic_rate = prior * pos_count / n_positive
    corpus_rate = col("unlabelled") / n_unlabelled
    selected = (
        examples.mapInArrow(
            _count_document_frequencies,
            "term bigint, n int, positive int, unlabelled int",
        )
        .groupBy("term")
        .agg(*[F.sum(name).alias(name) for name in ("n", *_ROLES)])
        .filter(
            (pos_count > col("n") * pos_fraction)
            & (toxic_rate >= _MIN_PRECISION * corpus_rate)
        )
        .filter(llr >= _MIN_EVIDENCE)
        .select("term", llr.alias("evidence"))
        .toArrow()
        .sort_by([("evidence", "descending"), ("term", "ascending")])
    )
    hashes, llr_rank = np.unique(
        selected["term"].to_numpy().view(np.uint64), return_index=True
    )
    has_own_weight = llr_rank < OWN_WEIGHTS
    hash_buckets = OWN_WEIGHTS + (hashes >> 32).view(np.int64) % SHARED_WEIGHTS
    return CueVocabulary(
        hashes, np.where(has_own_weight, np.cumsum(has_own_weight) - 1, hash_buckets)
    )


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency per batch slice, overall and by role."""
    for examples in slice_batches(batches, ["text"]):
        text_idx, terms, _ = _terms(examples["text"])
        encoded = pa.array(terms.view(np.int64)).dictionary_encode()
        pairs = np.sort(
            encoded.indices.to_numpy().astype(np.int64) * len(examples) + text_idx
        )
        term_idx, text_idx = np.divmod(
            pairs[find_run_bounds(pairs)[:-1]], len(examples)
        )
        role_masks = [
            examples[role].to_numpy(zero_copy_only=False)[text_idx] for role in _ROLES
        ]
        counts = [
            np.bincount(term_idx, mask).astype(np.int32) for mask in (None, *role_masks)
        ]
        yield pa.record_batch([encoded.dictionary, *counts], ["term", "n", *_ROLES])


def _build_features(counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build the feature matrix: an intercept, an inverse-length term and log-scaled cue densities.

    One occurrence of a cue is weak evidence in a long text, as is its absence from a short one.
    """
    features = np.zeros((len(counts), counts.shape[1] + 2), np.float32)
    inv_length = 100 / (n_words + 100)
    features[:, 0], features[:, 1] = 1, np.sqrt(inv_length)
    text_idx, cue_idx = np.divmod(np.flatnonzero(counts > 0), counts.shape[1])
    features[text_idx, cue_idx + 2] = np.log1p(
        3 * inv_length[text_idx] * counts[text_idx, cue_idx]
    )
    return features


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and word prefix, and each text's word count."""
    data, bounds = flatten_bytes(pc.utf8_lower(texts))
    words = find_words(
        in_range(data, "a", "z") | in_range(data, "0", "9") | (data >= 0x80), bounds
    )
    text_idx, _ = expand_indices(np.diff(words.bounds))
    text_indices = [text_idx]
    hashes = [hash_spans(data, words.starts, words.ends)]
    starts = words.starts
    lengths = words.ends - words.starts
    stems = np.zeros(len(starts), np.uint64)
    for length in range(1, _STEM_BYTES.stop):
        active = np.flatnonzero(lengths >= max(length, _STEM_BYTES.start))
        text_idx = text_idx[active]
        starts = starts[active]
        lengths = lengths[active]
        stems = (stems[active] + data[starts + length - 1]) * GAMMA
        if length in _STEM_BYTES:
            text_indices.append(text_idx)
            hashes.append(stems)
    return np.concatenate(text_indices), np.concatenate(hashes), np.diff(words.bounds)
