"""Detect consecutively repeated word sequences, such as looping model output or keyword stuffing.

Runs never span documents, so each partition is processed independently without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    sha2,
    size,
    struct,
    transform,
    when,
)

from nextbuy.llm.batches import (
    sizes_to_bounds,
    select_id_and_text,
    map_texts,
    to_struct_list_array,
)
from nextbuy.llm.square_catchers import RunDetector

_RUNS_SCHEMA = """
    n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>,
    collapsed string
"""
_WORDS_PER_APPEND = 1 << 18


@dataclass(frozen=True)
class RunSearchConfig:
    """Run thresholds: at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError(
                f"a run holds its period at least twice, not {self.min_repeats} times"
            )

    def scan(self, texts: pa.Array) -> list:
        """Return the word count, runs and space-joined collapsed words of each text."""
        words, bounds = _split_words(texts)
        text_idx, start, length, period = self._runs(words, bounds)
        flat_start = bounds[text_idx] + start
        keep_mask = ~_coverage_mask(
            flat_start + period, flat_start + length, len(words)
        )
        retained = pa.ListArray.from_arrays(
            sizes_to_bounds(keep_mask)[bounds], words.filter(keep_mask)
        )
        run_bounds = np.searchsorted(text_idx, np.arange(len(bounds)))
        runs = to_struct_list_array(
            run_bounds, start=start, length=length, period=period
        )
        return [np.diff(bounds), runs, pc.binary_join(retained, " ")]

    def _runs(self, words: pa.Array, bounds: np.ndarray) -> list[np.ndarray]:
        """Return the text index, start, length and period of each run that meets the thresholds.

        All texts share one detector, so a unique sentinel token is appended to each.
        """
        word_ids = words.dictionary_encode().indices.to_numpy()
        text_ids = np.arange(len(bounds) - 1)
        stream = np.insert(word_ids, bounds[1:], -1 - text_ids)
        text_starts = bounds[:-1] + text_ids
        detector = RunDetector(max_period=np.diff(bounds).max() // self.min_repeats)
        for start in range(0, len(stream), _WORDS_PER_APPEND):
            detector.append(stream[start : start + _WORDS_PER_APPEND])

        runs = detector.runs()
        length = runs["end"] - runs["start"]
        is_long_enough = length >= np.maximum(
            self.min_words, self.min_repeats * runs["period"]
        )
        runs = runs[is_long_enough]
        length = length[is_long_enough]
        text_idx = np.searchsorted(text_starts, runs["start"], "right") - 1
        return [text_idx, runs["start"] - text_starts[text_idx], length, runs["period"]]


def find_runs(
    docs: DataFrame,
    config: RunSearchConfig = RunSearchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and the ``collapsed`` text for each row.

    Words are split on ASCII whitespace, indexed from 0 and compared case-sensitively. Each run has
    a ``start``, a ``length`` and its smallest ``period``, and cannot be extended either way. Runs
    may overlap or nest, and are sorted by start, then period. ``collapsed`` drops every word that
    falls after the first period of any run and joins the rest with single spaces.

    A null or empty text has no words or runs and collapses to an empty string. IDs are passed
    through, so rows with null or duplicate IDs are preserved. Other columns are dropped, and empty
    input gives empty output. Each text is processed whole, using about 100 bytes per word.
    """
    return map_texts(
        select_id_and_text(docs, id_column, text_column), config.scan, _RUNS_SCHEMA
    )


def collapse_runs(
    docs: DataFrame,
    config: RunSearchConfig = RunSearchConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Collapse each text that contains a run, leaving all other rows and columns unchanged."""
    rows = docs.select(struct("*").alias("row"), col(text_column).alias("text"))
    text = when(size("runs") > 0, col("collapsed")).otherwise(col("row")[text_column])
    collapsed = col("row").withField(text_column, text).alias("row")
    return map_texts(rows, config.scan, _RUNS_SCHEMA).select(collapsed).select("row.*")


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Summarise ``find_runs`` output as a run count, the most repeated run and SHA-256 digests.

    The most repeated run has the highest length-to-period ratio, reported in thousandths as
    ``exponent_milli``. Ties go to the first run listed. Its four columns are null if there are
    no runs.
    """

    def pick_more_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_more_repeats, run).otherwise(best)

    def format_run(run: Column) -> Column:
        return concat(
            concat_ws(",", run["start"], run["length"], run["period"]), lit("\n")
        )

    return runs_df.withColumn(
        "top", aggregate("runs", get("runs", 0), pick_more_repeated)
    ).select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "top.*",
        expr("1000 * top.length div top.period").alias("exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(is_word),
        sizes_to_bounds(is_word)[parts.offsets.to_numpy()],
    )


def _coverage_mask(
    starts: np.ndarray, ends: np.ndarray, n_positions: int
) -> np.ndarray:
    deltas = np.zeros(n_positions + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0
