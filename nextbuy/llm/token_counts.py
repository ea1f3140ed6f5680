"""Token counting with a unigram vocabulary, without materializing the tokens.

An Aho-Corasick automaton finds every vocabulary piece that occurs in a text. A Viterbi pass over
these matches tracks only the best path's score and token count at each position.
"""

from __future__ import annotations

import heapq
import math
from functools import cached_property
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from nextbuy.llm.batches import (
    flatten_bytes,
    select_id_and_text,
    sum_per_item,
    map_texts,
    to_python_list,
)
from nextbuy.llm.segments import SEGMENT_SLICE_BYTES, SegmentCache

# The unigram whitespace marker, and the unknown-token penalty relative to the lowest piece score.
_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0


def count_tokens(
    docs: DataFrame,
    model_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens``, the length of each text's best-scoring segmentation.

    Pieces, scores and normalisation come from a SentencePiece model file, which is treated as a
    unigram vocabulary regardless of how it was trained. Standard unigram rules apply: ties go to
    the path with the longest final piece, and an out-of-vocabulary character counts as one token
    per UTF-8 byte if the model has byte fallback. Otherwise, consecutive unknown characters count
    as a single token. Control pieces never match text. Scores are summed in double precision.

    Null and empty texts have 0 tokens. There is no shuffle and IDs are passed through, so rows with
    null or duplicate IDs are preserved. Other columns are dropped, and empty input produces an
    empty DataFrame. Each text is processed in full, so memory usage grows with its length.
    """
    counter = _TokenCounter(Path(model_file).read_bytes())
    texts = select_id_and_text(docs, id_column, text_column)
    return map_texts(texts, counter, "n_tokens bigint", slice_bytes=SEGMENT_SLICE_BYTES)


class UnigramLattice:
    """Viterbi search over scored vocabulary matches that computes only the token count."""

    def __init__(self, scores: dict[str, float], byte_fallback: bool) -> None:
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        # If no piece crosses a word boundary, every path passes through the start of every word.
        self.splits_at_words = _SPACE_MARK in scores and not any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in scores
        )

    def count(self, text: str) -> int:
        """Return the number of tokens on the best path through a normalised text."""
        best_scores = [0.0] + [-math.inf] * len(text)
        counts = [0] * len(best_scores)
        unknown_end = None
        # Matches are ordered by end position, then longest first, so ties keep the first path.
        for last_pos, (length, score, n_tokens) in self._matches(text):
            end = last_pos + 1
            start = end - length
            score += best_scores[start]
            if score > best_scores[end]:
                if n_tokens is None:
                    n_tokens = int(unknown_end != start)
                    unknown_end = end
                best_scores[end] = score
                counts[end] = counts[start] + n_tokens
        return counts[-1]

    def _matches(self, text: str):
        """Return an iterator of ``(last_pos, (length, score, n_tokens))`` matches.

        ``n_tokens`` is None for an unknown character when byte fallback is disabled.
        """
        pieces = self._automaton.iter(text)
        if self._characters.issuperset(text):
            return pieces
        unknowns = (
            (
                pos,
                (
                    1,
                    self._unknown_score,
                    len(char.encode()) if self._byte_fallback else None,
                ),
            )
            for pos, char in enumerate(text)
            if char not in self._characters
        )
        return heapq.merge(pieces, unknowns, key=itemgetter(0))


class _TokenCounter:
    """Token counter that is serialized as model bytes and builds its automaton lazily in the task."""

    def __init__(self, model: bytes) -> None:
        self._model = model

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        normalised = [self._processor.normalize(text) for text in to_python_list(texts)]
        data, bounds = flatten_bytes(pa.array(normalised, pa.large_string()))
        split_points = (
            _find_word_starts(data) if self._lattice.splits_at_words else bounds
        )
        counts, count_bounds = self._memo.results(data, bounds, split_points)
        return [sum_per_item(counts.to_numpy(), count_bounds)]

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _lattice(self) -> UnigramLattice:
        model = self._processor
        ids = list(range(self._processor.get_piece_size()))
        is_byte = model.is_byte(ids)
        type_flags = zip(
            is_byte, model.is_control(ids), model.is_unknown(ids), model.is_unused(ids)
        )
        pieces = zip(model.id_to_piece(ids), model.get_score(ids), type_flags)
        scores = {piece: score for piece, score, flags in pieces if not any(flags)}
        return UnigramLattice(scores, any(is_byte))

    @cached_property
    def _memo(self) -> SegmentCache:
        count = self._lattice.count
        return SegmentCache(lambda segments: map(count, segments), pa.int64())


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each run of whitespace markers."""
    first, second, third = _SPACE_MARK.encode()
    offsets = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    return offsets[np.diff(offsets, prepend=-1) != 3]
