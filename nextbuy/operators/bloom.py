"""A size-bounded Bloom filter, built and probed with column expressions.

Each key sets a few bits in a single 64-bit word, so a probe reads only one word. Words are grouped
into pages and broadcast as the rows of a small table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from nextbuy.workspace import materialize

# At most 64 MB: 33 million keys at a false positive rate of about 0.5%. More keys raise the rate.
MAX_PAGES = 2048

_WORDS_PER_PAGE = 4096
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


@dataclass(frozen=True)
class BloomFilter:
    pages: DataFrame
    n_words: int

    @classmethod
    def of(cls, df: DataFrame, key: Column, n_keys: int) -> BloomFilter:
        """Build a filter from the keys in ``df``. It must be probed with keys of the same type."""
        n_pages = math.ceil(n_keys / _KEYS_PER_WORD / _WORDS_PER_PAGE)
        n_words = _WORDS_PER_PAGE * min(max(n_pages, 1), MAX_PAGES)
        zero_words_df = df.sparkSession.range(n_words).select("id", lit(0))
        pages_df = (
            df.select(
                _word_index(key, n_words).alias("word"), _bit_mask(key).alias("bits")
            )
            .union(zero_words_df)
            .groupBy("word")
            .agg(bit_or("bits").alias("bits"))
            .groupBy(_page(col("word")).alias("_page"))
            .agg(
                sort_array(collect_list(struct("word", "bits")))["bits"].alias("_words")
            )
        )
        return cls(materialize(pages_df), n_words)

    def possible(self, df: DataFrame, key: Column) -> DataFrame:
        """Return rows whose key may be in the filter: all matches, plus some false positives."""
        return df.join(broadcast(self.pages), self._may_hold(key), "left_semi")

    def impossible(self, df: DataFrame, key: Column) -> DataFrame:
        """Return rows whose key is null or definitely not in the filter."""
        return df.join(broadcast(self.pages), self._may_hold(key), "left_anti")

    def _may_hold(self, key: Column) -> Column:
        word_idx = _word_index(key, self.n_words)
        mask = _bit_mask(key)
        matched_bits = get(
            "_words", (word_idx % _WORDS_PER_PAGE).cast("int")
        ).bitwiseAND(mask)
        return (
            (col("_page") == _page(word_idx)) & (matched_bits == mask) & key.isNotNull()
        )


def _word_index(key: Column, n_words: int) -> Column:
    return shiftrightunsigned(xxhash64(key), 6 * _BITS_PER_KEY) % n_words


def _page(word_idx: Column) -> Column:
    return call_function("div", word_idx, lit(_WORDS_PER_PAGE))


def _bit_mask(key: Column) -> Column:
    positions = (
        shiftright(xxhash64(key), 6 * n).bitwiseAND(63) for n in range(_BITS_PER_KEY)
    )
    one = lit(1).cast("bigint")
    bits = (
        call_function("shiftleft", one, position.cast("int")) for position in positions
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
