"""Remove lines duplicated across documents, such as menus, footers and licence notices."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    char_length,
    coalesce,
    col,
    collect_set,
    count,
    get,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    xxhash64,
)

from nextbuy.llm.batches import select_id_and_text, disable_broadcast
from nextbuy.workspace import stored

_HASH_COLUMNS = ["hash_1", "hash_2"]


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_chars: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate lines from the text column and add ``n_lines`` and ``n_dropped``.

    Texts are split on line feeds. A line's deduplication key is the line with ASCII whitespace
    trimmed and A-Z lowercased. If a key has at least ``min_chars`` code points and appears in at
    least ``min_documents`` documents, the document with the smallest id keeps all its occurrences
    and the others drop theirs. Keys are compared by a 128-bit hash, so counting shuffles only
    hashes and positions. Each text is shuffled once, to join it with the positions to drop.

    All rows are retained, even if their text becomes empty. A null or empty text counts as one
    empty line. Rows with the same id count as one document, as do all rows with a null id, which
    sort last. Other columns pass through, except the two added ones, which are overwritten.
    Empty input returns an empty DataFrame.
    """
    line_hashes = stored(
        _hash_lines(select_id_and_text(docs, id_column, text_column), min_chars)
    )
    duplicate_keys = (
        line_hashes.select(*_HASH_COLUMNS, "doc_id")
        .distinct()
        .groupBy(*_HASH_COLUMNS)
        .agg(count("*").alias("n_documents"), F.min("doc_id").alias("owner"))
        .filter(col("n_documents") >= min_documents)
    )
    # Materializing the join inputs lets Spark split partitions skewed by a very common line or row.
    dropped_positions = stored(
        line_hashes.join(disable_broadcast(stored(duplicate_keys)), _HASH_COLUMNS)
        .filter(~col("doc_id").eqNullSafe(col("owner")))
        .groupBy(struct("doc_id", "text_hash").alias("document"))
        .agg(collect_set("position").alias("dropped"))
    )

    text = coalesce(col(text_column).cast("string"), lit(""))
    join_key = struct(col(id_column).alias("doc_id"), xxhash64(text).alias("text_hash"))
    prepared_docs = docs.drop("n_lines", "n_dropped").withColumn(text_column, text)
    split_docs = (
        prepared_docs.select(struct("*").alias("row"), join_key.alias("document"))
        .join(disable_broadcast(dropped_positions), "document", "left")
        .select(
            "row",
            split(col("row")[text_column], "\n").alias("lines"),
            coalesce("dropped", array().cast("array<int>")).alias("dropped"),
        )
    )
    return split_docs.select(
        col("row")
        .withField(text_column, _join_remaining_lines("lines", "dropped"))
        .alias("row"),
        size("lines").cast("bigint").alias("n_lines"),
        size("dropped").cast("bigint").alias("n_dropped"),
    ).select("row.*", "n_lines", "n_dropped")


def _hash_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """Return the position and key hash of each line with at least ``min_chars`` after trimming."""
    lines = posexplode(split("text", "\n"))
    stripped = btrim("line", lit(string.whitespace))
    key = translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    hashes = [
        xxhash64(lit(seed), key).alias(name) for seed, name in enumerate(_HASH_COLUMNS)
    ]
    return (
        texts.withColumn("text_hash", xxhash64("text"))
        .select("doc_id", "text_hash", lines.alias("position", "line"))
        .filter(char_length(stripped) >= min_chars)
        .select("doc_id", "text_hash", "position", *hashes)
    )


def _join_remaining_lines(lines_column: str, dropped_column: str) -> Column:
    kept_positions = array_except(
        sequence(lit(0), size(lines_column) - 1), dropped_column
    )
    return array_join(
        transform(kept_positions, lambda pos: get(lines_column, pos)), "\n"
    )
