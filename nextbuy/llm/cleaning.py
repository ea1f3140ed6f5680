"""Jobs that output a transformed corpus rather than a report.

To chain jobs, write a result as ``documents.parquet`` and use its parent as the next ``data_dir``.
All document columns are preserved, and ``n_chars`` is recomputed when the text changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, struct

from nextbuy.llm import recipe, warc
from nextbuy.llm.line_dedup import drop_repeated_lines
from nextbuy.llm.mixing import mix_sources
from nextbuy.llm.near_dedup import NearDuplicateConfig, drop_near_duplicates
from nextbuy.llm.packing import assemble_sequences, pack_pieces
from nextbuy.llm.periodic_runs import RunSearchConfig, collapse_runs
from nextbuy.llm.secret_scan import mask_secrets
from nextbuy.llm.substring_dedup import strip_repeated_passages
from nextbuy.llm.tokenizing import tokenize_into_ordered_pieces
from nextbuy.llm.toxicity import MAX_EXAMPLES, ToxicityModel


def remove_toxic(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Filter out toxic documents using a saved model or one trained on the labels."""
    docs = recipe.read_documents(spark, data_dir)
    if model_dir:
        return ToxicityModel.load(spark, model_dir).drop_toxic(docs)
    return recipe.fit_toxicity_model(docs, data_dir, max_examples).drop_toxic(docs)


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents, keeping each duplicate line only in the first that contains it."""
    docs = recipe.read_documents(spark, data_dir)
    deduplicated = drop_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    updated_docs = deduplicated.select(
        col("row").withField("text", col("text")).alias("row")
    )
    return _with_char_count(updated_docs.select("row.*"))


def remove_repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 200
) -> DataFrame:
    """Return all documents with every occurrence of long duplicate passages removed."""
    return _with_char_count(
        strip_repeated_passages(recipe.read_documents(spark, data_dir), min_bytes)
    )


def remove_periodic_runs(
    spark: SparkSession, data_dir: str, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Return all documents with consecutive repeats of a word sequence collapsed to one copy."""
    docs = recipe.read_documents(spark, data_dir)
    return _with_char_count(
        collapse_runs(docs, RunSearchConfig(min_words, min_repeats))
    )


def remove_secrets(
    spark: SparkSession, data_dir: str, mask: str = "[SECRET]"
) -> DataFrame:
    """Return all documents with passwords, keys, tokens and card numbers masked."""
    return _with_char_count(mask_secrets(recipe.read_documents(spark, data_dir), mask))


def remove_near_duplicates(
    spark: SparkSession, data_dir: str, similarity: float = 0.75
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, plus all unclustered documents."""
    docs = recipe.read_documents(spark, data_dir)
    return drop_near_duplicates(docs, NearDuplicateConfig(similarity))


def mixed_documents(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = recipe.SOURCE_WEIGHTS,
    total_share: float = recipe.MIX_SHARE,
    max_epochs: int = recipe.MAX_EPOCHS,
) -> DataFrame:
    """Return a weighted mix of the sources in read order, with each copy's slot and epoch."""
    docs = recipe.read_documents(spark, data_dir)
    return mix_sources(docs, weights, total_share, max_epochs).whole_documents(
        with_slots=True
    )


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    sequence_length: int = recipe.SEQUENCE_LENGTH,
) -> DataFrame:
    """Return one row per packed sequence, with its token ids and each document piece's offset.

    Sequence ids follow the input document order, such as the order produced by source mixing.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer_file = tokenizer or recipe.tokenizer_path(recipe.PACKING_TOKENIZER)
    pieces = tokenize_into_ordered_pieces(
        docs, tokenizer_file, recipe.END_OF_DOCUMENT, sequence_length
    )
    return assemble_sequences(
        pack_pieces(pieces, sequence_length, position_column="position")
    )


def restored_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the pages from the WARC archive in ``data_dir``."""
    return warc.restore_pages(warc.read_archive(spark, data_dir))


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", char_length("text").cast("bigint"))
