"""From raw documents to packed training sequences.

The pipeline removes toxic documents, repeated lines and near duplicates, then resamples by source
weight and packs the result. Each stage is materialized as Parquet and read by the next, so losing
an executor only affects the current stage. With ``--stages`` the intermediate tables are retained,
and an interrupted run resumes after its last completed stage.

Every stage returns an empty table for empty input. All stages but the last preserve their input
columns, regardless of name; the last stage drops every input column except ``doc_id``.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR NEW_RESULT_DIR
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, crc32, struct

from nextbuy.llm import recipe
from nextbuy.llm.line_dedup import drop_repeated_lines
from nextbuy.llm.mixing import mix_sources
from nextbuy.llm.near_dedup import drop_near_duplicates
from nextbuy.llm.packing import pack_pieces
from nextbuy.llm.tokenizing import tokenize_into_ordered_pieces
from nextbuy.session import build_session
from nextbuy.sources import folders
from nextbuy.workspace import release, materialize_with_cleanup


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in ``sf_dir`` and drop the documents it flags.

    Other rows are unchanged. Null and empty texts score as clean, and IDs do not affect filtering.
    """
    return recipe.fit_toxicity_model(docs, sf_dir).drop_toxic(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping each only in its first document, and recompute ``n_chars``.

    All rows are preserved, including duplicates. Null text becomes an empty string.
    """
    nested_df = docs.select("doc_id", "text", struct("*").alias("row"))
    cleaned = col("row").withField("text", col("text"))
    cleaned = cleaned.withField("n_chars", char_length("text").cast("bigint"))
    return drop_repeated_lines(nested_df).select(cleaned.alias("row")).select("row.*")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of near duplicates.

    Line deduplication strips most of a near duplicate except its edited lines, so documents are
    also compared on their original text in ``sf_dir``, looked up by ID where available. Texts
    without words never match. Rows with the same ID and text are reduced to one.
    """
    docs_path = f"{sf_dir}/documents.parquet"
    original_df = (
        recipe.read_documents(spark, sf_dir)
        if folders.exists(spark, docs_path)
        else None
    )
    return drop_near_duplicates(docs, earlier=original_df)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to approximate each source's target proportion.

    Rows follow the mixing schedule, so any contiguous range also approximates those proportions.
    A document sampled twice yields two identical rows. Texts without words are never sampled, and
    rows without a source are treated as a separate source.
    """
    mix = mix_sources(docs, recipe.SOURCE_WEIGHTS, recipe.MIX_SHARE, recipe.MAX_EPOCHS)
    return mix.whole_documents()


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and location in a training sequence.

    Both ``position`` and the sequence IDs follow the mixing order. Every row is packed, so a
    repeated document's chunks appear again in other sequences. Null text is treated as empty.
    """
    tokenizer_file = recipe.tokenizer_path(recipe.PACKING_TOKENIZER)
    seq_len = recipe.SEQUENCE_LENGTH
    chunks_df = tokenize_into_ordered_pieces(
        docs, tokenizer_file, recipe.END_OF_DOCUMENT, seq_len
    )
    checksummed_df = chunks_df.withColumn("ids_crc32", crc32("ids"))
    return pack_pieces(checksummed_df, seq_len, position_column="position")


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``.

    Once a stage is materialized, its temporary tables and the previous stage's output are deleted.
    """
    docs = recipe.read_documents(spark, sf_dir)
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs


def run_resumably(spark: SparkSession, sf_dir: str, stages_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage in ``stages_dir`` and reuse completed stages.

    If a stage has to run, all downstream stages run too. Reusing ``stages_dir`` fails if the input
    paths, input sizes, tokenizer or recipe have changed.
    """
    input_paths = {name: f"{sf_dir}/{name}.parquet" for name in ("documents", "labels")}
    input_fingerprints = {
        name: f"{folders.size_in_bytes(spark, path)} bytes at {folders.full_uri(spark, path)}"
        for name, path in input_paths.items()
    }
    folders.pin_folder_parameters(
        spark, stages_dir, input_fingerprints | recipe.settings()
    )

    docs = recipe.read_documents(spark, sf_dir)
    can_reuse = True
    for name, stage in STAGES:
        folder = f"{stages_dir}/{name}"
        table_path = (
            folders.get_latest_complete_version(spark, folder) if can_reuse else None
        )
        if table_path is None:
            table_path = f"{folder}/{folders.next_version_name(spark, folder)}"
            can_reuse = False
            stage(spark, docs, sf_dir).write.parquet(table_path, compression="zstd")
            folders.mark_complete(spark, table_path)
        docs = spark.read.parquet(table_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "result", help="new folder to store the packed pieces in, as Parquet"
    )
    parser.add_argument(
        "--stages", help="folder to keep each stage's table in and to resume from"
    )
    options = parser.parse_args()
    if options.stages:
        packed = run_resumably(build_session(), options.data_dir, options.stages)
    else:
        packed = run(build_session(), options.data_dir)
    packed.write.parquet(options.result)
