"""Production settings and inputs shared by the corpus jobs and the corpus pipeline."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, crc32

from nextbuy.llm.toxicity import MAX_EXAMPLES, ToxicityModel, train_toxicity_model

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2

# Default tokenizer files under TOKENIZER_DIR, used unless a job overrides them.
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
ALIGNED_TOKENIZERS = (PACKING_TOKENIZER, COUNTING_TOKENIZER)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning small inputs to use all cores."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    n_cores = spark.sparkContext.defaultParallelism
    return docs.repartition(n_cores) if docs.rdd.getNumPartitions() <= n_cores else docs


def tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise LookupError(
            f"name a tokenizer file, or set TOKENIZER_DIR to the folder with {name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def settings() -> dict[str, object]:
    """Return this module's settings that affect pipeline output, including the tokenizer digest."""
    tokenizer_bytes = Path(tokenizer_path(PACKING_TOKENIZER)).read_bytes()
    return {
        "max_examples": MAX_EXAMPLES,
        "source_weights": list(SOURCE_WEIGHTS),
        "mix_share": MIX_SHARE,
        "max_epochs": MAX_EPOCHS,
        "sequence_length": SEQUENCE_LENGTH,
        "end_of_document": END_OF_DOCUMENT,
        "tokenizer": hashlib.sha256(tokenizer_bytes).hexdigest(),
    }


def is_held_out() -> Column:
    """Flag the deterministic 20% of documents whose labels are held out for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def fit_toxicity_model(
    docs: DataFrame, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit on the training split of ``labels``; non-toxic labels only inform the class prior."""
    labels = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet").filter(
        ~is_held_out()
    )
    is_toxic = col("toxic") == 1
    [prior] = labels.agg(avg(is_toxic.cast("int"))).first()
    return train_toxicity_model(
        docs, labels.filter(is_toxic), prior or 0.0, max_examples
    )
