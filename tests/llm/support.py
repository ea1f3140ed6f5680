"""Small edge-case corpora and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Column names that the operators use internally.
_CLASHING_COLUMNS = """row node root group tile start end offset length bytes spans score size lines dropped
    position n_lines document identity repeat row_hash component_id kept fingerprint block"""

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "Ünï çödé 漢字 🙂  end",
    "nul\x00in it",
    "a\n\nb\n",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` random words, determined by ``seed``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in _CLASHING_COLUMNS.split() if name not in df.columns
    ]
    return df.withColumns({name: lit(name) for name in extra_columns})


def make_corpus(spark, rows: Iterable[tuple]) -> DataFrame:
    """Build a corpus from (doc_id, text[, source]) rows, adding columns with clashing names."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table))


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def min_component_ids(ids: list, edges: Iterable[tuple[int, int]]) -> list:
    """Return the minimum non-null ID in each node's connected component; edges index ``ids``."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
