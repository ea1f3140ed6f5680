"""Jobs that run the corpus operators on the tables in a data directory.

Input tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, sha2, size, when

from nextbuy.llm import alignment, recipe, warc
from nextbuy.llm.embedding_dedup import find_embedding_duplicates
from nextbuy.llm.fingerprints import fingerprint_documents
from nextbuy.llm.line_dedup import drop_repeated_lines
from nextbuy.llm.mixing import mix_sources
from nextbuy.llm.near_dedup import NearDuplicateConfig, find_near_duplicates
from nextbuy.llm.packing import pack_pieces
from nextbuy.llm.periodic_runs import RunSearchConfig, find_runs, summarize_runs
from nextbuy.llm.secret_scan import find_secrets, summarize_secrets
from nextbuy.llm.substring_dedup import drop_repeated_passages
from nextbuy.llm.token_counts import count_tokens
from nextbuy.llm.tokenizing import tokenize_into_pieces
from nextbuy.llm.toxicity import MAX_EXAMPLES, ToxicityModel
from nextbuy.workspace import resolve_output_folder


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and fingerprint; identical texts share a fingerprint."""
    return fingerprint_documents(recipe.read_documents(spark, data_dir))


def embedding_dedup(
    spark: SparkSession,
    data_dir: str,
    similarity: float = 0.95,
    cell_size: int = 256,
    n_probes: int = 4,
    exact: bool = False,
) -> DataFrame:
    """Cluster embeddings by cosine similarity and mark one per cluster as kept."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return find_embedding_duplicates(
        embeddings, similarity, cell_size, None if exact else n_probes
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Count the tokens in each document using a unigram tokenizer."""
    model_file = tokenizer or recipe.tokenizer_path(recipe.COUNTING_TOKENIZER)
    return count_tokens(recipe.read_documents(spark, data_dir), model_file)


def near_dedup(
    spark: SparkSession, data_dir: str, similarity: float = 0.75
) -> DataFrame:
    """Cluster documents by five-word shingle similarity and mark one per cluster as kept."""
    docs = recipe.read_documents(spark, data_dir)
    return find_near_duplicates(docs, NearDuplicateConfig(similarity))


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    save_model: str | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Score every document for toxicity and flag the 20% held out from training.

    The model is trained on the labels in ``data_dir`` unless ``model_dir`` points to a saved model.
    """
    docs = recipe.read_documents(spark, data_dir)
    if model_dir:
        model = ToxicityModel.load(spark, model_dir)
    else:
        model = recipe.fit_toxicity_model(docs, data_dir, max_examples)
    if save_model:
        model.save(spark, save_model)
    scores = model.score(docs)
    return scores.select(
        "doc_id", recipe.is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = recipe.SOURCE_WEIGHTS,
    total_share: float = recipe.MIX_SHARE,
    max_epochs: int = recipe.MAX_EPOCHS,
) -> DataFrame:
    """Mix the sources by weight and return each document's sampled word count and slots."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    usage = mix_sources(docs, weights, total_share, max_epochs).taken()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "slots"
    )


def sequence_packing(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    sequence_length: int = recipe.SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack documents into sequences and return each piece's placement and token id checksum."""
    docs = recipe.read_documents(spark, data_dir)
    tokenizer_file = tokenizer or recipe.tokenizer_path(recipe.PACKING_TOKENIZER)
    pieces = tokenize_into_pieces(
        docs, tokenizer_file, recipe.END_OF_DOCUMENT, sequence_length
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), sequence_length
    )


LINE_DEDUP_SQL = """
    WITH split AS (
        SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
    ),
    lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS n FROM split),
    keyed AS (
        SELECT *, translate(regexp_replace(line, '^[ \\t-\\r]+|[ \\t-\\r]+$', '', 'g'),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
        FROM lines
    ),
    judged AS (
        SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
        FROM keyed
    )
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (NOT dropped), ''))
               AS kept_sha256
    FROM judged GROUP BY doc_id
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents and return line counts and a hash of each cleaned text."""
    cleaned = drop_repeated_lines(
        recipe.read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.withColumn("kept_sha256", sha2("text", 256)).drop("text")


ARCHIVED_PAGES_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
               sha1(coalesce(html, '')) AS payload_digest,
               max(page_id) OVER (PARTITION BY html) AS last_id
        FROM pages
    )
    SELECT page_id, payload_bytes, payload_digest,
           if(payload_bytes >= 1000 AND page_id < last_id, 'revisit', 'response') AS record_type,
           if(record_type = 'revisit', last_id, NULL) AS refers_to
    FROM payloads
"""


def web_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, read it back and return its payload manifest."""
    archive_dir = resolve_output_folder(spark, output, "archive")
    warc.write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), archive_dir)
    return warc.build_payload_manifest(warc.read_archive(spark, archive_dir))


def substring_dedup(
    spark: SparkSession, data_dir: str, min_bytes: int = 200
) -> DataFrame:
    """Remove long duplicate passages and return removal counts and a hash of each cleaned text."""
    cleaned = drop_repeated_passages(recipe.read_documents(spark, data_dir), min_bytes)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def periodic_runs(
    spark: SparkSession, data_dir: str, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Summarize each document's consecutively repeated word sequences and its most repeated one."""
    docs = recipe.read_documents(spark, data_dir)
    return summarize_runs(find_runs(docs, RunSearchConfig(min_words, min_repeats)))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate passwords, keys, tokens and card numbers in each document."""
    return summarize_secrets(find_secrets(recipe.read_documents(spark, data_dir)))


def aligned_tokens(
    spark: SparkSession, data_dir: str, tokenizers: Sequence[str] | None = None
) -> DataFrame:
    """Return each document's token ids from two tokenizers, with overlaps and alignment groups."""
    return alignment.align_tokens(
        recipe.read_documents(spark, data_dir), *_resolve_tokenizer_paths(tokenizers)
    )


def token_pair_counts(
    spark: SparkSession, data_dir: str, tokenizers: Sequence[str] | None = None
) -> DataFrame:
    """Return the document frequency of each linked pair of token ids from two vocabularies."""
    docs = recipe.read_documents(spark, data_dir)
    return alignment.count_token_pairs(
        alignment.link_tokens(docs, *_resolve_tokenizer_paths(tokenizers))
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizers: Sequence[str] | None = None
) -> DataFrame:
    """Summarize each document's token links between two tokenizers and their corpus frequency."""
    linked = alignment.link_tokens(
        recipe.read_documents(spark, data_dir), *_resolve_tokenizer_paths(tokenizers)
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    link_stats = alignment.with_link_support(
        linked.withColumn("groups_sha256", digest).drop("groups")
    )
    count_columns = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
    return link_stats.select("doc_id", *count_columns, "groups_sha256")


def _resolve_tokenizer_paths(tokenizers: Sequence[str] | None) -> Sequence[str]:
    return tokenizers or list(map(recipe.tokenizer_path, recipe.ALIGNED_TOKENIZERS))
