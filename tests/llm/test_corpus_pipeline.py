from __future__ import annotations

from collections import Counter
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat, lit, raise_error

import corpus_pipeline
from nextbuy.llm import recipe
from nextbuy.sources.folders import ParameterMismatchError
from nextbuy.workspace import stored
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    generate_text,
)
from tests.llm.test_packing import reference_pieces, collect_validated_sequences
from tests.llm.test_toxicity import insulting
from tests.support import assert_rows_equal


def write_labels(folder, labels: dict[int, int]) -> None:
    columns = {
        "doc_id": pa.array(labels, pa.int64()),
        "toxic": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(columns), folder / "labels.parquet")


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    documents = [
        (n, generate_text(n, 80) if n % 5 else insulting(n), f"s{n % 3}")
        for n in range(150)
    ]
    documents += [
        (200 + n, f"{generate_text(200 + n, 30)}\nAll rights reserved", None)
        for n in range(2)
    ]
    documents += [
        (300, apply_random_edits(generate_text(1, 80), 0, 1), "s0"),
        (None, generate_text(400, 2000), "s0"),
    ]
    documents += [
        documents[1],
        *((500 + n, text, "s1") for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    write_labels(tmp_path, {n: int(n % 5 == 0) for n in range(100)})
    docs = make_corpus(spark, documents).withColumn("n_chars", lit(None).cast("bigint"))
    columns, outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stored(stage(spark, docs, str(tmp_path)))
        outputs[name] = docs.collect()

    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()
    }
    assert id_counts["toxicity"] == Counter(
        doc_id for doc_id, *_ in documents
    ) - Counter(range(0, 150, 5))
    assert id_counts["line_dedup"] == id_counts["toxicity"]
    assert [row.doc_id for row in outputs["line_dedup"] if "reserved" in row.text] == [
        200
    ]
    assert all(row.n_chars == len(row.text) for row in outputs["line_dedup"])
    assert id_counts["near_dedup"] == id_counts["line_dedup"] - Counter([1, 300])
    assert set(outputs["source_mix"]) < set(outputs["near_dedup"])
    assert set(id_counts["source_mix"].values()) == {1, 2}
    mixed = [(row.doc_id, row.text) for row in outputs["source_mix"]]
    assert_rows_equal(
        docs.select("doc_id", "piece", "start", "length", "ids"),
        reference_pieces(mixed, 1024),
    )
    assert collect_validated_sequences(outputs["sequence_packing"], 1024)


def test_removes_near_duplicates_after_line_dedup_and_preserves_mix_ratios(
    spark, tmp_path
):
    lines_by_doc = [
        [generate_text(100 * n + i, 30) for i in range(10)] for n in range(240)
    ]
    documents = [
        (n, "\n".join(lines), "aaaaabbc"[n % 8]) for n, lines in enumerate(lines_by_doc)
    ]
    for n, lines in enumerate(lines_by_doc[:40]):
        edited_lines = [
            apply_random_edits(line, n, 1) if i % 4 == 0 else line
            for i, line in enumerate(lines)
        ]
        documents.append((1000 + n, "\n".join(edited_lines), "a"))
    write_labels(tmp_path, {})
    make_corpus(spark, documents).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).drop("ids").toPandas()

    assert set(packed.doc_id) == set(range(240))
    packed["source"] = packed.doc_id.map(
        {doc_id: source for doc_id, _, source in documents}
    )
    for sort_column, tolerance in (("position", 0.04), ("sequence_id", 0.08)):
        for n_pieces in range(len(packed) // 4, len(packed), 25):
            token_counts = (
                packed.nsmallest(n_pieces, sort_column).groupby("source").length.sum()
            )
            assert (
                token_counts / token_counts.sum() - [5 / 8, 2 / 8, 1 / 8]
            ).abs().max() < tolerance


def test_drops_toxic_text_repeated_to_a_million_words(spark, tmp_path):
    documents = [
        (n, generate_text(n, 40) if n % 5 else insulting(n)) for n in range(150)
    ]
    documents += [(200 + n, " ".join([text] * 25_000)) for n, text in documents[:2]]
    write_labels(tmp_path, {n: int(n % 5 == 0) for n in range(100)})
    docs = make_corpus(spark, documents)
    scores = recipe.fit_toxicity_model(docs, str(tmp_path)).score(
        docs.where("doc_id >= 200")
    )
    assert {row.doc_id: row.predicted for row in scores.collect()} == {200: 1, 201: 0}
    filtered = corpus_pipeline.toxicity(spark, docs, str(tmp_path))
    assert_rows_equal(
        filtered.select("doc_id"), [(doc_id,) for doc_id, _ in documents if doc_id % 5]
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_labels(tmp_path, {})
    make_corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    data_dir = str(tmp_path)
    stages_dir = str(tmp_path / "stages")
    started_stages = []
    write_labels(tmp_path, {})
    make_corpus(spark, [(1, "a"), (2, "b")]).write.parquet(
        f"{data_dir}/documents.parquet"
    )

    def run_pipeline(failing_stage: str | None):
        def make_stage(name: str):
            def stage(spark, docs, sf_dir):
                started_stages.append(name)
                suffix = raise_error("stopped") if name == failing_stage else lit(name)
                return docs.withColumn("text", concat("text", suffix))

            return name, stage

        monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, "xyz")))
        return corpus_pipeline.run_resumably(spark, data_dir, stages_dir).select(
            "doc_id", "text"
        )

    with pytest.raises(Exception, match="stopped"):
        run_pipeline("y")
    for _ in range(2):
        assert_rows_equal(run_pipeline(None), [(1, "axyz"), (2, "bxyz")])
        assert started_stages == list("xyyz")

    for name, override in (
        ("MIX_SHARE", 1.2),
        ("PACKING_TOKENIZER", "word_bpe_49k.json"),
    ):
        with mock.patch.object(recipe, name, override), pytest.raises(
            ParameterMismatchError
        ):
            run_pipeline(None)

    make_corpus(spark, [(3, "c")]).write.mode("append").parquet(
        f"{data_dir}/documents.parquet"
    )
    with pytest.raises(ParameterMismatchError, match="documents"):
        run_pipeline(None)
