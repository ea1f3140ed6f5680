from __future__ import annotations

import numpy as np
import pyarrow as pa

from nextbuy.llm import cleaning, warc
from nextbuy.llm.__main__ import COMMAND_LINE
from nextbuy.llm.substring_dedup import strip_repeated_passages
from nextbuy.llm.toxicity import CueVocabulary, ToxicityModel, _terms
from tests.llm.support import make_corpus, apply_random_edits, generate_text
from tests.llm.test_packing import reference_pieces
from tests.support import assert_rows_equal


def test_cleaning_jobs_chain_end_to_end(spark, tmp_path):
    first, second, third, passage = (generate_text(seed, 60) for seed in range(4))
    # "zorgle" is a placeholder for a toxic term.
    texts = [
        first,
        apply_random_edits(first, 0, 1),
        f"{second}<{passage}>",
        f"[{passage}]{third}\n{first}",
    ]
    documents = [(i, text, "web") for i, text in enumerate([*texts, "zorgle"])]
    make_corpus(spark, documents).write.parquet(f"{tmp_path}/0/documents.parquet")
    vocabulary = CueVocabulary(_terms(pa.array(["zorgle"]))[1][:1])
    ToxicityModel(vocabulary, np.array([-2, 0, 9], np.float32)).save(
        spark, f"{tmp_path}/model"
    )

    steps = [
        ["remove_toxic", "--model-dir", f"{tmp_path}/model"],
        ["remove_repeated_lines"],
        ["remove_near_duplicates"],
        ["remove_repeated_passages"],
        ["mixed_documents", "--total-share", "2"],
    ]
    for i, step in enumerate(steps):
        output_path = f"{tmp_path}/{i + 1}/documents.parquet"
        COMMAND_LINE.main(
            [*step, f"{tmp_path}/{i}", "--result", output_path, "--show", "0"]
        )

    expected = [(0, first), (2, f"{second}<>"), (3, f"[]{third}")] * 2
    actual = spark.read.parquet(output_path).select(
        "doc_id", "text", "n_chars", "n_lines", "row"
    )
    assert_rows_equal(
        actual,
        [(doc_id, text, len(text), "n_lines", "row") for doc_id, text in expected],
    )
    sequences = cleaning.training_sequences(
        spark, f"{tmp_path}/5", None, 4096
    ).collect()
    token_ids = {piece[0]: piece[-1] for piece in reference_pieces(expected, 4096)}
    assert [sorted(sequence.doc_ids) for sequence in sequences] == [[0, 2, 3]] * 2
    assert all(
        sequence.ids == b"".join(map(token_ids.get, sequence.doc_ids))
        for sequence in sequences
    )


def test_removes_whole_multibyte_character_at_repeated_passage_boundary(spark):
    # In UTF-8, "é" and "ĩ" share their last byte, and "ä" and "ö" share their first byte.
    documents = [
        (1, "aé shared passage äb"),
        (None, "cĩ shared passage öd"),
        (3, None),
        (4, "é"),
    ]
    cleaned_df = strip_repeated_passages(make_corpus(spark, documents), min_bytes=10)
    assert cleaned_df.columns == make_corpus(spark, []).columns
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"),
        [(1, "ab"), (None, "cd"), (3, ""), (4, "é")],
    )


def test_revisit_records_are_restored_with_original_response_html(spark, tmp_path):
    duplicate_pages = [
        (n, f"https://example.org/{n}", generate_text(0, 300))
        for n in (1, 2, 2, 3, 3, None)
    ]
    pages = [*duplicate_pages, (4, None, "<p>é</p>"), (5, None, "")]
    pages_df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archive(pages_df, str(tmp_path))
    assert_rows_equal(cleaning.restored_pages(spark, str(tmp_path)), pages)
