from __future__ import annotations

from hashlib import sha256

from nextbuy.llm import jobs
from nextbuy.llm.line_dedup import drop_repeated_lines
from tests.llm.support import ascii_lower, make_corpus, read_sample_rows
from tests.support import assert_matches_sql, assert_rows_equal


def run_line_dedup(spark, documents, **options):
    result = drop_repeated_lines(make_corpus(spark, documents), **options)
    return result.select("doc_id", "text", "n_lines", "n_dropped")


def test_sample_documents_match_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert_matches_sql(jobs.line_dedup(spark, data_dir), jobs.LINE_DEDUP_SQL, data_dir)


def test_dedup_keys_lowercase_only_ascii_and_require_ten_code_points(
    spark, many_partitions
):
    first = "Shared line\nshared line\nÉÉÉÉÉÉÉÉÉÉ\nééééééééé\n"
    second = "\t SHARED LINE\x0b\r\néééééééééé\nééééééééé\n\xa0shared line\nshared line"
    assert_rows_equal(
        run_line_dedup(
            spark, [(1, first), (2, second), (3, "shared line"), (4, None), (5, "")]
        ),
        [
            (1, first, 5, 0),
            (2, "éééééééééé\nééééééééé\n\xa0shared line", 5, 2),
            (3, "", 1, 1),
            (4, "", 1, 0),
            (5, "", 1, 0),
        ],
    )


def test_rows_with_same_or_null_id_count_as_one_document(spark):
    unique = "only under one id"
    shared = "found in several"
    documents = [
        (2, unique),
        (2, unique),
        (2, f"{shared}\n{unique}"),
        (1, shared),
        (None, shared),
    ]
    assert_rows_equal(
        run_line_dedup(
            spark, [*documents, (None, "no id at all"), (None, "no id at all")]
        ),
        [
            (2, unique, 1, 0),
            (2, unique, 1, 0),
            (2, unique, 2, 1),
            (1, shared, 1, 0),
            (None, "", 1, 1),
        ]
        + [(None, "no id at all", 1, 0)] * 2,
    )


def test_threshold_counts_documents_not_lines(spark):
    in_two_docs = "in two documents"
    in_three_docs = "in three documents"
    documents = [
        (1, f"{in_two_docs}\n{in_two_docs}\n{in_three_docs}"),
        (2, f"{in_two_docs}\n{in_three_docs}"),
        (3, in_three_docs),
    ]
    actual = run_line_dedup(spark, documents, min_documents=3).select(
        "doc_id", "n_dropped"
    )
    assert_rows_equal(actual, [(1, 0), (2, 1), (3, 1)])


def test_long_texts_passthrough_columns_and_empty_input(spark):
    lines = [f"line number {n}" for n in range(100_000)]
    documents = [(1, "\n".join(lines[::2])), (2, "\n".join(lines))]
    row = (
        drop_repeated_lines(make_corpus(spark, documents)).filter("doc_id = 2").first()
    )
    assert (row.text, row.n_dropped) == ("\n".join(lines[1::2]), 50_000)
    assert (row.lines, row.dropped, row.row) == ("lines", "dropped", "row")
    assert run_line_dedup(spark, []).isEmpty()


def test_sample_documents_match_brute_force(spark, data_root):
    first_doc_ids, expected = {}, []
    for doc_id, text in sorted(
        read_sample_rows(f"{data_root}/sf0.001", "documents", "doc_id", "text")
    ):
        lines = [
            (line, ascii_lower(line.strip(" \t\x0b\x0c\r")))
            for line in text.split("\n")
        ]
        retained_lines = [
            line
            for line, key in lines
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        digest = sha256("\n".join(retained_lines).encode()).hexdigest()
        expected.append((doc_id, len(lines), len(lines) - len(retained_lines), digest))
    assert any(row[2] for row in expected)
    assert_rows_equal(jobs.line_dedup(spark, f"{data_root}/sf0.001"), expected)
