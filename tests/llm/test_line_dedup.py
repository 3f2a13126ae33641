from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sessionlift.llm.line_dedup import dedup_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    as_spans,
    collect_and_check_passthrough,
    make_near_duplicates,
    make_documents_df,
    in_corpus_order,
    make_long_text,
    physical_plan,
    words,
)


def brute_force_deduplicate_lines(documents, window):
    seen, results = set(), {}
    for doc_id, text in documents:
        lines = [] if text is None else text.split("\n")
        non_blank_indices, removed_indices = [
            i for i, line in enumerate(lines) if words(line)
        ], set()
        for window_indices in zip(
            *(non_blank_indices[offset:] for offset in range(window))
        ):
            content = tuple(lines[i] for i in window_indices)
            removed_indices.update(window_indices if content in seen else ())
            seen.add(content)
        kept_text = (
            None
            if text is None
            else "\n".join(
                line for i, line in enumerate(lines) if i not in removed_indices
            )
        )
        results[doc_id, text] = (
            len(lines),
            len(removed_indices),
            as_spans(removed_indices),
            kept_text,
        )
    return results


@pytest.mark.parametrize("window", [1, 3])
def test_removes_duplicate_windows_after_first_occurrence(spark, window):
    blank_line_rows = [(2000, "a\n\nb\nc\n\nd"), (2001, "x\na\nb\n \nc\nd\ny")]
    long_rows = [
        (2002, make_long_text(30_000, "\n")),
        (2003, make_long_text(40_000, "\n")),
    ]
    rows = make_near_duplicates(1, 60) + EDGE_CASE_ROWS + blank_line_rows + long_rows
    docs_df = make_documents_df(spark, rows)
    expected = brute_force_deduplicate_lines(in_corpus_order(docs_df), window)
    results = collect_and_check_passthrough(dedup_lines(docs_df, window))
    assert len(results) == len(rows)
    for row in results:
        actual = (
            row["n_lines"],
            row["n_removed"],
            row["removed_spans"],
            row["kept_text"],
        )
        assert actual == expected[row["doc_id"], row["text"]]


def test_overwrites_input_column_that_collides_with_output(spark):
    result_df = dedup_lines(
        make_documents_df(spark, [(1, "a")]).withColumn("N_Lines", F.lit("old"))
    )
    assert result_df.select("n_lines").first()[0] == 1


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    assert dedup_lines(make_documents_df(spark, [])).collect() == []
    plan = physical_plan(dedup_lines(make_documents_df(spark, EDGE_CASE_ROWS)))
    assert "Python" not in plan and "Arrow" not in plan
