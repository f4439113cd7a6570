import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from careloom.llm.tasks import checkpoint_and_clean_shuffles
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_document_table,
    make_documents_df,
    generate_low_quality_text,
    make_edge_case_rows,
    generate_prose,
)

BENCHMARK_ITEM = generate_prose(700, 30)
# Fake credential used only for testing.
SECRET = "correcthorsebattery"

CLEAN_ROWS = [(n, generate_prose(n, 60 + n), "aa", f"s{n % 2}") for n in range(300)]
DUPLICATE_ROW = (400, CLEAN_ROWS[7][1], "aa", "s0")
CONTAMINATED_ROW = (401, f"{generate_prose(701, 90)} {BENCHMARK_ITEM}", "aa", "s0")
ROW_WITH_SECRET = (
    402,
    f"{generate_prose(702, 200)} token: {SECRET} {generate_prose(703, 9)}",
    "aa",
    "s1",
)
LOW_QUALITY_ROWS = [
    (n, generate_low_quality_text(n), "aa", "s0") for n in range(500, 590)
]
ROWS = [
    *CLEAN_ROWS,
    DUPLICATE_ROW,
    CONTAMINATED_ROW,
    ROW_WITH_SECRET,
    *LOW_QUALITY_ROWS,
]


def write_corpus(corpus_dir, rows):
    tables = {
        "documents": make_document_table(rows),
        "labels": pa.table({"doc_id": range(0, 300, 2), "quality": [1] * 150}),
        "benchmark": pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
    }
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def collect_doc_ids(df):
    return {doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")}


def test_each_stage_produces_expected_output(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, ROWS)
    stage_dfs = [make_documents_df(spark, ROWS)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            checkpoint_and_clean_shuffles(stage(spark, stage_dfs[-1], corpus_dir))
        )
    retained_ids = [collect_doc_ids(df) for df in stage_dfs[:5]]
    dropped_ids = [
        before - after
        for before, after in zip(retained_ids, retained_ids[1:], strict=False)
    ]
    assert dropped_ids == [
        {row[0] for row in LOW_QUALITY_ROWS},
        {DUPLICATE_ROW[0]},
        {CONTAMINATED_ROW[0]},
        set(),
    ]
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:5])

    output_rows = collect_sorted_rows(stage_dfs[-1], *DOCUMENT_SCHEMA.names, "copy")
    text_by_id = {row[0]: row[1] for row in output_rows}
    assert text_by_id.pop(ROW_WITH_SECRET[0]) == ROW_WITH_SECRET[1].replace(
        SECRET, "<SECRET>"
    )
    assert all(text == CLEAN_ROWS[doc_id][1] for doc_id, text in text_by_id.items())
    assert sum(row[3] == "s1" for row in output_rows) / len(
        output_rows
    ) == pytest.approx(2 / 3, abs=0.06)
    assert collect_sorted_rows(corpus_pipeline.run(spark, corpus_dir)) == output_rows


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_leaves_retained_edge_case_rows_unchanged(spark, tmp_path, name, stage):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    output_rows = collect_sorted_rows(
        stage(spark, docs_df, write_corpus(tmp_path, [])), *docs_df.columns
    )
    assert set() < set(output_rows) <= set(collect_sorted_rows(docs_df))


def test_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert result_df.columns == [*DOCUMENT_SCHEMA.names, "copy"] and result_df.isEmpty()
