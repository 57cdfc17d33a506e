"""All documents, email addresses and benchmark passages in these tests are synthetic."""

import pytest

import corpus_pipeline
from duewatch.llm.corpus import SCHEMAS
from duewatch.sources.tables import from_rows
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows

BENCHMARK_ITEM = generate_text(0, 30)
TEXTS = {
    1: generate_text(1, 200),
    2: generate_text(1, 200),
    3: generate_text(1, 195),
    4: f"{generate_text(4, 200)} {BENCHMARK_ITEM}",
    5: f"{generate_text(5, 200)} jo@example.org",
    6: generate_text(6, 200).upper(),
    7: None,
    8: "",
    9: generate_text(9, 50_000),
    None: generate_text(10, 200),
}


def table(spark, texts):
    rows = [
        (doc_id, text, None, "web" if doc_id == 1 else None, text and len(text) or None)
        for doc_id, text in texts
    ]
    return from_rows(spark, rows, SCHEMAS["documents"])


@pytest.fixture
def data_dir(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    from_rows(spark, [(1, BENCHMARK_ITEM)], SCHEMAS["benchmark"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(spark, data_dir):
    docs = table(spark, [*TEXTS.items(), (1, TEXTS[1])])
    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, with_conflicting_columns(docs), data_dir).write.parquet(
            f"{data_dir}/{name}"
        )
        docs = spark.read.parquet(f"{data_dir}/{name}")
        outputs[name] = collect_sorted_rows(docs, "doc_id", "text")
    assert [doc_id for doc_id, _ in outputs["quality_rules"]] == [
        None,
        1,
        1,
        2,
        3,
        4,
        5,
        9,
    ]
    assert [doc_id for doc_id, _ in outputs["near_duplicates"]] == [None, 1, 4, 5, 9]
    assert outputs["decontamination"] == [
        (doc_id, TEXTS[doc_id]) for doc_id in (None, 1, 5, 9)
    ]
    assert [
        doc_id for doc_id, text in outputs["personal_data"] if text != TEXTS[doc_id]
    ] == [5]
    assert set(outputs["source_mixing"]) <= set(outputs["personal_data"])
    assert collect_sorted_rows(docs, "position") == [(0,), (1,), (2,), (3,)]


def test_handles_empty_corpus(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
