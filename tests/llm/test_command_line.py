import pytest

from duewatch.llm.__main__ import main
from duewatch.llm.corpus import read_corpus
from duewatch.llm.queries import QUERIES
from tests.support import collect_sorted_rows


def test_query_writes_result_to_output_path(spark, sample_dir, tmp_path):
    main(["quality_verdicts", "--data", sample_dir, "--output", f"{tmp_path}/out"])
    documents = read_corpus(spark, sample_dir, "documents")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out"), "doc_id"
    ) == collect_sorted_rows(documents, "doc_id")


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())
