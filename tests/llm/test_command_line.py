import pytest
from pyspark.errors import AnalysisException

from darkhours.llm.__main__ import JOBS, main
from tests.llm.corpora import make_documents, row_multiset


def test_job_writes_output_and_fails_if_it_exists(spark, tmp_path):
    docs_df = make_documents(spark, [(1, "Under the MIT license."), (2, None)])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    output_path = str(tmp_path / "labelled")
    argv = ["license_labels", str(tmp_path), "--output", output_path]
    main(argv)
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv)
    output_df = spark.read.parquet(output_path).select("doc_id", "labels")
    assert row_multiset(output_df) == row_multiset([(1, "mit"), (2, "")])


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {job.__name__ for job in JOBS} <= set(capsys.readouterr().out.split())
