import inspect
from pathlib import Path

import pytest

from darkhours.cli import main, discover_jobs
from tests.builders import write_landing_csv, make_stormy_tables
from tests.compare import assert_same_rows, run_reference_sql

pytestmark = pytest.mark.usefixtures("spark")


def test_end_to_end_from_setup_to_county_risk_scores(tmp_path, capsys):
    def run_cli(*args: str) -> str:
        main([*args, "--base-path", str(tmp_path)])
        return capsys.readouterr().out

    landing_dir = f"{tmp_path}/landing"
    assert landing_dir in run_cli("setup")
    readings = make_stormy_tables(counties=2)["outage_readings"]
    write_landing_csv(
        landing_dir,
        "all.csv",
        *(",".join(str(field or "") for field in row[:5]) for row in readings),
    )
    run_cli("refresh")
    assert "gold_county_rankings" in run_cli("tables")
    assert run_cli("superseded") == ""

    run_cli("train", "--learners", "logistic_regression")
    high_risk_query = "SELECT sum(high_risk_flag) FROM gold_county_risk_scores"
    baseline_output = run_cli("sql", high_risk_query)
    run_cli("rescore", "--model-uri", "models:/outage_risk_model/1")
    assert run_cli("sql", high_risk_query) == baseline_output
    run_cli("refresh")
    assert run_cli("sql", high_risk_query) == baseline_output
    model_uris = run_cli(
        "sql", "SELECT DISTINCT model_uri FROM gold_county_risk_scores"
    )
    assert "models:/outage_risk_model/1" in model_uris
    assert "disabled" not in model_uris
    assert "gold_county_risk_scores" in run_cli("superseded")


def test_run_command_writes_job_output(spark, awkward_dir, tmp_path):
    main(
        [
            "run",
            "utility_summary",
            str(awkward_dir),
            "--output",
            str(tmp_path / "result"),
        ]
    )
    output_df = spark.read.parquet(str(tmp_path / "result"))
    assert_same_rows(output_df, run_reference_sql("utility_summary", awkward_dir))


def test_reports_missing_required_options(tmp_path):
    with pytest.raises(SystemExit, match="--base-path"):
        main(["refresh"])
    with pytest.raises(SystemExit, match="--model-uri"):
        main(["rescore", "--base-path", str(tmp_path)])


def test_every_job_is_documented():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name, job in discover_jobs().items():
        assert inspect.getdoc(job)
        assert f"`{name}`" in readme
