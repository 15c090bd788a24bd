import pytest

from darkhours import Settings
from darkhours.session import configured, new_scratch_path, configure_session


def test_defaults(spark):
    settings = Settings.from_session(spark)
    assert (settings.major_outage_threshold, settings.alert_threshold) == (5000, 0.70)
    assert not settings.scoring_is_on


def test_session_config_overrides_job_defaults(spark):
    conf = {
        "outage.major_outage_threshold": " 100 ",
        "spark.outage.enable_model_scoring": "TRUE",
    }
    with configured(spark, conf):
        settings = Settings.from_session(
            spark, major_outage_threshold=7, model_uri="models:/a/1"
        )
    assert settings.major_outage_threshold == 100
    assert settings.scoring_is_on
    assert Settings.from_session(spark) == Settings()


def test_scoring_requires_enable_flag_and_model_uri():
    assert not Settings(enable_model_scoring=True).scoring_is_on
    assert not Settings(model_uri="models:/a/1").scoring_is_on


@pytest.mark.parametrize(
    ("name", "text"),
    [("major_outage_threshold", "many"), ("high_risk_threshold", "70")],
)
def test_invalid_value_raises_error_with_setting_name(spark, name, text):
    with configured(spark, {f"outage.{name}": text}), pytest.raises(
        ValueError, match=name
    ):
        Settings.from_session(spark)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "trial")
    second_path = new_scratch_path(spark, "trial")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_configure_session_preserves_existing_tuning(spark):
    key = "spark.sql.files.openCostInBytes"
    with configured(spark, {key: "8m"}):
        configure_session(spark)
        assert spark.conf.get(key) == "8m"
