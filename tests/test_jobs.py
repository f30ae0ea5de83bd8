"""Config and end-to-end CLI tests, from synthetic CSV inputs to stored forecasts and reports."""

import csv
import re
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from blockwatt.__main__ import main
from blockwatt.config import Config, ConfigError, load_config
from blockwatt.jobs import JOBS, history, maintenance, reporting
from blockwatt.ml import trees
from blockwatt.schemas import BUILDINGS, METERS, WEATHER
from blockwatt.session import session_settings
from blockwatt.sources import messages as feeds
from blockwatt.sources.datasets import read_table
from blockwatt.sources.feeds import KafkaFeed, to_kafka
from blockwatt.sources.storage import materialize
from blockwatt.streaming.lakehouse import read_stored_records
from blockwatt.workspace import Workspace
from tests.support import (
    at,
    make_building,
    make_observation,
    january_date,
    make_reading,
    rows,
    write_tables,
)

CONFIG_TEMPLATE = """
output = "{folder}/output"
reuse_features = true

[inputs]
meters = "{folder}/meters.csv"
buildings = "{folder}/buildings.csv"
weather = "{folder}/weather.csv"
live_meters = "{folder}/meters.csv"
live_buildings = "{folder}/buildings.csv"

[streaming]
state_partitions = 2

[search]
rounds = [2, 4]
max_depth = [2]
step_size = [0.1]
max_bins = [16]
folds = 2
"""
NUM_DAYS = 5


def write_csv(path: Path, schema, records) -> None:
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(file, schema.names)
        writer.writeheader()
        writer.writerows(records)


@pytest.fixture(scope="module")
def deployment(spark, tmp_path_factory) -> Workspace:
    """Run ingestion, training, serving and reporting once and return the workspace."""
    base_dir = tmp_path_factory.mktemp("deployment")
    building_sizes = {("0", "a"): 2.0, ("0", "b"): 4.0, ("1", "c"): 6.0}
    timestamps = [at(1, hour) for hour in range(24 * NUM_DAYS)]
    buildings = [
        make_building(*ids, latent_s=size) for ids, size in building_sizes.items()
    ]
    readings = [
        make_reading(ids[1], ts, size**3)
        for ids, size in building_sizes.items()
        for ts in timestamps
    ]
    weather = [
        make_observation(site, ts, ts.hour % 7 or None)
        for ts in timestamps[::-1]
        for site in "01"
    ]
    write_csv(base_dir / "buildings.csv", BUILDINGS, buildings)
    write_csv(base_dir / "meters.csv", METERS, readings)
    write_csv(base_dir / "weather.csv", WEATHER, weather)
    config_path = base_dir / "settings.toml"
    config_path.write_text(CONFIG_TEMPLATE.format(folder=base_dir))

    with session_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        main(
            [
                "--config",
                str(config_path),
                "export-weather",
                "publish-weather",
                "train-model",
            ]
        )
        main(
            [
                "--config",
                str(config_path),
                "serving-chain",
                "backfill-forecasts",
                "build-report",
            ]
        )
    return Workspace(spark, load_config(config_path))


def test_backfilled_feed_is_ordered_by_observation_time(deployment):
    messages = feeds.decode_valid_weather(deployment.feed(feeds.WEATHER).read())
    timestamps = [row[1:] for row in rows(messages, "seq", "timestamp", "weather_ts")]
    assert len(timestamps) == 2 * 24 * NUM_DAYS
    assert timestamps == sorted(timestamps)


def test_training_saves_reports(deployment):
    report_names = (
        "model_selection",
        "feature_importance",
        "slot_importance",
        "tuning",
    )
    row_counts = [
        read_table(deployment.path("training", name)).count() for name in report_names
    ]
    assert row_counts == [2, 12, 16, 2]


def test_all_models_beat_baseline_and_tuned_model_is_saved(deployment):
    summary = read_table(deployment.path("training", "summary"))
    better_than_baseline = summary.filter("test_rmsle < baseline_rmsle")
    assert rows(
        better_than_baseline,
        "model",
        "cutoff_date",
        "train_rows",
        "test_rows",
        "is_saved",
    ) == [
        (model, january_date(4), 48, 12, model == "gbt_tuned")
        for model in ("gbt", "gbt_tuned", "random_forest")
    ]


def test_serving_chain_populates_all_five_tables(deployment):
    rows_per_day = [
        read_stored_records(deployment, feed).count() / NUM_DAYS for feed in feeds.FEEDS
    ]
    assert rows_per_day == [48, 8, 12, 12, 2]


def test_streaming_and_batch_forecasts_match_with_saved_model(deployment):
    def collect_daily_totals(site_daily_df):
        complete_days_df = site_daily_df.filter("is_complete_day")
        return dict(rows(complete_days_df, "record_key", "daily_consumption_site"))

    streaming_totals = collect_daily_totals(
        read_stored_records(deployment, feeds.SITE_DAILY)
    )
    assert len(streaming_totals) == 2 * NUM_DAYS
    assert streaming_totals == pytest.approx(
        collect_daily_totals(read_table(deployment.path("backfill", "site_daily")))
    )


def test_report_predictions_match_actuals(deployment):
    comparison = read_table(deployment.path("report", "comparison"))
    predicted, actual = zip(*rows(comparison, "predicted_daily", "real_daily"))
    assert len(actual) == (2 + 3) * NUM_DAYS
    assert predicted == pytest.approx(actual)


def test_restatement_without_weather_corrections_preserves_predictions(deployment):
    def read_predictions():
        records = read_stored_records(deployment, feeds.PREDICTIONS)
        return dict(rows(records, "record_key", "prediction"))

    before = read_predictions()
    assert (
        maintenance.restate_tables(deployment).filter("is_complete_day").count()
        == 2 * NUM_DAYS
    )
    assert read_predictions() == pytest.approx(before)


def test_unroutable_site_ids_are_published_to_kafka_unless_routing_is_strict(
    spark, tmp_path, monkeypatch
):
    published = []

    def fake_publish(self, messages, segment_messages):
        published.extend(to_kafka(messages).collect())
        return len(published)

    monkeypatch.setattr(KafkaFeed, "publish", fake_publish)
    data_dir = write_tables(
        tmp_path, weather=[make_observation(site, at()) for site in ("99", "mast")]
    )
    kafka_settings = {"transport": "kafka", "bootstrap_servers": "broker.example:9092"}
    workspace = Workspace.temporary(spark, data_dir).with_settings(
        "feeds", **kafka_settings
    )
    history.export_weather(workspace)
    history.publish_weather(workspace)
    assert sorted(record.key for record in published) == ["site-99", "site-mast"]
    with pytest.raises(SparkRuntimeException, match="has no feed partition"):
        history.publish_weather(workspace.with_settings("feeds", routing="site_number"))


@pytest.mark.parametrize("absent", ["live_meters", "live_buildings"])
def test_missing_input_file_returns_empty_comparison(deployment, tmp_path, absent):
    workspace = deployment.with_settings(
        "inputs", **{absent: str(tmp_path / "nowhere.csv")}
    )
    assert reporting.build_forecast_report(
        workspace, reporting.load_recent_results(workspace)
    ).isEmpty()


def test_saved_features_are_reused_without_raw_inputs(deployment):
    workspace = deployment.with_settings("inputs", meters=None)
    assert history.load_or_build_features(workspace).count() == 3 * 4 * NUM_DAYS
    with pytest.raises(ConfigError, match="inputs.meters"):
        history.build_features(workspace)


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("", "'output' is required"),
        (
            'output = "x"\n[feeds]\ntick_size = 0',
            "tick_size must be a whole number of at least 1",
        ),
        ('output = "x"\n[feeds]\ntransport = "kafka"', "needs bootstrap_servers"),
        ('output = "x"\n[streaming]\nstart = "now"', "start must be one of"),
        ('output = "x"\n[streaming]\nstrat = "latest"', "unknown settings"),
        ('output = "x"\n[feeds.topics]\nwether = "w"', "unknown settings ['wether']"),
        ('output = "x"\n[search]\nfolds = 1', "folds must be at least 2"),
        ('output = "x"\n[model]\ntrain_fraction = 1.0', "train_fraction must lie in"),
        ('output = "x"\n[model]\nexcluded_buildings = [17]', "must be quoted"),
    ],
)
def test_invalid_config_is_reported_before_spark_starts(
    tmp_path, capsys, text, complaint
):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(SystemExit, match="2"):
        main(["--config", str(tmp_path / "settings.toml"), "publish-weather"])
    assert complaint in capsys.readouterr().err


def test_example_config_matches_defaults():
    example = load_config(Path(__file__).parents[1] / "conf" / "example.toml")
    defaults = Config(example.output)
    for section in ("feeds", "streaming", "tables", "model", "reports"):
        assert getattr(example, section) == getattr(defaults, section)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)
