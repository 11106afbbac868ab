"""Tests for settings, connectors and the CLI."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from eventpulse.cli import main
from eventpulse.jobs import JOBS, STREAMS
from eventpulse.session import LOCAL_DISK_CONF, materialize, get_shared_folder
from eventpulse.settings import Settings
from eventpulse.sources.brokers import changes_from_records, records_from_kafka
from eventpulse.sources.tables import ALERTS
from tests.support import utc_time, error, order, records, rows

EXAMPLE_SETTINGS_PATH = Path(__file__).parent.parent / "settings.example.toml"


def test_example_settings_configure_kafka_and_iceberg(spark):
    settings = Settings.load(EXAMPLE_SETTINGS_PATH)
    broker = settings.open_broker(spark)
    options = broker.read_options("orders_topic", broker.start)
    assert options["subscribe"] == "orders_topic"
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "latest",
        "false",
    )
    assert "maxOffsetsPerTrigger" in options

    conf = settings.spark_conf(environment={})
    assert conf["spark.sql.catalog.lake"] == "org.apache.iceberg.spark.SparkCatalog"
    assert conf["spark.sql.catalog.lake.warehouse"] == settings.warehouse
    assert conf["spark.sql.catalog.lake.type"] == "rest"
    assert conf["spark.checkpoint.dir"] == "s3a://example-bucket/scratch"
    statement = settings.open_warehouse(spark).create_statement(ALERTS)
    assert statement.startswith(
        "CREATE TABLE IF NOT EXISTS lake.shop.alerts (`alert_id` STRING"
    )
    assert "USING iceberg" in statement and "'format-version' = '2'" in statement


def test_credentials_come_only_from_the_environment():
    settings = Settings(storage_endpoint="https://objects.example.com")
    assert not any(key.endswith(".key") for key in settings.spark_conf(environment={}))
    # Dummy credentials for this test.
    conf = settings.spark_conf(
        {"AWS_ACCESS_KEY_ID": "who", "AWS_SECRET_ACCESS_KEY": "made-up"}
    )
    assert conf["spark.hadoop.fs.s3a.access.key"] == "who"
    assert conf["spark.hadoop.fs.s3a.secret.key"] == "made-up"
    assert conf["spark.hadoop.fs.s3a.endpoint"] == "https://objects.example.com"


@pytest.mark.parametrize(
    "text",
    [
        'warehose = "x"',
        'start = "middle"',
        'catalog = "x"',
        'kafka_servers = "x"\ntopic_folder = "y"',
    ],
)
def test_invalid_settings_are_rejected(tmp_path, text):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(ValueError):
        Settings.load(tmp_path / "settings.toml")


def test_kafka_rows_are_parsed_into_records_and_changes(spark):
    change = {
        "change_seq": 5,
        "order_id": "é",
        "op": "c",
        "changed_at": "2025-03-10T01:00:00.250",
    }
    value = json.dumps({**change, "row_after": {"quantity": 2}}, ensure_ascii=False)
    kafka_df = spark.createDataFrame(
        [(value.encode(), 3, 17, utc_time("01:00")), (None, 3, 18, utc_time("01:00"))],
        "value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP",
    )
    records_df = records_from_kafka(kafka_df)
    assert rows(records_df) == [
        (17, 3, utc_time("01:00"), value),
        (18, 3, utc_time("01:00"), None),
    ]
    changes_df = changes_from_records(records_df)
    assert rows(changes_df, "order_id", "changed_at", "row_after.quantity") == [
        ("é", utc_time("01:00:00.250"), 2)
    ]


def test_materialize_writes_to_shared_folder(spark):
    [file] = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file


def test_cli_job_cleans_up_only_its_own_intermediate_files(spark, awkward):
    existing_df = materialize(spark.range(3))
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"), "eventpulse")
    paths_before = set(scratch_dir.iterdir())
    assert main(["run", "order_status_history", "--data", awkward]) == 0
    assert set(scratch_dir.iterdir()) == paths_before
    assert existing_df.count() == 3


def test_local_disk_checkpoint_config_is_opt_in():
    assert Settings().spark_conf(environment={}) == {}
    assert Settings(local_disk=True).spark_conf(environment={}) == LOCAL_DISK_CONF


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_cli_lists_all_jobs_and_streams(capsys):
    assert main(["list"]) == 0
    listed_names = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert listed_names >= JOBS.keys() | STREAMS.keys()


@pytest.mark.parametrize(
    "argv",
    [
        ["run", "nothing"],
        ["run", "kpi_orders", "then=2025-01-01"],
        ["run", "order_status_history", "--days", "2025-03-10", "2025-03-10"],
        ["stream"],
        ["dashboard"],
    ],
)
def test_usage_errors_exit_with_status_two(spark, argv):
    assert main(argv) == 2


@pytest.mark.parametrize("job", ["kpi_orders", "orders_ingest"])
def test_missing_data_folder_is_usage_error(spark, tmp_path, job):
    assert main(["run", job, "--data", str(tmp_path / "mistyped")]) == 2


@pytest.mark.parametrize(
    "job", ["error_budget_burn budget=0", "overdue_orders percent=150"]
)
def test_out_of_range_parameter_is_usage_error(spark, empty, job):
    assert main(["run", *job.split(), "--data", empty]) == 2


def test_cli_publish_stream_and_report_end_to_end(spark, folder, tmp_path, capsys):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        f'warehouse = "{tmp_path}/my tables"\ntopic_folder = "{tmp_path}/topics"'
    )

    def run_cli(*argv):
        assert main(["--settings", str(settings_path), *argv]) == 0
        return capsys.readouterr().out

    folder.add(
        "order_events",
        [order(utc_time("11:56"), price=1234.5), order(utc_time("12:00"))],
    )
    folder.add("error_events", [error(utc_time("11:58"))])
    run_cli("publish", "--data", folder.path)
    run_cli("stream", "--once", *STREAMS)

    output = run_cli("dashboard", "--now", "2025-03-10T12:00")
    assert "$1,234.50" in output and "Fatal error in service: till - down" in output
    assert (
        "2025-03-10 12:00:00 UTC" in output and "Active Users (5min window)" in output
    )
    assert (
        "Raw Sum: NULL | Latest Win End: N/A | Threshold: >2025-03-10 11:55:00"
        in output
    )
    assert "net_revenue_hours" in run_cli("run", "stream_progress_report")
    run_cli(
        "run",
        "kpi_revenue",
        "now=2025-03-10T13:00+01:00",
        "--output",
        str(tmp_path / "tile"),
    )
    [tile] = records(spark.read.parquet(str(tmp_path / "tile")))
    assert tile["revenue_text"] == "$2,469.00"
    assert "ORD-1" in run_cli(
        "run", "latest_orders", "--days", "2025-03-10", "2025-03-10"
    )
    assert "ORD-1" not in run_cli(
        "run", "latest_orders", "--days", "2025-03-01", "2025-03-09"
    )
    assert "$0.00" in run_cli("run", "kpi_revenue")
    assert main(["--settings", str(settings_path), "run", "error_signatures"]) == 2
    assert "1234.5" in run_cli(
        "run", "order_windows_backfill", "day=2025-03-10", "--into", "rebuilt"
    )
