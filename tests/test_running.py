"""Tests for the CLI, Spark session defaults and the shared storage directory."""

import json
import os
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.compare import assert_same_rows
from tests.made_up import event, write_lines, write_log
from tillwright import cli, session, storage

pytestmark = pytest.mark.usefixtures("spark")


def test_job_prints_counts_and_saves_tables(spark, tmp_path, capsys):
    feed_path = write_lines(
        tmp_path / "feed.jsonl", [event("e1"), event("e1"), event("x")]
    )
    status = cli.main(
        [
            "--save-tables",
            str(tmp_path / "tables"),
            "validated-revenue",
            feed_path,
            str(tmp_path / "out"),
        ]
    )
    counts = json.loads(capsys.readouterr().out)
    assert (status, counts["total"], counts["valid"]) == (0, 3, 1)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "tables" / "revenue")), [("u1", 10.0)]
    )


def test_failed_quality_check_returns_nonzero_exit_code(tmp_path):
    log_path = write_log(tmp_path / "log.parquet", [event(amount=None)])
    assert cli.main(["publish-normalized", log_path, str(tmp_path / "out")]) == 1


@pytest.mark.parametrize(
    "output", ["feed", "feed/", ".", "feed/csv", "elsewhere/../feed"]
)
def test_rejects_output_path_overlapping_input(tmp_path, capsys, output):
    write_lines(tmp_path / "feed" / "1.jsonl", [event()])
    assert (
        cli.main(["export-csv", f"{tmp_path}/feed", f"{tmp_path}/{output}", "ts"]) == 1
    )
    assert "must not overlap" in capsys.readouterr().err
    assert (tmp_path / "feed" / "1.jsonl").exists()


def test_cli_arguments_are_parsed_to_parameter_types():
    parse = cli.build_parser().parse_args
    export_args = parse(["export-csv", "in", "out", "ts", "note", "--strict"])
    assert (export_args.columns, export_args.strict) == (["ts", "note"], True)
    assert (
        parse(
            ["route-stream", "in", "out", "state", "--every-seconds", "2.5"]
        ).every_seconds
        == 2.5
    )
    assert parse(["forecast-traffic", "in", "2026-03-09T00:00+07:00"]).cutoff.day == 9
    with pytest.raises(SystemExit):
        parse(["forecast-traffic", "in", "2026-03-09"])


def test_session_defaults_do_not_override_caller_config(spark, settings):
    key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    settings({key: "7"})
    time_zone = spark.conf.get("spark.sql.session.timeZone")
    assert session.start_session().conf.get(key) == "7"
    assert spark.conf.get("spark.sql.session.timeZone") == time_zone


def test_spark_submit_args_override_startup_defaults():
    script = "from tillwright.session import start_session; print(start_session().sparkContext.appName)"
    environment = os.environ | {
        "PYSPARK_SUBMIT_ARGS": "--master local[1] --name nightly pyspark-shell"
    }
    output = subprocess.check_output(
        [sys.executable, "-c", script], env=environment, cwd=Path(__file__).parents[1]
    )
    assert output.split()[-1] == b"nightly"


def mock_cluster_session(
    conf: dict[str, str], checkpoint_dirs: list[str]
) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_dir_is_under_configured_checkpoint_dir():
    checkpoint_dirs = []
    spark = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}, checkpoint_dirs
    )
    assert storage.new_scratch_dir(spark, "job").startswith("hdfs:///shared/job-")
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_session_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(mock_cluster_session({}, []))
