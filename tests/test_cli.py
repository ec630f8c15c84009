"""Tests for the command-line interface. The malformed price list is synthetic."""

import json

import pytest

from shelfmark.cli import main
from shelfmark.jobs import discover_jobs
from tests import samples


@pytest.fixture
def feeds(write_file):
    products_path = write_file("p.json", samples.PRODUCT_FEED)
    prices_path = write_file("n.csv", samples.NORTH_LIST)
    return ["--products", products_path, "--prices", prices_path, "North"]


def test_batch_prints_report(warehouse, feeds, capsys):
    assert main(["batch", warehouse.location, *feeds]) == 0
    assert json.loads(capsys.readouterr().out)["price_records_per_distributor"] == [
        ["North", 2]
    ]


def test_jobs_run_on_merged_warehouse(spark, warehouse, feeds, tmp_path):
    assert main(["merge", warehouse.location, *feeds]) == 0
    output = str(tmp_path / "offers")
    options = ["--set", "moment", "2999-01-01", "--output", output]
    assert main(["run", "catalog_as_of", warehouse.location, *options]) == 0
    assert [
        row.title for row in spark.read.parquet(output).filter("in_catalog").collect()
    ] == ["Claw hammer"]


def test_refresh_continues_after_missing_file(warehouse, feeds, tmp_path):
    assert (
        main(
            [
                "refresh",
                warehouse.location,
                "--products",
                str(tmp_path / "missing.json"),
                *feeds,
            ]
        )
        == 1
    )
    audit_rows = warehouse.read("etl_audit_log").orderBy("audit_id").collect()
    assert [row.status for row in audit_rows] == ["ERROR", "SUCCESS", "SUCCESS"]


def test_command_preserves_active_session_config(spark):
    original_conf = spark.conf.getAll
    assert main(["check"]) == 0
    assert spark.conf.getAll == original_conf


def test_rejected_feed_returns_nonzero_exit_code(spark, write_file, capsys):
    assert (
        main(
            ["check", "--prices", write_file("n.csv", samples.HEADER + "a,b"), "North"]
        )
        == 1
    )
    assert "malformed in 1 record" in capsys.readouterr().out


def test_every_job_is_listed_and_documented(capsys):
    assert main(["jobs"]) == 0
    listing = capsys.readouterr().out
    assert all(
        f"{name}(" in listing and job.__doc__ for name, job in discover_jobs().items()
    )
