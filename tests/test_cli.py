from __future__ import annotations

import shutil

import pytest

from pantrylens import cli, plain_sql
from pantrylens.catalog import jobs
from pantrylens.plans.operations.named_tables import register_external_table
from tests.support import assert_matches_sql


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_applies_parameters_and_does_not_overwrite_output(
    spark, sample, tmp_path, capsys
):
    command = [
        "run",
        "report_urgent_top_parts",
        "--input",
        sample,
        "--output",
        str(tmp_path),
    ]
    cli.main([*command, "--set", "limit=7", "--set", "segment=building"])
    assert spark.read.parquet(str(tmp_path / "report_urgent_top_parts")).count() == 7
    with pytest.raises(SystemExit):
        cli.main(command)
    assert "never overwritten" in capsys.readouterr().err


def test_run_rejects_unknown_parameter(sample, capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "split_visits", "--input", sample, "--set", "minutes=5"])
    assert "pause_seconds" in capsys.readouterr().err


def test_refresh_applies_loads_from_folder(sample, tmp_path, capsys):
    (tmp_path / "loads").mkdir()
    shutil.copy(
        f"{sample}/website_activity.parquet", tmp_path / "loads" / "first.parquet"
    )
    cli.main(
        [
            "refresh",
            "--loads",
            str(tmp_path / "loads"),
            "--output",
            str(tmp_path / "report"),
        ]
    )
    assert "2024-03-31" in capsys.readouterr().out


def test_run_fails_on_missing_column(spark, tmp_path, capsys):
    spark.range(1).toDF("customer_id").write.parquet(
        str(tmp_path / "customer_data.parquet")
    )
    with pytest.raises(SystemExit):
        cli.main(["run", "trimmed_emails", "--input", str(tmp_path)])
    assert "customer_data.email is missing" in capsys.readouterr().err


def test_run_accepts_catalog_tables_as_input(spark, sample, tmp_path):
    for name, table in {
        "customer": "customer",
        "sales.orders": "orders",
        "sales.lines": "lineitem",
    }.items():
        register_external_table(spark, name, f"{sample}/{table}.parquet")
    job = "report_urgent_top_parts"
    cli.main(
        [
            "run",
            job,
            "--tables",
            "sales.orders",
            "lineitem=sales.lines",
            "--output",
            str(tmp_path),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / job)), sample, plain_sql.build_statement(job)
    )
