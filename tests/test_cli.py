from __future__ import annotations

import pytest

from tidemill.cli import main


@pytest.fixture
def data(data_root) -> list[str]:
    return ["--data", str(data_root / "sf0.001")]


@pytest.fixture
def namespace(store) -> list[str]:
    return ["--namespace", store.name, "--location", store.location]


def test_list_and_run_plans(spark, data, tmp_path, capsys):
    assert main(["plans"]) == 0 and "top_issues" in capsys.readouterr().out
    assert main(["run", "top_issues", *data, "--output", str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0


@pytest.mark.parametrize("command", [["daily-load"], ["backfill", "2031-01-01"]])
def test_load_from_local_directory(store, data, namespace, tmp_path, command):
    (tmp_path / "bucket/raw/2031/01/02").mkdir(parents=True)
    (tmp_path / "bucket/raw/2031/01/02/a.csv").write_text("id\n1\n2\n")
    io_args = [
        "--table",
        "t",
        "--export-root",
        str(tmp_path / "out"),
        "--bucket",
        str(tmp_path / "bucket"),
    ]
    assert main([*command, "2031-01-01", *data, *namespace, *io_args]) == 1
    assert main([*command, "2031-01-02", *data, *namespace, *io_args]) == 0
    assert store.table("t").count() == 2


def test_sync_and_report(store, data, namespace, tmp_path):
    assert (
        main(
            [
                "sync",
                "2024-02-29",
                *data,
                *namespace,
                "--table",
                "t",
                "--export-root",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "report",
                "quarterly",
                *data,
                "--output",
                str(tmp_path),
                "--dates",
                "2024-05-05",
            ]
        )
        == 0
    )
    assert (
        store.table("t").count() > 0
        and (tmp_path / "reports/quarterly/2024/04/01").is_dir()
    )


def test_import_backup_and_restore(store, data, namespace, tmp_path):
    for command in ("import-variables", "import-connections"):
        assert (
            main([command, *data, *namespace, "--environment", "qa", "--revision", "1"])
            == 0
        )
    assert (
        main(
            [
                "backup",
                "variables",
                "connections",
                *namespace,
                "--backups",
                str(tmp_path),
                "--environment",
                "qa",
            ]
        )
        == 0
    )
    original_count = store.table("variables").count()
    store.table("variables").truncate()
    assert (
        main(
            ["restore", *namespace, "--backups", str(tmp_path), "--tables", "variables"]
        )
        == 0
    )
    assert store.table("variables").count() == original_count > 0
