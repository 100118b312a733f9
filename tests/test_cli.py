import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

import tillroll
from tests.odd_data import ITEM_HEADER
from tests.rows import (
    timestamp_at,
    event,
    events_at,
    make_csv_line,
    collect_second_offsets,
    write_csv,
)
from tillroll.cli import main
from tillroll.frames import create_local_df
from tillroll.schemas import ARRIVAL_SCHEMA, ITEM_UPDATE_SCHEMA


@pytest.fixture
def landing(tmp_path) -> tuple[str, str]:
    write_csv(tmp_path / "events" / "oct.csv", make_csv_line(-1), make_csv_line(-1))
    write_csv(tmp_path / "events" / "nov.csv", make_csv_line(0), make_csv_line(9))
    return str(tmp_path / "events"), write_csv(
        tmp_path / "item.csv", "1,10,a.b,acme", header=ITEM_HEADER
    )


@pytest.fixture
def run(warehouse, capsys):
    """Provide a helper that runs a CLI command in the test session, checks its exit code and returns its report."""

    def run_command(*args: object, exit_code: int = 0):
        assert main(["--database", warehouse.database, *map(str, args)]) == exit_code
        return json.loads(capsys.readouterr().out or "null")

    return run_command


def test_pipeline_stages_run_as_separate_commands(run, landing):
    folder, item_file = landing
    run("deduplicate", exit_code=1)
    assert [report["table_rows"] for report in run("load-folder", folder)] == [2, 2]
    assert run("load-items", item_file)["status"] == "loaded"
    assert run("merge", "oct", "nov")["stored_rows"] == 4
    run("audit", exit_code=1)
    assert run("deduplicate")["rows_removed"] == 2
    assert run("enrich")["audit"]["match_percent"] == "100.00"
    run("audit")


def test_rejected_file_fails_command(run, tmp_path):
    path = write_csv(tmp_path / "oct.csv", "broken on purpose")
    assert run("load-events", path, exit_code=1)["bad_by_reason"] == {"shape": 1}


def test_incremental_commands_update_tables(spark, warehouse, run, landing, tmp_path):
    run("build-from-files", *landing)
    run("build-incremental", "oct", "nov", "--items", "items")
    events_at(spark, 8.5).write.parquet(str(tmp_path / "late"))
    assert run("merge-late", tmp_path / "late") == {"insert": 1, "delete": 1}

    create_local_df(
        spark, [(*event(50), timestamp_at(50))], ARRIVAL_SCHEMA
    ).write.parquet(str(tmp_path / "feed"))
    run("stream-customers", tmp_path / "feed", "--checkpoint", tmp_path / "checkpoint")
    assert collect_second_offsets(
        warehouse.read("customers").filter("brand = 'acme' AND product_id = 1")
    ) == [-1, 8.5, 50]

    run("build-items", "current")
    create_local_df(
        spark, [(2, 20, "c", "other", timestamp_at(0))], ITEM_UPDATE_SCHEMA
    ).write.parquet(str(tmp_path / "edits"))
    assert run("upsert-items", "current", tmp_path / "edits") == {
        "inserted": 1,
        "unchanged": 1,
    }


def test_query_result_can_be_saved_as_table(run, shop_data):
    assert run("query", "category_match_rate", shop_data, "--save-as", "rate") == {
        "table": "rate",
        "rows": 1,
    }


def test_counts_blank_lines_and_unterminated_last_line(run, warehouse, tmp_path):
    (tmp_path / "a.csv").write_text("user_id\n1\n\nbroken on purpose\n\n2")
    (tmp_path / "b.csv").write_text("user_id")
    (tmp_path / "c.csv").touch()
    report = run("count-lines", tmp_path)
    assert [list(file.values())[1:] for file in report["files"]] == [
        [5, 2, 1, 2, False],
        [0, 0, 0, 0, True],
    ]
    assert (list(report["unreadable"]), warehouse.tables()) == (
        [str(tmp_path / "c.csv")],
        [],
    )


def test_tables_persist_across_processes(spark, landing, tmp_path):
    def run_in_subprocess(*commands: list[str]) -> bytes:
        script = f"from tillroll.cli import main; raise SystemExit(any(map(main, {commands!r})))"
        environment = {
            **os.environ,
            "PYTHONPATH": str(Path(tillroll.__file__).parents[1]),
            "PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.sql.shuffle.partitions=2 pyspark-shell",
        }
        return subprocess.check_output(
            [sys.executable, "-c", script], cwd=tmp_path, env=environment, timeout=600
        )

    events_at(spark, 8.5).write.parquet(str(tmp_path / "late"))
    run_in_subprocess(["load-folder", landing[0]], ["build-incremental", "oct", "nov"])
    assert json.loads(run_in_subprocess(["merge-late", "late"])) == {
        "insert": 1,
        "delete": 1,
    }
