"""End-to-end CLI tests, from workbook ingestion to email delivery. The addresses are synthetic."""

import pytest

from tests.support import awkward
from tillbook.cli import main
from tillbook.session import configured
from tillbook.sources.database import URL_SETTING, Database

EMAIL_ARGS = ["--sender", "de@example.com", "--recipient", "para@example.com"]


@pytest.fixture
def command(spark, tmp_path, monkeypatch, capsys):
    """Provide a CLI runner that returns (exit code, stdout). Its working directory has one workbook under `in`."""
    monkeypatch.chdir(tmp_path)
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "uno.xlsx").write_bytes(awkward.SIMPLE_WORKBOOK)
    return lambda *arguments: (main(arguments), capsys.readouterr().out)


def test_run_and_deliver(command, tmp_path):
    exit_code, output = command(
        "run", "in", "out", *EMAIL_ARGS, "--at", "2025-04-01 08:00"
    )
    assert (
        exit_code == 0 and "FECHA: 01/04/2025 08:00" in output and "Gs. 300" in output
    )
    assert command("deliver", "out", "--pickup", "mail") == (
        0,
        "1 delivered, 0 failed\n",
    )
    assert command("deliver", "out", "--pickup", "mail") == (
        0,
        "0 delivered, 0 failed\n",
    )
    assert len(list((tmp_path / "mail").iterdir())) == 1


def test_run_fails_on_partial_load(command, tmp_path):
    (tmp_path / "in" / "uno.xlsx").write_bytes(
        awkward.build_shop_workbook([[1, "Ana"]], [[10, "Yerba"]], [])
    )
    exit_code, output = command("run", "in", "out", *EMAIL_ARGS)
    assert exit_code == 1 and output.endswith("CARGA PARCIAL\nNo sales to report.\n")


def test_pipeline_steps_run_individually(command):
    exit_code, output = command("load", "in", "out")
    assert exit_code == 0 and output.endswith(
        "ventas: loaded, 2 rows\nCARGA COMPLETADA\n"
    )
    assert command("check", "out")[0] == 0
    assert (
        "CLIENTE DESTACADO: Eva"
        in command("report", "out", "--first", "2023-02-01", "--csv")[1]
    )
    assert command("report", "out", "--last", "2020-01-01") == (
        0,
        "No sales to report.\n",
    )
    assert command("email", "out", "--monthly", *EMAIL_ARGS)[0] == 0
    assert command("deliver", "out", "--pickup", "mail") == (
        0,
        "2 delivered, 0 failed\n",
    )
    assert command("load", "in", "out", "--mode", "append")[0] == 0
    assert command("check", "out")[0] == 1
    assert [command("compact", "out") for _ in range(2)] == [
        (0, "4 rows rewritten\n"),
        (0, "0 rows rewritten\n"),
    ]


def test_watch_adds_to_existing_store_and_paths_are_not_treated_as_globs(
    command, tmp_path
):
    (tmp_path / "new [1]").mkdir()
    (tmp_path / "new [1]" / "{dos}*.xlsx").write_bytes(
        awkward.build_shop_workbook(sales=[[3, 2, 10, "2023-03-01", 1, 5]])
    )
    assert command("load", "in", "out [a]")[0] == 0
    assert command("watch", "new [1]", "out [a]")[0] == 0
    assert "Total de ventas analizadas: 3" in command("report", "out [a]")[1]
    assert command("load", "new [1]", "out [a]", "--mode", "upsert")[1].endswith(
        "1 rows\nCARGA PARCIAL\n"
    )


def test_report_from_database(spark, command):
    assert command("watch", "in", "out")[0] == 0
    with configured(spark, {URL_SETTING: Database.embedded(spark).url}):
        assert command("publish", "out")[0] == 0
        assert (
            "Total de ventas analizadas: 2"
            in command("report", "elsewhere", "--from-database")[1]
        )


def test_database_run_extract_and_idempotent_named_append(spark, command):
    with configured(spark, {URL_SETTING: Database.embedded(spark).url}):
        assert command("extract", "copy")[0] == 1
        exit_code, output = command("run", "in", "out", "--database", *EMAIL_ARGS)
        assert exit_code == 0 and "Total de ventas analizadas: 2" in output
        assert command("extract", "copy")[0] == 0
        for _ in range(2):
            assert (
                command(
                    "publish", "copy", "--mode", "append", "--load-name", "it's monday"
                )[0]
                == 0
            )
        assert (
            "Total de ventas analizadas: 16"
            in command("report", "out", "--from-database")[1]
        )


def test_runs_predefined_query(command, awkward_dir):
    exit_code, output = command("query", "date_bounds", awkward_dir)
    assert exit_code == 0 and "2021-12-30" in output


@pytest.mark.parametrize(
    "arguments",
    [
        "load absent out",
        "report absent",
        "check absent",
        "query sales_kpis absent",
        "load in out --csv --mode upsert",
    ],
)
def test_command_fails_on_missing_directory_or_unsupported_mode(command, arguments):
    assert command(*arguments.split()) == (1, "")
