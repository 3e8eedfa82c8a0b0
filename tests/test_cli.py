"""End-to-end CLI tests covering arguments, exit codes and output files."""

from datetime import datetime

import pytest

from civicpress.cli import main, get_named_queries
from civicpress.plans.disclosures.sql import HOLDINGS_FROM_PAGES
from civicpress.plans.restaurants.sql import OPEN_RESTAURANTS
from civicpress.sources.tables import RawTables
from civicpress.streaming.sql import LATEST_CHANGES
from civicpress.streaming.waitlists import LATEST_MOVES as MOVES_TABLE
from tests.support import assert_matches_sql, assert_same_rows, list_data_files

RUN_TIME_ARGS = ["--run-time", "2024-06-30T04:30:00-07:00"]


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(": ")[0] for line in lines] == list(get_named_queries())


def test_unknown_query_exits_with_usage_error(tiny_dir):
    with pytest.raises(SystemExit, match="2"):
        main(["query", "no_such_query", "--data", tiny_dir])


def test_query_saves_results_as_parquet(spark, tiny_dir, tmp_path):
    output_path = str(tmp_path / "saved")
    command = [
        "query",
        "open_restaurants",
        "--data",
        tiny_dir,
        "--save",
        output_path,
        *RUN_TIME_ARGS,
    ]
    assert main(command, spark) == 0
    assert_matches_sql(spark.read.parquet(output_path), OPEN_RESTAURANTS, tiny_dir)


def test_failed_data_tests_return_nonzero_exit_code(spark, awkward_dir, empty_dir):
    long_window_args = ["--first-inspection-window-days", "400", *RUN_TIME_ARGS]
    assert main(["test", "--data", awkward_dir, *long_window_args], spark) == 1
    assert main(["test", "--data", empty_dir, *long_window_args], spark) == 0


def test_build_and_publish_run_as_separate_commands(spark, tiny_dir, workspace, capsys):
    output_args = ["--output", workspace.root.path]
    assert main(["publish", *output_args], spark) == 1
    assert "nothing has been written" in capsys.readouterr().err

    build_command = [
        "weekly",
        "--data",
        tiny_dir,
        "--stop-after",
        "build",
        *output_args,
        *RUN_TIME_ARGS,
    ]
    assert main(build_command, spark) == 0
    assert main(["export-feeds", "--single-file", *output_args], spark) == 0
    assert main(["publish", "city_jobs", *output_args], spark) == 0
    assert len(list_data_files(workspace.feed("open_restaurants"))) == 1
    assert [path.name for path in workspace.root.glob("datasets/*")] == ["city_jobs"]

    assert main(["publish", "open_restaurants", *output_args], spark) == 1
    assert "not a portal dataset: open_restaurants" in capsys.readouterr().err


def test_refresh_jobs_applies_allowlists(spark, tiny_dir, workspace):
    path_args = ["--data", tiny_dir, "--output", workspace.root.path]
    allowlist_args = ["--employment-types", "Temporary Exempt", "--job-classes"]
    assert (
        main(["refresh-jobs", *path_args, *RUN_TIME_ARGS, *allowlist_args], spark) == 0
    )
    published = (
        workspace.dataset("city_jobs").read().select("employment_type", "data_as_of")
    )
    assert_same_rows(
        published.distinct(), [("Temporary Exempt", datetime(2024, 6, 30, 11, 30))]
    )


def test_stream_ingests_inbox_files(spark, tiny_dir, workspace, tmp_path):
    inbox = str(tmp_path / "inbox")
    RawTables(spark, tiny_dir)["waitlist_sheet"].repartition(2).write.parquet(inbox)
    path_args = ["--data", tiny_dir, "--inbox", inbox, "--output", workspace.root.path]
    assert (
        main(["stream", "open_restaurants", *path_args, "--every", "1 hour"], spark)
        == 1
    )
    assert (
        main(["stream", "waitlist_moves", *path_args, "--batch-bytes", "1"], spark) == 0
    )
    assert workspace.keyed_table(*MOVES_TABLE).current().number == 2
    assert_matches_sql(
        workspace.keyed_table(*MOVES_TABLE).read(), LATEST_CHANGES, tiny_dir
    )


def test_commands_publish_custom_mart_and_fetched_disclosures(
    spark, tiny_dir, workspace
):
    workspace.mart("shops").replace(spark.range(3))
    common_args = ["--output", workspace.root.path, "--mart", "shops:feed,portal:id"]
    weekly_command = [
        "weekly",
        "--data",
        tiny_dir,
        "--disclosures-from-pages",
        *RUN_TIME_ARGS,
    ]
    for command in (
        weekly_command,
        ["export-feeds"],
        ["publish", "shops", "--enforce-keys"],
    ):
        assert main([*command, *common_args], spark) == 0
    assert workspace.feed("shops").current().number == 2
    assert workspace.dataset("shops").current().number == 2
    assert workspace.dataset("shops").current().primary_key == "id"
    holdings = workspace.dataset("disclosure_holdings").read_announced()
    assert_matches_sql(holdings, HOLDINGS_FROM_PAGES, tiny_dir)
