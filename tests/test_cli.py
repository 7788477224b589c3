"""End-to-end CLI tests, from argument parsing to saved output."""

import json

import pytest

from lotledger import read_table
from lotledger.cli import main
from lotledger.plans import billing_sql, streams_sql
from lotledger.streaming.system import EventsToBoardPipeline
from tests.support import assert_same_rows, query_duckdb


def test_lists_queries_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions["exit_bills"].startswith("What each departing vehicle paid")
    assert all(description.endswith(".") for description in descriptions.values())


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["query", "read_table", "--data", "anywhere"])


def test_saves_query_result_as_parquet(spark, small_dir, tmp_path):
    main(["query", "exit_bills", "--data", small_dir, "--save", f"{tmp_path}/bills"])
    expected = query_duckdb(small_dir, billing_sql.EXIT_BILLS).to_pylist()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/bills"), expected)


def test_inspect_respects_message_limit(spark, small_dir, capsys):
    main(
        [
            "inspect",
            "--input",
            f"{small_dir}/result_messages.parquet",
            "--messages",
            "3",
        ]
    )
    rows = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert {row["message_rank"] for row in rows if "message_rank" in row} == {1, 2, 3}


def test_pipeline_runs_end_to_end_from_file_source(
    spark, small_dir, tmp_path, locations
):
    output_dir, checkpoint_dir = locations
    read_table(spark, small_dir, "event_messages").write.parquet(f"{tmp_path}/topic")
    path_args = [
        "--input",
        f"{tmp_path}/topic",
        "--output",
        output_dir,
        "--checkpoint",
        checkpoint_dir,
    ]
    main(["events-to-board", "--data", small_dir, *path_args, "--feed-has-ended"])
    pipeline = EventsToBoardPipeline(
        spark, output_dir, checkpoint_dir, read_table(spark, small_dir, "sites")
    )
    expected = query_duckdb(small_dir, streams_sql.EVENTS_TO_BOARD_JOB).to_pylist()
    assert_same_rows(pipeline.board.statistics.read(), expected)
