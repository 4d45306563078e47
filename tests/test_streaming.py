"""Test that streaming jobs match batch results across micro-batches, failures and restarts."""

import time
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from formbook.queries import folder
from formbook.streaming import feed, sheets
from tests.compare import assert_same_rows, read_rows
from tests.failures import stop_before_commit
from tests.made_up import (
    make_message,
    make_simple_sheet_text,
    write_raw_files,
    write_table,
)


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def interrupted(awkward_dir, inbox):
    """Run a job on no files, a third of a table, the rest with an injected failure, then restart it."""

    def run(job, table: str, failure):
        rows = read_rows(awkward_dir, table)
        assert job().isEmpty() or table == folder.FEED
        write_table(inbox / "0.parquet", rows[::3], table)
        job()
        for part in (1, 2):
            write_table(inbox / f"{part}.parquet", rows[part::3], table)
        with failure:
            job()
        return job()

    return run


@contextmanager
def stopped_in(table: str):
    with stop_before_commit(table), pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        yield


@contextmanager
def last_batch_unconfirmed(output):
    """Simulate a crash after the last batch is written but before it reaches the commit log."""
    yield
    for commits_dir in output.glob("checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink()


def test_deleting_last_result_empties_standings(spark, inbox, output):
    steps = [
        (make_message(1, 7, 2025, "Open", 10.0, minute=5), [(1, 7, 1, 10.0, 10.0, 1)]),
        (make_message(2, 7, 2025, "Open", None, minute=9, kind="delete"), []),
        (make_message(3, 7, 2025, "Open", 30.0, minute=6), []),
    ]
    for message, expected in steps:
        write_table(inbox / f"{message['message_id']}.parquet", [message], folder.FEED)
        assert_same_rows(
            feed.follow_standings(spark, str(inbox), str(output)), expected
        )


def test_hidden_and_empty_sheets_are_processed_exactly_once(spark, inbox, output):
    first_batch = [
        ("_x 2024.csv", make_simple_sheet_text({"1": 5})),
        ("empty 2023.csv", ""),
    ]
    for batch in (first_batch, [(".y 2024.csv", make_simple_sheet_text({"2": 6}))], []):
        write_raw_files(inbox, batch)
        results_df = sheets.follow_sheets(spark, str(inbox), str(output))
    assert_same_rows(
        results_df.select("player_id", "points_earned"), [("1", 5.0), ("2", 6.0)]
    )
    rejected_df = spark.read.parquet(f"{output}/rejected_sheets")
    assert_same_rows(
        rejected_df.select("file_name", "verdict"), [("empty 2023.csv", "too_short")]
    )
