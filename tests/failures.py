"""Fault injection: fail a job after its data is written but before it is committed."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from formbook.sources.files import Journal


class SimulatedFailure(Exception):
    """Raised to simulate a node failure."""


@contextmanager
def stop_before_commit(table: str, after_commits: int = 0):
    original_append = Journal.append
    commit_counter = count()

    def append_or_fail(journal, record):
        if f"/{table}" in journal.folder and next(commit_counter) >= after_commits:
            raise SimulatedFailure(f"stopped before committing {table}")
        original_append(journal, record)

    with patch.object(Journal, "append", append_or_fail):
        yield
