"""Tests for the streaming fact load, the end-to-end service and the file backfill."""

import logging
import uuid
from dataclasses import replace

import pytest

from tests.builders import (
    DIMENSIONS,
    at,
    make_early_events,
    write_stream_input,
    to_sorted_tuples,
    write_warehouse,
)
from tests.comparison import run_sql
from tests.counters import rows_read
from trunkline.operators.lookups import Lookups
from trunkline.queries import loads, plain_sql
from trunkline.sources.warehouse import read_table

REROUTED_EARLY_EVENTS = make_early_events((600, 34))


@pytest.fixture
def send(tmp_path):
    return lambda *messages, **kwargs: write_stream_input(
        tmp_path / "topic", "cdr_messages", messages, **kwargs
    )


def test_progress_log_reconciles_with_input_and_output_counts(spark, awkward_dir):
    entries = loads.load_progress_log(spark, awkward_dir).orderBy("flush").collect()
    backlog = read_table(spark, awkward_dir, "cdr_messages").count()
    assert [entry.flush for entry in entries] == [0, 1, 2]
    for entry in entries:
        backlog -= entry.rows_read
        assert entry.backlog_messages == backlog
        assert entry.elapsed_seconds > 0 and entry.backlog_seconds > 0
    assert backlog == 0
    expected = run_sql(awkward_dir, plain_sql.load_statements()["enriched_call_facts"])
    assert sum(entry.rows_written for entry in entries) == expected.num_rows
