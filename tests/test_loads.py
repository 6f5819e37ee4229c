"""Tests for the audit log of rows written and rejected per load. Invalid payloads are synthetic."""

import pytest

from roomcast.jobs.history import append_readings, compact, purge_devices
from roomcast.jobs.loads import logged_loads, reconcile_loads
from roomcast.operators.payloads import normalize_payloads
from roomcast.sources.warehouse import HISTORY, LOAD_LOG
from tests.building import NOW, at, fail, make_df, make_reading, values

LOAD_COUNT_COLUMNS = "job", "table_name", "days_written", "rows_written", "rows_stored"


@pytest.fixture
def append_one(spark, warehouse):
    return lambda: append_readings(
        make_df(spark, "readings", [make_reading("a", NOW, 20.0)]), warehouse
    )


def test_load_log_write_failure_does_not_fail_the_job(
    warehouse, append_one, monkeypatch, caplog
):
    monkeypatch.setattr(warehouse[LOAD_LOG], "append", fail)
    with logged_loads("unlogged", warehouse):
        append_one()
    assert (
        warehouse[HISTORY].read().count() == 1 and "could not be logged" in caplog.text
    )
