from contextlib import ExitStack

import pytest

from roomcast.execution import cached, run_concurrently, pin
from roomcast.operators.payloads import normalize_payloads
from roomcast.session import scratch_scope
from roomcast.sources.warehouse import BATCH_READINGS, Warehouse
from tests.building import fail, make_df, payload, values


def test_scope_cleans_up_only_its_own_directories(spark, new_scratch):
    unscoped_df = pin(spark.range(1))
    with scratch_scope():
        outer_df = pin(spark.range(2))
        with scratch_scope():
            pin(spark.range(3))
            assert len(new_scratch()) == 3
        assert len(new_scratch()) == outer_df.count() == 2
    assert len(new_scratch()) == unscoped_df.count() == 1


def test_exit_stack_defers_cleanup_beyond_scope(spark, new_scratch):
    with ExitStack() as exit_stack:
        with scratch_scope(), scratch_scope(exit_stack):
            retained_df = pin(spark.range(2))
        assert retained_df.count() == 2
    assert not new_scratch()


def test_scope_cleans_up_on_exception(spark, new_scratch):
    with pytest.raises(Exception, match="simulated outage"), scratch_scope():
        pin(spark.range(1))
        fail()
    assert not new_scratch()


def test_scratch_warehouse_is_dropped_on_scope_exit(spark, new_scratch):
    with scratch_scope():
        warehouse = Warehouse.scratch(spark)
        assert spark.catalog.tableExists(warehouse[BATCH_READINGS].name)
    assert not spark.catalog.databaseExists(warehouse.database) and not new_scratch()


def test_concurrent_steps_share_scope_and_use_cached_data(spark, new_scratch, capsys):
    def step():
        with cached(spark.range(1)), cached(
            normalize_payloads(pin(raw_df))
        ) as parsed_df:
            parsed_df.select("device_id").explain()

    raw_df = make_df(spark, "payloads", [payload({"device_id": "a", "value": 1})])
    with scratch_scope():
        run_concurrently(spark, [step])
    assert "InMemoryTableScan" in capsys.readouterr().out and not new_scratch()
