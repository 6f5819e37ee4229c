"""Test each named query against its reference SQL, on empty tables, and for plan scalability."""

from concurrent.futures import ThreadPoolExecutor
from functools import partialmethod

import pytest
from pyspark.sql import DataFrameWriter

from roomcast.execution import BROADCAST_BYTES_CONF
from roomcast.operators.ordered import SKEW_THRESHOLD_SETTING
from roomcast.plans import sql
from roomcast.plans.catalog import QUERIES
from roomcast.sources.inputs import INPUT_SCHEMAS
from tests.building import write_tables
from tests.comparing import assert_same_rows, run_sql

STATEMENTS = sql.statements()
QUERIES_WITH_SQL = [name for name in QUERIES if name in STATEMENTS]
REPORT_ROW_COUNTS = {
    "alert_run_summary": 1,
    "data_health_report": 1,
    "evaluate_fleet_models": 2,
    "check_table_schemas": 27,
    "tune_alert_threshold": 34,
}


@pytest.fixture(scope="module")
def empty_data_dir(spark, tmp_path_factory):
    return write_tables(
        spark, tmp_path_factory.mktemp("empty"), dict.fromkeys(INPUT_SCHEMAS, [])
    )


@pytest.fixture(scope="module")
def written_plans():
    """Capture the physical plan of each write, failing on Cartesian or nested loop joins."""
    plans = []

    def check_and_write(writer, write, *args):
        plan = writer._df._jdf.queryExecution().sparkPlan().toString()
        assert "Cartesian" not in plan and "NestedLoop" not in plan
        plans.append(plan)
        write(writer, *args)

    with pytest.MonkeyPatch.context() as patch:
        for write in (DataFrameWriter.parquet, DataFrameWriter.insertInto):
            patch.setattr(
                DataFrameWriter, write.__name__, partialmethod(check_and_write, write)
            )
        yield plans


@pytest.fixture(scope="module")
def run_query(spark, request, written_plans):
    """Provide a function that runs a query and returns its DataFrame and collected rows.

    All selected cases of a parametrized test run concurrently to save time.
    """
    futures = {}

    def execute_query(name, input_dir):
        result_df = QUERIES[name](spark, input_dir)
        return result_df, result_df.toArrow()

    def run(name, input_dir, test_request):
        if (name, input_dir) not in futures:
            cases = [
                item
                for item in request.session.items
                if item.function is test_request.function
            ]
            with ThreadPoolExecutor(4) as pool:
                for query_name in (item.callspec.params["name"] for item in cases):
                    futures[query_name, input_dir] = pool.submit(
                        execute_query, query_name, input_dir
                    )
        return futures[name, input_dir].result()

    return run


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_without_cross_joins_or_python_udfs(
    run_query, data_dir, name, request, capsys
):
    result_df, rows = run_query(name, data_dir, request)
    assert_same_rows(rows, run_sql(STATEMENTS[name], data_dir))
    plan = get_query_plan(result_df, capsys)
    assert not [
        node for node in ("Cartesian", "NestedLoop", "EvalPython") if node in plan
    ]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_data(run_query, odd_data_dir, name, request):
    _, rows = run_query(name, odd_data_dir, request)
    assert_same_rows(rows, run_sql(STATEMENTS[name], odd_data_dir))


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(run_query, empty_data_dir, name, request):
    _, rows = run_query(name, empty_data_dir, request)
    assert rows.num_rows == REPORT_ROW_COUNTS.get(name, 0)


def test_prompt_fields_match_sql(spark, data_dir):
    prompts_df = QUERIES["notification_prompts"](spark, data_dir)
    assert_same_rows(
        prompts_df.drop("prompt"), run_sql(STATEMENTS["prompt_fields"], data_dir)
    )


def test_hourly_view_pushes_down_filter_and_prunes_columns(spark, data_dir, capsys):
    plan = get_query_plan(QUERIES["hourly_enriched"](spark, data_dir), capsys)
    assert "GreaterThanOrEqual(ts," in plan
    assert "struct<device_id:string,ts:timestamp,temp_interior_c:double>" in plan


def test_payloads_are_parsed_once_despite_downstream_filters(spark, data_dir, capsys):
    assert (
        get_query_plan(QUERIES["normalize_payloads"](spark, data_dir), capsys).count(
            "parseJson"
        )
        == 1
    )


@pytest.mark.parametrize(
    "name", ["fleet_recent_history", "serve_user_devices", "recent_notifications"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, name, capsys):
    assert ", Partial" in get_query_plan(QUERIES[name](spark, data_dir), capsys)


@pytest.mark.parametrize(
    "name",
    [
        "prediction_inputs",
        "rise_training_set",
        "serve_latest_prediction",
        "serve_device_history",
    ],
)
def test_joins_match_sql_without_broadcast(spark, data_dir, name, setting, capsys):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting(BROADCAST_BYTES_CONF, "1000")
    result_df = QUERIES[name](spark, data_dir)
    assert "Broadcast" not in get_query_plan(result_df, capsys)
    assert_same_rows(result_df, run_sql(STATEMENTS[name], data_dir))


@pytest.mark.parametrize("name", ["serve_device_history", "serve_latest_prediction"])
def test_as_of_lookups_use_single_window_instead_of_range_join(
    spark, data_dir, name, written_plans, capsys
):
    written_plans.clear()
    QUERIES[name](spark, data_dir).explain()
    plan_lines = "\n".join([*written_plans, capsys.readouterr().out]).splitlines()
    assert sum("Window [" in line for line in plan_lines) == 1
    assert not [line for line in plan_lines if "Join" in line and "created_at" in line]


@pytest.mark.parametrize("name", ["serve_device_history", "serve_latest_prediction"])
def test_as_of_lookups_match_sql_when_skewed_keys_are_split(
    spark, odd_data_dir, name, setting
):
    setting(SKEW_THRESHOLD_SETTING, "20")
    assert_same_rows(
        QUERIES[name](spark, odd_data_dir), run_sql(STATEMENTS[name], odd_data_dir)
    )


@pytest.mark.parametrize("name", ["temperature_training_set", "readings_with_weather"])
def test_join_with_small_weather_table_avoids_shuffle(
    spark, data_dir, name, setting, capsys
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "hashpartitioning" not in get_query_plan(
        QUERIES[name](spark, data_dir), capsys
    )
