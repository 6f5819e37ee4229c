"""Tests comparing the skew-safe operators with plain Python on skewed keys and duplicate rows."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from roomcast.execution import BROADCAST_BYTES_CONF
from roomcast.operators import ordered
from tests.building import make_df, values


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    key_positions = [("busy", n) for n in range(70)] + [
        ("medium", n) for n in range(14)
    ]
    key_positions += [("quiet", n) for n in range(4)] + [("single", 0)]
    distinct_rows = [
        (key, position, rng.choice([None, 1, 2, 3, 4, 5]))
        for key, position in key_positions
    ]
    all_rows = distinct_rows + [distinct_rows[30]] * 40 + rng.sample(distinct_rows, 10)
    rng.shuffle(all_rows)
    return all_rows


@pytest.fixture
def table(spark, rows):
    records = [dict(zip(("key", "place", "value"), row)) for row in rows]
    return make_df(spark, "key STRING, place INT, value INT", records).repartition(5)


def group_by_key(rows):
    return [
        list(group)
        for _, group in groupby(sorted(rows, key=lambda r: r[:2]), lambda r: r[0])
    ]


@pytest.mark.parametrize("offset", [1, 6])
def test_lead(crowding, table, rows, offset):
    result_df = ordered.lead(table, "key", ["place"], F.col("value"), offset, "later")
    expected = [
        (*row, group[index + offset][2] if index + offset < len(group) else None)
        for group in group_by_key(rows)
        for index, row in enumerate(group)
    ]
    assert sorted(values(result_df), key=repr) == sorted(expected, key=repr)


def test_running_count(crowding, table, rows):
    result_df = ordered.add_running_count(
        table, "key", ["place"], F.col("value") > 2, "count"
    )
    expected = [
        (*row, count)
        for group in group_by_key(rows)
        for row, count in zip(
            group, accumulate(int((value or 0) > 2) for *_, value in group)
        )
    ]
    assert sorted(values(result_df), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_all_skewed_keys_are_split_when_key_list_limit_is_exceeded(
    table, setting, monkeypatch, broadcast_bytes
):
    def collect_lead():
        result_df = ordered.lead(table, "key", ["place"], F.col("value"), 2, "later")
        return sorted(values(result_df), key=repr)

    unsplit_result = collect_lead()
    monkeypatch.setattr(ordered, "_MOST_KEYS_LISTED", 1)
    setting(ordered.SKEW_THRESHOLD_SETTING, "13")
    setting(BROADCAST_BYTES_CONF, broadcast_bytes)
    non_skewed_df, _ = ordered.SkewedKeys.among(table.groupBy("key").count()).split(
        table, "key"
    )
    assert set(values(non_skewed_df, "key")) == {"quiet", "single"}
    assert collect_lead() == unsplit_result


@pytest.mark.parametrize("threshold", ["1000", "5"])
def test_top_n_per_key_below_and_above_window_group_limit_threshold(
    table, rows, setting, threshold
):
    setting("spark.sql.optimizer.windowGroupLimitThreshold", threshold)
    expected = [
        (*row, n) for group in group_by_key(rows) for n, row in enumerate(group[:40], 1)
    ]
    assert values(ordered.top_n_per_key(table, ["key"], ["place"], 40)) == expected


def test_max_row_per_key_preserves_nulls_in_the_selected_row(table, rows):
    result_df = ordered.max_row_per_key(
        table, ["key"], ["place"], F.count("*").alias("rows")
    )
    assert values(result_df) == [
        (*group[-1], len(group)) for group in group_by_key(rows)
    ]


def count_places(rows):
    return rows.groupBy("key", "place").count()


def test_reduce_by_key_range(crowding, table, rows, setting):
    setting(ordered.SORT_ROWS_SETTING, "40")
    result_df = ordered.reduce_by_key_range(table, ["key", "place"], count_places)
    groups = groupby(sorted(row[:2] for row in rows))
    assert values(result_df) == [
        (*group_key, len(list(group))) for group_key, group in groups
    ]


def test_reduce_by_key_range_aggregates_and_range_partitions_in_one_shuffle(
    spark, setting, capsys
):
    setting(ordered.SORT_ROWS_SETTING, "100")
    df = spark.range(400).selectExpr("id % 7 AS key", "id % 300 AS place")
    result_df = ordered.reduce_by_key_range(df, ["key", "place"], count_places)
    result_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    partition_ids = [
        row[-1] for row in values(result_df.withColumn("task", F.spark_partition_id()))
    ]
    assert partition_ids == sorted(partition_ids) and set(partition_ids) == {0, 1, 2, 3}


@pytest.mark.parametrize("size", [1000, 4000])
def test_sort_partition_size_stays_bounded_as_input_grows(spark, setting, size):
    setting(ordered.SORT_ROWS_SETTING, "200")
    df = spark.range(size).selectExpr("id DIV 2 AS key", "id AS place")
    result_df = ordered.lead(df, "key", ["place"], F.col("place"), 1, "later")
    partition_counts_df = result_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count("later")
    )
    _, row_counts, lead_counts = zip(*values(partition_counts_df))
    assert sum(row_counts) == 2 * sum(lead_counts) == size and max(row_counts) < 300
