import shutil
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roomcast.execution import BROADCAST_BYTES_CONF
from roomcast.jobs.history import compact, list_data_files
from roomcast.session import CHECKPOINT_SETTING, create_scratch_folder
from roomcast.sources.bucketed_table import BUCKETS_SETTING
from roomcast.sources.day_table import Batch
from roomcast.sources.storage import Folder
from roomcast.sources.table import ConcurrentWriteError, TableSpec
from roomcast.sources.warehouse import Warehouse
from tests.building import at, fail, make_df, values

UNPARTITIONED_SPEC = TableSpec(
    "notes", "name STRING NOT NULL, ts TIMESTAMP NOT NULL, score INT"
)
PARTITIONED_SPEC = replace(UNPARTITIONED_SPEC, day_of="ts", sort_by=("name",))
BUCKETED_SPEC = replace(UNPARTITIONED_SPEC, bucket_by="name")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "ana's hourly notes")


@pytest.fixture
def table(warehouse):
    return warehouse[PARTITIONED_SPEC]


@pytest.fixture
def elsewhere(spark, warehouse):
    """Return a factory that opens a table in a new database, simulating a separate catalog."""
    db_names = (f"{warehouse.database}_{i}" for i in count())
    return lambda spec: Warehouse(spark, warehouse.root, next(db_names))[spec]


@pytest.fixture
def notes(spark):
    def build_df(*rows):
        records = [
            {"name": name, "ts": at(days=day), "score": score}
            for name, day, score in rows
        ]
        return make_df(spark, "name STRING, ts TIMESTAMP, score INT", records)

    return build_df


def test_new_table_is_empty_with_declared_columns(table):
    assert table.read().columns == ["name", "ts", "score", "event_date"]
    assert table.read().count() == 0


def test_reopen_preserves_rows_and_rejects_schema_or_location_mismatch(
    warehouse, table, notes
):
    table.append(notes(("a", 0, 1)))
    assert values(
        Warehouse(table.spark, warehouse.root)[PARTITIONED_SPEC].read(), "name"
    ) == ["a"]
    with pytest.raises(ValueError, match="declares"):
        Warehouse(table.spark, warehouse.root)[
            replace(PARTITIONED_SPEC, columns="ts TIMESTAMP")
        ]
    with pytest.raises(ValueError, match="declares"):
        Warehouse(table.spark, f"{warehouse.root}/other", warehouse.database)[
            PARTITIONED_SPEC
        ]


def test_invalid_write_leaves_table_unchanged(table, notes):
    with pytest.raises(Exception, match="notes.name is required"):
        table.append(notes(("a", 0, 1), (None, 0, 2)))
    with pytest.raises(ValueError, match="points"):
        table.append(notes(("a", 0, 1)).withColumnRenamed("score", "points"))
    assert table.read().count() == 0


def test_batch_append_is_idempotent_per_writer(table, notes):
    first_load = table.append(notes(("a", 0, 1)), Batch("left", 0))
    assert table.append(notes(("a", 0, 1)), Batch("left", 0)) == first_load._replace(
        rows=0
    )
    table.append(notes(("again", 0, 1)), Batch("left", 0), key=["score"])
    table.append(notes(("a", 0, 1), ("b", 0, 1)), Batch("right", 0))
    assert values(table.read(), "name") == ["a", "a", "b"]


def test_retry_after_partial_write_appends_only_missing_rows(table, notes):
    rows = [("a", 0, None)] * 3 + [("b", -1, 2)]
    table.append(notes(rows[0]), Batch("stream", 5))
    retry_load = table.append(notes(*rows[:2]), Batch("stream", 5))
    assert retry_load.rows == 1 and table.read_loads(retry_load).count() == 2
    assert [table.append_missing(notes(*rows), ["name"]).rows for _ in range(2)] == [
        2,
        0,
    ]
    assert values(table.read(), "name") == ["a", "a", "a", "b"]


def test_append_missing_skips_row_comparison_for_new_source(table, notes, monkeypatch):
    table.append(notes(("a", 0, None)))
    assert table.append_missing(notes(("a", 0, None)), ["name"]).rows == 0
    new_df = notes(("b", 0, 1), ("b", 0, 1))
    monkeypatch.setattr(type(new_df), "exceptAll", fail)
    assert table.append_missing(new_df, ["name"]).rows == 2
    assert values(table.read(), "name") == ["a", "b", "b"]


def test_append_collects_row_count_and_partitions_in_single_pass(spark, table, notes):
    udf_calls = spark.sparkContext.accumulator(0)
    score_col = F.udf(lambda score: udf_calls.add(1) or score, "int")("score")
    load = table.append(
        notes(("a", 0, 1), ("b", 0, 2), ("c", -1, 3)).withColumn("score", score_col)
    )
    assert (load.rows, sorted(load.days)) == (3, ["2025-03-11", "2025-03-12"])
    assert udf_calls.value == 3
    assert (
        table.append(notes())[1:]
        == table.append(notes(("a", 0, 1)).limit(0))[1:]
        == ([], 0)
    )


def test_rows_are_sorted_within_files(spark, tmp_path, table):
    name_col = F.md5(F.col("id").cast("string")).alias("name")
    table.append(spark.range(200).select(name_col, F.lit(at(0)).alias("ts")))
    (file,) = tmp_path.rglob("part-*")
    assert pq.read_table(file)["name"].to_pylist() == values(table.read(), "name")


@pytest.mark.parametrize("limit", ["0", "1000"], ids=["shuffled", "broadcast"])
def test_append_new_skips_existing_keys_but_keeps_new_duplicates(
    table, notes, setting, limit
):
    setting(BROADCAST_BYTES_CONF, limit)
    table.append_new(notes(("a", 0, 1)), ["name"])
    table.append_new(notes(("a", 0, 2), ("b", 0, 3), ("b", 0, 3)), ["name"])
    assert values(table.read(), "name", "score") == [("a", 1), ("b", 3), ("b", 3)]


def test_merge_rewrites_only_affected_partitions_and_preserves_snapshots(table, notes):
    table.append(notes(("a", 0, 1), ("b", 0, 2), ("old", -5, 3)))
    snapshot_df = table.snapshot()
    unaffected_files = table.read({"2025-03-07"}).inputFiles()
    updates_df = notes(("a", 0, None), ("c", 1, 4))
    table.merge(
        updates_df, lambda old, new: old.join(new, "name", "left_anti").union(new)
    )
    assert values(table.read(), "name", "score") == [
        ("a", None),
        ("b", 2),
        ("c", 4),
        ("old", 3),
    ]
    assert table.read({"2025-03-07"}).inputFiles() == unaffected_files
    assert values(snapshot_df, "score") == [1, 2, 3]
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "event_date=2025-03-12"
    ]


def test_delete_rewrites_each_file_without_repartitioning(spark, table, notes):
    table.append(notes(("c", 0, None), ("a", 0, 1), ("purged", 0, 9)))
    table.append(notes(("d", 0, 2), ("b", 0, 2), ("purged", -1, 9)))
    assert table.delete(F.col("score") == 9) == {"2025-03-11", "2025-03-12"}
    by_file = (
        table.read()
        .groupBy(F.input_file_name())
        .agg(F.collect_list("name").alias("names"))
    )
    assert values(by_file, "names") == [["a", "c"], ["b", "d"]]
    assert table.days() == {"2025-03-12"}
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_rewrite_preserves_concurrently_appended_rows(table, notes):
    def purge_with_concurrent_append(df):
        table.append(notes(("meanwhile", 0, 1)))
        return df.where("name != 'purged'")

    table.append(notes(("kept", 0, 1), ("purged", 0, 1)))
    table.rewrite(purge_with_concurrent_append, table.days())
    assert values(table.read(), "name") == ["kept", "meanwhile"]


def test_rewrite_does_not_restore_concurrently_dropped_partitions(table, notes):
    def compact_with_concurrent_drop(df):
        table.drop_days(table.days())
        return df

    table.append(notes(("expired", 0, 1)))
    with pytest.raises(ConcurrentWriteError):
        table.rewrite(compact_with_concurrent_drop, table.days())
    assert table.read().count() == 0


def test_batch_merge_is_idempotent(table, notes):
    for batch_id in (0, 0, 1, 1):
        table.merge(
            notes(("a", 0, batch_id)),
            lambda old, new: old.union(new),
            Batch("sums", batch_id),
        )
    assert values(table.read(), "score") == [0, 1]


def test_concurrent_appends_merges_and_compactions_lose_no_rows(table, notes):
    def write(score):
        if score % 4 == 1:
            table.merge(notes(("merged", 0, score)), lambda old, new: old.union(new))
        else:
            table.append(notes(("appended", 0, score)))
            compact(table)

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(write, range(8)))
    assert values(table.read(), "score") == list(range(8))


def test_spark_sql_excludes_deleted_rows_and_prunes_partitions(
    spark, tmp_path, table, notes
):
    table.append(
        notes(("purged", 0, 1), ("kept", 0, 2), ("quiet", -1, 3), ("expired", -9, 4))
    )
    initial_files = set(tmp_path.rglob("part-*"))
    unaffected_files = table.read({"2025-03-11"}).inputFiles()
    table.rewrite(lambda df: df.where("name != 'purged'"), {"2025-03-12"})
    table.drop_days({"2025-03-03"})
    table.append(notes(("late", -9, 5), ("later", 0, 6)))

    run_sql = spark.newSession().sql
    assert values(run_sql(f"SELECT score FROM {table.name}")) == [2, 3, 5, 6]
    partition_df = run_sql(
        f"SELECT * FROM {table.name} WHERE event_date = '2025-03-11'"
    )
    assert partition_df.inputFiles() == unaffected_files
    assert initial_files < set(tmp_path.rglob("part-*"))


@pytest.mark.parametrize(
    "spec",
    [UNPARTITIONED_SPEC, PARTITIONED_SPEC, BUCKETED_SPEC],
    ids=["whole", "by day", "bucketed"],
)
def test_new_catalog_reads_same_rows_before_and_after_cleanup(
    warehouse, elsewhere, notes, setting, spec
):
    table = warehouse[spec]
    table.replace(notes(("replaced", -1, 1), ("a", 0, 2)))
    stale_reader = elsewhere(spec)
    setting(BUCKETS_SETTING, "3")
    with pytest.raises(Exception, match="is required"):
        table.replace(notes((None, 0, 3)))
    table.replace(notes(("a", 0, 4), ("b", -2, 5)))
    assert values(elsewhere(spec).read(), "score") == [4, 5]

    for folder in table.unused_folders():
        shutil.rmtree(folder.removeprefix("file:"))
    for reader in (table, stale_reader, elsewhere(spec)):
        assert values(reader.current(), "score") == [4, 5]
    assert table.unused_folders() == []


def test_discovers_partitions_appended_by_another_application(table, elsewhere, notes):
    table.append(notes(("a", 0, 1)))
    elsewhere(PARTITIONED_SPEC).append(notes(("b", 0, 2), ("c", 1, 3)))
    assert values(table.current(), "score") == [1, 2, 3]


def test_interrupted_swap_is_atomic_per_partition_and_recovers(
    table, notes, monkeypatch
):
    table.append(notes(("a", 0, 1), ("b", -1, 1)))
    side_effects = iter([table._alter, fail])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table, "_alter", lambda clause: next(side_effects)(clause))
        table.rewrite(lambda df: df.withColumn("score", F.lit(2)), table.days())
    assert values(table.read(), "score") == [1, 2]
    table.append(notes(("c", 0, 3), ("d", -1, 3)))
    assert values(table.read(), "score") == [2, 2, 3, 3]


def test_bucketed_table_upsert_is_atomic_for_readers(warehouse, notes, monkeypatch):
    table = warehouse[BUCKETED_SPEC]
    names = [f"name {i}" for i in range(40)]
    table.replace(notes(*((name, 0, 1) for name in names)))
    before_df = table.read()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table, "_alter", fail)
        table.upsert(notes(*((name, 0, 2) for name in names)))
    assert values(table.read(), "score") == [1] * 40
    table.upsert(notes((names[0], 0, None), ("new", 0, 3)))
    assert values(table.read(), "score") == [None, *[2] * 39, 3]
    assert values(before_df, "score") == [1] * 40


def test_read_since_prunes_older_partitions(table, notes):
    table.append(
        notes(("old", -3, 1), ("same day", -1.1, 2), ("edge", -1, 3), ("new", 0, 4))
    )
    recent_df = table.read_since(at(days=-1))
    assert values(recent_df, "name") == ["edge", "new"]
    assert len(recent_df.inputFiles()) == 2


def test_compaction_reduces_file_count_and_preserves_rows(table, notes):
    table.append(notes(("a", 0, 1), ("alone", -1, 1)))
    table.append(notes(("a", 0, 1)))
    assert compact(table) == {"2025-03-12"}
    assert len(table.read().inputFiles()) == 2
    assert values(table.read(), "name") == ["a", "a", "alone"]


def test_compaction_splits_large_partition_into_target_size_files(spark, table):
    name_col = F.sha2(F.col("id").cast("string"), 256).alias("name")
    for start in range(0, 6000, 1000):
        table.append(
            spark.range(start, start + 1000).select(name_col, F.lit(at(0)).alias("ts"))
        )
    names_before = values(table.read(), "name")
    assert compact(table, small_bytes=80_000) == {"2025-03-12"}
    sizes = values(list_data_files(table), "size")
    assert len(sizes) == 2 and 80_000 <= sizes[0] <= sizes[1] <= 8 * 80_000
    assert (
        compact(table, small_bytes=80_000) == set()
        and values(table.read(), "name") == names_before
    )


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert create_scratch_folder(spark, "trial").startswith(
        f"{Folder(spark, checkpoint_dir).uri}/"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "trial")
