"""File listings and line readers for the landing bucket of newline-delimited JSON sensor uploads.

A listing has ``object_path`` (relative to the bucket), ``landed_at`` and ``size`` for every file,
including empty ones and regardless of name. Jobs select new files from it and open only those.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomcast.execution import repartition_if_small
from roomcast.session import apply_performance_settings
from roomcast.sources import bucket as bucket_module
from roomcast.sources.bucket import ENTRY_SCHEMA, Bucket
from roomcast.sources.storage import Folder

SPLIT_BYTES = 32 * 2**20
# Spark fetches the status of every file in a micro-batch at once, and again after a restart.
FILES_PER_BATCH = 100_000
_ROWS_PER_BATCH = 5000
_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
# Directory levels whose listing is distributed across tasks, down to one user and day.
_DISTRIBUTED_LISTING_DEPTH = 3

cloudpickle.register_pickle_by_value(bucket_module)


def list_files(
    spark: SparkSession, bucket: str, prefix: str, arrivals: DataFrame | None = None
) -> DataFrame:
    """List all files under ``bucket/prefix`` in parallel on the executors, without opening any."""

    def expand_entry(
        recursive: bool,
        store: Bucket,
        path: str,
        mtime_micros: int | None,
        size: int | None,
    ):
        return (
            store.entries(path, recursive)
            if size is None
            else [(path, mtime_micros, size)]
        )

    root_df = (
        apply_performance_settings(spark)
        .range(1, numPartitions=1)
        .select(F.lit(prefix).alias("folder"))
    )
    entries_df = flat_map_with_bucket(root_df, bucket, Bucket.entries, ENTRY_SCHEMA)
    for level in range(2 if prefix else 1, _DISTRIBUTED_LISTING_DEPTH + 1):
        expand_fn = partial(expand_entry, level == _DISTRIBUTED_LISTING_DEPTH)
        entries_df = flat_map_with_bucket(
            _dealt(entries_df, "object_path"), bucket, expand_fn, ENTRY_SCHEMA
        )
    return with_arrival_times(_select_files(entries_df), arrivals)


def with_arrival_times(files: DataFrame, arrivals: DataFrame | None) -> DataFrame:
    """Override ``landed_at`` with the value in ``arrivals``, joined on ``object_path``. It defaults
    to the file's modification time, which is lost when a bucket is copied."""
    if arrivals is None:
        return files
    overrides_df = arrivals.select("object_path", F.col("landed_at").alias("stated"))
    joined_df = files.join(overrides_df, "object_path", "left")
    return joined_df.withColumn("landed_at", F.coalesce("stated", "landed_at")).drop(
        "stated"
    )


def stream_files(spark: SparkSession, bucket: str, prefix: str) -> DataFrame:
    """Stream files arriving under ``bucket/prefix``, one row per file with its text in ``body``.

    Spark's file source skips files that are empty, hidden, reuse an already seen path, or are a
    week older than the newest file. This function also excludes names containing a colon, which
    Hadoop cannot open, and files too large for one row. ``list_files`` includes all of these.
    """
    folder = Folder(apply_performance_settings(spark), bucket)
    folder.make(prefix)
    files = _get_file_source(spark, f"{folder.uri}/{prefix}")
    is_readable = ~F.col("_metadata.file_name").contains(":") & (
        F.col("length") <= SPLIT_BYTES
    )
    return files.where(is_readable).select(
        F.substr("path", F.lit(len(folder.uri) + 2)).alias("object_path"),
        F.col("modificationTime").alias("landed_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )


def read_lines(
    files: DataFrame, bucket: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read files as ``object_path``, ``landed_at`` and ``line``; large files span multiple tasks."""

    def read_split(
        store: Bucket, path: str, landed_micros: int, offset: int
    ) -> Iterable[tuple]:
        return (
            (path, landed_micros, line)
            for line in store.lines(path, offset, offset + split_bytes)
        )

    split_offset = F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))
    ).alias("start")
    splits_df = files.where("size > 0").select(
        "object_path", F.unix_micros("landed_at"), split_offset
    )
    schema = "object_path STRING, micros BIGINT, piece STRING"
    raw_lines_df = flat_map_with_bucket(
        _dealt(splits_df, "object_path", "start"), bucket, read_split, schema
    )
    return raw_lines_df.select(
        "object_path", _landed_at(), _strip_carriage_return("piece")
    )


def split_lines(files: DataFrame) -> DataFrame:
    """Explode each file's text, held in the ``body`` column, into one row per line."""
    raw_lines_df = files.withColumn("piece", F.explode(F.split("body", "\n")))
    return repartition_if_small(
        raw_lines_df.select("object_path", "landed_at", _strip_carriage_return("piece"))
    )


def copy_files(files: DataFrame, source: str, target: str, bucket: str) -> None:
    """Copy each file from the path in column ``source`` to that in ``target``, on the executors."""
    flat_map_with_bucket(
        _dealt(files.select(source, target), source), bucket, Bucket.copy
    ).count()


def flat_map_with_bucket(
    rows: DataFrame,
    bucket: str,
    action: Callable[..., Iterable | None],
    schema: str = "none INT",
) -> DataFrame:
    """Call ``action(Bucket, *row)`` for each row on the executors and flatten any results."""
    uri = Folder(rows.sparkSession, bucket).uri
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        store = Bucket(uri)
        input_rows = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        results = (result for row in input_rows for result in action(store, *row) or ())
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), arrow_schema)

    return rows.mapInArrow(process_partition, schema)


@lru_cache(maxsize=16)
def _get_file_source(spark: SparkSession, uri: str) -> DataFrame:
    """Return a file source, cached across restarts since defining one lists the whole directory."""
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    options = {"recursiveFileLookup": "true", "ignoreMissingFiles": "true"}
    return reader.load(uri, maxFilesPerTrigger=FILES_PER_BATCH, **options)


def _dealt(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition to a fixed count so AQE cannot coalesce small rows that refer to large files."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return rows.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *key
    )


def _select_files(entries_df: DataFrame) -> DataFrame:
    return entries_df.where(F.isnotnull("size")).select(
        "object_path", _landed_at(), "size"
    )


def _landed_at() -> Column:
    return F.timestamp_micros("micros").alias("landed_at")


def _strip_carriage_return(name: str) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    text = F.col(name)
    return F.left(text, F.length(text) - text.endswith("\r").cast("int")).alias("line")
