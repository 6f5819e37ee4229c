"""Spark utilities shared by the operators: session configuration, per-text metrics and row keys."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomcast.execution import BROADCAST_BYTES_CONF, DEFAULT_BROADCAST_BYTES
from roomcast.llm.arrays import slice_by_budget
from roomcast.session import ship_library, apply_performance_settings

Columns = Mapping[str, np.ndarray | pa.Array | list]

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = "8m"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Bytes of text a task processes at a time, so memory scales with the longest text rather than the
# partition size. Each row also adds ROW_OVERHEAD_BYTES, which caps the size of all-empty slices.
SLICE_BYTES = 2**21
ROW_OVERHEAD_BYTES = 256


def configure_session(spark: SparkSession) -> SparkSession:
    """Configure a session for Python tasks that process long texts."""
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)
    ship_library(spark)
    return apply_performance_settings(spark)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, have Spark delete each query's shuffle files as soon as it finishes.

    Otherwise they remain until the next JVM garbage collection, which may take half an hour.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_bytes(df: DataFrame) -> int:
    """Return the maximum broadcast size, in bytes, for the DataFrame's session."""
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    )


def task_count(df: DataFrame) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    shuffle_partitions = int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions", None) or 0
    )
    return max(shuffle_partitions, df.sparkSession.sparkContext.defaultParallelism)


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file. Relative paths are resolved against ``TOKENIZER_DIR``."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )


def row_key(*extra_cols: str) -> Column:
    """Build a join key from ``doc_id`` and a text hash, so null or duplicate IDs cannot mismatch."""
    parts = F.col("doc_id").cast("string"), F.hex(F.xxhash64("text", *extra_cols))
    return F.concat_ws(":", *parts).alias("row_key")


def with_text_metrics(
    docs: DataFrame, schema: str, metrics_fn: Callable[[list[bytes]], Columns]
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``metrics_fn`` over batches of complete texts.

    All rows are preserved, and existing columns with the same names are replaced.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    configure_session(docs.sparkSession)

    @F.arrow_udf(spark_schema)
    def metrics_udf(texts: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(metrics_fn(as_list(texts[row_slice])), arrow_schema)
            for row_slice in _slice_texts(texts)
        ]
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    # Mark the UDF nondeterministic, or Catalyst would duplicate the call in each filter on its result.
    metrics = metrics_udf.asNondeterministic()(text_bytes())
    struct_col = make_temp_column_name(docs)
    docs_with_metrics = docs.withColumn(struct_col, metrics).drop(*spark_schema.names)
    return docs_with_metrics.select("*", f"{struct_col}.*").drop(struct_col)


def map_text_partitions(
    docs: DataFrame,
    passthrough_cols: Iterable[Column | str],
    schema: str,
    partition_fn: Callable[
        [Iterator[tuple[list[bytes], pa.RecordBatch]]], Iterator[Columns]
    ],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition, given as batches of texts and ``passthrough_cols``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    configure_session(docs.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sliced_batches = (
            batch[row_slice]
            for batch in batches
            for row_slice in _slice_texts(batch["text"], slice_bytes)
        )
        for columns in partition_fn(
            (as_list(rows["text"]), rows) for rows in sliced_batches
        ):
            yield _to_record_batch(columns, arrow_schema)

    return docs.select(*passthrough_cols, text_bytes()).mapInArrow(
        process_partition, schema
    )


def as_list(column: pa.Array) -> list:
    return column.to_numpy(zero_copy_only=False).tolist()


def make_temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that is longer than any in ``df``, so it cannot collide."""
    return "working".ljust(max(map(len, df.columns)) + 1, "_")


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_rows`` documents, sampled by hash.

    Rows with a null ID or label are ignored. Conflicting labels resolve to the highest value, and
    rows with the same ID are deduplicated by keeping the text that sorts last.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).dropna()
    sampled_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = sampled_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def _slice_texts(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return slice_by_budget(
        pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_OVERHEAD_BYTES,
        slice_bytes,
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [pa.array(columns[field.name], field.type) for field in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
