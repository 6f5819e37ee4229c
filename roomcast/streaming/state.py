"""Helpers for bounding event-time state with a watermark without dropping late data.

Spark evicts a key once the watermark passes it, and then silently drops that key's rows. To avoid
losing them, each micro-batch contains the input rows as well as the state updates. A key with rows
but no update has been evicted, so its rows are reconciled exactly against the target table. The
watermark delay therefore affects only the cost of a stream, never its results.

A stored total can thus include more than the state does: late rows, and data from a batch job or
an earlier checkpoint. Each row tracks the state's contribution separately and adds only its delta.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WATERMARK_DELAY = "2 hours"
FROM_STATE = "from_state"
IN_STATE = "in_state"
STATE_CONTRIBUTION = "share"


def with_watermark(readings: DataFrame, lateness: str = WATERMARK_DELAY) -> DataFrame:
    """Return all readings with a watermark on ``ts`` that future-dated readings cannot advance.

    Otherwise, one sensor with a clock years ahead would evict the state of every device. A reading
    timestamped after its arrival still enters the state, but does not affect the watermark.
    """
    has_valid_ts = F.col("ts") <= F.least("processed_at", F.current_timestamp())
    watermarked_df = readings.where(has_valid_ts).withWatermark("ts", lateness)
    return watermarked_df.union(readings.where(~has_valid_ts))


def union_updates_with_rows(updates: DataFrame, rows: DataFrame) -> DataFrame:
    """Union state updates with input rows, adding a ``FROM_STATE`` flag to distinguish them."""
    return rows.withColumn(FROM_STATE, F.lit(False)).unionByName(
        updates.withColumn(FROM_STATE, F.lit(True)), allowMissingColumns=True
    )


def build_state_contribution(totals: Column, stream: str) -> Column:
    """Return a struct of a key's totals in the state, tagged with the stream that owns the state."""
    return totals.withField("stream", F.lit(stream)).alias(STATE_CONTRIBUTION)


def contribution_delta(field_name: str) -> Column:
    """Return the amount ``STATE_CONTRIBUTION`` adds to a stored total, which is zero on replay."""
    current = F.col(STATE_CONTRIBUTION)
    previous = F.col(IN_STATE)
    return current[field_name] - F.zeroifnull(
        F.when(previous["stream"] == current["stream"], previous[field_name])
    )
