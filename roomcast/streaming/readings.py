"""Stateful streams over readings, which may arrive days late and out of order.

Each keeps its state in Spark's state store and runs in update mode, so a micro-batch brings the
keys that changed. A key with many rows is reduced before it is shuffled, however many one device
sends. After every micro-batch the stored table has one current row for each key.

A stream with a new checkpoint takes over its table as it finds it, and adds what it reads. So the
history need not pass through the state (see ``seed_tables``), and a lost checkpoint loses no total.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomcast.execution import pin
from roomcast.functions.times import (
    event_date,
    hour_bucket,
    to_epoch_hour,
    from_epoch_hour,
)
from roomcast.jobs.hourly import WeatherRefresher
from roomcast.operators.hourly import HOUR_KEY, hourly_totals, add_mean_weather
from roomcast.operators.ordered import max_row_per_key, reduce_by_key_range
from roomcast.operators.readings import dedupe_readings, latest_per_device
from roomcast.sources.day_table import Batch, DayTable
from roomcast.sources.warehouse import (
    HOURLY_ENRICHED,
    LATEST_STATE,
    UNIQUE_READINGS,
    Warehouse,
)
from roomcast.streaming.runner import Lookup, Stream, start
from roomcast.streaming.state import (
    FROM_STATE,
    IN_STATE,
    WATERMARK_DELAY,
    STATE_CONTRIBUTION,
    build_state_contribution,
    union_updates_with_rows,
    contribution_delta,
    with_watermark,
)

_TOTAL_COLUMNS = "reading_count", "temp_count", "temp_sum"
# Time leads the key because it sorts much faster than ids that share a long prefix.
_DEDUP_KEY = ["ts", "device_id"]
# In this order, the greater of two structs is the newer reading.
_LATEST_READING_COLUMNS = (
    "ts",
    "reading_id",
    "user_id",
    "temp_interior_c",
    "temp_exterior_c",
)


def seed_tables(
    readings: DataFrame, weather: DataFrame, warehouse: Warehouse, since: datetime
) -> list[str]:
    """Rebuild the three streams' tables from stored readings in batch, and return their names.

    The streams are then to be given only the readings that follow. The table of a stream that has
    saved progress is left alone, since its state would count a second time.
    """
    readings = readings.select(warehouse[UNIQUE_READINGS].schema.names)
    newest = latest_per_device(readings.select("device_id", *_LATEST_READING_COLUMNS))
    hours = add_mean_weather(
        hourly_totals(readings.where(F.col("ts") >= since)), weather
    )

    def store_instants(table: DayTable) -> None:
        instants = reduce_by_key_range(readings, _DEDUP_KEY, dedupe_readings)
        table.replace(instants.select(readings.columns), as_is=True)

    seeds = {
        track_latest_state: (LATEST_STATE, lambda table: table.replace(newest)),
        maintain_hourly_table: (HOURLY_ENRICHED, lambda table: table.replace(hours)),
        pass_on_first_sightings: (UNIQUE_READINGS, store_instants),
    }
    due = [
        seed
        for stream, seed in seeds.items()
        if not warehouse.has_started(stream.__name__)
    ]
    for spec, store in due:
        store(warehouse[spec])
    return [spec.name for spec, _ in due]


def track_latest_state(
    readings: DataFrame, warehouse: Warehouse, every: str | None = None
) -> Stream:
    """Keep each device's newest reading and its count of readings in ``latest_state``.

    The state is one row for each device, so it needs no watermark and forgets no device.
    """

    def store(changed: DataFrame, batch: Batch) -> None:
        updated = partial(_with_states, stream=batch.writer)
        warehouse[LATEST_STATE].merge(pin(changed, warehouse.spark), updated)

    states = latest_per_device(readings.select("device_id", *_LATEST_READING_COLUMNS))
    return start("track_latest_state", states, store, warehouse, every, "update")


def maintain_hourly_table(
    readings: DataFrame,
    weather: Lookup,
    warehouse: Warehouse,
    since: datetime,
    every: str | None = None,
    lateness: str = WATERMARK_DELAY,
) -> Stream:
    """Keep ``hourly_enriched`` current for the readings from ``since`` on, however late they come.

    An hour's totals live in a tumbling window until ``lateness`` after its end. Rows that come
    later still are added to the stored hour. Only the days with a changed hour are rewritten, and
    they get the weather as it is known then. Forecasts that come later reach the other days through
    the stream's chore, so the table equals the hourly view whenever the stream has caught up.
    """
    refresher = WeatherRefresher(warehouse)

    def refresh_weather() -> None:
        refresher.refresh(weather())

    def upserted(stored: DataFrame, changes: DataFrame) -> DataFrame:
        return add_mean_weather(_merge_hourly_changes(stored, changes), weather())

    def store(rows: DataFrame, batch: Batch) -> None:
        share = build_state_contribution(
            _aggregate_totals(F.col(FROM_STATE)), batch.writer
        )
        added = _aggregate_totals(~F.col(FROM_STATE)).alias("added")
        changes = pin(rows.groupBy(*HOUR_KEY).agg(share, added), warehouse.spark)
        warehouse[HOURLY_ENRICHED].merge(changes, upserted, batch)

    temp = F.col("temp_interior_c")
    own_totals = dict(
        zip(
            _TOTAL_COLUMNS, (F.lit(1), temp.isNotNull().cast("int"), F.zeroifnull(temp))
        )
    )
    rows = readings.where(F.col("ts") >= since).withColumns(own_totals)
    rows = rows.select("device_id", "ts", "processed_at", *_TOTAL_COLUMNS)
    windows = with_watermark(rows, lateness).groupBy(
        "device_id", F.window("ts", "1 hour")
    )
    updates = windows.agg(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS))
    both = union_updates_with_rows(
        updates.select(
            "device_id", F.col("window.start").alias("hour_ts"), *_TOTAL_COLUMNS
        ),
        rows.select("device_id", hour_bucket("ts").alias("hour_ts"), *_TOTAL_COLUMNS),
    )
    return start(
        "maintain_hourly_table",
        both,
        store,
        warehouse,
        every,
        "update",
        refresh_weather,
    )


def pass_on_first_sightings(
    readings: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    lateness: str = WATERMARK_DELAY,
) -> Stream:
    """Append each device's reading for an instant once, however much later its repeats come.

    The state counts the copies of each instant within ``lateness``, so a reading is new if all of
    them are in this micro-batch. Only older rows are searched for in the stored table, and those of
    days that the stream took over with rows in them. Whole readings are shuffled once, to ranges of
    time: there they meet their copies and the stored instants, and from there they are written.
    """
    table = warehouse[UNIQUE_READINGS]
    checked_days = set()
    inherited_days = set()

    def store(rows: DataFrame, batch: Batch) -> None:
        rows = pin(rows, warehouse.spark)
        is_update = F.col(FROM_STATE)
        day = event_date("ts").cast("string")
        # The watermark closes instants in time order, so the oldest update shows where it is.
        all_days, open_from, open_days = rows.agg(
            F.collect_set(day),
            F.min(F.when(is_update, F.unix_micros("ts"))),
            F.collect_set(F.when(is_update, day)),
        ).first()
        if not all_days:
            return
        if batch.may_repeat:
            table.refresh()
            was_begun = table.last_batch(batch.writer, all_days) >= batch.number
            batch = batch._replace(may_repeat=was_begun)
        if days := set(open_days) - checked_days:
            inherited_days.update(table.days_of_others(batch.writer, days))
            checked_days.update(days)
        is_closed = (
            F.lit(True) if open_from is None else F.unix_micros("ts") < open_from
        )
        doubtful = rows.where(~is_update & (is_closed | day.isin(inherited_days)))
        stored = _stored_in_hours_of(doubtful, table).select(
            *_DEDUP_KEY, F.lit(True).alias("stored")
        )
        # A count of one says no more than the reading that comes with it.
        telling = rows.where(~is_update | (F.col("count") > 1))
        evidence = telling.unionByName(pin(stored), allowMissingColumns=True)
        table.append(
            reduce_by_key_range(evidence, _DEDUP_KEY, _first_sightings),
            batch,
            as_is=True,
        )

    both = union_updates_with_rows(
        with_watermark(readings, lateness).groupBy(*_DEDUP_KEY).count(), readings
    )
    return start("pass_on_first_sightings", both, store, warehouse, every, "update")


def _first_sightings(rows: DataFrame) -> DataFrame:
    """The first reading of each instant that is neither stored nor counted in an earlier batch."""
    is_reading = F.col(FROM_STATE).eqNullSafe(False)
    is_counted = F.zeroifnull(F.max("count")) > F.count_if(is_reading)
    is_seen = (is_counted | (F.count("stored") > 0)).alias("is_seen")
    judged = max_row_per_key(
        rows, _DEDUP_KEY, [is_reading, F.bitwise_not("reading_id")], is_seen
    )
    return judged.where(~F.col("is_seen")).drop(
        FROM_STATE, "count", "stored", "is_seen"
    )


def _aggregate_totals(is_counted: Column) -> Column:
    sums = (
        F.sum(F.when(is_counted, F.col(name))).alias(name) for name in _TOTAL_COLUMNS
    )
    return F.when(F.some(is_counted), F.struct(*sums))


def _with_states(stored: DataFrame, states: DataFrame, stream: str) -> DataFrame:
    old = stored.select(
        "device_id",
        F.struct(*_LATEST_READING_COLUMNS).alias("old"),
        "readings_seen",
        IN_STATE,
    )
    share = build_state_contribution(F.struct("readings_seen"), stream)
    new = states.select(
        "device_id", F.struct(*_LATEST_READING_COLUMNS).alias("new"), share
    )
    seen = F.zeroifnull("readings_seen") + F.zeroifnull(
        contribution_delta("readings_seen")
    )
    return old.join(new, "device_id", "full").select(
        "device_id",
        F.inline(F.array(F.greatest("old", "new"))),
        seen.alias("readings_seen"),
        F.coalesce(STATE_CONTRIBUTION, IN_STATE).alias(IN_STATE),
    )


def _merge_hourly_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """An hour grows as its window does while that is open, and by the ``added`` rows afterwards."""

    def total(name: str) -> Column:
        return F.zeroifnull(name) + F.coalesce(
            contribution_delta(name), F.col("added")[name], F.lit(0)
        )

    merged = stored.join(changes, HOUR_KEY, "full").select(
        *HOUR_KEY,
        *(total(name).alias(name) for name in _TOTAL_COLUMNS),
        F.coalesce(STATE_CONTRIBUTION, IN_STATE).alias(IN_STATE),
    )
    return merged.withColumn("temperature_in", F.try_divide("temp_sum", "temp_count"))


def _stored_in_hours_of(rows: DataFrame, table: DayTable) -> DataFrame:
    """Files are sorted by time, so each day's span of hours lets the scan skip the rest of it."""
    by_day = rows.groupBy(event_date("ts").cast("string")).agg(
        F.collect_set(to_epoch_hour("ts"))
    )
    stored_days = table.days()
    hours = {day: own for day, own in by_day.collect() if day in stored_days}
    spans = [
        F.col("ts").between(
            from_epoch_hour(F.lit(min(own))), from_epoch_hour(F.lit(max(own) + 1))
        )
        for own in hours.values()
    ]
    touched = ",".join(str(hour) for own in hours.values() for hour in own) or "NULL"
    stored = (
        table.read(hours).where(_any_of(spans)).withColumn("hour", to_epoch_hour("ts"))
    )
    return stored.where(f"hour IN ({touched})")


def _any_of(conditions: list[Column]) -> Column:
    """A balanced tree, because a chain of hundreds of alternatives overflows the stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])
