"""Jobs that check forecasts against a threshold and publish alerts to an outbox table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.execution import create_literal_df
from roomcast.functions.times import from_micros
from roomcast.operators import alerts
from roomcast.operators.alerts import BREACH_THRESHOLD_C, NEAREST_THRESHOLD_C
from roomcast.sources.day_table import EMPTY_LOAD
from roomcast.sources.table import TableSpec
from roomcast.sources.warehouse import ALERT_CURSOR, ALERT_OUTBOX, Warehouse

_ALERT_KEY = ["rule", "device_id", "generated_at"]


def read_cursor(
    warehouse: Warehouse, table: TableSpec = ALERT_CURSOR
) -> datetime | None:
    """Return a job's last processed timestamp, or None if no cursor has been stored.

    By default this is the time of the latest forecast run checked for alerts.
    """
    row = warehouse[table].read().select(F.unix_micros("last_processed_at")).first()
    return from_micros(row[0]) if row else None


def store_cursor(
    warehouse: Warehouse,
    cursor: datetime,
    as_of: datetime,
    table: TableSpec = ALERT_CURSOR,
) -> None:
    """Store ``cursor`` as the job's last processed timestamp."""
    schema = "last_processed_at TIMESTAMP, updated_at TIMESTAMP"
    warehouse[table].replace(
        create_literal_df(warehouse.spark, [(cursor, as_of)], schema)
    )


def check_new_forecasts(
    forecasts_df: DataFrame,
    devices: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    threshold: float = NEAREST_THRESHOLD_C,
    each_run: bool = False,
) -> DataFrame:
    """Alert owners whose nearest new forecast breaches the threshold; return the published alerts.

    With ``each_run``, every new run is checked independently, as of its generation time. The cursor
    advances only after publishing; if the job fails in between, the retry's alerts are deduplicated
    against the outbox.
    """
    cursor = read_cursor(warehouse)
    check_time = F.col("generated_at") if each_run else as_of
    new_forecasts_df = alerts.filter_forecasts_since(forecasts_df, cursor, check_time)
    outbox = warehouse[ALERT_OUTBOX]
    published_load = EMPTY_LOAD
    if latest_run_time := alerts.get_latest_run_time(
        alerts.filter_runs_after(forecasts_df, cursor) if each_run else new_forecasts_df
    ):
        alerts_df = alerts.nearest_forecast_alerts(
            new_forecasts_df, devices, threshold, each_run
        )
        messages_df = alerts.add_alert_messages(alerts_df, "nearest", as_of)
        published_load = outbox.append_new(messages_df, _ALERT_KEY)
        store_cursor(warehouse, latest_run_time, as_of)
    return outbox.read_loads(published_load)


def check_fresh_forecasts(
    forecasts_df: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    threshold: float = BREACH_THRESHOLD_C,
    skip_repeats: bool = False,
) -> DataFrame:
    """Alert on each device's first threshold breach and return the published alerts.

    This check is stateless, so rerunning it on the same forecasts republishes the same alerts. With
    ``skip_repeats``, alerts already in the outbox for the same forecast run are skipped.
    """
    alerts_df = alerts.first_breach_alerts(
        alerts.filter_fresh_forecasts(forecasts_df, as_of), threshold
    )
    messages_df = alerts.add_alert_messages(alerts_df, "first_breach", as_of)
    outbox = warehouse[ALERT_OUTBOX]
    published_load = (
        outbox.append_new(messages_df, _ALERT_KEY)
        if skip_repeats
        else outbox.append(messages_df)
    )
    return outbox.read_loads(published_load)
