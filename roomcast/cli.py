"""Command-line interface for named queries and scheduled batch and streaming jobs."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from roomcast.jobs import (
    alerts,
    cycle,
    files,
    forecasts,
    history,
    hourly,
    ingest,
    loads,
    maintenance,
    notifications,
    pipeline,
    predictions,
    registry,
    weather,
)
from roomcast.operators.alerts import BREACH_THRESHOLD_C, NEAREST_THRESHOLD_C
from roomcast.operators.notifications import TextGenerator
from roomcast.operators.series import hourly_series
from roomcast.plans.catalog import QUERIES
from roomcast.session import build_session, scratch_scope
from roomcast.sources.inputs import Dataset, read_input, stream_input
from roomcast.sources.warehouse import (
    FORECASTS,
    HISTORY,
    IMPORTED_TABLES,
    REGISTRY,
    TABLES,
    USERS,
    Warehouse,
)
from roomcast.streaming import alerts as alert_streams
from roomcast.streaming import files as file_streams
from roomcast.streaming import ingest as ingest_streams
from roomcast.streaming import readings as reading_streams
from roomcast.streaming.intake import run_intake
from roomcast.streaming.registry import track_registry
from roomcast.streaming.state import WATERMARK_DELAY


def instant(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


# Each command parameter maps to a CLI option; parameters without a default are required.
OPTIONS = {
    "warehouse": {"help": "folder of the stored tables"},
    "data": {"help": "folder with the input tables as NAME.parquet"},
    "source": {"help": "Parquet file or folder in which the input has landed"},
    "updates": {"help": "folder in which registrations land as Parquet files"},
    "statement": {"help": "SQL that names the stored tables"},
    "bucket": {"help": "root of the bucket that sensors upload to"},
    "output": {
        "help": "new folder for the result; without it the first rows are shown"
    },
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "see list-queries"},
    "table": {"choices": TABLES, "metavar": "TABLE", "help": ", ".join(TABLES)},
    "as_of": {"type": instant, "help": "run time, such as 2025-03-12T15:00Z"},
    "since": {"type": instant, "help": "first time to cover"},
    "trained_at": {"type": instant, "help": "the hour up to which the models learn"},
    "lateness": {
        "help": "how long Spark's state waits for late rows, such as '2 hours'"
    },
    "threshold": {
        "type": float,
        "help": "degrees Celsius from which a forecast is hot",
    },
    "like": {"help": "LIKE pattern of device ids"},
    "days": {"type": int, "help": "days to keep"},
    "small_bytes": {"type": int, "help": "size below which a file counts as small"},
    "every": {
        "help": "interval such as '30 seconds'; without it the stream stops once caught up"
    },
    "generator": {
        "type": pkgutil.resolve_name,
        "help": "text generator, as module:function",
    },
    "keep_owner": {
        "action": "store_true",
        "help": "let no payload erase a device's owner",
    },
    "derived": {
        "action": "store_true",
        "help": "also purge the tables made of readings",
    },
    "lenient": {
        "action": "store_true",
        "help": "keep the good lines of files with bad ones",
    },
    "skip_repeats": {"action": "store_true", "help": "publish no alert of a run twice"},
    "named_user_only": {
        "action": "store_true",
        "help": "do not look up a device's owner",
    },
}

COMMANDS: dict[str, Callable[..., object]] = {}


def command(function: Callable[..., object]) -> Callable[..., object]:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def list_queries() -> None:
    """List the named queries."""
    for name, function in QUERIES.items():
        print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")


@command
def query(
    spark: SparkSession,
    name: str,
    data: str,
    as_of: datetime | None = None,
    output: str | None = None,
) -> None:
    """Run a named query over a folder of input tables."""
    function = QUERIES[name]
    if as_of and "as_of" not in inspect.signature(function).parameters:
        raise SystemExit(f"{name} does not depend on a run time")
    with scratch_scope():
        _write_or_show(
            function(spark, data, as_of=as_of) if as_of else function(spark, data),
            output,
        )


@command
def sql(warehouse: Warehouse, statement: str, output: str | None = None) -> None:
    """Run a SQL query against the warehouse tables."""
    previous_database = warehouse.spark.catalog.currentDatabase()
    warehouse.use()
    try:
        _write_or_show(warehouse.spark.sql(statement), output)
    finally:
        warehouse.spark.catalog.setCurrentDatabase(previous_database)


@command
def import_tables(warehouse: Warehouse, data: str) -> None:
    """Import existing history, weather, prediction, forecast, device and user tables."""
    inputs = Dataset(warehouse.spark, data)
    for name in IMPORTED_TABLES.keys() & inputs.names():
        maintenance.import_table(inputs, name, warehouse)


@command
def maintain_tables(warehouse: Warehouse, data: str, as_of: datetime) -> None:
    """Import and ingest an input folder, purge and expire history, and refresh latest readings."""
    maintenance.maintain_tables(Dataset(warehouse.spark, data), warehouse, as_of)


@command
def ingest_payloads(
    warehouse: Warehouse, source: str, keep_owner: bool = False
) -> None:
    """Ingest payloads into the history, dead-letter and device snapshot tables."""
    print(ingest.ingest_payload_folder(warehouse.spark, source, warehouse, keep_owner))


@command
def ingest_uploads(warehouse: Warehouse, bucket: str) -> None:
    """Ingest and archive the payload files in the per-user upload folders."""
    print(files.ingest_upload_folder(bucket, warehouse))


@command
def load_batch_files(warehouse: Warehouse, bucket: str, lenient: bool = False) -> None:
    """Load new batch files into the batch and history tables."""
    print(files.load_batch_folder(bucket, warehouse, strict=not lenient))


@command
def ingest_weather(warehouse: Warehouse, source: str) -> None:
    """Flatten and store both providers' weather responses."""
    responses_df = read_input(warehouse.spark, "weather_responses", source)
    weather.ingest_daily_weather(responses_df, warehouse)
    weather.ingest_list_weather(responses_df, warehouse)


@command
def register_devices(warehouse: Warehouse, source: str) -> None:
    """Merge bulk registrations into the registry."""
    registry.register_devices(
        read_input(warehouse.spark, "device_updates", source), warehouse
    )


@command
def refresh_latest(warehouse: Warehouse, as_of: datetime) -> None:
    """Rebuild the table holding the latest reading per device."""
    registry.refresh_latest_per_device(warehouse[HISTORY].read(), warehouse, as_of)


@command
def backfill_hourly(warehouse: Warehouse) -> None:
    """Initialize the hourly totals from the history and merge in newly loaded batch files."""
    hourly.initialize_hourly_totals(warehouse[HISTORY].read(), warehouse)
    hourly.backfill_hourly_totals(warehouse)


@command
def refresh_hourly_weather(warehouse: Warehouse, output: str | None = None) -> None:
    """Update the enriched hourly table with late-arriving weather and list the affected hours."""
    _write_or_show(
        hourly.WeatherRefresher(warehouse).refresh(
            weather.read_stored_weather(warehouse)
        ),
        output,
    )


@command
def train_models(warehouse: Warehouse, as_of: datetime) -> None:
    """Train and save the two fleet-wide regression models."""
    predictions.train_models(*_load_readings_and_weather(warehouse), warehouse, as_of)


@command
def train_device_regressions(warehouse: Warehouse, as_of: datetime) -> None:
    """Train and save one temperature regression model per device."""
    predictions.train_device_regressions(
        *_load_readings_and_weather(warehouse), warehouse, as_of
    )


@command
def run_predictions(warehouse: Warehouse, as_of: datetime) -> None:
    """Score the next 24 hours with the saved regression models."""
    predictions.run_predictions(
        *_load_readings_and_weather(warehouse), warehouse, as_of
    )


@command
def catch_up(warehouse: Warehouse, since: datetime, as_of: datetime) -> None:
    """Backfill the daily training and six-hourly scoring runs over a time range."""
    predictions.catch_up(
        *_load_readings_and_weather(warehouse), warehouse, since, as_of
    )


@command
def train_forecasters(warehouse: Warehouse, as_of: datetime) -> None:
    """Train and save one ARIMA forecaster per device."""
    forecasts.train_forecasters(
        hourly_series(warehouse[HISTORY].read(), as_of), warehouse
    )


@command
def forecast(warehouse: Warehouse, as_of: datetime) -> None:
    """Overwrite the forecast table with a six-hour forecast from the saved forecasters."""
    forecasts.replace_forecasts(warehouse, as_of)


@command
def forecast_cycle(
    warehouse: Warehouse,
    trained_at: datetime,
    as_of: datetime,
    threshold: float = BREACH_THRESHOLD_C,
) -> None:
    """Run the hourly forecast and alert jobs due since the given training time."""
    readings_df = warehouse[HISTORY].read()
    first_run_at = trained_at + cycle.ONE_HOUR
    cycle.run_forecast_cycle(
        readings_df, warehouse, trained_at, first_run_at, as_of, threshold
    )


@command
def ingest_and_forecast(
    warehouse: Warehouse, source: str, bucket: str, as_of: datetime
) -> None:
    """Ingest payloads and all uploaded files, then train and forecast from the history."""
    pipeline.ingest_to_forecasts(warehouse.spark, source, bucket, warehouse, as_of)


@command
def check_new_forecasts(
    warehouse: Warehouse, as_of: datetime, threshold: float = NEAREST_THRESHOLD_C
) -> None:
    """Alert owners whose nearest forecast since the stored cursor breaches the threshold."""
    forecasts_df = warehouse[FORECASTS].read()
    devices_df = warehouse[REGISTRY].read()
    alerts.check_new_forecasts(forecasts_df, devices_df, warehouse, as_of, threshold)


@command
def check_fresh_forecasts(
    warehouse: Warehouse,
    as_of: datetime,
    threshold: float = BREACH_THRESHOLD_C,
    skip_repeats: bool = False,
) -> None:
    """Alert on each device's first threshold breach in the next six hours."""
    forecasts_df = warehouse[FORECASTS].read()
    alerts.check_fresh_forecasts(
        forecasts_df, warehouse, as_of, threshold, skip_repeats
    )


@command
def notify(
    warehouse: Warehouse, as_of: datetime, generator: TextGenerator | None = None
) -> None:
    """Send and log the published alerts that have not been sent yet."""
    contact_dfs = warehouse[USERS].read(), warehouse[REGISTRY].read()
    notifications.notify_from_outbox(*contact_dfs, warehouse, as_of, generator)


@command
def forecast_and_notify(
    warehouse: Warehouse, as_of: datetime, generator: TextGenerator | None = None
) -> None:
    """Run the hourly view, training, forecast, alert and notification steps end to end."""
    contact_dfs = warehouse[USERS].read(), warehouse[REGISTRY].read()
    notifications.readings_to_notifications(
        *_load_readings_and_weather(warehouse),
        *contact_dfs,
        warehouse,
        as_of,
        generator,
    )


@command
def purge_devices(
    warehouse: Warehouse, like: str = history.TEST_DEVICE_PATTERN, derived: bool = False
) -> None:
    """Delete history readings whose device id matches a pattern (test devices by default)."""
    history.purge_devices(warehouse, like)
    if derived:
        history.purge_derived_tables(warehouse, like)


@command
def expire_readings(
    warehouse: Warehouse, as_of: datetime, days: int = history.RETENTION_DAYS
) -> None:
    """Drop history partitions older than the retention period."""
    history.expire_readings(warehouse, as_of, days)


@command
def compact(
    warehouse: Warehouse, table: str, small_bytes: int = history.SMALL_FILE_BYTES
) -> None:
    """Compact the small files left by repeated appends to a date-partitioned table."""
    if not TABLES[table].day_of:
        raise SystemExit(f"{table} is never appended to")
    history.compact(warehouse[TABLES[table]], small_bytes)


@command
def reconcile_loads(
    warehouse: Warehouse, since: datetime | None = None, output: str | None = None
) -> None:
    """Reconcile each logged load's written and rejected rows against those currently stored."""
    _write_or_show(loads.reconcile_loads(warehouse, since), output)


@command
def list_unused_folders(warehouse: Warehouse, table: str) -> None:
    """List the folders a table no longer needs so that storage cleanup can delete them."""
    for folder in warehouse[TABLES[table]].unused_folders():
        print(folder)


@command
def stream_payloads(
    warehouse: Warehouse,
    source: str,
    keep_owner: bool = False,
    every: str | None = None,
) -> None:
    """Ingest payloads continuously."""
    payloads_df = stream_input(warehouse.spark, "payloads", source)
    ingest_streams.ingest_payloads(
        payloads_df, warehouse, keep_owner, every
    ).awaitTermination()


@command
def stream_batch_files(
    warehouse: Warehouse, bucket: str, lenient: bool = False, every: str | None = None
) -> None:
    """Load each new batch file as it lands."""
    file_streams.load_batch_files(
        bucket, warehouse, not lenient, every
    ).awaitTermination()


@command
def stream_bucket(
    warehouse: Warehouse, bucket: str, lenient: bool = False, every: str | None = None
) -> None:
    """Route and track every file that lands in the bucket, regardless of format."""
    file_streams.watch_bucket(bucket, warehouse, not lenient, every).awaitTermination()


@command
def stream_registry(
    warehouse: Warehouse,
    source: str,
    updates: str,
    keep_owner: bool = False,
    every: str | None = None,
) -> None:
    """Continuously update the registry from payloads and registrations, without storing history."""
    input_streams = _open_input_streams(warehouse, source, updates)
    track_registry(*input_streams, warehouse, keep_owner, every).awaitTermination()


@command
def stream_intake(
    warehouse: Warehouse,
    source: str,
    updates: str,
    bucket: str,
    keep_owner: bool = False,
    every: str | None = None,
    days: int | None = None,
) -> None:
    """Ingest payloads, registrations and files in one application, and compact the output."""
    input_streams = _open_input_streams(warehouse, source, updates)
    run_intake(*input_streams, bucket, warehouse, keep_owner, every, days)


@command
def stream_hot_events(
    warehouse: Warehouse, source: str, every: str | None = None
) -> None:
    """Emit an event for each payload above 35 degrees."""
    payloads_df = stream_input(warehouse.spark, "payloads", source)
    ingest_streams.emit_hot_events(payloads_df, warehouse, every).awaitTermination()


@command
def stream_rejection_rates(
    warehouse: Warehouse, source: str, every: str | None = None
) -> None:
    """Maintain hourly counts of payloads and rejections."""
    payloads_df = stream_input(warehouse.spark, "payloads", source)
    ingest_streams.monitor_rejections(payloads_df, warehouse, every).awaitTermination()


@command
def stream_current_weather(
    warehouse: Warehouse, source: str, every: str | None = None
) -> None:
    """Maintain the latest weather forecast per location and hour."""
    responses_df = stream_input(warehouse.spark, "weather_responses", source)
    ingest_streams.track_current_weather(
        responses_df, warehouse, every
    ).awaitTermination()


@command
def seed_stream_tables(warehouse: Warehouse, since: datetime) -> None:
    """Seed the reading streams' tables from the history before those streams first start."""
    seeded_tables = reading_streams.seed_tables(
        *_load_readings_and_weather(warehouse), warehouse, since
    )
    print(
        f"seeded: {', '.join(seeded_tables) or 'nothing, since all three streams have started'}"
    )


@command
def stream_latest_state(
    warehouse: Warehouse, source: str, every: str | None = None
) -> None:
    """Maintain the latest reading per device."""
    readings_df = stream_input(warehouse.spark, "readings", source)
    reading_streams.track_latest_state(readings_df, warehouse, every).awaitTermination()


@command
def stream_hourly_table(
    warehouse: Warehouse,
    source: str,
    since: datetime,
    every: str | None = None,
    lateness: str = WATERMARK_DELAY,
) -> None:
    """Maintain the enriched hourly table, updating it for late-arriving readings."""
    readings_df = stream_input(warehouse.spark, "readings", source)
    reading_streams.maintain_hourly_table(
        readings_df,
        lambda: weather.read_stored_weather(warehouse),
        warehouse,
        since,
        every,
        lateness,
    ).awaitTermination()


@command
def stream_unique_readings(
    warehouse: Warehouse,
    source: str,
    every: str | None = None,
    lateness: str = WATERMARK_DELAY,
) -> None:
    """Deduplicate streaming readings by device and timestamp."""
    readings_df = stream_input(warehouse.spark, "readings", source)
    reading_streams.pass_on_first_sightings(
        readings_df, warehouse, every, lateness
    ).awaitTermination()


@command
def stream_alerts(
    warehouse: Warehouse,
    source: str,
    threshold: float = NEAREST_THRESHOLD_C,
    every: str | None = None,
) -> None:
    """Check each forecast run for alerts as it lands."""
    forecast_runs_df = stream_input(warehouse.spark, "forecast_runs", source)
    alert_streams.check_forecast_runs(
        forecast_runs_df, warehouse[REGISTRY].current, warehouse, threshold, every
    ).awaitTermination()


@command
def stream_notifications(
    warehouse: Warehouse,
    source: str,
    named_user_only: bool = False,
    generator: TextGenerator | None = None,
    every: str | None = None,
) -> None:
    """Send and log a notification for each delivered alert."""
    deliveries_df = stream_input(warehouse.spark, "alert_messages", source)
    contact_sources = warehouse[USERS].current, warehouse[REGISTRY].current
    alert_streams.notify(
        deliveries_df,
        *contact_sources,
        warehouse,
        not named_user_only,
        generator,
        every,
    ).awaitTermination()


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show()


def _open_input_streams(warehouse: Warehouse, *folders: str) -> list[DataFrame]:
    input_folders = zip(("payloads", "device_updates"), folders)
    return [
        stream_input(warehouse.spark, name, folder) for name, folder in input_folders
    ]


def _load_readings_and_weather(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    return warehouse[HISTORY].read(), weather.read_stored_weather(warehouse)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roomcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in inspect.signature(function).parameters.values():
            if parameter.name == "warehouse":
                subparser.add_argument(
                    "--database", help="name under which SQL finds the tables"
                )
            if parameter.name != "spark":
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=parameter.default is parameter.empty,
                    default=parameter.default,
                    **OPTIONS[parameter.name],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active Spark session if there is one."""
    arguments = vars(build_parser().parse_args(argv))
    function = COMMANDS[arguments.pop("command")]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("roomcast").setLevel(logging.INFO)
    load_log = nullcontext()
    if "warehouse" in arguments:
        database = arguments.pop("database")
        arguments["warehouse"] = Warehouse(
            _get_or_create_session(), arguments["warehouse"], database
        )
        load_log = loads.logged_loads(function.__name__, arguments["warehouse"])
    if "spark" in inspect.signature(function).parameters:
        arguments["spark"] = _get_or_create_session()
    with load_log:
        function(**arguments)


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()
