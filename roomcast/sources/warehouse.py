"""Table specs for the pipeline's jobs, and the warehouse that stores the tables."""

from dataclasses import replace

from pyspark.sql import SparkSession

from roomcast.session import (
    create_scratch_folder,
    apply_performance_settings,
    register_scratch_cleanup,
)
from roomcast.sources.bucketed_table import BucketedTable
from roomcast.sources.day_table import DayTable
from roomcast.sources.inputs import INPUT_SCHEMAS
from roomcast.sources.storage import Folder
from roomcast.sources.table import Table, TableSpec, quote_sql_string

# Readings ingested from live payloads also carry the payload ID and the unrounded diagnostics.
HISTORY = TableSpec(
    "raw_telemetry",
    f"""{INPUT_SCHEMAS['readings']}, source_shape STRING, file_source STRING, payload_id BIGINT,
    sent_diagnostics STRUCT<uptime_s: DOUBLE, wifi_rssi_dbm: DOUBLE>""",
    day_of="ts",
    sort_by=("user_id", "device_id", "ts"),
)
DEAD_LETTERS = TableSpec(
    "errors",
    """payload_id BIGINT, raw_payload STRING, error_type STRING NOT NULL, error_message STRING,
    file_source STRING, received_at TIMESTAMP NOT NULL""",
    day_of="received_at",
)
BATCH_READINGS = TableSpec(
    "batch_readings",
    """object_path STRING NOT NULL, device_id STRING, ts TIMESTAMP, value DOUBLE,
    processed_at TIMESTAMP, landed_at TIMESTAMP NOT NULL""",
    day_of="landed_at",
)
FILE_LOADS = TableSpec(
    "file_loads",
    """object_path STRING NOT NULL, landed_at TIMESTAMP NOT NULL, route STRING NOT NULL,
    status STRING NOT NULL, line_count BIGINT NOT NULL, bad_lines BIGINT NOT NULL,
    rows_loaded BIGINT NOT NULL""",
    day_of="landed_at",
)
LOAD_LOG = TableSpec(
    "load_log",
    """job STRING NOT NULL, table_name STRING NOT NULL, write_id STRING NOT NULL,
    days ARRAY<STRING> NOT NULL, rows_written BIGINT NOT NULL, logged_at TIMESTAMP NOT NULL""",
    day_of="logged_at",
)
ARCHIVED_UPLOADS = TableSpec(
    "archived_uploads",
    "object_path STRING NOT NULL, landed_at TIMESTAMP NOT NULL, archive_path STRING NOT NULL",
    day_of="landed_at",
)
UNIQUE_READINGS = TableSpec(
    "unique_readings",
    INPUT_SCHEMAS["readings"],
    day_of="ts",
    sort_by=("ts", "device_id"),
)
HOT_EVENTS = TableSpec(
    "hot_events",
    """payload_id BIGINT NOT NULL, device_id STRING NOT NULL, user_id STRING,
    ts TIMESTAMP NOT NULL, temp_interior_c DOUBLE NOT NULL""",
    day_of="ts",
)
INGEST_RATES = TableSpec(
    "ingest_rates",
    """hour_ts TIMESTAMP NOT NULL, payload_count BIGINT, malformed_json BIGINT,
    missing_device_id BIGINT, invalid_temperature BIGINT, error_rate DOUBLE""",
)

REGISTRY = TableSpec(
    "devices",
    f"""{INPUT_SCHEMAS['devices']},
    state_from STRUCT<ts: TIMESTAMP, payload_id: BIGINT>,
    registration_from STRUCT<updated_at: TIMESTAMP, update_id: BIGINT>,
    owner_from STRUCT<ts: TIMESTAMP, source: STRING, id: BIGINT>""",
    bucket_by="device_id",
)
USERS = TableSpec("app_users", INPUT_SCHEMAS["app_users"])
LATEST_PER_DEVICE = TableSpec(
    "latest_per_device",
    """device_id STRING NOT NULL, user_id STRING, ts TIMESTAMP NOT NULL, temp_interior_c DOUBLE,
    temp_exterior_c DOUBLE, samples_averaged BIGINT, uptime_s BIGINT, wifi_rssi_dbm BIGINT,
    firmware_version STRING, updated_at TIMESTAMP NOT NULL""",
    sort_by=("device_id",),
)
# ``in_state`` records how much of a row's totals comes from streaming state, and from which stream.
LATEST_STATE = TableSpec(
    "latest_state",
    """device_id STRING NOT NULL, reading_id BIGINT NOT NULL, ts TIMESTAMP NOT NULL, user_id STRING,
    temp_interior_c DOUBLE, temp_exterior_c DOUBLE, readings_seen BIGINT NOT NULL,
    in_state STRUCT<readings_seen: BIGINT, stream: STRING>""",
    bucket_by="device_id",
)

WEATHER = TableSpec(
    "weather_forecast",
    f"response_id BIGINT, {INPUT_SCHEMAS['weather_hours']}",
    day_of="forecast_hour",
)
LIST_WEATHER = TableSpec(
    "list_weather",
    """response_id BIGINT NOT NULL, forecast_hour TIMESTAMP NOT NULL, temp DOUBLE NOT NULL,
    humidity BIGINT NOT NULL""",
    day_of="forecast_hour",
)
CURRENT_WEATHER = TableSpec(
    "current_weather",
    """location_name STRING NOT NULL, forecast_hour TIMESTAMP NOT NULL, temp_c DOUBLE,
    humidity DOUBLE, fetched_at TIMESTAMP NOT NULL, response_id BIGINT NOT NULL""",
    day_of="forecast_hour",
)

HOURLY_TOTALS = TableSpec(
    "hourly_totals",
    """device_id STRING NOT NULL, hour_ts TIMESTAMP NOT NULL, reading_count BIGINT NOT NULL,
    temp_count BIGINT NOT NULL, temp_sum DOUBLE, temperature_in DOUBLE""",
    day_of="hour_ts",
    sort_by=("device_id", "hour_ts"),
)
BACKFILLED_LOADS = TableSpec(
    "backfilled_loads", "load_id STRING NOT NULL, run BIGINT NOT NULL"
)
HOURLY_ENRICHED = TableSpec(
    "hourly_enriched",
    f"""{HOURLY_TOTALS.columns}, weather_temp DOUBLE, weather_humidity DOUBLE,
    in_state STRUCT<reading_count: BIGINT, temp_count: BIGINT, temp_sum: DOUBLE, stream: STRING>""",
    day_of="hour_ts",
    sort_by=("device_id", "hour_ts"),
)

_FLEET_MODEL_COLUMNS = """
    term STRING NOT NULL, coefficient DOUBLE NOT NULL, fill_value DOUBLE,
    training_rows BIGINT NOT NULL, mean_label DOUBLE NOT NULL, training_error DOUBLE NOT NULL"""
TEMPERATURE_MODEL = TableSpec("temperature_model", _FLEET_MODEL_COLUMNS)
RISE_MODEL = TableSpec("rise_model", _FLEET_MODEL_COLUMNS)
DEVICE_REGRESSIONS = TableSpec(
    "device_regressions",
    """device_id STRING NOT NULL, training_rows BIGINT NOT NULL, intercept DOUBLE,
    coef_hour_of_day DOUBLE, coef_day_of_week DOUBLE, coef_real_outdoor_temp DOUBLE,
    coef_humidity DOUBLE, rmse DOUBLE""",
)
PREDICTIONS = TableSpec(
    "temperature_predictions",
    INPUT_SCHEMAS["prediction_runs"],
    day_of="created_at",
    sort_by=("device_id", "prediction_hour"),
)
FORECASTERS = TableSpec(
    "forecasters",
    """device_id STRING NOT NULL, first_hour TIMESTAMP NOT NULL, last_hour TIMESTAMP NOT NULL,
    observed_hours BIGINT NOT NULL, status STRING NOT NULL, p INT, d INT, q INT,
    residual_rmse DOUBLE, sigma DOUBLE NOT NULL, baseline ARRAY<DOUBLE>, ar ARRAY<DOUBLE>,
    ma ARRAY<DOUBLE>, recent_errors ARRAY<DOUBLE>, recent_shocks ARRAY<DOUBLE>""",
)
FORECASTS = TableSpec("forecast_runs", INPUT_SCHEMAS["forecast_runs"])
FORECAST_LOG = TableSpec(
    "forecast_log",
    f"{FORECASTS.columns}, last_temp DOUBLE NOT NULL",
    day_of="generated_at",
    sort_by=("generated_at", "device_id"),
)

ALERT_CURSOR = TableSpec(
    "alert_cursor",
    "last_processed_at TIMESTAMP NOT NULL, updated_at TIMESTAMP NOT NULL",
)
NOTIFIER_CURSOR = replace(ALERT_CURSOR, name="notifier_cursor")
TRAINING_CURSOR = replace(ALERT_CURSOR, name="training_cursor")
CYCLE_CURSOR = replace(ALERT_CURSOR, name="cycle_cursor")
ALERT_OUTBOX = TableSpec(
    "alert_outbox",
    """device_id STRING NOT NULL, predicted_temp DOUBLE NOT NULL, feels_like DOUBLE NOT NULL,
    lower_bound DOUBLE, upper_bound DOUBLE, forecast_for TIMESTAMP NOT NULL, user_id STRING,
    generated_at TIMESTAMP NOT NULL, rule STRING NOT NULL, published_at TIMESTAMP NOT NULL,
    message_id BIGINT NOT NULL, message STRING NOT NULL""",
    day_of="generated_at",
)
EXPIRED_ALERTS = replace(ALERT_OUTBOX, name="expired_alerts")
NOTIFICATION_LOG = TableSpec(
    "notification_log",
    """message_id BIGINT NOT NULL, device_id STRING NOT NULL, user_id STRING,
    push_token STRING NOT NULL, predicted_temp DOUBLE NOT NULL, feels_like DOUBLE NOT NULL,
    forecast_for STRING, notification_title STRING NOT NULL, notification_body STRING NOT NULL,
    sent_at TIMESTAMP NOT NULL""",
    day_of="sent_at",
    sort_by=("device_id",),
)
PUSH_OUTBOX = TableSpec(
    "push_outbox",
    f"{NOTIFICATION_LOG.columns}, message STRING NOT NULL",
    day_of="sent_at",
)

TABLES = {
    spec.name: spec for spec in list(globals().values()) if isinstance(spec, TableSpec)
}

# Maps each importable input table to its target warehouse table.
IMPORTED_TABLES = {
    "readings": HISTORY,
    "weather_hours": WEATHER,
    "prediction_runs": PREDICTIONS,
    "forecast_runs": FORECASTS,
    "devices": REGISTRY,
    "app_users": USERS,
}


class Warehouse:
    """A root folder with one subfolder per table. ``warehouse[HISTORY]`` opens or creates a table.

    Tables are registered in ``database``, whose default name is derived from a hash of the folder.
    They are external tables, so dropping a table or the database does not delete any data.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = apply_performance_settings(spark)
        self.root = str(root)
        self._folder = Folder(spark, root)
        self.database = database or f"roomcast_{self._folder.digest}"
        location = quote_sql_string(f"{self._folder.uri}/_database")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {location}")
        self._open: dict[TableSpec, Table] = {}

    @classmethod
    def at(cls, spark: SparkSession, target: "Warehouse | str") -> "Warehouse":
        """Return ``target`` if it is a warehouse, otherwise open the warehouse at that path."""
        return target if isinstance(target, Warehouse) else cls(spark, target)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch space, for trial runs."""
        warehouse = cls(spark, create_scratch_folder(spark, "warehouse"))
        register_scratch_cleanup(
            lambda: spark.sql(f"DROP DATABASE {warehouse.database} CASCADE")
        )
        return warehouse

    def __getitem__(self, spec: TableSpec) -> Table | DayTable | BucketedTable:
        if spec not in self._open:
            table_cls = (
                DayTable if spec.day_of else BucketedTable if spec.bucket_by else Table
            )
            self._open[spec] = table_cls(
                self.spark, self.database, f"{self.root}/{spec.name}", spec
            )
        return self._open[spec]

    def use(self) -> None:
        """Refresh existing tables and set the current database, so SQL can use unqualified names."""
        for name in TABLES.keys() & self._folder.glob("*"):
            self[TABLES[name]].refresh()
        self.spark.catalog.setCurrentDatabase(self.database)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.root}/_streams/{stream_name}"

    def has_started(self, stream_name: str) -> bool:
        """Return whether the stream has a checkpoint."""
        return Folder(self.spark, self.checkpoint(stream_name)).exists("")
