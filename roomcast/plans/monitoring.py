"""Queries on data quality and fleet health."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomcast.operators import monitoring
from roomcast.operators.payloads import to_dead_letters, normalize_payloads
from roomcast.operators.readings import filter_lookback_window
from roomcast.plans.clocks import SENSOR_TIME
from roomcast.sources.inputs import INPUT_SCHEMAS, Dataset

# Schema contracts published to downstream consumers. The stored tables may have drifted from them.
PUBLISHED_SCHEMAS = {
    "readings": """
        device_id STRING NOT NULL, user_id STRING NOT NULL, ts TIMESTAMP NOT NULL,
        temp_interior_c DOUBLE, temp_exterior_c DOUBLE, samples_averaged BIGINT, uptime_s BIGINT,
        wifi_rssi_dbm BIGINT, firmware_version STRING, processed_at TIMESTAMP,
        ingest_source STRING""",
    "weather_hours": """
        forecast_hour TIMESTAMP NOT NULL, temp DOUBLE NOT NULL, humidity BIGINT NOT NULL""",
    "prediction_runs": INPUT_SCHEMAS["prediction_runs"],
}


def check_table_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check published tables for missing or unexpected columns and nulls in required columns."""

    def check_table(table_name: str) -> DataFrame:
        stored_df = spark.read.parquet(Dataset(spark, data_dir).path(table_name))
        violations_df = monitoring.check_schema(
            stored_df, StructType.fromDDL(PUBLISHED_SCHEMAS[table_name])
        )
        return violations_df.select(F.lit(table_name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, map(check_table, PUBLISHED_SCHEMAS))


def data_health_report(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Return one row with counts of readings, devices by category and errors in the last hour."""
    data = Dataset(spark, data_dir)
    rejected_df = to_dead_letters(normalize_payloads(data["payloads"]))
    return monitoring.data_health(data["readings"], data["devices"], rejected_df, as_of)


def device_health(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Summarize 7 days of volume, restarts, signal strength and firmware per active device."""
    last_week_df = filter_lookback_window(
        Dataset(spark, data_dir)["readings"], as_of, timedelta(days=7)
    )
    return monitoring.device_health(last_week_df)


def sensor_faults(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Find devices with error codes, stuck or synthetic values in the 30-day training window."""
    last_month_df = filter_lookback_window(
        Dataset(spark, data_dir)["readings"], as_of, timedelta(days=30)
    )
    return monitoring.detect_sensor_faults(last_month_df)


def registry_mismatches(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Find mismatches between the registry and the last week's readings that misroute alerts."""
    data = Dataset(spark, data_dir)
    last_week_df = filter_lookback_window(data["readings"], as_of, timedelta(days=7))
    return monitoring.find_registry_mismatches(last_week_df, data["devices"])


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings a two-hour lateness threshold would drop, per day and ingest path."""
    return monitoring.count_late_arrivals(Dataset(spark, data_dir)["readings"])


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily and rolling seven-day counts of active devices."""
    return monitoring.approx_active_devices(Dataset(spark, data_dir)["readings"])


def approx_temperature_quantiles(
    spark: SparkSession, data_dir: str, as_of: datetime = SENSOR_TIME
) -> DataFrame:
    """Return each device's approximate p05, p50 and p95 indoor temperature over 30 days."""
    last_month_df = filter_lookback_window(
        Dataset(spark, data_dir)["readings"], as_of, timedelta(days=30)
    )
    return monitoring.temperature_quantiles(
        last_month_df, {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    )
