"""Builders for small test input tables. All IDs, tokens and messages are synthetic."""

import base64
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomcast.sources.inputs import INPUT_SCHEMAS

NOW = datetime(2025, 3, 12, 15, tzinfo=UTC)


def at(hours: float = 0, **more: float) -> datetime:
    """Return a timestamp offset from ``NOW``."""
    return NOW + timedelta(hours=hours, **more)


def make_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame, where ``schema`` is an input table name or a DDL string.

    A leading non-nullable BIGINT ID column defaults to the row index.
    """
    struct_type = StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    first_field = struct_type[0]
    if not first_field.nullable and first_field.dataType.simpleString() == "bigint":
        rows = [{first_field.name: index} | row for index, row in enumerate(rows)]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def write_tables(
    spark: SparkSession, folder: Path, tables: dict[str, list[dict]]
) -> str:
    """Write input tables to ``folder`` as Parquet and return its path."""
    for name, rows in tables.items():
        make_df(spark, name, rows).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values (tuples for multiple columns), with UTC timestamps and nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if table.num_columns == 1 else sorted_rows


def make_reading(device: str, ts: datetime, temp: float | None, **more) -> dict:
    return {"device_id": device, "ts": ts, "temp_interior_c": temp, **more}


def payload(body: dict | str | None, received_at: datetime = NOW, **more) -> dict:
    text = json.dumps(body) if isinstance(body, dict) else body
    return {"body": text, "received_at": received_at, **more}


def make_weather(
    hour: datetime, temp: float | None, humidity: float | None = 50.0, **more
) -> dict:
    row = {"forecast_hour": hour, "temp_c": temp, "humidity": humidity}
    return {"location_name": "town", "fetched_at": at(days=-60), **row, **more}


def make_response(provider: str, body: dict | str | None, **more) -> dict:
    text = json.dumps(body) if isinstance(body, dict) else body
    fetch_metadata = {
        "requested_location": "asked",
        "fetched_at": NOW,
        "http_status": 200,
    }
    return {"provider": provider, "body": text, **fetch_metadata, **more}


def make_daily_body(*hours: dict) -> dict:
    return {"forecast": {"forecastday": [{"hour": list(hours)}]}}


def make_forecast(
    device: str, hour: datetime, temp: float | None, run: datetime = NOW, **more
) -> dict:
    row = {"device_id": device, "forecast_timestamp": hour, "predicted_temp": temp}
    return {"generated_at": run, "confidence_level": 0.9, **row, **more}


def make_delivery(alert: dict | bytes, **more) -> dict:
    data = base64.b64encode(
        alert if isinstance(alert, bytes) else json.dumps(alert).encode()
    )
    return {
        "published_at": NOW,
        "envelope": {"message": {"data": data.decode()}},
        **more,
    }


def write_file(bucket: Path, path: str, *lines: dict | str) -> Path:
    """Write a newline-delimited JSON file to a bucket."""
    file = bucket / path
    file.parent.mkdir(parents=True, exist_ok=True)
    serialized_lines = (
        json.dumps(line) if isinstance(line, dict) else line for line in lines
    )
    file.write_bytes("\n".join(serialized_lines).encode())
    return file


def fail(*_, **__):
    """Raise an error to simulate a failing step."""
    raise OSError("simulated outage")
