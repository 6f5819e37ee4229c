"""Tests for the amount of series data a Python worker holds in memory per batch."""

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomcast.operators import forecasting


def test_estimator_batch_size_is_bounded_for_long_series(spark, monkeypatch):
    empty_fit = dict.fromkeys(StructType.fromDDL(forecasting._FIT_SCHEMA).names)

    @F.pandas_udf(forecasting._FIT_SCHEMA)
    def measure_batch_size(
        hours: pd.Series, temperatures: pd.Series, covariates: pd.Series
    ) -> pd.DataFrame:
        batch_bytes = sum(
            array.nbytes
            for column in (hours, temperatures, covariates)
            for array in column
        )
        return pd.DataFrame([empty_fit | {"p": batch_bytes}] * len(hours))

    monkeypatch.setattr(forecasting, "_estimator", lambda: measure_batch_size)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    series_df = session.range(1000 * 720).selectExpr(
        "id DIV 720 AS device_id",
        "timestamp_seconds(id % 720 * 3600) AS hour_ts",
        "20 + sin(id) AS temperature_in",
    )
    device_count, max_batch_bytes = (
        forecasting.fit_forecasters(series_df).agg(F.count("*"), F.max("p")).first()
    )
    assert device_count == 1000 and max_batch_bytes < 9 * 2**20
