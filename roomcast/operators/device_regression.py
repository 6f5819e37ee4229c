"""Per-device temperature regression, since each room responds to the weather differently.

Spark aggregates each device's rows to means and covariances, so no task holds the raw rows in
memory. The resulting 4x4 linear system for each device is solved with column expressions.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomcast.operators.features import TEMPERATURE_LABEL

# Features that are available at prediction time.
FORECAST_FEATURES = ("hour_of_day", "day_of_week", "real_outdoor_temp", "humidity")

# A feature is collinear if earlier features leave less than this share of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-10


def fit_device_regressions(training_df: DataFrame) -> DataFrame:
    """Fit least squares with an intercept per device, using only rows with complete weather.

    Constant or collinear features get a coefficient of 0, so any number of rows can be fitted.
    """
    variables = (*FORECAST_FEATURES, TEMPERATURE_LABEL)
    label_index = len(FORECAST_FEATURES)
    index_pairs = list(combinations_with_replacement(range(len(variables)), 2))
    system_df = (
        training_df.dropna(subset=FORECAST_FEATURES)
        .groupBy("device_id")
        .agg(
            F.count("*").alias("training_rows"),
            *(F.avg(name).alias(f"mean_{name}") for name in variables),
            *(
                F.covar_pop(variables[i], variables[j]).alias(
                    _covariance_column_name(i, j)
                )
                for i, j in index_pairs
            ),
        )
        .withColumns(
            {
                f"variance_{k}": F.col(_covariance_column_name(k, k))
                for k in range(label_index)
            }
        )
    )

    # Gaussian elimination: eliminate each feature from all later variables.
    for k in range(label_index):
        system_df = system_df.withColumns(
            {
                _covariance_column_name(i, j): F.col(_covariance_column_name(i, j))
                - F.col(_covariance_column_name(k, i))
                * _divide_by_pivot(_covariance_column_name(k, j), k)
                for i, j in index_pairs
                if i > k
            }
        )
    coef_columns = [f"coef_{name}" for name in FORECAST_FEATURES]
    for k in reversed(range(label_index)):
        solved_terms = sum(
            F.col(_covariance_column_name(k, j)) * F.col(coef_columns[j])
            for j in range(k + 1, label_index)
        )
        system_df = system_df.withColumn(
            "rest", F.col(_covariance_column_name(k, label_index)) - solved_terms
        )
        system_df = system_df.withColumn(coef_columns[k], _divide_by_pivot("rest", k))

    mean_contribution = sum(
        F.col(f"coef_{name}") * F.col(f"mean_{name}") for name in FORECAST_FEATURES
    )
    return system_df.select(
        "device_id",
        "training_rows",
        (F.col(f"mean_{TEMPERATURE_LABEL}") - mean_contribution).alias("intercept"),
        *coef_columns,
        F.sqrt(
            F.greatest(_covariance_column_name(label_index, label_index), F.lit(0.0))
        ).alias("rmse"),
    )


def _covariance_column_name(row: int, column: int) -> str:
    return f"covariance_{row}_{column}"


def _divide_by_pivot(column_name: str, pivot_index: int) -> Column:
    pivot = F.col(_covariance_column_name(pivot_index, pivot_index))
    is_informative = (
        pivot > F.col(f"variance_{pivot_index}") * _COLLINEARITY_TOLERANCE + 1e-20
    )
    return F.when(is_informative, F.col(column_name) / pivot).otherwise(0.0)
