"""Fleet-wide regression models: linear for temperature and logistic for a temperature rise.

Readings with the same hour and outdoor sensor value have identical features. They are aggregated
into one weighted row before the weather join fans them out. This leaves the optimum unchanged and
lets MLlib iterate over a table whose size is nearly independent of the fleet size.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.execution import cached, create_literal_df
from roomcast.functions.times import hour_bucket
from roomcast.operators import features
from roomcast.operators.features import FEATURES
from roomcast.operators.readings import active_devices


@dataclass(frozen=True)
class RegressionTask:
    """A model's label, GLM family, link function and error metric over aggregated rows."""

    name: str
    label: str
    labelled_readings: Callable[[DataFrame, datetime], DataFrame]
    family: str
    link: Callable[[Column], Column]
    error: Callable[[Column], Column]

    def estimator(self) -> Estimator:
        """Return an unregularized GLM. Least squares takes one pass; a logistic fit takes a few."""
        return GeneralizedLinearRegression(
            family=self.family, weightCol="weight", regParam=0.0
        )


def _weighted_mean(value: Column) -> Column:
    weight = F.when(value.isNotNull(), F.col("weight"))
    return F.sum(value * weight) / F.sum(weight)


def _root_mean_square_error(score: Column) -> Column:
    return F.sqrt(
        _weighted_mean(F.pow(F.col("label") - score, 2) + F.col("label_variance"))
    )


def _log_loss(score: Column) -> Column:
    softplus = F.greatest(score, F.lit(0.0)) + F.log1p(F.exp(-F.abs(score)))
    return _weighted_mean(softplus - F.col("label") * score)


TEMPERATURE_TASK = RegressionTask(
    name="temperature",
    label=features.TEMPERATURE_LABEL,
    labelled_readings=features.temperature_labels,
    family="gaussian",
    link=lambda mean: mean,
    error=_root_mean_square_error,
)
RISE_TASK = RegressionTask(
    name="rise",
    label=features.RISE_LABEL,
    labelled_readings=features.rise_labels,
    family="binomial",
    link=lambda probability: F.log(probability) - F.log1p(-probability),
    error=_log_loss,
)


@dataclass(frozen=True)
class FleetModel:
    """A fitted model. Null features are imputed with their training means (``fill_values``)."""

    intercept: float
    coefficients: dict[str, float]
    fill_values: dict[str, float]
    training_rows: int
    mean_label: float
    training_error: float | None = None

    def score(self) -> Column:
        """Return the linear predictor: degrees for temperature, log-odds for the rise model."""
        terms = (
            F.coalesce(name, F.lit(self.fill_values[name])) * self.coefficients[name]
            for name in FEATURES
        )
        return sum(terms, F.lit(self.intercept))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one row per term."""
        terms = [
            (name, self.coefficients[name], self.fill_values[name]) for name in FEATURES
        ]
        summary = (self.training_rows, self.mean_label, self.training_error)
        return create_literal_df(
            spark,
            [term + summary for term in [*terms, ("intercept", self.intercept, None)]],
            """term STRING, coefficient DOUBLE, fill_value DOUBLE,
            training_rows BIGINT, mean_label DOUBLE, training_error DOUBLE""",
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> "FleetModel | None":
        """Deserialize a model from ``to_frame`` output, or return None if it is empty."""
        terms = {row.term: row for row in df.collect()}
        if not terms:
            return None
        intercept = terms["intercept"]
        return cls(
            intercept.coefficient,
            {name: terms[name].coefficient for name in FEATURES},
            {name: terms[name].fill_value for name in FEATURES},
            intercept.training_rows,
            intercept.mean_label,
            intercept.training_error,
        )


def aggregate_training_rows(
    task: RegressionTask, labelled: DataFrame, weather: DataFrame, *group_cols: str
) -> DataFrame:
    """Build the training set. Each row aggregates ``weight`` readings with mean ``label``."""
    label = F.col(task.label).cast("double")
    aggregated = labelled.groupBy(
        *group_cols, hour_bucket("ts").alias("ts"), "temp_exterior_c"
    ).agg(
        F.count("*").alias("weight"),
        F.avg(label).alias("label"),
        F.var_pop(label).alias("label_variance"),
    )
    # The aggregate is small enough to be coalesced into one partition. Repartition it to keep
    # parallelism, since fitting makes several passes.
    num_partitions = labelled.sparkSession.sparkContext.defaultParallelism
    repartitioned = aggregated.repartition(
        num_partitions, F.xxhash64("ts", "temp_exterior_c")
    )
    return features.add_features(repartitioned, weather).drop("ts")


def train(
    task: RegressionTask, readings: DataFrame, weather: DataFrame, as_of: datetime
) -> FleetModel | None:
    """Fit a model on the full training set. Return None if it is empty or has only one class."""
    labelled = task.labelled_readings(readings, as_of)
    with cached(aggregate_training_rows(task, labelled, weather)) as aggregated:
        model = _fit(task, aggregated)
        if model is None:
            return None
        return replace(
            model, training_error=aggregated.agg(task.error(model.score())).first()[0]
        )


def _fit(task: RegressionTask, aggregated: DataFrame) -> FleetModel | None:
    summary = aggregated.agg(
        F.sum("weight").alias("rows"),
        *(_weighted_mean(F.col(name)).alias(name) for name in ("label", *FEATURES)),
        F.struct(*((F.min(name) < F.max(name)).alias(name) for name in FEATURES)).alias(
            "varies"
        ),
    ).first()
    if not summary.rows or (task.family == "binomial" and summary.label in (0.0, 1.0)):
        return None

    # Constant features are collinear with the intercept and make the normal equations singular.
    input_cols = [name for name in FEATURES if summary.varies[name]]
    fill_values = {name: summary[name] or 0.0 for name in FEATURES}
    imputed = aggregated.fillna(fill_values).withColumn("zero", F.lit(0.0))
    vectors = VectorAssembler(
        inputCols=input_cols or ["zero"], outputCol="features"
    ).transform(imputed)
    fitted = task.estimator().fit(vectors)
    coefficients = dict.fromkeys(FEATURES, 0.0) | dict(
        zip(input_cols, map(float, fitted.coefficients))
    )
    return FleetModel(
        fitted.intercept, coefficients, fill_values, summary.rows, summary.label
    )


def predict(
    df: DataFrame, temperature_model: FleetModel, rise_model: FleetModel
) -> DataFrame:
    """Add both models' predictions. A rise is predicted when its probability exceeds 0.5."""
    return df.withColumns(
        {
            "predicted_temp_c": temperature_model.score(),
            features.RISE_LABEL: rise_model.score() > 0,
        }
    )


def predict_day_ahead(
    readings: DataFrame,
    weather: DataFrame,
    temperature_model: FleetModel,
    rise_model: FleetModel,
    as_of: datetime,
) -> DataFrame:
    """Return one run's predictions. Features are device-independent, so each hour is scored once."""
    scored_hours = predict(
        features.build_forecast_features(weather, as_of), temperature_model, rise_model
    ).drop(*FEATURES)
    grid = features.build_prediction_grid(
        scored_hours, active_devices(readings, as_of), as_of
    )
    return grid.withColumn("created_at", F.lit(as_of))


def evaluate(
    task: RegressionTask,
    readings: DataFrame,
    weather: DataFrame,
    as_of: datetime,
    test_from: datetime,
) -> DataFrame:
    """Train on rows before ``test_from`` and test on the rest against a mean-label baseline."""
    is_test = F.col("ts") >= test_from
    labelled = task.labelled_readings(readings, as_of).withColumn("is_test", is_test)
    with cached(
        aggregate_training_rows(task, labelled, weather, "is_test")
    ) as aggregated:
        split_sizes = dict(aggregated.groupBy("is_test").sum("weight").collect())
        errors = (None, None)
        if model := _fit(task, aggregated.where(~F.col("is_test"))):
            scores = (model.score(), task.link(F.lit(model.mean_label)))
            errors = aggregated.where("is_test").agg(*map(task.error, scores)).first()
    return create_literal_df(
        readings.sparkSession,
        [(task.name, split_sizes.get(False, 0), split_sizes.get(True, 0), *errors)],
        """model STRING, train_rows BIGINT, test_rows BIGINT,
        test_error DOUBLE, baseline_error DOUBLE""",
    )
