"""Predict ride fares, trip durations and cancellation risk."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.measures import safe_divide
from kerbside.functions.text import TIME_PATTERN, matches
from kerbside.sources.storage import Scratch
from kerbside.warehouse.events import with_cancelled_by
from kerbside.warehouse.lookups import completed_bookings, with_lookup_names
from kerbside.warehouse.schema import VEHICLE
from kerbside.warehouse.store import Source, Warehouse, open_tables

# Bookings before this date form the training set; the rest form the test set.
CUTOFF = date(2024, 7, 1)

_HOUR = f"IF({matches('booking_time', TIME_PATTERN)}, left(booking_time, 2), NULL)"
_TIME_TRUNCATED_TO_HOUR = f"{_HOUR} || ':00:00' AS booking_time"
# Knots of the trip time spline, in km.
_SPLINE_KNOTS = (1, 2, 4, 8, 16, 32)
# Strength of the prior that shrinks category effects to zero; it only matters for rare categories.
_SHRINKAGE = 10.0


def fare_model(
    spark: SparkSession, source: Source, root: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Fit a base fare and a price per kilometre for each vehicle type, and predict test set fares.

    The regression coefficients and test errors are saved to the ``fare_lines`` table.
    """
    tables = open_tables(spark, source)
    priced_bookings = completed_bookings(tables).dropna(
        subset=["booking_value", "ride_distance"]
    )
    rides = with_lookup_names(priced_bookings, tables, VEHICLE, how="inner")
    has_variance = "min(ride_distance) < max(ride_distance)"
    coefficients = (
        rides.filter(F.col("booking_date") < cutoff)
        .groupBy("vehicle_type_name")
        .agg(
            F.count("*").alias("training_rides"),
            F.expr(
                f"IF({has_variance}, regr_intercept(booking_value, ride_distance), NULL) intercept"
            ),
            F.expr(
                f"IF({has_variance}, regr_slope(booking_value, ride_distance), NULL) slope"
            ),
        )
    )
    test_rides = rides.filter(F.col("booking_date") >= cutoff)
    with Scratch(spark, "fare-lines") as scratch, Warehouse(
        spark, root
    ).transaction() as txn:
        coefficients = scratch.materialize(coefficients)
        txn.save("fare_predictions", predict_fares(test_rides, coefficients))
        predictions = txn.read("fare_predictions")
        metrics = predictions.groupBy("vehicle_type_name").agg(
            F.count("*").alias("later_rides"),
            F.expr("avg(abs(predicted_value - booking_value)) AS mean_absolute_error"),
        )
        txn.save("fare_lines", coefficients.join(metrics, "vehicle_type_name", "left"))
    return predictions


def predict_fares(rides: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Predict each ride's fare from its vehicle type's coefficients, or null if there are none."""
    return rides.join(coefficients, "vehicle_type_name", "left").selectExpr(
        "booking_id",
        "vehicle_type_name",
        "ride_distance",
        "booking_value",
        "coalesce(training_rides, 0) AS training_rides",
        "intercept + slope * ride_distance AS predicted_value",
    )


def trip_time_model(
    spark: SparkSession, source: Source, root: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict test set trip minutes from a distance spline scaled by vehicle and hour factors.

    The model is fit on the ``asinh`` scale, a log-like transform defined at 0. This makes the model
    linear and limits the influence of outliers. The test error and model path are saved to the
    ``trip_time_model`` table.
    """
    rides = completed_bookings(open_tables(spark, source)).filter(
        "ride_distance IS NOT NULL"
    )
    is_training = F.col("booking_date") < cutoff
    examples = _aggregate_weighted_examples(
        rides.filter(is_training & F.isnotnull("avg_ctat")),
        ["ride_distance", "vehicle_type_id", _TIME_TRUNCATED_TO_HOUR],
        F.expr("avg(asinh(avg_ctat)) AS label"),
    )
    spline_features = {"km": "asinh(ride_distance)"}
    spline_features |= {
        f"km_{knot}": f"greatest(asinh(ride_distance) - asinh({knot}), 0)"
        for knot in _SPLINE_KNOTS
    }
    model = _fit(
        examples,
        _build_feature_stages(
            spline_features, {"vehicle": "vehicle_type_id", "hour": _HOUR}, slots=1 << 9
        ),
        lambda _: LinearRegression(solver="normal", regParam=1e-6, weightCol="weight"),
    )
    minutes = F.expr("round(sinh(greatest(prediction, 0)), 2)")
    predictions = _predict(
        model, rides.filter(~is_training), "predicted_minutes", minutes
    )
    return _save_model_and_predictions(
        Warehouse(spark, root),
        "trip_time",
        model,
        predictions.selectExpr(
            "booking_id", "avg_ctat AS actual_minutes", "predicted_minutes"
        ),
        trip_time_quality,
    )


def trip_time_quality(predictions: DataFrame) -> DataFrame:
    """Return one row with the ride count and mean absolute error of trip time predictions."""
    return predictions.selectExpr(
        "count(actual_minutes) AS later_rides",
        "avg(abs(predicted_minutes - actual_minutes)) AS mean_absolute_error",
    )


def cancellation_risk_model(
    spark: SparkSession, source: Source, root: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict test set cancellation probability from wait time, vehicle, hour and pickup location.

    The evaluation metrics and model path are saved to the ``cancellation_risk_model`` table.
    """
    tables = open_tables(spark, source)
    bookings_with_wait = with_cancelled_by(
        tables.read("bookings").filter("avg_vtat IS NOT NULL"), tables
    )
    bookings = bookings_with_wait.selectExpr(
        "*", "cancelled_by IS NOT NULL AS cancelled"
    )
    is_training = F.col("booking_date") < cutoff
    input_cols = ["avg_vtat", "vehicle_type_id", "pickup_location_id"]
    numeric_features = {"wait": "double(avg_vtat)"}
    categorical_features = {
        "vehicle": "vehicle_type_id",
        "hour": _HOUR,
        "pickup": "pickup_location_id",
    }
    model = _fit(
        _aggregate_weighted_examples(
            bookings.filter(is_training),
            [*input_cols, _TIME_TRUNCATED_TO_HOUR, "int(cancelled) label"],
        ),
        _build_feature_stages(numeric_features, categorical_features, slots=1 << 14),
        lambda booking_count: LogisticRegression(
            family="binomial",
            regParam=_SHRINKAGE / booking_count,
            standardization=False,
            maxIter=25,
            weightCol="weight",
        ),
    )
    risk = F.round(vector_to_array("probability")[1], 4)
    predictions = _predict(model, bookings.filter(~is_training), "risk", risk)
    return _save_model_and_predictions(
        Warehouse(spark, root),
        "cancellation_risk",
        model,
        predictions.select("booking_id", "cancelled", "risk"),
        risk_quality,
    )


def risk_quality(predictions: DataFrame) -> DataFrame:
    """Return one row with calibration metrics and ROC AUC for risks rounded to four decimals."""
    negatives_below = F.sum("kept").over(Window.orderBy("risk")) - F.col("kept") / 2
    return (
        predictions.filter("risk IS NOT NULL")
        .groupBy("risk")
        .agg(F.count("*").alias("rides"), F.count_if("cancelled").alias("lost"))
        .selectExpr("*", "double(rides - lost) AS kept")
        .withColumn("well_ordered", F.col("lost") * negatives_below)
        .agg(
            F.sum("rides").alias("later_rides"),
            safe_divide(F.sum("lost"), F.sum("rides")).alias("cancelled_share"),
            safe_divide(F.expr("sum(risk * rides)"), F.sum("rides")).alias("mean_risk"),
            safe_divide(F.sum("well_ordered"), F.sum("lost") * F.sum("kept")).alias(
                "area_under_roc"
            ),
        )
    )


def _aggregate_weighted_examples(
    bookings: DataFrame, group_exprs: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate to one weighted example per group, so training never rescans the bookings."""
    return bookings.groupBy(*map(F.expr, group_exprs)).agg(
        F.count("*").alias("weight"), *agg_exprs
    )


def _build_feature_stages(
    numeric_features: Mapping[str, str],
    categorical_features: Mapping[str, str],
    slots: int,
) -> list[Transformer]:
    """Build the pipeline stages that assemble a feature vector from named SQL expressions.

    Feature hashing bounds the model size regardless of cardinality and handles null and unseen ids.
    """
    select_exprs = [f"{expr} AS {name}" for name, expr in numeric_features.items()]
    select_exprs += [
        f"string({expr}) AS {name}" for name, expr in categorical_features.items()
    ]
    return [
        SQLTransformer(statement=f"SELECT *, {', '.join(select_exprs)} FROM __THIS__"),
        FeatureHasher(
            inputCols=list(categorical_features), outputCol="hashed", numFeatures=slots
        ),
        VectorAssembler(inputCols=[*numeric_features, "hashed"], outputCol="features"),
    ]


def _fit(
    examples: DataFrame,
    feature_stages: list[Transformer],
    make_estimator: Callable[[int], Estimator],
) -> PipelineModel | None:
    """Fit a pipeline on the weighted ``examples``, or return None if there are none.

    ``make_estimator`` receives the number of bookings that the examples represent.
    """
    with Scratch(examples.sparkSession, "examples") as scratch:
        examples = scratch.materialize(examples)
        booking_count = examples.agg(F.sum("weight")).first()[0]
        return (
            Pipeline(stages=[*feature_stages, make_estimator(booking_count)]).fit(
                examples
            )
            if booking_count
            else None
        )


def _predict(
    model: PipelineModel | None, df: DataFrame, output_col: str, prediction_expr: Column
) -> DataFrame:
    if model is None:
        return df.withColumn(output_col, F.lit(None).cast("double"))
    return model.transform(df).withColumn(output_col, prediction_expr)


def _save_model_and_predictions(
    warehouse: Warehouse,
    name: str,
    model: PipelineModel | None,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Save the model, commit predictions and metrics together, and return the saved predictions."""
    model_path = model and f"{warehouse.root}/models/{name}-{uuid.uuid4().hex}"
    if model:
        model.save(model_path)
    with warehouse.transaction() as txn:
        txn.save(f"{name}_predictions", predictions)
        saved_predictions = txn.read(f"{name}_predictions")
        model_summary = evaluate(saved_predictions).withColumn(
            "model_path", F.lit(model_path).cast("string")
        )
        txn.save(f"{name}_model", model_summary)
    return saved_predictions
