"""Tests for model accuracy on held-out bookings and robustness to sparse or dirty data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from kerbside.models.forecast import demand_forecast
from kerbside.models.predictors import (
    cancellation_risk_model,
    fare_model,
    trip_time_model,
)
from kerbside.models.segments import customer_segments
from kerbside.sources.tables import Dataset
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    run_sql,
    sample_folder,
    collect_sorted,
    values,
)

COMPLETED = [{"status_id": 1, "status_name": "Completed"}]
TRIKE = [{"vehicle_type_id": 1, "vehicle_type_name": "Trike"}]
PREDICTION_COLUMNS = {
    fare_model: "predicted_value",
    trip_time_model: "predicted_minutes",
    cancellation_risk_model: "risk",
}


def area_under_roc(scores, labels) -> float:
    positive_ranks = scores.rank()[labels]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (~labels).sum()


def test_fare_model_matches_least_squares_reference(spark, awkward_folder):
    for folder in (awkward_folder, sample_folder("sf0.01")):
        assert_matches_sql(fare_model(spark, folder), folder, "fare_model")


def test_fare_model_saves_coefficients_and_error_metrics(spark, tables, warehouse):
    fares = [("2024-06-01", 1, 12), ("2024-06-02", 3, 16), ("2024-07-01", 5, 23)]
    rides = [
        {
            "booking_id": day,
            "booking_date": day,
            "ride_distance": km,
            "booking_value": fare,
        }
        | {"status_id": 1, "vehicle_type_id": 1}
        for day, km, fare in fares
    ]
    folder = tables(bookings=rides, booking_statuses=COMPLETED, vehicle_types=TRIKE)
    fare_model(spark, folder, warehouse.root)
    assert tuple(warehouse.read("fare_lines").first()) == pytest.approx(
        ("Trike", 2, 10, 2, 1, 3)
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_trip_time_mae_is_at_most_half_of_median_baseline(spark, warehouse, size):
    folder = sample_folder(size)
    predictions_pdf = trip_time_model(spark, folder, warehouse.root).toPandas()
    actual = predictions_pdf.actual_minutes.astype(float)
    [(median,)] = run_sql(
        folder,
        """SELECT median(avg_ctat::DOUBLE) FROM (${named_bookings})
           WHERE completed AND ride_distance IS NOT NULL AND booking_date < '2024-07-01'""",
    )
    mae = (predictions_pdf.predicted_minutes - actual).abs().mean()
    assert mae <= (actual - median).abs().mean() / 2
    assert (predictions_pdf.predicted_minutes >= 0).all()

    metadata = warehouse.read("trip_time_model").first()
    assert metadata.mean_absolute_error == pytest.approx(mae)
    bookings_df = Dataset(spark, folder).read("bookings")
    assert (
        PipelineModel.load(metadata.model_path)
        .transform(bookings_df)
        .first()
        .prediction
        > 0
    )


@pytest.mark.parametrize(("size", "least_gain"), [("sf0.01", -0.01), ("sf0.1", 0.0)])
def test_risk_is_calibrated_and_meets_wait_time_baseline_auc(
    spark, warehouse, size, least_gain
):
    folder = sample_folder(size)
    waits_df = (
        Dataset(spark, folder)
        .read("bookings")
        .selectExpr("booking_id", "double(avg_vtat)")
    )
    risks_df = cancellation_risk_model(spark, folder, warehouse.root)
    predictions_pdf = risks_df.join(waits_df, "booking_id").toPandas()
    auc = area_under_roc(predictions_pdf.risk, predictions_pdf.cancelled)
    assert (
        auc - area_under_roc(predictions_pdf.avg_vtat, predictions_pdf.cancelled)
        > least_gain
    )
    assert abs(predictions_pdf.risk.mean() - predictions_pdf.cancelled.mean()) <= 0.04
    assert warehouse.read(
        "cancellation_risk_model"
    ).first().area_under_roc == pytest.approx(auc)


@pytest.mark.parametrize("model", PREDICTION_COLUMNS, ids=lambda model: model.__name__)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, tables, awkward_folder, model
):
    data = generate_edge_case_tables(seed=1)
    holdout = [
        row
        for row in data["bookings"]
        if str(row.get("booking_date") or "") >= "2024-07"
    ]
    for row in holdout:
        row["avg_ctat"] = 999
        row["booking_value"] = None if row["booking_value"] is None else 1
    ids = {row["booking_id"] for row in holdout}
    data["cancellations"] = [
        r for r in data["cancellations"] if r["booking_id"] not in ids
    ]
    columns = ("booking_id", PREDICTION_COLUMNS[model])
    expected = collect_sorted(model(spark, awkward_folder), *columns)
    assert (
        expected and collect_sorted(model(spark, tables(**data)), *columns) == expected
    )


@pytest.mark.parametrize(
    ("model", "from_one_ride"),
    [(fare_model, None), (trip_time_model, 7.0), (cancellation_risk_model, 0.0)],
)
def test_handles_empty_and_single_row_training_sets(
    spark, tables, model, from_one_ride
):
    ride = {
        "status_id": 1,
        "vehicle_type_id": 1,
        "ride_distance": 2,
        "booking_value": 9,
    }
    ride |= {"avg_vtat": 3, "avg_ctat": 7}
    train_row = {**ride, "booking_id": "B1", "booking_date": "2024-06-30"}
    holdout_row = {**ride, "booking_id": "B2", "booking_date": "2024-07-01"}
    for bookings, expected in (
        ([holdout_row], None),
        ([train_row, holdout_row], from_one_ride),
    ):
        folder = tables(
            bookings=bookings, booking_statuses=COMPLETED, vehicle_types=TRIKE
        )
        assert values(model(spark, folder), PREDICTION_COLUMNS[model]) == [expected]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_deterministic(spark, warehouse, size):
    segments_df = customer_segments(spark, sample_folder(size), warehouse.root)
    segments_pdf = segments_df.toPandas()
    spend = segments_pdf.total_spend.clip(lower=0)
    points = np.c_[
        segments_pdf.recency_days, np.log1p(segments_pdf.booking_count), np.log1p(spend)
    ]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[segments_pdf.segment == i].mean(axis=0) for i in range(5)]
    )
    nearest_centroid = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == segments_pdf.segment).mean() >= 0.98
    assert ((points - centroids[segments_pdf.segment]) ** 2).sum() <= 0.35 * (
        points**2
    ).sum()
    profiles = np.array(collect_sorted(warehouse.read("segment_profiles")))
    assert profiles[:, 2:] == pytest.approx(centroids, abs=1e-6)
    assert collect_sorted(
        customer_segments(spark, sample_folder(size))
    ) == collect_sorted(segments_df)


def test_customers_with_identical_features_share_a_segment(spark, tables):
    rows = [
        {"booking_id": key, "customer_id": key, "booking_date": "2024-01-01"}
        for key in "abc"
    ]
    actual = collect_sorted(customer_segments(spark, tables(bookings=rows)))
    assert actual == [(key, 1, 0.0, 0, 0) for key in "abc"]
    rows.append({"booking_id": "d", "customer_id": "d", "booking_date": "2023-01-01"})
    assert values(customer_segments(spark, tables(bookings=rows)), "segment") == [
        0,
        0,
        0,
        1,
    ]


def test_forecast_beats_seasonal_naive_baseline(spark):
    forecast_pdf = demand_forecast(spark, sample_folder("sf0.1")).toPandas()
    mae = (forecast_pdf.forecast_bookings - forecast_pdf.actual_bookings).abs().mean()
    assert (
        mae
        < (forecast_pdf.last_week_bookings - forecast_pdf.actual_bookings).abs().mean()
    )


def test_forecast_uses_only_historical_data(spark, tables, awkward_folder):
    forecast_df = demand_forecast(spark, awkward_folder)
    assert_matches_sql(
        forecast_df, awkward_folder, "forecast_days", ["forecast_bookings"]
    )
    assert all(
        prediction >= 0 for prediction in values(forecast_df, "forecast_bookings")
    )
    history = generate_edge_case_tables(seed=1)
    history["bookings"] = [
        r for r in history["bookings"] if r.get("booking_date") != "2024-09-30"
    ]
    refit_df = demand_forecast(spark, tables(**history))
    assert collect_sorted(refit_df.drop("actual_bookings")) == collect_sorted(
        forecast_df.drop("actual_bookings")
    )


def test_old_bookings_affect_forecast(spark, tables):
    def run_forecast(*days):
        rides = [{"booking_id": n, "booking_date": day} for n, day in enumerate(days)]
        folder = tables(
            bookings=[r | {"vehicle_type_id": 1} for r in rides], vehicle_types=TRIKE
        )
        return values(demand_forecast(spark, folder), "forecast_bookings")

    history = ["2023-01-01", *(f"2024-08-{day}" for day in range(10, 30))]
    assert run_forecast(*history) != run_forecast(*history, *["2023-09-01"] * 50)


def test_forecasts_only_vehicle_types_with_history(spark, tables):
    first_dates = {
        "Old": "2020-01-01",
        "Recent": "2024-09-02",
        "Upcoming": "2024-09-03",
    }
    type_rows = list(enumerate(first_dates))
    folder = tables(
        vehicle_types=[
            {"vehicle_type_id": n, "vehicle_type_name": name} for n, name in type_rows
        ],
        bookings=[
            {
                "booking_id": name,
                "vehicle_type_id": n,
                "booking_date": first_dates[name],
            }
            for n, name in type_rows
        ],
    )
    forecast_df = demand_forecast(spark, folder).where(
        "forecast_bookings BETWEEN 0 AND 1"
    )
    assert values(forecast_df, "vehicle_type_name") == ["Old"] * 28 + ["Recent"] * 28


@pytest.mark.parametrize(
    "model", [*PREDICTION_COLUMNS, customer_segments, demand_forecast]
)
def test_empty_input_returns_no_rows(spark, empty_folder, model):
    assert model(spark, empty_folder).isEmpty()
