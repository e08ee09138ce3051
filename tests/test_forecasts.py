"""Tests for the forecast models against iterative reference code, NumPy and holdout data."""

from collections import defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_EVEN, Decimal
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, sqrt, when

from saleslake.operators import weekly_model
from saleslake.operators.smoothing import fit_trend_smoothing, smooth_to_day
from saleslake.plans.forecasts import demand, revenue
from saleslake.plans.marts.invoices_sql import BILLED_CTES, INVOICE_DAILY_TREND
from saleslake.plans.marts.quotations_sql import QUOTATION_DAILY_TREND
from saleslake.plans.periods import REPORT_DATE
from tests.comparing import (
    assert_same_rows,
    read_csv_rows,
    query_duckdb,
    get_reference_sql,
)

START_DATE = date(2025, 1, 6)
SERIES_SCHEMA = "key string, day date, value double"


def date_at_offset(offset):
    return START_DATE + timedelta(days=int(offset))


def reference_holt_smoothing(values, alpha, beta, level, trend):
    """Run Holt smoothing iteratively and return the final level, trend and total squared error."""
    squared_error = 0.0
    for value in values:
        squared_error += (value - level - trend) ** 2
        new_level = alpha * value + (1 - alpha) * (level + trend)
        level, trend = new_level, beta * (new_level - level) + (1 - beta) * trend
    return level, trend, squared_error


def fill_missing_days(daily_values):
    num_days = (max(daily_values) - min(daily_values)).days + 1 if daily_values else 0
    return [
        daily_values.get(min(daily_values) + timedelta(days=step), 0.0)
        for step in range(num_days)
    ]


def assert_forecast_matches_reference(forecast_df, daily_values):
    """Assert the fitted parameters reproduce the forecast and fit no worse than a grid search."""
    rows = sorted(forecast_df.collect())
    values = fill_missing_days(daily_values)
    if len(values) < 2:
        assert rows == []
        return
    alpha, beta, *initial_state = rows[0][3:]
    level, trend, squared_error = reference_holt_smoothing(
        values, alpha, beta, *initial_state
    )
    assert 0 <= alpha <= 1 and 0 <= beta <= 1
    steps = range(1, 91)
    assert [row[:2] for row in rows] == [
        (max(daily_values) + timedelta(days=n), n) for n in steps
    ]
    assert [row[2] for row in rows] == pytest.approx(
        [level + n * trend for n in steps], rel=1e-9
    )
    grid = product([0.01, 0.03, 0.1, 0.3, 0.6, 0.9], repeat=2)
    assert squared_error <= min(
        reference_holt_smoothing(values, *params, values[0], 0)[2] for params in grid
    )


def test_sales_forecast_and_customer_allocation(spark, data_dir, lake):
    forecast_df = revenue.invoice_sales_forecast(spark, data_dir, lake.root)
    assert_forecast_matches_reference(
        forecast_df,
        {row[0]: row[2] for row in query_duckdb(data_dir, INVOICE_DAILY_TREND)},
    )
    header, csv_rows = read_csv_rows(lake.path("downloads/invoice_sales_forecast"))
    assert header == ["date", "forecasted_sales"]
    daily_totals = sorted(forecast_df.select(header).collect())
    assert [
        (date.fromisoformat(day), float(value)) for day, value in csv_rows
    ] == daily_totals

    sales_sql = (
        "SELECT customer, sum(sales) FROM billed WHERE customer NOT NULL GROUP BY ALL"
    )
    sales = dict(query_duckdb(data_dir, f"WITH {BILLED_CTES} {sales_sql}"))
    shares = {
        customer: amount / sum(sales.values()) for customer, amount in sales.items()
    }
    expected = [
        (customer, day, share, total, share * total)
        for customer, share in shares.items()
        for day, total in daily_totals
    ]
    assert_same_rows(
        revenue.customer_sales_forecast(spark, data_dir, lake.root), expected
    )
    header, csv_rows = read_csv_rows(lake.path("downloads/customer_sales_forecast"))
    assert header == ["customer", "date", "forecasted_sales"] and len(csv_rows) == len(
        expected
    )


def test_quotation_forecast(spark, data_dir, lake):
    forecast_df = revenue.quotation_value_forecast(spark, data_dir, lake.root)
    assert_forecast_matches_reference(
        forecast_df,
        {row[0]: row[2] for row in query_duckdb(data_dir, QUOTATION_DAILY_TREND)},
    )
    header, csv_rows = read_csv_rows(lake.path("downloads/quotation_value_forecast"))
    assert header == ["date", "forecast_value"] and len(csv_rows) == forecast_df.count()


@pytest.mark.parametrize("values", [[5.0], [0.1, 0.2, -0.3], [3.0, -4.0]])
def test_quotation_forecast_is_empty_for_single_day_or_non_positive_total(
    spark, values
):
    rows = [(date_at_offset(day), value) for day, value in enumerate(values)]
    quotations_df = spark.createDataFrame(
        rows, "transaction_date date, net_total double"
    )
    assert revenue.forecast_quoted_value(quotations_df).isEmpty()


def test_trend_smoothing_fits_parameters_per_series(spark):
    noise = np.random.default_rng(1).normal(size=300)
    series = {
        "two days": [1.0, 4.0],
        "constant": [7.0] * 20,
        "noisy line": 100 + 2 * np.arange(300) + noise,
        "random walk": np.cumsum(noise),
    }
    rows = [
        (key, date_at_offset(n), float(y))
        for key in series
        for n, y in enumerate(series[key])
    ]
    fitted_df = fit_trend_smoothing(
        spark.createDataFrame(rows, SERIES_SCHEMA), "day", "value", ["key"]
    )
    fits = {fit.key: fit for fit in fitted_df.collect()}

    for key, fit in fits.items():
        expected = reference_holt_smoothing(
            series[key], fit.alpha, fit.beta, fit.initial_level, fit.initial_trend
        )
        assert expected == pytest.approx(
            (fit.level, fit.trend, fit.squared_error), abs=1e-6
        )
    assert (fits["two days"].level, fits["two days"].trend) == pytest.approx((4, 3))
    assert (fits["constant"].level, fits["constant"].trend) == pytest.approx((7, 0))
    linear_fit = fits["noisy line"]
    assert (
        linear_fit.alpha < 0.1
        and linear_fit.level + 90 * linear_fit.trend
        == pytest.approx(100 + 2 * 389, abs=2)
    )
    assert fits["random walk"].alpha > 0.7


@pytest.mark.parametrize(
    ("alpha", "beta"),
    [(0.1, 0.05), (0.9, 0.05), (0.75, 1 / 3), (1, 1), (1, 0), (0.3, 0), (0, 0.5)],
)
def test_weighted_sums_match_iterative_smoothing(spark, alpha, beta):
    sales = {
        "old": {0: 50.0, 1: -20.0, 390: 7.5},
        "new": {400: 3.0},
        "quiet": {2: 0.0, 397: 9.0},
    }
    rows = [
        (key, date_at_offset(day), value)
        for key in sales
        for day, value in sales[key].items()
    ]
    daily_df = spark.createDataFrame(rows, SERIES_SCHEMA)
    expected = []
    for key, daily_values in sales.items():
        first, *rest = [
            daily_values.get(day, 0.0) for day in range(min(daily_values), 401)
        ]
        expected.append(
            (
                key,
                1 + len(rest),
                *reference_holt_smoothing(rest, alpha, beta, first, 0.0)[:2],
            )
        )
    states_df = smooth_to_day(
        daily_df, "day", "value", ["key"], lit(date_at_offset(400)), alpha, beta
    )
    assert_same_rows(states_df, expected)


def test_weekly_model_matches_ridge_regression(spark):
    rng = np.random.default_rng(2)
    days = np.array([day for day in rng.choice(200, 40, replace=False) if day % 7 != 3])
    values = rng.gamma(2, 5, len(days))

    def design_matrix(days):
        return np.column_stack([np.ones(len(days)), days, np.eye(7)[days % 7]])

    ols_weights, _, rank, _ = np.linalg.lstsq(design_matrix(days), values)
    scaled_rss = np.sum((values - design_matrix(days) @ ols_weights) ** 2) / np.mean(
        values**2
    )
    noise_variance = (scaled_rss + 1) / (len(days) - rank + 1)
    penalty_scales = [
        0,
        weekly_model.TREND_DAYS,
        *[1 / weekly_model.WEEKDAY_SPREAD] * 7,
    ]
    penalty = noise_variance * np.diag(penalty_scales) ** 2
    ridge_weights = np.linalg.solve(
        design_matrix(days).T @ design_matrix(days) + penalty,
        design_matrix(days).T @ values,
    )

    rows = [
        ("k", date_at_offset(day), float(value))
        for day, value in zip(days, values, strict=True)
    ]
    daily_df = spark.createDataFrame(rows, SERIES_SCHEMA)
    fitted_df = weekly_model.fit_weekly_model(daily_df, "key", "day", "value")
    future_days = np.arange(200, 214)
    predictions_df = fitted_df.select(
        [
            weekly_model.predict(col("model"), lit(date_at_offset(d)))
            for d in future_days
        ]
    )
    assert list(predictions_df.first()) == pytest.approx(
        design_matrix(future_days) @ ridge_weights, rel=1e-7
    )


@pytest.mark.parametrize(
    ("base", "slope", "offsets"),
    [
        (20, 0.5, [0, 4, -3, 8, 1, -9, -12]),
        (0, 3, [0] * 7),
        (1, 0.001, [500, 0, 0, 0, 0, 0, 0]),
    ],
)
def test_model_trained_on_six_months_predicts_holdout_quarter(
    spark, base, slope, offsets
):
    actuals = {
        date_at_offset(day): float(base + slope * day + offsets[day % 7])
        for day in range(182 + 90)
    }
    train_rows = [
        ("item", day, units)
        for day, units in actuals.items()
        if day < date_at_offset(182)
    ]
    history_df = spark.createDataFrame(
        train_rows, "item_name string, date date, daily_units double"
    )
    forecast_df = demand.forecast_items(history_df, REPORT_DATE, horizon=90).filter(
        "kind = 'model'"
    )
    errors = [
        abs(row.predicted_units - actuals[row.date]) for row in forecast_df.collect()
    ]
    assert len(errors) == 90 and max(errors) < 0.02 * max(
        units for *_, units in train_rows
    )


def test_item_forecast_does_not_overfit_noisy_demand(spark):
    rng = np.random.default_rng(4)
    train_rows = [
        (f"item {item}", date_at_offset(day), float(rng.exponential(10)))
        for item in range(200)
        for day in rng.choice(120, 12, replace=False)
    ]
    train_rows += [("never sold", date_at_offset(day), 0.0) for day in range(5)]
    history_df = spark.createDataFrame(
        train_rows, "item_name string, date date, daily_units double"
    )
    forecast_df = demand.forecast_items(history_df, REPORT_DATE).filter(
        "kind = 'model'"
    )
    true_mean = when(col("item_name") == "never sold", 0).otherwise(10)
    (rmse,) = forecast_df.agg(
        sqrt(avg((col("predicted_units") - true_mean) ** 2))
    ).first()
    standard_error = 10 / np.sqrt(12)
    assert rmse < 1.25 * standard_error


def test_item_forecast_and_top_items_ranking(spark, data_dir, lake):
    histories = defaultdict(dict)
    for day, item, units in query_duckdb(
        data_dir, get_reference_sql(demand.daily_item_units)
    ):
        histories[item][day] = units
    rows = demand.item_demand_forecast(spark, data_dir, lake.root).collect()
    forecasts = defaultdict(lambda: defaultdict(dict))
    for item, day, kind, units in rows:
        forecasts[item][kind][day] = units
    assert forecasts.keys() == histories.keys() and len(
        {row[:2] for row in rows}
    ) == len(rows)

    range_checks = []
    for item, history in histories.items():
        forecast, units = forecasts[item], history.values()
        if len(history) < 5:
            mean = (Decimal(str(sum(units))) / len(units)).quantize(
                Decimal("0.1"), ROUND_HALF_EVEN
            )
            assert forecast == {
                "average": dict.fromkeys(next_30_days(REPORT_DATE), float(mean))
            }
            continue
        assert (
            forecast.keys() == {"history", "model"} and forecast["history"] == history
        )
        assert sorted(forecast["model"]) == next_30_days(max(history))
        predictions = list(forecast["model"].values())
        assert all(value >= 0 and value == round(value, 1) for value in predictions)
        range_checks.append(min(units) / 2 <= np.mean(predictions) <= 2 * max(units))
    assert sum(range_checks) >= 0.9 * len(range_checks)

    last_order_date = max(
        (day for history in histories.values() for day in history), default=None
    )
    future_units = defaultdict(list)
    for item, day, _, units in rows:
        if day > last_order_date:
            future_units[item].append(units)
    header, csv_rows = read_csv_rows(lake.path("downloads/item_demand_forecast"))
    assert header[:2] == ["item_name", "date"] and len(csv_rows) == sum(
        map(len, future_units.values())
    )
    ranked_items = sorted(
        (-round(sum(units), 1), item, len(units))
        for item, units in future_units.items()
    )
    expected = [
        (rank, item, n, -units)
        for rank, (units, item, n) in enumerate(ranked_items[:15], start=1)
    ]
    assert_same_rows(demand.top_forecast_items(spark, data_dir), expected)


def next_30_days(day):
    return [day + timedelta(days=step) for step in range(1, 31)]


@pytest.mark.parametrize(
    "job", [demand.item_demand_forecast, demand.customer_item_forecast]
)
@pytest.mark.parametrize("horizon", [6, 91])
def test_forecast_rejects_out_of_range_horizon(spark, awkward, job, horizon):
    with pytest.raises(ValueError, match="7 to 90"):
        job(spark, awkward, horizon=horizon)


def test_csv_exports_are_complete_and_sorted(spark, awkward, lake):
    units_df = demand.daily_item_units(spark, awkward, lake.root)
    header, csv_rows = read_csv_rows(lake.path("downloads/daily_item_units"))
    assert header == units_df.columns
    assert_same_rows(
        [(date.fromisoformat(d), item, float(n)) for d, item, n in csv_rows], units_df
    )

    scores_df = demand.customer_activity_scores(spark, awkward, lake.root)
    _, csv_rows = read_csv_rows(lake.path("downloads/customer_activity_scores"))
    sort_keys = [float(row[-1] or "-inf") for row in csv_rows]
    assert len(csv_rows) == scores_df.count() and sort_keys == sorted(
        sort_keys, reverse=True
    )

    forecast_df = demand.customer_item_forecast(spark, awkward, lake.root, horizon=7)
    _, csv_rows = read_csv_rows(lake.path("downloads/customer_item_forecast"))
    sort_keys = [(day, customer, -float(units)) for customer, _, day, units in csv_rows]
    assert len(csv_rows) == forecast_df.count() and sort_keys == sorted(sort_keys)
    assert len({day for day, *_ in sort_keys}) == 7
