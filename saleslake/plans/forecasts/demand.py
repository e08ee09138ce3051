"""Demand forecasts: units per item, and expected orders per customer and item.

All forecasts use the dated order lines of known customers and items, regardless of delivery status.
The ``publish_*`` functions also export their result as CSV.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc,
    greatest,
    lit,
    try_divide,
    when,
)

from saleslake.functions.numbers import tenths, round_float_noise
from saleslake.operators.ranking import top_n, top_n_per_group
from saleslake.operators.series import with_days_after
from saleslake.operators.weekly_model import fit_weekly_model, predict
from saleslake.plans.marts.order_lines import get_demand_lines
from saleslake.plans.marts.selection import NO_FILTERS, Selection
from saleslake.plans.warehouse.facts import read_order_fact
from saleslake.sources.exports import export_csv
from saleslake.sources.scratch import materialize
from saleslake.sources.tables import Lake

HORIZON = 30
VALID_HORIZONS = range(7, 91)
MIN_DAYS_FOR_MODEL = 5
ITEMS_PER_CUSTOMER = 5
TOP_ITEMS_LIMIT = 15


def units_per_day(lines: DataFrame) -> DataFrame:
    """Sum ordered units by day and item name. Days without orders have no row."""
    grouped = lines.groupBy(col("order_date").alias("date"), "item_name")
    return grouped.agg(F.sum("qty").alias("daily_units"))


def forecast_items(
    history: DataFrame, today: date, horizon: int = HORIZON
) -> DataFrame:
    """Forecast each item's ``units_per_day`` for ``horizon`` days. ``history`` is read twice.

    Items with too few order days fall back to their 'average', starting tomorrow. All others get
    non-negative 'model' rows after their own last order date, plus 'history' rows for charting.
    """
    _check_horizon(horizon)
    models = materialize(fit_weekly_model(history, "item_name", "date", "daily_units"))
    use_model = col("days") >= MIN_DAYS_FOR_MODEL
    start = when(use_model, col("last_day")).otherwise(lit(today))
    prediction = greatest(predict(col("model"), col("date")), lit(0.0))
    forecast = with_days_after(models, start, horizon, "date").select(
        "item_name",
        "date",
        when(use_model, "model").otherwise("average").alias("kind"),
        tenths(when(use_model, prediction).otherwise(col("mean"))).alias(
            "predicted_units"
        ),
    )
    actuals = history.join(
        models.filter(use_model).select("item_name"), "item_name", "left_semi"
    )
    return forecast.union(
        actuals.select("item_name", "date", lit("history"), "daily_units")
    )


def after_last_order(forecast: DataFrame, history: DataFrame) -> DataFrame:
    """Return the forecast rows after the latest order date across all items."""
    predictions = forecast.filter(col("kind") != "history")
    return predictions.filter(col("date") > history.agg(F.max("date")).scalar())


def top_items(forecast: DataFrame, n: int = TOP_ITEMS_LIMIT) -> DataFrame:
    """Return the top ``n`` items by total predicted units."""
    totals = forecast.groupBy("item_name").agg(
        count("*").cast("int").alias("forecast_days"),
        tenths(F.sum("predicted_units")).alias("predicted_units"),
    )
    return top_n(totals, "predicted_units", "item_name", n)


def activity_scores(lines: DataFrame, today: date) -> DataFrame:
    """Score each customer by order count, discounted by the days since their last order."""
    days_since_last_order = datediff(lit(today), F.max("order_date"))
    order_count = count_distinct("sales_order_id")
    return lines.groupBy("customer_name").agg(
        days_since_last_order.alias("days_since_last_order"),
        order_count.alias("num_orders"),
        F.sum("qty").alias("total_qty"),
        try_divide(order_count, days_since_last_order + 1).alias("likelihood_score"),
    )


def forecast_customer_items(lines: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast each customer's top items by spreading their total historical units evenly over the
    ``horizon`` days after the latest order date across all customers."""
    _check_horizon(horizon)
    totals = materialize(
        lines.groupBy("customer_name", "item_name").agg(
            round_float_noise(F.sum("qty")).alias("units"),
            F.max("order_date").alias("last_order"),
        )
    )
    most_ordered = top_n_per_group(
        totals, "customer_name", "units", "item_name", ITEMS_PER_CUSTOMER
    )
    daily = most_ordered.withColumn("predicted_units", tenths(col("units") / horizon))
    last_order_date = totals.agg(F.max("last_order")).scalar()
    return with_days_after(daily, last_order_date, horizon, "predicted_date").select(
        "customer_name", "item_name", "predicted_date", "predicted_units"
    )


def publish_history(lines: DataFrame, lake: Lake) -> DataFrame:
    """Return ``units_per_day`` and export all rows as CSV."""
    history = materialize(units_per_day(lines))
    export_csv(history, lake.path("downloads/daily_item_units"))
    return history


def publish_item_forecast(
    history: DataFrame, lake: Lake, today: date, horizon: int = HORIZON
) -> DataFrame:
    """Return ``forecast_items`` and export the rows after the latest order date as CSV."""
    forecast = forecast_items(history, today, horizon)
    export_csv(
        after_last_order(forecast, history), lake.path("downloads/item_demand_forecast")
    )
    return forecast


def publish_scores(lines: DataFrame, lake: Lake, today: date) -> DataFrame:
    """Return ``activity_scores`` and export them as CSV, sorted by descending score."""
    scores = materialize(activity_scores(lines, today))
    sorted_scores = scores.orderBy(desc("likelihood_score"), "customer_name")
    export_csv(sorted_scores, lake.path("downloads/customer_activity_scores"))
    return scores


def publish_customer_items(
    lines: DataFrame, lake: Lake, horizon: int = HORIZON
) -> DataFrame:
    """Return and export ``forecast_customer_items``; the CSV sorts by date, customer, units desc."""
    forecast = forecast_customer_items(lines, horizon)
    sort_columns = [
        "predicted_date",
        "customer_name",
        desc("predicted_units"),
        "item_name",
    ]
    export_csv(
        forecast.orderBy(*sort_columns), lake.path("downloads/customer_item_forecast")
    )
    return forecast


def _check_horizon(horizon: int) -> None:
    if horizon not in VALID_HORIZONS:
        raise ValueError(
            f"The horizon must be {VALID_HORIZONS[0]} to {VALID_HORIZONS[-1]} days, not {horizon}"
        )


def _read_demand_lines(
    spark: SparkSession, data_dir: str, selection: Selection
) -> DataFrame:
    fact = read_order_fact(spark, data_dir, selection.start_date, selection.end_date)
    return get_demand_lines(fact, selection)


def daily_item_units(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    selection: Selection = NO_FILTERS,
) -> DataFrame:
    """Return units ordered per day and item, the demand forecast's training data. Writes a CSV."""
    return publish_history(
        _read_demand_lines(spark, data_dir, selection), Lake.at(spark, out_dir)
    )


def item_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    selection: Selection = NO_FILTERS,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast each item's daily units from its trend and weekly seasonality. Writes a CSV."""
    _check_horizon(horizon)
    history = materialize(units_per_day(_read_demand_lines(spark, data_dir, selection)))
    return publish_item_forecast(
        history, Lake.at(spark, out_dir), selection.today, horizon
    )


def top_forecast_items(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = NO_FILTERS,
    horizon: int = HORIZON,
) -> DataFrame:
    """Return the top 15 items by predicted units after the latest order date."""
    _check_horizon(horizon)
    history = materialize(units_per_day(_read_demand_lines(spark, data_dir, selection)))
    return top_items(
        after_last_order(forecast_items(history, selection.today, horizon), history)
    )


def customer_activity_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    selection: Selection = NO_FILTERS,
) -> DataFrame:
    """Score each customer's likelihood to reorder by recency and frequency. Writes a CSV."""
    lines = _read_demand_lines(spark, data_dir, selection)
    return publish_scores(lines, Lake.at(spark, out_dir), selection.today)


def customer_item_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    selection: Selection = NO_FILTERS,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast daily units for each customer's five most ordered items. Writes a CSV."""
    lines = _read_demand_lines(spark, data_dir, selection)
    return publish_customer_items(lines, Lake.at(spark, out_dir), horizon)
