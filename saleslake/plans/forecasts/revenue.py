"""Forecasts of invoiced sales and quoted value, using exponential smoothing with a trend.

The ``publish_*`` functions also export their result as CSV.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, struct

from saleslake.functions.numbers import round_to_cents, money_total, total
from saleslake.operators.ranking import with_shares
from saleslake.operators.series import with_days_after
from saleslake.operators.smoothing import fit_trend_smoothing, smooth_to_day
from saleslake.plans.marts.invoices import read_invoices
from saleslake.plans.marts.quotations import read_quotations
from saleslake.plans.marts.selection import NO_FILTERS, Selection
from saleslake.sources.exports import export_csv
from saleslake.sources.scratch import materialize
from saleslake.sources.tables import Lake

HORIZON = 90

# Per-customer sales are too sparse to fit smoothing parameters, so these are fixed.
CUSTOMER_ALPHA = 0.1
CUSTOMER_BETA = 0.05


def forecast_sales(invoices: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast total daily sales after the latest posting date. Includes the fitted parameters."""
    return _extrapolate_trend(
        _fit_daily_trend(invoices, "posting_date", "item_amount"),
        horizon,
        "forecasted_sales",
    )


def forecast_quoted_value(quotations: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast quoted value as in ``forecast_sales``. Empty unless the quoted total is positive."""
    model = _fit_daily_trend(quotations, "transaction_date", "net_total")
    return _extrapolate_trend(
        model.filter(F.round("series_total", 6) > 0), horizon, "forecast_value"
    )


def allocate_forecast_to_customers(
    forecast: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Allocate each day of ``forecast_sales`` to customers by their share of historical sales.

    The forecast has only one row per horizon day, so it is sent to the tasks as a single array
    through a scalar subquery.
    """
    by_customer = invoices.filter("customer IS NOT NULL").groupBy("customer")
    shares = with_shares(
        by_customer.agg(money_total("item_amount").alias("sales")), {"share": "sales"}
    )
    forecast_struct = struct("date", col("forecasted_sales").alias("total_forecast"))
    forecast_array = forecast.agg(collect_list(forecast_struct)).scalar()
    return (
        shares.withColumn("days", forecast_array)
        .select("customer", "share", inline("days"))
        .select("customer", "date", "share", "total_forecast")
        .withColumn("forecasted_sales", col("share") * col("total_forecast"))
    )


def customer_trends(
    invoices: DataFrame, alpha: float = CUSTOMER_ALPHA, beta: float = CUSTOMER_BETA
) -> DataFrame:
    """Return each customer's smoothed daily sales as of the overall latest posting date."""
    valid_invoices = invoices.dropna(subset=["customer", "posting_date"])
    daily = materialize(_sales_per_customer_and_day(valid_invoices))
    daily = daily.withColumn("sales", round_to_cents("item_amount"))
    last_day = daily.agg(F.max("posting_date")).scalar()
    states = smooth_to_day(
        daily, "posting_date", "sales", ["customer"], last_day, alpha, beta
    )
    return states.withColumn(
        f"forecast_day_{HORIZON}", col("level") + HORIZON * col("trend")
    )


def publish_sales(invoices: DataFrame, lake: Lake, horizon: int = HORIZON) -> DataFrame:
    """Return ``forecast_sales`` and export date and forecast as CSV."""
    forecast = materialize(forecast_sales(invoices, horizon))
    export_rows = forecast.select("date", "forecasted_sales").orderBy("date")
    export_csv(export_rows, lake.path("downloads/invoice_sales_forecast"))
    return forecast


def publish_customer_sales(
    forecast: DataFrame, invoices: DataFrame, lake: Lake
) -> DataFrame:
    """Return ``allocate_forecast_to_customers`` and export customer, date and forecast as CSV."""
    allocations = allocate_forecast_to_customers(forecast, invoices)
    export_rows = allocations.select("customer", "date", "forecasted_sales")
    export_csv(export_rows, lake.path("downloads/customer_sales_forecast"))
    return allocations


def publish_quoted_value(
    quotations: DataFrame, lake: Lake, horizon: int = HORIZON
) -> DataFrame:
    """Return ``forecast_quoted_value`` and export date and forecast as CSV."""
    forecast = materialize(forecast_quoted_value(quotations, horizon))
    export_rows = forecast.select("date", "forecast_value").orderBy("date")
    export_csv(export_rows, lake.path("downloads/quotation_value_forecast"))
    return forecast


def _fit_daily_trend(df: DataFrame, date_col: str, amount_col: str) -> DataFrame:
    daily = (
        df.dropna(subset=date_col)
        .groupBy(date_col)
        .agg(total(amount_col).alias(amount_col))
    )
    return fit_trend_smoothing(daily, date_col, amount_col)


def _extrapolate_trend(model: DataFrame, horizon: int, output_col: str) -> DataFrame:
    return with_days_after(model, "last_day", horizon, "date").select(
        "date",
        "step",
        (col("level") + col("step") * col("trend")).alias(output_col),
        "alpha",
        "beta",
        "initial_level",
        "initial_trend",
    )


def _sales_per_customer_and_day(invoices: DataFrame) -> DataFrame:
    return invoices.groupBy("customer", "posting_date").agg(
        total("item_amount").alias("item_amount")
    )


def invoice_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    selection: Selection = NO_FILTERS,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast total sales for each day of the horizon. Writes a CSV."""
    invoices = read_invoices(spark, data_dir, selection)
    return publish_sales(invoices, Lake.at(spark, out_dir), horizon)


def customer_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    selection: Selection = NO_FILTERS,
    horizon: int = HORIZON,
) -> DataFrame:
    """Allocate the sales forecast to customers by their share of historical sales. Writes a CSV."""
    sales = materialize(
        _sales_per_customer_and_day(read_invoices(spark, data_dir, selection))
    )
    forecast = materialize(forecast_sales(sales, horizon))
    return publish_customer_sales(forecast, sales, Lake.at(spark, out_dir))


def quotation_value_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    selection: Selection = NO_FILTERS,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast quoted value for each day of the horizon. Writes a CSV."""
    quotations = read_quotations(spark, data_dir, selection)
    return publish_quoted_value(quotations, Lake.at(spark, out_dir), horizon)


def customer_trend_smoothing(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = NO_FILTERS,
    alpha: float = CUSTOMER_ALPHA,
    beta: float = CUSTOMER_BETA,
) -> DataFrame:
    """Return each customer's smoothed sales level, trend and 90-day-ahead forecast."""
    return customer_trends(read_invoices(spark, data_dir, selection), alpha, beta)
