"""Invoice dashboard marts: sales, collections and receivables, including drafts and returns.

Most tables are built at invoice grain because header amounts repeat on every line. An invoice's
sales are ``item_amount``, the sum of its lines, and its collected amount is its largest payment.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    try_divide,
    when,
)

from saleslake.functions.numbers import (
    round_to_cents,
    money_total,
    coalesce_zero,
    percent,
    total,
)
from saleslake.operators.columns import normalize_names, trim_columns
from saleslake.operators.ranking import with_shares, with_top_ranks
from saleslake.operators.series import fill_days
from saleslake.plans import documents
from saleslake.plans.marts.selection import (
    NO_FILTERS,
    INVOICES_PAGE,
    Selection,
    apply_selection,
)
from saleslake.plans.warehouse.facts import read_stored_fact
from saleslake.sources.extracts import read_with_inferred_schema

TOP_N = 10

# An alert is raised when its metric exceeds the threshold.
OUTSTANDING_ALERT_THRESHOLD = 100_000_000
OVERDUE_INVOICES_ALERT_THRESHOLD = 5

# Maps each aging bucket to its inclusive upper bound in days past due.
AGING_BUCKETS = {"Not Due": 0, "0-30": 30, "31-60": 60, "61-90": 90}
OLDEST_BUCKET = "90+"
UNDATED_BUCKET = "Unknown"

HEADER_COLUMNS = (
    "sales_invoice_id",
    "customer",
    "posting_date",
    "due_date",
    "net_total",
    "payment_amount",
    "outstanding_amount",
)
LINE_COLUMNS = ("item_name", "item_qty", "item_amount")
_AMOUNT_COLUMNS = ("item_amount", "payment_amount", "outstanding_amount")


def aggregate_by_invoice(lines: DataFrame) -> DataFrame:
    """Normalize column names and aggregate invoice fact lines to one row per invoice."""
    grouped = normalize_names(lines).groupBy(*HEADER_COLUMNS)
    return grouped.agg(total("item_amount").alias("item_amount"))


def with_status(invoices: DataFrame, today: date) -> DataFrame:
    """Return each invoice with its days past due, status ('Paid', 'Overdue' or 'Unpaid') and
    percentage collected."""
    sales = round_to_cents("item_amount")
    return normalize_names(invoices).select(
        "sales_invoice_id",
        "customer",
        "posting_date",
        "due_date",
        sales.alias("item_amount"),
        "payment_amount",
        "outstanding_amount",
        _days_past_due(today).alias("aging_days"),
        _status(today).alias("status"),
        percent(col("payment_amount"), sales).alias("payment_completion_pct"),
    )


def headline(invoices: DataFrame, today: date) -> DataFrame:
    """Aggregate invoices into a single row of KPIs with outstanding and overdue alert flags."""
    sales, paid, unpaid = map(money_total, _AMOUNT_COLUMNS)
    overdue_count = count_if(_status(today) == "Overdue")
    return invoices.agg(
        sales.alias("total_sales"),
        paid.alias("total_paid"),
        unpaid.alias("total_unpaid"),
        coalesce_zero(percent(paid, sales)).alias("collection_pct"),
        count_distinct("customer").alias("customers"),
        try_divide(sales, count("*")).alias("avg_invoice_value"),
        avg(_days_past_due(today)).alias("avg_aging_days"),
        overdue_count.alias("overdue_invoices"),
        (unpaid > OUTSTANDING_ALERT_THRESHOLD).alias("high_outstanding_alert"),
        (overdue_count > OVERDUE_INVOICES_ALERT_THRESHOLD).alias("overdue_alert"),
    )


def compute_payment_split(invoices: DataFrame) -> DataFrame:
    """Return 'Paid' and 'Unpaid' rows, each with its amount and share of the combined total."""
    paid = money_total("payment_amount")
    unpaid = money_total("outstanding_amount")
    unpivoted = invoices.agg(
        paid.alias("Paid"),
        unpaid.alias("Unpaid"),
        round_to_cents(paid + unpaid).alias("both"),
    ).unpivot("both", None, "part", "amount")
    return unpivoted.select(
        "part", "amount", try_divide("amount", "both").alias("share")
    )


def aggregate_by_aging_bucket(invoices: DataFrame, today: date) -> DataFrame:
    """Return the invoice count and outstanding amount per aging bucket."""
    days_past_due = _days_past_due(today)
    bucket = when(days_past_due.isNull(), UNDATED_BUCKET)
    for label, max_days in AGING_BUCKETS.items():
        bucket = bucket.when(days_past_due <= max_days, label)
    return invoices.groupBy(bucket.otherwise(OLDEST_BUCKET).alias("aging_bucket")).agg(
        count("*").alias("invoices"),
        money_total("outstanding_amount").alias("outstanding_amount"),
    )


def aggregate_by_day(invoices: DataFrame) -> DataFrame:
    """Count invoices and sum their amounts by posting date, filling missing days with zeros."""
    grouped = invoices.filter("posting_date IS NOT NULL").groupBy("posting_date")
    return fill_days(
        grouped.agg(count("*").alias("invoices"), *_amount_aggregations()),
        "posting_date",
    )


def aggregate_by_customer(invoices: DataFrame, n: int = TOP_N) -> DataFrame:
    """Sum invoice amounts per customer and rank the top ``n`` by sales and by unpaid amount."""
    totals = (
        invoices.filter("customer IS NOT NULL")
        .groupBy("customer")
        .agg(*_amount_aggregations())
    )
    collection_pct = percent(col("payment_amount"), col("item_amount"))
    rank_columns = {"value_rank": "item_amount", "unpaid_rank": "outstanding_amount"}
    return with_top_ranks(
        totals.withColumn("collection_pct", collection_pct), "customer", rank_columns, n
    )


def aggregate_by_item(lines: DataFrame, n: int = TOP_N) -> DataFrame:
    """Aggregate lines per item and rank the top ``n`` by revenue and by outstanding exposure."""
    rank_columns = {
        "revenue_rank": "item_amount",
        "outstanding_rank": "line_outstanding",
    }
    return with_top_ranks(
        _aggregate_line_totals(lines, "item_name"), "item_name", rank_columns, n
    )


def aggregate_by_customer_and_item(lines: DataFrame) -> DataFrame:
    """Aggregate lines per customer and item, adding each item's share of the customer's totals."""
    share_columns = {
        "amount_share": "item_amount",
        "outstanding_share": "line_outstanding",
    }
    return with_shares(
        _aggregate_line_totals(lines, "customer", "item_name"),
        share_columns,
        group="customer",
    )


def _aggregate_line_totals(lines: DataFrame, *group_columns: str) -> DataFrame:
    """Sum line quantities and amounts by ``group_columns``, dropping rows with null keys.

    ``line_outstanding`` measures exposure: each line contributes its invoice's full unpaid amount.
    """
    grouped = lines.dropna(subset=group_columns).groupBy(*group_columns)
    return grouped.agg(
        total("item_qty").alias("item_qty"),
        money_total("item_amount").alias("item_amount"),
        money_total("outstanding_amount").alias("line_outstanding"),
    )


def _amount_aggregations() -> list[Column]:
    return [money_total(column).alias(column) for column in _AMOUNT_COLUMNS]


def _days_past_due(today: date) -> Column:
    return datediff(lit(today), "due_date")


def _status(today: date) -> Column:
    """Build the payment status expression.

    Only a balance of exactly 0 is 'Paid', since null and overpaid balances still need review.
    """
    when_paid = when(col("outstanding_amount") == 0, "Paid")
    return when_paid.when(_days_past_due(today) > 0, "Overdue").otherwise("Unpaid")


def read_invoices(
    spark: SparkSession, data_dir: str, selection: Selection
) -> DataFrame:
    """Read one row per selected invoice from the stored fact table, falling back to the extract."""
    if stored_lines := _read_stored_lines(spark, data_dir, selection):
        return aggregate_by_invoice(stored_lines)
    versions = _read_versions(spark, data_dir, selection)
    return _filter_invoices(documents.current_invoices(versions), selection)


def read_invoice_lines(
    spark: SparkSession, data_dir: str, selection: Selection
) -> DataFrame:
    """Read the selected invoices' lines from the stored fact table, falling back to the extract."""
    if stored_lines := _read_stored_lines(spark, data_dir, selection):
        return stored_lines
    versions = _read_versions(spark, data_dir, selection)
    return _filter_invoices(documents.invoice_lines(versions), selection)


def _read_stored_lines(
    spark: SparkSession, data_dir: str, selection: Selection
) -> DataFrame | None:
    date_range = selection.start_date, selection.end_date
    fact = read_stored_fact(spark, data_dir, "fact_sales_invoice", *date_range)
    return fact and apply_selection(fact, selection, INVOICES_PAGE)


def _read_versions(
    spark: SparkSession, data_dir: str, selection: Selection
) -> DataFrame:
    """Read the invoice extract, normalizing column names such as ``Posting Date``."""
    versions = normalize_names(
        read_with_inferred_schema(spark, data_dir, "sales_invoices")
    )
    return documents.skip_early_runs(versions, "posting_date", selection.start_date)


def _filter_invoices(df: DataFrame, selection: Selection) -> DataFrame:
    return apply_selection(trim_columns(df, ["customer"]), selection, INVOICES_PAGE)


def invoice_status(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return each invoice with its days past due, payment status and percentage collected."""
    return with_status(read_invoices(spark, data_dir, selection), selection.today)


def invoice_kpis(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return total sales, collections and receivables, with outstanding and overdue alerts."""
    return headline(read_invoices(spark, data_dir, selection), selection.today)


def invoice_payment_split(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return the split between collected and outstanding invoice amounts."""
    return compute_payment_split(read_invoices(spark, data_dir, selection))


def receivables_aging(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return outstanding receivables by aging bucket."""
    return aggregate_by_aging_bucket(
        read_invoices(spark, data_dir, selection), selection.today
    )


def invoice_daily_trend(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return daily sales, collections and receivables from the first to the last posting date."""
    return aggregate_by_day(read_invoices(spark, data_dir, selection))


def invoice_by_customer(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return invoiced, paid and outstanding amounts per customer, with the top ten ranked."""
    return aggregate_by_customer(read_invoices(spark, data_dir, selection))


def invoice_by_item(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return each item's invoiced quantity and revenue, and the unpaid amount of its invoices."""
    return aggregate_by_item(read_invoice_lines(spark, data_dir, selection))


def invoice_customer_item_shares(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return each item's share of each customer's revenue and outstanding exposure."""
    return aggregate_by_customer_and_item(
        read_invoice_lines(spark, data_dir, selection)
    )
