"""Dashboard filter selections and how each page applies them.

Pages interpret the same selection differently: the minimum value applies to different amount
columns, and "Overdue" is relative to the promised date, today or the order date. A
``PageFilterSpec`` defines these rules. Selected names and search text are treated as literals,
never as SQL or patterns.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    contains,
    datediff,
    explode,
    lit,
    lower,
    month,
    sequence,
    size,
    struct,
    year,
)

from saleslake.operators.lookup import broadcast_if_small, lookup
from saleslake.plans.periods import REPORT_DATE

# Delivery status options and their thresholds in days.
ON_TIME = "On Time"
OVERDUE = "Overdue"
UPCOMING = "Upcoming"
URGENT = "Urgent (< 3 days)"
URGENT_DAYS = 3
PROMISED_DAYS = 30


@dataclass(frozen=True)
class Selection:
    """A user's filters and as-of date. Filters left at their defaults are not applied."""

    start_date: date | None = None
    end_date: date | None = None
    customers: Sequence[str] = ()
    items: Sequence[str] = ()
    delivery_status: str = "All"
    min_value: float = 0.0
    search: str = ""
    today: date = REPORT_DATE


NO_FILTERS = Selection()


def against_promise(today: Column) -> dict[str, Column]:
    """Return delivery status predicates based on the promised date.

    Note that "On Time" here means delivery on or after the promised date.
    """
    promised_date = col("order_date") + PROMISED_DAYS
    delivery_date = col("delivery_date")
    return {
        ON_TIME: delivery_date >= promised_date,
        OVERDUE: delivery_date < promised_date,
        UPCOMING: promised_date > today,
        URGENT: promised_date <= today + URGENT_DAYS,
    }


def against_today(today: Column) -> dict[str, Column]:
    """Return status predicates based on days until delivery. "On Time" applies no filter."""
    days_left = datediff("delivery_date", today)
    return {
        OVERDUE: days_left < 0,
        URGENT: days_left.between(0, URGENT_DAYS),
        UPCOMING: days_left > URGENT_DAYS,
    }


def against_order_date(today: Column) -> dict[str, Column]:
    """Return status predicates where only delivery on or before the order date is on time."""
    order_date = col("order_date")
    delivery_date = col("delivery_date")
    return {
        ON_TIME: delivery_date <= order_date,
        OVERDUE: delivery_date > order_date,
        UPCOMING: delivery_date > today,
        URGENT: delivery_date <= today + URGENT_DAYS,
    }


@dataclass(frozen=True)
class PageFilterSpec:
    """The column that each filter applies to on a page. ``None`` disables the filter."""

    day: str
    customer: str
    item: str | None = None
    value: str | None = None
    document: str | None = None
    search_ignores_case: bool = False
    delivery: Callable[[Column], dict[str, Column]] | None = None

    def delivery_tests(self, today: date) -> dict[str, Column]:
        """Return the predicate for each delivery status that this page filters on."""
        return self.delivery(lit(today)) if self.delivery else {}

    def finds(self, search_text: Column) -> Column:
        """Return a predicate that checks whether the document ID contains ``search_text``."""
        if self.search_ignores_case:
            return contains(lower(self.document), lower(search_text))
        return contains(self.document, search_text)


FORECAST_PAGE = PageFilterSpec(
    day="order_date", customer="customer_name", item="dim_item_name"
)
OVERVIEW_PAGE = replace(
    FORECAST_PAGE, value="amount", document="sales_order_id", delivery=against_promise
)
BACKLOG_PAGE = replace(OVERVIEW_PAGE, value="open_amount", delivery=against_today)
DELIVERY_PAGE = replace(OVERVIEW_PAGE, delivery=against_order_date)
QUOTATIONS_PAGE = PageFilterSpec(
    day="transaction_date",
    customer="customer_name",
    value="net_total",
    document="quotation_id",
    search_ignores_case=True,
)
INVOICES_PAGE = replace(
    QUOTATIONS_PAGE,
    day="posting_date",
    customer="customer",
    document="sales_invoice_id",
)


def apply_selection(
    df: DataFrame, selection: Selection, page: PageFilterSpec
) -> DataFrame:
    """Filter rows by one selection. On a stored fact table, predicates push down to the scan."""
    predicates = []
    if selection.start_date:
        predicates.append(col(page.day) >= selection.start_date)
    if selection.end_date:
        predicates.append(col(page.day) <= selection.end_date)
    if selection.customers:
        predicates.append(col(page.customer).isin(*selection.customers))
    if selection.items and page.item:
        predicates.append(col(page.item).isin(*selection.items))
    if selection.min_value > 0 and page.value:
        predicates.append(col(page.value) >= selection.min_value)
    if selection.search and page.document:
        predicates.append(page.finds(lit(selection.search)))
    if selection.delivery_status != NO_FILTERS.delivery_status:
        status_predicates = page.delivery_tests(selection.today)
        predicates.append(status_predicates.get(selection.delivery_status, lit(True)))
    for predicate in predicates:
        df = df.filter(predicate)
    return df


def join_saved_selections(
    df: DataFrame, selections_df: DataFrame, page: PageFilterSpec, today: date
) -> DataFrame:
    """Return each row once per matching saved selection, with that selection's ``filter_id``.

    All selections are evaluated in one pass using only equi-joins. The month is the join key, so a
    row is compared only with selections whose date range overlaps its month. Customer and item
    lists become an inverted index from name to filter IDs, so even a list of thousands of names
    needs just one lookup per row.
    """
    selections_df = selections_df.select("filter_id", struct("*").alias("saved"))
    selection = col("saved")
    row_date = col(page.day)
    predicates = [
        _month_index(row_date) == col("month"),
        row_date.between(selection.start_date, selection.end_date),
    ]

    for list_field, column in (("customers", page.customer), ("items", page.item)):
        if column:
            exploded_df = selections_df.select(
                "filter_id", explode(selection[list_field]).alias("name")
            )
            name_index_df = exploded_df.groupBy("name").agg(
                collect_set("filter_id").alias(f"with_{list_field}")
            )
            df = lookup(df, name_index_df, {"name": column})
            is_selected = array_contains(f"with_{list_field}", col("filter_id"))
            predicates.append(col(f"all_{list_field}") | is_selected)
    if page.value:
        predicates.append(
            (selection.min_value <= 0) | (col(page.value) >= selection.min_value)
        )
    if page.document:
        predicates.append(page.finds(selection.so_search))
    for status, predicate in page.delivery_tests(today).items():
        predicates.append((selection.delivery_status != status) | predicate)

    selection_months_df = selections_df.filter(
        selection.start_date <= selection.end_date
    ).select(
        "filter_id",
        selection.dropFields("customers", "items").alias("saved"),
        (size(selection["customers"]) == 0).alias("all_customers"),
        (size(selection["items"]) == 0).alias("all_items"),
        explode(
            sequence(
                _month_index(selection.start_date), _month_index(selection.end_date)
            )
        ).alias("month"),
    )
    helper_cols = [*selection_months_df.columns[1:], "with_customers", "with_items"]
    return df.join(broadcast_if_small(selection_months_df), predicates).drop(
        *helper_cols
    )


def _month_index(date_col: Column) -> Column:
    return year(date_col) * 12 + month(date_col)
