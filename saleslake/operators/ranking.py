"""Top-N, row numbers and shares of total, without moving a table or group into one partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
)

from saleslake.functions.numbers import money_total
from saleslake.operators.lookup import lookup
from saleslake.operators.versions import first_n_per_key
from saleslake.sources.scratch import materialize


def top_n(
    df: DataFrame, measure: str, tiebreaker: str, n: int, rank: str = "rank"
) -> DataFrame:
    """Return the top ``n`` rows by ``measure``, ranked from 1, with ties in ``tiebreaker`` order.

    Each task keeps its local top ``n``, and only the final ``n`` rows reach the window.
    """
    order_by = [desc(measure), asc(tiebreaker)]
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank), "*"
    )


def with_top_ranks(
    totals: DataFrame, key: str, ranks: Mapping[str, str], n: int
) -> DataFrame:
    """Add a rank column per measure, set to null for rows outside the top ``n``.

    ``totals`` has one row per ``key``. ``ranks`` maps each new column to the measure it ranks.
    """
    ranked = totals = materialize(totals)
    for rank, measure in ranks.items():
        top_ranks = top_n(totals.select(key, measure), measure, key, n, rank).drop(
            measure
        )
        ranked = ranked.join(broadcast(top_ranks), key, "left")
    return ranked


def top_n_per_group(
    df: DataFrame, group: str, measure: str, tiebreaker: str, n: int
) -> DataFrame:
    """Return each group's top ``n`` rows by ``measure``, with ties in ``tiebreaker`` order."""
    return first_n_per_key(df, [group], [desc(measure), asc(tiebreaker)], n)


def number_rows(
    df: DataFrame, order_by: Sequence[Column], pos_col: str = "position"
) -> DataFrame:
    """Assign global 1-based row numbers by ``order_by``, which must have no ties.

    Rows are range-partitioned, sorted and numbered within each partition. They are then
    materialized, so a task retry can't renumber them, and offset by the row counts of the preceding
    partitions. The window and the broadcast only process one row per partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    sizes = partitioned.groupBy("_range").agg(
        count("*").alias("size"), F.min("_row").alias("first")
    )
    rows_before = F.sum("size").over(Window.orderBy("_range")) - col("size")
    offsets = sizes.select("_range", (rows_before - col("first") + 1).alias("_shift"))
    return partitioned.join(broadcast(offsets), "_range").select(
        (col("_row") + col("_shift")).alias(pos_col), *df.columns
    )


def with_shares(
    df: DataFrame, shares: Mapping[str, str], group: str | None = None
) -> DataFrame:
    """Add each row's share of its group total, or of the grand total; null if the total is 0.

    ``shares`` maps each new column to a monetary amount column. Totals are aggregated and joined
    back, because a window would send all rows of a skewed group to one task.
    """
    df = materialize(df)
    totals = struct(*[money_total(amount).alias(amount) for amount in shares.values()])
    if group is None:
        with_totals = df.withColumn("_sums", df.agg(totals).scalar())
    else:
        with_totals = lookup(
            df, df.groupBy(group).agg(totals.alias("_sums")), {group: group}
        )
    return with_totals.withColumns(
        {
            share: try_divide(amount, f"_sums.{amount}")
            for share, amount in shares.items()
        }
    ).drop("_sums")
