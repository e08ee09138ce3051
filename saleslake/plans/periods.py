"""Default job dates and helpers for replaying an extract as a sequence of loads."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Jobs never read the system clock, so results are reproducible. These are the default report date
# and the default cutoff dates for replayed loads; callers can override them.
REPORT_DATE = date(2025, 6, 20)
CUT_OFFS = (date(2025, 4, 1),)
MONTHLY_CUT_OFFS = (date(2025, 4, 1), date(2025, 5, 1), date(2025, 6, 1))


def get_cumulative_loads(
    extract_df: DataFrame, cut_offs: Sequence[date]
) -> list[DataFrame]:
    """Return the rows that arrived before each cutoff date, followed by the full extract."""
    return [
        *[
            extract_df.filter(col("creationdate") < cut_off)
            for cut_off in sorted(cut_offs)
        ],
        extract_df,
    ]


def get_incremental_loads(
    extract_df: DataFrame, cut_offs: Sequence[date]
) -> list[DataFrame]:
    """Like ``get_cumulative_loads``, but each load has only rows added since the previous one."""
    first_load, *later_loads = get_cumulative_loads(extract_df, cut_offs)
    loads_with_start_dates = zip(later_loads, sorted(cut_offs), strict=True)
    return [
        first_load,
        *[
            load_df.filter(col("creationdate") >= start_date)
            for load_df, start_date in loads_with_start_dates
        ],
    ]
