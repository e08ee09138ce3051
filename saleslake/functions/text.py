"""String normalization, matching and formatting helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, format_number, lit, lower, trim, when

# Values that represent true in the ERP's string flag columns.
TRUTHY_VALUES = ("yes", "y", "true", "1")


def match_key(text: Column | str) -> Column:
    """Trim and lowercase a name for matching that ignores case and surrounding spaces."""
    return lower(trim(text))


def flag_to_int(text: Column | str) -> Column:
    """Convert a string flag to 1 if it is truthy and 0 otherwise, including for null."""
    return when(match_key(text).isin(*TRUTHY_VALUES), 1).otherwise(0)


def money_text(amount: Column | str, symbol: str = "₹") -> Column:
    """An amount for display, such as ``₹1,234,567.50``.

    Rounding in two steps makes half a cent go up whichever way a sum's last bits have fallen.
    """
    return concat(lit(symbol), format_number(F.round(F.round(amount, 6), 2), 2))
