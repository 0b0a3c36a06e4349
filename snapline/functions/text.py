"""Labels and number formats used by reports and alert messages.

Number patterns follow the Java DecimalFormat syntax of ``format_number``,
which rounds half to even on the exact binary value, as Python's format
specifiers do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Signed, one decimal: +2.5 / -3.1
SIGNED_ONE_DECIMAL = "+0.0;-0.0"
# Grouped integer: 12,345
GROUPED_INTEGER = "#,##0"
# Signed percent with one decimal: +4.2% / -17.0%
SIGNED_PERCENT = "+0.0%;-0.0%"


def display_label(netuid: Column, name: Column) -> Column:
    """The entity name, else 'SN<netuid>' (an empty name stays empty)."""
    return F.coalesce(name, F.concat(F.lit("SN"), netuid.cast("string")))


def series_label(netuid: Column, name: Column) -> Column:
    """'SN<netuid> <name>', with an empty string for a missing name."""
    return F.concat(F.lit("SN"), netuid.cast("string"), F.lit(" "), F.coalesce(name, F.lit("")))


def alert_name(name: Column) -> Column:
    """Name shown in an alert line: 'unnamed' when missing or empty, padding kept."""
    return F.when(name.isNull() | (name == ""), F.lit("unnamed")).otherwise(name)


def fmt(value: Column, pattern: str) -> Column:
    """Format a number with a DecimalFormat pattern; NaN and infinities as Python prints them."""
    text = F.call_function("format_number", value, F.lit(pattern))
    signed = pattern.startswith("+")
    return (
        F.when(F.isnan(value), F.lit("+nan" if signed else "nan"))
        .when(value == F.lit(float("inf")), F.lit("+inf" if signed else "inf"))
        .when(value == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(text)
    )
