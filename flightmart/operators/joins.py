"""Joins against lookup tables, broadcast only behind a size check.

The flight tables are large; the carrier, airport and aircraft lookups are
small.  A lookup is broadcast only after counting at most ``max_rows + 1`` of
its rows (a bounded, cheap action).  When the lookup is larger, the join is left
to Spark's shuffle joins and adaptive execution, which stay correct at any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that a join may broadcast.  Lookups here hold a few
# thousand rows of short text; one million rows stays well inside executor memory.
DEFAULT_BROADCAST_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when the DataFrame has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The DataFrame marked for broadcast if it fits, else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def lookup_join(facts: DataFrame, lookup: DataFrame, on: Column | str | list, how: str = "inner",
                max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join a large table to a lookup, broadcasting the lookup when its size allows."""
    return facts.join(checked_broadcast(lookup, max_rows), on, how)
