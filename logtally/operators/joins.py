"""Joins against small dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest row count a dimension may have to be broadcast.  A two-octet
#: address prefix table holds at most a few hundred thousand rows.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, bound: DataFrame | None = None) -> DataFrame:
    """``small`` with a broadcast hint if it has at most ``max_rows`` rows.

    The count is one cheap job over the dimension, or over ``bound`` when
    given: a table whose row count is known to be at least ``small``'s (such
    as the raw lines a lookup is parsed from), which is cheaper to count.
    Beyond the bound the DataFrame is returned unhinted and Spark plans a
    shuffle join, where AQE splits skewed keys.
    """
    rows = (bound if bound is not None else small).count()
    return F.broadcast(small) if rows <= max_rows else small
