"""Column expressions over client addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_COUNTRY = "unknown country"


def network_prefix(address: Column) -> Column:
    """The first two '.'-separated parts of an address, joined by '.'.

    Trailing dots are dropped first.  Addresses are text, never validated:
    ``010.1.2.3`` gives ``010.1``, ``10..2.3`` gives ``10.``, ``::ffff:10.1.2.3``
    gives ``::ffff:10.1``.  Null when fewer than two parts remain (``10``,
    ``10.``, ``::1``, ``unknown``).
    """
    parts = F.split(F.regexp_replace(address, r"\.+\z", ""), r"\.", -1)
    return F.when(F.size(parts) >= 2, F.concat(F.get(parts, 0), F.lit("."), F.get(parts, 1)))
