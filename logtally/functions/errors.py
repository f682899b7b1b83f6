"""What to do with a row a step cannot handle.

``"quarantine"`` (the default) keeps the job running: the row goes to a
rejects output with a reason and still counts wherever it can.  ``"fail"``
stops the job at the first such row, as a strict pipeline would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ON_ERROR_MODES = ("quarantine", "fail")


def check_mode(on_error: str) -> str:
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, got {on_error!r}")
    return on_error


def fail_if(bad: Column, message: Column) -> Column:
    """A filter predicate that is true for good rows and raises ``message`` on a bad one."""
    return F.when(bad, F.raise_error(message)).otherwise(F.lit(True))
