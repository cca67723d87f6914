"""Exact money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts are summed as cents so totals do not depend on the order in
# which partial sums meet.
MONEY = "decimal(18,2)"


def money_sum(c: str | Column, zero_if_empty: bool = True) -> Column:
    """Exact sum of a double money column, returned as a double.

    NULL values are skipped; the sum of no values is 0 unless
    ``zero_if_empty`` is false.
    """
    col = F.col(c) if isinstance(c, str) else c
    total = F.sum(col.cast(MONEY)).cast("double")
    return F.coalesce(total, F.lit(0.0)) if zero_if_empty else total
