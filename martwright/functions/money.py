"""Money: integer cents to currency units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.schemas import UNIT_AMOUNT


def cents_to_units(cents: Column | str, truncate: bool = False) -> Column:
    """Convert integer cents to units as ``decimal(19,2)``, per row and before any sum.

    The exact rule keeps the cents (1999 gives 19.99). The truncating rule keeps
    the integer quotient by 100 rounded toward zero (1999 gives 19.00, -250
    gives -2.00), the behaviour of the legacy integer division. A null stays null.
    """
    c = F.col(cents) if isinstance(cents, str) else cents
    if truncate:
        c = c - c % 100
    return (c.cast("decimal(20,0)") / F.lit(100)).cast(UNIT_AMOUNT)
