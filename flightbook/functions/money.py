"""Money arithmetic on exact decimals.

The source keeps money as binary floats holding whole cents.  Jobs convert
them once to ``decimal(12,2)``, compute exactly, and round half up to cents
only where a rule says so.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"
AMOUNT = "decimal(14,2)"
SUM = "decimal(18,2)"

# Share of the amount the airline keeps when a customer cancels.
CUSTOMER_CANCELLATION_FEE = Decimal("0.05")


def money(col: Column) -> Column:
    """A float holding whole cents as an exact decimal to the cent."""
    return F.round(col, 2).cast(MONEY)


def cents_round(col: Column, dtype: str = AMOUNT) -> Column:
    """Round an exact decimal half up to cents."""
    return F.round(col, 2).cast(dtype)


def fee_rule(amount: Column, status: Column) -> Column:
    """The amount a booking is worth after its status.

    Airline cancellation refunds everything; a customer cancellation keeps 5%
    (half up to the cent); any other status keeps the full amount.
    """
    return (F.when(status == "systemcancellation", F.lit(Decimal("0.00")))
            .when(status == "customercancellation", F.round(amount * F.lit(CUSTOMER_CANCELLATION_FEE), 2))
            .otherwise(amount)).cast(AMOUNT)


def revenue_weight(status: Column) -> Column:
    """Share of a seat's fare counted as revenue for a booking status (exact text)."""
    return (F.when(status.isin("active", "done"), F.lit(Decimal("1.00")))
            .when(status == "customercancellation", F.lit(CUSTOMER_CANCELLATION_FEE))
            .otherwise(F.lit(Decimal("0.00")))).cast("decimal(3,2)")
