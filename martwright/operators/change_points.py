"""Days on which the daily revenue of a payment method moves to another level.

The days of a method are cut into periods so that the ranks of their revenue differ as little as possible
within a period, with a price on each cut. Ranks keep single days of very high revenue from making
periods of their own. Spark adds up the days; what is searched for each method is one number for each
calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.schemas import DEFAULT_PAYMENT_METHODS

# Price of a cut, in units of the logarithm of the number of days.
CUT_PRICE = 3
# Costs that differ by less are equal; the rest is rounding.
EQUAL = 1e-7


def best_periods(values: np.ndarray) -> list[int]:
    """First places of the periods that cost least, with the fewest and then the earliest cuts among equals."""
    size = len(values)
    ranks = pd.Series(values).rank().to_numpy()
    spread = ranks.var() or 1.0
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (ranks - ranks.mean(), (ranks - ranks.mean()) ** 2))
    price = CUT_PRICE * np.log(size)
    cost, cuts, following = np.zeros(size + 1), np.zeros(size + 1, int), np.zeros(size + 1, int)
    # From the end backwards: the best division of the days from each one on.
    for start in range(size - 1, -1, -1):
        ends = np.arange(start + 1, size + 1)
        within = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        more = (ends < size).astype(int)
        total = within / spread + cost[ends] + price * more
        equal = ends[total <= total.min() + EQUAL]
        number = cuts[equal] + (equal < size)
        end = int(equal[number == number.min()][0])
        cost[start], cuts[start], following[start] = total[end - start - 1], number.min(), end
    found = [0]
    while following[found[-1]] < size:
        found.append(int(following[found[-1]]))
    return found


def _periods(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("order_date", ignore_index=True)
    starts = best_periods(days["cents"].to_numpy())
    ends = [*starts[1:], len(days)]
    return pd.DataFrame(
        {
            "payment_method": days["payment_method"][0],
            "first_day": [days["order_date"][a] for a in starts],
            "last_day": [days["order_date"][b - 1] for b in ends],
            "mean_revenue": [days["cents"][a:b].sum() / (b - a) / 100 for a, b in zip(starts, ends)],
        }
    )


def revenue_change_points(orders_mart: DataFrame, methods: Sequence[str] = DEFAULT_PAYMENT_METHODS) -> DataFrame:
    """Per listed payment method, the periods of steady daily revenue from the first order date to the last."""
    dated = orders_mart.where("order_date is not null")
    cents = lambda method: (F.sum(f"{method}_amount") * 100).cast("long").alias(method)
    daily = dated.groupBy("order_date").agg(*map(cents, methods))
    first, last = F.min("order_date"), F.max("order_date")
    calendar = dated.agg(F.sequence(first, last).alias("days")).select(F.explode("days").alias("order_date"))
    long = calendar.join(daily, "order_date", "left").select(
        "order_date",
        F.inline(F.array(*(F.struct(F.lit(m).alias("payment_method"), F.coalesce(m, F.lit(0)).alias("cents")) for m in methods))),
    )
    return long.groupBy("payment_method").applyInPandas(
        _periods, "payment_method string, first_day date, last_day date, mean_revenue double"
    )
