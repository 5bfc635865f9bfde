"""The approximate reports against exact answers computed by brute force over the same tables."""

from __future__ import annotations

import bisect
import decimal

from martwright import jobs
from martwright.operators import marts
from tests.conftest import duck_rows


def test_distinct_paying_customers_is_within_its_error_bound(spark, folder):
    _, exact = duck_rows(
        folder,
        """SELECT count(DISTINCT user_id) FROM raw_orders
           WHERE id IN (SELECT order_id FROM raw_payments WHERE order_id IS NOT NULL)""",
    )
    (true_count,) = exact[0]
    estimate = jobs.distinct_paying_customers_approx(spark, folder).first()["estimate"]
    # rsd 0.5%: four standard deviations, and at least two for tiny inputs.
    assert abs(estimate - true_count) <= max(2.0, 4 * 0.005 * true_count)


def test_value_quantiles_have_bounded_rank_error(spark, folder):
    _, rows = duck_rows(folder, marts.CUSTOMER_PAYMENT_TOTAL_SQL)
    values = sorted(decimal.Decimal(str(v)) for c, v in rows if c is not None and v is not None)
    n = len(values)
    got = jobs.customer_value_quantiles(spark, folder).collect()
    assert [r.quantile for r in got] == sorted(r.quantile for r in got)
    for r in got:
        assert r.customers == n
        value = decimal.Decimal(str(r.value))
        low, high = bisect.bisect_left(values, value), bisect.bisect_right(values, value)
        assert low < high, "the estimate is one of the customer totals"
        target = r.quantile * n
        assert low - 1 - n / 10_000 <= target <= high + 1 + n / 10_000
