"""SQL over DataFrames referred to by name."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def _bound(spark: SparkSession, text: str, frames: Mapping[str, DataFrame], args: Mapping | None) -> DataFrame:
    # Names of a WITH clause come before tables and views of the catalog.
    quoted = text.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    names = list(frames)
    clauses = ", ".join(f"`{name}` AS (SELECT * FROM {{frame_{i}}})" for i, name in enumerate(names))
    bound = f"WITH {clauses} SELECT * FROM ({quoted})" if names else quoted
    return spark.sql(bound, args=dict(args) if args else None, **{f"frame_{i}": frames[n] for i, n in enumerate(names)})


def sql_over_frames(
    spark: SparkSession, text: str, frames: Mapping[str, DataFrame], args: Mapping | None = None
) -> DataFrame:
    """Run ``text`` with each name in it bound to ``frames[name]``.

    Names resolve to the given DataFrames, never to tables or views of the catalog; a name that is
    not mapped raises ``KeyError``. ``args`` binds named parameters (``:name``), so values never need to
    be spliced into the text.
    """
    # Over empty frames of the same schemas, a catalog table or view in the plan is one the text names itself.
    empty = {name: spark.createDataFrame([], frame.schema) for name, frame in frames.items()}
    try:
        plan = _bound(spark, text, empty, args)._jdf.queryExecution().analyzed().toString()
    except AnalysisException as error:
        if "TABLE_OR_VIEW_NOT_FOUND" in str(error):
            raise KeyError(f"the text names a table that is not mapped: {error}") from error
        raise
    # The given frames show as views, too, under names that Spark makes up for them.
    if re.search(r"^[\s:+-]*(?:SubqueryAlias spark_catalog\.|View \(`(?!_pyspark_))", plan, re.M):
        raise KeyError("the text names a table or view of the catalog that is not mapped")
    return _bound(spark, text, frames, args)


# The order-history aggregate, as text over staged orders bound to ``source``.
ORDER_HISTORY_TEXT = """
SELECT customer_id, min(order_date) AS first_order, max(order_date) AS most_recent_order,
       count(order_id) AS number_of_orders
FROM source
GROUP BY customer_id
"""
