"""Customer rows that are probably one person, matched on name keys.

Names are compared by their keys (``functions.names``), which ignore case,
blanks and punctuation, combining marks and the script a name is written in.
Matching is grouping, never pairing rows:

1. Rows whose last name is a full name match on (first key, last key).
2. A row whose last name is only an initial (``P.``) joins the full name of
   the same first key and initial when exactly one such full name exists and no
   other customer id has that first key and initial. An initial that several
   customers share says nothing about which of them the full name belongs to.
3. A group with both a first and a full last name and two or more distinct
   customer ids is a candidate. A first name with only an ambiguous initial,
   or a single name part, is too weak to call rows one person.
4. An equal name says little if the name is common. From how often the first and
   the last name occur apart from each other follows how many customers would bear
   both by chance. A group is reported only if that is well below one; every row of
   it gets the group's smallest id as ``person_id``.

Steps 2 to 4 are ``groupBy`` aggregates joined back on their keys, so no group
is gathered into one task however many rows share a common name; the join of a
very common key with its one aggregate row is skewed, which adaptive execution
splits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.names import name_key


# Report a shared name only if fewer customers than this would bear it by chance.
LIKELY_BY_CHANCE = 0.05


def keyed_customers(raw_customers: DataFrame) -> DataFrame:
    """Customer rows with their first and last name keys and whether the last name is an initial."""
    keyed = raw_customers.select(
        F.col("id").alias("customer_id"),
        "first_name",
        "last_name",
        name_key("first_name").alias("first_key"),
        name_key("last_name").alias("last_key"),
    )
    return keyed.withColumn("initial_only", F.length("last_key") == 1)


def customer_name_matches(
    raw_customers: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> DataFrame:
    """Rows of customers that probably are one person, with the match key and the group's smallest id.

    ``keep`` may store rows and read them back. It gets what is used several times: the rows with
    their name keys, and later with the last name that an initial stands for.
    """
    keyed = keep(keyed_customers(raw_customers).where(F.col("first_key").isNotNull() & F.col("last_key").isNotNull()))
    full_names = (
        keyed.where(~F.coalesce(F.col("initial_only"), F.lit(False)) & F.col("last_key").isNotNull())
        .groupBy(F.col("first_key").alias("full_first"), F.substring("last_key", 1, 1).alias("initial"))
        .agg(F.count_distinct("last_key").alias("names"), F.min("last_key").alias("only_name"))
    )
    initial_only = F.coalesce(F.col("initial_only"), F.lit(False))
    sharing = (
        keyed.where("initial_only")
        .groupBy(F.col("first_key").alias("full_first"), F.col("last_key").alias("initial"))
        .agg(F.count_distinct("customer_id").alias("sharing"))
    )
    full_names = full_names.join(sharing, ["full_first", "initial"])
    resolved = keyed.join(
        full_names,
        F.col("first_key").eqNullSafe(F.col("full_first")) & (F.col("last_key") == F.col("initial")) & initial_only,
        "left",
    )
    unique = F.coalesce((F.col("names") == 1) & (F.col("sharing") == 1), F.lit(False))
    resolved = resolved.select(
        "customer_id",
        "first_name",
        "last_name",
        "first_key",
        F.when(initial_only & unique, F.col("only_name")).otherwise(F.col("last_key")).alias("matched_last"),
        (initial_only & ~unique).alias("by_initial"),
    )
    with_key = keep(
        resolved.where(~F.col("by_initial")).select(
            "customer_id",
            "first_name",
            "last_name",
            "first_key",
            "matched_last",
            F.concat_ws("|", "first_key", "matched_last").alias("match_key"),
        )
    )
    per_name = with_key.groupBy("match_key", "first_key", "matched_last").agg(
        F.count_distinct("customer_id").alias("customer_ids"), F.min("customer_id").alias("person_id")
    )
    firsts = per_name.groupBy("first_key").agg(F.sum("customer_ids").alias("with_first"))
    lasts = per_name.groupBy("matched_last").agg(F.sum("customer_ids").alias("with_last"))
    everyone = per_name.agg(F.sum("customer_ids")).first()[0] or 0
    apart = (F.col("with_first") - F.col("customer_ids")) * (F.col("with_last") - F.col("customer_ids"))
    groups = (
        per_name.where(F.col("customer_ids") > 1)
        .join(firsts, "first_key")
        .join(lasts, "matched_last")
        .withColumn("expected_by_chance", apart / F.lit(max(everyone, 1)))
        .where(F.col("expected_by_chance") < LIKELY_BY_CHANCE)
        .select("match_key", "customer_ids", "person_id", "expected_by_chance")
    )
    return with_key.join(groups, "match_key").select(
        "customer_id", "first_name", "last_name", "match_key", "person_id", "customer_ids", "expected_by_chance"
    )
