"""Infer work crews from workers who appear together in the manual log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorstats.functions.columns import coalesce_zero, fill_nulls_with_zero
from floorstats.functions.scans import login
from floorstats.operators.credits import normalize_aliases
from floorstats.operators.graphs import connected_components
from floorstats.operators.keyed import first_per_key
from floorstats.operators.lookups import join_lookup
from floorstats.sources.scratch import materialize


def assign_work_crews(
    log: DataFrame, aliases: DataFrame, workers: DataFrame, min_days: int = 3
) -> DataFrame:
    """Assign each worker a crew: a connected component of partners, named by its smallest login."""
    logins = workers.select(login().alias("username"))
    pairs = materialize(
        _find_partner_pairs(log, _map_names_to_workers(aliases, logins), min_days)
    )
    partner_counts = (
        pairs.select(F.explode(F.array("high", "low")).alias("username"))
        .groupBy("username")
        .agg(F.count("*").alias("partners"))
    )
    components = connected_components(pairs).withColumnRenamed("node", "username")
    members = (
        logins.join(partner_counts, "username", "left")
        .join(components, "username", "left")
        .withColumn("crew", F.coalesce("component", "username"))
    )
    non_root_counts = components.groupBy(F.col("component").alias("crew")).count()
    crew_size = (coalesce_zero("count") + 1).alias("crew_size")
    return join_lookup(members, non_root_counts, ["crew"]).select(
        "username", "crew", crew_size, *fill_nulls_with_zero(["partners"])
    )


def _map_names_to_workers(aliases: DataFrame, logins: DataFrame) -> DataFrame:
    """Map each name to one worker. An alias takes precedence over a login of the same name."""
    login_names = logins.select(
        F.col("username").alias("name"), "username", F.lit(True).alias("is_login")
    )
    candidates = login_names.unionByName(
        normalize_aliases(aliases).withColumn("is_login", F.lit(False))
    )
    resolved = first_per_key(candidates, ["name"], ["is_login", "username"])
    return materialize(
        resolved.join(logins, "username", "left_semi").select("name", "username")
    )


def _find_partner_pairs(
    log: DataFrame, name_lookup: DataFrame, min_days: int
) -> DataFrame:
    """Return pairs of distinct workers who share a log line on at least ``min_days`` days."""
    lines = log.select(
        "work_day",
        F.upper("received_by").alias("received_by"),
        F.upper("dispatched_by").alias("dispatched_by"),
    )
    cooccurrences = (
        lines.dropna()
        .distinct()
        .join(name_lookup.toDF("received_by", "one"), "received_by")
        .join(name_lookup.toDF("dispatched_by", "other"), "dispatched_by")
        .filter(F.col("one") != F.col("other"))
    )
    pair_key = F.greatest("one", "other").alias("high"), F.least("one", "other").alias(
        "low"
    )
    return (
        cooccurrences.groupBy(*pair_key)
        .agg(F.count_distinct("work_day").alias("days"))
        .filter(F.col("days") >= min_days)
        .drop("days")
    )
