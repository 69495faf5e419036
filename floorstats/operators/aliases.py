"""Map the manually entered names in the manual log to workers, and audit those aliases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorstats.functions.columns import (
    first_match,
    coalesce_zero,
    sum_columns,
    fill_nulls_with_zero,
)
from floorstats.functions.scans import login
from floorstats.operators.credits import normalize_aliases, mentions, resolve_names
from floorstats.operators.edits import EDIT_ORDER
from floorstats.operators.graphs import follow_links
from floorstats.operators.lookups import join_lookup
from floorstats.operators.spelling import find_fuzzy_matches
from floorstats.rules import ACTIVE, RULES, Rules
from floorstats.sources.scratch import materialize


def full_name_aliases(workers: DataFrame) -> DataFrame:
    """Return one alias per full name of an active worker, breaking ties by smallest username."""
    named_workers = workers.filter(
        (F.col("status") == ACTIVE) & (F.col("full_name") != "")
    )
    by_name = named_workers.groupBy(F.upper("full_name").alias("alias_name"))
    return by_name.agg(F.min("username").alias("username"))


def alias_outcomes(
    submissions: DataFrame, aliases: DataFrame, workers: DataFrame
) -> DataFrame:
    """Return the outcome of each distinct submission, as if inserted in edit order.

    The ``outcome`` is ``missing``, ``exists``, ``unknown_worker`` or ``inserted``. Names are
    compared exactly. An unused name is assigned to its first submission for a known worker, which
    can be found with a single aggregation.
    """
    known_workers = workers.select("username", F.lit(True).alias("is_known"))
    existing_aliases = aliases.select("alias_name", F.lit(True).alias("is_taken"))
    flagged = join_lookup(
        join_lookup(submissions.distinct(), known_workers, ["username"]),
        existing_aliases,
        ["alias_name"],
    )
    edit_order = F.struct(*EDIT_ORDER)
    first_submissions = (
        flagged.filter("is_known")
        .groupBy("alias_name")
        .agg(F.min(edit_order).alias("first"))
    )
    outcome = first_match(
        {
            "missing": F.isnull("alias_name") | F.isnull("username"),
            "exists": F.col("is_taken") | (edit_order > F.col("first")),
            "unknown_worker": F.isnull("is_known"),
        },
        otherwise="inserted",
    )
    joined = join_lookup(flagged, first_submissions, ["alias_name"])
    return joined.select("edit_id", "alias_name", "username", outcome.alias("outcome"))


def with_alias_credits(
    outcomes: DataFrame, log: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Add each inserted alias's logged ``credits`` and ``pallets`` to ``alias_outcomes`` rows."""
    mentions_by_name = mentions(log, rules).groupBy("name")
    totals = mentions_by_name.agg(
        F.count("*").alias("credits"), F.sum("credit").alias("pallets")
    )
    join_condition = (F.upper("alias_name") == F.col("name")) & (
        F.col("outcome") == "inserted"
    )
    joined = outcomes.join(totals, join_condition, "left")
    return joined.select(
        *outcomes.columns, *fill_nulls_with_zero(["credits", "pallets"])
    )


def find_uncredited_names(
    log: DataFrame, aliases: DataFrame, workers: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Return the credits lost because their name does not resolve to an active worker."""
    date_range_aggs = [
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    ]
    amount_cols = ("credits", "pallets_lost")
    by_spelling = (
        mentions(log, rules)
        .groupBy("name", "typed_name")
        .agg(
            F.count("*").alias("credits"),
            F.sum("credit").alias("pallets_lost"),
            F.min("work_day").alias("first_day"),
            F.max("work_day").alias("last_day"),
        )
    )
    by_login = (
        resolve_names(by_spelling, aliases, amount_cols)
        .groupBy("username")
        .agg(
            *sum_columns(amount_cols), F.count("*").alias("spellings"), *date_range_aggs
        )
    )
    statuses = workers.select(login().alias("username"), "status")
    reason = F.coalesce("status", F.lit("unknown"))
    return (
        by_login.join(statuses, "username", "left")
        .filter(reason != ACTIVE)
        .select(
            "username",
            reason.alias("reason"),
            *amount_cols,
            "spellings",
            "first_day",
            "last_day",
        )
    )


def find_duplicate_credits(
    log: DataFrame, aliases: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Return the excess pallets credited when a name matches aliases that differ only in case."""
    duplicate_aliases = (
        normalize_aliases(aliases)
        .groupBy("name")
        .agg(
            F.count("*").alias("alias_rows"),
            F.count_distinct("username").alias("targets"),
        )
        .filter(F.col("alias_rows") > 1)
    )
    mention_totals = (
        mentions(log, rules)
        .groupBy("name")
        .agg(F.count("*").alias("mentions"), F.sum("credit").alias("pallets_due"))
    )
    pallets_due = coalesce_zero("pallets_due")
    return duplicate_aliases.join(mention_totals, "name", "left").select(
        F.col("name").alias("alias_name"),
        "alias_rows",
        "targets",
        *fill_nulls_with_zero(["mentions", "pallets_due"]),
        (pallets_due * F.col("alias_rows")).alias("pallets_granted"),
        (pallets_due * (F.col("alias_rows") - 1)).alias("excess"),
    )


def alias_suggestions(
    log: DataFrame, aliases: DataFrame, workers: DataFrame
) -> DataFrame:
    """Suggest the closest active login within edit distance 2 for each unmatched name."""
    typed_names = log.select(
        F.explode(F.array("received_by", "dispatched_by")).alias("name")
    ).dropna()
    name_counts = typed_names.groupBy(F.upper("name").alias("name")).agg(
        F.count("*").alias("mentions")
    )
    known_names = (
        normalize_aliases(aliases).select("name").union(workers.select(login()))
    )
    unmatched = materialize(name_counts.join(known_names, "name", "left_anti"))

    active_logins = workers.filter(F.col("status") == ACTIVE).select(
        login().alias("username")
    )
    nearest = F.min(F.struct("distance", "username")).alias("nearest")
    candidates = (
        find_fuzzy_matches(unmatched.select("name"), active_logins)
        .groupBy("name")
        .agg(F.count("*").alias("candidates"), nearest)
    )
    return unmatched.join(candidates, "name", "left").select(
        F.col("name").alias("typed_name"),
        "mentions",
        *fill_nulls_with_zero(["candidates"]),
        "nearest.username",
        "nearest.distance",
    )


def alias_chains(aliases: DataFrame, workers: DataFrame) -> DataFrame:
    """Return what each alias would resolve to if the single-hop lookup were transitive."""
    edges = (
        normalize_aliases(aliases)
        .filter(F.col("name") != F.col("username"))
        .groupBy(F.col("name").alias("node"))
        .agg(F.min("username").alias("target"))
    )
    has_ended = F.col("ended")
    statuses = workers.select(login().alias("end"), "status")
    paths = follow_links(edges).join(statuses, "end", "left")
    return edges.join(paths, "node").select(
        F.col("node").alias("alias_name"),
        F.col("target").alias("first_hop"),
        F.when(has_ended, F.col("end")).alias("final_username"),
        F.when(has_ended, F.col("hops")).cast("int").alias("hops"),
        F.when(has_ended, F.col("status")).alias("final_status"),
        (~has_ended).alias("loops"),
    )
