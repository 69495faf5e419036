"""Attribute credit for scans and logged pallets to workers.

Scanners record only the receiver for inbound moves and only the forklift operator for outbound
moves, so the manual log credits the other person: IN goes to ``dispatched_by`` and OUT to
``received_by``. The special client's shipments are never scanned out, so its outbound lines credit
both people, with extra weight.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorstats.functions.columns import coalesce_zero, sum_columns
from floorstats.functions.scans import is_box, is_dest, login, move_day
from floorstats.rules import RULES, Rules
from floorstats.sources.inputs import union_by_name

INBOUND = "IN"
OUTBOUND = "OUT"
PALLET_TOTALS = ("credits", "pallets_out", "pallets_in")


def compute_scan_credits(
    counted_scans: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Credit one move per counted scan to its login and day. Aliases never apply to scans."""
    # Counted scans always have a login. Making the column non-nullable stops Spark from
    # upper-casing it again for a null check.
    return counted_scans.fillna({"username": ""}).select(
        login().alias("username"),
        move_day().alias("work_day"),
        is_box().cast("bigint").alias("box_moves"),
        is_dest().cast("bigint").alias("dest_moves"),
        *extra_cols,
    )


def filter_flow_lines(log: DataFrame) -> DataFrame:
    """Return the log's inbound and outbound lines, with ``flow`` upper-cased."""
    return log.withColumn("flow", F.upper("flow")).filter(
        F.col("flow").isin(INBOUND, OUTBOUND)
    )


def diff_log_lines(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct lines whose occurrence counts differ between two versions of the log."""
    combined = union_by_name(
        old.withColumn("surplus", F.lit(-1)), new.withColumn("surplus", F.lit(1))
    )
    return (
        combined.groupBy(old.columns)
        .agg(*sum_columns(["surplus"]))
        .filter("surplus <> 0")
    )


def logged_pallet_aggregates() -> list[Column]:
    """Return aggregates that sum unweighted pallets per direction over ``filter_flow_lines``."""
    return [
        coalesce_zero(F.sum(F.when(F.col("flow") == flow, F.col("pallets")))).alias(
            name
        )
        for name, flow in (("logged_in", INBOUND), ("logged_out", OUTBOUND))
    ]


def mentions(log: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return one row per log line and credited person; ``name`` is ``typed_name`` upper-cased."""
    is_outbound = F.col("flow") == OUTBOUND
    is_special_outbound = is_outbound & (
        F.upper("client") == F.lit(rules.special_client)
    )
    credited_fields = (
        F.when(is_special_outbound, F.lit(["received_by", "dispatched_by"]))
        .when(is_outbound, F.lit(["received_by"]))
        .otherwise(F.lit(["dispatched_by"]))
    )
    weight = F.when(is_special_outbound, rules.special_client_factor).otherwise(1)
    credit_rows = filter_flow_lines(log).select(
        "*",
        (coalesce_zero("pallets") * weight.cast("bigint")).alias("credit"),
        F.explode(credited_fields).alias("credited_as"),
    )
    receiver_name = F.when(F.col("credited_as") == "received_by", F.col("received_by"))
    with_names = credit_rows.withColumn(
        "typed_name", receiver_name.otherwise(F.col("dispatched_by"))
    )
    return with_names.filter(F.isnotnull("typed_name")).withColumn(
        "name", F.upper("typed_name")
    )


def normalize_aliases(aliases: DataFrame) -> DataFrame:
    """Upper-case aliases for matching. Aliases that differ only in case share a ``name``."""
    return aliases.select(
        F.upper("alias_name").alias("name"), login().alias("username")
    )


def compute_log_credits(
    log: DataFrame, aliases: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Return one row per log credit and matching alias, falling back to the typed name."""
    return (
        mentions(log, rules)
        .join(normalize_aliases(aliases), "name", "left")
        .select(
            "work_day",
            "flow",
            "client",
            "pallets",
            "credited_as",
            "typed_name",
            F.coalesce("username", "name").alias("username"),
            F.isnotnull("username").alias("via_alias"),
            "credit",
        )
    )


def aggregate_credits_by_name(log: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Count credits and sum inbound and outbound pallets per typed name and day."""
    is_outbound = F.col("flow") == OUTBOUND
    amounts = mentions(log, rules).withColumns(
        {
            "credits": F.lit(1),
            "pallets_out": F.when(is_outbound, F.col("credit")),
            "pallets_in": F.when(~is_outbound, F.col("credit")),
        }
    )
    return amounts.groupBy("name", "work_day").agg(*sum_columns(PALLET_TOTALS))


def resolve_names(
    totals: DataFrame, aliases: DataFrame, amount_cols: tuple[str, ...]
) -> DataFrame:
    """Resolve each typed ``name`` in ``totals`` to a ``username`` with a single-hop alias lookup.

    Every matching alias is credited the full value of ``amount_cols``. Joining pre-aggregated
    totals instead of log lines avoids skew from very frequent names.
    """
    alias_targets = (
        normalize_aliases(aliases)
        .groupBy("name", "username")
        .agg(F.count("*").alias("matches"))
    )
    match_count = F.coalesce("matches", F.lit(1))
    scaled_amounts = {
        col_name: F.col(col_name) * match_count for col_name in amount_cols
    }
    return (
        totals.join(alias_targets, "name", "left")
        .withColumns({"username": F.coalesce("username", "name"), **scaled_amounts})
        .drop("name", "matches")
    )


def compute_pallet_credits(
    log: DataFrame, aliases: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Return log credits by login and day, with one row per name that resolves to the login."""
    return resolve_names(aggregate_credits_by_name(log, rules), aliases, PALLET_TOTALS)
