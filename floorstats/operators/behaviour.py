"""Learning from how each login scans: likely roles and typical work patterns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorstats.functions.scans import is_box, is_dest, login
from floorstats.operators.scans import stored_scans
from floorstats.sources.scratch import materialize

_DAY_PARTS = {
    "night_share": (0, 5),
    "morning_share": (6, 11),
    "afternoon_share": (12, 18),
    "evening_share": (19, 23),
}
_SHARE_BANDS = 10
_LOGINS_PER_TASK = 250_000


def suggest_roles(
    scans: DataFrame, workers: DataFrame, min_scans: int = 20
) -> DataFrame:
    """Suggest a role for every busy login by a vote of the logins whose role is known.

    Logins are banded by their share of box scans, and a vote halves in weight with every band it
    crosses. The model is thus a table of counts, from which a login's own vote is taken out
    exactly: each suggestion is a leave-one-out prediction. ``confidence`` is the winner's share.
    """
    roles = workers.select(
        login().alias("username"), F.col("job_role").alias("known_role")
    )
    band = F.ceil(_SHARE_BANDS * F.col("box_scans") / F.col("scans")).cast("int")
    profiles = _aggregate_busy_logins(scans.filter(F.col("username") != ""), min_scans)
    logins = materialize(
        profiles.join(roles, "username", "left").withColumn("band", band)
    )

    def without_own_vote(votes: Column, role: Column) -> Column:
        return votes - F.when(role == F.col("known_role"), 2**_SHARE_BANDS).otherwise(0)

    def merit(leader: Column) -> Column:
        against = -without_own_vote(leader["votes"], leader["role"])
        return F.struct(against.alias("against"), leader["role"].alias("role"))

    winner = F.array_min(F.transform("leaders", merit))
    voted = logins.join(F.broadcast(_get_top_roles(logins)), "band", "left")
    all_votes = without_own_vote(F.col("all_votes"), F.col("known_role"))
    return voted.withColumn("winner", F.when(winner["against"] < 0, winner)).select(
        "username",
        "box_scans",
        "dest_scans",
        "known_role",
        F.col("winner.role").alias("suggested_role"),
        F.try_divide(-F.col("winner.against"), all_votes).alias("confidence"),
    )


def _get_top_roles(logins: DataFrame) -> DataFrame:
    """One row per band with its two strongest roles; one lost vote cannot promote a third."""
    voters = (
        logins.filter(F.isnotnull("known_role")).groupBy("band", "known_role").count()
    )
    reach = voters.withColumn("target", F.explode(F.lit(list(range(_SHARE_BANDS + 1)))))
    weight = F.pow(2, _SHARE_BANDS - F.abs(F.col("target") - F.col("band"))).cast(
        "bigint"
    )
    votes = reach.groupBy(
        F.col("target").alias("band"), F.col("known_role").alias("role")
    ).agg(F.sum(F.col("count") * weight).alias("votes"))
    place = F.row_number().over(
        Window.partitionBy("band").orderBy(F.desc("votes"), "role")
    )
    leaders = (
        votes.withColumn("place", place)
        .filter(F.col("place") <= 2)
        .groupBy("band")
        .agg(F.collect_list(F.struct("votes", "role")).alias("leaders"))
    )
    return leaders.join(
        votes.groupBy("band").agg(F.sum("votes").alias("all_votes")), "band"
    )


def cluster_logins(
    scans: DataFrame, clusters: int = 4, min_scans: int = 20, starts: int = 2
) -> DataFrame:
    """Group the busy logins by k-means on what they scan and at which time of day.

    The best of several seeded ``starts`` is kept. Rows are laid out by login alone, not by the
    cluster's size or the input's order, so that a rerun draws the same starting points.
    """
    hour = F.hour("moved_at")
    conditions = {"box_share": is_box()} | {
        name: hour.between(*hours) for name, hours in _DAY_PARTS.items()
    }
    shares = [
        (F.count_if(test) / F.count("*")).alias(name)
        for name, test in conditions.items()
    ]
    logins = materialize(
        _aggregate_busy_logins(scans, min_scans, *shares).select(
            "username", *conditions
        )
    )
    size, patterns = logins.agg(F.count("*"), F.count_distinct(*conditions)).first()
    if patterns < 2:
        return logins.withColumn("cluster_id", F.lit(0))

    laid_out = logins.repartition(size // _LOGINS_PER_TASK + 1, "username")
    assembler = VectorAssembler(inputCols=list(conditions), outputCol="features")
    training = materialize(
        assembler.transform(laid_out.sortWithinPartitions("username"))
    )
    models = [
        KMeans(k=clusters, seed=seed, tol=1e-3, predictionCol="cluster_id").fit(
            training
        )
        for seed in range(starts)
    ]
    # Equally good groupings differ in the last bits of their cost; the first of them is kept.
    best = min(models, key=lambda model: float(f"{model.summary.trainingCost:.9g}"))
    return best.transform(training).drop("features")


def _aggregate_busy_logins(
    scans: DataFrame, min_scans: int, *features: Column
) -> DataFrame:
    return (
        stored_scans(scans)
        .groupBy(login().alias("username"))
        .agg(
            F.count("*").alias("scans"),
            F.count_if(is_box()).alias("box_scans"),
            F.count_if(is_dest()).alias("dest_scans"),
            *features,
        )
        .filter(F.col("scans") >= min_scans)
    )
