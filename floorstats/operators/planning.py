"""Workforce planning models: scan volume forecasts and estimated time per move."""

import json
from collections import Counter
from collections.abc import Mapping
from datetime import date, timedelta
from itertools import combinations_with_replacement
from statistics import median_high

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorstats.functions.clock import time_slot
from floorstats.functions.columns import coalesce_zero, fill_nulls_with_zero
from floorstats.functions.scans import is_box, is_dest, login, move_day
from floorstats.operators.scans import stored_scans, get_valid_scans
from floorstats.rules import RULES, Rules
from floorstats.sources.scratch import materialize

_BASELINE_DAYS = 28
# A working week has at least this share of the median scan volume of the latest weeks.
_WORKING_SHARE = 0.1
_LATEST_WEEKS = 8
_EXPOSURES_TYPE = "map<string, array<double>>"
_SLOT_MINUTES = 5
# Two counts whose squared correlation is this close to 1 are collinear at double precision.
_COLLINEAR = 1e-14


def forecast_scans(
    scans: DataFrame,
    start: date,
    days: int = 28,
    half_life_weeks: float = 8,
    prior_scans: float = 5_000,
) -> DataFrame:
    """Forecast each client's daily scans from ``start`` onward, training only on earlier days.

    The forecast is the client's exponentially weighted weekly volume, distributed over the week
    by its weekday profile. A small client's profile is mostly noise, so it is shrunk toward the
    warehouse-wide profile with weight ``prior_scans``. Only the warehouse's working weeks are used,
    starting at the client's first scan in them, so neither an isolated old scan nor a late start
    dilutes the volume. ``actual`` and a flat ``baseline`` are included for comparison.
    """
    volumes = materialize(
        stored_scans(scans, "product_owner")
        .filter(F.isnotnull("product_owner"))
        .groupBy(F.upper("product_owner").alias("client"), move_day().alias("work_day"))
        .agg(F.count("*").alias("actual"))
    )
    decay = 0.5 ** (1 / half_life_weeks)
    age = F.datediff(F.lit(start), "work_day")
    history = volumes.filter(age > 0)
    working_ages = _get_working_day_ages(
        dict(history.groupBy(age).agg(F.sum("actual")).collect())
    )
    is_working_day = F.array_contains(
        F.from_json(F.lit(json.dumps(working_ages)), "array<int>"), age
    )
    weighted_scans = F.when(
        is_working_day, F.col("actual") * F.pow(F.lit(decay), F.floor((age - 1) / 7))
    )
    by_weekday = F.array(
        *(
            coalesce_zero(
                F.sum(F.when(F.weekday("work_day") == weekday, weighted_scans))
            )
            for weekday in range(7)
        )
    )
    exposures = F.from_json(
        F.lit(json.dumps(_compute_exposures(working_ages, start, decay))),
        _EXPOSURES_TYPE,
    )
    exposure_since_first_scan = exposures[
        F.max(F.when(is_working_day, age)).cast("string")
    ]
    profile_aggs = [by_weekday.alias("scans"), exposure_since_first_scan.alias("days")]
    daily_means = F.zip_with(
        "scans", "days", lambda n, d: coalesce_zero(F.try_divide(n, d))
    )
    warehouse_means = history.agg(*profile_aggs).select(daily_means).scalar()
    recent_scans = coalesce_zero(F.sum(F.when(age <= _BASELINE_DAYS, F.col("actual"))))
    clients = history.groupBy("client").agg(
        *profile_aggs, (recent_scans / _BASELINE_DAYS).alias("baseline")
    )

    def sum_array(values: Column | str) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    shares = F.transform("usual", lambda mean: F.try_divide(mean, sum_array("usual")))
    effective_weeks = sum_array(
        F.zip_with("shares", "days", lambda share, exposure: share * exposure)
    )
    horizon = F.sequence(F.lit(start), F.lit(start + timedelta(days - 1)))
    client_days = (
        clients.withColumn("usual", warehouse_means)
        .withColumn("shares", shares)
        .withColumn(
            "weekly", sum_array("scans") / F.greatest(effective_weeks, F.lit(1 / 7))
        )
        .withColumn("work_day", F.explode(horizon))
    )
    weekday = F.weekday("work_day")
    weekly = F.col("weekly")
    smoothed = F.col("scans")[weekday] + prior_scans * F.col("shares")[weekday]
    forecast = coalesce_zero(
        F.try_divide(weekly * smoothed, weekly * F.col("days")[weekday] + prior_scans)
    )
    return client_days.join(volumes, ["client", "work_day"], "left").select(
        "client",
        "work_day",
        *fill_nulls_with_zero(["actual"]),
        "baseline",
        forecast.alias("forecast"),
    )


def _get_working_day_ages(scans_by_age: Mapping[int, int]) -> list[int]:
    """Return the age in days of every day in a working week, back to the first scan in one."""
    weekly_scans = Counter()
    for age, scan_count in scans_by_age.items():
        weekly_scans[(age - 1) // 7] += scan_count
    median_scans = median_high(
        [weekly_scans[week] for week in sorted(weekly_scans)[:_LATEST_WEEKS]] or [0]
    )
    working_weeks = (
        week
        for week in sorted(weekly_scans)
        if weekly_scans[week] >= _WORKING_SHARE * median_scans
    )
    ages = [7 * week + day for week in working_weeks for day in range(1, 8)]
    max_age = max((age for age in ages if age in scans_by_age), default=0)
    return [age for age in ages if age <= max_age]


def _compute_exposures(
    ages: list[int], start: date, decay: float
) -> dict[int, list[float]]:
    """Map each age to the decay-weighted count of working days per weekday from that day onward."""
    exposures, running_totals = {}, [0.0] * 7
    for age in ages:
        running_totals[(start.weekday() - age) % 7] += decay ** ((age - 1) // 7)
        exposures[age] = list(running_totals)
    return exposures


def estimate_move_time_weights(
    scans: DataFrame, max_scans: int = 500, rules: Rules = RULES
) -> DataFrame:
    """Estimate minutes per box scan and per destination scan by least squares over login-days.

    Busy minutes are measured in five-minute slots with a valid scan. Days with more than
    ``max_scans`` are excluded: they indicate a shared login and do not reflect one person's pace.
    """
    busy_slots = F.count_distinct(time_slot("moved_at", _SLOT_MINUTES * 60))
    login_days = (
        get_valid_scans(scans, rules)
        .groupBy(login(), move_day())
        .agg(
            F.count_if(is_box()).alias("box"),
            F.count_if(is_dest()).alias("dest"),
            (busy_slots * _SLOT_MINUTES).alias("busy"),
        )
    )
    single_user_days = login_days.filter(F.col("box") + F.col("dest") <= max_scans)
    return _fit_linear_regression(single_user_days, "box", "dest", "busy").toDF(
        "observations", "base_minutes", "box_minutes", "dest_minutes", "r_squared"
    )


def _fit_linear_regression(
    observations: DataFrame, x: str, z: str, y: str
) -> DataFrame:
    """Regress ``y`` on the integers ``x`` and ``z``; return count, intercept, slopes and R squared.

    Moments are computed in a single pass and centred in exact decimal arithmetic, so that a
    singular system is detected and yields nulls.
    """
    n = F.count("*")

    def sum_as_decimal(value: Column) -> Column:
        return F.sum(value).cast("decimal(18,0)")

    def compute_scatter(a: str, b: str) -> Column:
        scatter = n * sum_as_decimal(F.col(a) * F.col(b)) - sum_as_decimal(
            F.col(a)
        ) * sum_as_decimal(F.col(b))
        return scatter.cast("double").alias(f"{a}_{b}")

    pairs = list(combinations_with_replacement((x, z, y), 2))
    means = (F.avg(name).alias(name) for name in (x, z, y))
    moments = observations.agg(
        n.alias("size"), *means, *(compute_scatter(a, b) for a, b in pairs)
    )
    xx, xz, xy, zz, zy, yy = (F.col(f"{a}_{b}") for a, b in pairs)

    determinant = F.when(xx * zz - xz * xz > _COLLINEAR * xx * zz, xx * zz - xz * xz)
    x_slope = (xy * zz - zy * xz) / determinant
    z_slope = (zy * xx - xy * xz) / determinant
    intercept = F.col(y) - x_slope * F.col(x) - z_slope * F.col(z)
    r_squared = F.try_divide(x_slope * xy + z_slope * zy, yy)
    return moments.select("size", intercept, x_slope, z_slope, r_squared)
