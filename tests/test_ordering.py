"""Tests comparing distributed windows, ranks and medians with pure-Python results."""

import random
import statistics
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from floorstats.operators.order_statistics import (
    compute_medians,
    with_ranks,
    with_row_numbers,
)
from floorstats.operators.timeline import SlottedTimeline, Timeline
from tests.support.tables import make_dataframe, collect_sorted_rows


@pytest.mark.parametrize(
    ("kind", "step_seconds"),
    [
        (Timeline, 60),
        (SlottedTimeline, 0),
        (SlottedTimeline, 0.5),
        (SlottedTimeline, 30_000),
    ],
)
def test_timeline_window_functions_match_python_reference(
    spark, settings, kind, step_seconds
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(step_seconds)
    events = [
        (
            rng.choice(["hot"] * 8 + ["warm", f"cold {n}"]),
            datetime(1969, 12, 31, 23, 55)
            + timedelta(seconds=rng.randrange(1_200) * step_seconds),
            n,
            rng.choice([None] * 20 + [rng.randrange(1_000)]),
        )
        for n in range(1_500)
    ]
    expected = []
    for _, group in groupby(sorted(events), key=lambda event: event[0]):
        key_events = list(group)
        ids = [None, *(event[2] for event in key_events), None]
        for position in range(1, len(key_events) + 1):
            running_max = max(
                (event[3] for event in key_events[:position] if event[3] is not None),
                default=None,
            )
            expected.append(
                (
                    ids[position],
                    ids[position - 1],
                    ids[position + 1],
                    position,
                    running_max,
                )
            )

    timeline = kind(("key",), "at", ("id",))
    df = make_dataframe(
        spark, "key string, at timestamp_ntz, id int, value int", events
    )
    df = timeline.with_next(timeline.with_previous(df, "id"), "id")
    df = timeline.with_running_max(
        timeline.with_position(df, "place"), "peak", F.col("value")
    )
    assert collect_sorted_rows(
        df, "id", "previous.id", "next.id", "place", "peak"
    ) == sorted(expected)


def test_rank_is_one_plus_count_of_greater_values_in_group(spark):
    rng = random.Random(1)
    rows = [(n, rng.randrange(3), rng.randint(-10, 10)) for n in range(300)]
    scores_df = make_dataframe(spark, "id int, team int, score int", rows)
    ranked_df = with_ranks(scores_df, ["team"], {"rank": "score"})
    assert collect_sorted_rows(ranked_df) == [
        (*row, 1 + sum(other[1] == row[1] and other[2] > row[2] for other in rows))
        for row in rows
    ]


@pytest.mark.parametrize("size", [0, 3, 2_000])
def test_row_numbers_are_consecutive_across_partitions(spark, settings, size):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = random.Random(2).sample(range(10 * size), size)
    numbered_df = with_row_numbers(
        make_dataframe(spark, "value int", zip(values)), ["value"], "number"
    )
    assert collect_sorted_rows(numbered_df) == [
        (value, n) for n, value in enumerate(sorted(values), start=1)
    ]


def test_medians_are_exact_within_and_across_buckets(spark):
    rng = random.Random(3)
    groups = {
        key: [
            rng.randint(-5, 5) * rng.choice([1, 10**6, 10**9])
            for _ in range(key % 40 + 1)
        ]
        for key in range(200)
    }
    counts = [
        (key, *value_count)
        for key in groups
        for value_count in Counter(groups[key]).items()
    ]
    medians_df = compute_medians(
        make_dataframe(spark, "key int, value bigint, count bigint", counts),
        "key",
        "value",
    )
    assert dict(collect_sorted_rows(medians_df)) == {
        key: statistics.median(groups[key]) for key in groups
    }
