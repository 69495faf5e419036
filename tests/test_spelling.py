"""Tests for fuzzy name matching against a brute-force comparison. Names are randomly generated."""

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorstats.operators import spelling
from floorstats.operators.spelling import find_fuzzy_matches
from tests.support.tables import make_dataframe, collect_sorted_rows

ALPHABET = "AÑ𝒵 "


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def add_typos(rng: random.Random, name: str) -> str:
    for _ in range(rng.randint(0, 3)):
        pos = rng.randint(0, len(name))
        name = (
            name[:pos]
            + rng.choice(["", "", *ALPHABET])
            + name[pos + rng.randint(0, 1) :]
        )
    return name


@pytest.mark.parametrize("few_pairs", [spelling._FEW_PAIRS, -1e9])
def test_fuzzy_matches_equal_brute_force_across_name_lengths(
    spark, monkeypatch, few_pairs
):
    monkeypatch.setattr(spelling, "_FEW_PAIRS", few_pairs)
    rng = random.Random(6)
    lengths = [*range(13)] * 6 + [15, 16, 17, 31, 70]
    logins = {"".join(rng.choices(ALPHABET, k=length)) for length in lengths}
    name_variants = {
        add_typos(rng, login) for login in sorted(logins) for _ in range(25)
    }
    expected = [
        (name, login, distance)
        for name in name_variants
        for login in logins
        if abs(len(name) - len(login)) <= 2
        and (distance := edit_distance(name, login)) <= 2
    ]
    names_df = make_dataframe(spark, "name string", zip(name_variants))
    matches_df = find_fuzzy_matches(
        names_df, make_dataframe(spark, "login string", zip(logins))
    )
    assert collect_sorted_rows(matches_df) == sorted(expected)


def test_matches_long_name_with_edits_at_both_ends(spark):
    middle = "0123456789" * 200
    names_df = make_dataframe(
        spark, "name string", [(f"x{middle}",), (f"xx{middle}x",)]
    )
    matches_df = find_fuzzy_matches(
        names_df, make_dataframe(spark, "login string", [(f"{middle}y",)])
    )
    assert collect_sorted_rows(matches_df.select(F.length("name"), "distance")) == [
        (2_001, 2)
    ]


def test_candidate_pairs_are_pruned_despite_long_common_prefix(spark, monkeypatch):
    def make_prefixed_names(column: str) -> DataFrame:
        rng = random.Random(column)
        codes = {"".join(rng.choices("0123456789ABCDEF", k=6)) for _ in range(1_000)}
        return make_dataframe(
            spark,
            f"{column} string",
            [(f"WAREHOUSE-OPERATOR-{code}",) for code in codes],
        )

    def count_and_filter_pairs(pairs_df: DataFrame) -> DataFrame:
        pair_counts.append(pairs_df.count())
        return filter_by_distance(pairs_df)

    names_df = make_prefixed_names("name")
    logins_df = make_prefixed_names("login")
    filter_by_distance = spelling._within_reach
    pair_counts = []
    monkeypatch.setattr(spelling, "_within_reach", count_and_filter_pairs)
    assert collect_sorted_rows(
        find_fuzzy_matches(names_df, logins_df)
    ) == collect_sorted_rows(filter_by_distance(names_df.join(logins_df)))
    assert pair_counts[0] < 100_000
