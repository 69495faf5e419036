"""Test the bonus job across multiple edit batches, and the worker payout calculation."""

import math
from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction
from functools import partial

from floorstats.jobs import bonus
from floorstats.plans.bonus.queries import worker_bonus_payout
from floorstats.plans.starting_points import build_daily_view
from floorstats.sources.inputs import Inputs
from tests.support.duck import STATEMENTS, assert_matches_sql, connection
from tests.support.stops import run_with_crashes
from tests.support.tables import make_dataframe, collect_sorted_rows


def staff_edit(
    edit_id: int, day: int, kind: str, staff_id: int | None, name: str | None = None
):
    return {
        "edit_id": edit_id,
        "edited_at": f"2024-02-{day:02d}",
        "edit_kind": kind,
        "staff_id": staff_id,
        "full_name": name,
        "pool_share": "0.090909",
        "active_flag": True,
    }


def evaluation_row(edit_id: int, day: int, staff_id: int, month: int = 1):
    return (
        edit_id,
        f"2024-02-{day:02d}",
        staff_id,
        2024,
        month,
        "0.90",
        "5000",
        None,
        "20000",
    )


def test_staff_ids_follow_edit_order_survive_restart_and_are_never_reused(spark, state):
    first_batch = [
        staff_edit(1, 3, "save", None, "Third"),
        staff_edit(2, 2, "save", None, "Second"),
        staff_edit(3, 1, "save", 4, "First"),
        staff_edit(4, 1, "rename", 7, "Refused"),
    ]
    batch_df = make_dataframe(spark, "staff_edits", first_batch * 2)
    run_with_crashes(
        lambda: bonus.apply_staff_edits(state, batch_df), "applied_staff_edits"
    )
    second_batch = [
        staff_edit(5, 4, "delete", 9),
        staff_edit(6, 5, "save", None, "Fourth"),
    ]
    bonus.apply_staff_edits(
        state, make_dataframe(spark, "staff_edits", first_batch + second_batch)
    )

    staff = collect_sorted_rows(state.staff.read(), "staff_id", "full_name", "is_new")
    assert staff == [(4, "First", False), (8, "Second", True), (10, "Fourth", True)]


def test_staff_delete_permanently_cascades_to_earlier_evaluations(spark, state):
    staff_edits = [
        staff_edit(1, 1, "save", 1, "Goes"),
        staff_edit(2, 1, "save", 2, "Stays"),
    ]
    evaluation_edits = [
        evaluation_row(1, 2, 1),
        evaluation_row(2, 2, 2),
        evaluation_row(3, 9, 1, month=2),
    ]
    bonus.apply_staff_edits(state, make_dataframe(spark, "staff_edits", staff_edits))
    bonus.apply_evaluation_edits(
        state, make_dataframe(spark, "evaluation_edits", evaluation_edits)
    )

    later_staff_edits = [
        staff_edit(3, 3, "delete", 1),
        staff_edit(4, 4, "save", 1, "Back"),
    ]
    bonus.apply_staff_edits(
        state, make_dataframe(spark, "staff_edits", later_staff_edits)
    )
    evaluation_edits += [
        evaluation_row(4, 3, 1),
        evaluation_row(5, 3, 77),
        evaluation_row(6, 3, 2, month=13),
    ]
    bonus.apply_evaluation_edits(
        state, make_dataframe(spark, "evaluation_edits", evaluation_edits)
    )

    assert collect_sorted_rows(state.evaluations.read(), "staff_id", "bonus_month") == [
        (1, 2),
        (2, 1),
    ]
    assert collect_sorted_rows(
        bonus.get_deleted_evaluation_edits(state), "last_edit_id", "person_restored"
    ) == [(1, True)]
    quarantined_rows = collect_sorted_rows(
        state.edits("evaluation_edits").quarantine.read(), "edit_id", "reject_reason"
    )
    assert quarantined_rows == [
        (4, "staff_deleted_since"),
        (5, "unknown_staff"),
        (6, "bad_month"),
    ]


def test_staff_delete_removes_exactly_the_reported_evaluations(spark, state):
    edits_df = make_dataframe(
        spark,
        "evaluation_edits",
        [evaluation_row(1, 2, 1), evaluation_row(2, 9, 1, month=2)],
    )
    bonus.apply_evaluation_edits(state, edits_df, check_staff=False)
    bonus.apply_staff_edits(
        state, make_dataframe(spark, "staff_edits", [staff_edit(1, 3, "delete", 1)])
    )
    assert collect_sorted_rows(
        bonus.get_deleted_evaluation_edits(state), "bonus_month"
    ) == [(1,)]
    assert collect_sorted_rows(state.evaluations.read(), "bonus_month") == [(2,)]


def test_staff_sheet_matches_reference_sql_with_late_arriving_pool_edits(
    spark, state, awkward_dir
):
    inputs = Inputs(spark, awkward_dir)
    bonus.apply_staff_edits(state, inputs["staff_edits"])
    for batch_filter in ("edit_id % 2 = 0", "edit_id % 2 <> 0"):
        bonus.apply_evaluation_edits(
            state, inputs["evaluation_edits"].filter(batch_filter)
        )
        apply_late_edits = partial(
            bonus.apply_pool_edits, state, inputs["pool_edits"].filter(batch_filter)
        )
        run_with_crashes(apply_late_edits, "evaluations", "applied_pool_edits")
    sheet_df = bonus.staff_sheet(state)
    assert_matches_sql(
        sheet_df.dtypes,
        sheet_df.collect(),
        awkward_dir,
        STATEMENTS["staff_bonus_sheet"],
    )


def test_close_month_preserves_other_partitions_and_avoids_shuffle_by_month(
    spark, state, example, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    state.daily_snapshot.replace(build_daily_view(example))
    edit_dfs = (
        make_dataframe(
            spark,
            "pool_edits",
            [(1, "2024-02-01", 2024, 1, 9), (2, "2024-02-01", 2023, 12, 9)],
        ),
        make_dataframe(spark, "staff_edits", [staff_edit(1, 1, "save", 1, "Lead")]),
        make_dataframe(spark, "evaluation_edits", [evaluation_row(1, 2, 1)]),
    )
    bonus.close_month(spark, state.folder, 2023, 12, *edit_dfs, run_no=1)
    december_folders = state.ranking.folders() + state.staff_sheet.folders()
    close_january = partial(
        bonus.close_month, spark, state.folder, 2024, 1, *edit_dfs, run_no=2
    )
    published_df = run_with_crashes(close_january, "staff_sheet")

    assert collect_sorted_rows(published_df, "run_no", "person", "total_moves") == [
        *((1, "1", None), (1, "ANA", 24), (1, "BETO", 18)),
        *((2, "1", None), (2, "ANA", 14), (2, "BETO", 5)),
    ]
    assert (
        state.ranking.folders(["2023-12"]) + state.staff_sheet.folders(["2023-12"])
        == december_folders
    )
    bonus.staff_sheet(state).explain()
    assert "hashpartitioning(bonus_month" not in capsys.readouterr().out


def test_bonus_run_recovers_from_crashes_and_pays_from_frozen_pool(
    spark, state, example
):
    pool_edits = [
        (1, "2024-02-01", 2024, 1, 15_001),
        (2, "2024-02-09", 2024, 1, 40_000),
    ]
    edit_dfs = (
        make_dataframe(spark, "pool_edits", pool_edits),
        make_dataframe(spark, "staff_edits", [staff_edit(1, 1, "save", 1, "Lead")]),
        make_dataframe(spark, "evaluation_edits", [evaluation_row(1, 2, 1)]),
    )
    summary_df = run_with_crashes(
        lambda: bonus.close_periods(state, build_daily_view(example), *edit_dfs),
        "applied_pool_edits",
        "applied_evaluation_edits",
        "staff_sheet",
    )
    assert collect_sorted_rows(summary_df) == [
        (2023, 12, None, None, 2, 42, "ANA", 0, 0, "0.00"),
        (2024, 1, 40_000, "5000000", 2, 19, "ANA", 1, 1, "119325.03"),
        (2024, 12, None, None, 1, 1, "BETO", 0, 0, "0.00"),
    ]
    assert state.ranking.partitions() == ["2023-12", "2024-01", "2024-12"]


def expected_points(folder: str) -> dict[tuple, dict[str, int]]:
    """Compute points per period and worker, in hundredths, using exact fractional arithmetic."""

    def fetch_rows(columns: str, name: str) -> list[tuple]:
        return (
            connection(folder)
            .sql(f"SELECT {columns} FROM ({STATEMENTS[name]})")
            .fetchall()
        )

    working_weekdays = {
        day for day, hours in fetch_rows("*", "weekday_hours") if hours > 0
    }
    attended_days = set(fetch_rows("username, work_day", "daily_productivity"))
    factors = dict(fetch_rows("username, coalesce(factor, 1)", "workers_by_login"))
    points = defaultdict(dict)
    ranking = fetch_rows(
        "bonus_year, bonus_month, username, total_moves, bonus_rank", "bonus_ranking"
    )
    for year, month, worker, moves, rank in ranking:
        days = (date(year, month, 16) + timedelta(n) for n in range(31))
        scheduled_days = [
            d
            for d in days
            if (d.month == month or d.day < 16) and d.isoweekday() in working_weekdays
        ]
        attendance_rate = Fraction(
            sum((worker, day) in attended_days for day in scheduled_days),
            len(scheduled_days),
        )
        rank_weight = Fraction({1: 13, 2: 12, 3: 11}.get(rank, 10), 10)
        exact_points = (
            max(moves, 0)
            * max(Fraction(factors[worker]), 0)
            * attendance_rate
            * rank_weight
        )
        points[year, month][worker] = math.floor(100 * exact_points + Fraction(1, 2))
    return points


def test_worker_payouts_match_largest_remainder_allocation(spark, data_dir):
    pools = connection(data_dir).sql(STATEMENTS["upsert_bonus_pools"]).fetchall()
    pool_cents_by_period = {row[:2]: 100 * int(max(row[4] or 0, 0)) for row in pools}
    expected = {}
    for period, points in expected_points(data_dir).items():
        total_points = sum(points.values())
        pool_cents = pool_cents_by_period.get(period, 0) if total_points else 0
        shares = {
            worker: divmod(pool_cents * worker_points, total_points or 1)
            for worker, worker_points in points.items()
        }
        remaining_cents = pool_cents - sum(cents for cents, _ in shares.values())
        for remainder_rank, worker in enumerate(
            sorted(shares, key=lambda name: (-shares[name][1], name))
        ):
            expected[*period, worker] = (
                points[worker],
                shares[worker][0] + (remainder_rank < remaining_cents),
            )

    payouts = worker_bonus_payout(spark, data_dir).collect()
    assert {
        row[:3]: (100 * row.points, 100 * row.payout) for row in payouts
    } == expected
    assert len(payouts) == len(expected) and any(row.payout > 0 for row in payouts)
