"""Tests for incremental segment updates from daily loads."""

from datetime import date, datetime, timedelta
from itertools import cycle

import pytest

from kinseg.domain import POPULATIONS
from kinseg.incremental import daily_segment_changes
from kinseg.incremental.segments import CurrentSegments
from kinseg.plans.drill import RunStopped
from kinseg.sources import Tables
from kinseg.sources.sinks import Publisher
from tests.support import (
    copy_tables_with_overrides,
    read_rows,
    count_rows_scanned,
    sql_for_date,
    run_duckdb_sql,
)

LOG_TABLES = ("order_history", "menu_visits", "child_actions")
DAYS = [date(2024, 8, 12), date(2024, 8, 13), date(2024, 8, 14)]


def copy_tables_loaded_between(
    source_dir, target_dir, start_date: date, end_date: date
) -> str:
    logs = {
        name: [
            row
            for row in read_rows(source_dir, name)
            if start_date <= row["load_dt"].date() <= end_date
        ]
        for name in LOG_TABLES
    }
    return copy_tables_with_overrides(source_dir, target_dir, **logs)


def recompute_segments(source_dir, tmp_path, run_date: date) -> dict:
    snapshot_dir = copy_tables_loaded_between(
        source_dir, tmp_path / f"through-{run_date}", date.min, run_date
    )
    return {
        (population.name, row[population.id_column]): row["cluster"]
        for population in POPULATIONS
        for row in run_duckdb_sql(
            snapshot_dir, sql_for_date(f"{population.name}_segmentation", run_date)
        ).to_pylist()
        if row[population.id_column] is not None
    }


def read_stored_segments(segments: CurrentSegments) -> dict:
    return {
        (row.population, row.customer_id): row.cluster
        for row in segments.table.read().collect()
    }


def replay_changes(state: dict, changes) -> dict:
    for change in changes:
        assert (
            state.pop((change.population, change.customer_id), None)
            == change.from_cluster
            != change.to_cluster
        )
        if change.to_cluster is not None:
            state[change.population, change.customer_id] = change.to_cluster
    return state


def test_change_log_replay_matches_daily_full_recompute(spark, sample_tables, tmp_path):
    change_log = daily_segment_changes(
        spark, sample_tables, DAYS[-1], f"{tmp_path}/out"
    ).collect()

    state = {}
    for day in DAYS:
        changes = [row for row in change_log if row.run_date == day]
        assert changes and replay_changes(state, changes) == recompute_segments(
            sample_tables, tmp_path, day
        )
    assert (
        read_stored_segments(
            CurrentSegments(Tables(spark, sample_tables), f"{tmp_path}/out")
        )
        == state
    )


def test_interrupted_run_preserves_state_and_later_runs_need_only_new_rows(
    spark, tables, tmp_path, monkeypatch
):
    output_dir = f"{tmp_path}/out"
    later_run_date = date(2025, 1, 5)
    segments = CurrentSegments(Tables(spark, tables), output_dir)
    segments.run(DAYS[0])
    initial_state = read_stored_segments(segments)
    assert initial_state == recompute_segments(tables, tmp_path, DAYS[0])

    def interrupt_run(*_):
        raise RunStopped

    monkeypatch.setattr(segments.table, "replace", interrupt_run)
    with pytest.raises(RunStopped):
        segments.run(DAYS[1])

    reopened = CurrentSegments(
        Tables(
            spark,
            copy_tables_loaded_between(tables, tmp_path / "new", DAYS[2], date.max),
        ),
        output_dir,
    )
    assert read_stored_segments(reopened) == initial_state
    reopened.run(later_run_date)
    change_log = [
        row
        for day in (DAYS[1], later_run_date)
        for row in reopened.changes(day).collect()
    ]
    assert (
        read_stored_segments(reopened)
        == replay_changes(initial_state, change_log)
        == recompute_segments(tables, tmp_path, later_run_date)
    )
    with pytest.raises(ValueError, match="already taken in"):
        reopened.run(DAYS[2])


def test_backfill_scans_logs_and_balances_once(spark, awkward_tables, tmp_path):
    # Padding rows produce no aggregates, so they only add to the row count when a source table is scanned.
    padding_count = 25_000
    padded_tables = (*LOG_TABLES, "point_balances")
    padding_rows = [
        {"load_dt": datetime(2024, 8, 12 + n % 3), "prnts_cstmr_id": "blank"}
        for n in range(padding_count)
    ]
    overrides = {
        name: read_rows(awkward_tables, name) + padding_rows for name in padded_tables
    }
    source_dir = copy_tables_with_overrides(
        awkward_tables, tmp_path / "padded", **overrides
    )

    assert count_rows_scanned(
        spark, lambda: daily_segment_changes(spark, source_dir)
    ) // padding_count == len(padded_tables)


def test_interrupted_backfill_assigns_late_duplicate_and_malformed_rows_to_correct_run(
    spark, awkward_tables, tmp_path, monkeypatch
):
    def publish_first_day_only(
        publisher, output, run_date, rows, original_publish=Publisher.publish
    ):
        if run_date != DAYS[0]:
            raise RunStopped
        original_publish(publisher, output, run_date, rows)

    midnights = [datetime(2024, 8, day) for day in (13, 14, 15)]
    load_times = cycle(
        [
            *midnights,
            *(midnight - timedelta.resolution for midnight in midnights),
            datetime(2020, 1, 1),
        ]
    )
    logs = {
        name: [
            {**row, "load_dt": next(load_times)}
            for row in read_rows(awkward_tables, name) * 2
        ]
        for name in LOG_TABLES
    }
    source_dir = copy_tables_with_overrides(awkward_tables, tmp_path / "spread", **logs)
    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(RunStopped):
        patch.setattr(Publisher, "publish", publish_first_day_only)
        daily_segment_changes(spark, source_dir, DAYS[-1], str(output_dir))
    assert not list(output_dir.rglob(f"_commits/*+{DAYS[2]}"))
    interrupted_state = read_stored_segments(
        CurrentSegments(Tables(spark, source_dir), str(output_dir))
    )

    change_log = daily_segment_changes(
        spark, source_dir, DAYS[-1], str(output_dir)
    ).collect()
    state = {}
    expected = {day: recompute_segments(source_dir, tmp_path, day) for day in DAYS}
    assert (
        interrupted_state == expected[DAYS[0]] != expected[DAYS[1]] != expected[DAYS[2]]
    )
    for day in DAYS:
        assert (
            replay_changes(state, [row for row in change_log if row.run_date == day])
            == expected[day]
        )


def test_empty_logs_produce_no_changes(spark, empty_logs):
    assert daily_segment_changes(spark, empty_logs, days=2).collect() == []
