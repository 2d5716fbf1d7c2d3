"""Tests for streaming jobs with restarts, failures and late-arriving data. The inline visit records are synthetic."""

import os
import random
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod

from kinseg import features, plans, streaming
from kinseg.domain import PARENTS
from kinseg.sources import Location, SourceConfig, read_table
from kinseg.sources.files import Folder
from kinseg.statements import load_statements
from kinseg.streaming.visits import upsert_sessions, open_session_table
from tests.support import (
    assert_same_rows,
    read_rows,
    to_sorted_rows,
    run_duckdb_sql,
    write_table,
)

STATEMENTS = load_statements()
STREAMED_TABLES = {
    "stream_app_activity": "menu_visits",
    "stream_child_segments": "child_actions",
    "stream_latest_balance": "point_balances",
    "stream_menu_traffic": "menu_visits",
    "stream_profile_scoring": "parent_training",
    "stream_visit_dedup": "menu_visits",
    "stream_visit_sessions": "menu_visits",
}


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_no_duplicates_on_crash_between_sink_and_checkpoint(
    spark, awkward_tables, tmp_path, monkeypatch, name, table
):
    def run_stream():
        return getattr(streaming, name)(
            spark, awkward_tables, output=f"{tmp_path}/out", landing=f"{tmp_path}/in"
        )

    def mark_and_crash(folder, relative_path, original_mark=Folder.mark):
        original_mark(folder, relative_path)
        raise InterruptedError("power cut")

    rows = read_rows(awkward_tables, table)
    random.Random(0).shuffle(rows)
    write_table(tmp_path / "in", table, rows[::2], "first")
    run_stream()
    write_table(tmp_path / "in" / "later", table, rows[1::2], "second")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Folder, "mark", mark_and_crash)
        run_stream()
    assert_same_rows(run_stream(), run_duckdb_sql(awkward_tables, STATEMENTS[name]))


@pytest.mark.parametrize(
    ("name", "batch_job"),
    [
        ("stream_app_activity", features.app_activity_features),
        ("stream_child_segments", plans.child_segmentation),
    ],
)
def test_stream_retains_history_and_centroids_across_run_dates(
    spark, awkward_tables, tmp_path, name, batch_job
):
    table = STREAMED_TABLES[name]
    job = getattr(streaming, name)
    rows = read_rows(awkward_tables, table)
    write_table(tmp_path, table, rows[::2])
    write_table(tmp_path / "in", table, rows[1::2])
    training_subset = [
        row
        for row in read_rows(awkward_tables, "child_training")
        if row["cluster"] != -3
    ]
    write_table(tmp_path, "child_training", training_subset)
    overrides = {
        source: Location("parquet", f"{tmp_path}/{source}.parquet")
        for source in (table, "child_training")
    }

    job(
        spark,
        SourceConfig(awkward_tables, {table: overrides[table]}),
        date(2024, 8, 12),
        f"{tmp_path}/out",
    )
    for run_date in (date(2024, 8, 13), date(2024, 8, 12)):
        result_df = job(
            spark,
            SourceConfig(awkward_tables, overrides),
            run_date,
            f"{tmp_path}/out",
            f"{tmp_path}/in",
        )
        result_df = result_df.drop("active_days")
        assert_same_rows(
            result_df,
            batch_job(spark, awkward_tables, run_date).select(*result_df.columns),
        )


def test_profile_scoring_uses_initial_centroids_after_labels_change(spark, tmp_path):
    def make_row(row_id, label):
        return {
            "row_id": row_id,
            **dict.fromkeys(PARENTS.features, float(label)),
            "cluster": label,
        }

    for batch_id, labels in enumerate([(1, 2), (2,)]):
        write_table(
            tmp_path, "parent_training", [make_row(label, label) for label in labels]
        )
        write_table(
            tmp_path / "in",
            "parent_training",
            [make_row(batch_id, 2)],
            f"delivery-{batch_id}",
        )
        scored_df = streaming.stream_profile_scoring(
            spark, str(tmp_path), f"{tmp_path}/out", f"{tmp_path}/in"
        )
    assert to_sorted_rows(scored_df) == [(0, None, 1, 2, 0.0), (1, None, 1, 2, 0.0)]


def test_late_visit_merges_two_sessions(spark, tmp_path):
    def ingest_visits(file_name, *times):
        visits = [
            {
                "user_seq": "u",
                "reg_date": f"2024-03-10 {time}",
                "menu_params": "prdMstCd=A",
            }
            for time in times
        ]
        write_table(tmp_path / "in", "menu_visits", visits, file_name)
        sessions = streaming.stream_visit_sessions(
            spark, str(tmp_path), f"{tmp_path}/out", f"{tmp_path}/in"
        )
        return [
            (str(start.time()), str(end.time()), visits)
            for _, start, end, visits, _ in to_sorted_rows(sessions)
        ]

    assert ingest_visits("a", "02:00:00", "03:00:00") == [
        ("02:00:00", "02:00:00", 1),
        ("03:00:00", "03:00:00", 1),
    ]
    assert ingest_visits("b", "02:30:00", "03:30:01") == [
        ("02:00:00", "03:00:00", 3),
        ("03:30:01", "03:30:01", 1),
    ]
    assert ingest_visits("c", "01:45:00", "02:10:00") == [
        ("01:45:00", "03:00:00", 5),
        ("03:30:01", "03:30:01", 1),
    ]


def test_sessions_match_reference_sql_across_batches_and_compactions(
    spark, awkward_tables, tmp_path
):
    visits = read_table(spark, awkward_tables, "menu_visits")
    session_table = open_session_table(spark, str(tmp_path), folders_per_part=2)
    # Ingest older visits first so that later batches skip stored sessions. Order within a time bucket is arbitrary.
    time_bucket = coalesce((col("reg_date") > "2024-08-10 11:45").cast("int"), lit(0))
    batch_id_col = time_bucket * 3 + pmod(F.hash("reg_date"), lit(3))
    for batch_id in range(6):
        upsert_sessions(
            session_table, visits.filter(batch_id_col == batch_id), f"batch-{batch_id}"
        )
    assert_same_rows(
        session_table.read(),
        run_duckdb_sql(awkward_tables, STATEMENTS["stream_visit_sessions"]),
    )


def test_stream_replays_source_once_then_ingests_new_files(spark, tmp_path):
    visit = {"menu_code": "m", "reg_date": "2024-01-01 10:00:00"}
    loads = [
        datetime(2024, 1, 1, 11),
        datetime(2024, 1, 2, 10),
        datetime(2024, 1, 2, 10, 0, 1),
        datetime(2024, 3, 1),
    ]
    write_table(
        tmp_path,
        "menu_visits",
        [{**visit, "load_dt": load_time} for load_time in loads],
    )
    write_table(tmp_path, "menus", [{"menu_code": "m", "menu_name": "shop"}])

    def run_and_get_counts(landing=None):
        return to_sorted_rows(
            streaming.stream_menu_traffic(
                spark, str(tmp_path), f"{tmp_path}/out", landing
            )
        )[0][2:]

    assert run_and_get_counts() == run_and_get_counts() == (2, 2)
    assert len(list((tmp_path / "out/checkpoint/commits").glob("[0-9]*"))) > 1
    write_table(
        tmp_path / "out/landing",
        "menu_visits",
        [{**visit, "load_dt": datetime(2024, 8, 1)}],
    )
    assert run_and_get_counts() == (2, 3)

    write_table(
        tmp_path / "in",
        "menu_visits",
        [{**visit, "load_dt": loads[0]}],
        "dated-long-ago",
    )
    os.utime(tmp_path / "in/dated-long-ago.parquet", (86400, 86400))
    assert run_and_get_counts(f"{tmp_path}/in") == (3, 3)


def test_stateful_stream_avoids_writing_to_every_partition_from_every_task(
    spark, tmp_path
):
    balances = [
        {"prnts_cstmr_id": str(n), "stnd_mt": "202407", "remain_point": n}
        for n in range(2000)
    ]
    write_table(tmp_path / "in", "point_balances", balances)

    latest_df = streaming.stream_latest_balance(
        spark, str(tmp_path), f"{tmp_path}/out", f"{tmp_path}/in"
    )

    assert sorted(map(tuple, latest_df.collect())) == sorted(
        tuple(row.values()) for row in balances
    )
    num_partitions = num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        num_partitions
        <= len(list((tmp_path / "out/table").rglob("*.parquet")))
        < num_partitions + num_tasks
    )


def test_rejects_existing_table_without_checkpoint(spark, tiny_tables, tmp_path):
    (tmp_path / "table").mkdir()
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        streaming.stream_latest_balance(spark, tiny_tables, str(tmp_path))


def test_every_profile_is_scored_or_quarantined(spark, awkward_tables, tmp_path):
    scored_df = streaming.stream_profile_scoring(spark, awkward_tables, str(tmp_path))
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine")
    processed_ids = [
        row.row_id for df in (scored_df, quarantined_df) for row in df.collect()
    ]
    assert not quarantined_df.isEmpty()
    assert sorted(processed_ids) == sorted(
        row["row_id"] for row in read_rows(awkward_tables, "parent_training")
    )
