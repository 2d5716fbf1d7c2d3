"""Tests for incrementally updated tables and the jobs that maintain them."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, to_date

from kinseg.features.purchases import summarise_purchases
from kinseg.incremental.children import (
    CurrentChildSegments,
    DailyReading,
    child_daily_rollup_merge,
)
from kinseg.incremental.customers import CurrentCustomers, get_latest_versions
from kinseg.incremental.purchases import PurchaseFeatureStore
from kinseg.operators.local import create_local_df
from kinseg.sources import read_table
from kinseg.sources.stored import BatchLog, KeyedTable
from kinseg.statements import load_statements
from tests.support import assert_same_rows, to_sorted_rows, run_duckdb_sql

SCHEMA = "key string, n long"


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], division="0", folders_per_part=3
    )


def add_up(df):
    return df.groupBy("key").agg(F.sum("n").alias("n"))


def fail(*arguments):
    raise InterruptedError


def test_batch_log_append_is_idempotent(spark, tmp_path, rows):
    log = BatchLog(spark, str(tmp_path), SCHEMA, division="n")
    assert log.read().isEmpty()
    for batch, n in (("first", 1), ("second", 2), ("first", 3)):
        log.append(rows(("a", n)), batch)
    assert log.batches() == ["first", "second"]
    assert to_sorted_rows(log.read()) == [("a", 1), ("a", 2)]
    assert to_sorted_rows(log.read_batch("second")) == [("a", 2)]
    with pytest.raises(ValueError, match="batch name"):
        log.append(rows(), "../elsewhere")


def test_prepared_batches_are_not_visible_until_appended(spark, tmp_path):
    def open_log():
        return BatchLog(spark, str(tmp_path), SCHEMA, division="n", order=["key"])

    values = [
        ("a", 1, "first"),
        (None, 2, "first"),
        ("a", 1, "third"),
        ("a", 1, "third"),
    ]
    append = open_log().prepare(
        create_local_df(spark, values, f"{SCHEMA}, batch string"), "batch"
    )
    assert open_log().read().isEmpty()
    for batch in ("first", "empty", "first"):
        append(batch)
    assert open_log().batches() == ["first", "empty"]
    assert to_sorted_rows(open_log().read()) == [(None, 2), ("a", 1)]
    assert open_log().read_batch("empty").isEmpty()
    append("third")
    assert to_sorted_rows(open_log().read_batch("third")) == [("a", 1)] * 2
    assert to_sorted_rows(open_log().read([1])) == [("a", 1)] * 3


def test_merge_aggregates_across_compactions_and_handles_null_keys(table, rows):
    for batch_id in (*range(5), 2):
        table.merge(
            rows((None, 1), (f"k{batch_id % 2}", batch_id)), f"b{batch_id}", add_up
        )
    assert to_sorted_rows(table.read()) == [(None, 5), ("k0", 6), ("k1", 4)]
    assert to_sorted_rows(table.read_batch("b3")) == [(None, 4), ("k1", 4)]
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 2
    assert len(table.obsolete_folders()) == 4
    assert not any(
        folder in path
        for folder in table.obsolete_folders()
        for path in table.read().inputFiles()
    )


def test_replace_writes_only_changed_rows(table, rows):
    table.upsert(rows(("same", None), ("changed", 1), ("gone", 1), (None, 1)), "first")
    table.replace(
        table.read(), rows(("same", None), ("changed", None), ("new", 1)), "second"
    )
    assert to_sorted_rows(table.read_batch("second")) == [("changed", None), ("new", 1)]
    for batch in ("third", "rewrite"):
        table.upsert(rows(("new", 1)), batch)
        assert to_sorted_rows(table.read()) == [
            ("changed", None),
            ("new", 1),
            ("same", None),
        ]


def test_small_batches_read_and_compact_only_affected_partitions(spark, tmp_path, rows):
    def get_input_dirs(df):
        return {path.rsplit("/", 1)[0] for path in df.inputFiles()}

    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], folders_per_part=2)
    table.upsert(rows(*[(str(i), 1) for i in range(100)]), "all")
    other_dirs = get_input_dirs(table.read()) - get_input_dirs(
        table.lookup(rows(("7", 0)).select("key"))
    )
    assert len(other_dirs) == len(table.parts()) - 1 == 7
    for batch_id in range(5):
        reopened = KeyedTable(
            spark, str(tmp_path), SCHEMA, ["key"], division="0", folders_per_part=2
        )
        reopened.merge(rows(("7", 1)), f"b{batch_id}", add_up)
        assert (
            other_dirs < get_input_dirs(reopened.read())
            and len(get_input_dirs(reopened.read()) - other_dirs) <= 2
        )
    assert reopened.read().filter("n > 1").collect() == [("7", 6)]


def test_uncommitted_batch_is_not_visible(spark, tmp_path, table, rows, monkeypatch):
    table.upsert(rows(("a", 1)), "first")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("kinseg.sources.files.Folder.mark", fail)
        table.merge(rows(("a", 10)), "second", add_up)
    reopened = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert to_sorted_rows(reopened.read()) == [("a", 1)]
    reopened.merge(rows(("a", 10)), "second", add_up)
    assert to_sorted_rows(reopened.read()) == [("a", 11)]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_current_customers_are_independent_of_batch_order(
    spark, awkward_tables, tmp_path, order
):
    versions = read_table(spark, awkward_tables, "customer_versions")
    customers = CurrentCustomers(spark, str(tmp_path))
    for i in order:
        customers.apply(
            versions.filter(pmod(F.hash("last_updt_dt", "sxdn_cd"), lit(3)) == i),
            f"part-{i}",
        )
    assert_same_rows(customers.table.read(), get_latest_versions(versions))


def test_purchase_refresh_advances_windows_and_recovers_from_crash(
    spark, awkward_tables, tmp_path, monkeypatch
):
    orders = read_table(spark, awkward_tables, "order_history")
    store = PurchaseFeatureStore(spark, str(tmp_path))
    store.refresh(orders, date(2023, 6, 30))
    initial_buyers = {row.prnts_cstmr_id for row in store.features.read().collect()}

    next_run_date = date(2025, 4, 30)
    new_orders = orders.filter("load_dt >= timestamp_ntz'2023-07-01'")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.features, "replace", fail)
        store.refresh(new_orders, next_run_date)
    store.refresh(new_orders, next_run_date)

    assert_same_rows(store.features.read(), summarise_purchases(orders, next_run_date))
    assert initial_buyers - {
        row.prnts_cstmr_id for row in store.features.read().collect()
    }
    with pytest.raises(ValueError, match="already taken in"):
        store.refresh(orders, date(2024, 1, 1))


def test_daily_refresh_is_incremental_and_correct_across_month_end(
    spark, tiny_tables, tmp_path, monkeypatch
):
    def lookup_spy(table, keys_df, original_lookup=KeyedTable.lookup):
        recomputed_counts.append(keys_df.count())
        return original_lookup(table, keys_df)

    recomputed_counts = []
    orders = read_table(spark, tiny_tables, "order_history")
    monkeypatch.setattr(KeyedTable, "lookup", lookup_spy)
    store = PurchaseFeatureStore(spark, str(tmp_path))
    for day in (
        date(2024, 2, 28),
        date(2024, 2, 29),
        date(2024, 3, 1),
        date(2024, 3, 2),
    ):
        store.refresh(orders, day)
        assert_same_rows(
            store.features.read(),
            summarise_purchases(orders.filter(to_date("load_dt") <= day), day),
        )
    assert recomputed_counts[-1] < recomputed_counts[0] / 2


def test_child_segments_track_lapsed_and_returning_children(spark, tmp_path):
    segments = CurrentChildSegments(spark, str(tmp_path))
    runs = {
        1: [("back", 0), ("gone", 1)],
        2: [("steady", 2)],
        3: [("back", 3), ("steady", 2), ("fresh", 0)],
    }
    for month, scored_rows in runs.items():
        segments.merge(
            create_local_df(spark, scored_rows, "chldn_cstmr_id string, cluster int"),
            date(2024, month, 1),
        )
    assert to_sorted_rows(segments.table.read()) == [
        ("back", 0, 3, date(2024, 3, 1), "moved"),
        ("fresh", None, 0, date(2024, 3, 1), "new"),
        ("gone", 1, 1, date(2024, 1, 1), "lapsed"),
        ("steady", 2, 2, date(2024, 3, 1), "same"),
    ]
    with pytest.raises(ValueError, match="cannot merge the run of 2023-12-01"):
        segments.merge(segments.table.read(), date(2023, 12, 1))


def test_daily_rollup_recovers_from_crash_and_ingests_only_new_rows(
    spark, awkward_tables, tmp_path, monkeypatch
):
    rollup = DailyReading(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(rollup.table, "upsert", fail)
        rollup.take_in(
            read_table(spark, awkward_tables, "child_actions"),
            datetime(2024, 7, 12, 0, 0, 1),
        )
    counts = child_daily_rollup_merge(spark, awkward_tables, output=str(tmp_path))
    assert_same_rows(
        counts,
        run_duckdb_sql(awkward_tables, load_statements()["child_daily_rollup_merge"]),
    )
    child_daily_rollup_merge(spark, awkward_tables, date(2025, 1, 1), str(tmp_path))
    assert len(DailyReading(spark, str(tmp_path)).table.batches()) == 3
