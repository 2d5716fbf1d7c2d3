"""Tests for customer data erasure. All IDs and logins are synthetic."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from kinseg.incremental import erase_customers, erasure
from kinseg.incremental.erasure import (
    CustomerStore,
    Dataset,
    Erasure,
    IncompleteErasureError,
)
from kinseg.operators import screen
from kinseg.operators.local import create_local_df
from kinseg.plans.drill import RunStopped
from kinseg.segments.outputs import SCORED_CHILDREN, UNSCORED_CHILDREN
from kinseg.sources import SourceError
from tests.support import to_sorted_rows, count_rows_scanned

# Table name -> (schema, rows to erase, rows to retain).
TABLES = {
    "member_links": (
        "member_code string, customer_number string",
        [
            ("shared", "gone-child"),
            ("gone-login", "gone-parent"),
            ("gone-login", "gone-child"),
        ],
        [("shared", "sibling"), ("other", None)],
    ),
    "child_actions": (
        "member_code string",
        [("shared",), ("shared",)],
        [("other",), ("other",), (None,)],
    ),
    "menu_visits": ("user_seq string", [("gone-login",)], []),
    "family_contracts": (
        "prnts_cstmr_id string, chldn_cstmr_id string",
        [
            ("gone-parent", "sibling"),
            ("payer", "gone-child"),
            ("gone-parent", "gone-child"),
        ],
        [("payer", "sibling"), (None, None)],
    ),
    "point_balances": (
        "prnts_cstmr_id string",
        [],
        [("GONE-PARENT",), ("shared",), ("",)],
    ),
}
EXPECTED_REPORT = [
    ("child_actions", 5, 3, 1),
    ("family_contracts", 5, 2, 2),
    ("member_links", 5, 2, 2),
    ("menu_visits", 1, 0, 2),
    ("point_balances", 3, 3, 0),
    ("scored_children", 5, 4, 1),
    ("unscored_children", 1, 0, 1),
]


@pytest.fixture
def requests(spark):
    return create_local_df(
        spark,
        [("gone-parent",), ("gone-child",), ("gone-child",), (None,)],
        "customer_id string",
    )


@pytest.fixture
def store(spark, tmp_path):
    store = CustomerStore(spark, f"{tmp_path}/store")
    for name, (schema, rows_to_erase, rows_to_retain) in TABLES.items():
        store.put(name, create_local_df(spark, rows_to_erase + rows_to_retain, schema))
    for output, run_date, child_ids in [
        (SCORED_CHILDREN, date(2024, 7, 12), ["gone-child", " sibling", "", None]),
        (SCORED_CHILDREN, date(2024, 8, 12), ["sibling"]),
        (UNSCORED_CHILDREN, date(2024, 8, 12), ["gone-child"]),
    ]:
        children_df = create_local_df(
            spark, [(child_id,) for child_id in child_ids], "chldn_cstmr_id string"
        )
        store.publisher.publish(
            output, run_date, children_df.to(StructType.fromDDL(output.schema))
        )
    return store


def read_all_content(root: str) -> str:
    """Return the concatenated contents of all data files under ``root``, including those in hidden directories."""
    files = Path(root).rglob("part-*")
    return " ".join(
        str(pq.read_table(f).to_pylist()) if f.suffix == ".parquet" else f.read_text()
        for f in files
    )


def test_erases_customers_from_all_files_and_retains_other_rows(spark, store, requests):
    assert "gone-" in read_all_content(store.folder.root)

    assert to_sorted_rows(Erasure(store, requests).run()) == EXPECTED_REPORT

    assert "gone-" not in read_all_content(store.folder.root)
    for name, (schema, _, rows_to_retain) in TABLES.items():
        retained_df = spark.read.parquet(store.folder.path(f"{name}.parquet"))
        assert to_sorted_rows(retained_df) == to_sorted_rows(
            create_local_df(spark, rows_to_retain, schema)
        )
    july_df = store.publisher.read(SCORED_CHILDREN, date(2024, 7, 12))
    assert to_sorted_rows(july_df.select("chldn_cstmr_id")) == [
        (None,),
        ("",),
        (" sibling",),
    ]
    assert to_sorted_rows(Erasure(store, requests).run()) == [
        (name, count_after, count_after, 0)
        for name, _, count_after, _ in EXPECTED_REPORT
    ]


def test_resumed_erasure_erases_log_rows_after_links_are_deleted(
    spark, store, requests, monkeypatch
):
    original_rewrite = store.rewrite

    def rewrite_links_only(dataset, *args):
        if dataset.name != "member_links":
            raise RunStopped
        original_rewrite(dataset, *args)

    with monkeypatch.context() as patch, pytest.raises(RunStopped):
        patch.setattr(store, "rewrite", rewrite_links_only)
        Erasure(store, requests).run()
    assert spark.read.parquet(store.folder.path("member_links.parquet")).count() == 2

    assert to_sorted_rows(Erasure(store, requests).run()) == EXPECTED_REPORT
    assert "gone-" not in read_all_content(store.folder.root)


def test_superseded_files_from_earlier_runs_are_reported_not_deleted(
    spark, store, requests, tmp_path
):
    requests.write.parquet(f"{tmp_path}/requests")

    with pytest.raises(IncompleteErasureError) as exc_info:
        erase_customers(spark, f"{tmp_path}/requests", store.folder.root)

    assert len(exc_info.value.folders) == 6
    assert all(
        "_superseded" in folder and read_all_content(folder)
        for folder in exc_info.value.folders
    )
    for dataset in store.datasets():
        for target in dataset.targets:
            store.folder.remove_own_leftovers(target)
    assert (
        to_sorted_rows(
            erase_customers(spark, f"{tmp_path}/requests", store.folder.root)
        )
        == EXPECTED_REPORT
    )


def test_preserves_table_partitioning(spark, requests, tmp_path):
    store = CustomerStore(spark, str(tmp_path))
    balances = [("gone-parent", "202407"), ("payer", "202407"), ("payer", "000000")]
    with store.folder.staged("point_balances.parquet") as path:
        create_local_df(
            spark, balances, "prnts_cstmr_id string, stnd_mt string"
        ).write.partitionBy("stnd_mt").parquet(path)

    assert to_sorted_rows(Erasure(store, requests).run()) == [
        ("point_balances", 3, 2, 1)
    ]
    partitions = {
        path.name for path in (tmp_path / "point_balances.parquet").glob("stnd_mt=*")
    }
    assert partitions == {"stnd_mt=202407", "stnd_mt=000000"}


def erase_every_hundredth_buyer(spark, root):
    """Store two orders for each of 10,000 buyers, erase 100 buyers and assert the exact remaining rows."""
    store = CustomerStore(spark, str(root))
    store.put(
        "order_history",
        spark.range(20_000).selectExpr("string(id % 10000) AS prnts_cstmr_id", "id"),
    )
    requests_df = spark.range(0, 10_000, 100).selectExpr("string(id) AS customer_id")
    assert to_sorted_rows(Erasure(store, requests_df).run()) == [
        ("order_history", 20_000, 19_800, 100)
    ]
    retained_df = spark.read.parquet(
        store.folder.path("order_history.parquet")
    ).orderBy("id")
    assert list(map(tuple, retained_df.collect())) == [
        (str(n % 10_000), n) for n in range(20_000) if n % 100
    ]


def test_unaffected_rows_are_not_shuffled_when_requests_exceed_broadcast_threshold(
    spark, configure, tmp_path, monkeypatch, capsys
):
    def filter_and_explain(*args, original_without=Dataset.without):
        retained_df = original_without(*args)
        retained_df.collect()
        retained_df.explain("formatted")
        return retained_df

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(Dataset, "without", filter_and_explain)
    erase_every_hundredth_buyer(spark, tmp_path)
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < 1000


def test_counts_and_matches_rows_in_one_scan_and_reads_requests_once(spark, tmp_path):
    store = CustomerStore(spark, f"{tmp_path}/store")
    row_count = 20_000
    store.put(
        "order_history",
        spark.range(row_count).selectExpr("string(id) AS prnts_cstmr_id"),
    )
    spark.range(row_count).selectExpr("string(id % 10) AS customer_id").write.parquet(
        f"{tmp_path}/requests"
    )
    requests_df = spark.read.parquet(f"{tmp_path}/requests")

    assert (
        count_rows_scanned(spark, lambda: Erasure(store, requests_df)) // row_count == 1
    )
    assert count_rows_scanned(spark, Erasure(store, requests_df).run) // row_count == 4


@pytest.mark.parametrize(
    "customers", [[], [None], ["stranger"], ["", "twin", "twin", "other-twin"]]
)
def test_report_counts_handle_empty_tables_null_keys_and_shared_logins(
    spark, tmp_path, customers
):
    store = CustomerStore(spark, str(tmp_path))
    for name, rows in {
        "child_actions": [("tablet",), ("tablet",), (None,), ("twin",)],
        "family_contracts": [
            ("twin", "twin"),
            (None, "twin"),
            ("", None),
            (None, None),
            (None, None),
        ],
        "member_links": [
            ("tablet", "twin"),
            ("tablet", "twin"),
            ("tablet", "other-twin"),
            (None, ""),
        ],
        "menu_visits": [(None,), (None,)],
        "point_balances": [],
    }.items():
        store.put(name, create_local_df(spark, rows, TABLES[name][0]))
    expected = [
        ("child_actions", 4, 2, 2),
        ("family_contracts", 5, 2, 2),
        ("member_links", 4, 0, 3),
        ("menu_visits", 2, 2, 0),
        ("point_balances", 0, 0, 0),
    ]
    if "twin" not in customers:
        expected = [
            (name, count_before, count_before, 0)
            for name, count_before, _, _ in expected
        ]

    requests_df = create_local_df(
        spark, [(customer,) for customer in customers], "customer_id string"
    )
    assert to_sorted_rows(Erasure(store, requests_df).run()) == expected


def test_raises_when_customer_rows_remain_after_rewrite(store, requests, monkeypatch):
    monkeypatch.setattr(Dataset, "without", lambda self, rows, subjects: rows)

    with pytest.raises(IncompleteErasureError) as exc_info:
        Erasure(store, requests).run()

    table_dirs = [
        f"{name}.parquet"
        for name, (_, rows_to_erase, _) in TABLES.items()
        if rows_to_erase
    ]
    output_dirs = [
        SCORED_CHILDREN.folder(date(2024, 7, 12)),
        UNSCORED_CHILDREN.folder(date(2024, 8, 12)),
    ]
    assert sorted(exc_info.value.folders) == sorted(
        map(store.folder.path, table_dirs + output_dirs)
    )


def test_prefilter_false_positives_do_not_erase_other_customers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(screen, "_WORD_INDEX_BITS", 1)
    erase_every_hundredth_buyer(spark, tmp_path)


def test_resumes_from_saved_state_without_checksums(
    spark, requests, tmp_path, monkeypatch
):
    store, (schema, rows_to_erase, rows_to_retain) = (
        CustomerStore(spark, str(tmp_path)),
        TABLES["family_contracts"],
    )
    store.put(
        "family_contracts",
        create_local_df(spark, rows_to_erase + rows_to_retain, schema),
    )
    with monkeypatch.context() as patch:
        patch.setattr(erasure, "_checksum", lambda column: lit(None).cast("int"))
        patch.setattr(Erasure, "_note_screen", lambda self, digests: None)
        Erasure(store, requests)

    assert to_sorted_rows(Erasure(store, requests).run()) == [
        ("family_contracts", 5, 2, 2)
    ]


def test_raises_when_logs_have_no_link_table(spark, requests, tmp_path):
    store = CustomerStore(spark, str(tmp_path))
    store.put(
        "menu_visits", create_local_df(spark, [("gone-login",)], "user_seq string")
    )
    with pytest.raises(SourceError, match="no link table"):
        Erasure(store, requests)
