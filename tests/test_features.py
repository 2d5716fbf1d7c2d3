"""Test feature calculations against hand-calculated results for small synthetic datasets."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from kinseg import domain, features
from kinseg.features.reading import summarise_reading
from kinseg.functions.dates import Period
from kinseg.sources import Tables
from tests.support import to_sorted_rows, write_table


def rows_to_dicts(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def test_purchase_windows_include_start_date_and_future_orders(spark, tmp_path):
    orders = rows_to_dicts(
        "prnts_cstmr_id prf_ymd ntprc_amt series_count",
        ("01", "20220811", Decimal(1000), 9),
        ("01", "20220812", Decimal("0.10"), 1),
        ("01", "20230811", Decimal("0.20"), 2),
        ("01", "20230812", Decimal(4), None),
        ("01", "20240230", Decimal(1000), 9),
        ("1", "20241013", None, None),
        (None, "20240812", Decimal(-5), 0),
    )
    write_table(tmp_path, "order_history", orders)
    assert to_sorted_rows(features.purchase_features(spark, str(tmp_path))) == [
        (None, 1, 1, -5.0, 1, -5.0, 0),
        ("01", 13, 3, 4.3, 1, 4.0, 2),
        ("1", -2, 1, None, 1, None, None),
    ]
    assert to_sorted_rows(
        features.purchase_features(spark, str(tmp_path), recent_months=6)
    )[1][4:6] == (0, 0.0)


def test_latest_balance_ranks_null_month_first_and_preserves_null_balance(
    spark, tmp_path
):
    balances = rows_to_dicts(
        "prnts_cstmr_id stnd_mt remain_point",
        ("unstamped", None, 1),
        ("unstamped", "202408", 2),
        ("tied", "202408", 3),
        ("tied", "202408", 4),
        ("tied", "202408", None),
        ("blank", "202407", 5),
        ("blank", "202408", None),
    )
    write_table(tmp_path, "point_balances", balances)
    latest_df = features.latest_point_balance(spark, str(tmp_path))
    assert to_sorted_rows(latest_df) == [("blank", None), ("tied", 4), ("unstamped", 1)]


def test_age_uses_latest_version_of_eligible_parent(spark, tmp_path):
    versions = rows_to_dicts(
        "cstmr_id lgal_brthy last_updt_dt",
        ("leap", "19840229", datetime(2022, 1, 1)),
        ("leap", "19000101", None),
        ("unknown", "19800101", datetime(2021, 1, 1)),
        ("unknown", "00000000", datetime(2022, 1, 1)),
        ("childless", "19800101", None),
    )
    contracts = rows_to_dicts(
        "prnts_cstmr_id chldn_cstmr_id cntrt_sts_cd bsns_orgn_scn_cd",
        ("leap", "c1", "1", "2000"),
        ("leap", "c2", "6", "2000"),
        ("unknown", "c3", "3", "2000"),
        ("childless", None, "1", "2000"),
    )
    write_table(tmp_path, "customer_versions", versions)
    write_table(tmp_path, "family_contracts", contracts)
    assert to_sorted_rows(
        features.parent_age(spark, str(tmp_path), date(2023, 2, 28))
    ) == [("leap", 39), ("unknown", None)]


def test_visits_are_counted_once_per_link_row_and_active_contract(spark, tmp_path):
    visits = rows_to_dicts(
        "user_seq menu_code menu_params reg_date",
        ("u", "home", "prdMstCd=&prdMstCd=A1", "2024-07-12 00:00:01"),
        ("u", "home", "x=1&prdMstCd=A1", "2022-08-12 00:00:00"),
        ("u", "home", None, "2024-08-12 00:00:01"),
        ("u", "unnamed", None, "2024-08-01 00:00:00"),
    )
    contracts = rows_to_dicts(
        "prnts_cstmr_id subscriber_type mem_status",
        *[("p", "M", status) for status in "1339"],
    )
    write_table(tmp_path, "menu_visits", visits)
    write_table(
        tmp_path,
        "menus",
        rows_to_dicts(
            "menu_code menu_name", ("home", domain.HOME_MENU), ("unnamed", "NULL")
        ),
    )
    write_table(tmp_path, "materials", rows_to_dicts("mno mtrl_nm", ("A1", "")))
    write_table(
        tmp_path,
        "member_links",
        rows_to_dicts("member_code customer_number", ("u", "p"), ("u", "p")),
    )
    write_table(tmp_path, "family_contracts", contracts)
    assert to_sorted_rows(features.app_activity_features(spark, str(tmp_path))) == [
        ("p", 0, 12, 0, 6, 0)
    ]


@pytest.fixture
def reading_tables(spark, tmp_path) -> Tables:
    columns = "member_code book_code rms_action media_fm stnd_ymd age age_range"
    actions = rows_to_dicts(
        columns,
        *[("tablet", "once", "RMS_EB_RA", "PDF", "2024-03-12", 9, "7-9")] * 4,
        *[("phone", "unlisted", "RMS_MO_DVS", "MP4A", "2024-03-12", None, None)] * 2,
        ("phone", "once", "RMS_EB_RA", "PDF", "2024-08-12", 10, "10-12"),
        ("phone", "once", "RMS_EB_RA", "PDF", "2024-03-11", 99, None),
        ("stranger", "twice", "RMS_EB_RE", "CT", "2024-05-01", 5, None),
    )
    catalog = rows_to_dicts(
        "book_cd book_idx cnts_ty_cd cnts_rlm_nm",
        ("once", "2", "EBOOK", "언어"),
        ("twice", "N/A", "VIDEO", None),
        ("twice", "4", "VIDEO", None),
    )
    write_table(tmp_path, "child_actions", actions)
    write_table(tmp_path, "book_catalog", catalog)
    write_table(
        tmp_path,
        "member_links",
        rows_to_dicts("member_code customer_number", ("tablet", "c"), ("phone", "c")),
    )
    return Tables(spark, str(tmp_path))


def test_reading_rates_are_integer_actions_per_day_across_child_logins(reading_tables):
    assert to_sorted_rows(summarise_reading(reading_tables, date(2024, 8, 12))) == [
        (None, 5, None, None, None, 0, 2, 4.0, 2, 0, 0, 0, 0, 0, 0, 0),
        ("c", 10, "7-9", None, None, 3, 0, 2.0, 0, 2, 0, 2, 0, 0, 0, 0),
    ]


def test_reading_summary_filters_by_period_and_drops_unknown_children(reading_tables):
    filtered_df = summarise_reading(
        reading_tables,
        date(2024, 8, 12),
        Period(last=date(2024, 6, 1)),
        drop_unknown=True,
    )
    assert to_sorted_rows(filtered_df.select("chldn_cstmr_id", "ct_click")) == [
        ("c", 6)
    ]
    assert summarise_reading(
        reading_tables, date(2024, 8, 12), Period(last=date(2020, 1, 1))
    ).isEmpty()
