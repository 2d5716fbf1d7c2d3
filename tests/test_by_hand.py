"""Test reports and audits against hand-calculated results for a synthetic dataset of three buyers and two children."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from kinseg import domain
from kinseg.cli import JOBS
from kinseg.sources.schemas import SCHEMAS
from tests.support import to_sorted_rows, write_table

MAR_23, JAN, JUL, AUG, SEP = date(2023, 3, 1), *(
    date(2024, month, 1) for month in (1, 7, 8, 9)
)


def make_completion_row(login, book, day, age, age_range=None):
    return (
        login,
        book,
        "RMS_EB_RE",
        "PDF",
        f"2024-08-{day:02}",
        age,
        age_range,
        None,
        None,
        datetime(2024, 8, 12),
    )


def make_contract_row(parent_id, child_id, status):
    return "number", parent_id, child_id, None, "M", status, "1", "2000"


SOURCE_TABLES = {
    "order_history": [
        ("a", "20240105", Decimal(100), 1, datetime(2024, 1, 10)),
        ("a", "20240801", Decimal(100), 1, datetime(2024, 8, 1)),
        ("b", "20230301", Decimal(1000), 1, datetime(2023, 3, 1)),
        ("d", "20240901", Decimal(-20), 1, datetime(2024, 8, 1)),
        (None, "20240230", Decimal(5), 1, datetime(2024, 8, 1)),
    ],
    "point_balances": [("a", 10, "202312"), ("a", 0, "202408"), ("b", 30, "202303")],
    "customer_versions": [("a", "19840101"), ("b", "19840101"), ("d", "00000000")],
    "family_contracts": [
        *[make_contract_row("a", "x", "1")] * 2,
        make_contract_row("b", "x", "9"),
        make_contract_row("b", "y", "3"),
    ],
    "member_links": [("ua", "a"), ("ub", "b"), ("mx", "x"), ("my", "y")],
    "menus": [("h", domain.HOME_MENU), ("s", domain.SEARCH_MENU)],
    "materials": [("p", "Pack")],
    "menu_visits": [
        ("ua", "s", "prdMstCd=p", "2024-07-30 10:00:00", datetime(2024, 7, 30, 11)),
        ("ua", "h", None, "2024-07-30 10:30:00", datetime(2024, 7, 31)),
        ("ub", "s", None, "2024-01-15 09:00:00", datetime(2024, 1, 15, 9)),
    ],
    "book_catalog": [("b1",)],
    "child_actions": [
        *[
            make_completion_row("mx", book, day, 7, "7-9")
            for book, day in (("b1", 11), ("b1", 12), ("b2", 12))
        ],
        *[
            make_completion_row(login, book, 1, age)
            for login, age in (("my", 12), ("unknown", None))
            for book in ("b1", "b2")
        ],
    ],
    # Parent a differs from the first row by 3 in age; parent b differs from the second by 4 in total purchase amount.
    "parent_training": [
        (1, "a", 1, 2, 200, 2, 200, 1, 0, 43, *[0] * 5, 3),
        (2, "b", 18, 1, 1004, 0, 0, 1, 30, 40, *[0] * 5, 5),
    ],
    # As (age, books completed per day), the centres are (7, 1) and (11, 1). Child x is (7, 1) and child y is (12, 2).
    "child_training": [
        (age, child_id, age, 0, 1, *[0] * 7, label)
        for age, child_id, label in (
            (6, "k", 1),
            (8, "k", 1),
            (10, "k", 2),
            (12, None, 2),
        )
    ],
}

# Expected sorted rows per job. A key may have a ": <condition>" suffix that filters a large result.
EXPECTED = {
    "source_date_audit": [
        ("lgal_brthy", 0, 1, 2, 0, date(1984, 1, 1), date(1984, 1, 1)),
        ("prf_ymd", 0, 1, 4, 1, MAR_23, SEP),
        ("reg_date", 0, 0, 3, 0, date(2024, 1, 15), date(2024, 7, 30)),
        ("stnd_mt", 0, 0, 3, 0, MAR_23, AUG),
        ("stnd_ymd", 0, 0, 7, 0, AUG, date(2024, 8, 12)),
    ],
    "late_arrival_report: max_lag_days > 0": [
        ("child_actions", AUG, 7, 4, 11, 11),
        ("menu_visits", JUL, 2, 0, 1, 1),
        ("order_history", JAN, 1, 1, 5, 5),
    ],
    "orphan_key_report": [
        ("action_book", 7, 0, 3, 1, 0),
        ("action_member", 7, 0, 2, 1, 0),
        ("order_customer", 5, 1, 0, 0, 0),
        ("visit_member", 3, 0, 0, 0, 0),
        ("visit_menu", 3, 0, 0, 0, 0),
    ],
    "approx_heavy_keys: est_rows > 2": [
        ("book_code", "b1", 4),
        ("book_code", "b2", 3),
        ("member_code", "mx", 3),
    ],
    "contract_fanout_audit": [("a", 4, 2, 2, 2.0)],
    "profile_dropouts": [("d", "ok", "absent", "absent", "absent")],
    "training_label_conflicts": [("child", "k", 3, 2, 1, 2)],
    "rfm_scores": [("a", 2, 4, 2), ("b", 1, 1, 4), ("d", 4, 1, 1)],
    "win_back_targets": [("b", 18, 1000.0, 30, 2)],
    "purchase_cohort_retention": [
        (MAR_23, 0, 1, 1.0),
        (JAN, 0, 1, 1.0),
        (JAN, 7, 1, 1.0),
    ],
    "balance_at_purchase": [
        ("a", date(2024, 1, 5), 100, "202312", 10),
        ("a", AUG, 100, "202312", 10),
        ("b", MAR_23, 1000, None, None),
        ("d", SEP, -20, None, None),
    ],
    "household_groups": [(customer, "a", 4, 2) for customer in "abxy"],
    "search_to_purchase": [(JAN, 1, 0, 0.0), (JUL, 1, 1, 1.0)],
    "menu_transitions": [("h", None, 1, 1.0), ("s", None, 1, 0.5), ("s", "h", 1, 0.5)],
    "reading_mix_rollup: depth < 2": [
        (0, None, None, None, 0, 7, 3),
        (1, None, None, None, 0, 4, 2),
        (1, "7-9", None, None, 0, 3, 1),
    ],
    "reading_streaks": [("x", 2, 1, 2, date(2024, 8, 11), 2), ("y", 1, 1, 1, AUG, 0)],
    "books_finished_together": [("b1", 1, "b2", 3, 1.0), ("b2", 1, "b1", 3, 1.0)],
    "parent_segment_summary": [
        (0, 3, 1, 0.5, 200, 200, 1, 0, 40, 0),
        (1, 5, 1, 0.5, 1000, 1000, 18, 30, 40, 0),
    ],
    "segment_monthly_revenue": [
        (None, SEP, 1, 1, -20, -20),
        (0, JAN, 1, 1, 100, 100),
        (0, AUG, 1, 1, 100, 200),
        (1, MAR_23, 1, 1, 1000, 1000),
    ],
    "segment_top_materials": [(0, 1, "p", "Pack", 1, 1)],
    "segment_top_books": [(0, 1, "b1", 1, 1), (1, 1, "b1", 1, 1)],
    "family_segment_matrix": [(0, 0, 1, 1.5), (1, 0, 1, 0.75), (1, 1, 1, 1.5)],
    "label_agreement": [
        ("child", 1, 1, 2, 1),
        ("child", 2, 2, 2, 1),
        ("parent", 3, 3, 1, 1),
        ("parent", 5, 5, 1, 1),
    ],
    "child_segment_silhouette": [
        (label, 2, (22 / 26 + 6 / 10) / 2) for label in (1, 2)
    ],
    "child_assignment_margins": [
        ("x", 0, 0.0, 1, 4.0, 0.0),
        ("y", 1, 2**0.5, 0, 26**0.5, 13**-0.5),
    ],
    "parent_segment_outliers": [
        (0, 1, "a", 3.0, "age"),
        (1, 1, "b", 4.0, "total_purchase_amount"),
    ],
    "parent_segments_standardised": [
        ("a", 0, 0, 3 / 1.5, False),
        ("b", 1, 1, 4 / 402, False),
    ],
    "parent_feature_drift: feature = 'age'": [
        ("age", 2, 2, 3, 0.5 * math.log(2) - 0.4999 * math.log(0.0002))
    ],
    "child_centre_drift: feature = 'age'": [
        (0, "age", 7.0, 1, 7.0, 0.0),
        (1, "age", 11.0, 1, 12.0, 5**-0.5),
    ],
    "parent_segment_migration": [(None, 0, 1, 1.0), (1, 1, 1, 1.0)],
}


@pytest.fixture(scope="module")
def world(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("world")
    for name, rows in SOURCE_TABLES.items():
        write_table(
            data_dir,
            name,
            [dict(zip(SCHEMAS[name].names, row, strict=False)) for row in rows],
        )
    return str(data_dir)


@pytest.mark.parametrize("case", EXPECTED)
def test_job_matches_hand_calculated_results(spark, world, case):
    job_name, _, condition = case.partition(": ")
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in EXPECTED[case]
    ]
    assert (
        to_sorted_rows(JOBS[job_name](spark, world).filter(condition or "true"))
        == expected
    )


def test_labelled_exports_unions_parent_and_child_files(spark, tmp_path):
    for population, line in zip(
        domain.POPULATIONS, [f"1,007{',2' * 13},3", f"2,{',' * 10},4.0"], strict=True
    ):
        header = ",".join(SCHEMAS[population.labelled_table].names)
        (tmp_path / f"{population.name}.csv").write_text(f"{header}\n{line}\n")
    exports_df = JOBS["labelled_exports"](
        spark, str(tmp_path), "parent.csv", "child.csv"
    )
    assert to_sorted_rows(
        exports_df.select(
            "file_name", "row_id", "customer_id", "age", "lang", "cluster"
        )
    ) == [
        ("child.csv", 2, None, None, None, 4),
        ("parent.csv", 1, "007", 2.0, None, 3),
    ]
