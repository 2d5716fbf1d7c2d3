"""Small source tables made mostly of edge cases, skewed so that one hot key holds about a third of each table.

All values are synthetic, including the deliberately malformed dates, codes and ids.
"""

import math
import random
import unicodedata
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from kinseg import domain
from tests.support import write_table

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    "",
    " ",
    " 7",
    "7 ",
    "007",
    "7",
    "a,b",
    'say "hi"',
    "two\nlines",
    "back\\",
    "NULL",
    "～",
    "\U0001f600",
]
PARENTS = [*EDGE_CASE_STRINGS[::2], *[f"{i:04}" for i in range(45)]]
CHILDREN = [*EDGE_CASE_STRINGS, *[f"C{i:03}" for i in range(45)]]
APP_LOGINS = [f"u{i}" for i in range(len(PARENTS))]
READER_LOGINS = ["", *[f"m{i}" for i in range(1, len(CHILDREN))]]
BOOKS = [*EDGE_CASE_STRINGS[:4], *EDGE_CASE_STRINGS[-2:], *[f"B{i}" for i in range(30)]]
PRODUCTS = ["A1", "a1", "B2", "A 1", "가", *[f"P{i}" for i in range(12)]]

# Dates within a day of window boundaries, month ends, a daylight saving transition and the calendar's limits.
EDGE_DAYS = [
    date.fromisoformat(day) + timedelta(days=offset)
    for day in (
        "2022-02-12 2022-02-28 2022-08-12 2023-02-12 2023-08-12 2024-01-12 2024-01-31 2024-02-12 2024-02-29 "
        "2024-03-10 2024-03-12 2024-04-30 2024-06-12 2024-07-12 2024-08-12 1582-10-10 0001-01-02 9999-12-30"
    ).split()
    for offset in (-1, 0, 1)
]
BAD_COMPACT_DAYS = [
    None,
    "",
    "00000000",
    "00000101",
    "20240230",
    "2024031",
    "20240301\n",
    " 20240301",
    "２０２４０３０１",
]
BAD_ISO_DAYS = [
    None,
    "",
    "2024-04-31",
    "2024-6-3",
    "2024-06-03 ",
    "2024-06-3T",
    "0000-01-01",
]
BAD_ISO_DAYS += ["+2024-06-03", "20240603"]
BAD_TIMES = [
    None,
    "bad",
    "2024-06-01",
    "2024-06-01T10:00:00",
    "2024-06-01 24:00:00",
    "2024-06-01 23:59:60",
]


class EdgeCaseTables:
    """Seeded row generator with one method per source table, named after that table."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *values):
        return self.random.choice(values)

    def mostly(self, common_value, *rare_values):
        return self.pick(*rare_values) if self.random.random() < 0.12 else common_value

    def key(self, keys: list[str]) -> str | None:
        return (
            keys[1]
            if self.random.random() < 1 / 3
            else self.mostly(self.pick(*keys), None, "unknown")
        )

    def day(self, lookback_days: int) -> date:
        recent_day = domain.DEFAULT_RUN_DATE - timedelta(
            days=self.random.randrange(-3, lookback_days)
        )
        return self.pick(*EDGE_DAYS) if self.random.random() < 0.3 else recent_day

    def load_time(self, day: date) -> datetime:
        start = datetime.combine(
            min(max(day, date(2021, 1, 1)), date(2024, 8, 20)), datetime.min.time()
        )
        return start + timedelta(
            days=self.pick(0, 1, 1, 1, 2, 40), seconds=self.pick(0, 0, 1, 600)
        )

    def order_history(self):
        for _ in range(700):
            parent_id = self.key(PARENTS)
            day = (
                date(2023, 3, 1) - timedelta(self.pick(0, 30, 99))
                if parent_id in PARENTS[-8:]
                else self.day(1000)
            )
            amount = self.mostly(
                Decimal(self.random.randrange(9000)) / 100,
                None,
                Decimal(0),
                Decimal("-50.10"),
            )
            yield {
                "prnts_cstmr_id": parent_id,
                "prf_ymd": self.mostly(
                    day.isoformat().replace("-", ""), *BAD_COMPACT_DAYS
                ),
                "ntprc_amt": None if parent_id == PARENTS[-1] else amount,
                "series_count": self.mostly(self.random.randrange(9), None),
                "load_dt": self.load_time(day),
            }

    def point_balances(self):
        for _ in range(300):
            month = self.day(900).isoformat().replace("-", "")[:6]
            yield {
                "prnts_cstmr_id": self.key(PARENTS),
                "remain_point": self.mostly(self.random.randrange(300), None, 0, -5, 7),
                "stnd_mt": self.mostly(month, None, "", "202413", "2024-07", "000001"),
            }

    def customer_versions(self):
        for _ in range(900):
            start = self.pick(
                datetime(2022, 12, 31, 23),
                datetime(2023, 12, 31, 23),
                datetime(2024, 3, 10, 1),
            )
            birth_dates = (
                "19800812",
                "19800813",
                "19840229",
                "19900212",
                "20250811",
                "20250812",
                "00010101",
            )
            yield {
                "cstmr_id": self.key(PARENTS + CHILDREN) or "nobody",
                "lgal_brthy": self.mostly(self.pick(*birth_dates), *BAD_COMPACT_DAYS),
                "sxdn_cd": self.pick("1", "2", None),
                "cstmr_sts_cd": self.pick("10", "10", "10", "9", "", None, None),
                "last_updt_dt": self.mostly(
                    start + timedelta(minutes=4 * self.random.randrange(50)), None
                ),
            }

    def family_contracts(self):
        pairs = [(parent, self.pick(*CHILDREN)) for parent in PARENTS]
        pairs += [(PARENTS[1], self.key(CHILDREN[:20])) for _ in range(60)]
        pairs += [(f"P{i // 2:02}", f"K{(i + 1) // 2:02}") for i in range(40)]
        pairs += [(None, None), (None, "orphan"), ("childless", None), ("self", "self")]
        for parent, child in pairs:
            yield {
                "contract_number": "K1",
                "prnts_cstmr_id": parent,
                "chldn_cstmr_id": child,
                "subscriber_type": self.mostly("M", "M", "m", "M ", None),
                "mem_status": self.mostly("1", "3", "3", "01", None),
                "cntrt_sts_cd": self.mostly("1", "3", "4", "6", "2", None),
                "bsns_orgn_scn_cd": self.mostly("2000", "2000", "2000 "),
            }

    def member_links(self):
        for logins, customers in ((APP_LOGINS, PARENTS), (READER_LOGINS, CHILDREN)):
            pairs = [
                *zip(logins, customers, strict=True),
                *[(logins[1], self.key(customers)) for _ in range(30)],
            ]
            pairs += [(self.pick(*logins), self.key(customers)) for _ in range(10)]
            yield from (
                {"member_code": login, "customer_number": customer}
                for login, customer in pairs
            )

    def menus(self):
        names = [
            domain.HOME_MENU,
            domain.SEARCH_MENU,
            domain.SEARCH_MENU,
            domain.COACHING_MENU,
        ]
        names += [
            "NULL",
            "null",
            "",
            None,
            f"{domain.HOME_MENU} ",
            unicodedata.normalize("NFD", domain.HOME_MENU),
        ]
        return (
            {"menu_code": f"M{i}", "menu_name": name} for i, name in enumerate(names)
        )

    def materials(self):
        return (
            {"mno": code, "mtrl_nm": self.pick(None, *EDGE_CASE_STRINGS)}
            for code in PRODUCTS
        )

    def menu_visits(self):
        for _ in range(500):
            login = self.key(APP_LOGINS)
            day = self.day(self.pick(5, 900))
            visit_ts = datetime.combine(day, datetime.min.time()) + timedelta(
                minutes=self.pick(0, 0, 100, 690, 1260)
            )
            for _ in range(self.pick(1, 2, 5)):
                product = f"prdMstCd={self.pick(*PRODUCTS, 'gone')}"
                params = (
                    product,
                    f"{product}&x=2",
                    f"x=1&{product}",
                    f"prdMstCd=&{product}",
                    "prdMstCd=",
                    "",
                    None,
                )
                yield {
                    "user_seq": login,
                    "menu_code": self.key([f"M{i}" for i in range(10)]),
                    "menu_params": self.pick(*params),
                    "reg_date": self.mostly(visit_ts.isoformat(" "), *BAD_TIMES),
                    "load_dt": self.load_time(day),
                }
                visit_ts += timedelta(
                    seconds=self.pick(0, 1, 900, 1799, 1800, 1800, 1801)
                )

    def book_catalog(self):
        levels = [
            "3",
            " 2.5 ",
            "-1e1",
            "+.5",
            "4.",
            "1e999",
            "NaN",
            "Infinity",
            "1d",
            "0x1p3",
            "3,5",
            "\t1",
            "",
            None,
        ]
        for book in [*BOOKS[:-3], *[BOOKS[1]] * 12, *BOOKS[2:8]]:
            yield {
                "book_cd": book,
                "book_idx": self.pick(*levels),
                "cnts_ty_cd": self.mostly(
                    self.pick(*domain.CONTENT_TYPES.values()), "ebook", None
                ),
                "cnts_rlm_nm": self.mostly(
                    self.pick(*domain.SUBJECTS.values()), "언어 ", None
                ),
            }

    def child_actions(self):
        for _ in range(500):
            login = self.key(READER_LOGINS)
            day = self.day(self.pick(4, 230))
            if login in READER_LOGINS[-6:]:
                day = (
                    date(2024, 2, 20)
                    if login in READER_LOGINS[-3:]
                    else date(2024, 8, 1)
                )
            for _ in range(self.pick(1, 3, 12)):
                yield {
                    "member_code": login,
                    "book_code": self.key(BOOKS),
                    "rms_action": self.mostly(
                        self.pick(*domain.CLICK_ACTIONS, *domain.COMPLETION_ACTIONS),
                        "x",
                        None,
                    ),
                    "media_fm": self.mostly(
                        self.pick(*domain.COUNTED_FORMATS), "pdf", "PDF ", None
                    ),
                    "stnd_ymd": self.mostly(day.isoformat(), *BAD_ISO_DAYS),
                    "age": (
                        None
                        if login in READER_LOGINS[20:26]
                        else self.mostly(self.random.randrange(14), None)
                    ),
                    "age_range": self.pick("7-9", "10-12", "", None),
                    "gender": self.pick("", None),
                    "privilege_code": self.pick(None, *EDGE_CASE_STRINGS),
                    "load_dt": self.load_time(day),
                }

    def _labelled(
        self, population: domain.Population, ids: list[str], scales: dict[str, float]
    ):
        """Yield labelled rows: the second feature is NaN for label 0, the last is constant, and label 99 has one row."""
        for i in range(400):
            label = 99 if i == 0 else self.pick(-3, -3, -3, 0, 2, 10, 11, None)
            row = {
                "row_id": i * 7 - 50,
                population.id_column: self.key(ids),
                "cluster": label,
            }
            for feature_index, name in enumerate(population.features):
                value = round(
                    self.random.gauss(1 + (feature_index + 2) * (label or 0) % 7, 1)
                ) * scales.get(name, 1.0)
                row[name] = (
                    self.pick(None, math.nan, math.inf, -math.inf)
                    if self.random.random() < 0.02
                    else value
                )
            row[population.features[-1]] = 0.1
            if label == 0:
                row[population.features[1]] = math.nan
            yield row

    def parent_training(self):
        return self._labelled(
            domain.PARENTS,
            PARENTS,
            {"total_purchase_amount": 60.5, "remain_point": 40.0},
        )

    def child_training(self):
        return self._labelled(domain.CHILDREN, CHILDREN, {"age": 2.0, "ct_click": 3.0})

    def embeddings(self):
        for vec_id in range(120):
            vector = [self.random.gauss(vec_id % 4, 3) for _ in range(64)]
            invalid_vectors = [
                [*vector[1:], invalid_value]
                for invalid_value in (None, math.nan, math.inf, -math.inf)
            ]
            vector = (
                self.pick(*invalid_vectors, None, [], vector[1:], [*vector, 0.0])
                if vec_id % 5 == 0
                else vector
            )
            yield {
                "vec_id": vec_id,
                "embedding": vector,
                "label": self.mostly(vec_id % 4 * 3 - 2, None),
            }


def write_edge_case_tables(folder: Path, names: list[str], seed: int = 1) -> None:
    """Write the named tables to a folder, adding duplicate rows to the tables that allow them."""
    tables = EdgeCaseTables(seed)
    for name in names:
        rows = list(getattr(tables, name)())
        if name not in (
            "menus",
            "materials",
            "parent_training",
            "child_training",
            "embeddings",
        ):
            rows += tables.random.sample(rows, len(rows) // 10)
        tables.random.shuffle(rows)
        write_table(folder, name, rows)
