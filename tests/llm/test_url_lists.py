"""Test the point-in-time URL list join against hand-written cases and event replay. Hosts and lists are synthetic."""

import random
from collections import Counter
from datetime import datetime, timedelta

from kinseg.llm.url_lists import ACTIONS, apply_url_lists
from kinseg.operators.local import create_local_df
from tests.llm.support import with_clashing_columns

CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz"
ENTRIES_SCHEMA = (
    "list_name string, pattern string, action string, effective_at timestamp_ntz"
)


def timestamp_at_minute(n):
    return None if n is None else datetime(2024, 3, 10) + timedelta(minutes=n)


def collect_verdicts(spark, captures, entries):
    captures_df = create_local_df(
        spark, [(url, timestamp_at_minute(n)) for url, n in captures], CAPTURES_SCHEMA
    )
    entries_df = create_local_df(
        spark,
        [(*entry, timestamp_at_minute(n)) for *entry, n in entries],
        ENTRIES_SCHEMA,
    )
    return apply_url_lists(
        with_clashing_columns(captures_df, "fetch", "pattern", "at"), entries_df
    ).collect()


def test_applies_entries_active_at_fetch_time(spark):
    entries = [
        *[("spam", "Bad.example.", "block", 100), ("spam", "bad.example", "block", 150)]
        * 2,
        *[
            ("spam", "bad.example", "remove", 200),
            ("spam", "bad.example", "remove", 300),
        ],
        ("spam", "bad.example", "block", 300),
        (None, "https://bad.example/docs/", "allow", 0),
        *[
            ("odd", None, "block", 0),
            ("odd", "example", None, 0),
            ("odd", "example", "block", None),
        ],
    ]
    expected = [
        ("http://bad.example/", 99, None),
        ("http://bad.example/", 100, ("block", 100, 200)),
        ("http://bad.example/", 100, ("block", 100, 200)),
        ("http://bad.example/", 200, None),
        (
            "HTTPS://me:pw@WWW.BAD.example.:8080/docsets?x=/docs#y",
            9000,
            ("block", 300, None),
        ),
        ("bad.example//docs/" + "deep/" * 20_000, 150, ("allow", 0, None)),
        ("http://notbad.example/", 150, None),
        ("http://bad.example@good.example/bad.example", 150, None),
        *[
            ("http://bad.example/", None, None),
            (None, 150, None),
            ("", 150, None),
            ("://", 150, None),
        ],
    ]
    results = collect_verdicts(spark, [row[:2] for row in expected], entries)
    assert all(
        row.blocked == (row.action == "block") and row.fetch == row.at == "mine"
        for row in results
    )
    assert Counter(
        (row.url, row.fetched_at, row.action, row.valid_from, row.valid_to)
        for row in results
    ) == Counter(
        (
            url,
            timestamp_at_minute(n),
            *(
                (entry[0], *map(timestamp_at_minute, entry[1:]))
                if entry
                else [None] * 3
            ),
        )
        for url, n, entry in expected
    )


def test_random_histories_match_event_replay(spark):
    rng = random.Random(5)
    patterns = [
        "a.example",
        "a.example/x",
        "a.example/x/y",
        "w.a.example",
        "w.a.example/x",
    ]
    entries = [
        (
            rng.choice("pq"),
            rng.choice(patterns),
            rng.choice(ACTIONS),
            5 * rng.randrange(180),
        )
        for _ in range(90)
    ]
    urls = [
        f"http://{host}{path}"
        for host in ("a.example", "v.w.a.example")
        for path in ("/", "/x/", "/x/y/z/")
    ]
    results = collect_verdicts(
        spark, [(rng.choice(urls), rng.randrange(1000)) for _ in range(600)], entries
    )
    assert len(results) == 600
    for row in results:
        state = {}
        for name, pattern, action, n in sorted(
            entries, key=lambda entry: (entry[3], ACTIONS.index(entry[2]))
        ):
            if timestamp_at_minute(n) <= row.fetched_at and f"{pattern}/" in row.url:
                state[name, pattern] = action
        active_entries = [
            (patterns.index(p), action, name, p)
            for (name, p), action in state.items()
            if action != "remove"
        ]
        assert (row.action, row.list_name, row.pattern) == max(
            active_entries, default=(None,) * 4
        )[1:]


def test_handles_empty_inputs(spark):
    assert [
        row.blocked for row in collect_verdicts(spark, [("http://a.example/", 0)], [])
    ] == [False]
    assert collect_verdicts(spark, [], [("spam", "a.example", "block", 0)]) == []
