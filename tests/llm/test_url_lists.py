"""Test point-in-time URL filtering against a reference that replays the list entries for each capture."""

import random
import re
from datetime import UTC, datetime, timedelta

import pytest

from pulsemart.llm.url_lists import ACTIONS, filter_captures, build_validity_intervals
from tests.llm.support import make_df, with_extra_columns
from tests.support.compare import assert_same_rows

ENTRY_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"
CAPTURE_SCHEMA = "url string, fetched_at timestamp"


def day(offset):
    return (
        None if offset is None else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(offset)
    )


ENTRY_HISTORY = [
    ("spam", "Bad.example", "block", day(10), None),
    ("spam", "Bad.example", "block", day(10), None),
    ("spam", "bad.example/", "remove", day(20), None),
    ("spam", "https://bad.example", "BLOCK", day(30), day(40)),
    ("spam", "bad.example", "allow", day(30), None),
    (None, "*.bad.example/open", "allow", None, None),
    ("spam", None, "block", day(0), None),
    ("spam", "", "block", day(0), None),
    ("spam", "good.example", None, day(0), None),
    ("spam", "good.example", "block", day(5), day(5)),
]


def test_builds_validity_intervals_from_entries(spark):
    expected = [
        ("spam", "bad.example", "block", day(10), day(20)),
        ("spam", "bad.example", "block", day(30), day(40)),
        (None, "bad.example/open", "allow", None, None),
    ]
    assert_same_rows(
        build_validity_intervals(make_df(spark, ENTRY_HISTORY, ENTRY_SCHEMA)), expected
    )


def test_handles_interval_boundaries_and_edge_case_urls_without_python_udfs(
    spark, staged_plans
):
    cases = [
        *[
            ("http://bad.example/", n, n in (10, 19, 30))
            for n in (9, 10, 19, 19, 20, 30, 40, None)
        ],
        (" HTTPS://user:x@WWW.BAD.EXAMPLE.:8080/a?b#c", 15, True),
        ("bad.example?next=/open", 15, True),
        ("http://bad.example/open/page", 15, False),
        ("http://bad.example/opening", 15, True),
        ("http://" + "a." * 5_000 + "bad.example" + "/b" * 5_000, 15, True),
        ("http://notbad.example/bad.example", 15, False),
        ("http://bad.example@good.example/", 15, False),
        ("http://good.example/", 5, False),
        ("http://[::1]:80/", 15, False),
        ("", 15, False),
        (None, 15, False),
    ]
    captures_df = make_df(spark, [(url, day(n)) for url, n, _ in cases], CAPTURE_SCHEMA)
    entries_df = with_extra_columns(
        make_df(spark, ENTRY_HISTORY, ENTRY_SCHEMA), "since", "url"
    )
    result_df = filter_captures(
        with_extra_columns(captures_df, "blocked", "pattern", "capture", "_entry"),
        entries_df,
    )
    expected = [(url, day(n), blocked, "extra") for url, n, blocked in cases]
    assert_same_rows(
        result_df.select("url", "fetched_at", "blocked", "_entry"), expected
    )
    plans = [*staged_plans, result_df._jdf.queryExecution().sparkPlan().toString()]
    assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join(plans))


@pytest.mark.parametrize("period_entries", [1_000, 3])
def test_random_histories_with_skewed_host_match_reference(spark, period_entries):
    rng = random.Random(0)
    hosts = ["a.test", "x.a.test", "y.x.a.test", "b.test", "test"]
    paths = ["", "/p", "/p/q", "/r"]

    def random_host_and_path():
        return (
            rng.choices(hosts, [9, 2, 1, 2, 1])[0],
            rng.choices(paths, [6, 2, 1, 1])[0],
        )

    def random_entry(start):
        return (
            rng.choice("LM"),
            random_host_and_path(),
            rng.choice(ACTIONS),
            start,
            start + rng.choice([0, 3, 500]),
        )

    entries = [
        random_entry(rng.choice([rng.randrange(30), rng.randrange(70, 100)]))
        for _ in range(200)
    ]
    captures = [
        (random_host_and_path(), rng.randrange(-20, 440) / 4) for _ in range(1_500)
    ]

    def reference_match(host, path, time):
        latest_actions = {}
        for name, pattern, action, start, end in sorted(
            entries, key=lambda e: (e[3], ACTIONS.index(e[2]), e[4])
        ):
            if (
                start <= time
                and f".{host}".endswith(f".{pattern[0]}")
                and f"{path}/".startswith(f"{pattern[1]}/")
            ):
                latest_actions[name, pattern] = action if time < end else "remove"
        active = [
            (*map(len, p), latest, name, "".join(p))
            for (name, p), latest in latest_actions.items()
            if latest != "remove"
        ]
        return max(active)[2:] if active else (None, None, None)

    result_df = filter_captures(
        make_df(
            spark,
            [(host + path, day(time)) for (host, path), time in captures],
            CAPTURE_SCHEMA,
        ),
        make_df(
            spark,
            [
                (name, "".join(p), action, day(start), day(end))
                for name, p, action, start, end in entries
            ],
            ENTRY_SCHEMA,
        ),
        period_entries,
    )
    expected = [
        (host + path, day(time), *reference_match(host, path, time))
        for (host, path), time in captures
    ]
    assert_same_rows(
        result_df.select("url", "fetched_at", "action", "list_name", "pattern"),
        expected,
    )


def test_handles_empty_entries_or_captures(spark):
    captures_df = make_df(spark, [("http://bad.example/", day(15))], CAPTURE_SCHEMA)
    result_df = filter_captures(
        captures_df, make_df(spark, [], ENTRY_SCHEMA).drop("expires_at")
    )
    assert_same_rows(result_df.select("blocked", "pattern"), [(False, None)])
    assert (
        filter_captures(
            make_df(spark, [], CAPTURE_SCHEMA),
            make_df(spark, ENTRY_HISTORY, ENTRY_SCHEMA),
        ).count()
        == 0
    )
