"""Compare each plan with its DuckDB reference query on the sample, edge-case and empty datasets."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pulsemart.operators.skew import HOT_KEY_ROWS_SETTING
from pulsemart.plans.catalog import PLANS
from pulsemart.plans.statements import list_statement_names
from pulsemart.session import RECOMMENDED_SETTINGS
from tests.support.compare import assert_matches_statement, assert_same_rows

PLANS_WITH_SQL = [name for name in PLANS if name in list_statement_names()]

# The edge-case ("awkward") dataset also runs with adversarial session settings: the hot-key threshold
# is zero, automatic broadcast joins are disabled, and the time zone has its own DST transitions.
SETTINGS = {
    "sample": RECOMMENDED_SETTINGS,
    "awkward": {
        HOT_KEY_ROWS_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/New_York",
    },
    "empty": {"spark.sql.shuffle.partitions": "2"},
}
CASES = [
    (dataset, name)
    for dataset in SETTINGS
    for name in (PLANS if dataset == "empty" else PLANS_WITH_SQL)
]


def get_documented_columns(plan_name: str) -> list[str]:
    plan_docs = (Path(__file__).parents[1] / "docs" / "plans.md").read_text(
        encoding="utf-8"
    )
    returns_match = re.search(
        rf"^### {plan_name}$.*?^- Returns ([^#]*)", plan_docs, re.MULTILINE | re.DOTALL
    )
    return re.findall(r"`(\w+)`", returns_match[1]) if returns_match else []


@pytest.fixture(scope="module")
def folders(samples, awkward_dir, tmp_path_factory) -> dict[str, str]:
    empty_dir = tmp_path_factory.mktemp("empty")
    for path in Path(awkward_dir).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), empty_dir / path.name)
    return {
        "sample": str(samples / "sf0.01"),
        "awkward": awkward_dir,
        "empty": str(empty_dir),
    }


@pytest.fixture(scope="module")
def checks(request, spark, folders):
    """Yield a future per selected case. Cases run concurrently because a plan uses only one core on data this small."""

    def validate_plan(dataset: str, plan_name: str) -> None:
        session = spark.newSession()
        for key, value in SETTINGS[dataset].items():
            session.conf.set(key, value)
        result_df = PLANS[plan_name](session, folders[dataset])
        assert result_df.columns == get_documented_columns(plan_name)
        if plan_name in PLANS_WITH_SQL:
            assert_matches_statement(result_df, plan_name, folders[dataset])
        else:
            assert result_df.collect() == []

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(validate_plan, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_plan_returns_expected_columns_and_rows(checks, case):
    checks[case].result()


@pytest.mark.parametrize(
    "other",
    [
        [(1, 0.5)],
        [(1, 0.5), (1, 0.5), (2, None)],
        [(1, 0.5001), (2, None)],
        [(1, 0.5), (2, 0.0)],
    ],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 0.5), (2, None)], other)
