"""Tests for every named query: parity with reference SQL, query plan antipatterns and nearly empty logs."""

import re
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests import conditions, worlds
from tests.comparison import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    run_reference_sql,
)
from trailmart import plain_sql
from trailmart.catalog import get_named_queries
from trailmart.sources import scratch

QUERIES = get_named_queries()
WITH_SQL = [name for name in QUERIES if plain_sql.has_statement(name)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]
PLAN_ANTIPATTERNS = {
    "cross join": r"CartesianProduct|BroadcastNestedLoopJoin",
    "row-at-a-time Python": r"BatchEvalPython",
    "window over a single partition": r"windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))",
}


class QueryResults:
    """Cached results, for one dataset, of the queries required by the selected tests.

    Queries run concurrently because a single query uses few cores on small tables.
    """

    def __init__(self, request, data_dir: str):
        self._spark = request.getfixturevalue("spark")
        self._data_dir = data_dir
        tests = [
            test
            for test in request.session.items
            if request.fixturename in test.fixturenames
        ]
        query_names = [
            test.callspec.params["name"]
            for test in tests
            if "name" in test.callspec.params
        ] or QUERIES
        with conditions.recording_plans() as self.plans, ThreadPoolExecutor(
            max_workers=4
        ) as pool:
            self._outcomes: dict[str, Future] = {
                name: pool.submit(self._run, name) for name in query_names
            }

    def rows(self, name: str) -> list[tuple]:
        return self._outcomes[name].result()[1]

    def assert_matches_sql(self, name: str) -> None:
        columns, rows = self._outcomes[name].result()
        expected_columns, expected_rows = run_reference_sql(name, self._data_dir)
        assert columns == expected_columns
        assert_same_rows(rows, expected_rows)

    def _run(self, name: str) -> tuple[list[str], list[tuple]]:
        with scratch.scope(self._spark):
            result_df = QUERIES[name](self._spark, self._data_dir)
            self.plans.append(get_physical_plan(result_df))
            return result_df.columns, collect_rows(result_df)


@pytest.fixture(scope="module")
def generated(request, data_root) -> QueryResults:
    return QueryResults(request, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def awkward(request, spark, awkward_dir) -> QueryResults:
    non_utc_conf = {"spark.sql.session.timeZone": "America/St_Johns"}
    with conditions.as_if_huge(spark), conditions.session_settings(spark, non_utc_conf):
        return QueryResults(request, awkward_dir)


@pytest.fixture(scope="module")
def extreme(request, tmp_path_factory) -> QueryResults:
    return QueryResults(
        request, worlds.write_boundary_dataset(tmp_path_factory.mktemp("extreme"))
    )


@pytest.fixture(scope="module")
def empty(request, tmp_path_factory) -> QueryResults:
    return QueryResults(
        request, worlds.write_dataset(tmp_path_factory.mktemp("empty"), events=[])
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_generated_tables(generated, name):
    generated.assert_matches_sql(name)


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_returns_rows_on_generated_tables(generated, name):
    assert generated.rows(name)


@pytest.mark.parametrize("flaw", PLAN_ANTIPATTERNS)
def test_query_plans_have_no_scalability_antipatterns(generated, flaw):
    assert generated.plans
    assert not [
        plan for plan in generated.plans if re.search(PLAN_ANTIPATTERNS[flaw], plan)
    ]


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_cases_at_simulated_scale_in_non_utc_session(awkward, name):
    awkward.assert_matches_sql(name)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_boundary_values(extreme, name):
    extreme.assert_matches_sql(name)


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_runs_on_boundary_values(extreme, name):
    extreme.rows(name)


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_log(empty, name):
    expected_counts = {
        "read_cities": 2,
        "refit_zone_centres": 2,
        "city_dictionary_audit": 2,
        "refresh_marts_restart": 3,
    }
    expected_counts |= {"erase_users": 1}
    assert len(empty.rows(name)) == expected_counts.get(name, 0)
