"""Compare every exact-result query with its reference SQL on sample, edge-case and empty tables."""

import pytest

from firmtrace.operators import keyed
from firmtrace.queries import catalog
from firmtrace.session import temporarily
from tests.odd_tables import EdgeCaseTableGenerator, write_tables
from tests.support import assert_matches_sql, expected_sql, sample_dir

QUERIES = catalog()
SQL = expected_sql()

# Results must not depend on the session's time zone or ANSI mode.
NON_DEFAULT_SESSION_CONF = {
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.sql.ansi.enabled": "false",
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", SQL)
def test_sample_tables(spark, name):
    data_dir = sample_dir("sf0.001")
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, SQL[name])


@pytest.mark.parametrize("name", SQL)
def test_edge_case_tables_on_large_data_code_paths(
    spark, odd_dir, tiny_slices, monkeypatch, name
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", 0)
    with temporarily(spark, NON_DEFAULT_SESSION_CONF):
        assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, SQL[name])


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    if name in SQL:
        assert_matches_sql(result, empty_dir, SQL[name])
    else:
        assert result.collect() == []


@pytest.mark.parametrize("name", [name for name in SQL if name.startswith("ingest_")])
def test_ingestion_when_lookups_fail(spark, tmp_path, name):
    data_dir = write_tables(
        tmp_path, EdgeCaseTableGenerator(2).all(lookups_succeed=False)
    )
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, SQL[name])


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
