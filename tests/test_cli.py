"""End-to-end CLI tests, from raw mock API responses to a published database."""

import json

import pytest

from firmtrace import cli
from firmtrace.plans.landing import LandingJob
from firmtrace.sources.api import RegisterApi
from tests.odd_tables import EdgeCaseTableGenerator, write_tables
from tests.support import assert_matches_sql, at, expected_sql


def run(*args):
    return cli.main([str(arg) for arg in args])


@pytest.fixture
def small_register(monkeypatch):
    def transport(url, timeout):
        company = {
            "organisasjonsnummer": "2",
            "navn": "Two",
            "naeringskode1": {"kode": "68.2"},
            "konkurs": False,
        }
        event = {
            "oppdateringsid": 7,
            "organisasjonsnummer": "2",
            "dato": "2026-08-13T00:00:00.000Z",
        }
        responses = {
            "/oppdateringer/enheter?size=200&dato=2026-08-12T00:00:00.000Z": {
                "_embedded": {"oppdaterteEnheter": [event]}
            },
            "/enheter/2": company,
            "/enheter?naeringskode=68&konkurs=false&size=100&page=0": {
                "_embedded": {"enheter": [company | {"erIKonsern": True}]}
            },
            "/konsernstruktur/2": {
                "children": [
                    company | {"parentOrganisasjonsnummer": "1", "grunnlag": "60%"}
                ]
            },
        }
        return 200, json.dumps(responses.get(url, {}))

    api = RegisterApi("", calls_per_second=None, tasks=1, transport=transport)
    monkeypatch.setattr(cli, "_landing", lambda args: LandingJob(api, args.data))


def test_rejected_ingest_exits_with_1_and_other_jobs_succeed(spark, store, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", EdgeCaseTableGenerator(2).all(lookups_succeed=False)
    )
    dir_args = ("--data", data_dir, "--state", store.location)
    assert run("setup", "--state", store.location, "--import-from", data_dir) == 0
    assert run("ingest", *dir_args) == 1
    assert_matches_sql(store.history.read(), data_dir, "FROM entity_history")
    for command in (
        "ingest-paged",
        "ingest-all",
        "load",
        "backfill",
        "prune",
        "reconcile",
    ):
        assert run(command, *dir_args) == 0
    assert run("erase", *dir_args, "--new-state", tmp_path / "erased") == 0
    assert run("overview", "--state", tmp_path / "erased") == 0


def test_query_prints_or_writes_results(spark, odd_dir, tmp_path, capsys):
    assert run("query", "scd2_counts", "--data", odd_dir) == 0
    assert "closed_entities" in capsys.readouterr().out
    assert (
        run(
            "query",
            "hierarchy_roots",
            "--data",
            odd_dir,
            "--output",
            tmp_path / "roots",
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "roots")),
        odd_dir,
        expected_sql()["hierarchy_roots"],
    )
