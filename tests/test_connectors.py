"""Tests for the web API client, using a mock transport, and for publishing to an in-process database."""

import io
import json
import subprocess
import sys
import time
import urllib.error
import urllib.request
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col

from firmtrace.operators.calls import explode_page_items, parse_pages
from firmtrace.plans.ingest import IngestJob
from firmtrace.plans.landing import LandingJob
from firmtrace.sources.api import NO_RESPONSE_STATUS, RegisterApi, http_get
from firmtrace.sources.schemas import EDGES, SEARCH_PAGE_SCHEMA, STAGING
from firmtrace.sources.tables import read_table
from tests.support import at, make_df, collect_sorted

BASE_URL = "https://register.invalid"


def make_echo_api():
    """Build a mock API that echoes each request URL. Feed pages list the key 'new', and only 'a' is in a group."""

    def transport(url, timeout):
        key = url.rpartition("/")[2]
        page = {
            "oppdaterteEnheter": [{"oppdateringsid": 99, "organisasjonsnummer": "new"}]
        }
        return 200, json.dumps(
            {
                "url": url,
                "organisasjonsnummer": key,
                "erIKonsern": key == "a",
                "_embedded": page,
            }
        )

    return RegisterApi(
        BASE_URL + "/", calls_per_second=None, tasks=2, transport=transport
    )


def read_landed_paths(spark, data_dir, table_name):
    df = read_table(spark, data_dir, table_name)
    calls = collect_sorted(df, df.columns[0], "body")
    return [
        (call_id, json.loads(body)["url"].removeprefix(BASE_URL))
        for call_id, body in calls
    ]


def test_landing_fetches_pages_then_entities_then_trees(spark, store, tmp_path):
    data_dir = str(tmp_path / "landed")
    events = {5: "old", 11: "a", 12: "b", 15: "a"}
    feed_df = make_df(
        spark,
        "change_feed",
        [(change_id, "main", key, at(), at()) for change_id, key in events.items()],
    )
    landing = LandingJob(make_echo_api(), data_dir)
    summary_df = landing.catch_up(
        feed_df,
        make_df(spark, "feed_cursors", [("main", None, 10)]),
        "main",
        at(),
        page_size=2,
    )
    landing.entities(make_df(spark, "entity_id string", [("../x",), (None,)]))

    assert collect_sorted(summary_df, "table_name", "calls") == [
        ("entity_responses", 3),
        ("feed_pages", 3),
        ("group_trees", 1),
    ]
    assert read_landed_paths(spark, data_dir, "feed_pages") == [
        (page_id, f"/oppdateringer/main?size=2&oppdateringsid={first_id}")
        for page_id, first_id in [(1, 11), (2, 13), (3, 16)]
    ]
    assert read_landed_paths(spark, data_dir, "entity_responses") == list(
        enumerate(
            ["/enheter/a", "/enheter/b", "/enheter/new", "/enheter/..%2Fx"], start=1
        )
    )
    assert read_landed_paths(spark, data_dir, "group_trees") == [
        (1, "/konsernstruktur/a")
    ]
    job = IngestJob(store, "main", at(1), at())
    assert (
        job.run(
            feed_df.filter("change_id > 10"),
            read_table(spark, data_dir, "entity_responses"),
        ).loaded
        == 2
    )


def make_paginated_api(change_ids=(), hits=0):
    """Build a mock API that paginates the given changes, one per entity, and ``hits`` search results."""

    def transport(url, timeout):
        query_params = dict(parse_qsl(urlsplit(url).query))
        size, first_id, page = (
            int(query_params.get(name, 0))
            for name in ("size", "oppdateringsid", "page")
        )
        events = [
            {"oppdateringsid": n, "organisasjonsnummer": str(n)}
            for n in change_ids
            if n >= first_id
        ][:size]
        search_results = [{"organisasjonsnummer": str(i)} for i in range(hits)][
            page * size :
        ][:size]
        return 200, json.dumps(
            {"_embedded": {"oppdaterteEnheter": events, "enheter": search_results}}
        )

    return RegisterApi(BASE_URL, calls_per_second=None, tasks=2, transport=transport)


def test_catch_up_lands_full_backlog_when_change_feed_is_empty(spark, tmp_path):
    change_ids = [*range(1, 601), *range(1_000, 3_000, 5)]
    feed_df = make_df(spark, "change_feed", [])
    cursors_df = make_df(spark, "feed_cursors", [])
    LandingJob(make_paginated_api(change_ids), str(tmp_path)).catch_up(
        feed_df, cursors_df, "main", at(), page_size=200
    )
    requested_keys = collect_sorted(
        read_table(spark, str(tmp_path), "entity_responses"), "request_id"
    )
    assert sorted(int(key) for (key,) in requested_keys) == change_ids


@pytest.mark.parametrize("limit, hits_landed", [(None, 45), (2, 20)])
def test_search_lands_all_pages_up_to_limit(spark, tmp_path, limit, hits_landed):
    LandingJob(make_paginated_api(hits=45), str(tmp_path)).search_groups(
        spark, "68", page_size=10, limit=limit
    )
    pages_df = parse_pages(
        read_table(spark, str(tmp_path), "search_pages"), SEARCH_PAGE_SCHEMA
    )
    assert explode_page_items(pages_df).count() == hits_landed


def test_fetch_retries_failed_requests_and_returns_last_response(spark):
    statuses_by_url = {
        "recovers": [429, 503, 200],
        "unknown": [404, 200],
        "broken": [500] * 3 + [200],
        "silent": [None] * 3,
    }

    def transport(url, timeout):
        status = statuses_by_url[url].pop(0)
        if status is None:
            raise TimeoutError
        return status, None

    api = RegisterApi(
        BASE_URL, calls_per_second=None, tasks=1, first_pause=0, transport=transport
    )
    responses_df = api.fetch(
        make_df(spark, "url string", [(url,) for url in statuses_by_url])
    )
    final_statuses = dict(collect_sorted(responses_df, "url", "status"))
    assert final_statuses == {
        "recovers": 200,
        "unknown": 404,
        "broken": 500,
        "silent": NO_RESPONSE_STATUS,
    }


def test_rate_limit_throttles_requests(spark):
    def transport(url, timeout):
        return 200, str(time.time())

    api = RegisterApi(
        BASE_URL, calls_per_second=40, tasks=2, connections=2, transport=transport
    )
    responses_df = api.fetch(
        spark.range(44).select(col("id").cast("string").alias("url"))
    )
    request_times = [float(body) for (body,) in collect_sorted(responses_df, "body")]
    assert max(request_times) - min(request_times) >= 0.95


def test_client_unpickles_without_package_on_executors(tmp_path):
    unpickle_script = "import pickle, sys; sys.modules['firmtrace'] = None; pickle.load(sys.stdin.buffer)"
    pickled_api = cloudpickle.dumps(RegisterApi(BASE_URL))
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=pickled_api,
        cwd=tmp_path,
        check=True,
    )


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_410(request, timeout):
        assert request.get_header("Accept") == "application/json"
        raise urllib.error.HTTPError(
            request.full_url, 410, "Gone", {}, io.BytesIO("blå".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_410)
    assert http_get(BASE_URL, 1.0) == (410, "blå")
