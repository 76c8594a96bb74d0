"""Streaming jobs must produce the same final tables regardless of arrival order or failure point."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import pmod, xxhash64

from firmtrace.defaults import FEED_START
from firmtrace.plans.ingest import QUARANTINED_KEYS
from firmtrace.queries.trial import create_scratch_store
from firmtrace.sources.schemas import CORE_TABLES
from firmtrace.sources.tables import read_table, table_location
from firmtrace.streaming.entities import (
    FAILED_RESPONSES,
    DistressAlerts,
    HistoryStream,
    StagingUpsert,
)
from firmtrace.streaming.feed import (
    ChangeBursts,
    FeedDedup,
    HourlyChanges,
    UnansweredChanges,
)
from firmtrace.streaming.groups import EdgeUpsert, GroupActivity
from firmtrace.streaming.ingest import IngestStream
from tests.support import (
    Stopped,
    assert_matches_sql,
    at,
    connect_duckdb,
    expected_sql,
    make_df,
    scans_of_writes,
    fail_before_write_to,
    collect_sorted,
)


def ingest_stream(store, data_dir):
    return IngestStream(
        store, lambda: read_table(store.spark, data_dir, "entity_responses"), FEED_START
    )


# Query name -> (job factory, a table that the job writes near the end of every micro-batch).
JOBS = {
    "ingest_stream": (ingest_stream, "cursors"),
    "stream_feed_dedup": (lambda store, _: FeedDedup(store), "notices"),
    "stream_hourly_changes": (lambda store, _: HourlyChanges(store), "hourly_changes"),
    "stream_change_bursts": (lambda store, _: ChangeBursts(store), "bursts"),
    "stream_unanswered_changes": (
        lambda store, _: UnansweredChanges(store, FEED_START),
        "unanswered",
    ),
    "stream_staging_upsert": (lambda store, _: StagingUpsert(store), "latest_lookups"),
    "stream_history": (lambda store, _: HistoryStream(store), "versions"),
    "stream_distress_alerts": (
        lambda store, _: DistressAlerts(store),
        "distress_alerts",
    ),
    "stream_edge_upsert": (lambda store, _: EdgeUpsert(store), "edges"),
    "stream_group_activity": (lambda store, _: GroupActivity(store), "active_days"),
}


def append_to_inbox(df, inbox, table_name):
    df.coalesce(1).write.mode("append").parquet(table_location(inbox, table_name))


def fail_before_batch_commit(job):
    """Patch and return the job so it fails after writing a batch but before Spark commits it."""
    original_apply = job.apply

    def apply_then_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise Stopped

    job.apply = apply_then_fail
    return job


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_after_out_of_order_arrival_partial_write_and_batch_retry(
    spark, odd_dir, tmp_path, name
):
    make_job, failing_table = JOBS[name]
    store = create_scratch_store(spark, odd_dir, *CORE_TABLES)
    inbox = str(tmp_path)
    for bucket in range(3):
        job = make_job(store, odd_dir)
        for table in job.inputs:
            append_to_inbox(
                read_table(spark, odd_dir, table).filter(
                    pmod(xxhash64("*"), 3) == bucket
                ),
                inbox,
                table,
            )
        if bucket == 1:
            with fail_before_write_to(failing_table), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                make_job(store, odd_dir).catch_up(inbox)
            with pytest.raises(StreamingQueryException, match="Stopped"):
                fail_before_batch_commit(make_job(store, odd_dir)).catch_up(inbox)
        job.catch_up(inbox)

    columns = (
        ["source", "change_id", "entity_id"]
        if name == "stream_feed_dedup"
        else job.result().columns
    )
    sql = f"SELECT {', '.join(columns)} FROM ({expected_sql()[name]})"
    assert_matches_sql(job.result().select(*columns), odd_dir, sql)


def test_batch_retry_adds_no_versions_and_never_rewinds_cursors(
    spark, odd_dir, tmp_path
):
    store = create_scratch_store(spark, odd_dir, *CORE_TABLES)
    inbox = str(tmp_path)
    append_to_inbox(read_table(spark, odd_dir, "change_feed"), inbox, "change_feed")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        fail_before_batch_commit(ingest_stream(store, odd_dir)).catch_up(inbox)
    versions = collect_sorted(store.history.read())
    cursors = collect_sorted(store.cursors.read(), "source", "last_id")

    append_to_inbox(
        make_df(spark, "change_feed", [(41, "enheter", "never looked up", at(), at())]),
        inbox,
        "change_feed",
    )
    append_to_inbox(make_df(spark, "change_feed", []), inbox, "change_feed")
    ingest_stream(store, odd_dir).catch_up(inbox, max_files=1)
    assert collect_sorted(store.history.read()) == versions
    assert collect_sorted(store.cursors.read(), "source", "last_id") == cursors
    assert collect_sorted(
        store.table(QUARANTINED_KEYS).read(), "request_id", "reason"
    ) == [("never looked up", "no_response")]


def test_failed_responses_are_quarantined_with_their_reasons(
    spark, store, odd_dir, tmp_path
):
    append_to_inbox(
        read_table(spark, odd_dir, "entity_responses"),
        str(tmp_path),
        "entity_responses",
    )
    StagingUpsert(store).catch_up(str(tmp_path))
    routing_sql = expected_sql()["response_routing"]
    failed = connect_duckdb(odd_dir).sql(
        f"SELECT response_id, reason FROM ({routing_sql}) WHERE route = 'fail'"
    )
    assert collect_sorted(
        store.table(FAILED_RESPONSES).read(), "response_id", "reason"
    ) == sorted(failed.fetchall())


def apply_unanswered_batch(job, batch_id, changes=(), responses=()):
    """Apply one micro-batch and return the unanswered changes, sorted.

    Changes are (change_id, entity_id, received_at) tuples; responses are (request_id, fetched_at) tuples.
    """
    spark = job.store.spark
    feed_df = make_df(
        spark,
        "change_feed",
        [(change_id, "main", key, None, ts) for change_id, key, ts in changes],
    )
    responses_df = make_df(
        spark, "entity_responses", [(0, key, ts, 200, None) for key, ts in responses]
    )
    job.apply(job.transform(feed_df, responses_df), batch_id)
    return collect_sorted(job.result())


def test_unanswered_changes_batch_scans_stored_state_once(spark, store):
    job = UnansweredChanges(store, at())
    apply_unanswered_batch(job, 0, [(1, "a", at(1)), (2, "b", at(1))], [("c", at(2))])
    with scans_of_writes(spark) as scans:
        assert apply_unanswered_batch(
            job, 1, [(2, "b", at(0.5)), (3, "c", at(2))], [("a", at(2))]
        ) == [(2, "b", at(0.5))]
    assert sum("stored_at" in scan for scan in scans) == 1


def test_unanswered_change_is_reevaluated_when_duplicate_has_earlier_received_at(store):
    job = UnansweredChanges(store, at())
    apply_unanswered_batch(
        job,
        0,
        [
            (1, "a", at(5)),
            (2, "b", at(5)),
            (3, "c", at(5)),
            (4, "d", at(-1)),
            (5, "e", at(5)),
        ],
    )
    changes = [
        (1, "a", at(1)),
        (2, "b", at(1)),
        (3, "c", at(-1)),
        (4, "d", at(5)),
        (5, "e", at(5)),
    ]
    assert apply_unanswered_batch(
        job, 1, changes, [("a", at(5)), ("b", at(2)), ("e", at(6))]
    ) == [(1, "a", at(1))]


def test_unanswered_changes_handles_nulls_and_duplicates(store):
    job = UnansweredChanges(store, at())
    changes = [
        (1, None, at(1)),
        (None, "a", at(1)),
        (2, "b", None),
        (3, "c", at(1)),
        (3, "c", at(2)),
    ]
    assert apply_unanswered_batch(
        job, 0, changes * 2, [(None, at(1)), ("c", None)]
    ) == [(1, None, at(1)), (3, "c", at(1))]
    expected = [(1, None, at(1)), (1, None, at(3)), (2, "b", at(3)), (3, "c", at(1))]
    assert (
        apply_unanswered_batch(job, 1, [(1, None, at(3)), (2, "b", at(3))]) == expected
    )
    assert apply_unanswered_batch(job, 2) == expected
