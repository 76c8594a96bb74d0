"""Look up changed entities in the landed responses."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from firmtrace.operators.calls import filter_rejected
from firmtrace.operators.keyed import keep_last, prefilter_by_keys, filter_by_keys
from firmtrace.operators.responses import (
    FAIL,
    RESPONSE_ORDER,
    yields_staging_row,
    parse_responses,
)
from firmtrace.scratch import materialize_with_metrics

RowSelector = Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]


@dataclass(frozen=True)
class LookupResults:
    """One parsed response per ``request_id``, with counts of total, loaded and failed lookups."""

    rows: DataFrame
    keys: int
    loaded: int
    failed: int

    def failures(self) -> DataFrame:
        return filter_rejected(self.rows).select(
            "request_id", "response_id", "status", "reason"
        )

    def describe_failures(self) -> str:
        """Return a one-line summary with a count and an example key for each of the few failure reasons."""
        reasons = (
            self.failures()
            .groupBy("reason")
            .agg(F.count("*"), F.min("request_id"))
            .collect()
        )
        details = ", ".join(
            f"{count} {reason} (such as {example})"
            for reason, count, example in sorted(reasons)
        )
        return f"{self.failed} of {self.keys} lookups failed: {details}"


def look_up(
    keys: DataFrame,
    key_count: int,
    responses: DataFrame,
    selector: RowSelector = keep_last,
) -> LookupResults:
    """Select one response per distinct ``entity_id``, the latest by default. A missing response is a failure.

    ``key_count`` is an upper bound on the number of keys. Responses are deduplicated with ``selector``
    before parsing, so only one JSON body is parsed per key.
    """
    request_ids = keys.select(col("entity_id").alias("request_id"))
    return _select_responses(
        keys, prefilter_by_keys(responses, request_ids, key_count), selector
    )


def look_up_with_fallback(
    keys: DataFrame, key_count: int, responses: DataFrame
) -> LookupResults:
    """Like ``look_up``, but a failed lookup falls back to the key's latest non-failing response.

    The landed responses are scanned once; a small batch caches its matching responses for the fallback.
    """
    batch_responses = prefilter_by_keys(
        responses, keys.select(col("entity_id").alias("request_id")), key_count
    )
    if batch_responses is responses:
        return _fall_back_to_older_responses(
            _select_responses(keys, batch_responses, keep_last), batch_responses
        )
    try:
        return _fall_back_to_older_responses(
            _select_responses(keys, batch_responses.persist(), keep_last),
            batch_responses,
        )
    finally:
        batch_responses.unpersist()


def _select_responses(
    keys: DataFrame, responses: DataFrame, selector: RowSelector
) -> LookupResults:
    request_ids = keys.select(col("entity_id").alias("request_id"))
    return _build_lookup_results(
        parse_responses(
            request_ids.join(
                selector(responses, ["request_id"], RESPONSE_ORDER),
                "request_id",
                "left",
            )
        )
    )


def _fall_back_to_older_responses(
    lookups: LookupResults, responses: DataFrame
) -> LookupResults:
    if not lookups.failed:
        return lookups
    candidates = parse_responses(
        filter_by_keys(
            responses, lookups.failures().select("request_id"), lookups.failed
        )
    )
    is_usable = col("route") != FAIL
    fallbacks = keep_last(
        candidates.unionByName(filter_rejected(lookups.rows)),
        ["request_id"],
        [is_usable, *RESPONSE_ORDER],
    )
    return _build_lookup_results(lookups.rows.filter(is_usable).unionByName(fallbacks))


def _build_lookup_results(parsed_responses: DataFrame) -> LookupResults:
    rows, counts = materialize_with_metrics(
        parsed_responses,
        keys=F.count("*"),
        loaded=count_if(yields_staging_row()),
        failed=F.count("reason"),
    )
    return LookupResults(rows, **counts)
