"""Load, reconcile and aggregate the staging table, which holds the latest state of each entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    grouping_id,
    lit,
    posexplode,
    struct,
    when,
)

from firmtrace.functions.attributes import (
    field_change_flags,
    division,
    is_true,
    matching_labels,
)
from firmtrace.functions.documents import json_boolean, json_string
from firmtrace.operators.keyed import keep_last
from firmtrace.operators.seeds import HIT_ORDER
from firmtrace.sources.schemas import ATTRIBUTES, STAGING

# Attributes available in the register's listing.
LISTING_ATTRIBUTES = {
    name: ATTRIBUTES[name] for name in ("name", "industry_code", "bankrupt")
}


def filter_live_entities(staging: DataFrame) -> DataFrame:
    """Return entities whose ``is_deleted`` flag is false. A null flag counts as neither live nor deleted."""
    return staging.filter(~col("is_deleted"))


def get_latest_loads(loads: DataFrame) -> DataFrame:
    """Return each entity's latest load as a staging row, with ``batch_ts`` as ``fetched_at``. Null keys are dropped."""
    latest = keep_last(
        loads.filter(col("entity_id").isNotNull()),
        ["entity_id"],
        ["batch_ts", "load_id"],
    )
    return latest.withColumnRenamed("batch_ts", "fetched_at").select(*STAGING.columns)


def extract_listed_entities(parsed_pages: DataFrame) -> DataFrame:
    """Return each entity's last listing hit with its page's ``fetched_at``. Fields of the wrong type become null."""
    hits = parsed_pages.select(
        "page_id", "fetched_at", posexplode("items").alias("position", "hit")
    ).select(
        json_string(col("hit.organisasjonsnummer")).alias("entity_id"),
        json_string(col("hit.navn")).alias("name"),
        json_string(col("hit.naeringskode1.kode")).alias("industry_code"),
        json_boolean(col("hit.konkurs")).alias("bankrupt"),
        "fetched_at",
        *HIT_ORDER,
    )
    return keep_last(hits.dropna(subset="entity_id"), ["entity_id"], HIT_ORDER)


def detect_listing_drift(staging: DataFrame, listing: DataFrame) -> DataFrame:
    """Return mismatches between staging and the listing. ``issue`` is 'missing', 'not_live', 'unlisted' or 'differs'."""
    listing_rows = listing.select(
        "entity_id", struct(*LISTING_ATTRIBUTES, "fetched_at").alias("hit")
    )
    staging_rows = staging.select(
        "entity_id",
        struct(*LISTING_ATTRIBUTES, "fetched_at", "is_deleted").alias("row"),
    )
    listed, staged = col("hit"), col("row")
    is_live = is_true(~staged["is_deleted"])
    differing_fields = concat_ws(
        ",", matching_labels(field_change_flags(staged, listed, LISTING_ATTRIBUTES))
    )
    issue = (
        when(staged.isNull(), "missing")
        .when(listed.isNull(), when(is_live, "unlisted"))
        .when(~is_live, "not_live")
        .when(differing_fields != "", "differs")
    )
    return (
        staging_rows.join(listing_rows, "entity_id", "full")
        .withColumn("issue", issue)
        .dropna(subset="issue")
        .select(
            "entity_id",
            "issue",
            when(col("issue") == "differs", differing_fields).alias("differing_fields"),
            listed["fetched_at"].alias("listed_at"),
            staged["fetched_at"].alias("staged_at"),
        )
    )


def rollup(staging: DataFrame) -> DataFrame:
    """Count live, bankrupt and liquidating entities by division, legal form and municipality, with subtotals.

    Unknown dimension values become '', so null always marks a subtotal. ``level`` is the number of grouped dimensions.
    """
    dimensions = {
        "division": division(),
        "legal_form": coalesce("legal_form", lit("")),
        "municipality": coalesce("municipality", lit("")),
    }
    measures = {
        "entities": count("*"),
        "bankrupt_entities": count_if("bankrupt"),
        "liquidating_entities": count_if("in_liquidation"),
    }
    # Pre-aggregate at the finest grain so the rollup does not duplicate every input row once per level.
    base_counts = (
        filter_live_entities(staging)
        .withColumns(dimensions)
        .groupBy(*dimensions)
        .agg(*[m.alias(name) for name, m in measures.items()])
    )
    level = len(dimensions) - bit_count(grouping_id())
    totals = base_counts.rollup(*dimensions).agg(
        level.alias("level"), *[F.sum(name).alias(name) for name in measures]
    )
    return totals.select("level", *dimensions, *measures)
