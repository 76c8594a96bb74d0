"""Select seed companies for group tree lookups from the register's search results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from firmtrace.functions.attributes import is_true
from firmtrace.functions.documents import json_boolean
from firmtrace.operators.calls import explode_page_items
from firmtrace.operators.keyed import keep_last

# The order in which the register returns search hits.
HIT_ORDER = ("page_id", "position")


def filter_solvent_hits(parsed_pages: DataFrame, industry_prefix: str) -> DataFrame:
    """Return explicitly non-bankrupt hits with a key and an industry code starting with ``industry_prefix``."""
    hits = explode_page_items(parsed_pages).filter(~json_boolean(col("item.konkurs")))
    return hits.select(
        col("item.organisasjonsnummer").alias("entity_id"),
        *HIT_ORDER,
        col("item.naeringskode1.kode").alias("industry_code"),
        is_true(json_boolean(col("item.erIKonsern"))).alias("in_group"),
    ).filter(
        col("entity_id").isNotNull() & col("industry_code").startswith(industry_prefix)
    )


def select_all_seeds(hits: DataFrame) -> DataFrame:
    """Return all group members in ``hits``, deduplicated to each entity's last occurrence."""
    return keep_last(hits.filter("in_group").drop("in_group"), ["entity_id"], HIT_ORDER)


def select_first_seeds(hits: DataFrame, hit_limit: int, seed_limit: int) -> DataFrame:
    """Return the first ``seed_limit`` group members among the first ``hit_limit`` hits, for a small trial run.

    Adds 1-based ``hit_no`` and ``seed_no`` columns. Entities are not deduplicated.
    """
    row_number = F.row_number().over(Window.orderBy(*HIT_ORDER))
    group_members = (
        hits.orderBy(*HIT_ORDER)
        .limit(hit_limit)
        .withColumn("hit_no", row_number)
        .filter("in_group")
    )
    return group_members.withColumn("seed_no", row_number).filter(
        col("seed_no") <= seed_limit
    )
