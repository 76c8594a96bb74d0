"""Helpers for mitigating shuffle skew and cleaning up shuffle files early."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from firmtrace.scratch import SMALL_INPUT_SETTING, counted, materialize
from firmtrace.session import temporarily

# Maximum number of keys to broadcast: a few hundred megabytes as a hash table.
MAX_BROADCAST_KEYS = 5_000_000

_FRUGAL_WRITES = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    SMALL_INPUT_SETTING: str(64 << 20),
}


def compact_intermediate_storage(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that reduces the disk usage of intermediate results.

    Within it, results are compressed, small results are written to few files, and shuffle files are cleaned up.
    """
    return temporarily(spark, _FRUGAL_WRITES)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its upstream shuffle files.

    Spark has size statistics for a materialized table, so it uses a broadcast join if the table is small.
    Otherwise it uses a shuffle join, where adaptive query execution can split skewed partitions.
    """
    with compact_intermediate_storage(df.sparkSession):
        return materialize(df)


def materialize_join_keys(keys: DataFrame) -> DataFrame:
    """Materialize a narrow table of join keys, and broadcast it if it has at most ``MAX_BROADCAST_KEYS`` rows.

    Broadcasting avoids shuffling the document texts. Above the limit, it joins like any other ``stored`` table.
    """
    with compact_intermediate_storage(keys.sparkSession):
        keys, row_count = counted(keys)
    return broadcast(keys) if row_count <= MAX_BROADCAST_KEYS else keys


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be heavily skewed on ``key``, to ``lookup``, which has one row per ``key``.

    Rows are salted with a hash of ``salt_by`` to spread each key across the shuffle partitions. Lookup rows are
    replicated only for the salts that occur with their key. ``df`` is read twice, so it should be materialized.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(n_salts)))
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], how).drop("_salt")
