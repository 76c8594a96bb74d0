"""Readers for the input tables. Every read uses an explicit schema to avoid a schema inference job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

from firmtrace.sources.files import Folder
from firmtrace.sources.schemas import INPUT_SCHEMAS

# Spark's default JSON format would truncate timestamps to milliseconds.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timeZone": "UTC",
}


def table_location(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def has_table(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    return Folder(spark, table_location(data_dir, table_name)).exists()


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from its Parquet file or folder in ``data_dir``."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        table_location(data_dir, table_name)
    )


def read_calls(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of landed API calls, partitioned for parsing all response bodies in parallel."""
    return repartition_for_parsing(read_table(spark, data_dir, table_name))


def repartition_for_parsing(calls: DataFrame) -> DataFrame:
    """Repartition landed API calls by id if their partitions would use fewer than half the cores.

    JSON compresses so well that a single small file can take minutes to parse. A large table already
    has enough input splits and is not shuffled.
    """
    parallelism = calls.sparkSession.sparkContext.defaultParallelism
    if 2 * calls.rdd.getNumPartitions() >= parallelism:
        return calls
    return calls.repartition(parallelism, calls.columns[0])


def write_json_lines(df: DataFrame, location: str) -> None:
    """Append rows to a landing folder as JSON Lines files."""
    df.write.mode("append").options(**JSON_TIMESTAMP_OPTIONS).json(location)


def read_json_lines(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Read landed JSON Lines files with the schema of an input table, failing on malformed records."""
    return (
        spark.read.schema(INPUT_SCHEMAS[table_name])
        .options(mode="FAILFAST", **JSON_TIMESTAMP_OPTIONS)
        .json(location)
    )


def literal_rows(
    spark: SparkSession, schema: StructType, rows: Sequence[Sequence[object]] = ()
) -> DataFrame:
    """Build a small or empty DataFrame from literals, so that it needs no Python worker."""
    if not rows:
        return (
            spark.range(1)
            .select(lit(None).cast(schema).alias("row"))
            .select("row.*")
            .limit(0)
        )
    row_structs = [struct(*[lit(value) for value in row]).cast(schema) for row in rows]
    return spark.range(0, 1, 1, 1).select(inline(array(*row_structs)))
