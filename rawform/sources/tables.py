"""Landed tables: their schemas, scans and append-only writes.

Every table is Parquet. Scans name their schema explicitly and select only the
columns a job needs, so Spark prunes the rest at the file level and pushes filters
into the reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "page_fetches": "fetch_id bigint, load_date date, fetched_at timestamp, url string, "
    "status int, html string",
    "listing_fetches": "listing_id bigint, load_date date, fetched_at timestamp, url string, "
    "status int, html string",
    "ad_records": "id bigint, datetime date, url string, id_num string, price int, "
    "date string, screen string, color string",
    "api_responses": "response_id bigint, requested_at timestamp, url string, status int, "
    "body string",
    "users_raw": "datetime_load timestamp_ntz, user_id bigint, user_data string",
    "teams_raw": "datetime_load timestamp_ntz, team_id bigint, team_data string",
    "team_members_raw": "datetime_load timestamp_ntz, team_id bigint, team_member_data string",
    "goals_raw": "datetime_load timestamp_ntz, goal_id bigint, goal_data string",
}

# The keyed document store: table name -> (key column, payload column).
RAW_TABLES = {
    "users_raw": ("user_id", "user_data"),
    "teams_raw": ("team_id", "team_data"),
    "team_members_raw": ("team_id", "team_member_data"),
    "goals_raw": ("goal_id", "goal_data"),
}


def scan_table(
    spark: SparkSession, path: str, schema: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a landed Parquet table with its declared schema, optionally only ``columns``."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*columns) if columns else df


def landed(spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None):
    """Read table ``name`` landed as ``{folder}/{name}.parquet``."""
    return scan_table(spark, f"{folder}/{name}.parquet", SCHEMAS[name], columns)


def append_run(df: DataFrame, path: str, run_id: str, partition_by: Sequence[str] = ()) -> None:
    """Append ``df`` to the table at ``path`` as run ``run_id``.

    Rows are written under a ``run_id`` partition, so what one run added can be read
    back exactly (and a rerun can be recognised). The write commits atomically.
    """
    (
        df.withColumn("run_id", F.lit(run_id))
        .write.mode("append")
        .partitionBy(*partition_by, "run_id")
        .parquet(path)
    )


def read_run(spark: SparkSession, path: str, run_id: str, schema: str | None = None) -> DataFrame:
    """The rows run ``run_id`` appended to the table at ``path`` (``schema`` names the
    table's columns, ``run_id string`` included)."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path).where(F.col("run_id") == run_id).drop("run_id")
