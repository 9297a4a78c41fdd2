"""Helpers shared by the text operators: saved intermediate tables and words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawform import session

ASCII_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps read the written rows, so nothing upstream runs again and a lost
    executor costs only a reread of shared files.
    """
    spark = df.sparkSession
    path = session.new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z only) words of a UTF-8 text, split at ASCII white space."""
    return text.translate(ASCII_LOWER).split() if text else []


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def utf8(column: str):
    """The text of ``column`` as UTF-8 bytes; null becomes empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def remainder(column: str, divisor: int):
    """CRC-32 of the value written as text, modulo ``divisor``: a stable split of rows."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor


def if_small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df`` marked for broadcast if it has few rows; left to a shuffle join beyond that.

    Meant for narrow rows, so that ``most_rows`` of them fit every executor.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def with_row_key(df: DataFrame, name: str = "row_key") -> DataFrame:
    """``df`` with a number that tells its rows apart, stable for rows read from files."""
    return df.withColumn(name, F.monotonically_increasing_id())
