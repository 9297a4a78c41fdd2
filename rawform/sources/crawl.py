"""Crawls whose later requests depend on earlier answers, restartable after a stop.

Every answer is landed before anything is read from it. What is still to be requested
follows from the landed answers alone, so a crawl that stopped goes on where it was: a
request with a usable answer is never sent again, a failed one is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rawform.operators.joins import broadcast_if_small
from rawform.operators.sequence import stamp_ids
from rawform.sources.http import fetch_pages
from rawform.sources.responses import page_accepted
from rawform.sources.tables import append_run, read_run

ANSWERS = (
    "response_id bigint, requested_at timestamp, url string, status int, body string, run_id string"
)


def landed_answers(spark: SparkSession, path: str, run_id: str) -> DataFrame:
    """All answers that the crawl ``run_id`` landed below ``path``; none before it began."""
    try:
        return read_run(spark, path, run_id, ANSWERS)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], ANSWERS).drop("run_id")
        raise


def crawl(
    spark: SparkSession,
    transport,
    seeds: DataFrame,
    path: str,
    run_id: str,
    follow: Callable[[DataFrame], DataFrame] | None = None,
    usable: Column | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Request every ``url`` of ``seeds``, then those that ``follow`` finds in the answers,
    step by step until it finds no new one.

    ``follow`` takes the usable answers of one step and returns rows with a ``url``. An answer
    is ``usable`` if it has status 200 and a body, unless another condition is given. A null
    or repeated url is requested once at most. Calling again with the same ``run_id`` sends
    only what has no usable answer yet.

    Returns one answer for each requested url, the latest usable one if there is any:
    ``(response_id, requested_at, url, status, body)``.
    """
    if usable is None:
        usable = page_accepted(F.col("status"), F.col("body"))
    good = F.coalesce(usable, F.lit(False))
    waiting = seeds.select("url").where("url is not null").distinct().checkpoint()
    asked = waiting
    while not waiting.isEmpty():
        landed = landed_answers(spark, path, run_id)
        last_id = landed.agg(F.max("response_id")).first()[0] or 0
        unanswered = waiting.join(landed.where(good).select("url"), "url", "left_anti").checkpoint()
        if not unanswered.isEmpty():
            fetched = fetch_pages(unanswered, transport, num_partitions)
            stamped = stamp_ids(fetched, ["fetched_at", "url"], start_id=last_id, name="response_id")
            answers = stamped.withColumnRenamed("fetched_at", "requested_at")
            append_run(answers.select("response_id", "requested_at", "url", "status", "body"), path, run_id)
        if follow is None:
            break
        step = landed_answers(spark, path, run_id).where(good)
        found = follow(step.join(broadcast_if_small(waiting), "url", "left_semi"))
        found = found.select("url").where("url is not null").distinct()
        waiting = found.join(asked, "url", "left_anti").checkpoint()
        asked = asked.union(waiting)
    landed = landed_answers(spark, path, run_id).join(broadcast_if_small(asked), "url", "left_semi")
    # Only requests that failed before have older answers, so few rows take part in this.
    last = F.max(F.struct(good.alias("good"), "requested_at", "response_id"))
    latest = landed.groupBy("url").agg(last["response_id"].alias("latest"), F.count("*").alias("n"))
    older = (
        landed.select("url", "response_id")
        .join(latest.where("n > 1"), "url")
        .where("response_id <> latest")
        .select("response_id")
    )
    return landed.join(broadcast_if_small(older), "response_id", "left_anti")
