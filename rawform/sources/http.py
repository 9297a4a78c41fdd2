"""Fetching URLs as a Spark job.

``fetch_pages`` sends one GET per row of a URL table. Requests run inside Python
workers, one after the other in each task, and the URLs of one host are dealt to a fixed
number of tasks, so that a larger cluster never sends a site more requests at once. The responses are landed at once, so that reading
them again sends nothing again; only a retried task repeats its requests.

A transport turns a URL into ``(status, body)``. :class:`HttpTransport` calls the
network and adds credentials itself, so tokens never appear in stored URLs or plans.
:class:`ArchiveTransport` answers from responses landed earlier, which replays a
crawl or a pull (for re-extraction and for tests) as a join, not per-row lookups.
"""

from __future__ import annotations

import sys

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawform import session
from rawform.operators.joins import broadcast_if_small

FETCH_SCHEMA = "url string, status int, body string, fetched_at timestamp"


# Answers worth asking again after a pause: rate limiting and passing server errors.
RETRY_STATUSES = frozenset([429, 500, 502, 503, 504])


def with_retries(get, retries: int, delay: float, sleep=None):
    """Wrap ``get`` so a network failure (status None) or a status in
    ``RETRY_STATUSES`` is retried up to ``retries`` times, waiting ``delay`` seconds
    and doubling the wait each time. The last answer is returned either way."""
    import time

    pause = sleep or time.sleep

    def retrying(url: str):
        wait = delay
        status, body = get(url)
        for _ in range(retries):
            if status is not None and status not in RETRY_STATUSES:
                break
            pause(wait)
            wait *= 2
            status, body = get(url)
        return status, body

    return retrying


class HttpTransport:
    """GET over HTTP(S) with ``params`` (for example an access token) added to every
    request's query string. Network failures are recorded as status NULL with the
    error text as body, so one bad host does not fail the job; failures and
    rate-limit or server-error answers are retried ``retries`` times with a doubling
    pause starting at ``retry_delay`` seconds."""

    def __init__(self, params: Mapping[str, str] | None = None, timeout: float = 30.0,
                 headers: Mapping[str, str] | None = None, retries: int = 5,
                 retry_delay: float = 1.0):
        self.params = dict(params or {})
        self.timeout = timeout
        self.headers = dict(headers or {})
        self.retries = retries
        self.retry_delay = retry_delay

    def open(self):
        import http.client
        import urllib.parse
        import urllib.request

        params, timeout, headers = self.params, self.timeout, self.headers

        def get(url: str) -> tuple[int | None, str | None]:
            full = url
            if params:
                full += ("&" if "?" in url else "?") + urllib.parse.urlencode(params)
            try:
                request = urllib.request.Request(full, headers=headers)
                with urllib.request.urlopen(request, timeout=timeout) as resp:
                    charset = resp.headers.get_content_charset() or "utf-8"
                    return resp.status, resp.read().decode(charset, errors="replace")
            except urllib.error.HTTPError as err:
                body = err.read().decode("utf-8", errors="replace") if err.fp else None
                return err.code, body
            except (http.client.HTTPException, ValueError, OSError) as err:
                return None, f"{type(err).__name__}: {err}"

        return with_retries(get, self.retries, self.retry_delay)


class ArchiveTransport:
    """Answers each URL with the latest landed response for it.

    ``responses`` has ``url``, ``status``, ``body`` and the columns of ``order`` (a
    total order, latest last); the answer's ``fetched_at`` is the landed response's
    ``time_col``. A URL with no landed response has the status ``missing`` and no body.
    """

    def __init__(self, responses: DataFrame, order: list[str], time_col: str = "fetched_at",
                 missing: int | None = None):
        self.responses = responses
        self.order = order
        self.time_col = time_col
        self.missing = missing

    def fetch_frame(self, urls: DataFrame) -> DataFrame:
        # The latest response is found without its body; only winners' bodies move.
        wanted = broadcast_if_small(urls.select("url").distinct())
        narrow = self.responses.select("url", *self.order).join(wanted, "url", "left_semi")
        latest = narrow.groupBy("url").agg(F.max(F.struct(*self.order)).alias("_latest"))
        winners = broadcast_if_small(latest.select("url", "_latest.*").checkpoint())
        answers = (
            self.responses.join(winners, ["url", *self.order], "left_semi")
            .dropDuplicates(["url"])  # a response can be landed more than once
            .select("url", "status", "body", F.col(self.time_col).alias("_answered_at"))
        )
        status = F.when(F.col("_answered_at").isNull(), F.lit(self.missing)).otherwise(F.col("status"))
        return urls.select("url").join(answers, "url", "left").select(
            "url", status.cast("int").alias("status"), "body",
            F.coalesce("_answered_at", F.current_timestamp()).alias("fetched_at"),
        )


def fetch_by_key(keys: DataFrame, key: str, url_template: str, transport,
                 num_partitions: int | None = None, most_per_host: int = 8) -> DataFrame:
    """One detail request per distinct value of ``key``: the URL is ``url_template``
    with the key in place of ``%s`` (``format_string``). Returns ``(key, url, status,
    body, fetched_at)``; failed requests are kept for the caller to gate."""
    requests = keys.select(key).distinct().select(
        key, F.format_string(url_template, F.col(key).cast("string")).alias("url"))
    fetched = fetch_pages(requests.select("url"), transport, num_partitions, most_per_host)
    return requests.join(fetched, "url").select(key, "url", "status", "body", "fetched_at")


def fetch_pages(urls: DataFrame, transport, num_partitions: int | None = None,
                most_per_host: int = 8) -> DataFrame:
    """``(url, status, body, fetched_at)`` for every row of ``urls`` (column ``url``).

    Requests are spread over ``num_partitions`` tasks, by default one for each core, and
    sent at once, but never more than ``most_per_host`` at a time to the same host (Spark's
    speculative execution, which runs slow tasks twice, must be off for that). The responses are written to the checkpoint folder, so that later steps
    read them as often as they need without asking again.
    """
    if hasattr(transport, "fetch_frame"):
        return transport.fetch_frame(urls)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import datetime as dt

        get = transport.open()
        for batch in batches:
            out_urls, statuses, bodies, times = [], [], [], []
            for url in batch.column("url").to_pylist():
                status, body = get(url)
                out_urls.append(url)
                statuses.append(status)
                bodies.append(body)
                times.append(dt.datetime.now(dt.timezone.utc))
            yield pa.RecordBatch.from_arrays(
                [pa.array(out_urls, pa.string()), pa.array(statuses, pa.int32()),
                 pa.array(bodies, pa.string()), pa.array(times, pa.timestamp("us", tz="UTC"))],
                names=["url", "status", "body", "fetched_at"],
            )

    spark = urls.sparkSession
    # All URLs of a host that share a slot are in one task, which sends them one by one.
    host = F.lower(F.try_parse_url(F.col("url"), F.lit("HOST")))
    slot = F.pmod(F.xxhash64("url"), F.lit(most_per_host))
    tasks = num_partitions or spark.sparkContext.defaultParallelism
    spread = urls.select("url").repartition(tasks, host, slot)
    landed = session.new_work_dir(spark, "responses")
    spread.mapInArrow(run, FETCH_SCHEMA).write.parquet(landed)
    return spark.read.schema(FETCH_SCHEMA).parquet(landed)


# Python workers receive this module's code with the UDF itself, so the transports run
# on executors where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
