"""Gating landed responses: which are usable, and why the others are not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def page_accepted(status: Column, html: Column) -> Column:
    """A fetched page is usable when the server answered 200 with a body."""
    return (status == 200) & html.isNotNull()


def accepted_pages(fetches: DataFrame) -> DataFrame:
    """Rows of a fetch table with status 200 and a non-null body."""
    return fetches.where(page_accepted(F.col("status"), F.col("html")))


def gate_page_fetches(fetches: DataFrame) -> DataFrame:
    """Every fetch that is not accepted, with its reason: 'status' for a non-200
    answer, 'empty_body' for a 200 without a body. Accepted plus rejected rows are
    exactly the input."""
    return fetches.where(~page_accepted(F.col("status"), F.col("html"))).select(
        "fetch_id",
        "load_date",
        "url",
        "status",
        F.when(F.col("status") != 200, "status").otherwise("empty_body").alias("reason"),
    )


def answered_responses(api: DataFrame) -> DataFrame:
    """API responses that can contribute records: status 200 with a body. Replayed rows of one response are exact copies and stay in: every merge picks
    its winners with ``max_by`` over a total order, which copies cannot change, and
    counts are taken over distinct positions. Not collapsing them here saves a shuffle
    of every response body."""
    return api.where((F.col("status") == 200) & F.col("body").isNotNull())


def one_row_per_response(rows: DataFrame, keys=("response_id",)) -> DataFrame:
    """Collapse the copies a replayed response leaves, on (narrow) derived rows."""
    return rows.dropDuplicates(list(keys))


class RejectedResponses(Exception):
    """Raised by :func:`gate_responses` in fail mode, before anything is written."""


def gate_responses(responses: DataFrame, on_error: str = "quarantine",
                   body: str = "body") -> tuple[DataFrame, DataFrame]:
    """Split fetched responses into ``(ok, rejected)``: ok answered 200 with a body;
    rejected carry a ``reason`` ('status' or 'empty_body'). With ``on_error="fail"``
    any rejected response raises :class:`RejectedResponses` instead, as a list call
    whose failure must stop the run; with ``"quarantine"`` the caller lands the
    rejected rows and carries on, as for detail requests that may be skipped."""
    accepted = page_accepted(F.col("status"), F.col(body))
    ok = responses.where(accepted)
    rejected = responses.where(~accepted).withColumn(
        "reason", F.when(F.col("status").isNull() | (F.col("status") != 200), "status")
        .otherwise("empty_body"))
    if on_error == "fail":
        first = rejected.select("status", "reason").first()
        if first is not None:
            raise RejectedResponses(f"a response was rejected: {first.reason} {first.status}")
    elif on_error != "quarantine":
        raise ValueError(f"on_error must be 'fail' or 'quarantine', not {on_error!r}")
    return ok, rejected
