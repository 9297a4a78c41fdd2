"""The daily shop crawl against plain Python, and live against an in-process shop."""

import datetime as dt
from collections import defaultdict

import pytest

import support
from conftest import data_dir
from rawform import runs
from rawform.plans import catalog
from rawform.plans.catalog_crawl import FailedRun, crawl_shop
from rawform.sources.tables import landed
from test_crawl import Server


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_recorded_runs_equal_plain_python(spark, name):
    folder = data_dir(name)
    read = catalog.listing_links(
        landed(spark, folder, "listing_fetches"), keep=("listing_id", "fetched_at", "url", "status"))
    listings, pages = defaultdict(list), defaultdict(list)
    for r in read.collect():
        key = r.fetched_at.date(), r.url
        listings[key].append((r.hrefs is not None, r.fetched_at, r.listing_id, r.status, r.hrefs))
    for fetch_id, at, url, status, ok in support.duck_connection(folder).execute(
        "SELECT fetch_id, fetched_at AT TIME ZONE 'UTC', url, status, "
        "coalesce(status = 200 AND html IS NOT NULL, false) FROM page_fetches"
    ).fetchall():
        pages[at.date(), url].append((ok, at, fetch_id, status))
    expected, wanted = set(), set()
    for (day, url), answers in listings.items():
        ok, _, answer, status, hrefs = max(answers, key=lambda a: a[:3])
        expected.add((day, "listing", url, answer, status, ok))
        wanted |= {(day, "https://shop.example.com" + h.partition("?")[0]) for h in hrefs or []}
    for key in wanted:
        ok, _, answer, status = max(pages.get(key, [(False, None, None, None)]), key=lambda a: a[:3])
        expected.add((key[0], "product", key[1], answer, status, ok))
    failed = {row[0] for row in expected if not row[5]}
    found = [tuple(r) for r in runs.catalog_crawl_job(spark, folder).collect()]
    assert len(found) == len(expected)
    assert set(found) == {(*row, row[0] not in failed) for row in expected}


LISTING = "https://shop.example.com/laptops"
GRID = '<div class="catalog-grid tiles"><a href="/p/1?x=2">1</a><a href="/p/2">2</a><a href="/p/2#s">3</a></div>'


def test_a_failed_request_fails_the_run_and_a_second_call_completes_it(spark, tmp_path):
    (tmp_path / "asked").mkdir()
    product = "https://shop.example.com/p/"
    shop = Server({LISTING: GRID} | {product + p: f"page {p}" for p in ("1", "2", "2#s")},
                  tmp_path / "asked", down=[product + "2"])
    urls = spark.createDataFrame([(LISTING,)], "url string")
    root, day = str(tmp_path / "crawl"), dt.date(2026, 11, 1)
    with pytest.raises(FailedRun, match="1 requests failed on 2026-11-01"):
        crawl_shop(spark, shop, urls, root, day)
    assert sum(shop.requests().values()) == 4
    assert spark.read.parquet(f"{root}/snapshots").count() == 2
    shop.down = set()
    report = crawl_shop(spark, shop, urls, root, day).collect()
    assert dict(shop.requests()) == {product + "2": 1}
    assert all(r.run_succeeded for r in report) and len(report) == 4
    pages = spark.read.parquet(f"{root}/snapshots").select("url", "html").collect()
    assert sorted(map(tuple, pages)) == [(product + p, f"page {p}") for p in ("1", "2", "2#s")]
