"""Queries added beyond the original jobs, checked against brute-force versions."""

import collections

from pyspark.sql import functions as F

from conftest import data_dir
from rawform.plans import catalog
from rawform.sources.tables import landed


def test_crawl_coverage_matches_brute_force(spark):
    folder = data_dir("sf0.01")
    listings = landed(spark, folder, "listing_fetches")
    fetches = landed(spark, folder, "page_fetches")
    links = catalog.listing_links(listings).select(
        "load_date", F.explode("hrefs").alias("href")).collect()
    listed = {(catalog.DEFAULT_LAYOUT.origin + r.href.split("?", 1)[0], r.load_date) for r in links}
    fetch_days = collections.defaultdict(set)
    for r in fetches.where("status = 200 and html is not null").select(
            "url", F.to_date("fetched_at").alias("d")).collect():
        fetch_days[r.url].add(r.d)
    want = collections.defaultdict(lambda: [0, 0, 0, 0])
    for url, day in listed:
        later = [d for d in fetch_days[url] if d >= day]
        row = want[day]
        row[0] += 1
        if not later:
            row[3] += 1
        elif min(later) == day:
            row[1] += 1
        else:
            row[2] += 1
    got = {r.listing_day: [r.listed_links, r.fetched_same_day, r.fetched_later, r.never_fetched]
           for r in catalog.crawl_coverage(listings, fetches).collect()}
    assert got == dict(want)


def test_price_changes_follow_the_runs(spark):
    fetches = landed(spark, data_dir("sf0.01"), "page_fetches")
    runs = collections.defaultdict(dict)
    for r in catalog.product_price_history(fetches).collect():
        runs[r.id_num][r.run] = r
    want = sorted((k, n, r.first_seen, rs[n - 1].price, r.price)
                  for k, rs in runs.items() for n, r in rs.items() if n > 1)
    got = sorted((r.id_num, r.run, r.changed_at, r.old_price, r.new_price)
                 for r in catalog.price_changes(fetches).collect())
    assert got == want and all(r[3] != r[4] for r in got)
