"""Catalog extraction on pages built by the tests, including broken ones."""

import datetime as dt

import pytest

from rawform.plans import catalog
from rawform.sources.responses import accepted_pages, gate_page_fetches

BASE = "https://shop.example.com/shop/product/"

# Pages made up for the test, in the shop's layout; each exercises one rule.
OVERVIEW = '<div class="pd-overview main"><p>Released 2024</p><p>First released\nMay 2019</p></div>'


def page(price_box: str, overview: str = OVERVIEW) -> str:
    return f"<html><body>{price_box}{overview}</body></html>"


def box(*spans: str, classes: str = "pd-price current refurb") -> str:
    return f'<div class="{classes}">' + "".join(f"<span>{s}</span>" for s in spans) + "</div>"


CASES = [
    # fetch_id, url, status, html, expected (price, price problem, release, reason)
    (1, BASE + "A1/x-silver", 200, page(box("Now", "\n $1,298.50 \n")), (1299, None, "first releasedmay 2019", None)),
    (2, BASE + "A1/x", 200, page(box("Now", "$1,299.49")), (1299, None, "first releasedmay 2019", None)),
    (3, BASE + "A2/x", 200, page(box("Now", "&#36;2,000")), (2000, None, "first releasedmay 2019", None)),
    (4, BASE + "A3/x", 200, page(box("Now", "Call for price")), (None, "bad_price", "first releasedmay 2019", "bad_price")),
    (5, BASE + "A4/x", 200, page(box("Only")), (None, "price_span_missing", "first releasedmay 2019", "price_span_missing")),
    (6, BASE + "A5/x", 200, page(box("Now", "$10", classes="current pd-price refurb")), (None, "no_price_box", "first releasedmay 2019", "no_price_box")),
    (7, BASE + "A6/x", 200, page(box("Now", "$10"), overview=""), (10, None, None, "no_overview")),
    (8, BASE + "A7/x", 200, page(box("Now", "$10"), overview='<div class="pd-overview main">none</div>'), (10, None, None, "no_paragraphs")),
    (9, "https://shop.example.com/short", 200, page(box("Now", "$10")), (10, None, "first releasedmay 2019", "short_url")),
    (10, BASE + "A8/x", 200, page(box("Now", "-12.5")), (-13, None, "first releasedmay 2019", None)),
    (11, BASE + "A9/x", 404, "<html>not found</html>", None),
    (12, BASE + "A9/x", 200, None, None),
]


@pytest.fixture()
def fetches(spark):
    rows = [(c[0], dt.date(2026, 9, 1), dt.datetime(2026, 9, 1, 10, c[0]), c[1], c[2], c[3])
            for c in CASES]
    return spark.createDataFrame(
        rows, "fetch_id bigint, load_date date, fetched_at timestamp, url string, status int, html string")


def test_price_and_release(fetches):
    prices = {r.fetch_id: (r.price, r.problem) for r in catalog.extract_price(fetches).collect()}
    release = {r.fetch_id: r.release_text for r in catalog.extract_release_text(fetches).collect()}
    for fid, _, _, _, expected in CASES:
        if expected is None:
            assert fid not in prices
            continue
        assert prices[fid] == expected[:2], fid
        assert release[fid] == expected[2], fid


def test_rejects_give_the_first_failing_check_and_cover_the_accepted_pages(fetches):
    rejects = {r.fetch_id: r.reason for r in catalog.ads_rejects(fetches).collect()}
    ads = {r.fetch_id for r in catalog.build_ads(fetches).collect()}
    accepted = {r.fetch_id for r in accepted_pages(fetches).collect()}
    assert ads | set(rejects) == accepted and not ads & set(rejects)
    for fid, _, _, _, expected in CASES:
        if expected is not None and expected[3] is not None:
            assert rejects[fid] == expected[3]


def test_gate_counts_every_row_once(fetches):
    gated = {r.fetch_id: r.reason for r in gate_page_fetches(fetches).collect()}
    assert gated == {11: "status", 12: "empty_body"}
    assert len(gated) + accepted_pages(fetches).count() == fetches.count()


def test_screen_text_rules(spark):
    ov = ('<div class="pd-overview main"><p> http://x/13-inch</p><p>http://cdn/15-inch.png</p>'
          '<p>14‑inch screen</p><p>16-INCH\nDisplay</p></div>')
    df = spark.createDataFrame([(1, page(box("a", "1"), ov), 200)], "fetch_id bigint, html string, status int")
    row = catalog.extract_screen_text(df).first()
    # The prefix test runs before stripping, so a leading space keeps the first one.
    assert row.screen_text == "http://x/13-inch"
    ov2 = '<div class="pd-overview main"><p>http://cdn/15-inch.png</p><p>14‑inch</p><p>16-INCH\nDisplay</p></div>'
    df2 = spark.createDataFrame([(1, page(box("a", "1"), ov2), 200)], "fetch_id bigint, html string, status int")
    assert catalog.extract_screen_text(df2).first().screen_text == "16-inchdisplay"
    ov3 = '<div class="pd-overview main"><p>nothing</p></div>'
    df3 = spark.createDataFrame([(1, page(box("a", "1"), ov3), 200)], "fetch_id bigint, html string, status int")
    assert catalog.extract_screen_text(df3).first().screen_text == ""
    assert catalog.extract_release_text(df3).first().release_text == ""


def test_colour_and_product_code(spark):
    urls = spark.createDataFrame(
        [("https://s/shop/product/AB12C/x-SPACE-GRAY-silver",), ("https://s/shop/product/Q/y-Silver",),
         ("https://s/shop/product/Z/plain",), ("https://a/b",)], "url string")
    colors = {r.url: r.color for r in catalog.classify_color(urls).collect()}
    assert list(colors.values()).count("space-gray") == 1
    assert colors["https://s/shop/product/Q/y-Silver"] == "silver"
    assert colors["https://s/shop/product/Z/plain"] == "N/A"
    ids = {r.url: r.id_num for r in catalog.extract_product_id(urls).collect()}
    assert ids["https://s/shop/product/AB12C/x-SPACE-GRAY-silver"] == "ab12c"
    assert ids["https://a/b"] is None


def test_price_history_runs(spark):
    # One product at 1299, 1299, 1199, 1299: three runs; one other product.
    prices = [1299, 1299, 1199, 1299]
    rows = [(i, dt.date(2026, 9, 1 + i), dt.datetime(2026, 9, 1 + i, 12), BASE + "P1/x", 200,
             page(box("Now", f"${p}"))) for i, p in enumerate(prices)]
    rows.append((9, dt.date(2026, 9, 2), dt.datetime(2026, 9, 2, 12), BASE + "P2/x", 200, page(box("Now", "$5"))))
    df = spark.createDataFrame(rows, "fetch_id bigint, load_date date, fetched_at timestamp, url string, status int, html string")
    runs = sorted((r.id_num, r.run, r.price, r.observations) for r in catalog.product_price_history(df).collect())
    assert runs == [("p1", 1, 1299, 2), ("p1", 2, 1199, 1), ("p1", 3, 1299, 1), ("p2", 1, 5, 1)]
    latest = {r.url: r.price for r in catalog.latest_price_per_url(df).collect()}
    assert latest[BASE + "P1/x"] == 1299


def test_percentiles_are_observed_prices(spark):
    rows = [(i, dt.date(2026, 9, 1), dt.datetime(2026, 9, 1, 0, i), BASE + "P1/x", 200, page(box("Now", f"${100 + i}")))
            for i in range(10)]
    df = spark.createDataFrame(rows, "fetch_id bigint, load_date date, fetched_at timestamp, url string, status int, html string")
    row = catalog.approx_price_percentiles(df).first()
    assert row.observations == 10 and row.p50 == 104 and row.p90 == 108
