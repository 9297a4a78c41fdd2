"""The HTML reader on small pages made up for the tests."""

import time

from pyspark.sql import functions as F

from rawform.functions.html import Selector, read_page, select_elements
from rawform.plans import catalog
from rawform.plans.catalog import CatalogLayout

# A product page in the shop's layout, with short class names (made up for the test).
GOLDEN_PAGE = """<html><head><script>if (x) { document.write('<p>not text</p>') }</script>
<style>.price span { color: red }</style></head><body>
<div class="price now"><span>Now</span><span> $1,298.50 </span></div>
<div class="overview">
  <p>Released soon</p>
  <p>http://cdn.example.com/13-inch.png</p>
  <p>First released May 2019</p>
  <p>13.3-INCH <b>display</b></p>
</div>
<div class="specs">
  <h4 class="title">Memory</h4><div>8GB</div><div>Soldered</div>
  <h4 class="title">Empty</h4><p>stop</p><div>ignored</div>
  <h4 class="title">MEMORY</h4><div>LPDDR3</div>
</div>
</body></html>"""

GOLDEN_URL = "https://shop.example.com/shop/product/AB12C/laptop-Space-Gray-silver"

SHORT = CatalogLayout(price_box="price now", overview="overview", specs_panel="specs",
                      spec_title="title")


def test_class_string_must_match_exactly():
    html = '<div class="now price"><span>a</span><span>b</span></div>'
    assert read_page(html, (Selector("p", "div", "price now", tag="span"),)) == {"p": None}


def test_paragraphs_nest_until_an_end_tag_closes_them():
    html = '<div class="c"><p>a<p>b</p></div>'
    out = read_page(html, (Selector("p", "div", "c", tag="p"),))
    assert out["p"] == ["ab", "b"]


def test_stray_end_tags_are_ignored_and_void_elements_hold_nothing():
    html = '<div class="c"></span><p>a<br>b</p><img src=x><p>c</p></div>'
    out = read_page(html, (Selector("p", "div", "c", tag="p"),))
    assert out["p"] == ["ab", "c"]


def test_text_skips_comments_scripts_styles_and_decodes_entities():
    html = ('<div class="c"><p>a<!-- hidden --><script>var s = "</p>";</script>'
            '<style>p{}</style>&amp;&nbsp;&#36;</p></div>')
    out = read_page(html, (Selector("p", "div", "c", tag="p"),))
    assert out["p"] == ["a&\xa0$"]


def test_first_container_only_and_empty_container():
    html = '<div class="c"></div><div class="c"><p>late</p></div>'
    assert read_page(html, (Selector("p", "div", "c", tag="p"),)) == {"p": []}


def test_mentions_choose_the_same_paragraphs_as_a_search_through_all():
    paragraphs = ["First", "http://x 5-inch", "5-Inch <b>rele", "ased</b>", "was released, 6-inch", "released"]
    page = "<div class='o'>" + "".join(f"<p>{p}</p>" for p in paragraphs) + "</div><p>released</p>"
    layout = CatalogLayout(overview="o")
    for html in (page, page.replace("</p>", ""), page.replace("First", ""), "<div class='o'></div>", "<p>released"):
        every = read_page(html, (layout.overview_selector(),))["overview"]
        few = read_page(html, (layout.release_and_screen_selector(),))["overview"]
        assert (every is None) == (few is None) and bool(every) == bool(few)
        for wanted in (lambda t: "released" in t, lambda t: "-inch" in t.lower() and t[:4] != "http"):
            assert next(filter(wanted, few or []), None) == next(filter(wanted, every or []), None)


def test_unclosed_paragraphs_take_time_in_proportion_to_the_page():
    def seconds(paragraphs: int) -> float:
        page = "<div class='o'>" + "<p>some text</b>" * paragraphs + "<p>released"
        start = time.process_time()
        read_page(page, (CatalogLayout(overview="o").release_and_screen_selector(),))
        return time.process_time() - start

    few = min(seconds(5_000) for _ in range(3))
    assert seconds(50_000) < 40 * few  # a quadratic reader takes 100 times as long


def test_heading_walk_merges_and_stops_at_other_elements():
    out = read_page(GOLDEN_PAGE, (SHORT.specs_selector(),))
    assert out["specs"] == [
        {"heading": "Memory", "item": "8GB"},
        {"heading": "Memory", "item": "Soldered"},
        {"heading": "MEMORY", "item": "LPDDR3"},
    ]


def test_golden_page_attributes(spark):
    pages = spark.createDataFrame(
        [(1, "2026-09-01", "2026-09-01 10:00:00", GOLDEN_URL, 200, GOLDEN_PAGE)],
        "fetch_id bigint, load_date string, fetched_at string, url string, status int, html string",
    ).select("fetch_id", F.to_date("load_date").alias("load_date"),
             F.to_timestamp("fetched_at").alias("fetched_at"), "url", "status", "html")
    row = catalog.build_ads(pages, SHORT).first()
    assert row.id_num == "ab12c"
    assert row.price == 1299
    assert row.date == "first released may 2019"
    assert row.screen == "13.3-inch display"
    assert row.color == "space-gray"
    specs = catalog.extract_specs(pages, SHORT).orderBy("heading", "position").collect()
    assert [(r.heading, r.position, r.item) for r in specs] == [
        ("memory", 0, "8gb"), ("memory", 1, "soldered"), ("memory", 2, "lpddr3")]


def test_grid_links(spark):
    # A listing page made up for the test: repeated links, a fragment, a link
    # without href and one outside the grid.
    html = ('<nav><a href="/outside">x</a></nav><div class="catalog-grid tiles">'
            '<a href="/p/1?a=1">1</a><a href="/p/1?a=2">1 again</a><a href="/p/1#x">frag</a>'
            '<a name="nohref">none</a><a href="https://shop.example.com/p/2?q">abs</a></div>')
    listings = spark.createDataFrame(
        [(1, "2026-09-01", html), (2, "2026-09-02", None), (3, "2026-09-03", "<p>no grid</p>")],
        "listing_id bigint, load_date string, html string",
    ).withColumn("load_date", F.to_date("load_date"))
    urls = sorted(r.url for r in catalog.discover_product_links(listings).collect())
    origin = "https://shop.example.com"
    assert urls == [origin + "/p/1", origin + "/p/1#x", origin + "https://shop.example.com/p/2"]
    counts = {r.listing_id: (r.grid_links, r.distinct_urls)
              for r in catalog.listing_link_counts(listings).collect()}
    assert counts == {1: (4, 3), 2: (0, 0), 3: (0, 0)}


def test_one_python_evaluation_per_page(spark):
    pages = spark.createDataFrame([(1, GOLDEN_URL, 200, GOLDEN_PAGE)],
                                  "fetch_id bigint, url string, status int, html string")
    pages = pages.withColumn("load_date", F.current_date()).withColumn(
        "fetched_at", F.current_timestamp())
    plan = catalog.parse_ads(pages, SHORT)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_select_elements_in_spark_matches_python(spark):
    sels = (SHORT.price_selector(), SHORT.overview_selector())
    df = spark.createDataFrame([(GOLDEN_PAGE,), (None,)], "html string")
    rows = df.select(select_elements(F.col("html"), sels).alias("d")).collect()
    assert rows[0].d.price == ["Now", " $1,298.50 "]
    assert rows[1].d.price is None
