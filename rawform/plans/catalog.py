"""Product catalog: listing pages to product links, product pages to ads attributes.

The shop's page layout (container classes, the shop origin, URL shape and colour
keywords) is a parameter, :class:`CatalogLayout`; its defaults describe the current
shop. Every page is read by one pass of the HTML reader, and everything after that
runs as native Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rawform.functions.html import Mention, Selector, select_elements
from rawform.functions.text import clean_text, ustrip, url_piece
from rawform.operators.sequence import previous_in_sequence, sequence_within
from rawform.sources.responses import accepted_pages


@dataclass(frozen=True)
class CatalogLayout:
    # Class attributes (exact strings) of the containers on product and listing pages.
    price_box: str = "pd-price current refurb"
    overview: str = "pd-overview main"
    specs_panel: str = "pd-specs panel"
    spec_title: str = "spec-title"
    grid: str = "catalog-grid tiles"
    # Links in the grid are paths; the shop origin is prepended to them.
    origin: str = "https://shop.example.com"
    # The product code is this piece of the URL split on '/', counting from 0.
    product_id_piece: int = 5
    # Ordered colour rules: (keyword in the lower-cased URL, colour); first match wins.
    color_rules: tuple[tuple[str, str], ...] = (("space-gray", "space-gray"), ("silver", "silver"))
    color_default: str = "N/A"
    # The price is the n-th span (0-based) of the price box.
    price_span: int = 1

    def price_selector(self) -> Selector:
        return Selector("price", "div", self.price_box, tag="span")

    def overview_selector(self) -> Selector:
        return Selector("overview", "div", self.overview, tag="p")

    def release_and_screen_selector(self) -> Selector:
        """The overview's paragraphs that :func:`release_text` and :func:`screen_text` choose."""
        mentions = (Mention("released"), Mention("-[iI][nN][cC][hH]", not_prefix="http"))
        return replace(self.overview_selector(), mentions=mentions)

    def spec_title_selector(self) -> Selector:
        return Selector("spec_titles", "div", self.specs_panel, class_token=self.spec_title)

    def specs_selector(self) -> Selector:
        return Selector("specs", "div", self.specs_panel, class_token=self.spec_title,
                        sibling_tag="div")

    def grid_selector(self) -> Selector:
        return Selector("links", "div", self.grid, tag="a", attribute="href")


DEFAULT_LAYOUT = CatalogLayout()
ORDER_LANDED = ["load_date", "fetched_at", "fetch_id"]


# ---------------------------------------------------------------- URL attributes


def product_id(url: Column, layout: CatalogLayout = DEFAULT_LAYOUT) -> Column:
    """Lower-cased product code read from the URL path; NULL for URLs too short."""
    return F.lower(url_piece(url, layout.product_id_piece))


def color_of(url: Column, layout: CatalogLayout = DEFAULT_LAYOUT) -> Column:
    """Colour by ordered keyword rules on the lower-cased URL; first rule wins."""
    lowered = F.lower(url)
    expr = None
    for keyword, color in layout.color_rules:
        cond = lowered.contains(keyword)
        expr = F.when(cond, color) if expr is None else expr.when(cond, color)
    return expr.otherwise(layout.color_default) if expr is not None else F.lit(layout.color_default)


def classify_color(fetches: DataFrame, layout: CatalogLayout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per distinct fetched URL with its colour."""
    urls = fetches.select("url").distinct()
    return urls.select("url", color_of(F.col("url"), layout).alias("color"))


def extract_product_id(fetches: DataFrame, layout: CatalogLayout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per distinct fetched URL with its product code."""
    urls = fetches.select("url").distinct()
    return urls.select("url", product_id(F.col("url"), layout).alias("id_num"))


# ---------------------------------------------------------------- page reading


def read_pages(pages: DataFrame, selectors, keep=("fetch_id",)) -> DataFrame:
    """Parse each page once, answering all ``selectors``; adds struct column ``doc``."""
    return pages.select(*keep, select_elements(F.col("html"), selectors).alias("doc"))


def select_html_elements(fetches: DataFrame, layout: CatalogLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per accepted page and selector, the unstripped texts of the matching elements
    in the selector's first container (NULL when there is no container)."""
    sels = (layout.price_selector(), layout.overview_selector(), layout.spec_title_selector())
    read = read_pages(accepted_pages(fetches), sels)
    pairs = F.array(
        *[F.struct(F.lit(s.name).alias("selector"), F.col("doc")[s.name].alias("texts"))
          for s in sels]
    )
    return read.select("fetch_id", F.inline(pairs))


def price_columns(spans: Column, layout: CatalogLayout = DEFAULT_LAYOUT) -> tuple[Column, Column]:
    """(price, problem) from the price box's span texts.

    The chosen span's text loses its newlines, is stripped, and loses '$' and ','; a
    decimal number is rounded to whole dollars, halves away from zero.
    """
    chosen = F.get(spans, layout.price_span)
    text = F.replace(
        F.replace(ustrip(F.replace(chosen, F.lit("\n"), F.lit(""))), F.lit("$"), F.lit("")),
        F.lit(","),
        F.lit(""),
    )
    numeric = text.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$")
    rounded = F.round(text.try_cast("decimal(38,18)"), 0).try_cast("int")
    price = F.when(numeric, rounded)
    problem = (
        F.when(spans.isNull(), "no_price_box")
        .when(F.size(spans) <= layout.price_span, "price_span_missing")
        .when(price.isNull(), "bad_price")
    )
    return F.when(problem.isNull(), price), problem


def overview_problem(paragraphs: Column) -> Column:
    return F.when(paragraphs.isNull(), "no_overview").when(F.size(paragraphs) == 0, "no_paragraphs")


def release_text(paragraphs: Column) -> Column:
    """First paragraph containing 'released' (case-sensitive), cleaned; '' if none."""
    match = F.get(F.filter(paragraphs, lambda p: p.contains("released")), 0)
    return F.when(overview_problem(paragraphs).isNull(), F.coalesce(clean_text(match), F.lit("")))


def screen_text(paragraphs: Column) -> Column:
    """First paragraph mentioning '-inch' (any case) whose raw text does not start with
    'http', cleaned; '' if none."""
    match = F.get(
        F.filter(paragraphs, lambda p: F.lower(p).contains("-inch") & ~p.startswith("http")), 0
    )
    return F.when(overview_problem(paragraphs).isNull(), F.coalesce(clean_text(match), F.lit("")))


def extract_price(fetches: DataFrame, layout: CatalogLayout = DEFAULT_LAYOUT) -> DataFrame:
    read = read_pages(accepted_pages(fetches), (layout.price_selector(),))
    price, problem = price_columns(F.col("doc.price"), layout)
    return read.select("fetch_id", price.alias("price"), problem.alias("problem"))


def extract_release_text(fetches: DataFrame, layout: CatalogLayout = DEFAULT_LAYOUT) -> DataFrame:
    read = read_pages(accepted_pages(fetches), (layout.release_and_screen_selector(),))
    ps = F.col("doc.overview")
    return read.select(
        "fetch_id", release_text(ps).alias("release_text"), overview_problem(ps).alias("problem")
    )


def extract_screen_text(fetches: DataFrame, layout: CatalogLayout = DEFAULT_LAYOUT) -> DataFrame:
    read = read_pages(accepted_pages(fetches), (layout.release_and_screen_selector(),))
    ps = F.col("doc.overview")
    return read.select(
        "fetch_id", screen_text(ps).alias("screen_text"), overview_problem(ps).alias("problem")
    )


def spec_rows(df: DataFrame, pairs: str, keep) -> DataFrame:
    """Heading walk pairs to ``(heading, position, item)`` rows: keys and items stripped
    and lower-cased; equal headings merge, positions counting within the merged
    heading in document order.

    The pairs are sorted by (heading, document index), so each merged heading is one
    run of the sorted array and an item's position is its distance from the run's
    first element (found with ``array_position``), all without leaving the JVM. The
    sorted array and its headings are separate columns so each is computed once.
    """
    indexed = F.transform(
        F.col(pairs),
        lambda p, i: F.struct(
            F.lower(ustrip(p["heading"])).alias("heading"), i.alias("idx"),
            F.lower(ustrip(p["item"])).alias("item"),
        ),
    )
    ordered = df.select(*keep, F.array_sort(indexed).alias("_ordered"))
    with_heads = ordered.select(
        *keep, "_ordered", F.transform("_ordered", lambda r: r["heading"]).alias("_heads"))
    rows = F.transform(
        "_ordered",
        lambda r, j: F.struct(
            r["heading"].alias("heading"),
            (j - F.array_position(F.col("_heads"), r["heading"]) + 1).cast("int").alias("position"),
            r["item"].alias("item"),
        ),
    )
    return with_heads.select(*keep, F.inline(rows))


def extract_specs(
    fetches: DataFrame, layout: CatalogLayout = DEFAULT_LAYOUT, keep=("fetch_id",)
) -> DataFrame:
    """One row per specification item: ``fetch_id, heading, position, item``."""
    read = read_pages(accepted_pages(fetches), (layout.specs_selector(),), keep=keep)
    return spec_rows(read.select(*keep, F.col("doc.specs").alias("_pairs")), "_pairs", list(keep))


def spec_value_inventory(fetches: DataFrame, layout: CatalogLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per (heading, item): distinct URLs showing it and rows mentioning it."""
    rows = extract_specs(fetches, layout, keep=("fetch_id", "url"))
    return rows.groupBy("heading", "item").agg(
        F.count_distinct("url").alias("urls"), F.count("*").alias("mentions")
    )


# ---------------------------------------------------------------- ads rows


def parse_ads(fetches: DataFrame, layout: CatalogLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Every accepted page with its ads attributes and the first reason it cannot
    become an ads row (NULL when it can). One parse per page."""
    keep = ("fetch_id", "load_date", "fetched_at", "url")
    read = read_pages(
        accepted_pages(fetches), (layout.price_selector(), layout.release_and_screen_selector()), keep
    )
    price, price_problem = price_columns(F.col("doc.price"), layout)
    ps = F.col("doc.overview")
    id_num = product_id(F.col("url"), layout)
    reason = F.coalesce(
        F.when(id_num.isNull(), "short_url"), price_problem, overview_problem(ps)
    )
    return read.select(
        *keep,
        id_num.alias("id_num"),
        price.alias("price"),
        release_text(ps).alias("date"),
        screen_text(ps).alias("screen"),
        color_of(F.col("url"), layout).alias("color"),
        reason.alias("reason"),
    )


ADS_COLUMNS = ["fetch_id", "load_date", "fetched_at", "url", "id_num", "price", "date", "screen",
               "color"]


def build_ads(fetches: DataFrame, layout: CatalogLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Accepted pages parsed into ads attributes; rejected pages are left out."""
    return parse_ads(fetches, layout).where(F.col("reason").isNull()).select(*ADS_COLUMNS)


def ads_rejects(fetches: DataFrame, layout: CatalogLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Accepted pages that cannot become ads rows, with the first failing check."""
    return parse_ads(fetches, layout).where(F.col("reason").isNotNull()).select(
        "fetch_id", "url", "reason"
    )


def ads_load_report(
    fetches: DataFrame, ad_records: DataFrame, layout: CatalogLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """One-row account of an ads load over ``fetches`` against the ads table.

    Pages are first counted per (id_num, price, accepted) so a product seen on many
    pages becomes one row before it meets the ads table's keys.
    """
    parsed = parse_ads(fetches, layout).select(
        "id_num", "price", F.col("reason").isNull().alias("_ok")
    )
    per_key = parsed.groupBy("id_num", "price", "_ok").agg(F.count("*").alias("_rows"))
    present = ad_records.select("id_num", "price").distinct().withColumn("_present", F.lit(True))
    flagged = per_key.join(present, ["id_num", "price"], "left")
    totals = flagged.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("pages"),
        F.coalesce(F.sum(F.when(~F.col("_ok"), F.col("_rows"))), F.lit(0)).alias("rejected"),
        F.count_if(F.col("_ok")).alias("distinct_keys"),
        F.count_if(F.col("_ok") & F.col("_present").isNotNull()).alias("already_present"),
    )
    return totals.select(
        F.col("pages").cast("bigint").alias("pages"),
        F.col("rejected").cast("bigint").alias("rejected"),
        (F.col("pages") - F.col("rejected")).cast("bigint").alias("observations"),
        "distinct_keys",
        "already_present",
        (F.col("distinct_keys") - F.col("already_present")).alias("inserted"),
        (F.col("pages") - F.col("rejected") - F.col("distinct_keys")).cast("bigint").alias("repeats"),
    )


def latest_price_per_url(fetches: DataFrame, layout: CatalogLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Each URL's price from its latest parsed page by (fetched_at, fetch_id)."""
    ads = build_ads(fetches, layout)
    latest = F.max_by(
        F.struct("id_num", "price", "fetched_at", "fetch_id"), F.struct("fetched_at", "fetch_id")
    )
    return ads.groupBy("url").agg(latest.alias("w")).select(
        "url", "w.id_num", "w.price", "w.fetched_at", "w.fetch_id"
    )


def product_price_history(
    fetches: DataFrame, layout: CatalogLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Runs of unchanged price per product code over time; a price returning after a
    different one starts a new run.

    Gaps and islands: a row's position among all rows of its product minus its
    position among the rows of its product at the same price is constant within a
    run. Both positions come from the skew-safe sequence operator, since one watched
    product may hold a large share of all pages.
    """
    # Saved once: sampling the ranges below would parse every page a second time.
    ads = build_ads(fetches, layout).select("id_num", "price", "fetched_at", "fetch_id").checkpoint()
    order = ["fetched_at", "fetch_id"]
    numbered = sequence_within(ads, ["id_num"], order, "_all")
    numbered = sequence_within(numbered, ["id_num", "price"], order, "_same")
    runs = numbered.groupBy("id_num", "price", (F.col("_all") - F.col("_same")).alias("_island")).agg(
        F.min("_all").alias("_start"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count("*").alias("observations"),
    )
    ranked = sequence_within(runs, ["id_num"], ["_start"], "run")
    return ranked.select(
        "id_num", F.col("run").cast("int"), "price", "first_seen", "last_seen", "observations"
    )


def price_changes(fetches: DataFrame, layout: CatalogLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Every price change per product code: the run that starts at the change, when it
    was first seen, and the old and new whole-dollar prices. Consecutive runs meet
    through an equi-join on (id_num, run), whose key is unique per run."""
    runs = product_price_history(fetches, layout)
    before = runs.select("id_num", (F.col("run") + 1).alias("run"), F.col("price").alias("old_price"))
    return runs.join(before, ["id_num", "run"]).select(
        "id_num", "run", F.col("first_seen").alias("changed_at"), "old_price",
        F.col("price").alias("new_price"), (F.col("price") - F.col("old_price")).alias("change"))


def changed_page_snapshots(fetches: DataFrame) -> DataFrame:
    """Accepted pages whose HTML differs from the previous accepted page of the same
    URL (by fetched_at, fetch_id); each URL's first page is always kept.

    Bodies are compared by SHA-256 digest and length, so only 40 bytes per page travel
    through the shuffle instead of the page.
    """
    pages = accepted_pages(fetches).select(
        "fetch_id", "url", "fetched_at", F.sha2(F.col("html"), 256).alias("_digest"),
        F.length("html").alias("_len"),
    ).checkpoint()
    linked = previous_in_sequence(
        pages, ["url"], ["fetched_at", "fetch_id"], ["fetch_id", "_digest", "_len"]
    )
    changed = (
        F.col("previous_fetch_id").isNull()
        | (F.col("_digest") != F.col("previous__digest"))
        | (F.col("_len") != F.col("previous__len"))
    )
    return linked.where(changed).select("fetch_id", "url", "fetched_at", "previous_fetch_id")


# ---------------------------------------------------------------- crawl health


def late_landed_fetches(fetches: DataFrame) -> DataFrame:
    """Fetches that landed on a later day than their UTC fetch day."""
    days = F.date_diff(F.col("load_date"), F.to_date(F.col("fetched_at")))
    return fetches.where(days > 0).select(
        "fetch_id", "url", "fetched_at", "load_date", days.cast("int").alias("days_late")
    )


def fetch_status_summary(fetches: DataFrame) -> DataFrame:
    """Per landing day and status: fetches, distinct URLs and rows without a body."""
    return fetches.groupBy("load_date", "status").agg(
        F.count("*").alias("fetches"),
        F.count_distinct("url").alias("distinct_urls"),
        F.count_if(F.col("html").isNull()).alias("null_html"),
    )


def duplicate_page_fetches(fetches: DataFrame) -> DataFrame:
    """Groups of two or more fetches equal in url, load_date, status and body (NULL
    bodies equal), as retries leave them. Bodies are grouped by digest and length."""
    digest = F.when(F.col("html").isNotNull(), F.struct(F.sha2("html", 256), F.length("html")))
    grouped = fetches.groupBy("url", "load_date", "status", digest.alias("_body")).agg(
        F.count("*").alias("copies"),
        F.min_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("first_fetch_id"),
        F.array_sort(F.collect_list("fetch_id")).alias("fetch_ids"),
    )
    return grouped.where(F.col("copies") > 1).select(
        "url", "load_date", "status", "copies", "first_fetch_id", "fetch_ids"
    )


def approx_distinct_urls_per_day(fetches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct successfully fetched URLs per landing day."""
    return (
        fetches.where(F.col("status") == 200)
        .groupBy("load_date")
        .agg(F.approx_count_distinct("url", rsd).cast("double").alias("approx_urls"))
    )


def approx_price_percentiles(
    fetches: DataFrame, layout: CatalogLayout = DEFAULT_LAYOUT, accuracy: int = 1000
) -> DataFrame:
    """Per product code: exact observation count and approximate median and 90th
    percentile of its parsed prices (Greenwald-Khanna sketches, merged per key)."""
    ads = build_ads(fetches, layout)
    return ads.groupBy("id_num").agg(
        F.count("*").alias("observations"),
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("_p"),
    ).select(
        "id_num", "observations", F.col("_p")[0].cast("int").alias("p50"),
        F.col("_p")[1].cast("int").alias("p90"),
    )


# ---------------------------------------------------------------- listing pages


def normalise_link(href: Column, layout: CatalogLayout = DEFAULT_LAYOUT) -> Column:
    """Cut at the first '?' and prepend the shop origin by plain concatenation."""
    return F.concat(F.lit(layout.origin), F.substring_index(href, "?", 1))


def listing_links(listings: DataFrame, layout: CatalogLayout = DEFAULT_LAYOUT,
                  keep=("listing_id", "load_date")) -> DataFrame:
    """Per listing row, the hrefs of the grid's links (NULL when no grid or no body)."""
    read = read_pages(listings, (layout.grid_selector(),), keep)
    return read.select(*keep, F.col("doc.links").alias("hrefs"))


def discover_links_dated(listings: DataFrame, layout: CatalogLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Distinct product links in the grids, each with the first day it was listed."""
    links = listing_links(listings, layout)
    return (
        links.select("load_date", F.explode("hrefs").alias("href"))
        .select(normalise_link(F.col("href"), layout).alias("url"), "load_date")
        .groupBy("url")
        .agg(F.min("load_date").alias("first_listed"))
    )


def discover_product_links(listings: DataFrame, layout: CatalogLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Distinct product links found in the listing pages' grids."""
    return discover_links_dated(listings, layout).select("url")


def new_product_urls(
    listings: DataFrame, fetches: DataFrame, layout: CatalogLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Listed links never requested by the crawl, with the day each was first listed."""
    requested = fetches.select("url").distinct()
    return discover_links_dated(listings, layout).join(requested, "url", "left_anti")


def crawl_coverage(listings: DataFrame, fetches: DataFrame,
                   layout: CatalogLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per listing day: distinct product links listed, and how many of them were
    fetched successfully (status 200 with a body) on that UTC day, only on a later
    day, or never on or after it.

    Fetches are first reduced to distinct (url, fetch day), so a URL fetched many
    times a day is one row per day; each listed (url, day) then finds the next fetch
    day of its URL through a window over those few rows.
    """
    listed = (
        listing_links(listings, layout)
        .select("load_date", F.explode("hrefs").alias("href"))
        .select(normalise_link(F.col("href"), layout).alias("url"), F.col("load_date").alias("day"))
        .distinct()
        .withColumn("_listed", F.lit(True))
    )
    fetched = (
        accepted_pages(fetches)
        .select("url", F.to_date("fetched_at").alias("day"))
        .distinct()
        .withColumn("_listed", F.lit(False))
    )
    both = listed.unionByName(fetched)
    # A listing day sorts before fetches of the same day, so they count as that day.
    ahead = Window.partitionBy("url").orderBy("day", F.col("_listed").desc()).rowsBetween(
        0, Window.unboundedFollowing)
    nxt = both.withColumn("_next_fetch", F.min(F.when(~F.col("_listed"), F.col("day"))).over(ahead))
    per_link = nxt.where(F.col("_listed"))
    return per_link.groupBy(F.col("day").alias("listing_day")).agg(
        F.count("*").alias("listed_links"),
        F.count_if(F.col("_next_fetch") == F.col("day")).alias("fetched_same_day"),
        F.count_if(F.col("_next_fetch") > F.col("day")).alias("fetched_later"),
        F.count_if(F.col("_next_fetch").isNull()).alias("never_fetched"),
    )


def listing_link_counts(listings: DataFrame, layout: CatalogLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per listing fetch: grid links (repeats counted) and distinct product URLs; rows
    without a body or a grid give 0 and 0."""
    links = listing_links(listings, layout)
    urls = F.array_distinct(F.transform("hrefs", lambda h: normalise_link(h, layout)))
    return links.select(
        "listing_id",
        "load_date",
        F.when(F.col("hrefs").isNull(), 0).otherwise(F.size("hrefs")).cast("bigint").alias("grid_links"),
        F.when(F.col("hrefs").isNull(), 0).otherwise(F.size(urls)).cast("bigint").alias("distinct_urls"),
    )
