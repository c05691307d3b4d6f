"""Extract published timetables from operator site crawls (list page -> route page -> PDF)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    posexplode,
    regexp_extract,
    row_number,
    struct,
    transform,
)

from kerbline.functions import html, urls
from kerbline.functions.columns import evaluate_once
from kerbline.operators.sequences import first_per_key, last_per_key
from kerbline.sources.scratch import materialize

# URL patterns that identify list pages and route pages on operator sites.
LIST_PAGE_URL = r"^https?://[^/]*/category/transport/page/(\d{1,9})/\z"
ROUTE_PAGE_MARKER = "/ruta-nr-"


def extract_links(pages: DataFrame) -> DataFrame:
    """Explode ``html`` to one row per link: 1-based ``position``, ``href`` and ``is_download``."""
    tags = transform(html.anchor_tags(col("html")), html.attributes)
    links = transform(
        tags,
        lambda tag: struct(
            html.attribute_value(tag, "href").alias("href"),
            html.attribute_value(tag, "download").isNotNull().alias("is_download"),
        ),
    )
    links_with_href = F.filter(links, lambda link: link["href"].isNotNull())
    page_columns = pages.drop("html").columns
    return pages.select(
        *page_columns, posexplode(links_with_href).alias("index", "link")
    ).select(
        *page_columns,
        expr("index + 1 AS position"),
        evaluate_once(html.unescape_html(col("link.href"))).alias("href"),
        "link.is_download",
    )


def links_with_first_seen(pages: DataFrame) -> DataFrame:
    """Return all links, with ``is_first`` flagging the first occurrence of each ``href``.

    The flags are joined back on page and position rather than ``href`` to avoid skew when every
    page links to the same target.
    """
    links = materialize(
        extract_links(pages.select("page_id", "html")).drop("is_download")
    )
    link_key = ["page_id", "position"]
    first_seen = first_per_key(links, ["href"], link_key).selectExpr(
        *link_key, "true AS is_first"
    )
    return links.join(first_seen, link_key, "left").fillna(False, ["is_first"])


def _get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest successful fetch of each URL, with its ``site``."""
    successful = fetches.filter("http_status = 200 AND html IS NOT NULL")
    latest = last_per_key(successful, ["url"], ["fetched_at", "page_id"])
    return latest.select("page_id", "url", urls.site_root("url").alias("site"), "html")


def _route_mentions(site_pages: DataFrame) -> DataFrame:
    """Count ``mentions`` per site and route link, with the first ``list_page, url, position``."""
    list_pages = _get_latest_fetches(
        site_pages.filter(col("url").rlike(LIST_PAGE_URL))
    ).withColumn("list_page", regexp_extract("url", LIST_PAGE_URL, 1).try_cast("int"))
    return (
        extract_links(list_pages)
        .filter(col("href").contains(ROUTE_PAGE_MARKER))
        .groupBy("site", "href")
        .agg(
            expr("min(struct(list_page, url, position)) AS debut"),
            count("*").alias("mentions"),
        )
        .selectExpr("site", "href", "mentions", "debut.*")
    )


def route_links(site_pages: DataFrame) -> DataFrame:
    """Return each site's distinct route links, ranked by first occurrence on its list pages.

    Links are ranked within each page and offset by the link count of earlier pages, so no single
    task has to sort all the links of a large site.
    """
    links = _route_mentions(site_pages)
    page_key = ["site", "list_page", "url"]
    prior_pages_window = (
        Window.partitionBy("site")
        .orderBy("list_page", "url")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    page_offsets = (
        links.groupBy(*page_key)
        .count()
        .withColumn("before", F.sum("count").over(prior_pages_window))
    )
    return (
        links.join(page_offsets, page_key)
        .withColumn(
            "on_page",
            row_number().over(Window.partitionBy(*page_key).orderBy("position")),
        )
        .selectExpr(
            "site",
            "href",
            "list_page",
            "int(nvl(before, 0) + on_page) AS link_rank",
            "mentions",
        )
    )


def pdf_links(site_pages: DataFrame) -> DataFrame:
    """Extract PDF download links from route pages, with absolute ``file_url`` and ``file_name``."""
    route_pages = _get_latest_fetches(
        site_pages.filter(col("url").contains(ROUTE_PAGE_MARKER))
    )
    return (
        extract_links(route_pages.filter("site IS NOT NULL"))
        .filter(r"is_download AND href RLIKE r'(?i)\.pdf'")
        .select(
            "page_id",
            col("url").alias("route_url"),
            "position",
            "href",
            evaluate_once(urls.resolve("site", "href")).alias("file_url"),
            urls.file_name("href").alias("file_name"),
        )
    )


def timetable_files(site_pages: DataFrame, site_files: DataFrame) -> DataFrame:
    """Deduplicate downloads by site and file name, keeping the last one in link order.

    Deduplication carries only file IDs; the file contents are joined in last.
    """
    routes = _route_mentions(site_pages).select(
        "site",
        struct("list_page", "url", "position").alias("listed_at"),
        evaluate_once(urls.resolve("site", "href")).alias("route_url"),
    )
    successful = site_files.filter("http_status = 200 AND file_bytes IS NOT NULL")
    latest_downloads = successful.groupBy(expr("url AS file_url")).agg(
        expr("max(struct(fetched_at, file_id)).file_id AS file_id")
    )
    candidates = routes.join(pdf_links(site_pages), "route_url").join(
        latest_downloads, "file_url"
    )
    return (
        last_per_key(candidates, ["site", "file_name"], ["listed_at", "position"])
        .join(successful.select("file_id", "file_bytes"), "file_id")
        .select("site", "file_name", "route_url", "file_url", "file_id", "file_bytes")
    )
