"""Test link extraction and harvesting against a sequential crawler using Python's HTML parser."""

import re
from collections import Counter
from html.parser import HTMLParser
from urllib.parse import unquote, urljoin

import pyarrow.parquet as pq
import pytest

from kerbline.plans.harvest import store_timetable_files
from kerbline.queries import sites
from kerbline.queries.dataset import Dataset
from tests.building import at, write_inputs

# The sites, malformed HTML and files are synthetic test data.
BASE_URL = "https://buses.example"
LIST_PAGE_HTML = """<A class=x HREF = '/ruta-nr-2/'>2<a href=/ruta-nr-1/ >1<a href="/RUTA-NR-3/">
    <!-- <a href="/ruta-nr-4/"> --><script>"<a href='/ruta-nr-5/'>"</script>
    <style>a::after { content: "<a href=/ruta-nr-6/>" }</style><a data-href="/ruta-nr-7/">
    <abbr href="/ruta-nr-8/"><img alt="<a href=/ruta-nr-9/>"><a href="/ruta-nr-2/"><a href>
    <a title="a > b" href="/gone" href="/ruta-nr-10/?a=1&amp;amp;b=&#x219;&#65;"><a href="">"""
ROUTE_PAGE_HTML = """<a href="/plain.pdf"><a download href="../f/Orar%20{n}+.PDF"><a name="top">
    <a DOWNLOAD="x" href="/f/{n}/orar.pdf"><a download href="/f/map.png">
    <a data-download href="/x.pdf"><a download href="//cdn.example/%zz%C8.pdf?v=1/2">"""
FETCHES = [
    (
        f"{BASE_URL}/category/transport/page/10/",
        "08:00",
        200,
        '<a href="/ruta-nr-0/">' + LIST_PAGE_HTML,
    ),
    (
        f"{BASE_URL}/category/transport/page/2/",
        "07:00",
        200,
        '<a href="/ruta-nr-old/">',
    ),
    (f"{BASE_URL}/category/transport/page/2/", "08:00", 200, LIST_PAGE_HTML),
    (
        f"{BASE_URL}/category/transport/page/2/",
        "09:00",
        500,
        '<a href="/ruta-nr-error/">',
    ),
    (
        f"{BASE_URL}/category/transport/page/3",
        "08:00",
        200,
        '<a href="/ruta-nr-no-slash/">',
    ),
    (
        f"{BASE_URL}/ruta-nr-1/",
        "08:00",
        200,
        "<p>" * 200_000 + ROUTE_PAGE_HTML.format(n=1),
    ),
    (f"{BASE_URL}/ruta-nr-2/", "08:00", 200, ROUTE_PAGE_HTML.format(n=2)),
    (f"{BASE_URL}/ruta-nr-2/", "09:00", 200, None),
    (f"{BASE_URL}/ruta-nr-0/", "08:00", 200, ROUTE_PAGE_HTML.format(n=0)),
    ("ftp://buses.example/ruta-nr-1/", "08:00", 200, ROUTE_PAGE_HTML.format(n=1)),
]
DOWNLOADS = [
    (f"{BASE_URL}/f/2/orar.pdf", "08:00", 200, b"second route"),
    (f"{BASE_URL}/f/1/orar.pdf", "08:00", 200, b"old"),
    (f"{BASE_URL}/f/1/orar.pdf", "09:00", 200, bytes(range(256))),
    (f"{BASE_URL}/f/0/orar.pdf", "09:00", 404, b"not found"),
    (f"{BASE_URL}/f/Orar%201+.PDF", "08:00", 200, b""),
    (f"{BASE_URL}/f/Orar%202+.PDF", "08:00", 200, None),
]


class AnchorParser(HTMLParser):
    def __init__(self, html: str | None):
        super().__init__()
        self.found: list[tuple[int, str, bool]] = []
        self.feed(html or "")

    def handle_starttag(self, tag, attrs):
        attributes = dict(attrs)
        if tag == "a" and "href" in attributes:
            self.found.append(
                (
                    len(self.found) + 1,
                    attributes["href"] or "",
                    "download" in attributes,
                )
            )


class SequentialCrawler:
    """Reference crawler that processes one page at a time."""

    def __init__(self, data_dir: str):
        self.pages = self._latest(f"{data_dir}/site_pages.parquet", "page_id", "html")
        self.files = self._latest(
            f"{data_dir}/site_files.parquet", "file_id", "file_bytes"
        )

    @staticmethod
    def _latest(path: str, id_col: str, content_col: str) -> dict[str, dict]:
        rows = sorted(
            pq.read_table(path).to_pylist(), key=lambda r: (r["fetched_at"], r[id_col])
        )
        return {
            r["url"]: r
            for r in rows
            if r["http_status"] == 200 and r[content_col] is not None
        }

    def route_links(self) -> list[tuple]:
        pattern = re.compile(r"(https?://[^/]*)/category/transport/page/(\d{1,9})/")
        list_pages = sorted(
            (m[1], int(m[2]), m[0]) for m in map(pattern.fullmatch, self.pages) if m
        )
        pages_by_link: dict[tuple[str, str], list[int]] = {}
        for site, page_number, url in list_pages:
            for _, href, _ in AnchorParser(self.pages[url]["html"]).found:
                if "/ruta-nr-" in href:
                    pages_by_link.setdefault((site, href), []).append(page_number)
        ranks, links = Counter(), []
        for (site, href), page_numbers in pages_by_link.items():
            ranks[site] += 1
            links.append((site, href, page_numbers[0], ranks[site], len(page_numbers)))
        return links

    def pdf_links(self, url: str) -> list[tuple]:
        site_match = re.match(r"https?://[^/]*", url)
        page = self.pages.get(url)
        if not (site_match and page and "/ruta-nr-" in url):
            return []
        return [
            (
                page["page_id"],
                position,
                href,
                urljoin(site_match[0], href),
                unquote(href.rpartition("/")[2]),
            )
            for position, href, is_download in AnchorParser(page["html"]).found
            if is_download and ".pdf" in href.lower()
        ]

    def saved_files(self) -> list[tuple]:
        downloads = {}
        for site, href, *_ in self.route_links():
            route_url = urljoin(site, href)
            for *_, file_url, filename in self.pdf_links(route_url):
                if file := self.files.get(file_url):
                    downloads[site, filename] = (
                        route_url,
                        file_url,
                        file["file_id"],
                        file["file_bytes"],
                    )
        return sorted((*key, *details) for key, details in downloads.items())


@pytest.fixture(scope="module", params=["sloppy", "ordinary"])
def crawl_dir(request, spark, tmp_path_factory, medium_dir) -> str:
    if request.param == "ordinary":
        return medium_dir
    fetches, downloads = (
        [
            (row_id, url, at(time), *rest)
            for row_id, (url, time, *rest) in enumerate(rows)
        ]
        for rows in (FETCHES, DOWNLOADS)
    )
    pages = [(page_id, url, html) for page_id, url, _, _, html in fetches]
    tables = {"site_pages": fetches, "site_files": downloads, "pages": pages}
    return write_inputs(tmp_path_factory.mktemp("crawl"), tables)


def test_page_links(spark, crawl_dir):
    expected, seen = [], set()
    for page in (
        pq.read_table(f"{crawl_dir}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        for position, href, _ in AnchorParser(page["html"]).found:
            expected.append((page["page_id"], position, href, href not in seen))
            seen.add(href)
    assert sorted(sites.page_links(spark, crawl_dir).collect()) == expected != []


def test_route_page_links(spark, crawl_dir):
    expected = sorted(SequentialCrawler(crawl_dir).route_links())
    assert sorted(sites.route_page_links(spark, crawl_dir).collect()) == expected != []


def test_pdf_links(spark, crawl_dir):
    crawler = SequentialCrawler(crawl_dir)
    expected = sorted(link for url in crawler.pages for link in crawler.pdf_links(url))
    assert sorted(sites.pdf_links(spark, crawl_dir).collect()) == expected != []


def test_harvest_stores_last_download_per_filename(spark, lake, crawl_dir):
    dataset = Dataset(spark, crawl_dir)
    expected = SequentialCrawler(crawl_dir).saved_files()
    for _ in range(2):
        store_timetable_files(dataset["site_pages"], dataset["site_files"], lake.bronze)
    assert sorted(lake.bronze.timetable_files.read().collect()) == expected != []
    expected_with_sizes = [(*details, len(content)) for *details, content in expected]
    assert (
        sorted(sites.harvest_timetable_files(spark, crawl_dir).collect())
        == expected_with_sizes
    )
