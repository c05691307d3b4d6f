"""Queries that extract links and timetable files from crawled web pages."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.plans import harvest
from kerbline.queries.dataset import Dataset, create_empty_lake
from kerbline.sources.inputs import read_input
from kerbline.transit import sites


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all links from the raw pages, flagging the first occurrence of each target."""
    return sites.links_with_first_seen(read_input(spark, data_dir, "pages"))


def route_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's route page links in order of first appearance on its listing pages."""
    return sites.route_links(read_input(spark, data_dir, "site_pages"))


def pdf_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract PDF download links from route pages, with their absolute URL and file name."""
    return sites.pdf_links(read_input(spark, data_dir, "site_pages")).drop("route_url")


def harvest_timetable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each site's timetable files by name and return their metadata and size in bytes."""
    data = Dataset(spark, data_dir)
    bronze = create_empty_lake(spark).bronze
    harvest.store_timetable_files(data["site_pages"], data["site_files"], bronze)
    stored_files = bronze.timetable_files.read()
    return stored_files.selectExpr(
        "* EXCEPT (file_bytes)", "bigint(length(file_bytes)) AS size_bytes"
    )
