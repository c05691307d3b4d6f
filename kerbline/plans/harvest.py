"""Ingest timetable files from a crawl of operator sites into bronze."""

from pyspark.sql import DataFrame

from kerbline.plans.steps import Counts, report
from kerbline.sources.lake import Bronze
from kerbline.transit import sites


def store_timetable_files(
    site_pages: DataFrame, site_files: DataFrame, bronze: Bronze
) -> Counts:
    """Overwrite the stored files with the crawl's successful downloads, one per site and name."""
    written_count = bronze.timetable_files.overwrite(
        sites.timetable_files(site_pages, site_files)
    )
    return report("harvest", {bronze.timetable_files.name: written_count})
