"""Make the library importable on executors where it is not installed."""

import threading
import zipfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext, SparkFiles
from pyspark.sql import SparkSession

import kerbline

_SHIP_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the library source to the executors once per SparkContext.

    Does nothing if the library was imported from a zip, since the executors already have it.
    """
    with _SHIP_LOCK:
        _ship(spark.sparkContext)


@cache
def _ship(sc: SparkContext) -> None:
    package_dir = Path(kerbline.__file__).parent
    if package_dir.is_dir():
        archive = Path(SparkFiles.getRootDirectory(), "outgoing", "kerbline-source.zip")
        archive.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source in sorted(package_dir.rglob("*.py")):
                zip_file.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        sc.addPyFile(str(archive))
