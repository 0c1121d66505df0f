"""Distribute the library to executors for jobs that run Python code inside tasks."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from playstats.locations import Location
from playstats.scratch import create_temp_dir

_PACKAGE_DIR = Path(__file__).parent
_ARCHIVE_NAME = "playstats-tasks.zip"
# Jobs may start concurrently, and Spark rejects a second file with the same name.
_SHIPPING_LOCK = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the library's modules to all current and future executors, once per application.

    Does nothing if the library was loaded from an archive, since `--py-files` has already distributed it.
    """
    sc = spark.sparkContext
    with _SHIPPING_LOCK:
        if _PACKAGE_DIR.is_dir() and not any(
            path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
        ):
            sc.addPyFile(_store_archive(spark).uri())


def _store_archive(spark: SparkSession) -> Location:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
    target = Location(spark, create_temp_dir(spark, "library")) / _ARCHIVE_NAME
    target.write_bytes(buffer.getvalue())
    return target
