"""Distribute this package to Spark's Python workers."""

import uuid
from functools import lru_cache
from pathlib import Path
from zipfile import ZipFile

from pyspark import SparkFiles
from pyspark.sql import SparkSession

import backboard


@lru_cache(maxsize=1)
def ship_library(spark: SparkSession) -> None:
    """Zip and distribute the package once per session, so that executors do not need it installed.

    The archive is written under the SparkFiles root, which Spark also serves to replacement
    executors. In the shared directory it could expire while the application is still running.
    """
    package_dir = Path(backboard.__file__).parent
    zip_path = Path(
        SparkFiles.getRootDirectory(), "library", f"backboard-{uuid.uuid4().hex}.zip"
    )
    zip_path.parent.mkdir(exist_ok=True)
    with ZipFile(zip_path, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    spark.sparkContext.addPyFile(str(zip_path))
