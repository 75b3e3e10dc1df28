"""Distribute the library to executors so Python tasks can import it without an installation."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tillflow.filesystem import TemporaryFolder
from tillflow.scratch import get_shared_folder

_PACKAGE = Path(__file__).parent
_SHIPPED_CONTEXTS: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_LOCK = threading.Lock()


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in sorted(_PACKAGE.rglob("*.py")):
            archive.write(source, source.relative_to(_PACKAGE.parent))
    return buffer.getvalue()


def ship_library(spark: SparkSession) -> None:
    """Ship the sources to executors once per SparkContext, unless loaded from `--py-files`."""
    sc = spark.sparkContext
    with _LOCK:
        if sc in _SHIPPED_CONTEXTS or not _PACKAGE.is_dir():
            return
        archive = (
            TemporaryFolder(spark, get_shared_folder(spark), "code")
            / "tillflow-sources.zip"
        )
        archive.create_bytes(_zip_sources())
        sc.addPyFile(archive.path)
        _SHIPPED_CONTEXTS.add(sc)
