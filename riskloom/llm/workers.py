"""Running this package's Python code inside Spark tasks."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Send this library's modules to the executors, once per application.

    Tasks then import them as modules, so what a module caches lives as long as the
    Python worker, and executors started later fetch the same archive.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    root = Path(__file__).resolve().parents[1]
    archive = Path(tempfile.mkdtemp(prefix="riskloom-modules-")) / "riskloom_modules.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for module in sorted(root.rglob("*.py")):
            out.write(module, module.relative_to(root.parent))
    context.addPyFile(str(archive))
    _shipped.add(context.applicationId)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` with this library available to the tasks."""
    ship_library(df.sparkSession)
    return df.mapInArrow(function, schema)
