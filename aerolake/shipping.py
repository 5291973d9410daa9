"""Make a Python package importable on executors (for pandas UDFs and mapInPandas)."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: dict[tuple[str, str], str] = {}


def ship_package(spark: SparkSession, package_dir: str) -> None:
    """Zip a package folder once per application and add it with addPyFile."""
    sc = spark.sparkContext
    key = (sc.applicationId, os.path.abspath(package_dir))
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(package_dir))
    name = os.path.basename(os.path.abspath(package_dir))
    target = os.path.join(tempfile.mkdtemp(prefix="aerolake-pyfiles-"), f"{name}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(os.path.join(root, name)):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(target)
    _SHIPPED[key] = target


def ship_aerolake(spark: SparkSession) -> None:
    ship_package(spark, os.path.dirname(os.path.abspath(__file__)))
