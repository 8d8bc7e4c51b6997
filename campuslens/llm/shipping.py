"""Getting this package to the Python workers of a running session."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

PACKAGE = Path(__file__).resolve().parents[1]


def ship_package(spark: SparkSession) -> None:
    """Sends the package's source to the session's workers, once for each application.

    Operators with Python code import it there.  Sessions started with ``--py-files`` or a
    shared ``PYTHONPATH`` have it already; notebooks and plain sessions don't.
    """
    context = spark.sparkContext
    if any(str(f).rpartition("/")[2] == f"{PACKAGE.name}.zip" for f in context._python_includes):
        return
    folder = tempfile.mkdtemp(prefix=f"{PACKAGE.name}-")
    context.addPyFile(shutil.make_archive(f"{folder}/{PACKAGE.name}", "zip", PACKAGE.parent,
                                          PACKAGE.name))
