"""Helpers for running this package's Python code on Spark executors."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock

import pyarrow.fs
from pyspark.sql import SparkSession

from wardhouse.sources.files import HadoopPath
from wardhouse.sources.scratch import get_application_folder

_PACKAGE_DIR = Path(__file__).parent
_distributed_app_ids: set[str] = set()
_distribution_lock = Lock()


def distribute_package(spark: SparkSession) -> None:
    """Make the package importable on all executors, including those added later.

    Does nothing if the package was imported from an archive, as ``--py-files`` already shipped it.
    """
    app_id = spark.sparkContext.applicationId
    with _distribution_lock:
        if app_id in _distributed_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
            for module_path in _PACKAGE_DIR.rglob("*.py"):
                zip_file.writestr(
                    str(module_path.relative_to(_PACKAGE_DIR.parent)),
                    module_path.read_bytes(),
                )
        archive_path = HadoopPath(
            spark, f"{get_application_folder(spark)}/wardhouse-{app_id}.zip"
        )
        archive_path.write_new(buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path.uri())
        _distributed_app_ids.add(app_id)


def resolve_task_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a `HadoopPath.uri` to a PyArrow filesystem and path for use inside a task."""
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
