"""Make the package importable in Python tasks without installing it on the executors."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from playmart.sources import filesystem, scratch

_shipped_contexts = WeakSet()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to the executors, once per application."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).parent
        zip_buffer = io.BytesIO()
        # If the package is not a directory, it was submitted as an archive and the executors already have it.
        if package_dir.is_dir():
            with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
                for source in package_dir.rglob("*.py"):
                    archive.writestr(
                        source.relative_to(package_dir.parent).as_posix(),
                        source.read_bytes(),
                    )
            zip_path = f"{scratch.new_app_scratch_path(spark, 'code')}/{package_dir.name}-code.zip"
            filesystem.write_bytes(spark, zip_path, zip_buffer.getvalue())
            spark.sparkContext.addPyFile(filesystem.qualify_path(spark, zip_path))
        _shipped_contexts.add(spark.sparkContext)
