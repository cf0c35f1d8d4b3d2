"""Distribute this package to executors so that their Python workers can import it."""

from io import BytesIO
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

from pyspark.sql import SparkSession

from rainroute.runtime import files
from rainroute.runtime.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-sources.zip"
_shipping_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package sources and distribute them through the shared scratch folder, once per application.

    If the package was imported from an archive, it came from ``--py-files`` and the executors already have it.
    """
    with _shipping_lock:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            return
        buffer = BytesIO()
        with ZipFile(buffer, "w") as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        archive_path = files.qualify_path(
            spark, f"{new_scratch_path(spark, 'package')}/{_ARCHIVE_NAME}"
        )
        files.write_bytes(spark, archive_path, buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path)
