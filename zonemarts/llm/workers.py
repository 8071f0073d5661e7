"""Set up the executors' Python workers for the corpus operators."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from zonemarts.sources import files
from zonemarts.sources.scratch import get_application_folder

# Each core holds several off-heap copies of an Arrow batch, so Spark's 64 MB default is too large.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4m"

_shipped_to: set[str] = set()
_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable on workers and cap the Arrow batch size unless already set."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Distribute the zipped sources to executors via the shared folder, once per application.

    Skipped when running from an archive, which ``--py-files`` has already distributed.
    """
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_to or not package_dir.is_dir():
            return
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        fs, archive_path = files.resolve_hadoop_path(
            spark, f"{get_application_folder(spark)}/library-sources.zip"
        )
        stream = fs.create(archive_path)
        stream.write(buffer.getvalue())
        stream.close()
        sc.addPyFile(fs.makeQualified(archive_path).toUri().toString())
        _shipped_to.add(sc.applicationId)
