"""Files and tables that the jobs keep in the cluster's shared folder."""

from __future__ import annotations

import atexit
import functools
import shutil
import tempfile
from pathlib import Path

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

import touchline
from touchline.sources.sinks import scratch_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df``, written once as Parquet in the shared folder and read back.

    It cuts the lineage: a lost executor costs at most the tasks after this table, and several
    later steps read it without running the steps before it again.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@functools.cache
def _sent(application: str, context) -> None:
    package, folder = Path(touchline.__file__).parent, tempfile.TemporaryDirectory()
    atexit.register(folder.cleanup)  # the driver serves the file as long as it runs
    context.addPyFile(shutil.make_archive(f"{folder.name}/{package.name}-code", "zip", package.parent, package.name))


def send_code(spark: SparkSession) -> None:
    """Give this package to the session's workers, once, so that tasks can import it wherever it is installed."""
    _sent(spark.sparkContext.applicationId, spark.sparkContext)


@functools.lru_cache(maxsize=64)
def _filesystem(scheme_and_host: str):
    return arrow_fs.FileSystem.from_uri(scheme_and_host + "/")[0]


def open_path(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it. Works in tasks, without a JVM."""
    uri = uri if "://" in uri else uri.replace("file:", "", 1)
    if "://" not in uri:
        return arrow_fs.LocalFileSystem(), uri
    scheme, rest = uri.split("://", 1)
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + rest.lstrip("/")
    host, _, path = rest.partition("/")
    if scheme in ("s3", "s3a", "s3n", "gs"):
        return _filesystem(f"{'gs' if scheme == 'gs' else 's3'}://{host}"), f"{host}/{path}"
    return _filesystem(f"{scheme}://{host}"), f"/{path}"
