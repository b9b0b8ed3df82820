"""Publishing: schema contracts, full-refresh writes, clustered layout and upserts.

Full refreshes never replace a table in place.  Each run writes a new version
folder ``<path>/v=<token>`` and readers take the newest version that Spark
committed (it holds ``_SUCCESS``), so a failed run leaves the previous
version readable and a rerun simply adds an equal version.  Tables that must
change together, or in part, are written as a ``Release``.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions import col_of


_SESSION = uuid.uuid4().hex[:12]
_made: set[str] = set()


class ContractError(ValueError):
    """A table does not match its declared columns."""


def _type_name(t: T.DataType) -> str:
    return t.simpleString()


def contract_problems(actual: T.StructType, declared: T.StructType) -> list[tuple]:
    """Every missing, extra or mistyped column as (column, problem, expected, actual)."""
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    out = []
    for f in declared.fields:
        if f.name not in have:
            out.append((f.name, "missing", _type_name(f.dataType), None))
        elif have[f.name] != f.dataType:
            out.append((f.name, "type", _type_name(f.dataType), _type_name(have[f.name])))
    for f in actual.fields:
        if f.name not in want:
            out.append((f.name, "extra", None, _type_name(f.dataType)))
    return out


def enforce_contract(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Fail before writing when a column is missing, extra or of another type.

    Unlike ``DataFrame.to``, nothing is added, dropped or cast: a conforming
    frame is only put into the declared column order.
    """
    problems = contract_problems(df.schema, declared)
    if problems:
        raise ContractError(f"schema contract violated: {problems}")
    return df.select(*declared.fieldNames())


def guard_schema_change(stored: T.StructType, batch: T.StructType) -> None:
    """Refuse an incremental write whose columns differ from the stored table."""
    problems = contract_problems(batch, stored)
    if problems:
        raise ContractError(f"batch schema differs from the stored table: {problems}")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Make a model queryable by name without storing it."""
    df.createOrReplaceTempView(name)
    return df


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the session's shared checkpoint directory.

    ``spark.checkpoint.dir`` must name storage that the driver and all
    executors share; without it the call fails, since a local folder would
    leave each executor's part on its own disk.  All of a session's scratch lies in one
    folder, made here, which the file system deletes when the session's JVM ends.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    own = f"{root.rstrip('/')}/scratch-{spark.sparkContext.applicationId}-{_SESSION}"
    fs, p = _fs(spark, own)
    if own not in _made and fs.mkdirs(p):
        fs.deleteOnExit(p)
        _made.add(own)
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{own}/{label}-{stamp}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh scratch folder and read it back, which cuts its lineage."""
    path = scratch_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_clustered(df: DataFrame, keys: list[str], in_order: bool = False) -> DataFrame:
    """Co-locate rows by key: range-partition on the keys, then sort inside each file.

    Range boundaries come from sampling, so a hot key value spreads over
    neighbouring partitions instead of one; Parquet min/max statistics on the
    sorted keys then let later scans skip row groups.  With ``in_order``, rows
    lie in ranges of the keys already and stay where they are.
    """
    return (df if in_order else df.repartitionByRange(*keys)).sortWithinPartitions(*keys)


def write_table(df: DataFrame, path: str, cluster_by: list[str] | None = None) -> str:
    """Full refresh of a table as a new committed version; returns its folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    target = f"{path.rstrip('/')}/v={stamp}-{uuid.uuid4().hex[:8]}"
    (write_clustered(df, cluster_by) if cluster_by else df).write.mode("errorifexists").parquet(target)
    return target


def _newest_version(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> str | None:
    fs, p = _fs(spark, path)
    versions = []
    if fs.exists(p):
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("v=") and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), marker)
            ):
                versions.append(name)
    return f"{path.rstrip('/')}/{max(versions)}" if versions else None


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed version of a table written by ``write_table``."""
    newest = _newest_version(spark, path)
    if newest is None:
        raise FileNotFoundError(f"no committed version under {path}")
    return spark.read.parquet(newest)


class Release:
    """Tables of one folder that change together: readers see all of them from ``commit`` on, and none before.

    A release is a version folder. Its marker, written last, says which folders hold each table, so a table can be
    replaced in part: partitions that a release doesn't write stay where an earlier one put them.
    """

    def __init__(self, spark: SparkSession, path: str):
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        self.spark, self.path, self.version = spark, path.rstrip("/"), f"v={stamp}-{uuid.uuid4().hex[:8]}"
        self.tables = _released(spark, path) or {}

    def write(self, name: str, df: DataFrame, cluster_by: list[str] | None = None, part_by: Column | str | None = None, parts: list[str] | None = None, in_order: bool = False) -> DataFrame:
        """Write a table and return it as written.

        With ``part_by`` it is stored by the values of that column or expression, and ``parts`` limits what it replaces to these values: rows
        of ``df`` take the place of theirs, also where there are none. ``in_order`` is for rows that lie in ranges of these columns already.
        """
        folder = f"{self.version}/{name}"
        if part_by is not None:
            # Rows of a part lie together, so each part gets few files.
            out = write_clustered(df.withColumn("_part", col_of(part_by).cast("string")), ["_part", *(cluster_by or [])], in_order)
            out.write.mode("errorifexists").partitionBy("_part").parquet(f"{self.path}/{folder}")
            fs, p = _fs(self.spark, f"{self.path}/{folder}")
            found = [x.getPath().getName() for x in fs.listStatus(p)]
            written = {unquote(x.partition("=")[2]): f"{folder}/{x}" for x in found if x.startswith("_part=")}
            stored = self.tables.get(name, {"parts": {}})["parts"] if parts is not None else {}
            written |= {k: v for k, v in stored.items() if k not in set(parts or ())}
        else:
            out = write_clustered(df, cluster_by, in_order) if cluster_by else df
            out.write.mode("errorifexists").parquet(f"{self.path}/{folder}")
            written = {"": folder}
        self.tables[name] = {"schema": df.schema.json(), "parts": written}
        return _read_parts(self.spark, self.path, self.tables[name])

    def commit(self) -> None:
        fs, marker = _fs(self.spark, f"{self.path}/{self.version}/{_MARKER}")
        _, draft = _fs(self.spark, f"{self.path}/{self.version}/.draft")
        out = fs.create(draft)
        out.write(json.dumps(self.tables).encode())
        out.close()
        if not fs.rename(draft, marker):
            raise OSError(f"can't complete the release {self.version}")


_MARKER = "_RELEASE"


def _released(spark: SparkSession, path: str) -> dict | None:
    """What the newest complete release says of its tables."""
    newest = _newest_version(spark, path, _MARKER)
    return newest and _marker(spark, newest)


def _marker(spark: SparkSession, version: str) -> dict:
    fs, marker = _fs(spark, f"{version}/{_MARKER}")
    stream = fs.open(marker)
    try:
        return json.loads(bytes(spark.sparkContext._jvm.org.apache.hadoop.io.IOUtils.readFullyToByteArray(stream)))
    finally:
        stream.close()


def _read_parts(spark: SparkSession, path: str, table: dict, parts: list[str] | None = None) -> DataFrame:
    folders = [f"{path.rstrip('/')}/{v}" for k, v in table["parts"].items() if parts is None or k in set(parts)]
    schema = T.StructType.fromJson(json.loads(table["schema"]))
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_release(spark: SparkSession, path: str, *names: str, parts: list[str] | None = None) -> list[DataFrame] | None:
    """The named tables of the newest complete release, or None where there is none yet; ``parts`` limits them to these partitions."""
    tables = _released(spark, path)
    return tables and [_read_parts(spark, path, tables[name], parts) for name in names]


def upsert_by_key(spark: SparkSession, path: str, batch: DataFrame, keys: list[str], part_by: str, cluster_by: list[str] | None = None) -> DataFrame:
    """Replace the rows of ``batch`` by key in the table at ``path``, and return the table.

    Stored rows whose key is in the batch go; all others stay as they are, with their load times. Only partitions (values of
    ``part_by``) that the batch has rows in are written again. A key belongs to one partition. All of them count from one marker on,
    so a run that stops leaves the table as it was. A table that isn't there yet is made of the batch.
    """
    stored = read_release(spark, path, "rows")
    touched = [r[0] for r in batch.select(F.coalesce(F.col(part_by).cast("string"), F.lit(_NO_VALUE))).distinct().collect()]
    if stored and not touched:
        return stored[0]
    if stored:
        guard_schema_change(stored[0].schema, batch.schema)
        old = read_release(spark, path, "rows", parts=touched)[0]
        batch = old.join(batch.select(*keys), keys, "left_anti").select(*batch.columns).unionByName(batch)
    release = Release(spark, path)
    out = release.write("rows", batch, cluster_by, part_by, touched)
    release.commit()
    return out


#: How Spark names the partition of rows without a value.
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def superseded_versions(spark: SparkSession, path: str, keep: int = 3) -> list[str]:
    """Version folders under ``path`` that neither the newest ``keep`` complete versions nor their partitions need.

    Nothing is deleted here: readers that started earlier may still use them. Hand the list to the storage's own clean-up, with a
    delay longer than any reader runs. Versions newer than the newest complete one belong to runs that may still be going on.
    """
    fs, p = _fs(spark, path)
    names = sorted(x.getPath().getName() for x in fs.listStatus(p)) if fs.exists(p) else []
    complete = [n for n in names if n.startswith("v=") and any(fs.exists(_fs(spark, f"{path}/{n}/{m}")[1]) for m in ("_SUCCESS", _MARKER))]
    needed = set(complete[-keep:])
    for n in complete[-keep:]:
        if fs.exists(_fs(spark, f"{path}/{n}/{_MARKER}")[1]):
            needed |= {part.partition("/")[0] for table in _marker(spark, f"{path}/{n}").values() for part in table["parts"].values()}
    return [f"{path.rstrip('/')}/{n}" for n in names if n.startswith("v=") and n not in needed and complete and n < complete[-1]]


def append_batch(df: DataFrame, path: str, partition_by: str, cluster_by: list[str], in_order: bool = False) -> None:
    """Add rows to a table of batches; they count all at once, when Spark has committed the batch, or not at all."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    target = f"{path.rstrip('/')}/batch={stamp}-{uuid.uuid4().hex[:8]}"
    write_clustered(df, cluster_by, in_order).write.mode("errorifexists").partitionBy(partition_by).parquet(target)


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """All committed batches of a table written by ``append_batch``; None if there are none with rows.

    A batch that a stopped run left behind has no ``_SUCCESS`` and is passed over. Failing to read what is
    there raises an error.
    """
    fs, p = _fs(spark, path)
    found = []
    for entry in fs.listStatus(p) if fs.exists(p) else []:
        names = [x.getPath().getName() for x in fs.listStatus(entry.getPath())] if entry.isDirectory() else []
        if entry.getPath().getName().startswith("batch=") and "_SUCCESS" in names and len(names) > 1:
            found.append(entry.getPath().toString())
    return spark.read.option("basePath", path).parquet(*found).drop("batch") if found else None


__all__ = [
    "ContractError",
    "Release",
    "append_batch",
    "contract_problems",
    "enforce_contract",
    "guard_schema_change",
    "materialize",
    "publish_view",
    "read_batches",
    "read_release",
    "read_table",
    "scratch_dir",
    "superseded_versions",
    "upsert_by_key",
    "write_clustered",
    "write_table",
]
