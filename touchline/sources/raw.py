"""Scans of the landed raw exports, each checked against its declared schema."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.schemas import RAW, RAW_VERSIONS
from touchline.sources.sinks import ContractError, contract_problems

RAW_TABLES = tuple(RAW)


def _check(table: str, actual: T.StructType, declared: T.StructType) -> None:
    problems = contract_problems(actual, declared)
    if problems:
        raise ContractError(f"raw table {table} does not match its declared schema: {problems}")


def _kinds_of_files(spark: SparkSession, files: list[str]) -> list[str]:
    """One file of each distinct schema. Tasks read the footers; only schemas that differ come back."""

    def footers(batches):
        import pyarrow as pa
        from pyarrow import fs, parquet

        found = {}
        for batch in batches:
            for file in batch.column(0).to_pylist():
                storage, path = fs.FileSystem.from_uri(file)
                with storage.open_input_file(path) as opened:
                    schema = parquet.read_schema(opened)
                found.setdefault(schema.to_string(show_field_metadata=False, show_schema_metadata=False), file)
        yield pa.RecordBatch.from_pydict({"schema": pa.array(found, pa.string()), "file": pa.array(found.values(), pa.string())})

    listed = spark.createDataFrame([(f,) for f in files], "file string")
    return [r.file for r in listed.mapInArrow(footers, "schema string, file string").groupBy("schema").agg(F.min("file").alias("file")).collect()]


def _readable_in_tasks(file: str) -> bool:
    """Whether Arrow knows the kind of storage; some, such as viewfs, only the JVM reads."""
    try:
        arrow_fs.FileSystem.from_uri(file)
    except (pa.ArrowInvalid, OSError):
        return False
    return True


def read_source(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Scan one landed Parquet table and fail on a missing, extra or mistyped column.

    The schema of every file is compared with the declared one before anything is
    read, so nothing is coerced or silently filled with NULLs.  The scan stays
    lazy: Catalyst still prunes columns and pushes filters into it.
    """
    declared = (RAW | RAW_VERSIONS)[table]
    df = spark.read.parquet(path)
    _check(table, df.schema, declared)
    files = df.inputFiles()
    if len(files) > 1:
        # Spark takes one file's schema for all and fills what another lacks with NULLs, so look at each footer.
        with ThreadPoolExecutor(32) as pool:
            kinds = _kinds_of_files(spark, files) if _readable_in_tasks(files[0]) else files
            for schema in pool.map(lambda file: spark.read.parquet(unquote(file)).schema, kinds):
                _check(table, schema, declared)
    return df.select(*declared.fieldNames())


def read_csv_source(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Load a headered CSV export with the declared schema; malformed rows fail the read.

    Empty fields become NULL.  The header must name the declared columns in order.
    """
    declared = RAW[table]
    return (
        spark.read.schema(declared)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .csv(path)
    )


def load_raw_tables(spark: SparkSession, root: str, tables=RAW_TABLES) -> dict[str, DataFrame]:
    """All raw tables found as ``<root>/<table>.parquet``, schema-checked."""
    return {t: read_source(spark, f"{root}/{t}.parquet", t) for t in tables}


def raw_row_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """One row per raw table with the number of rows as landed.

    Counting a Parquet scan reads only row-group metadata, so this costs one
    light job however large the tables are.
    """
    parts = [
        df.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint")
        )
        for name, df in raw.items()
    ]
    return reduce(DataFrame.unionByName, parts)
