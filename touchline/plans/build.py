"""The daily full build, and jobs that extend stored features and history.

``daily_full_build`` stages the raw tables, writes the eight unified tables and the
attribution mart, each checked against its declared schema, and runs the declared data tests
on what it wrote.  All of it is one release: readers see the previous build until the
last table and the test report are complete.  Later steps read the written
copies, which cuts lineage and lets their scans prune columns.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import date_lit, ts_lit
from touchline.operators import features, history
from touchline.plans import suite
from touchline.plans.model import DEFAULT_RUN_DATE, DEFAULT_RUN_TS, Model
from touchline.schemas import PERSON_FEATURES
from touchline.sources.sinks import (
    Release,
    append_batch,
    enforce_contract,
    guard_schema_change,
    read_batches,
    read_release,
    read_table,
    write_table,
)

UNIFIED_TABLES = [
    "unified_accounts",
    "unified_persons",
    "unified_opportunities",
    "unified_campaigns",
    "unified_channels",
    "daily_ad_spend",
    "stage_transitions",
    "unified_touchpoints",
]


def read_build(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A table of the newest complete build at ``out``."""
    found = read_release(spark, out, name)
    if found is None:
        raise FileNotFoundError(f"no complete build under {out}")
    return found[0]


class BuildModel(Model):
    """A model that publishes into one release at ``out``."""

    publishes = True

    def __init__(self, spark: SparkSession, root: str, out: str, **kw):
        super().__init__(spark, root, **kw)
        self.__dict__["_release"] = Release(spark, out)

    def commit(self) -> None:
        self._release.commit()


def daily_full_build(
    spark: SparkSession,
    root: str,
    out: str,
    run_ts: _dt.datetime = DEFAULT_RUN_TS,
    run_tests: bool = True,
) -> tuple[DataFrame, DataFrame | None]:
    """Rebuild everything from the raw tables under ``root`` into ``out``.

    Returns the attribution mart as written and, when ``run_tests``, the test
    report over the published tables (also written as ``quality_report``).
    Failing tests are reported, not raised, so one bad source row does not
    block the whole build.  Every row carries ``loaded_at = run_ts``.
    """
    m = BuildModel(spark, root, out, run_ts=run_ts)
    for name in UNIFIED_TABLES:
        getattr(m, name)
    mart, report = m.linear_attribution, None
    if run_tests:
        report = m._release.write("quality_report", suite.declared_report(m))
    m.commit()
    return mart, report


def person_features_incremental(
    spark: SparkSession,
    store: str,
    persons: DataFrame,
    touches: DataFrame,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    run_ts: _dt.datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Extend the feature table at ``store`` with the weekly dates after its maximum; return the whole table.

    The stored minimum ``as_of_date`` stays the anchor of the spine.  Only
    the new dates are computed, with all earlier history folded into the
    first of them, and added as one batch that counts when it is complete.
    So a run that stops part-way leaves the table as it was, and the next
    one computes the same dates again.  No stored row is ever rewritten.  An
    absent or empty store means a full build; one that cannot be read, or
    whose columns differ from the batch, stops the run.
    """
    stored = read_batches(spark, store)
    if stored is not None:
        guard_schema_change(stored.schema, PERSON_FEATURES)
        bounds = features.incremental_bounds(stored, date_lit(run_date))
    else:
        bounds = features.spine_bounds(touches, date_lit(run_date))
    bounds = bounds.where(F.col("k_lo") <= F.col("k_hi"))
    if not bounds.isEmpty():
        batch = enforce_contract(features.person_features(touches, persons, bounds, ts_lit(run_ts)), PERSON_FEATURES)
        append_batch(batch, store, "as_of_date", ["as_of_date", "person_id"], in_order=True)
        stored = read_batches(spark, store)
    if stored is None:
        return spark.createDataFrame([], PERSON_FEATURES)
    return stored.select(*PERSON_FEATURES.fieldNames())


def snapshot_person_history(spark: SparkSession, store: str, current: DataFrame, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Bring the person history at ``store`` up to date with ``current`` and return it.

    The new history is a new version of the table. Readers see it when it is completely written, and the one before
    it until then.
    """
    try:
        stored = read_table(spark, store)
    except FileNotFoundError:
        stored = history.empty_history(spark)
    write_table(history.snapshot_scd2(stored, current, ts_lit(run_ts)), store)
    return read_table(spark, store)


__all__ = ["BuildModel", "UNIFIED_TABLES", "daily_full_build", "person_features_incremental", "read_build", "snapshot_person_history"]
