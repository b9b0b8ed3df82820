"""Data-quality checks.  Each returns its violating rows, so an empty result passes.

Checks stay lazy DataFrames; only ``quality_report`` collapses a whole suite
into one small status table, for which it reads each table once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.sources.sinks import contract_problems


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def not_null_violations(tables: dict[str, DataFrame], pairs: list[tuple[str, str]]) -> DataFrame:
    """Rows with a NULL per (table, column); one aggregation per table covers all its columns."""
    by_table: dict[str, list[str]] = {}
    for t, c in pairs:
        by_table.setdefault(t, []).append(c)
    parts = []
    for t, cols in by_table.items():
        agg = tables[t].agg(
            *[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"_{i}") for i, c in enumerate(cols)]
        )
        stack = F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("failures"))
                    for i, c in enumerate(cols)
                ]
            )
        )
        parts.append(agg.select(F.lit(t).alias("table_name"), stack.alias("_p")).select(
            "table_name", "_p.column_name", "_p.failures"
        ))
    return _union(parts)


def unique_violations(tables: dict[str, DataFrame], pairs: list[tuple[str, str]]) -> DataFrame:
    """Non-NULL values held by two or more rows, compared exactly."""
    parts = []
    for t, c in pairs:
        parts.append(
            tables[t]
            .where(F.col(c).isNotNull())
            .groupBy(F.col(c).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "occurrences")
        )
    return _union(parts)


def unique_combination_violations(df: DataFrame, table_name: str, cols: list[str]) -> DataFrame:
    """Composite key values held by two or more rows; NULLs group together."""
    keys = [F.col(c).cast("string").alias(f"_k{i}") for i, c in enumerate(cols)]
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.array(*[F.col(f"_k{i}") for i in range(len(cols))]).alias("key_values"),
            "occurrences",
        )
    )


def accepted_value_violations(df: DataFrame, table_name: str, column: str, values: list[str]) -> DataFrame:
    """Distinct non-NULL values outside the accepted list, with their row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
        .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences")
    )


def relationship_violations(
    child: DataFrame,
    child_table: str,
    child_column: str,
    parent: DataFrame,
    parent_key: str,
    where: Column | None = None,
) -> DataFrame:
    """Distinct non-NULL child values with no equal parent key (an anti join)."""
    c = child if where is None else child.where(where)
    keys = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    counted = (
        c.where(F.col(child_column).isNotNull())
        .groupBy(F.col(child_column).alias("value"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
    )
    return counted.join(keys, counted["value"] == keys["_pk"], "left_anti").select(
        F.lit(child_table).alias("child_table"),
        F.lit(child_column).alias("child_column"),
        F.col("value").cast("string").alias("value"),
        "occurrences",
    )


def attribution_weight_check(attribution: DataFrame, tol: float = 0.01) -> DataFrame:
    """Opportunity and model pairs whose weights miss 1 by more than ``tol``."""
    return (
        attribution.groupBy("opportunity_id", "attribution_model")
        .agg(F.sum("attribution_weight").cast("double").alias("total_weight"))
        .where(F.col("total_weight").isNull() | (F.abs(F.col("total_weight") - F.lit(1.0)) > F.lit(tol)))
    )


def feature_leakage_check(features: DataFrame, touches: DataFrame) -> DataFrame:
    """Recompute three features from strictly earlier touches and report disagreements.

    The recomputation is independent of the feature plan: per person, feature
    dates and per-day touch counts are merged into one timeline, and running
    sums read at each date (and at 30 days before it) give the counts.  On a
    given day the probes sort before the touches, so a touch at midnight of
    the as-of date is not seen.  Per person the timeline holds the active
    days plus two probes per feature row, however many touches there are.
    """
    days = touches.groupBy("person_id", F.to_date("touchpoint_at").alias("_d")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("touchpoint_type") == "form_submit").alias("_fs"),
        F.count_if(F.col("touchpoint_type") == "demo_request").alias("_dr"),
    )
    keys = features.select("person_id", "as_of_date")
    probes = keys.select("person_id", F.col("as_of_date").alias("_d"), F.col("as_of_date"), F.lit("at").alias("_probe")).unionByName(
        keys.select("person_id", F.date_sub("as_of_date", 30).alias("_d"), F.col("as_of_date"), F.lit("back").alias("_probe"))
    )
    timeline = probes.select(
        "person_id", "_d", "as_of_date", "_probe", F.lit(0).alias("_order"),
        F.lit(0).cast("bigint").alias("_n"), F.lit(0).cast("bigint").alias("_fs"), F.lit(0).cast("bigint").alias("_dr"),
    ).unionByName(
        days.select(
            "person_id", "_d", F.lit(None).cast("date").alias("as_of_date"), F.lit(None).cast("string").alias("_probe"),
            F.lit(1).alias("_order"), F.col("_n").cast("bigint"), F.col("_fs").cast("bigint"), F.col("_dr").cast("bigint"),
        )
    )
    w = Window.partitionBy("person_id").orderBy("_d", "_order").rowsBetween(Window.unboundedPreceding, 0)
    running = timeline.select(
        "person_id", "as_of_date", "_probe",
        F.sum("_n").over(w).alias("_cn"), F.sum("_fs").over(w).alias("_cfs"), F.sum("_dr").over(w).alias("_cdr"),
    ).where(F.col("_probe").isNotNull())
    at = running.where(F.col("_probe") == "at").select("person_id", "as_of_date", "_cn", "_cfs", "_cdr")
    back = running.where(F.col("_probe") == "back").select("person_id", "as_of_date", F.col("_cn").alias("_bn"))
    actual = at.join(back, ["person_id", "as_of_date"], "inner").select(
        "person_id",
        "as_of_date",
        (F.col("_cn") - F.col("_bn")).cast("bigint").alias("a_30d"),
        F.col("_cfs").cast("bigint").alias("a_fs"),
        F.when(F.col("_cdr") > 0, 1).otherwise(0).cast("bigint").alias("a_demo"),
    )
    reported = features.select(
        "person_id",
        "as_of_date",
        F.col("touchpoint_count_30d").cast("bigint").alias("r_30d"),
        F.col("form_submit_count_all").cast("bigint").alias("r_fs"),
        F.when(F.col("has_demo_request").isNull(), F.lit(None))
        .when(F.col("has_demo_request"), 1)
        .otherwise(0)
        .cast("bigint")
        .alias("r_demo"),
    )
    both = reported.join(actual, ["person_id", "as_of_date"], "left")
    checks = F.array(
        F.struct(F.lit("touchpoint_count_30d").alias("failed_column"), F.col("r_30d").alias("reported"), F.coalesce("a_30d", F.lit(0)).alias("actual")),
        F.struct(F.lit("form_submit_count_all").alias("failed_column"), F.col("r_fs").alias("reported"), F.coalesce("a_fs", F.lit(0)).alias("actual")),
        F.struct(F.lit("has_demo_request").alias("failed_column"), F.col("r_demo").alias("reported"), F.coalesce("a_demo", F.lit(0)).alias("actual")),
    )
    return (
        both.select("person_id", "as_of_date", F.explode(checks).alias("_c"))
        .select("person_id", "as_of_date", "_c.failed_column", F.col("_c.reported").cast("bigint").alias("reported"), F.col("_c.actual").cast("bigint").alias("actual"))
        .where(~F.col("reported").eqNullSafe(F.col("actual")))
    )


_FOREVER = "TIMESTAMP_NTZ'9999-12-31 00:00:00'"


def scd2_history_check(history: DataFrame) -> DataFrame:
    """Overlapping half-open ranges, wrong current counts and inverted ranges.

    The overlap test is a self-join keyed by person; versions per person are
    few, so the pairs stay small even for people with long histories.
    """
    h = history.select("person_id", "person_key", "valid_from", "valid_to", "is_current")
    end = F.coalesce(F.col("valid_to"), F.expr(_FOREVER))
    a = h.select(F.col("person_id"), F.col("person_key").alias("_ka"), F.col("valid_from").alias("_fa"), end.alias("_ea"))
    b = h.select(F.col("person_id").alias("_pb"), F.col("person_key").alias("_kb"), F.col("valid_from").alias("_fb"), end.alias("_eb"))
    overlaps = a.join(
        b,
        (F.col("person_id") == F.col("_pb"))
        & (F.col("_ka") != F.col("_kb"))
        & (F.col("_fa") < F.col("_eb"))
        & (F.col("_fb") < F.col("_ea")),
        "inner",
    ).select("person_id", F.lit("overlapping_ranges").alias("violation_type"))
    current = (
        h.groupBy("person_id")
        .agg(F.count_if(F.col("is_current") == F.lit(True)).alias("_c"))
        .where(F.col("_c") != 1)
        .select("person_id", F.lit("wrong_current_count").alias("violation_type"))
    )
    inverted = h.where(F.col("valid_to").isNotNull() & (F.col("valid_to") < F.col("valid_from"))).select(
        "person_id", F.lit("invalid_date_range").alias("violation_type")
    )
    return overlaps.unionByName(current).unionByName(inverted)


CONFORMANCE_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("problem", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("actual_type", T.StringType()),
    ]
)


def contract_conformance(spark: SparkSession, df: DataFrame, declared: T.StructType) -> DataFrame:
    """Every missing, extra or mistyped column of ``df`` against its declared schema.

    Only schemas are compared, so this reads no data.
    """
    return spark.createDataFrame(contract_problems(df.schema, declared), CONFORMANCE_SCHEMA)


def metric_bounds_check(report: DataFrame) -> DataFrame:
    """Campaign rows whose click-through rate leaves [0, 1] or whose ROI is missing despite spend."""
    ctr = F.col("click_through_rate")
    bad_ctr = report.where(ctr.isNotNull() & ((ctr < 0) | (ctr > 1))).select(
        "campaign_key", F.lit("ctr_out_of_range").alias("rule"), ctr.cast("double").alias("value")
    )
    no_roi = report.where((F.col("total_spend_amount") > 0) & F.col("roi").isNull()).select(
        "campaign_key", F.lit("roi_missing").alias("rule"), F.lit(None).cast("double").alias("value")
    )
    return bad_ctr.unionByName(no_roi)


@dataclass
class Check:
    """A test of its own: a name, the table it guards, and a frame of its failures."""

    name: str
    table: str
    failures: DataFrame
    severity: str = "error"


@dataclass
class Rule:
    """A declared test of columns: ``not_null``, ``unique``, ``unique_combination``, ``accepted_values`` or ``relationships``.

    ``values`` are those accepted, ``parent`` is the table and column that must hold each value, and ``where``
    limits the test to some rows.
    """

    name: str
    table: str
    kind: str
    columns: list[str]
    severity: str = "error"
    values: list[str] | None = None
    parent: tuple[str, str] | None = None
    where: Column | None = None

    def applies(self) -> Column:
        """Whether a row counts: all rows for combinations, rows at fault for NULLs and values, rows with a value for the others."""
        c = F.col(self.columns[0])
        test = {
            "not_null": lambda: c.isNull(),
            "unique_combination": lambda: F.lit(True),
            "accepted_values": lambda: c.isNotNull() & ~c.isin(*self.values),
        }.get(self.kind, c.isNotNull)()
        return test if self.where is None else test & self.where


def rule_failures(tables: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """``rule`` (its place in the list) and ``failures`` of each rule that has any.

    Each table is read once, however many rules name it. A row turns into one entry per rule that it counts for: the rule and the
    values tested. Entries of all tables meet in one grouped count, where a unique value fails if it has several rows, and a child's value
    if no row of its parent table has it. Equal entries are added up before the shuffle.
    """

    def entry(i: int, counts: Column, columns: list[str], parent: int) -> Column:
        return F.when(counts, F.struct(F.lit(i).alias("rule"), F.array(*(F.col(c).cast("string") for c in columns)).alias("value"), F.lit(parent).alias("parent")))

    parts = []
    for name, df in tables.items():
        entries = [entry(i, r.applies(), r.columns, 0) for i, r in enumerate(rules) if r.table == name]
        entries += [entry(i, F.col(r.parent[1]).isNotNull(), [r.parent[1]], 1) for i, r in enumerate(rules) if r.parent and r.parent[0] == name]
        if entries:
            parts.append(df.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("_e")).select("_e.*"))
    met = _union(parts).groupBy("rule", "value").agg(F.sum(1 - F.col("parent")).alias("n"), F.max("parent").alias("known"))
    of_kind = lambda *kinds: F.col("rule").isin([i for i, r in enumerate(rules) if r.kind in kinds])
    failures = (
        F.when(of_kind("unique", "unique_combination"), (F.col("n") > 1).cast("long"))
        .when(of_kind("relationships"), F.when(F.col("known") == 0, F.col("n")))
        .otherwise(F.col("n"))
    )
    return met.groupBy("rule").agg(F.coalesce(F.sum(failures), F.lit(0)).cast("bigint").alias("failures"))


def quality_report(spark: SparkSession, tables: dict[str, DataFrame], rules: list[Rule], checks: list[Check] = ()) -> DataFrame:
    """One status row per test: failures counted, graded pass, warn or error."""
    named = spark.createDataFrame(
        [(i, r.name, r.table, r.kind, r.severity) for i, r in enumerate(rules)],
        "rule int, test_name string, table_name string, test_type string, severity string",
    )
    rows = [named.join(rule_failures(tables, rules), "rule", "left").withColumn("failures", F.coalesce("failures", F.lit(0))).drop("rule")]
    for c in checks:
        names = {"test_name": c.name, "table_name": c.table, "test_type": "singular", "severity": c.severity}
        rows.append(c.failures.agg(F.count(F.lit(1)).alias("failures")).select(*(F.lit(v).alias(k) for k, v in names.items()), "failures"))
    return _union(rows).withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")))
