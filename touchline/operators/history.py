"""Versioned (SCD2) person history: snapshots, dated exports, as-of lookups and stage times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import epoch_micros, surrogate_key
from touchline.operators.ordered import carried_forward, in_ranges
from touchline.schemas import PERSON_HISTORY

TRACKED = ("person_status", "title", "account_id")
_VALUES = (
    "person_id",
    "account_id",
    "email",
    "first_name",
    "last_name",
    "title",
    "person_status",
    "lead_source",
    "is_converted",
    "converted_at",
    "source_system",
)


def empty_history(spark) -> DataFrame:
    return spark.createDataFrame([], PERSON_HISTORY)


def snapshot_scd2(history: DataFrame, current: DataFrame, run_ts: Column) -> DataFrame:
    """The whole history after one daily snapshot.

    A person without an open version gets one from ``run_ts``.  When status,
    title or account of the open version differs from today's values
    (NULL equals NULL), that version is closed at ``run_ts`` and a new one
    opens.  Otherwise the open version is kept as stored.  Closed versions,
    and open versions of people missing today, never change.  Rerunning with
    the same ``run_ts`` finds nothing changed and returns the same rows.
    """
    cur = current.select(
        *[F.col(c) for c in _VALUES if c != "converted_at"],
        F.col("converted_date").alias("converted_at") if "converted_date" in current.columns else F.col("converted_at"),
    )
    is_open = F.col("valid_to").isNull() & (F.col("is_current") == F.lit(True))
    closed = history.where(~F.coalesce(is_open, F.lit(False)))
    open_ = history.where(F.coalesce(is_open, F.lit(False)))
    o = open_.select(*[F.col(c).alias(f"o_{c}") for c in PERSON_HISTORY.fieldNames()])
    j = o.join(cur, o["o_person_id"] == cur["person_id"], "full_outer")
    same = F.lit(True)
    for c in TRACKED:
        same = same & F.col(f"o_{c}").eqNullSafe(F.col(c))
    has_open = F.col("o_person_id").isNotNull()
    has_cur = F.col("person_id").isNotNull()
    keep_open = has_open & (~has_cur | same)
    close_open = has_open & has_cur & ~same
    open_new = has_cur & (~has_open | ~same)

    kept = j.where(keep_open).select(*[F.col(f"o_{c}").alias(c) for c in PERSON_HISTORY.fieldNames()])
    closed_now = j.where(close_open).select(
        *[
            run_ts.alias(c) if c == "valid_to"
            else F.lit(False).alias(c) if c == "is_current"
            else F.col(f"o_{c}").alias(c)
            for c in PERSON_HISTORY.fieldNames()
        ]
    )
    opened = j.where(open_new).select(
        surrogate_key("person_id", (run_ts, "timestamp")).alias("person_key"),
        *[F.col(c) for c in _VALUES],
        run_ts.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    cols = PERSON_HISTORY.fieldNames()
    return closed.select(*cols).unionByName(kept.select(*cols)).unionByName(closed_now.select(*cols)).unionByName(opened.select(*cols))


def _changes(history: DataFrame, values: list[str]) -> DataFrame:
    """What holds for a person from each moment at which a version begins or ends.

    ``_version`` has NULL fields where none holds. Of overlapping versions the one that began last wins. Only versions of one
    person meet here, of which there are few.
    """
    h = history.where(F.col("person_id").isNotNull() & F.col("valid_from").isNotNull())
    ends = h.select("person_id", F.explode(F.array("valid_from", "valid_to")).alias("_at")).where(F.col("_at").isNotNull()).distinct()
    versions = h.select(F.col("person_id").alias("_pid"), "valid_from", "valid_to", *(F.col(v).alias(f"_{v}") for v in values))
    holds = (F.col("valid_from") <= F.col("_at")) & (F.col("valid_to").isNull() | (F.col("_at") < F.col("valid_to")))
    last = F.max(F.when(F.col("_pid").isNotNull(), F.struct("valid_from", *(F.col(f"_{v}").alias(v) for v in values)))).alias("_v")
    found = ends.join(versions, (F.col("person_id") == F.col("_pid")) & holds, "left").groupBy("person_id", "_at").agg(last)
    return found.select("person_id", "_at", F.struct(*(F.col(f"_v.{v}").alias(v) for v in values)).alias("_version"))


def as_of(rows: DataFrame, time: Column, history: DataFrame, values: list[str]) -> DataFrame:
    """``rows`` with ``_version``: ``values`` of their person's version at ``time``, NULL where none holds.

    Rows and changes of versions become one timeline, along which the last version is carried forward. So no row
    ever meets more than one version, and a person with very many rows spreads over tasks (see ``ordered``).
    Versions hold from ``valid_from`` until just before ``valid_to``, for ever if that is NULL.
    """
    changes = _changes(history, values)
    row = F.struct(*rows.columns)
    row_type, version_type = rows.select(row.alias("_row")).schema["_row"].dataType, changes.schema["_version"].dataType
    # A change sorts before rows of the same moment.
    timeline = rows.select("person_id", time.alias("_at"), F.lit(1).alias("_kind"), row.alias("_row"), F.lit(None).cast(version_type).alias("_version")).unionByName(
        changes.select("person_id", "_at", F.lit(0).alias("_kind"), F.lit(None).cast(row_type).alias("_row"), "_version")
    )
    order = ["_at", "_kind"]
    found = carried_forward(in_ranges(timeline, "person_id", order, fill="_version"), "person_id", order, "_version")
    return found.where(F.col("_kind") == 1).select("_row.*", "_version")


def as_of_person_lookup(touches: DataFrame, history: DataFrame) -> DataFrame:
    """Status, account and version key of each touch's person at the touch time."""
    found = as_of(touches.select("touchpoint_key", "person_id", "touchpoint_at"), F.col("touchpoint_at"), history, ["person_status", "account_id", "person_key"])
    return found.select(
        "touchpoint_key",
        "person_id",
        "touchpoint_at",
        F.col("_version.person_status").alias("person_status_at_touch"),
        F.col("_version.account_id").alias("account_id_at_touch"),
        F.col("_version.person_key").alias("person_key_at_touch"),
    )


def _dated(exports: DataFrame) -> DataFrame:
    """Exported values of records that aren't deleted; leads have no account."""
    account = F.col("AccountId") if "AccountId" in exports.columns else F.lit(None).cast("string")
    return exports.where(F.col("IsDeleted") == F.lit(False)).select(
        F.col("Id").alias("person_id"),
        account.alias("account_id"),
        F.col("Title").alias("title"),
        F.col("Status").alias("person_status"),
        F.col("SnapshotAt").alias("valid_from"),
    ).distinct()


def versions_from_exports(exports: DataFrame) -> DataFrame:
    """Versioned history of contacts from all their dated exports; deleted rows and rows without a deletion flag don't count."""
    return _versions(_dated(exports))


def lifecycle_history(persons: DataFrame, contact_exports: DataFrame, lead_exports: DataFrame) -> DataFrame:
    """Versioned history of people from their first export as a lead to their last as a contact.

    Exports of a contact's original lead count until the contact's own begin, so a conversion continues a history.
    People without any export have none.
    """
    people = persons.select("person_id", "original_lead_id").distinct()
    contacts = _dated(contact_exports).join(people.select("person_id").distinct(), "person_id", "left_semi")
    began = contacts.groupBy("person_id").agg(F.min("valid_from").alias("_began"))
    leads = _dated(lead_exports).withColumnRenamed("person_id", "original_lead_id").join(people.where(F.col("original_lead_id").isNotNull()), "original_lead_id")
    earlier = leads.join(began, "person_id", "left").where(F.col("_began").isNull() | (F.col("valid_from") < F.col("_began")))
    return _versions(contacts.unionByName(earlier.select(*contacts.columns)).distinct())


def known_history(persons: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """The history that as-of lookups read: ``lifecycle`` with each person's lead source, from the person's creation on.

    Exports are nightly, so the first version counts from the creation if that is earlier. People without exports
    have one version with today's values.
    """
    people = persons.groupBy("person_id").agg(F.min(F.struct("created_at", "lead_source", "person_status", "account_id", "title")).alias("_p"))
    first = F.min("valid_from").over(Window.partitionBy("person_id")) == F.col("valid_from")
    versions = lifecycle.withColumn("_first", first)
    joined = people.join(versions, "person_id", "left")
    exported = F.col("person_key").isNotNull()
    begins = F.when(F.col("_first"), F.least("valid_from", "_p.created_at")).when(exported, F.col("valid_from")).otherwise(F.col("_p.created_at"))
    return joined.select(
        F.coalesce("person_key", surrogate_key("person_id", ("_p.created_at", "timestamp"))).alias("person_key"),
        "person_id",
        *(F.when(exported, F.col(c)).otherwise(F.col(f"_p.{c}")).alias(c) for c in ("account_id", "title", "person_status")),
        F.col("_p.lead_source").alias("lead_source"),
        begins.alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def _versions(rows: DataFrame) -> DataFrame:
    """Versions of dated values.

    A version begins at a person's first row and wherever status, title or account
    differ from the row before (NULL equals NULL), and lasts until the
    next one begins.  A window holds one row per export date of one person.
    """
    in_time = Window.partitionBy("person_id").orderBy("valid_from")
    values = F.struct(*TRACKED)
    begins = rows.withColumn("_before", F.lag(values).over(in_time)).where(~values.eqNullSafe(F.col("_before")))
    valid_to = F.lead("valid_from").over(in_time)
    return begins.withColumn("valid_to", valid_to).select(
        surrogate_key("person_id", ("valid_from", "timestamp")).alias("person_key"),
        "person_id",
        "account_id",
        "title",
        "person_status",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def stage_times(history: DataFrame) -> DataFrame:
    """How long people stay in each lifecycle stage, by the stage they move to next.

    Neighbouring versions of one stage are one stay; versions without a stage
    don't end it.  ``to_stage`` is NULL for stays that still last, which have no
    length.  The exact median keeps one count per distinct length, of which
    dated exports give few.
    """
    in_time = Window.partitionBy("person_id").orderBy("valid_from")
    seen = history.select("person_id", "valid_from", F.lower(F.trim("person_status")).alias("from_stage")).where(F.col("from_stage") != "")
    stays = (
        seen.withColumn("_before", F.lag("from_stage").over(in_time))
        .where(~F.col("from_stage").eqNullSafe(F.col("_before")))
        .withColumn("to_stage", F.lead("from_stage").over(in_time))
        .withColumn("_micros", epoch_micros(F.lead("valid_from").over(in_time)) - epoch_micros("valid_from"))
    )
    day = F.lit(86_400_000_000.0)
    return stays.groupBy("from_stage", "to_stage").agg(
        F.count(F.lit(1)).alias("stay_count"),
        F.count_distinct("person_id").alias("person_count"),
        (F.avg("_micros") / day).alias("mean_days"),
        (F.median("_micros") / day).alias("median_days"),
    )
