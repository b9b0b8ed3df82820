"""Sinks, incremental runs, versioned history, streaming restarts and planted faults."""

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F
from touchline.functions import ts_lit
from touchline.operators import history, quality
from touchline.plans import jobs
from touchline.plans.build import person_features_incremental, snapshot_person_history
from touchline.plans.model import Model
from touchline.schemas import PERSON_FEATURES, UNIFIED_ACCOUNTS
from touchline.sources.sinks import (
    ContractError,
    enforce_contract,
    read_release,
    read_table,
    scratch_dir,
    superseded_versions,
    upsert_by_key,
    write_table,
)


def test_contract_rejects_missing_extra_and_mistyped_columns(spark):
    df = spark.createDataFrame([("k", "a")], "account_key string, account_id string")
    with pytest.raises(ContractError):
        enforce_contract(df, UNIFIED_ACCOUNTS)
    ok = spark.createDataFrame([], UNIFIED_ACCOUNTS)
    assert enforce_contract(ok.select(*reversed(ok.columns)), UNIFIED_ACCOUNTS).columns == UNIFIED_ACCOUNTS.fieldNames()
    typed = ok.withColumn("employee_count", F.col("employee_count").cast("int"))
    problems = quality.contract_conformance(spark, typed.withColumn("extra", F.lit(1)), UNIFIED_ACCOUNTS).collect()
    assert sorted((p.column_name, p.problem) for p in problems) == [("employee_count", "type"), ("extra", "extra")]


def test_full_refresh_keeps_the_previous_version_readable(spark):
    path = scratch_dir(spark, "versions")
    write_table(spark.range(3).toDF("x"), path)
    write_table(spark.range(5).toDF("x"), path)
    assert read_table(spark, path).count() == 5


def test_upsert_replaces_rows_by_key_and_counts_all_at_once(spark):
    path = scratch_dir(spark, "upsert")
    schema, day = "id int, v string, day string", ["2025-01-01", "2025-01-02", None]
    rows = lambda *found: spark.createDataFrame([(i, v, day[i % 3]) for i, v in found], schema)
    got = lambda: sorted((r.id, r.v) for r in read_release(spark, path, "rows")[0].collect())
    upsert_by_key(spark, path, rows(*((i, "old") for i in range(9))), ["id"], "day")
    first = set(read_release(spark, path, "rows")[0].inputFiles())
    upsert_by_key(spark, path, rows((3, "new"), (12, "new")), ["id"], "day", ["id"])
    want = sorted([(i, "new" if i == 3 else "old") for i in range(9)] + [(12, "new")])
    assert got() == want and len(first & set(read_release(spark, path, "rows")[0].inputFiles())) == len(first) * 2 // 3
    # One partition is written and the next fails.
    stops = rows((4, "newer"), (5, "newer")).withColumn("v", F.when(F.col("id") == 5, F.raise_error(F.lit("stopped"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="stopped"):
        upsert_by_key(spark, path, stops, ["id"], "day")
    assert got() == want
    with pytest.raises(ContractError):
        upsert_by_key(spark, path, rows((1, "x")).withColumn("more", F.lit(1)), ["id"], "day")
    upsert_by_key(spark, path, rows((5, "newest")), ["id"], "day")
    assert got() == sorted([(i, v) for i, v in want if i != 5] + [(5, "newest")])
    # The first version is needed until all of its partitions are replaced.
    version = f"{path}/{min(os.listdir(path))}"
    assert version not in superseded_versions(spark, path, keep=1)
    upsert_by_key(spark, path, rows((4, "newest")), ["id"], "day")
    assert version in superseded_versions(spark, path, keep=1)


def test_superseded_versions_leave_out_the_newest_and_unfinished(spark):
    path = scratch_dir(spark, "versions")
    made = [write_table(spark.range(3), path) for _ in range(4)]
    os.makedirs(f"{path}/v=99999999999999999999-unfinished")
    assert superseded_versions(spark, path, keep=2) == made[:2]
    assert superseded_versions(spark, f"{path}/none") == []


def test_scratch_lies_in_one_folder_of_the_session(spark):
    a, b = scratch_dir(spark, "a"), scratch_dir(spark, "b")
    assert a != b and os.path.dirname(a) == os.path.dirname(b) and os.path.isdir(os.path.dirname(a)) and not os.path.exists(a)


def test_incremental_runs_equal_one_full_run_and_rerun_is_idempotent(spark, small):
    m = Model(spark, small)
    touches, persons = m.unified_touchpoints, m.unified_persons
    store = scratch_dir(spark, "features-inc")
    first = person_features_incremental(spark, store, persons, touches, run_date=dt.date(2025, 9, 1))
    n_first = first.count()
    assert n_first > 0
    full_dates = person_features_incremental(spark, store, persons, touches, run_date=dt.date(2026, 1, 1))
    again = person_features_incremental(spark, store, persons, touches, run_date=dt.date(2026, 1, 1))
    assert again.count() == full_dates.count()
    whole = m.person_scoring_features.select(*PERSON_FEATURES.fieldNames())
    assert again.exceptAll(whole).isEmpty() and whole.exceptAll(again).isEmpty()


def test_a_stopped_feature_run_is_made_good_by_the_next(spark, small):
    m = Model(spark, small)
    store = scratch_dir(spark, "features-stopped")
    run = lambda day: person_features_incremental(spark, store, m.unified_persons, m.unified_touchpoints, run_date=day)

    def stop(number: int) -> None:
        """Leave the newest batch as a run that ended between two partitions does."""
        batch = sorted(os.listdir(store))[number]
        os.remove(f"{store}/{batch}/_SUCCESS")
        shutil.rmtree(sorted(glob.glob(f"{store}/{batch}/as_of_date=*"))[0])

    run(dt.date(2025, 9, 1))
    stop(0)
    first = run(dt.date(2025, 9, 1)).select("as_of_date").distinct().count()
    run(dt.date(2026, 1, 1))
    stop(-1)
    got, whole = run(dt.date(2026, 1, 1)), m.person_scoring_features
    assert 0 < first < got.select("as_of_date").distinct().count()
    assert got.exceptAll(whole).isEmpty() and whole.exceptAll(got).isEmpty()


def test_unreadable_feature_store_stops_the_run(spark, small):
    store = scratch_dir(spark, "features-unreadable")
    os.makedirs(f"{store}/batch=1/as_of_date=2025-01-01")
    for name in ("_SUCCESS", "as_of_date=2025-01-01/part-0.parquet"):
        with open(f"{store}/batch=1/{name}", "w") as file:
            file.write("" if name == "_SUCCESS" else "not a Parquet file")
    m = Model(spark, small)
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        person_features_incremental(spark, store, m.unified_persons, m.unified_touchpoints)
    assert os.listdir(store) == ["batch=1"]


def test_person_history_is_stored_and_survives_a_stopped_run(spark):
    store = scratch_dir(spark, "history")
    people = lambda status: _current(spark, [("p1", "a", "e", "A", "B", "CEO", status, "web", False, None, "salesforce")])
    snapshot_person_history(spark, store, people("New"), dt.datetime(2025, 1, 1))
    with pytest.raises(Exception, match="stopped"):
        broken = people("MQL").withColumn("title", F.expr("raise_error('stopped')").cast("string"))
        snapshot_person_history(spark, store, broken, dt.datetime(2025, 1, 2))
    assert [(r.person_status, r.is_current) for r in read_table(spark, store).collect()] == [("New", True)]
    after = snapshot_person_history(spark, store, people("MQL"), dt.datetime(2025, 1, 2))
    assert sorted((r.person_status, r.is_current) for r in after.collect()) == [("MQL", True), ("New", False)]


def test_contract_differences_of_published_tables(spark, small):
    m = Model(spark, small, materialize=False)
    assert jobs.published_differences(m).columns == ["column_name", "problem", "expected_type", "actual_type"]
    assert jobs.published_differences(m).isEmpty()
    m.__dict__["unified_accounts"] = m.unified_accounts.drop("account_id").withColumn("extra", F.lit(1))
    assert sorted((r.column_name, r.problem) for r in jobs.published_differences(m).collect()) == [("account_id", "missing"), ("extra", "extra")]


def test_incremental_refuses_a_changed_schema(spark, small):
    store = scratch_dir(spark, "features-bad")
    spark.createDataFrame([("p", dt.date(2025, 1, 1), 1)], "person_id string, as_of_date date, other int") \
        .write.partitionBy("as_of_date").parquet(f"{store}/batch=1")
    m = Model(spark, small)
    with pytest.raises(ContractError):
        person_features_incremental(spark, store, m.unified_persons, m.unified_touchpoints)


def _current(spark, rows):
    return spark.createDataFrame(
        rows,
        "person_id string, account_id string, email string, first_name string, last_name string, title string, "
        "person_status string, lead_source string, is_converted boolean, converted_date date, source_system string",
    )


def test_snapshot_closes_changed_versions_and_rerun_changes_nothing(spark):
    t1, t2 = "2025-01-01 06:00:00", "2025-01-02 06:00:00"
    day1 = _current(spark, [("p1", "a", "e", "A", "B", "CEO", "MQL", "web", False, None, "salesforce"),
                            ("p2", None, "f", "C", "D", None, "New", "web", False, None, "salesforce")])
    h1 = history.snapshot_scd2(history.empty_history(spark), day1, ts_lit(t1))
    assert h1.count() == 2
    day2 = _current(spark, [("p1", "a", "e2", "A", "B", "CEO", "Qualified", "web", False, None, "salesforce"),
                            ("p2", None, "f", "C", "D", None, "New", "ads", False, None, "salesforce")])
    h2 = history.snapshot_scd2(h1, day2, ts_lit(t2))
    rows = sorted((r.person_id, r.person_status, str(r.valid_from), str(r.valid_to), r.is_current) for r in h2.collect())
    assert rows == [
        ("p1", "MQL", "2025-01-01 06:00:00", "2025-01-02 06:00:00", False),
        ("p1", "Qualified", "2025-01-02 06:00:00", "None", True),
        ("p2", "New", "2025-01-01 06:00:00", "None", True),
    ]
    h3 = history.snapshot_scd2(h2, day2, ts_lit(t2))
    assert sorted(map(tuple, h3.collect())) == sorted(map(tuple, h2.collect()))
    assert quality.scd2_history_check(h3).count() == 0


def test_scd2_check_finds_planted_faults(spark):
    h = spark.createDataFrame(
        [("p1", "k1", dt.datetime(2025, 1, 1), None, True),
         ("p1", "k2", dt.datetime(2025, 2, 1), None, True),
         ("p2", "k3", dt.datetime(2025, 3, 1), dt.datetime(2025, 2, 1), False)],
        "person_id string, person_key string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean",
    )
    kinds = sorted((r.person_id, r.violation_type) for r in quality.scd2_history_check(h).collect())
    assert kinds == [("p1", "overlapping_ranges"), ("p1", "overlapping_ranges"), ("p1", "wrong_current_count"),
                     ("p2", "invalid_date_range"), ("p2", "wrong_current_count")]


def test_quality_checks_find_planted_faults(spark):
    df = spark.createDataFrame(
        [("a", "x"), ("a", "y"), (None, "Working"), (" Working", None)], "id string, status string"
    )
    nn = {(r.column_name, r.failures) for r in quality.not_null_violations({"t": df}, [("t", "id"), ("t", "status")]).collect()}
    assert nn == {("id", 1), ("status", 1)}
    assert [(r.value, r.occurrences) for r in quality.unique_violations({"t": df}, [("t", "id")]).collect()] == [("a", 2)]
    bad = {r.value for r in quality.accepted_value_violations(df, "t", "id", ["a"]).collect()}
    assert bad == {" Working"}
    parent = spark.createDataFrame([("x",)], "k string")
    rel = {r.value for r in quality.relationship_violations(df, "t", "status", parent, "k").collect()}
    assert rel == {"y", "Working"}
    combos = quality.unique_combination_violations(df.unionByName(df.limit(0)).unionByName(df.where("id is null")), "t", ["id", "status"])
    assert [list(r.key_values) for r in combos.collect()] == [[None, "Working"]]
    attr = spark.createDataFrame([("o1", "linear", 0.5), ("o1", "linear", 0.4), ("o2", "linear", 1.0)],
                                 "opportunity_id string, attribution_model string, attribution_weight double")
    assert [r.opportunity_id for r in quality.attribution_weight_check(attr).collect()] == ["o1"]


def test_leakage_check_catches_a_future_touch(spark):
    feats = spark.createDataFrame(
        [("p1", dt.date(2025, 3, 8), 2, 0, False)],
        "person_id string, as_of_date date, touchpoint_count_30d bigint, form_submit_count_all bigint, has_demo_request boolean",
    )
    touches = spark.createDataFrame(
        [("p1", dt.datetime(2025, 3, 7, 23, 59), "page_view"),
         ("p1", dt.datetime(2025, 3, 8, 0, 0), "demo_request"),
         ("p1", dt.datetime(2025, 2, 6, 0, 0), "form_submit")],
        "person_id string, touchpoint_at timestamp_ntz, touchpoint_type string",
    )
    got = sorted((r.failed_column, r.reported, r.actual) for r in quality.feature_leakage_check(feats, touches).collect())
    assert got == [("form_submit_count_all", 0, 1)]


def test_raw_load_rejects_a_file_with_an_extra_or_mistyped_column(spark, small):
    from touchline.sources.raw import read_source

    root = scratch_dir(spark, "raw-bad")
    good = spark.read.parquet(f"{small}/crm_campaign.parquet")
    good.withColumn("Extra", F.lit(1)).write.parquet(f"{root}/extra")
    good.withColumn("IsActive", F.col("IsActive").cast("string")).write.parquet(f"{root}/typed")
    good.write.parquet(f"{root}/lacking")
    good.drop("Type").write.mode("append").parquet(f"{root}/lacking")
    for name in ("extra", "typed", "lacking"):
        with pytest.raises(ContractError):
            read_source(spark, f"{root}/{name}", "crm_campaign")
    assert read_source(spark, f"{small}/crm_campaign.parquet", "crm_campaign").count() == good.count()
    good.repartition(9).write.parquet(f"{root}/many files")
    assert read_source(spark, f"{root}/many files", "crm_campaign").count() == good.count()


def test_one_file_of_each_schema_is_looked_at(spark):
    from touchline.sources.raw import _kinds_of_files

    path = scratch_dir(spark, "kinds")
    spark.range(40).repartition(20).write.parquet(path)
    spark.range(4).selectExpr("cast(id as int) as id").repartition(4).write.mode("append").parquet(path)
    assert len(_kinds_of_files(spark, spark.read.parquet(path).inputFiles())) == 2


def test_csv_export_loads_with_declared_types_and_empty_fields_as_null(spark):
    import os

    from touchline.sources.raw import read_csv_source

    root = scratch_dir(spark, "csv")
    os.makedirs(root)
    # Made-up export rows for the test.
    with open(f"{root}/campaign.csv", "w") as fh:
        fh.write("Id,Name,Type,Status,StartDate,EndDate,IsActive,BudgetedCost,ActualCost,CreatedDate,SystemModstamp,IsDeleted\n")
        fh.write("701A,Spring Webinar,Webinar,Active,2025-03-01,,true,1000.50,,2025-02-01T10:00:00,2025-02-02T10:00:00,false\n")
    rows = read_csv_source(spark, f"{root}/campaign.csv", "crm_campaign").collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.EndDate is None and r.ActualCost is None and r.IsActive is True
    assert str(r.BudgetedCost) == "1000.50" and r.CreatedDate == dt.datetime(2025, 2, 1, 10, 0)
