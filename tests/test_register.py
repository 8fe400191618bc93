"""Laws of the register operators: round trips, idempotence, publishing, streams."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bizregister import schemas
from bizregister.operators import changes, links, reshape
from bizregister.plans import jobs
from bizregister.plans.period import PeriodPlan, RegisterInputs
from bizregister.sources import cells as cell_source
from bizregister.sources import export as sink
from bizregister.session import fixed_folder
from bizregister.streaming import register_changes as stream


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def _rows(df):
    return sorted(tuple(map(str, r)) for r in df.collect())


def test_links_decode_back_to_units(spark, small, scratch_dir):
    plan = PeriodPlan(RegisterInputs(spark, small), "201809", share=False)
    built = links.legal_unit_links(plan.units_with_ern)
    stamped = built.select(F.lit("201808").alias("period"), "row_key", "family", "qualifier",
                           "value", F.lit(dt.datetime(2018, 8, 1)).alias("ts"))
    decoded = links.units_from_links(stamped, "201808")
    units = plan.units_with_ern.select(
        "ubrn", "ern", F.when(F.trim("CompanyNo") != "", F.col("CompanyNo")).alias("crn"))
    got = {r["ubrn"]: (r["ern"], r["crn"]) for r in decoded.collect()}
    want = {r["ubrn"]: (r["ern"], r["crn"]) for r in units.collect()}
    assert got == want


def test_apply_changes_twice_equals_once(spark, small):
    inputs = RegisterInputs(spark, small)
    snapshot = cell_source.current_cells(inputs.enterprise_cells, "201808")
    batch = spark.read.parquet(inputs.path("register_changes"))
    once = changes.apply_changes(snapshot, batch)
    twice = changes.apply_changes(once, batch)
    assert _rows(once) == _rows(twice)


def test_period_change_set_turns_old_into_new(spark, small):
    old = jobs.read_period(spark, small)
    new = jobs.unpivot_enterprises(spark, small)
    change_set = jobs.period_change_set(spark, small)
    as_events = change_set.select(
        F.col("key").alias("row_key"), "family", F.col("attribute").alias("qualifier"),
        "value", "op", F.lit(dt.datetime(2018, 9, 1)).alias("ts"))
    applied = changes.apply_changes(old, as_events)
    assert _rows(applied.select("row_key", "qualifier", "value")) == \
        _rows(new.select("key", "attribute", "value"))


def test_publish_replaces_one_period_only(spark, small, scratch_dir):
    cells = cell_source.read_cells(spark, f"{small}/enterprise_cells.parquet")
    target = f"{scratch_dir}/register"
    for period in ("201807", "201808"):
        sink.publish_period(spark, cells.where(F.col("period") == period), target, period)
    before = _rows(cells.where(F.col("period") == "201807"))
    content = cell_source.current_cells(cells, "201808")

    sink.publish_period(spark, content, target, "201808")
    cols = schemas.CELLS.fieldNames()
    first = _rows(sink.read_published(spark, target, schemas.CELLS).select(*cols))
    sink.publish_period(spark, content, target, "201808")
    second = sink.read_published(spark, target, schemas.CELLS).select(*cols)
    assert first == _rows(second)
    assert _rows(second.where(F.col("period") == "201807")) == before
    assert _rows(second.where(F.col("period") == "201808").drop("period")) == _rows(content)

    sink.publish_period(spark, content.limit(0), target, "201808")
    emptied = sink.read_published(spark, target, schemas.CELLS).select(*cols)
    assert emptied.where(F.col("period") == "201808").count() == 0
    assert _rows(emptied.where(F.col("period") == "201807")) == before


def test_sorted_export_files_are_in_key_order(spark, small, scratch_dir):
    cells = jobs.unpivot_enterprises(spark, small)
    path = sink.write_sorted_export(cells, f"{scratch_dir}/export")
    pairs = []
    for f in sorted(glob.glob(os.path.join(path, "part-*.parquet"))):
        t = pq.read_table(f, columns=["key", "attribute"])
        pairs += list(zip(t.column("key").to_pylist(), t.column("attribute").to_pylist()))
    encoded = [(k.encode(), a.encode()) for k, a in pairs]
    assert encoded == sorted(encoded) and len(pairs) == cells.count()


def test_change_stream_survives_a_restart(spark, small, scratch_dir):
    events = spark.read.parquet(f"{small}/register_changes.parquet")
    source = f"{scratch_dir}/feed"
    parts = events.randomSplit([1.0, 1.0, 1.0], seed=7)
    snapshot = cell_source.current_cells(
        cell_source.read_cells(spark, f"{small}/enterprise_cells.parquet"), "201808")

    parts[0].write.parquet(f"{source}/batch=0")
    parts[1].write.parquet(f"{source}/batch=1")
    state = f"{scratch_dir}/state"
    stream.run_change_stream(spark, f"{source}/*", "201808", state, max_files_per_trigger=1)
    parts[2].write.parquet(f"{source}/batch=2")
    resumed = stream.stream_register_changes(spark, snapshot, f"{source}/*", "201808", state)

    whole = f"{scratch_dir}/whole"
    events.write.parquet(f"{whole}/all")
    direct = stream.stream_register_changes(spark, snapshot, f"{whole}/*", "201808",
                                            f"{scratch_dir}/state-whole")
    assert _rows(resumed) == _rows(direct)


PYTHON_OR_PAIRS = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", ["admin_measures", "all_enterprises", "link_consistency",
                                  "hierarchy_counts", "period_change_set", "apply_changes",
                                  "legal_unit_links", "assign_region"])
def test_plans_use_no_python_and_no_pair_joins(spark, small, name):
    plan = getattr(jobs, name)(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert not any(op in plan for op in PYTHON_OR_PAIRS)


def test_parquet_scans_prune_and_push(spark, small):
    df = jobs.scan_key_prefix(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(row_key,LEU~)" in plan
    assert "EqualTo(period,201808)" in plan


def _scans(plan: str, table: str) -> int:
    return plan.count(f"{table}.parquet")


def test_measures_read_each_input_once(spark, small):
    """The measures read tables of reduced records, no input a second time."""
    plan = jobs.admin_measures(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert _scans(plan, "business_index") == 0
    assert _scans(plan, "link_cells") == 0
    assert _scans(plan, "vat_returns") == 0
    assert _scans(plan, "paye_returns") == 0


def test_change_set_reads_the_stored_register_once(spark, small):
    plan = jobs.period_change_set(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert plan.count("Exchange hashpartitioning(key") == 1
    assert "SortMergeJoin" not in plan


def test_change_set_shuffles_stored_cells_and_enterprises_once(spark, small):
    plan = jobs.period_change_set(spark, small)._jdf.queryExecution().executedPlan().toString()
    compared, union, _ = plan.partition("Union")
    assert union and "Exchange" not in compared
    assert compared.count("Sort [") == 1


def test_stored_enterprises_are_shuffled_once(spark, small):
    plan = jobs.refresh_enterprises(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(row_key" not in plan
    assert "hashpartitioning(ern" in plan


def test_stored_enterprises_with_null_keys_and_repeated_cells(spark):
    ts = dt.datetime(2018, 8, 1)
    cells = spark.createDataFrame(
        [("201808", "21é", "d", "name", " A ", ts), ("201808", "21é", "d", "name", " A ", ts),
         ("201808", "21é", "d", "postcode", None, ts), ("201808", None, "d", "name", "B", ts),
         ("201807", "43", "d", "name", "C", ts)],
        "period string, row_key string, family string, qualifier string, value string, ts timestamp")
    stored = reshape.pivot_enterprises(cells, "201808").select("ern", "name", "postcode", "entref")
    assert _rows(stored) == [("None", "B", "", "None"), ("é12", "A", "", "None")]


@pytest.mark.parametrize("clustered", [False, True])
def test_change_set_of_null_keys_null_values_and_repeated_cells(spark, clustered):
    old = spark.createDataFrame([
        ("k1", "name", "A"), ("k1", "region", "R"), ("k1", "gone", None), ("k2", "name", "B"), ("k2", "region", "R"),
        ("k4", "size", "1"), ("k4", "size", "1"), (None, "name", "Z")], "row_key string, qualifier string, value string")
    new = spark.createDataFrame([
        ("k1", "name", "A"), ("k1", "region", "S"), ("k1", "size", "1"), ("k3", "name", "C"), ("k3", "note", None),
        ("k4", "name", "D"), ("k4", "name", "D"), (None, "name", "Y")], "key string, attribute string, value string")
    if clustered:
        old, new = old.repartition("row_key"), new.repartition("key")
    found = changes.period_change_set(old, new).select("key", "attribute", "value", "op")
    assert _rows(found) == _rows(spark.createDataFrame([
        ("k1", "region", "S", "put"), ("k1", "size", "1", "put"), ("k1", "gone", None, "delete_attribute"),
        ("k2", None, None, "delete_record"), ("k3", "name", "C", "put"), ("k3", "note", None, "put"),
        ("k4", "size", None, "delete_attribute"), ("k4", "size", None, "delete_attribute"),
        ("k4", "name", "D", "put"), ("k4", "name", "D", "put"), (None, "name", "Y", "put")], found.schema))


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_collect_records_matches_a_brute_force_grouping(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    got = {r["row_key"]: dict(r["attrs"]) for r in jobs.collect_records(spark, folder).collect()}
    current = jobs.scan_key_prefix(spark, folder, prefix="").collect()
    want = {}
    for r in current:
        want.setdefault(r["row_key"], {})[r["qualifier"]] = r["value"]
    assert got == want
    assert sum(len(a) for a in got.values()) == len(current)


def test_sequential_ids_number_every_unlinked_unit_once(spark, small):
    numbered = jobs.assign_sequential_ids(spark, small).collect()
    unlinked = jobs.link_units(spark, small).where(F.col("ern").isNull()).collect()
    assert sorted(r["ubrn"] for r in numbered) == sorted(r["ubrn"] for r in unlinked)
    assert sorted(r["seq"] for r in numbered) == list(range(1, len(unlinked) + 1))


def test_command_line_runs_the_period(spark, small, scratch_dir, capsys):
    from bizregister.__main__ import main

    out = f"{scratch_dir}/register"
    assert main(["run-period", "--inputs", small, "--period", "201809", "--output", out,
                 "--continue-on-missing-paye"]) == 0
    published = spark.read.parquet(f"{out}/enterprise_export/period=201809")
    assert f"published {published.count()} enterprise cells" in capsys.readouterr().out


def test_jobs_take_the_run_period(spark, small):
    import hashlib

    # The stored register holds 201807 and 201808, so a 201810 run finds no links.
    rows = jobs.assign_unit_ids(spark, small, period="201810").collect()
    assert rows and not any(r["linked"] for r in rows)
    for r in rows[:20]:
        seed = f"ern:201810:{r['ubrn']}".encode()
        assert r["ern"] == "N" + hashlib.md5(seed).hexdigest()[:17]


def test_running_change_stream_picks_up_new_files(spark, small, scratch_dir):
    events = spark.read.parquet(f"{small}/register_changes.parquet")
    first, second = events.randomSplit([1.0, 1.0], seed=3)
    source, state = f"{scratch_dir}/feed", f"{scratch_dir}/state"
    first.write.parquet(f"{source}/batch=0")
    query = stream.start_change_stream(spark, f"{source}/*", "201808", state, every="1 second")
    try:
        query.processAllAvailable()
        second.write.parquet(f"{source}/batch=1")
        query.processAllAvailable()
    finally:
        query.stop()
    snapshot = cell_source.current_cells(
        cell_source.read_cells(spark, f"{small}/enterprise_cells.parquet"), "201808")
    running = stream.merge_summaries(snapshot, stream.read_summaries(spark, state))
    whole = f"{scratch_dir}/whole"
    events.write.parquet(f"{whole}/all")
    direct = stream.stream_register_changes(spark, snapshot, f"{whole}/*", "201808",
                                            f"{scratch_dir}/state-whole")
    assert _rows(running) == _rows(direct)


def test_archive_files_are_sorted_by_key_and_qualifier(spark, small, scratch_dir):
    tables = {name: cell_source.read_cells(spark, f"{small}/{table}.parquet")
              for name, table in (("enterprise", "enterprise_cells"), ("links", "link_cells"))}
    archived = sink.archive_previous_period(spark, tables, "201809", f"{scratch_dir}/archive")
    for name in tables:
        pairs = []
        for f in sorted(glob.glob(f"{scratch_dir}/archive/201808/{name}/part-*.parquet")):
            t = pq.read_table(f, columns=["row_key", "qualifier"])
            pairs += list(zip(t.column("row_key").to_pylist(), t.column("qualifier").to_pylist()))
        encoded = [(k.encode(), q.encode()) for k, q in pairs]
        assert encoded == sorted(encoded)
        assert len(pairs) == archived.where(F.col("source") == name).count()


def test_failed_publish_leaves_the_period_untouched(spark, small, scratch_dir):
    cells = cell_source.read_cells(spark, f"{small}/enterprise_cells.parquet")
    target = f"{scratch_dir}/register"
    for period in ("201807", "201808"):
        sink.publish_period(spark, cells.where(F.col("period") == period), target, period)
    cols = schemas.CELLS.fieldNames()
    before = _rows(sink.read_published(spark, target, schemas.CELLS).select(*cols))
    # Division by zero fails the write job part-way (ANSI mode, Spark's default, raises).
    broken = cell_source.current_cells(cells, "201808").withColumn(
        "value", (F.length("value") / F.lit(0)).cast("string"))
    with pytest.raises(Exception):
        sink.publish_period(spark, broken, target, "201808")
    after = _rows(sink.read_published(spark, target, schemas.CELLS).select(*cols))
    assert after == before


def test_a_stop_before_the_last_step_leaves_the_old_period(spark, small, scratch_dir):
    cells = cell_source.read_cells(spark, f"{small}/enterprise_cells.parquet")
    target = f"{scratch_dir}/register"
    sink.publish_period(spark, cells.where(F.col("period") == "201808"), target, "201808")
    before = _rows(sink.read_published(spark, target, schemas.CELLS))
    # A version whose files are complete, but which no marker names yet.
    cells.limit(5).drop("period").write.parquet(f"{target}/period=201808/version=00000002-stopped")
    after = sink.read_published(spark, target, schemas.CELLS)
    assert after.columns == schemas.CELLS.fieldNames() and _rows(after) == before


def test_lasting_tables_stay_in_one_folder_across_sessions(spark):
    root = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert fixed_folder(spark, "register") == f"{root}/register"
