"""Matching units without an id: learned weights find known units, and only those."""

import pytest
from pyspark.sql import functions as F

from bizregister.operators import matching
from bizregister.plans.period import PeriodPlan, RegisterInputs, match_units


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_units_are_found_again_without_their_ids(spark, data_root, dataset):
    plan = PeriodPlan(RegisterInputs(spark, f"{data_root}/{dataset}"), "201809", share=False)
    hidden = plan.units.withColumn("record", F.col("ubrn")).drop("id", "ubrn")
    messy = hidden.withColumn("BusinessName", F.concat(F.lit("  "), F.lower("BusinessName"), F.lit("\t ")))
    rows = match_units(plan, messy).collect()
    keys = plan.inputs.legal_unit_cells.where("period = '201808'").select("row_key").distinct().collect()
    known = {r.row_key.split("~")[1] for r in keys}
    given = [r for r in rows if r.ubrn is not None]
    assert len(rows) == plan.units.count()
    assert len({r.ubrn for r in given}) == len(given)
    assert sum(r.record == r.ubrn for r in given) >= 0.99 * len(given)
    assert sum(r.record == r.ubrn for r in rows if r.record in known) >= 0.98 * sum(r.record in known for r in rows)
    assert all(0.5 < r.probability <= 1 for r in given) and all(r.probability is None for r in rows if r.ubrn is None)


def test_rivals_cancel_each_other(spark):
    odds = spark.createDataFrame([("a", "1", 50.0), ("a", "2", 49.5), ("b", "3", 9.0), ("c", "3", 4.0), ("d", "4", 0.9)],
                                 "record string, ubrn string, odds double")
    assert {(r.record, r.ubrn) for r in matching.best_matches(odds).collect()} == {("b", "3")}


def test_common_keys_form_no_pairs_but_longer_keys_do(spark):
    # Made-up units that share one address; only one also shares the name.
    known = spark.createDataFrame([(str(i), f"NAME {i}", "1 ROAD", "P", "01", "1") for i in range(30)],
                                  "id string, name string, address string, postcode string, industry string, legal_status string")
    record = spark.createDataFrame([("r", "NAME 7", "1 ROAD", None, "99", None)], known.schema)
    pairs = matching.candidate_pairs(record, known, most_per_key=10).collect()
    assert [(p.record, p.ubrn) for p in pairs] == [("r", "7")]


def test_no_units(spark):
    empty = spark.createDataFrame([], "id string, name string, address string, postcode string, industry string, legal_status string")
    compared = matching.compare(matching.candidate_pairs(empty, empty), empty, empty)
    weights = matching.learn_weights(compared, empty, empty)
    assert compared.select(matching.pair_odds(weights)).count() == 0
