"""Randomly generated registers: every query still equals its SQL statement.

All generated rows are made up for the test: small id, reference and
postcode pools make repeats, conflicts, shared VAT groups, blanks and nulls
common.
"""

import datetime as dt
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bizregister import schemas
from bizregister.plans import jobs
from bizregister.plans.reference_sql import BY_QUERY
from compare import compare

PAYE_POOL = ["P1", "P2", "P3", "p1", " P1", "", "P4"]
VAT_POOL = [123456000001, 123456000002, 123456000003, 12345000001, 987654000001, 987654000002]
POSTCODES = ["QA1 1AA", "QA11 2BB", "Q1 2BD", "qa1 1aa", None, "QE1 4ZZ"]
ERNS = ["1100000001", "1100000002", "1100000003"]
LOAD = dt.datetime(2018, 8, 1, 2, 0)

quarter = st.one_of(st.none(), st.integers(0, 40))
unit = st.fixed_dictionaries({
    "id": st.integers(1, 12),
    "LegalStatus": st.sampled_from(["1", "2", "3", " 2", None, "X"]),
    "PostCode": st.sampled_from(POSTCODES),
    "PayeRefs": st.one_of(st.none(), st.lists(st.one_of(st.none(), st.sampled_from(PAYE_POOL)),
                                              max_size=3)),
    "VatRefs": st.one_of(st.none(), st.lists(st.one_of(st.none(), st.sampled_from(VAT_POOL)),
                                             max_size=2)),
})
register = st.fixed_dictionaries({
    "units": st.lists(unit, min_size=1, max_size=14),
    "paye": st.lists(st.tuples(st.sampled_from(PAYE_POOL), quarter, quarter, quarter, quarter),
                     max_size=10),
    "vat": st.lists(st.tuples(st.sampled_from(VAT_POOL), st.one_of(st.none(), st.integers(0, 5000)),
                              st.integers(0, 3), st.booleans()), max_size=8),
    "links": st.dictionaries(st.integers(1, 12), st.sampled_from(ERNS), max_size=8),
    "stored": st.lists(st.sampled_from(ERNS), unique=True, max_size=3),
})

QUERIES = ["explode_references", "paye_summary", "vat_lines", "vat_group_stats",
           "admin_measures", "assign_region", "all_enterprises", "period_change_set"]


def _write(spark, folder, reg):
    bi = [(u["id"], f"UNIT {u['id']}", None, None, None, None, None, None, u["PostCode"],
           "12345", u["LegalStatus"], "A", "B", "C", None, u["PayeRefs"], u["VatRefs"])
          for u in reg["units"]]
    vat = [(str(ref) if keep_zero else str(ref).lstrip("0"), t, k)
           for ref, t, k, keep_zero in reg["vat"]]
    links = [("201808", f"LEU~{i}", "l", "p_ENT", ern, LOAD) for i, ern in reg["links"].items()]
    ents = [("201808", ern[::-1], "d", q, v, LOAD) for ern in reg["stored"]
            for q, v in (("prn", "0.5"), ("postcode", "QA1 1AA"), ("working_props", "1"))]
    spark.createDataFrame(bi, schemas.BUSINESS_INDEX).write.parquet(f"{folder}/business_index.parquet")
    spark.createDataFrame(reg["paye"], schemas.PAYE).write.parquet(f"{folder}/paye_returns.parquet")
    spark.createDataFrame(vat, schemas.VAT).write.parquet(f"{folder}/vat_returns.parquet")
    spark.createDataFrame(links, schemas.CELLS).write.parquet(f"{folder}/link_cells.parquet")
    spark.createDataFrame(ents, schemas.CELLS).write.parquet(f"{folder}/enterprise_cells.parquet")
    for t in ("local_unit_cells", "reporting_unit_cells"):
        spark.createDataFrame([], schemas.CELLS).write.parquet(f"{folder}/{t}.parquet")
    spark.createDataFrame([("QA1 1AA", "R01"), ("QA1 1AA", "R02")], schemas.REGION_LOOKUP) \
        .write.parquet(f"{folder}/postcode_regions.parquet")
    spark.createDataFrame([("QA11", "R03"), ("Q1 2", "R04")], schemas.REGION_LOOKUP) \
        .write.parquet(f"{folder}/outward_regions.parquet")
    spark.createDataFrame([], schemas.CHANGES).write.parquet(f"{folder}/register_changes.parquet")


@pytest.mark.parametrize("name", QUERIES)
@settings(max_examples=4, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(reg=register)
def test_random_registers_match_sql(spark, name, reg):
    folder = tempfile.mkdtemp(prefix="bizregister-random-")
    _write(spark, folder, reg)
    extra, missing = compare(getattr(jobs, name)(spark, folder), BY_QUERY[name], folder)
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])
