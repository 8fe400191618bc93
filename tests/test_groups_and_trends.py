"""Enterprise groups against a plain union of sets, and trends against exact figures."""

from collections import defaultdict

import numpy as np
import pytest

from bizregister.operators import groups
from bizregister.plans import jobs


def joined(pairs):
    """The smallest member that each ern is tied to, by merging sets."""
    group = {}
    by_vat = defaultdict(list)
    for ern, vat in pairs:
        by_vat[vat].append(ern)
        group.setdefault(ern, {ern})
    for erns in by_vat.values():
        whole = set().union(*(group[e] for e in erns))
        for e in whole:
            group[e] = whole
    return {e: min(g) for e, g in group.items()}


def test_long_chains_and_large_groups_are_found(spark):
    chain = [(f"c{i:03}", f"v{j}") for i in range(60) for j in (i, i + 1)]
    star = [(f"s{i:03}", "hub") for i in range(300)]
    pairs = chain + star + [("x", "alone"), ("x", "alone")]
    tied = groups.tied_enterprises(spark.createDataFrame(pairs, "ern string, vat_group string"))
    assert {r.ern: r.group_ern for r in tied.collect()} == joined(pairs)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_groups_of_the_register(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    erns = {r.ubrn: r.ern for r in jobs.assign_unit_ids(spark, folder).collect()}
    known = {r.vatref.rjust(12, "0") for r in spark.read.parquet(f"{folder}/vat_returns.parquet").collect()}
    pairs = [(erns[r.ubrn], r.vat_group) for r in jobs.explode_references(spark, folder).where("kind = 'VAT'").collect()
             if r.ref in known]
    want = {e: e for e in erns.values()} | joined(pairs)
    measures = {r.ern: r for r in jobs.admin_measures(spark, folder).collect()}
    sums = defaultdict(lambda: [0, 0, 0])
    for ern, group in want.items():
        m = measures.get(ern)
        sums[group][0] += 1
        sums[group][1] += (m.paye_empees or 0) if m else 0
        sums[group][2] += (m.ent_turnover or 0) if m else 0
    got = [tuple(r) for r in jobs.enterprise_groups(spark, folder).collect()]
    assert sorted(got) == sorted((e, g, *sums[g]) for e, g in want.items())


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_trends_stay_within_their_errors(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    current = defaultdict(dict)
    for c in sorted(spark.read.parquet(f"{folder}/enterprise_cells.parquet").collect(), key=lambda c: (c.ts, c.value)):
        current[c.period, c.row_key][c.qualifier] = c.value.strip()
    periods = sorted({p for p, _ in current})
    keys, sizes = defaultdict(set), defaultdict(list)
    for (period, key), record in current.items():
        for start in periods:
            for end in periods:
                if start <= period <= end:
                    span = record.get("sic07", "")[:2], start, end
                    keys[span].add(key)
                    if record.get("employment", "").lstrip("-").isdigit():
                        sizes[span].append(int(record["employment"]))
    rows = {(r.division, r.from_period, r.to_period): r for r in jobs.period_trends(spark, folder).collect()}
    assert set(rows) == set(keys)
    for span, r in rows.items():
        assert abs(r.enterprises - len(keys[span])) <= max(1, 0.05 * len(keys[span]))
        for value, low, high in ((r.median_employment, 48, 52), (r.p90_employment, 88, 92)):
            if not sizes[span]:
                assert value is None
            else:
                at = lambda p: np.percentile(sizes[span], p, method="inverted_cdf")
                assert at(low) <= value <= at(high)
