"""Closure alerts of the stream against a plain reading of the whole feed."""

import datetime as dt
from collections import defaultdict

import pytest
from bizregister.plans import jobs

DAY = dt.timedelta(days=1)


def closures(changes):
    deletes, puts = defaultdict(set), defaultdict(set)
    for c in changes:
        if c.op == "delete_record":
            deletes[c.row_key].add(c.ts)
        if c.op == "put" and c.qualifier is not None and c.value is not None:
            puts[c.row_key].add(c.ts)
    out = set()
    for key, times in deletes.items():
        for t in times:
            earlier = max((d for d in times if d < t), default=None)
            if earlier is None or any(earlier < p < t for p in puts[key]):
                if not any(t < p <= t + DAY for p in puts[key]):
                    out.add((key[::-1], t))
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_alerts_of_the_whole_feed(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    want = closures(spark.read.parquet(f"{folder}/register_changes.parquet").where("period = '201808'").collect())
    rows = jobs.closure_alerts(spark, folder).collect()
    assert want and len(rows) == len(want) and {(r.ern, r.closed_at) for r in rows} == want
    assert all(r.due_at == r.closed_at + DAY for r in rows) and any(r.name for r in rows)
    again = jobs.closure_alerts(spark, folder).collect()  # a rerun repeats no alert
    assert sorted(again) == sorted(rows)
