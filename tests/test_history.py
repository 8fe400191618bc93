"""The register over time, against a plain replay of every attribute's events."""

import datetime as dt
from collections import defaultdict

import pytest

from bizregister.operators import history
from bizregister.plans import jobs

UTC = dt.timezone.utc


def replay(cells, changes):
    """Spans of each attribute by walking through its events one after the other."""
    events, periods = defaultdict(lambda: defaultdict(list)), defaultdict(set)
    for c in cells:
        events[c.row_key, c.family, c.qualifier][c.ts].append(c.value)
        periods[c.row_key, c.family, c.qualifier].add(c.period)
    for c in changes:
        if c.op == "put" and c.qualifier is not None and c.value is not None:
            events[c.row_key, c.family, c.qualifier][c.ts].append(c.value)
        if c.op == "delete_attribute" and c.qualifier is not None:
            events[c.row_key, c.family, c.qualifier][c.ts].append(None)
    held = sorted({c.period for c in cells})
    for attribute, have in periods.items():
        for p, following in zip(held, held[1:]):
            if p in have and following not in have:
                events[attribute][dt.datetime(int(following[:4]), int(following[4:]), 1)].append(None)
    for c in changes:
        if c.op == "delete_record":
            for attribute in events:
                if attribute[0] == c.row_key:
                    events[attribute][c.ts].append(None)
    spans = set()
    for (key, family, name), moments in events.items():
        value, since = None, None
        for ts in [*sorted(moments), None]:
            new = None if ts is None or None in moments[ts] else max(moments[ts])
            if ts is None or new != value:
                if value is not None:
                    spans.add((key[::-1], family, name, value, since, ts))
                value, since = new, ts
    return spans


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_history_matches_replay(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    got = [tuple(r) for r in jobs.register_history(spark, folder).collect()]
    cells = spark.read.parquet(f"{folder}/enterprise_cells.parquet").collect()
    changes = spark.read.parquet(f"{folder}/register_changes.parquet").collect()
    assert len(got) == len(set(got)) and set(got) == replay(cells, changes)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_audit_shows_the_state_just_before_each_change(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    spans = defaultdict(list)
    for ern, family, name, value, since, until in (tuple(r) for r in jobs.register_history(spark, folder).collect()):
        spans[ern, family, name].append((since, until, value))

    def before(ern, family, name, ts):
        return next((v for a, b, v in spans[ern, family, name] if a < ts and (b is None or b >= ts)), None)

    want = set()
    for c in spark.read.parquet(f"{folder}/register_changes.parquet").collect():
        if c.op != "delete_record" and (c.qualifier is None or c.op == "put" and c.value is None):
            continue
        ern, attribute = c.row_key[::-1], None if c.op == "delete_record" else c.qualifier
        want.add((ern, c.family, c.op, attribute, c.ts, c.value if c.op == "put" else None,
                  before(ern, c.family, attribute, c.ts), *(before(ern, "d", n, c.ts) for n in ("name", "sic07", "employment"))))
    got = [tuple(r) for r in jobs.change_audit(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def test_register_on_a_date(spark):
    day = lambda n: dt.datetime(2018, 8, n)
    cells = spark.createDataFrame([("201808", "21", "d", "name", "OLD", day(1)), ("201808", "21", "d", "name", "NEW", day(5))],
                                  "period string, row_key string, family string, qualifier string, value string, ts timestamp")
    changes = spark.createDataFrame([("21", "d", None, None, "delete_record", day(9))],
                                    "row_key string, family string, qualifier string, value string, op string, ts timestamp")
    spans = history.attribute_history(cells, changes)
    on = lambda n: [r.value for r in history.register_on(spans, history.F.lit(day(n))).collect()]
    assert [on(1), on(4), on(5), on(8), on(9)] == [["OLD"], ["OLD"], ["NEW"], ["NEW"], []]
