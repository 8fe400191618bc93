"""Survey strata, calibrated weights, imputed payroll and protected tables, against exhaustive versions."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from bizregister.operators import disclosure, surveys
from bizregister.plans import jobs

QUARTERS = ["mar_jobs", "june_jobs", "sept_jobs", "dec_jobs"]


def cut_cost(values, counts, cuts):
    cost = 0.0
    for a, b in zip(cuts, cuts[1:]):
        mean = np.average(values[a:b], weights=counts[a:b])
        cost += counts[a:b].sum() * np.sqrt(np.average((values[a:b] - mean) ** 2, weights=counts[a:b]))
    return cost


def test_cuts_are_the_best_of_all():
    rng = np.random.default_rng(1)
    for size in (1, 2, 4, 5, 6, 14):
        values = np.sort(rng.choice(200, size, replace=False)).astype(float)
        counts = rng.integers(1, 50, size).astype(float)
        strata = min(5, size)
        best = min(cut_cost(values, counts, [0, *c, size]) for c in combinations(range(1, size), strata - 1))
        assert cut_cost(values, counts, surveys.best_cuts(values, counts, 5)) == pytest.approx(best, abs=1e-6)


def test_cuts_of_many_values_stay_within_one_percent(monkeypatch):
    rng = np.random.default_rng(2)
    values = np.unique((rng.pareto(1.2, 900) * 20).astype(int)).astype(float)
    counts = rng.integers(1, 30, len(values)).astype(float)
    best = cut_cost(values, counts, surveys.best_cuts(values, counts, 5))
    monkeypatch.setattr(surveys, "CUTS", 40)
    assert cut_cost(values, counts, surveys.best_cuts(values, counts, 5)) <= 1.01 * best


def test_strata_cover_the_register(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = jobs.survey_size_strata(spark, folder).collect()
    assert sum(r.enterprises for r in rows) == jobs.all_enterprises(spark, folder).count()
    by_division = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.division, r.stratum)):
        by_division[r.division].append(r)
    for strata in by_division.values():
        assert [r.stratum for r in strata] == list(range(1, len(strata) + 1))
        assert all(a.highest < b.lowest for a, b in zip(strata, strata[1:]))
        assert sum(r.share for r in strata) == pytest.approx(1)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_calibrated_weights_meet_every_total(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    rows = jobs.calibrate_sample_weights(spark, folder).collect()
    sample = {r.ern: r.weight for r in jobs.select_survey_sample(spark, folder).collect()}
    assert {r.ern: r.weight for r in rows} == sample
    current = {}
    for c in sorted(spark.read.parquet(f"{folder}/enterprise_cells.parquet").where("period = '201808'").collect(),
                    key=lambda c: (c.ts, c.value)):
        current.setdefault(c.row_key[::-1], {})[c.qualifier] = c.value.strip()
    in_frame = [e for e in current.values() if e.get("prn", "").startswith("0.") and e["prn"][2:].strip("0").isdigit()]
    for column, kind in (("division", lambda e: e.get("sic07", "")[:2]), ("region", lambda e: e.get("region", "")),
                         ("legal_status", lambda e: e.get("legal_status", ""))):
        known, got = Counter(map(kind, in_frame)), defaultdict(float)
        for r in rows:
            got[r[column]] += r.calibrated
        unseen = sum(n for c, n in known.items() if c not in got)
        largest = min(got, key=lambda c: (-known[c], c))
        for c in got:
            assert got[c] == pytest.approx(known[c] + unseen * (c == largest), rel=1e-6)


def test_impossible_totals_are_named():
    with pytest.raises(surveys.NoSuchWeights, match="region 'N'"):
        surveys.fit_weights({("a", "N", "1"): 1.0, ("b", "S", "1"): 1.0}, [{"a": 3.0, "b": 1.0}, {"N": 1.0, "S": 3.0}, {"1": 4.0}], 50)


def nearest(row, division, donors):
    given = [q for q in QUARTERS if row[q] is not None]
    if len(given) in (0, 4):
        return (*(row[q] for q in QUARTERS), None, None)
    pool = donors.get(division) or [d for each in donors.values() for d in each]
    best = min(((sum(abs(row[q] - d[q]) for q in given), d["payeref"], *(d[q] for q in QUARTERS)) for d in pool), default=None)
    if best is None:
        return (*(row[q] for q in QUARTERS), None, None)
    return (*(best[2 + i] if row[q] is None else row[q] for i, q in enumerate(QUARTERS)), best[1], best[0])


def known_exactly(cells: set, withheld: list) -> set:
    """Withheld cells that the table's sums fix, by linear algebra."""
    regions, divisions = {c[0] for c in cells}, {c[1] for c in cells}
    sums = [[(1 if c[1] is not None else -1) * (c[0] == r) for c in withheld] for r in regions]
    sums += [[(1 if c[0] is not None else -1) * (c[1] == d) for c in withheld] for d in divisions]
    _, s, v = np.linalg.svd(np.array(sums, float))
    free = v[(s > 1e-9).sum():]
    return {c for i, c in enumerate(withheld) if not len(free) or np.abs(free[:, i]).max() < 1e-9}


def test_no_withheld_cell_can_be_calculated_and_none_is_withheld_in_vain():
    rng = random.Random(4)
    for _ in range(40):
        inner = {(f"r{i}", f"d{j}"): rng.randint(1, 99) for i in range(rng.randint(2, 5)) for j in range(rng.randint(2, 6))
                 if rng.random() < 0.8}
        cells = defaultdict(int)
        for (r, d), n in inner.items():
            for cell in {(r, d), (r, None), (None, d), (None, None)}:
                cells[cell] += n
        if len({r for r, _ in inner}) < 2 or len({d for _, d in inner}) < 2:
            continue
        sensitive = {c for c in inner if rng.random() < 0.2}
        protecting = disclosure.protecting_cells(dict(cells), sensitive)
        assert len(protecting) <= 3 * len(sensitive) and not protecting & sensitive
        withheld = sorted(sensitive | protecting, key=str)
        if withheld:
            assert not known_exactly(set(cells), withheld)
        for cell in protecting:
            assert known_exactly(set(cells), [c for c in withheld if c != cell])


def test_protected_table_withholds_turnover(spark, data_root):
    rows = jobs.protect_turnover_table(spark, f"{data_root}/sf0.001").collect()
    assert {"sensitive", "open"} <= {r.status for r in rows}
    assert all((r.turnover is None) == (r.status != "open") for r in rows)
    assert all(r.status == "sensitive" for r in rows if r.enterprises < 3)
