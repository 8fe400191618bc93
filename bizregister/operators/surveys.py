"""Business surveys: size strata to sample from, and weights that add up to known totals."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizregister.operators.statistics import industry_division

#: Places at which a division may be cut, before each cut moves to the best value nearby.
CUTS = 1000


def spread(n: np.ndarray, total: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Number times standard deviation, from the number, the total and the total of squares."""
    return np.sqrt(np.maximum(n * squares - total * total, 0))


def best_cuts(values: np.ndarray, counts: np.ndarray, strata: int) -> list[int]:
    """Where to cut sorted different values into strata so that the sum of N x S is smallest.

    Returns the first position of each stratum, and the number of values. With
    more values than ``CUTS``, the best of evenly spread places are found first,
    and then every cut moves to the best value between its neighbours until
    none moves.
    """
    shifted = values - np.average(values, weights=counts)  # keeps the squares small
    n, total, squares = (np.concatenate([[0.0], np.cumsum(x)])
                         for x in (counts, counts * shifted, counts * shifted * shifted))
    cost = lambda a, b: spread(n[b] - n[a], total[b] - total[a], squares[b] - squares[a])
    strata, last = min(strata, len(values)), len(values)
    places = np.arange(last + 1)
    if last > CUTS:
        by_value = np.searchsorted(values, np.linspace(values[0], values[-1], CUTS // 2))
        by_count = np.searchsorted(n, np.linspace(0, n[-1], CUTS // 2))
        places = np.unique(np.concatenate([np.arange(strata), by_value, np.minimum(by_count, last), [last]]))
    least, froms = cost(0, places), []
    least[0] = np.inf
    for _ in range(strata - 1):
        options = least[:, None] + np.where(places[:, None] < places, cost(places[:, None], places), np.inf)
        froms.append(options.argmin(0))
        least = options.min(0)
    at = len(places) - 1
    cuts = [at := f[at] for f in reversed(froms)][::-1]
    cuts, moved = [0, *places[cuts].tolist(), last], last > CUTS
    while moved:
        moved = False
        for i in range(1, strata):
            between = np.arange(cuts[i - 1] + 1, cuts[i + 1])
            costs = cost(cuts[i - 1], between) + cost(between, cuts[i + 1])
            best = int(between[costs.argmin()])
            if costs.min() < costs[cuts[i] - between[0]] * (1 - 1e-12):
                cuts[i], moved = best, True
    return cuts


def size_strata(enterprises: DataFrame, strata: int = 5) -> DataFrame:
    """Cut each industry division by employment into the strata that gain a sample most.

    ``enterprises`` has ``sic07, employment``. Enterprises are first counted by
    employment value, so that a division's task holds its different values only.
    ``share`` is the part of a division's sample that a stratum should get.
    """
    sizes = (enterprises.select(industry_division(F.col("sic07")).alias("division"),
                                F.coalesce("employment", F.lit(0)).cast("bigint").alias("employment"))
             .groupBy("division", "employment").agg(F.count("*").alias("enterprises")))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("employment")
        values, counts = rows["employment"].to_numpy(), rows["enterprises"].to_numpy()
        cuts, out = best_cuts(values.astype(float), counts.astype(float), strata), []
        for i, (a, b) in enumerate(zip(cuts, cuts[1:]), 1):
            v, c = values[a:b], counts[a:b]
            deviation = float(np.sqrt(np.average((v - np.average(v, weights=c)) ** 2, weights=c)))
            out.append((rows["division"].iloc[0], i, v[0], v[-1], c.sum(), (v * c).sum(), deviation))
        out = pd.DataFrame(out, columns=["division", "stratum", "lowest", "highest", "enterprises", "employment", "deviation"])
        weight = out["enterprises"] * out["deviation"]
        out["share"] = weight / weight.sum() if weight.sum() else out["enterprises"] / out["enterprises"].sum()
        return out

    return sizes.groupBy("division").applyInPandas(
        cut, "division string, stratum int, lowest bigint, highest bigint, enterprises bigint, employment bigint, "
             "deviation double, share double")


class NoSuchWeights(RuntimeError):
    """No positive weights of the sample add up to all known totals."""


def fit_weights(cells: dict[tuple, float], totals: list[dict[str, float]], rounds: int = 10_000) -> dict[tuple, float]:
    """Factor of each cell such that cell weight times factor adds up to every known total.

    ``cells`` maps a category of each kind to the sampled weight, ``totals`` has
    the known totals of each kind. All totals of a kind are met in turn until all
    kinds agree (iterative proportional fitting).
    """
    factors = [dict.fromkeys(known, 1.0) for known in totals]

    def fitted(cell: tuple) -> float:
        out = 1.0
        for factor, category in zip(factors, cell):
            out *= factor[category]
        return out

    for _ in range(rounds):
        off = []
        for kind, known in enumerate(totals):
            sums = defaultdict(float)
            for cell, weight in cells.items():
                sums[cell[kind]] += weight * fitted(cell)
            off += [(kind, c) for c, total in known.items() if abs(sums[c] - total) > 1e-9 * total]
            for category, total in known.items():
                factors[kind][category] *= total / sums[category]
        if not off:
            return {cell: fitted(cell) for cell in cells}
    raise NoSuchWeights("no weights add up to the totals of " + ", ".join(
        f"{['division', 'region', 'legal status'][kind]} {category!r}" for kind, category in off))


def calibrate_weights(frame: DataFrame, sample: DataFrame) -> DataFrame:
    """Adjust survey weights so that the sample adds up to the frame by division, region and legal status.

    ``frame`` has ``ern, division, region, legal_status`` of every enterprise
    that could be selected; ``sample`` has ``ern, weight``. A category without
    a selected enterprise is counted in the largest selected one of its kind. A
    sample has a fixed number of enterprises a division, so its categories fit
    on the driver.
    """
    kinds = ["division", "region", "legal_status"]
    chosen = sample.select("ern", "weight").join(frame, "ern").select("ern", *kinds, "weight")
    cells = {tuple(r[c] for c in kinds): r.weight
             for r in chosen.groupBy(*kinds).agg(F.sum("weight").alias("weight")).collect()}
    counts = frame.select(F.explode(F.array(*(F.struct(F.lit(i).alias("kind"), F.col(c).alias("category"))
                                              for i, c in enumerate(kinds)))).alias("_")).groupBy("_.kind", "_.category").count()
    totals = [{} for _ in kinds]
    for r in counts.collect():
        totals[r.kind][r.category] = float(r["count"])
    for i, known in enumerate(totals):
        sampled = {cell[i] for cell in cells}
        left = sum(known.pop(c) for c in set(known) - sampled)
        if known:
            known[min(known, key=lambda c: (-known[c], c))] += left
    factors = [(*cell, factor) for cell, factor in (fit_weights(cells, totals) if cells else {}).items()]
    factors = frame.sparkSession.createDataFrame(factors, ", ".join(f"{c} string" for c in kinds) + ", _factor double")
    return chosen.join(factors, kinds).select("ern", *kinds, "weight", (F.col("weight") * F.col("_factor")).alias("calibrated"))
