"""Matching delivered units without an id to the legal units of the register.

Two records of the same business rarely agree in everything: names change and
businesses move. How much each agreement and each difference counts is learned
from the data itself. For records that don't belong together, the chance to
agree follows from how common the values are. For records that do, it is
estimated by expectation maximisation over the patterns of agreement among the
candidate pairs. No known pairs are needed.

Only pairs that agree on enough to be the same business are ever formed. They
meet on keys made of several fields.
"""

from __future__ import annotations

from functools import reduce
from operator import mul
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ["name", "address", "postcode", "industry", "legal_status"]

#: Fields that two records must share to be compared.
KEYS = [
    ["address"], ["address", "name"], ["address", "industry", "legal_status"],
    ["name", "postcode"], ["name", "industry", "legal_status"],
    FIELDS,
]

#: A key that more known units share than this tells none of them from the others. What else
#: a record shares with one of them makes a longer key, so the pair is found there.
MOST_PER_KEY = 50

#: Levels of each comparison, 0 for a difference. Name and place stand alone: a business that moves
#: changes its address and its postcode together, so these two are one comparison.
LEVELS = {"name": 2, "place": 4, "industry": 2, "legal_status": 2}


class Weights(NamedTuple):
    """Chance of each level among pairs of the same business and among all others.

    ``prior`` is the share of all possible pairs that are the same business.
    """

    same: dict[str, list[float]]
    other: dict[str, list[float]]
    prior: float


def comparable(units: DataFrame, unit_id: str, name: str, address: list[str], postcode: str,
               industry: str, legal_status: str) -> DataFrame:
    """``id`` and the compared fields, without regard to case and white space; blank is null."""
    def clean(c: Column) -> Column:
        text = F.trim(F.regexp_replace(F.upper(c), r"\s+", " "))
        return F.when(text != "", text)

    return units.select(
        F.col(unit_id).cast("string").alias("id"), clean(F.col(name)).alias("name"),
        clean(F.concat_ws(" ", *address)).alias("address"), clean(F.col(postcode)).alias("postcode"),
        clean(F.col(industry)).alias("industry"), clean(F.col(legal_status)).alias("legal_status"))


def _keys(units: DataFrame, id_name: str) -> DataFrame:
    """One row per record and key whose fields it all has."""
    keys = [F.when(reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in fields)), F.xxhash64(F.lit(i), *fields))
            for i, fields in enumerate(KEYS)]
    return units.select(F.col("id").alias(id_name), F.explode(F.array_compact(F.array(*keys))).alias("key"))


def candidate_pairs(records: DataFrame, known: DataFrame, most_per_key: int = MOST_PER_KEY) -> DataFrame:
    """Distinct ``record, ubrn`` pairs that share a key; keys of very many known units are left out."""
    keys = _keys(known, "ubrn")
    telling = keys.groupBy("key").agg(F.count("*").alias("_units")).where(F.col("_units") <= most_per_key)
    return (keys.join(telling, "key").join(_keys(records, "record"), "key")
            .select("record", "ubrn").distinct())


def compare(pairs: DataFrame, records: DataFrame, known: DataFrame) -> DataFrame:
    """Add the level of each comparison to the pairs, null where a side lacks the value.

    ``name_share`` is how common the pair's known name is among all other records
    of both sides; half a record more is assumed, as no name is impossible.
    """
    both = records.select("name").union(known.select("name"))
    others = F.greatest(F.count("*") - 2, F.lit(0)) + 0.5
    shares = both.groupBy("name").agg((others / F.lit(max(both.count(), 1))).alias("name_share"))
    side = lambda df, key, tag: df.select(F.col("id").alias(key), *(F.col(c).alias(f"{tag}_{c}") for c in FIELDS))
    both = (pairs.join(side(records, "record", "a"), "record").join(side(known, "ubrn", "b"), "ubrn")
            .join(shares.withColumnRenamed("name", "b_name"), "b_name", "left"))
    same = lambda c: F.col(f"a_{c}") == F.col(f"b_{c}")
    address, postcode = F.coalesce(same("address"), F.lit(False)), F.coalesce(same("postcode"), F.lit(False))
    place = F.when(F.coalesce(same("address"), same("postcode")).isNotNull(),
                   2 * address.cast("int") + postcode.cast("int"))
    return both.select("record", "ubrn", same("name").cast("int").alias("name"), place.alias("place"),
                       same("industry").cast("int").alias("industry"),
                       same("legal_status").cast("int").alias("legal_status"), "name_share")


def chance_levels(records: DataFrame, known: DataFrame) -> dict[str, list[float]]:
    """How often a random record and a random known unit reach each level.

    Values are counted on both sides and the counts multiplied, so no pair is formed.
    """
    parts = {"name": ["name"], "address": ["address"], "postcode": ["postcode"], "both": ["address", "postcode"],
             "industry": ["industry"], "legal_status": ["legal_status"]}

    def counts(df: DataFrame, n: str) -> DataFrame:
        values = [F.struct(F.lit(part).alias("part"), F.concat_ws("\n", *fields).alias("value"),
                           reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in fields)).alias("there"))
                  for part, fields in parts.items()]
        return df.select(F.inline(F.array(*values))).where("there").groupBy("part", "value").agg(F.count("*").alias(n))

    rows = (counts(records, "n").join(counts(known, "m"), ["part", "value"])
            .groupBy("part").agg(F.sum(F.col("n").cast("double") * F.col("m")).alias("pairs")).collect())
    every = max(records.count() * known.count(), 1)
    agree = dict.fromkeys(parts, 0.0) | {r.part: r.pairs / every for r in rows}
    two = lambda p: [1 - p, p]
    place = [agree["postcode"] - agree["both"], agree["address"] - agree["both"], agree["both"]]
    return {"name": two(agree["name"]), "place": [1 - sum(place), *place],
            "industry": two(agree["industry"]), "legal_status": two(agree["legal_status"])}


def learn_weights(compared: DataFrame, records: DataFrame, known: DataFrame, rounds: int = 100) -> Weights:
    """Expectation maximisation over the patterns of agreement (at most 135) and their counts."""
    patterns = compared.groupBy(*LEVELS).count().collect()
    every = max(records.count() * known.count(), 1)
    floor = 1 / every
    at_random = chance_levels(records, known)
    other = {c: [max(p, floor) for p in levels] for c, levels in at_random.items()}
    same = {c: [0.1 / (n - 1)] * (n - 1) + [0.9] for c, n in LEVELS.items()}
    prior = 0.5 / max(known.count(), 1)
    for _ in range(rounds):
        belief = []
        for row in patterns:
            seen = [(c, row[c]) for c in LEVELS if row[c] is not None]
            odds = prior / (1 - prior) * reduce(mul, (same[c][level] / other[c][level] for c, level in seen), 1.0)
            belief.append((row["count"] * odds / (1 + odds), seen))
        matches = sum(n for n, _ in belief)
        if not matches:
            break
        before, prior = prior, min(matches / every, 0.5)
        for c, levels in LEVELS.items():
            sums = [1e-3] * levels  # no level is ever impossible
            for n, seen in belief:
                for name, level in seen:
                    if name == c:
                        sums[level] += n
            same[c] = [s / sum(sums) for s in sums]
            # Random pairs include those of the same business, which don't count here.
            rest = [max(p * every - s, 0.5) for p, s in zip(at_random[c], sums)]
            other[c] = [r / sum(rest) for r in rest]
        if abs(prior - before) < 1e-9 * prior:
            break
    return Weights(same, other, prior)


def pair_odds(weights: Weights) -> Column:
    """Odds that a compared pair is the same business; a rare name counts for more than a common one."""
    odds = F.lit(weights.prior / (1 - weights.prior))
    for c in LEVELS:
        factor = F.lit(1.0)
        for level, (p, q) in enumerate(zip(weights.same[c], weights.other[c])):
            chance = F.col("name_share") if c == "name" and level else F.lit(q)
            factor = F.when(F.col(c) == level, F.lit(p) / chance).otherwise(factor)
        odds = odds * factor
    return odds


def best_matches(odds: DataFrame) -> DataFrame:
    """``record, ubrn, probability`` of the pairs that are more likely right than wrong.

    ``odds`` has ``record, ubrn, odds``. Every other pair of the same record or
    of the same known unit is a rival. A pair above one half outweighs all its
    rivals together, so no record and no known unit is matched twice.
    """
    of_record = odds.groupBy("record").agg(F.sum("odds").alias("_all"), F.max_by("ubrn", "odds").alias("ubrn"),
                                           F.max("odds").alias("odds")).where("odds > 1 + _all - odds")
    of_unit = odds.groupBy("ubrn").agg(F.sum("odds").alias("_rivals"))
    probability = F.col("odds") / (1 + F.col("_all") + F.col("_rivals") - F.col("odds"))
    return (of_record.join(of_unit, "ubrn").select("record", "ubrn", probability.alias("probability"))
            .where("probability > 0.5"))
