"""Training rows from pairs of preferred and rejected conversations.

Both conversations of a pair usually begin alike. Their longest common run of
first turns is rendered once, as the prompt; what follows in each is its
completion. A completion's mask tells which characters to learn from: those of
the assistant's turns, not those of other speakers.

All marks begin with "<|". Where a text or role holds that itself, it is written
"<||", so that no text can end its turn or begin another.

Everything is DataFrame work; texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is written, around its text. The mask covers the text and the end mark.
BEFORE, AFTER = "<|{role}|>\n", "<|end|>\n"


def _heading(role: Column) -> Column:
    start, end = BEFORE.split("{role}")
    return F.concat(F.lit(start), role, F.lit(end))


def escaped(text: Column) -> Column:
    """The text without marks: each "<|" gets another bar. Replacing "<||" by "<|" restores it."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("<||"))


def _turns(table: DataFrame, name: str, pair_col: str) -> DataFrame:
    """All turns of each conversation in order, as an array of (turn, role, text)."""
    turn = F.struct(F.col("turn"), escaped(F.col("role")).alias("role"), escaped(F.col("text")).alias("text"))
    return (table.where(F.col(pair_col).isNotNull()).groupBy(F.col(pair_col).alias("pair"))
            .agg(F.array_sort(F.collect_set(turn)).alias(name)))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_heading(t["role"]), t["text"], F.lit(AFTER))), "")


def _mask(turns: Column, learn_from: str) -> Column:
    """(start, end) of each part of the rendered turns to learn from, in characters."""
    def add(state: Column, t: Column) -> Column:
        start = state["at"] + F.length(_heading(t["role"]))
        end = start + F.length(t["text"]) + len(AFTER)
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(t["role"] == learn_from, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(turns, empty, add)["spans"]


def preference_rows(chosen: DataFrame, rejected: DataFrame, pair_col: str = "pair_id",
                    learn_from: str = "assistant") -> DataFrame:
    """One row for each pair: ``prompt``, ``chosen``, ``chosen_mask``, ``rejected``, ``rejected_mask``.

    Both tables hold turns (pair, turn, role, text). Turns are alike if role and
    text are; their numbers only give the order. Repeated rows count once, turns
    of one number stand in order of role and text, and null roles and texts are
    empty. Pairs that lack one side, and rows without a pair id, are left out.
    ``prompt_turns`` counts the common turns; equal conversations have empty
    completions.
    """
    pairs = _turns(chosen, "chosen", pair_col).join(_turns(rejected, "rejected", pair_col), "pair")
    alike = F.zip_with("chosen", "rejected", lambda a, b: F.coalesce(
        (a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    # The place of the first difference; arrays count from 1, and 0 means none.
    first = F.array_position(alike, False)
    pairs = pairs.withColumn("prompt_turns", F.when(first == 0, F.size("chosen")).otherwise(first - 1).cast("int"))
    rest = lambda side: F.slice(side, F.col("prompt_turns") + 1, F.greatest(F.size(side), F.lit(1)))
    return pairs.select(
        F.col("pair").alias(pair_col), "prompt_turns", _render(F.slice("chosen", 1, F.col("prompt_turns"))).alias("prompt"),
        _render(rest("chosen")).alias("chosen"), _mask(rest("chosen"), learn_from).alias("chosen_mask"),
        _render(rest("rejected")).alias("rejected"), _mask(rest("rejected"), learn_from).alias("rejected_mask"))
