"""The register over time: from when to when an attribute had which value.

Stored cells and the change feed both say what happened to an attribute at a
moment: it got a value, or it ended. Sorted by time, these moments give the
spans in which a value held. The order of arrival plays no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizregister.operators.changes import DELETE_ATTRIBUTE, DELETE_RECORD, PUT, addressable

ATTRIBUTE = ["row_key", "family", "qualifier"]
SPAN_OF = ["ern", "family", "attribute"]


def _lapses(cells: DataFrame) -> DataFrame:
    """Attributes that a period holds and the next held period lacks end with that next month's first day."""
    held = sorted(r.period for r in cells.select("period").distinct().collect())
    following = F.create_map(*(F.lit(x) for pair in zip(held, held[1:]) for x in pair)) if held[1:] else None
    if following is None:
        return cells.select(*ATTRIBUTE, "ts", "value").limit(0)
    periods = F.col("periods")
    lapsed = F.filter(periods, lambda p: following[p].isNotNull() & ~F.array_contains(periods, following[p]))
    first_day = F.to_utc_timestamp(F.to_timestamp(following[F.col("period")], "yyyyMM"), F.current_timezone())
    return (cells.groupBy(*ATTRIBUTE).agg(F.collect_set("period").alias("periods"))
            .select(*ATTRIBUTE, F.explode(lapsed).alias("period"))
            .select(*ATTRIBUTE, first_day.alias("ts"), F.lit(None).cast("string").alias("value")))


def attribute_history(cells: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per longest span in which an attribute keeps one value.

    ``cells`` are all stored versions of all periods; ``changes`` is the change
    feed. Columns: ``ern, family, attribute, value, valid_from, valid_to``;
    ``valid_from`` belongs to the span, ``valid_to`` doesn't and is null for a
    value that still holds. At equal time an end beats a value, and of several
    values the largest in text order counts.
    """
    changes = addressable(changes)
    moment = [*ATTRIBUTE, "ts", "value"]
    ended = lambda df: df.select(*ATTRIBUTE, "ts", F.lit(None).cast("string").alias("value"))
    points = (cells.select(*moment).union(changes.where(F.col("op") == PUT).select(*moment))
              .union(ended(changes.where(F.col("op") == DELETE_ATTRIBUTE))).union(_lapses(cells)))
    # A deleted record ends each attribute that it ever had: a few dozen a record.
    deletes = changes.where(F.col("op") == DELETE_RECORD).select("row_key", "ts").distinct()
    attributes = points.select(*ATTRIBUTE).join(deletes.select("row_key").distinct(), "row_key", "left_semi").distinct()
    points = points.union(ended(attributes.join(deletes, "row_key")))

    states = points.repartition(*ATTRIBUTE).groupBy(*ATTRIBUTE, "ts").agg(
        F.when(~F.max(F.col("value").isNull()), F.max("value")).alias("value"))
    in_time = Window.partitionBy(*ATTRIBUTE).orderBy("ts")
    turns = states.withColumn("_before", F.lag("value").over(in_time)).where(~F.col("value").eqNullSafe(F.col("_before")))
    return (turns.withColumn("valid_to", F.lead("ts").over(in_time)).where("value is not null")
            .select(F.reverse("row_key").alias("ern"), "family", F.col("qualifier").alias("attribute"), "value",
                    F.col("ts").alias("valid_from"), "valid_to"))


def register_on(history: DataFrame, moment: Column) -> DataFrame:
    """The register as it was at a moment: ``ern, family, attribute, value``."""
    return (history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
            .select(*SPAN_OF, "value"))


def values_before(history: DataFrame, questions: DataFrame) -> DataFrame:
    """Add to each question the value that its attribute had just before ``ts``.

    ``questions`` has ``ern, family, attribute, ts`` and any further columns.
    Questions are sorted in among the moments at which values change, so an
    attribute with a long history and many questions takes no more than a sort.
    """
    further = [c for c in questions.columns if c not in (*SPAN_OF, "ts")]
    asked = questions.select(*SPAN_OF, "ts", F.lit(0).alias("_rank"), F.lit(None).cast("struct<value: string>").alias("_state"),
                             F.struct(F.lit(True).alias("_asked"), *further).alias("_question"))
    state = lambda time, rank, value: history.where(F.col(time).isNotNull()).select(
        *SPAN_OF, F.col(time).alias("ts"), F.lit(rank).alias("_rank"), F.struct(value.alias("value")).alias("_state"),
        F.lit(None).cast(asked.schema["_question"].dataType).alias("_question"))
    points = asked.union(state("valid_to", 1, F.lit(None).cast("string"))).union(state("valid_from", 2, F.col("value")))
    earlier = Window.partitionBy(*SPAN_OF).orderBy("ts", "_rank").rowsBetween(Window.unboundedPreceding, 0)
    return (points.withColumn("_latest", F.last("_state", ignorenulls=True).over(earlier))
            .where("_question is not null")
            .select(*SPAN_OF, "ts", *(F.col(f"_question.{c}").alias(c) for c in further),
                    F.col("_latest.value").alias("value")))


def change_audit(changes: DataFrame, history: DataFrame, described_by: tuple[str, ...] = ("name", "sic07", "employment"),
                 family: str = "d") -> DataFrame:
    """Every different change with the value it replaced and what the enterprise was just before.

    A change that arrives late is shown with the state at its own time.
    """
    change = ["ern", "family", "op", "attribute", "ts", "new_value"]
    put = F.col("op") == PUT
    rows = addressable(changes).select(
        F.reverse("row_key").alias("ern"), "family", "op",
        F.when(F.col("op") != DELETE_RECORD, F.col("qualifier")).alias("attribute"), "ts",
        F.when(put, F.col("value")).alias("new_value")).distinct()
    questions = [F.struct(F.lit("old_value").alias("role"), F.col("family"), F.col("attribute")),
                 *(F.struct(F.lit(name).alias("role"), F.lit(family).alias("family"), F.lit(name).alias("attribute"))
                   for name in described_by)]
    asked = rows.select("ern", "ts", F.struct(*change).alias("change"), F.explode(F.array(*questions)).alias("q")).select(
        "ern", "q.family", "q.attribute", "ts", "change", "q.role")
    answers = values_before(history, asked)
    return answers.groupBy("change").agg(*(
        F.max(F.when(F.col("role") == role, F.col("value"))).alias(role) for role in ("old_value", *described_by))
    ).select("change.*", "old_value", *described_by)
