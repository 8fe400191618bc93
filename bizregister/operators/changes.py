"""Change sets against the register and how they are applied.

A change set is a DataFrame ``(key, family, attribute, value, op)`` where
``op`` is ``put``, ``delete_attribute`` (one cell) or ``delete_record``
(every cell of a key). A batch applies all deletes first, then all puts,
which makes applying the same batch twice the same as applying it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PUT = "put"
DELETE_ATTRIBUTE = "delete_attribute"
DELETE_RECORD = "delete_record"

# Stored enterprise attributes that survive a reload of measures.
ENTERPRISE_KEEP = [
    "ern", "prn", "entref", "name", "trading_style", "address1", "address2",
    "address3", "address4", "address5", "postcode", "sic07", "legal_status",
    "working_props",
]


def retract_attributes_except(current: DataFrame, keep: list[str] = ENTERPRISE_KEEP) -> DataFrame:
    """Delete every current cell whose qualifier is outside ``keep`` (exact match)."""
    return current.where(~F.col("qualifier").isin(keep)).select(
        F.col("row_key").alias("key"), "family",
        F.col("qualifier").alias("attribute"), F.lit(DELETE_ATTRIBUTE).alias("op"))


def retract_records(record_keys: DataFrame, linked_erns: DataFrame,
                    family: str = "d") -> DataFrame:
    """Delete whole enterprise records whose ern no unit links to any more.

    ``record_keys`` holds distinct stored ``row_key``s (reversed erns);
    ``linked_erns`` the erns units still link to.
    """
    keys = record_keys.select("row_key", F.reverse("row_key").alias("ern"))
    # Record keys are distinct already, so each selected record gives one row.
    return (keys.join(linked_erns.select("ern"), "ern", "left_anti")
            .select(F.col("row_key").alias("key"), F.lit(family).alias("family"),
                    F.lit(DELETE_RECORD).alias("op")))


def departed_units(current_links: DataFrame, index_ids: DataFrame) -> DataFrame:
    """``ubrn`` of the legal units that have links but are no longer in the index (``index_ids``)."""
    linked = current_links.where(F.col("row_key").startswith("LEU~")).select(F.substring("row_key", 5, 1 << 30).alias("ubrn"))
    return linked.distinct().join(index_ids.select("ubrn"), "ubrn", "left_anti")


def retract_links(current_links: DataFrame, departed: DataFrame) -> DataFrame:
    """Retract the links of legal units that left the index.

    For each such unit, every qualifier of its ``LEU~`` record but ``p_ENT``
    is deleted, and each ``CH~``, ``VAT~`` or ``PAYE~`` record pointing back
    to it is deleted whole. ``departed`` comes from :func:`departed_units` and
    is read twice: pass it as a table.
    """
    attributes = (current_links.where(F.col("row_key").startswith("LEU~") & (F.col("qualifier") != "p_ENT"))
                  .withColumn("ubrn", F.substring("row_key", 5, 1 << 30))
                  .join(departed, "ubrn", "left_semi")
                  .select(F.col("row_key").alias("key"), "family",
                          F.col("qualifier").alias("attribute"),
                          F.lit(DELETE_ATTRIBUTE).alias("op")))
    back_links = (current_links
                  .where(F.col("row_key").rlike(r"^(CH|VAT|PAYE)~")
                         & (F.col("qualifier") == "p_LEU"))
                  .join(departed.withColumnRenamed("ubrn", "value"), "value", "left_semi")
                  .select(F.col("row_key").alias("key"), "family",
                          F.lit(None).cast("string").alias("attribute"),
                          F.lit(DELETE_RECORD).alias("op")))
    # Current cells are unique per coordinate and a reference record holds
    # one p_LEU cell, so neither part repeats a row.
    return attributes.unionByName(back_links)


def addressable(changes: DataFrame) -> DataFrame:
    """Drop events that can't set or delete a cell.

    The register holds no cell without a qualifier or a value, so puts that
    lack either, and attribute deletes without a qualifier, mean nothing.
    """
    op = F.col("op")
    return changes.where((op == DELETE_RECORD) | (
        F.col("qualifier").isNotNull() & ((op != PUT) | F.col("value").isNotNull())))


def apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge one batch of changes into current cells.

    ``snapshot``: ``row_key, family, qualifier, value``. ``changes``:
    ``row_key, family, qualifier, value, op, ts``. Deletes apply first
    regardless of time; then, per cell, the put with the latest ``ts``
    sets the value. Everything is anti joins and one aggregate, so no record
    is ever gathered whole.
    """
    cell = ["row_key", "family", "qualifier"]
    # Repeated events need no dedup pass: deletes reduce to distinct keys and
    # puts to a maximum, neither of which a copy can change.
    changes = addressable(changes)
    op = F.col("op")
    dropped_records = changes.where(op == DELETE_RECORD).select("row_key").distinct()
    dropped_cells = changes.where(op == DELETE_ATTRIBUTE).select(*cell).distinct()
    latest = F.max(F.struct("ts", "value")).alias("_latest")
    puts = (changes.where(op == PUT).groupBy(*cell).agg(latest)
            .select(*cell, F.col("_latest.value").alias("value")))
    kept = (snapshot.select(*cell, "value")
            .join(dropped_records, "row_key", "left_anti")
            .join(dropped_cells, cell, "left_anti")
            .join(puts.select(*cell), cell, "left_anti"))
    return kept.unionByName(puts)


def period_change_set(old: DataFrame, new: DataFrame, family: str = "d") -> DataFrame:
    """Changes that turn ``old`` cells into ``new`` ones, deletes to apply first.

    ``old``: current ``row_key, qualifier, value``. ``new``: export rows
    ``key, attribute, value``. Puts for new or changed cells,
    ``delete_attribute`` for cells a kept record lost, ``delete_record``
    (once) for records that are gone.

    Both sides are unioned; windows within each record (a few dozen cells at
    most) then compare old and new values of a cell and tell whether the
    record survives. There is no join, and each side is read once. Sides that
    both come clustered by record are not shuffled again; else the union is
    shuffled once on the record key.
    """
    side = F.col("_is_new")
    cells = (old.select(F.col("row_key").alias("key"), F.col("qualifier").alias("attribute"),
                        "value", F.lit(False).alias("_is_new"))
             .unionByName(new.select("key", "attribute", "value",
                                     F.lit(True).alias("_is_new"))))
    # One order for all of a record's windows, so that its cells are sorted once.
    in_order = Window.partitionBy("key").orderBy("attribute", "_is_new")
    record = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cell = Window.partitionBy("key", "attribute")
    old_value = F.max(F.when(~side, F.col("value"))).over(cell)
    in_old = F.max((~side).cast("int")).over(cell) == 1
    in_new = F.max(side.cast("int")).over(cell) == 1
    record_kept = F.max(side.cast("int")).over(record) == 1
    first_cell = F.row_number().over(in_order) == 1
    op = (F.when(side & (~in_old | ~old_value.eqNullSafe(F.col("value"))), F.lit(PUT))
           .when(~side & ~in_new & record_kept, F.lit(DELETE_ATTRIBUTE))
           .when(~side & ~record_kept & first_cell, F.lit(DELETE_RECORD)))
    x = cells.select("key", "attribute", "value", op.alias("op")).where(F.col("op").isNotNull())
    return x.select(
        "key", F.lit(family).alias("family"),
        F.when(F.col("op") != DELETE_RECORD, F.col("attribute")).alias("attribute"),
        F.when(F.col("op") == PUT, F.col("value")).alias("value"),
        "op")


def compare_links(current_links: DataFrame, new_links: DataFrame) -> DataFrame:
    """One row per link cell: its ``old`` and ``new`` value, and whether it is ``untouched``.

    Only the links of legal units are replaced. Enterprise markers and the
    links of local and reporting units are untouched.
    """
    rk = F.col("row_key")
    replaced = rk.rlike("^(LEU|CH|VAT|PAYE)~") | (rk.startswith("ENT~") & (F.col("value") == "LEU"))
    null = F.lit(None).cast("string")
    old = current_links.where(F.col("family") == "l").select(
        rk.alias("key"), F.col("qualifier").alias("attribute"),
        F.when(replaced, F.col("value")).alias("old"), null.alias("new"), (~replaced).alias("untouched"))
    new = new_links.select(rk.alias("key"), F.col("qualifier").alias("attribute"), null.alias("old"),
                           F.col("value").alias("new"), F.lit(False).alias("untouched"))
    return old.unionByName(new).groupBy("key", "attribute").agg(
        F.max("old").alias("old"), F.min("new").alias("new"), F.max("untouched").alias("untouched"))


def surviving_records(compared: DataFrame) -> DataFrame:
    """Keys of :func:`compare_links` that keep or gain a cell."""
    return compared.where("new is not null or untouched").select("key").distinct()


def link_period_change_set(compared: DataFrame, surviving: DataFrame) -> DataFrame:
    """Changes that replace the old legal-unit links by the new ones, deletes to apply first.

    Both inputs are read more than once, and an enterprise may have very many
    links: write them as tables, so that Spark can split its join.
    """
    null = F.lit(None).cast("string")
    row = lambda df, attribute, value, op: df.select(
        "key", F.lit("l").alias("family"), attribute.alias("attribute"), value.alias("value"), F.lit(op).alias("op"))
    puts = compared.where("new is not null and (old is null or old != new)")
    lost = compared.where("old is not null and new is null").select("key", "attribute")
    return (row(puts, F.col("attribute"), F.col("new"), PUT)
            .unionByName(row(lost.join(surviving, "key", "left_semi"), F.col("attribute"), null, DELETE_ATTRIBUTE))
            .unionByName(row(lost.select("key").distinct().join(surviving, "key", "left_anti"), null, null, DELETE_RECORD)))
