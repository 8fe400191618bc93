"""Legal units of a period: validation, enterprise ids and tax references.

The business index may deliver a unit twice, identically or with different
content. Identical copies count once; a unit id delivered with conflicting
content is set aside (quarantined) and takes no part in the period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizregister.functions.columns import (
    new_ern, pad_reference, present, vat_group, working_props,
)

_COPIES = "_copies"
_VARIANTS = "_variants"


def deliveries(bi: DataFrame) -> DataFrame:
    """Distinct delivered rows with their copy count and their id's variant count.

    One shuffle on ``id`` serves the dedup aggregate (grouping on all
    columns, ``id`` among them) and the per-id window, since hash
    partitioning on ``id`` satisfies both. Clean units and the quarantine
    are both filters of this one frame.
    """
    cols = bi.columns
    distinct_rows = (bi.repartition("id")
                       .groupBy(*cols).agg(F.count(F.lit(1)).alias(_COPIES)))
    return distinct_rows.withColumn(
        _VARIANTS, F.count(F.lit(1)).over(Window.partitionBy("id")))


def quarantine_summary(bi: DataFrame) -> DataFrame:
    """Ids delivered with two or more different rows: ``id, rows, variants``."""
    return (deliveries(bi).where(F.col(_VARIANTS) >= 2)
            .groupBy("id")
            .agg(F.sum(_COPIES).cast("bigint").alias("rows"),
                 F.count(F.lit(1)).cast("bigint").alias("variants")))


def references_only(delivered: DataFrame) -> DataFrame:
    """:func:`deliveries` without the columns that the measures don't need."""
    needed = ["id", "ubrn", "ern", "linked", "PayeRefs", "VatRefs", _COPIES, _VARIANTS]
    return delivered.select(*needed)


def quarantined_rows_of(delivered: DataFrame) -> DataFrame:
    """Each distinct conflicting row of :func:`deliveries`, with its copy count."""
    extra = [c for c in ("ubrn", "ern", "linked") if c in delivered.columns]
    return (delivered.where(F.col(_VARIANTS) >= 2)
            .drop(_VARIANTS, *extra).withColumnRenamed(_COPIES, "copies"))


def clean_units_of(delivered: DataFrame) -> DataFrame:
    """The clean rows of :func:`deliveries`, with ``ubrn`` added if absent."""
    clean = delivered.where(F.col(_VARIANTS) == 1).drop(_COPIES, _VARIANTS)
    if "ubrn" not in clean.columns:
        clean = clean.withColumn("ubrn", F.col("id").cast("string"))
    return clean


def quarantined_rows(bi: DataFrame) -> DataFrame:
    """Each distinct conflicting row, with how often it was delivered."""
    return quarantined_rows_of(deliveries(bi))


def clean_units(bi: DataFrame) -> DataFrame:
    """Delivered units, identical copies once and conflicting ids removed.

    Keeps the delivered columns and adds ``ubrn``, the id as a decimal string.
    """
    return clean_units_of(deliveries(bi))


def attach_enterprises(units: DataFrame, links: DataFrame, period: str) -> DataFrame:
    """Add ``ern`` and ``linked`` to each clean unit.

    ``links`` is one row per legal unit (``ubrn, ern``) decoded from the
    previous period's hierarchy links. A unit without a linked ern gets a
    repeatable new id from :func:`new_ern`; any ern the unit itself
    carries is ignored.
    """
    # Join on the numeric id: the deduplicated units are already hash
    # partitioned by it, so only the links shuffle. A unit's ubrn is always
    # the plain decimal form of its id, so links whose ubrn is not in that
    # form (leading zeros, letters) can match no unit and are left out.
    as_id = F.col("ubrn").try_cast("bigint")
    known = (links.where(as_id.cast("string") == F.col("ubrn"))
             .select(as_id.alias("id"), F.col("ern").alias("_linked_ern")))
    joined = units.join(known, "id", "left")
    return (joined
            .withColumn("linked", F.col("_linked_ern").isNotNull())
            .withColumn("ern", F.coalesce(F.col("_linked_ern"), new_ern("ubrn", period)))
            .drop("_linked_ern"))


def link_units(units_with_ern: DataFrame) -> DataFrame:
    """``ubrn, ern`` with the previous period's ern, null for unlinked units."""
    return units_with_ern.select("ubrn", F.when(F.col("linked"), F.col("ern")).alias("ern"))


def assign_unit_ids(units_with_ern: DataFrame) -> DataFrame:
    """``ubrn, ern, linked`` for every clean unit."""
    return units_with_ern.select("ubrn", "ern", "linked")


def working_proprietors(units: DataFrame) -> DataFrame:
    return units.select("ubrn", F.col("LegalStatus").alias("legal_status"),
                        working_props("LegalStatus").alias("working_props"))


def paye_items(units_with_ern: DataFrame) -> DataFrame:
    """One row per unit and listed PAYE reference (non-blank, repeats kept)."""
    return units_with_ern.select(
        "ubrn", "ern",
        F.explode(F.filter("PayeRefs", lambda x: present(x))).alias("payeref"))


def vat_items(units_with_ern: DataFrame) -> DataFrame:
    """One row per unit and listed VAT reference, padded to 12 digits."""
    refs = F.transform(F.filter("VatRefs", lambda x: x.isNotNull()),
                       lambda x: pad_reference(x))
    return (units_with_ern.select("ubrn", "ern", F.explode(refs).alias("vatref"))
            .withColumn("vat_group", vat_group("vatref")))


def _positioned(items, kind: str, to_ref):
    """Items of one list as (kind, pos, ref) structs, null and blank removed.

    ``pos`` is the 1-based position in the delivered list. A list with no
    usable item yields one placeholder with null ``pos`` and ``ref``.
    """
    tagged = F.transform(items, lambda x, i: F.struct(
        F.lit(kind).alias("kind"), (i + 1).alias("pos"), to_ref(x).alias("ref")))
    kept = F.filter(tagged, lambda s: present(s["ref"]))
    placeholder = F.array(F.struct(
        F.lit(kind).alias("kind"), F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("string").alias("ref")))
    return F.when(F.size(kept) > 0, kept).otherwise(placeholder)


def explode_references(units: DataFrame) -> DataFrame:
    """One row per unit, kind ("PAYE" or "VAT") and listed reference.

    VAT references are padded to 12 digits and carry their group; a unit
    with no usable reference of a kind keeps one row with a null ``ref``.
    """
    paye = _positioned(F.col("PayeRefs"), "PAYE", lambda x: x)
    vat = _positioned(F.col("VatRefs"), "VAT", lambda x: pad_reference(x))
    return (units.select("ubrn", F.inline(F.concat(paye, vat)))
            .withColumn("vat_group",
                        F.when(F.col("kind") == "VAT", vat_group("ref")))
            .select("ubrn", "kind", "pos", "ref", "vat_group"))


# Sequence numbers are written "11" followed by seven digits.
SEQUENCE_PREFIX = "11"
SEQUENCE_DIGITS = 7
SEQUENCE_MAX = 10 ** SEQUENCE_DIGITS - 1


class SequenceExhausted(RuntimeError):
    """The batch would need numbers beyond the seven-digit range."""


def assign_sequential_ids(units: DataFrame, last: int = 0,
                          buckets: int | None = None) -> DataFrame:
    """Number ``units`` (one row per ``ubrn``) as last+1 .. last+n.

    No global sort: units are hashed into buckets, numbered within each
    bucket by a window, and shifted by the sizes of the buckets before it.
    The per-bucket counts are as many rows as buckets, so broadcasting
    them is safe. Fails before producing anything when the range would
    pass 9,999,999. ``units`` is read three times: pass it as a table.
    """
    spark = units.sparkSession
    n = units.count()
    if last + n > SEQUENCE_MAX:
        raise SequenceExhausted(
            f"{n} new ids after {last} exceed {SEQUENCE_MAX}")
    b = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    hashed = units.select("ubrn").withColumn(
        "_bucket", F.pmod(F.xxhash64("ubrn"), F.lit(b)))
    sizes = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    numbered = hashed.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy("ubrn")))
    seq = (F.lit(last) + F.col("_offset") + F.col("_rank")).cast("bigint")
    return (numbered.join(F.broadcast(offsets), "_bucket")
            .select("ubrn", seq.alias("seq"))
            .withColumn("id", F.concat(F.lit(SEQUENCE_PREFIX),
                                       F.lpad(F.col("seq").cast("string"),
                                              SEQUENCE_DIGITS, "0"))))
