"""The period job: from delivered inputs to the published enterprise register.

:class:`RegisterInputs` names the input tables of a run; :class:`PeriodPlan`
builds the DataFrames of one period from them, each once, so that every
step of the job and every report reuses the same plan. The plan writes only
the intermediate tables it shares between steps; :func:`run_period` runs
the whole job and publishes its outputs.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizregister import schemas
from bizregister.operators import enterprises as ent
from bizregister.operators.geography import region_lookup
from bizregister.operators import changes, links, matching, payroll, sub_units, turnover, units
from bizregister.operators.links import units_from_links
from bizregister.operators.reshape import (
    key_tail, pivot_cells, pivot_enterprises, read_wide_units, unpivot_enterprises, unpivot_legal_units,
    unpivot_local_units, unpivot_reporting_units,
)
from bizregister.operators.statistics import business_demography
from bizregister.sources import cells as cell_source
from bizregister.sources import inputs as input_source
from bizregister.session import temporary_folder
from bizregister.sources.export import (
    previous_period, publish_period, read_published, sorted_export,
)

log = logging.getLogger(__name__)

REGISTER_CELL = ["row_key", "family", "qualifier", "value"]


class RegisterInputs:
    """Input tables of a run, each ``<folder>/<name>.parquet``.

    With ``register``, the stored register is read from the table that
    :func:`publish_register` keeps there.
    """

    def __init__(self, spark: SparkSession, folder: str, register: str | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.register = register

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @cached_property
    def business_index(self) -> DataFrame:
        return input_source.read_business_index_raw(self.spark, self.path("business_index"))

    @cached_property
    def paye(self) -> DataFrame:
        return input_source.read_paye(self.spark, self.path("paye_returns"))

    @cached_property
    def vat(self) -> DataFrame:
        return input_source.read_vat(self.spark, self.path("vat_returns"))

    @cached_property
    def full_regions(self) -> DataFrame:
        return input_source.read_region_lookup(self.spark, self.path("postcode_regions"))

    @cached_property
    def outward_regions(self) -> DataFrame:
        return input_source.read_region_lookup(self.spark, self.path("outward_regions"))

    def cells(self, name: str) -> DataFrame:
        if self.register:
            published = read_published(self.spark, self.register, schemas.REGISTER)
            table = "links" if name == "link_cells" else name.removesuffix("_cells")
            return published.where(F.col("register_table") == table).drop("register_table")
        return cell_source.read_cells(self.spark, self.path(name))

    @cached_property
    def enterprise_cells(self) -> DataFrame:
        return self.cells("enterprise_cells")

    @cached_property
    def link_cells(self) -> DataFrame:
        return self.cells("link_cells")

    @cached_property
    def legal_unit_cells(self) -> DataFrame:
        return self.cells("legal_unit_cells")

    @cached_property
    def local_unit_cells(self) -> DataFrame:
        return self.cells("local_unit_cells")

    @cached_property
    def reporting_unit_cells(self) -> DataFrame:
        return self.cells("reporting_unit_cells")


def materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at a new ``path`` and read it back.

    Used for frames that several steps consume: each consumer then reads
    the table (with column pruning) instead of recomputing its lineage,
    and a lost executor never forces that recomputation either.
    """
    df.write.mode("errorifexists").parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


class PeriodPlan:
    """Lazy frames of one period run; the register read is the month before.

    Frames consumed by several later steps (units with their ern, and the
    measures that refreshed and newly born enterprises share) are
    materialised once on first use; ``share=False`` keeps them lazy for
    jobs that read them only once. ``narrow=True`` is for jobs that only
    need the measures: units then keep their ids and references alone.
    The tables are removed by :meth:`release`, or when the session's JVM ends.
    """

    def __init__(self, inputs: RegisterInputs, period: str, share: bool = True,
                 narrow: bool = False):
        self.inputs = inputs
        self.spark = inputs.spark
        self.period = period
        self.register_period = previous_period(period)
        self.share = share
        self.narrow = narrow
        self._written: list[str] = []

    def _shared(self, df: DataFrame, name: str) -> DataFrame:
        return self._table(df, name) if self.share else df

    def _table(self, df: DataFrame, name: str) -> DataFrame:
        path = temporary_folder(self.spark, name)
        self._written.append(path)
        return materialise(df, path)

    def release(self) -> None:
        """Remove the tables this plan materialised.

        Only call this once nothing will read the plan's frames again.
        """
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in self._written:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)
        self._written.clear()

    @cached_property
    def links(self) -> DataFrame:
        return units_from_links(self.inputs.link_cells, self.register_period)

    @cached_property
    def delivered(self) -> DataFrame:
        """Distinct delivered rows with their ern; clean and conflicting alike.

        One shuffle of the business index feeds both the clean units and the
        quarantine; when shared, this is the table every later step reads.
        """
        rows = units.deliveries(self.inputs.business_index).withColumn(
            "ubrn", F.col("id").cast("string"))
        linked = units.attach_enterprises(rows, self.links, self.period)
        if self.narrow:
            linked = units.references_only(linked)
        return self._shared(linked, "deliveries")

    @cached_property
    def units(self) -> DataFrame:
        """Clean units: identical deliveries once, conflicting ids removed."""
        if self.share:
            return units.clean_units_of(self.delivered).drop("ern", "linked")
        return units.clean_units(self.inputs.business_index)

    @cached_property
    def units_with_ern(self) -> DataFrame:
        return units.clean_units_of(self.delivered)

    @cached_property
    def quarantined(self) -> DataFrame:
        return units.quarantined_rows_of(self.delivered)

    @cached_property
    def matched_paye(self) -> DataFrame:
        return payroll.matched_returns(self.units_with_ern, self.inputs.paye)

    @cached_property
    def payroll(self) -> DataFrame:
        return payroll.paye_summary(self.matched_paye)

    @cached_property
    def lines(self) -> DataFrame:
        """VAT lines; payroll is a table, so that Spark can split a hot enterprise."""
        return turnover.vat_lines(self.units_with_ern, self.inputs.vat,
                                  self._shared(self.payroll, "payroll"))

    @cached_property
    def group_records(self) -> DataFrame:
        matched = turnover.matched_records(self.units_with_ern, self.inputs.vat)
        return self._shared(turnover.group_records(matched, self.payroll), "group-records")

    @cached_property
    def turnover_parts(self) -> DataFrame:
        groups = self._shared(turnover.shared_groups(self.group_records), "shared-groups")
        return turnover.enterprise_turnover_parts(self.group_records, groups)

    @cached_property
    def measures(self) -> DataFrame:
        return turnover.admin_measures(self.turnover_parts)

    @cached_property
    def shared_measures(self) -> DataFrame:
        """The measures, materialised for the enterprise steps that share them."""
        return self._shared(self.measures, "measures")

    @cached_property
    def regions(self) -> tuple[DataFrame, DataFrame]:
        """Full-postcode and outward-code lookups, one row per code."""
        return (self._table(region_lookup(self.inputs.full_regions), "postcode-regions"),
                self._table(region_lookup(self.inputs.outward_regions), "outward-regions"))

    @cached_property
    def existing(self) -> DataFrame:
        return ent.existing_erns(self.inputs.enterprise_cells, self.register_period)

    @cached_property
    def birth_units(self) -> DataFrame:
        return ent.birth_units(self.units_with_ern, self._shared(self.existing, "existing"))

    @cached_property
    def births(self) -> DataFrame:
        return ent.detect_births(self.birth_units, self.shared_measures)

    @cached_property
    def stored_enterprises(self) -> DataFrame:
        return pivot_enterprises(self.inputs.enterprise_cells, self.register_period)

    @cached_property
    def refreshed(self) -> DataFrame:
        return ent.refresh_enterprises(self.stored_enterprises, self.shared_measures,
                                       *self.regions)

    @cached_property
    def born(self) -> DataFrame:
        first = ent.first_units(self.units_with_ern, self.existing)
        return ent.new_enterprises(first, self.shared_measures, *self.regions)

    @cached_property
    def enterprises(self) -> DataFrame:
        return ent.all_enterprises(self.refreshed, self.born)

    @cached_property
    def legal_units(self) -> DataFrame:
        """All units of the index as legal-unit records."""
        cells = self.inputs.legal_unit_cells.where(F.col("period") == self.register_period)
        stored = pivot_cells(cells, "row_key", dict.fromkeys(ent.LEGAL_UNIT_KEPT))
        return ent.all_legal_units(self.units_with_ern, self.shared_measures, stored)

    @cached_property
    def local_units(self) -> DataFrame:
        """Stored local units with this period's figures."""
        stored = read_wide_units(self.inputs.local_unit_cells, self.register_period,
                                 schemas.LOCAL_UNIT_COLUMNS)
        sizes = self.enterprises.select("ern", "paye_empees", "employment")
        return sub_units.refresh_local_units(stored, self._shared(sizes, "sizes"), *self.regions)

    @cached_property
    def new_sub_units(self) -> DataFrame:
        return sub_units.new_sub_units(self.born, self.period)

    @cached_property
    def demography(self) -> DataFrame:
        linked = units.link_units(self.units_with_ern).where(F.col("ern").isNotNull())
        return business_demography(self.refreshed, self.born, linked)

    @cached_property
    def enterprise_changes(self) -> DataFrame:
        """Changes that turn the stored enterprises into the export; each side is shuffled once."""
        current = cell_source.current_cells(self.inputs.enterprise_cells, self.register_period,
                                            cluster_by_record=True)
        return changes.period_change_set(current, unpivot_enterprises(self.enterprises, cluster_by_record=True))

    @cached_property
    def link_changes(self) -> DataFrame:
        current = cell_source.current_cells(self.inputs.link_cells, self.register_period)
        compared = self._shared(
            changes.compare_links(current, links.legal_unit_links(self.units_with_ern)), "compared-links")
        return changes.link_period_change_set(
            compared, self._shared(changes.surviving_records(compared), "surviving-links"))

    @cached_property
    def register(self) -> DataFrame:
        """All cells of the period's five register tables.

        Four of the tables need the enterprises, two the newly born ones. Both
        are written first, and every later step of the plan reads them there.
        """
        self.born = self._shared(self.born, "born")
        self.enterprises = enterprises = self._shared(self.enterprises, "enterprises")
        local = self._shared(self.local_units, "local-units")
        new = self._shared(self.new_sub_units, "new-sub-units")
        new_local, new_reporting = new.where("unit_type = 'LOU'"), new.where("unit_type = 'REU'")
        for c in set(schemas.LOCAL_UNIT_COLUMNS) - set(new.columns):
            new_local = new_local.withColumn(c, F.lit(None).cast("string"))
        for c in set(schemas.REPORTING_UNIT_COLUMNS) - set(new.columns):
            new_reporting = new_reporting.withColumn(c, F.lit(None).cast("string"))
        local = local.unionByName(new_local.select(local.columns))
        # A record's cells travel and are written side by side, where its key compresses away.
        stored = cell_source.current_cells(self.inputs.reporting_unit_cells, self.register_period,
                                           cluster_by_record=True)
        link_rows = [
            links.legal_unit_links(self.units_with_ern), links.links_of_local_units(local),
            links.reporting_unit_links(self.inputs.reporting_unit_cells, self.register_period),
            links.links_of_reporting_units(new_reporting), links.markers_of(enterprises)]
        linked = (reduce(DataFrame.unionByName, link_rows)
                  .groupBy("row_key", "family", "qualifier").agg(F.min("value").alias("value")))
        tables = [
            ("enterprise", unpivot_enterprises(enterprises)),
            ("legal_unit", unpivot_legal_units(self.legal_units)),
            ("local_unit", unpivot_local_units(local)),
            ("reporting_unit", stored.drop("ts")),
            ("reporting_unit", unpivot_reporting_units(new_reporting)),
            ("links", linked)]
        return reduce(DataFrame.unionByName, (
            cells.withColumnsRenamed({"key": "row_key", "attribute": "qualifier"})
            .where("value is not null").select(F.lit(name).alias("register_table"), *REGISTER_CELL)
            for name, cells in tables))

    @cached_property
    def export(self) -> DataFrame:
        return unpivot_enterprises(self.enterprises)

    @cached_property
    def missing_paye_refs(self) -> DataFrame:
        return payroll.missing_paye_refs(self.units, self.inputs.paye)


class MissingPayeReferences(RuntimeError):
    """Units name PAYE references that the payroll returns lack."""


def _report_problems(plan: PeriodPlan, register_root: str, on_missing_paye: str) -> None:
    """Publish conflicting deliveries and unknown PAYE references; stop for the latter on "fail"."""
    if on_missing_paye not in ("fail", "continue"):
        raise ValueError("on_missing_paye must be 'fail' or 'continue'")
    publish_period(plan.spark, plan.quarantined, f"{register_root}/quarantine", plan.period)
    missing_path = publish_period(plan.spark, plan.missing_paye_refs,
                                  f"{register_root}/missing_paye_refs", plan.period)
    missing = plan.spark.read.parquet(missing_path).count()
    if missing:
        message = f"{missing} unit PAYE references are not in payroll; see {missing_path}"
        if on_missing_paye == "fail":
            raise MissingPayeReferences(message)
        log.warning(message)


def publish_register(spark: SparkSession, inputs: RegisterInputs, period: str,
                     register_root: str, on_missing_paye: str = "fail") -> DataFrame:
    """Publish all five register tables of a period, for the next period to read.

    They are written as one table, ``register_root/register``, with a folder
    for each ``register_table``, and become visible together. Pass that path as
    ``register`` to the next period's :class:`RegisterInputs`. Problems are
    reported as by :func:`run_period`. Returns the published cells.
    """
    plan = PeriodPlan(inputs, period)
    try:
        _report_problems(plan, register_root, on_missing_paye)
        cells = plan.register.withColumn("ts", F.current_timestamp())
        published = publish_period(spark, cells, f"{register_root}/register", period,
                                   folders_by=("register_table",))
    finally:
        plan.release()
    return spark.read.parquet(published).select("register_table", *REGISTER_CELL)


def run_period(spark: SparkSession, inputs: RegisterInputs, period: str,
               register_root: str, on_missing_paye: str = "fail",
               keep: Callable[[PeriodPlan, str], None] | None = None) -> DataFrame:
    """Run one period and publish its enterprise export.

    Steps: quarantine ids delivered with conflicting content to
    ``register_root/quarantine``; report unknown PAYE references to
    ``register_root/missing_paye_refs`` (and stop unless
    ``on_missing_paye="continue"``); compute measures; refresh and create
    enterprises; publish the export sorted by key and attribute as period
    ``period`` of ``register_root/enterprise_export``. Every published
    period is swapped in whole, and ids are derived from the inputs, so a
    rerun after a stop at any point publishes the same rows. The
    intermediate tables the run materialised are removed once the export
    is published. ``keep`` is called before that with the plan and the root;
    :func:`bizregister.plans.correction.keep_results` makes later corrections
    possible.
    """
    plan = PeriodPlan(inputs, period)
    try:
        _report_problems(plan, register_root, on_missing_paye)
        published = publish_period(spark, sorted_export(plan.export),
                                   f"{register_root}/enterprise_export", period)
        if keep:
            keep(plan, register_root)
    finally:
        plan.release()
    return spark.read.parquet(published).select(*schemas.EXPORT_COLUMNS)


INDEX_FIELDS = {"name": "BusinessName", "address": [f"Address{i}" for i in range(1, 6)], "postcode": "PostCode",
                "industry": "IndustryCode", "legal_status": "LegalStatus"}
REGISTER_FIELDS = {"name": "name", "address": [f"address{i}" for i in range(1, 6)], "postcode": "postcode",
                   "industry": "sic07", "legal_status": "legal_status"}


def match_units(plan: PeriodPlan, delivered: DataFrame) -> DataFrame:
    """The register's legal unit of each delivered unit that has no id, as ``record, ubrn, probability``.

    ``delivered`` has the columns of the business index; its ``record`` only
    labels the row. ``ubrn`` and ``probability`` are null where no known unit is
    more likely right than wrong.
    """
    stored = plan.inputs.legal_unit_cells.where(F.col("period") == plan.register_period)
    columns = [*REGISTER_FIELDS["address"], *(c for k, c in REGISTER_FIELDS.items() if k != "address")]
    known = pivot_cells(stored, "row_key", dict.fromkeys(columns)).withColumn("ubrn", key_tail())
    known = plan._table(matching.comparable(known, "ubrn", **REGISTER_FIELDS), "known-units")
    records = plan._table(matching.comparable(delivered, "record", **INDEX_FIELDS), "records")
    pairs = matching.candidate_pairs(records, known)
    compared = plan._table(matching.compare(pairs, records, known), "compared-units")
    weights = matching.learn_weights(compared, records, known)
    odds = compared.select("record", "ubrn", matching.pair_odds(weights).alias("odds"))
    return records.select(F.col("id").alias("record")).join(matching.best_matches(odds), "record", "left")


def index_ids(business_index: DataFrame) -> DataFrame:
    """Every delivered id, as ``ubrn`` strings (quarantined ids included)."""
    return business_index.select(F.col("id").cast("string").alias("ubrn"))
