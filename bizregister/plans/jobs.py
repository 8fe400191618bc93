"""One job per register query: ``job(spark, folder) -> DataFrame``.

``folder`` holds the input tables as ``<name>.parquet``. Jobs are lazy
except where the query is a write (exports, publishing, archives, the
stream), which then returns what it wrote, read back. Outputs go under
the shared work folder of :mod:`bizregister.session`.
"""

from __future__ import annotations

import hashlib
import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizregister import schemas
from bizregister.functions.columns import whole_number
from bizregister.operators import changes, disclosure, enterprises, geography, groups, history, imputation
from bizregister.operators import links, payroll, reshape, statistics, surveys, trends, turnover, units, validation
from bizregister.plans.period import PeriodPlan, RegisterInputs, index_ids
from bizregister.plans.period import publish_register as publish_register_plan
from bizregister.plans.period import run_period as run_period_plan
from bizregister.session import fixed_folder, run_folder, shared_table
from bizregister.sources import cells as cell_source
from bizregister.sources import export as sink
from bizregister.sources import inputs as input_source
from bizregister.streaming import closure_alerts as closures
from bizregister.streaming import register_changes as change_stream

log = logging.getLogger(__name__)

# The period these jobs run; the register they read is the month before.
RUN_PERIOD = "201809"


def _plan(spark: SparkSession, folder: str, share: bool = False,
          period: str = RUN_PERIOD, narrow: bool = False) -> PeriodPlan:
    """The period plan; ``share`` materialises frames that several steps read."""
    return PeriodPlan(RegisterInputs(spark, folder), period, share=share, narrow=narrow)


def _dataset_tag(folder: str) -> str:
    """Short stable name for an input folder, to keep outputs of datasets apart."""
    return hashlib.md5(folder.rstrip("/").encode()).hexdigest()[:10]


def _current(plan: PeriodPlan, table: str) -> DataFrame:
    return cell_source.current_cells(plan.inputs.cells(table), plan.register_period)


# -- sources ---------------------------------------------------------------

def read_paye(spark: SparkSession, folder: str) -> DataFrame:
    """Payroll returns with their declared schema; empty quarters stay null."""
    return RegisterInputs(spark, folder).paye


def read_vat(spark: SparkSession, folder: str) -> DataFrame:
    """VAT records with references padded to 12 characters and their VAT group."""
    return RegisterInputs(spark, folder).vat


def read_business_index(spark: SparkSession, folder: str) -> DataFrame:
    """The business index in the unit layout, with default address line and postcode."""
    return input_source.read_business_index(RegisterInputs(spark, folder).business_index)


def stringify_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every business-index column as text, lists as lists of text."""
    return input_source.stringify_table(RegisterInputs(spark, folder).business_index)


def conform_table(spark: SparkSession, folder: str) -> DataFrame:
    """Units fitted to the unit schema: blanks to null, defaults, no empty list items."""
    return input_source.conform_table(read_business_index(spark, folder))


def read_period(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Current enterprise cells of the register period: latest version of each cell."""
    return _current(_plan(spark, folder, period=period), "enterprise_cells")


def scan_key_regex(spark: SparkSession, folder: str,
                   pattern: str = r"^(VAT|CH)~[0-9]+$",
                   period: str = RUN_PERIOD) -> DataFrame:
    """Current link cells whose key matches a regex (company and VAT records by default)."""
    current = _current(_plan(spark, folder, period=period), "link_cells")
    return cell_source.scan_key_regex(current, pattern)


def scan_key_prefix(spark: SparkSession, folder: str, prefix: str = "LEU~",
                    period: str = RUN_PERIOD) -> DataFrame:
    """Current link cells whose key starts with a prefix (legal-unit records by default)."""
    current = _current(_plan(spark, folder, period=period), "link_cells")
    return cell_source.scan_key_prefix(current, prefix)


def write_sorted_export(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Write the current enterprise cells as a globally sorted export and read it back."""
    current = _current(_plan(spark, folder, period=period), "enterprise_cells")
    cells = current.select(F.col("row_key").alias("key"), "family",
                           F.col("qualifier").alias("attribute"), "value")
    path = sink.write_sorted_export(cells, run_folder(spark, "sorted-export"))
    return spark.read.parquet(path)


def archive_previous_period(spark: SparkSession, folder: str,
                            period: str = RUN_PERIOD) -> DataFrame:
    """Copy last month's enterprise, link and local-unit cells to a new archive folder."""
    inputs = RegisterInputs(spark, folder)
    tables = {"enterprise": inputs.enterprise_cells, "links": inputs.link_cells,
              "local_unit": inputs.local_unit_cells}
    return sink.archive_previous_period(spark, tables, period,
                                        run_folder(spark, "archive"))


# -- units -----------------------------------------------------------------

def quarantine_business_index(spark: SparkSession, folder: str,
                              period: str = RUN_PERIOD) -> DataFrame:
    """Ids delivered with conflicting content; their rows go to the quarantine table."""
    bi = RegisterInputs(spark, folder).business_index
    target = fixed_folder(spark, f"register-{_dataset_tag(folder)}/quarantine")
    sink.publish_period(spark, units.quarantined_rows(bi), target, period)
    return units.quarantine_summary(bi)


def explode_references(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """One row per unit and listed PAYE or VAT reference, with the VAT group."""
    return units.explode_references(_plan(spark, folder, period=period).units)


def working_proprietors(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Working proprietors of each unit from its legal status."""
    return units.working_proprietors(_plan(spark, folder, period=period).units)


def units_from_links(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Legal units decoded from last period's hierarchy links."""
    return _plan(spark, folder, period=period).links


def link_units(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Each unit's enterprise from last period's links (null when unlinked)."""
    return units.link_units(_plan(spark, folder, period=period).units_with_ern)


def assign_unit_ids(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Each unit's enterprise: the linked ern or a repeatable new id."""
    return units.assign_unit_ids(_plan(spark, folder, period=period).units_with_ern)


def assign_sequential_ids(spark: SparkSession, folder: str, last: int = 0,
                          period: str = RUN_PERIOD) -> DataFrame:
    """Number the unlinked units after ``last`` in the 11-prefixed format."""
    unlinked = _plan(spark, folder, period=period).units_with_ern.where(~F.col("linked")).select("ubrn")
    return units.assign_sequential_ids(shared_table(unlinked, "unlinked-units"), last)


def missing_paye_refs(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """PAYE references that units list but payroll lacks."""
    return _plan(spark, folder, period=period).missing_paye_refs


# -- measures --------------------------------------------------------------

def paye_summary(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Payroll employees and December jobs per enterprise."""
    return _plan(spark, folder, period=period).payroll


def paye_employees(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Payroll employees per enterprise."""
    return _plan(spark, folder, period=period).payroll.select("ern", "paye_empees")


def paye_jobs(spark: SparkSession, folder: str, quarter: str = "dec_jobs",
              period: str = RUN_PERIOD) -> DataFrame:
    """Jobs in one quarter per enterprise."""
    return payroll.paye_jobs(_plan(spark, folder, period=period).matched_paye, quarter)


def vat_lines(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Units' VAT references matched to VAT records and their enterprise's employees."""
    return _plan(spark, folder, share=True, period=period, narrow=True).lines.drop("paye_jobs")


def vat_group_stats(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Per VAT group: distinct enterprises with lines and their total employees."""
    plan = _plan(spark, folder, share=True, period=period, narrow=True)
    return turnover.vat_group_stats(plan.group_records)


def group_turnover(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Representative turnover of the shared VAT groups of each enterprise."""
    plan = _plan(spark, folder, share=True, period=period, narrow=True)
    return turnover.group_turnover(plan.turnover_parts)


def contained_turnover(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Representative turnover in VAT groups held by one enterprise."""
    plan = _plan(spark, folder, share=True, period=period, narrow=True)
    return turnover.contained_turnover(plan.turnover_parts)


def standard_turnover(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Own (type 0 and 2) turnover in VAT groups held by one enterprise."""
    plan = _plan(spark, folder, share=True, period=period, narrow=True)
    return turnover.standard_turnover(plan.turnover_parts)


def apportioned_turnover(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Each enterprise's headcount share of its shared groups' turnover."""
    plan = _plan(spark, folder, share=True, period=period, narrow=True)
    return turnover.apportioned_turnover(plan.turnover_parts)


def enterprise_turnover(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """All turnover components and the total per enterprise with VAT lines."""
    plan = _plan(spark, folder, share=True, period=period, narrow=True)
    return turnover.enterprise_turnover(plan.turnover_parts)


def admin_measures(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """The seven measures; unknown PAYE references are reported, not fatal.

    The references units list but payroll lacks are published as this
    period's ``missing_paye_refs`` report next to the register, and counted
    in the log.
    """
    plan = _plan(spark, folder, share=True, period=period, narrow=True)
    root = fixed_folder(spark, f"register-{_dataset_tag(folder)}")
    report = sink.publish_period(spark, plan.missing_paye_refs,
                                 f"{root}/missing_paye_refs", period)
    missing = spark.read.parquet(report).count()
    if missing:
        log.warning("%d unit PAYE references are not in payroll; see %s", missing, report)
    return plan.measures


def unpivot_measures(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Each enterprise's non-null measures as cells."""
    return reshape.unpivot_measures(_plan(spark, folder, share=True, period=period, narrow=True).measures)


# -- regions ---------------------------------------------------------------

def assign_region(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Each unit's region from its postcode: full match, outward code, else empty."""
    plan = _plan(spark, folder, period=period)
    units_pc = plan.units.select("ubrn", F.col("PostCode").alias("postcode"))
    return geography.assign_region(units_pc, *plan.regions)


def region_lookup_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup codes listed with several regions, and the one used."""
    inputs = RegisterInputs(spark, folder)
    lookups = (inputs.full_regions.select(F.lit("full").alias("lookup"), "*")
               .unionByName(inputs.outward_regions.select(
                   F.lit("outward").alias("lookup"), "*")))
    return geography.region_lookup_conflicts(lookups)


# -- enterprises -----------------------------------------------------------

def pivot_enterprises(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Stored enterprise records of the register period (14 columns)."""
    return _plan(spark, folder, period=period).stored_enterprises


def employment(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Stored enterprises' employment: payroll employees plus working proprietors."""
    plan = _plan(spark, folder, period=period)
    return enterprises.stored_employment(plan.inputs.enterprise_cells, plan.register_period)


def refresh_enterprises(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Stored enterprises with this period's measures, region and employment."""
    return _plan(spark, folder, share=True, period=period).refreshed


def detect_births(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Units whose enterprise has no stored record, with that enterprise's measures."""
    return _plan(spark, folder, share=True, period=period).births


def assign_prn(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Repeatable sampling fraction for each birth unit."""
    return enterprises.assign_prn(_plan(spark, folder, period=period).birth_units)


def new_enterprises(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """One new enterprise per birth ern, from its lowest-numbered unit."""
    return _plan(spark, folder, share=True, period=period).born


def all_enterprises(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Refreshed and newly born enterprises of the period (23 columns)."""
    return _plan(spark, folder, share=True, period=period).enterprises


def new_legal_units(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Legal-unit records for the birth units (21 columns)."""
    plan = _plan(spark, folder, share=True, period=period)
    return enterprises.new_legal_units(plan.birth_units, plan.shared_measures)


def unpivot_enterprises(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """The period's enterprises as export cells under the reversed ern."""
    return _plan(spark, folder, share=True, period=period).export


def unpivot_legal_units(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """New legal units as cells keyed by reversed ern and ubrn."""
    return reshape.unpivot_legal_units(new_legal_units(spark, folder, period))


def pivot_legal_units(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Round trip: legal units written as cells, read back into records."""
    return reshape.pivot_legal_units(unpivot_legal_units(spark, folder, period))


def run_period(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """The whole period job; unknown PAYE references are reported, not fatal."""
    root = fixed_folder(spark, f"register-{_dataset_tag(folder)}")
    return run_period_plan(spark, RegisterInputs(spark, folder), period, root,
                           on_missing_paye="continue")


def publish_register(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Publish all five register tables of the period; sampling fractions have a column of their own."""
    root = fixed_folder(spark, f"register-{_dataset_tag(folder)}")
    cells = publish_register_plan(spark, RegisterInputs(spark, folder), period, root,
                                  on_missing_paye="continue")
    is_prn = F.col("qualifier") == "prn"
    return (cells.withColumn("prn", F.when(is_prn, F.col("value")))
            .withColumn("value", F.when(~is_prn, F.col("value"))))


def all_legal_units(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Every unit of the index as a legal-unit record, with what only the register knows."""
    return _plan(spark, folder, share=True, period=period).legal_units


def refresh_local_units(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Stored local units with this period's region and their enterprise's size."""
    return _plan(spark, folder, share=True, period=period).local_units


def new_sub_units(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """The first reporting unit and local unit of each newly born enterprise."""
    return _plan(spark, folder, share=True, period=period).new_sub_units


# -- statistics ------------------------------------------------------------

def business_demography(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Births, deaths and continuing enterprises by region and industry division, with totals."""
    return _plan(spark, folder, share=True, period=period).demography


def select_survey_sample(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Ten stored enterprises of each industry division by sampling fraction, with weights."""
    return statistics.survey_sample(_plan(spark, folder, period=period).stored_enterprises)


def survey_size_strata(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Size strata of each industry division for a business survey, and their shares of the sample."""
    return surveys.size_strata(_plan(spark, folder, share=True, period=period).enterprises)


def calibrate_sample_weights(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Survey weights that add up to the register by industry division, region and legal status."""
    plan = _plan(spark, folder, period=period)
    known = ["prn", "sic07", "region", "legal_status"]
    stored = reshape.read_wide_units(plan.inputs.enterprise_cells, plan.register_period, known)
    stored = stored.select(F.reverse("row_key").alias("ern"), *(F.coalesce(c, F.lit("")).alias(c) for c in known))
    frame = statistics.survey_frame(stored)
    return surveys.calibrate_weights(frame, statistics.survey_sample(stored))


def protect_turnover_table(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Turnover by region and industry division without the cells that reveal single enterprises."""
    plan = _plan(spark, folder, share=True, period=period)
    # Of equally good cells to withhold, the order of rows decides. Other cells withheld than in an
    # earlier release would give both away, so the enterprises keep the order of their stored keys.
    plan.stored_enterprises = reshape.pivot_enterprises(
        plan.inputs.enterprise_cells, plan.register_period, key="row_key")
    return disclosure.protect_turnover_table(plan.enterprises)


def enterprise_groups(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Groups of enterprises tied together by shared VAT groups, and their size."""
    plan = _plan(spark, folder, share=True, period=period, narrow=True)
    members = turnover.matched_records(plan.units_with_ern, plan.inputs.vat)
    return groups.enterprise_groups(plan.units_with_ern, groups.tied_enterprises(members), plan.measures)


def period_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Enterprises and their employment over every span of held periods, from stored summaries.

    Each period's summary is published as a period of its own, so a rerun replaces it.
    """
    cells = RegisterInputs(spark, folder).enterprise_cells
    target = fixed_folder(spark, f"register-{_dataset_tag(folder)}/trends")
    for row in cells.select("period").distinct().collect():
        sink.publish_period(spark, trends.period_summary(cells, row.period), target, row.period)
    return trends.span_trends(sink.read_published(spark, target, trends.SUMMARY))


# -- the register over time ------------------------------------------------

def register_history(spark: SparkSession, folder: str) -> DataFrame:
    """From when to when each attribute of an enterprise had which value."""
    return history.attribute_history(RegisterInputs(spark, folder).enterprise_cells, _change_feed(spark, folder))


def change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of the feed with the value it replaced and the enterprise at that moment."""
    past = shared_table(register_history(spark, folder), "history")
    return history.change_audit(_change_feed(spark, folder), past)


def impute_payroll(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Payroll returns with missing quarters taken from the most similar return of the industry."""
    plan = _plan(spark, folder, period=period)
    return imputation.impute_quarters(plan.inputs.paye, imputation.payroll_divisions(plan.units))


# -- stored units and links ------------------------------------------------

def unpivot_local_units(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Stored local units written as cells with required and default attributes."""
    plan = _plan(spark, folder, period=period)
    wide = reshape.read_wide_units(plan.inputs.local_unit_cells, plan.register_period,
                                   schemas.LOCAL_UNIT_COLUMNS)
    return reshape.unpivot_local_units(wide)


def unpivot_reporting_units(spark: SparkSession, folder: str,
                            period: str = RUN_PERIOD) -> DataFrame:
    """Stored reporting units written as cells with required and default attributes."""
    plan = _plan(spark, folder, period=period)
    wide = reshape.read_wide_units(plan.inputs.reporting_unit_cells, plan.register_period,
                                   schemas.REPORTING_UNIT_COLUMNS)
    return reshape.unpivot_reporting_units(wide)


def pivot_reporting_units(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Stored reporting-unit cells as 19-column records."""
    plan = _plan(spark, folder, period=period)
    return reshape.pivot_reporting_units(plan.inputs.reporting_unit_cells,
                                         plan.register_period)


def collect_records(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Current link records as one attribute map per key."""
    return reshape.collect_records(_current(_plan(spark, folder, period=period), "link_cells"))


def legal_unit_links(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Two-way links of this period's legal units to enterprise, company and tax references."""
    return links.legal_unit_links(_plan(spark, folder, period=period).units_with_ern)


def local_unit_links(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Links of stored local units to their enterprise and reporting unit, both ways."""
    plan = _plan(spark, folder, period=period)
    return links.local_unit_links(plan.inputs.local_unit_cells, plan.register_period)


def reporting_unit_links(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Links of stored reporting units to their enterprise, both ways."""
    plan = _plan(spark, folder, period=period)
    return links.reporting_unit_links(plan.inputs.reporting_unit_cells,
                                      plan.register_period)


def enterprise_link_markers(spark: SparkSession, folder: str,
                            period: str = RUN_PERIOD) -> DataFrame:
    """One marker link per stored enterprise, keyed by the reversed ern."""
    plan = _plan(spark, folder, period=period)
    return links.enterprise_link_markers(plan.inputs.enterprise_cells, plan.register_period)


def birth_links(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Links and enterprise markers of the newly born enterprises, for loading into the links table.

    With them the next period's run finds the same enterprise for these units.
    """
    return links.birth_links(_plan(spark, folder, period=period).birth_units)


def link_consistency(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Stored links whose reverse link is missing."""
    return links.link_consistency(_current(_plan(spark, folder, period=period), "link_cells"))


def hierarchy_counts(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Legal, local and reporting units below each stored enterprise."""
    plan = _plan(spark, folder, period=period)
    i = plan.inputs
    return links.hierarchy_counts(i.enterprise_cells, i.link_cells, i.local_unit_cells,
                                  i.reporting_unit_cells, plan.register_period)


# -- validation ------------------------------------------------------------

def orphan_returns(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Payroll and VAT references in the returns that no unit lists."""
    plan = _plan(spark, folder, period=period)
    return validation.orphan_returns(plan.units, plan.inputs.paye, plan.inputs.vat)


def enterprise_period_change(spark: SparkSession, folder: str,
                             period: str = RUN_PERIOD) -> DataFrame:
    """Stored employees and turnover of each enterprise in two consecutive periods."""
    plan = _plan(spark, folder, period=period)
    after = plan.register_period
    return validation.enterprise_period_change(plan.inputs.enterprise_cells,
                                               sink.previous_period(after), after)


# -- change sets -----------------------------------------------------------

def retract_attributes_except(spark: SparkSession, folder: str,
                              period: str = RUN_PERIOD) -> DataFrame:
    """Change set deleting stored enterprise attributes outside the keep-list."""
    current = _current(_plan(spark, folder, period=period), "enterprise_cells")
    return changes.retract_attributes_except(current)


def retract_records(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Change set deleting enterprise records no unit links to any more."""
    plan = _plan(spark, folder, period=period)
    keys = cell_source.record_keys(plan.inputs.enterprise_cells, plan.register_period)
    linked = units.link_units(plan.units_with_ern).where(F.col("ern").isNotNull())
    return changes.retract_records(keys, linked)


def retract_links(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Change set retracting the links of legal units that left the index."""
    plan = _plan(spark, folder, period=period)
    current = _current(plan, "link_cells")
    departed = changes.departed_units(current, index_ids(plan.inputs.business_index))
    return changes.retract_links(current, shared_table(departed, "departed-units"))


def _change_feed(spark: SparkSession, folder: str) -> DataFrame:
    df = spark.read.parquet(RegisterInputs(spark, folder).path("register_changes"))
    input_source.check_columns(df, schemas.CHANGES, "register changes")
    return df.select(*schemas.CHANGES.fieldNames())


def _register_changes(spark: SparkSession, folder: str, period: str) -> DataFrame:
    return _change_feed(spark, folder).where(F.col("period") == F.lit(period))


def apply_changes(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """The register period after applying the change feed as one batch."""
    plan = _plan(spark, folder, period=period)
    batch = _register_changes(spark, folder, plan.register_period)
    return changes.apply_changes(_current(plan, "enterprise_cells"), batch)


def period_change_set(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Change set turning the stored enterprises into this period's export."""
    return _plan(spark, folder, share=True, period=period).enterprise_changes


def link_period_change_set(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Change set turning the stored links of legal units into this period's."""
    return _plan(spark, folder, share=True, period=period).link_changes


def stream_register_changes(spark: SparkSession, folder: str,
                            period: str = RUN_PERIOD) -> DataFrame:
    """The register period after applying the change feed as a stream."""
    plan = _plan(spark, folder, period=period)
    state = fixed_folder(
        spark, f"register-{_dataset_tag(folder)}/change-stream/{plan.register_period}")
    return change_stream.stream_register_changes(
        spark, _current(plan, "enterprise_cells"), folder.rstrip("/"),
        plan.register_period, state, file_glob="register_changes.parquet")


def closure_alerts(spark: SparkSession, folder: str, period: str = RUN_PERIOD) -> DataFrame:
    """Enterprises whose record the change feed deletes and doesn't re-create within a day, once all are due."""
    plan = _plan(spark, folder, period=period)
    state = fixed_folder(spark, f"register-{_dataset_tag(folder)}/closure-alerts/{plan.register_period}")
    newest = _register_changes(spark, folder, plan.register_period).agg(F.max("ts")).first()[0] or datetime(1970, 1, 1)
    closures.tick(spark, state, newest)
    run = lambda: closures.start_closure_alerts(
        spark, folder.rstrip("/"), plan.register_period, state, file_glob="register_changes.parquet").awaitTermination()
    run()
    closures.tick(spark, state, newest + closures.LATENESS + timedelta(days=2))
    run()
    stored = reshape.read_wide_units(plan.inputs.enterprise_cells, plan.register_period, ["name", "employment"])
    return closures.described_alerts(spark.read.parquet(f"{state}/alerts"),
                                     stored.withColumn("employment", whole_number("employment")))
