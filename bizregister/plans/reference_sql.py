r"""DuckDB statements of what the register queries return.

Each statement reads the input tables as views under their own names
(``business_index``, ``paye_returns``, ``vat_returns``, ``postcode_regions``,
``outward_regions``, ``enterprise_cells``, ``link_cells``,
``local_unit_cells``, ``reporting_unit_cells``, ``register_changes``) and
states a query's result for the run period 201809 directly in SQL, without
the DataFrame operators. The tests run both and compare, so the SQL is a
second, independent statement of the rules; it is written for clarity,
not speed.

Statements are composed from named common table expressions; each
constant below is one query's result.
"""

from __future__ import annotations

# -- shared building blocks ------------------------------------------------

_CLEAN_UNITS = r"""
deliveries AS (SELECT DISTINCT * FROM business_index),
clean_units AS (
  SELECT d.*, CAST(d.id AS VARCHAR) AS ubrn FROM deliveries d
  WHERE d.id IN (SELECT id FROM deliveries GROUP BY id HAVING count(*) = 1))"""

_LINKS = r"""
link_current AS (
  SELECT row_key, family, qualifier, arg_max(value, ts) AS value, max(ts) AS ts
  FROM link_cells WHERE period = '201808' GROUP BY row_key, family, qualifier),
unit_links AS (
  SELECT substr(row_key, 5) AS ubrn,
    max(value) FILTER (WHERE qualifier = 'p_ENT') AS ern,
    min(substr(qualifier, 3)) FILTER (WHERE value = 'CH' AND starts_with(qualifier, 'c_')) AS crn,
    coalesce(list_sort(list(substr(qualifier, 3))
      FILTER (WHERE value = 'PAYE' AND starts_with(qualifier, 'c_'))), []::VARCHAR[]) AS payerefs,
    coalesce(list_sort(list(substr(qualifier, 3))
      FILTER (WHERE value = 'VAT' AND starts_with(qualifier, 'c_'))), []::VARCHAR[]) AS vatrefs
  FROM link_current WHERE starts_with(row_key, 'LEU~') GROUP BY row_key)"""

_UNITS_WITH_ERN = r"""
units_with_ern AS (
  SELECT u.*, l.ern IS NOT NULL AS linked,
    coalesce(l.ern, 'N' || substr(md5('ern:201809:' || u.ubrn), 1, 17)) AS ern
  FROM clean_units u LEFT JOIN unit_links l ON l.ubrn = u.ubrn)"""

_PAYROLL = r"""
paye_matched AS (
  SELECT i.ern, i.ubrn, p.mar_jobs, p.june_jobs, p.sept_jobs, p.dec_jobs
  FROM (SELECT ern, ubrn, unnest(PayeRefs) AS payeref FROM units_with_ern) i
  JOIN paye_returns p ON p.payeref = i.payeref
  WHERE NOT regexp_matches(i.payeref, '^\s*$')),
unit_paye AS (
  SELECT ern, ubrn, sum(mar_jobs) AS q1, sum(june_jobs) AS q2,
    sum(sept_jobs) AS q3, sum(dec_jobs) AS q4
  FROM paye_matched GROUP BY ern, ubrn),
paye_summary AS (
  SELECT ern,
    CAST(sum(CASE WHEN n > 0 THEN total * (12 // n) END) // 12 AS BIGINT) AS paye_empees,
    CAST(sum(q4) AS BIGINT) AS paye_jobs
  FROM (SELECT ern, q4,
          (q1 IS NOT NULL)::INT + (q2 IS NOT NULL)::INT
            + (q3 IS NOT NULL)::INT + (q4 IS NOT NULL)::INT AS n,
          coalesce(q1, 0) + coalesce(q2, 0) + coalesce(q3, 0) + coalesce(q4, 0) AS total
        FROM unit_paye)
  GROUP BY ern)"""

_PAD = "CASE WHEN length({x}) < 12 THEN lpad({x}, 12, '0') ELSE {x} END"

_TURNOVER = r"""
vat_records AS (
  SELECT """ + _PAD.format(x="vatref") + r""" AS vatref, turnover, record_type FROM vat_returns),
vat_lines AS (
  SELECT i.ern, i.ubrn, i.vatref, substr(i.vatref, 1, 6) AS vat_group,
    r.turnover, r.record_type, s.paye_empees, s.paye_jobs
  FROM (SELECT ern, ubrn, """ + _PAD.format(x="CAST(v AS VARCHAR)") + r""" AS vatref
        FROM (SELECT ern, ubrn, unnest(VatRefs) AS v FROM units_with_ern)
        WHERE v IS NOT NULL) i
  JOIN vat_records r ON r.vatref = i.vatref
  JOIN paye_summary s ON s.ern = i.ern),
group_members AS (SELECT DISTINCT vat_group, ern, paye_empees FROM vat_lines),
group_stats AS (
  SELECT vat_group, count(*) AS n, CAST(sum(paye_empees) AS BIGINT) AS t
  FROM group_members GROUP BY vat_group),
group_reps AS (
  SELECT vat_group, sum(turnover) AS g
  FROM (SELECT DISTINCT vat_group, vatref, turnover FROM vat_lines WHERE record_type = 1)
  GROUP BY vat_group),
own_turnover AS (
  SELECT l.ern,
    CAST(sum(CASE WHEN s.n = 1 AND l.record_type = 1 THEN l.turnover END) AS BIGINT) AS cntd_turnover,
    CAST(sum(CASE WHEN s.n = 1 AND l.record_type IN (0, 2) THEN l.turnover END) AS BIGINT) AS std_turnover
  FROM vat_lines l JOIN group_stats s ON s.vat_group = l.vat_group GROUP BY l.ern),
shared_turnover AS (
  SELECT m.ern,
    CAST(sum(CASE WHEN s.n > 1
      THEN round(r.g * (m.paye_empees::DOUBLE / nullif(s.t, 0)::DOUBLE)) END) AS BIGINT) AS app_turnover,
    CAST(sum(CASE WHEN s.n > 1 THEN r.g END) AS BIGINT) AS grp_turnover,
    bool_or(s.n > 1) AS in_shared
  FROM group_members m JOIN group_stats s ON s.vat_group = m.vat_group
  LEFT JOIN group_reps r ON r.vat_group = m.vat_group
  GROUP BY m.ern),
enterprise_turnover AS (
  SELECT o.ern, o.cntd_turnover, a.app_turnover, o.std_turnover, a.grp_turnover,
    CAST(coalesce(o.std_turnover, 0) + coalesce(o.cntd_turnover, 0)
         + coalesce(a.app_turnover, 0) AS BIGINT) AS ent_turnover,
    a.in_shared
  FROM own_turnover o JOIN shared_turnover a ON a.ern = o.ern),
admin_measures AS (
  SELECT e.ern, p.paye_empees, p.paye_jobs, e.cntd_turnover, e.app_turnover,
    e.std_turnover, e.grp_turnover, e.ent_turnover
  FROM enterprise_turnover e JOIN paye_summary p ON p.ern = e.ern)"""

_LOOKUPS = r"""
full_lookup AS (SELECT pcds AS code, min(rgn) AS region FROM postcode_regions GROUP BY pcds),
outward_lookup AS (SELECT pcds AS code, min(rgn) AS region FROM outward_regions GROUP BY pcds)"""


def _current(table: str, name: str, period: str = "201808") -> str:
    return (f"{name} AS (SELECT row_key, family, qualifier, arg_max(value, ts) AS value, "
            f"max(ts) AS ts FROM {table} WHERE period = '{period}' "
            f"GROUP BY row_key, family, qualifier)")


_TRIM = r"regexp_replace(value, '^\s+|\s+$', '', 'g')"
_WHOLE = r"CASE WHEN regexp_matches({x}, '^-?[0-9]+$') THEN TRY_CAST({x} AS {t}) END"

_STORED = _current("enterprise_cells", "ent_current") + r""",
existing AS (SELECT DISTINCT reverse(row_key) AS ern FROM enterprise_cells WHERE period = '201808'),
stored_enterprises AS (
  SELECT reverse(row_key) AS ern,
    coalesce(max(v) FILTER (WHERE qualifier = 'prn'), '0') AS prn,
    max(v) FILTER (WHERE qualifier = 'entref') AS entref,
    coalesce(max(v) FILTER (WHERE qualifier = 'name'), '') AS name,
    max(v) FILTER (WHERE qualifier = 'trading_style') AS trading_style,
    coalesce(max(v) FILTER (WHERE qualifier = 'address1'), '') AS address1,
    max(v) FILTER (WHERE qualifier = 'address2') AS address2,
    max(v) FILTER (WHERE qualifier = 'address3') AS address3,
    max(v) FILTER (WHERE qualifier = 'address4') AS address4,
    max(v) FILTER (WHERE qualifier = 'address5') AS address5,
    coalesce(max(v) FILTER (WHERE qualifier = 'postcode'), '') AS postcode,
    coalesce(max(v) FILTER (WHERE qualifier = 'sic07'), '') AS sic07,
    coalesce(max(v) FILTER (WHERE qualifier = 'legal_status'), '') AS legal_status,
    coalesce(max(v) FILTER (WHERE qualifier = 'working_props'), '0') AS working_props
  FROM (SELECT row_key, qualifier, """ + _TRIM + r""" AS v FROM ent_current)
  GROUP BY row_key)"""

_PRN = ("'0.' || lpad(CAST(CAST(('0x' || substr(md5('prn:' || {u}), 1, 15)) AS BIGINT) "
        "% 999999999 + 1 AS VARCHAR), 9, '0')")

_MEASURE_COLS = ("paye_empees, paye_jobs, cntd_turnover, app_turnover, std_turnover, "
                 "grp_turnover, ent_turnover")

_ENTERPRISES = r"""
refreshed AS (
  SELECT s.ern, s.prn, s.entref, s.name, s.trading_style, s.address1, s.address2,
    s.address3, s.address4, s.address5, s.postcode,
    coalesce(f.region, o.region, '') AS region, s.sic07, s.legal_status,
    m.paye_empees, m.paye_jobs, m.cntd_turnover, m.app_turnover, m.std_turnover,
    m.grp_turnover, m.ent_turnover, s.wp AS working_props,
    CAST(coalesce(m.paye_empees, 0) + s.wp AS BIGINT) AS employment
  FROM (SELECT *, """ + _WHOLE.format(x="working_props", t="INTEGER") + r""" AS wp
        FROM stored_enterprises) s
  LEFT JOIN full_lookup f ON f.code = s.postcode
  LEFT JOIN outward_lookup o ON o.code = trim(substr(s.postcode, 1, 4))
  LEFT JOIN admin_measures m ON m.ern = s.ern),
births AS (
  SELECT u.ubrn, u.ern, m.paye_empees, m.paye_jobs, m.cntd_turnover, m.app_turnover,
    m.std_turnover, m.grp_turnover, m.ent_turnover
  FROM units_with_ern u LEFT JOIN admin_measures m ON m.ern = u.ern
  WHERE u.ern NOT IN (SELECT ern FROM existing)),
first_units AS (
  SELECT * FROM units_with_ern WHERE ern IN (SELECT ern FROM births)
  QUALIFY row_number() OVER (PARTITION BY ern ORDER BY id) = 1),
born AS (
  SELECT f.ern, """ + _PRN.format(u="f.ubrn") + r""" AS prn,
    NULL::VARCHAR AS entref, coalesce(f.BusinessName, '') AS name,
    NULL::VARCHAR AS trading_style, coalesce(f.Address1, '') AS address1,
    f.Address2 AS address2, f.Address3 AS address3, f.Address4 AS address4,
    f.Address5 AS address5, coalesce(f.PostCode, 'XZ9 9XX') AS postcode,
    coalesce(fl.region, ol.region, '') AS region, f.IndustryCode AS sic07,
    f.LegalStatus AS legal_status,
    m.paye_empees, m.paye_jobs, m.cntd_turnover, m.app_turnover, m.std_turnover,
    m.grp_turnover, m.ent_turnover,
    CAST(CASE f.LegalStatus WHEN '2' THEN 1 WHEN '3' THEN 2 ELSE 0 END AS INTEGER) AS working_props,
    CAST(coalesce(m.paye_empees, 0)
         + CASE f.LegalStatus WHEN '2' THEN 1 WHEN '3' THEN 2 ELSE 0 END AS BIGINT) AS employment
  FROM first_units f
  LEFT JOIN full_lookup fl ON fl.code = f.PostCode
  LEFT JOIN outward_lookup ol ON ol.code = trim(substr(f.PostCode, 1, 4))
  LEFT JOIN admin_measures m ON m.ern = f.ern),
all_enterprises AS (SELECT * FROM refreshed UNION ALL SELECT * FROM born),
enterprise_text AS (
  SELECT reverse(ern) AS key, ern, prn, entref, name, trading_style, address1,
    address2, address3, address4, address5, postcode, coalesce(region, '0') AS region,
    coalesce(sic07, '') AS sic07, legal_status,
    CAST(paye_empees AS VARCHAR) AS paye_empees, CAST(paye_jobs AS VARCHAR) AS paye_jobs,
    CAST(cntd_turnover AS VARCHAR) AS cntd_turnover, CAST(app_turnover AS VARCHAR) AS app_turnover,
    CAST(std_turnover AS VARCHAR) AS std_turnover, CAST(grp_turnover AS VARCHAR) AS grp_turnover,
    CAST(ent_turnover AS VARCHAR) AS ent_turnover,
    coalesce(CAST(working_props AS VARCHAR), '0') AS working_props,
    coalesce(CAST(employment AS VARCHAR), '0') AS employment
  FROM all_enterprises),
enterprise_export AS (
  SELECT key, 'd' AS family, attribute, value
  FROM (UNPIVOT enterprise_text ON COLUMNS(* EXCLUDE (key)) INTO NAME attribute VALUE value))"""


def _with(*ctes: str, body: str) -> str:
    return "WITH " + ",\n".join(c.strip("\n") for c in ctes) + "\n" + body


_UNIT_CHAIN = (_CLEAN_UNITS, _LINKS, _UNITS_WITH_ERN)
_MEASURE_CHAIN = _UNIT_CHAIN + (_PAYROLL, _TURNOVER)
_ENTERPRISE_CHAIN = _MEASURE_CHAIN + (_LOOKUPS, _STORED, _ENTERPRISES)

# -- sources ---------------------------------------------------------------

READ_PAYE = "SELECT payeref, mar_jobs, june_jobs, sept_jobs, dec_jobs FROM paye_returns"

READ_VAT = ("SELECT vatref, turnover, record_type, substr(vatref, 1, 6) AS vat_group FROM ("
            "SELECT " + _PAD.format(x="vatref") + " AS vatref, turnover, record_type "
            "FROM vat_returns)")

_UNIT_FIELDS = r"""NULL::VARCHAR AS ern, CAST(id AS VARCHAR) AS ubrn, BusinessName AS name,
  IndustryCode AS industry_code, LegalStatus AS legal_status,
  coalesce(Address1, '') AS address1, Address2 AS address2, Address3 AS address3,
  Address4 AS address4, Address5 AS address5, coalesce(PostCode, 'XZ9 9XX') AS postcode,
  TradingStatus AS trading_status, Turnover AS turnover, CAST(UPRN AS VARCHAR) AS uprn,
  CompanyNo AS crn, PayeRefs AS payerefs,
  list_transform(VatRefs, lambda x: CAST(x AS VARCHAR)) AS vatrefs"""

READ_BUSINESS_INDEX = "SELECT " + _UNIT_FIELDS + " FROM business_index"

STRINGIFY_TABLE = r"""SELECT CAST(id AS VARCHAR) AS id, BusinessName, CAST(UPRN AS VARCHAR) AS UPRN,
  Address1, Address2, Address3, Address4, Address5, PostCode, IndustryCode, LegalStatus,
  TradingStatus, Turnover, EmploymentBands, CompanyNo, PayeRefs,
  list_transform(VatRefs, lambda x: CAST(x AS VARCHAR)) AS VatRefs
FROM business_index"""

_BLANK = r"regexp_matches({x}, '^\s*$')"
_NB = "CASE WHEN " + _BLANK + " THEN NULL ELSE {x} END"

CONFORM_TABLE = ("SELECT NULL::VARCHAR AS ern, ubrn, "
                 + ", ".join(f"{_NB.format(x=c)} AS {c}" for c in
                             ["name", "industry_code", "legal_status"])
                 + ", coalesce(" + _NB.format(x="address1") + ", '') AS address1, "
                 + ", ".join(f"{_NB.format(x=c)} AS {c}" for c in
                             ["address2", "address3", "address4", "address5"])
                 + ", coalesce(" + _NB.format(x="postcode") + ", 'XZ9 9XX') AS postcode, "
                 + ", ".join(f"{_NB.format(x=c)} AS {c}" for c in
                             ["trading_status", "turnover", "uprn", "crn"])
                 + r", list_filter(payerefs, lambda x: x IS NOT NULL AND NOT regexp_matches(x, '^\s*$')) AS payerefs"
                 + r", list_filter(vatrefs, lambda x: x IS NOT NULL AND NOT regexp_matches(x, '^\s*$')) AS vatrefs"
                 + " FROM (" + READ_BUSINESS_INDEX + ")")

READ_PERIOD = _with(_current("enterprise_cells", "cur"),
                    body="SELECT row_key, family, qualifier, value, ts FROM cur")

SCAN_KEY_REGEX = _with(_current("link_cells", "cur"), body=(
    "SELECT row_key, family, qualifier, value FROM cur "
    "WHERE regexp_matches(row_key, '^(VAT|CH)~[0-9]+$')"))

SCAN_KEY_PREFIX = _with(_current("link_cells", "cur"), body=(
    "SELECT row_key, family, qualifier, value FROM cur WHERE starts_with(row_key, 'LEU~')"))

WRITE_SORTED_EXPORT = _with(_current("enterprise_cells", "cur"), body=(
    "SELECT row_key AS key, family, qualifier AS attribute, value FROM cur "
    "WHERE value IS NOT NULL"))

ARCHIVE_PREVIOUS_PERIOD = _with(
    _current("enterprise_cells", "e"), _current("link_cells", "l"),
    _current("local_unit_cells", "lu"),
    body=("SELECT 'enterprise' AS source, row_key, family, qualifier, value FROM e "
          "UNION ALL SELECT 'links', row_key, family, qualifier, value FROM l "
          "UNION ALL SELECT 'local_unit', row_key, family, qualifier, value FROM lu"))

PUBLISH_PERIOD = _with(_current("enterprise_cells", "cur"), body=(
    "SELECT period, row_key, family, qualifier, value, ts FROM enterprise_cells "
    "WHERE period <> '201808' "
    "UNION ALL SELECT '201808', row_key, family, qualifier, value, ts FROM cur"))

READ_REGIONS_CSV = ("SELECT 'full' AS lookup, pcds AS code, rgn AS region FROM postcode_regions "
                    "UNION ALL SELECT 'outward', pcds, rgn FROM outward_regions")
READ_REGIONS_TABLE = READ_REGIONS_CSV

# -- units -----------------------------------------------------------------

QUARANTINE_BUSINESS_INDEX = r"""
WITH d AS (SELECT *, count(*) OVER (PARTITION BY id) AS rows FROM business_index)
SELECT id, CAST(max(rows) AS BIGINT) AS rows,
  CAST(count(DISTINCT (BusinessName, UPRN, Address1, Address2, Address3, Address4, Address5,
    PostCode, IndustryCode, LegalStatus, TradingStatus, Turnover, EmploymentBands, CompanyNo,
    PayeRefs, VatRefs)) AS BIGINT) AS variants
FROM d GROUP BY id HAVING variants >= 2"""

WORKING_PROPRIETORS = _with(_CLEAN_UNITS, body=(
    "SELECT ubrn, LegalStatus AS legal_status, CAST(CASE LegalStatus WHEN '2' THEN 1 "
    "WHEN '3' THEN 2 ELSE 0 END AS INTEGER) AS working_props FROM clean_units"))

EXPLODE_REFERENCES = _with(_CLEAN_UNITS, r"""paye AS (
  SELECT ubrn, 'PAYE' AS kind, CAST(generate_subscripts(PayeRefs, 1) AS INTEGER) AS pos,
    unnest(PayeRefs) AS ref FROM clean_units),
vat AS (
  SELECT ubrn, 'VAT' AS kind, CAST(generate_subscripts(VatRefs, 1) AS INTEGER) AS pos,
    unnest(VatRefs) AS v FROM clean_units),
items AS (
  SELECT ubrn, kind, pos, ref FROM paye WHERE ref IS NOT NULL AND NOT regexp_matches(ref, '^\s*$')
  UNION ALL
  SELECT ubrn, kind, pos, """ + _PAD.format(x="CAST(v AS VARCHAR)") + r""" FROM vat WHERE v IS NOT NULL),
placeholders AS (
  SELECT u.ubrn, k.kind, NULL::INTEGER AS pos, NULL::VARCHAR AS ref
  FROM clean_units u CROSS JOIN (VALUES ('PAYE'), ('VAT')) k(kind)
  WHERE NOT EXISTS (SELECT 1 FROM items i WHERE i.ubrn = u.ubrn AND i.kind = k.kind))""",
    body=r"""SELECT ubrn, kind, pos, ref, CASE WHEN kind = 'VAT' THEN substr(ref, 1, 6) END AS vat_group
FROM (SELECT * FROM items UNION ALL SELECT * FROM placeholders)""")

UNITS_FROM_LINKS = _with(_LINKS, body="SELECT ubrn, ern, crn, payerefs, vatrefs FROM unit_links")

LINK_UNITS = _with(*_UNIT_CHAIN, body=(
    "SELECT ubrn, CASE WHEN linked THEN ern END AS ern FROM units_with_ern"))

ASSIGN_UNIT_IDS = _with(*_UNIT_CHAIN, body="SELECT ubrn, ern, linked FROM units_with_ern")

MISSING_PAYE_REFS = _with(_CLEAN_UNITS, body=r"""
SELECT DISTINCT ubrn, payeref FROM (SELECT ubrn, unnest(PayeRefs) AS payeref FROM clean_units)
WHERE payeref IS NOT NULL AND NOT regexp_matches(payeref, '^\s*$')
  AND payeref NOT IN (SELECT payeref FROM paye_returns)""")

# -- measures --------------------------------------------------------------

PAYE_SUMMARY = _with(*_UNIT_CHAIN, _PAYROLL,
                     body="SELECT ern, paye_empees, paye_jobs FROM paye_summary")
PAYE_EMPLOYEES = _with(*_UNIT_CHAIN, _PAYROLL, body="SELECT ern, paye_empees FROM paye_summary")
PAYE_JOBS = _with(*_UNIT_CHAIN, _PAYROLL, body=(
    "SELECT ern, CAST(sum(dec_jobs) AS BIGINT) AS paye_jobs FROM paye_matched GROUP BY ern"))

VAT_LINES = _with(*_MEASURE_CHAIN, body=(
    "SELECT ern, ubrn, vatref, vat_group, turnover, record_type, paye_empees FROM vat_lines"))
VAT_GROUP_STATS = _with(*_MEASURE_CHAIN, body="SELECT vat_group, n, t FROM group_stats")
GROUP_TURNOVER = _with(*_MEASURE_CHAIN, body=(
    "SELECT ern, grp_turnover FROM enterprise_turnover WHERE in_shared"))
CONTAINED_TURNOVER = _with(*_MEASURE_CHAIN, body="SELECT ern, cntd_turnover FROM enterprise_turnover")
STANDARD_TURNOVER = _with(*_MEASURE_CHAIN, body="SELECT ern, std_turnover FROM enterprise_turnover")
APPORTIONED_TURNOVER = _with(*_MEASURE_CHAIN, body="SELECT ern, app_turnover FROM enterprise_turnover")
ENTERPRISE_TURNOVER = _with(*_MEASURE_CHAIN, body=(
    "SELECT ern, cntd_turnover, app_turnover, std_turnover, grp_turnover, ent_turnover "
    "FROM enterprise_turnover"))
ADMIN_MEASURES = _with(*_MEASURE_CHAIN, body=f"SELECT ern, {_MEASURE_COLS} FROM admin_measures")
UNPIVOT_MEASURES = _with(*_MEASURE_CHAIN, body=(
    "SELECT reverse(ern) AS key, 'd' AS family, attribute, value FROM (UNPIVOT ("
    "SELECT ern, " + ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in _MEASURE_COLS.split(", "))
    + " FROM admin_measures) ON COLUMNS(* EXCLUDE (ern)) INTO NAME attribute VALUE value)"))

# -- regions ---------------------------------------------------------------

ASSIGN_REGION = _with(_CLEAN_UNITS, _LOOKUPS, body=r"""
SELECT u.ubrn, u.PostCode AS postcode, coalesce(f.region, o.region, '') AS region
FROM clean_units u
LEFT JOIN full_lookup f ON f.code = u.PostCode
LEFT JOIN outward_lookup o ON o.code = trim(substr(u.PostCode, 1, 4))""")

REGION_LOOKUP_CONFLICTS = r"""
SELECT lookup, code, list_sort(list(DISTINCT region)) AS regions, min(region) AS chosen
FROM (SELECT 'full' AS lookup, pcds AS code, rgn AS region FROM postcode_regions
      UNION ALL SELECT 'outward', pcds, rgn FROM outward_regions)
WHERE region IS NOT NULL
GROUP BY lookup, code HAVING count(DISTINCT region) >= 2"""

# -- enterprises -----------------------------------------------------------

PIVOT_ENTERPRISES = _with(_STORED, body=(
    "SELECT ern, prn, entref, name, trading_style, address1, address2, address3, address4, "
    "address5, postcode, sic07, legal_status, working_props FROM stored_enterprises"))

EMPLOYMENT = _with(_current("enterprise_cells", "cur"), body=r"""
SELECT reverse(row_key) AS ern,
  CAST(coalesce(""" + _WHOLE.format(x="e", t="BIGINT") + r""", 0)
       + CASE WHEN w IS NULL THEN 0 ELSE """ + _WHOLE.format(x="w", t="BIGINT") + r""" END
       AS BIGINT) AS employment
FROM (SELECT row_key,
        max(v) FILTER (WHERE qualifier = 'paye_empees') AS e,
        max(v) FILTER (WHERE qualifier = 'working_props') AS w
      FROM (SELECT row_key, qualifier, """ + _TRIM + r""" AS v FROM cur) GROUP BY row_key)""")

_ENT_COLS = ("ern, prn, entref, name, trading_style, address1, address2, address3, address4, "
             "address5, postcode, region, sic07, legal_status, " + _MEASURE_COLS
             + ", working_props, employment")

REFRESH_ENTERPRISES = _with(*_ENTERPRISE_CHAIN, body=f"SELECT {_ENT_COLS} FROM refreshed")
DETECT_BIRTHS = _with(*_ENTERPRISE_CHAIN, body=f"SELECT ubrn, ern, {_MEASURE_COLS} FROM births")
NEW_ENTERPRISES = _with(*_ENTERPRISE_CHAIN, body=f"SELECT {_ENT_COLS} FROM born")
ALL_ENTERPRISES = _with(*_ENTERPRISE_CHAIN, body=f"SELECT {_ENT_COLS} FROM all_enterprises")
ASSIGN_PRN = _with(*_ENTERPRISE_CHAIN, body=f"SELECT ubrn, {_PRN.format(u='ubrn')} AS prn FROM births")
UNPIVOT_ENTERPRISES = _with(*_ENTERPRISE_CHAIN, body="SELECT * FROM enterprise_export")
RUN_PERIOD = UNPIVOT_ENTERPRISES

_NEW_LEGAL_UNITS = r"""
new_legal_units AS (
  SELECT b.ubrn, b.ern, """ + _PRN.format(u="b.ubrn") + r""" AS prn, u.CompanyNo AS crn,
    coalesce(u.BusinessName, '') AS name, NULL::VARCHAR AS trading_style,
    coalesce(u.Address1, '') AS address1, u.Address2 AS address2, u.Address3 AS address3,
    u.Address4 AS address4, u.Address5 AS address5, coalesce(u.PostCode, 'XZ9 9XX') AS postcode,
    coalesce(u.IndustryCode, '') AS sic07, CAST(b.paye_jobs AS VARCHAR) AS paye_jobs,
    u.Turnover AS turnover, coalesce(u.LegalStatus, '') AS legal_status,
    u.TradingStatus AS trading_status, '' AS birth_date, NULL::VARCHAR AS death_date,
    NULL::VARCHAR AS death_code, CAST(u.UPRN AS VARCHAR) AS uprn
  FROM births b JOIN units_with_ern u ON u.ubrn = b.ubrn)"""

_LEU_COLS = ("ubrn, ern, prn, crn, name, trading_style, address1, address2, address3, "
             "address4, address5, postcode, sic07, paye_jobs, turnover, legal_status, "
             "trading_status, birth_date, death_date, death_code, uprn")

NEW_LEGAL_UNITS = _with(*_ENTERPRISE_CHAIN, _NEW_LEGAL_UNITS,
                        body=f"SELECT {_LEU_COLS} FROM new_legal_units")


def _omit_blank(c: str) -> str:
    return f"CASE WHEN {_BLANK.format(x=c)} THEN NULL ELSE {c} END AS {c}"


UNPIVOT_LEGAL_UNITS = _with(*_ENTERPRISE_CHAIN, _NEW_LEGAL_UNITS, body=(
    "SELECT k AS key, 'd' AS family, attribute, value FROM (UNPIVOT ("
    "SELECT reverse(ern) || '~' || ubrn AS k, coalesce(ubrn, '') AS ubrn, coalesce(prn, '') AS prn, "
    + ", ".join(f"coalesce({c}, '') AS {c}" for c in
                ["name", "address1", "postcode", "sic07", "legal_status", "birth_date"]) + ", "
    + ", ".join(_omit_blank(c) for c in
                ["crn", "trading_style", "address2", "address3", "address4", "address5",
                 "paye_jobs", "turnover", "trading_status", "death_date", "death_code", "uprn"])
    + " FROM new_legal_units) ON COLUMNS(* EXCLUDE (k)) INTO NAME attribute VALUE value)"))

PIVOT_LEGAL_UNITS = _with(*_ENTERPRISE_CHAIN, _NEW_LEGAL_UNITS, body=(
    "SELECT ubrn, ern, prn, "
    + ", ".join(f"CASE WHEN {_BLANK.format(x=f'trim({c})')} THEN NULL ELSE trim({c}) END AS {c}"
                if c not in ("name", "address1", "postcode", "sic07", "legal_status", "birth_date")
                else f"trim({c}) AS {c}"
                for c in ["crn", "name", "trading_style", "address1", "address2", "address3",
                          "address4", "address5", "postcode", "sic07", "paye_jobs", "turnover",
                          "legal_status", "trading_status", "birth_date", "death_date",
                          "death_code", "uprn"])
    + " FROM new_legal_units"))

# -- stored units and links ------------------------------------------------

def _wide(table: str, cols: list[str]) -> str:
    return (_current(table, "cur") + ", wide AS (SELECT row_key, "
            + ", ".join(f"max(v) FILTER (WHERE qualifier = '{c}') AS {c}" for c in cols)
            + " FROM (SELECT row_key, qualifier, " + _TRIM + " AS v FROM cur) GROUP BY row_key)")


_LOU_COLS = ["lurn", "luref", "ern", "prn", "rurn", "ruref", "name", "entref", "trading_style",
             "address1", "address2", "address3", "address4", "address5", "postcode", "region",
             "sic07", "employees", "employment"]
_REU_COLS = ["rurn", "ern", "name", "entref", "ruref", "trading_style", "legal_status",
             "address1", "address2", "address3", "address4", "address5", "postcode", "sic07",
             "employees", "turnover", "prn", "region", "employment"]


def _unpivot_units(table: str, cols: list[str], id_col: str, always: list[str],
                   defaulted: list[str]) -> str:
    exprs = []
    for c in cols:
        if c in always or c in defaulted:
            exprs.append(f"coalesce({c}, '') AS {c}")
        else:
            exprs.append(_omit_blank(c))
    return _with(_wide(table, cols), body=(
        "SELECT k AS key, 'd' AS family, attribute, value FROM (UNPIVOT ("
        f"SELECT reverse(ern) || '~' || {id_col} AS k, " + ", ".join(exprs)
        + " FROM wide) ON COLUMNS(* EXCLUDE (k)) INTO NAME attribute VALUE value)"))


UNPIVOT_LOCAL_UNITS = _unpivot_units(
    "local_unit_cells", _LOU_COLS, "lurn", ["lurn", "ern", "prn", "rurn"],
    ["name", "address1", "postcode", "region", "sic07", "employees", "employment"])
UNPIVOT_REPORTING_UNITS = _unpivot_units(
    "reporting_unit_cells", _REU_COLS, "rurn", ["rurn", "ern"],
    ["name", "address1", "postcode", "region", "sic07", "employees", "employment",
     "turnover", "legal_status", "prn"])

PIVOT_REPORTING_UNITS = _with(_wide("reporting_unit_cells", _REU_COLS[2:]), body=(
    "SELECT regexp_extract(row_key, '^[^~]*~(.*)$', 1) AS rurn, "
    "reverse(split_part(row_key, '~', 1)) AS ern, "
    + ", ".join(
        f"coalesce({c}, '0') AS {c}" if c == "employment"
        else f"coalesce({c}, '') AS {c}" if c in ("name", "legal_status", "address1", "postcode",
                                                  "sic07", "employees", "turnover", "prn", "region")
        else c
        for c in _REU_COLS[2:])
    + " FROM wide"))

LOCAL_UNIT_LINKS = _with(_wide("local_unit_cells", ["lurn", "ern", "rurn"]), body=r"""
SELECT row_key, 'l' AS family, qualifier, value FROM (
  SELECT 'LOU~' || lurn AS row_key, 'p_ENT' AS qualifier, ern AS value FROM wide
    WHERE lurn IS NOT NULL AND ern IS NOT NULL AND rurn IS NOT NULL
  UNION ALL SELECT 'LOU~' || lurn, 'p_REU', rurn FROM wide
    WHERE lurn IS NOT NULL AND ern IS NOT NULL AND rurn IS NOT NULL
  UNION ALL SELECT 'ENT~' || ern, 'c_' || lurn, 'LOU' FROM wide
    WHERE lurn IS NOT NULL AND ern IS NOT NULL AND rurn IS NOT NULL
  UNION ALL SELECT 'REU~' || rurn, 'c_' || lurn, 'LOU' FROM wide
    WHERE lurn IS NOT NULL AND ern IS NOT NULL AND rurn IS NOT NULL)""")

REPORTING_UNIT_LINKS = _with(_wide("reporting_unit_cells", ["rurn", "ern"]), body=r"""
SELECT row_key, 'l' AS family, qualifier, value FROM (
  SELECT 'REU~' || rurn AS row_key, 'p_ENT' AS qualifier, ern AS value FROM wide
    WHERE rurn IS NOT NULL AND ern IS NOT NULL
  UNION ALL SELECT 'ENT~' || ern, 'c_' || rurn, 'REU' FROM wide
    WHERE rurn IS NOT NULL AND ern IS NOT NULL)""")

ENTERPRISE_LINK_MARKERS = r"""
SELECT DISTINCT row_key, 'l' AS family, 'ern' AS qualifier, 'ENT' AS value
FROM enterprise_cells WHERE period = '201808'"""

_LINKED_REFERENCES = r"""paye AS (SELECT DISTINCT ubrn, p FROM (SELECT ubrn, unnest(PayeRefs) AS p FROM units_with_ern)
           WHERE p IS NOT NULL AND NOT regexp_matches(p, '^\s*$')),
vat AS (SELECT DISTINCT ubrn, """ + _PAD.format(x="CAST(v AS VARCHAR)") + r""" AS v
        FROM (SELECT ubrn, unnest(VatRefs) AS v FROM units_with_ern) WHERE v IS NOT NULL)"""
_LINKS_OF_UNITS = r"""SELECT row_key, 'l' AS family, qualifier, value FROM (
  SELECT 'LEU~' || ubrn AS row_key, 'p_ENT' AS qualifier, ern AS value FROM units_with_ern
  UNION ALL SELECT 'ENT~' || ern, 'c_' || ubrn, 'LEU' FROM units_with_ern
  UNION ALL SELECT 'LEU~' || ubrn, 'c_' || CompanyNo, 'CH' FROM units_with_ern
    WHERE CompanyNo IS NOT NULL AND NOT regexp_matches(CompanyNo, '^\s*$')
  UNION ALL SELECT 'CH~' || CompanyNo, 'p_LEU', ubrn FROM units_with_ern
    WHERE CompanyNo IS NOT NULL AND NOT regexp_matches(CompanyNo, '^\s*$')
  UNION ALL SELECT 'LEU~' || ubrn, 'c_' || p, 'PAYE' FROM paye
  UNION ALL SELECT 'PAYE~' || p, 'p_LEU', ubrn FROM paye
  UNION ALL SELECT 'LEU~' || ubrn, 'c_' || v, 'VAT' FROM vat
  UNION ALL SELECT 'VAT~' || v, 'p_LEU', ubrn FROM vat)"""
LEGAL_UNIT_LINKS = _with(*_UNIT_CHAIN, _LINKED_REFERENCES, body=_LINKS_OF_UNITS)

BIRTH_LINKS = _with(*_UNIT_CHAIN, r"""birth_units AS (SELECT * FROM units_with_ern WHERE ern NOT IN (
  SELECT reverse(row_key) FROM enterprise_cells WHERE period = '201808'))""",
    _LINKED_REFERENCES.replace("units_with_ern", "birth_units"),
    body=_LINKS_OF_UNITS.replace("units_with_ern", "birth_units") + r"""
UNION ALL SELECT DISTINCT reverse(ern), 'l', 'ern', 'ENT' FROM birth_units""")

LINK_CONSISTENCY = _with(_current("link_cells", "cur"), r"""expected AS (
  SELECT row_key, qualifier, value,
    CASE
      WHEN starts_with(row_key, 'LEU~') AND qualifier = 'p_ENT' THEN 'ENT~' || value
      WHEN starts_with(row_key, 'ENT~') AND starts_with(qualifier, 'c_') AND value = 'LEU'
        THEN 'LEU~' || substr(qualifier, 3)
      WHEN starts_with(row_key, 'LEU~') AND starts_with(qualifier, 'c_')
        AND value IN ('CH', 'VAT', 'PAYE') THEN value || '~' || substr(qualifier, 3)
      WHEN regexp_matches(row_key, '^(CH|VAT|PAYE)~') AND qualifier = 'p_LEU' THEN 'LEU~' || value
    END AS rk,
    CASE
      WHEN starts_with(row_key, 'LEU~') AND qualifier = 'p_ENT' THEN 'c_' || substr(row_key, 5)
      WHEN starts_with(row_key, 'ENT~') AND starts_with(qualifier, 'c_') AND value = 'LEU' THEN 'p_ENT'
      WHEN starts_with(row_key, 'LEU~') AND starts_with(qualifier, 'c_')
        AND value IN ('CH', 'VAT', 'PAYE') THEN 'p_LEU'
      WHEN regexp_matches(row_key, '^(CH|VAT|PAYE)~') AND qualifier = 'p_LEU'
        THEN 'c_' || substr(row_key, strpos(row_key, '~') + 1)
    END AS q,
    CASE
      WHEN starts_with(row_key, 'LEU~') AND qualifier = 'p_ENT' THEN 'LEU'
      WHEN starts_with(row_key, 'ENT~') AND starts_with(qualifier, 'c_') AND value = 'LEU'
        THEN substr(row_key, 5)
      WHEN starts_with(row_key, 'LEU~') AND starts_with(qualifier, 'c_')
        AND value IN ('CH', 'VAT', 'PAYE') THEN substr(row_key, 5)
      WHEN regexp_matches(row_key, '^(CH|VAT|PAYE)~') AND qualifier = 'p_LEU'
        THEN split_part(row_key, '~', 1)
    END AS v
  FROM cur)""",
    body=r"""SELECT row_key, qualifier, value FROM expected e
WHERE rk IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM cur c WHERE c.row_key = e.rk AND c.qualifier = e.q AND c.value = e.v)
""")

HIERARCHY_COUNTS = _with(_LINKS, r"""ents AS (SELECT DISTINCT reverse(row_key) AS ern FROM enterprise_cells WHERE period = '201808'),
leu AS (SELECT ern, count(*) AS n FROM unit_links GROUP BY ern),
lou AS (SELECT reverse(split_part(row_key, '~', 1)) AS ern, count(DISTINCT row_key) AS n
        FROM local_unit_cells WHERE period = '201808' GROUP BY 1),
reu AS (SELECT reverse(split_part(row_key, '~', 1)) AS ern, count(DISTINCT row_key) AS n
        FROM reporting_unit_cells WHERE period = '201808' GROUP BY 1)""",
    body=r"""SELECT e.ern, CAST(coalesce(leu.n, 0) AS BIGINT) AS legal_units,
  CAST(coalesce(lou.n, 0) AS BIGINT) AS local_units,
  CAST(coalesce(reu.n, 0) AS BIGINT) AS reporting_units
FROM ents e LEFT JOIN leu ON leu.ern = e.ern LEFT JOIN lou ON lou.ern = e.ern
LEFT JOIN reu ON reu.ern = e.ern""")


# -- validation ------------------------------------------------------------

ORPHAN_RETURNS = _with(_CLEAN_UNITS, r"""listed_paye AS (SELECT DISTINCT unnest(PayeRefs) AS ref FROM clean_units),
listed_vat AS (SELECT DISTINCT """ + _PAD.format(x="CAST(v AS VARCHAR)") + r""" AS ref
  FROM (SELECT unnest(VatRefs) AS v FROM clean_units) WHERE v IS NOT NULL)""",
    body=r"""SELECT 'PAYE' AS kind, payeref AS ref, CAST(count(*) AS BIGINT) AS rows FROM paye_returns
WHERE payeref NOT IN (SELECT ref FROM listed_paye WHERE ref IS NOT NULL) GROUP BY payeref
UNION ALL
SELECT 'VAT', ref, CAST(count(*) AS BIGINT) FROM (
  SELECT """ + _PAD.format(x="vatref") + r""" AS ref FROM vat_returns)
WHERE ref NOT IN (SELECT ref FROM listed_vat) GROUP BY ref""")

ENTERPRISE_PERIOD_CHANGE = (
    "WITH " + _current("enterprise_cells", "before_cur", "201807") + ", "
    + _current("enterprise_cells", "after_cur", "201808") + r""",
b AS (SELECT row_key,
        max(""" + _WHOLE.format(x=_TRIM, t="BIGINT") + r""") FILTER (WHERE qualifier = 'paye_empees') AS e,
        max(""" + _WHOLE.format(x=_TRIM, t="BIGINT") + r""") FILTER (WHERE qualifier = 'ent_turnover') AS t
      FROM before_cur GROUP BY row_key),
a AS (SELECT row_key,
        max(""" + _WHOLE.format(x=_TRIM, t="BIGINT") + r""") FILTER (WHERE qualifier = 'paye_empees') AS e,
        max(""" + _WHOLE.format(x=_TRIM, t="BIGINT") + r""") FILTER (WHERE qualifier = 'ent_turnover') AS t
      FROM after_cur GROUP BY row_key)
SELECT reverse(a.row_key) AS ern, b.e AS empees_before, a.e AS empees_after,
  a.e - b.e AS empees_change, b.t AS turnover_before, a.t AS turnover_after,
  a.t - b.t AS turnover_change
FROM a JOIN b ON a.row_key = b.row_key""")

# -- change sets -----------------------------------------------------------

RETRACT_ATTRIBUTES_EXCEPT = _with(_current("enterprise_cells", "cur"), body=r"""
SELECT row_key AS key, family, qualifier AS attribute, 'delete_attribute' AS op FROM cur
WHERE qualifier NOT IN ('ern', 'prn', 'entref', 'name', 'trading_style', 'address1',
  'address2', 'address3', 'address4', 'address5', 'postcode', 'sic07', 'legal_status',
  'working_props')""")

RETRACT_RECORDS = _with(*_UNIT_CHAIN, body=r"""
SELECT DISTINCT row_key AS key, 'd' AS family, 'delete_record' AS op
FROM enterprise_cells WHERE period = '201808'
  AND reverse(row_key) NOT IN (SELECT ern FROM units_with_ern WHERE linked)""")

RETRACT_LINKS = _with(_current("link_cells", "cur"), r"""gone AS (
  SELECT DISTINCT substr(row_key, 5) AS ubrn FROM cur WHERE starts_with(row_key, 'LEU~')
  EXCEPT SELECT CAST(id AS VARCHAR) FROM business_index)""",
    body=r"""SELECT DISTINCT * FROM (
  SELECT row_key AS key, family, qualifier AS attribute, 'delete_attribute' AS op FROM cur
  WHERE starts_with(row_key, 'LEU~') AND qualifier <> 'p_ENT'
    AND substr(row_key, 5) IN (SELECT ubrn FROM gone)
  UNION ALL
  SELECT row_key, family, NULL, 'delete_record' FROM cur
  WHERE regexp_matches(row_key, '^(CH|VAT|PAYE)~') AND qualifier = 'p_LEU'
    AND value IN (SELECT ubrn FROM gone))""")

APPLY_CHANGES = _with(_current("enterprise_cells", "cur"), r"""ch AS (SELECT DISTINCT * FROM register_changes WHERE period = '201808'
            AND (op = 'delete_record' OR (qualifier IS NOT NULL AND (op <> 'put' OR value IS NOT NULL)))),
puts AS (SELECT row_key, family, qualifier, value FROM ch WHERE op = 'put'
         QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier
                                    ORDER BY ts DESC, value DESC NULLS LAST) = 1)""",
    body=r"""SELECT row_key, family, qualifier, value FROM cur c
WHERE row_key NOT IN (SELECT row_key FROM ch WHERE op = 'delete_record')
  AND NOT EXISTS (SELECT 1 FROM ch d WHERE d.op = 'delete_attribute' AND d.row_key = c.row_key
                  AND d.family = c.family AND d.qualifier = c.qualifier)
  AND NOT EXISTS (SELECT 1 FROM puts p WHERE p.row_key = c.row_key
                  AND p.family = c.family AND p.qualifier = c.qualifier)
UNION ALL SELECT row_key, family, qualifier, value FROM puts""")

STREAM_REGISTER_CHANGES = _with(_current("enterprise_cells", "cur"), r"""ch AS (SELECT DISTINCT * FROM register_changes WHERE period = '201808'
            AND (op = 'delete_record' OR (qualifier IS NOT NULL AND (op <> 'put' OR value IS NOT NULL)))),
versions AS (
  SELECT row_key, family, qualifier, value, ts FROM cur
  UNION ALL SELECT row_key, family, qualifier, value, ts FROM ch WHERE op = 'put'),
survivors AS (
  SELECT v.* FROM versions v
  WHERE NOT EXISTS (SELECT 1 FROM ch d WHERE d.op = 'delete_attribute' AND d.row_key = v.row_key
                    AND d.family = v.family AND d.qualifier = v.qualifier AND d.ts >= v.ts)
    AND NOT EXISTS (SELECT 1 FROM ch d WHERE d.op = 'delete_record' AND d.row_key = v.row_key
                    AND d.ts >= v.ts))""",
    body=r"""SELECT row_key, family, qualifier, value, ts FROM survivors
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier
                           ORDER BY ts DESC, value DESC NULLS LAST) = 1""")

PERIOD_CHANGE_SET = _with(*_ENTERPRISE_CHAIN, r"""old AS (SELECT row_key AS key, qualifier AS attribute, value FROM ent_current),
new AS (SELECT key, attribute, value FROM enterprise_export),
new_keys AS (SELECT DISTINCT key FROM new)""",
    body=r"""SELECT n.key, 'd' AS family, n.attribute, n.value, 'put' AS op FROM new n
LEFT JOIN old o ON o.key = n.key AND o.attribute = n.attribute
WHERE o.key IS NULL OR o.value IS DISTINCT FROM n.value
UNION ALL
SELECT o.key, 'd', o.attribute, NULL, 'delete_attribute' FROM old o
WHERE o.key IN (SELECT key FROM new_keys)
  AND NOT EXISTS (SELECT 1 FROM new n WHERE n.key = o.key AND n.attribute = o.attribute)
UNION ALL
SELECT DISTINCT o.key, 'd', NULL, NULL, 'delete_record' FROM old o
WHERE o.key NOT IN (SELECT key FROM new_keys)""")

BY_QUERY = {
    "read_paye": READ_PAYE,
    "read_vat": READ_VAT,
    "read_business_index": READ_BUSINESS_INDEX,
    "stringify_table": STRINGIFY_TABLE,
    "conform_table": CONFORM_TABLE,
    "read_period": READ_PERIOD,
    "scan_key_regex": SCAN_KEY_REGEX,
    "scan_key_prefix": SCAN_KEY_PREFIX,
    "write_sorted_export": WRITE_SORTED_EXPORT,
    "archive_previous_period": ARCHIVE_PREVIOUS_PERIOD,
    "publish_period": PUBLISH_PERIOD,
    "read_regions_csv": READ_REGIONS_CSV,
    "read_regions_table": READ_REGIONS_TABLE,
    "quarantine_business_index": QUARANTINE_BUSINESS_INDEX,
    "working_proprietors": WORKING_PROPRIETORS,
    "explode_references": EXPLODE_REFERENCES,
    "units_from_links": UNITS_FROM_LINKS,
    "link_units": LINK_UNITS,
    "assign_unit_ids": ASSIGN_UNIT_IDS,
    "missing_paye_refs": MISSING_PAYE_REFS,
    "paye_summary": PAYE_SUMMARY,
    "paye_employees": PAYE_EMPLOYEES,
    "paye_jobs": PAYE_JOBS,
    "vat_lines": VAT_LINES,
    "vat_group_stats": VAT_GROUP_STATS,
    "group_turnover": GROUP_TURNOVER,
    "contained_turnover": CONTAINED_TURNOVER,
    "standard_turnover": STANDARD_TURNOVER,
    "apportioned_turnover": APPORTIONED_TURNOVER,
    "enterprise_turnover": ENTERPRISE_TURNOVER,
    "admin_measures": ADMIN_MEASURES,
    "unpivot_measures": UNPIVOT_MEASURES,
    "assign_region": ASSIGN_REGION,
    "region_lookup_conflicts": REGION_LOOKUP_CONFLICTS,
    "pivot_enterprises": PIVOT_ENTERPRISES,
    "employment": EMPLOYMENT,
    "refresh_enterprises": REFRESH_ENTERPRISES,
    "detect_births": DETECT_BIRTHS,
    "new_enterprises": NEW_ENTERPRISES,
    "all_enterprises": ALL_ENTERPRISES,
    "assign_prn": ASSIGN_PRN,
    "unpivot_enterprises": UNPIVOT_ENTERPRISES,
    "run_period": RUN_PERIOD,
    "new_legal_units": NEW_LEGAL_UNITS,
    "unpivot_legal_units": UNPIVOT_LEGAL_UNITS,
    "pivot_legal_units": PIVOT_LEGAL_UNITS,
    "unpivot_local_units": UNPIVOT_LOCAL_UNITS,
    "unpivot_reporting_units": UNPIVOT_REPORTING_UNITS,
    "pivot_reporting_units": PIVOT_REPORTING_UNITS,
    "local_unit_links": LOCAL_UNIT_LINKS,
    "reporting_unit_links": REPORTING_UNIT_LINKS,
    "enterprise_link_markers": ENTERPRISE_LINK_MARKERS,
    "legal_unit_links": LEGAL_UNIT_LINKS,
    "birth_links": BIRTH_LINKS,
    "link_consistency": LINK_CONSISTENCY,
    "hierarchy_counts": HIERARCHY_COUNTS,
    "orphan_returns": ORPHAN_RETURNS,
    "enterprise_period_change": ENTERPRISE_PERIOD_CHANGE,
    "retract_attributes_except": RETRACT_ATTRIBUTES_EXCEPT,
    "retract_records": RETRACT_RECORDS,
    "retract_links": RETRACT_LINKS,
    "apply_changes": APPLY_CHANGES,
    "stream_register_changes": STREAM_REGISTER_CHANGES,
    "period_change_set": PERIOD_CHANGE_SET,
}
