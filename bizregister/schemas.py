"""Column layouts of the register tables and of the delivered inputs."""

from __future__ import annotations

from pyspark.sql import types as T

# Incoming business index as delivered (one row per legal unit).
BUSINESS_INDEX = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("BusinessName", T.StringType()),
    T.StructField("UPRN", T.LongType()),
    T.StructField("Address1", T.StringType()),
    T.StructField("Address2", T.StringType()),
    T.StructField("Address3", T.StringType()),
    T.StructField("Address4", T.StringType()),
    T.StructField("Address5", T.StringType()),
    T.StructField("PostCode", T.StringType()),
    T.StructField("IndustryCode", T.StringType()),
    T.StructField("LegalStatus", T.StringType()),
    T.StructField("TradingStatus", T.StringType()),
    T.StructField("Turnover", T.StringType()),
    T.StructField("EmploymentBands", T.StringType()),
    T.StructField("CompanyNo", T.StringType()),
    T.StructField("PayeRefs", T.ArrayType(T.StringType())),
    T.StructField("VatRefs", T.ArrayType(T.LongType())),
])

# Quarterly payroll returns, one row per PAYE reference.
PAYE = T.StructType([
    T.StructField("payeref", T.StringType()),
    T.StructField("mar_jobs", T.IntegerType()),
    T.StructField("june_jobs", T.IntegerType()),
    T.StructField("sept_jobs", T.IntegerType()),
    T.StructField("dec_jobs", T.IntegerType()),
])
QUARTERS = ["mar_jobs", "june_jobs", "sept_jobs", "dec_jobs"]

# VAT records, one row per VAT reference.
VAT = T.StructType([
    T.StructField("vatref", T.StringType()),
    T.StructField("turnover", T.LongType()),
    T.StructField("record_type", T.IntegerType()),
])

# Region lookups: a code (full postcode or outward code) and its region.
REGION_LOOKUP = T.StructType([
    T.StructField("pcds", T.StringType()),
    T.StructField("rgn", T.StringType()),
])

# Versioned register cells, partitioned by period.
CELLS = T.StructType([
    T.StructField("period", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

# The five register tables of a period, published as one.
REGISTER = T.StructType([T.StructField("register_table", T.StringType()), *CELLS.fields])

# Change feed against the register: puts and two kinds of delete.
CHANGES = T.StructType([
    T.StructField("period", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

# Long (cell) form used by exports and change sets.
EXPORT_COLUMNS = ["key", "family", "attribute", "value"]

MEASURES = [
    "paye_empees", "paye_jobs", "cntd_turnover", "app_turnover",
    "std_turnover", "grp_turnover", "ent_turnover",
]

# Enterprise fields kept in the register between periods.
ENTERPRISE_STORED = [
    "ern", "prn", "entref", "name", "trading_style",
    "address1", "address2", "address3", "address4", "address5",
    "postcode", "sic07", "legal_status", "working_props",
]

# The enterprise table a period run publishes.
ENTERPRISE = T.StructType(
    [T.StructField(c, T.StringType()) for c in [
        "ern", "prn", "entref", "name", "trading_style",
        "address1", "address2", "address3", "address4", "address5",
        "postcode", "region", "sic07", "legal_status"]]
    + [T.StructField(c, T.LongType()) for c in MEASURES]
    + [T.StructField("working_props", T.IntegerType()),
       T.StructField("employment", T.LongType())]
)
ENTERPRISE_COLUMNS = ENTERPRISE.fieldNames()

LEGAL_UNIT_COLUMNS = [
    "ubrn", "ern", "prn", "crn", "name", "trading_style",
    "address1", "address2", "address3", "address4", "address5",
    "postcode", "sic07", "paye_jobs", "turnover", "legal_status",
    "trading_status", "birth_date", "death_date", "death_code", "uprn",
]

REPORTING_UNIT_COLUMNS = [
    "rurn", "ern", "name", "entref", "ruref", "trading_style", "legal_status",
    "address1", "address2", "address3", "address4", "address5",
    "postcode", "sic07", "employees", "turnover", "prn", "region", "employment",
]

LOCAL_UNIT_COLUMNS = [
    "lurn", "luref", "ern", "prn", "rurn", "ruref", "name", "entref",
    "trading_style", "address1", "address2", "address3", "address4",
    "address5", "postcode", "region", "sic07", "employees", "employment",
]
