"""Column expressions shared by the register operators.

Every helper returns a ``Column`` built only from Spark's own functions, so
the expressions stay inside whole-stage code generation and no Python runs
per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of a VAT reference once padded, and of the prefix that names its group.
VAT_REF_WIDTH = 12
VAT_GROUP_WIDTH = 6

# Register defaults: the address line written when a unit has none, and the
# placeholder postcode given to units delivered without a postcode.
DEFAULT_ADDRESS1 = ""
DEFAULT_POSTCODE = "XZ9 9XX"

# Sampling fractions are "0." followed by this many digits; the number they
# form lies in 1 .. PRN_MODULUS.
PRN_DIGITS = 9
PRN_MODULUS = 999_999_999

WHOLE_NUMBER = r"^-?[0-9]+$"


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for an empty or all-white-space string, null for null."""
    return col_or_name(c).rlike(r"^\s*$")


def blank_to_null(c: Column | str) -> Column:
    c = col_or_name(c)
    return F.when(~is_blank(c), c)


def present(c: Column | str) -> Column:
    """True when a string is neither null nor blank."""
    c = col_or_name(c)
    return c.isNotNull() & ~is_blank(c)


def pad_reference(c: Column | str, width: int = VAT_REF_WIDTH) -> Column:
    """Left-pad a reference with zeros when it is shorter than ``width``.

    Unlike ``lpad`` alone, a longer reference is kept whole, not cut.
    """
    c = col_or_name(c).cast("string")
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def vat_group(padded_ref: Column | str) -> Column:
    """VAT references sharing their first six characters form one group."""
    return F.substring(col_or_name(padded_ref), 1, VAT_GROUP_WIDTH)


def whole_number(c: Column | str) -> Column:
    """A trimmed string read as a ``bigint``; null when it is not an integer."""
    t = F.trim(col_or_name(c))
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("bigint"))


def whole_int(c: Column | str) -> Column:
    t = F.trim(col_or_name(c))
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("int"))


def new_ern(ubrn: Column | str, period: str) -> Column:
    """Repeatable enterprise id for a unit with no link: ``N`` and 17 hex digits.

    Hashing ``ern:<period>:<ubrn>`` gives the same id on every run and on
    every executor, unlike a random or monotonically increasing id.
    """
    seed = F.concat(F.lit(f"ern:{period}:"), col_or_name(ubrn))
    return F.concat(F.lit("N"), F.substring(F.md5(seed), 1, 17))


def sampling_prn(ubrn: Column | str, salt: str) -> Column:
    """Repeatable random fraction ``0.dddddddddd`` for a newly born unit.

    Fifteen hex digits (60 bits) of a salted MD5 fit a ``bigint``; reducing
    them modulo 999,999,999 and adding one spreads values evenly over
    1 .. 999,999,999, padded to nine digits.
    """
    digest = F.md5(F.concat(F.lit(salt), F.lit(":"), col_or_name(ubrn)))
    number = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
    value = F.pmod(number, F.lit(PRN_MODULUS)) + F.lit(1)
    return F.concat(F.lit("0."), F.lpad(value.cast("string"), PRN_DIGITS, "0"))


def working_props(legal_status: Column | str) -> Column:
    """Working proprietors implied by a legal status code.

    Sole proprietors (code "2") count one and partnerships (code "3") two;
    every other value, null or padded codes included, counts none.
    """
    s = col_or_name(legal_status)
    return (F.when(s == "2", F.lit(1))
            .when(s == "3", F.lit(2))
            .otherwise(F.lit(0))
            .cast("int"))


def employment(paye_empees: Column | str, working: Column | str) -> Column:
    """Payroll employees plus working proprietors; null without proprietors."""
    return (F.coalesce(col_or_name(paye_empees).cast("bigint"), F.lit(0).cast("bigint"))
            + col_or_name(working).cast("bigint"))


def outward_code(postcode: Column | str) -> Column:
    """The first four characters of a postcode, trimmed.

    The register has always cut at four characters, so "QA1 2BD" gives
    "QA1" but "Q1 2BD" gives "Q1 2".
    """
    return F.trim(F.substring(col_or_name(postcode), 1, 4))


def floor_div(c: Column | str, divisor: int) -> Column:
    """Exact integer floor division of a ``bigint``."""
    exact = col_or_name(c).cast("decimal(38,0)") / F.lit(divisor).cast("decimal(38,0)")
    return F.floor(exact).cast("bigint")
