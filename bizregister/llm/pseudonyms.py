"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates that pass their own check (a card's check digit, an address's
four bytes, a real calendar date) are permuted by a keyed Feistel network over
exactly the values of their format. So a card number becomes another valid card
number with the same spacing, no two values share a pseudonym, and equal values
stay equal in all documents. E-mail addresses and access tokens have no such
numbering; they take a keyed digest in their format.

Phone numbers are recognised with a country code, or as North American numbers
in groups of 3, 3 and 4 digits. Other national numbers, social security and bank
account numbers, and dates outside 1900 to 2099 are not replaced.

Everything is a column expression; texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A match may not begin or end inside a longer number or word.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
TOKEN = r"(?<![A-Za-z0-9])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{32,128}(?![A-Za-z0-9])"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"
DATE = r"(?<![\d.-])(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?![\d-])"
# Nor may it end in a short group of digits with which a date, time, decimal or address begins.
END = r"(?!\d|(?<=[ -]\d{1,3})[./:]\d)"
# Values that a phone number before them leaves alone. CARDS stands for the text's own card numbers.
BYTE, DAY, MONTH = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)", r"(?:0[1-9]|[12]\d|3[01])", r"(?:0[1-9]|1[0-2])"
NEXT = (rf"(?! (?:{BYTE}(?:\.{BYTE}){{3}}(?!\d|\.\d)|\d{{4}}-{MONTH}-{DAY}(?![\d-])|{DAY}[./]{MONTH}[./]\d{{4}}(?!\d)"
        rf"|(?:CARDS)(?!\d)))")
# Numbers with a fixed length (+1) or a hyphen before the last four digits end there; others take in all short groups.
PHONE = (r"(?<![\d+])\+(?:1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
         r"|\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}-\d{4}(?![\d-])"
         rf"|\d{{1,3}}{NEXT}[ .-]?(?:\(\d{{1,4}}\)[ .-]?)?\d{{2,4}}(?:{NEXT}[ .-]?\d{{2,4}}){{1,3}}{END})")
#: A North American number without its country code.
NATIONAL = r"(?<![\d.+-]|\+1 )(?:\([2-9]\d{2}\) ?|[2-9]\d{2}-)[2-9]\d{2}-\d{4}(?![\d-]|\.\d)"
#: Country codes by their first digits: 1 and 7 alone, the two-digit ones, and three digits for all others.
COUNTRY = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: Where a card number may begin: at a group of digits, but not inside a decimal, date, time or phone number.
CARD_START = r"(?<![\d.+]|\d[/:]|(?<!\d)-|\+\d{1,3}[ .-])"
#: Digits of card numbers, the likelier lengths first.
CARD_SIZES = (16, 15, 14, 13, 19, 18, 17)
#: First digits and lengths of the large card networks.
NETWORKS = r"^(?:4\d{12}(?:\d{3}){0,2}|5[1-5]\d{14}|2[2-7]\d{14}|3[47]\d{13}|30[0-5]\d{11}|3[689]\d{12}|35\d{14}|6\d{15})$"
LONG_RUN = r"\d(?:[ -]?\d){12}"
ANY = "|".join((EMAIL, TOKEN, ADDRESS, PHONE, NATIONAL, DATE, CARD_START + r"(?:CARDS|OTHERS)(?!\d)"))
#: Texts without a match of this hold no personal data.
MAYBE = "|".join((EMAIL, TOKEN, ADDRESS, r"\+\d", NATIONAL, DATE, LONG_RUN))
NOTHING = "(?!)"

ROUNDS = 8
#: Dates are permuted among the 72,900 days from this one on (until 4 August 2099).
FIRST_DAY, DAYS = "1900-01-01", (270, 270)


def _digest(key: str, *parts: Column | str) -> Column:
    parts = [p if isinstance(p, Column) else F.lit(p) for p in (key, *parts)]
    return F.sha2(F.concat_ws("|", *(p.cast("string") for p in parts)), 256)


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str, kind: Column | str) -> Column:
    """Permute the pairs (left, right) of 0 <= left < left_size, 0 <= right < right_size.

    Each round adds a keyed function of one half to the other, so it can be
    undone by subtracting. Returns a struct of ``left`` and ``right``.
    """
    def add(to: Column, size: Column, of: Column, turn: Column) -> Column:
        drawn = F.conv(F.substring(_digest(key, kind, left_size, right_size, turn, of), 1, 15), 16, 10).cast("long")
        return (to + drawn % size) % size

    def turn(halves: Column, i: Column) -> Column:
        a, b = halves["left"], halves["right"]
        even = i % 2 == 0
        return F.struct(F.when(even, add(a, left_size, b, i)).otherwise(a).alias("left"),
                        F.when(even, b).otherwise(add(b, right_size, a, i)).alias("right"))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def permute_digits(digits: Column, key: str, kind: Column | str) -> Column:
    """Permute the strings of as many digits (2 to 36); leading zeros count."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    mixed = feistel(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1), power(half), power(size - half), key, kind)
    return F.transform(F.array(mixed), lambda m: F.concat(
        F.lpad(m["left"].cast("string"), half, "0"), F.lpad(m["right"].cast("string"), size - half, "0")))[0]


def luhn_sum(digits: Column) -> Column:
    """The weighted digit sum, a multiple of 10 for valid card numbers."""
    size = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, size - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0), add)


def _numbers_in(text: Column) -> Column:
    """Card numbers in a text, as written: those of the large networks (``cards``) and ``others``.

    Runs of whole groups of digits are tried at every group, so a number beside a
    card does not hide it. Where a run of the others overlaps a card of a large
    network, its check digit fits by chance, and it is left out.
    """
    runs = F.array_distinct(F.flatten(F.array(*(
        F.regexp_extract_all(text, F.lit(rf"{CARD_START}(?=(\d(?:[ -]?\d){{{n - 1}}}){END})"), F.lit(1)) for n in CARD_SIZES))))
    digits = lambda run: F.regexp_replace(run, "[^0-9]", "")
    valid = F.filter(runs, lambda run: luhn_sum(digits(run)) % 10 == 0)

    def overlaps(run: Column, cards: Column) -> Column:
        ends = F.regexp_extract_all(run, F.lit("(?<=[ -])(?=(.+))"), F.lit(1))
        return F.exists(cards, lambda card: run.startswith(card) | F.exists(ends, lambda end: end.startswith(card) | (
            card.startswith(end) & text.contains(F.concat(run, F.substr(card, F.length(end) + 1))))))

    split = F.transform(F.array(valid), lambda all_runs: F.struct(
        F.filter(all_runs, lambda run: digits(run).rlike(NETWORKS)).alias("cards"),
        F.filter(all_runs, lambda run: ~digits(run).rlike(NETWORKS)).alias("others")))
    return F.transform(split, lambda x: F.struct(
        x["cards"].alias("cards"), F.filter(x["others"], lambda run: ~overlaps(run, x["cards"])).alias("others")))[0]


def _pattern(numbers: Column) -> Column:
    """``ANY`` with a text's own card numbers."""
    either = lambda runs: F.when(F.size(runs) > 0, F.array_join(runs, "|")).otherwise(NOTHING)
    full = F.replace(F.replace(F.lit(ANY), F.lit("CARDS"), either(numbers["cards"])), F.lit("OTHERS"), either(numbers["others"]))
    return F.when(numbers.isNull(), ANY.replace("CARDS", NOTHING).replace("OTHERS", NOTHING)).otherwise(full)


def _in_layout(layout: Column, digits: Column) -> Column:
    """Write ``digits`` over the digits of ``layout``, keeping its other characters."""
    def put(done: Column, char: Column) -> Column:
        is_digit = char.rlike("[0-9]")
        return F.struct(F.concat(done["text"], F.when(is_digit, F.substr(digits, done["at"], F.lit(1))).otherwise(char)).alias("text"),
                        (done["at"] + is_digit.cast("int")).alias("at"))
    return F.aggregate(F.split(layout, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("at")), put)["text"]


def _card(value: Column, key: str) -> Column:
    """Keep the first digit (the card's network), permute the account, renew the check digit."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    account = F.concat(F.substring(digits, 1, 1), permute_digits(F.substr(digits, F.lit(2), F.length(digits) - 2), key, "card"))
    renewed = F.transform(F.array(account), lambda a: F.concat(
        a, ((10 - luhn_sum(F.concat(a, F.lit("0"))) % 10) % 10).cast("string")))[0]
    return F.when(luhn_sum(digits) % 10 == 0, _in_layout(value, renewed)).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """Keep the country code and the layout, permute the other digits; the layout plays no part in the result."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    abroad = value.startswith("+")
    country = F.when(abroad, F.regexp_extract(digits, COUNTRY, 0)).otherwise("1")
    rest = F.when(abroad, F.substr(digits, F.length(country) + 1)).otherwise(digits)
    mixed = permute_digits(rest, key, F.concat(F.lit("phone"), country))
    return _in_layout(value, F.when(abroad, F.concat(country, mixed)).otherwise(mixed))


def _address(value: Column, key: str) -> Column:
    part = lambda i: F.split(value, r"\.")[i].cast("int")
    size = F.lit(65536)
    mixed = feistel(part(0) * 256 + part(1), part(2) * 256 + part(3), size, size, key, "address")
    text = F.transform(F.array(mixed), lambda m: F.concat_ws(".", *(
        x.cast("string") for half in (m["left"], m["right"]) for x in (F.floor(half / 256), half % 256))))[0]
    return F.when(F.forall(F.split(value, r"\."), lambda x: x.cast("int") < 256), text).otherwise(value)


def _date(value: Column, key: str) -> Column:
    out = value
    # With slashes, the month comes first only where the day can't.
    for pattern, form in ((r"^\d{4}", "yyyy-MM-dd"), (r"^\d\d\.", "dd.MM.yyyy"), (r"^\d\d/", "MM/dd/yyyy"), (r"^\d\d/", "dd/MM/yyyy")):
        day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        rows, columns = map(F.lit, DAYS)
        mixed = feistel(F.floor(day / columns), day % columns, rows, columns, key, "date")
        text = F.transform(F.array(mixed), lambda m: F.date_format(
            F.date_add(F.lit(FIRST_DAY).cast("date"), (m["left"] * columns + m["right"]).cast("int")), form))[0]
        out = F.when(value.rlike(pattern) & day.between(0, DAYS[0] * DAYS[1] - 1), text).otherwise(out)
    return out


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``ANY``; values that fail their check stay as they are."""
    mail = F.concat(F.lit("u"), F.substring(_digest(key, "mail", F.lower(value)), 1, 12), F.lit("@example.org"))
    token = F.substr(F.concat(*(_digest(key, "token", str(i), F.lower(value)) for i in range(2))), F.lit(1), F.length(value))
    return (F.when(value.contains("@"), mail)
            .when(value.rlike(r"^[0-9A-Fa-f]{32,}$"), token)
            .when(value.rlike(r"^\d+(\.\d+){3}$"), _address(value, key))
            .when(value.startswith("+") | value.rlike(f"^{NATIONAL}$"), _phone(value, key))
            .when(value.rlike(r"^(\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})$"), _date(value, key))
            .otherwise(_card(value, key)))


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """Replace personal data in ``text_col`` by pseudonyms made with ``key``.

    All other columns and all rows stay; a null text stays null. ``count_col``
    names a column to add with the number of values that were replaced. The
    same key gives the same pseudonyms in every run; keep it secret. It is part
    of the query plan: let ``spark.sql.redaction.string.regex`` match it where
    plans are logged.
    """
    text = F.col(text_col)
    name, pattern = "found in " + text_col, "pattern for " + text_col
    out = docs.withColumn(name, F.when(text.rlike(LONG_RUN), _numbers_in(text)))
    out = out.withColumn(pattern, F.when(text.rlike(MAYBE), _pattern(F.col(name))))
    # The parts between the matches, and the matches, in turn.
    values = F.transform(F.regexp_extract_all(text, F.col(pattern), F.lit(0)), lambda v: F.struct(
        v.alias("old"), pseudonym(v, key).alias("new")))
    found = F.when(F.col(pattern).isNotNull(), F.struct(F.split(text, F.col(pattern), -1).alias("parts"), values.alias("values")))
    out = out.withColumn(name, found).drop(pattern)
    joined = F.array_join(F.zip_with(F.col(name)["parts"], F.col(name)["values"],
                                     lambda part, v: F.concat(part, F.coalesce(v["new"], F.lit("")))), "")
    if count_col:
        out = out.withColumn(count_col, F.coalesce(F.size(F.filter(F.col(name)["values"], lambda v: v["old"] != v["new"])), F.lit(0)))
    return out.withColumn(text_col, F.when(F.col(name).isNull(), text).otherwise(joined)).drop(name)
