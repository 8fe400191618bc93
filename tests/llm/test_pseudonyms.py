"""Pseudonyms keep formats, checks and equality, and leave other text alone."""

import re
from datetime import date
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from bizregister.llm.pseudonyms import DAYS, feistel, luhn_sum, permute_digits, pseudonymise

# All personal data here is made up for the test.
TEXTS = {
    1: "Card 4111 1111 1111 1111, again 4111111111111111. Bad card 4111111111111112 stays.",
    2: "Card 4111111111111111!! and +1 (017) 555-7713 or +1 (017) 555-7713\nIP 144.137.247.239, not 300.1.1.1 or 1.2.3.4.5",
    3: "Born 1985-03-09, 09.03.1985 and 09/03/1985; not 1985-02-30, version 10.20.30",
    4: "Mail éva.34@mail7.example.com now, token = \"04dbebab91ab85687d33eeaaf9ac699e1188f962\" ok",
    5: "Nothing here: 12345, a@b, 3.14, $1 \\1 deadbeefdeadbeefdeadbeefdeadbeef",
    6: "", 7: None, 8: "x" * 100_000 + " 4111111111111111",
}


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else int(c) * 2 - 9 * (int(c) > 4) for i, c in enumerate(reversed(digits))) % 10 == 0


@pytest.fixture(scope="module")
def replaced(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in TEXTS.items()], "doc_id long, text string, found string")
    out = pseudonymise(docs, "secret", count_col="n")
    assert out.columns == ["doc_id", "text", "found", "n"]
    return {r.doc_id: r for r in out.collect()}


def test_cards_stay_valid_and_linked(replaced):
    spaced, plain = re.search(r"Card (\d{4} \d{4} \d{4} \d{4}), again (\d{16})", replaced[1].text).groups()
    assert spaced.replace(" ", "") == plain != "4111111111111111" and luhn(plain)
    assert "4111111111111112 stays" in replaced[1].text
    assert plain in replaced[2].text and replaced[8].text.endswith(" " + plain)


def test_phones_and_addresses(replaced):
    phones = re.findall(r"\+1 \(\d{3}\) \d{3}-\d{4}", replaced[2].text)
    assert len(phones) == 2 and len(set(phones)) == 1 and phones[0] != "+1 (017) 555-7713"
    address = re.search(r"IP ([\d.]+), not 300.1.1.1 or 1.2.3.4.5", replaced[2].text)[1]
    assert address != "144.137.247.239" and all(int(x) < 256 for x in address.split("."))
    assert replaced[2].n == 4


def test_dates_stay_dates_and_linked(replaced):
    iso, dots, slashes = re.search(r"Born (\S+), (\S+) and (\S+); not 1985-02-30, version 10.20.30", replaced[3].text).groups()
    day = date.fromisoformat(iso)
    assert iso != "1985-03-09" and dots == day.strftime("%d.%m.%Y") and slashes == day.strftime("%d/%m/%Y")


def test_mail_and_tokens(replaced):
    assert re.fullmatch(r'Mail u[0-9a-f]{12}@example.org now, token = "[0-9a-f]{40}" ok', replaced[4].text)
    assert "04dbebab" not in replaced[4].text


# Values that stand side by side, all made up for the test.
PHONE, CARD, ADDRESS = "+1 (826) 555-4081", "4111 1111 1111 1111", "190.137.223.204"
NEIGHBOURS = [
    *(" ".join(order) for order in permutations((PHONE, CARD, ADDRESS))),
    f"{CARD} 12/27", f"{CARD.replace(' ', '')} 123", f"12 {CARD.replace(' ', '')}", f"1234 {CARD} 5678", f"{CARD} {CARD}",
    f"{PHONE} 2024", f"{PHONE} 1985-03-09", f"+44 20 7946 0958 {ADDRESS}", f"+44 20 7946 0958 {CARD}", "+44 20 7946 0958 12:30",
    f"1985-03-09 {CARD} 09.03.1985", f"{ADDRESS} {PHONE} {PHONE}",
]


def test_neighbouring_values_are_told_apart(spark):
    known = (PHONE, CARD, CARD.replace(" ", ""), ADDRESS, "+44 20 7946 0958", "1985-03-09", "09.03.1985")
    rows = list(enumerate([*known, *NEIGHBOURS]))
    got = [r.text for r in pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "secret").orderBy("doc_id").collect()]
    alone = dict(zip(known, got))
    assert all(old != new for old, new in alone.items())
    for text, new in zip(NEIGHBOURS, got[len(known):]):
        assert new == re.sub("|".join(map(re.escape, known)), lambda m: alone[m[0]], text)


def test_a_phone_keeps_its_pseudonym_in_every_layout(spark):
    layouts = {
        "442079460958": ["+442079460958", "+44 20 7946 0958", "+44-20-7946-0958", "+44.20.7946.0958", "+44 (20) 7946 0958"],
        "18265554081": ["+18265554081", "+1 (826) 555-4081", "+1-826-555-4081", "(826) 555-4081", "826-555-4081"]}
    texts = [(number, text) for number, written in layouts.items() for text in written]
    out = pseudonymise(spark.createDataFrame(texts, "number string, text string"), "secret").collect()
    for number, written in layouts.items():
        new = [r.text for r in out if r.number == number]
        digits = {re.sub(r"\D", "", text)[-10:] for text in new}
        assert len(digits) == 1 and digits != {number[-10:]}
        assert sorted(re.sub(r"\d", "9", t) for t in new) == sorted(re.sub(r"\d", "9", t) for t in written)
        assert all(t.startswith("+" + number[:-10]) for t in new if t[0] == "+")


def test_dates_with_the_month_first(spark):
    rows = spark.createDataFrame([(0, "03/25/1985"), (1, "25/03/1985")], "doc_id long, text string")
    month_first, day_first = (r.text for r in pseudonymise(rows, "secret").orderBy("doc_id").collect())
    assert month_first != "03/25/1985" and month_first.split("/") == [day_first.split("/")[i] for i in (1, 0, 2)]


def test_other_text_is_left_alone(replaced):
    assert [replaced[i].text for i in (5, 6, 7)] == [TEXTS[i] for i in (5, 6, 7)]
    assert [replaced[i].n for i in (5, 6, 7)] == [0, 0, 0]


def test_permutations_are_one_to_one(spark):
    numbers = spark.range(1000).select(permute_digits(F.lpad(F.col("id").cast("string"), 3, "0"), "k", "t").alias("x"))
    assert {r.x for r in numbers.collect()} == {f"{i:03}" for i in range(1000)}
    size = F.lit(DAYS[0])
    days = spark.range(DAYS[0] * DAYS[1]).select(feistel(F.floor(F.col("id") / size), F.col("id") % size, size, size, "k", "t").alias("x"))
    assert days.distinct().count() == DAYS[0] * DAYS[1]
    assert spark.range(1).select(luhn_sum(F.lit("79927398713"))).first()[0] % 10 == 0


def test_empty_table(spark):
    assert pseudonymise(spark.createDataFrame([], "doc_id long, text string"), "k").count() == 0
