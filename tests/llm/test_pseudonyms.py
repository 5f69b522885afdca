"""Pseudonyms keep formats, link equal values and keep different ones apart."""

from __future__ import annotations

import hashlib
import re
import time
from datetime import date, timedelta

from pyspark.sql import functions as F

from cohortlens.llm.pseudonyms import permute, pseudonymise


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


# All values below are made up for the test.
ROWS = [
    (1, "card 4111 1111 1111 1111, again 4111111111111111."), (2, "4111 1111 1111 1112 fails the check"),
    (3, "call +1 (988) 555-2485 or (988) 555-2485 now"), (4, "host 42.144.35.254, not 42.144.35.256 or 1.2.3.4.5"),
    (5, "born 1999-02-28, 28/02/1999, 02/28/1999, 28.02.1999, never 1999-02-30"), (6, "mail Ann.Lee-42@mail8.example.com!"),
    (7, None), (8, ""), (9, "x " * 50_000), (10, "call +1 (988) 555-2485 again; 1600-01-01"), (11, "4111111111111111"),
]


def test_formats_and_links(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("replaced_values", F.lit("clash"))
    found = {r.doc_id: r for r in pseudonymise(docs, "a test key").collect()}
    counts = {i: r.replaced_values for i, r in found.items()}
    assert counts == {1: 2, 2: 0, 3: 2, 4: 1, 5: 4, 6: 1, 7: 0, 8: 0, 9: 0, 10: 1, 11: 1}
    assert all(found[i].text == t for i, t in ROWS if i in (2, 7, 8, 9))
    shape = lambda t: re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", t)))
    assert all(shape(found[i].text) == shape(t) for i, t in ROWS if i in (1, 3, 5, 6, 10))
    cards = re.findall(r"4[\d ]{15,}", found[1].text)
    assert all(map(luhn, cards)) and cards[0].replace(" ", "").strip() == cards[1] == found[11].text != ROWS[10][1]
    phones = re.findall(r"\(\d{3}\) \d{3}-\d{4}", found[3].text + found[10].text)
    assert len(phones) == 3 and len(set(phones)) == 1 and "555-2485" not in phones[0] and re.match(r"\([2-9]\d\d\) [2-9]", phones[0])
    address = re.match(r"host ([\d.]+), not 42.144.35.256 or 1.2.3.4.5", found[4].text)[1]
    assert address != "42.144.35.254" and all(int(o) < 256 for o in address.split("."))
    dates = re.findall(r"\d[\d/.-]{9}", found[5].text)
    day = date.fromisoformat(dates[0])
    assert dates == [f"{day}", f"{day:%d/%m/%Y}", f"{day:%m/%d/%Y}", f"{day:%d.%m.%Y}", "1999-02-30"] and f"{day}" != "1999-02-28"
    assert found[6].text.endswith("@mail8.example.com!") and "Ann" not in found[6].text


def test_permutation_is_one_to_one(spark):
    tuples = spark.range(6 * 10 * 7).select(F.array(F.col("id") % 6, F.floor(F.col("id") / 6) % 10, F.floor(F.col("id") / 60)).alias("v"))
    images = tuples.select(permute(F.col("v"), F.array(F.lit(6), F.lit(10), F.lit(7)), "key").alias("w")).distinct()
    assert images.count() == 420 and images.filter("w[0] >= 6 or w[1] >= 10 or w[2] >= 7 or array_min(w) < 0").isEmpty()
    assert pseudonymise(spark.createDataFrame([], "text string"), "key").count() == 0


def test_values_beside_other_numbers(spark):
    # All values are made up for the test.
    cases = [
        ("4111 1111 1111 1111 12/27", 1, " 12/27"), ("4111111111111111 123", 1, " 123"), ("212-555-0123 415-555-0199", 2, ""),
        ("77 4111 1111 1111 1111", 1, ""), ("4111111111111111 28/02/1999", 2, ""), ("4111 1111 1111 1111 4111 1111 1111 1111", 2, ""),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(cases)], "doc_id int, text string")
    found = {r.doc_id: r for r in pseudonymise(docs, "a test key").collect()}
    for i, (text, n, end) in enumerate(cases):
        new = found[i].text
        assert found[i].replaced_values == n and new.endswith(end) and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", text), (text, new)
        private = re.findall(r"4111 ?1111 ?1111 ?1111|\d{3}-\d{3}-\d{4}|28/02/1999", text)
        assert len(private) == n and not any(value in new for value in private), (text, new)


def plain_permutation(numbers, bases, key, turns=8):
    """The keyed Feistel network in plain Python."""
    numbers = list(numbers)
    for turn in range(turns):
        rest = ",".join(str(n) for j, n in enumerate(numbers) if j % 2 != turn % 2)
        for i in range(turn % 2, len(numbers), 2):
            digest = hashlib.sha256(f"{key}:{turn}:{i}:{rest}".encode()).hexdigest()
            numbers[i] = (numbers[i] + int(digest[:12], 16)) % bases[i]
    return numbers


def plain_date(day, key, month_first):
    first = date(1800, 1, 1)
    while True:
        a, b = plain_permutation(divmod((day - first).days, 773), (189, 773), key)
        day = first + timedelta(a * 773 + b)
        if not month_first or day.day > 12:
            return day


def test_distinct_dates_stay_distinct(spark):
    days = [date(1970, 1, 1) + timedelta(i) for i in range(0, 11_000)]
    texts = [f"{d:%d/%m/%Y}" for d in days] + [f"{d:%m/%d/%Y}" for d in days if d.day > 12]
    found = pseudonymise(spark.createDataFrame([(t,) for t in texts], "text string").withColumn("old", F.col("text")), "k").collect()
    new = {r.old: r.text for r in found}
    assert len(set(new.values())) == len(texts)
    for d in days[::97]:
        assert new[f"{d:%d/%m/%Y}"] == f"{plain_date(d, 'k', False):%d/%m/%Y}"
        if d.day > 12:
            assert new[f"{d:%m/%d/%Y}"] == f"{plain_date(d, 'k', True):%m/%d/%Y}"


def test_long_texts_without_spaces(spark):
    texts = ["a" * 1_000_000, "a." * 500_000, "a@" + "b." * 500_000, "1" * 1_000_000, "." * 1_000_000 + "ann@example.com"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").repartition(4).cache()
    docs.count()
    start = time.monotonic()
    found = {r.i: r for r in pseudonymise(docs, "k").collect()}
    assert time.monotonic() - start < 60
    assert [found[i].replaced_values for i in range(5)] == [0, 0, 1, 0, 1] and found[0].text == texts[0]


def test_all_columns_stay(spark):
    # The address is made up for the test.
    docs = spark.createDataFrame([("a", "b", "c", "d", ".ann@example.com")], "_private string, found string, new string, row string, text string")
    row = pseudonymise(docs, "k").first()
    assert row[:4] == ("a", "b", "c", "d") and row.replaced_values == 1 and re.fullmatch(r"\.[a-z]{3}@example\.com", row.text)
