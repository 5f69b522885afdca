"""Format-preserving pseudonyms for personal numbers, dates and mail addresses.

A value is permuted, under a secret key, within the set of all values of its format: a Feistel
network shifts half of its digits by a keyed hash of the other half, and so on in turn. Equal
values get equal pseudonyms in all documents, different values get different ones, and whoever
has the key could undo it. Only values that pass their format's validation are replaced, and
their pseudonyms pass it too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
# Starts only where no such character stands before it and never gives any back, so time grows with length.
EMAIL = r"(?<![A-Za-z0-9._%+-])[._%+-]*+[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++){1,126}+"
IP_ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
DATE = r"(?<![\w/.-])(?:\d{4}-\d\d-\d\d|\d\d[/.]\d\d[/.]\d{4})(?![\w/-]|\.\d)"
PHONE = r"(?<![\w+])(?:\+?1[ .-]?)?(?:\([2-9]\d\d\)|[2-9]\d\d)[ .-]?[2-9]\d\d[ .-]?\d{4}(?!\w)"
CARD = r"\d(?:[ -]?\d){12,18}(?!\w)"
# Cards are found by their check digit, which no pattern can tell, and added for each text.
PRIVATE = "|".join((EMAIL, IP_ADDRESS, DATE, PHONE))
# Days from 1800 to 2199, a full cycle of the calendar, and two factors of their number.
FIRST_DAY, DAYS = "1800-01-01", (189, 773)
# How often a day may be moved on. Each time, three in five days of the year are after the twelfth.
MOVES = 64


def fill_in(text: Column, pattern: Column | str, values: Column) -> Column:
    """The text with its matches of a pattern replaced by an array of values, in order."""
    pieces = F.zip_with(F.split(text, pattern, -1), values, lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    return F.array_join(pieces, "")


def permute(values: Column, bases: Column, key: str) -> Column:
    """Permute numbers, each from 0 below its base: every tuple has one image and one origin."""

    def shift(numbers: Column, turn: Column) -> Column:
        rest = F.array_join(F.filter(numbers, lambda _, j: j % 2 != turn % 2), ",")

        def one(x: Column, i: Column) -> Column:
            digest = F.sha2(F.concat_ws(":", F.lit(key), turn.cast("string"), i.cast("string"), rest), 256)
            keyed = F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")
            return F.when(i % 2 == turn % 2, (x + keyed) % F.get(bases, i)).otherwise(x)

        return F.transform(numbers, one)

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), values.cast("array<bigint>"), shift)


def luhn_sum(digits: Column) -> Column:
    """The Luhn sum of an array of digits, the last of which is the check digit."""
    doubled = F.transform(F.reverse(digits), lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d)


def digits_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("[0-9]"), F.lit(0)).cast("array<int>")


def private_pattern(text: Column) -> Column:
    """PRIVATE and the text's own card numbers, which may stand beside other numbers."""
    numbers = F.array_distinct(F.regexp_extract_all(text, F.lit(rf"(?<!\w)(?=({CARD}))"), F.lit(1)))
    starts = F.transform(numbers, lambda c: F.array(*[F.regexp_extract(c, rf"^\d(?:[ -]?\d){{{n}}}(?!\w)", 0) for n in range(12, 19)]))
    cards = F.filter(F.array_distinct(F.flatten(starts)), lambda c: (c != "") & (luhn_sum(digits_of(c)) % 10 == 0))
    # In falling order, a longer number comes before its own beginning.
    either = F.array_join(F.sort_array(cards, asc=False), "|")
    return F.when(F.size(cards) > 0, F.concat(F.lit(rf"{PRIVATE}|(?<!\w)(?:"), either, F.lit(r")(?!\w)"))).otherwise(PRIVATE)


def card_number(text: Column, key: str) -> Column:
    """Keeps the first digit, which names the kind of card, and sets the check digit anew."""
    digits = digits_of(text)
    body = F.slice(digits, 2, F.size(digits) - 2)
    new = F.concat(F.slice(digits, 1, 1), permute(body, F.transform(body, lambda _: F.lit(10)), key).cast("array<int>"))
    check = (10 - luhn_sum(F.concat(new, F.array(F.lit(0)))) % 10) % 10
    return F.when(luhn_sum(digits) % 10 == 0, fill_in(text, "[0-9]", F.concat(new, F.array(check)).cast("array<string>")))


def phone_number(text: Column, key: str) -> Column:
    """Keeps a country code; area code and exchange still begin with 2 to 9."""
    digits = digits_of(text)
    code, local = F.slice(digits, 1, F.size(digits) - 10), F.slice(digits, -10, 10)
    least = lambda i: F.when(i.isin(0, 3), 2).otherwise(0)
    new = permute(F.transform(local, lambda d, i: d - least(i)), F.transform(local, lambda _, i: 10 - least(i)), key)
    new = F.transform(new, lambda d, i: d + least(i))
    return fill_in(text, "[0-9]", F.concat(code.cast("array<string>"), new.cast("array<string>")))


def ip_address(text: Column, key: str) -> Column:
    octets = F.split(text, r"\.").cast("array<int>")
    new = F.array_join(permute(octets, F.transform(octets, lambda _: F.lit(256)), key).cast("array<string>"), ".")
    return F.when(F.forall(octets, lambda o: o < 256), new)


def calendar_date(text: Column, key: str) -> Column:
    """A day from 1800 to 2199 in the same notation; day first if that is a date, else month first."""
    iso, sign = text.contains("-"), F.substring(text, 3, 1)
    parts = F.split(text, r"[/.-]")
    named = lambda order: F.concat_ws("-", *[parts[i] for i in order]).try_cast("date")
    day_first = named((2, 1, 0))
    date = F.when(iso, named((0, 1, 2))).otherwise(F.coalesce(day_first, named((2, 0, 1))))
    number = F.datediff(date, F.lit(FIRST_DAY).cast("date"))
    move = lambda n: permute(F.array(F.floor(n / DAYS[1]), n % DAYS[1]), F.array(*map(F.lit, DAYS)), key)
    day = lambda n: F.date_add(F.lit(FIRST_DAY).cast("date"), n.cast("int"))
    joined = lambda new: new[0] * DAYS[1] + new[1]
    # Month first is only read where the day can't be a month, so the new day must not be one either.
    settled = lambda n: iso | day_first.isNotNull() | (F.day(day(n)) > 12)
    moved = day(F.aggregate(F.sequence(F.lit(1), F.lit(MOVES)), joined(move(number)), lambda n, _: F.when(settled(n), n).otherwise(joined(move(n)))))
    with_sign = lambda pattern: F.replace(F.date_format(moved, pattern), F.lit("/"), sign)
    written = F.when(iso, F.date_format(moved, "yyyy-MM-dd")).when(day_first.isNotNull(), with_sign("dd/MM/yyyy")).otherwise(with_sign("MM/dd/yyyy"))
    return F.when((number >= 0) & (number < DAYS[0] * DAYS[1]), written)


def mail_address(text: Column, key: str) -> Column:
    """Letters and digits of the part before the @ stay letters and digits; the domain stays."""
    name, domain = F.substring_index(text, "@", 1), F.substring_index(text, "@", -1)
    letters = F.regexp_extract_all(name, F.lit("[A-Za-z0-9]"), F.lit(0))
    start = lambda c: F.when(c <= "9", 48).when(c <= "Z", 65).otherwise(97)
    numbers = F.transform(letters, lambda c: F.ascii(c) - start(c))
    new = permute(numbers, F.transform(letters, lambda c: F.when(c <= "9", 10).otherwise(26)), key)
    written = F.zip_with(new, letters, lambda n, c: F.char(n + start(c)))
    return F.concat(fill_in(name, "[A-Za-z0-9]", written), F.lit("@"), domain)


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal values in every text and add ``replaced_values``, their number.

    Covers payment cards (Luhn check), North American telephone numbers, IPv4 addresses, dates from
    1800 to 2199 and the names in mail addresses. A date written with day and month first keeps its
    order, and equal dates of one notation stay linked. Null texts stay null with a count of 0;
    all rows and columns stay, but for an earlier ``replaced_values``. Keep the key secret and the
    same for all tables to be linked.
    """

    def pseudonym(value: Column) -> Column:
        is_a = lambda pattern: value.rlike(rf"^(?:{pattern})$")
        return (
            F.when(is_a(EMAIL), mail_address(value, key))
            .when(is_a(IP_ADDRESS), ip_address(value, key))
            .when(is_a(DATE), calendar_date(value, key))
            .when(is_a(CARD), card_number(value, key))
            .otherwise(phone_number(value, key))
        )

    docs = docs.drop("replaced_values")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{text}`").alias("text"))
    rows = rows.withColumn("private", private_pattern(F.col("text")))
    rows = rows.withColumn("found", F.regexp_extract_all(F.col("text"), F.col("private"), F.lit(0)))
    rows = rows.withColumn("new", F.when(F.size("found") > 0, F.transform("found", pseudonym)))
    kept = F.zip_with("new", "found", lambda new, old: F.coalesce(new, old))
    written = F.when(F.col("new").isNull(), F.col("text")).otherwise(fill_in(F.col("text"), F.col("private"), kept))
    return rows.select(
        *[written.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns],
        F.coalesce(F.size(F.filter("new", lambda v: v.isNotNull())), F.lit(0)).alias("replaced_values"),
    )
