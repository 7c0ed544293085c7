"""Pseudonyms for personal data that keep its format.

Numbers and dates are permuted by a keyed Feistel network within their own
format: a card number becomes another number of as many digits with a right
check digit, an address another address, a date another date.  The same value
always gets the same pseudonym, so records stay linked across documents, and
whoever holds the key can turn it back.  Mail addresses and secrets are
replaced by keyed hashes.  Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# What may be personal, by kind; the first kind that fits a place counts.
PATTERNS = {
    "mail": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": r"(?i:\b(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)\b\"?\s{0,3}[=:]\s{0,3}[\"'][^\"'\s]{8,}[\"'])",
    "address": rf"(?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?[0-9])",
    "phone": r"(?<![0-9A-Za-z])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
    "date": r"(?<![0-9/.-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4})(?![0-9/-])",
    "social": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "card": r"(?<![0-9A-Za-z])[0-9](?:[ -]?[0-9]){12,18}(?![0-9A-Za-z])",
}
_ANY = "|".join(PATTERNS.values())
# Dates from 1900 on are permuted among this many days squared (to 2101).
_DAYS = 271


def _long(value) -> Column:
    return F.lit(value).cast("bigint")


def _keyed(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(key), *[p.cast("string") for p in parts]), 256)


def permute(high: Column, low: Column, highs: Column, lows: Column, key: str, back: bool = False) -> Column:
    """The pair (high, low), below (highs, lows), as a keyed permutation of all
    such pairs; ``back`` undoes it.  A struct of high and low."""

    def step(state: Column, turn: Column) -> Column:
        odd = turn % 2 == 1
        size = F.when(odd, highs).otherwise(lows)
        seen = F.when(odd, state["low"]).otherwise(state["high"])
        own = F.when(odd, state["high"]).otherwise(state["low"])
        drawn = F.conv(F.substring(_keyed(key, turn, highs, lows, seen), 1, 15), 16, 10).cast("bigint") % size
        moved = F.pmod(own - drawn if back else own + drawn, size)
        return F.struct(
            F.when(odd, moved).otherwise(state["high"]).alias("high"), F.when(odd, state["low"]).otherwise(moved).alias("low")
        )

    turns = range(ROUNDS, 0, -1) if back else range(1, ROUNDS + 1)
    start = F.struct(high.cast("bigint").alias("high"), low.cast("bigint").alias("low"))
    return F.aggregate(F.array(*[_long(t) for t in turns]), start, step)


def permute_digits(digits: Column, key: str, back: bool = False) -> Column:
    """A string of 2 to 36 digits as another one of the same length."""
    left = F.floor(F.length(digits) / 2).cast("int")
    right = F.length(digits) - left
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("bigint")
    pair = permute(
        digits.substr(F.lit(1), left).cast("bigint"), digits.substr(left + 1, right).cast("bigint"),
        power(left), power(right), key, back,
    )
    # One element, so that the permutation is computed once.
    return F.transform(
        F.array(pair), lambda p: F.concat(F.lpad(p["high"].cast("string"), left, "0"), F.lpad(p["low"].cast("string"), right, "0"))
    )[0]


def check_digit(digits: Column) -> Column:
    """The digit that completes ``digits`` to a valid card number (Luhn)."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, 1).cast("bigint")
        doubled = digit * 2
        return total + F.when(place % 2 == 0, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.pmod(-F.aggregate(places, _long(0), add), _long(10)).cast("string")


def _filled(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, in order, by ``digits``."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))

    def add(state: Column, char: Column) -> Column:
        is_digit = char.rlike("^[0-9]$")
        return F.struct(
            F.concat(state["text"], F.when(is_digit, digits.substr(state["used"] + 1, F.lit(1))).otherwise(char)).alias("text"),
            (state["used"] + is_digit.cast("int")).alias("used"),
        )

    return F.aggregate(F.split(shape, ""), start, add, lambda s: s["text"])


def _date(text: Column, pattern: str, key: str, back: bool) -> Column:
    day = F.datediff(F.try_to_timestamp(text, F.lit(pattern)).cast("date"), F.lit("1900-01-01").cast("date"))
    pair = permute(F.floor(day / _DAYS), day % _DAYS, _long(_DAYS), _long(_DAYS), key, back)
    moved = F.transform(
        F.array(pair),
        lambda p: F.date_format(F.date_add(F.lit("1900-01-01").cast("date"), (p["high"] * _DAYS + p["low"]).cast("int")), pattern),
    )[0]
    return F.when((day >= 0) & (day < _DAYS * _DAYS), moved).otherwise(text)


def pseudonym(found: Column, key: str, back: bool = False) -> Column:
    """The pseudonym of one match of PATTERNS, or the match itself where it
    isn't valid (a number without its check digit, a date not in the calendar).

    ``back`` restores the original of a number or date; hashes stay."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    short = F.length(digits) - 10
    parts = F.transform(F.split(found, r"\."), lambda x: x.cast("bigint"))
    pair = permute(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], _long(65536), _long(65536), key, back)
    address = F.transform(F.array(pair), lambda p: F.concat_ws(
        ".", *[x.cast("string") for x in (F.floor(p["high"] / 256), p["high"] % 256, F.floor(p["low"] / 256), p["low"] % 256)]
    ))[0]
    lead = digits.substr(F.lit(1), F.length(digits) - 1)
    body = F.transform(F.array(permute_digits(lead, key, back)), lambda b: F.concat(b, check_digit(b)))[0]
    valid = check_digit(lead) == F.right(digits, F.lit(1))
    value = F.regexp_extract(found, r"[\"']([^\"']+)[\"']$", 1)
    hidden = F.substring(F.repeat(_keyed(key, value), 1 + F.floor(F.length(value) / 64).cast("int")), 1, F.length(value))
    hidden = F.when(value == F.upper(value), F.upper(hidden)).otherwise(hidden)
    whole = lambda kind: found.rlike(f"^(?:{PATTERNS[kind]})$")
    return (
        F.when(whole("mail"), found if back else F.concat(F.lit("u"), F.substring(_keyed(key, F.lower(found)), 1, 16), F.lit("@example.org")))
        .when(whole("secret"), found if back else F.concat(
            F.substring(found, F.lit(1), F.length(found) - F.length(value) - 1), hidden, F.right(found, F.lit(1))))
        .when(whole("address"), address)
        .when(whole("phone"), _filled(found, F.concat(
            digits.substr(F.lit(1), short), permute_digits(F.right(digits, F.lit(10)), key, back))))
        .when(whole("date"), F.when(found.contains("-"), _date(found, "yyyy-MM-dd", key, back)).otherwise(
            _date(found, "dd/MM/yyyy", key, back)))
        .when(whole("social"), _filled(found, permute_digits(digits, key, back)))
        .when(whole("card") & valid, _filled(found, body))
        .otherwise(found)
    )


def replace_personal(docs: DataFrame, key: str, back: bool = False) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced, and ``n_found``,
    the number of places replaced.

    All other columns stay (a column named n_found is replaced).  Null texts
    stay null with 0 found; a text without personal data isn't changed.
    """
    text = F.col("text")
    some = text.rlike("[0-9@=:]") & text.rlike(_ANY)
    hits = F.regexp_extract_all(text, F.lit(_ANY), F.lit(0))
    fresh = F.transform(hits, lambda h: pseudonym(h, key, back))
    parts = F.when(some, F.struct(F.split(text, _ANY, -1).alias("between"), hits.alias("old"), fresh.alias("new")))
    found = docs.withColumn("n_found", parts)
    joined = F.concat(
        F.col("n_found.between")[0],
        F.array_join(F.zip_with("n_found.new", F.slice("n_found.between", F.lit(2), F.size("n_found.new")), lambda a, b: F.concat(a, b)), ""),
    )
    changed = F.size(F.filter(F.zip_with("n_found.new", "n_found.old", lambda a, b: a != b), lambda x: x))
    return found.withColumn("text", F.when(F.col("n_found").isNull(), text).otherwise(joined)).withColumn(
        "n_found", F.when(F.col("n_found").isNull(), 0).otherwise(changed)
    )
