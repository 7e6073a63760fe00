"""Format-preserving pseudonyms for personal data in documents.

One pattern finds e-mail addresses, phone numbers, payment cards, bank accounts (IBAN),
social security numbers, internet addresses, dates and hexadecimal credentials.  Numbers
and dates that pass their own validity test (check digits, octet range, calendar) go through a keyed Feistel
permutation of their format: the result is another valid value written the same way.  A
permutation gives equal values equal pseudonyms in every document and never merges two
values, so records stay linked without the original.  E-mail and IPv6 addresses and credentials
have no fixed set of valid values; they get a keyed hash in their own shape.

Whoever holds the key can undo the numbers and dates (``invert=True``), so treat it as a secret.
It comes from the session's setting ``spark.presslab.pseudonym.key``; without one, each run
draws a random key that nobody keeps, and pseudonyms of different runs are not linked.
Days and months without a leading zero may come back with one.
Undoing can fail for one kind: card numbers of 19 digits written in groups of four, where the first 16 digits
of the pseudonym happen to be a valid number too.
A null text stays null.  Everything runs in Spark's own expressions, without a shuffle.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presslab.llm.frames import boxed, settled, unboxed
from presslab.sources.tables import read_table

# How cards are written: in one run, or in groups with one kind of separator.  Three digits after
# sixteen are the end of a long number or a security code; the check digit tells which.
GROUPS = [(4, 4, 4, 4, 3), (4, 4, 4, 4), (4, 6, 5), (4, 6, 4), (4, 3, 3, 3), (4, 4, 5), (8, 8), (6, 13)]
WRITTEN = "|".join([r"\d{13,19}", *(mark.join(rf"\d{{{n}}}" for n in sizes) for sizes in GROUPS for mark in " -")])
CARD = rf"(?<!\w)(?:{WRITTEN})(?!\w)"
MONTHS = "ledna února března dubna května června července srpna září října listopadu prosince".split()
DATES = {
    "iso": r"\d{4}-\d{2}-\d{2}(?:(?=T\d{2}:)|(?![\w/-]))",
    "dotted": r"\d{1,2}\. ?\d{1,2}\. ?\d{4}(?![\w/-])",
    "slashed": r"\d{2}/\d{2}/\d{4}(?![\w/-])",
    "named": rf"\d{{1,2}}\. (?:{'|'.join(MONTHS)}) \d{{4}}(?!\w)",
}
HEX = "[0-9A-Fa-f]{1,4}"
KINDS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "phone": r"(?<![\w+])(?:\+?\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)",
    "date": rf"(?<![\w./-])(?:{'|'.join(DATES.values())})",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)",
    "ipv6": rf"(?<![\w:.])(?:(?:{HEX}:){{7}}{HEX}|{HEX}(?::{HEX}){{1,5}}::(?:{HEX}(?::{HEX}){{0,4}})?)(?![\w:])",
    "abroad": r"(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\w)",
    # Digits grouped in any other way count as well, unless a card in a usual form begins among them.
    "card": rf"{CARD}|(?<![\w-])(?!(?:\d+[ -]){{1,18}}{CARD})\d(?:[ -]?\d){{12,18}}(?![\w-])",
    "secret": r"(?<!\w)(?=[0-9]*[A-Fa-f])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{32,128}(?!\w)",
}
PATTERN = "|".join(KINDS.values())
ROUNDS = 10
# The Gregorian calendar repeats after 146,097 days = 189 x 773; dates move within one such cycle.
CYCLE_DAYS, CYCLE_SPLIT = 146097, 773
CYCLE_START = "1800-01-01"


def permuted(left: Column, right: Column, left_size, right_size, key: str, kind: str, invert: bool = False) -> Column:
    """A keyed permutation of the pairs ``left`` in 0..left_size-1, ``right`` in 0..right_size-1.

    Each Feistel step adds a keyed hash of one half to the other half, modulo its size,
    and swaps the two; the sizes may differ and need not be powers of two.
    """
    def mix(step: Column, half: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), step.cast("string"), half.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")

    def state(a, b, size_a, size_b) -> Column:
        return F.struct(*[F.coalesce(c.cast("bigint"), F.lit(0).cast("bigint")).alias(n)
                          for n, c in (("a", a), ("b", b), ("m", size_a), ("n", size_b))])

    def forward(s: Column, step: Column) -> Column:
        return state(s["b"], F.pmod(s["a"] + mix(step, s["b"]), s["m"]), s["n"], s["m"])

    def backward(s: Column, step: Column) -> Column:
        return state(F.pmod(s["b"] - mix(step, s["a"]), s["n"]), s["a"], s["n"], s["m"])

    steps = [F.lit(i) for i in (reversed(range(ROUNDS)) if invert else range(ROUNDS))]
    size = lambda x: x if isinstance(x, Column) else F.lit(x)
    return F.aggregate(F.array(*steps), state(left, right, size(left_size), size(right_size)), backward if invert else forward)


def bound(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def permuted_digits(digits: Column, key: str, kind: str, invert: bool) -> Column:
    """Another string of as many digits (2 to 36)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    number = lambda s: s.cast("bigint")
    pair = permuted(number(digits.substr(F.lit(1), half)), number(digits.substr(half + 1, rest)),
                    F.pow(F.lit(10), half).cast("bigint"), F.pow(F.lit(10), rest).cast("bigint"), key, kind, invert)
    return bound(pair, lambda p: F.concat(F.lpad(p["a"].cast("string"), half, "0"), F.lpad(p["b"].cast("string"), rest, "0")))


def in_place(found: Column, digits: Column) -> Column:
    """``found`` with its digits, in order, replaced by ``digits``."""
    def char(i: Column) -> Column:
        own = found.substr(i, F.lit(1))
        nth = F.length(F.regexp_replace(found.substr(F.lit(1), i), r"[^0-9]", ""))
        return F.when(own.rlike("[0-9]"), digits.substr(nth, F.lit(1))).otherwise(own)
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(found)), char), "")


def check_digit_sum(digits: Column) -> Column:
    """The weighted digit sum that is a multiple of ten for a valid card number."""
    def weighted(i: Column) -> Column:
        digit = digits.substr(F.length(digits) - i, F.lit(1)).cast("int")
        double = digit * 2
        return F.when(i % 2 == 1, F.when(double > 9, double - 9).otherwise(double)).otherwise(digit)
    return F.aggregate(F.transform(F.sequence(F.lit(0), F.length(digits) - 1), weighted), F.lit(0), lambda a, b: a + b)


def rest_of_97(written: Column) -> Column:
    """The remainder by 97 of digits and letters, a letter counting as two digits from A = 10."""
    def add(total: Column, i: Column) -> Column:
        char = written.substr(i, F.lit(1))
        return F.when(char.rlike("[0-9]"), total * 10 + F.ascii(char) - 48).otherwise(total * 100 + F.ascii(char) - 55) % 97
    return F.aggregate(F.sequence(F.lit(1), F.length(written)), F.lit(0), add)


def pseudonym(found: Column, key: str, invert: bool = False) -> Column:
    """The replacement for one match; the match itself where it fails its validity test."""
    is_kind = lambda kind: found.rlike(f"^(?:{KINDS[kind]})$")
    digits = F.regexp_replace(found, "[^0-9]", "")

    def card(d: Column) -> Column:
        code = found.rlike(r"^\d{4}(?:[ -]\d{4}){3}[ -]\d{3}$") & (check_digit_sum(d.substr(1, 16)) % 10 == 0)
        return bound(F.when(code, d.substr(1, 16)).otherwise(d), lambda number: card_number(number, d))

    def card_number(d: Column, written: Column) -> Column:
        payload = permuted_digits(d.substr(F.lit(1), F.length(d) - 1), key, "card", invert)
        full = bound(payload, lambda p: F.concat(p, F.pmod(10 - check_digit_sum(F.concat(p, F.lit("0"))), F.lit(10)).cast("string")))
        return F.when(check_digit_sum(d) % 10 == 0, in_place(found, F.concat(full, written.substr(F.length(d) + 1, F.lit(3))))).otherwise(found)

    def phone(d: Column) -> Column:
        code = F.length(d) - 10
        return in_place(found, F.concat(d.substr(F.lit(1), code), permuted_digits(d.substr(code + 1, F.lit(10)), key, "phone", invert)))

    def address(octets: Column) -> Column:
        part = lambda i: octets[i].cast("int")
        pair = permuted(part(0) * 256 + part(1), part(2) * 256 + part(3), 65536, 65536, key, "ip", invert)
        valid = F.forall(octets, lambda o: o.cast("int") < 256)
        written = bound(pair, lambda p: F.concat_ws(".", *[F.floor(p[h] / 256).cast("string") if high else (p[h] % 256).cast("string")
                                                          for h in ("a", "b") for high in (True, False)]))
        return F.when(valid, written).otherwise(found)

    def account(plain: Column) -> Column:
        valid = (rest_of_97(F.concat(plain.substr(F.lit(5), F.length(plain) - 4), plain.substr(1, 4))) == 1) & (F.length(digits) > 4)
        country, own = plain.substr(1, 2), digits.substr(F.lit(3), F.length(digits) - 2)

        def checked(hidden: Column) -> Column:  # the account's digits in place, under a zero check number
            code = bound(F.regexp_replace(hidden, " ", ""), lambda h: 98 - rest_of_97(F.concat(h.substr(F.lit(5), F.length(h) - 4), country, F.lit("00"))))
            return F.concat(country, F.lpad(code.cast("string"), 2, "0"), hidden.substr(F.lit(5), F.length(hidden) - 4))

        return F.when(valid, bound(in_place(found, F.concat(F.lit("00"), permuted_digits(own, key, "iban", invert))), checked)).otherwise(found)

    def foreign_number(code: Column) -> Column:
        return in_place(found, F.concat(digits.substr(F.lit(1), code), permuted_digits(
            digits.substr(code + 1, F.length(digits) - code), key, "phone", invert)))

    def moved_day(day: Column) -> Column:
        offset = F.datediff(day, F.lit(CYCLE_START).cast("date"))
        cycle = F.floor(offset / CYCLE_DAYS)
        place = F.pmod(offset, F.lit(CYCLE_DAYS))
        pair = permuted(F.floor(place / CYCLE_SPLIT), place % CYCLE_SPLIT, CYCLE_DAYS // CYCLE_SPLIT, CYCLE_SPLIT, key, "date", invert)
        return bound(pair, lambda p: F.date_add(F.lit(CYCLE_START).cast("date"),
                                                (cycle * CYCLE_DAYS + p["a"] * CYCLE_SPLIT + p["b"]).cast("int")))

    def date(form: str) -> Column:
        return F.coalesce(F.date_format(bound(F.try_to_date(found, form), moved_day), form), found)

    def day_first() -> Column:
        """Days above 12 written before the month; moved on until the day is above 12 again, so no other form is hit."""
        further = F.aggregate(F.sequence(F.lit(1), F.lit(60)), moved_day(F.try_to_date(found, "dd/MM/yyyy")),
                              lambda day, _: F.when(F.dayofmonth(day) > 12, day).otherwise(moved_day(day)))
        return F.coalesce(F.date_format(further, "dd/MM/yyyy"), found)

    def named_date() -> Column:
        names = F.array(*map(F.lit, MONTHS))
        part = F.split(found, r"\.? ")
        day = F.try_to_date(F.concat_ws("-", part[2], F.array_position(names, part[1]).cast("string"), part[0]), "yyyy-M-d")
        return F.coalesce(bound(moved_day(day), lambda d: F.concat(F.dayofmonth(d), F.lit(". "), F.get(names, F.month(d) - 1), F.lit(" "), F.date_format(d, "yyyy"))), found)

    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lower(found)), 512)
    secret = digest.substr(F.lit(1), F.length(found))
    letter = lambda i: F.when(found.substr(i, F.lit(1)) == ":", ":").otherwise(digest.substr(i, F.lit(1)))
    shaped = F.array_join(F.transform(F.sequence(F.lit(1), F.length(found)), letter), "")
    name = F.sha2(F.concat_ws("|", F.lit(key), F.lower(found)), 256)
    email = F.concat(F.lit("u"), F.substring(name, 1, 16), F.lit("@m"), F.substring(name, 17, 8), F.lit(".example"))
    return (F.when(is_kind("email"), found if invert else email)
            .when(is_kind("secret"), found if invert else F.when(found == F.upper(found), F.upper(secret)).otherwise(secret))
            .when(is_kind("ip"), bound(F.split(found, r"\."), address))
            .when(found.rlike(r"^\d{4}-\d{2}-\d{2}$"), date("yyyy-MM-dd"))
            .when(found.rlike(r"^\d{2}\.\d{2}\.\d{4}$"), date("dd.MM.yyyy"))
            .when(found.rlike(r"^\d{1,2}\.\d{1,2}\.\d{4}$"), date("d.M.yyyy"))
            .when(found.rlike(rf"^(?:{DATES['dotted']})$"), date("d. M. yyyy"))
            .when(found.rlike("^(?:1[3-9]|[23][0-9])/"), day_first())
            .when(found.rlike(r"^\d{2}/\d{2}/\d{4}$"), date("MM/dd/yyyy"))
            .when(is_kind("date"), named_date())
            .when(is_kind("iban"), bound(F.regexp_replace(found, " ", ""), account))
            .when(is_kind("ipv6"), found if invert else shaped)
            .when(is_kind("ssn"), in_place(found, permuted_digits(digits, key, "ssn", invert)))
            .when(is_kind("phone"), bound(digits, phone))
            .when(is_kind("abroad"), foreign_number(F.least(F.length(F.regexp_extract(found, r"^\+(\d+)", 1)), F.lit(3))))
            .otherwise(bound(digits, card)))


def secret_key(spark: SparkSession) -> str:
    """The session's own key, or a random one for this run."""
    return spark.conf.get("spark.presslab.pseudonym.key", None) or secrets.token_hex(32)


def pseudonymised(docs: DataFrame, key: str, text: str = "text", invert: bool = False) -> DataFrame:
    """``docs`` boxed (see ``frames``) with ``clean`` (the new text), ``n_found`` and ``n_replaced``."""
    found = settled(boxed(docs, text=text), found=F.regexp_extract_all("text", F.lit(f"({PATTERN})"), F.lit(0)))
    swapped = settled(found, swapped=F.transform("found", lambda m: pseudonym(m, key, invert)))
    rest = F.split("text", PATTERN, -1)
    joined = F.array_join(F.flatten(F.zip_with(rest, F.col("swapped"), lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    changed = F.filter(F.zip_with("found", "swapped", lambda a, b: a != b), lambda x: x)
    return settled(swapped, clean=F.when(F.size("found") > 0, joined).otherwise(F.col("text")),
                   n_found=F.greatest(F.size("found"), F.lit(0)), n_replaced=F.greatest(F.size(changed), F.lit(0))
                   ).drop("text", "found", "swapped")


def hide_personal_data(docs: DataFrame, text: str = "text", length: str | None = "n_chars", key: str | None = None) -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and, where it has that column, ``length`` to match."""
    key = key or secret_key(docs.sparkSession)
    new = {text: F.col("clean")}
    if length in docs.columns:
        new[length] = F.length("clean").cast(docs.schema[length].dataType)
    return unboxed(pseudonymised(docs, key, text), **new)


def pseudonym_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document with its personal data under pseudonyms."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymised(docs, secret_key(spark)).select(F.col("row.doc_id").alias("doc_id"), F.col("clean").alias("text"), "n_found", "n_replaced")
