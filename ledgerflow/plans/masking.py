"""Test copies of the raw tables in which no customer can be recognised.

Invented values depend on a secret and on the value they replace, so equal values stay
equal, whatever table, row order or run they come from. What the load and its checks
look at is kept: surrounding white space, emails that differ in case alone, numbers that
differ in punctuation alone, and whether a value is valid.

Keep the secret, and the query plans and event logs of the run that uses it, as private as
the original tables: with them, guessed values can be tried out. Use a long random text.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.cleanse import LOOSE_EMAIL_PATTERN, flag_email, parse_date
from ledgerflow.plans.repair import ISO_DATE, SHORT_DATE, repaired_date
from ledgerflow.sources.tables import read_table, table_path, write_table

HEX = "0123456789abcdef"
LETTERS = "abcdefghijklmnop"
CONSONANTS = "bdfghjklmnprstvz"
VOWELS = "aeiouaeiouaeioua"
EMAIL_DOMAIN = "@masked.example"
ODD_EMAIL_DOMAIN = "@masked.example1"
FULL_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
# Numbers of up to this many digits are permuted, which keeps different ones different; longer ones are hashed.
MOST_PERMUTED_DIGITS = 30
# Texts from this length on keep it, so that values too wide for their column stay too wide.
LONG_TEXT = 64
ROUNDS = 8


class Mask:
    """Column builders that replace values under one secret."""

    def __init__(self, secret: str, as_of: dt.date):
        if not secret:
            raise ValueError("masking needs a secret")
        self._key = hashlib.sha256(secret.encode()).hexdigest()
        self._as_of = as_of

    def _digest(self, purpose: str, *values: Column) -> Column:
        return F.sha2(F.concat_ws(":", F.lit(f"{self._key}{purpose}"), *[v.cast("string") for v in values]), 256)

    def _number(self, purpose: str, *values: Column) -> Column:
        """A number below 2^60 that only the secret tells."""
        return F.conv(F.substring(self._digest(purpose, *values), 1, 15), 16, 10).cast("bigint")

    def email(self, column: str) -> Column:
        """An invented address. It is valid if the old one is, and two differ in case alone if the old ones do."""

        def mask(text: Column) -> Column:
            plain = F.lower(text)
            token = F.substring(F.translate(self._digest("email", plain), HEX, LETTERS), 1, 32)
            raised = F.zip_with(
                F.split(token, ""), F.split(F.substring(self._digest("email case", text), 1, 32), ""),
                lambda letter, bit: F.when(bit >= "8", F.upper(letter)).otherwise(letter),
            )
            name = F.when(text == plain, token).otherwise(F.array_join(raised, ""))
            domain = F.when(flag_email(text), EMAIL_DOMAIN).when(text.rlike(LOOSE_EMAIL_PATTERN), ODD_EMAIL_DOMAIN).otherwise("")
            return F.concat(F.rpad(name, F.greatest(F.lit(32), F.length(text) - F.length(domain)), "x"), domain)

        return _inside(column, mask)

    def words(self, column: str, *lengths: int) -> Column:
        """Invented words of the given numbers of syllables, the same for texts that differ in case alone."""

        def made_of(digest: Column) -> Column:
            words, start = [], 1
            for length in lengths:
                sounds = [F.split(F.translate(F.substring(digest, at, length), HEX, kinds), "")
                          for at, kinds in ((start, CONSONANTS), (start + 32, VOWELS))]
                words.append(F.initcap(F.array_join(F.zip_with(*sounds, lambda first, second: F.concat(first, second)), "")))
                start += length
            return F.concat_ws(" ", *words)

        def mask(text: Column) -> Column:
            def other(made: Column) -> Column:
                return (
                    F.when(F.length(text) >= LONG_TEXT, F.rpad(made, F.length(text), "o"))
                    .when(F.lower(made) == F.lower(text), F.concat(made, F.lit("n"))).otherwise(made)
                )

            return _given(_given(self._digest(column, F.upper(text)), made_of), other)

        return _inside(column, mask)

    def _digits(self, digits: Column) -> Column:
        """Other digits, as many, never the same, and different for different ones.

        A keyed permutation of two halves, one step of counting, and the permutation undone:
        counting moves every number, so the whole leaves none in its place.
        """
        turns = F.array(*[F.lit(t) for t in (*range(1, ROUNDS + 1), 0, *range(-ROUNDS, 0))])

        def step(state: Column, turn: Column) -> Column:
            def moved(part: str, other: str) -> Column:
                shift = self._number("digits", state["size"], F.abs(turn), state[other]) % state[f"{part}_end"]
                return F.pmod(state[part] + F.signum(turn).cast("bigint") * shift, state[f"{part}_end"])

            even = turn % 2 == 0
            a = F.when(even & (turn != 0), moved("a", "b")).otherwise(state["a"])
            b = F.when(turn == 0, F.pmod(state["b"] + 1, state["b_end"])).when(~even, moved("b", "a")).otherwise(state["b"])
            return F.struct(a.alias("a"), b.alias("b"), *[state[c].alias(c) for c in ("size", "a_end", "b_end")])

        def replaced(text: Column) -> Column:
            size = F.length(text)
            half = F.floor(size / 2).cast("int")
            end = lambda width: F.pow(F.lit(10.0), width).try_cast("bigint")
            value = lambda part: F.concat(F.lit("0"), part).try_cast("bigint")
            written = lambda part, width: F.lpad(part.cast("string"), width, "0")
            start = F.struct(
                value(F.substring(text, F.lit(1), half)).alias("a"), value(F.substring(text, half + 1, size)).alias("b"),
                size.alias("size"), end(half).alias("a_end"), end(size - half).alias("b_end"),
            )
            permuted = F.aggregate(turns, start, step, lambda s: F.concat(written(s["a"], half), written(s["b"], size - half)))
            hashed = F.translate(self._digest("long digits", text), "abcdef", "012345")
            return F.when(size == 0, "").when(size <= MOST_PERMUTED_DIGITS, permuted).otherwise(F.rpad(hashed, size, hashed))

        return _given(digits, replaced)

    def _in_place(self, text: Column) -> Column:
        """The text with its digits replaced and all else kept."""
        other = F.split(self._digits(F.regexp_replace(text, "[^0-9]", "")), "")
        return F.array_join(F.zip_with(F.split(text, "[0-9]", -1), other, lambda gap, digit: F.concat(gap, F.coalesce(digit, F.lit("")))), "")

    def phone(self, column: str) -> Column:
        """Other digits in the same punctuation. Words in the text go, but leave it as invalid as it was."""

        def mask(text: Column) -> Column:
            digits = F.regexp_replace(text, "[^0-9]", "")
            worded = F.when(digits == "", "none").otherwise(F.concat(F.lit("x"), self._digits(digits)))
            return F.when(text.rlike(r"[^0-9\s+()./-]"), worded).otherwise(self._in_place(text))

        return _inside(column, mask)

    def account_number(self, column: str) -> Column:
        """The number with other digits, or other letters if it has no digit."""

        def mask(text: Column) -> Column:
            token = F.upper(F.substring(F.translate(self._digest("account", text), HEX, LETTERS), 1, 16))
            return F.when(text.rlike("[0-9]"), self._in_place(text)).otherwise(token)

        return _inside(column, mask)

    def birth_date(self, column: str) -> Column:
        """An invented date in the form of the old one. Future, impossible and unreadable dates stay so."""

        def mask(text: Column) -> Column:
            real = parse_date(repaired_date(text))
            number = self._number("birth", text)
            as_of = F.lit(self._as_of)

            def invented(n: Column) -> Column:
                adult = F.date_sub(as_of, (n % 25550 + 6570).cast("int"))
                date = F.when(real > as_of, F.date_add(as_of, (n % 365 + 1).cast("int"))).otherwise(adult)
                short = F.concat_ws("/", (n % 9 + 1).cast("string"), F.date_format(date, "MM/yyyy"))
                impossible = F.concat(F.lit("31/02/"), (n % 60 + 1940).cast("string"))
                unreadable = F.substring(F.translate(self._digest("birth", text), HEX, LETTERS), 1, 16)
                return (
                    F.when(real.isNotNull() & text.rlike(FULL_DATE), F.date_format(date, "dd/MM/yyyy"))
                    .when(real.isNotNull() & text.rlike(ISO_DATE), F.date_format(date, "yyyy-MM-dd"))
                    .when(real.isNotNull(), short).when(text.rlike(SHORT_DATE), impossible).otherwise(unreadable)
                )

            return _given(invented(number), lambda first: F.when(first == text, invented(number + 1)).otherwise(first))

        return _inside(column, mask)


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _inside(column: str, mask: Callable[[Column], Column]) -> Column:
    """Masks the text between surrounding white space. NULL and blank text stay."""
    value = F.col(column)

    def masked(text: Column) -> Column:
        lead = F.regexp_extract(value, r"(?U)^\s*", 0)
        tail = F.substring(value, F.length(lead) + F.length(text) + 1, F.length(value))
        return F.when(text == "", value).otherwise(F.concat(lead, mask(text), tail))

    return _given(F.regexp_replace(value, r"(?U)^\s+|\s+\z", ""), masked)


def mask_raw_tables(spark: SparkSession, raw: dict[str, DataFrame], secret: str, out: str, as_of: dt.date) -> DataFrame:
    """Write masked copies of the four raw tables under ``out`` and return the copied customers.

    Names, emails, phones, addresses, birth dates, account numbers and transaction
    descriptions are invented. Ids, references, amounts, codes and times stay, so the copies
    join and load like the originals. Birth dates after ``as_of`` stay after it.
    """
    mask = Mask(secret, as_of)
    invented = {
        "customers": {
            "name": mask.words("name", 3, 4), "email": mask.email("email"), "phone": mask.phone("phone"),
            "address": mask.words("address", 2, 4, 3), "date_of_birth": mask.birth_date("date_of_birth"),
        },
        "accounts": {"account_number": mask.account_number("account_number")},
        "account_txns": {"description": mask.words("description", 3, 3)},
        "loans": {},
    }
    for name, columns in invented.items():
        write_table(raw[name].withColumns(columns) if columns else raw[name], table_path(out, name))
    return read_table(spark, out, "customers")
