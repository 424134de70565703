"""Replacing personal data in texts by keyed pseudonyms of the same format."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.permutation import named, permuted

#: A plus, a country code of two digits, and the zero that some write for calls within the country.
ABROAD = r"^\+[0-9]{2}(?:[ -]?\(0\))?"
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _number(text: Column) -> Column:
    return F.coalesce(text.try_cast("bigint"), F.lit(0).cast("bigint"))


def _digits(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _div(number: Column, by: int) -> Column:
    return F.call_function("div", number, F.lit(by).cast("bigint"))


def _part(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length)


def _refill(text: Column, digits: Column, count: int) -> Column:
    """``text`` with its ``count`` digits replaced by ``digits``, all else in place."""
    places = F.split(text, "[0-9]", -1)
    return F.concat(*(x for i in range(count) for x in (F.get(places, F.lit(i)), _part(digits, i + 1, 1))), F.get(places, F.lit(count)))


def luhn_sum(digits: Column, count: int, first_doubled: bool) -> Column:
    """The Luhn sum of ``count`` digits; every other one is doubled, starting as told."""
    total = F.lit(0)
    for i in range(count):
        d = _number(_part(digits, i + 1, 1))
        total = total + (F.when(d > 4, 2 * d - 9).otherwise(2 * d) if (i % 2 == 0) == first_doubled else d)
    return total


def card(count: int, kept: int) -> Callable[[Column, int], Column]:
    """A card number of ``count`` digits: the first ``kept`` stay, as they name the issuer, and the check digit is made anew."""
    body_size, doubled = count - 1 - kept, count % 2 == 0

    def pseudonym(text: Column, key: int) -> Column:
        def checked(body: Column) -> Column:
            check = (10 - luhn_sum(body, count - 1, doubled) % 10) % 10
            return _refill(text, F.concat(body, check.cast("string")), count)

        def replaced(digits: Column) -> Column:
            body = _digits(permuted(_number(_part(digits, kept + 1, body_size)), 10**body_size, key), body_size)
            return F.when(luhn_sum(digits, count, doubled) % 10 == 0, named(F.concat(_part(digits, 1, kept), body), checked))

        return named(F.regexp_replace(text, "[^0-9]", ""), replaced)

    return pseudonym


def social_security(text: Column, key: int) -> Column:
    """A US social security number: area 001 to 899 without 666, no part all zeros."""

    def written(number: Column) -> Column:
        place = _div(number, 99 * 9_999)
        area = place + F.when(place >= 665, 2).otherwise(1)
        return F.concat_ws("-", _digits(area, 3), _digits(_div(number, 9_999) % 99 + 1, 2), _digits(number % 9_999 + 1, 4))

    def replaced(parts: Column) -> Column:
        area = parts[0] - F.when(parts[0] > 666, 2).otherwise(1)
        valid = parts[0].between(1, 899) & (parts[0] != 666) & (parts[1] > 0) & (parts[2] > 0)
        number = (area * 99 + parts[1] - 1) * 9_999 + parts[2] - 1
        return F.when(valid, named(permuted(number, 898 * 99 * 9_999, key), written))

    return named(F.transform(F.split(text, "-"), _number), replaced)


def abroad(count: int) -> Callable[[Column, int], Column]:
    """An international number with ``count`` digits behind its two-digit country code, which stays, as does the first digit."""

    def pseudonym(text: Column, key: int) -> Column:
        lead = F.regexp_extract(text, ABROAD, 0)
        rest = F.substr(text, F.length(lead) + 1)

        def replaced(digits: Column) -> Column:
            new = _digits(permuted(_number(_part(digits, 2, count - 1)), 10 ** (count - 1), key), count - 1)
            return F.concat(lead, _refill(rest, F.concat(_part(digits, 1, 1), new), count))

        return named(F.regexp_replace(rest, "[^0-9]", ""), replaced)

    return pseudonym


def phone(text: Column, key: int) -> Column:
    """A North American number: area code and exchange start with 2 to 9, as they must."""
    lead = F.regexp_extract(text, r"^(\+?1[-. ]?)?", 0)
    rest = F.substr(text, F.length(lead) + 1)

    def written(number: Column) -> Column:
        area, exchange = _div(number, 8_000_000) + 200, _div(number, 10_000) % 800 + 200
        return F.concat(lead, _refill(rest, F.concat(_digits(area, 3), _digits(exchange, 3), _digits(number % 10_000, 4)), 10))

    def replaced(digits: Column) -> Column:
        area, exchange = _number(_part(digits, 1, 3)) - 200, _number(_part(digits, 4, 3)) - 200
        number = (area * 800 + exchange) * 10_000 + _number(_part(digits, 7, 4))
        return F.when((area >= 0) & (exchange >= 0), named(permuted(number, 800 * 800 * 10_000, key), written))

    return named(F.right(F.regexp_replace(text, "[^0-9]", ""), F.lit(10)), replaced)


def address(text: Column, key: int) -> Column:
    """An IPv4 address of a single host: first part 1 to 223, the others 0 to 255."""

    def written(number: Column) -> Column:
        parts = [F.shiftright(number, 24) + 1, *(F.shiftright(number, s).bitwiseAND(255) for s in (16, 8, 0))]
        return F.concat_ws(".", *(x.cast("string") for x in parts))

    def replaced(parts: Column) -> Column:
        number = (((parts[0] - 1) * 256 + parts[1]) * 256 + parts[2]) * 256 + parts[3]
        valid = parts[0].between(1, 223) & (F.array_max(parts) <= 255)
        return F.when(valid, named(permuted(number, 223 << 24, key), written))

    return named(F.transform(F.split(text, r"\."), _number), replaced)


def date(text: Column, key: int) -> Column:
    """A calendar date from 1900 to 2099, written year-month-day."""
    first, days = F.lit("1900-01-01").cast("date"), 73_049

    def replaced(day: Column) -> Column:
        new = F.date_add(first, permuted(day, days, key).cast("int"))
        return F.when(day.between(0, days - 1), F.date_format(new, "yyyy-MM-dd"))

    return named(F.datediff(text.try_cast("date"), first), replaced)


def _first(shifted: Callable[[Column, Column, int], Column], r: int) -> Callable[[Column], Column]:
    return lambda s: F.struct(shifted(s["a"], s["b"], r).alias("a"), s["b"].alias("b"))


def _second(shifted: Callable[[Column, Column, int], Column], r: int) -> Callable[[Column], Column]:
    return lambda s: F.struct(s["a"].alias("a"), shifted(s["b"], s["a"], r).alias("b"))


def letters(text: Column, key: int, rounds: int = 4) -> Column:
    """Any text with letters and digits replaced by others of their kind.

    A Feistel network over the two halves of the text: in each round, one half
    is shifted, letter by letter within its alphabet, by keyed hashes of the
    other. Other characters stay.
    """

    def shifted(half: Column, by: Column, r: int) -> Column:
        def one(c: Column, i: Column) -> Column:
            shift = F.xxhash64(by, i, F.lit(key), F.lit(r))
            code, out = F.ascii(c), c
            for alphabet in (DIGITS, LOWER, UPPER):
                size = len(alphabet)
                at = (code - ord(alphabet[0]) + F.pmod(shift, F.lit(size))) % size
                letter = F.substr(F.lit(alphabet), at.cast("int") + 1, F.lit(1))
                out = F.when(code.between(ord(alphabet[0]), ord(alphabet[-1])), letter).otherwise(out)
            return out

        return F.array_join(F.transform(F.split(half, ""), one), "")

    half = F.call_function("div", F.length(text), F.lit(2)).cast("int")
    state = F.struct(F.left(text, half).alias("a"), F.substr(text, half + 1).alias("b"))
    for r in range(0, rounds, 2):
        state = named(named(state, _second(shifted, r)), _first(shifted, r + 1))
    return named(state, lambda s: F.concat(s["a"], s["b"]))


def email(text: Column, key: int) -> Column:
    """An e-mail address: the part before the @ changes, the domain stays."""
    return F.concat(letters(F.substring_index(text, "@", 1), key), F.lit("@"), F.substring_index(text, "@", -1))


def secret(text: Column, key: int) -> Column:
    """A credential given by name: the name stays, its value changes."""
    name = F.regexp_extract(text, r"""^[A-Za-z0-9_.-]+["']?\s*[=:]\s*["']?""", 0)
    return F.concat(name, letters(F.substr(text, F.length(name) + 1), key))


class Format(NamedTuple):
    """A kind of personal data: where it may stand, and its pseudonym (null if it isn't valid)."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, int], Column]


#: A credential's name, which may have further parts before and after, and its value.
#: A quoted value ends at its closing quote, any other at white space or a mark that can't belong to it.
SECRET = (
    r"""(?<![A-Za-z0-9_.-])(?:[A-Za-z0-9]{1,20}[_.-]){0,4}(?i:password|passwd|token|secret|api[_-]?key)(?:[_-][A-Za-z0-9]{1,20}){0,4}"""
    r"""["']?\s*[=:]\s*(?:"[^"\n]{8,}|'[^'\n]{8,}|[^\s"'<>(){}\[\],;]{8,})"""
)

FORMATS = (
    Format("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", email),
    Format("secret", SECRET, secret),
    Format("card", r"(?<![0-9])[0-9](?:[ -]?[0-9]){15}(?![0-9])", card(16, 1)),
    Format("card of 15 digits", r"(?<![0-9])3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}(?![0-9])", card(15, 2)),
    Format("social security", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", social_security),
    # Britain, India, Italy; then France, Spain, Australia, the Netherlands, Sweden.
    Format("phone abroad", r"\+(?:44|91|39)(?:[ -]?\(0\))?(?:[ .-]?[0-9]){10}(?![0-9])", abroad(10)),
    Format("shorter phone abroad", r"\+(?:33|34|61|31|46)(?:[ -]?\(0\))?(?:[ .-]?[0-9]){9}(?![0-9])", abroad(9)),
    Format("phone", r"(?<![0-9])(?:\+?1[-. ]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4}(?![0-9])", phone),
    Format("ip", r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])", address),
    Format("date", r"(?<![0-9-])(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?![0-9-])", date),
)


def pseudonymise(docs: DataFrame, key: int, text_col: str = "text", found_col: str = "n_private") -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced, and its count in ``found_col``.

    Each value valid for its format (:data:`FORMATS`) is permuted within that
    format by ``key``: equal values get equal pseudonyms in every document, and
    different ones of the same format stay different. What only looks like a
    format (a number that fails its check digit, a 32nd of May) stays. The text around
    the values is untouched. Null texts stay null with a count of 0. No row
    moves between tasks. A column of the input named ``found_col`` is replaced.
    """
    any_format = "|".join(f"(?:{f.pattern})" for f in FORMATS)

    def replaced(value: Column) -> Column:
        new = F.lit(None).cast("string")
        for f in reversed(FORMATS):
            new = F.when(F.regexp_like(value, F.lit(f"^(?:{f.pattern})$")), f.pseudonym(value, key)).otherwise(new)
        return new

    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(f"`{text_col}`").cast("string").alias("t"))
    values = row.withColumn("vals", F.regexp_extract_all("t", F.lit(any_format), F.lit(0)))
    some = F.size("vals") > 0
    made = values.withColumn("new", F.when(some, F.transform("vals", replaced)))
    around = F.split("t", any_format, -1)
    filled = F.zip_with("vals", "new", lambda old, new: F.coalesce(new, old))
    text = F.array_join(F.zip_with(around, filled, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    count = F.when(some, F.size(F.array_compact("new"))).otherwise(0)
    return made.select(
        *((F.when(some, text).otherwise(F.col("t")) if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in docs.columns if c != found_col),
        count.alias(found_col),
    )
