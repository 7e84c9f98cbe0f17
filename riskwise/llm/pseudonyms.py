"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates that pass the checks of their kind are replaced by others of the
same format.  The replacement is a keyed permutation, a Feistel network walked until
it lands inside the format, so equal values get equal pseudonyms in all documents
and no two values get the same one.  Whoever has the key can turn them back.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

ROUNDS = 8
FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
DAYS = datetime.date(2100, 1, 1).toordinal() - FIRST_DAY

#: What is looked for, first match wins.
PATTERN = re.compile(r"""
    (?P<email>(?<![\w.+-])[A-Za-z0-9][\w.+-]{0,63}(?=@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}))
  | (?i:password|passwd|pwd|secret|token|api_?key)["']?\ {0,3}[=:]\ {0,3}(?P<quote>["'])(?P<secret>[^\s"']{6,128})(?P=quote)
  | (?P<ip>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d))
  | (?P<date>(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4})(?![\w/-]))
  | (?P<iban>(?<!\w)[A-Z]{2}\d\d(?:\ ?[A-Z0-9]{4}){2,7}(?:\ ?[A-Z0-9]{1,3})?(?!\w))
  | (?P<card>(?<![\w.+-])(?:\d{13,19}|\d{4}(?P<gap>[ -])(?:\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7}|\d{6}(?P=gap)\d{4,5}))(?![\w-]))
  | (?P<ssn>(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-]))
  | (?P<phone>(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)\ ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-]))
  | (?P<abroad>(?<![\w+])\+[1-9](?:\d{7,14}|\d{0,2}[ -](?:\(0\)\ ?)?\(?\d{1,5}\)?(?:[ -]\d{2,8}){1,5})(?![\w-]))
""", re.VERBOSE | re.ASCII)


#: A secret of hexadecimal digits stays one.
HEXADECIMAL = re.compile("[0-9a-f]{16,128}")

#: Every match has one of these.  Only text near them is searched with the full pattern:
#: up to ``BEFORE`` characters ahead of a hint and ``AFTER`` behind the last one.
HINT = re.compile("[0-9@=:]")
BEFORE, AFTER = 66, 170


def near_hints(text: str) -> Iterator[tuple[int, int]]:
    """The stretches of a text that can hold a match."""
    hint = HINT.search(text)
    while hint:
        begin = last = hint.start()
        while (hint := HINT.search(text, last + 1)) and hint.start() - last <= BEFORE + AFTER:
            last = hint.start()
        yield max(0, begin - BEFORE), min(len(text), last + AFTER)


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``; ``back`` inverts it."""
    if size < 2:
        return value
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    width = (half + 7) // 8

    def scramble(number: int, turn: int) -> int:
        told = hashlib.blake2b(number.to_bytes(width, "big"), key=key, digest_size=width,
                               person=f"{turn}{kind}{size.bit_length()}".encode()[:16])
        return int.from_bytes(told.digest(), "big") & mask

    while True:
        left, right = value >> half, value & mask
        if back:
            for turn in reversed(range(ROUNDS)):
                left, right = right ^ scramble(left, turn), left
        else:
            for turn in range(ROUNDS):
                left, right = right, left ^ scramble(right, turn)
        value = left << half | right
        if value < size:
            return value


def luhn(digits: str) -> int:
    """The digit that completes a card number."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def _refill(pattern: str, characters: str) -> str:
    """``pattern`` with its letters and digits replaced one after another."""
    rest = iter(characters)
    return "".join(next(rest) if c.isalnum() else c for c in pattern)


def _mixed(value: str, key: bytes, kind: str, back: bool, hexadecimal: bool = False) -> str:
    """Permute all letters and digits at once; each stays in its own alphabet."""
    def alphabet(c: str) -> str:
        if hexadecimal:
            return "0123456789abcdef"
        return ("0123456789" if c.isdigit() else "abcdefghijklmnopqrstuvwxyz" if c.islower()
                else "ABCDEFGHIJKLMNOPQRSTUVWXYZ")

    sets = [alphabet(c) for c in value if c.isalnum()]
    number, size = 0, 1
    for c, letters in zip((c for c in value if c.isalnum()), sets):
        number, size = number * len(letters) + letters.index(c), size * len(letters)
    number = permute(number, size, key, kind, back)
    out = []
    for letters in reversed(sets):
        number, at = divmod(number, len(letters))
        out.append(letters[at])
    return _refill(value, "".join(reversed(out)))


def _date(value: str, key: bytes, back: bool) -> str | None:
    parts = [int(x) for x in re.split(r"\D", value)]
    if "-" in value:
        year, month, day = parts
    elif "/" in value and parts[0] <= 12:
        month, day, year = parts
    else:
        day, month, year = parts
    try:
        number = datetime.date(year, month, day).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= number < DAYS:
        return None
    # the pseudonym keeps the shape: one digit stays one digit, and with slashes a first
    # number above 12 stays above it, since that is what makes it a day
    widths = [len(x) for x in re.split(r"\D", value)]
    while True:
        number = permute(number, DAYS, key, "date", back)
        new = datetime.date.fromordinal(FIRST_DAY + number)
        if "-" in value:
            return new.isoformat()
        month_first = "/" in value and parts[0] <= 12
        first, second = (new.month, new.day) if month_first else (new.day, new.month)
        if (all(width == 2 or n < 10 for n, width in zip((first, second), widths))
                and ("." in value or month_first or first > 12)):
            mark = "/" if "/" in value else "."
            return f"{first:0{widths[0]}d}{mark}{second:0{widths[1]}d}{mark}{new.year}"


def pseudonym(kind: str, value: str, key: bytes, back: bool = False) -> str | None:
    """The value's pseudonym, or None if it is not a valid one of its kind."""
    digits = re.sub(r"\D", "", value)
    if kind == "email":
        return _mixed(value, key, kind, back) if value.isascii() else None
    if kind == "secret":
        if not value.isascii():
            return None
        if HEXADECIMAL.fullmatch(value):
            return _mixed(value, key, kind, back, hexadecimal=True)
        while True:  # walk on until the value can't be taken for a hexadecimal one
            value = _mixed(value, key, kind, back)
            if not HEXADECIMAL.fullmatch(value):
                return value
    if kind == "ip":
        octets = value.split(".")
        if any(int(o) > 255 or o != str(int(o)) for o in octets):
            return None
        number = permute(int.from_bytes(bytes(map(int, octets)), "big"), 1 << 32, key, kind, back)
        return ".".join(map(str, number.to_bytes(4, "big")))
    if kind == "date":
        return _date(value, key, back)
    if kind == "card":
        if luhn(digits[:-1]) != int(digits[-1]) or len(set(digits)) == 1:
            return None
        body = f"{permute(int(digits[:-1]), 10 ** (len(digits) - 1), key, kind, back):0{len(digits) - 1}d}"
        return _refill(value, body + str(luhn(body)))
    if kind == "iban":
        plain = value.replace(" ", "")
        as_number = lambda text: int("".join(str(int(c, 36)) for c in text))
        if not 15 <= len(plain) <= 34 or as_number(plain[4:] + plain[:4]) % 97 != 1:
            return None
        body = _mixed(plain[4:], key, kind, back)
        return _refill(value, f"{plain[:2]}{98 - as_number(body + plain[:2] + '00') % 97:02d}{body}")
    if kind == "ssn":
        area, group, serial = map(int, value.split("-"))
        if area in (0, 666) or area >= 900 or not group or not serial:
            return None
        while True:  # walk on until the number is valid again
            digits = f"{permute(int(digits), 10 ** 9, key, kind, back):09d}"
            if digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000":
                return _refill(value, digits)
    if kind == "abroad":
        if not 8 <= len(digits) <= 15:
            return None
        # the country code stays, or two digits where nothing sets it apart
        code = re.match(r"\+\d{1,3}(?=\D)(?:\D{1,2}\(0\))?|\+\d\d", value)[0]
        rest = re.sub(r"\D", "", value[len(code):])
        return code + _refill(value[len(code):], f"{permute(int(rest), 10 ** len(rest), key, kind, back):0{len(rest)}d}")
    country = re.match(r"\+\d{1,3}(?=\D)", value)
    keep = len(country[0]) if country else 0
    return value[:keep] + _refill(value[keep:], f"{permute(int(digits[-10:]), 10 ** 10, key, kind, back):010d}")


def replacer(key: bytes, back: bool = False) -> Callable[[str], tuple[str, int]]:
    """A function from text to the text with pseudonyms and their number."""
    def change(text: str) -> tuple[str, int]:
        count = done = 0
        pieces = []
        for begin, end in near_hints(text):
            for match in PATTERN.finditer(text, begin, end):
                kind = "secret" if match["secret"] else match.lastgroup
                new = pseudonym(kind, match[kind], key, back)
                if new is not None:
                    pieces += text[done:match.start(kind)], new
                    done = match.end(kind)
                    count += 1
        return ("".join(pieces) + text[done:] if count else text), count

    return change


def pseudonymise(docs: DataFrame, key: bytes, text: str = "text", back: bool = False) -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and their number in ``n_pseudonyms``.

    Replaced are e-mail user names, quoted passwords, tokens and keys, IPv4 addresses,
    dates from 1900 to 2099, IBANs, card numbers in the groups that cards print, US social
    security numbers, and phone numbers in the US form or with a country code, if valid:
    check digits hold, octets and days exist.  Other text
    stays byte for byte.  A null text stays null.  With ``back`` and the same key the
    original texts return.  An ``n_pseudonyms`` column in the input is replaced."""
    docs = docs.drop("n_pseudonyms")
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = replacer(key, back)
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                changed = [(None, 0) if t is None else change(t) for t in part.column(at).to_pylist()]
                columns = part.columns
                columns[at] = pa.array([t for t, _ in changed], part.column(at).type)
                yield pa.RecordBatch.from_arrays([*columns, pa.array([n for _, n in changed], pa.int64())],
                                                 names=[*part.schema.names, "n_pseudonyms"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(run, ", ".join([*fields, "n_pseudonyms long"]))
