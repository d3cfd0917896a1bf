"""Format-preserving pseudonyms for personal data in texts.

Every value found is read as a number in the range its format allows, permuted
by a keyed Feistel network over that range, and written back in the same
format.  Equal values become equal pseudonyms in all documents, different
values stay different, and a new key breaks the link.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache
from hashlib import blake2b, shake_256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import map_texts
from lakeshore.workspace import read_source

DEMO_KEY = "change-me"
ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
SETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")

# what to look for, in order of precedence where two start at the same place
PATTERNS = {
    "email": r"[A-Za-z0-9][\w.+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "secret": r"(?<![0-9A-Za-z])(?=[0-9A-Za-z]{0,40}[0-9])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![0-9A-Za-z])",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "date": r"(?<![\d-])(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?![\d-])",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    # ten digits with or without a leading 1, or a leading 0 with eight to eleven more
    "domestic": r"(?<![\w+])(?<!\d[.,/-])(?:(?:1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
                r"|(?=\(?0(?:[ ()/.-]{0,2}\d){8,11}(?![ /.-]?\d))(?:\(0\d{1,5}\) ?|0\d{1,5}[ /.-])\d{2,8}(?:[ .-]\d{2,5}){0,4})(?!\w|[.,/-]\d)",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "iban": r"(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "account": r"(?<![\d.,-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?![\d-]|[.,]\d)",
}
FIND = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
SIGN, SPACE = re.compile(r"[0-9@]"), re.compile(r"\s")
# characters of an IBAN by country
IBAN_LENGTHS = {country: int(length) for length, *countries in map(str.split, """
15 NO|16 BE|18 DK FI FK FO GL NL SD|19 MK SI|20 AT BA EE KZ LT LU MN XK|21 CH HR LI LV|22 BG BH CR DE GB GE IE ME RS VA
23 AE GI IL IQ OM SO TL|24 AD CZ ES MD PK RO SA SE SK TN VG|25 LY PT ST|26 IS TR|27 BI DJ FR GR IT MC MR SM
28 AL AZ BY CY DO GT HU LB NI PL SV|29 BR EG PS QA UA|30 JO KW MU YE|31 MT SC|32 LC|33 RU
""".strip().replace("\n", "|").split("|")) for country in countries}
SECRET_PIECE = 128
LONGEST = 130  # characters of a value before its first digit or @, or after the word it starts in


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """Where a keyed permutation of the numbers below ``size`` takes ``value``.

    The network permutes a power of four that is at least ``size``; a result
    beyond the range goes through it again until it falls within.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    width = (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            told = blake2b(right.to_bytes(width, "big"), digest_size=min(64, width + 8), key=key,
                           person=f"{kind}{turn}".encode(), salt=size.to_bytes((size.bit_length() + 7) // 8, "big")[:16])
            bits = told.digest() if width <= 56 else shake_256(told.digest()).digest(width + 8)
            left, right = right, left ^ int.from_bytes(bits, "big") & mask
        value = left << half | right
        if value < size:
            return value


def permute_characters(text: str, key: bytes, kind: str, sets: tuple[str, ...] = SETS) -> str:
    """Permute a text's characters within the set that holds each; characters in none stay."""
    places = [next((s for s in sets if c in s), c) for c in text]
    value, size = 0, 1
    for c, choices in zip(text, places):
        value, size = value * len(choices) + choices.index(c), size * len(choices)
    value = permute(value, size, key, kind)
    out = []
    for choices in reversed(places):
        value, at = divmod(value, len(choices))
        out.append(choices[at])
    return "".join(reversed(out))


def luhn_digit(digits: str) -> int:
    """The check digit that makes a number valid when it follows ``digits``."""
    doubled = [int(c) * (2 - i % 2) for i, c in enumerate(reversed(digits))]
    return -sum(d - 9 if d > 9 else d for d in doubled) % 10


def iban_digits(country: str, account: str) -> str:
    """The check digits of an IBAN."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in f'{account}{country}00')) % 97:02}"


def refill(text: str, characters: str) -> str:
    """``text`` with its letters and digits replaced in order."""
    new = iter(characters)
    return "".join(next(new) if c.isalnum() else c for c in text)


# Each of these returns a value's pseudonym, or None if the value isn't valid in its format.

def email(value: str, key: bytes) -> str:
    name, _, domain = value.rpartition("@")
    host, _, top = domain.rpartition(".")
    return f"{permute_characters(name, key, 'name')}@{permute_characters(host, key, 'host')}.{top}"


def secret(value: str, key: bytes) -> str:
    """A long secret is permuted piece by piece, each under a key that depends on the pieces before it."""
    digits = ("0123456789abcdef",) if value == value.lower() else ("0123456789ABCDEF",)
    new = []
    for start in range(0, len(value), SECRET_PIECE):
        piece = value[start:start + SECRET_PIECE]
        new.append(permute_characters(piece, key, "secret", digits))
        key = blake2b(piece.encode(), key=key).digest()
    return "".join(new)


def address(value: str, key: bytes) -> str | None:
    parts = [int(p) for p in value.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(parts, "big"), 2 ** 32, key, "address").to_bytes(4, "big")))


def day(value: str, key: bytes) -> str | None:
    """Without a leading year the day comes first, or the month where that gives no date."""
    parts = [int(part) for part in re.split(r"[-./]", value)]
    month_first = value[4] != "-" and parts[1] > 12
    order = (0, 1, 2) if value[4] == "-" else (2, 0, 1) if month_first else (2, 1, 0)
    try:
        found = date(*(parts[i] for i in order)).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= found <= LAST_DAY:
        return None
    while True:
        found = FIRST_DAY + permute(found - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date")
        new = date.fromordinal(found)
        if not month_first or new.day > 12:  # so that it can't be read with the day first either
            return refill(value, f"{new:%Y%m%d}" if value[4] == "-" else f"{new:%m%d%Y}" if month_first else f"{new:%d%m%Y}")


def domestic(value: str, key: bytes) -> str:
    """A leading 0, or a 1 before ten digits, stays."""
    digits = re.sub(r"\D", "", value)
    kept = 1 if digits[0] == "0" or len(digits) == 11 else 0
    return refill(value, digits[:kept] + permute_characters(digits[kept:], key, "phone"))


def phone(value: str, key: bytes) -> str:
    """The country code stays."""
    country = re.match(r"\+\d+", value)[0] if re.match(r"\+\d{1,3}[ .(-]", value) else value[:3]
    return country + permute_characters(value[len(country):], key, "phone")


def social(value: str, key: bytes) -> str | None:
    """Valid numbers have an area of 001 to 899 but 666, a group over 00 and a serial over 0000."""
    def valid(digits: str) -> bool:
        return "000" < digits[:3] < "900" and digits[:3] != "666" and digits[3:5] > "00" and digits[5:] > "0000"

    digits = value.replace("-", "")
    if not valid(digits):
        return None
    while not valid(digits := permute_characters(digits, key, "social")):
        pass
    return refill(value, digits)


def iban(value: str, key: bytes) -> str | None:
    country, check, account = value[:2], value[2:4], value[4:].replace(" ", "")
    if iban_digits(country, account) != check:
        return None
    account = permute_characters(account, key, "iban")
    return refill(value, country + iban_digits(country, account) + account)


def iban_end(text: str) -> int:
    """Where the IBAN at the start of a text ends, which capitals and digits may follow.

    That is at its country's length, or else at the last space or end that
    makes it valid; the end of the text if there is none.
    """
    ends = [space.start() for space in re.finditer(r" |$", text)][::-1]
    ends.sort(key=lambda end: end - text.count(" ", 0, end) != IBAN_LENGTHS.get(text[:2]))
    for end in ends:
        country, check, account = text[:2], text[2:4], text[4:end].replace(" ", "")
        if len(account) >= 11 and iban_digits(country, account) == check:
            return end
    return len(text)


def account(value: str, key: bytes) -> str:
    """The last digit stays as far from the valid check digit as it was, so that valid numbers stay valid."""
    digits = re.sub(r"\D", "", value)
    off = int(digits[-1]) - luhn_digit(digits[:-1])
    payload = permute_characters(digits[:-1], key, "account")
    return refill(value, f"{payload}{(luhn_digit(payload) + off) % 10}")


FORMATS: dict[str, Callable[[str, bytes], str | None]] = {
    "email": email, "secret": secret, "address": address, "date": day, "phone": phone, "domestic": domestic, "social": social, "iban": iban,
    "account": account}


@lru_cache(maxsize=100_000)
def pseudonym(kind: str, value: str, key: bytes) -> str | None:
    """The pseudonym of a value found by its kind's pattern; None if the value isn't valid."""
    return FORMATS[kind](value, key)


def find_personal(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of what the patterns find in a text.

    Every value has a digit or an ``@`` in the word it starts in, so that only
    such words are searched, with as much text after them as a value can take.
    """
    done = 0
    while sign := SIGN.search(text, done):
        near = max(done, sign.start() - LONGEST)
        start = max(near, *(text.rfind(space, near, sign.start()) + 1 for space in " \n\t"))
        end = space.start() if (space := SPACE.search(text, sign.end())) else len(text)
        done = end
        while (match := FIND.search(text, start, end + LONGEST)) and match.start() < end:
            start = done = match.start() + iban_end(match[0]) if match.lastgroup == "iban" else match.end()
            yield match.lastgroup, match.start(), done


def replace_personal(text: str, key: bytes) -> tuple[str, int]:
    """The text with all personal data replaced, and how many values were."""
    parts, done, found = [], 0, 0
    for kind, start, end in find_personal(text):
        new = pseudonym(kind, text[start:end], key)
        if new is not None:
            parts += text[done:start], new
            done = end
            found += 1
    return "".join(parts) + text[done:], found


def pseudonymize_documents(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in its text, and the number of ``values`` replaced; all other columns stay.

    Covers email addresses, hexadecimal secrets, IPv4 addresses, dates, phone,
    social security, IBAN and card or account numbers.  What has the look of a
    kind but isn't valid, such as a thirteenth month, stays.  NULL text stays
    NULL with 0 values; a column of that name is replaced.
    """
    secret_key = blake2b(key.encode()).digest()
    missing = docs.drop("values").withColumn("_missing", F.col(text).isNull())
    new = map_texts(missing, text, lambda texts: list(zip(*(replace_personal(t, secret_key) for t in texts))),
                    {text: "string", "values": "long"})
    return new.withColumn(text, F.when(~F.col("_missing"), F.col(text))).select(*docs.drop("values").columns, "values")


def pseudonymize_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with pseudonyms, and how many values they replace."""
    return pseudonymize_documents(read_source(spark, data_dir, "documents").select("doc_id", "text"), DEMO_KEY)
