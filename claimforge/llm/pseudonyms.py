"""Replace personal data in texts with keyed pseudonyms of the same format.

Card numbers, bank accounts, national ids, phone numbers, network addresses,
e-mail names, dates and credentials are found by pattern and checked (check
digits, ranges, calendar).  What passes is permuted within its format by a
Feistel network with a secret key.  The permutation is one to one: equal values
get equal pseudonyms in every document, different values different ones, and
only the holder of the key can reverse them.

Phone numbers and network addresses that nobody can be assigned are replaced
too, by others of their kind.  Other numbers that fail their check are ordinary
text and stay.  A null text stays
null; all other columns stay as they are.
"""

from __future__ import annotations

import datetime
import functools
import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: Whatever the pattern finds has one of these.
HINT = re.compile(r"[0-9@=]|AKIA|(?i:passw|pwd)")
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Letters of the Spanish national id, by the number modulo 23.
DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"
#: Numbers by kind, in the order in which they are tried; cards come last, since they also look like neighbouring values.
FORMS = {
    "iban": r"[A-Z]{2} \d{2} (?: \ ? [A-Z0-9]{4} ){2,7} (?: \ ? [A-Z0-9]{1,3} )?",
    "phone": r"""\+ \d{1,3} [ .-]? (?: \( \d{1,4} \) [ .-]? )? \d{2,4} (?: [ .-]? \d{2,4} ){1,4}
        | \( \d{3} \) [ ]? \d{3} - \d{4} | \d{3} (?P<dot> [.-] ) \d{3} (?P=dot) \d{4}""",
    "ip": r"\d{1,3} (?: \. \d{1,3} ){3}",
    "date": r"\d{4} - \d{2} - \d{2} | \d{1,2} (?P<sep> [/.] ) \d{1,2} (?P=sep) \d{4}",
    "ssn": r"\d{3} - \d{2} - \d{4}",
    "dni": r"\d{8} -? [A-Z]",
    "card": r"\d (?: [ -]? \d ){12,18}",
}
END = r"(?! \w | [.-] \d )"
PATTERN = re.compile(r"""
    (?P<email> [\w.+-]+ (?= @ (?:[a-zA-Z0-9-]+\.)+ [a-zA-Z]{2,} ) )
  | AKIA (?P<access> [A-Z0-9]{16} ) \b
  | (?i: passw(?:or)?d | pwd ) ["']? \s* [=:] \s* ["']? (?P<password> [^\s"']{6,} )
  | (?i: token | secret | key ) ["']? \s* (?: = \s* ["']? | : \s* ["']? (?= [\w+/=.-]* \d ) ) (?P<secret> [\w+/=.-]{12,} )
  | (?i: \b bearer ) \s+ (?= [\w+/=.~-]* \d ) (?P<bearer> [\w+/=.~-]{12,} )
  | (?<! [\w.] ) (?: """ + " | ".join(FORMS.values()) + ")" + END, re.VERBOSE)
#: Found by what stands beside them, which isn't replaced.
NAMED = ("email", "access", "password", "secret", "bearer")
ALONE = {kind: re.compile(form, re.VERBOSE) for kind, form in FORMS.items()}
ENDS = re.compile(END, re.VERBOSE)
#: How cards are printed.
PRINTED_CARD = re.compile(r"\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,4}(?:\1\d{1,3})?|\d{4}([ -])\d{6}\2\d{4,5}")
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()


class Pseudonyms:
    """Pseudonyms under one key."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def permute(self, value: int, size: int, kind: str) -> int:
        """A keyed permutation of the numbers below ``size``; ``kind`` keeps formats apart.

        The network works on an even number of bits and runs again while the result is too large.
        """
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        while True:
            left, right = value >> half, value & mask
            for k in range(ROUNDS):
                data = f"{kind}:{size}:{k}:{right}".encode()
                mixed = int.from_bytes(hashlib.blake2b(data, key=self.key, digest_size=64).digest()) & mask
                left, right = right, left ^ mixed
            value = left << half | right
            if value < size:
                return value

    def until(self, value: int, size: int, kind: str, valid) -> int:
        """The next valid number on the permutation's cycle: again a permutation, of the valid ones."""
        value = self.permute(value, size, kind)
        while not valid(value):
            value = self.permute(value, size, kind)
        return value

    def characters(self, text: str, kind: str) -> str:
        """Letters become letters and digits digits; other characters stay."""
        for at in range(0, len(text), 64):  # the network mixes up to 1,024 bits at once
            part, number, size = text[at:at + 64], 0, 1
            sets = [next((s for s in (DIGITS, LOWER, UPPER) if c in s), c) for c in part]
            for c, s in zip(part, sets, strict=True):
                number, size = number * len(s) + s.index(c), size * len(s)
            number, out = self.permute(number, size, f"{kind}{at}"), []
            for s in reversed(sets):
                number, k = divmod(number, len(s))
                out.append(s[k])
            text = text[:at] + "".join(reversed(out)) + text[at + 64:]
        return text

    def replace(self, match: re.Match, tried: int) -> tuple[int, str | None]:
        """Where the value at a match ends, and its pseudonym; without one, how far a card was looked for.

        Neighbouring values can match as one, so every kind and length is tried from the match's start.  Parts of what
        was no card (up to ``tried``) count as cards only as these are printed, since one number in ten has the right check digit.
        """
        if match.lastgroup in NAMED:
            return match.end(match.lastgroup), self.characters(match[match.lastgroup], "email" if match.lastgroup == "email" else "secret")
        text, start = match.string, match.start()
        for kind, form in ALONE.items():
            longest = form.match(text, start)
            for end in range(longest.end() if longest else 0, start + 6, -1):
                if ENDS.match(text, end) and form.fullmatch(text, start, end):
                    value = text[start:end]
                    if (kind != "card" or start >= tried or PRINTED_CARD.fullmatch(value)) and (new := getattr(self, kind)(value)):
                        return end, new
                    if kind == "card":
                        tried = max(tried, end)
        return tried, None

    def card(self, text: str) -> str | None:
        digits = re.sub(r"\D", "", text)
        if luhn(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
            return None
        n = len(digits) - 2  # the first digit, the network's, stays
        body = digits[0] + str(self.permute(int(digits[1:-1]), 10 ** n, "card" + digits[0])).zfill(n)
        return fill(text, body + luhn(body))

    def iban(self, text: str) -> str | None:
        plain = text.replace(" ", "")
        if not 15 <= len(plain) <= 34 or iban_check(plain[:2], plain[4:]) != plain[2:4]:
            return None
        body = self.characters(plain[4:], "iban" + plain[:2])
        out = iter(plain[:2] + iban_check(plain[:2], body) + body)
        return "".join(c if c == " " else next(out) for c in text)

    def phone(self, text: str) -> str | None:
        digits = re.sub(r"\D", "", text)
        if not 8 <= len(digits) <= 15:
            return None
        code = re.match(r"\+(\d{1,3})(?=[ .(-])", text)
        kept = code[1] if code else digits[:1] if text[0] == "+" else ""
        body = digits[len(kept):]
        american = len(body) == 10 and kept in ("", "1")  # assigned areas and exchanges there don't start with 0 or 1
        assigned = lambda s: not american or (s[0] > "1" and s[3] > "1")
        new = self.until(int(body), 10 ** len(body), "phone" + (kept or "1"),
                         lambda x: assigned(str(x).zfill(len(body))) == assigned(body))
        return fill(text, kept + str(new).zfill(len(body)))

    def ip(self, text: str) -> str | None:
        octets = [int(x) for x in text.split(".")]
        if max(octets) > 255:
            return None
        assigned = lambda x: 1 <= x >> 24 <= 223
        old = int.from_bytes(bytes(octets))
        new = self.until(old, 1 << 32, "ip", lambda x: assigned(x) == assigned(old))
        return ".".join(map(str, new.to_bytes(4)))

    def date(self, text: str) -> str | None:
        sep = re.search(r"\D", text)[0]
        fields = [int(x) for x in text.split(sep)]
        orders = [(0, 1, 2)] if sep == "-" else [(2, 1, 0), (2, 0, 1)]  # day first, else month first
        for order in orders:
            try:
                day = datetime.date(*(fields[k] for k in order)).toordinal()
            except ValueError:
                continue
            if not FIRST_DAY <= day <= LAST_DAY:
                return None
            # A day-first date stays readable as one, and a month-first date too.
            valid = lambda x: order != (2, 0, 1) or datetime.date.fromordinal(FIRST_DAY + x).day > 12
            new = datetime.date.fromordinal(FIRST_DAY + self.until(
                day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date", valid))
            out = dict(zip(order, (new.year, new.month, new.day), strict=True))
            return sep.join(f"{out[k]:0{4 if k == order[0] else 2}d}" for k in range(3))
        return None

    def ssn(self, text: str) -> str | None:
        valid = lambda x: 1 <= x // 10 ** 6 <= 899 and x // 10 ** 6 != 666 and x // 10 ** 4 % 100 and x % 10 ** 4
        number = int(text.replace("-", ""))
        return fill(text, str(self.until(number, 10 ** 9, "ssn", valid)).zfill(9)) if valid(number) else None

    def dni(self, text: str) -> str | None:
        if DNI_LETTERS[int(text[:8]) % 23] != text[-1]:
            return None
        new = self.permute(int(text[:8]), 10 ** 8, "dni")
        return f"{new:08d}{text[8:-1]}{DNI_LETTERS[new % 23]}"


def luhn(digits: str) -> str:
    """The check digit that follows ``digits``."""
    total = sum(int(d) if k % 2 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def iban_check(country: str, body: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in body + country + '00')) % 97:02d}"


def fill(form: str, digits: str) -> str:
    """``form`` with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in form)


@functools.lru_cache(maxsize=4)
def keyed(key: bytes) -> Pseudonyms:
    return Pseudonyms(key)


def pseudonymise_text(text: str, key: bytes) -> tuple[str, int]:
    """The text with pseudonyms, and how many values were replaced."""
    if not HINT.search(text):
        return text, 0
    names, parts, n, done, at, tried = keyed(key), [], 0, 0, 0, 0
    while match := PATTERN.search(text, at):
        start = match.start(match.lastgroup if match.lastgroup in NAMED else 0)
        end, new = names.replace(match, tried)
        if new is None:
            at, tried = start + 1, end
            continue
        parts += text[done:start], new
        n += new != text[start:end]
        done = at = end
    return "".join(parts) + text[done:], n


def pseudonymise(docs: DataFrame, key: bytes, text_col: str = "text", count_col: str = "n_replaced") -> DataFrame:
    """Replace the personal data in ``text_col`` and add ``count_col``, the number of values replaced."""

    @F.pandas_udf("text string, n int")
    def replaced(texts: pd.Series) -> pd.DataFrame:
        found = [(None, 0) if pd.isna(t) else pseudonymise_text(t, key) for t in texts]
        return pd.DataFrame({"text": pd.Series([t for t, _ in found], dtype=object), "n": [n for _, n in found]})

    others = [c for c in docs.columns if c not in (text_col, count_col)]
    out = docs.withColumn("_new", replaced(text_col))
    return out.select(*[F.col("_new.text").alias(c) if c == text_col else F.col(f"`{c}`")
                        for c in docs.columns if c == text_col or c in others], F.col("_new.n").alias(count_col))
