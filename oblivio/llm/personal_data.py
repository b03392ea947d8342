"""Find personal data in texts by expanding around short anchors.

One automaton pass finds what such data can't do without: at-signs, digits, a leading plus, ``://``
and words that announce an identifier. A parser for each kind then reads outwards from the anchor to
the exact boundaries and validates what it read. Text without anchors costs only the one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "address", "account")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = regex.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = regex.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = regex.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Words before an identifier: credentials and account numbers.
CUES = ("token", "secret", "password", "passwd", "api_key", "apikey", "api key", "access_key",
        "account", "iban", "passport", "ssn", "customer id", "user id")
# What may stand between a cue and the identifier. Without a sign only numbers and IBANs are taken.
LABEL = regex.compile(r"""["']?\s{0,3}(?:(?:number|no\.?)(?![a-z]))?\s{0,3}(?:is\s)?\s{0,3}([:=#]?)\s{0,3}["']?""", regex.I)
IDENTIFIER = regex.compile(r"[A-Za-z0-9][A-Za-z0-9_+/.-]{4,}[A-Za-z0-9=]")
NUMBER = regex.compile(r"[A-Z]{0,3}[0-9]{6,}+(?![A-Za-z0-9_]|[.,/-][0-9])")
GROUPED = regex.compile(r"[0-9]{2,4}(?:[\x20-][0-9]{2,4}(?![A-Za-z0-9_]))+")
IBAN = regex.compile(r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
# A web address names a person if it carries a login or a home page.
OWNED = regex.compile(r"://(?:[^\s/?#@:]++(?::[^\s/?#@]*+)?@[A-Za-z0-9.-]++|[A-Za-z0-9.:-]++(?:/(?!~)[^\s/?#<>\"']*+)*+/~[A-Za-z0-9._-]++)[^\s<>\"']*+")

Span = tuple[str, int, int]


def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    for sign, kind in (("@", "email"), ("+", "phone"), ("://", "address")):
        found.add_word(sign, (kind, len(sign)))
    for cue in CUES:
        found.add_word(cue, ("account", len(cue)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def lowered(text: str) -> str:
    """``text`` in lower case and of the same length: letters that would become two stay."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def iban_end(text: str, at: int) -> int | None:
    """Where the IBAN at ``at`` ends, in one piece or in groups of four; None if no check digits fit."""
    m = IBAN.match(text, at)
    while m:
        letters = m[0].replace(" ", "")
        if 15 <= len(letters) <= 34 and int("".join(str(int(c, 36)) for c in letters[4:] + letters[:4])) % 97 == 1:
            return m.end()
        # The last group may be the next word.
        cut = text.rfind(" ", at, m.end())
        m = IBAN.match(text, at, cut) if cut > at else None
    return None


def identifier(text: str, at: int) -> tuple[int, int] | None:
    """Where the account number or credential stands whose cue ends at ``at``."""
    label = LABEL.match(text, at)
    start = label.end()
    if end := iban_end(text, start) if start > at else None:
        return start, end
    if start == at:
        return None
    grouped, m = GROUPED.match(text, start), (IDENTIFIER if label[1] else NUMBER).match(text, start)
    if grouped and sum(c.isdigit() for c in grouped[0]) >= 8 and (label[1] or "-" not in grouped[0]):
        return start, max(grouped.end(), m.end() if m else 0)
    return m.span() if m and any("0" <= c <= "9" for c in m[0]) else None


def spans(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    """``(kind, start, end)`` in code points, by kind and start; those of a kind don't overlap."""
    found: list[Span] = []
    # Where the last candidate of each kind ended, valid or not: the next begins there or later.
    ends = dict.fromkeys(KINDS, 0)

    def keep(kind: str, start: int, end: int, valid: bool) -> None:
        ends[kind] = end
        if valid:
            found.append((kind, start, end))

    for last, (kind, length) in automaton.iter(lowered(text)):
        at = last - length + 1
        if kind == "digit":
            if at >= ends["card"] and (m := CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                keep("card", at, m.end(), 13 <= len(digits) <= 19 and luhn(digits))
            if at >= ends["ip"] and not (at and text[at - 1] in "0123456789") and (m := IP.match(text, at)):
                parts = (p.lstrip("0") for p in m.groups())
                keep("ip", at, m.end(), all(len(p) < 4 and int(p or 0) <= 255 for p in parts))
        elif at < ends[kind]:
            continue
        elif kind == "email":
            start = at
            while start > ends["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                keep("email", start, m.end(), True)
        elif kind == "phone":
            if m := PHONE.match(text, at):
                keep("phone", at, m.end(), 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15)
        elif kind == "address":
            start = at
            while start > ends["address"] and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            if start < at and (m := OWNED.match(text, at)):
                keep("address", start, m.end(), True)
        elif not (at and text[at - 1].isalnum()) and (place := identifier(text, last + 1)):
            keep("account", *place, True)
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType())]))


@F.pandas_udf(SPANS)
def _spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    automaton = anchors()
    for batch in texts:
        yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in spans(t or "", automaton)]
                         for t in batch], dtype=object)


def find_personal_data(docs: DataFrame, text: str = "text", name: str = "personal_data") -> DataFrame:
    """``docs`` with the spans of personal data in each whole text, by kind and start.

    Emails, IP addresses, card numbers (with a right check digit) and phone numbers are found
    wherever they stand; web addresses if they carry a person's login or home page; accounts and
    credentials after a word that announces them. NULL and empty texts have no spans.
    """
    return docs.withColumn(name, _spans(text))


def span_list(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
