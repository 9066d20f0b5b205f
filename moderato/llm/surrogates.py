"""Replace personal data by surrogates of the same kind.

A surrogate comes from a keyed permutation of all values that look alike: the
same characters stay where they are, digits become digits and letters become
letters of the same script, case and sound. A permutation never gives two
values one surrogate, and the same value gets the same one in every document,
so entities stay distinct and references to them stay together without any
table of entities. It also never leaves a value as it was.

Persons are found by a title (``Dr. Maria Schmidt``) or by a given name of
``GIVEN_NAMES`` before a family name. Each part of a name has one surrogate
wherever it stands, and is replaced in the whole document once it was found
there, so ``Schmidt`` alone still means the same person. Names that appear with
neither a title nor a listed given name stay, as do names written in small or
all in capital letters; capitalised words right after a titled name count as
part of it.
"""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import math
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters and digits that may replace each other.
ALPHABETS = (
    "0123456789",
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    "AEIOUY",
    "BCDFGHJKLMNPQRSTVWXZ",
    "аеиоуыэюя",
    "бвгджзйклмнпрстфхцчшщ",
    "АЕИОУЫЭЮЯ",
    "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ",
)
_GROUP = {c: a for a in ALPHABETS for c in a}

#: Given names by script and gender; a name is replaced by another of its list.
GIVEN_NAMES = (
    "Anna Clara Elena Emma Julia Laura Maria Marie Sofia Sarah Lucía Hélène".split(),
    "Carlos David James John Karl Louis Michael Paul Peter Thomas José René".split(),
    "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    "Алексей Андрей Дмитрий Иван Михаил Николай Павел Сергей".split(),
)
_NAMES = {n: own for own in GIVEN_NAMES for n in own}

_WORD = r"(?:[A-Z]['’])?[A-ZÀ-ÖØ-ÞА-Я][^\W\d_]+"
_CAPITAL = rf"{_WORD}(?:-{_WORD})*"
_INITIAL = r"[A-ZÀ-ÖØ-ÞА-Я]\."
_PARTICLE = r"(?:von|van|zu|de|der|den|del|la|di|da|du)\s"
_GIVEN = rf"(?:{'|'.join(_NAMES)})\b"
_TITLE = r"(?:Mrs?|Ms|Dr|Herrn?|Frau|Mme|Sra?|Señora?)\b\.?\s"
ENTITY = re.compile(
    # a run of signs that can stand in an address is tried once, from its start
    r"(?<![\w.+-])(?:(?![A-Za-z0-9])[\w.+-])*+(?P<email>[A-Za-z0-9][\w.+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"
    r"|(?<![\w.])(?P<ip>(?:\d{1,3}\.){3}\d{1,3})(?![\w]|\.\d)"
    r"|(?<![\w.])(?P<card>\d{4}(?:[ -]?\d{4}){3})(?!\w)"
    r"|(?<![\w.])(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}|\(\d{3}\)[ ]?\d{3}[ .-]\d{4}|\d{3}-\d{3}-\d{4})(?!\w)"
    rf"|\b(?P<name>{_GIVEN}(?:\s(?:{_GIVEN}|{_INITIAL}))*\s(?:{_PARTICLE})*{_CAPITAL})"
    rf"|\b(?:{_TITLE})+(?P<surname>(?:(?:{_GIVEN}|{_INITIAL})\s|{_CAPITAL}[^\S\n]){{0,3}}(?:{_PARTICLE})*{_CAPITAL})",
)
_MENTION = re.compile(rf"\b{_WORD}")


def name_parts(name: str) -> list[tuple[str, str]]:
    """The parts of a person's name with their kind, ``given`` or ``surname``; white space and particles have none."""
    parts = re.split(r"(\s+)", name)
    last = len(parts) - 1
    return [(p, "surname" if i == last else "given" if p[0].isupper() else "") for i, p in enumerate(parts)]


def _shuffle(value: int, size: int, key: bytes, back: bool) -> int:
    """A keyed permutation of 0..size-1 (a Feistel network over digit halves), or its inverse."""
    half = math.isqrt(size - 1) + 1
    rounds = range(6)
    while True:  # values that leave the range go round again until they are back in it
        left, right = divmod(value, half)
        for r in reversed(rounds) if back else rounds:
            fed = left if back else right
            mac = hmac.digest(key, b"%d:%d:%d" % (r, size, fed), "sha256")
            mixed = int.from_bytes(mac[:16], "little")
            left, right = ((right - mixed) % half, left) if back else (right, (left + mixed) % half)
        value = left * half + right
        if value < size:
            return value


def _next(value: int, size: int, key: bytes) -> int:
    """The successor of ``value`` on one keyed cycle through 0..size-1."""
    return _shuffle((_shuffle(value, size, key, back=True) + 1) % size, size, key, back=False)


def permute(text: str, key: bytes, alike: Callable[[str], bool] = lambda _: True) -> str:
    """Another text of the same pattern for which ``alike`` holds, one to one and never ``text`` itself if there is one."""
    groups = [_GROUP.get(c) for c in text]
    size, value = 1, 0
    for c, g in zip(text, groups, strict=True):
        if g:
            size, value = size * len(g), value * len(g) + g.index(c)
    if size == 1:
        return text
    while True:
        value = left = _next(value, size, key)
        out = []
        for c, g in zip(reversed(text), reversed(groups), strict=True):
            if g:
                left, at = divmod(left, len(g))
            out.append(g[at] if g else c)
        found = "".join(reversed(out))
        if found == text or alike(found):
            return found


def _checksum(number: str) -> bool:
    """Whether the digits pass the check that payment cards carry."""
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


def _address(text: str, key: bytes) -> str:
    """Another public address for a public one; in any other network only the last two numbers change."""
    try:
        value = int(ipaddress.IPv4Address(text))
    except ValueError:  # a version number, or the like
        return permute(text, key)
    if not ipaddress.IPv4Address(value).is_global:
        return str(ipaddress.IPv4Address(value >> 16 << 16 | _next(value & 0xFFFF, 1 << 16, key)))
    while True:
        value = _next(value, 1 << 32, key)
        if ipaddress.IPv4Address(value).is_global:
            return str(ipaddress.IPv4Address(value))


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The replacement of one entity."""
    own = hashlib.sha256(key + kind.encode()).digest()
    if kind == "email":
        user, _, host = value.partition("@")
        name, dot, rest = host.partition(".")
        return f"{permute(user, own + host.lower().encode())}@{name}{dot}{rest}"
    if kind == "card":
        valid = _checksum(value)
        return value[0] + permute(value[1:], own, lambda x: _checksum(value[0] + x) == valid)
    if kind == "ip":
        return _address(value, own)
    if kind == "phone":  # the country code stays
        code = re.match(r"\+\d{1,3}(?=[ .(-])|", value).group()
        return code + permute(value[len(code) :], own)
    if kind == "name":
        return "".join(surrogate(k, p, key) if k else p for p, k in name_parts(value))
    if kind in ("given", "surname") and "-" in value:
        return "-".join(surrogate(kind, p, key) for p in value.split("-"))
    if kind == "given" and value in _NAMES:
        names = sorted(_NAMES[value], key=lambda n: hmac.digest(own, n.encode(), "sha256"))
        return names[(names.index(value) + 1) % len(names)]
    if kind == "given":
        return permute(value, own, lambda x: x not in _NAMES)
    return permute(value, own)


def entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all personal data in order; parts of a name found anywhere count wherever they stand."""
    found = []
    known: dict[str, str] = {}
    for m in ENTITY.finditer(text):
        kind = m.lastgroup or ""
        if kind in ("name", "surname"):
            parts = [(piece, k) for p, k in name_parts(m[kind]) if k for piece in p.split("-")]
            known.update((p, k) for p, k in parts if p[-1] != "." and known.get(p) != "surname")
            kind = "name" if re.search(r"\s", m[kind]) else "surname"
        found.append((*m.span(m.lastgroup), kind))
    if not known:
        return found
    out, at = [], 0
    for start, end, kind in [*found, (len(text), len(text), "")]:
        for m in _MENTION.finditer(text, at, start):
            word = m.group()
            if word not in known:
                word = word.removesuffix("s")  # the genitive
            if word in known:
                out.append((m.start(), m.start() + len(word), known[word]))
        out.append((start, end, kind))
        at = end
    return out[:-1]


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """``doc_id``, ``text`` with surrogates, and ``entities`` (kind, start and end in the new text).

    Each whole text is read once. Every input row gives one output row; a null
    text stays null, and a text without personal data stays as it is. Where two
    entities of a document would get one surrogate, the later one is drawn again.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    secret = key.encode()

    def replace(text: str | None) -> tuple[str | None, list[dict]]:
        if not text:
            return text, []
        out, found, at, size = [], [], 0, 0
        made: dict[tuple[str, str], str] = {}
        taken: set[tuple[str, str]] = set()
        for start, end, group in entities(text):
            own = group, text[start:end]
            if own not in made:
                new = surrogate(*own, secret)
                draws = 0
                while (group, new) in taken:
                    draws += 1
                    new = surrogate(*own, secret + b"#%d" % draws)
                made[own] = new
                taken.add((group, new))
            out += [text[at:start], made[own]]
            size += start - at
            found.append({"kind": group, "start": size, "end": size + len(made[own])})
            size += len(made[own])
            at = end
        return "".join([*out, text[at:]]), found

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            rows = pd.DataFrame([replace(t) for t in frame["text"]], columns=["text", "entities"])
            rows.insert(0, "doc_id", frame["doc_id"].to_numpy())
            yield rows

    return documents.select("doc_id", F.col("text")).mapInPandas(
        run, f"doc_id {kind}, text string, entities array<struct<kind: string, start: int, end: int>>"
    )
