"""Detect personal data (PII) in text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from wardhouse.llm.privacy.names import GENDER_BY_NAME, TITLES

# Upper- and lowercase letters in the Latin, Greek and Cyrillic Unicode blocks.
_UPPER = "".join(filter(str.isupper, map(chr, range(0x530))))
_LOWER = "".join(filter(str.islower, map(chr, range(0x530))))
_NAME = rf"(?:[{_UPPER}]['’])?[{_UPPER}][{_LOWER}]+(?:-?[{_UPPER}][{_LOWER}]+)?(?!\w)"

_NAME_PREFIX = re.compile(rf"([{_UPPER}][{_LOWER}]+)(\.?) (?=[{_UPPER}])")
_ONE_OR_TWO_NAMES = re.compile(
    rf"(?:[{_UPPER}]\. )?({_NAME})(?: (?:[{_UPPER}]\. )?({_NAME}))?"
)
_CAPITALISED = re.compile(rf"(?<!\w)(?:{_NAME}|[{_UPPER}]{{2,}}(?!\w))")
_EMAIL = re.compile(r"(?<![\w.%+-])[.%+-]*(\w[\w.%+-]*@(?:[\w-]+\.)+[^\W\d_]{2,})")
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_NUMBER = re.compile(
    rf"""(?<!\w)(?<!\d\.)(?:
      (?P<iban> [A-Z]{{2}}\d\d (?:\ ?[A-Z0-9]{{4}}){{3,7}} (?:\ ?\d{{1,3}})? )
    | (?P<card> \d{{13,19}} | \d{{4}}(?:[ -]\d{{4}}){{3}} | \d{{4}}[ -]\d{{6}}[ -]\d{{5}} )
    | (?P<ip_address> {_OCTET}(?:\.{_OCTET}){{3}} )
    | (?P<ssn> \d{{3}}-\d\d-\d{{4}} )
    | (?:\+1[ .-]?)? (?P<phone> (?:\(\d{{3}}\)\ ?|\d{{3}}[ .-]) \d{{3}}[ .-]\d{{4}} )
    | \+(?:[17]|\d{{3}}(?=[ .-])|\d\d)[ .-]? (?P<dialled> \d(?:[ .-]?\d){{6,11}} )
    )(?!\w|\.\d)""",
    re.VERBOSE | re.ASCII,
)


class Entity(NamedTuple):
    """An entity mention spanning ``[start, end)``, with a ``value`` normalised across formats."""

    start: int
    end: int
    kind: str
    value: str


def find_entities(text: str) -> list[Entity]:
    """Return PII mentions in text order. On overlap, keep the earliest, then the longest.

    Kinds are ``email``, ``phone`` (without the country code), ``card`` and ``iban`` (with valid
    check digits), ``ip_address``, ``ssn``, ``family_name``, and ``<gender>_name`` for given names.
    """
    entities = []
    candidates = [
        *_find_emails(text),
        *_find_numeric_entities(text),
        *_find_names(text),
    ]
    for entity in sorted(candidates, key=lambda entity: (entity.start, -entity.end)):
        if not entities or entity.start >= entities[-1].end:
            entities.append(entity)
    return entities


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(product, 10)) for product in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _find_emails(text: str) -> Iterator[Entity]:
    if "@" in text:
        for match in _EMAIL.finditer(text):
            yield Entity(*match.span(1), "email", match[1].lower())


def _find_numeric_entities(text: str) -> Iterator[Entity]:
    if not any(digit in text for digit in "0123456789"):
        return
    for match in _NUMBER.finditer(text):
        kind = match.lastgroup
        value = (
            match[kind]
            if kind == "ip_address"
            else "".join(filter(str.isalnum, match[kind]))
        )
        if kind == "card" and luhn_remainder(value) != 0:
            continue
        if kind == "iban" and iban_remainder(value) != 1:
            continue
        yield Entity(*match.span(kind), "phone" if kind == "dialled" else kind, value)


def _find_names(text: str) -> Iterator[Entity]:
    """Yield all mentions of names introduced at least once by a title or a known given name."""
    kind_by_name: dict[str, str] = {}
    for prefix_match in _NAME_PREFIX.finditer(text):
        prefix = prefix_match[1]
        is_title = prefix_match[1] in TITLES
        if not (is_title or prefix.lower() in GENDER_BY_NAME and not prefix_match[2]):
            continue
        name_match = _ONE_OR_TWO_NAMES.match(text, prefix_match.end())
        if not name_match or name_match[1] in (prefix, *TITLES):
            continue
        names = [name.lower() for name in name_match.groups() if name]
        if not is_title:
            names = [prefix.lower(), *names[: 1 + (names[0] in GENDER_BY_NAME)]]
        for given_name in names[:-1]:
            kind_by_name.setdefault(
                given_name, f"{GENDER_BY_NAME.get(given_name) or TITLES[prefix]}_name"
            )
        kind_by_name.setdefault(names[-1], "family_name")
    if kind_by_name:
        for match in _CAPITALISED.finditer(text):
            if (name := match[0].lower()) in kind_by_name:
                yield Entity(*match.span(), kind_by_name[name], name)
