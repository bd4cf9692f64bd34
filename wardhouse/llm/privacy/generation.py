"""Generate keyed surrogates that preserve the original value's kind, gender, script and format."""

from __future__ import annotations

import hmac
import string
from collections.abc import Sequence
from functools import cache
from typing import TypeVar

from wardhouse.llm.privacy.entities import iban_remainder, luhn_remainder
from wardhouse.llm.privacy.names import SCRIPTS, UNSPECIFIED, script_name

Option = TypeVar("Option")

# Early attempts sample given names from the name lists. Later attempts generate synthetic names,
# and eventually lengthen names and email addresses to avoid exhausting a format's value space.
_NAME_LIST_ATTEMPTS = 3
_ATTEMPTS_PER_LENGTH = 6


class _KeyedRandom:
    """An HMAC-based pseudorandom generator whose output is reproducible only with the key."""

    def __init__(self, key: bytes, *seed_parts: object):
        self.key = key
        self._seed = hmac.digest(
            key, "\n".join(map(str, seed_parts)).encode(), "sha256"
        )
        self._count = 0

    def pick(self, options: Sequence[Option]) -> Option:
        self._count += 1
        digest = hmac.digest(self._seed, str(self._count).encode(), "sha256")
        return options[int.from_bytes(digest, "big") % len(options)]

    def like(self, text: str) -> str:
        """Randomise each letter and digit within its character class, preserving punctuation."""
        return "".join(self.pick(_get_character_class(char)) for char in text)


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Return an entity's candidate surrogate for an attempt, normalised like ``Entity.value``."""
    rng = _KeyedRandom(key, kind, value, attempt)
    if kind.endswith("_name"):
        return _name(rng, kind.removesuffix("_name"), value, attempt)
    return _GENERATORS[kind](rng, value, attempt // _ATTEMPTS_PER_LENGTH)


def match_mention_format(mention: str, kind: str, surrogate: str) -> str:
    """Format a surrogate with the case and separators of the mention it replaces."""
    if kind.endswith("_name"):
        return surrogate.upper() if mention.isupper() else surrogate.title()
    if kind == "email":
        char_pairs = zip(surrogate, mention.ljust(len(surrogate), mention[-1]))
        return "".join(new.upper() if old.isupper() else new for new, old in char_pairs)
    if kind == "ip_address":
        return surrogate
    surrogate_chars = iter(surrogate)
    return "".join(next(surrogate_chars) if old.isalnum() else old for old in mention)


@cache
def _get_character_class(char: str) -> str:
    if char in string.ascii_uppercase:
        return string.ascii_uppercase
    if not char.isalpha():
        return string.digits if char.isalnum() else char
    if script := SCRIPTS.get(script_name(char)):
        return script.vowels if char in script.vowels else script.consonants
    block = map(chr, range(ord(char) & ~0x7F, (ord(char) | 0x7F) + 1))
    letters = (c for c in block if c.isalpha() and c.isupper() == char.isupper())
    return "".join(c for c in letters if script_name(c) == script_name(char))


def _name(rng: _KeyedRandom, name_type: str, name: str, attempt: int) -> str:
    """Generate a surrogate name. ``name_type`` is ``family`` or the gender of a given name."""
    if "-" in name:
        return "-".join(
            _name(rng, name_type, part, attempt) for part in name.split("-")
        )
    script = SCRIPTS.get(script_name(name[0]), SCRIPTS["LATIN"])
    if name_type == "family":
        suffix_groups = script.family_endings.values()
        matching_groups = (
            suffixes
            for suffixes in suffix_groups
            if name.endswith(tuple(suffixes.split()))
        )
        suffixes = next(matching_groups, script.family_endings[UNSPECIFIED])
    elif attempt < _NAME_LIST_ATTEMPTS:
        return rng.pick(script.given_names[name_type].split())
    else:
        suffixes = script.given_endings[name_type]
    syllable_count = 1 + (name_type == "family") + attempt // _ATTEMPTS_PER_LENGTH
    stem = map(
        rng.pick,
        [script.consonants, script.vowels] * syllable_count + [script.consonants],
    )
    return "".join(stem) + rng.pick(suffixes.split())


def _generate_email(rng: _KeyedRandom, address: str, expansion_level: int) -> str:
    """Generate an email address, mapping each domain consistently and preserving its TLD."""
    local_part, domain = address.split("@")
    host, tld = domain.rsplit(".", 1)
    new_host = _KeyedRandom(rng.key, "domain", domain).like(host)
    return f"{rng.like(local_part + '00' * expansion_level)}@{new_host}.{tld}"


def _generate_phone(rng: _KeyedRandom, digits: str, expansion_level: int) -> str:
    """Generate a phone number whose area code and exchange do not start with 0 or 1.

    The restriction is lifted after repeated collisions to expand the value space.
    """
    return "".join(
        rng.pick(
            string.digits[2:]
            if index in (0, 3) and not expansion_level
            else string.digits
        )
        for index in range(len(digits))
    )


def _generate_card(rng: _KeyedRandom, digits: str, expansion_level: int) -> str:
    """Generate a Luhn-valid card number, preserving the card network prefix."""
    prefix_length = 1 if expansion_level or digits[0] == "4" else 2
    payload = digits[:prefix_length] + rng.like(digits[prefix_length:-1])
    return f"{payload}{-luhn_remainder(payload + '0') % 10}"


def _generate_iban(rng: _KeyedRandom, iban: str, expansion_level: int) -> str:
    country, bban = iban[:2], rng.like(iban[4:])
    return f"{country}{98 - iban_remainder(f'{country}00{bban}'):02}{bban}"


def _generate_ip_address(rng: _KeyedRandom, address: str, expansion_level: int) -> str:
    range_by_width = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
    octet_ranges = (
        range(256) if expansion_level else range_by_width[len(octet)]
        for octet in address.split(".")
    )
    return ".".join(str(rng.pick(options)) for options in octet_ranges)


def _generate_ssn(rng: _KeyedRandom, digits: str, expansion_level: int) -> str:
    area, group, serial = (rng.pick(range(1, end)) for end in (666, 100, 10_000))
    return rng.like(digits) if expansion_level else f"{area:03}{group:02}{serial:04}"


_GENERATORS = {
    "email": _generate_email,
    "phone": _generate_phone,
    "card": _generate_card,
    "iban": _generate_iban,
    "ip_address": _generate_ip_address,
    "ssn": _generate_ssn,
}
