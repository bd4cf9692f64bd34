"""Reference data for personal names in each supported script."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

FEMALE = "female"
MALE = "male"
UNSPECIFIED = "unspecified"

# Honorifics mapped to the gender they imply.
TITLES = {
    **dict.fromkeys(
        "Mrs Ms Miss Frau Mme Madame Sra Señora Госпожа Κυρία".split(), FEMALE
    ),
    **dict.fromkeys("Mr Herr Monsieur Señor Господин Κύριος".split(), MALE),
    **dict.fromkeys("Dr Prof Доктор".split(), UNSPECIFIED),
}


@dataclass(frozen=True)
class Script:
    """A script's letters for name generation, plus common given names and suffixes by gender.

    Lists are space-separated strings. Genders without family name suffixes use the unspecified
    ones.
    """

    consonants: str
    vowels: str
    given_names: dict[str, str]
    given_endings: dict[str, str]
    family_endings: dict[str, str]


SCRIPTS = {
    "LATIN": Script(
        consonants="bcdfghklmnprstvz",
        vowels="aeiou",
        given_names={
            FEMALE: "alice anna barbara camille carmen claire elena elizabeth emily emma fatima "
            "hannah isabel jane jennifer julia laura linda lucía maria marie mary olivia patricia "
            "priya sarah sofia susan ursula zoe",
            MALE: "ahmed andrew antonio carlos charles daniel david françois george hans henry "
            "jacques james john josé joseph juan klaus luis matthew michael miguel paul peter "
            "pierre richard robert stefan thomas william",
            UNSPECIFIED: "alex casey dominique jamie jordan morgan riley robin sam taylor",
        },
        given_endings={FEMALE: "a ina ella", MALE: "o us an", UNSPECIFIED: "y en is"},
        family_endings={UNSPECIFIED: "son ton ley man ford ez er"},
    ),
    "CYRILLIC": Script(
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
        given_names={
            FEMALE: "анна дарья екатерина елена ирина мария наталья ольга светлана татьяна",
            MALE: "александр алексей андрей владимир дмитрий иван михаил николай павел сергей",
            UNSPECIFIED: "валя женя саша слава",
        },
        given_endings={FEMALE: "а ина", MALE: "ий ан", UNSPECIFIED: "я"},
        family_endings={
            FEMALE: "ова ева ина ская",
            MALE: "ов ев ин ский",
            UNSPECIFIED: "енко ук",
        },
    ),
    "GREEK": Script(
        consonants="βγδκλμνπρτφχ",
        vowels="αειο",
        given_names={
            FEMALE: "αθηνά άννα βασιλική γεωργία ειρήνη ελένη κατερίνα μαρία σοφία",
            MALE: "ανδρέας βασίλης γιάννης γιώργος δημήτρης κώστας νίκος πέτρος χρήστος",
            UNSPECIFIED: "άλεξ άρτεμις σάσα",
        },
        given_endings={FEMALE: "ία ίνα", MALE: "ος ης", UNSPECIFIED: "ις"},
        family_endings={FEMALE: "ου άκη ίδη", MALE: "ος ης ας", UNSPECIFIED: "έλ"},
    ),
}

GENDER_BY_NAME = {
    name: gender
    for script in SCRIPTS.values()
    for gender, names in script.given_names.items()
    for name in names.split()
}


def script_name(letter: str) -> str:
    """Return the first word of a letter's Unicode name, such as ``LATIN``."""
    return unicodedata.name(letter, "").partition(" ")[0]
