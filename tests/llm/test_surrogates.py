"""PII surrogate tests. All names, addresses and numbers here are synthetic."""

import re

import pytest

from tests.llm.texts import EDGE_CASE_ROWS, to_multiset
from wardhouse.errors import InvalidInputError
from wardhouse.llm import queries
from wardhouse.llm.privacy.entities import find_entities
from wardhouse.llm.privacy.generation import match_mention_format, generate_surrogate
from wardhouse.llm.privacy.names import GENDER_BY_NAME, SCRIPTS, script_name
from wardhouse.llm.privacy.surrogates import replace_personal_data

PII_SAMPLES = {
    "Jo.Bloggs77@mail3.example.com": "email",
    "почта@пример.рф": "email",
    "(337) 555-0149": "phone",
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "192.0.2.17": "ip_address",
    "078-05-1120": "ssn",
}


def shape(text):
    return [
        (
            (script_name(char), char.isupper())
            if char.isalpha()
            else char.isdigit() or char
        )
        for char in text
    ]


def fails_luhn_check(candidate):
    """Return whether the candidate is all digits and has an invalid Luhn checksum."""
    if not candidate.isdigit():
        return False
    doubled = "".join(str(2 * int(digit)) for digit in candidate[-2::-2])
    return sum(map(int, doubled + candidate[::-2])) % 10 != 0


def extract_surrogates(row):
    return [row.text[span.start : span.end] for span in row.replacements]


@pytest.mark.parametrize(("mention", "kind"), PII_SAMPLES.items())
def test_surrogate_preserves_format_and_is_valid(mention, kind):
    (entity,) = find_entities(f"see {mention}.")
    assert entity[:3] == (4, 4 + len(mention), kind)
    for attempt in range(5):
        surrogate = match_mention_format(
            mention, kind, generate_surrogate(b"k", kind, entity.value, attempt)
        )
        assert surrogate != mention and shape(surrogate) == shape(mention)
        assert [detected.kind for detected in find_entities(surrogate)] == [kind]


@pytest.mark.parametrize("name", ["maria", "john", "ольга", "иван", "ελένη", "νίκος"])
def test_given_name_surrogates_preserve_gender_and_script(name):
    gender = GENDER_BY_NAME[name]
    script = script_name(name[0])
    dictionary_name, synthetic_name = (
        generate_surrogate(b"k", f"{gender}_name", name, n) for n in (0, 20)
    )
    assert GENDER_BY_NAME[dictionary_name] == gender
    assert synthetic_name.endswith(tuple(SCRIPTS[script].given_endings[gender].split()))
    assert set(map(script_name, dictionary_name + synthetic_name)) == {script}


def test_ignores_text_that_only_resembles_pii():
    text = "Version 1.2.3.4.5 of 2019, 4111111111111112, 999.1.1.1, a@b. Peter. The Mary Mary rose."
    assert find_entities(text) == []


def test_surrogates_are_consistent_across_formats_and_documents(corpus):
    rows = [
        (
            1,
            "Mrs. Zelda Quux called +1 (337) 555-0149. QUUX is Jo@Example.com; ask Zelda.",
        ),
        (2, "Dr. Quux: 337-555-0149, jo@example.com. Ольга Петрова и Иван Петров."),
    ]
    doc1, doc2 = sorted(replace_personal_data(corpus(rows), "key").collect())
    given, family, phone, family_upper, email, given_repeated = extract_surrogates(doc1)
    expected = f"Mrs. {given} {family} called +1 {phone}. {family_upper} is {email}; ask {given}."
    assert doc1.text == expected
    assert (family_upper, given_repeated) == (family.upper(), given)
    assert GENDER_BY_NAME[given.lower()] == "female"
    assert extract_surrogates(doc2)[:3] == [
        family,
        "-".join(re.findall(r"\d+", phone)),
        email.lower(),
    ]
    assert (
        extract_surrogates(doc2)[4][-1] in "ая"
        and extract_surrogates(doc2)[6][-1] not in "ая"
    )
    assert sorted(replace_personal_data(corpus(rows, 1), "key").collect()) == [
        doc1,
        doc2,
    ]
    assert (
        min(replace_personal_data(corpus(rows), "other key").collect()).text
        != doc1.text
    )


def test_surrogates_do_not_collide_in_dense_value_space(corpus):
    originals = [f"1.{n // 81 + 1}.{n // 9 % 9 + 1}.{n % 9 + 1}" for n in range(700)]
    originals += [
        f"{name.title()} Quux" for name in SCRIPTS["LATIN"].given_names["male"].split()
    ]
    rows = replace_personal_data(
        corpus(list(enumerate(originals)) * 2), "key"
    ).collect()
    pairs = {
        (originals[row.doc_id].split()[0], extract_surrogates(row)[0]) for row in rows
    }
    original_values, surrogate_values = map(set, zip(*pairs))
    assert len(pairs) == len(original_values) == len(surrogate_values) == len(originals)
    assert not original_values & surrogate_values


def test_edge_case_rows_without_entities_are_unchanged(corpus):
    rows = replace_personal_data(corpus(EDGE_CASE_ROWS), "key").collect()
    assert to_multiset(rows) == to_multiset((*row, ()) for row in EDGE_CASE_ROWS)
    assert replace_personal_data(corpus([]), "key").collect() == []
    with pytest.raises(InvalidInputError):
        replace_personal_data(corpus([]), "")


def test_query_changes_only_documents_with_pii(spark, sample_dir, sample_rows):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b(?:\d+\.){3}\d+"
    )
    texts = {
        row.doc_id: row.text
        for row in queries.pii_surrogates(spark, sample_dir).collect()
    }
    for doc_id, text in sample_rows:
        originals = [
            match for match in pii_pattern.findall(text) if not fails_luhn_check(match)
        ]
        assert (texts[doc_id] != text) == bool(originals)
        assert not any(original in texts[doc_id] for original in originals)
