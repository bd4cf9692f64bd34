"""Test queries against hand-calculated results, using synthetic rows split across files."""

import math

import pytest

from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.tables import write_rows
from wardhouse.operators.relational import create_literal_df
from wardhouse.operators.suggestions import suggest_concepts
from wardhouse.queries import quality, studies, vocabulary


@pytest.fixture
def folder_of(tmp_path):
    """Return a function that writes each table's rows round-robin to three Parquet files."""

    def write(**tables):
        for table, rows in tables.items():
            for part in range(3):
                write_rows(
                    tmp_path / f"{table}.parquet" / f"{part}.parquet",
                    table,
                    rows[part::3],
                )
        return str(tmp_path)

    return write


def make_measurement(code, value, patient="p", date=None):
    return {
        "patient": patient,
        "type": "numeric",
        "code": code,
        "value": str(value),
        "date": date,
    }


def diabetes(patient, start="2020-01-01"):
    return {"patient": patient, "code": "d", "description": "Diabetes", "start": start}


def test_outliers_ignore_constant_series_and_flag_extreme_value(
    spark, folder_of, tmp_path
):
    varied_rows = [make_measurement("varied", 10)] * 24 + [
        make_measurement("varied", 35)
    ]
    data_dir = folder_of(raw_patients=[{"id": "p"}], raw_observations=varied_rows)
    for size in (107, 211, 149, 303):
        constant_rows = [
            make_measurement(f"c{n}", n / 10)
            for n in range(1, 401)
            for _ in range(size)
        ]
        path = tmp_path / f"raw_observations.parquet/{size}.parquet"
        write_rows(path, "raw_observations", constant_rows)
    # The "varied" series has a mean of 11 and a standard deviation of 5.
    outliers_df = quality.measurement_outliers(spark, data_dir)
    actual = to_sorted_tuples(outliers_df, "code", "value_as_number", "z_score")
    assert_same_rows(actual, [("varied", 35.0, 4.8)])


def test_incidence_counts_days_at_risk_until_onset(spark, folder_of):
    data_dir = folder_of(
        raw_patients=[{"id": patient} for patient in "abc"],
        raw_encounters=[
            {
                "id": patient,
                "patient": patient,
                "start": "2020-12-22",
                "stop": "2021-01-20",
            }
            for patient in "abc"
        ],
        raw_conditions=[
            diabetes("a", "2021-01-15"),
            diabetes("a", "2021-01-05"),
            diabetes("b", "2019-01-01"),
        ],
    )
    # Days at risk in 2021: 5 for patient a, 0 for b and 20 for c.
    incidence_df = studies.condition_incidence(spark, data_dir)
    assert_same_rows(incidence_df.collect(), [("d", 2021, 1, 25, 14610.0)])


def test_survival_drops_only_at_deaths_and_accounts_for_censoring(spark, folder_of):
    death_dates = {
        "a": "2020-01-11",
        "b": None,
        "c": "2020-01-31",
        "d": None,
        "e": "2019-01-01",
    }
    last_visit_dates = {"b": "2020-01-21", "d": "2020-03-01"}
    data_dir = folder_of(
        raw_patients=[
            {"id": p, "gender": "F", "deathdate": day} for p, day in death_dates.items()
        ],
        raw_encounters=[
            {"id": p, "patient": p, "start": day} for p, day in last_visit_dates.items()
        ],
        raw_conditions=list(map(diabetes, death_dates)),
    )
    expected = [("female", 10, 4, 1, 3 / 4), ("female", 30, 2, 1, 3 / 8)]
    assert_same_rows(studies.cohort_survival(spark, data_dir).collect(), expected)


def test_each_inclusion_rule_excludes_patient_just_outside_its_boundary(
    spark, folder_of
):
    patients = ["healthy", "young", "new", "untreated", "controlled", "included"]

    def select_value(patient, excluded_patient, passing_value, failing_value):
        return failing_value if patient == excluded_patient else passing_value

    data_dir = folder_of(
        raw_patients=[
            {"id": p, "birthdate": select_value(p, "young", "2002-12-31", "2003-01-01")}
            for p in patients
        ],
        raw_conditions=list(map(diabetes, patients[1:])),
        raw_encounters=[
            {
                "id": p,
                "patient": p,
                "start": select_value(p, "new", "2019-01-01", "2019-01-02"),
            }
            for p in patients
        ],
        raw_medications=[
            {
                "patient": p,
                "start": select_value(p, "untreated", "2020-03-31", "2020-04-01"),
            }
            for p in patients
        ],
        raw_observations=[
            make_measurement(
                "700105-4", select_value(p, "controlled", 6.5, 6.4), p, "2020-12-31"
            )
            for p in patients
        ],
    )
    expected = [(1, 6, 0), (2, 5, 1), (3, 4, 1), (4, 3, 1), (5, 2, 1), (6, 1, 1)]
    assert to_sorted_tuples(studies.cohort_attrition(spark, data_dir)) == expected


def test_concept_map_audit_reports_first_matching_status(spark, folder_of):
    targets_by_code = {
        "a": [0, None],
        "b": [2, 1],
        "c": [9],
        "d": [2],
        "e": [3],
        "f": [1, 1, 0],
    }
    data_dir = folder_of(
        source_to_concept_map=[
            {
                "source_vocabulary_id": "V",
                "source_code": code,
                "target_concept_id": target_id,
            }
            for code, target_ids in targets_by_code.items()
            for target_id in target_ids
        ],
        concept=[
            {"concept_id": 1, "standard_concept": "S"},
            {"concept_id": 2, "invalid_reason": "U"},
            {"concept_id": 3, "standard_concept": "C"},
        ],
    )
    assert [
        row[1:]
        for row in to_sorted_tuples(vocabulary.concept_map_audit(spark, data_dir))
    ] == [
        ("a", 2, 0, None, "no_target"),
        ("b", 2, 2, 1, "conflict"),
        ("c", 1, 1, 9, "unknown_concept"),
        ("d", 1, 1, 2, "retired_concept"),
        ("e", 1, 1, 3, "not_standard"),
        ("f", 3, 1, 1, "ok"),
    ]


def test_suggestions_learn_synonyms_from_mappings_without_shared_words(spark):
    label_concept_pairs = [
        ("kidney pain", "renal ache"),
        ("kidney stone", "renal calculus"),
        ("kidney lump", "renal tumour"),
        ("kidney", "renal"),
    ]
    labels_df = create_literal_df(
        spark,
        [
            ("raw_conditions", f"c{n}", label)
            for n, (label, _) in enumerate(label_concept_pairs, 1)
        ],
        "source_table string, code string, description string",
    )
    concepts_df = create_literal_df(
        spark,
        [
            (n, name, "Condition", "Entry", "S", None)
            for n, (_, name) in enumerate(label_concept_pairs, 1)
        ],
        "concept_id long, concept_name string, domain_id string, concept_class_id string, "
        "standard_concept string, invalid_reason string",
    )
    reviewed_mappings_df = create_literal_df(
        spark,
        [(f"c{n}", "ICD10_FR", n, None) for n in (1, 2, 3)],
        "source_code string, source_vocabulary_id string, target_concept_id long, "
        "invalid_reason string",
    )
    (suggestion,) = (
        suggest_concepts(labels_df, reviewed_mappings_df, concepts_df)
        .filter("position = 1")
        .collect()
    )
    assert (suggestion.source_code, suggestion.concept_name) == ("c4", "renal")
    assert math.isclose(suggestion.similarity, 1)
