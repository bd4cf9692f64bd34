"""Tests for matching, models and suggestions against brute-force references and held-out data."""

from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, to_sorted_tuples, query_typed_tables
from wardhouse.model import RAW_EVENT_TIMES, RAW_TABLES
from wardhouse.operators import patient_models, studies
from wardhouse.operators.cohorts import condition_cohort
from wardhouse.operators.labels import build_label_dictionary
from wardhouse.operators.relational import create_literal_df
from wardhouse.operators.suggestions import suggest_concepts
from wardhouse.plans.readmission import score_stays, train_readmission_model
from wardhouse.queries import studies as queries
from wardhouse.queries.catalogue import QUERIES
from wardhouse.records import RawRecords
from wardhouse.sources.store import open_tables


@pytest.mark.parametrize(
    "name",
    [
        "cohort_matched_controls",
        "cohort_propensity_scores",
        "readmission_risk_model",
        "patient_clusters",
        "suggest_concepts",
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_matching_is_one_to_one_maximal_and_deterministic(spark, data, request):
    data_dir = request.getfixturevalue(data)
    persons = query_typed_tables(
        data_dir,
        """SELECT patient, gender, year(birth_date), patient IN (SELECT patient FROM members)
        FROM persons WHERE birth_date IS NOT NULL""",
    )
    groups = {patient: tuple(group) for patient, *group in persons}
    group_sizes = Counter(groups.values())
    rows = to_sorted_tuples(queries.cohort_matched_controls(spark, data_dir))
    assert [row[0] for row in rows] == sorted(
        p for p, group in groups.items() if group[2]
    )
    pair_counts = Counter(row[1:3] for row in rows if row[4] is not None)
    assert len({row[4] for row in rows} - {None}) == pair_counts.total()
    for patient, gender, year, num_pairs, control in rows:
        assert groups[patient] == (gender, year, True)
        assert control is None or groups[control] == (gender, year, False)
        assert (
            num_pairs
            == pair_counts[gender, year]
            == min(group_sizes[gender, year, m] for m in (True, False))
        )

    raw_tables = open_tables(spark, data_dir)
    repartitioned = RawRecords(
        {name: raw_tables[name].repartition(5) for name in RAW_TABLES}
    )
    cohort = condition_cohort(repartitioned, "diabetes")
    assert (
        to_sorted_tuples(studies.cohort_matched_controls(repartitioned, cohort)) == rows
    )


@pytest.mark.parametrize("data", ["large_sample_dir", "awkward_dir"])
def test_propensity_scores_match_l2_regularized_logistic_regression(
    spark, data, request
):
    data_dir = request.getfixturevalue(data)
    persons = query_typed_tables(
        data_dir,
        """SELECT patient, patient IN (SELECT patient FROM members),
            1, (2024 - year(birth_date)) / 10,
            (gender = 'female')::INT, ln(1 + coalesce(visit_count, 0))
        FROM persons LEFT JOIN periods USING (patient) WHERE birth_date IS NOT NULL ORDER BY 1""",
    )
    labels = np.array([p[1] for p in persons])
    features = np.array([p[2:] for p in persons], float)
    weights = np.zeros(4)
    penalty = np.diag([0.0, 1, 1, 1])
    for _ in range(25):
        scores = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * scores * (1 - scores)) @ features + penalty
        weights -= np.linalg.solve(
            hessian, features.T @ (scores - labels) + penalty @ weights
        )
    rows = to_sorted_tuples(queries.cohort_propensity_scores(spark, data_dir))
    assert [row[:2] for row in rows] == [person[:2] for person in persons]
    assert [row[2] for row in rows] == pytest.approx(scores, abs=1e-6)


@pytest.mark.parametrize(("description", "score"), [("Diabetes", 1.0), ("Sprain", 0.0)])
def test_propensity_score_equals_label_for_single_class(records_of, description, score):
    records = records_of(
        raw_patients=[{"id": "p", "birthdate": "1970-01-01"}],
        raw_conditions=[{"patient": "p", "code": "c", "description": description}],
    )
    cohort = condition_cohort(records, "diabetes")
    scores = patient_models.cohort_propensity_scores(records, cohort, 2024)
    assert to_sorted_tuples(scores) == [("p", bool(score), score)]


def area_under_curve(labels, scores):
    positives = labels.sum()
    rank_sum = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return rank_sum / (positives * (len(labels) - positives))


def test_readmission_model_outperforms_age_baseline_on_held_out_stays(
    spark, large_sample_dir
):
    ages = query_typed_tables(
        large_sample_dir,
        """SELECT encounter, coalesce(year(greatest(start_date, end_date)) - year(birth_date), 0)
        FROM visits JOIN persons USING (patient)
        WHERE visit_concept_id = 9201 AND start_date IS NOT NULL
            AND greatest(start_date, end_date) >= DATE '2022-01-01' ORDER BY 1""",
    )
    rows = to_sorted_tuples(queries.readmission_risk_model(spark, large_sample_dir))
    stays = pd.DataFrame(rows, columns=["encounter", "readmitted", "risk"])
    assert list(stays.encounter) == [encounter for encounter, _ in ages]
    baseline_auc = area_under_curve(
        stays.readmitted, pd.Series([age for _, age in ages])
    )
    assert area_under_curve(stays.readmitted, stays.risk) >= baseline_auc + 0.02
    assert stays.risk.mean() == pytest.approx(stays.readmitted.mean(), abs=0.05)
    assert_same_rows(
        queries.readmission_risk_model(spark, large_sample_dir).collect(), rows
    )


def test_stay_features_do_not_leak_post_discharge_data(spark, sample_dir):
    raw_tables = dict(open_tables(spark, sample_dir))
    past_tables = raw_tables | {
        t: raw_tables[t].where("start < '2020-01-01'")
        for t in ("encounters", "conditions")
    }
    with_future_df, without_future_df = (
        patient_models.build_stay_features(RawRecords(tables))
        .where("discharge_date < '2020-01-01'")
        .drop("readmitted")
        for tables in (raw_tables, past_tables)
    )
    assert to_sorted_tuples(with_future_df) == to_sorted_tuples(without_future_df) != []


def test_saved_model_scores_without_retraining_even_with_empty_training_set(
    spark, awkward_raw, tmp_path
):
    stays = patient_models.build_stay_features(RawRecords(awkward_raw))
    train_readmission_model(stays, date(1900, 1, 1), str(tmp_path))
    assert set(
        to_sorted_tuples(score_stays(stays, date(2022, 1, 1), str(tmp_path)), "risk")
    ) == {(0.5,)}
    train_readmission_model(stays, date(2021, 12, 1), str(tmp_path))
    risks = {
        row.risk
        for row in score_stays(stays, date(2022, 1, 1), str(tmp_path)).collect()
    }
    assert len(risks) > 1 and all(0 <= risk <= 1 for risk in risks)


def within_cluster_sum_of_squares(points, clusters):
    groups = [points[clusters == cluster] for cluster in set(clusters)]
    return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)


def reference_kmeans(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
    for _ in range(50):
        clusters = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [points[clusters == cluster].mean(axis=0) for cluster in set(clusters)]
        )
    return clusters


@pytest.mark.parametrize("data", ["large_sample_dir", "awkward_dir"])
def test_cluster_inertia_is_close_to_best_of_ten_kmeans_runs(spark, data, request):
    data_dir = request.getfixturevalue(data)
    rows = to_sorted_tuples(queries.patient_clusters(spark, data_dir))
    medians = query_typed_tables(
        data_dir,
        """SELECT patient, median(number) FILTER (code = '39156-5') AS a,
            median(number) FILTER (code = '8867-4') AS b,
            median(number) FILTER (code = '700101-3') AS c
        FROM readings GROUP BY patient HAVING a + b + c IS NOT NULL""",
    )
    assert_same_rows([row[:4] for row in rows], medians)
    features = np.array([row[1:4] for row in rows])
    clusters = np.array([row[4] for row in rows])
    points = np.clip((features - features.mean(axis=0)) / features.std(axis=0), -3, 3)
    best_inertia = min(
        within_cluster_sum_of_squares(points, reference_kmeans(points, seed))
        for seed in range(10)
    )
    assert set(clusters) == {0, 1, 2, 3}
    assert within_cluster_sum_of_squares(points, clusters) <= 1.2 * best_inertia
    assert to_sorted_tuples(queries.patient_clusters(spark, data_dir)) == rows


def test_suggestions_recover_held_out_mappings(spark, large_sample_dir):
    tables = open_tables(spark, large_sample_dir)
    held_out = dict(
        query_typed_tables(
            large_sample_dir,
            """SELECT source_code, min(concept_id)
            FROM source_to_concept_map m JOIN concept c ON concept_id = target_concept_id
            WHERE m.invalid_reason IS NULL AND source_vocabulary_id = 'ICD10_FR'
                AND source_code IN (SELECT code FROM all_events WHERE description IS NOT NULL)
                AND md5(source_code) < '5'
            GROUP BY ALL
            HAVING count(DISTINCT concept_id) = 1
                AND bool_and(standard_concept = 'S' AND c.invalid_reason IS NULL)""",
        )
    )
    known_mappings = tables["source_to_concept_map"].where(
        ~F.col("source_code").isin(*held_out)
    )
    suggestions_df = suggest_concepts(
        build_label_dictionary(tables, RAW_EVENT_TIMES),
        known_mappings,
        tables["concept"],
    )
    hit_ranks = {
        row.source_code: row.position
        for row in suggestions_df.collect()
        if held_out.get(row.source_code) == row.concept_id
    }
    assert len(held_out) > 200
    assert len(hit_ranks) >= 0.95 * len(held_out)
    assert list(hit_ranks.values()).count(1) >= 0.9 * len(held_out)


def test_suggestions_use_synonyms_learned_from_other_codes(spark):
    body_parts = ["ear", "hip", "rib", "jaw"]
    names = [
        f"{onset} {part} ache" for onset in ("Lasting", "Sudden") for part in body_parts
    ]
    concepts = create_literal_df(
        spark,
        [
            (n, name, "Condition", "Entry", "S", None)
            for n, name in enumerate(names, start=1)
        ],
        "concept_id bigint, concept_name string, domain_id string, concept_class_id string, "
        "standard_concept string, invalid_reason string",
    )
    label_dictionary = create_literal_df(
        spark,
        [("raw_conditions", part, f"Acute {part} ache") for part in body_parts],
        "source_table string, code string, description string",
    )
    concept_map = create_literal_df(
        spark,
        [
            (part, "ICD10_FR", names.index(f"Sudden {part} ache") + 1, None)
            for part in body_parts[:3]
        ],
        "source_code string, source_vocabulary_id string, target_concept_id bigint, "
        "invalid_reason string",
    )
    top_suggestions = suggest_concepts(label_dictionary, concept_map, concepts).where(
        "position = 1"
    )
    assert to_sorted_tuples(
        top_suggestions, "source_code", "concept_name", "similarity"
    ) == [("jaw", "Sudden jaw ache", 1.0)]
