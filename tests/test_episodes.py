"""Test date boundary conditions and patients with long histories."""

import random
from datetime import date, timedelta
from itertools import combinations

from tests.comparing import to_sorted_tuples
from wardhouse.operators import episodes, population

PATIENT = [{"id": "p"}]


def date_at_offset(days):
    return date(1969, 12, 1) + timedelta(days)


def span(start_day, end_day, **columns):
    return {
        "patient": "p",
        "start": str(date_at_offset(start_day)),
        "stop": str(date_at_offset(end_day)),
        **columns,
    }


def test_drug_eras_merge_gaps_up_to_30_days_after_latest_end_date(records_of):
    intervals = [(0, 100), (10, 20), (10, 20), (130, 120), (161, 162)]
    records = records_of(
        raw_patients=PATIENT, raw_medications=[span(*s, code="d") for s in intervals]
    )
    assert to_sorted_tuples(episodes.drug_eras(records).drop("patient", "code")) == [
        (date_at_offset(0), date_at_offset(130), 4, 102, 29),
        (date_at_offset(161), date_at_offset(162), 1, 2, 0),
    ]


def test_readmission_window_is_1_to_30_days_after_discharge(records_of):
    stays = {"a": (0, 10), "overlapping": (5, 9), "transfer": (10, 11), "b": (41, 41)}
    records = records_of(
        raw_patients=PATIENT,
        raw_encounters=[
            span(*s, id=name, encounterclass="inpatient") for name, s in stays.items()
        ],
    )
    readmissions_df = episodes.readmissions(records)
    assert to_sorted_tuples(
        readmissions_df, "encounter", "next_admission_date", "readmitted"
    ) == [
        ("a", date_at_offset(41), False),
        ("b", None, False),
        ("overlapping", date_at_offset(10), True),
        ("transfer", date_at_offset(41), True),
    ]


def test_measurement_linking_respects_date_bounds_for_any_visit_length(records_of):
    rng = random.Random(4)
    visits = {}
    for index in range(150):
        start = rng.randrange(-100_000, 100_000)
        visits[f"v{index}"] = (start, start + int(2 ** rng.uniform(0, 17)) - 2)
    days = {
        bound + offset
        for bounds in visits.values()
        for bound in bounds
        for offset in (-1, 0, 1)
    }
    records = records_of(
        raw_patients=PATIENT,
        raw_encounters=[span(*bounds, id=name) for name, bounds in visits.items()],
        raw_observations=[
            {"patient": "p", "type": "numeric", "date": str(date_at_offset(d))}
            for d in days
        ],
    )

    def find_latest_covering_visit(day):
        candidates = [
            (-start, v) for v, (start, end) in visits.items() if start <= day <= end
        ]
        return min(candidates, default=(0, None))[1]

    linked_df = episodes.link_measurements_to_visits(records).drop("patient", "code")
    assert to_sorted_tuples(linked_df) == [
        (date_at_offset(day), find_latest_covering_visit(day)) for day in sorted(days)
    ]


def test_comorbidity_counts_all_pairs_when_codes_span_multiple_slices(records_of):
    codes = [f"{n:02}" for n in range(70)]
    patients = list("abcde")
    records = records_of(
        raw_patients=[{"id": patient} for patient in [*patients, "healthy"]],
        raw_conditions=[
            {"patient": p, "code": code} for p in patients for code in [*codes, p]
        ],
    )
    expected = [(*pair, 5, 5, 5, 1.2) for pair in combinations(codes, 2)]
    assert to_sorted_tuples(population.comorbidity_pairs(records)) == expected
