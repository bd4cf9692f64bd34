"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import get_physical_plan, to_sorted_tuples, written_plans
from tests.tables import make_valid_tables, write_tables
from wardhouse.model import CONDITION, MEASUREMENT
from wardhouse.operators import cdm, cohorts, requests, studies, vocabulary
from wardhouse.operators.numbering import assign_row_ids
from wardhouse.operators.profiling import get_dropped_rows
from wardhouse.operators.relational import create_literal_df, lookup
from wardhouse.queries.cohorts import cohort_extract
from wardhouse.queries.inputs import load_raw_records
from wardhouse.records import RawRecords
from wardhouse.sources.scratch import materialize
from wardhouse.sources.store import open_tables
from wardhouse.streaming.feeds import filter_by_batch_keys


@pytest.fixture
def final_plan(capsys):
    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def crowded(spark, settings):
    """Return skewed observations, with broadcast joins disabled.

    A third of the rows share the same patient, encounter and code.
    """
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    key_expr = "string(if(id % 3 = 0, 0, id % 100))"
    return spark.range(0, 30_000, 1, 8).selectExpr(
        *[f"{key_expr} AS {name}" for name in ("patient", "encounter", "code")],
        "string(date'2020-01-01' + int(id % 997)) AS date",
        "string(hash(id)) AS value",
        "'cm' AS units",
        "'numeric' AS type",
    )


@pytest.fixture
def keys(spark):
    return spark.range(100).selectExpr("string(id) AS key", "id")


def test_build_uses_skew_joins_for_patient_and_encounter(crowded, keys, final_plan):
    persons = keys.toDF("person_source_value", "person_id")
    visits = keys.toDF("visit_source_id", "visit_occurrence_id")
    joined_df = cdm.resolve_visit(cdm.resolve_person(crowded, persons), visits)
    assert final_plan(joined_df).count("skew=true") == 2


def test_micro_batch_uses_skew_join_for_encounter(crowded, keys, final_plan):
    visits = keys.toDF("visit_source_id", "visit_occurrence_id")
    batch_visits = filter_by_batch_keys(crowded, "encounter", visits, "visit_source_id")
    assert "skew=true" in final_plan(cdm.resolve_visit(crowded, batch_visits))


def test_lookup_uses_skew_join_between_aggregates_unlike_plain_join(
    crowded, final_plan
):
    counts_df = crowded.groupBy("patient").count()

    def sum_by_patient(joined_df):
        return joined_df.groupBy("patient").agg(
            F.sum(F.col("value").cast("long") / F.col("count"))
        )

    assert "skew=true" not in final_plan(
        sum_by_patient(crowded.join(counts_df, "patient"))
    )
    assert "skew=true" in final_plan(
        sum_by_patient(lookup(crowded, counts_df, "patient"))
    )


def test_concept_map_uses_skew_join_when_too_large_to_broadcast(
    crowded, keys, final_plan
):
    concept_map = keys.toDF("source_code", "target_concept_id").selectExpr(
        "*", "'ICD10_FR' AS source_vocabulary_id", "NULL AS invalid_reason"
    )
    events_df = crowded.withColumn("concept", F.lit(0))
    mapped_df = vocabulary.apply_concept_map(events_df, concept_map, "code", "concept")
    assert "skew=true" in final_plan(mapped_df)


def test_baseline_measurements_use_skew_join_for_cohort_member(
    crowded, keys, final_plan
):
    cohort = keys.selectExpr(
        "key AS patient", "date'2021-01-01' + int(id) AS index_date"
    )
    records = RawRecords({"observations": crowded})
    assert "skew=true" in final_plan(
        studies.cohort_baseline_measurements(records, cohort)
    )


def test_histories_are_aggregated_before_patient_join(
    spark, settings, sample_dir, final_plan
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = final_plan(load_raw_records(spark, sample_dir).histories(CONDITION))
    assert plan.index("Join") < plan.index("partial_count")


def test_condition_prevalence_prunes_unused_columns(spark, sample_dir, final_plan):
    plan = final_plan(cohorts.condition_prevalence(load_raw_records(spark, sample_dir)))
    assert "TakeOrderedAndProject" in plan
    assert set(
        re.findall(r"FileScan parquet \[(.*?)\]", re.sub(r"#\d+", "", plan))
    ) == {
        "id",
        "patient,code",
        "code,description",
    }


def test_null_encounter_keys_are_spread_across_partitions(crowded, keys, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    events_df = crowded.withColumn("encounter", F.expr("nullif(encounter, '0')"))
    joined_df = cdm.resolve_visit(
        events_df, keys.toDF("visit_source_id", "visit_occurrence_id")
    )
    rows = joined_df.select("visit_occurrence_id", F.spark_partition_id()).collect()
    unmatched_counts = Counter(
        partition_id for visit_id, partition_id in rows if visit_id is None
    )
    assert max(unmatched_counts.values()) < unmatched_counts.total() / 6


def test_event_ids_are_assigned_without_global_sort_or_materializing_events(
    crowded, keys
):
    persons = keys.toDF("person_source_value", "person_id")
    visits = keys.toDF("visit_source_id", "visit_occurrence_id")
    with written_plans() as write_plans:
        events_df = cdm.build_cdm_events(MEASUREMENT, crowded, persons, visits)
    assert "rangepartitioning" not in get_physical_plan(events_df)
    assert len(write_plans) == 1 and "value_as_number" not in write_plans[0]


def test_cohort_requests_do_not_shuffle_patient_cohort_pairs(
    spark, sample_dir, final_plan
):
    validated_requests = requests.validate_requests(
        open_tables(spark, sample_dir)["cohort_requests"]
    )
    plan = final_plan(
        requests.run_cohort_requests(
            load_raw_records(spark, sample_dir), validated_requests
        )
    )
    shuffles = re.findall(r"Exchange hashpartitioning\((cohort.*)\n(.*)", plan)
    assert shuffles and not any(
        re.search("patient|profile", "".join(s)) for s in shuffles
    )


def test_merge_keeps_only_referenced_visit_keys(crowded, keys):
    event_dfs = [
        crowded.filter("encounter IN ('0', '7')"),
        crowded.filter("encounter IN ('7', '8')"),
    ]
    referenced_df = cdm.filter_referenced_visit_keys(
        keys.toDF("visit_source_id", "visit_occurrence_id"), event_dfs
    )
    assert sorted(map(tuple, referenced_df.collect())) == [("0", 0), ("7", 7), ("8", 8)]


def test_cohort_extract_counts_do_not_recompute_events(spark, settings, tmp_path):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    report = cohort_extract(spark, write_tables(tmp_path, **make_valid_tables()))
    assert "raw_observations" not in get_physical_plan(report)


def test_get_dropped_rows_does_not_broadcast_patients(settings, awkward_raw):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    with written_plans() as write_plans:
        dropped_df = get_dropped_rows(awkward_raw, "observations")
    assert "raw_patients" not in get_physical_plan(
        dropped_df
    ) and "Broadcast" not in "".join(write_plans)


def test_skewed_key_filter_is_pushed_below_visit_join(crowded, keys):
    joined_df = cdm.resolve_visit(
        crowded, keys.toDF("visit_source_id", "visit_occurrence_id")
    )
    counts_df = crowded.groupBy(
        "patient", F.col("patient").cast("long").alias("rank")
    ).count()
    with written_plans() as write_plans:
        assign_row_ids(joined_df, counts_df, "row_id", crowded_rows=5000)
    assert "LeftSemi" in write_plans[-1].split("Exchange hashpartitioning(_key")[1]


def test_visit_join_shuffles_encounter_id_only_as_join_key(crowded, keys):
    joined_df = cdm.resolve_visit(
        crowded, keys.toDF("visit_source_id", "visit_occurrence_id")
    )
    assert "encounter" not in get_physical_plan(joined_df).split("Exchange")[0]


def test_restrict_to_large_cohort_does_not_shuffle_table(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    df = spark.range(300_000).toDF("person_id")
    members = materialize(df.filter("hash(person_id) % 3 = 0"))
    restricted_df = cohorts.restrict_to_cohort(df, members, "person_id")
    assert "hashpartitioning" not in get_physical_plan(restricted_df)
    assert restricted_df.count() == members.count()


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_restrict_to_cohort_with_integer_ids_matches_semi_join(
    spark, settings, threshold
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    ids = [*range(-70, 130), 63, None, 2**40, 2**63 - 1, -(2**63)]
    df = create_literal_df(spark, enumerate(ids), "row int, patient bigint")
    members = create_literal_df(
        spark, zip([-65, -64, -1, 0, 63, 63, 64, 999, None]), "patient int"
    )
    expected = df.join(members, "patient", "left_semi").select("row", "patient")
    assert to_sorted_tuples(
        cohorts.restrict_to_cohort(df, members)
    ) == to_sorted_tuples(expected)
