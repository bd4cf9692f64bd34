"""Test the optimizations that keep a build's shuffle volume proportional to its input size."""

import uuid

import pytest
from pyspark.sql import functions as F

from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    to_sorted_tuples,
    written_plans,
)
from wardhouse.functions import identifiers
from wardhouse.model import DOMAINS_BY_TABLE
from wardhouse.operators import cdm
from wardhouse.operators.numbering import assign_row_ids
from wardhouse.operators.relational import create_literal_df
from wardhouse.queries.inputs import build_scratch_warehouse


def test_compact_ids_do_not_collide_for_distinct_strings(spark):
    # Build a synthetic UUID whose raw bytes equal the encoded text of another test ID.
    ascii_id = "jklmnopqrstuvwxy"
    uuid_str = str(uuid.UUID(bytes=ascii_id.encode()))
    variants = [
        uuid_str.upper(),
        uuid_str.replace("-", ""),
        f"{uuid_str}\n",
        f" {uuid_str}",
        f"{uuid_str}.",
    ]
    source_ids = [
        uuid_str,
        *variants,
        ascii_id,
        f"{ascii_id}.",
        ascii_id[:15],
        f"{ascii_id[:15]}.",
        "é" * 8,
        "",
    ]
    ids_df = create_literal_df(spark, zip([*source_ids, None]), "id string")
    compact_ids = dict(ids_df.select("id", identifiers.compact_id("id")).collect())
    assert compact_ids.pop(None) is None and compact_ids[uuid_str] == ascii_id.encode()
    assert len(set(map(bytes, compact_ids.values()))) == len(source_ids)


def test_build_shuffles_visit_keys_once_for_all_domains(spark, settings, awkward_raw):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with written_plans() as plans:
        build_scratch_warehouse(spark, awkward_raw, list(DOMAINS_BY_TABLE))
    assert "".join(plans).count("Join [_key") == 1


@pytest.mark.parametrize("without_medications", [False, True])
def test_domains_built_together_match_domains_built_separately(
    awkward_raw, without_medications
):
    raw_tables = dict(awkward_raw)
    if without_medications:
        raw_tables["medications"] = (
            raw_tables["medications"].limit(0).withColumn("code", F.lit(7))
        )
    model = cdm.DerivedCdm(raw_tables)
    for name, prepared_df in model.prepare(DOMAINS_BY_TABLE).items():
        assert prepared_df.dtypes == model[name].dtypes
        assert_same_rows(prepared_df.collect(), model[name].collect())


def test_visit_keys_are_aggregated_only_if_encounter_ids_have_duplicates(spark):
    schema = "visit_source_id string, visit_occurrence_id bigint"
    unique_df = cdm.build_visit_keys(
        create_literal_df(spark, [("a", 1), ("b", 2)], schema)
    )
    deduplicated_df = cdm.build_visit_keys(
        create_literal_df(spark, [("a", 1), ("b", 3), ("b", 2)], schema)
    )
    assert "Exchange" not in get_physical_plan(unique_df)
    assert (
        to_sorted_tuples(unique_df)
        == to_sorted_tuples(deduplicated_df)
        == [("a", 1), ("b", 2)]
    )


def test_row_id_partition_count_scales_with_row_count(spark):
    df = spark.range(10**9).selectExpr("id % 10000 AS key", "id AS value")
    group_counts_df = spark.range(10_000).selectExpr(
        "id AS key", "id AS rank", "100000 AS count"
    )
    assert ", 2000), REPARTITION_BY_NUM" in get_physical_plan(
        assign_row_ids(df, group_counts_df, "row_id")
    )
