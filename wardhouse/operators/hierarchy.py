"""Vocabulary graph operations: concept ancestors, replacements and hierarchy rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.counting import total
from wardhouse.model import CONDITION
from wardhouse.operators.graphs import resolve_chains, shortest_paths
from wardhouse.operators.vocabulary import (
    get_active_relationships,
    is_active,
    get_valid_mappings,
)
from wardhouse.records import Records
from wardhouse.sources.scratch import materialize


def concept_ancestors(concepts: DataFrame, relationships: DataFrame) -> DataFrame:
    """Return all ancestor-descendant pairs, self-pairs included, with their minimum distance."""
    concept_ids = concepts.select("concept_id")
    parent_edges = (
        get_active_relationships(relationships, "Is a", "source", "target")
        .join(concept_ids.toDF("source"), "source", "left_semi")
        .join(concept_ids.toDF("target"), "target", "left_semi")
    )
    return (
        shortest_paths(parent_edges)
        .select("target", "source", "hops")
        .union(concept_ids.select("concept_id", "concept_id", F.lit(0)))
        .toDF("ancestor_concept_id", "descendant_concept_id", "min_levels")
    )


def concept_replacements(
    concepts: DataFrame, relationships: DataFrame, concept_map: DataFrame
) -> DataFrame:
    """Resolve each retired concept's replacement and count active mappings still targeting it."""
    replacement_edges = (
        get_active_relationships(
            relationships, "Concept replaced by", "source", "target"
        )
        .groupBy("source")
        .agg(F.min("target").alias("target"))
        .join(
            concepts.select("concept_id", is_active()).toDF("target", "arrived"),
            "target",
        )
    )
    replacements = resolve_chains(replacement_edges).select(
        F.col("source").alias("concept_id"),
        F.col("target").alias("current_concept_id"),
        "hops",
    )
    mapping_counts = (
        concept_map.filter(is_active())
        .groupBy(F.col("target_concept_id").alias("concept_id"))
        .agg(F.count("*").alias("map_rows"))
    )
    return (
        concepts.filter(~is_active())
        .select("concept_id")
        .join(replacements, "concept_id", "left")
        .join(mapping_counts, "concept_id", "left")
        .fillna({"map_rows": 0})
    )


def concept_rollup_prevalence(
    records: Records, concept_map: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Count condition records and distinct patients per concept, including its descendants."""
    mappings = get_valid_mappings(concept_map).toDF("code", "source")
    paths = shortest_paths(
        get_active_relationships(relationships, "Is a", "source", "target")
    )
    code_to_concepts = materialize(
        mappings.select("code", "source", F.lit(True))
        .union(mappings.join(paths, "source").select("code", "target", F.lit(False)))
        .toDF("code", "concept_id", "direct")
    )
    return (
        records.histories(CONDITION)
        .join(code_to_concepts, "code")
        .groupBy("concept_id")
        .agg(
            F.sum("row_count").alias("record_count"),
            F.count_distinct("patient").alias("patient_count"),
            total("row_count", F.col("direct")).alias("direct_count"),
        )
    )
