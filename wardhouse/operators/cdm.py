"""Transform raw tables into the nine tables of the common data model (CDM).

Persons and visits grow with the data, so no join here forces a broadcast. In shuffle joins, both
sides read directly from the exchange, which lets adaptive query execution (AQE) split partitions
skewed by a patient or encounter with a large share of the events.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.identifiers import compact_id
from wardhouse.model import (
    CDM_TABLES,
    DOMAINS_BY_TABLE,
    EHR_RECORD,
    UNMAPPED,
    Domain,
    id_column,
)
from wardhouse.operators.numbering import assign_ordered_ids, assign_row_ids
from wardhouse.operators.relational import union_all
from wardhouse.operators.staging import (
    filter_known_patients,
    parse_encounters,
    parse_events,
    parse_patients,
    find_unknown_patients,
)
from wardhouse.session import map_concurrently, run_concurrently
from wardhouse.sources.scratch import HIGH_COMPRESSION_CODEC, materialize
from wardhouse.sources.tables import LazyTables, Tables

# Sort order of a person's events within a domain; columns the domain lacks are skipped.
_EVENT_SORT_COLUMNS = (
    "start_date",
    "end_date",
    "value_as_number",
    "value_as_string",
    "unit",
    "code",
)
# When domains are numbered together, ``_rank`` packs ``person_id`` into this many low bits and the
# domain index into the high bits.
_PERSON_BITS = 48


def stage_persons(patients: DataFrame, id_offset: int = 0) -> DataFrame:
    """Parse patients and assign ``person_id`` from ``id_offset + 1`` in source id order."""
    return assign_ordered_ids(
        parse_patients(patients), ["person_source_value"], "person_id", id_offset
    )


def stage_visits(
    encounters: DataFrame, persons: DataFrame, id_offset: int = 0
) -> DataFrame:
    """Parse known patients' encounters and assign ids from ``id_offset + 1`` in source id order."""
    visits = resolve_person(parse_encounters(encounters), persons).select(
        F.col("encounter").alias("visit_source_id"),
        "person_id",
        F.col("start_date").alias("visit_start_date"),
        F.col("end_date").alias("visit_end_date"),
        "visit_source_value",
        "visit_concept_id",
    )
    with_ids = assign_ordered_ids(
        visits, ["visit_source_id"], "visit_occurrence_id", id_offset
    )
    return with_ids.withColumn("visit_type_concept_id", F.lit(EHR_RECORD))


def build_visit_keys(visits: DataFrame) -> DataFrame:
    """Map each encounter id to its lowest visit id, so joins cannot duplicate events.

    The ids are shuffled and materialized only if their hashes indicate possible duplicates.
    """
    visit_keys = visits.select("visit_source_id", "visit_occurrence_id")
    if (
        visit_keys.groupBy(F.xxhash64("visit_source_id"))
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        return visit_keys
    min_id = F.min("visit_occurrence_id").alias("visit_occurrence_id")
    return materialize(
        visit_keys.groupBy("visit_source_id").agg(min_id),
        compression=HIGH_COMPRESSION_CODEC,
    )


def filter_referenced_visit_keys(
    visit_keys: DataFrame, events: Iterable[DataFrame]
) -> DataFrame:
    """Keep the visit keys referenced by the ``encounter`` of at least one event."""
    referenced_ids = union_all(
        df.select(F.col("encounter").alias("visit_source_id")) for df in events
    )
    return visit_keys.join(referenced_ids.distinct(), "visit_source_id", "left_semi")


def find_orphan_encounters(encounters: DataFrame, persons: DataFrame) -> DataFrame:
    """Return the ids of encounters that have no visit because their patient is null or unknown."""
    unknown_patients = materialize(
        find_unknown_patients(encounters, persons.select("person_source_value"))
    )
    orphans = encounters.join(unknown_patients, "patient", "left_semi")
    orphans = orphans.unionByName(encounters.filter(F.isnull("patient")))
    return orphans.select(F.col("id").alias("encounter"))


def resolve_person(events: DataFrame, persons: DataFrame) -> DataFrame:
    """Replace ``patient`` with ``person_id``, dropping rows of unknown patients."""
    person_keys = persons.select(
        F.col("person_source_value").alias("patient"), "person_id"
    )
    return events.join(person_keys, "patient").drop("patient")


def resolve_visit(events: DataFrame, visits: DataFrame) -> DataFrame:
    """Replace ``encounter`` with ``visit_occurrence_id``, which is null for unknown encounters.

    Null join keys are salted with a hash of the row to avoid skewing a single task.
    """
    content_hash = F.unhex(F.hex(F.xxhash64(*events.columns)))
    keyed = events.withColumn("_key", F.coalesce(compact_id("encounter"), content_hash))
    keyed = keyed.withColumn("_named", F.isnotnull("encounter")).drop("encounter")
    visit_keys = visits.select(
        compact_id("visit_source_id").alias("_visit"), "visit_occurrence_id"
    )
    joined = keyed.join(
        visit_keys, (F.col("_key") == F.col("_visit")) & F.col("_named"), "left"
    )
    return joined.drop("_named", "_key", "_visit")


def cdm_person(persons: DataFrame) -> DataFrame:
    """Build the ``person`` table."""
    return persons.select(
        "person_id",
        "gender_concept_id",
        F.year("birth_date").cast("long").alias("year_of_birth"),
        F.month("birth_date").cast("long").alias("month_of_birth"),
        F.dayofmonth("birth_date").cast("long").alias("day_of_birth"),
        F.col("birth_date").cast("timestamp_ntz").alias("birth_datetime"),
        "race_concept_id",
        "ethnicity_concept_id",
        "person_source_value",
        "gender_source_value",
        "race_source_value",
        "ethnicity_source_value",
    )


def cdm_death(persons: DataFrame) -> DataFrame:
    """Build the ``death`` table from persons with a death date."""
    return persons.filter(F.col("death_date").isNotNull()).select(
        "person_id", "death_date", F.lit(EHR_RECORD).alias("death_type_concept_id")
    )


def restage_persons(person: DataFrame, death: DataFrame) -> DataFrame:
    """Reconstruct the staged persons from the stored ``person`` and ``death`` tables."""
    # Aggregating to one row per person lets Spark eliminate the join when death_date is unused.
    deaths = death.groupBy("person_id").agg(F.min("death_date").alias("death_date"))
    return (
        person.join(deaths, "person_id", "left")
        .withColumn("birth_date", F.col("birth_datetime").cast("date"))
        .drop("year_of_birth", "month_of_birth", "day_of_birth", "birth_datetime")
    )


def cdm_visit_occurrence(visits: DataFrame) -> DataFrame:
    """Build the ``visit_occurrence`` table."""
    return visits.select(
        "visit_occurrence_id",
        "person_id",
        "visit_concept_id",
        "visit_start_date",
        "visit_end_date",
        "visit_type_concept_id",
        "visit_source_value",
    )


def cdm_observation_period(visits: DataFrame) -> DataFrame:
    """Build the ``observation_period`` table."""
    return build_observation_periods(compute_person_spans(visits))


def compute_person_spans(visits: DataFrame) -> DataFrame:
    """Return each person's earliest visit start date and latest visit end date."""
    return visits.groupBy("person_id").agg(
        F.min("visit_start_date").alias("observation_period_start_date"),
        F.max("visit_end_date").alias("observation_period_end_date"),
    )


def build_observation_periods(spans: DataFrame, id_offset: int = 0) -> DataFrame:
    """Convert `compute_person_spans` output to periods with ids starting at ``id_offset + 1``."""
    with_ids = assign_ordered_ids(
        spans, ["person_id"], "observation_period_id", id_offset
    )
    return with_ids.withColumn("period_type_concept_id", F.lit(EHR_RECORD))


def build_cdm_events(
    domain: Domain,
    raw_df: DataFrame,
    persons: DataFrame,
    visit_keys: DataFrame,
    id_offset: int = 0,
) -> DataFrame:
    """Build a domain's table from raw rows and visit keys, with ids starting at ``id_offset + 1``.

    Ids are ordered by ``person_id`` and then date. The output files are clustered by person, so
    downstream per-person aggregations benefit from partial aggregation before the shuffle.
    """
    return _build_domain_table(
        domain,
        raw_df,
        _assign_event_ids({domain: raw_df}, persons, visit_keys),
        0,
        id_offset,
    )


def build_materialised_cdm_events(
    sources: Mapping[Domain, DataFrame], persons: DataFrame, visit_keys: DataFrame
) -> dict[str, DataFrame]:
    """Build several event tables, keyed by table name, from one materialized table.

    Equivalent to `build_cdm_events` per domain, but the joins are shared, so persons and visits are
    shuffled only once.
    """
    # Use a shuffle hash join: events outnumber visits, and a sort-merge join would sort them all.
    with_ids = _assign_event_ids(sources, persons, visit_keys.hint("shuffle_hash"))
    with_ids = with_ids.withColumn("_place", F.shiftright("_rank", _PERSON_BITS))
    events = materialize(with_ids, compression=HIGH_COMPRESSION_CODEC)
    min_ids = dict(events.groupBy("_place").agg(F.min("_id")).collect())
    return {
        domain.table: _build_domain_table(
            domain,
            raw_df,
            events.filter(F.col("_place") == index),
            index,
            1 - min_ids.get(index, 1),
        )
        for index, (domain, raw_df) in enumerate(sources.items())
    }


def _assign_event_ids(
    sources: Mapping[Domain, DataFrame], persons: DataFrame, visit_keys: DataFrame
) -> DataFrame:
    """Join events to persons and visits; assign ``_id`` by ``_rank`` (domain index, then person)."""

    def parse_domain(index: int, domain: Domain) -> DataFrame:
        return parse_events(
            domain, sources[domain], F.lit(index).alias("_place")
        ).withColumns(
            {
                name: F.col(name).cast("string")
                for name in ("patient", "encounter", "code")
            }
        )

    events = union_all(
        parse_domain(index, domain) for index, domain in enumerate(sources)
    )
    events = events.withColumn("patient", compact_id("patient"))
    person_keys = persons.select(
        compact_id("person_source_value").alias("patient"), "person_id"
    )
    domain_counts = F.array(
        *[F.count_if(F.col("_place") == index) for index in range(len(sources))]
    )
    group_sizes = (
        events.groupBy("patient")
        .agg(domain_counts.alias("counts"))
        .join(person_keys, "patient")
    )
    group_sizes = group_sizes.select(
        "patient", "person_id", F.posexplode("counts").alias("_place", "count")
    )
    group_key = F.concat(F.unhex(F.hex("_place")), "patient").alias("_owner")
    rank = F.shiftleft(F.col("_place").cast("long"), _PERSON_BITS) + F.col("person_id")
    groups = group_sizes.filter(F.col("count") > 0).select(
        group_key, rank.alias("_rank"), "count"
    )
    sort_cols = [name for name in _EVENT_SORT_COLUMNS if name in events.columns]
    with_visits = resolve_visit(
        events.select(group_key, "encounter", *sort_cols), visit_keys
    )
    return assign_row_ids(with_visits, groups, "_id")


def _build_domain_table(
    domain: Domain,
    raw_df: DataFrame,
    events: DataFrame,
    domain_index: int,
    id_offset: int,
) -> DataFrame:
    """Project one domain's rows from `_assign_event_ids` onto its CDM table schema."""
    id_col = id_column(domain.table)
    columns = {
        id_col: F.col("_id") + id_offset,
        "person_id": F.col("_rank") - (domain_index << _PERSON_BITS),
        "code": F.col("code").cast(raw_df.select("code").schema[0].dataType),
        "concept_id": F.lit(UNMAPPED),
        "source_concept_id": F.lit(UNMAPPED),
        "type_concept_id": F.lit(EHR_RECORD),
    }
    projected = events.withColumns(columns).select(id_col, *domain.columns.values())
    return projected.toDF(id_col, *domain.columns)


def build_cdm_without_keys(raw: Tables) -> Tables:
    """Build the seven CDM tables that contain concepts, without surrogate keys.

    They have the same rows as a full build, so they suit count-only jobs at a fraction of the
    cost: nothing is sorted, materialized or joined to visits.
    """

    def build_table(name: str) -> DataFrame:
        if name == "person":
            return parse_patients(raw["patients"])
        if name == "visit_occurrence":
            return filter_known_patients(
                parse_encounters(raw["encounters"]), raw["patients"]
            )
        domain = DOMAINS_BY_TABLE[name]
        events = filter_known_patients(
            parse_events(domain, raw[domain.raw_table]), raw["patients"]
        )
        return events.withColumnsRenamed(
            {staged: cdm_name for cdm_name, staged in domain.columns.items()}
        )

    return LazyTables(
        ["person", "visit_occurrence", *DOMAINS_BY_TABLE], build_table, "the model"
    )


class DerivedCdm(LazyTables):
    """CDM tables derived lazily from a raw layer, sharing the staged persons and visits."""

    def __init__(self, raw: Tables):
        super().__init__(CDM_TABLES, self._derive, "the common data model")
        self._raw = raw
        self.staged = LazyTables(
            ("persons", "visits", "keys"), self._stage, "the staged tables"
        )

    def prepare(self, names: Iterable[str] = CDM_TABLES) -> dict[str, DataFrame]:
        """Build several tables concurrently so that later reads do not recompute joins.

        Event tables are materialized here. The other tables already read from materialized data.
        """
        spark, names = self._raw["patients"].sparkSession, list(names)
        domains = [DOMAINS_BY_TABLE[name] for name in names if name in DOMAINS_BY_TABLE]
        other_names = [name for name in names if name not in DOMAINS_BY_TABLE]
        event_tables, other_tables = run_concurrently(
            spark,
            lambda: self._store_events(domains) if domains else {},
            lambda: map_concurrently(spark, self.__getitem__, other_names),
        )
        return {name: (event_tables | other_tables)[name] for name in names}

    def _store_events(self, domains: Iterable[Domain]) -> dict[str, DataFrame]:
        sources = {domain: self._raw[domain.raw_table] for domain in domains}
        return build_materialised_cdm_events(
            sources, self.staged["persons"], self.staged["keys"]
        )

    def _stage(self, name: str) -> DataFrame:
        if name == "persons":
            return stage_persons(self._raw["patients"])
        if name == "keys":
            return build_visit_keys(self.staged["visits"])
        return stage_visits(self._raw["encounters"], self.staged["persons"])

    def _derive(self, name: str) -> DataFrame:
        if name in _STAGED_TABLE_BUILDERS:
            builder, staged_name = _STAGED_TABLE_BUILDERS[name]
            return builder(self.staged[staged_name])
        domain = DOMAINS_BY_TABLE[name]
        raw_df = self._raw[domain.raw_table]
        return build_cdm_events(
            domain, raw_df, self.staged["persons"], self.staged["keys"]
        )


_STAGED_TABLE_BUILDERS = {
    "person": (cdm_person, "persons"),
    "death": (cdm_death, "persons"),
    "visit_occurrence": (cdm_visit_occurrence, "visits"),
    "observation_period": (cdm_observation_period, "visits"),
}
