"""Profile data quality issues in a raw export and report how a build would handle them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse import model
from wardhouse.functions.concepts import is_numeric_type
from wardhouse.functions.counting import total
from wardhouse.functions.parsing import is_malformed_date, quoted
from wardhouse.model import PATIENT_TABLES, RAW_EVENT_TIMES, RAW_TABLES, raw_table_name
from wardhouse.operators.relational import create_literal_df, union_all
from wardhouse.operators.staging import find_unknown_patients
from wardhouse.sources.scratch import materialize
from wardhouse.sources.tables import Tables, optional_string_column

DROP_REASONS = ("null_patient", "unknown_patient", "null_type")

# Lowercase values that the build recognises; any other value falls back to a default.
EXPECTED_VALUES = {
    ("patients", "gender"): tuple(model.GENDER_CONCEPTS),
    ("patients", "race"): tuple(model.RACE_CONCEPTS),
    ("patients", "ethnicity"): tuple(model.ETHNICITY_CONCEPTS),
    ("encounters", "encounterclass"): tuple(model.VISIT_CONCEPTS),
    ("observations", "type"): ("numeric", "text"),
}

# Raw columns that the build parses as dates.
DATE_COLUMNS = {
    "patients": ("birthdate", "deathdate"),
    "encounters": ("start", "stop"),
    "conditions": ("start", "stop"),
    "medications": ("start", "stop"),
    "procedures": ("start",),
    "observations": ("date",),
}


def _source_table_column(table: str, alias: str = "source_table") -> Column:
    return F.lit(raw_table_name(table)).alias(alias)


def _patient_ids(raw: Tables) -> DataFrame:
    return raw["patients"].select(F.col("id").alias("patient"))


def raw_column_profile(raw: Tables, tables: Iterable[str] = RAW_TABLES) -> DataFrame:
    """Compute null, empty, padded and distinct counts and the maximum length of every column.

    Values are omitted from the output because they may contain PII. All columns are profiled in
    one scan and share one shuffle, with partial aggregation deduplicating values within each task.
    """
    column_refs, cell_dfs = [], []
    for table in tables:
        df = raw[table]
        values = F.array(*map(quoted, df.columns)).cast("array<string>")
        cells = df.select(F.posexplode(values).alias("column_no", "value"))
        cell_dfs.append(
            cells.withColumn("column_no", F.col("column_no") + len(column_refs))
        )
        column_refs += [(raw_table_name(table), column) for column in df.columns]
    value = F.col("value")
    profiles = (
        union_all(cell_dfs)
        .groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            total("count").alias("row_count"),
            total("count", value.isNull()).alias("null_count"),
            total("count", value == "").alias("empty_count"),
            total("count", value.startswith(" ") | value.endswith(" ")).alias(
                "padded_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )
    columns_df = create_literal_df(
        profiles.sparkSession,
        [(column_no, *names) for column_no, names in enumerate(column_refs)],
        "column_no int, table_name string, column_name string",
    )
    count_cols = [name for name in profiles.columns if name.endswith("_count")]
    return (
        columns_df.join(profiles, "column_no", "left")
        .drop("column_no")
        .fillna(0, count_cols)
    )


def raw_repeated_keys(raw: Tables) -> DataFrame:
    """Find duplicate event keys. A ``version_count`` of 1 means the rows are exact duplicates."""

    def find_duplicate_keys(table: str, time_col: str) -> DataFrame:
        df = raw[table].dropna(subset=["patient", "code", time_col])
        return (
            df.groupBy(*map(quoted, df.columns))
            .agg(F.count("*").alias("_copies"))
            .groupBy("patient", "code", time_col)
            .agg(F.sum("_copies"), F.count("*"))
            .toDF("patient", "code", "event_time", "row_count", "version_count")
            .filter(F.col("row_count") > 1)
            .select(_source_table_column(table), "*")
        )

    return union_all(
        find_duplicate_keys(table, time_col)
        for table, time_col in RAW_EVENT_TIMES.items()
    )


def raw_unexpected_values(raw: Tables) -> DataFrame:
    """Return values not in `EXPECTED_VALUES`, in their original case, with their ``row_count``."""
    unexpected = union_all(
        raw[table]
        .filter(~F.lower(column).isin(*expected))
        .select(
            _source_table_column(table, "table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).alias("source_value"),
        )
        for (table, column), expected in EXPECTED_VALUES.items()
    )
    return unexpected.groupBy(*unexpected.columns).agg(F.count("*").alias("row_count"))


def raw_malformed_dates(sources: Mapping[str, Tables]) -> DataFrame:
    """Count total, non-empty and malformed values per source for each column in `DATE_COLUMNS`.

    Includes rows that a build would drop. Empty and missing tables report zero counts.
    """
    keys = ["source", "table_name", "column_name"]

    def check_dates(source: str, table: str) -> DataFrame:
        checks = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.coalesce(F.col(column) != "", F.lit(False)).alias("filled"),
                is_malformed_date(column).alias("malformed"),
            )
            for column in DATE_COLUMNS[table]
        ]
        source_cols = F.lit(source).alias("source"), F.lit(table).alias("table_name")
        return sources[source][table].select(*source_cols, F.inline(F.array(*checks)))

    placeholder_df = create_literal_df(
        SparkSession.active(),
        [
            (s, t, name)
            for s in sources
            for t, names in DATE_COLUMNS.items()
            for name in names
        ],
        "source string, table_name string, column_name string, filled boolean, malformed boolean",
    )
    check_dfs = [
        check_dates(s, table)
        for s in sources
        for table in DATE_COLUMNS
        if table in sources[s]
    ]
    return (
        union_all([*check_dfs, placeholder_df])
        .groupBy(*keys)
        .agg(
            F.count("filled").alias("row_count"),
            F.count_if("filled").alias("filled_count"),
            F.count_if("malformed").alias("malformed_count"),
        )
    )


def count_malformed_model_dates(raw: Tables) -> DataFrame:
    """Count, per column, rows loaded into the model with a non-empty but unparseable date."""

    def find_malformed_dates(table: str, columns: tuple[str, ...]) -> DataFrame:
        df = raw[table].dropna(subset="type") if table == "observations" else raw[table]
        malformed_cols = F.array(
            *[F.when(is_malformed_date(column), column) for column in columns]
        )
        return df.select(
            _source_table_column(table, "table_name"),
            F.explode(malformed_cols).alias("column_name"),
            F.col("id" if table == "patients" else "patient").alias("patient"),
        ).dropna(subset="column_name")

    return (
        union_all(
            find_malformed_dates(table, columns)
            for table, columns in DATE_COLUMNS.items()
        )
        .groupBy("table_name", "column_name", "patient")
        .count()
        .join(_patient_ids(raw), "patient")
        .groupBy("table_name", "column_name")
        .agg(F.sum("count").alias("row_count"))
    )


def raw_broken_references(raw: Tables) -> DataFrame:
    """Find orphaned patient and encounter IDs, and references to another patient's encounter."""
    foreign_keys = (
        union_all(
            raw[table]
            .select(
                _source_table_column(table),
                "patient",
                optional_string_column(raw[table], "encounter"),
            )
            .toDF("source_table", "patient", "encounter")
            for table in PATIENT_TABLES
        )
        .groupBy("source_table", "patient", "encounter")
        .count()
    )
    encounter_patients = raw["encounters"].select("id", "patient", F.lit(True))
    joined = foreign_keys.join(
        _patient_ids(raw).withColumn("patient_found", F.lit(True)), "patient", "left"
    ).join(
        encounter_patients.toDF("encounter", "owner", "encounter_found"),
        "encounter",
        "left",
    )
    violations = {
        "unknown_patient": F.when(F.isnull("patient_found"), F.col("patient")),
        "unknown_encounter": F.when(F.isnull("encounter_found"), F.col("encounter")),
        "foreign_encounter": F.when(
            F.col("owner") != F.col("patient"), F.col("encounter")
        ),
    }
    return (
        joined.withColumns(violations)
        .unpivot(["source_table", "count"], list(violations), "problem", "reference")
        .dropna(subset="reference")
        .groupBy("source_table", "problem", "reference")
        .agg(F.sum("count").alias("row_count"))
    )


def _target_table(table: str) -> Column:
    """Return the target model table for a known patient's row, or null if there is none."""
    if table == "observations":
        is_numeric = is_numeric_type("type")
        return F.when(is_numeric, model.MEASUREMENT.table).when(
            ~is_numeric, model.OBSERVATION.table
        )
    target_tables = {domain.raw_table: domain.table for domain in model.DOMAINS}
    return F.lit(target_tables.get(table, "visit_occurrence"))


def with_outcome(raw: Tables, table: str) -> DataFrame:
    """Add an ``outcome`` column to a raw table: the target model table or one of `DROP_REASONS`."""
    df = raw[table]
    outcome = (
        F.when(F.isnull("patient"), "null_patient")
        .when(F.col("_unknown"), "unknown_patient")
        .otherwise(F.coalesce(_target_table(table), F.lit("null_type")))
    )
    unknown_patients = materialize(find_unknown_patients(df, _patient_ids(raw)))
    flagged = df.join(
        unknown_patients.withColumn("_unknown", F.lit(True)), "patient", "left"
    )
    return flagged.select(*map(quoted, df.columns), outcome.alias("outcome"))


def get_dropped_rows(raw: Tables, table: str) -> DataFrame:
    """Return the raw rows that are not loaded into any model table, with a ``reason`` column."""
    dropped = with_outcome(raw, table).filter(F.col("outcome").isin(*DROP_REASONS))
    return dropped.withColumnRenamed("outcome", "reason")


def reconcile_row_counts(raw: Tables, dropped: Tables) -> DataFrame:
    """Compute ``row_count`` per raw table and outcome, given each table's `get_dropped_rows`.

    A model table's count is the rows routed to it minus the rows dropped, which avoids joining the
    raw rows to the patients table a second time.
    """
    deltas = []
    for table in PATIENT_TABLES:
        deltas += [
            raw[table].select(
                _source_table_column(table), _target_table(table), F.lit(1)
            ),
            dropped[table].select(
                _source_table_column(table), _target_table(table), F.lit(-1)
            ),
            dropped[table].select(_source_table_column(table), "reason", F.lit(1)),
        ]
    return (
        union_all(df.toDF("source_table", "outcome", "change") for df in deltas)
        .groupBy("source_table", "outcome")
        .agg(F.sum("change").alias("row_count"))
        .filter(F.col("row_count") > 0)
    )
