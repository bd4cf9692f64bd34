"""Population-level analytics: prevalence, incidence, comorbidity and treatment patterns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.counting import total
from wardhouse.functions.parsing import is_finite
from wardhouse.model import (
    BODY_MASS_INDEX,
    CONDITION,
    DRUG,
    INPATIENT,
    MEASUREMENT,
    PROCEDURE,
)
from wardhouse.operators.measurements import DAYS_PER_YEAR
from wardhouse.operators.relational import lookup
from wardhouse.records import Records, require_raw_column
from wardhouse.sources.scratch import materialize

_STRATA_COLUMNS = ["gender", "birth_decade"]
# Maximum number of a patient's codes that a single row pairs with all subsequent codes.
_CODES_PER_SLICE = 32


def condition_prevalence_strata(records: Records) -> DataFrame:
    """Compute prevalence per code by gender and birth decade, with subtotals labelled ``all``."""
    decade = (F.floor(F.year("birth_date") / 10) * 10).cast("string")
    patients = records.patients.select(
        "patient", "gender", F.coalesce(decade, F.lit("unknown")).alias("birth_decade")
    )

    def count_with_subtotals(
        df: DataFrame, keys: list[str], output_col: str
    ) -> DataFrame:
        # Strata are disjoint, so subtotals can be summed from the per-stratum counts.
        counts = df.groupBy(*keys, *_STRATA_COLUMNS).count()
        levels = [
            keys + level
            for level in (_STRATA_COLUMNS, _STRATA_COLUMNS[:1], _STRATA_COLUMNS[1:], [])
        ]
        subtotals = counts.groupingSets(levels, *keys, *_STRATA_COLUMNS).agg(
            F.sum("count").alias(output_col)
        )
        return subtotals.fillna("all", _STRATA_COLUMNS)

    cases = records.histories(CONDITION).join(patients, "patient")
    return (
        count_with_subtotals(cases, ["code"], "patient_count")
        .join(count_with_subtotals(patients, [], "population"), _STRATA_COLUMNS)
        .select("code", *_STRATA_COLUMNS, "patient_count", "population")
        .withColumn("prevalence", F.col("patient_count") / F.col("population"))
    )


def condition_incidence(records: Records) -> DataFrame:
    """Compute incidence per 1,000 person-years at risk for each code and year with a case.

    A patient is at risk for a code until its first diagnosis. To avoid a cross join of patients
    and codes, days at risk are computed as total observed days minus post-onset days.
    """
    start = F.col("period_start")
    end = F.col("period_end")
    onset = F.col("first_date")
    periods = records.observation_periods().filter(start <= end)
    onsets = records.histories(CONDITION).join(periods, "patient").filter(onset <= end)
    cases = (
        onsets.filter(onset >= start)
        .groupBy("code", F.year(onset).alias("calendar_year"))
        .agg(F.count("*").alias("case_count"))
    )
    observed_days = _sum_days_per_year(periods, [], start, end, "observed")
    post_onset_start = F.greatest(F.date_add(onset, 1), start)
    post_onset_days = _sum_days_per_year(
        onsets.filter(onset < end), ["code"], post_onset_start, end, "affected"
    )
    days_at_risk = F.col("observed") - F.coalesce("affected", F.lit(0))
    return (
        lookup(
            cases.join(post_onset_days, ["code", "calendar_year"], "left"),
            observed_days,
            "calendar_year",
        )
        .select(
            "code", "calendar_year", "case_count", days_at_risk.alias("days_at_risk")
        )
        .withColumn(
            "rate", 1000 * DAYS_PER_YEAR * F.col("case_count") / F.col("days_at_risk")
        )
    )


def _sum_days_per_year(
    intervals: DataFrame, keys: list[str], start: Column, end: Column, output_col: str
) -> DataFrame:
    """Sum interval days per calendar year, pre-aggregating before exploding by year."""

    def year_end(year: Column) -> Column:
        return F.make_date(year, F.lit(12), F.lit(31))

    year = F.col("calendar_year")
    return (
        intervals.groupBy(
            *keys, F.year(start).alias("first_year"), F.year(end).alias("last_year")
        )
        .agg(
            F.count("*").alias("spans"),
            F.sum(F.dayofyear(start) - 1).alias("days_before"),
            F.sum(F.datediff(year_end(F.year(end)), end)).alias("days_after"),
        )
        .withColumn("calendar_year", F.explode(F.sequence("first_year", "last_year")))
        .groupBy(*keys, year)
        .agg(
            (
                total(F.col("spans") * F.dayofyear(year_end(year)))
                - total("days_before", year == F.col("first_year"))
                - total("days_after", year == F.col("last_year"))
            ).alias(output_col)
        )
    )


def comorbidity_pairs(records: Records, min_patients: int = 5) -> DataFrame:
    """Return condition code pairs that co-occur in at least ``min_patients`` patients, with lift.

    Infrequent codes are pruned first. Each patient's remaining codes are collected into a sorted
    array, bounded by the vocabulary size. Identical arrays are aggregated, and long ones are
    sliced to distribute the work across tasks. Pairs are expanded only within a task's partial
    aggregation, before the shuffle.
    """
    histories = records.histories(CONDITION)
    frequent_codes = materialize(
        histories.groupBy("code").count().filter(F.col("count") >= min_patients)
    )
    codes = F.col("codes")
    slice_starts = F.sequence(F.lit(1), F.size(codes), F.lit(_CODES_PER_SLICE))
    slices = (
        histories.join(frequent_codes, "code", "left_semi")
        .groupBy("patient")
        .agg(F.sort_array(F.collect_list("code")).alias("codes"))
        .filter(F.size(codes) > 1)
        .withColumn("start", F.explode(slice_starts))
        .groupBy(F.slice(codes, F.col("start"), F.size(codes)).alias("codes"))
        .count()
    )
    prefix_codes = F.posexplode(F.slice(codes, 1, _CODES_PER_SLICE)).alias(
        "place", "code_a"
    )
    pairs = (
        slices.select("*", prefix_codes)
        .withColumn(
            "code_b", F.explode(F.slice(codes, F.col("place") + 2, F.size(codes)))
        )
        .groupBy("code_a", "code_b")
        .agg(F.sum("count").alias("both_count"))
        .filter(F.col("both_count") >= min_patients)
    )
    population = float(records.patients.count())
    return (
        pairs.join(frequent_codes.toDF("code_a", "count_a"), "code_a")
        .join(frequent_codes.toDF("code_b", "count_b"), "code_b")
        .select("code_a", "code_b", "both_count", "count_a", "count_b")
        .withColumn(
            "lift",
            F.col("both_count")
            * population
            / (F.col("count_a").cast("double") * F.col("count_b")),
        )
    )


def treatment_pathways(records: Records) -> DataFrame:
    """Return drug sequences, ordered by first use, and their patient share per ``reasoncode``."""
    has_code_and_reason = (F.col("code") != "") & (F.col("reasoncode") != "")
    first_exposures = (
        require_raw_column(records.all_events(DRUG), "reasoncode")
        .filter(has_code_and_reason)
        .groupBy("patient", "reasoncode", "code")
        .agg(F.min("start_date").alias("first_date"))
        .dropna(subset="first_date")
    )
    pathways = (
        records.known(first_exposures)
        .groupBy("patient", "reasoncode")
        .agg(
            F.sort_array(F.collect_list(F.struct("first_date", "code")))["code"].alias(
                "drugs"
            )
        )
        .groupBy("reasoncode", F.array_join("drugs", " > ").alias("pathway"))
        .agg(
            F.max(F.size("drugs")).alias("drug_count"),
            F.count("*").alias("patient_count"),
        )
    )
    treated_counts = pathways.groupBy("reasoncode").agg(
        F.sum("patient_count").alias("treated")
    )
    share = F.col("patient_count") / F.col("treated")
    return lookup(pathways, treated_counts, "reasoncode").select(
        *pathways.columns, share.alias("share")
    )


def patient_summary(records: Records, as_of_year: int) -> DataFrame:
    """Build one row per patient with age, care utilisation, distinct code counts and latest BMI."""
    visit_stats = (
        records.all_visits()
        .groupBy("patient")
        .agg(
            F.count("*").alias("visit_count"),
            F.count_if(F.col("visit_concept_id") == INPATIENT).alias("inpatient_count"),
            F.max("start_date").alias("last_visit_date"),
        )
    )
    domain_cols = {
        CONDITION: "condition_codes",
        DRUG: "drug_codes",
        PROCEDURE: "procedure_codes",
    }
    code_counts = (
        records.histories(*domain_cols)
        .groupBy("patient")
        .agg(
            *[
                F.count_if(F.col("domain") == d.table).alias(name)
                for d, name in domain_cols.items()
            ]
        )
    )
    is_valid_bmi = (
        (F.col("code") == BODY_MASS_INDEX)
        & F.col("start_date").isNotNull()
        & is_finite("value_as_number")
    )
    measurements = records.all_events(MEASUREMENT)
    measurement_counts = measurements.groupBy("patient").agg(
        F.count("*").alias("measurement_count")
    )
    latest_value = F.max(F.struct("start_date", "value_as_number"))["value_as_number"]
    latest_bmi = (
        measurements.filter(is_valid_bmi)
        .groupBy("patient")
        .agg(latest_value.alias("last_bmi"))
    )
    age = F.coalesce(F.year("death_date"), F.lit(as_of_year)) - F.year("birth_date")
    summary = records.patients.select("patient", age.alias("age"))
    for features in (visit_stats, code_counts, measurement_counts, latest_bmi):
        summary = summary.join(features, "patient", "left")
    count_cols = [
        "visit_count",
        "inpatient_count",
        *domain_cols.values(),
        "measurement_count",
    ]
    return summary.fillna(0, count_cols)
