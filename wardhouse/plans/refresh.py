"""Build a mapped and validated warehouse from a CSV export, in resumable stages.

Progress is checkpointed on the warehouse's ``refresh`` track. Readers keep seeing the previous
version until the last stage completes, so they never read a partially built warehouse.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.errors import InvalidInputError, MissingInputError
from wardhouse.model import CDM_TABLES, DEFAULT_SOURCE_VOCABULARY, RAW_TABLES
from wardhouse.operators.relational import count_table_rows, union_all
from wardhouse.operators.staging import validate_raw_schema
from wardhouse.operators.vocabulary import (
    DOMAIN_TABLES,
    Vocabularies,
    count_mapped_rows,
    get_source_vocabulary,
)
from wardhouse.plans.build import failed_tests, write_cdm, write_test_results
from wardhouse.plans.load import load_raw_export
from wardhouse.plans.mapping import write_remapped
from wardhouse.plans.outcome import JobResult
from wardhouse.plans.quality import QUALITY_REPORT, write_quality_report
from wardhouse.sources.concept_map import read_concept_map
from wardhouse.sources.files import HadoopPath
from wardhouse.sources.store import Revision, Snapshot, Store

logger = logging.getLogger(__name__)

STAGES = ("load", "build", "test", "remap", "check")
# Metadata key for the refresh inputs. On the published track it marks a completed refresh.
_INPUTS_METADATA_KEY = "refreshed_from"


@dataclass(frozen=True)
class RefreshPipeline:
    """A resumable warehouse refresh. Codes stay unmapped if no ``map_file`` is given."""

    spark: SparkSession
    export_folder: str
    raw_layer: str
    warehouse: str
    map_file: str | None = None
    vocabularies: Vocabularies = DEFAULT_SOURCE_VOCABULARY
    separator: str = ","

    def run(
        self, force: bool = False, stop_after: str | None = None
    ) -> JobResult | None:
        """Run the pending stages and return the result, or None if stopped by ``stop_after``.

        The run is skipped if a refresh with the same inputs has already published the warehouse.
        An incomplete refresh with the same inputs is resumed. Otherwise, or if ``force`` is set,
        the refresh restarts from the first stage.
        """
        if stop_after not in (None, *STAGES):
            raise InvalidInputError(f"There is no stage '{stop_after}'.")
        published_store = Store(self.spark, self.warehouse)
        refresh_store = Store(self.spark, self.warehouse, track="refresh")
        inputs = self._inputs()
        current_snapshot = published_store.latest()
        checkpoint = refresh_store.latest()
        if force or checkpoint.notes.get(_INPUTS_METADATA_KEY) != inputs:
            if not force and current_snapshot.notes.get(_INPUTS_METADATA_KEY) == inputs:
                return self._outcome(current_snapshot)
            self._require_inputs(
                has_warehouse=_INPUTS_METADATA_KEY in current_snapshot.notes
            )
            checkpoint = refresh_store.replace().commit(
                **{_INPUTS_METADATA_KEY: inputs}, stages=[]
            )

        for stage in STAGES[len(checkpoint.notes["stages"]) :]:
            logger.info("Refreshing %s: %s", self.warehouse, stage)
            revision = checkpoint.amend()
            self._run_stage(stage, revision)
            checkpoint = revision.commit(stages=[*checkpoint.notes["stages"], stage])
            if stage == stop_after:
                return None

        version = published_store.latest().version + 1
        new_snapshot = published_store.publish(
            version, checkpoint.entries, {_INPUTS_METADATA_KEY: inputs}
        )
        refresh_store.replace().commit()
        return self._outcome(new_snapshot)

    def _inputs(self) -> dict:
        paths = {
            "export": self.export_folder,
            "raw": self.raw_layer,
            "map": self.map_file,
        }
        return {
            **{
                name: path and HadoopPath(self.spark, path).uri()
                for name, path in paths.items()
            },
            "vocabularies": [
                get_source_vocabulary(table, self.vocabularies)
                for table in DOMAIN_TABLES
            ],
            "separator": self.separator,
        }

    def _require_inputs(self, has_warehouse: bool) -> None:
        if not HadoopPath(self.spark, self.export_folder).exists():
            suffix = "" if has_warehouse else f", and no warehouse at {self.warehouse}"
            raise MissingInputError(
                f"There is no CSV export at {self.export_folder}{suffix}."
            )
        if (
            self.map_file is not None
            and not HadoopPath(self.spark, self.map_file).exists()
        ):
            raise MissingInputError(f"There is no concept map at {self.map_file}.")

    def _raw(self) -> Snapshot:
        return Store(self.spark, self.raw_layer).open("raw layer")

    def _run_stage(self, stage: str, revision: Revision) -> None:
        if stage == "load":
            load_raw_export(
                self.spark, self.export_folder, self.raw_layer, self.separator
            )
            # An incomplete export must fail this stage, so that a retry loads the corrected export.
            validate_raw_schema(self._raw())
        elif stage == "build":
            write_cdm(revision, self._raw())
        elif stage == "test":
            write_test_results(revision, self._raw())
        elif stage == "remap" and self.map_file is not None:
            write_remapped(
                revision, read_concept_map(self.spark, self.map_file), self.vocabularies
            )
        elif stage == "check":
            write_quality_report(self.spark, revision, revision.tables, self._raw())

    def _outcome(self, warehouse: Snapshot) -> JobResult:
        findings = failed_tests(warehouse)
        if QUALITY_REPORT in warehouse:
            failed_checks = (
                warehouse[QUALITY_REPORT]
                .select(F.inline("checks"))
                .filter(~F.col("passed"))
            )
            if not failed_checks.isEmpty():
                findings["Failed quality checks"] = failed_checks
        raw = Store(self.spark, self.raw_layer).latest()
        return JobResult(
            _count_layer_rows(raw, warehouse), self.warehouse, not findings, findings
        )


def _count_layer_rows(raw: Snapshot, warehouse: Snapshot) -> DataFrame:
    """Return row counts per layer and table, with mapped row counts for the domain tables."""
    cdm_counts = count_table_rows({table: warehouse[table] for table in CDM_TABLES})
    layer_counts = {
        "cdm": cdm_counts.join(count_mapped_rows(warehouse), "table_name", "left")
    }
    if raw_tables := {table: raw[table] for table in RAW_TABLES if table in raw}:
        layer_counts["raw"] = count_table_rows(raw_tables)
    return union_all(
        df.select(F.lit(name).alias("layer"), "*") for name, df in layer_counts.items()
    )
