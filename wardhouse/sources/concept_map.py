"""CSV format and reader for the concept map files exchanged with terminologists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.errors import InvalidInputError, MissingInputError
from wardhouse.sources.files import HadoopPath
from wardhouse.sources.tables import optional_string_column, require_columns

# RFC 4180, preserving whitespace. By default Spark escapes with a backslash and trims on write.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The columns selected from the OMOP source_to_concept_map table, with their types.
CONCEPT_MAP_TYPES = {
    "source_code": "string",
    "source_vocabulary_id": "string",
    "source_code_description": "string",
    "target_concept_id": "bigint",
    "target_vocabulary_id": "string",
    "valid_start_date": "date",
    "valid_end_date": "date",
    "invalid_reason": "string",
}
_REQUIRED_COLUMNS = (
    "source_code",
    "source_vocabulary_id",
    "target_concept_id",
    "invalid_reason",
)


def read_concept_map(spark: SparkSession, path: str) -> DataFrame:
    """Read a concept map CSV by column name. Codes stay strings to preserve leading zeros."""
    if not HadoopPath(spark, path).exists():
        raise MissingInputError(f"There is no concept map at {path}.")
    raw_df = spark.read.options(**CSV_OPTIONS, enforceSchema=False).csv(path)
    require_columns(raw_df, path, _REQUIRED_COLUMNS)
    target_id = F.col("target_concept_id")
    invalid_df = raw_df.filter(
        target_id.isNotNull() & target_id.try_cast("bigint").isNull()
    ).select(target_id)
    for (invalid_id,) in invalid_df.take(1):
        raise InvalidInputError(
            f"The target_concept_id {invalid_id!r} in {path} is not an integer."
        )
    return raw_df.select(
        *[
            optional_string_column(raw_df, name).try_cast(dtype).alias(name)
            for name, dtype in CONCEPT_MAP_TYPES.items()
        ]
    )
