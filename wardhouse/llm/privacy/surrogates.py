"""Pseudonymise personal data with keyed surrogates that are unique across the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardhouse.errors import InvalidInputError
from wardhouse.llm.batches import split_batches
from wardhouse.llm.corpus import document_id, row_key, valid_utf8_text, workspace
from wardhouse.llm.privacy.entities import find_entities
from wardhouse.llm.privacy.generation import match_mention_format, generate_surrogate
from wardhouse.operators.relational import union_all
from wardhouse.sources.scratch import materialize, materialize_and_count
from wardhouse.workers import distribute_package

# Each pass over the unassigned entities tries the attempt numbers between two consecutive bounds.
_ATTEMPT_BOUNDS = (0, 1, 8, 16, 32, 64, 128)
_ENTITY_KEY_COLUMNS = ["kind", "value"]
_MENTION_SCHEMA = pa.schema(
    {
        "row_key": pa.string(),
        "start": pa.int64(),
        "kind": pa.string(),
        "value": pa.string(),
    }
)
_REPLACEMENT_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
)
_REWRITTEN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "replacements": pa.list_(_REPLACEMENT_TYPE),
    }
)


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """Return ``doc_id``, the pseudonymised ``text`` and its ``replacements`` (kind and new span).

    Each entity detected by `find_entities` gets a surrogate of the same kind, gender, script and
    format. All mentions of an entity share that surrogate, across documents and formatting
    variants. Surrogates are unique per entity and never equal an original value in the corpus. The
    result is deterministic for a given ``key`` and corpus; across corpora, only the surrogates of
    colliding entities may differ.

    Null texts and texts without entities are unchanged. Surrogates can be recomputed from the key
    and attempt number, so only the few mentions whose first attempt collided are joined back to
    the documents. Original values are deleted from the scratch directory before this returns.
    """
    if not key:
        raise InvalidInputError("Surrogates need a secret key.")
    key_bytes = key.encode()

    def rewrite_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows = [_rewrite_document(key_bytes, **row) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, _REWRITTEN_SCHEMA)

    distribute_package(documents.sparkSession)
    with workspace(documents.sparkSession) as result_path:
        texts = documents.select(row_key(), valid_utf8_text())
        mentions = materialize(
            texts.mapInArrow(_extract_mentions, from_arrow_schema(_MENTION_SCHEMA))
        )
        retried_entities = assign_surrogates(mentions, key_bytes).where(
            F.col("attempt") > 0
        )
        attempts = F.map_from_entries(
            F.collect_set(F.struct("start", "attempt"))
        ).alias("attempts")
        attempts_by_row = materialize(
            mentions.join(retried_entities, _ENTITY_KEY_COLUMNS)
            .groupBy("row_key")
            .agg(attempts),
            path=result_path,
        )
    texts = documents.select(
        document_id(), row_key(), F.make_valid_utf8("text").alias("text")
    )
    joined = texts.join(attempts_by_row, "row_key", "left").drop("row_key")
    return joined.mapInArrow(rewrite_batches, from_arrow_schema(_REWRITTEN_SCHEMA))


def assign_surrogates(mentions: DataFrame, key: bytes) -> DataFrame:
    """Return ``kind, value, attempt, surrogate`` for each distinct ``kind, value`` in ``mentions``.

    A candidate is rejected if it equals an original value or is already assigned. When entities
    collide on a candidate, it goes to the lowest attempt number, with ties broken by
    ``kind, value``.
    """

    @F.arrow_udf("string")
    def generate_candidates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        entities = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())
        return pa.array(
            [generate_surrogate(key, *entity) for entity in entities], pa.string()
        )

    entities = mentions.select(_ENTITY_KEY_COLUMNS).distinct()
    unassigned, unassigned_count = materialize_and_count(entities, F.count("*"))
    used_values = unassigned.select(F.col("value").alias("surrogate"))
    assignment_dfs = []
    for start, end in pairwise(_ATTEMPT_BOUNDS):
        attempt = F.explode(F.sequence(F.lit(start), F.lit(end - 1)))
        assigned, assigned_count = materialize_and_count(
            unassigned.withColumn("attempt", attempt)
            .withColumn(
                "surrogate", generate_candidates(*_ENTITY_KEY_COLUMNS, "attempt")
            )
            .groupBy("surrogate")
            .agg(F.min(F.struct("attempt", *_ENTITY_KEY_COLUMNS)).alias("claim"))
            .join(used_values, "surrogate", "left_anti")
            .select("claim.*", "surrogate")
            .groupBy(_ENTITY_KEY_COLUMNS)
            .agg(F.min("attempt"), F.min_by("surrogate", "attempt"))
            .toDF(*_ENTITY_KEY_COLUMNS, "attempt", "surrogate"),
            F.count("*"),
        )
        assignment_dfs.append(assigned)
        unassigned_count -= assigned_count
        if not unassigned_count:
            return union_all(assignment_dfs)
        unassigned = materialize(
            unassigned.join(assigned, _ENTITY_KEY_COLUMNS, "left_anti")
        )
        used_values = used_values.union(assigned.select("surrogate"))
    raise InvalidInputError(
        f"{unassigned_count} entities have a format with no unused value left."
    )


def _extract_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        mentions = [
            {"row_key": row["row_key"], **entity._asdict()}
            for row in batch.to_pylist()
            for entity in find_entities(row["text"])
        ]
        yield pa.RecordBatch.from_pylist(mentions, _MENTION_SCHEMA)


def _rewrite_document(
    key: bytes,
    doc_id: int | None,
    text: str | None,
    attempts: list[tuple[int, int]] | None,
) -> dict:
    attempt_by_start = dict(attempts or ())
    parts, replacements, cursor, shift = [], [], 0, 0
    for start, end, kind, value in find_entities(text or ""):
        surrogate = generate_surrogate(key, kind, value, attempt_by_start.get(start, 0))
        formatted = match_mention_format(text[start:end], kind, surrogate)
        parts += [text[cursor:start], formatted]
        replacements.append((kind, start + shift, start + shift + len(formatted)))
        cursor = end
        shift = shift + len(formatted) - (end - start)
    new_text = "".join([*parts, text[cursor:]]) if parts else text
    return {"doc_id": doc_id, "text": new_text, "replacements": replacements}
