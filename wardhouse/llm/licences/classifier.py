"""Paragraph-level licence family classification, using only built-in Spark functions.

A logistic regression over unigrams and bigrams predicts a family or the unknown class, and the
prediction is confirmed against that family's templates. The model is embedded in the query plan.
Its size depends only on the templates, so a scan is a single pass with no shuffle or join.
"""

from __future__ import annotations

import json
import random
import re
import zlib
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle, islice, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.corpus import expand_struct, let, text_or_empty
from wardhouse.llm.licences import regression, templates

UNKNOWN = "unknown"
PARAGRAPH_BREAK = "\n"

_EXAMPLES_PER_FAMILY = 240
_WORD_DROPOUT_RATE = 0.1


@dataclass(frozen=True)
class LicenceModel:
    """Calibrated weights by n-gram and class, and each class's templates as sets of bigrams.

    The first class is `UNKNOWN`, and has no templates.
    """

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: list[list[list[str]]]


def train_licence_model(
    documents: DataFrame,
    notices: Mapping[str, Sequence[str]] | None = None,
    max_background: int = 3000,
) -> LicenceModel:
    """Train a model on ``notices`` keyed by family, defaulting to those of 14 common families.

    Each family is learned from its notices, augmented with random word dropout and background text.
    The unknown class is learned from hard negatives and from at most ``max_background`` paragraphs
    sampled from the documents by hash, excluding any that contain a notice. A fifth of all examples
    is held out for probability calibration. ``documents`` may be empty.
    """
    notices = notices or templates.build_notices()
    texts_by_class = [
        [re.findall(r"[^\W_]+", text.lower()) for text in texts]
        for texts in (templates.build_negative_examples(), *notices.values())
    ]
    template_bigrams = [
        [sorted(set(_bigrams(words))) for words in texts]
        for texts in texts_by_class[1:]
    ]
    vocabulary = sorted(
        {g for texts in texts_by_class for w in texts for g in (*w, *_bigrams(w))}
    )
    feature_indices = {ngram: index for index, ngram in enumerate(vocabulary)}
    background = [
        paragraph
        for paragraph in _sample_background(documents, feature_indices, max_background)
        if not any(
            paragraph.issuperset(template)
            for family in template_bigrams
            for template in family
        )
    ]

    examples = _build_training_examples(texts_by_class, background)
    rows = [
        sorted(feature_indices[ngram] for ngram in ngrams if ngram in feature_indices)
        for ngrams, _ in examples
    ]
    labels = [label for _, label in examples]
    holdout_size = len(examples) // 5
    weights = regression.fit(
        regression.SparseDataset(
            rows[holdout_size:], labels[holdout_size:], len(vocabulary)
        ),
        len(texts_by_class),
    )
    holdout = regression.SparseDataset(
        rows[:holdout_size], labels[:holdout_size], len(vocabulary)
    )
    *ngram_weights, intercepts = (
        regression.calibrate(weights, holdout).round(3).tolist()
    )
    nonzero_weights = {
        ngram: row for ngram, row in zip(vocabulary, ngram_weights) if any(row)
    }
    return LicenceModel(
        [UNKNOWN, *notices], intercepts, nonzero_weights, [[], *template_bigrams]
    )


def scan_licences(
    documents: DataFrame,
    model: LicenceModel,
    min_overlap: float = 0.85,
    paragraph_break: str = PARAGRAPH_BREAK,
) -> DataFrame:
    """Detect licence notices and return ``doc_id, licences, findings`` for every row.

    Every paragraph of the text is classified, with ties going to the earlier class. Each paragraph
    not classified as unknown produces a finding: its zero-based index ``paragraph``, ``family``,
    ``probability``, ``overlap`` (the largest fraction of a template's bigrams that it contains), and
    ``confirmed`` if that is at least ``min_overlap``. ``licences`` lists the confirmed families,
    sorted and distinct. Both lists are empty for a null, empty or unlicensed text.
    """

    def classify(paragraph: Column, index: Column) -> Column:
        return let(
            _extract_ngrams(paragraph),
            lambda ngrams: _classify_paragraph(ngrams, index, model, min_overlap),
        )

    findings = F.array_compact(
        F.transform(F.split(text_or_empty(), paragraph_break), classify)
    )
    scanned = documents.select(
        "doc_id", expand_struct(F.struct(findings.alias("findings")))
    )
    confirmed_families = F.filter("findings", lambda finding: finding["confirmed"])[
        "family"
    ]
    return scanned.select(
        "doc_id",
        F.sort_array(F.array_distinct(confirmed_families)).alias("licences"),
        "findings",
    )


def _bigrams(words: Sequence[str]) -> list[str]:
    return [" ".join(pair) for pair in pairwise(words)]


def _extract_ngrams(paragraph: Column) -> Column:
    """Return the lower-cased unigrams and bigrams of a paragraph."""

    def append_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        bigrams = F.transform(
            next_words, lambda word, i: F.concat_ws(" ", words[i], word)
        )
        return F.concat(words, bigrams)

    return let(
        F.regexp_extract_all(F.lower(paragraph), F.lit(r"[\p{L}\p{N}]+"), 0),
        append_bigrams,
    )


def _literal(value: object, data_type: str) -> Column:
    """Build a nested literal, sent to Spark as one JSON string and parsed at planning time."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def _build_map_lookup(
    table: Mapping[str, object], value_type: str
) -> Callable[[Column], Column]:
    """Return a function that looks up a key in a constant table, giving null if it is missing.

    Spark map lookups are linear scans, so the table is split into hash buckets.
    """
    buckets = [{} for _ in range(2 * len(table) + 1)]
    for key, value in table.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    bucket_maps = _literal(buckets, f"array<map<string,{value_type}>>")
    return lambda key: bucket_maps[(F.crc32(key) % len(buckets)).cast("int")][key]


def _known(ngrams: Column, lookup: Callable[[Column], Column]) -> Column:
    return F.array_distinct(F.filter(ngrams, lambda ngram: lookup(ngram).isNotNull()))


def _sample_background(
    documents: DataFrame, feature_indices: dict[str, int], limit: int
) -> list[set[str]]:
    """Return the in-vocabulary n-grams of up to ``limit`` paragraphs, from about as many documents."""
    is_sampled = (
        F.pmod(F.xxhash64("doc_id"), F.lit(max(1, documents.count() // max(limit, 1))))
        == 0
    )
    paragraphs = (
        documents.filter(is_sampled)
        .select(
            "doc_id",
            F.explode(F.split(text_or_empty(), PARAGRAPH_BREAK)).alias("paragraph"),
        )
        .select(F.xxhash64("doc_id", "paragraph").alias("draw"), "paragraph")
    )
    known_ngrams = _known(
        _extract_ngrams(F.col("paragraph")), _build_map_lookup(feature_indices, "int")
    )
    rows = (
        paragraphs.orderBy("draw").limit(limit).select("draw", known_ngrams).collect()
    )
    return [set(ngrams) for _, ngrams in sorted(rows)]


def _build_training_examples(
    texts_by_class: list[list[list[str]]], background: list[set[str]]
) -> list[tuple[set[str], int]]:
    """Return ``(n-grams, class index)`` training examples, shuffled with a fixed seed.

    Word dropout never removes a text's most discriminative word, without which it could match any
    class.
    """
    rng = random.Random(0)
    class_frequency = Counter(
        word for texts in texts_by_class for word in set().union(*texts)
    )
    examples = [
        (paragraph, 0) for paragraph in (*background, *[set()] * _EXAMPLES_PER_FAMILY)
    ]
    for label, texts in enumerate(texts_by_class):
        num_examples = max(_EXAMPLES_PER_FAMILY, 12 * len(texts))
        for words in islice(cycle(texts), num_examples):
            if rng.random() < 0.5:
                rarest_word = min(words, key=class_frequency.get, default=None)
                words = [
                    w
                    for w in words
                    if rng.random() > _WORD_DROPOUT_RATE or w == rarest_word
                ]
            context = (
                rng.choice(background) if background and rng.random() < 0.3 else ()
            )
            examples.append(({*words, *_bigrams(words), *context}, label))
    rng.shuffle(examples)
    return examples


def _classify_paragraph(
    ngrams: Column, index: Column, model: LicenceModel, min_overlap: float
) -> Column:
    """Return the finding for a paragraph's n-grams, or null if the predicted class is unknown."""
    lookup_weights = _build_map_lookup(model.weights, "array<double>")

    def build_finding(logits: Column) -> Column:
        max_logit = F.array_max(logits)
        predicted_class = (F.array_position(logits, max_logit) - 1).cast("int")
        softmax_denominator = F.aggregate(
            logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
        )
        overlaps = F.transform(
            _literal(model.templates, "array<array<array<string>>>")[predicted_class],
            lambda bigrams: F.try_divide(
                F.size(F.array_intersect(ngrams, bigrams)), F.size(bigrams)
            ),
        )
        finding = let(
            F.coalesce(F.array_max(overlaps), F.lit(0.0)),
            lambda overlap: F.struct(
                index.alias("paragraph"),
                F.lit(model.classes)[predicted_class].alias("family"),
                F.round(1 / softmax_denominator, 4).alias("probability"),
                F.round(overlap, 4).alias("overlap"),
                (overlap >= min_overlap).alias("confirmed"),
            ),
        )
        return F.when(logits[0] < max_logit, finding)

    def add_weights(logits: Column, ngram: Column) -> Column:
        return F.zip_with(
            logits, lookup_weights(ngram), lambda logit, weight: logit + weight
        )

    intercepts = _literal(model.intercepts, "array<double>")
    return F.aggregate(
        _known(ngrams, lookup_weights), intercepts, add_weights, build_finding
    )
