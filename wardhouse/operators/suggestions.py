"""Suggest standard concepts for unmapped codes, for review by a terminologist."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.text import extract_distinct_words
from wardhouse.model import DOMAINS, raw_table_name
from wardhouse.operators.relational import (
    top_n_per_group,
    create_literal_df,
    lookup,
    union_all,
)
from wardhouse.operators.similarity import set_similarity_join
from wardhouse.operators.vocabulary import (
    is_active,
    filter_standard_concepts,
    filter_unmapped,
)
from wardhouse.sources.scratch import materialize

_MIN_SYNONYM_EXAMPLES = 3
_MIN_SYNONYM_SHARE = 0.5
_WEIGHT_SCALE = 1000


def _tokenise_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.dropna(subset=["code", "description"])
        .withColumnRenamed("code", "source_code")
        .withColumn("words", extract_distinct_words("description"))
    )


def _tokenise_concepts(concepts: DataFrame) -> DataFrame:
    return filter_standard_concepts(concepts).select(
        "concept_id",
        "concept_name",
        "domain_id",
        "concept_class_id",
        extract_distinct_words("concept_name").alias("words"),
    )


def concept_candidates(
    labels: DataFrame,
    concept_map: DataFrame,
    concepts: DataFrame,
    domain_id: str = "Condition",
    min_score: float = 0.4,
    top_n: int = 5,
) -> DataFrame:
    """Return the ``top_n`` concepts for each unmapped label, ranked by word-set similarity."""
    unmapped_labels = filter_unmapped(_tokenise_labels(labels), concept_map)
    targets = _tokenise_concepts(concepts).filter(F.col("domain_id") == domain_id)
    # Identical word sets tie on score and the lowest ids win ties, so prune the rest early.
    candidates = top_n_per_group(targets, ["words"], [F.asc("concept_id")], top_n).drop(
        "position"
    )
    scored = set_similarity_join(unmapped_labels, targets, min_score).join(
        candidates.withColumnRenamed("words", "right_words"), "right_words"
    )
    ranked = top_n_per_group(
        scored, ["left_words"], [F.desc("score"), F.asc("concept_id")], top_n
    )
    return lookup(
        unmapped_labels, ranked.withColumnRenamed("left_words", "words"), "words"
    ).select(
        "source_code", "description", "position", "concept_id", "concept_name", "score"
    )


@dataclass(frozen=True)
class MappingModel:
    """Statistics relating labels to concept names, learned from accepted mappings.

    ``synonyms`` (``word, meaning``) maps concept name words to equivalent label words, such as
    "sudden" to "acute". ``agreement`` (``word, agreement``) is how often a word that occurs on one
    side of a mapping occurs on both; it is near 0 for uninformative words such as "disorder".
    ``class_rates`` (``domain_id, concept_class_id, preference``) is the selection rate of each
    concept class, relative to the highest rate in its domain.
    """

    synonyms: DataFrame
    agreement: DataFrame
    class_rates: DataFrame


def _learn_synonyms(examples: DataFrame) -> DataFrame:
    """Infer synonyms from words that consistently replace a label word in concept names."""
    substitutions = examples.select(
        F.explode(F.array_except("name_words", "words")).alias("word"),
        F.array_except("words", "name_words").alias("dropped"),
    )
    added_counts = substitutions.groupBy("word").agg(F.count("*").alias("added"))
    dropped_counts = (
        examples.select(
            F.explode(F.array_except("words", "name_words")).alias("meaning")
        )
        .groupBy("meaning")
        .agg(F.count("*").alias("dropped"))
    )
    cooccurrences = substitutions.select("word", F.explode("dropped").alias("meaning"))
    cooccurrences = cooccurrences.groupBy("word", "meaning").count()
    candidates = (
        lookup(lookup(cooccurrences, added_counts, "word"), dropped_counts, "meaning")
        .withColumn("share", F.col("count") / F.greatest("added", "dropped"))
        .filter(
            (F.col("count") >= _MIN_SYNONYM_EXAMPLES)
            & (F.col("share") > _MIN_SYNONYM_SHARE)
        )
    )
    best = top_n_per_group(candidates, ["word"], [F.desc("share"), F.asc("meaning")], 1)
    return best.select("word", "meaning")


def _apply_synonyms(df: DataFrame, words_col: str, synonyms: DataFrame) -> DataFrame:
    """Replace each word in the ``words_col`` array with its synonym, if it has one."""
    normalised = (
        df.select(words_col)
        .distinct()
        .withColumn("word", F.explode(words_col))
        .join(synonyms, "word", "left")
        .groupBy(words_col)
        .agg(
            F.sort_array(F.collect_set(F.coalesce("meaning", "word"))).alias(
                "_meanings"
            )
        )
    )
    return (
        lookup(df, normalised, words_col)
        .drop(words_col)
        .withColumnRenamed("_meanings", words_col)
    )


def fit_mapping_model(examples: DataFrame, targets: DataFrame) -> MappingModel:
    """Fit a model on ``words, name_words, concept_id`` examples and the target concepts."""
    synonyms = materialize(_learn_synonyms(examples))
    normalised = _apply_synonyms(
        _apply_synonyms(examples, "words", synonyms), "name_words", synonyms
    )
    on_both_sides = F.array_contains(
        F.array_intersect("words", "name_words"), F.col("word")
    )
    agreement = (
        normalised.withColumn("word", F.explode(F.array_union("words", "name_words")))
        .groupBy("word")
        .agg(((F.count_if(on_both_sides) + 2) / (F.count("*") + 2)).alias("agreement"))
    )
    chosen_concepts = examples.select("concept_id", F.lit(1).alias("chosen")).distinct()
    max_rate = F.max("rate").over(Window.partitionBy("domain_id"))
    class_rates = (
        targets.join(chosen_concepts, "concept_id", "left")
        .groupBy("domain_id", "concept_class_id")
        .agg((F.count("chosen") / F.count("*")).alias("rate"))
        .withColumn(
            "preference", F.coalesce(F.try_divide("rate", max_rate), F.lit(1.0))
        )
        .drop("rate")
    )
    return MappingModel(synonyms, agreement, class_rates)


def suggest_concepts(
    label_dictionary: DataFrame,
    concept_map: DataFrame,
    concepts: DataFrame,
    min_similarity: float = 0.35,
    top_n: int = 5,
) -> DataFrame:
    """Rank up to ``top_n`` standard concepts per unmapped code from `build_label_dictionary`.

    Codes that are already mapped are the training examples for a `MappingModel`. Labels and concept
    names are then compared after applying the learned synonyms, with each word weighted by its
    inverse document frequency and learned agreement. ``similarity`` is the weighted share of
    words in common; ``score`` lowers it by up to half for rarely selected concept classes.
    """
    spark = label_dictionary.sparkSession
    domain_pairs = {
        (raw_table_name(d.raw_table), domain_id)
        for d in DOMAINS
        for domain_id in d.concept_domains
    }
    table_domains = create_literal_df(
        spark, sorted(domain_pairs), "source_table string, domain_id string"
    )
    labels = materialize(
        _tokenise_labels(label_dictionary).join(table_domains, "source_table")
    )
    targets = _tokenise_concepts(concepts)
    active_mappings = concept_map.filter(is_active()).select(
        "source_code", F.col("target_concept_id").alias("concept_id")
    )
    examples = materialize(
        labels.join(active_mappings.distinct(), "source_code")
        .join(
            targets.withColumnRenamed("words", "name_words"),
            ["concept_id", "domain_id"],
        )
        .select("words", "name_words", "concept_id")
        .distinct()
    )
    model = fit_mapping_model(examples, targets)

    corpus = union_all(
        [
            filter_unmapped(labels, concept_map),
            lookup(targets, model.class_rates, ["domain_id", "concept_class_id"]),
        ]
    )
    corpus = materialize(_apply_synonyms(corpus, "words", model.synonyms))
    unmapped_labels = corpus.filter(F.isnull("concept_id")).select(*labels.columns)
    targets = corpus.filter(F.col("concept_id").isNotNull()).select(
        *targets.columns, "preference"
    )
    pairs = set_similarity_join(
        unmapped_labels, targets, min_similarity, _compute_word_weights(corpus, model)
    )
    return _rank_suggestions(unmapped_labels, targets, pairs, top_n)


def _compute_word_weights(corpus: DataFrame, model: MappingModel) -> DataFrame:
    """Weight each word by inverse document frequency times agreement, scaled to an integer."""
    frequencies = (
        corpus.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    idf = F.log1p(corpus.count() / F.col("count"))
    weight = F.ceil(_WEIGHT_SCALE * idf * F.coalesce("agreement", F.lit(1.0)))
    return frequencies.join(model.agreement, "word", "left").select(
        "word", weight.alias("weight")
    )


def _rank_suggestions(
    unmapped_labels: DataFrame, targets: DataFrame, pairs: DataFrame, top_n: int
) -> DataFrame:
    """Return the top concepts per code, scoring each against the code's best-matching label."""
    by_preference = [F.desc("preference"), F.asc("concept_id")]
    candidates = top_n_per_group(targets, ["domain_id", "words"], by_preference, top_n)
    by_score = [F.desc("score"), F.asc("concept_id")]
    scored = (
        pairs.toDF("label_words", "words", "similarity")
        .join(candidates.drop("position"), "words")
        .withColumn("score", F.col("similarity") * (1 + F.col("preference")) / 2)
        .withColumn("words", F.col("label_words"))
    )
    top_per_word_set = top_n_per_group(scored, ["domain_id", "words"], by_score, top_n)
    code_keys = ["source_table", "source_code"]
    scores_per_code = (
        lookup(unmapped_labels, top_per_word_set, ["domain_id", "words"])
        .groupBy(*code_keys, "concept_id", "concept_name")
        .agg(F.max(F.struct("score", "similarity", "description")).alias("best"))
        .select(*code_keys, "concept_id", "concept_name", "best.*")
    )
    return top_n_per_group(scores_per_code, code_keys, by_score, top_n).select(
        *code_keys,
        "description",
        "position",
        "concept_id",
        "concept_name",
        "similarity",
        "score",
    )
