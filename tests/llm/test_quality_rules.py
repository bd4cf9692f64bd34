import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_ROWS, to_multiset, generate_text, split_words
from wardhouse.llm import queries
from wardhouse.llm.quality.decision_lists import Condition, Rule, learn_rules
from wardhouse.llm.quality.filtering import (
    drop_low_quality,
    learn_quality_rules,
    evaluate_quality,
)
from wardhouse.operators.relational import create_literal_df

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def expected_statistics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def test_statistics_match_brute_force(corpus):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "a\n", "# ", "\n", " \n", "🙂\r\n"]
    rows = [(100 + n, "".join(rng.choices(fragments, k=n))) for n in range(80)]
    rows += [
        *EDGE_CASE_ROWS,
        (20, "a a a a a a"),
        (21, "a a a a a"),
        (22, (generate_text(1, 9000) + "\n") * 2),
    ]
    actual = evaluate_quality(corpus(rows), []).select(*BASE_COLUMNS, "kept").collect()
    assert to_multiset(row[:-1] for row in actual) == to_multiset(
        expected_statistics(*row) for row in rows
    )
    assert all(row.kept != row.base_failed for row in actual)


def test_scales_to_500k_word_document(corpus):
    (row,) = evaluate_quality(
        corpus([(1, f"{generate_text(1, 1000)} " * 500)]), []
    ).collect()
    assert row.n_words == row.n_repeat_words == 500_000


def test_query_computes_statistics_without_shuffle_or_python_udfs(
    spark, sample_dir, sample_rows, capsys
):
    quality_df = queries.quality_rules(spark, sample_dir)
    expected = [expected_statistics(*row) for row in sample_rows]
    assert to_multiset(quality_df.select(BASE_COLUMNS).collect()) == to_multiset(
        expected
    )
    quality_df.explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)


def test_learns_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in "abcd"}
    true_labels = (features["a"] > 0.7) & (features["b"] <= 0.4) | (
        features["c"] > 0.95
    )
    rules = learn_rules(features, true_labels ^ (rng.random(6000) < 0.02))
    assert len(rules) <= 5
    assert (
        np.mean(np.any([rule.holds(features) for rule in rules], axis=0) == true_labels)
        > 0.99
    )


def test_constant_features_or_labels_yield_no_rules():
    assert learn_rules({"a": np.ones(20)}, np.arange(20) < 10) == []
    assert learn_rules({"a": np.arange(20.0)}, np.ones(20, bool)) == []


def test_learned_rules_generalize_to_held_out_documents(spark, large_sample_dir):
    docs = queries.read_table(spark, large_sample_dir)
    labels_df = queries.read_table(spark, large_sample_dir, "labels")
    is_held_out = F.xxhash64("doc_id", F.lit(1)) % 3 == 0
    rules = learn_quality_rules(docs, labels_df.filter(~is_held_out))
    quality_df = evaluate_quality(docs.filter(is_held_out), rules).filter(
        ~F.col("base_failed")
    )
    confusion_matrix = Counter(
        map(
            tuple,
            quality_df.join(labels_df, "doc_id").select("quality", "kept").collect(),
        )
    )
    assert confusion_matrix[1, False] <= 0.003 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_reports_first_matching_rule(corpus):
    rules = [
        Rule((Condition("word_count", True, threshold),)) for threshold in (50, 20)
    ]
    docs = corpus([(n, generate_text(n, n)) for n in (5, 20, 30, 60)])
    quality_df = evaluate_quality(docs, rules).select("doc_id", "rule", "kept")
    assert to_multiset(quality_df.collect()) == to_multiset(
        [
            (5, None, False),
            (20, None, True),
            (30, "word_count > 20", False),
            (60, "word_count > 50", False),
        ]
    )
    assert (
        drop_low_quality(docs, rules).collect() == docs.filter("doc_id = 20").collect()
    )


def test_handles_null_duplicate_and_conflicting_labels(spark, corpus):
    rows = [
        (n, generate_text(n, 40).replace(" ", " | " if n < 10 else " "))
        for n in range(30)
    ]
    labels = [(n, int(n >= 10)) for n in range(30)] * 2
    labels += [(None, 0), (11, None), (12, 0), (99, 0)]
    labels = create_literal_df(spark, labels, "doc_id long, quality int")
    (rule,) = learn_quality_rules(corpus(rows + [(13, None)]), labels)
    assert str(rule).startswith("symbols_per_word > 0.2")
    assert learn_quality_rules(corpus(rows), labels.limit(0)) == []
    assert learn_quality_rules(corpus([]), labels) == []
    assert evaluate_quality(corpus([]), [rule]).collect() == []
