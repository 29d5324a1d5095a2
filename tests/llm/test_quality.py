"""Tests for the quality rule ledger against reference counts, and for the classifier on held-out labels."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from playtrail.llm import rule_ledger
from playtrail.llm.neighbour_vote import KnnScorer, compute_term_weights
from playtrail.llm.queries import QUALITY_VERDICTS_SQL, quality_scores, quality_verdicts
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    generate_edge_case_docs,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.sql_comparison import assert_matches_sql

LABEL_SCHEMA = "doc_id long, label int"


def expected_text_stats(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_stats_match_reference_counts(spark):
    multiline_text = "a\n\n \n \na\na\r\na \n#*$%&|<> \U0001f600\xa0x\n\x85\n\x85"
    docs = [
        *generate_edge_case_docs(1),
        (1, multiline_text),
        (2, "a a a"),
        (3, "a a a a"),
        (4, "spam " * 200_000),
    ]
    ledger_df = rule_ledger.build_ledger(
        with_conflicting_columns(
            make_docs_df(spark, docs), "words", "failures", "n_words"
        )
    )
    actual = collect_sorted_rows(
        ledger_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert Counter(actual) == Counter(
        (doc_id, *expected_text_stats(text)) for doc_id, text in docs
    )


def test_filter_drops_low_quality_documents_and_preserves_other_columns(spark, capsys):
    clean_text = generate_text(random.Random(1), 200)
    # Synthetic low-quality texts.
    low_quality_texts = [
        clean_text.replace(" ", "### "),
        clean_text.replace(" ", " | "),
        clean_text.upper(),
        "again " * 99,
        "short",
        "",
        None,
    ]
    docs_df = make_docs_df(
        spark,
        [
            (None, clean_text),
            (1, clean_text),
            (1, clean_text),
            *((1, text) for text in low_quality_texts),
        ],
    )
    filtered_df = rule_ledger.filter_documents(
        with_conflicting_columns(docs_df, "kept", "row")
    )
    assert collect_sorted_rows(filtered_df) == [
        (doc_id, clean_text, "clash", "clash") for doc_id in (None, 1, 1)
    ]
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_ablations_match_applying_policy_without_each_rule(documents):
    ledger_df = rule_ledger.build_ledger(documents)
    policy = rule_ledger.STRICT_POLICY
    baseline_count = rule_ledger.apply_policy(ledger_df, policy).filter("kept").count()
    ablations = rule_ledger.compute_ablations(ledger_df, policy).collect()
    assert len(ablations) == len(rule_ledger.RULES) and any(
        row.n_rescued for row in ablations
    )
    for row in ablations:
        ablated_policy = replace(policy, fatal=tuple(set(policy.fatal) - {row.rule}))
        assert (
            rule_ledger.apply_policy(ledger_df, ablated_policy).filter("kept").count()
            == baseline_count + row.n_rescued
        )
        assert (
            ledger_df.filter(dict(rule_ledger.RULES)[row.rule]).count() == row.n_failing
        )


def test_policy_comparison_matches_applying_both_policies(documents):
    ledger_df = rule_ledger.build_ledger(documents)
    policies = (rule_ledger.BASE_POLICY, rule_ledger.STRICT_POLICY)
    before, after = (
        dict(
            collect_sorted_rows(
                rule_ledger.apply_policy(ledger_df, policy), "doc_id", "kept"
            )
        )
        for policy in policies
    )
    ledger_rows = ledger_df.collect()
    changes = rule_ledger.compare_policies(ledger_df, *policies).collect()
    assert {change[:2] for change in changes} == {
        (False, False),
        (True, False),
        (True, True),
    }
    for change in changes:
        rows = [
            row
            for row in ledger_rows
            if (before[row.doc_id], after[row.doc_id]) == change[:2]
        ]
        rule_names = (rule.name for rule in rule_ledger.RULES)
        failed_rules = [
            name
            for name in rule_names
            if any(row.failures & rule_ledger.build_rule_mask([name]) for row in rows)
        ]
        assert change[2:] == (len(rows), sum(row.n_words for row in rows), failed_rules)
    assert rule_ledger.compare_policies(ledger_df.limit(0), *policies).collect() == []


def test_quality_verdicts_matches_sql(spark, sample_folder):
    assert assert_matches_sql(
        quality_verdicts(spark, sample_folder), QUALITY_VERDICTS_SQL, sample_folder
    )


def test_classifier_meets_per_class_recall_on_held_out_documents(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    labels_df = spark.read.parquet(f"{dataset_dir}/labels.parquet")
    predictions_df = (
        quality_scores(spark, dataset_dir).filter("held_out").join(labels_df, "doc_id")
    )
    confusion_matrix = Counter(
        collect_sorted_rows(predictions_df, "quality", "predicted")
    )
    assert confusion_matrix[1, 1] >= 0.97 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert (
        confusion_matrix[0, 0]
        >= 0.8 * (confusion_matrix[0, 0] + confusion_matrix[0, 1])
        > 0
    )


def test_scores_match_brute_force_weighted_knn(spark):
    rng = random.Random(2)
    docs_df = make_docs_df(
        spark,
        [(doc_id, generate_text(rng, rng.randint(20, 90))) for doc_id in range(300)],
    )
    labels_df = spark.createDataFrame(
        [(doc_id, rng.choice([0, 1, None])) for doc_id in range(100, 400)], LABEL_SCHEMA
    )
    model = KnnScorer.fit(docs_df, labels_df, max_labelled=100, neighbours=7)
    assert len(model.labels) == 100
    for (_, text), (_, score) in zip(
        collect_sorted_rows(docs_df),
        collect_sorted_rows(model.score(docs_df)),
        strict=True,
    ):
        embedding = compute_term_weights(pa.array([text]))[0] @ model.projection
        similarities = model.vectors @ embedding / np.linalg.norm(embedding)
        nearest = np.argsort(similarities)[-7:]
        assert score == pytest.approx(
            np.average(model.labels[nearest], weights=similarities[nearest] ** 8),
            abs=1e-8,
        )


@pytest.mark.parametrize("labelled", [0, 1, 60])
def test_edge_case_scores_depend_only_on_text(spark, labelled):
    docs = generate_edge_case_docs(3)
    docs_df = with_conflicting_columns(
        make_docs_df(spark, docs), "label", "score", "terms"
    )
    labels_df = spark.createDataFrame(
        [(doc[0], index % 2) for index, doc in enumerate(docs[:labelled])] * 2,
        LABEL_SCHEMA,
    )
    scored_rows = KnnScorer.fit(docs_df, labels_df).score(docs_df).collect()
    assert [row.doc_id for row in scored_rows] == [doc_id for doc_id, _ in docs]
    assert all(0 <= row.score <= 1 for row in scored_rows)
    texts = [text or "" for _, text in docs]
    assert len({(text, row.score) for text, row in zip(texts, scored_rows)}) == len(
        set(texts)
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = make_docs_df(spark, [])
    assert (
        KnnScorer.fit(docs_df, spark.createDataFrame([], LABEL_SCHEMA))
        .score(docs_df)
        .collect()
        == []
    )
    assert (
        rule_ledger.compute_ablations(rule_ledger.build_ledger(docs_df)).collect() == []
    )
