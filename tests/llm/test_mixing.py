"""Tests that source mixing targets match exact arithmetic and shard composition follows the expected distribution."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from playtrail.llm.mixing import (
    make_round_robin_weigher,
    materialize_mixture,
    plan_mixture,
)
from playtrail.llm.queries import source_mixture
from playtrail.session import session_settings
from tests.builders import collect_sorted_rows
from tests.llm.corpora import generate_text, with_conflicting_columns, split_words

SCHEMA = "doc_id long, source string, text string"
CYCLING_WEIGHTS = make_round_robin_weigher(1, 2, 3)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    sources = (
        ["big"] * 200
        + ["Mid", "é", "\U0001d4b3", "～"] * 25
        + ["src10", "src9", "", None] * 3
    )
    docs = [
        (doc_id, source, generate_text(rng, rng.randint(1, 80)))
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        (900, "big", None),
        (901, "void", " \n"),
        (None, "Mid", "no id"),
        (902, "big", generate_text(rng, 9000)),
    ]
    return [*docs, *edge_cases, docs[0], docs[-1]]


def compute_exact_targets(sizes: dict[str | None, int]) -> dict[str | None, Fraction]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def sum_by_key(pairs) -> Counter:
    totals = Counter()
    for key, value in pairs:
        totals[key] += value
    return totals


def test_each_source_meets_its_target_word_count(spark, rows):
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA),
        "size",
        "weight",
        "shard",
        "fingerprint",
        "row",
    )
    mixture = plan_mixture(docs_df, CYCLING_WEIGHTS, block_words=16, shard_blocks=4)
    sizes = sum_by_key((source, len(split_words(text))) for _, source, text in rows)
    targets = compute_exact_targets(sizes)
    documents = mixture.documents.collect()
    assert Counter(row[:3] for row in documents) == Counter(
        (*row[:2], len(split_words(row[2]))) for row in rows
    )
    for row in documents:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert 0 <= row.taken <= 3 * row.size
    sampled_words = sum_by_key((row.source, row.taken) for row in documents)
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )

    mixed_rows = materialize_mixture(docs_df, mixture.draws).collect()
    assert (
        len({row.shard for row in mixed_rows}) > 100
        and max(row.shard for row in mixed_rows) > 256
    )
    assert len({(row.shard, row.position) for row in mixed_rows}) == len(mixed_rows)
    assert (
        +sum_by_key(
            (row.document.source, len(split_words(row.document.text)))
            for row in mixed_rows
        )
        == +sampled_words
    )
    texts = {doc_id: text for doc_id, _, text in rows}
    assert all(
        texts[row.document.doc_id].startswith(row.document.text) and row.document.shard
        for row in mixed_rows
    )


def test_whole_document_mixture_depends_on_seed_not_partitioning(spark, rows):
    def collect_draws(docs_df, seed):
        mixture = plan_mixture(
            docs_df,
            CYCLING_WEIGHTS,
            whole_documents=True,
            block_words=64,
            shard_blocks=8,
            seed=seed,
        )
        return collect_sorted_rows(mixture.draws)

    docs_df = spark.createDataFrame(rows, SCHEMA)
    baseline = collect_draws(docs_df, 1)
    assert all(size == words for *_, size, words in baseline)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_draws(docs_df.repartition(5), 1)
            == baseline
            != collect_draws(docs_df, 2)
        )


def test_shards_have_equal_size_and_hypergeometric_variance(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id % 4 = 0, 'a', 'b') AS source", "'word' AS text"
    )
    draws_df = plan_mixture(
        docs_df, make_round_robin_weigher(1, 3), block_words=1, shard_blocks=50
    ).draws
    shard_counts_df = (
        draws_df.groupBy("shard").pivot("source", ["a", "b"]).count().fillna(0)
    )
    _, rare_counts, common_counts = np.array(collect_sorted_rows(shard_counts_df)).T
    assert set(rare_counts + common_counts) == {50} and rare_counts.sum() == 5000
    assert rare_counts.var() == pytest.approx(50 * 0.25 * 0.75, rel=0.2)


def test_sources_sharing_a_bucket_keep_quotas_and_spread_across_shards(spark):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, NULL, string(id)) AS source", "'word' AS text"
    )

    def weight_by_size(sources_df):
        return sources_df.withColumn("weight", sources_df.source_size)

    draws = plan_mixture(
        docs_df, weight_by_size, block_words=1, shard_blocks=200, colours=7
    ).draws.collect()
    assert sorted(draw.doc_id for draw in draws) == list(range(6000))
    assert Counter(draw.shard for draw in draws) == dict.fromkeys(range(30), 200)
    hot_source_counts = Counter(draw.shard for draw in draws if draw.source is None)
    assert all(35 < hot_source_counts[shard] < 100 for shard in range(30))


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_input_without_words_returns_no_draws(spark, rows):
    mixture = plan_mixture(spark.createDataFrame(rows, SCHEMA), CYCLING_WEIGHTS)
    assert collect_sorted_rows(mixture.documents) == [(1, None, 0, 0, 0.0, 0)] * len(
        rows
    )
    assert mixture.draws.isEmpty()


def test_source_mixture_preserves_total_word_count(spark, sample_folder, documents):
    sizes, sampled_words = zip(
        *collect_sorted_rows(source_mixture(spark, sample_folder), "size", "taken")
    )
    assert len(sizes) == documents.count()
    assert sum(sampled_words) == pytest.approx(sum(sizes), abs=10)
