"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from playtrail.sources.scratch import materialize
from tests.builders import collect_sorted_rows
from tests.llm.corpora import apply_random_edits, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def generate_unique_text(rng: random.Random, length: int) -> str:
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéü", k=rng.randint(3, 9)))
        for _ in range(length)
    )


def table(spark, rows):
    full_rows = [
        (doc_id, text, "xx", source, None if text is None else len(text))
        for doc_id, text, source in rows
    ]
    return spark.createDataFrame(full_rows, SCHEMA)


def test_each_stage_handles_its_target_cases_and_preserves_clean_documents(
    spark, tmp_path
):
    rng = random.Random(1)
    texts = [generate_unique_text(rng, 200) for _ in range(40)]
    unique_text = generate_unique_text(rng, 150)
    repeated_passage = " ".join(texts[2].split()[50:110])
    # Synthetic cases: an exact duplicate, a near-duplicate, a repeated passage, symbol-heavy text and too-short text.
    texts += [
        texts[0],
        apply_random_edits(rng, texts[1], 2),
        f"{unique_text}\n{repeated_passage}",
        texts[3].replace(" ", " ### "),
        "too short",
    ]
    docs_df = table(
        spark,
        [(doc_id, text, "ab"[doc_id % 8 == 0]) for doc_id, text in enumerate(texts)],
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(docs_df := materialize(stage(spark, docs_df, str(tmp_path))))
    filtered_df, deduped_df, substring_deduped_df, mixed_df, packed_df = outputs
    assert {tuple(output.dtypes) for output in outputs[:4]} == {
        tuple(table(spark, []).dtypes)
    }
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == list(
        enumerate(texts[:43])
    )
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (doc_id,) for doc_id in (*range(40), 42)
    ]
    assert collect_sorted_rows(substring_deduped_df, "doc_id", "text") == [
        *enumerate(texts[:40]),
        (42, f"{unique_text}\n"),
    ]
    assert substring_deduped_df.filter("n_chars != length(text)").isEmpty()
    assert set(collect_sorted_rows(mixed_df)) <= set(
        collect_sorted_rows(substring_deduped_df)
    )
    assert Counter(collect_sorted_rows(mixed_df.filter("source = 'b'"), "doc_id")) == {
        (doc_id,): 3 for doc_id in range(0, 40, 8)
    }
    assert collect_sorted_rows(
        packed_df.filter("start = 0"), "doc_id"
    ) == collect_sorted_rows(mixed_df, "doc_id")
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path))
    ) == collect_sorted_rows(packed_df)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    rng = random.Random(2)
    duplicate_row = (3, generate_unique_text(rng, 80), "a")
    long_row = (4, generate_unique_text(rng, 40_000), "a")
    rows = [
        (1, None, "a"),
        (2, "", None),
        duplicate_row,
        duplicate_row,
        long_row,
        (None, generate_unique_text(rng, 80), "a"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows), "row", "copy", "kept", "component_id", "document", "shard"
    )
    result_df = materialize(stage(spark, docs_df, ""))
    per_doc_df = result_df.filter("start = 0") if name == "packing" else result_df
    expected = {
        "quality_rules": [3, 3, 4],
        "near_duplicates": [1, 2, 3, 4],
        "source_mixing": [3, 3, 4],
    }
    assert collect_sorted_rows(per_doc_df, "doc_id") == [
        (doc_id,) for doc_id in (None, *expected.get(name, [1, 2, 3, 3, 4]))
    ]
    assert name == "packing" or set(result_df.collect()) <= set(docs_df.collect())
    assert stage(spark, table(spark, []), "").collect() == []
