"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

Doc = tuple[int | None, str | None]

_SYLLABLES = ["ka", "lo", "mi", "ré", "su", "tß", "an", "Or", "語", "e"]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = split_words(
            generate_text(rng, rng.randint(0, 2))
        )
    return " ".join(words)


def generate_edge_case_docs(seed: int) -> list[Doc]:
    """Generate exact and near duplicates, shared passages, repetitive, null, empty and long texts, and duplicate rows and ids."""
    rng = random.Random(seed)
    base_text = generate_text(rng, 150)
    passage = generate_text(rng, 45)
    line = generate_text(rng, 12)
    long_text = generate_text(rng, 6000)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "two words",
        "two\twords\n",
        "a b c",
        "\x00" * 70,
        "\x00" * 55,
    ]
    texts += [base_text] * 5 + [
        apply_random_edits(rng, base_text, rng.randint(1, 8)) for _ in range(40)
    ]
    texts += [
        f"{generate_text(rng, rng.randint(0, 30))} {passage} {generate_text(rng, rng.randint(0, 30))}"
        for _ in range(20)
    ]
    texts += [
        f"{generate_text(rng, rng.randint(0, 25))}\n{line}\n{generate_text(rng, rng.randint(0, 25))}"
        for _ in range(20)
    ]
    texts += [
        " ".join(rng.choices(["a", "b"], [9, 1], k=rng.randint(15, 120)))
        for _ in range(12)
    ]
    texts += [
        " ".join(passage.split()[start : start + length])
        for start, length in [(3, 19), (7, 20), (11, 21)]
    ]
    texts += [
        "x" * 49,
        "x" * 50,
        "x" * 400,
        "la " * 300,
        f"{passage}\r\n{passage}",
        base_text.replace(" ", " \x0b "),
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 30),
        *(generate_text(rng, rng.randint(1, 200)) for _ in range(20)),
    ]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    unrelated_doc = (1 << 60, generate_text(rng, 60))
    return [
        *docs,
        unrelated_doc,
        unrelated_doc,
        docs[20],
        (None, base_text),
        (None, generate_text(rng, 40)),
        (docs[30][0], generate_text(rng, 30)),
    ]


def make_docs_df(spark: SparkSession, docs: list[Doc]) -> DataFrame:
    return spark.createDataFrame(docs, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in column_names))
