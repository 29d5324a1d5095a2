"""Queries that run each operator on a full table in a data directory, with DuckDB equivalents where SQL allows."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.llm import rule_ledger
from playtrail.llm.block_anchors import remove_repeated_words
from playtrail.llm.jaccard import jaccard_components
from playtrail.llm.mixing import make_round_robin_weigher, plan_mixture
from playtrail.llm.neighbour_vote import KnnScorer
from playtrail.llm.packing import pack_documents
from playtrail.llm.suffix_dedup import remove_repeated_bytes
from playtrail.llm.tag_paths import extract_main_text
from playtrail.llm.vector_search import VectorIndex

SOURCE_WEIGHTS = (1, 2, 3)


def ship_package_to_workers(spark: SparkSession) -> None:
    """Add the local package root to the workers' ``PYTHONPATH``, in case the package is neither installed nor shipped."""
    environment = spark.sparkContext.environment
    package_root = str(Path(__file__).resolve().parents[2])
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if package_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*paths, package_root])
        )


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Prepare the session to run the operators and read a Parquet table from ``data_dir``."""
    ship_package_to_workers(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word windows that occur earlier in the corpus, and summarize each document's remaining text."""
    deduplicated_df = remove_repeated_words(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document when sources get the weights 1, 2 and 3 round-robin."""
    mixture = plan_mixture(
        read_corpus_table(spark, data_dir, "documents"),
        make_round_robin_weigher(*SOURCE_WEIGHTS),
    )
    return mixture.documents.select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with at least 80% Jaccard similarity on 5-word shingles."""
    return jaccard_components(read_corpus_table(spark, data_dir, "documents"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of every piece."""
    pieces_df = pack_documents(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_file or default_tokenizer_file(),
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a k-NN model fitted on an 80% training split of the labels."""
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = KnnScorer.fit(
        docs_df,
        labels_df.filter(~is_held_out).select(
            "doc_id", F.col("quality").alias("label")
        ),
    )
    predicted = (F.col("score") >= 0.3).cast("int")
    return model.score(docs_df).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every vector whose id is divisible by 50."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    index = VectorIndex.build(embeddings_df)
    queries_df = embeddings_df.filter("vec_id % 50 = 0")
    return index.search(queries_df, 5, index.calibrate(queries_df, 5).visits)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic quality metrics and whether it passes the standard policy."""
    evaluated_df = rule_ledger.apply_policy(
        rule_ledger.build_ledger(read_corpus_table(spark, data_dir, "documents"))
    )
    base_failed = ~rule_ledger.BASE_POLICY.keeps(F.col("failures"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated_df.select(
        "doc_id", *metric_cols, base_failed.alias("base_failed"), "kept"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of every page as plain text."""
    texts_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and summarize each document's remaining text."""
    deduplicated_df = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    )
    span_count = F.size("spans").cast("long").alias("n_spans")
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        span_count,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

REPEATED_WORD_REMOVAL_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS size FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
    FROM places),
judged AS (
    SELECT *, place + 20 <= size AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeats
    FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM lowered),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[place + 1:place + 5], ' ')
                                    FOR place IN range(greatest(len(words) - 4, 1))]) AS run
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(run) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized AS one JOIN sized AS other USING (run)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = member)
SELECT doc_id, size AS n_shingles, min(member) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""

QUALITY_VERDICTS_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS_SQL} AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
triples AS (
    SELECT doc_id, unnest(range(len(words) - 2)) AS place,
           unnest([words[place + 1:place + 3] FOR place IN range(len(words) - 2)]) AS triple
    FROM split),
repeated AS (FROM triples QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS size FROM repeated, range(3) AS steps(step) GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '[\pL\pM]')) AS n_letters,
           len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(size, 0) AS n_repeat_words
    FROM split LEFT JOIN covered USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT (base_failed OR 4 * n_symbols > n_words OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words
            OR 2 * n_dup_lines > n_lines OR 5 * n_letters < 3 * word_chars OR 2 * n_capitals > n_letters
            OR (5 * n_repeat_words > n_words AND 10 * n_symbols > n_words AND 10 * n_dup_lines > 3 * n_lines)) AS kept
FROM measured
"""
