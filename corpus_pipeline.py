"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Null and empty texts fail the quality rules. Every stage still accepts them, as well as null ids and sources,
duplicate rows and empty tables; see the stage docstrings. Extra columns pass through regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtrail.llm.jaccard import jaccard_components
from playtrail.llm.mixing import (
    make_round_robin_weigher,
    materialize_mixture,
    plan_mixture,
)
from playtrail.llm.packing import pack_documents
from playtrail.llm.queries import (
    SOURCE_WEIGHTS,
    default_tokenizer_file,
    ship_package_to_workers,
    read_corpus_table,
)
from playtrail.llm.rule_ledger import filter_documents
from playtrail.llm.suffix_dedup import remove_repeated_bytes
from playtrail.sources.scratch import ScratchDir, materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the default quality policy. Each row is evaluated on its text only."""
    return filter_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Rows with a null id are all kept."""
    ship_package_to_workers(spark)
    duplicate_ids = (
        jaccard_components(docs).filter("doc_id != component_id").select("doc_id")
    )
    keyed_docs = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.struct("*").alias("row")
    )
    row_num = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64("row.text"))
    )
    deduped = (
        keyed_docs.withColumn("copy", row_num)
        .filter("copy = 1")
        .join(duplicate_ids, "doc_id", "left_anti")
    )
    return deduped.select("row.*").union(docs.filter("doc_id IS NULL"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, respecting character boundaries.

    Documents whose text is removed entirely are dropped.
    """
    ship_package_to_workers(spark)
    passthrough = F.struct("*").withField("text", F.when(F.col("text").isNotNull(), ""))
    deduped = remove_repeated_bytes(
        docs.select("doc_id", "text", passthrough.alias("row")),
        whole_characters=True,
        carry=["row"],
    )
    text = F.concat("row.text", F.col("kept").cast("string"))
    remaining = deduped.filter("n_removed = 0 OR n_removed < n_bytes").select(
        F.col("row").withField("text", text).alias("row")
    )
    return remaining.select("row.*").withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents by source weight into shuffled shards. A document sampled twice yields two rows."""
    ship_package_to_workers(spark)
    mixture = plan_mixture(
        docs, make_round_robin_weigher(*SOURCE_WEIGHTS), whole_documents=True
    )
    return materialize_mixture(docs, mixture.draws).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences, returning each chunk's token ids, their checksum and its position."""
    ship_package_to_workers(spark)
    return pack_documents(docs, default_tokenizer_file()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    with ScratchDir(spark) as scratch:
        for _, stage in preprocessing_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
