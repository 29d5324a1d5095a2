"""Run one corpus operator on input files and write the result to a new directory."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.llm import rule_ledger
from playtrail.llm.arc_conversion import convert_arc
from playtrail.llm.archives import archive_files, write_warc
from playtrail.llm.block_anchors import remove_repeated_words
from playtrail.llm.jaccard import jaccard_components, jaccard_pairs
from playtrail.llm.mixing import materialize_mixture, make_named_weigher, plan_mixture
from playtrail.llm.neighbour_vote import KnnScorer
from playtrail.llm.packing import assemble_sequences, pack_documents
from playtrail.llm.queries import default_tokenizer_file, ship_package_to_workers
from playtrail.llm.suffix_dedup import remove_repeated_bytes
from playtrail.llm.tag_paths import extract_main_text
from playtrail.llm.vector_search import VectorIndex
from playtrail.session import build_session
from playtrail.sources.files import Location
from playtrail.sources.scratch import scratch_scope

_POLICIES = {
    "base": rule_ledger.BASE_POLICY,
    "standard": rule_ledger.STANDARD_POLICY,
    "strict": rule_ledger.STRICT_POLICY,
}

_Job = Callable[[DataFrame, Namespace], DataFrame]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected subcommand, removing its intermediate files on exit."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    spark = spark or build_session("playtrail-corpus")
    output = Location(spark, options.output)
    if output.file_system.exists(output.path):
        parser.error(f"{options.output} exists already")
    ship_package_to_workers(spark)
    with scratch_scope(spark):
        options.write(
            options.job(options.read(spark, options.input), options), options.output
        )


def _convert(files: DataFrame, options: Namespace) -> DataFrame:
    """convert ARC files to WARC files"""
    return convert_arc(files, salvage=options.salvage)


def _extract(pages: DataFrame, options: Namespace) -> DataFrame:
    """replace each page's HTML with its extracted main text"""
    return extract_main_text(pages, [name for name in pages.columns if name != "html"])


def _filter(docs: DataFrame, options: Namespace) -> DataFrame:
    """keep the documents that pass the quality rules"""
    return rule_ledger.filter_documents(docs, _POLICIES[options.policy])


def _measure(docs: DataFrame, options: Namespace) -> DataFrame:
    """write the quality rule ledger so that policies can be evaluated without rereading the text"""
    return rule_ledger.build_ledger(docs)


def _ablate(rows: DataFrame, options: Namespace) -> DataFrame:
    """count what each quality rule removes"""
    return rule_ledger.compute_ablations(
        _ensure_ledger(rows), _POLICIES[options.policy]
    )


def _compare(rows: DataFrame, options: Namespace) -> DataFrame:
    """count what a quality policy change would drop and restore"""
    return rule_ledger.compare_policies(
        _ensure_ledger(rows), _POLICIES[options.old], _POLICIES[options.new]
    )


def _ensure_ledger(rows: DataFrame) -> DataFrame:
    return rule_ledger.build_ledger(rows) if "text" in rows.columns else rows


def _score(docs: DataFrame, options: Namespace) -> DataFrame:
    """score documents by a k-nearest-neighbour vote over labelled documents"""
    labels_df = _read_table(docs.sparkSession, options.labels).select(
        "doc_id", F.col(options.column).alias("label")
    )
    return KnnScorer.fit(docs, labels_df).score(docs)


def _group(docs: DataFrame, options: Namespace) -> DataFrame:
    """cluster near-duplicate documents"""
    return jaccard_components(docs, options.width, options.percent)


def _link(docs: DataFrame, options: Namespace) -> DataFrame:
    """list similar document pairs; an exact duplicate is paired only with its canonical document"""
    classes_df, pairs_df = jaccard_pairs(docs, options.width, options.percent)
    duplicates_df = classes_df.filter("doc_id != class_id").selectExpr(
        "class_id AS low",
        "doc_id AS high",
        "1D AS similarity",
        "n_shingles AS n_shared",
        "n_shingles AS n_union",
    )
    return pairs_df.unionByName(duplicates_df.distinct())


def _cut_words(docs: DataFrame, options: Namespace) -> DataFrame:
    """remove repeated word sequences, keeping the first occurrence"""
    deduped_df = remove_repeated_words(docs, options.window, carry=options.carry)
    return deduped_df.withColumn("text", F.col("kept")).drop("kept")


def _cut_bytes(docs: DataFrame, options: Namespace) -> DataFrame:
    """remove substrings that occur in an earlier document, respecting character boundaries"""
    deduped_df = remove_repeated_bytes(
        docs, options.window, whole_characters=True, carry=options.carry
    )
    return deduped_df.withColumn("text", F.col("kept").cast("string")).drop("kept")


def _mix(docs: DataFrame, options: Namespace) -> DataFrame:
    """sample documents by source weight into shuffled shards"""
    weight_fn = make_named_weigher(dict(options.weight), options.others)
    mixture = plan_mixture(
        docs,
        weight_fn,
        share=options.share,
        max_epochs=options.max_epochs,
        seed=options.seed,
    )
    return materialize_mixture(docs, mixture.draws).select("document.*")


def _pack(docs: DataFrame, options: Namespace) -> DataFrame:
    """tokenize documents and pack them into training sequences"""
    segments_df = pack_documents(
        docs,
        options.tokenizer or default_tokenizer_file(),
        options.window,
        options.end_id,
    )
    return assemble_sequences(segments_df, options.window, options.end_id)


def _search(rows: DataFrame, options: Namespace) -> DataFrame:
    """find the nearest neighbours of each query vector"""
    index = VectorIndex.build(rows)
    queries_df = _read_table(rows.sparkSession, options.queries)
    return index.search(
        queries_df,
        options.k,
        index.calibrate(queries_df, options.k, options.recall).visits,
    )


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _write_table(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


def _parse_source_weight(argument: str) -> tuple[str, float]:
    source, separator, weight = argument.rpartition("=")
    if not (separator and 0 <= float(weight) < inf):
        raise ArgumentTypeError("expected SOURCE=WEIGHT with a weight of 0 or more")
    return source, float(weight)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m playtrail.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job: _Job, input_help: str) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=job.__doc__)
        subparser.add_argument("--input", required=True, help=input_help)
        subparser.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
        subparser.set_defaults(job=job, read=_read_table, write=_write_table)
        return subparser

    docs_help = "Parquet with doc_id and text"
    convert_parser = add_command("convert", _convert, "ARC files, plain or gzipped")
    convert_parser.add_argument(
        "--salvage",
        action="store_true",
        help="report damage in the archive instead of stopping",
    )
    convert_parser.set_defaults(read=archive_files, write=write_warc)
    add_command("extract", _extract, "Parquet with html")

    ledger_help = f"{docs_help}, or what measure wrote"
    add_command("measure", _measure, docs_help)
    for name, job, input_help in (
        ("filter", _filter, docs_help),
        ("ablate", _ablate, ledger_help),
    ):
        add_command(name, job, input_help).add_argument(
            "--policy", choices=_POLICIES, default="standard"
        )
    compare_parser = add_command("compare", _compare, ledger_help)
    compare_parser.add_argument("--old", choices=_POLICIES, default="standard")
    compare_parser.add_argument("--new", choices=_POLICIES, required=True)

    score_parser = add_command("score", _score, docs_help)
    score_parser.add_argument(
        "--labels", required=True, help="Parquet with doc_id and a label from 0 to 1"
    )
    score_parser.add_argument(
        "--column", default="quality", help="the name of that label"
    )

    for name, job in (("group", _group), ("link", _link)):
        jaccard_parser = add_command(name, job, docs_help)
        jaccard_parser.add_argument(
            "--width", type=int, default=5, help="the words in a shingle"
        )
        jaccard_parser.add_argument(
            "--percent", type=int, default=80, help="the least similarity of a link"
        )

    for name, job, window in (
        ("cut-words", _cut_words, 20),
        ("cut-bytes", _cut_bytes, 50),
    ):
        dedup_parser = add_command(name, job, docs_help)
        dedup_parser.add_argument(
            "--window",
            type=int,
            default=window,
            help="the length of the shortest repeat",
        )
        dedup_parser.add_argument(
            "--carry",
            nargs="+",
            default=(),
            metavar="COLUMN",
            help="further columns to keep",
        )

    mix_parser = add_command("mix", _mix, "Parquet with doc_id, source and text")
    mix_parser.add_argument(
        "--weight",
        type=_parse_source_weight,
        nargs="+",
        default=(),
        metavar="SOURCE=WEIGHT",
    )
    mix_parser.add_argument(
        "--others",
        type=float,
        default=1.0,
        help="the weight of each source that is not named",
    )
    mix_parser.add_argument(
        "--share",
        type=float,
        default=1.0,
        help="the words of the mix, as a multiple of the input's",
    )
    mix_parser.add_argument(
        "--max-epochs", type=int, default=3, help="how often a document may be drawn"
    )
    mix_parser.add_argument("--seed", type=int, default=0)

    pack_parser = add_command("pack", _pack, docs_help)
    pack_parser.add_argument(
        "--tokenizer",
        help="a JSON file; by default the byte-level one in TOKENIZER_DIR",
    )
    pack_parser.add_argument(
        "--window", type=int, default=1024, help="the tokens in a sequence"
    )
    pack_parser.add_argument(
        "--end-id",
        type=int,
        default=0,
        help="the id that ends a document and pads a sequence",
    )

    search_parser = add_command("search", _search, "Parquet with vec_id and embedding")
    search_parser.add_argument(
        "--queries", required=True, help="Parquet with the same columns"
    )
    search_parser.add_argument(
        "-k", type=int, default=5, help="the neighbours of each query"
    )
    search_parser.add_argument(
        "--recall",
        type=float,
        default=0.95,
        help="the share of true neighbours to calibrate for",
    )
    return parser
