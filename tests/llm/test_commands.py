"""End-to-end tests for the corpus CLI commands."""

from __future__ import annotations

import pytest

from playtrail.llm.archives import archive_files, parse_warc_records
from playtrail.llm.cli import main
from tests.builders import collect_sorted_rows

# Synthetic documents: two with 60 distinct words each, a duplicate of the first, and one that is too short.
FIRST, SECOND = (
    " ".join(stem + infix + suffix for infix in "abcdef" for suffix in "ghijklmnop")
    for stem in ("ré", "lo")
)
DOCUMENTS = [
    (1, FIRST, "web"),
    (2, SECOND, "books"),
    (3, FIRST, "web"),
    (4, "too short", None),
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    spark.createDataFrame(
        DOCUMENTS, "doc_id long, text string, source string"
    ).coalesce(1).write.parquet(path)
    return path


@pytest.fixture
def run(spark, corpus, tmp_path):
    def run_command(name, *options, source=corpus):
        main(
            [
                name,
                "--input",
                str(source),
                "--output",
                str(tmp_path / name),
                *map(str, options),
            ],
            spark,
        )
        return spark.read.parquet(str(tmp_path / name))

    return run_command


def test_commands_can_be_chained(run, tmp_path):
    assert collect_sorted_rows(run("filter")) == DOCUMENTS[:3]
    assert collect_sorted_rows(
        run("group", source=tmp_path / "filter"), "doc_id", "component_id"
    ) == [(1, 1), (2, 2), (3, 1)]


def test_ablates_rules_and_scores_documents(spark, run, tmp_path):
    assert collect_sorted_rows(
        run("ablate").filter("n_rescued > 0"), "rule", "n_rescued"
    ) == [("too_short", 1)]
    spark.createDataFrame([(1, 1), (4, 0)], "doc_id long, good int").write.parquet(
        str(tmp_path / "labels")
    )
    scores = dict(
        run("score", "--labels", tmp_path / "labels", "--column", "good").collect()
    )
    assert scores[3] > 0.9 > 0.1 > scores[4]


def test_ablate_and_compare_use_stored_metrics_without_text(run, tmp_path):
    assert "text" not in run("measure").columns
    ablation_df = run("ablate", source=tmp_path / "measure")
    assert collect_sorted_rows(
        ablation_df.filter("n_rescued > 0"), "rule", "n_rescued"
    ) == [("too_short", 1)]
    comparison_df = run(
        "compare", "--old", "base", "--new", "strict", source=tmp_path / "measure"
    )
    assert sorted(map(tuple, comparison_df.collect())) == [
        (False, False, 1, 2, ["too_short"]),
        (True, True, 3, 180, []),
    ]


def test_link_lists_exact_and_near_duplicates_with_similarity(spark, run, tmp_path):
    docs_df = spark.createDataFrame(
        [*DOCUMENTS, (5, f"{FIRST} more", "web")],
        "doc_id long, text string, source string",
    )
    docs_df.write.parquet(str(tmp_path / "docs"))
    assert collect_sorted_rows(run("link", source=tmp_path / "docs")) == [
        (1, 3, 1.0, 56, 56),
        (1, 5, 56 / 57, 56, 57),
    ]


@pytest.mark.parametrize("name", ["cut-words", "cut-bytes"])
def test_cut_removes_duplicate_spans(run, name):
    deduplicated_df = run(name, "--carry", "source")
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "source") == [
        *DOCUMENTS[:2],
        (3, "", "web"),
        DOCUMENTS[3],
    ]


def test_mix_applies_source_weights(run):
    mixed_df = run("mix", "--weight", "web=1", "books=6", "absent=9", "--others", 0)
    word_counts_df = (
        mixed_df.selectExpr("source", "size(split(text, ' ')) AS words")
        .groupBy("source")
        .sum("words")
    )
    assert collect_sorted_rows(word_counts_df) == [("books", 156), ("web", 26)]


def test_mix_weights_sources_equally_by_default(run):
    word_counts_df = (
        run("mix")
        .selectExpr("source", "size(split(text, ' ')) AS words")
        .groupBy("source")
        .sum("words")
    )
    assert dict(word_counts_df.collect()) == {None: 6, "books": 88, "web": 88}


def test_packed_sequences_contain_every_document(run):
    *full_sequences, last_sequence = (
        run("pack", "--window", 64).orderBy("sequence_id").collect()
    )
    assert {(sequence.length, len(sequence.ids)) for sequence in full_sequences} == {
        (64, 256)
    }
    assert {
        doc_id
        for sequence in (*full_sequences, last_sequence)
        for doc_id in sequence.doc_ids
    } == {1, 2, 3, 4}


def test_search_returns_nearest_neighbors(spark, run, tmp_path):
    vectors = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0])]
    path = tmp_path / "vectors"
    spark.createDataFrame(
        vectors, "vec_id long, embedding array<double>"
    ).write.parquet(str(path))
    neighbors_df = run("search", "--queries", path, "-k", 1, source=path)
    assert collect_sorted_rows(neighbors_df, "query_id", "vec_id") == [
        (1, 2),
        (2, 1),
        (3, 2),
    ]


def test_extract_replaces_html_with_text(spark, run, tmp_path):
    pages_df = spark.createDataFrame(
        [(7, "<nav>Home</nav><p>Hello.", "u")], "page_id long, html string, url string"
    )
    pages_df.write.parquet(str(tmp_path / "pages"))
    assert run("extract", source=tmp_path / "pages").first().asDict() == {
        "page_id": 7,
        "url": "u",
        "text": "Hello.",
    }


def test_converts_arc_to_warc(spark, tmp_path):
    # Synthetic ARC file with one capture.
    header_fields = "0.0.0.0 20010203040506 text/plain 5\n"
    (tmp_path / "old.arc").write_text(
        f"filedesc://old.arc {header_fields}1 0 x\nftp://a/b {header_fields}hello\n"
    )
    main(
        [
            "convert",
            "--input",
            str(tmp_path / "old.arc"),
            "--output",
            str(tmp_path / "new"),
        ],
        spark,
    )
    (record,) = parse_warc_records(
        archive_files(spark, str(tmp_path / "new"))
    ).collect()
    assert (record.headers["warc-date"], record.block) == (
        "2001-02-03T04:05:06Z",
        b"hello",
    )


def test_rejects_existing_output_without_overwriting_it(spark, corpus, capsys):
    with pytest.raises(SystemExit):
        main(["filter", "--input", corpus, "--output", corpus], spark)
    assert "exists already" in capsys.readouterr().err
    assert collect_sorted_rows(spark.read.parquet(corpus)) == DOCUMENTS


@pytest.mark.parametrize("weight", ["web", "3", "web=much", "web=-1", "web=nan"])
def test_rejects_malformed_weight(run, weight):
    with pytest.raises(SystemExit):
        run("mix", "--weight", weight)
