"""Main text extraction from web pages using tag path ratios.

As Wu et al. observe in "Web News Extraction via Path Ratios" (2013), an article's blocks share a few tag
paths, and those paths have high text and punctuation density. Python is only used to split a page into blocks.
Paths are scored and selected in Spark SQL within each page's row, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from playtrail.llm.arrays import split_batches_by_size
from playtrail.llm.html_blocks import extract_text_blocks

# Tags, and words in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = "aside dialog footer form menu nav".split()
_BOILERPLATE_WORDS = """
    ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment commentlist comments
    complementary consent contentinfo cookie cookies copyright dialog foot footer gdpr masthead menu menubar modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar
    sidenav signup social sponsor sponsored subnav subscribe toolbar topbar topnav
    """.split()
# After one of these qualifiers, a boilerplate word describes a layout or topic instead, as in "has-sidebar".
_QUALIFIERS = "and category has no tag with without".split()

_NO_QUALIFIER_LOOKBEHIND = "".join(rf"(?<!\.{word})" for word in _QUALIFIERS)
_BOILERPLATE_PATTERN = rf"/(?:{'|'.join(_BOILERPLATE_TAGS)})\b|(?=\.){_NO_QUALIFIER_LOOKBEHIND}\.(?:{'|'.join(_BOILERPLATE_WORDS)})\b"
_WRAPPER_MARKER_PATTERN = rf"(?<=/)form\b|\.(?:{'|'.join(_BOILERPLATE_WORDS)})\b"
_ARTICLE_PATTERN = r"/(?:article|main)\b"
_TITLE_PATTERN = r"/h1[^/]*$"
_PAGE_HEADER_PATTERN = (
    rf"^(?:(?!{_ARTICLE_PATTERN}|\.(?:article|entry|post|story)\b).)*?[/.]header\b"
)
_PROSE_SUFFIX_PATTERN = r"(?:/(?:p|h\d|pre|blockquote|li|[oud]l|d[dt])\b[^/]*)++$"
_PUNCTUATION_PATTERN = "[.,;:!?。、，；：！？،؟।]"

# A path inside the lead path's container inherits the lead's ratios, decayed by this factor per level of depth.
_DEPTH_DECAY = 0.9
# A path outside that container uses its own ratios, decayed by this factor per level of distance.
_DISTANCE_DECAY = 0.6
# A title with fewer characters of accompanying prose than this may just be a site name and tagline.
_MIN_WRAPPED_PROSE_CHARS = 160

_BLOCKS_TYPE = pa.list_(pa.struct({"place": pa.int32(), "text": pa.string()}))
_PATHS_TYPE = pa.list_(
    pa.struct({"name": pa.string(), "linked": pa.int64(), "blocks": _BLOCKS_TYPE})
)


def extract_main_text(
    pages: DataFrame, carry: Sequence[str] = ("page_id", "url"), threshold: float = 0.45
) -> DataFrame:
    """Return the passthrough columns in ``carry`` and the main ``text`` extracted from each row's ``html``.

    Each path has two ratios: non-link characters per block and punctuation marks per block. The *lead* is
    the path with the most text and punctuation, preferring paths inside an ``article`` or ``main`` element.
    Ratios are smoothed towards the lead's by proximity in the DOM tree, which preserves an article's headings
    and lists, and then fused by geometric mean. Paths scoring at least ``threshold`` relative to the lead
    count as content, unless their tags or attributes mark them as boilerplate (menus, adverts, comments, etc.).
    If that would exclude every title, a form or boilerplate word enclosing both a title and the page's longest
    prose is treated as a layout wrapper and ignored. Content blocks are joined in document order by blank lines.

    Null pages and pages without content produce empty text. Rows are processed independently, so nulls and
    duplicates in passthrough columns are preserved. A passthrough column named ``text`` is replaced, and all
    other columns are dropped. Ties for the lead go to the path whose name sorts last. Empty input returns no
    rows, and pages are never truncated.
    """
    passthrough_cols = {
        f"carried_{i}": name for i, name in enumerate(carry) if name.lower() != "text"
    }
    html_df = pages.select(
        *passthrough_cols.values(), F.col("html").cast("string")
    ).toDF(*passthrough_cols, "html")
    schema = StructType(html_df.schema.fields[:-1]).add(
        "paths", from_arrow_type(_PATHS_TYPE)
    )
    parsed = html_df.mapInArrow(_group_blocks_by_path, schema)
    candidate_paths = F.filter(
        "paths",
        lambda path: ~_is_boilerplate(
            _strip_wrapper_markers(path["name"], F.col("wrapper"))
        ),
    )
    scored_paths = F.transform(F.transform(candidate_paths, _with_counts), _with_ratios)
    # explode(array(...)) stops the optimizer from inlining these expressions and recomputing them for every path.
    with_longest = parsed.select(
        "*", F.explode(F.array(_longest_prose(F.col("paths")))).alias("longest")
    )
    with_wrapper = with_longest.select(
        "*",
        F.explode(F.array(_find_wrapper(F.col("paths"), F.col("longest")))).alias(
            "wrapper"
        ),
    )
    with_ratios = with_wrapper.select(
        *passthrough_cols, F.explode(F.array(scored_paths)).alias("paths")
    )
    with_lead = with_ratios.select(
        "*", F.explode(F.array(F.array_max("paths"))).alias("lead")
    )

    content_paths = F.filter(
        "paths", lambda path: _fused_ratio(path, F.col("lead")) >= threshold
    )
    text = F.array_join(
        F.sort_array(F.flatten(content_paths["blocks"]))["text"], "\n\n"
    )
    return with_lead.select(*passthrough_cols, text).toDF(
        *passthrough_cols.values(), "text"
    )


def _group_blocks_by_path(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def parse_paths(html: str | None) -> list[dict]:
        paths = {}
        for position, (name, text, link_chars) in enumerate(
            extract_text_blocks(html or "")
        ):
            path = paths.setdefault(name, {"name": name, "linked": 0, "blocks": []})
            path["linked"] += link_chars
            path["blocks"].append((position, text))
        return list(paths.values())

    for batch in split_batches_by_size(batches, "html"):
        paths = pa.array(map(parse_paths, batch["html"].to_pylist()), _PATHS_TYPE)
        yield batch.drop_columns("html").append_column("paths", paths)


def _is_boilerplate(name: Column) -> Column:
    """Check whether a path is boilerplate. Ancestors of ``main`` are ignored, as they say nothing about its content."""
    trimmed_path = F.regexp_replace(name, r"^.*(?=/main\b)", "")
    return trimmed_path.rlike(_BOILERPLATE_PATTERN) | trimmed_path.rlike(
        _PAGE_HEADER_PATTERN
    )


def _longest_prose(paths: Column) -> Column:
    def with_length(path: Column) -> Column:
        non_link_chars = (
            F.length(F.array_join(path["blocks"]["text"], "")) - path["linked"]
        )
        return F.struct(non_link_chars.alias("unlinked"), path["name"].alias("name"))

    return F.array_max(F.transform(paths, with_length))


def _find_wrapper(paths: Column, longest_prose: Column) -> Column:
    """Return the lowest common ancestor of a title and the longest prose if all titles are boilerplate, else null."""
    titles = F.filter(paths["name"], lambda name: name.rlike(_TITLE_PATTERN))
    segments = F.split(longest_prose["name"], "/")
    depth = F.array_max(
        F.transform(titles, lambda title: _common_depth(title, segments))
    )
    needs_unwrapping = (
        longest_prose["unlinked"] >= _MIN_WRAPPED_PROSE_CHARS
    ) & F.forall(titles, _is_boilerplate)
    return F.when(
        needs_unwrapping, F.array_join(F.slice(segments, 1, depth.cast("int")), "/")
    )


def _strip_wrapper_markers(name: Column, wrapper: Column) -> Column:
    stripped = F.concat(
        F.regexp_replace(wrapper, _WRAPPER_MARKER_PATTERN, ""),
        F.substr(name, F.length(wrapper) + 1),
    )
    return F.when(_is_within(name, wrapper), stripped).otherwise(name)


def _is_within(name: Column, ancestor: Column) -> Column:
    return F.concat(name, F.lit("/")).startswith(F.concat(ancestor, F.lit("/")))


def _common_depth(name: Column, segments: Column) -> Column:
    segment_matches = F.zip_with(
        F.split(name, "/"), segments, lambda left, right: left.eqNullSafe(right)
    )
    return F.array_position(F.array_append(segment_matches, False), False) - 1


def _with_counts(path: Column) -> Column:
    text = F.array_join(path["blocks"]["text"], "")
    return path.withField("characters", F.length(text)).withField(
        "marks", F.regexp_count(text, F.lit(_PUNCTUATION_PATTERN))
    )


def _with_ratios(path: Column) -> Column:
    """Compute a path's ratios. Field order matters: it is the sort order used to select the lead."""
    name = path["name"]
    num_blocks = F.size(path["blocks"])
    article = F.regexp_extract(name, rf"^.*{_ARTICLE_PATTERN}[^/]*", 0)
    non_link_chars = F.greatest(path["characters"] - path["linked"], F.lit(0))
    return F.struct(
        ((article != "") & (non_link_chars > 0)).alias("is_declared"),
        (non_link_chars * (path["marks"] + 1)).alias("mass"),
        name.alias("name"),
        ((non_link_chars + 1) / num_blocks).alias("text_ratio"),
        ((path["marks"] + 1) / num_blocks).alias("punctuation_ratio"),
        (non_link_chars / path["characters"]).alias("unlinked_share"),
        F.regexp_replace(name, _PROSE_SUFFIX_PATTERN, "").alias("container"),
        article.alias("article"),
        path["blocks"].alias("blocks"),
    )


def _fused_ratio(path: Column, lead: Column) -> Column:
    """Score a path by its smoothed ratios relative to the lead's, penalizing high link density."""
    name = path["name"]
    container = F.split(lead["container"], "/")
    common_depth = _common_depth(name, container)
    distance = F.size(container) - common_depth
    relative_depth = F.size(F.split(name, "/")) - common_depth
    in_same_article = _is_within(name, lead["article"]) & lead["article"].rlike(
        r"/article[^/]*$"
    )
    is_title = name.rlike(_TITLE_PATTERN) & (distance <= 1) & (common_depth > 1)
    proximity = (
        F.when((name == lead["name"]) | in_same_article | is_title, 1.0)
        .when(distance == 0, F.pow(_DEPTH_DECAY, relative_depth))
        .otherwise(0.0)
    )
    distance_weight = F.when(
        _is_within(name, lead["article"]), F.pow(_DISTANCE_DECAY, distance)
    ).otherwise(0.0)
    text_score, punctuation_score = (
        proximity
        + (1 - proximity)
        * distance_weight
        * F.least(path[ratio] / lead[ratio], F.lit(1.0))
        for ratio in ("text_ratio", "punctuation_ratio")
    )
    is_prose = name.rlike(r"/(?:p|h\d)\b[^/]*$") & (proximity > 0) & (lead["mass"] > 0)
    return F.sqrt(text_score * punctuation_score) * F.when(is_prose, 1.0).otherwise(
        F.least(2 * path["unlinked_share"], F.lit(1.0))
    )
