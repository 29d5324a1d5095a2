"""Split an HTML page into text blocks, each labelled with the tag path of its enclosing elements."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from string import digits

# Raw text elements contain no markup, void elements have no content, and block elements start a new text block.
_RAW_TEXT_TAGS = "script style textarea title noscript iframe".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
    """.split()
)
# Elements whose text is skipped because it is never part of the surrounding prose.
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}
# Elements nested deeper than this inherit their ancestor's path.
_MAX_PATH_DEPTH = 128

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(\d{9,})")


def extract_text_blocks(html: str) -> Iterator[tuple[str, str, int]]:
    """Yield the tag path, text and link character count of each block, in document order.

    A path such as ``/div.post.body/p`` lists the block elements from the root, each with the tokens of its
    class, id and role. A custom element such as ``ad-slot`` adds the segment ``/custom.ad.slot`` but does not
    start a block. Malformed markup is handled much as in browsers, in time linear in the input length.
    """
    stack = _OpenElementStack()
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        stack.read(html[position : match.start()])
        position = match.end()
        closing, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in _BLOCK_TAGS:
            yield from stack.end_block()
        if tag == "br":
            stack.read(" ")
        elif closing:
            stack.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
        elif (
            tag
            and tag not in _VOID_TAGS
            and (tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/"))
        ):
            stack.open(tag, attributes)
    stack.read(html[position:])
    yield from stack.end_block()


class _OpenElementStack:
    """Tracks the open elements that affect text extraction and buffers the current block's text."""

    def __init__(self) -> None:
        self._stack: list[tuple[str, str, bool]] = [("", "", False)]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._path = ""

    def open(self, tag: str, attributes: str) -> None:
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        has_hidden_style = _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        is_hidden = (
            has_hidden_style or "hidden" in attrs or attrs.get("aria-hidden") == "true"
        )
        is_ignored = tag in _IGNORED_TAGS or (
            bool(is_hidden) and tag not in ("html", "body")
        )
        is_custom = "-" in tag
        if tag in _BLOCK_TAGS:
            while self._stack[-1][0] == "p" or self._stack[-1][
                0
            ] in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self.close(self._stack[-1][0])
        elif tag == "a":
            self.close("a")
        elif not (is_custom or is_ignored or self._open[tag]):
            return
        _, path, is_parent_ignored = self._stack[-1]
        if (tag in _BLOCK_TAGS or is_custom and not self._open["p"]) and len(
            self._stack
        ) <= _MAX_PATH_DEPTH:
            # Strip trailing digits from the id so that numbered instances of an element share a path.
            names = " ".join(
                [
                    attrs.get("class", ""),
                    attrs.get("id", "").rstrip(digits),
                    attrs.get("role", ""),
                ]
            )
            tag_tokens = (
                _NAME_TOKEN_PATTERN.findall(f"custom {tag}") if is_custom else [tag]
            )
            path = f"{path}/{'.'.join([*tag_tokens, *_NAME_TOKEN_PATTERN.findall(names)])}".lower()
        self._stack.append((tag, path, is_parent_ignored or is_ignored))
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        open_count = self._open[tag]
        while open_count and self._open[tag] == open_count:
            self._open[self._stack.pop()[0]] -= 1

    def read(self, text: str) -> None:
        if text and not self._stack[-1][2]:
            if "&" in text:
                text = unescape(
                    _OVERLONG_CHAR_REF_PATTERN.sub(
                        lambda match: "&#0" + match[1].lstrip("0")[:8], text
                    )
                )
            self._path = self._path if self._pieces else self._stack[-1][1]
            self._pieces.append(text)
            self._linked += len(" ".join(text.split())) if self._open["a"] else 0

    def end_block(self) -> Iterator[tuple[str, str, int]]:
        if text := " ".join("".join(self._pieces).split()):
            yield self._path, text, self._linked
        self._pieces, self._linked = [], 0
