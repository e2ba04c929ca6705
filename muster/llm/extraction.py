"""Main text extraction from web pages using the line-block distribution (Chen, 2010).

Stripping the markup from a page leaves lines of text, with blank lines in place of tags. The text
length summed over a sliding window of lines rises sharply at the start of the article and drops to
zero at its end. Lines are derived from the tags because many pages contain no line breaks.
"""

import re
from collections import Counter
from dataclasses import dataclass, replace
from html import unescape
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.llm.text import with_text_columns

# HTML tags grouped by how the parser handles them.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
_CONTAINER_TAGS = set(
    "article aside body center div footer form header main nav section".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    """address blockquote br caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4
    h5 h6 hgroup hr html legend li menu ol p pre summary table td th tr ul""".split()
)
_BOILERPLATE_TAGS = set(
    """aside audio button canvas dialog footer header label menu nav object select svg template
    video""".split()
)

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog footer gdpr header
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies reply share sidebar social sponsor sponsored subscribe toolbar widget""".split()
)

_MARKUP_RE = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
    | <(?P<closing>/?)(?P<name>[A-Za-z][^\s/>]*)
      (?P<attributes>(?:=\s*"[^"]*" | =\s*'[^']*' | [^>])*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Modifier classes such as "has-comments" describe an element's context, not the element itself.
_CLASS_MODIFIER_RE = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_IDENTIFIER_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def extract_main_text(
    pages: DataFrame, window: int = 3, min_peak_ratio: float = 0.5
) -> DataFrame:
    """Extract the article from each row's full ``html``, adding ``text`` and its length ``n_chars``.

    Markup is stripped along with scripts, styles, forms, hidden elements and anything marked as a
    menu, header, footer, sidebar, notice, advert or comment. Text lengths, excluding link text, are
    summed over ``window`` lines, and the page is split into segments wherever the sum is zero. The
    highest-scoring segment and its continuations are kept. If that segment is not in an article
    element, any segment whose peak sum and total length both reach ``min_peak_ratio`` of the main
    segment's is also kept. Character references are decoded, whitespace within a block is collapsed
    to a single space, and blocks are joined with newlines.

    Null, empty and textless pages yield an empty string, and malformed HTML is parsed on a
    best-effort basis. Rows are processed independently, so duplicates are preserved and empty input
    gives empty output. Existing columns are kept unless an output column has the same name.
    """

    def extract(htmls: pa.Array) -> list[pa.Array]:
        texts = [
            _extract_page_text(html, window, min_peak_ratio)
            for html in htmls.to_pylist()
        ]
        return [pa.array(texts, pa.string())]

    extracted_df = with_text_columns(pages, "html", "text string", extract)
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


@dataclass
class _Furniture:
    """A candidate boilerplate element, exempted (``spared``) if it wraps the article."""

    outer: "_Furniture | None"
    certain: bool
    position: int = 0
    spared: bool = False
    hidden: bool = True


@dataclass(frozen=True)
class _ElementContext:
    """Parser state that applies to the text inside an open element.

    ``home`` is a container group id, shared by sibling blocks in similar containers and by blocks
    in the same article element. ``inner_home`` is the group id that child blocks inherit.
    """

    name: str = ""
    home: int = 0
    inner_home: int = 0
    in_article: bool = False
    in_headline: bool = False
    in_link: bool = False
    furniture: _Furniture | None = None


@dataclass(frozen=True)
class _Line:
    text: str
    length: int
    place: _ElementContext
    tags_before: int


_BLANK_LINE = _Line("", 0, _ElementContext(), 0)


def _extract_page_text(html: str, window: int, min_peak_ratio: float) -> str:
    lines = _insert_blank_lines(_HtmlLineParser().lines_of(html), window)
    prefix_sums = list(accumulate((line.length for line in lines), initial=0))
    window_sums = [
        prefix_sums[min(start + window, len(lines))] - prefix_sums[start]
        for start in range(len(lines))
    ]

    segments = []
    for has_text, run in groupby(range(len(lines)), lambda i: window_sums[i] > 0):
        if has_text:
            text_indices = [i for i in run if lines[i].length]
            segments.append(slice(text_indices[0], text_indices[-1] + 1))
    if not segments:
        return ""

    def get_length(segment: slice) -> int:
        return prefix_sums[segment.stop] - prefix_sums[segment.start]

    def score_segment(segment: slice) -> tuple[bool, int]:
        in_article = lines[segment.start].place.in_article
        has_headline = any(line.place.in_headline for line in lines[segment])
        return in_article and has_headline, get_length(segment) * 4 ** (
            in_article + has_headline
        )

    def is_secondary_content(segment: slice) -> bool:
        ratios = max(window_sums[segment]) / main_peak, get_length(
            segment
        ) / get_length(main_segment)
        return not main_context.in_article and min(ratios) >= min_peak_ratio

    main_segment = max(segments, key=score_segment)
    main_context = lines[main_segment.start].place
    main_peak = max(window_sums[main_segment])
    main_group_indices = [
        i
        for i, segment in enumerate(segments)
        if lines[segment.start].place.home == main_context.home
    ]
    first, last = main_group_indices[0], main_group_indices[-1]
    if first and _is_headline_of(lines[segments[first - 1]], lines[segments[first]]):
        first -= 1
    selected = (
        segment
        for i, segment in enumerate(segments)
        if first <= i <= last or is_secondary_content(segment)
    )
    return "\n".join(
        line.text for segment in selected for line in lines[segment] if line.text
    )


def _is_headline_of(preceding: list[_Line], body: list[_Line]) -> bool:
    return preceding[0].place.in_headline and not any(
        line.place.in_headline for line in body
    )


def _insert_blank_lines(lines: list[_Line], window: int) -> list[_Line]:
    """Insert a blank line per block tag between lines that are in different container groups."""
    padded = lines[:1]
    for previous, line in zip(lines, lines[1:]):
        if line.place.home != previous.place.home:
            at_article_boundary = line.place.in_article or previous.place.in_article
            padded += [_BLANK_LINE] * (
                window if at_article_boundary else min(line.tags_before, window)
            )
        padded.append(line)
    return padded


class _HtmlLineParser:
    """Single-pass parser that converts one HTML page into one line per text block."""

    def __init__(self):
        self._open = [_ElementContext()]
        self._open_names = Counter()
        self._furniture: list[_Furniture] = []
        self._lines: list[_Line] = []
        self._parts: list[tuple[str, _ElementContext]] = []
        self._tags = 0

    def lines_of(self, html: str) -> list[_Line]:
        position = int(html.startswith("\N{BYTE ORDER MARK}"))
        while tag := _MARKUP_RE.search(html, position):
            self._add_text(html[position : tag.start()])
            position = tag.end()
            name = (tag["name"] or "").lower()
            if name in _BLOCK_TAGS:
                self._end_line()
            if tag["closing"]:
                self._close(name)
            elif name in _RAW_TEXT_TAGS:
                end_tag = re.compile(rf"</{name}\b|\Z", re.IGNORECASE).search(
                    html, position
                )
                position = (
                    position if tag["attributes"].endswith("/") else end_tag.start()
                )
            elif name and name not in _VOID_TAGS:
                self._enter(name, tag["attributes"], position)
        self._add_text(html[position:])
        self._end_line()
        for element in self._furniture:
            element.hidden = not element.spared or bool(
                element.outer and element.outer.hidden
            )
        return [
            line
            for line in self._lines
            if not (line.place.furniture and line.place.furniture.hidden)
        ]

    def _add_text(self, raw_text: str) -> None:
        if raw_text:
            self._parts.append(
                (unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", raw_text)), self._open[-1])
            )

    def _end_line(self) -> None:
        if contexts := [ctx for text, ctx in self._parts if not text.isspace()]:
            # Drop inline boilerplate, such as a button, and keep the surrounding text.
            outermost = min(
                contexts, key=lambda ctx: ctx.furniture.position if ctx.furniture else 0
            )
            parts = [
                part for part in self._parts if part[1].furniture is outermost.furniture
            ]
            scored_texts = (
                text for text, ctx in parts if ctx.in_headline or not ctx.in_link
            )
            text = " ".join("".join(text for text, _ in parts).split())
            length = len("".join("".join(scored_texts).split()))
            self._lines.append(_Line(text, length, outermost, self._tags))
            self._tags = 0
        self._parts = []
        self._tags += 1

    def _enter(self, name: str, raw_attributes: str, position: int) -> None:
        if name in _BLOCK_TAGS:
            self._close("p")
        if name == "a" or name == self._open[-1].name in ("dd", "dt", "li", "td", "th"):
            self._close(name)
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_RE.findall(raw_attributes)
        }
        parent = self._open[-1]
        overrides: dict = {"name": name}
        if name in _BLOCK_TAGS:
            overrides["home"] = parent.inner_home
        if name in _CONTAINER_TAGS and not parent.in_article:
            group_key = attributes.get("class", "" if name == "section" else position)
            overrides["inner_home"] = hash((parent.inner_home, name, group_key))
            if name == "article" or attributes.get("itemprop") == "articleBody":
                overrides.update(in_article=True, home=position, inner_home=position)
        if name == "a" and "href" in attributes:
            overrides["in_link"] = True
        if name in ("h1", "main"):
            overrides["in_headline"] = name == "h1"
            self._spare(parent.furniture, surely=name == "main")
        elif boilerplate := _classify_boilerplate(name, attributes, parent):
            boilerplate.position = position
            self._furniture.append(boilerplate)
            overrides["furniture"] = boilerplate
        self._open.append(replace(parent, **overrides))
        self._open_names[name] += 1
        if name == "svg" and raw_attributes.endswith("/"):
            self._close(name)

    def _close(self, name: str) -> None:
        if self._open_names[name]:
            while (closed_name := self._open.pop().name) != name:
                self._open_names[closed_name] -= 1
            self._open_names[name] -= 1

    @staticmethod
    def _spare(boilerplate: _Furniture | None, surely: bool) -> None:
        while (
            boilerplate
            and not boilerplate.spared
            and (surely or not boilerplate.certain)
        ):
            boilerplate.spared, boilerplate = True, boilerplate.outer


def _classify_boilerplate(
    name: str, attributes: dict[str, str], parent: _ElementContext
) -> _Furniture | None:
    if name in ("body", "html"):
        return None
    style = attributes.get("style", "").replace(" ", "").lower()
    is_hidden = (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )
    if is_hidden or name in _BOILERPLATE_TAGS:
        # A header inside an article is kept as content if it contains the headline.
        return _Furniture(
            parent.furniture, is_hidden or not (name == "header" and parent.in_article)
        )
    identifiers = " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
    words = _IDENTIFIER_WORD_RE.findall(_CLASS_MODIFIER_RE.sub("", identifiers))
    has_keyword = any(word.lower() in _BOILERPLATE_KEYWORDS for word in words)
    # Treat a nested article as a user comment.
    if has_keyword or name == "form" or (name == "article" and parent.in_article):
        return _Furniture(parent.furniture, certain=False)
    return None
