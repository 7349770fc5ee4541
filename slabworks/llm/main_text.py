"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Parser events are grouped into lines, one per block. Each line's text-to-tag ratio is smoothed
along the page, and a threshold splits the lines into a dense and a sparse cluster. The content
region is where the dense lines are concentrated, expanded to their enclosing element so that
headings and short paragraphs stay with their article. No shuffle is required.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame

from slabworks.llm.arrays import lengths_to_offsets
from slabworks.llm.frames import annotate


def _parse_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML elements, grouped by their effect on text flow.
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_IGNORED_TAGS = _parse_name_set(
    "script style title noscript template svg iframe object select textarea button"
)
_HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
_PARAGRAPH_TAGS = _HEADING_TAGS | _parse_name_set(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption"
)
_BOILERPLATE_TAGS = _parse_name_set("nav menu header footer aside form dialog")
_CONTAINER_TAGS = _parse_name_set(
    "html body main article section div table tbody thead tr td th center"
)
_BLOCK_TAGS = (
    _PARAGRAPH_TAGS
    | _BOILERPLATE_TAGS
    | _CONTAINER_TAGS
    | _parse_name_set("hr address details summary fieldset")
)
_ROOT_TAGS = ("", "html", "body")
_TAGS_CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "a": {"a"},
}
_TAGS_CLOSED_BY_SIBLING |= {
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Words in class, id and role attributes that mark an element as boilerplate.
_BOILERPLATE_WORDS = _parse_name_set(
    """nav navbar navigation menu topbar breadcrumb breadcrumbs pagination pager header masthead
    footer foot contentinfo copyright sidebar side complementary widget related recommended share
    social banner notice cookie cookies consent popup modal newsletter subscribe signup login
    search ad ads advert adverts advertisement sponsor sponsored promo comment comments replies"""
)
# Class name prefixes that describe a layout or a topic, as in "has-sidebar".
_MODIFIER_WORDS = _parse_name_set("has with without no is tag category")

# Weight for the text that follows the title, so that a long comment does not outscore it.
_TITLE_WEIGHT = 3

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HEADING_WORD_PATTERN = re.compile(r"[^\W\d]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Replace ``html`` with ``text``: the article's blocks in page order, joined by one space.

    Character references are decoded and whitespace is collapsed. Ratios are smoothed by a Gaussian
    of ``sigma`` lines. The content region is the container that directly holds the most dense text,
    or its enclosing ``article``, plus adjacent dense containers. Text in links and in elements
    marked as boilerplate (menus, adverts, comments and so on) does not count towards density.

    A null or empty page, or one with no main text, gives ``''``. Markup may be malformed and of any
    length or depth. Rows are independent, so duplicate rows and null ids need no special handling.
    """

    def extract_batch(batch) -> list:
        return [
            [extract_page_text(html or "", sigma) for html in batch["html"].to_pylist()]
        ]

    return annotate(pages, extract_batch, "text string", by="html", drop=["html"])


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text of one page."""
    page = _ParsedPage(html)
    lengths = np.array([len(line.text) for line in page.lines], int)
    link_chars = np.array([line.link_chars for line in page.lines], int)
    is_prose = ~_flag_boilerplate_lines(page, lengths - link_chars) & (
        3 * link_chars <= 2 * lengths
    )
    if not is_prose.any():
        return ""
    prose_chars = (lengths - link_chars) * is_prose
    ratios = np.log1p(prose_chars / [max(1, line.n_tags) for line in page.lines])
    scores = (ratios + gaussian_smooth(ratios, sigma)) * is_prose
    region = _find_content_region(
        page, prose_chars * (scores >= two_means_threshold(scores)), is_prose
    )
    return " ".join(page.lines[i].text for i in region if is_prose[i])


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``values``."""
    radius = int(np.ceil(3 * sigma))
    weights = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    weighted_sums, total_weights = (
        np.convolve(series, weights) for series in (values, np.ones(len(values)))
    )
    return (weighted_sums / total_weights)[radius : radius + len(values)]


def two_means_threshold(values: np.ndarray) -> float:
    """Split values into two minimum-variance clusters and return the upper cluster's minimum."""
    sorted_values = np.sort(values)
    if sorted_values[0] == sorted_values[-1]:
        return sorted_values[0]
    lower_counts = np.arange(1, len(sorted_values))
    prefix_sums = np.cumsum(sorted_values)
    mean_diffs = (prefix_sums[-1] - prefix_sums[:-1]) / lower_counts[
        ::-1
    ] - prefix_sums[:-1] / lower_counts
    return sorted_values[
        1 + np.argmax(lower_counts * lower_counts[::-1] * mean_diffs**2)
    ]


@dataclass(eq=False)
class _Element:
    """An HTML element with its enclosing ``block`` and its line range ``[first, stop)``."""

    tag: str
    block: "_Element | None"
    first: int
    stop: int = 0
    unseen: bool = False
    labels: frozenset[str] = frozenset()
    classes: str = ""
    article: "_Element | None" = None


@dataclass
class _Line:
    text: str
    link_chars: int
    n_tags: int
    block: _Element


class _ParsedPage(HTMLParser):
    """A page parsed into ``lines`` and block ``elements``, with children before their parents."""

    def __init__(self, html: str):
        super().__init__()
        self.lines: list[_Line] = []
        self.elements: list[_Element] = []
        self._open = [_Element("", None, 0)]
        self._depths = Counter()
        self._parts = []
        self._link_chars = 0
        self._n_tags = 0
        # HTMLParser fails on unknown marked sections, whereas browsers skip them.
        self.feed(html.replace("<![", "<! ["))
        self.close()
        self._end_line()
        self._close_through(self._open[0])

    def handle_starttag(self, tag: str, attrs: list) -> None:
        # Tags inside a script, image or form control must not split the surrounding text.
        if not (self._open[-1].unseen and any(map(self._depths.get, _IGNORED_TAGS))):
            self._end_what_precedes(tag)
        self._n_tags += 1
        if tag not in _VOID_TAGS:
            attributes = {name: value or "" for name, value in attrs}
            is_hidden = "hidden" in attributes or bool(
                _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
            )
            parent = self._open[-1]
            element = _Element(tag, self._block(), len(self.lines))
            element.unseen = parent.unseen or tag in _IGNORED_TAGS or is_hidden
            element.article = element if tag == "article" else parent.article
            if tag in _BLOCK_TAGS:
                element.labels, element.classes = _get_boilerplate_labels(
                    tag, attributes
                ), attributes.get("class", "")
            self._open.append(element)
            self._depths[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._depths[tag]:
            self._close_through(next(e for e in reversed(self._open) if e.tag == tag))

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            if self._depths["a"] and not self._depths["h1"]:
                self._link_chars += len(" ".join(data.split()))

    def _end_what_precedes(self, tag: str) -> None:
        while self._open[-1].tag in _TAGS_CLOSED_BY_SIBLING.get(tag, ()):
            self._close_through(self._open[-1])
        if tag in _BLOCK_TAGS or tag == "br":
            self._end_line()
        if tag in _BLOCK_TAGS and self._block().tag == "p":
            self._close_through(self._block())

    def _block(self) -> _Element:
        current = self._open[-1]
        return (
            current
            if current.tag in _BLOCK_TAGS or current.block is None
            else current.block
        )

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                _Line(text, self._link_chars, self._n_tags, self._block())
            )
            self._n_tags = 0
        self._parts, self._link_chars = [], 0

    def _close_through(self, target: _Element) -> None:
        element = None
        while element is not target:
            element = self._open[-1]
            if element is self._block():
                self._end_line()
                element.stop = len(self.lines)
                self.elements.append(element)
            self._depths[self._open.pop().tag] -= 1


def _get_boilerplate_labels(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Return the boilerplate labels found in an element's tag, class, id and role."""
    labels = {tag} & _BOILERPLATE_TAGS
    if tag not in ("html", "body", "main"):
        for name in " ".join(
            attributes.get(key, "") for key in ("class", "id", "role")
        ).split():
            words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
            if words and words[0] not in _MODIFIER_WORDS:
                labels |= _BOILERPLATE_WORDS.intersection(words)
    return frozenset(labels)


def _flag_boilerplate_lines(page: _ParsedPage, char_counts: np.ndarray) -> np.ndarray:
    """Flag the lines inside boilerplate elements, except article headers and content wrappers."""
    char_offsets = lengths_to_offsets(char_counts)
    titles_before = lengths_to_offsets([line.block.tag == "h1" for line in page.lines])
    depth_deltas = np.zeros(len(char_counts) + 1, int)
    for element in (e for e in page.elements if e.labels):
        has_title = titles_before[element.stop] > titles_before[element.first]
        if element.labels == {"header"}:
            is_inner_header = (
                element.block.tag not in _ROOT_TAGS
                and titles_before[element.stop] == titles_before[-1]
            )
            is_content = has_title and (element.article or is_inner_header)
        else:
            is_content = (
                has_title
                and 2 * (char_offsets[element.stop] - char_offsets[element.first])
                > char_offsets[-1]
            )
        if not is_content:
            depth_deltas[element.first] += 1
            depth_deltas[element.stop] -= 1
    return np.cumsum(depth_deltas[:-1]) > 0


def _find_line_containers(page: _ParsedPage) -> list[_Element]:
    """Return each line's nearest container: an article, the root or a multi-line non-paragraph."""
    containers = {}
    for element in reversed(page.elements):
        is_paragraph = (
            element.tag in _PARAGRAPH_TAGS or element.stop - element.first < 2
        )
        is_container = element.tag in ("article", "") or not is_paragraph
        containers[element] = element if is_container else containers[element.block]
    return [containers[line.block] for line in page.lines]


def _find_content_region(
    page: _ParsedPage, dense_chars: np.ndarray, is_prose: np.ndarray
) -> range:
    """Return the line range of the container with the most dense text, plus any continuation."""
    containers = _find_line_containers(page)
    dense_lines = np.flatnonzero(dense_chars)
    scores = Counter()
    for i in dense_lines:
        scores[containers[i]] += dense_chars[i]
    title_lines = [
        i for i in np.flatnonzero(is_prose) if page.lines[i].block.tag == "h1"
    ]
    titled_containers = {
        containers[i]
        for i in dense_lines[np.searchsorted(dense_lines[:-1], title_lines, "right")]
    }
    best = max(
        scores,
        key=lambda c: scores[c] * (_TITLE_WEIGHT if c in titled_containers else 1),
    )
    if best.article:
        start = best.article.first
        stop = best.article.stop
    elif best.tag in _ROOT_TAGS:
        # No element wraps the content, so use links and boilerplate to split the page into runs.
        root_lines = np.array([i for i in dense_lines if containers[i] is best])
        run_ids = np.cumsum(~is_prose)[root_lines]
        run_scores = np.bincount(run_ids, dense_chars[root_lines])
        start, stop = root_lines[4 * run_scores[run_ids] >= run_scores.max()][
            [0, -1]
        ] + (0, 1)
    else:
        has_class_or_is_section = best.classes or best.tag == "section"
        siblings = [
            container
            for container in scores
            if (container.block, container.tag, container.classes)
            == (best.block, best.tag, best.classes)
            and (has_class_or_is_section or 2 * scores[container] >= scores[best])
        ]
        start = min(sibling.first for sibling in siblings)
        stop = max(sibling.stop for sibling in siblings)

    extended_region = _extend_region(
        page, range(start, stop), containers, dense_chars > 0, is_prose
    )
    if best.article and extended_region == range(start, stop):
        return extended_region
    start = extended_region.start
    stop = extended_region.stop

    def can_extend_to(i: int) -> bool:
        encloses_best = (
            containers[i].first <= best.first and best.stop <= containers[i].stop
        )
        return (
            not is_prose[i]
            or encloses_best
            and page.lines[i].block.tag in _PARAGRAPH_TAGS
        )

    while start > 0 and (
        can_extend_to(start - 1) or page.lines[start - 1].block.tag == "h1"
    ):
        start -= 1
    cursor = stop
    while cursor < len(containers) and can_extend_to(cursor):
        cursor += 1
        if (
            is_prose[cursor - 1]
            and page.lines[cursor - 1].block.tag not in _HEADING_TAGS
        ):
            stop = cursor
    return range(start, stop)


def _extend_region(
    page: _ParsedPage,
    region: range,
    containers: list[_Element],
    is_dense: np.ndarray,
    is_prose: np.ndarray,
) -> range:
    """Extend the region over dense containers of the same article, regardless of tag or class.

    An article runs from its title to the next title, or to a heading such as "Comments". A container
    with a single paragraph among links or under a byline is treated as a note or comment and skipped.
    """
    is_title = is_prose & [line.block.tag == "h1" for line in page.lines]
    is_text = is_dense | is_prose & [
        line.block.tag in _PARAGRAPH_TAGS for line in page.lines
    ]
    titles_before = lengths_to_offsets(is_title)
    text_lines_before = lengths_to_offsets(is_text)
    end_markers_before = lengths_to_offsets(
        is_prose & [*map(_is_boilerplate_heading, page.lines)]
    )
    spans = {
        (container.first, container.stop)
        for container in {
            containers[i].article or containers[i] for i in np.flatnonzero(is_dense)
        }
        if text_lines_before[container.stop] - text_lines_before[container.first]
        >= min(2, container.stop - container.first)
    }
    start, stop = region.start, region.stop
    for span_start, span_stop in sorted(spans):
        is_other_article = 0 < titles_before[stop] < titles_before[span_stop]
        if (
            span_start >= region.stop
            and not is_other_article
            and end_markers_before[span_start + 1] <= end_markers_before[stop]
        ):
            stop = max(stop, span_stop)
    for span_start, span_stop in sorted(spans, reverse=True):
        is_above_title = titles_before[span_stop] < titles_before[region.stop]
        if (
            span_stop <= region.start
            and not is_above_title
            and end_markers_before[span_start + 1] == end_markers_before[span_start]
        ):
            start = span_start
    return range(start, stop)


def _is_boilerplate_heading(line: _Line) -> bool:
    words = (
        _HEADING_WORD_PATTERN.findall(line.text.lower())
        if line.block.tag in _HEADING_TAGS
        else []
    )
    return bool(words) and _BOILERPLATE_WORDS.issuperset(words)
