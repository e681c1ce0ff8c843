"""Parse HTML into lines of text with tag counts, using the standard library's event-based parser.

Pages are often minified, so a line is the text between two block boundaries rather than a line of
the source.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser


def _to_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags and ARIA roles, grouped by how the parser treats them.
BLOCK_TAGS = _to_name_set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul"""
)
CONTAINER_TAGS = _to_name_set("article body div html main td")
VOID_TAGS = _to_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
FORMATTING_TAGS = _to_name_set(
    "a b big code em font i s small span strike strong sub sup tt u"
)
HIDDEN_TAGS = _to_name_set(
    """audio button canvas datalist iframe noframes noscript object script select style svg
    template textarea title video"""
)
BOILERPLATE_TAGS = _to_name_set("aside dialog footer form header menu nav")
BOILERPLATE_ROLES = _to_name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
# Open blocks that each start tag implicitly closes. Any block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in class names and IDs that commonly indicate boilerplate.
BOILERPLATE_KEYWORDS = _to_name_set(
    """ad ads adsbygoogle adsense advert advertisement advertising adverts banner breadcrumb
    breadcrumbs comment comments consent cookie cookies disqus footer gdpr header masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies share
    sharing sidebar social sponsor sponsored subscribe toolbar topbar widget"""
)
# Prefixes and suffixes often attached to those keywords, as in "mainmenu" or "commentlist".
AFFIX_PATTERN = re.compile(
    "^(?:main|side|site|top)|(?:area|bar|box|buttons|links|list|slot|wrap)$"
)
# Headings of comment and related-content sections, in English, German, French and Spanish.
SUBHEADING_TAGS = _to_name_set("h2 h3 h4 h5 h6")
BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?:\d+ |reader )?(?:comments|kommentare|commentaires|comentarios)(?: \(\d+\))?:?"
    r"|\d+ (?:comment|repl(?:y|ies)|responses?)|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)",
    re.IGNORECASE,
)
# Qualified names like "has-sidebar" or "tag-cookies" describe content or state, not boilerplate.
QUALIFIERS = _to_name_set(
    "and category closed enabled free has is no open tag with without"
)
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
MIN_WRAPPER_CHARS = 200
OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
UNCLOSED_MARKUP_PATTERN = re.compile(r"<!--.*|<[A-Za-z/!?][^>]*>?", re.DOTALL)


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    classes: str = ""
    parent: "Element | None" = None
    # The nearest enclosing block, container (`box`), article or main element (`landmark`), and
    # boilerplate element such as a menu or ad (`furniture`). Each may be this element itself.
    block: "Element | None" = None
    box: "Element | None" = None
    landmark: "Element | None" = None
    furniture: "Element | None" = None
    is_unseen: bool = False
    is_link: bool = False
    # The element spans the half-open line range [first_line, stop_line).
    first_line: int = 0
    stop_line: int | None = None


@dataclass(slots=True)
class Line:
    text: str
    tags: int
    links: int
    link_chars: int
    block: Element
    is_furniture: bool = False


def extract_visible_lines(html: str) -> list[Line]:
    """Return the visible text lines, with character references decoded and whitespace collapsed."""
    parser = _LineParser()
    parser.feed(
        OVERLONG_CHARREF_PATTERN.sub(
            "&#xFFFD;", html.removeprefix("\N{BYTE ORDER MARK}")
        )
    )
    parser.close()
    wrapper = _find_content_wrapper(parser.lines)
    for line in parser.lines:
        line.is_furniture = line.block.furniture not in (None, wrapper)
    return parser.lines


def _find_content_wrapper(lines: list[Line]) -> Element | None:
    """Find an element flagged as boilerplate that contains the headline and most of the page text.

    Some sites wrap everything in one form, or in a div with a class like "sidebar-layout". These
    two cases need no headline if they contain the only article or main element or, on pages
    without one, all of the text.
    """
    headline_wrappers = {
        line.block.furniture for line in lines if line.block.tag == "h1"
    }
    if None in headline_wrappers or not lines:
        return None
    char_counts: Counter[Element | None] = Counter()
    for line in lines:
        char_counts[line.block.furniture] += len(line.text) - line.link_chars
    [(largest, chars)] = char_counts.most_common(1)
    if largest is None or chars <= max(char_counts.total() / 2, MIN_WRAPPER_CHARS):
        return None
    if largest in headline_wrappers:
        return largest
    if landmarks := {line.block.landmark for line in lines} - {None}:
        contains_article = [landmark.furniture for landmark in landmarks] == [largest]
    else:
        contains_article = largest.first_line == 0 and largest.stop_line in (
            None,
            len(lines),
        )
    is_layout = largest.tag == "form" or (
        largest.tag == "div" and "sidebar" in largest.classes
    )
    return largest if is_layout and contains_article else None


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self._current = Element("")
        self._current.block = self._current.box = self._current
        self._open: defaultdict[str, list[Element]] = defaultdict(list)
        self._parts: list[str] = []
        self._tags = self._links = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Tags inside a hidden inline element, such as a button, do not break the current line.
        breaks_line = self._current.is_unseen == self._current.block.is_unseen
        if breaks_line and (tag in BLOCK_TAGS or tag == "br"):
            self.end_line()
            while tag != "br" and self._current.block.tag in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close(self._current.block.tag)
        self._tags += 1
        if tag not in VOID_TAGS:
            self._current = self._child(tag, dict(attrs))
            self._open[tag].append(self._current)
            self._links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        open_elements = self._open[tag]
        # A misnested formatting end tag, such as </b> or </a>, must not close nested blocks.
        if open_elements and (
            tag not in FORMATTING_TAGS or open_elements[-1].block is self._current.block
        ):
            self._close(tag)
        elif tag in ("p", "br"):
            self.end_line()

    def handle_data(self, data: str) -> None:
        element = self._current
        if not element.is_unseen and element.furniture is element.block.furniture:
            self._parts.append(data)
            if element.is_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the inherited method fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing, skipping unclosed markup to avoid quadratic time in the base class."""
        while not self.cdata_elem and (
            unclosed := UNCLOSED_MARKUP_PATTERN.match(self.rawdata)
        ):
            remaining, self.rawdata = self.rawdata[unclosed.end() :], ""
            self.feed(remaining)
        super().close()
        self.end_line()

    def end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_chars = min(self._link_chars, len(text))
            self.lines.append(
                Line(text, self._tags, self._links, link_chars, self._current.block)
            )
            self._tags = 0
            if (
                self._current.tag in SUBHEADING_TAGS
                and BOILERPLATE_HEADING_PATTERN.fullmatch(text)
            ):
                self._mark_section()
        self._parts.clear()
        self._links = self._link_chars = 0

    def _mark_section(self) -> None:
        """Mark the section that starts with this heading as boilerplate, unless it is the article."""
        heading = self._current
        section = self._current.parent
        if section.first_line == heading.first_line and section is not section.landmark:
            heading.furniture = section.furniture = section

    def _child(self, tag: str, attributes: dict[str, str | None]) -> Element:
        parent = self._current
        role = attributes.get("role")
        classes = attributes.get("class") or ""
        is_main = "main" in (tag, role)
        is_boilerplate = tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES
        # Per the HTML standard, a nested article is related content such as a comment.
        is_boilerplate |= (
            tag == "article" and bool(parent.landmark) and parent.landmark.tag == tag
        )
        is_hidden = parent.is_unseen or tag in HIDDEN_TAGS
        if attributes and tag not in ("html", "body"):
            names = [attributes.get(name) or "" for name in ("class", "id", "itemprop")]
            is_boilerplate |= _has_boilerplate_name(" ".join(names))
            is_hidden |= "hidden" in attributes
            is_hidden |= bool(
                HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
            )
        child = Element(tag, classes, parent, first_line=len(self.lines))
        child.block = child if tag in BLOCK_TAGS else parent.block
        child.box = child if tag in CONTAINER_TAGS else parent.box
        child.landmark = child if is_main or tag == "article" else parent.landmark
        # An article's headline counts as content even inside the article's own <header>.
        is_headline = tag == "h1" and parent.landmark and not parent.landmark.furniture
        if not (is_main or is_headline):
            child.furniture = child if is_boilerplate else parent.furniture
        child.is_unseen = is_hidden
        child.is_link = parent.is_link or (tag == "a" and "href" in attributes)
        return child

    def _close(self, tag: str) -> None:
        while True:
            element = self._current
            if element.block is element and not element.parent.is_unseen:
                self.end_line()
            element.stop_line = len(self.lines)
            self._open[element.tag].pop()
            self._current = element.parent
            if element.tag == tag:
                return


@lru_cache(maxsize=4096)
def _has_boilerplate_name(names: str) -> bool:
    for name in names.split():
        words = {word.lower() for word in NAME_TOKEN_PATTERN.findall(name)}
        stems = words | {AFFIX_PATTERN.sub("", word) for word in words}
        if stems & BOILERPLATE_KEYWORDS and not words & QUALIFIERS:
            return True
    return False
