"""Split an HTML page into text lines with tag counts, using the standard library parser.

Each line corresponds to a block as a browser would render it, regardless of source line wrapping.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import Self

# HTML tags grouped by layout behaviour.
HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
ROOT_TAGS = frozenset({"body", "html"})
CONTAINER_TAGS = ROOT_TAGS | {
    "article",
    "center",
    "div",
    "form",
    "main",
    "section",
    "td",
}
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
FORMATTING_TAGS = frozenset("b big em font i s strike strong tt u".split())
NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)

# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class or id keywords that identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright footer header masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sharing
    sidebar social sponsor sponsored subscribe toolbar""".split()
)

# Keywords that distinguish an article header from a site header.
ARTICLE_KEYWORDS = frozenset({"article", "entry", "post", "story"})

# Headings that introduce boilerplate sections with no identifying class or id.
BOILERPLATE_HEADING = re.compile(
    r"(\d+ |reader )?comments( \(\d+\))?|\d+ (comment|repl(y|ies)|responses?)"
    r"|leave a (comment|reply)|related (articles|posts|stories)",
    re.IGNORECASE,
)

# Some frameworks wrap the page in a form. A form counts as such a wrapper if it contains a
# heading and more than this fraction of the page's text.
WRAPPER_FORM_RATIO = 0.9

# Eight digits already exceed every code point, and thousands would fail integer conversion.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_UNFINISHED_MARKUP = re.compile(r"<[a-zA-Z!?/]")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME = re.compile(r"(?<![A-Za-z\d])[A-Za-z]*+\d++[A-Za-z][A-Za-z\d]*")
_LAYOUT_OPTION = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_A-Z]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with references to its nearest ancestor-or-self of several kinds.

    A ``division`` is any ``container`` except a section nested in another container, and
    ``article`` may also be the page's main element. ``heads_article`` flags the header of an
    article or main element, and ``furniture`` flags boilerplate.
    """

    tag: str
    parent: Self | None = None
    classes: str = ""
    block: Self | None = None
    article: Self | None = None
    container: Self | None = None
    division: Self | None = None
    linked: bool = False
    hidden: bool = False
    code: bool = False
    furniture: bool = False
    heads_article: bool = False
    characters: int = 0
    holds_title: bool = False
    holds_heading: bool = False


@dataclass(frozen=True, slots=True)
class Line:
    """A block's non-boilerplate ``text``, non-link length, and tag count since the last line."""

    text: str
    plain_characters: int
    tags: int
    block: Element


@dataclass(slots=True)
class _RawLine:
    pieces: list[tuple[str, Element]] = field(default_factory=list)
    tags: int = 0


def parse_page(html: str) -> tuple[list[Line], list[Element]]:
    """Parse a page into lines and elements (parents first), tolerating malformed markup."""
    parser = _LineParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html))
    # Browsers drop an unterminated tag or comment. close() would retry it at every later "<".
    if not _UNFINISHED_MARKUP.match(parser.rawdata):
        parser.close()
    parser.end_line()
    _mark_boilerplate_sections(parser.lines, parser.elements)
    _propagate_boilerplate(parser.elements)
    return [_finalise_line(line) for line in parser.lines], parser.elements


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        root = Element("html")
        root.block = root.container = root.division = root
        self.elements, self.lines = [root], []
        self._open, self._open_tags = [root], Counter()
        self._line, self._after_break = _RawLine(), False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
            tags_to_close = IMPLIED_END_TAGS.get(tag, ())
            while (
                block_tag := self._open[-1].block.tag
            ) == "p" or block_tag in tags_to_close:
                self._close(block_tag)
        elif tag == "a" and self._open[-1].tag == "a":
            self._close("a")
        elif tag == "br":
            self._break()
        self._line.tags += 1
        if tag not in VOID_TAGS and tag not in FORMATTING_TAGS:
            self._open.append(_create_element(tag, dict(attrs), self._open[-1]))
            self._open_tags[tag] += 1
            self.elements.append(self._open[-1])

    def handle_endtag(self, tag: str) -> None:
        self._line.tags += 1
        if tag in BLOCK_TAGS:
            self.end_line()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        has_text = not data.isspace()
        if not element.hidden and (has_text or self._line.pieces):
            self._line.pieces.append((data, element))
            element.characters += len(data) * has_text
            self._after_break &= not has_text

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as a comment, as browsers do. The inherited method may raise instead."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        if self._line.pieces:
            self.lines.append(self._line)
            self._line = _RawLine()

    def _break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a paragraph break."""
        if self._after_break:
            self.end_line()
        self.handle_data(" ")
        self._after_break = True

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1


def _create_element(
    tag: str, attributes: dict[str, str | None], parent: Element
) -> Element:
    element = Element(
        tag, parent, attributes.get("class") or "", parent.block, parent.article
    )
    role = attributes.get("role")
    if tag in BLOCK_TAGS:
        element.block = element
    is_subsection = tag == "section" and parent.container.tag not in ROOT_TAGS
    element.container = element if tag in CONTAINER_TAGS else parent.container
    element.division = (
        element if tag in CONTAINER_TAGS and not is_subsection else parent.division
    )
    if tag in ("article", "main") or role == "main":
        if not parent.article or parent.article.tag != "article":
            element.article = element
    element.holds_title = tag in ("h1", "main")
    element.linked = parent.linked or (tag == "a" and "href" in attributes)
    element.hidden = parent.hidden or tag in NON_TEXT_TAGS or _is_hidden(attributes)
    element.code = parent.code or tag in ("code", "pre")
    # Inside code blocks, classes such as "comment" are syntax highlighting token types.
    use_keywords = (
        attributes and not parent.code and tag not in ("html", "body", "main")
    )
    keywords = _extract_name_keywords(tag, attributes) if use_keywords else set()
    has_boilerplate_markup = tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES
    element.furniture = has_boilerplate_markup or not BOILERPLATE_KEYWORDS.isdisjoint(
        keywords
    )
    if tag == "header" or "header" in keywords:
        element.heads_article = bool(parent.article or keywords & ARTICLE_KEYWORDS)
    return element


def _extract_name_keywords(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """Extract attribute keywords, ignoring generated names and modifiers such as "has-menu"."""
    # Skip heading ids (usually slugs of the heading text) and long labels (sentences).
    keys = ["class"] if tag in HEADING_TAGS else ["class", "id", "itemprop"]
    if tag in CONTAINER_TAGS and (attributes.get("aria-label") or "").count(" ") < 2:
        keys.append("aria-label")
    if not (names := " ".join(filter(None, map(attributes.get, keys)))):
        return set()
    semantic_names = _LAYOUT_OPTION.sub("", _GENERATED_NAME.sub("", names))
    keywords = set(map(str.lower, _NAME_WORDS.findall(semantic_names)))
    return (
        keywords - {"header"}
        if tag in HEADING_TAGS and "site" not in keywords
        else keywords
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return hidden or bool(style and _HIDDEN_STYLE.search(style))


def _mark_boilerplate_sections(lines: list[_RawLine], elements: list[Element]) -> None:
    """Flag headings like "3 comments" and their siblings up to the next equal or higher heading."""
    boilerplate_headings = {
        block
        for line in lines
        if (block := line.pieces[0][1].block).tag in HEADING_TAGS
        and BOILERPLATE_HEADING.fullmatch(_join_text(line.pieces))
    }
    open_section_levels = {}
    for element in elements if boilerplate_headings else ():
        tag, parent = element.tag, element.parent
        if tag in HEADING_TAGS and tag <= open_section_levels.get(parent, ""):
            del open_section_levels[parent]
        if element in boilerplate_headings and tag != "h1":
            open_section_levels.setdefault(parent, tag)
        element.furniture |= parent in open_section_levels


def _propagate_boilerplate(elements: list[Element]) -> None:
    """Propagate the boilerplate flag to descendants, exempting article wrappers and headlines."""
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.characters += element.characters
        element.parent.holds_title |= element.holds_title
        element.parent.holds_heading |= (
            element.holds_heading or element.tag in HEADING_TAGS
        )
    for element in descendants:
        ancestor = parent = element.parent
        if element.tag == "h1" and parent.article and parent.article.tag == "article":
            ancestor = parent.article
        elif element.tag in HEADING_TAGS and parent.heads_article:
            ancestor = parent.parent
        element.furniture = ancestor.furniture or (
            element.furniture and not _is_article_wrapper(element, root)
        )


def _is_article_wrapper(element: Element, root: Element) -> bool:
    """Return whether an element wraps the article, even if its markup suggests boilerplate."""
    text_ratio = element.characters / max(root.characters, 1)
    if (
        element.tag == "form"
        and element.holds_heading
        and text_ratio > WRAPPER_FORM_RATIO
    ):
        return True
    is_candidate = element.tag == "article" or (
        element.tag != "header" and text_ratio > 0.5
    )
    return element.holds_title and is_candidate


def _join_text(fragments: list[tuple[str, Element]]) -> str:
    return " ".join("".join(text for text, _ in fragments).split())


def _finalise_line(line: _RawLine) -> Line:
    content_fragments = [
        (text, element) for text, element in line.pieces if not element.furniture
    ]
    text = _join_text(content_fragments)
    link_chars = sum(len(text) for text, element in content_fragments if element.linked)
    return Line(
        text, max(len(text) - link_chars, 0), line.tags, line.pieces[0][1].block
    )
