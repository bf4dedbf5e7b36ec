"""Parse HTML into visible text blocks with their positions in the DOM tree. Any string is accepted as input."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?i:(script|style|title|textarea|noscript)(?=[\s>])(?![^<>]*/>).*?(?:</\1[^<>]*>|\Z))
      | (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Names such as 'has-sidebar' describe what an element contains rather than its role.
_DESCRIPTIVE_NAME = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,}")

# Void elements, elements that start a new line, and elements that render no body text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote br caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe object select svg template video".split()
)
# Elements that carry no structural information and are often unclosed or misnested.
_IGNORED_TAGS = frozenset("b big body em font head html i s small strong u".split())
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Tags and class, id and role keywords that indicate boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr header legal login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo rail recommended "
    "related replies reply responses search share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar trending widget".split()
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element, numbered in preorder. Its descendants are numbered ``number + 1`` through ``last``."""

    tag: str
    parent: "Element | None" = None
    number: int = 0
    last: int = 0
    names: str = ""
    block: "Element | None" = None
    hidden: bool = False
    in_link: bool = False
    surrounding: bool = False
    article_like: bool = False

    def contains(self, other: "Element") -> bool:
        """Return whether ``other`` is this element or one of its descendants."""
        return self.number <= other.number <= self.last

    def is_landmark(self) -> bool:
        """Return whether the tag alone identifies this element as boilerplate."""
        return self.tag in _BOILERPLATE_TAGS


@dataclass(frozen=True, slots=True)
class Block:
    """A line of text with its enclosing block element, the element holding its longest run, and its link density."""

    text: str
    element: Element
    holder: Element
    link_share: float


class Page:
    """A parsed page with its ``title``, and its ``elements`` and ``blocks`` in document order."""

    def __init__(self, html: str):
        root = Element("root")
        root.block = root
        self.title = ""
        self.elements = [root]
        self.blocks = []
        self._current = root
        self._open = Counter()
        self._runs = []
        offset = 0
        for match in _MARKUP.finditer(html):
            self._add_text(html[offset : match.start()])
            offset, (raw_tag, closing, tag, attributes) = match.end(), match.groups()
            if raw_tag and raw_tag.lower() == "title" and not self.title:
                self.title = " ".join(
                    _decode_entities(
                        match[0].partition(">")[2].rpartition("<")[0]
                    ).split()
                )
            elif tag and (tag := tag.lower()) not in _IGNORED_TAGS:
                if tag in _BLOCK_TAGS:
                    self._end_block()
                if closing:
                    self._close(tag)
                elif tag not in _VOID_TAGS:
                    self._start(tag, attributes)
        self._add_text(html[offset:])
        while self._current.parent:
            self._close(self._current.tag)
        self._end_block()
        root.last = len(self.elements) - 1

    def _add_text(self, text: str) -> None:
        if text and not self._current.hidden:
            self._runs.append((_decode_entities(text), self._current))

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._close("a")
        elif tag in _BLOCK_TAGS:
            if self._current.block.tag == "p":
                self._close("p")
            if self._current.block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._current.block.tag)
            elif tag == "tr" and self._current.block.tag in ("td", "th", "tr"):
                self._close("tr")
        elif attributes.endswith("/"):
            return

        parent = self._current
        element = Element(tag, parent, len(self.elements))
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.hidden, element.in_link = (
            parent.hidden or tag in _INVISIBLE_TAGS,
            parent.in_link,
        )
        element.surrounding, element.article_like = (
            tag == "form" or element.is_landmark(),
            tag in ("article", "main"),
        )
        if attributes:
            _read_attributes(element, attributes)
        self.elements.append(element)
        self._current = element
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag and its descendants. Unmatched end tags are ignored."""
        while self._open[tag]:
            element, self._current = self._current, self._current.parent
            element.last = len(self.elements) - 1
            self._open[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if not self._runs:
            return
        runs, self._runs = self._runs, []
        text = " ".join("".join(run for run, _ in runs).split())
        if text:
            lengths = [len(run.strip()) for run, _ in runs]
            link_chars = sum(
                length for length, (_, element) in zip(lengths, runs) if element.in_link
            )
            dominant_element = runs[lengths.index(max(lengths))][1]
            self.blocks.append(
                Block(
                    text,
                    dominant_element.block,
                    dominant_element,
                    link_chars / sum(lengths),
                )
            )


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_CHAR_REFERENCE.sub("&#0", text)) if "&" in text else text


def _read_attributes(element: Element, raw_attributes: str) -> None:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attributes)
    }
    element.in_link |= "href" in attributes
    element.hidden |= "hidden" in attributes or attributes.get("aria-hidden") == "true"
    element.hidden |= "style" in attributes and bool(
        _INVISIBLE_STYLE.search(attributes["style"])
    )
    element.names = attributes.get("class", "")
    # Skip the id of a heading, since it just repeats the heading text.
    keys = (
        ("class", "role")
        if element.tag[1:].isdigit()
        else ("class", "role", "id", "itemprop")
    )
    if names := " ".join(attributes[key] for key in keys if key in attributes):
        words = {
            word.lower()
            for word in _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", names))
        }
        element.surrounding |= not words.isdisjoint(_BOILERPLATE_WORDS)
        element.article_like |= not words.isdisjoint(_ARTICLE_WORDS)
