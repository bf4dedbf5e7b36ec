"""Features for classifying the blocks of a page as article content or boilerplate."""

import re
from collections import Counter
from typing import NamedTuple

from flowtable.llm.html_blocks import Block, Element, Page

_NOTICE_PATTERN = re.compile(
    r"cookie|©|copyright|all rights reserved|privacy policy|newsletter|advertisement|sponsored"
)
_SENTENCE_ENDS = tuple('.!?:…。！？"”»)')
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_MAX_NOTICE_LENGTH = 300
_MIN_PARAGRAPH_LENGTH = 60


class BlockFeatures(NamedTuple):
    """Discretised features of a text block.

    ``central``: the block is in the page's main content region. ``listed``: it belongs to one of several repeated
    records with a byline, such as comments or teasers.
    """

    constant: float
    length: float
    links: float
    sentence: float
    headline: float
    notice: float
    central: float
    listed: float


class LabelledBlock(NamedTuple):
    """A block's features and its markup-derived label: 1 for content, -1 for boilerplate, 0 for unlabelled."""

    shape: BlockFeatures
    marked: int


def extract_block_features(page: Page) -> list[LabelledBlock]:
    """Return the features and markup-derived label of each block in the page."""
    boilerplate = _find_boilerplate_elements(page)
    content_root = article = _find_content_root(page, boilerplate)
    while article and article.tag != "article":
        article = article.parent
    # If an article is split across matching sibling sections, all of them count as central.
    match_siblings = content_root.names != "" or content_root.tag == "section"
    sections = {
        element
        for element in page.elements
        if match_siblings and _sibling_key(element) == _sibling_key(content_root)
    } | {content_root}
    central = _with_descendants(page, sections)
    repeated = _with_descendants(
        page,
        {
            record
            for record in _find_repeated_records(page) - sections
            if not record.contains(content_root)
        },
    )
    headline = _find_headline(page, article or content_root, boilerplate, central)

    labelled_blocks = []
    for block in page.blocks:
        text, is_headline = block.text, block is headline
        features = BlockFeatures(
            constant=1.0,
            length=float(min((len(text) // 16).bit_length(), 5)),
            links=0.0 if is_headline else round(4 * block.link_share**2) / 4,
            sentence=float(text.endswith(_SENTENCE_ENDS)),
            headline=float(is_headline),
            notice=float(
                len(text) <= _MAX_NOTICE_LENGTH
                and _NOTICE_PATTERN.search(text.lower()) is not None
            ),
            central=float(is_headline or block.element in central),
            listed=float(block.element in repeated),
        )
        in_article = (
            article is not None
            and article.contains(block.element)
            and block.element not in repeated
        )
        labelled_blocks.append(
            LabelledBlock(
                features,
                (
                    -1
                    if block.holder in boilerplate and not is_headline
                    else int(in_article)
                ),
            )
        )
    return labelled_blocks


def _find_boilerplate_elements(page: Page) -> set[Element]:
    """Return the elements marked as boilerplate (menus, ads, comments, etc.) and their descendants.

    A keyword match or form is treated as a page wrapper instead if it contains an h1 or main and most of the text.
    """
    char_counts = [0] * len(page.elements)
    has_main = [element.tag in ("h1", "main") for element in page.elements]
    for block in page.blocks:
        char_counts[block.holder.number] += len(block.text)
    boilerplate = set()
    for element in page.elements[:0:-1]:
        char_counts[element.parent.number] += char_counts[element.number]
        has_main[element.parent.number] |= has_main[element.number]
    for element in page.elements:
        is_wrapper = (
            has_main[element.number]
            and 2 * char_counts[element.number] > char_counts[0]
            and not element.is_landmark()
        )
        if element.surrounding and not is_wrapper:
            boilerplate.add(element)
    return _with_descendants(page, boilerplate)


def _find_content_root(page: Page, boilerplate: set[Element]) -> Element:
    """Return the element with the most non-link text in its nearest descendants.

    Scores are boosted for article-like markup and for containers of the first paragraph after a headline.
    """
    blocks = [block for block in page.blocks if block.holder not in boilerplate]
    line_counts = Counter(block.element for block in blocks) + Counter(
        block.element.parent for block in blocks
    )
    text_scores, lead_containers, after_headline = (
        Counter({page.elements[0]: 0}),
        set(),
        False,
    )
    for block in blocks:
        node = block.element
        weight = len(block.text) * (1 - block.link_share)
        is_container = (
            node.tag != "p"
            and node.tag not in _HEADING_TAGS
            and (node.article_like or line_counts[node] > 1)
        )
        container = node if is_container else _get_parent_block(node)
        text_scores[container] += weight
        if container.parent:
            text_scores[_get_parent_block(container)] += weight / 3
        if after_headline and weight >= _MIN_PARAGRAPH_LENGTH:
            lead_containers |= {container, _get_parent_block(container)}
            after_headline = False
        after_headline |= node.tag == "h1" or _repeats_title(page, block)

    def score_element(element: Element) -> float:
        markup_boost = (
            6
            if element.tag == "article"
            else 3 if element.article_like else 1 if element.parent else 1 / 4
        )
        return (
            text_scores[element]
            * markup_boost
            * (5 if element in lead_containers else 1)
        )

    return max(text_scores, key=score_element)


def _find_headline(
    page: Page, article: Element, boilerplate: set[Element], central: set[Element]
) -> Block | None:
    """Find the last headline before the first central paragraph. It may be outside the article body or in a header."""
    headline = None
    for block in page.blocks:
        is_h1 = block.element.tag == "h1"
        outside_boilerplate = block.holder not in boilerplate
        in_article = article.parent is not None and article.contains(block.element)
        if (is_h1 and (outside_boilerplate or in_article)) or (
            (is_h1 or outside_boilerplate) and _repeats_title(page, block)
        ):
            headline = block
        elif (
            outside_boilerplate
            and block.element in central
            and len(block.text) >= _MIN_PARAGRAPH_LENGTH
        ):
            break
    return headline


def _find_repeated_records(page: Page) -> set[Element]:
    """Find matching multi-line siblings that start with a byline (mostly links, or short and not a heading or sentence)."""
    first_blocks = {}
    block_counts = Counter(block.element for block in page.blocks)
    for block in page.blocks:
        element = block.element
        while element and element not in first_blocks:
            first_blocks[element], element = block, element.parent
    signatures = {}
    for element in page.elements[:0:-1]:
        block_counts[element.parent] += block_counts[element]
        if block_counts[element] > 1 and element.tag in ("div", "li", "article"):
            line = first_blocks[element]
            is_prose = len(line.text) >= _MIN_PARAGRAPH_LENGTH or line.text.endswith(
                (".", "!", "?")
            )
            if line.link_share > 0.5 or not (
                is_prose or line.element.tag in _HEADING_TAGS
            ):
                signatures[element] = (
                    _sibling_key(element),
                    line.element.tag,
                    line.element.names,
                )
    signature_counts = Counter(signatures.values())
    return {
        element
        for element, signature in signatures.items()
        if signature_counts[signature] > 1
    }


def _repeats_title(page: Page, block: Block) -> bool:
    return (
        3 * len(block.text) > len(page.title)
        and page.title.startswith(block.text)
        and block.link_share < 1
    )


def _with_descendants(page: Page, elements: set[Element]) -> set[Element]:
    result = set(elements)
    for element in page.elements:
        if element.parent in result:
            result.add(element)
    return result


def _sibling_key(element: Element) -> tuple:
    return element.parent, element.tag, element.names


def _get_parent_block(element: Element) -> Element:
    return element.parent.block if element.parent else element
