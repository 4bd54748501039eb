"""Main text extraction from web pages by scoring their element trees.

Each paragraph adds to the scores of its nearest ancestors based on its length and comma count. A
container's score is discounted by its link density. The top-scoring container is selected, along
with any siblings that appear to belong to the same article. No shuffle is required.
"""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from meterhouse.llm import batches
from meterhouse.llm.html_tree import HEADING_TAGS, Element, ParsedPage

# Boilerplate is detected by tag name, by ARIA role, and by words in a class or id.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment
    commentlist comments consent cookie cookies copyright footer gdpr header masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply share
    sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dd dt blockquote figcaption caption".split()
)
TEXT_CONTENT_TAGS = PARAGRAPH_TAGS | {
    "ul",
    "ol",
    "dl",
    "table",
    "thead",
    "tbody",
    "tr",
    "figure",
}
# Modifier classes such as "has-sidebar" and "tag-social" do not indicate the element's own role.
MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
COMMAS = re.compile("[,，、،]")

ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9)
CHARACTERS_PER_POINT = 100
ARTICLE_TAG_POINTS = 25
ARTICLE_NAME_POINTS = 10
SIBLING_SCORE_RATIO = 0.2
SIBLING_SCORE_RATIO_WITH_HEADLINE = 0.5
PROSE_LINK_DENSITY = 0.5
MENU_LINK_DENSITY = 0.8


class Paragraph(NamedTuple):
    """A text block with its enclosing block element and visible and linked character counts."""

    box: Element
    text: str
    size: int
    linked: int


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add a ``text`` column with the article text of each full HTML page, including headings.

    Menus, page headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments
    are removed. Character references are decoded, whitespace within a block is collapsed, and
    blocks are joined with a space in document order. Malformed and truncated markup is repaired.
    The text is empty if the page is null, empty or has no article.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(main_text, batches.python_values(html_batch)), pa.string())

    return pages.withColumn(
        "text", batches.map_texts(html_col, lambda: extract_batch, "string")
    )


def main_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    page = ParsedPage(html)
    paragraphs = _extract_paragraphs(page, _find_boilerplate(page))
    sizes = _subtree_totals(page, ((p.box, p.size) for p in paragraphs))
    link_sizes = _subtree_totals(page, ((p.box, p.linked) for p in paragraphs))
    link_density = {
        element: link_sizes[element] / size for element, size in sizes.items() if size
    }
    scores = _score_containers(paragraphs, link_density)
    if not any(scores.values()):
        return ""

    h1_counts = _subtree_totals(
        page, ((p.box, 1) for p in paragraphs if p.box.tag == "h1")
    )
    selected = _select_article_elements(scores, sizes, link_density, h1_counts)
    for element in page.elements:
        if element.parent in selected and not _is_menu(element, link_density):
            selected.add(element)
    return " ".join(
        paragraph.text for paragraph in paragraphs if paragraph.box in selected
    )


def _name_words(element: Element) -> set[str]:
    """Return the lowercase words in an element's class, id and itemprop attributes.

    Headings and highlighted code are skipped because their attributes reflect their text.
    """
    if element.tag in HEADING_TAGS or element.box.tag == "pre":
        return set()
    names = " ".join(
        filter(None, map(element.attributes.get, ("class", "id", "itemprop")))
    )
    return {
        word.lower()
        for word in NAME_WORDS.findall(MODIFIER_CLASS_PATTERN.sub("", names))
    }


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def _is_menu(element: Element, link_density: dict[Element, float]) -> bool:
    is_container = element.tag in ("ul", "ol", "div", "section", "table")
    return is_container and link_density.get(element, 0) >= MENU_LINK_DENSITY


def _subtree_totals(page: ParsedPage, counts: Iterable[tuple[Element, int]]) -> Counter:
    totals = Counter()
    for element, count in counts:
        totals[element] += count
    for element in page.elements[:0:-1]:
        if element in totals:
            totals[element.parent] += totals[element]
    return totals


def _find_boilerplate(page: ParsedPage) -> set[Element]:
    """Return the boilerplate elements and their descendants.

    An article's own header is exempt. So is a wrapper, such as a page-level form, that contains
    either the main element or the headline and most of the non-link text.
    """
    unlinked = (
        (t.element, len(t.characters.strip()))
        for t in page.texts
        if not t.element.linked
    )
    sizes = _subtree_totals(page, unlinked)
    main_counts = _subtree_totals(page, ((e, 1) for e in page.elements if _is_main(e)))
    h1_counts = _subtree_totals(page, ((e, 1) for e in page.elements if e.tag == "h1"))
    heading_counts = _subtree_totals(
        page, ((e, 1) for e in page.elements if e.tag in HEADING_TAGS)
    )
    root = page.elements[0]
    boilerplate, in_article = set(), set()
    for element in page.elements[1:]:
        if (
            element.tag == "article"
            or _is_main(element)
            or element.parent in in_article
        ):
            in_article.add(element)
        signals = BOILERPLATE_TAGS & {element.tag}
        if element.attributes:
            signals |= BOILERPLATE_WORDS & _name_words(element)
            signals |= BOILERPLATE_ROLES & {element.attributes.get("role")}
        if element in in_article and heading_counts[element]:
            signals -= {"header"}
        has_article = (
            h1_counts[element] == h1_counts[root] > 0
            and 2 * sizes[element] > sizes[root]
        )
        is_wrapper = main_counts[element] or (has_article and element.tag != "header")
        if element.parent in boilerplate or (signals and not is_wrapper):
            boilerplate.add(element)
    return boilerplate


def _extract_paragraphs(page: ParsedPage, boilerplate: set[Element]) -> list[Paragraph]:
    paragraphs = []
    content_nodes = (node for node in page.texts if node.element not in boilerplate)
    for _, block in groupby(content_nodes, attrgetter("block")):
        nodes = list(block)
        if words := "".join(node.characters for node in nodes).split():
            link_words = "".join(
                node.characters for node in nodes if node.element.linked
            ).split()
            sizes = (sum(map(len, word_list)) for word_list in (words, link_words))
            paragraphs.append(Paragraph(nodes[0].element.box, " ".join(words), *sizes))
    return paragraphs


def _find_container(box: Element) -> Element | None:
    return box.parent.box if box.parent else None


def _score_containers(
    paragraphs: Sequence[Paragraph], link_density: dict[Element, float]
) -> dict[Element, float]:
    """Score the nearest ancestors of each paragraph, discounting by link density."""
    points = Counter()
    for box, text, _, _ in paragraphs:
        length_score = len(text) / CHARACTERS_PER_POINT
        paragraph_score = (
            min(4 * length_score, 1) + length_score + len(COMMAS.findall(text))
        )
        ancestor = _find_container(box) if box.tag in PARAGRAPH_TAGS else box
        for weight in ANCESTOR_WEIGHTS:
            points[ancestor] += weight * paragraph_score
            if (ancestor := _find_container(ancestor)) is None:
                break
    for element in points:
        if element.tag == "article" or _is_main(element):
            points[element] += ARTICLE_TAG_POINTS
        elif ARTICLE_WORDS & _name_words(element):
            points[element] += ARTICLE_NAME_POINTS
    return {
        element: total * (1 - link_density[element])
        for element, total in points.items()
    }


def _select_article_elements(
    scores: dict[Element, float],
    sizes: Counter,
    link_density: dict[Element, float],
    h1_counts: Counter,
) -> set[Element]:
    """Select the top-scoring container, expanded to its enclosing article, and related siblings.

    A container with its own headline is likely to be complete, so its siblings need a higher score.
    """
    best = article = max(scores, key=scores.get)
    score_ratio = (
        SIBLING_SCORE_RATIO_WITH_HEADLINE if h1_counts[best] else SIBLING_SCORE_RATIO
    )
    min_score = score_ratio * scores[best]
    while article and article.tag != "article":
        article = _find_container(article)
    if article:
        sibling_headlines = (
            e for e in h1_counts if e.tag == "h1" and e.parent is article.parent
        )
        return {article} if h1_counts[article] else {article, *sibling_headlines}

    while (parent := _find_container(best)) and not _is_main(best):
        if sizes[parent] > sizes[best] and best.tag not in TEXT_CONTENT_TAGS:
            break
        best = parent
    if parent is None or _is_main(best):
        return {best}

    def is_article_content(sibling: Element) -> bool:
        selector = (sibling.tag, sibling.attributes.get("class"))
        similar = selector == (best.tag, best.attributes.get("class")) and selector != (
            "div",
            None,
        )
        is_text = sibling.tag in TEXT_CONTENT_TAGS or (similar and sibling.tag != "td")
        is_candidate = is_text or scores.get(sibling, 0) >= min_score
        return is_candidate and link_density[sibling] < PROSE_LINK_DENSITY

    siblings = (
        box for box in link_density if box.box is box and _find_container(box) is parent
    )
    return {best, *filter(is_article_content, siblings)}
