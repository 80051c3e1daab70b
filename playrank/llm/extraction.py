"""Main content extraction from web pages by scoring the DOM tree.

Each paragraph is scored on its length and comma count, and the score propagates to its ancestors with a weight that
decays with distance. A comment thread contributes only the average score of its posts. Each ancestor's score is then
penalised by its link density. The top-scoring container is kept, along with any siblings that appear to continue the
same article. Pages are processed independently, so no shuffle is needed.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playrank.llm.html_blocks import HEADINGS, TextBlock, Element, PageParser
from playrank.llm.texts import make_text_udf

# Fraction of a paragraph's score added to its container and to each successive ancestor container.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CONTENT_BONUS = 25
_MIN_PARAGRAPH_CHARS = 25

# Sibling score thresholds: a fraction of the top score, and an absolute minimum that is waived if the markup matches.
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 10

# Thread detection: the tags used for posts, the length limit for a post's first line, and the attribute to ignore
# when comparing posts.
_POST_TAGS = ("article", "div", "li")
_SIGNATURE_CHARS = 50
_ID_ATTRIBUTE = re.compile(r"\bid=\S*", re.IGNORECASE)

# Prose elements propagate their score to ancestors but are not candidate containers themselves.
_PROSE_TAGS = HEADINGS | frozenset(
    """address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary tbody tfoot th thead tr
    ul""".split()
)


def extract_articles(pages: DataFrame) -> DataFrame:
    """Return `page_id, url, text, n_chars` for each input row of `page_id, url, html`.

    `text` is the result of `extract_main_text` and `n_chars` is its length in code points. Null ids, null URLs and
    duplicate rows are preserved, and other columns are dropped. Empty input produces empty output.
    """
    return pages.select(
        "page_id", "url", extract_main_text("html").alias("text")
    ).withColumn("n_chars", F.length("text").cast("long"))


def extract_main_text(html: Column | str) -> Column:
    """Extract the article text, dropping menus, headers, footers, sidebars, notices, ads, forms, scripts and comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in document order
    with a blank line. Pages are never truncated. A null page, or one without an article, yields an empty string. Ties
    between containers are resolved in favour of the first.
    """
    return make_text_udf(
        lambda pages: pa.array(map(_extract_main_text, pages.to_pylist()), pa.string()),
        "string",
    )(html)


def _extract_main_text(html: str) -> str:
    page = PageParser(html)
    boilerplate = _find_boilerplate(page)
    blocks = [block for block in page.blocks if block.element not in boilerplate]
    if not blocks:
        return ""
    article_elements = _ScoredTree(page.elements, blocks).article()
    return "\n\n".join(
        block.text for block in blocks if block.element in article_elements
    )


def _find_boilerplate(page: PageParser) -> set[Element]:
    """Return suspect elements and their descendants, except content wrappers and the `h1` in an article's header."""
    wrappers = _find_content_wrappers(page)
    boilerplate = set()
    in_article = set()
    in_article_header = set()
    for element in page.elements:
        parent = element.parent
        is_headline = element.tag == "h1" and parent in in_article_header
        if (parent in boilerplate and not is_headline) or (
            element.suspect and element not in wrappers
        ):
            boilerplate.add(element)
            if (
                _is_header(element) and parent in in_article
            ) or parent in in_article_header:
                in_article_header.add(element)
        elif element.favoured or element.tag == "article" or parent in in_article:
            in_article.add(element)
    return boilerplate


def _find_content_wrappers(page: PageParser) -> set[Element]:
    """Return the elements that wrap the article even if they look like boilerplate, e.g. a form or a "sidebar-layout".

    A wrapper contains the page's semantic content element: `main`, or the `article` with the only headline. An element
    also qualifies if it contains a favoured element and nearly all of the text, or a headline and most of the text.
    """
    elements = page.elements
    chars = _totals(page.elements, page.blocks)[0]
    headlines = {
        block.element
        for block in page.blocks
        if block.element.tag == "h1" and not block.link_chars
    }
    content_roots = {element for element in elements if element.tag == "main"}
    if len(headlines) == 1:
        content_roots |= {
            element for element in _get_ancestors(headlines) if element.tag == "article"
        }

    wrappers = content_roots | _get_ancestors(content_roots)
    total_chars = chars[elements[0]]
    for element in _get_ancestors(element for element in elements if element.favoured):
        if total_chars - chars[element] < min(
            4 * _MIN_PARAGRAPH_CHARS, chars[element] / 20
        ):
            wrappers.add(element)
    for element in _get_ancestors(
        element for element in elements if element.tag == "h1"
    ):
        if total_chars - chars[element] < chars[element] / 2 and not _is_header(
            element
        ):
            wrappers.add(element)
    return wrappers


def _is_header(element: Element) -> bool:
    return element.tag == "header" or "header" in element.attributes.lower()


def _get_ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return all ancestors of the given elements."""
    ancestors = set()
    for element in elements:
        while (element := element.parent) and element not in ancestors:
            ancestors.add(element)
    return ancestors


def _get_thread_sizes(
    blocks: list[TextBlock], chars: dict[Element, int]
) -> dict[Element, int]:
    """Map each post in a thread of comments or teasers to the number of posts in that thread.

    Posts are siblings with matching markup that each start with a short non-heading line, such as a name or a date.
    If their parent contains a headline, they are treated as part of the article instead.
    """
    first_blocks: dict[Element, TextBlock] = {}
    for block in blocks:
        element = block.element
        while element and element not in first_blocks:
            first_blocks[element] = block
            element = element.parent

    h1_ancestors = _get_ancestors(
        block.element for block in blocks if block.element.tag == "h1"
    )
    threads = defaultdict(list)
    for container, first_block in first_blocks.items():
        has_byline = (
            len(first_block.text) < min(_SIGNATURE_CHARS, chars[container])
            and first_block.element.tag not in HEADINGS
        )
        if (
            has_byline
            and container.tag in _POST_TAGS
            and container.parent not in h1_ancestors
        ):
            threads[
                container.parent,
                container.tag,
                _ID_ATTRIBUTE.sub("", container.attributes),
            ].append(container)
    return {
        post: len(posts)
        for posts in threads.values()
        if len(posts) > 1
        for post in posts
    }


def _totals(elements: list[Element], blocks: list[TextBlock]) -> tuple[dict, dict]:
    """Return the total and link character counts for each element's subtree."""
    chars = defaultdict(int)
    link_chars = defaultdict(int)
    for block in blocks:
        chars[block.element] += len(block.text)
        link_chars[block.element] += block.link_chars
    for element in reversed(elements):
        chars[element.parent] += chars[element]
        link_chars[element.parent] += link_chars[element]
    return chars, link_chars


class _ScoredTree:
    def __init__(self, elements: list[Element], blocks: list[TextBlock]):
        self.elements = elements
        self.chars, self.link_chars = _totals(elements, blocks)
        thread_sizes = _get_thread_sizes(blocks, self.chars)
        self.threads = {post.parent for post in thread_sizes}
        containers: dict[Element | None, Element | None] = {None: None}
        weights: dict[Element | None, float] = {None: 1}
        for element in elements:
            containers[element] = (
                containers[element.parent] if element.tag in _PROSE_TAGS else element
            )
            weights[element] = weights[element.parent] / thread_sizes.get(element, 1)
        # Comments and teasers appear as repeated sibling containers with identical markup.
        markup_counts = Counter(
            (e.parent, e.tag, e.attributes)
            for e in elements
            if e.tag not in _PROSE_TAGS and self.chars[e]
        )
        self.box_lists = {
            parent for (parent, _, _), count in markup_counts.items() if count > 1
        }
        raw_scores: dict[Element, float] = defaultdict(float)
        for block in blocks:
            block_score = _score_paragraph(block.text) * weights[block.element]
            ancestor = containers[block.element]
            for decay in _ANCESTOR_WEIGHTS:
                # Down-weight the body: it is an ancestor of everything, so it is a weaker signal.
                raw_scores[ancestor] += block_score * (
                    decay / 2 if ancestor.tag == "body" and decay < 1 else decay
                )
                if not (ancestor := containers[ancestor.parent]):
                    break
        self.scores = {
            element: (raw_scores[element] + _CONTENT_BONUS * element.favoured)
            * (1 - self.link_density(element))
            for element in elements
            if element in raw_scores
        }

    def link_density(self, element: Element) -> float:
        return self.link_chars[element] / max(self.chars[element], 1)

    def article(self) -> set[Element]:
        """Return the top-scoring container, its qualifying siblings and their descendants, excluding link lists."""
        top_candidate = max(self.scores, key=self.scores.get)
        if self.link_density(top_candidate) > 0.8:
            return set()
        article_root = self._whole_of(top_candidate)
        selected = set()
        for element in self.elements:
            if element.parent is article_root.parent:
                if element is article_root or self._continues(
                    element, article_root, self.scores[top_candidate]
                ):
                    selected.add(element)
            elif element.parent in selected and not self._is_link_list(element):
                selected.add(element)
        return selected

    def _whole_of(self, candidate: Element) -> Element:
        """Return the enclosing `article` element, falling back to the outermost wrapper with no additional text."""
        outermost = ancestor = candidate
        while ancestor and ancestor.tag != "article":
            if self.chars[ancestor] == self.chars[candidate]:
                outermost = ancestor
            ancestor = ancestor.parent
        return ancestor or outermost

    def _continues(
        self, sibling: Element, article_root: Element, top_score: float
    ) -> bool:
        if self.link_density(sibling) > 0.25 or (
            sibling.tag in _PROSE_TAGS and sibling in self.threads
        ):
            return False
        if article_root.tag in ("article", "main"):
            # Semantic markup already defines the article boundary.
            return sibling.tag == "h1" or (
                sibling.tag == article_root.tag
                and self.chars[sibling] > self.chars[article_root] / 2
            )
        if sibling.tag == "h1" or sibling.suspect:
            # After boilerplate removal, a suspect element can only contain a headline.
            return True
        if sibling.tag in _PROSE_TAGS:
            requires_min_length = article_root.favoured or article_root.parent.tag in (
                "",
                "body",
            )
            return (
                not requires_min_length
                or self.chars[sibling] > 3 * _MIN_PARAGRAPH_CHARS
            )
        same_markup = (
            sibling.tag == article_root.tag
            and sibling.attributes == article_root.attributes
        )
        if same_markup and (
            article_root.attributes
            or article_root.tag == "section"
            or article_root.parent.favoured
        ):
            return True
        if sibling in self.box_lists:
            return False
        min_ratio = (
            _SIBLING_SHARE
            if sibling.favoured or not article_root.favoured
            else 3 * _SIBLING_SHARE
        )
        return self.scores.get(sibling, 0) >= max(
            min_ratio * top_score, 0 if same_markup else _SIBLING_POINTS
        )

    def _is_link_list(self, element: Element) -> bool:
        return (
            element.tag in ("div", "dl", "ol", "section", "table", "ul")
            and self.link_density(element) > 0.7
        )


def _score_paragraph(text: str) -> float:
    """Score a paragraph: up to one base point, one per comma, and one per 100 characters (capped at three)."""
    commas = text.count(",") + text.count("，") + text.count("、") + text.count("،")
    return min(len(text) / _MIN_PARAGRAPH_CHARS, 1) + commas + min(len(text) / 100, 3)
