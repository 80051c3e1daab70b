"""A lenient HTML parser that produces an element tree and its text blocks."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# HTML tags, grouped by parsing and layout behaviour.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PHRASING_TAGS = frozenset("a b em i ins small span strong sup time".split())
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}

# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags and ARIA roles that never contain the article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)

# Class and id heuristics: whole words and substrings that indicate boilerplate, and words that indicate content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense alert announcement aside byline consent copyright disclaimer discussion disqus foot gdpr login
    masthead meta modal nav pager pagination paywall popup recommended related replies reply respond share sharing
    signup social subscribe tags teaser toolbar topbar topnav""".split()
)
_BOILERPLATE_STEMS = re.compile(
    "advert|banner|breadcrumb|comment(?!ary)|cookie|footer|header|menu|navbar|navigation|newsletter|notice|promo|"
    "sidebar|sponsor|widget"
)
_CONTENT_WORDS = frozenset(
    "article blog body content entry main post story text".split()
)

# Prefixes of classes such as "has-sidebar", which describe state or context rather than the element itself.
_STATE_WORDS = frozenset("category has is no tag with without".split())


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element, or an inline one that is `hidden` or `suspect`.

    Text inside a `hidden` element is skipped. `suspect` marks likely boilerplate, and `favoured` marks likely article
    content.
    """

    tag: str
    parent: "Element | None"
    hidden: bool = False
    suspect: bool = False
    favoured: bool = False
    attributes: str = ""


@dataclass(slots=True)
class TextBlock:
    """A paragraph, heading, list item or other run of text, with its link character count."""

    element: Element
    text: str
    link_chars: int


class PageParser:
    """Parses one page into `elements` (parents before children) and `blocks` (in document order).

    Runs in linear time without recursion, even for deeply nested or unclosed tags.
    """

    def __init__(self, html: str):
        self.elements = [Element("", None)]
        self.blocks: list[TextBlock] = []
        self._current = self.elements[0]
        self._open: list[tuple[str, Element]] = []
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False

        pos = 0
        while markup := _MARKUP.search(html, pos):
            if markup.start() > pos:
                self._add_text(html[pos : markup.start()])
            pos = markup.end()
            closing, tag, attributes = markup.groups("")
            tag = tag.lower()
            if closing:
                self._end_tag(tag)
            elif tag in _RAW_TEXT_END and not attributes.endswith("/"):
                pos = _RAW_TEXT_END[tag].search(html, pos).end()
            elif tag:
                self._start_tag(tag, attributes)
        self._add_text(html[pos:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._current.hidden:
            text = unescape(text)
            self._pieces.append(text)
            self._after_break &= text.isspace()
            if self._n_open["a"]:
                self._link_chars += len(" ".join(text.split()))

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag == "br":
            # Treat a single <br> as whitespace and two consecutive ones as a paragraph break.
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        elif tag == "a":
            self._end_tag("a")
            if "href" not in attributes.lower():
                return
        elif tag in _BLOCK_TAGS:
            self._end_tag("p")
            while self._current.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end_tag(self._current.tag)
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        self._open.append((tag, self._current))
        self._n_open[tag] += 1
        hidden, suspect, favoured = _judge(tag, attributes)
        if suspect and tag in _PHRASING_TAGS:
            # Inline boilerplate shares a block with other text, so it must be dropped during parsing.
            # Inside <pre> or <code>, classes are only used for syntax highlighting.
            hidden = hidden or not (self._n_open["pre"] or self._n_open["code"])
            suspect = False
        if tag in _BLOCK_TAGS or hidden or suspect:
            self._current = Element(
                tag,
                self._current,
                hidden or self._current.hidden,
                suspect,
                favoured,
                attributes,
            )
            self.elements.append(self._current)

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._n_open[tag]:
            closed_tag = None
            while closed_tag != tag:
                if self._open[-1][0] in _BLOCK_TAGS:
                    self._end_block()
                closed_tag, self._current = self._open.pop()
                self._n_open[closed_tag] -= 1

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    TextBlock(self._current, text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars, self._after_break = [], 0, False


def _judge(tag: str, attributes: str) -> tuple[bool, bool, bool]:
    """Classify an element by its tag and attributes, returning `(hidden, suspect, favoured)`."""
    hidden = tag in _BOILERPLATE_TAGS
    suspect = tag in ("form", "header")
    favoured = tag in ("article", "main")
    if not attributes or tag in ("html", "body"):
        return hidden, suspect, favoured
    parsed_attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    role = parsed_attrs.get("role", "").lower()
    hidden |= (
        role in _BOILERPLATE_ROLES
        or "hidden" in parsed_attrs
        or parsed_attrs.get("aria-hidden") == "true"
    )
    hidden |= bool(_HIDDEN_STYLE.search(parsed_attrs.get("style", "")))
    names = f"{parsed_attrs.get('class', '')} {parsed_attrs.get('id', '')}".split()
    if tag in HEADINGS:
        # Ignore a heading's id, which is usually derived from its text, and "header" classes, which are normal here.
        names = [
            name
            for name in parsed_attrs.get("class", "").split()
            if "header" not in name.lower()
        ]
    for name in names:
        words = [word.lower() for word in _NAME_PART.findall(name)]
        if words and words[0] not in _STATE_WORDS:
            suspect |= not _BOILERPLATE_WORDS.isdisjoint(words) or bool(
                _BOILERPLATE_STEMS.search(name.lower())
            )
            favoured |= not _CONTENT_WORDS.isdisjoint(words)
    favoured |= (
        role in ("article", "main") or parsed_attrs.get("itemprop") == "articleBody"
    )
    return hidden, suspect, favoured and not suspect
