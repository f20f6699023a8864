"""Parse a web page into a sequence of tag and text tokens, tolerating malformed HTML."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

from tallyhouse.llm import furniture
from tallyhouse.llm.furniture import ElementFeature, ElementWeights

# A linked word is anchor text outside any paragraph, as in navigation menus.
WORD, LINKED_WORD, HEADLINE_WORD = WORDS = "#word", "#linked", "#headline"
BOILERPLATE = "#furniture"

# Element categories based on the HTML standard.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_CLOSED_BY_SIBLING = {
    "a": {"a"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_START = re.compile(r"<[A-Za-z!/?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Not a valid code point, and may exceed Python's digit limit for integer conversion.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


class Token(NamedTuple):
    """A tag or text node. ``count`` is 1 for a tag and the word count for text."""

    name: str
    count: int
    text: str


class Page(NamedTuple):
    """A parsed page: its tokens, three sets of token positions, and its element features.

    ``article`` is the main content marked by an ``article`` or ``main`` element, provided it has a
    headline or enough of the page's words. ``siblings`` covers the articles that may continue it.
    ``core`` covers the element whose own paragraphs have the most words, excluding nested articles.
    ``named`` lists the features and longest text node of each element that has both.
    """

    tokens: list[Token]
    article: set[int] | None
    siblings: set[int]
    core: set[int]
    named: list[tuple[frozenset[ElementFeature], str]]


class _SuppressedText(NamedTuple):
    """The word count of text removed as boilerplate, and the features of its enclosing elements."""

    words: int = 0
    is_marked: bool = False
    wrappers: frozenset[frozenset[ElementFeature]] = frozenset()


@dataclass(slots=True)
class _Element:
    """Parser state for one HTML element.

    ``words`` counts the unlinked words it contains, and ``own_words`` excludes nested containers.
    ``loose_words`` and ``has_loose_headline`` exclude nested articles.
    """

    name: str
    start: int
    clues: frozenset[ElementFeature] = frozenset()
    is_hidden: bool = False
    is_main: bool = False
    end: int = 0
    words: int = 0
    own_words: int = 0
    loose_words: int = 0
    longest_text: str = ""
    wrapped: _SuppressedText = _SuppressedText()
    parent_start: int = -1
    has_blocks: bool = False
    has_headline: bool = False
    has_loose_headline: bool = False
    has_story: bool = False

    @property
    def inside(self) -> range:
        return range(self.start + 1, self.end)


def _make_tag_token(name: str) -> Token:
    return Token(
        name, 1, "" if name in INLINE_TAGS or name in _INVISIBLE_TAGS else "\n"
    )


def _positions_outside_nested_articles(
    element: _Element, containers: list[_Element]
) -> set[int]:
    """Return the token positions inside an element, excluding nested articles."""
    positions = set(element.inside)
    for container in reversed(containers):
        if container.name == "article" and container.start in positions:
            positions.difference_update(range(container.start, container.end))
    return positions


def _select_article_parts(siblings: list[_Element]) -> list[_Element]:
    """Return sibling articles from the first headline onwards, with the primary article first."""
    start = next(
        (pos for pos, article in enumerate(siblings) if article.has_headline), 0
    )
    return sorted(
        siblings[start:],
        key=lambda article: (article.has_headline, article.words),
        reverse=True,
    )


def _find_marked_article(
    containers: list[_Element], page_word_count: int
) -> tuple[set[int] | None, set[int]]:
    """Return ``article`` and ``siblings`` positions, ranking by headline and then word count."""
    articles = [element for element in containers if element.name == "article"]
    articles_by_parent = defaultdict(list)
    for article in articles:
        articles_by_parent[article.parent_start].append(article)
    candidates = [*map(_select_article_parts, articles_by_parent.values())]
    candidates += [[element] for element in containers if element.is_main]

    def is_eligible(parts: list[_Element]) -> bool:
        word_count = sum(part.words for part in parts)
        return (
            any(part.has_headline for part in parts)
            or 4 * word_count >= page_word_count
        )

    def rank(parts: list[_Element]) -> tuple[bool, int]:
        if parts[0].name != "article":
            return parts[0].has_loose_headline, parts[0].loose_words
        return any(part.has_headline for part in parts), sum(
            part.words for part in parts
        )

    best_candidate = max(filter(is_eligible, candidates), key=rank, default=None)
    if best_candidate is None:
        return None, set()
    primary, *siblings = best_candidate
    nested_articles = [
        element for element in articles if element.start in primary.inside
    ]
    # If a main element holds the content directly, treat its shorter nested articles as replies.
    if primary.name != "article" and all(
        element.words < primary.loose_words for element in nested_articles
    ):
        return _positions_outside_nested_articles(primary, containers), set()
    return set(primary.inside), {pos for part in siblings for pos in part.inside}


class _PageParser(HTMLParser):
    """Tokenizes HTML, collapsing each hidden or boilerplate element to one token when it closes."""

    def __init__(
        self,
        weights: ElementWeights,
        wrappers: frozenset[frozenset[ElementFeature]] = frozenset(),
    ):
        super().__init__()
        self._weights, self._wrappers = weights, wrappers
        self._tokens: list[Token] = []
        self._stack = [_Element("", -1)]
        self._containers: list[_Element] = []
        self._named: list[tuple[frozenset[ElementFeature], str]] = []
        self._open = Counter()

    def read(self, html: str) -> tuple[Page, _SuppressedText]:
        """Return the page and the longest text recoverable by treating boilerplate as a wrapper."""
        self.feed(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html))
        # Skip close() if the input ends in a truncated tag or comment, which it would emit as text.
        if not _MARKUP_START.match(self.rawdata):
            self.close()
        while len(self._stack) > 1:
            self._close_last()
        (root,) = self._stack
        root.end = len(self._tokens)
        densest = max([root, *self._containers], key=lambda element: element.own_words)
        core_positions = _positions_outside_nested_articles(densest, self._containers)
        marked_positions = _find_marked_article(self._containers, root.words)
        return (
            Page(self._tokens, *marked_positions, core_positions, self._named),
            root.wrapped,
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        token = _make_tag_token(tag)
        if token.text and self._open["p"] and tag not in _VOID_TAGS:
            self._close_paragraph()
        while self._stack[-1].name in _CLOSED_BY_SIBLING.get(tag, ()):
            self._close_last()
        self._stack[-1].has_blocks |= bool(token.text)
        if tag not in _VOID_TAGS:
            self._stack.append(self._element(tag, defaultdict(str, attrs)))
            self._open[tag] += 1
        self._tokens.append(token)

    def _element(self, tag: str, attrs: defaultdict[str, str | None]) -> _Element:
        has_hidden_style = bool(_HIDDEN_STYLE.search(attrs["style"] or ""))
        is_hidden = tag in _INVISIBLE_TAGS or "hidden" in attrs or has_hidden_style
        class_and_role = f"{attrs['class'] or ''} {attrs['role'] or ''}"
        features = furniture.clues(tag, class_and_role, attrs["id"] or "")
        if tag == "header" and not self._is_marked():
            features |= {(furniture.MASTHEAD, furniture.BESIDE)}
        if tag == "article" and self._open["article"]:
            features |= {(furniture.REPLY, furniture.BESIDE)}
        is_main = "main" in (tag, attrs["role"])
        return _Element(tag, len(self._tokens), features, is_hidden, is_main)

    def _is_marked(self) -> bool:
        return bool(self._open["article"] or self._open["main"])

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            while self._stack[-1].name != tag:
                self._close_last()
            self._tokens.append(_make_tag_token(tag))
            self._close_last()
        elif tag == "p":
            self._tokens.append(_make_tag_token(tag))

    def handle_data(self, data: str) -> None:
        word_count = len(data.split())
        is_linked = self._open["a"] and not self._open["p"]
        name = HEADLINE_WORD if self._open["h1"] else LINKED_WORD if is_linked else WORD
        self._tokens.append(Token(name, word_count, data.replace("\n", " ")))
        if word_count and len(data) > len(self._stack[-1].longest_text):
            self._stack[-1].longest_text = data
        if name != LINKED_WORD:
            self._stack[-1].words += word_count
            self._stack[-1].own_words += word_count
            self._stack[-1].loose_words += word_count

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip ``<![...>`` like a browser. The standard parser fails on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def _close_paragraph(self) -> None:
        """Close the enclosing paragraph when a block starts, unless another block intervenes."""
        depth = len(self._stack) - 1
        while self._stack[depth].name in INLINE_TAGS:
            depth -= 1
        while len(self._stack) > depth and self._stack[depth].name == "p":
            self._close_last()

    def _is_furniture(self, element: _Element, parent: _Element) -> bool:
        """Check if a closed element is boilerplate, tracking its text if it could be a wrapper."""
        role = (
            furniture.FRAME
            if element.has_story or element.has_headline
            else furniture.WRAPPER
        )
        wrapper_features = furniture.with_role(role, element.clues)
        features = (
            wrapper_features
            if element.has_story or element.clues in self._wrappers
            else element.clues
        )
        if element.longest_text:
            self._named.append((features, element.longest_text))
        if element.has_story or not self._weights.rule_out(features):
            return False
        if not self._weights.rule_out(wrapper_features):
            suppressed = max(
                _SuppressedText(element.words, self._is_marked()), element.wrapped
            )
            suppressed = suppressed._replace(
                wrappers=suppressed.wrappers | {element.clues}
            )
            parent.wrapped = max(parent.wrapped, suppressed)
        return True

    def _close_last(self) -> None:
        element = self._stack.pop()
        name, parent = element.name, self._stack[-1]
        self._open[name] -= 1
        element.end = len(self._tokens)
        element.has_story |= element.is_main or (
            name == "article" and element.has_headline
        )
        # Some pages hide everything until a script has run.
        can_drop = name in _INVISIBLE_TAGS or not (
            element.has_story or name in ("html", "body")
        )
        drop_as_hidden = element.is_hidden and can_drop
        if drop_as_hidden or (element.clues and self._is_furniture(element, parent)):
            self._tokens[element.start :] = [
                _make_tag_token(name)._replace(name=BOILERPLATE)
            ]
            while self._containers and self._containers[-1].start > element.start:
                self._containers.pop()
            return
        parent.wrapped = max(parent.wrapped, element.wrapped)
        parent.longest_text = max(parent.longest_text, element.longest_text, key=len)
        parent.words += element.words
        parent.has_headline |= element.has_headline or name == "h1"
        parent.has_story |= element.has_story
        element.parent_start = parent.start
        if name != "article":
            parent.loose_words += element.loose_words
            parent.has_loose_headline |= element.has_loose_headline or name == "h1"
        if (
            element.is_main
            or name == "article"
            or (name in _CONTAINER_TAGS and element.has_blocks)
        ):
            self._containers.append(element)
        else:
            parent.own_words += element.own_words


def parse_page(html: str, weights: ElementWeights = ElementWeights()) -> Page:
    """Parse HTML into tokens in document order, decoding character references.

    Scripts, styles, hidden elements and elements rejected by ``weights`` each collapse to one
    ``BOILERPLATE`` token. Boilerplate containing over two thirds of the body text is re-evaluated
    as a wrapper, unless the page marks other text as its main content.
    """
    page, suppressed = _PageParser(weights).read(html)
    if suppressed.words:
        word_counts = {
            pos: token.count
            for pos, token in enumerate(page.tokens)
            if token.name == WORD
        }
        is_outside_article = not suppressed.is_marked and any(
            map(word_counts.get, page.article or ())
        )
        if suppressed.words > 2 * sum(word_counts.values()) and not is_outside_article:
            page, _ = _PageParser(weights, suppressed.wrappers).read(html)
    return page


def render_text(tokens: list[Token], region: slice) -> str:
    """Render the blocks overlapping ``region`` as one line each, collapsing whitespace."""
    start, end = region.start, region.stop
    while 0 < start < end and tokens[start - 1].text != "\n":
        start -= 1
    while start < end < len(tokens) and tokens[end].text != "\n":
        end += 1
    blocks = "".join(token.text for token in tokens[start:end]).split("\n")
    return "\n".join(" ".join(words) for block in blocks if (words := block.split()))
