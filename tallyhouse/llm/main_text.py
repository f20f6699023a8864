"""Extract a web page's main text as a maximum-scoring subsequence (Pasternack and Roth, 2009).

Words get positive scores and tags negative scores, using weights learned from labelled pages. The
contiguous run of tokens with the highest total is extracted as the article.

A weight depends on the token and its zone, such as the page's most text-dense element. The same
pages are used to learn which element names indicate boilerplate, which is collapsed to a single tag
before scoring. Labels come from a page's ground-truth text, falling back to its ``article`` or
``main`` element. All pages are scored with the same learned log odds, which this semantic markup
adjusts by a bounded amount.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cache, partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from tallyhouse.llm import furniture, markup
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.tasks import Columns, bounded_sample, map_batches, map_partitions

# A token's name and zone.
Feature = tuple[str, str]

# Tags used in body text. All other tags are layout.
_TEXT_TAGS = markup.INLINE_TAGS | set("blockquote br h1 h2 h3 h4 h5 h6 p pre".split())
_LIST_TAGS = frozenset("dd dl dt li ol table tbody td th thead tr ul".split())
_LAYOUT = "#layout"
_KNOWN_TOKEN_NAMES = _TEXT_TAGS | _LIST_TAGS | {*markup.WORDS, markup.BOILERPLATE}
_PRIOR_TOKENS = 20
_WORD_WEIGHTS = (0.01, 6.0)
_TAG_WEIGHTS = (-6.0, -0.25)
# Log-odds adjustments inside and outside the marked article. Dense text outside it can still be
# classified as content.
_MARK_BONUS, _MARK_PENALTY = 5.0, -2.0


def _extract_features(page: markup.Page) -> Iterator[Feature]:
    for pos, (name, _, _) in enumerate(page.tokens):
        zone = (
            "sibling" if pos in page.siblings else "core" if pos in page.core else "rim"
        )
        yield name if name in _KNOWN_TOKEN_NAMES else _LAYOUT, zone


def _score_adjustments(page: markup.Page) -> list[float]:
    positions = range(len(page.tokens))
    if page.article is None:
        return [0.0] * len(positions)
    adjustments = dict.fromkeys(page.siblings, 0.0) | dict.fromkeys(
        page.article, _MARK_BONUS
    )
    return [adjustments.get(pos, _MARK_PENALTY) for pos in positions]


def _prior_content_rate(name: str, zone: str) -> float:
    """Return the prior probability that a token with this name and zone is content."""
    if name == markup.LINKED_WORD:
        return 0.001
    if zone == "core":
        return 0.95
    if zone == "sibling":
        return 0.58
    if name in _LIST_TAGS or name == "a":
        return 0.1
    return {markup.HEADLINE_WORD: 0.95, markup.WORD: 0.55, _LAYOUT: 0.002}.get(
        name, 0.45
    )


@dataclass(frozen=True)
class TokenWeights:
    """Per-feature counts of content tokens and total tokens in the labelled pages."""

    tallies: Mapping[Feature, tuple[int, int]] = field(default_factory=dict)
    clues: furniture.ElementWeights = field(default_factory=furniture.ElementWeights)

    def weight(self, feature: Feature, adjustment: float = 0.0) -> float:
        """Return the adjusted content log odds, clamped above zero for words and below for tags."""
        name, zone = feature
        content_count, total_count = self.tallies.get(feature, (0, 0))
        prior_rate = _prior_content_rate(name, zone)
        # Unseen pages may differ from the training set, so the prior keeps at least half the weight
        # regardless of how many tokens were observed.
        prior_count = _PRIOR_TOKENS + total_count
        content_rate = (content_count + prior_count * prior_rate) / (
            total_count + prior_count
        )
        log_odds = math.log(content_rate / (1 - content_rate))
        low, high = _WORD_WEIGHTS if name in markup.WORDS else _TAG_WEIGHTS
        return min(max(log_odds + adjustment, low), high)


def max_score_region(scores: Iterable[float]) -> slice:
    """Return the maximum-sum slice (the first on ties), or an empty one if no score is positive."""
    best_region, best_sum = slice(0, 0), 0.0
    start, running_sum = 0, 0.0
    for pos, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = pos, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_region = slice(start, pos + 1)
            best_sum = running_sum
    return best_region


def _article_region(
    page: markup.Page, weight_fn: Callable[[Feature, float], float]
) -> slice:
    weighted_tokens = zip(
        page.tokens, map(weight_fn, _extract_features(page), _score_adjustments(page))
    )
    return max_score_region(token.count * weight for token, weight in weighted_tokens)


def _find_content_positions(text: str, tokens: list[markup.Token]) -> set[int]:
    """Return token positions of blocks matching a line of ``text``, and of tags between them."""
    lines = set(text.split("\n"))
    positions = set()
    pending_positions = []
    boundaries = [
        -1,
        *(pos for pos, token in enumerate(tokens) if token.text == "\n"),
        len(tokens),
    ]
    for prev_boundary, end in pairwise(boundaries):
        block = markup.render_text(tokens, slice(prev_boundary + 1, end))
        pending_positions += range(max(prev_boundary, 0), end)
        if block:
            positions.update(pending_positions if block in lines else ())
            pending_positions = []
    return positions


def _extract_labelled_features(
    html: str, text: str | None
) -> Iterator[tuple[Feature | furniture.ElementFeature, int, bool]]:
    """Yield ``(feature, count, is_content)`` for a labelled page's token and element features.

    An element name is only penalized when extraction would wrongly include the element. Otherwise
    a common name such as ``row``, which mostly occurs outside the article, would be classified as
    boilerplate inside it too.
    """
    page = markup.parse_page(html)
    default_weights = TokenWeights()
    content_positions = (
        page.article if text is None else _find_content_positions(text, page.tokens)
    )
    if content_positions is None:
        return
    unlabelled_positions = page.siblings if text is None else set()
    for pos, (token, feature) in enumerate(zip(page.tokens, _extract_features(page))):
        if pos not in unlabelled_positions:
            yield feature, token.count, pos in content_positions and token.name != markup.LINKED_WORD

    expected_texts = {
        page.tokens[pos].text for pos in content_positions | unlabelled_positions
    }
    extracted_texts = {
        token.text
        for token in page.tokens[_article_region(page, cache(default_weights.weight))]
    }
    for element_features, longest_text in page.named:
        is_content = longest_text in expected_texts or " ".join(
            longest_text.split()
        ) in (text or "")
        for element_feature in element_features:
            if (
                is_content
                or longest_text in extracted_texts
                or default_weights.clues.rule_out({element_feature})
            ):
                yield element_feature, 1, is_content


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    total_counts = Counter()
    content_counts = Counter()
    for batch in batches:
        for html, text in zip(batch["html"].to_pylist(), batch["known"].to_pylist()):
            for feature, count, is_content in _extract_labelled_features(html, text):
                total_counts[feature] += count
                content_counts[feature] += count * is_content
    if total_counts:
        yield *zip(*total_counts), list(content_counts.values()), list(
            total_counts.values()
        )


def train_token_weights(
    pages: DataFrame, max_pages: int = 5000, *, known_text: str | None = None
) -> TokenWeights:
    """Train weights on the labelled pages in a sample of up to ``max_pages``, selected by id.

    ``known_text`` names a column with the ground-truth main text (one line per block), or null if
    unknown. Other pages are labelled from their semantic markup. Pages with neither, or with a null
    id, are skipped. Null html is treated as empty, and duplicate rows are counted separately. Empty
    input returns the default weights.
    """
    sampled_ids = bounded_sample(pages.select("page_id"), max_pages, "page_id")
    label_col = (
        (col(known_text) if known_text else lit(None)).cast("string").alias("known")
    )
    sample = pages.select("page_id", text_or_empty("html").alias("html"), label_col)
    sample = sample.join(broadcast(sampled_ids), "page_id", "left_semi")
    partial_counts = map_partitions(
        sample, _count_features, "name string, zone string, content long, seen long"
    )
    totals = partial_counts.groupBy("name", "zone").agg(
        F.sum("content"), F.sum("seen").alias("seen")
    )
    counts = {row[:2]: row[2:] for row in totals.filter("seen > 1").collect()}
    element_counts = {
        feature: counts.pop(feature)
        for feature in list(counts)
        if feature[1] in furniture.PARTS
    }
    return TokenWeights(counts, furniture.ElementWeights(element_counts))


def _extract_batch(weights: TokenWeights, pages: pa.RecordBatch) -> Columns:
    weight_fn = cache(weights.weight)
    texts = []
    for html in pages["html"].to_pylist():
        page = markup.parse_page(html, weights.clues)
        texts.append(markup.render_text(page.tokens, _article_region(page, weight_fn)))
    return pages["page_id"], pages["url"], texts


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each row's full ``html``.

    The text has one line per block in document order, with whitespace collapsed and character
    references decoded. Null html and boilerplate-only pages produce empty text. A null id or url
    stays null. Duplicate rows are preserved, other columns are ignored, and empty input returns no
    rows.
    """
    id_cols = col("page_id").cast("bigint"), col("url").cast("string")
    input_df = pages.select(*id_cols, text_or_empty("html").alias("html"))
    return map_batches(
        input_df,
        partial(_extract_batch, weights),
        "page_id bigint, url string, text string",
    )
