"""Classify HTML elements as article content or boilerplate based on their names.

An element's names are its tag and the words in its class, id and role attributes. A *feature* pairs
one such name with the element's structural role on the page. Each feature has a learned probability
of indicating content. The name lists here only set the priors used before any page has been seen.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import lru_cache

# Structural roles, in order: an ordinary element; a heading or section whose id only repeats its
# title; the container of most of the page's text; and the container of that text and its headline.
BESIDE, TITLED, WRAPPER, FRAME = PARTS = "beside", "titled", "wrapper", "frame"
# Synthetic names based on position: a header outside the article, and a nested article.
MASTHEAD, REPLY = "<masthead>", "<reply>"

# Names that indicate boilerplate, and ambiguous names also used for the article's layout wrappers.
_BOILERPLATE_NAMES = frozenset(
    "<aside> <button> <dialog> <footer> <masthead> <menu> <nav> <reply> <select> <textarea> ad ads "
    "advert advertisement adverts breadcrumb breadcrumbs byline comment comments complementary "
    "consent contentinfo cookie cookies footer masthead navbar pagination".split()
)
_AMBIGUOUS_NAMES = frozenset(
    "<form> banner dialog menu modal nav navigation newsletter notice popup promo related share "
    "sidebar social sponsor sponsored subscribe widget".split()
)
_TITLED_TAGS = frozenset("h1 h2 h3 h4 h5 h6 section".split())
# Matches the words in a name. Modifiers like has-sidebar are not split, because they describe what
# an element contains rather than what it is.
_NAME_PART = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+|[A-Za-z][a-z]*")

_LIKELY, _UNLIKELY, _PRIOR_ELEMENTS = 0.9, 0.02, 5
# Favour recall: losing article text is worse than keeping a menu, which the scan can still exclude.
_MIN_PROBABILITY = 0.15

ElementFeature = tuple[str, str]


@lru_cache(maxsize=4096)
def clues(tag: str, labels: str, element_id: str) -> frozenset[ElementFeature]:
    """Extract an element's features, assuming that it does not contain the article."""
    if tag in ("html", "body"):
        return frozenset()
    names = {word.lower() for word in _NAME_PART.findall(labels)}
    names |= {f"<{tag}>"} & (_BOILERPLATE_NAMES | _AMBIGUOUS_NAMES)
    id_words = [word.lower() for word in _NAME_PART.findall(element_id)]
    is_titled = tag in _TITLED_TAGS and (tag != "section" or len(id_words) > 1)
    id_features = {(word, TITLED if is_titled else BESIDE) for word in id_words}
    return frozenset({(name, BESIDE) for name in names} | id_features)


def _prior_probability(name: str, role: str) -> float:
    if name in _BOILERPLATE_NAMES:
        return _LIKELY if role == FRAME and name != MASTHEAD else _UNLIKELY
    return _UNLIKELY if name in _AMBIGUOUS_NAMES and role == BESIDE else _LIKELY


@dataclass(frozen=True)
class ElementWeights:
    """Per-feature counts of content elements and total elements in the labelled pages."""

    tallies: Mapping[ElementFeature, tuple[int, int]] = field(default_factory=dict)

    def chance(self, feature: ElementFeature) -> float:
        """Return the smoothed probability that an element with this feature is content."""
        n_content, n_total = self.tallies.get(feature, (0, 0))
        return (n_content + _PRIOR_ELEMENTS * _prior_probability(*feature)) / (
            n_total + _PRIOR_ELEMENTS
        )

    def rule_out(self, features: Iterable[ElementFeature]) -> bool:
        """Return whether any of an element's features marks it as boilerplate."""
        return any(self.chance(feature) < _MIN_PROBABILITY for feature in features)


def with_role(
    role: str, features: frozenset[ElementFeature]
) -> frozenset[ElementFeature]:
    """Return the features with their structural role replaced by ``role``."""
    return frozenset((name, role) for name, _ in features)
