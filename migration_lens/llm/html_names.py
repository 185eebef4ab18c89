"""Heuristic priors for classifying HTML elements as content or boilerplate from their names, without training."""

import re

import numpy as np

from migration_lens.llm.html_tokens import WORD, Page

# Probability that an element contains article text when its name definitely, or only possibly, indicates boilerplate.
UNLIKELY, DOUBTFUL = 0.001, 0.5

# Keywords in a class, id or role that indicate boilerplate. Header keywords apply only outside an article.
COMMENT_WORDS = frozenset("comment comments disqus replies".split())
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    """ad ads adsbygoogle advert advertisement adverts alertdialog breadcrumb breadcrumbs complementary consent
    contentinfo cookie cookies footer gdpr menu menubar modal nav navbar navigation newsletter pager pagination
    popup promo sidebar signup sponsored subscribe toolbar""".split()
)
HEADER_WORDS = frozenset("header masthead topbar".split())
# Keywords that definitely indicate boilerplate only when used alone, with each other or with layout words.
AMBIGUOUS_WORDS = frozenset(
    """advertising banner copyright dialog login notice recommended related search share sharing social sponsor
    widget""".split()
)
LAYOUT_WORDS = frozenset(
    """area article articles bar block bottom box buttons container content form icons items left links list page
    panel post posts right section site stories top wrap wrapper""".split()
)
# Matches the part of a class name that describes a wrapper's layout or topic, as in "content-with-sidebar".
MODIFIER_PATTERN = re.compile(r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*")
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def prior_content_probability(name: str, in_article: bool) -> float:
    """Return the prior probability that an element with this name contains article text."""
    words = _words(name)
    if words & HEADER_WORDS and not words & BOILERPLATE_WORDS:
        return 1.0 if in_article else UNLIKELY
    if not name.startswith(".") or words & BOILERPLATE_WORDS:
        return UNLIKELY
    if words & AMBIGUOUS_WORDS:
        return UNLIKELY if words <= AMBIGUOUS_WORDS | LAYOUT_WORDS else DOUBTFUL
    return 1.0


class PageOutline:
    """Prefix sums of a page's words and landmark tags, for range queries over its elements."""

    def __init__(self, page: Page):
        self._page = page
        features = np.array(page.features, object)
        is_article_markup = np.array(page.arranging, bool)
        self._words = np.append(0, np.cumsum((features == WORD) * page.counts))
        self._titled = np.append(
            0,
            np.cumsum(
                (features == "<main>") | ((features == "<h1>") & is_article_markup)
            ),
        )
        self._marked = np.append(
            0, np.cumsum((features == "<article>") | (features == "<h1>"))
        )

    def wraps_content(self, element_index: int) -> bool:
        """Return whether an element wraps the main content, in which case its names should be ignored.

        A wrapper contains the page's ``<main>`` or titled articles. On a page with neither, it must contain most
        of the words, must contain a heading or an article or be a form, and must not be named as a comment section.
        """
        element = self._page.elements[element_index]
        word_count, main_landmark_count, article_or_heading_count = (
            prefix_sums[element.end] - prefix_sums[element.start]
            for prefix_sums in (self._words, self._titled, self._marked)
        )
        if self._titled[-1]:
            return (
                main_landmark_count > 0
                and self._titled[-1] == self._titled[element.end]
            )
        is_comment_section = any(_words(name) & COMMENT_WORDS for name in element.names)
        return (
            2 * word_count > self._words[-1]
            and (article_or_heading_count > 0 or "<form>" in element.names)
            and not is_comment_section
        )


def _words(name: str) -> set[str]:
    return {
        part.lower()
        for part in NAME_PART_PATTERN.findall(MODIFIER_PATTERN.sub("", name))
    }
