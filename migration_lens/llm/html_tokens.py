"""Tokenize a web page into tags and text runs in a single linear pass that tolerates malformed markup.

The token sequence includes every word a browser could render. An element's tag, classes, id and role are only
recorded here; how they affect its words is determined by the model weights.
"""

import re
from collections import Counter
from dataclasses import dataclass, field

from migration_lens.functions.markup import decode_references

WORD, LINK_WORD = "word", "link word"

# HTML element categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark nobr q
    rp rt ruby s samp select small span strike strong sub sup svg time tt u var wbr""".split()
)
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")
CONTENT_TAGS = frozenset({"article", "main"})
# Elements whose purpose is clear from the tag alone.
SEMANTIC_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)

MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"""|[!?/][^>]*+>?)""",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Element:
    """An element with ``names``: ``<nav>`` for a tag, ``.menu`` for a class, id or role, or ``hidden``.

    It spans the token range ``[start, end)``, including its own tags. ``parent`` is the index of the nearest
    enclosing named element.
    """

    names: list[str]
    parent: int
    in_article: bool
    start: int
    end: int = 0


@dataclass
class Page:
    """A page's tokens, stored as parallel lists, and its named elements.

    Attributes:
        features: ``WORD`` or ``LINK_WORD`` for a text run; otherwise a tag such as ``<p>`` or ``</p>``.
        counts: the word count of a text run, or 1 for a tag.
        texts: the token's contribution to the extracted text.
        blocks: the index of the paragraph, heading or cell containing the token.
        arranging: whether the token is a tag inside an ``<article>``.
        owners: the index in ``elements`` of the innermost element containing the token. Index 0 is the page itself.
        declared: for each tag in ``CONTENT_TAGS``, the token ranges inside its outermost elements.
    """

    features: list[str] = field(default_factory=list)
    counts: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)
    arranging: list[bool] = field(default_factory=list)
    owners: list[int] = field(default_factory=list)
    elements: list[Element] = field(default_factory=lambda: [Element([], 0, False, 0)])
    declared: dict[str, list[tuple[int, int]]] = field(default_factory=dict)


def tokenize(html: str) -> Page:
    return _HtmlTokenizer().read(html)


class _HtmlTokenizer:
    def __init__(self):
        self._page = Page()
        self._block = 0
        self._owner = 0
        # One entry per open element: (tag, innermost block-level tag at that depth, start token index).
        self._stack: list[tuple[str, str | None, int]] = [("", None, 0)]
        self._open = Counter()

    def read(self, html: str) -> Page:
        position = 0
        while markup := MARKUP_PATTERN.search(html, position):
            self._text(html[position : markup.start()])
            position = markup.end()
            closing_slash, tag, attributes = markup.groups()
            tag = tag and tag.lower()
            if closing_slash:
                self._close(tag)
            elif tag in RAW_TEXT_TAGS:
                self._add(f"<{tag}/>")
                if not attributes.endswith("/"):
                    position = RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            elif tag:
                self._start(tag, attributes)
        self._text(html[position:])
        while len(self._stack) > 1:
            self._pop()
        return self._page

    def _text(self, text: str) -> None:
        if text:
            text = decode_references(text) if "&" in text else text
            self._add(LINK_WORD if self._open["a"] else WORD, len(text.split()), text)

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE_TAGS:
            while (
                block_tag := self._stack[-1][1]
            ) == "p" or block_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close(block_tag)
        if tag in VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return self._tag(tag, f"<{tag}>")
        start_index = len(self._page.features)
        if names := self._names(tag, attributes):
            self._page.elements.append(
                Element(names, self._owner, self._open["article"] > 0, start_index)
            )
            self._owner = len(self._page.elements) - 1
        self._tag(tag, f"<{tag}>")
        self._stack.append(
            (tag, self._stack[-1][1] if tag in INLINE_TAGS else tag, start_index)
        )
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        if not self._open[tag]:
            return self._tag(tag, f"</{tag}>")
        while self._pop() != tag:
            pass

    def _pop(self) -> str:
        tag, _, start_index = self._stack.pop()
        self._open[tag] -= 1
        if tag in CONTENT_TAGS and not self._open[tag]:
            self._page.declared.setdefault(tag, []).append(
                (start_index + 1, len(self._page.features))
            )
        self._tag(tag, f"</{tag}>")
        if (
            self._owner
            and (element := self._page.elements[self._owner]).start == start_index
        ):
            element.end, self._owner = len(self._page.features), element.parent
        return tag

    def _tag(self, tag: str, feature: str) -> None:
        self._block += tag not in INLINE_TAGS
        self._add(feature, text=" " if tag not in INLINE_TAGS or tag == "br" else "")

    def _add(self, feature: str, count: int = 1, text: str = "") -> None:
        page = self._page
        page.features.append(feature)
        page.arranging.append(self._open["article"] > 0 and feature.startswith("<"))
        page.counts.append(count)
        page.texts.append(text)
        page.blocks.append(self._block)
        page.owners.append(self._owner)

    def _names(self, tag: str, attributes: str) -> list[str]:
        if tag in ("html", "body", "main"):
            return []
        names = [f"<{tag}>"] if tag in SEMANTIC_TAGS else []
        for attribute, *values in ATTRIBUTE_PATTERN.findall(attributes):
            attribute, value = attribute.lower(), "".join(values)
            if attribute == "hidden" or (
                attribute == "style" and HIDDEN_STYLE_PATTERN.search(value)
            ):
                names.append("hidden")
            # Skip code blocks, where syntax highlighting adds classes such as "comment".
            elif attribute in ("class", "id", "role") and not (
                self._open["pre"] or self._open["code"]
            ):
                names += [f".{name}" for name in value.split()]
        return names
