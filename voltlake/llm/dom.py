"""Parses HTML pages into trees of block elements with text blocks as leaves, and extracts node features."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np

# Block-level HTML tags, grouped by role. Other tags are treated as inline.
_TAGS_BY_KIND = {
    "box": "div section center details summary fieldset hgroup address hr",
    "page": "html body",
    "article": "article",
    "main": "main",
    "furniture": "nav menu aside footer dialog",
    "header": "header",
    "form": "form search legend",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "inset": "blockquote pre figure figcaption",
    "text": "#text",
}
KINDS = tuple(_TAGS_BY_KIND)
TEXT = KINDS.index("text")
_KIND_BY_TAG = {
    tag: kind
    for kind, tags in enumerate(_TAGS_BY_KIND.values())
    for tag in tags.split()
}
# Elements that contain code, data or form control labels, never body text.
_SKIPPED_TAGS = {
    "script",
    "style",
    "title",
    "noscript",
    "template",
    "svg",
    "iframe",
    "select",
    "textarea",
    "button",
}
_FORM_CONTROL_TAGS = {"input", "select", "textarea", "button"}
# Custom elements are inline within these tags, as in a browser. Elsewhere they are treated as block containers.
_PROSE_TAGS = {
    "p",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "li",
    "dt",
    "dd",
    "pre",
    "figcaption",
}
# The open elements that each start tag implicitly closes. Any block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Common keywords in class, id and role attributes, grouped by the section type they indicate.
_HINTS = {
    "story": r"article|body|content|entry|main|post|story|text|prose",
    "furniture": r"nav\w*|\w*menu\w*|breadcrumbs?|foot\w*|side\w*|aside|rail|widgets?|complementary|contentinfo|"
    r"copyright|legal|pagination|pager|toolbar|topbar|search|login|tags|links",
    "header": r"header|head|masthead|logo|brand",
    "promotion": r"ads?|advert\w*|adsense|adsbygoogle|sponsor\w*|promo\w*|banner|shar(?:e|ing)|social|related|"
    r"recommend\w*|popular|trending|teasers?|newsletter|subscri\w*|signup",
    "notice": r"cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|dialog|paywall|disclaimer",
    "comments": r"comments?|commentlist|repl(?:y|ies)|respon(?:d|ses?)|discuss\w*|disqus|thread|feedback",
}
_HINT = re.compile("|".join(f"({words})" for words in _HINTS.values()))
# Captions that introduce these sections, in English, German, French and Spanish.
_CAPTIONS = {
    "promotion": r"advert(?:isement|ising)?|sponsored(?: \w+)?|related(?: \w+)?|read (?:more|next)|share(?: this)?|"
    r"you (?:may|might) also like|anzeige|werbung|publicité|publicidad",
    "comments": r"(?:reader |user )?comments?|responses|replies|leave a (?:comment|reply)|"
    r"kommentare|commentaires|comentarios",
}
_CAPTION = re.compile(
    rf"[\W\d]*+(?:{'|'.join(f'(?P<{name}>{words})' for name, words in _CAPTIONS.items())})[\W\d]*+"
)
_MAX_CAPTION_LENGTH = 40
# Boilerplate phrases found in legal and consent notices.
_NOTICE = re.compile(
    r"©|all rights reserved|uses? (?:of )?cookies|privacy policy|terms of (?:use|service)"
)
# Names such as has-sidebar or tag-social describe an element's contents or topic rather than its role.
_MODIFIER = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_HINT_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_HIDDEN_BIT = len(_HINTS)


def _attribute_hint_mask(attributes: dict[str, str | None]) -> int:
    """Return a bitmask of the hint types in an element's attributes, with ``_HIDDEN_BIT`` set if it is hidden."""
    names = " ".join(
        attributes.get(name) or ""
        for name in ("class", "id", "role", "itemprop", "aria-label")
    )
    words = _HINT_WORD.findall(_MODIFIER.sub("", names))
    bits = {
        hint.lastindex - 1 for word in words if (hint := _HINT.fullmatch(word.lower()))
    }
    if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style") or ""):
        bits.add(_HIDDEN_BIT)
    return sum(1 << bit for bit in bits)


class _TreeBuilder(HTMLParser):
    """Appends a page's nodes to a list in document order. Elements are added lazily, on their first text block."""

    def __init__(self, nodes: list[list], page: int):
        super().__init__()
        self.nodes, self.page = nodes, page
        self.open: list[tuple[str, dict]] = [("html", {})]
        self.n_open: Counter[str] = Counter()
        self.entered: list[int] = []
        self.parts: list[str] = []
        self.n_linked = 0
        self.saw_control = False
        # Depth of the open element stack when the current link started; 0 outside links.
        self.link_depth = 0
        self.unread: list[str] = []
        self.n_open_unread: Counter[str] = Counter()

    def _add(
        self,
        kind: int,
        hints: int = 0,
        signature: str = "",
        text: str = "",
        n_linked: int = 0,
    ) -> int:
        parent = self.entered[-1] if self.entered else len(self.nodes)
        self.nodes.append(
            [
                self.page,
                parent,
                len(self.entered),
                kind,
                hints,
                n_linked,
                False,
                signature,
                text,
            ]
        )
        return len(self.nodes) - 1

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            for tag, attributes in self.open[len(self.entered) :]:
                signature = f"{tag} {attributes.get('class') or ''}".rstrip()
                self.entered.append(
                    self._add(
                        _KIND_BY_TAG.get(tag, 0),
                        _attribute_hint_mask(attributes) if attributes else 0,
                        signature,
                    )
                )
            self._add(TEXT, text=text, n_linked=min(self.n_linked, len(text)))
        if self.saw_control and len(self.entered) == len(self.open):
            self.nodes[self.entered[-1]][6] = True
        self.parts, self.n_linked, self.saw_control = [], 0, False

    def _close_innermost(self) -> str:
        tag = self.open.pop()[0]
        self.n_open[tag] -= 1
        del self.entered[len(self.open) :]
        if len(self.open) < self.link_depth:
            self.link_depth = 0
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.saw_control |= tag in _FORM_CONTROL_TAGS
        if tag in _SKIPPED_TAGS:
            if not self.unread:
                self.n_open_unread.clear()
            self.unread.append(tag)
        elif self.unread:
            self.n_open_unread[tag] += 1
        elif tag in _KIND_BY_TAG or (
            "-" in tag and self.open[-1][0] not in _PROSE_TAGS
        ):
            self.end_block()
            while self.open[-1][0] == "p" or self.open[-1][0] in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close_innermost()
            if tag not in ("hr", "html", "body"):
                self.open.append((tag, dict(attrs)))
                self.n_open[tag] += 1
        elif tag == "a":
            self.link_depth = (
                len(self.open) if any(name == "href" for name, _ in attrs) else 0
            )
        elif tag == "br":
            self.parts.append(" ")

    def handle_endtag(self, tag: str) -> None:
        if tag in self.unread:
            del self.unread[len(self.unread) - 1 - self.unread[::-1].index(tag) :]
        elif self.unread and (self.n_open_unread[tag] or tag == "p"):
            self.n_open_unread[tag] -= 1
        elif tag == "a":
            self.link_depth = 0
        elif self.n_open[tag]:
            # An unclosed form control is implicitly closed with its enclosing element.
            self.unread.clear()
            self.end_block()
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self.parts.append(data)
            self.n_linked += len(data) if self.link_depth else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown section types."""
        return self.parse_bogus_comment(i)


@dataclass(frozen=True)
class Forest:
    """The nodes of several pages in document order. A root is its own ``parent``; only text blocks have ``text``."""

    page: np.ndarray
    parent: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    hints: np.ndarray
    n_linked: np.ndarray
    has_control: np.ndarray
    look: tuple[str, ...]
    text: tuple[str, ...]

    @classmethod
    def parse(cls, pages: Iterable[str]) -> Forest:
        """Parse HTML pages, tolerating malformed markup. A page without body text produces no nodes."""
        nodes: list[list] = []
        for page, html in enumerate(pages):
            builder = _TreeBuilder(nodes, page)
            # Replace overlong character references: they are invalid anyway and can exceed Python's int digit limit.
            builder.feed(
                re.sub(r"&#[0-9]{64,};?", "\ufffd", html.removeprefix("\ufeff"))
            )
            if not re.match(r"<[A-Za-z/!?]", builder.rawdata):
                builder.close()
            builder.end_block()
        *numeric_columns, signatures, texts = zip(*nodes) if nodes else [()] * 9
        return cls(
            *(np.array(column, np.int64) for column in numeric_columns),
            signatures,
            texts,
        )


def levels(depth: np.ndarray) -> list[np.ndarray]:
    """Group node indices by depth, starting at depth 1."""
    return np.split(np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth)))[
        1:-1
    ]


def _find_text_hints(
    forest: Forest, n_blocks: np.ndarray, has_similar_sibling: np.ndarray
) -> Iterator[tuple[str, int]]:
    """Yield ``(hint type, node index)`` for containers that start with a known caption or contain only a notice."""
    blocks = np.flatnonzero(forest.kind == TEXT)
    containers = np.flatnonzero(forest.kind == KINDS.index("box"))
    for node, first_block in zip(
        containers.tolist(), blocks[np.searchsorted(blocks, containers)].tolist()
    ):
        first_text = forest.text[first_block]
        # When nested containers start with the same caption, assign it to the innermost one.
        if (
            len(first_text) <= _MAX_CAPTION_LENGTH
            and n_blocks[node + 1] == 1
            and forest.kind[node + 1] != forest.kind[node]
        ):
            if forest.kind[node + 1] != KINDS.index("headline") and (
                caption := _CAPTION.fullmatch(first_text.lower())
            ):
                yield caption.lastgroup, node
        if (
            n_blocks[node] == 1 < n_blocks[forest.parent[node]]
            and not has_similar_sibling[node]
            and _NOTICE.search(first_text.lower())
        ):
            yield "notice", node


def node_features(forest: Forest) -> np.ndarray:
    """Build per-node features: kind, hints, text statistics, and position relative to the headline and main content."""
    parent = forest.parent
    page = forest.page
    by_depth = levels(forest.depth)
    node = np.arange(len(parent))
    root = np.searchsorted(page, page)

    def sum_subtree(values: np.ndarray) -> np.ndarray:
        totals = values.astype(float)
        for level in reversed(by_depth):
            np.add.at(totals, parent[level], totals[level])
        return totals

    def sum_from_root(values: np.ndarray) -> np.ndarray:
        totals = values.astype(float)
        for level in by_depth:
            totals[level] += totals[parent[level]]
        return totals

    def argmax_by_page(scores: np.ndarray) -> np.ndarray:
        return np.lexsort((-scores, page))[root]

    is_kind = {name: forest.kind == kind for kind, name in enumerate(KINDS)}
    has_hint = {
        name: forest.hints >> bit & 1 == 1
        for bit, name in enumerate([*_HINTS, "hidden"])
    }
    length = np.array([len(text) for text in forest.text])
    n_chars = sum_subtree(length)
    n_unlinked = sum_subtree(length - forest.n_linked)
    n_blocks = sum_subtree(is_kind["text"])
    link_density = 1 - n_unlinked / n_chars
    # Group siblings that have the same tag and class. Each group is identified by its first node.
    group_ids: dict[tuple[int, str], int] = {}
    sibling_group = np.array(
        [
            group_ids.setdefault(key, i)
            for i, key in enumerate(zip(parent.tolist(), forest.look))
        ],
        int,
    )
    has_similar_sibling = np.bincount(sibling_group)[sibling_group] > 1
    for name, container in _find_text_hints(forest, n_blocks, has_similar_sibling):
        has_hint[name][container] = True

    is_article = is_kind["article"] | is_kind["main"] | has_hint["story"]
    in_article = sum_from_root(is_article) > 0
    is_site_header = (is_kind["header"] | has_hint["header"]) & ~in_article
    boilerplate_hints = [
        has_hint[name]
        for name in ("furniture", "promotion", "notice", "comments", "hidden")
    ]
    is_boilerplate = np.any(
        [is_kind["furniture"], is_site_header, *boilerplate_hints], axis=0
    )
    content_prior = 0.002 ** np.minimum(sum_from_root(is_boilerplate), 8) * (
        1 + 4 * in_article
    )
    headline = argmax_by_page(
        is_kind["headline"]
        * content_prior
        * (1 + n_unlinked)
        * (1 + n_unlinked[parent])
    )
    page_has_headline = (is_kind["headline"] & (sum_from_root(is_site_header) == 0))[
        headline
    ]
    before_headline = page_has_headline & (node + sum_subtree(node >= 0) <= headline)
    contains_headline = page_has_headline & (sum_subtree(node == headline) > 0)

    # The main content node has the most unlinked text in single-block children. Text right after the headline is
    # weighted highest, and text before it lowest. Similar siblings also count as content if they have a class.
    block_pos = np.cumsum(is_kind["text"])
    proximity = np.where(
        before_headline,
        0.05,
        1 / (1 + page_has_headline * np.abs(block_pos - block_pos[headline])),
    )
    weight = (
        np.minimum(n_unlinked, 200)
        * (n_blocks == 1)
        * (parent != node)
        * (node != headline)
        * content_prior
        * proximity
    )
    content_node = argmax_by_page(
        np.bincount(parent, weight, len(node)) * (n_blocks > 1)
    )
    has_class = np.array([" " in signature for signature in forest.look], bool)
    is_content = (node == content_node) | (
        sibling_group == sibling_group[content_node]
    ) & has_class & (link_density < 0.2) & ~is_boilerplate
    n_content_nodes = sum_subtree(is_content)
    contains_content = n_content_nodes > 0
    in_content = sum_from_root(is_content) > 0
    is_common_ancestor = (n_content_nodes == n_content_nodes[root]) & (
        contains_headline | ~page_has_headline
    )
    is_lowest_common_ancestor = is_common_ancestor & (
        sum_subtree(is_common_ancestor) == 1
    )
    is_only_child = n_blocks == n_blocks[parent]
    n_headings = sum_subtree(is_kind["heading"])

    flags = [
        *is_kind.values(),
        *has_hint.values(),
        sum_from_root(is_boilerplate & ~contains_content) > 0,
        sum_from_root(
            (has_hint["comments"] | is_kind["furniture"]) & ~contains_headline
        )
        > 0,
        sum_from_root(
            is_boilerplate
            & ~contains_headline
            & (sum_subtree(is_article & ~is_boilerplate) == 0)
        )
        > 0,
        sum_from_root(is_site_header & ~contains_content) > 0,
        sum_from_root(is_kind["form"] & ~contains_content) > 0,
        (sum_subtree(forest.has_control) > 0) & ~contains_content,
        sum_from_root((link_density > 0.5) & (n_blocks > 1) & ~contains_content) > 0,
        (link_density > 0.5) & is_kind["box"],
        is_kind["box"] & (n_blocks == 1) & ~has_similar_sibling & ~is_only_child,
        is_only_child,
        in_article,
        has_similar_sibling & (n_blocks > 1) & (n_headings == 0) & ~is_kind["table"],
        has_similar_sibling & (n_blocks == 1),
        n_headings > 0,
        contains_headline,
        before_headline,
        contains_content,
        in_content,
        ~in_content & (node > content_node),
        is_lowest_common_ancestor,
        is_common_ancestor & ~is_lowest_common_ancestor,
        sum_from_root(is_lowest_common_ancestor) > 0,
    ]
    page_text_ratio = n_unlinked / np.maximum(n_unlinked[root], 1)
    n_clean_chars = sum_subtree(
        (length - forest.n_linked) * (sum_from_root(is_boilerplate) == 0)
    )
    ratios = [
        link_density,
        page_text_ratio,
        n_clean_chars / np.maximum(n_clean_chars[root], 1),
    ]
    return np.column_stack(
        [*flags, *ratios, np.log1p(np.minimum(n_unlinked / n_blocks, 400)) / 6]
    )
