"""Extract article text from the pages of one host using wrapper induction.

Each block is classified by the contents of its wrapper slot across all pages. Slots of recurring text or links are
boilerplate, as are repeated records (:mod:`oresift.llm.html_records`). A slot that holds nearly all variable text is
content, regardless of its name. Other variable text is ambiguous, and only there do tags and class names decide.

The article is the element whose remaining slots vary most. Its prose is kept intact, including recurring subheadings
and labels; only entire boilerplate blocks are removed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from oresift.llm.html_records import find_record_lists
from oresift.llm.html_tokens import (
    HEADINGS,
    TEXT,
    Node,
    BoilerplateSignal,
    parse_html,
    walk,
)
from oresift.llm.wrappers import Pattern

# Text belongs to the template if it appears on at least _MIN_PAGES distinct pages and either appears on _TEMPLATE_SHARE
# of the pages that have its slot, or is in a slot where that share of all texts recur (e.g. rotating ads).
_MIN_PAGES = 3
_TEMPLATE_SHARE = 0.8
# Share of the variable text an element needs to be selected as the article: when it contains the headline, when no
# element does, and when its name suggests boilerplate, respectively.
_HEADLINED_SHARE = 0.3
_DOMINANT_SHARE = 0.6
_OVERRULING_SHARE = 0.8
_LINK_SHARE = 0.7

_PROSE_TAGS = HEADINGS | {TEXT, "p", "pre", "blockquote"}
_LIST_TAGS = frozenset(("dl", "ol", "ul"))
# These are kept or dropped together with their parent list, table or figure.
_NESTED_PART_TAGS = frozenset(
    "caption dd dt figcaption li summary tbody td tfoot th thead tr".split()
)
_CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_MAIN_CONTENT_TAGS = frozenset(("article", "main"))


@dataclass(slots=True)
class _CharCounts:
    """Character counts for a subtree or slot: page-specific (``own``), template (``constant``) and link text."""

    own: int = 0
    constant: int = 0
    linked: int = 0
    n_own_texts: int = 0
    has_plain_words: bool = False
    has_headline: bool = False
    tags: frozenset[str] = frozenset()

    @property
    def size(self) -> int:
        return self.own + self.constant + self.linked

    def add(self, other: _CharCounts) -> None:
        self.own += other.own
        self.constant += other.constant
        self.linked += other.linked
        self.n_own_texts += other.n_own_texts
        self.has_plain_words |= other.has_plain_words
        self.has_headline |= other.has_headline
        self.tags |= other.tags


class Site:
    """Infers a wrapper from the pages of one host and classifies their blocks as content or boilerplate."""

    def __init__(self, html_pages: Sequence[str]):
        self.trees = [parse_html(markup) for markup in html_pages]
        self.wrapper = Pattern("body")
        self._patterns: dict[Node, Pattern] = {}
        self._template: dict[Pattern, set[str]] = {}
        self._nodes = [node for tree in self.trees for node in walk(tree)]
        for node in self._nodes:
            node.is_furniture = node.sign != BoilerplateSignal.NONE
        self._infer_wrapper()

        for node in find_record_lists(self.trees, self._patterns, self._varies):
            node.is_furniture = True
        self._count()
        self._sizes = {node: counts.size for node, counts in self._tallies.items()}
        for node in self._nodes:
            if (is_boilerplate := self._verdict_of_slot(node)) is not None:
                node.is_furniture = is_boilerplate
        self._count()
        self._prose_labels = {
            pattern.label
            for pattern, slot_counts in self._slots.items()
            if slot_counts.own
        }

    def main_texts(self) -> list[str]:
        """Return the article text of each page."""
        return ["\n".join(self._blocks(self._article(tree))) for tree in self.trees]

    def _infer_wrapper(self) -> None:
        """Infer the wrapper, deduplicating pages by longest text so reposts are not mistaken for template text."""
        page_ids: dict[str, int] = {}
        for tree in self.trees:
            self._admit_story(tree)
            dedup_key = (
                max((node.text for node in walk(tree)), key=len)
                or f"page {len(page_ids)}"
            )
            self.wrapper.absorb(
                tree, page_ids.setdefault(dedup_key, len(page_ids)), self._patterns
            )
        for slot in set(self._patterns.values()):
            recurring = {
                value: len(pages)
                for value, pages in slot.values.items()
                if len(pages) >= _MIN_PAGES
            }
            is_rotating = sum(recurring.values()) >= _TEMPLATE_SHARE * sum(
                map(len, slot.values.values())
            )
            min_pages = 0 if is_rotating else _TEMPLATE_SHARE * len(slot.pages)
            self._template[slot] = {
                value for value, n_pages in recurring.items() if n_pages >= min_pages
            }

    @staticmethod
    def _admit_story(tree: Node) -> None:
        """Clear the boilerplate flag on containers (e.g. forms, widgets) that hold ``main`` or the headlined story."""
        outside_size = sum(node.n_unlinked for node in walk(tree))
        nodes = [tree]
        sizes = {}
        tags = {}
        for node in nodes:
            nodes += node.children
        for node in reversed(nodes):
            content_children = [
                child for child in node.children if not child.is_furniture
            ]
            sizes[node] = node.n_unlinked + sum(map(sizes.get, content_children))
            tags[node] = {node.tag}.union(*map(tags.get, content_children))
            if node.is_furniture and node.tag in _CONTAINER_TAGS:
                is_story = {"h1", "p"} <= tags[node] and (
                    "article" in tags[node] or sizes[node] > outside_size
                )
                node.is_furniture = not ("main" in tags[node] or is_story)

    def _varies(self, node: Node) -> bool:
        return (
            node.tag == TEXT and node.text not in self._template[self._patterns[node]]
        )

    def _count(self) -> None:
        """Compute character counts per node, excluding nested boilerplate, and aggregate them by slot across pages."""
        self._tallies: dict[Node, _CharCounts] = {}
        self._slots: dict[Pattern, _CharCounts] = defaultdict(_CharCounts)
        for node in reversed(self._nodes):
            varies = self._varies(node)
            own, constant = (node.n_unlinked, 0) if varies else (0, node.n_unlinked)
            counts = _CharCounts(
                own,
                constant,
                node.n_linked,
                varies,
                node.has_plain_words,
                tags=frozenset([node.tag]),
            )
            for child in node.children:
                if not child.is_furniture:
                    counts.add(self._tallies[child])
            counts.has_headline |= node.tag == "h1" and counts.n_own_texts > 0
            self._tallies[node] = counts
            self._slots[self._patterns[node]].add(counts)

    def _slot(self, node: Node) -> _CharCounts:
        return self._slots[self._patterns[node]]

    def _verdict_of_slot(self, node: Node) -> bool | None:
        """Return whether a block is boilerplate: True for a menu, False for most of the site's text, otherwise None."""
        node_counts = self._tallies[node]
        slot_counts = self._slot(node)
        if (
            node.tag in _PROSE_TAGS
            or node.tag in _NESTED_PART_TAGS
            or node.tag == "body"
            or node_counts.tags & _MAIN_CONTENT_TAGS
        ):
            return None
        if node.tag in _LIST_TAGS:
            is_menu = node_counts.linked > 0 and not node_counts.has_plain_words
        else:
            is_link_dense = all(
                counts.linked > _LINK_SHARE * counts.size
                for counts in (node_counts, slot_counts)
            )
            is_menu = is_link_dense and node_counts.tags.isdisjoint(
                _PROSE_TAGS - {TEXT} | _NESTED_PART_TAGS
            )
        if is_menu:
            return True
        is_dominant = len(
            self._patterns[node].pages
        ) >= _MIN_PAGES and slot_counts.own > _OVERRULING_SHARE * (
            slot_counts.own + self._slots[self.wrapper].own
        )
        return (
            False
            if is_dominant
            and node.sign == BoilerplateSignal.NAMED
            and "p" in node_counts.tags
            else None
        )

    def _is_heading(self, node: Node) -> bool:
        tags = self._tallies[node].tags
        return not tags.isdisjoint(HEADINGS) and tags <= HEADINGS | {
            TEXT,
            "header",
            "hgroup",
        }

    def _is_template(self, node: Node) -> bool:
        """Return whether a block has no page-specific text and is marked up differently from the surrounding prose."""
        if (
            self._tallies[node].n_own_texts
            or node.tag in _NESTED_PART_TAGS
            or self._is_heading(node)
        ):
            return False
        if node.tag in _PROSE_TAGS or node.tag in _LIST_TAGS:
            return node.label != node.tag and node.label not in self._prose_labels
        return not node.in_article or (node.tag == "div" and not self._slot(node).own)

    def _only_part(self, children: Sequence[Node], tag: str) -> Node | None:
        """Pick one of repeated siblings if it is an article or the only one with page content; else return None."""
        largest = max(children, key=lambda child: self._tallies[child].own)
        if largest.tag == "article":
            return largest
        if tag in ("tr", "td"):
            candidates = [
                child for child in children if "p" in self._tallies[child].tags
            ]
        else:
            candidates = [
                child
                for child in children
                if child.tag in _PROSE_TAGS
                or 2 * self._tallies[child].own > self._sizes[child]
            ]
            if largest not in candidates:
                return None
        return candidates[0] if len(candidates) == 1 else None

    def _content(self, node: Node) -> Node | None:
        """Return the single child that contains the article, if any. Children are weighted by slot across all pages."""
        children = [child for child in node.children if not child.is_furniture]
        patterns = [self._patterns[child] for child in children]
        weights = {
            pattern: self._slots[pattern].own / len(pattern.pages)
            for pattern in patterns
        }
        with_headline = [
            child for child in children if self._tallies[child].has_headline
        ]
        best = max(
            with_headline or children,
            key=lambda child: weights[self._patterns[child]],
            default=None,
        )
        if best is None or best.tag not in _CONTAINER_TAGS:
            return None
        if len(with_headline) > 1:
            return (
                self._only_part(with_headline, best.tag)
                if best.tag == "article"
                else None
            )
        share = weights[self._patterns[best]] / max(sum(weights.values()), 1)
        has_main_tag = best.tag in _MAIN_CONTENT_TAGS
        if with_headline:
            return (
                best
                if has_main_tag
                or (self._tallies[best].n_own_texts > 1 and share >= _HEADLINED_SHARE)
                else None
            )
        if sum(child.label == best.label for child in children) > 1:
            return self._only_part(children, best.tag)
        has_prose_sibling = any(
            child.tag in _PROSE_TAGS | _LIST_TAGS and weights[self._patterns[child]]
            for child in children
        )
        return (
            best
            if share >= _DOMINANT_SHARE and (has_main_tag or not has_prose_sibling)
            else None
        )

    def _article(self, node: Node) -> Node:
        while node.tag != "article" and (content_child := self._content(node)):
            node = content_child
        return node

    def _headlines(self, header: Node) -> list[str]:
        """Return the header's ``h1`` texts that vary across pages, i.e. article titles rather than the site name."""
        text_nodes = [
            text_node
            for node in walk(header)
            if node.tag == "h1"
            for text_node in filter(self._varies, walk(node))
        ]
        return [
            text_node.text
            for text_node in text_nodes
            if len(self._patterns[text_node].values) > 1
        ]

    def _kept_children(self, node: Node, has_template: bool) -> Iterator[Node]:
        """Yield retained children in reverse order. A recurring heading is dropped if everything after it is."""
        is_tail_dropped = False
        for child in reversed(node.children):
            is_orphan_heading = (
                is_tail_dropped
                and self._is_heading(child)
                and not self._tallies[child].n_own_texts
            )
            should_drop = child.is_furniture or (
                has_template and (is_orphan_heading or self._is_template(child))
            )
            if not should_drop or (
                child.is_furniture and child.sign == BoilerplateSignal.HEADER
            ):
                yield child
            is_tail_dropped = should_drop and (
                is_tail_dropped or child is node.children[-1]
            )

    def _blocks(self, article: Node) -> Iterator[str]:
        # Mostly constant articles are near-duplicates, so their recurring text is not evidence of a template.
        has_template = self._slot(article).own >= self._slot(article).constant
        stack = [article]
        while stack:
            node = stack.pop()
            if node.tag == TEXT:
                yield node.text
            elif not node.is_furniture:
                stack += self._kept_children(node, has_template)
            elif not self._tallies[article].has_headline:
                yield from self._headlines(node)
