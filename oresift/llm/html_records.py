"""Detect lists of reader comments and teasers by their structure, on sites with uninformative class names.

Like article text, their text varies from page to page. But articles are free-form, whereas these lists repeat one
record structure: a byline or linked title next to some text. The wrapper identifies elements of the same type across
pages, so a single comment is recognized from pages that have several. Inside an ``article`` element, records such as
question-answer pairs count as content unless they are marked up as articles themselves.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from itertools import groupby, pairwise

from oresift.llm.html_tokens import HEADINGS, TEXT, Node, walk
from oresift.llm.wrappers import Pattern

_RECORD_TAGS = frozenset(("article", "div", "li", "section"))
_FIELD_TAGS = HEADINGS | {TEXT, "address", "div", "p"}
_SUBHEADINGS = HEADINGS - {"h1"}
_MAX_BYLINE_CHARS = 60
_TEASER_FIELDS = 3
# Elements of one type are records if at least _SIGNED_SHARE of them have a byline. Records that make up at least
# _CONTENT_SHARE of their pages' variable text are the main content, as in a forum.
_SIGNED_SHARE, _CONTENT_SHARE = 0.9, 0.9

RecordType = tuple[Pattern, tuple[str, ...]]


def _has_byline(fields: Sequence[Node]) -> bool:
    """Return whether the first or last field is short or a link.

    A non-teaser heading or a leading question indicates a content section rather than a record.
    """

    def count_unlinked_chars(field: Node) -> int:
        return sum(node.n_unlinked for node in walk(field))

    headings = [
        node for field in fields for node in walk(field) if node.tag in HEADINGS
    ]
    if headings and (
        len(fields) > _TEASER_FIELDS or any(map(count_unlinked_chars, headings))
    ):
        return False
    if walk(fields[0])[-1].text.endswith(("?", "\uff1f")):
        return False
    return (
        min(count_unlinked_chars(fields[0]), count_unlinked_chars(fields[-1]))
        <= _MAX_BYLINE_CHARS
    )


def _find_records(
    nodes: Sequence[Node], patterns: Mapping[Node, Pattern]
) -> dict[Node, RecordType]:
    """Find elements whose type has multiple distinct fields and a byline, and occurs somewhere as adjacent siblings."""
    node_types: dict[Node, RecordType] = {}
    fields: dict[Node, list[Node]] = {}
    for node in reversed(nodes):
        fields[node] = (
            fields.get(node.children[0], [])
            if len(node.children) == 1
            else node.children
        )
        may_be_record = (
            node.tag == "article" if node.in_article else node.tag in _RECORD_TAGS
        )
        if may_be_record and all(field.tag in _FIELD_TAGS for field in fields[node]):
            labels = tuple(
                label for label, _ in groupby(field.label for field in fields[node])
            )
            if len(labels) > 1:
                node_types[node] = patterns[node], labels
    sibling_pairs = (
        (
            pair
            for node in nodes
            for pair in pairwise(map(node_types.get, node.children))
        )
        if node_types
        else ()
    )
    repeated_types = {left for left, right in sibling_pairs if left == right}
    candidates = {
        node: record_type
        for node, record_type in node_types.items()
        if record_type in repeated_types
    }
    type_counts = Counter(candidates.values())
    byline_counts = Counter(
        record_type
        for node, record_type in candidates.items()
        if _has_byline(fields[node])
    )
    return {
        node: record_type
        for node, record_type in candidates.items()
        if byline_counts[record_type] >= _SIGNED_SHARE * type_counts[record_type]
    }


def find_record_lists(
    trees: Sequence[Node],
    patterns: Mapping[Node, Pattern],
    is_variable: Callable[[Node], bool],
) -> list[Node]:
    """Find elements in which only records and subheadings vary, unless they are their pages' main content."""
    pages = [walk(tree) for tree in trees]
    records = _find_records([node for nodes in pages for node in nodes], patterns)
    lists_by_type: dict[RecordType, list[Node]] = defaultdict(list)
    list_chars: Counter[RecordType] = Counter()
    page_chars: Counter[RecordType] = Counter()
    for nodes in pages if records else ():
        variable_chars: Counter[Node] = Counter()
        page_types = set()
        for node in reversed(nodes):
            variable_chars[node] = (
                node.n_unlinked
                if is_variable(node)
                else sum(variable_chars[child] for child in node.children)
            )
            child_types = {
                records.get(child)
                for child in node.children
                if variable_chars[child] and child.tag not in _SUBHEADINGS
            }
            if (
                len(child_types) == 1
                and (record_type := child_types.pop())
                and node is not nodes[0]
            ):
                lists_by_type[record_type].append(node)
                list_chars[record_type] += variable_chars[node]
                page_types.add(record_type)
        page_chars.update(dict.fromkeys(page_types, variable_chars[nodes[0]]))
    return [
        node
        for record_type, nodes in lists_by_type.items()
        if list_chars[record_type] < _CONTENT_SHARE * page_chars[record_type]
        for node in nodes
    ]
