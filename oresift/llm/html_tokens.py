"""Parse HTML into a tree of block elements and text nodes for alignment. Malformed markup is repaired, not rejected."""

from __future__ import annotations

import functools
import html
import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum

TEXT = "#text"

# Elements that a browser lays out as blocks.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup legend li main menu nav ol p pre section select summary table tbody td tfoot th thead "
    "tr ul".split()
)
_BREAK_TAGS = frozenset(("br", "hr"))
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}
# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav select".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog foot footer header masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply search share sharing side "
    "sidebar social sponsor sponsored subscribe toolbar topbar widget".split()
)
_COMMENT_WORDS = frozenset("comment comments replies reply".split())
# Position and shape words, ignored when matching names. Any other non-boilerplate word prevents a match.
_LAYOUT_WORDS = frozenset(
    "area article articles bar block bottom box btn button buttons col column container entry form global group icon "
    "icons inline inner item items left link links list main mobile outer page panel post posts primary reader right "
    "secondary section site slot sticky stories thread top unit user wrap wrapper".split()
)
# On these elements, a "header" class means a section or table header rather than the site header.
_HEADER_TAGS = (HEADINGS - {"h1"}) | {"th", "thead"}

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|template|iframe|svg)(?=[\s/>])
        (?:[^<>]*/>|.*?(?:</(?P=raw)\s*>|\Z))
      | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
      | [!?][^>]*(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class BoilerplateSignal(IntEnum):
    """How strongly markup indicates boilerplate, from no signal to an explicit non-content tag or attribute."""

    NONE = 0
    HEADER = 1
    NAMED = 2
    COMMENTS = 3
    DECLARED = 4


@dataclass(slots=True, eq=False)
class Node:
    """A block element, or a ``text`` node with ``n_linked`` characters inside links.

    ``label`` matches nodes across pages that share a template: the tag plus the first class or the id, without digits.
    """

    tag: str
    label: str
    sign: BoilerplateSignal = BoilerplateSignal.NONE
    in_article: bool = False
    is_furniture: bool = False
    children: list[Node] = field(default_factory=list)
    text: str = ""
    n_linked: int = 0
    has_plain_words: bool = False

    @property
    def n_unlinked(self) -> int:
        """The number of characters in ``text`` outside links."""
        return len(self.text) - self.n_linked


def walk(node: Node) -> list[Node]:
    """Return a node and its descendants in document order, skipping subtrees flagged as boilerplate."""
    nodes, stack = [], [node]
    while stack:
        nodes.append(stack.pop())
        stack += [
            child for child in reversed(nodes[-1].children) if not child.is_furniture
        ]
    return nodes


@functools.lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> tuple[str, BoilerplateSignal]:
    """Return the label and boilerplate signal. The whole name must match: "share-buttons" does, "share-price" doesn't."""
    attr_values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # Ignore heading ids, which are anchors generated from the heading text.
    name_attrs = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
    names = [
        _NAME_WORD_PATTERN.findall(name)
        for name in " ".join(attr_values.get(attr, "") for attr in name_attrs).split()
    ]
    word_sets = ({word.lower() for word in name} - _LAYOUT_WORDS for name in names)
    keywords = set().union(
        *(word_set for word_set in word_sets if word_set <= _BOILERPLATE_WORDS),
        {tag} & {"header"},
    )
    label = f"{tag}.{'-'.join(names[0])}" if names and names[0] else tag
    is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).replace(" ", "")
    if is_hidden or tag in _BOILERPLATE_TAGS:
        return label, BoilerplateSignal.DECLARED
    if keywords - {"header"}:
        return label, (
            BoilerplateSignal.COMMENTS
            if keywords & _COMMENT_WORDS
            else BoilerplateSignal.NAMED
        )
    return label, BoilerplateSignal.HEADER if keywords else BoilerplateSignal.NONE


class _TreeBuilder:
    """Builds a node tree incrementally from a stream of tags and text."""

    def __init__(self) -> None:
        self.open = [Node("body", "body")]
        self.n_open: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.n_linked = 0
        self.in_link = False
        self.has_plain_words = False
        # Stack of the inline element whose text is being skipped and any open elements of the same tag inside it.
        self.muted_by: list[str] = []

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self.muted_by:
            self.pieces.append(html.unescape(raw_text))
            self.n_linked += len(self.pieces[-1].strip()) if self.in_link else 0
            self.has_plain_words |= not self.in_link and any(
                map(str.isalpha, self.pieces[-1])
            )

    def end_text(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            n_linked = min(self.n_linked, len(text))
            node = Node(
                TEXT,
                TEXT,
                text=text,
                n_linked=n_linked,
                has_plain_words=self.has_plain_words,
            )
            self.open[-1].children.append(node)
        self.pieces, self.n_linked, self.has_plain_words = [], 0, False

    def inline_tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag == "a":
            self.in_link = not is_end_tag and "href" in attributes.lower()
        elif tag in _BREAK_TAGS:
            self.end_text()
        elif tag in self.muted_by[:1]:
            if is_end_tag:
                self.muted_by.pop()
            else:
                self.muted_by.append(tag)
        elif (
            attributes
            and not (is_end_tag or self.muted_by)
            and tag not in _VOID_TAGS
            and tag not in ("html", "body")
        ):
            _, signal = _classify_element(tag, attributes)
            # Inside <pre>, classes such as "comment" are syntax highlighting, not boilerplate.
            if signal == BoilerplateSignal.DECLARED or (
                signal > BoilerplateSignal.HEADER and not self.n_open["pre"]
            ):
                self.muted_by.append(tag)

    def start_block(self, tag: str, attributes: str) -> None:
        self.end_text()
        self.muted_by = []
        while self.open[-1].tag == "p" or self.open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
        node = Node(
            tag,
            *_classify_element(tag, attributes),
            in_article=self.n_open["article"] > 0,
        )
        if node.sign == BoilerplateSignal.HEADER and (
            tag in _HEADER_TAGS or node.in_article
        ):
            node.sign = BoilerplateSignal.NONE
        self.open[-1].children.append(node)
        self.open.append(node)
        self.n_open[tag] += 1

    def end_block(self, tag: str) -> None:
        self.end_text()
        self.in_link, self.muted_by = False, []
        matching_tags = HEADINGS if tag in HEADINGS else {tag}
        is_open = any(self.n_open[name] for name in matching_tags)
        while is_open:
            is_open = self._close() not in matching_tags

    def _close(self) -> str:
        tag = self.open.pop().tag
        self.n_open[tag] -= 1
        return tag


def parse_html(markup: str) -> Node:
    """Parse a page into its body node. Strips scripts, styles and comments, decodes entities, collapses whitespace."""
    builder = _TreeBuilder()
    position = 1 if markup.startswith("\ufeff") else 0
    for match in _MARKUP_PATTERN.finditer(markup):
        builder.add_text(markup[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if not tag:
            continue
        if (tag := tag.lower()) not in _BLOCK_TAGS:
            builder.inline_tag(tag, attributes, bool(closing_slash))
        elif closing_slash:
            builder.end_block(tag)
        else:
            builder.start_block(tag, attributes)
    builder.add_text(markup[position:])
    builder.end_text()
    return builder.open[0]
