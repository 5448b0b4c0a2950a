"""Wrapper induction: infer a site's template as a union-free regular expression (Crescenzi, Mecca and Merialdo, 2001).

The first page is the initial wrapper. Each subsequent page is aligned with it, and every mismatch generalizes it: a run
of identical tag sequences becomes a repeated group, tags present on only one side become an optional group, and text
that differs becomes a slot.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import cycle

from oresift.llm.html_tokens import TEXT, Node

Unit = tuple[str, ...]


@dataclass(eq=False)
class Pattern:
    """A template node: an element with groups matching its children, or a text node with the pages of each value."""

    label: str
    groups: list[Group] = field(default_factory=list)
    values: dict[str, set[int]] = field(default_factory=lambda: defaultdict(set))
    pages: set[int] = field(default_factory=set)

    def __str__(self) -> str:
        if self.label == TEXT:
            return next(iter(self.values)) if len(self.values) == 1 else TEXT
        return f"<{self.label}>{''.join(map(str, self.groups))}</>"

    def absorb(
        self, node: Node, page_id: int, pattern_by_node: dict[Node, Pattern]
    ) -> None:
        """Generalize this pattern to match ``node``, recording the pattern matched by it and by each descendant."""
        queue = [(self, node)]
        for pattern, current_node in queue:
            pattern_by_node[current_node] = pattern
            queue += pattern._align(current_node, page_id)

    def _align(self, node: Node, page_id: int) -> Iterator[tuple[Pattern, Node]]:
        """Generalize the groups to match a node's children, and yield each child paired with its pattern."""
        is_first_match = not self.pages
        self.pages.add(page_id)
        if node.tag == TEXT:
            self.values[node.text].add(page_id)
            return
        units = [group.unit for group in self.groups]
        position = 0
        for unit, children in _split_sibling_runs(node.children, set(units)):
            try:
                group_index = units.index(unit, position)
            except ValueError:
                group_index = self._add_group(
                    unit, units, position, optional=not is_first_match
                )
            for skipped in self.groups[position:group_index]:
                skipped.optional = True
            group, position = self.groups[group_index], group_index + 1
            group.repeated |= len(children) > len(unit)
            yield from zip(cycle(group.parts), children)
        for skipped in self.groups[position:]:
            skipped.optional = True

    def _add_group(
        self, unit: Unit, units: list[Unit], position: int, optional: bool
    ) -> int:
        """Add a group for ``unit`` and return its index, merging existing groups if earlier pages had it only once."""
        singleton_units = [(label,) for label in unit]
        for start in range(position, len(units) if len(unit) > 1 else 0):
            span = slice(start, start + len(unit))
            if units[span] == singleton_units and not any(
                group.optional or group.repeated for group in self.groups[span]
            ):
                units[span], self.groups[span] = [unit], [
                    Group(unit, [group.parts[0] for group in self.groups[span]])
                ]
                return start
        units.insert(position, unit)
        self.groups.insert(
            position, Group(unit, [Pattern(label) for label in unit], optional)
        )
        return position


@dataclass
class Group:
    """Consecutive patterns that are optional or repeated together; ``unit`` holds their labels."""

    unit: Unit
    parts: list[Pattern]
    optional: bool = False
    repeated: bool = False

    def __str__(self) -> str:
        body = "".join(map(str, self.parts))
        quantifier = ["", "?", "+", "*"][self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body


def _shortest_tandem_repeat(sequence: str, start: int) -> int | None:
    """Return the shortest tandem repeat period at ``start``, or None. Skips ahead to where the current prefix recurs."""
    period = 1
    while 0 < 2 * period <= len(sequence) - start:
        next_offset = (
            sequence.find(sequence[start : start + period], start + period) - start
        )
        if next_offset == period:
            return period
        period = next_offset
    return None


def _split_sibling_runs(
    children: list[Node], known_units: set[Unit]
) -> Iterator[tuple[Unit, list[Node]]]:
    """Split siblings into runs of one unit each: the shortest tandem repeat or a unit already in the wrapper."""
    labels, start, label_codes = tuple(child.label for child in children), 0, {}
    encoded_labels = "".join(
        chr(label_codes.setdefault(label, len(label_codes))) for label in labels
    )
    known_sizes = {len(unit) for unit in known_units} - {1}
    while start < len(labels):
        candidate_sizes = [
            _shortest_tandem_repeat(encoded_labels, start),
            *(n for n in known_sizes if labels[start : start + n] in known_units),
        ]
        unit = labels[start : start + min(filter(None, candidate_sizes), default=1)]
        end = start + len(unit)
        while labels[end : end + len(unit)] == unit:
            end += len(unit)
        yield unit, children[start:end]
        start = end
