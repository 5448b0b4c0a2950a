"""Executor-side quote tracking and record parsing for the splits of a CSV file.

:mod:`oresift.sources.csv_files` determines whether each split starts inside a quoted field.
"""

from __future__ import annotations

import csv
import io
import itertools
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv

Split = tuple[int, int]

EDGE_SCHEMA = (
    "file bigint, start bigint, starts_inside boolean, ends_inside boolean, ends_a_record boolean, "
    "head binary, tail binary"
)

# Only a leading quote starts a quoted field, and embedded quotes are doubled. Text may follow the closing quote.
_CONTENT = r'(?:[^"]|"")*'
_PLAIN = r'(?:[^",\r][^,\r]*)?'
_UP_TO_OPENING = rf'(?:(?:"{_CONTENT}")?{_PLAIN}[,\r])*"'
_OPENS = rf"^{_UP_TO_OPENING}{_CONTENT}$"
_STAYS_OPEN = rf'^(?:{_CONTENT}"{_PLAIN}[,\r]{_UP_TO_OPENING})?{_CONTENT}$'


def compute_quote_states(lines: pa.Array) -> np.ndarray:
    """Return whether each line ends inside quotes. Row 0 assumes the first line starts outside quotes, row 1 inside.

    Each line preserves the quote state, toggles it, or resets it to a fixed value. The state therefore follows from
    the parity of the toggles since the last reset.
    """
    has_quote = pc.match_substring(lines, '"').to_numpy(zero_copy_only=False)
    from_outside = np.zeros(len(lines), bool)
    from_inside = np.ones(len(lines), bool)
    for end_states, pattern in ((from_outside, _OPENS), (from_inside, _STAYS_OPEN)):
        end_states[has_quote] = pc.match_substring_regex(
            lines.filter(has_quote), pattern
        ).to_numpy(zero_copy_only=False)
    toggles = np.cumsum(from_outside)
    last_reset = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(lines)), -1)
    )
    return (
        toggles
        - np.where(last_reset >= 0, (toggles - from_outside)[last_reset], [[0], [1]])
    ) % 2 == 1


def _join_lines(lines: pa.Array) -> bytes:
    """Concatenate lines, terminating each with a newline."""
    if not len(lines):
        return b""
    [joined] = pc.binary_join(
        pa.ListArray.from_arrays([0, len(lines)], lines), pa.scalar(b"\n", lines.type)
    )
    return joined.as_py() + b"\n"


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Split, Iterator[pa.Array]]]:
    """Group consecutive rows by ``(file, start)``, yielding each split's ``text`` in one chunk per batch."""

    def iter_chunks() -> Iterator[tuple[Split, pa.Array]]:
        for batch in filter(len, batches):
            file_ids = batch["file"].to_numpy()
            starts = batch["start"].to_numpy()
            boundaries = (
                np.flatnonzero(
                    (file_ids[1:] != file_ids[:-1]) | (starts[1:] != starts[:-1])
                )
                + 1
            )
            for first, end in itertools.pairwise([0, *boundaries, len(batch)]):
                yield (int(file_ids[first]), int(starts[first])), batch["text"][
                    first:end
                ]

    for split, group in itertools.groupby(iter_chunks(), lambda chunk: chunk[0]):
        yield split, (lines for _, lines in group)


@dataclass
class _SplitEdges:
    """A split's head and tail record fragments for a given initial quote state. Fragments over ``limit`` are None."""

    starts_inside: bool
    limit: float
    ends_inside: bool
    ends_a_record: bool = False
    head: bytearray | None = field(default_factory=bytearray)
    tail: bytearray | None = field(default_factory=bytearray)

    def add(self, lines: pa.Array, inside: np.ndarray) -> None:
        record_ends = np.flatnonzero(~inside) + 1
        if len(record_ends):
            if self.starts_inside and not self.ends_a_record:
                self.head = self._extended(lines[: record_ends[0]])
            self.ends_a_record, self.tail, lines = (
                True,
                bytearray(),
                lines[record_ends[-1] :],
            )
        self.ends_inside, self.tail = bool(inside[-1]), self._extended(lines)

    def _extended(self, lines: pa.Array) -> bytearray | None:
        if self.tail is not None:
            self.tail += _join_lines(lines)
        return None if self.tail is None or len(self.tail) > self.limit else self.tail


def find_edges(
    batches: Iterable[pa.RecordBatch],
    known_states: Mapping[Split, bool],
    max_fragment_bytes: float,
) -> Iterator[pa.RecordBatch]:
    """Yield one :data:`EDGE_SCHEMA` row per split and possible initial quote state, narrowed by ``known_states``."""
    for split, chunks in _group_by_split(batches):
        initial_states = (
            [known_states[split]]
            if split in known_states
            else [False, True] if split[1] else [False]
        )
        candidates = [
            _SplitEdges(state, max_fragment_bytes, ends_inside=state)
            for state in initial_states
        ]
        for lines in chunks:
            quote_states = compute_quote_states(lines)
            for edges in candidates:
                edges.add(lines, quote_states[int(edges.ends_inside)])
        for edges in candidates:
            flags = {
                name: [getattr(edges, name)]
                for name in ("starts_inside", "ends_inside", "ends_a_record")
            }
            fragments = {
                name: pa.array([getattr(edges, name)], pa.binary())
                for name in ("head", "tail")
            }
            yield pa.record_batch(
                {"file": split[:1], "start": split[1:], **flags, **fragments}
            )


@dataclass(frozen=True)
class RecordParser:
    """Parses CSV records with the given ``header`` and selects the ``wanted`` columns."""

    header: Sequence[str]
    wanted: Sequence[str]

    def texts(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Parse rows whose ``text`` contains complete records. Rows with a ``start`` of 0 begin with a header."""
        for batch in batches:
            for start, text in zip(batch["start"].to_pylist(), batch["text"]):
                yield from self._parse(text.as_py(), has_header=start == 0)

    def splits(
        self, batches: Iterable[pa.RecordBatch], starts_inside: Mapping[Split, bool]
    ) -> Iterator[pa.RecordBatch]:
        """Parse the records that begin and end in the same split."""
        for split, chunks in _group_by_split(batches):
            in_head = in_quotes = starts_inside[split]
            has_header, buffer = split[1] == 0, []
            for lines in chunks:
                quote_states = compute_quote_states(lines)[int(in_quotes)]
                record_ends = np.flatnonzero(~quote_states) + 1
                in_quotes = quote_states[-1]
                if len(record_ends):
                    records = b"".join(
                        [
                            *buffer,
                            _join_lines(
                                lines[record_ends[0] * in_head : record_ends[-1]]
                            ),
                        ]
                    )
                    yield from self._parse(records, has_header)
                    has_header = has_header and not records.strip(b"\r\n")
                    in_head = False
                    buffer = []
                if not in_head:
                    buffer.append(_join_lines(lines[record_ends.max(initial=0) :]))

    def _parse(self, records: bytes, has_header: bool) -> Iterator[pa.RecordBatch]:
        """Parse CSV records, padding missing fields with nulls and ignoring extra fields."""
        text = records.decode("utf-8-sig" if has_header else "utf-8", errors="replace")
        if has_header:
            text = self._without_header(text)
        if not text.strip("\r\n"):
            return
        # Prepend a blank line so Arrow does not treat a leading U+FEFF as a byte order mark.
        data, ragged_rows = f"\n{text}".encode(), []

        def handle_invalid_row(row: arrow_csv.InvalidRow) -> str:
            ragged_rows.append((row.actual_columns, row.text))
            return "skip"

        yield from self._read(data, len(self.header), handle_invalid_row)
        for n_fields, rows in itertools.groupby(
            sorted(ragged_rows, key=lambda row: row[0]), lambda row: row[0]
        ):
            yield from self._read(
                "".join(f"\n{text}" for _, text in rows).encode(), n_fields
            )

    def _read(
        self, data: bytes, n_fields: int, on_invalid_row: Callable | None = None
    ) -> list[pa.RecordBatch]:
        column_names = [str(i) for i in range(n_fields)]
        selected_cols = [str(self.header.index(name)) for name in self.wanted]
        table = arrow_csv.read_csv(
            pa.py_buffer(data),
            arrow_csv.ReadOptions(
                use_threads=False, block_size=len(data) + 1, column_names=column_names
            ),
            arrow_csv.ParseOptions(
                newlines_in_values=True, invalid_row_handler=on_invalid_row
            ),
            arrow_csv.ConvertOptions(
                check_utf8=False,
                column_types=dict.fromkeys(selected_cols, pa.string()),
                include_columns=selected_cols,
                include_missing_columns=True,
                null_values=[""],
                strings_can_be_null=True,
            ),
        )
        return table.rename_columns(list(self.wanted)).to_batches()

    def _without_header(self, text: str) -> str:
        """Validate and strip the header, ignoring case and accepting Spark's names for empty or duplicate columns."""
        stream = io.StringIO(text, newline="")
        actual_header = next(filter(None, csv.reader(stream)), self.header)
        name_variants = [
            (name.lower(), f"{name.lower()}{i}", name or f"_c{i}")
            for i, name in enumerate(actual_header)
        ]
        names_match = all(
            name.lower() in variants
            for name, variants in zip(self.header, name_variants)
        )
        if len(actual_header) != len(self.header) or not names_match:
            raise ValueError(
                f"A CSV file has the header {actual_header} instead of {self.header}"
            )
        return stream.read()
