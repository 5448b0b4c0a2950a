"""Build copies of the sample tables with edge-case rows and hot keys appended. All added values are synthetic."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from oresift.sources.tables import SCHEMAS

# The emoji sorts after U+FFFD in code point order but before it in UTF-16 order.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "#1",
    '"quoted"',
    "back\\slash",
    "it's",
    "Aa",
    "BB",
    "é",
    "e\u0301",
    "\ufffd",
    "\U0001f642",
]
EDGE_CASE_NUMBERS = [
    "",
    ",",
    "00",
    " 0",
    "-0",
    "1.",
    ".5",
    "+1e2",
    "1e",
    "1e999",
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    "\t7",
]


def _make_edge_case_rows(tables: dict[str, pa.Table]) -> dict[str, list[tuple]]:
    users, items = (
        sorted(set(tables["ratings_train"][key].drop_null().to_pylist()))
        for key in ("user_id", "item_id")
    )
    baskets = sorted(set(tables["basket_pairs"]["basket_id"].drop_null().to_pylist()))
    user_item_pairs = [(user, "everywhere") for user in users] + [
        ("everything", item) for item in items
    ]
    user_item_pairs += [
        (text, item)
        for text in EDGE_CASE_STRINGS
        for item in (*items[:4], *EDGE_CASE_STRINGS[:3])
    ]
    ratings = [
        (user, item, (i * 7 % 11) / 2) for i, (user, item) in enumerate(user_item_pairs)
    ]
    invalid_ratings = [
        (None, "x", 1.0),
        ("x", None, 1.0),
        ("x", "x", None),
        ("x", "x", math.nan),
        ("x", "x", math.inf),
    ]
    words = [f"word{i}" for i in range(900)]
    timestamp = datetime(2024, 3, 10, 12)
    survey_lines = [
        "h",
        "",
        ",",
        '"',
        '""',
        '1,"a""",,5,"",x',
        '1,a"b,,5,x',
        '1,"a"b',
        "1,Total,,5,Weekly,,,",
        " ",
    ]
    rating_lines = [
        "u,i,3",
        "u,i,3",
        "U,I,3",
        "",
        ",,",
        "u,,3",
        *(f"u,i,{number}" for number in EDGE_CASE_NUMBERS),
    ]
    return {
        "survey_responses": [
            (0, country, "", None, " a; b ;;a;NA", "", salary, period, "two\nlines")
            for country in (
                None,
                "",
                "Total",
                " padded ",
                'say "hi", \\',
                "two\nlines",
                "#",
                "a\rb",
                "a\r\nb",
            )
            for salary, period in (
                *((number, "Weekly") for number in EDGE_CASE_NUMBERS),
                ("5", ""),
                ("5", None),
            )
        ],
        "ratings_train": [
            (-i, *row) for i, row in enumerate([*ratings, *invalid_ratings], 1)
        ],
        "ratings_test": [
            *ratings[::3],
            *ratings[:5],
            *invalid_ratings,
            ("nobody", "nothing", 9.0),
        ],
        "rating_updates": 2
        * [
            (-i, *row, timestamp, timestamp)
            for i, row in enumerate([*ratings[::5], *invalid_ratings], 1)
        ],
        "basket_pairs": [
            *(("crowded", word) for word in 6 * words),
            *(
                (basket, text)
                for i, text in enumerate(EDGE_CASE_STRINGS)
                for basket in baskets[i * 20 : i * 20 + 70]
            ),
            *((text, text) for text in (None, *EDGE_CASE_STRINGS)),
        ],
        "watched_itemsets": [
            (-1, [""]),
            (-2, [" ", "", None, ""]),
            (-3, [None]),
            (-4, words[:30]),
        ],
        "survey_lines": [
            ("odd.csv", line_no, text) for line_no, text in enumerate(survey_lines, 1)
        ],
        "rating_lines": [
            ("odd.csv", line_no, text) for line_no, text in enumerate(rating_lines, 1)
        ],
        "basket_lines": [
            ("odd.txt", line_no, text)
            for line_no, text in enumerate([",", "crowded,new,x", "bare", ",,"], 1)
        ],
        "documents": [
            (-1, None, "en", "", 0),
            (-2, "... !", "en", "", 5),
            (-3, "Straße 12²", None, "", 10),
        ],
    }


def write_edge_case_tables(sample_dir: str, output_dir: Path) -> None:
    """Write every input table to ``output_dir`` with its edge-case rows appended."""
    tables = {name: pq.read_table(f"{sample_dir}/{name}.parquet") for name in SCHEMAS}
    edge_case_rows = _make_edge_case_rows(tables)
    for name, table in tables.items():
        rows = [
            dict(zip(table.column_names, row, strict=True))
            for row in edge_case_rows.get(name, [])
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            output_dir / f"{name}.parquet",
        )
