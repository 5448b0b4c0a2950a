"""Test license scanning against a brute-force comparison of every document with every template."""

import re

import pytest

from oresift.llm import licenses
from oresift.llm.license_templates import TEMPLATES
from oresift.llm.licenses import ScanSettings, scan_licenses
from tests.comparison import assert_rows_equal
from tests.llm.made_up import apply_random_edits, generate_text, words
from tests.llm.standard_notices import NOTICES

TEMPLATES_SCHEMA = "license string, text string"

ROWS = [
    *(
        (n, f"{generate_text(n, n % 7)}\n{text.upper()} {generate_text(n, n % 3)}")
        for n, (_, text) in enumerate(TEMPLATES)
    ),
    *(
        (100 + n, " ".join(apply_random_edits(text.split(), 1, n)))
        for n, (_, text) in enumerate(TEMPLATES)
    ),
    (200, "All rights are reserved, but the MIT campus has a license."),
    (201, None),
    (202, ""),
    (None, "all-rights-reserved; released under the MIT license"),
    *[(203, "All rights reserved")] * 2,
]


def make_shingles(text):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(tokens, tokens[1:], tokens[2:]))


def find_template_matches(doc_shingles, license_id, template_shingles):
    spans = []
    for position in (
        position
        for position, shingle in enumerate(doc_shingles)
        if shingle in template_shingles
    ):
        if not spans or position - spans[-1][-1] - 1 > max(
            3, len(template_shingles) // 5
        ):
            spans.append([])
        spans[-1].append(position)
    for span in spans:
        if (n_matched := len({doc_shingles[position] for position in span})) / len(
            template_shingles
        ) >= 0.8:
            yield 3 * n_matched - 2 * len(template_shingles), n_matched / len(
                template_shingles
            ), len(template_shingles), -span[0], license_id, set(span)


def brute_force_license_matches(rows, templates=TEMPLATES):
    best_matches = {}
    shingled_templates = [
        (license_id, set(make_shingles(template))) for license_id, template in templates
    ]
    for doc_id, doc_shingles in (
        (doc_id, make_shingles(text)) for doc_id, text in rows
    ):
        matches = sorted(
            match
            for template in shingled_templates
            for match in find_template_matches(doc_shingles, *template)
        )
        for score, containment, n_shingles, neg_start, license_id, positions in matches:
            better_matches = [
                other
                for other in matches
                if other[0] > score and other[4] != license_id
            ]
            if not any(
                positions <= other[5]
                or (
                    2 * len(positions & other[5]) > len(positions)
                    and other[1] > containment
                )
                for other in better_matches
            ):
                best_matches[doc_id, license_id] = containment, n_shingles, -neg_start
    return [(*key, *match) for key, match in best_matches.items()]


def test_standard_notices_match_only_their_own_license(corpus):
    cases = [(text, {license_id}) for license_id, text in NOTICES.items()]
    cases += [
        (text.split("\n\n")[0], {license_id})
        for license_id, text in NOTICES.items()
        if "GPL" in license_id
    ]
    cases += [
        (f"{NOTICES['GPL-3.0']}\n{NOTICES['LGPL-3.0']}", {"GPL-3.0", "LGPL-3.0"}),
        (
            f"{NOTICES['BSD-2-Clause']} {generate_text(1, 80)} {NOTICES['BSD-3-Clause']}",
            {"BSD-2-Clause", "BSD-3-Clause"},
        ),
        (
            "Licensed under CC BY-NC-SA 4.0. All rights reserved.",
            {"CC-BY-NC-SA-4.0", "LicenseRef-all-rights-reserved"},
        ),
        (
            f"Released under the {generate_text(2, 30)} under the MIT {generate_text(3, 30)} the MIT license",
            set(),
        ),
    ]
    rows = [
        (n, f"{generate_text(n, 7)}\n# " + text.replace("\n", "\n# "))
        for n, (text, _) in enumerate(cases)
    ]
    expected = [
        (n, license_id)
        for n, (_, license_ids) in enumerate(cases)
        for license_id in license_ids
    ]
    assert_rows_equal(scan_licenses(corpus(rows)).select("doc_id", "license"), expected)


def test_lsh_banding_matches_brute_force_without_python_udfs(corpus, monkeypatch):
    saved_dfs, original_save = [], licenses.save
    monkeypatch.setattr(
        licenses,
        "save",
        lambda df, label: saved_dfs.append(df) or original_save(df, label),
    )
    rows = [*ROWS, (300, f"{generate_text(1, 150_000)} Licensed under CC BY-NC 4.0")]
    result = scan_licenses(corpus(rows))
    assert_rows_equal(result, brute_force_license_matches(rows))
    for df in (*saved_dfs, result):
        assert not re.search(
            "Python|Arrow|Pandas|RDD",
            df._jdf.queryExecution().executedPlan().toString(),
        )


def test_matches_brute_force_when_templates_exceed_broadcast_limit(corpus):
    assert_rows_equal(
        scan_licenses(corpus(ROWS), broadcast_shingles=0),
        brute_force_license_matches(ROWS),
    )


@pytest.mark.parametrize("n_templates", [1, 3], ids=["sent with the tasks", "joined"])
def test_detects_full_license_texts_in_many_long_documents(corpus, n_templates):
    templates = [
        (f"long-{n}", generate_text(f"license{n}", 5000)) for n in range(n_templates)
    ]
    rows = [
        (n, f"{generate_text(n, 3 * n)} {templates[n % n_templates][1]}")
        for n in range(30)
    ]
    rows += [
        (n_edits, " ".join(apply_random_edits(words("license0", 5000), n_edits, 1)))
        for n_edits in (300, 900)
    ]
    rows += [
        (None, f"{generate_text(1, 30_000, 'south')} {templates[0][1]}"),
        (1000, templates[0][1][:20_000]),
    ]
    assert_rows_equal(
        scan_licenses(corpus(rows), corpus(templates, TEMPLATES_SCHEMA)),
        brute_force_license_matches(rows, templates),
    )


@pytest.mark.parametrize("piece_shingles", [1, 2, 3, 4])
def test_band_count_satisfies_miss_probability_bound(piece_shingles):
    settings = ScanSettings()
    collision_probability = (piece_shingles / settings.window) ** settings.band_rows
    assert (1 - collision_probability) ** settings.n_bands(
        piece_shingles
    ) <= settings.miss_probability


def test_handles_edge_case_templates_and_empty_inputs(corpus):
    documents = corpus([(1, "Free for all use.")])
    rows = [
        ("own", "free for all use"),
        ("own", "Free for all use!"),
        ("short", "free"),
        ("none", None),
    ]
    templates = corpus(rows, TEMPLATES_SCHEMA)
    assert_rows_equal(scan_licenses(documents, templates), [(1, "own", 1.0, 2, 0)])
    assert_rows_equal(scan_licenses(corpus([]), templates), [])
    assert_rows_equal(scan_licenses(documents, corpus([], TEMPLATES_SCHEMA)), [])
