"""Test the corpus pipeline on a synthetic corpus that exercises every filtering stage."""

from dataclasses import replace

import pytest

import corpus_pipeline
from oresift.llm.corpus import SCHEMAS, read_corpus_table
from oresift.llm.language_id import fit_language_model
from oresift.runtime import materialize
from tests.comparison import assert_rows_equal
from tests.llm.made_up import SYLLABLES, generate_text

ITEM = generate_text("item", 25)
NOTICE = generate_text("notice", 6)
CLEAN_DOCUMENTS = {
    n: (generate_text(n, 80, lang), lang) for n, lang in enumerate([*SYLLABLES] * 9)
} | {
    27: (generate_text(27, 30, "south"), None),
    None: (generate_text(28, 20_000), "north"),
}
DROPPED_BY_STAGE = {
    "language_id": {
        30: None,
        31: "",
        32: "123",
        33: " ".join(generate_text(33, 20, lang) for lang in SYLLABLES),
    },
    "line_dedup": {40: NOTICE},
    "jaccard_join": {50: CLEAN_DOCUMENTS[0][0], 51: f"{CLEAN_DOCUMENTS[3][0]} ending"},
    "decontamination": {60: f"{generate_text(60, 50)} {ITEM}"},
}


def make_rows():
    clean_rows = [
        (n, f"{text}\n{NOTICE}" if lang == "north" else text, lang)
        for n, (text, lang) in CLEAN_DOCUMENTS.items()
    ]
    dirty_rows = [
        (doc_id, text, None)
        for texts in DROPPED_BY_STAGE.values()
        for doc_id, text in texts.items()
    ]
    return [(*row, None, None) for row in [*clean_rows, clean_rows[1], *dirty_rows]]


@pytest.fixture(scope="module")
def data_dir(corpus, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    corpus(make_rows(), SCHEMAS["documents"]).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    corpus([(1, ITEM)], SCHEMAS["benchmark"]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_expected_documents_from_previous_output(
    spark, data_dir, monkeypatch
):
    stage_inputs = []

    def spy_on_stage(stage):
        def wrapper(session, documents_df, input_dir):
            assert (
                documents_df.schema
                == read_corpus_table(spark, data_dir, "documents").schema
            )
            stage_inputs.append(documents_df.collect())
            return stage(
                session,
                documents_df.selectExpr(
                    "*", "1 AS score", "1 AS carried", "1 AS row", "1 AS length"
                ),
                input_dir,
            )

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    pieces = corpus_pipeline.run(spark, data_dir).collect()
    ids_by_stage = [{row.doc_id for row in rows} for rows in stage_inputs]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [set(texts) for texts in DROPPED_BY_STAGE.values()]
    expected = {
        (doc_id, text, lang or "south", None, len(text))
        for doc_id, (text, lang) in CLEAN_DOCUMENTS.items()
    }
    assert (
        len(stage_inputs[-1]) == len(CLEAN_DOCUMENTS)
        and set(map(tuple, stage_inputs[-1])) == expected
    )
    assert {piece.doc_id for piece in pieces} == set(CLEAN_DOCUMENTS) and all(
        p.offset + p.length <= 2048 for p in pieces
    )


def test_dedup_keeps_one_intact_copy_and_removes_boilerplate(spark, corpus, data_dir):
    def make_multiline_text(seed):
        return "\n".join(generate_text(f"{seed}.{line_no}", 30) for line_no in range(4))

    texts = {n: make_multiline_text(n) for n in range(10)}
    for first_id, n_copies, is_exact in (
        (1000, 10, True),
        (2000, 1000, True),
        (3000, 10, False),
        (4000, 1000, False),
    ):
        texts |= {
            first_id
            + n: make_multiline_text(first_id)
            + ("" if is_exact else f" version {n}")
            for n in range(n_copies)
        }
    documents_df = corpus(
        [(n, f"{text}\n{NOTICE}", None, None, None) for n, text in texts.items()],
        SCHEMAS["documents"],
    )
    cleaned_df = materialize(
        corpus_pipeline.remove_boilerplate_lines(spark, documents_df, data_dir),
        "cleaned",
    )
    deduplicated_df = corpus_pipeline.remove_near_duplicates(
        spark, cleaned_df, data_dir
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(n, text) for n, text in texts.items() if n < 10 or n % 1000 == 0],
    )


def test_language_filter_keeps_document_tied_between_two_languages(
    spark, corpus, data_dir, monkeypatch
):
    rows = [
        (n, generate_text(n, 9, lang or "east"), lang, None, None)
        for n, lang in enumerate(["south", "north", None])
    ]
    documents_df = corpus(rows, SCHEMAS["documents"])
    model = fit_language_model(documents_df, steps_per_language=1)
    uniform_model = replace(
        model, weights=0 * model.weights, transitions=0 * model.transitions
    )
    monkeypatch.setattr(corpus_pipeline, "fit_language_model", lambda _: uniform_model)
    filtered_df = corpus_pipeline.keep_identified_languages(
        spark, documents_df, data_dir
    )
    assert_rows_equal(
        filtered_df.select("doc_id", "lang"), [(0, "south"), (1, "north"), (2, "north")]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, corpus, data_dir, name, stage):
    assert stage(spark, corpus([], SCHEMAS["documents"]), data_dir).count() == 0, name


def test_language_filter_without_labels_keeps_texts_containing_letters(
    spark, corpus, data_dir
):
    documents_df = corpus(
        [(1, "word", None, None, 4), (2, "42", None, None, 2)], SCHEMAS["documents"]
    )
    filtered_df = corpus_pipeline.keep_identified_languages(
        spark, documents_df, data_dir
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]
