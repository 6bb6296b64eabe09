"""Test the corpus pipeline end to end on synthetic documents and empty input."""

import numpy as np

import corpus_pipeline
from shelfcast.llm.corpus import stored
from tests.llm.samples import make_documents, generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_removes_only_targeted_content(spark, library_ids):
    original = generate_text(1, 400)
    passage = generate_text(2, 60, "bb")
    unique_text = generate_text(3, 200, "bb")
    clean_texts = {
        1: original,
        4: f"{generate_text(4, 200, 'bb')}+{passage}",
        6: generate_text(6, 20_000, "cc"),
    }
    texts = clean_texts | {
        2: original,
        3: f"{original} ka",
        5: f"{unique_text}={passage}",
    }
    languages = {4: "bb", 5: None, 6: "cc"}
    rows = [
        (i, text, languages.get(i, "aa"), None, len(text)) for i, text in texts.items()
    ]
    rows += [rows[0], (None, generate_text(7, 50), "aa", "s", None)]
    rows += [
        (7, None, None, None, None),
        (8, "", "aa", "s", 0),
        (9, "1 + 2", "aa", "s", 5),
    ]
    docs_df, ids_by_stage = make_documents(spark, rows, SCHEMA), []
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, ""), name)
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append(sorted(row.doc_id or 0 for row in docs_df.collect()))
    assert ids_by_stage == [[0, 1, 1, 2, 3, 4, 5, 6], [1, 4, 5, 6], [1, 4, 5, 6]]
    expected = clean_texts | {5: f"{unique_text}="}
    actual = {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()}
    assert actual == {i: (text, len(text)) for i, text in expected.items()}

    packed = dict.fromkeys(expected, b"")
    for piece in (
        corpus_pipeline.pack_sequences(spark, docs_df, "").orderBy("start").collect()
    ):
        packed[piece.doc_id] += piece.ids
    for doc_id, text in expected.items():
        assert np.frombuffer(packed[doc_id], "<u4").tolist() == [*library_ids(text), 1]


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_documents(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
