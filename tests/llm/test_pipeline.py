import pytest

import corpus_pipeline
from tenantsync.llm.pieces import decode_pieces
from tenantsync.llm.queries import load_corpus_piece_model
from tenantsync.runtime import materialize
from tests.helpers import collect_multiset, create_df, values
from tests.llm.corpus import prose, substitute_words, with_clashing_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM, ARTICLE = prose(1, 20), prose(2, 100)
# The password is a dummy test value.
TEXTS = {
    1: None,
    2: "",
    3: "404 - 500",
    4: ARTICLE,
    5: ARTICLE,
    6: substitute_words(ARTICLE, 50),
    7: f"{prose(3, 40)} {substitute_words(ITEM, 9)}",
    8: "log in with password=madeUp12345 today",
    9: prose(4, 50_000),
    None: "a row without an id",
}
ROWS = [
    (doc_id, text, None if doc_id == 9 else "en", None, None)
    for doc_id, text in [*TEXTS.items(), (8, TEXTS[8])]
]


@pytest.fixture
def folder(spark, tmp_path):
    create_df(spark, "item_id long, text string", (1, ITEM), (2, None)).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs = input_docs = with_clashing_columns(create_df(spark, SCHEMA, *ROWS))
    expected_ids_by_stage = [
        [4, 5, 6, 7, 8, 8, 9, None],
        [4, 7, 8, 9, None],
        [4, 8, 9, None],
        [4, 8, 9, None],
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES[:-1], expected_ids_by_stage, strict=True
    ):
        docs = materialize(stage(spark, docs, folder), name)
        assert (docs.dtypes, values(docs, "doc_id")) == (
            input_docs.dtypes,
            expected_ids,
        )
    assert collect_multiset(docs.filter("doc_id = 8"), "text", "n_chars") == {
        ("log in with password=[REDACTED] today", 37): 1
    }


def test_output_decodes_to_cleaned_texts(spark, folder):
    with_clashing_columns(create_df(spark, SCHEMA, *ROWS)).write.parquet(
        f"{folder}/documents.parquet"
    )
    decoded = decode_pieces(
        corpus_pipeline.run(spark, folder), load_corpus_piece_model()
    )
    unchanged = {(doc_id, TEXTS[doc_id]) for doc_id in (4, 9, None)}
    assert set(collect_multiset(decoded, "doc_id", "text")) == {
        *unchanged,
        (8, "log in with password=[REDACTED] today"),
    }


def test_empty_corpus(spark, folder):
    create_df(spark, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
