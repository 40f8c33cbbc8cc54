"""End-to-end tests for the corpus pipeline, from documents to packed sequences."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from orderloom.llm.queries import get_tokenizer_path
from orderloom.sources.storage import store
from tests.llm.support import document, documents, prose, with_conflicting_columns

# Synthetic email address.
EMAIL_ADDRESS = "kati.mo@mail.example.com"
CLEAN_DOCUMENTS = [
    document(
        n, prose(300, n, "aa" if n % 2 else "cc"), "aa" if n % 2 else "cc", "abc"[n % 3]
    )
    for n in range(60)
]
EDGE_CASE_DOCUMENTS = [
    document(100, None, None, None),
    document(101, "", None, None),
    document(102, CLEAN_DOCUMENTS[1]["text"] + " Ka.", None, "a"),
    document(103, f"{prose(40, 'mail')} {EMAIL_ADDRESS}", None, None),
    document(104, prose(30_000, "long"), source="c"),
    CLEAN_DOCUMENTS[2],
]


def test_each_stage_transforms_rows_and_preserves_schema(spark, tmp_path):
    docs_df = with_conflicting_columns(
        documents(spark, CLEAN_DOCUMENTS + EDGE_CASE_DOCUMENTS)
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = store(stage(spark, docs_df, str(tmp_path)), str(tmp_path))
        assert docs_df.dtypes == input_df.dtypes
        stage_outputs.append(docs_df.collect())
    identified, deduplicated, pseudonymised, mixed = stage_outputs

    assert sorted(row.doc_id for row in identified) == sorted(
        [*range(60), 2, 102, 103, 104]
    )
    assert sorted(row.doc_id for row in deduplicated) == [*range(60), 103, 104]
    (changed,) = set(pseudonymised) - set(deduplicated)
    assert (
        len(pseudonymised) == 62
        and EMAIL_ADDRESS not in changed.text
        and (changed.lang, changed.entities) == ("aa", "mine")
    )
    assert set(mixed) <= set(pseudonymised) and max(Counter(mixed).values()) == 2

    ids = defaultdict(list)
    for piece in (
        corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
        .orderBy("start")
        .collect()
    ):
        ids[piece.doc_id, piece["copy"]] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path().removeprefix("file://"))
    assert Counter(
        tokenizer.decode(doc_tokens[:-1]) for doc_tokens in ids.values()
    ) == Counter(row.text for row in mixed)


def test_downstream_stages_handle_edge_case_rows(spark, tmp_path):
    rows = [
        document(1, None, None, None),
        document(2, "", None, None),
        document(None, EMAIL_ADDRESS),
        CLEAN_DOCUMENTS[4],
        CLEAN_DOCUMENTS[4],
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    deduplicated, pseudonymised, mixed, pieces = (
        stage(spark, input_df, str(tmp_path)).collect()
        for _, stage in corpus_pipeline.STAGES[1:]
    )
    assert Counter(row.doc_id for row in deduplicated) == {1: 1, None: 1, 4: 1}
    assert [
        row.doc_id for row in Counter(pseudonymised) - Counter(input_df.collect())
    ] == [None] and len(pseudonymised) == 5
    assert set(mixed) <= set(input_df.collect()) and {row.doc_id for row in mixed} == {
        None,
        4,
    }
    assert {
        row.doc_id: row.ids for row in pieces if row.doc_id in (1, 2)
    } == dict.fromkeys((1, 2), bytes(4))


@pytest.mark.parametrize("rows", [[], CLEAN_DOCUMENTS[:6]], ids=["empty", "small"])
def test_run_writes_packed_output_without_extra_files_in_data_dir(
    spark, tmp_path, rows
):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "packed"))
    assert {row.doc_id for row in pieces.collect()} >= {
        row["doc_id"] for row in rows if row["source"] == "a"
    }
    assert pieces.isEmpty() == (not rows)
    assert {path.name for path in tmp_path.iterdir()} == {"documents.parquet", "packed"}
