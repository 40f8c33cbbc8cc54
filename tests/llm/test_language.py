"""Test language identification against a naive substring search and on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, lit

from orderloom.llm import queries
from orderloom.llm.batches import to_byte_buffer
from orderloom.llm.language import (
    STRETCH,
    CrossParser,
    count_phrases,
    identify_languages,
    filter_by_language_fit,
    train_language_model,
    normalise_texts,
    sample_texts,
)
from tests.llm.support import (
    SYLLABLES,
    document,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows


def reference_phrase_count(text: bytes, sample: bytes) -> int:
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        count, start = count + 1, end
    return count


@settings(deadline=None, max_examples=50)
@given(
    st.text("abé", min_size=1, max_size=60),
    st.lists(st.text("abcé", max_size=40), max_size=4),
)
def test_automaton_finds_longest_phrases(sample, texts):
    sample, texts = sample.encode(), [
        text.encode() for text in (*texts, "abé" * STRETCH)
    ]
    counts = count_phrases([CrossParser.of(sample)], *to_byte_buffer(pa.array(texts)))
    assert counts[:, 0].tolist() == [
        reference_phrase_count(text, sample) for text in texts
    ]


def test_phrase_counts_match_reference_for_long_texts_and_large_alphabets():
    sample = " ".join(prose(700, 0, lang) for lang in SYLLABLES).encode()
    texts = [
        sample,
        sample[5:] * 2,
        b"ka" * 3000,
        *(prose(3000, 1, lang).encode() for lang in SYLLABLES),
    ]
    counts = count_phrases([CrossParser.of(sample)], *to_byte_buffer(pa.array(texts)))
    assert (
        counts[:, 0].tolist()
        == [reference_phrase_count(text, sample) for text in texts]
        and len(set(sample)) > 32
    )


def test_samples_contain_whole_texts_and_predictions_match_reference(spark):
    rows = [
        document(n, prose(20 + n, n, lang), lang)
        for n in range(40)
        for lang in ("aa", "bb")
    ]
    rows += [
        document(99, prose(9000), "aa"),
        document(100, prose(900, lang="cc"), "cc"),
    ]
    samples = sample_texts(documents(spark, rows), sample_bytes=4000)
    assert {text.decode() for lang_texts in samples.values() for text in lang_texts} < {
        row["text"] for row in rows
    }
    assert 4000 <= sum(map(len, samples["aa"])) < 4500 and len(samples["cc"]) == 1

    def normalise(*texts: bytes) -> bytes:
        return normalise_texts(pa.array(texts))[0].tobytes()

    def predict_reference(text: str) -> str:
        normalised_samples = {
            lang: normalise(*lang_texts) for lang, lang_texts in samples.items()
        }
        phrase_counts = {
            lang: reference_phrase_count(normalise(text.encode()), sample)
            for lang, sample in normalised_samples.items()
        }
        return min(
            normalised_samples,
            key=lambda lang: phrase_counts[lang]
            * np.log2(len(normalised_samples[lang])),
        )

    mixed_texts = [
        f"{prose(n * 7 % 300, n, 'aa')} {prose(n * 11 % 300 + 1, n, 'bb')}"
        for n in range(60)
    ]
    model = train_language_model(documents(spark, rows), sample_bytes=4000)
    actual = identify_languages(
        documents(spark, list(map(document, range(60), mixed_texts))), model
    ).collect()
    assert [row.lang_pred for row in actual] == list(
        map(predict_reference, mixed_texts)
    )


def test_normalisation_lowercases_and_strips_digits_and_punctuation():
    data, offsets = normalise_texts(pa.array(["ÉTÉ!! 42,\nOui".encode(), b"", b"\xff"]))
    assert [text.tobytes().decode() for text in np.split(data, offsets[1:-1])] == [
        " été oui ",
        " ",
        " � ",
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        document(n, prose(80, n, lang), lang)
        for n in range(20)
        for lang in SYLLABLES
        if lang != "bb" or n < 3
    ]
    rows += [document(0, prose(30, "copied", "aa"))] * 400
    rows += [
        document(1, prose(50, 1, "bb"), None),
        document(2, None, "xx"),
        document(3, "1 2 3", "yy"),
    ]
    return train_language_model(with_conflicting_columns(documents(spark, rows)))


def test_trains_only_on_labelled_texts_with_letters(model):
    assert list(model.parsers) == ["aa", "bb", "cc"]


def test_classifies_unseen_and_edge_case_texts(spark, model):
    mostly_cc_text = prose(2000, lang="aa") + prose(150_000, lang="cc")
    expected = {prose(12, "unseen", lang): lang for lang in SYLLABLES} | {
        prose(9, 99, "bb").upper(): "bb"
    }
    expected |= {mostly_cc_text: "cc", None: "und", "": "und", " 12 ?! ": "und"}
    rows = [document(None, text, "aa") for text in expected] * 2
    result = identify_languages(with_conflicting_columns(documents(spark, rows)), model)
    actual = result.collect()
    assert [(row.text, row.lang_pred) for row in actual] == list(expected.items()) * 2
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in actual
    )
    assert actual[0].row == actual[0][
        "a.b"
    ] == "mine" and "Exchange" not in get_executed_plan(result)


def test_breaks_ties_alphabetically(spark):
    tied_model = train_language_model(
        documents(spark, [document(1, prose(99), "zz"), document(2, prose(99), "yy")])
    )
    (row,) = identify_languages(
        documents(spark, [document(3, prose(20, 1))]), tied_model
    ).collect()
    assert row.lang_pred == "yy" and row.score <= 0.5


def test_filter_keeps_text_tied_between_known_languages(spark):
    tied_model = train_language_model(
        documents(spark, [document(1, prose(99), lang) for lang in "abcde"])
    )
    assert (
        filter_by_language_fit(
            documents(spark, [document(3, prose(20, 1))]), tied_model
        ).count()
        == 1
    )


def test_filter_drops_unknown_scripts_and_fills_missing_labels(spark, model):
    rows = [
        document(1, prose(30, 7, "cc"), None),
        document(2, "這是一段沒有學過的文字"),
        document(3, None),
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    filtered_df = filter_by_language_fit(input_df, model)
    assert filtered_df.columns == input_df.columns and collect_sorted_rows(
        filtered_df, "doc_id", "lang", "score"
    ) == [(1, "cc", "mine")]


def test_handles_empty_training_data_and_empty_input(spark, model):
    empty_model = train_language_model(documents(spark, []))
    df = documents(spark, [document(1, "Some words", None), document(2, "...")])
    assert (
        collect_sorted_rows(identify_languages(df, empty_model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert collect_sorted_rows(
        filter_by_language_fit(df, empty_model), "doc_id", "lang"
    ) == [(1, None)]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(
            documents(spark, [document(1, "text", lang) for lang in "abc"]),
            max_languages=2,
        )


def test_held_out_accuracy_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    predictions = (
        queries.language_id(spark, data_dir)
        .join(queries.read_table(spark, data_dir, "documents"), "doc_id")
        .toPandas()
    )
    assert (
        len(predictions) == 1000
        and (predictions.lang == predictions.lang_pred)[predictions.held_out].mean()
        > 0.98
    )


def test_shared_boilerplate_does_not_reduce_accuracy_or_drop_documents(
    spark, sample_data
):
    # A synthetic navigation menu and cookie notice.
    header = (
        "Home | News | About us | Contact | Sign in. We use cookies to improve your visit and count readers. "
        * 2
    )
    texts = queries.read_table(spark, str(sample_data / "sf0.1"), "documents")
    texts = texts.withColumn("text", concat(lit(header), "text"))
    model = train_language_model(texts.where("doc_id % 4 > 0"))
    held_out = identify_languages(texts.where("doc_id % 4 = 0"), model)
    assert held_out.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
    assert filter_by_language_fit(texts, model).count() == texts.count()
