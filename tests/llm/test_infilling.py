"""Test fill-in-the-middle examples against Python string slicing, and check that they round-trip."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderloom.llm.infilling import SentinelTokens, MultibyteIndex, fill_in_middle
from tests.llm.support import document, documents, prose, with_conflicting_columns
from tests.support import get_executed_plan, collect_sorted_rows

UNIT_PATTERNS = {"word": "[A-Za-z]+|[^A-Za-z]", "character": "(?s)."}
RESULT_COLUMNS = ("n", "form", "prefix_chars", "middle_chars", "output")


def reference_infilling_example(
    doc_id: int | None, text: str | None, unit: str
) -> tuple:
    units = re.findall(UNIT_PATTERNS[unit], text := text or "")
    digest = hashlib.sha256(
        f"1:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    *split_hashes, infill_hash, spm_hash = (
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or infill_hash % 100 >= 90:
        return len(units), "plain", None, None, text
    low, high = sorted(split_hash % (len(units) + 1) for split_hash in split_hashes)
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    form, context = (
        ("spm", f"<S>{suffix}<P>{prefix}")
        if spm_hash % 100 < 20
        else ("psm", f"<P>{prefix}<S>{suffix}")
    )
    return len(units), form, len(prefix), len(middle), f"{context}<M>{middle}"


@given(st.text())
def test_index_converts_all_offsets_and_stores_only_multibyte_characters(text):
    index = MultibyteIndex.of(np.frombuffer(text.encode(), np.uint8))
    char_offsets = np.arange(len(text) + 1)
    byte_offsets = np.array([len(text[:offset].encode()) for offset in char_offsets])
    assert (index.to_bytes(char_offsets) == byte_offsets).all() and (
        index.to_chars(byte_offsets) == char_offsets
    ).all()
    assert len(index.byte_starts) == sum(not character.isascii() for character in text)


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_examples_match_reference_and_round_trip(spark, unit):
    rng = random.Random(0)
    fragments = [*"AZaz@[`{ \n\x00é字𠮷́", "word", "<", "<P", "S>", "M>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    texts += [None, "", "a<M>b", prose(200_000, lang="cc"), "x" * 2_000_000]
    rows = [
        *map(document, range(-5, len(texts)), texts),
        *[document(None, "no id at all", None, None)] * 2,
    ]
    examples = fill_in_middle(
        with_conflicting_columns(documents(spark, rows)).withColumnRenamed("key", "n"),
        unit=unit,
    )
    examples = examples.withColumn(
        "restored", SentinelTokens().restore(examples.output, examples.form)
    )
    actual = examples.collect()
    assert [tuple(row[name] for name in RESULT_COLUMNS) for row in actual] == [
        reference_infilling_example(row["doc_id"], row["text"], unit) for row in rows
    ]
    assert all(row.restored == (row.text or "") and row.row == "mine" for row in actual)
    assert {row.form for row in actual} == {"plain", "psm", "spm"} and any(
        row.middle_chars == 0 for row in actual
    )
    assert "Exchange" not in get_executed_plan(examples)


def test_handles_custom_sentinels_and_invalid_utf8(spark):
    sentinels = SentinelTokens("⟦pre⟧", "⟦mid⟧", "⟦suf⟧")
    # The text is deliberately invalid UTF-8: it ends with the lead byte of a multibyte character.
    df = spark.range(40).selectExpr("id AS doc_id", "string(X'3C503E2061F0') AS text")
    examples = fill_in_middle(df, infill_pct=100, spm_pct=100, markers=sentinels)
    assert set(
        collect_sorted_rows(
            examples.select("form", sentinels.restore(examples.output, examples.form))
        )
    ) == {("spm", "<P> a�")}


@pytest.mark.parametrize(
    "marks", [{"prefix": ""}, {"prefix": "<M>"}, {"prefix": "|P|"}, {"prefix": "[P]<"}]
)
def test_rejects_sentinels_ambiguous_at_split_points(marks):
    with pytest.raises(ValueError):
        SentinelTokens(**marks)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(fill_in_middle(documents(spark, []))) == []
