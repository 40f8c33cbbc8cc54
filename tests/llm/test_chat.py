"""Test reply trees against a reference traversal, and the chat template's round trip. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict
from itertools import product

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from orderloom.llm.chat import (
    TURNS_PER_PART,
    ChatTemplate,
    format_conversations,
    format_reply_trees,
)
from orderloom.llm.definitions import TRANSCRIPT_DIGESTS_SQL
from orderloom.llm.queries import read_table, transcript_digests
from orderloom.llm.reply_trees import _build_ancestor_tables
from tests.llm.support import with_conflicting_columns
from tests.support import get_executed_plan, collect_sorted_rows

TEMPLATE = ChatTemplate()
MESSAGE_SCHEMA = "tree_id string, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_formatted_chats(formatted_df):
    text = col("formatted")
    loss_texts = TEMPLATE.under_mask(text, col("loss_spans"))
    return formatted_df.withColumns({"turns": TEMPLATE.parse(text), "loss": loss_texts})


def test_escaping_removes_control_tokens_and_is_reversible(spark):
    fragments = [
        "<",
        "[",
        "\\",
        "/s>",
        "s>",
        "INST]",
        "</s>",
        "[/INST]",
        "<|role|>",
        "<|text|>",
        "$1",
        "\n𠮷",
    ]
    texts = spark.createDataFrame(
        pa.table({"text": ["".join(parts) for parts in product(fragments, repeat=4)]})
    )
    escaped_col = TEMPLATE.escape(texts.text)
    for text, escaped, restored in texts.select(
        "text", escaped_col, TEMPLATE.unescape(escaped_col)
    ).collect():
        assert restored == text and not any(
            token in escaped for token in TEMPLATE.controls
        )
        assert escaped == text or any(
            token in text.replace("\\", "") for token in TEMPLATE.controls
        )


@pytest.mark.parametrize(
    "marks",
    [
        {"begin": "</s>"},
        {"turn_end": "<<END>>"},
        {"begin": "<"},
        {"reserved": ("a\\b",)},
    ],
)
def test_rejects_ambiguous_template(marks):
    with pytest.raises(ValueError):
        ChatTemplate(**marks)


def test_top_branches_match_reference_traversal(spark):
    rng = random.Random(0)

    def sample_parent_and_score(n):
        return rng.choice([None, -5, *list(range(max(0, n - 3), n)) * 5]), rng.choice(
            [None, 1.0, 2.0]
        )

    sizes = {"bushy": 60, "small": 7, "single": 1, None: 12}
    trees = {
        tree: {n: sample_parent_and_score(n) for n in range(size)}
        for tree, size in sizes.items()
    }
    rows = [
        (tree, n, parent, "user", str(n), score)
        for tree in trees
        for n, (parent, score) in trees[tree].items()
    ]
    cycle_edges = [
        ("bushy", 70, 71),
        ("bushy", 71, 70),
        ("bushy", 72, 71),
        ("circle", 1, 1),
    ]
    rows += rows[::5] + [(*edge, "user", "never", 99.0) for edge in cycle_edges]

    def get_path(tree, n):
        return [*get_path(tree, tree[n][0]), n] if n in tree else []

    expected = {}
    for tree_id, tree in trees.items():
        paths = [
            get_path(tree, leaf)
            for leaf in tree.keys() - {parent for parent, _ in tree.values()}
        ]
        paths.sort(
            key=lambda path: (
                -sum(tree[n][1] or 0 for n in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected |= {
            (tree_id, branch): path for branch, path in enumerate(paths[:3], 1)
        }
    messages = with_conflicting_columns(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    actual = parse_formatted_chats(format_reply_trees(messages, branches=3)).collect()
    assert {
        (row.tree_id, row.branch): [int(text) for _, text in row.turns]
        for row in actual
    } == expected
    assert all(
        row.n_turns == len(row.turns) and row.leaf_id == int(row.turns[-1].text)
        for row in actual
    )


def test_linear_conversations_round_trip(spark):
    long_chat = [
        (["user", "assistant"][n % 2], f"é {n}") for n in range(TURNS_PER_PART + 9)
    ]
    rows = [(1, turn, *message) for turn, message in enumerate(long_chat)][::-1]
    rows += [
        (2, None, "assistant", "last"),
        (2, 5, "user", "b"),
        (2, 5, "user", "a"),
        (2, 5, "user", "a"),
    ]
    rows += [
        (2, 0, None, None),
        (2, 1, "<|text|>", "x" * 10**6),
        (2, 2, "assistant", None),
    ]
    rows += [(None, 0, "user", "</s>[INST]"), (None, 1, "assistant", "𠮷</s>")]
    result = parse_formatted_chats(
        format_conversations(
            with_conflicting_columns(spark.createDataFrame(rows, TURN_SCHEMA))
        )
    )
    actual = {row.tree_id: row for row in result.collect()}

    assert actual[1].turns == long_chat and actual[1].loss == [
        text for _, text in long_chat[1::2]
    ]
    edge_case_turns = [
        ("", ""),
        ("<|text|>", "x" * 10**6),
        ("assistant", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
    ]
    assert actual[2].turns == [*edge_case_turns, ("assistant", "last")] and actual[
        2
    ].loss == ["", "last"]
    assert (
        actual[None].formatted
        == r"<s><|role|>user<|text|><\/s>[\INST]</s><|role|>assistant<|text|>𠮷<\/s></s>"
    )
    assert actual[None].loss_spans == [(64, 9)] and "Python" not in get_executed_plan(
        result
    )


def test_digests_match_python_reference_and_sql_definition(spark, sample_data):
    injection_rows = [
        (-7, turn, role, "</s>[INST] ok [/INST]")
        for turn, role in enumerate(["user", "assistant"])
    ]
    turns = read_table(spark, str(sample_data / "sf0.01"), "conversations").union(
        spark.createDataFrame(injection_rows, TURN_SCHEMA)
    )
    actual = collect_sorted_rows(transcript_digests(turns))
    transcripts = defaultdict(str)
    loss_texts = defaultdict(str)
    for conv_id, _, role, text in collect_sorted_rows(turns):
        transcripts[conv_id] += f"{role}\n{text}\n"
        loss_texts[conv_id] += text * (role == "assistant")

    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = {
        n: (hash_text(transcripts[n]), len(loss_texts[n]), hash_text(loss_texts[n]))
        for n in transcripts
    }
    assert {row[0]: row[2:5] for row in actual} == expected
    with duckdb.connect() as conn:
        assert actual == sorted(
            conn.register("conversations", turns.toArrow())
            .sql(TRANSCRIPT_DIGESTS_SQL)
            .fetchall()
        )


def test_shallow_trees_are_pruned_from_later_ancestor_joins(spark, tmp_path):
    depths = {"deep": 8, "pair": 2, "single": 1}
    rows = [
        (tree, n, n - 1 if n else None, "user", "", 0.0)
        for tree in depths
        for n in range(depths[tree])
    ]
    ancestor_tables = _build_ancestor_tables(
        spark.createDataFrame(rows, MESSAGE_SCHEMA), str(tmp_path)
    )
    tree_ids = [
        {row.node.tree_id for row in table.collect()} for table in ancestor_tables
    ]
    assert tree_ids == [
        {"deep", "pair", "single"},
        {"deep", "pair"},
        {"deep"},
        {"deep"},
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            format_conversations(spark.createDataFrame([], TURN_SCHEMA))
        )
        == []
    )
