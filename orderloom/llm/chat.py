"""Format conversations as training text with a loss mask, and parse that text back into turns."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from orderloom.llm.reply_trees import (
    NODE,
    TURN_KEY,
    VERSION_ORDER,
    select_best_paths,
    turns_to_reply_trees,
)
from orderloom.operators.joins import hint_shuffle_join
from orderloom.operators.ranking import first_within

# Long conversations are assembled in parallel in chunks of this many turns. Only the finished chunks are merged.
TURNS_PER_PART = 256

_BRANCH_COLUMNS = ["tree_id", "branch", "leaf_id", "score"]


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format: `begin`, followed for each turn by `role_mark`, the role, `text_mark`, the text and `turn_end`.

    These markers and the `reserved` tokens are escaped in roles and texts by inserting a backslash after their first
    character. If backslashes are already present there, one more is added, so escaping is reversible. All other text
    is left unchanged.
    """

    begin: str = "<s>"
    role_mark: str = "<|role|>"
    text_mark: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        markers = {self.begin, self.role_mark, self.text_mark, self.turn_end}
        tokens = self.controls
        first_chars = {token[:1] for token in tokens}
        suffix_chars = "".join(token[1:] for token in tokens)
        if len(markers) < 4 or any(
            a != b and a.startswith(b) for a in markers for b in markers
        ):
            raise ValueError("no marker may begin with another")
        if (
            min(map(len, tokens)) < 2
            or first_chars & set(suffix_chars)
            or "\\" in "".join(tokens)
        ):
            raise ValueError(
                "a control string is an opening character, then others that open none, and no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control tokens, which only the template may emit."""
        return self.begin, self.role_mark, self.text_mark, self.turn_end, *self.reserved

    def _pattern(self, escape_pattern: str) -> str:
        token_pattern = "|".join(
            rf"{re.escape(token[0])}\\*+{re.escape(token[1:])}"
            for token in self.controls
        )
        return f"(?s)(?={token_pattern})(.){escape_pattern}"

    def escape(self, text: Column) -> Column:
        """Escape all control tokens in `text`."""
        return regexp_replace(text, self._pattern(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Undo `escape`."""
        return regexp_replace(text, self._pattern(r"\\"), "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (role, text) turns."""
        role_mark, text_mark, turn_end = map(
            re.escape, (self.role_mark, self.text_mark, self.turn_end)
        )
        turn_pattern = lit(f"(?s){role_mark}(.*?){text_mark}(.*?){turn_end}")
        return zip_with(
            regexp_extract_all(formatted, turn_pattern, 1),
            regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def under_mask(self, formatted: Column, spans: Column) -> Column:
        """Return the unescaped text of each span in the loss mask."""

        def extract_spans(data: Column) -> Column:
            segments = transform(
                spans,
                lambda span: substring(data, span.start + 1, span.length).cast(
                    "string"
                ),
            )
            return transform(segments, lambda segment: self.unescape(segment))

        # The outer transform evaluates the binary cast once instead of once per span.
        return transform(array(formatted.cast("binary")), extract_spans)[0]


def _concat_pieces(segments_df: DataFrame, keys: list[str]) -> DataFrame:
    """Concatenate each group's `formatted` segments in `position` order and offset their `loss_spans` to match.

    The window is not partitioned by score, because a double-typed key would add a shuffle for the aggregation.
    """
    partition_keys = [key for key in keys if key != "score"]
    offset_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    shifted_df = segments_df.withColumn(
        "shift", zeroifnull(F.sum(octet_length("formatted")).over(offset_window))
    ).withColumn(
        "loss_spans",
        expr(
            "transform(loss_spans, span -> struct(int(span.start + shift) AS start, span.length))"
        ),
    )
    aggregated_df = shifted_df.groupBy(*keys).agg(
        F.sum("n_turns").alias("n_turns"),
        sort_array(collect_list(struct("position", "formatted", "loss_spans"))).alias(
            "pieces"
        ),
    )
    return aggregated_df.selectExpr(
        *keys,
        "n_turns",
        "array_join(pieces.formatted, '') AS formatted",
        "flatten(pieces.loss_spans) AS loss_spans",
    )


def _format_paths(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return one formatted row per path. `turns_df` is the output of `select_best_paths` with role and text added."""
    role, text = (template.escape(coalesce(name, lit(""))) for name in ("role", "text"))
    prefix = when(col("position") == 0, template.begin + template.role_mark).otherwise(
        template.role_mark
    )
    turns_df = turns_df.withColumns(
        {
            "tree_id": col("node.tree_id"),
            "head": concat(prefix, role, lit(template.text_mark)),
            "body": text,
            "trained": col("role").isin(*template.trained_roles),
        }
    )
    segments_df = turns_df.withColumn(
        "formatted", concat("head", "body", lit(template.turn_end))
    ).selectExpr(
        *_BRANCH_COLUMNS,
        "turns",
        f"position DIV {TURNS_PER_PART} AS part",
        "position",
        "1L AS n_turns",
        "formatted",
        "if(trained, array(struct(octet_length(head) AS start, octet_length(body) AS length)), array()) AS loss_spans",
    )
    short_paths_df, long_paths_df = (
        segments_df.filter(f"turns {op} {TURNS_PER_PART}") for op in ("<=", ">")
    )
    chunks_df = _concat_pieces(
        long_paths_df, [*_BRANCH_COLUMNS, "part"]
    ).withColumnRenamed("part", "position")
    return _concat_pieces(short_paths_df, _BRANCH_COLUMNS).union(
        _concat_pieces(chunks_df, _BRANCH_COLUMNS)
    )


def format_reply_trees(
    messages_df: DataFrame, template: ChatTemplate = ChatTemplate(), branches: int = 1
) -> DataFrame:
    """Format the top `branches` root-to-leaf paths of each tree, as ranked by `select_best_paths`, one per row.

    `messages_df` has tree_id, message_id, parent_id, role, text and score; other columns are ignored. The result has
    tree_id, branch (one-based), leaf_id, score, n_turns, the `formatted` text, and `loss_spans`: the zero-based
    (start, length) in UTF-8 bytes of each text whose role is in `trained_roles`.

    Null roles and texts become empty strings, and text is never truncated. Null is a valid tree_id. Rows are
    deduplicated on (tree_id, message_id), keeping the first by parent_id, score, role and text. Empty input
    produces an empty result.
    """
    order_by = [*VERSION_ORDER, "role", "text"]
    contents_df = first_within(
        messages_df.selectExpr(NODE, *order_by), ["node"], order_by
    ).select("node", "role", "text")
    return _format_paths(
        select_best_paths(messages_df, branches).join(
            hint_shuffle_join(contents_df), "node"
        ),
        template,
    )


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Like `format_reply_trees`, for flat conversations (conv_id, turn, role, text) linked by `turns_to_reply_trees`.

    Text is joined only after path selection, so it is shuffled twice, or three times for long conversations.
    """
    trees_df = turns_to_reply_trees(turns_df)
    paths_df = select_best_paths(trees_df).join(
        hint_shuffle_join(trees_df.selectExpr(NODE, "content")), "node"
    )
    contents_df = first_within(
        turns_df.selectExpr(TURN_KEY, "role", "text"), ["content"], ["role"]
    )
    return _format_paths(
        paths_df.join(hint_shuffle_join(contents_df), "content"), template
    )
