"""Extract the main text of web pages using a graphical model over each page's tree.

Each node is a frame (a wrapper around the article), content, or clutter (boilerplate). Parent-child potentials let a
short line count as content inside the article and as clutter outside it, and propagate a comment section's clutter
label to all its text. A block is kept if its marginal probability of being content exceeds a threshold.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderloom.llm.batches import to_list_array, map_text_batches, iter_slices
from orderloom.llm.dom import parse_page
from orderloom.llm.frames import wrap_row, hash_sample, unwrap_row
from orderloom.llm.page_features import NodeBatch
from orderloom.llm.page_layouts import invented_page
from orderloom.llm.tree_model import TreeModel, Forest, fit_tree_model

FRAME, CONTENT, CLUTTER = STATES = range(3)

# Bytes of HTML whose parsed trees a task holds in memory at once.
SLICE_BYTES = 2**20

_LABELLED_SCHEMA = "html string, main_text string"
_EXAMPLE_SCHEMA = "parents array<long>, states array<long>, features array<float>, evidence array<float>"


def _parse_nodes(pages: pa.Array) -> NodeBatch:
    return NodeBatch(
        [parse_page(html.decode(errors="replace")) for html in pages.to_pylist()]
    )


def _concat_blocks(nodes: NodeBatch, selected: np.ndarray) -> pa.Array:
    """Concatenate the `selected` blocks of each page, one block per line."""
    selected = np.flatnonzero(selected & nodes.is_leaf)
    lines = [nodes.texts[node] for node in selected.tolist()]
    bounds = np.searchsorted(selected, nodes.offsets).tolist()
    return pa.array(
        ["\n".join(lines[start:end]) for start, end in zip(bounds, bounds[1:])],
        pa.string(),
    )


def generate_synthetic_pages(spark: SparkSession, num_pages: int = 1500) -> DataFrame:
    """Generate labelled pages (html, main_text) in common layouts for training an initial model."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html, main_text = zip(*map(invented_page, batch["id"].to_pylist()))
            yield pa.record_batch({"html": html, "main_text": main_text})

    return spark.range(num_pages).mapInArrow(generate_batches, _LABELLED_SCHEMA)


def pseudo_label_pages(pages_df: DataFrame, sample_pages: int = 300) -> DataFrame:
    """Sample `pages_df` and return (html, main_text) for pages whose markup identifies the article unambiguously.

    These pages have one `article` element containing the headline, and only explicitly marked boilerplate outside it.
    """

    def extract_article_text(html: pa.Array) -> pa.Array:
        nodes = _parse_nodes(html)
        in_article = nodes.within(
            nodes.has("article") & nodes.holding(nodes.is_headline)
        )
        is_candidate = nodes.is_leaf & ~nodes.within(nodes.is_furniture)
        return _concat_blocks(
            nodes,
            is_candidate & ~nodes.holding(is_candidate & ~in_article)[nodes.roots],
        )

    sample_df = hash_sample(pages_df.select("html"), "html", sample_pages)
    return sample_df.withColumn(
        "main_text", map_text_batches(extract_article_text, "string", "html")
    ).filter("main_text <> ''")


def _label_nodes(nodes: NodeBatch, main_texts: list[str]) -> np.ndarray:
    """Return the state label of every node, given each page's main text with one block per line.

    If a line matches several blocks, such as a headline repeated in a menu, those nearest the rest of the text are
    chosen. Nodes from the matched blocks up to their lowest common ancestor are content, and nodes above it are frames.
    """
    is_matched = np.zeros(len(nodes.texts), bool)
    for start, end, main_text in zip(nodes.offsets, nodes.offsets[1:], main_texts):
        nodes_by_text = defaultdict(list)
        for node in range(start, end):
            nodes_by_text[nodes.texts[node]].append(node)
        lines = [
            " ".join(line.split()) for line in main_text.split("\n") if line.strip()
        ]
        median_idx = np.median(
            [nodes_by_text[line][0] for line in lines if len(nodes_by_text[line]) == 1]
            or [end]
        )
        for candidates in nodes_by_text.values():
            candidates.sort(key=lambda node: -abs(node - median_idx))
        is_matched[
            [nodes_by_text[line].pop() for line in lines if nodes_by_text[line]]
        ] = True
    match_counts = nodes.trees.upward(1 * is_matched)
    is_frame = (
        nodes.trees.over_children(match_counts, np.maximum) == match_counts[nodes.roots]
    )
    return np.where(match_counts == 0, CLUTTER, np.where(is_frame, FRAME, CONTENT))


def _build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build one row of node arrays per labelled page. Parents are stored as offsets from the child's index."""
    for batch in (
        input_batch[rows]
        for input_batch in batches
        for rows in iter_slices(input_batch["html"], SLICE_BYTES)
    ):
        nodes = _parse_nodes(batch["html"])
        sizes, parent_offsets = np.diff(nodes.offsets), np.maximum(
            nodes.trees.parents - nodes.numbers, 0
        )
        columns = [
            to_list_array(values, sizes)
            for values in (
                parent_offsets,
                _label_nodes(nodes, batch["main_text"].to_pylist()),
            )
        ]
        columns += [
            to_list_array(values.astype(np.float32), sizes * values.shape[1])
            for values in nodes.describe()
        ]
        yield pa.record_batch(
            [batch["digest"], *columns],
            ["digest", "parents", "states", "features", "evidence"],
        )


def train_extraction_model(
    labelled_df: DataFrame, sample_pages: int = 2000, **fit_kwargs
) -> TreeModel:
    """Fit the model on a hash sample of at most `sample_pages` distinct pages from `labelled_df` (html, main_text).

    Pages are parsed on executors. An empty main text is a negative example, and rows with a null main text are
    skipped. Other columns are ignored. With no labelled blocks, the model assigns equal probability to every state.
    """
    valid_df = labelled_df.filter(
        "html IS NOT NULL AND main_text IS NOT NULL"
    ).selectExpr(
        "binary(html) AS html",
        "make_valid_utf8(main_text) AS main_text",
        "xxhash64(html, main_text) AS digest",
    )
    sample_df = hash_sample(valid_df, "digest", sample_pages)
    examples = (
        sample_df.mapInArrow(_build_examples, f"digest long, {_EXAMPLE_SCHEMA}")
        .toArrow()
        .sort_by("digest")
    )
    parent_offsets, states, *flat_matrices = (
        column.combine_chunks().flatten().to_numpy() for column in examples.columns[1:]
    )
    widths = [matrix.shape[1] for matrix in NodeBatch([]).describe()]
    features, evidence = (
        values.reshape(-1, width).astype(float)
        for values, width in zip(flat_matrices, widths)
    )
    trees = Forest(
        np.where(
            parent_offsets > 0, np.arange(len(parent_offsets)) + parent_offsets, -1
        )
    )
    return fit_tree_model(trees, features, evidence, states, len(STATES), **fit_kwargs)


def predict_main_texts(html: pa.Array, model: TreeModel, threshold: float) -> pa.Array:
    """Return each page's main text and the mean probability that a character was correctly kept or dropped."""
    nodes = _parse_nodes(html)
    content_probs = model.marginals(nodes.trees, *nodes.describe())[CONTENT]
    keep_mask = content_probs > threshold
    page_idx = np.repeat(np.arange(len(html)), np.diff(nodes.offsets))
    expected_errors, char_counts = (
        np.bincount(page_idx, nodes.chars * weight, len(html))
        for weight in (np.abs(keep_mask - content_probs), 1)
    )
    return pa.StructArray.from_arrays(
        [
            _concat_blocks(nodes, keep_mask),
            1 - expected_errors / np.maximum(char_counts, 1),
        ],
        ["text", "confidence"],
    )


def extract_main_text(
    pages_df: DataFrame, model: TreeModel, threshold: float = 0.5
) -> DataFrame:
    """Add the main `text` of each `html` document and the model's `confidence` from 0 to 1, without a shuffle.

    The text contains the blocks whose content probability exceeds `threshold`, one per line in document order. A line
    break tag also ends a block. Character references are decoded, and whitespace is collapsed to single spaces. Pages
    may have any length or nesting depth, and their tags need not be balanced.

    Null pages, empty pages and pages without an article produce empty text. All rows are preserved, and duplicates get
    identical results. Existing `text` and `confidence` columns are replaced, and other columns pass through. Empty
    input produces empty output.
    """
    prediction = map_text_batches(
        lambda html: predict_main_texts(html, model, threshold),
        "struct<text string, confidence double>",
        "html",
        SLICE_BYTES,
    )
    return unwrap_row(
        wrap_row(pages_df, found=prediction).select("row", "found.*"),
        "text",
        "confidence",
    )
