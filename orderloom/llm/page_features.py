"""DOM node features for the content extraction model: markup, share of the page's prose, and position.

Apart from the comment section heading, no feature depends on the words in the text, so one model covers all languages.
"""

from collections.abc import Sequence
from functools import cached_property
from itertools import chain

import numpy as np

from orderloom.llm.dom import CUES, WORD_CUES, Page
from orderloom.llm.tree_model import Forest

# Cues that usually indicate boilerplate around an article.
BOILERPLATE_CUES = (
    "nav",
    "aside",
    "header",
    "footer",
    "form",
    *(name for name in WORD_CUES if name != "content"),
)

# Blocks with fewer characters than this are treated as labels rather than prose.
LABEL_CHARS = 40

# Prose weights for text inside boilerplate and inside repeated labelled records, such as comments.
FURNITURE_WEIGHT, RECORD_WEIGHT = 0.002, 0.05

_SENTENCE_ENDS = tuple('.!?…。!?"”')


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros(len(numerator)), where=denominator > 0
    )


def _matches_title(text: str, title: str) -> bool:
    """Return whether a text block matches the page title, allowing for a site name in the title."""
    return bool(text) and len(title) <= 3 * len(text) and text in title


class NodeBatch:
    """The DOM nodes of a batch of pages, indexed consecutively across pages."""

    def __init__(self, pages: Sequence[Page]):
        def concat_field(name: str, dtype: type) -> np.ndarray:
            return np.fromiter(
                chain.from_iterable(getattr(page, name) for page in pages), dtype
            )

        sizes = np.array([len(page.cues) for page in pages], np.intp)
        self.offsets = np.append(0, np.cumsum(sizes))
        parents = concat_field("parents", np.intp)
        self.trees = Forest(
            np.where(parents < 0, -1, parents + np.repeat(self.offsets[:-1], sizes))
        )
        self.roots = np.repeat(self.offsets[1:] - 1, sizes)
        self.numbers = np.arange(len(parents))
        self.texts = [text for page in pages for text in page.texts]
        self.classes = [classes for page in pages for classes in page.classes]
        self.cues = concat_field("cues", np.int64)
        self.link_shares = concat_field("link_shares", float)
        self.chars = np.fromiter(map(len, self.texts), float)
        self.is_leaf = self.chars > 0
        self.echoes_title = np.array(
            [_matches_title(text, page.title) for page in pages for text in page.texts],
            bool,
        )

    def has(self, *cues: str) -> np.ndarray:
        """Flag nodes that have any of the given cues."""
        return self.cues & sum(map(CUES.get, cues)) > 0

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Flag the nodes in `mask` and their descendants."""
        return self.trees.downward(mask, np.logical_or)

    def holding(self, mask: np.ndarray) -> np.ndarray:
        """Flag the nodes in `mask` and their ancestors."""
        return self.trees.upward(mask, np.logical_or)

    @cached_property
    def is_headline(self) -> np.ndarray:
        """Mask of the highest-scoring headline candidate on each page, if there is one."""
        peripheral = self.within(
            self.has(*set(BOILERPLATE_CUES) - {"header", "masthead"})
            & ~self.holding(self.has("h1"))
        )
        in_article = self.within(self.has("article", "main", "content"))
        in_header = self.within(self.has("header", "masthead")) & ~in_article
        is_link = self.link_shares > 0.5
        is_candidate = np.where(
            self.echoes_title,
            ~(peripheral & is_link),
            self.has("h1") & ~(in_header | is_link),
        )
        score = (
            10
            + 3 * self.echoes_title
            + 2 * self.has("h1")
            + self.has("subheading")
            + in_article
        )
        score = (score - 4 * peripheral - 3 * in_header - 2 * is_link) * (
            self.is_leaf & is_candidate
        )
        rank_key = (score * len(score) - self.numbers) * (score > 0)
        return (score > 0) & (
            rank_key == self.trees.upward(rank_key, np.maximum)[self.roots]
        )

    @cached_property
    def is_furniture(self) -> np.ndarray:
        """Mask of nodes with a boilerplate cue, excluding those that contain the headline."""
        return self.has(*BOILERPLATE_CUES) & ~self.holding(self.is_headline)

    def _is_record(self, ends_sentence: np.ndarray) -> np.ndarray:
        """Flag repeated records: small sibling subtrees that each pair a label, such as a name, with some text."""
        trees = self.trees
        is_heading = self.has("h1", "subheading")
        is_label = (
            self.is_leaf
            & (self.chars < LABEL_CHARS)
            & ~ends_sentence
            & ~is_heading
            & ~self.has("item", "cell")
        )
        num_labels = trees.upward(1 * (is_label | (self.link_shares > 0.9)))
        num_blocks = trees.upward(1 * self.is_leaf)
        labelled = (
            (num_labels > 0)
            & (num_labels < num_blocks)
            & (num_blocks <= 7)
            & ~self.holding(self.is_headline)
        )
        labelled &= ~self.has(*BOILERPLATE_CUES) & ~self.holding(
            is_heading & (self.link_shares < 0.9)
        )
        num_records, num_siblings = (
            trees.of_parent(trees.over_children(1 * mask))
            for mask in (labelled, ~is_heading)
        )
        return labelled & (num_records > 1) & (2 * num_records > num_siblings)

    def _is_twin(self, node_keys: Sequence, mask: np.ndarray) -> np.ndarray:
        """Flag non-boilerplate nodes that share a non-empty key with a sibling in `mask`."""
        key_to_id = {}
        group_keys = zip(self.trees.parents.tolist(), node_keys)
        group_ids = np.fromiter(
            (key_to_id.setdefault(key, len(key_to_id)) for key in group_keys), np.intp
        )
        is_eligible = (
            np.fromiter(map(bool, node_keys), bool)
            & (self.trees.parents >= 0)
            & ~self.is_furniture
        )
        return is_eligible & (np.bincount(group_ids, mask)[group_ids] > mask)

    def _continuations(
        self, is_main: np.ndarray, is_prose: np.ndarray, first_block: np.ndarray
    ) -> list[np.ndarray]:
        """Return features indicating that a node, or any of its children, continues an `is_main` sibling.

        An article interrupted by ads resumes in containers with the same CSS class, and its sections start with
        similar headings.
        """
        trees, is_leaf = self.trees, self.is_leaf
        prev_block = np.cumsum(is_leaf)[first_block] - 1
        after_boilerplate = np.append(False, self.within(self.is_furniture)[is_leaf])[
            prev_block
        ]
        same_class = self._is_twin(self.classes, is_main)
        in_grid = self._is_twin(self.classes, self.is_furniture)
        after_main = self.numbers > len(is_leaf) - trees.of_parent(
            trees.over_children((len(is_leaf) - self.numbers) * is_main, np.maximum)
        )
        is_continuation = (
            same_class & after_boilerplate & after_main & is_prose & ~in_grid
        )
        has_subheading = (
            ~is_leaf
            & (self.has("subheading") & (self.link_shares < 0.9))[first_block]
            & is_prose
        )
        signals = [
            is_continuation,
            self._is_twin((self.cues * has_subheading).tolist(), is_main),
        ]
        child_signals = [
            trees.over_children(signal, np.logical_or) for signal in signals
        ]
        return [
            same_class,
            self._is_twin(self.classes, is_continuation),
            *signals,
            *child_signals,
        ]

    def describe(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two feature matrices: edge features relating each node to its parent, and text features per block.

        Text features are scaled by the block's share of the page's prose, so many blocks (such as a long comment
        thread) cannot dominate by count alone.
        """
        trees = self.trees
        is_leaf = self.is_leaf
        is_inner = ~self.is_leaf
        ends_sentence = np.array(
            [text.endswith(_SENTENCE_ENDS) for text in self.texts], bool
        )
        chars = trees.upward(self.chars)
        blocks = trees.upward(1.0 * is_leaf)
        link_density = _safe_divide(trees.upward(self.chars * self.link_shares), chars)
        is_record = self._is_record(ends_sentence)
        weights = np.where(
            self.is_furniture, FURNITURE_WEIGHT, np.where(is_record, RECORD_WEIGHT, 1)
        )
        prose = trees.upward(
            self.chars
            * (1.01 - self.link_shares)
            * trees.downward(weights, np.multiply)
        )
        share = _safe_divide(prose, prose[self.roots])
        max_child_prose = trees.over_children(prose, np.maximum)
        is_largest = prose >= trees.of_parent(max_child_prose)

        contains_headline = self.holding(self.is_headline)
        is_article = self.has("article") & (share > 0.3)
        page_has_headline = contains_headline[self.roots]
        in_article = self.within(is_article)
        contains_article = self.holding(is_article)
        headline_idx = trees.upward(self.numbers * self.is_headline)[self.roots]
        first_block = trees.upward(self.numbers, np.minimum)
        ranks = np.cumsum(is_leaf)
        is_wrapper = trees.over_children(
            is_inner & contains_headline & (share > 0.05) & (blocks > 2), np.logical_or
        )
        body = trees.of_parent(
            trees.over_children(self.numbers * (is_inner & (share > 0.5)), np.maximum)
        )
        paragraph_share = _safe_divide(
            trees.over_children(prose * (is_leaf & self.has("paragraph"))), prose
        )
        last_block = trees.upward(self.numbers * is_leaf, np.maximum)
        is_heading = (
            (body > 0)
            & (ranks[last_block] + 1 == ranks[first_block[body]])
            & ~contains_headline[body]
        )
        is_heading &= (
            (blocks < 3)
            & self.has("h1", "subheading")[first_block]
            & (link_density < 0.7)
            & ~self.is_furniture
        )
        is_heading |= contains_headline & (self.numbers < body)
        # Unclosed tags produce chains of nested containers. Count their prose share once, at the outermost one.
        is_nested = (
            is_inner
            & (self.cues == trees.of_parent(self.cues))
            & (prose > 0.98 * trees.of_parent(prose))
        )
        deduped_share = share * ~(is_nested & ~contains_headline)
        link_ratio = _safe_divide(trees.upward(1.0 * (self.link_shares > 0.9)), blocks)

        common = [
            *(self.has(cue) for cue in CUES),
            self.is_furniture,
            self.is_furniture * (1 - share),
            is_record,
            _safe_divide(trees.upward(self.chars * self.within(is_record)), chars)
            * ~contains_headline,
            self.holding(self.has("control")) & (blocks < 6),
            self.holding(np.array(["©" in text for text in self.texts], bool))
            & (chars < 300),
            in_article & ~is_article,
            contains_article & ~is_article,
            contains_article[self.roots] & ~contains_article & ~in_article,
            page_has_headline & (self.numbers < headline_idx),
            page_has_headline & (ranks[first_block] == ranks[headline_idx] + 1),
            (body > 0) & (self.numbers > body),
            (self.numbers < body) & ~contains_headline,
            trees.of_parent(
                self.has("list", "table", "quotation")
                & ~contains_headline
                & (share < 0.5)
            ),
            trees.of_parent(paragraph_share) * self.has("division"),
            is_heading,
            trees.over_children(is_heading, np.logical_or),
            self.within(self.is_furniture),
            link_ratio * is_inner * (1 - share),
            (ranks[last_block] == ranks[self.roots]) * (1 - share),
            trees.over_children(
                page_has_headline & (self.numbers < headline_idx) & ~self.is_furniture,
                np.logical_or,
            ),
            trees.over_children(
                (link_ratio > 0.45) & is_inner & ~self.is_furniture & (share < 0.5),
                np.logical_or,
            ),
            *self._continuations(
                contains_headline | is_largest, prose > 0.3 * chars, first_block
            ),
        ]
        per_node_type = [
            np.ones(len(chars)),
            deduped_share,
            np.sqrt(deduped_share),
            is_largest,
            link_density,
            link_density > 0.7,
            np.log1p(np.minimum(_safe_divide(chars, blocks), 400)) / 3 - 1,
            _safe_divide(trees.upward(1.0 * ends_sentence), blocks),
            contains_headline,
        ]
        inner_only = [
            is_wrapper,
            trees.over_children(
                is_inner & contains_headline & is_largest, np.logical_or
            ),
            trees.over_children(self.is_headline, np.logical_or),
            _safe_divide(trees.over_children(prose * is_leaf), prose),
            _safe_divide(trees.over_children(prose * is_inner, np.maximum), prose)
            * ~page_has_headline,
            is_inner & ~page_has_headline,
            is_inner & page_has_headline & ~contains_headline,
            is_inner & is_article & contains_headline,
            trees.over_children(
                is_leaf & ends_sentence & ~self.is_furniture, np.logical_or
            ),
            paragraph_share,
        ]
        features = [
            *common,
            *inner_only,
            *(
                values * mask
                for mask in (is_leaf, is_inner)
                for values in per_node_type
            ),
        ]
        text_features = [
            is_leaf,
            ends_sentence,
            self.chars >= LABEL_CHARS,
            self.link_shares,
            self.has("paragraph"),
        ]
        return (
            np.column_stack(features),
            np.column_stack(text_features) * (share * is_leaf)[:, None],
        )
