"""Fill-in-the-middle examples (Bavarian et al., 2022): move a text's middle span to the end, using sentinel tokens.

Split points are chosen and reported in code points but applied to the UTF-8 bytes, so texts are never decoded. The
two offsets differ only because of non-ASCII characters, so a sparse index of those is enough to convert between them.
"""

from dataclasses import astuple, dataclass
from itertools import product
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    substring_index,
    when,
)

from orderloom.llm.batches import to_binary_array, to_byte_buffer, iter_slices
from orderloom.llm.frames import wrap_row, unwrap_row

SLICE_BYTES = 2**20

Unit = Literal["word", "character"]

# Output order of the prefix (0), middle (1) and suffix (2) for each form.
FORMS = {"plain": (0, 1, 2), "psm": (0, 2, 1), "spm": (2, 0, 1)}

_RESULT_FIELDS = {
    "n": "long",
    "prefix_chars": "long",
    "middle_chars": "long",
    "output": "string",
}


@dataclass(frozen=True)
class MultibyteIndex:
    """Byte and code point offsets of the multibyte characters in a UTF-8 buffer.

    `excess` holds the number of continuation bytes before each one, plus a final entry for the end of the buffer.
    ASCII characters are one byte per code point, so they need no entries.
    """

    byte_starts: np.ndarray
    char_starts: np.ndarray
    excess: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray) -> "MultibyteIndex":
        starts = np.flatnonzero(data >= 0xC0)
        lead_bytes = data[starts]
        excess = np.append(
            0, np.cumsum(1 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0))
        )
        return cls(starts, starts - excess[:-1], excess)

    def to_chars(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets, which must be on character boundaries, to code point offsets."""
        return (
            byte_offsets - self.excess[np.searchsorted(self.byte_starts, byte_offsets)]
        )

    def to_bytes(self, char_offsets: np.ndarray) -> np.ndarray:
        """Convert code point offsets to byte offsets."""
        return (
            char_offsets + self.excess[np.searchsorted(self.char_starts, char_offsets)]
        )


@dataclass(frozen=True)
class SentinelTokens:
    """Tokens that precede each segment. They cannot overlap each other or themselves, so a split cannot create one."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self):
        for (i, token), (j, other_token) in product(enumerate(astuple(self)), repeat=2):
            suffixes = tuple(token[start:] for start in range(1, len(token)))
            if (i != j and token in other_token) or other_token.startswith(suffixes):
                raise ValueError("no marker may hold another, or begin as one ends")

    def occur_in(self, text: Column) -> Column:
        """Check whether `text` contains a sentinel token, which would make the transformation irreversible."""
        return (
            text.contains(self.prefix)
            | text.contains(self.middle)
            | text.contains(self.suffix)
        )

    def restore(self, output: Column, form: Column) -> Column:
        """Reconstruct the original text from `output`."""

        def substring_after(marker: str, text: Column) -> Column:
            return substring_index(text, marker, -1)

        context = substring_index(output, self.middle, 1)
        prefix = substring_index(substring_after(self.prefix, context), self.suffix, 1)
        suffix = substring_index(substring_after(self.suffix, context), self.prefix, 1)
        return when(form == "plain", output).otherwise(
            concat(prefix, substring_after(self.middle, output), suffix)
        )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offset of each run of ASCII letters and each other character, plus the end of the last text."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.append(data & 0xC0 != 0x80, True)
    is_boundary[1:-1] &= ~(is_letter[1:] & is_letter[:-1])
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _split_and_reorder(
    texts: pa.Array,
    forms: pa.Array,
    random_values: np.ndarray,
    unit: Unit,
    markers: SentinelTokens,
) -> pa.Array:
    """Split each text at two unit boundaries chosen by `random_values` and reorder the segments for its form."""
    data, offsets = to_byte_buffer(texts)
    index = MultibyteIndex.of(data)
    char_offsets = index.to_chars(offsets)
    word_boundaries = _find_word_boundaries(data, offsets) if unit == "word" else None
    unit_offsets = (
        char_offsets
        if word_boundaries is None
        else np.searchsorted(word_boundaries, offsets)
    )
    unit_counts = np.diff(unit_offsets)
    split_points = unit_offsets[:-1, None] + np.sort(
        random_values % (unit_counts[:, None] + 1)
    )
    if word_boundaries is not None:
        split_points = index.to_chars(word_boundaries[split_points])
    starts = np.column_stack([char_offsets[:-1], split_points])
    segments = to_binary_array(data, np.append(index.to_bytes(starts), len(data)))

    form_idx = pc.index_in(forms, pa.array(list(FORMS), forms.type)).to_numpy()
    is_plain = form_idx == 0
    sentinels = pa.array([*astuple(markers), ""], pa.binary())
    output_parts = []
    for segment_idx in np.array(list(FORMS.values()))[form_idx].T:
        output_parts += [
            sentinels.take(np.where(is_plain, 3, segment_idx)),
            segments.take(3 * np.arange(len(texts)) + segment_idx),
        ]
    lengths = [pa.array(length, mask=is_plain) for length in np.diff(starts).T]
    output = pc.binary_join_element_wise(*output_parts, b"").view(pa.string())
    return pa.StructArray.from_arrays(
        [pa.array(unit_counts), *lengths, output], list(_RESULT_FIELDS)
    )


def fill_in_middle(
    documents: DataFrame,
    seed: int = 1,
    infill_pct: int = 90,
    spm_pct: int = 20,
    unit: Unit = "word",
    markers: SentinelTokens = SentinelTokens(),
) -> DataFrame:
    """Add the training text `output` and its `form` to `documents` (doc_id, text), without a shuffle.

    `n` is the number of units in the full text. A unit is a character, except that "word" treats a run of ASCII
    letters as one unit. Two splits at unit boundaries give segments of `prefix_chars` and `middle_chars` code points.
    `infill_pct` percent of documents are reordered. Of those, `spm_pct` percent put the suffix first (`spm`) and the
    others the prefix (`psm`). The rest are `plain`: unchanged, with null lengths. All four random values are derived
    from the SHA-256 of "<seed>:<doc_id>".

    Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Empty texts and texts containing a
    sentinel token stay plain. Equal split points give an empty middle. A null doc_id is hashed as an empty string, and
    duplicate rows get identical results. Input columns pass through unless one of the five new columns replaces them.
    Empty input produces empty output.
    """
    if unit not in ("word", "character"):
        raise ValueError("the unit is 'word' or 'character'")

    @arrow_udf(f"struct<{', '.join(map(' '.join, _RESULT_FIELDS.items()))}>")
    def rearrange(
        texts: pa.Array, forms: pa.Array, first_rand: pa.Array, second_rand: pa.Array
    ) -> pa.Array:
        random_values = np.column_stack([first_rand, second_rand])
        slices = iter_slices(texts, SLICE_BYTES)
        return pa.concat_arrays(
            [
                _split_and_reorder(
                    texts[rows], forms[rows], random_values[rows], unit, markers
                )
                for rows in slices
            ]
        )

    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    *split_rands, infill_rand, spm_rand = (
        conv(substring("digest", 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
    )
    text = col("text")
    is_plain = (text == "") | markers.occur_in(text) | (infill_rand % 100 >= infill_pct)
    form = (
        when(is_plain, "plain").when(spm_rand % 100 < spm_pct, "spm").otherwise("psm")
    )
    hashed_df = wrap_row(
        documents, text=coalesce(make_valid_utf8(text), lit("")), digest=digest
    )
    result_df = hashed_df.withColumn("form", form).withColumn(
        "result", rearrange.asNondeterministic()(text, "form", *split_rands)
    )
    return unwrap_row(
        result_df.select("row", "form", "result.*"), "form", *_RESULT_FIELDS
    )
