"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split greedily, left to right, into the longest phrases that also occur in a language sample. The phrase
count multiplied by the log of the sample length estimates the text's cross entropy under that language.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log2,
    nullif,
    octet_length,
    struct,
    when,
)

from orderloom.functions.nested import typed_literal
from orderloom.llm.batches import to_byte_buffer, map_text_batches, spread
from orderloom.llm.frames import wrap_row, unwrap_row, deterministic_uniform

UNDETERMINED = "und"

# Chunk size and warm-up length in bytes. Chunks are parsed in lockstep, and each starts early to align with the
# phrase boundaries of the previous chunk. Both values affect performance only, never results.
STRETCH, RUN_UP = 1024, 96

# Resolution of the log-scale histogram used for sampling, and its maximum number of bins per language.
STEPS_PER_DOUBLING = 4
_MAX_STEPS = 32 * 55 * STEPS_PER_DOUBLING


def has_letter(text: Column) -> Column:
    """Check whether `text` contains a letter in any script. Returns false for null."""
    return coalesce(text.rlike(r"\p{L}"), lit(False))


def normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, collapse each run of ASCII non-letters to one space, and return the bytes and offsets."""
    decoded = pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise("", pc.utf8_lower(decoded), "", " ")
    )
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    return np.where(is_letter, data, ord(" "))[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )


def build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Return each state's transitions in the suffix automaton of `sample`. Paths from state 0 are its substrings."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(
        state_transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for byte in sample:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte], state = last, suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            suffix_links[last] = suffix_links[target] = clone = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte], state = clone, suffix_links[state]
    return transitions


@dataclass(frozen=True)
class CrossParser:
    """An array-backed suffix automaton in which a missing transition starts a new phrase.

    Each state has one row in `masks` per 32 distinct bytes in the sample, and is identified by its first row. `rows`
    and `bits` map a byte to its row offset and bit. The rank of a set bit, offset by `firsts`, is the transition's
    index in `targets`. `openers` holds the state after a phrase's first byte. Bytes missing from the sample map to a
    state with no transitions.
    """

    rows: np.ndarray
    bits: np.ndarray
    masks: np.ndarray
    firsts: np.ndarray
    targets: np.ndarray
    openers: np.ndarray
    bits_per_phrase: float

    @classmethod
    def of(cls, sample: bytes) -> "CrossParser":
        transitions = [{}, *build_suffix_automaton(sample)]
        alphabet = sorted(set(sample))
        rows = np.zeros(256, np.int32)
        bits = np.zeros(256, np.uint32)
        rows_per_state = -(-len(alphabet) // 32)
        rows[alphabet], bits[alphabet] = (
            np.arange(len(alphabet)) // 32,
            1 << np.arange(len(alphabet)) % 32,
        )
        edges = (
            (state, byte, outgoing[byte] + 1)
            for state, outgoing in enumerate(transitions)
            for byte in sorted(outgoing)
        )
        state, byte, target = np.fromiter(edges, (np.int32, 3)).T
        masks = np.zeros(len(transitions) * rows_per_state, np.uint32)
        openers = np.zeros(256, np.int32)
        np.add.at(masks, state * rows_per_state + rows[byte], bits[byte])
        openers[byte[state == 1]] = target[state == 1] * rows_per_state
        target_offsets = np.cumsum(
            np.bitwise_count(masks), dtype=np.int32
        ) - np.bitwise_count(masks)
        return cls(
            rows,
            bits,
            masks,
            target_offsets,
            target * rows_per_state,
            openers,
            float(np.log2(len(sample))),
        )

    def advance(
        self, states: np.ndarray, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by its byte of `data`. Return the new states and whether each byte started a phrase."""
        row = states + self.rows.take(data)
        bit = self.bits.take(data)
        mask = self.masks.take(row)
        starts_phrase = mask & bit == 0
        next_states = self.targets.take(
            self.firsts.take(row) + np.bitwise_count(mask & (bit - 1)), mode="clip"
        )
        return (
            np.where(starts_phrase, self.openers.take(data), next_states),
            starts_phrase,
        )

    def read(self, state: int, data: np.ndarray) -> tuple[int, int]:
        """Parse `data` sequentially from `state`. Return the final state and the number of phrases started."""
        tables = (
            self.rows,
            self.bits,
            self.masks,
            self.firsts,
            self.targets,
            self.openers,
        )
        (rows, bits, masks, target_offsets, targets, openers), phrase_count = (
            map(memoryview, tables),
            0,
        )
        for byte in data.tobytes():
            row, bit = state + rows[byte], bits[byte]
            if masks[row] & bit:
                state = targets[
                    target_offsets[row] + (masks[row] & (bit - 1)).bit_count()
                ]
            else:
                state = openers[byte]
                phrase_count = phrase_count + 1
        return state, phrase_count


def count_phrases(
    parsers: list[CrossParser], data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Count the longest-match phrases in each full text (rows) under each parser (columns).

    Two parses are identical after any shared phrase boundary, so after its warm-up a chunk almost always starts in
    the previous chunk's end state. If it does not, it is reparsed from that state.
    """
    text_idx, chunk_idx = spread(-(-np.diff(offsets) // STRETCH))
    starts = offsets[text_idx] + chunk_idx * STRETCH
    lengths = np.minimum(offsets[text_idx + 1] - starts, STRETCH)
    is_continuation = np.append(chunk_idx > 0, False)
    longest_first = np.argsort(-lengths, kind="stable")
    continuations = np.flatnonzero(is_continuation)
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    ordered_starts = starts[longest_first]
    bytes_by_step = [
        data[ordered_starts[:active_count] + step]
        for step, active_count in enumerate(active_counts)
    ]
    warmup_bytes = data[starts[continuations] + np.arange(-RUN_UP, 0)[:, None]]

    def parse(parser: CrossParser) -> np.ndarray:
        start_states, end_states, phrase_counts = np.zeros((3, len(starts)), np.int32)
        for step_bytes in warmup_bytes:
            start_states[continuations] = parser.advance(
                start_states[continuations], step_bytes
            )[0]
        states = start_states[longest_first]
        ordered_counts = phrase_counts.copy()
        for step_bytes in bytes_by_step:
            states[: len(step_bytes)], starts_phrase = parser.advance(
                states[: len(step_bytes)], step_bytes
            )
            ordered_counts[: len(step_bytes)] += starts_phrase
        end_states[longest_first], phrase_counts[longest_first] = states, ordered_counts
        for chunk in continuations[
            start_states[continuations] != end_states[continuations - 1]
        ].tolist():
            while (
                is_continuation[chunk] and start_states[chunk] != end_states[chunk - 1]
            ):
                start_states[chunk] = state = int(end_states[chunk - 1])
                end_states[chunk], phrase_counts[chunk] = parser.read(
                    state, data[starts[chunk] :][: lengths[chunk]]
                )
                chunk += 1
        return np.bincount(text_idx, phrase_counts, len(offsets) - 1)

    return np.column_stack([parse(parser) for parser in parsers])


@dataclass(frozen=True)
class LanguageModel:
    """One cross-parser per language, sorted by language name."""

    parsers: dict[str, CrossParser]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's lowest-cost language, its softmax probability (`lead`) and how well the text fits it."""
        data, offsets = normalise_texts(texts)
        phrase_counts = count_phrases(list(self.parsers.values()), data, offsets)
        bits_per_phrase = np.array(
            [parser.bits_per_phrase for parser in self.parsers.values()]
        )
        costs = phrase_counts * (bits_per_phrase / bits_per_phrase.max())
        best_idx = costs.argmin(axis=1)
        confidence = 1 / np.exp(costs.min(axis=1, keepdims=True) - costs).sum(axis=1)
        fit = 1 - phrase_counts[np.arange(len(best_idx)), best_idx] / np.diff(offsets)
        languages = pa.array(list(self.parsers)).take(best_idx)
        return pa.StructArray.from_arrays(
            [languages, confidence, fit], ["lang", "lead", "fit"]
        )


def _compute_sampling_thresholds(
    texts: DataFrame, target_count: int, target_bytes: int, max_languages: int
) -> dict[str, float]:
    """Find per-language thresholds on `tier + draw` that select just over `target_count` texts or `target_bytes`."""
    bin_id = least(
        floor(log2(col("draw") + 2.0**-54) * STEPS_PER_DOUBLING) + 1, lit(0)
    ).alias("step")
    histogram = (
        texts.drop("text")
        .distinct()
        .groupBy("lang", "tier", bin_id)
        .agg(count("*"), F.sum("size"))
    )
    thresholds = {}
    counts = Counter()
    sizes = Counter()
    for lang, tier, bin_id, bin_count, bin_bytes in sorted(
        histogram.take(max_languages * _MAX_STEPS + 1)
    ):
        if counts[lang] < target_count and sizes[lang] < target_bytes:
            thresholds[lang] = tier + 2.0 ** (bin_id / STEPS_PER_DOUBLING)
            counts[lang], sizes[lang] = (
                counts[lang] + bin_count,
                sizes[lang] + bin_bytes,
            )
    if len(thresholds) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    return thresholds


def sample_texts(
    labelled_df: DataFrame,
    sample_documents: int = 256,
    sample_bytes: int = 100_000,
    max_languages: int = 256,
) -> dict[str, list[bytes]]:
    """Collect a bounded sample of distinct texts per language from `labelled_df` (text, lang).

    Rows with a null in either column or no letters are skipped. Texts are selected in hash order until
    `sample_documents` or `sample_bytes` is reached, and are never truncated. To keep one text from dominating the
    sample, those larger than an eighth of `sample_bytes` come last, shortest first. Raises ValueError if there are
    more than `max_languages` languages.
    """
    size = octet_length("text")
    tier = greatest(ceil(log2(size * 8.0 / sample_bytes)), lit(0))
    valid_df = labelled_df.filter(
        col("lang").isNotNull() & has_letter(col("text"))
    ).select(
        "lang",
        tier.alias("tier"),
        deterministic_uniform("text").alias("draw"),
        size.alias("size"),
        col("text").cast("binary"),
    )
    thresholds = typed_literal(
        _compute_sampling_thresholds(
            valid_df, sample_documents, sample_bytes, max_languages
        ),
        "map<string, double>",
    )
    samples, sizes = defaultdict(list), Counter()
    for row in sorted(
        valid_df.filter(valid_df.tier + valid_df.draw <= thresholds[valid_df.lang])
        .distinct()
        .collect()
    ):
        if len(samples[row.lang]) < sample_documents and sizes[row.lang] < sample_bytes:
            samples[row.lang].append(bytes(row.text))
            sizes[row.lang] += row.size
    return dict(samples)


def train_language_model(labelled_df: DataFrame, **sample_limits: int) -> LanguageModel:
    """Train one parser per language on the full texts that `sample_texts` returns for `sample_limits`.

    Each parser uses about 30 bytes per sample byte (3 MB by default) and is sent to every executor.
    """
    samples = {
        lang: normalise_texts(pa.array(texts))[0]
        for lang, texts in sample_texts(labelled_df, **sample_limits).items()
    }
    return LanguageModel(
        {lang: CrossParser.of(sample.tobytes()) for lang, sample in samples.items()}
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred`, `score` and `fit`, computed from the full `text` without a shuffle.

    `fit` is the fraction of bytes that continue a phrase, and is low for scripts the model has not seen. `score` is
    `fit` times the predicted language's probability, so it is also low for ambiguous texts. Ties go to the language
    name that sorts first. Null texts and texts without letters get `und` with both values 0, as do all texts if the
    model is empty. Duplicate rows are kept and get identical results. Empty input produces empty output.
    """
    fallback = struct(
        lit(UNDETERMINED).alias("lang"), lit(0.0).alias("lead"), lit(0.0).alias("fit")
    )
    prediction = map_text_batches(
        model.predict, "struct<lang string, lead double, fit double>", "text"
    )
    scored_df = wrap_row(
        documents, guess=prediction if model.parsers else fallback
    ).withColumn(
        "guess", when(has_letter(col("row.text")), col("guess")).otherwise(fallback)
    )
    result_df = scored_df.selectExpr(
        "row", "guess.lang AS lang_pred", "guess.lead * guess.fit AS score", "guess.fit"
    )
    return unwrap_row(result_df, "lang_pred", "score", "fit")


def filter_by_language_fit(
    documents: DataFrame, model: LanguageModel, min_fit: float = 0.25
) -> DataFrame:
    """Keep documents with a fit of at least `min_fit`, even if ambiguous, and fill null `lang` with the prediction.

    Null texts and texts without letters are dropped. If the model is empty, all other rows are kept. Duplicate rows
    are kept or dropped together, and other columns pass through regardless of their names.
    """
    scored_df = identify_languages(wrap_row(documents, text=col("text")), model)
    filtered_df = scored_df.filter(
        has_letter(scored_df.text)
        & (scored_df.fit >= (min_fit if model.parsers else 0))
    )
    return unwrap_row(
        filtered_df.withColumn(
            "lang", coalesce("row.lang", nullif("lang_pred", lit(UNDETERMINED)))
        ),
        "lang",
    )
