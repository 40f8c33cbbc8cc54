"""Pack documents into training sequences, mixing sources in their target proportions.

Each source's documents are shuffled into a queue. Deficit round-robin (Shreedhar and Varghese, 1995) visits the
queues in cycles. Each visit credits a queue with its fractional quantum, dequeues as many whole tokens as the credit
covers, and carries the remainder over as the deficit. The resulting token stream is split into sequences.

Each source has its own queue and deficit. A source whose quantum is below one token accumulates credit until it can
emit one. A queue's cumulative credit is always its weight times a shared credit level, which grows faster each time
a queue is exhausted. Any task can therefore compute all deficits at any point from the queue sizes alone, and the
result matches a single sequential pass.
"""

import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    when,
    xxhash64,
)

from orderloom.llm.batches import to_binary_array, to_byte_buffer, iter_slices, spread
from orderloom.llm.frames import with_running_total
from orderloom.llm.tokens import BATCH_BYTES, PART_BYTES, Encoder
from orderloom.operators.joins import broadcast_if_small
from orderloom.sources.storage import read_text, shared_folder

# Inflate credit slightly so that floating-point rounding never delays a token that exact arithmetic would emit.
_ROUNDING_TOLERANCE_FACTOR = 1 + 2.0**-46

# Maximum number of queue visits for which a task computes token counts at once.
VISITS_PER_STEP = 2**16

_DOCUMENT_COLUMNS = ["doc_id", "copy", "source", "doc_tokens"]


@dataclass(frozen=True)
class Schedule:
    """Deficit round-robin schedule for queues of `sizes` tokens, split into phases that end when a queue is exhausted.

    For each phase, `starts` holds the first cycle, `levels` the initial credit per unit of weight, and `rates` the
    increase in that level per cycle.
    """

    sizes: np.ndarray
    weights: np.ndarray
    length: int
    starts: np.ndarray
    levels: np.ndarray
    rates: np.ndarray

    @classmethod
    def of(cls, sizes: list[int], weights: list[float], length: int) -> "Schedule":
        """Build a schedule in which each cycle divides `length` tokens among the non-empty queues by weight."""
        sizes = np.array(sizes, np.int64)
        weights = np.array(weights, float)
        order = np.argsort(sizes / weights, kind="stable")
        starts, levels, rates = [0], [0.0], []
        for size, weight, active_weight in zip(
            sizes[order], weights[order], weights[order[::-1]].cumsum()[::-1]
        ):
            if weight * levels[-1] < size:
                rates.append(length * _ROUNDING_TOLERANCE_FACTOR / active_weight)
                cycles = bisect_left(
                    range(2**53),
                    size,
                    key=lambda count: weight * (levels[-1] + count * rates[-1]),
                )
                starts.append(starts[-1] + cycles)
                levels.append(levels[-1] + cycles * rates[-1])
        return cls(
            sizes,
            weights,
            length,
            np.array(starts),
            np.array(levels),
            np.array([*rates, 0.0]),
        )

    def _given(self, queues: np.ndarray | slice, cycles: np.ndarray) -> np.ndarray:
        """Return the number of tokens that `queues` have emitted before `cycles`."""
        phase = np.searchsorted(self.starts, cycles, side="right") - 1
        level = self.levels[phase] + (cycles - self.starts[phase]) * self.rates[phase]
        return np.minimum(self.weights[queues] * level, self.sizes[queues]).astype(
            np.int64
        )

    def _cycle_of(
        self,
        queues: np.ndarray,
        token_idx: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> np.ndarray:
        """Binary search from `low` to `high` for the cycle in which each queue emits the token at `token_idx`."""
        while (low < high).any():
            middle = (low + high) // 2
            is_emitted = self._given(queues, middle + 1) > token_idx
            low = np.where(is_emitted, low, middle + 1)
            high = np.where(is_emitted, middle, high)
        return low

    def _visits(
        self, queues: np.ndarray, offsets: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each document with the cycles that emit it, enumerating its cycles or tokens, whichever are fewer."""
        bounds = np.zeros_like(offsets), np.full_like(offsets, self.starts[-1])
        earliest, latest = (
            self._cycle_of(queues, token_idx, *bounds)
            for token_idx in (offsets, offsets + counts - 1)
        )
        doc_idx, step = spread(np.minimum(latest - earliest + 1, counts))
        cycle = earliest[doc_idx] + step
        sparse_idx = np.flatnonzero((latest - earliest >= counts)[doc_idx])
        docs = doc_idx[sparse_idx]
        cycle[sparse_idx] = self._cycle_of(
            queues[docs], offsets[docs] + step[sparse_idx], earliest[docs], latest[docs]
        )
        is_new_visit = (step == 0) | (cycle != np.roll(cycle, 1))
        return doc_idx[is_new_visit], cycle[is_new_visit]

    def _places(self, queues: np.ndarray, cycles: np.ndarray) -> np.ndarray:
        """Return each visit's stream position: the total number of tokens emitted by all queues before it."""
        order = np.argsort(cycles)
        positions = np.empty_like(cycles)
        distinct, inverse = np.unique(cycles[order], return_inverse=True)
        step = max(VISITS_PER_STEP // len(self.sizes), 1)
        for start in range(0, len(distinct), step):
            before, after = (
                self._given(slice(None), distinct[start : start + step, None] + shift)
                for shift in (0, 1)
            )
            visit_starts = (
                before.sum(axis=1, keepdims=True)
                + (after - before).cumsum(axis=1)
                - (after - before)
            )
            chunk = slice(*np.searchsorted(inverse, [start, start + step]))
            positions[order[chunk]] = visit_starts[
                inverse[chunk] - start, queues[order[chunk]]
            ]
        return positions

    def pieces(
        self, queues: np.ndarray, offsets: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, dict]:
        """Split documents into segments at visit and sequence boundaries.

        The documents span `counts` tokens starting at `offsets` in their `queues`. Returns each segment's document
        index, and a dict of its start, length, sequence_id and offset.
        """
        doc_idx, cycle = self._visits(queues, offsets, counts)
        emitted = self._given(queues[doc_idx], cycle)
        start = np.maximum(emitted, offsets[doc_idx])
        count = (
            np.minimum(
                self._given(queues[doc_idx], cycle + 1), (offsets + counts)[doc_idx]
            )
            - start
        )
        doc_idx, cycle, emitted, start, count = np.stack(
            [doc_idx, cycle, emitted, start, count]
        )[:, count > 0]
        position = start - emitted + self._places(queues[doc_idx], cycle)

        span_idx, segment_idx = spread(
            (position + count - 1) // self.length - position // self.length + 1
        )
        sequence_id = position[span_idx] // self.length + segment_idx
        segment_start = np.maximum(position[span_idx], sequence_id * self.length)
        return doc_idx[span_idx], {
            "start": (start - offsets[doc_idx] - position)[span_idx] + segment_start,
            "length": np.minimum(
                (position + count)[span_idx], (sequence_id + 1) * self.length
            )
            - segment_start,
            "sequence_id": sequence_id,
            "offset": segment_start % self.length,
        }


def _tokenize_documents(
    documents: DataFrame, encoder: Encoder, end_id: int, folder: str
) -> DataFrame:
    """Tokenize documents and materialise the token ids in `folder`, with a `row_id` that distinguishes duplicates."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_slices(batch["text"], BATCH_BYTES)
        ):
            parts = [chunk[rows] for rows in iter_slices(chunk["text"], PART_BYTES)]
            for part, (ids, offsets) in zip(
                parts, encoder.encode([part["text"] for part in parts])
            ):
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                metadata = part.drop_columns("text").append_column(
                    "doc_tokens", pa.array(np.diff(offsets))
                )
                yield metadata.append_column("ids", to_binary_array(ids, offsets))
            pa.default_memory_pool().release_unused()

    texts = documents.selectExpr(
        "bigint(doc_id)", "string(source)", "make_valid_utf8(text) AS text"
    )
    tokens = texts.mapInArrow(
        tokenize, "doc_id long, source string, doc_tokens long, ids binary"
    )
    tokens = tokens.withColumns(
        {"digest": xxhash64("ids"), "row_id": monotonically_increasing_id()}
    )
    path = f"{folder}/tokens-{uuid.uuid4().hex}"
    tokens.write.parquet(path, compression="zstd")
    return documents.sparkSession.read.schema(tokens.schema).parquet(path)


def _build_queues(
    tokens: DataFrame,
    length: int,
    weights: Mapping[str | None, float] | None,
    max_sources: int,
) -> tuple[DataFrame, Schedule]:
    """Return a lookup table from source to `queue` index, assigned in name order, and the schedule."""
    sources = (
        tokens.groupBy("source")
        .agg(F.sum("doc_tokens").alias("size"))
        .limit(max_sources + 1)
        .toArrow()
    )
    if len(sources) > max_sources:
        raise ValueError(f"the documents name more than {max_sources} sources")
    names, sizes = sources.sort_by("source").to_pydict().values()
    min_weight = min((weights or {}).values(), default=0)
    schedule = Schedule.of(
        sizes,
        [weights.get(name, min_weight) for name in names] if weights else sizes,
        length,
    )
    queues = pa.table(
        {"name": pa.array(names, pa.string()), "queue": np.arange(len(names))}
    )
    return (
        broadcast_if_small(tokens.sparkSession.createDataFrame(queues), len(names)),
        schedule,
    )


def _pieces(
    documents: pa.RecordBatch, schedule: Schedule, id_type: np.dtype
) -> pa.RecordBatch:
    doc_idx, layout = schedule.pieces(
        *(documents[name].to_numpy() for name in ("queue", "before", "doc_tokens"))
    )
    ids = to_byte_buffer(documents["ids"])[0].view(id_type).astype("<u4")
    metadata = {name: documents[name].take(doc_idx) for name in _DOCUMENT_COLUMNS}
    return pa.record_batch(
        metadata
        | layout
        | {"ids": to_binary_array(ids, np.append(0, layout["length"].cumsum()))}
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    length: int = 1024,
    end_id: int = 0,
    weights: Mapping[str | None, float] | None = None,
    seed: int = 0,
    max_sources: int = 100_000,
    folder: str | None = None,
) -> DataFrame:
    """Pack `documents` (doc_id, source, text) into sequences of `length` tokens. Only the last may be shorter.

    Each document is encoded as its token ids followed by `end_id`. The result has one row per document segment:
    doc_id, copy, source, doc_tokens, start (in the document), length, sequence_id, offset (in the sequence) and `ids`
    (little-endian uint32). It depends on `seed` but not on partitioning.

    By default each source is weighted by its token count, so all queues are exhausted together. Explicit `weights`
    must be positive, and unlisted sources get the smallest weight. When a queue is exhausted, its share is
    redistributed proportionally among the rest. Every task holds two numbers per source, so exceeding `max_sources`
    raises a ValueError. The more sources share a sequence, the shorter its segments are.

    Token ids are staged in a new table under `folder` (the shared folder by default), which must remain while the
    result is in use. Texts are never truncated, and are encoded in chunks where the tokenizer allows.

    A null source is treated as its own source, and null text as empty. Duplicate rows are all packed, shuffled
    independently and numbered by `copy`. Other columns are ignored, and an empty input produces no rows.
    """
    if length < 1 or min((weights or {}).values(), default=1) <= 0:
        raise ValueError("the length and all weights must be positive")
    tokenizer_definition = read_text(documents.sparkSession, tokenizer_path)
    if tokenizer_definition is None:
        raise FileNotFoundError(tokenizer_path)
    encoder = Encoder(tokenizer_definition)
    tokens = _tokenize_documents(
        documents, encoder, end_id, folder or shared_folder(documents.sparkSession)
    )
    (queues, schedule), id_type = (
        _build_queues(tokens, length, weights, max_sources),
        encoder.id_type,
    )

    key_columns = ["doc_id", "source", "digest"]
    copy_idx = row_number().over(Window.partitionBy(*key_columns).orderBy("row_id")) - 1
    queued_docs = (
        tokens.drop("ids")
        .withColumn("copy", copy_idx)
        .join(queues, expr("source <=> name"))
        .drop("name")
    )
    sort_key = xxhash64(lit(seed), *key_columns, "copy")
    offsets = with_running_total(
        queued_docs, "queue", sort_key, col("doc_tokens"), ties=[*key_columns, "copy"]
    )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["ids"], PART_BYTES):
                yield _pieces(batch[rows], schedule, id_type)

    docs_with_offsets = tokens.join(
        offsets.select("row_id", "copy", "queue", "before").hint("shuffle_hash"),
        "row_id",
    )
    return docs_with_offsets.select(
        *_DOCUMENT_COLUMNS, "queue", "before", "ids"
    ).mapInArrow(
        split_documents,
        "doc_id long, copy int, source string, doc_tokens long,"
        " start long, length long, sequence_id long, offset long, ids binary",
    )


def assemble_sequences(
    segments: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its `ids`, segment `offsets` (for attention masks) and unpadded `tokens` count.

    A short sequence is padded to `length`, unless its own length is a power of two.
    """
    sequences = segments.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
        sort_array(collect_list("offset")).alias("offsets"),
        F.sum("length").alias("tokens"),
    )
    pad_to = when(bit_count("tokens") == 1, col("tokens")).otherwise(length).cast("int")
    return sequences.withColumn(
        "ids",
        call_function("rpad", "ids", pad_to * 4, lit(pad_id.to_bytes(4, "little"))),
    )
