"""Integer product quantisation that compresses vectors to one byte per subvector.

The nearest codebook entry is found in the Walsh-Hadamard domain. The transform needs only additions and subtractions,
and scales every squared distance by the transform length. The partial distance over the leading coefficients is
therefore a lower bound, which allows most entries to be pruned early. The arithmetic is exact, so codes and codebooks
are identical across machines and partitionings.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc_nulls_last, isnotnull, when

from orderloom.llm.batches import to_binary_array, to_byte_buffer, to_list_array, spread
from orderloom.llm.frames import wrap_row, unwrap_row

# Maximum number of vector components, and of distances to entries, that a task holds in memory at a time.
VALUES_PER_BATCH = 2**18

# Scaled components are clipped to this magnitude.
MAX_INTEGER = 2**62

# Also filters out null vectors and vectors with a null component, for which arrays_overlap returns null, not false.
_IS_FINITE_SQL = (
    "NOT arrays_overlap(embedding, array(float('nan'), float('inf'), float('-inf')))"
)


def walsh_hadamard(parts: np.ndarray) -> np.ndarray:
    """Transform each row, zero-padded to a power of two. Coefficients are in sequency order: fewest sign changes first.

    Each butterfly stage merges two adjacent transforms. The sum and difference of their k-th coefficients become
    coefficients 2k and 2k + 1. For odd k the sum has a sign change at the block boundary, so it comes second.
    """
    num_rows = len(parts)
    size = 1 << (parts.shape[1] - 1).bit_length()
    blocks = np.zeros((num_rows, size, 1), parts.dtype)
    blocks[:, : parts.shape[1], 0] = parts
    while (length := blocks.shape[2]) < size:
        left = blocks[:, 0::2]
        right = blocks[:, 1::2] * (1 - np.arange(length) % 2 * 2)
        blocks = np.stack([left + right, left - right], axis=3).reshape(
            num_rows, size // length // 2, 2 * length
        )
    return blocks[:, 0]


def prune_candidates(
    parts: np.ndarray, entries: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the remaining candidates (part index, entry index, partial distance) after each coefficient.

    `parts` and `entries` must already be transformed. A subvector's upper bound is its smallest full distance to the
    best candidates after 1, 2, 4, ... coefficients. Candidates exactly at the bound are kept, since they may tie.
    """
    rows = np.arange(len(parts))

    def squared_distance_to(indexes: np.ndarray) -> np.ndarray:
        return ((parts - entries[indexes]) ** 2).sum(axis=1)

    initial_distances = (parts[:, :1] - entries[:, 0]) ** 2
    upper_bound = squared_distance_to(initial_distances.argmin(axis=1))
    part_ids, entry_ids = np.nonzero(initial_distances <= upper_bound[:, None])
    distances = initial_distances[part_ids, entry_ids]
    yield part_ids, entry_ids, distances
    for num_coeffs, (part_coeffs, entry_coeffs) in enumerate(
        zip(parts.T[1:], entries.T[1:]), 2
    ):
        distances = distances + (part_coeffs[part_ids] - entry_coeffs[entry_ids]) ** 2
        if num_coeffs & (num_coeffs - 1) == 0:
            upper_bound = np.minimum(
                upper_bound,
                squared_distance_to(
                    entry_ids[_argmin_by_part(part_ids, distances, rows)]
                ),
            )
        within_bound = distances <= upper_bound[part_ids]
        part_ids = part_ids[within_bound]
        entry_ids = entry_ids[within_bound]
        distances = distances[within_bound]
        yield part_ids, entry_ids, distances


def _argmin_by_part(
    part_ids: np.ndarray, distances: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the index of the first minimum distance for each of `rows`. All must occur in the sorted `part_ids`."""
    min_indexes = np.flatnonzero(
        distances
        == np.minimum.reduceat(distances, np.searchsorted(part_ids, rows))[part_ids]
    )
    return min_indexes[np.searchsorted(part_ids[min_indexes], rows)]


def nearest_entries(
    parts: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each subvector's nearest entry index and squared Euclidean distance. Ties go to the lowest index."""
    parts = walsh_hadamard(parts)
    entries = walsh_hadamard(entries)
    for candidates in prune_candidates(parts, entries):
        part_ids, entry_ids, distances = candidates
    nearest = _argmin_by_part(part_ids, distances, np.arange(len(parts)))
    return entry_ids[nearest], distances[nearest] // parts.shape[1]


def _to_integer_subvectors(
    vectors: pa.Array, scale: int, parts: int, width: int
) -> np.ndarray:
    """Return zero-padded integer subvectors of shape (vectors, parts, width), split by each vector's own length."""
    lengths = vectors.value_lengths().to_numpy()
    rows, positions = spread(lengths)
    limit = MAX_INTEGER / scale
    scaled = np.floor(
        vectors.flatten().to_numpy().astype(np.float64).clip(-limit, limit) * scale
    )
    subvectors = np.zeros((len(vectors), parts, width), np.int64)
    part_ids, offsets = np.divmod(positions, -(-lengths // parts)[rows])
    subvectors[rows, part_ids, offsets] = scaled
    return subvectors


@dataclass(frozen=True)
class ProductCodebooks:
    """Codebook `entries` indexed by (subvector, entry, component), for vectors multiplied by `scale` and floored."""

    entries: np.ndarray
    scale: int

    def digest(self) -> str:
        """Return the SHA-256 of all entries as comma-separated decimals, to check two sets of codes are compatible."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def assign(
        self, vectors: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (integer subvectors, nearest entry indexes, squared distances) for each batch of `vectors`.

        Batches whose sums could overflow 64 bits fall back to Python's arbitrary-precision integers.
        """
        parts, size, width = self.entries.shape
        batch_size = max(VALUES_PER_BATCH // max(parts * width, size), 1)
        for start in range(0, len(vectors), batch_size):
            subvectors = _to_integer_subvectors(
                vectors[start : start + batch_size], self.scale, parts, width
            )
            entries = self.entries
            max_diff = int(np.abs(subvectors).max()) + int(np.abs(entries).max())
            if max(parts, 2 * width) * width * max_diff**2 >= 2**63:
                subvectors = subvectors.astype(object)
                entries = entries.astype(object)
            indexes, errors = zip(
                *map(nearest_entries, subvectors.swapaxes(0, 1), entries)
            )
            yield subvectors, np.column_stack(indexes), np.column_stack(errors)


def _update_centroids(
    codebooks: ProductCodebooks, embeddings_df: DataFrame
) -> ProductCodebooks:
    """Update each centroid to the floored mean of its assigned subvectors. Each task emits one sum per component."""
    shape = codebooks.entries.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, object)
        counts = np.zeros(shape[:2], np.int64)
        for batch in batches:
            for subvectors, indexes, _ in codebooks.assign(batch["embedding"]):
                sums = np.zeros(shape, subvectors.dtype)
                assignments = (np.arange(shape[0]), indexes)
                np.add.at(sums, assignments, subvectors)
                np.add.at(counts, assignments, 1)
                totals += sums.astype(object)
        counts = np.repeat(counts, shape[2])
        used_indexes = np.flatnonzero(counts)
        decimal_totals = pa.array(
            totals.ravel()[used_indexes].tolist(), pa.decimal128(38)
        )
        yield pa.record_batch(
            {
                "place": used_indexes,
                "total": decimal_totals,
                "count": counts[used_indexes],
            }
        )

    partial_sums_df = embeddings_df.mapInArrow(
        compute_partial_sums, "place long, total decimal(38, 0), count long"
    )
    entries = codebooks.entries.copy()
    for flat_index, total, count in (
        partial_sums_df.groupBy("place").sum("total", "count").collect()
    ):
        entries.flat[flat_index] = int(total) // count
    return replace(codebooks, entries=entries)


def train_codebooks(
    embeddings_df: DataFrame,
    parts: int = 16,
    size: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> ProductCodebooks:
    """Train one codebook per subvector with `rounds` k-means iterations over `embeddings_df` (vec_id, embedding).

    Codebooks are initialised from the `size` vectors with the lowest ids, or from all vectors if there are fewer, so
    empty input produces empty codebooks. Null ids sort last, and ties on id are broken by the vector. Duplicate rows
    all count, and entries with no assigned subvectors are left unchanged. Vectors that are null or have a null or
    non-finite component are excluded.

    Each vector is zero-padded to a multiple of `parts` and split into contiguous subvectors of equal length. These
    are then zero-padded to match the subvectors of the longest vector. Other columns are ignored.
    """
    if min(parts, size, scale) < 1 or size > 256:
        raise ValueError(
            "parts and scale must be positive, and a codebook has 1 to 256 entries"
        )
    valid_df = embeddings_df.filter(_IS_FINITE_SQL).select("vec_id", "embedding")
    max_dim = valid_df.agg(F.max(F.size("embedding"))).first()[0] or 1
    seeds = (
        valid_df.orderBy(asc_nulls_last("vec_id"), "embedding")
        .limit(size)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    codebooks = ProductCodebooks(
        _to_integer_subvectors(seeds, scale, parts, -(-max_dim // parts)).swapaxes(
            0, 1
        ),
        scale,
    )
    for _ in range(rounds):
        codebooks = _update_centroids(codebooks, valid_df.select("embedding"))
    return codebooks


def encode_vectors(embeddings_df: DataFrame, codebooks: ProductCodebooks) -> DataFrame:
    """Add each `embedding`'s `code` (one byte per subvector) and squared quantisation `error`, without a shuffle.

    Ties go to the lowest index. Vectors must not be longer than those the codebooks were trained on. Scaled
    components are clipped to a magnitude of 2**62, and `error` is null if it overflows a long.

    Rows whose vector is null or has a null or non-finite component are dropped; an empty vector is treated as zero.
    Duplicate rows and rows with a null id are kept. Other columns pass through, except that existing `code` and
    `error` columns are replaced. Empty input produces empty output.
    """

    @arrow_udf("struct<code binary, error long>")
    def encode(vectors: pa.Array) -> pa.Array:
        indexes, errors = map(
            np.concatenate, zip(*(batch[1:] for batch in codebooks.assign(vectors)))
        )
        codes = to_binary_array(
            indexes.astype(np.uint8).ravel(),
            np.arange(len(indexes) + 1) * indexes.shape[1],
        )
        errors = errors.sum(axis=1)
        overflows = errors > np.iinfo(np.int64).max
        errors = pa.array(
            np.where(overflows, 0, errors).astype(np.int64), mask=overflows
        )
        return pa.StructArray.from_arrays([codes, errors], ["code", "error"])

    encoded_df = wrap_row(
        embeddings_df.filter(_IS_FINITE_SQL),
        encoded=encode.asNondeterministic()("embedding"),
    )
    return unwrap_row(encoded_df.select("row", "encoded.*"), "code", "error")


def decode_vectors(codes_df: DataFrame, codebooks: ProductCodebooks) -> DataFrame:
    """Add `decoded`, each `code`'s vector on the original scale, including zero padding. Null codes decode to null."""
    parts, _, width = codebooks.entries.shape

    @arrow_udf("array<double>")
    def decode(codes: pa.Array) -> pa.Array:
        indexes, offsets = to_byte_buffer(codes)
        entries = codebooks.entries[np.arange(len(indexes)) % parts, indexes]
        return to_list_array(entries / codebooks.scale, np.diff(offsets) * width)

    return codes_df.withColumn("decoded", when(isnotnull("code"), decode("code")))
