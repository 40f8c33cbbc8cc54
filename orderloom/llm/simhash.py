"""Near-duplicate detection with SimHash (Charikar, 2002): texts that share most of their shingles get fingerprints
with a small Hamming distance."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, to_json

from orderloom.llm.batches import map_text_batches
from orderloom.llm.frames import wrap_row, unwrap_row
from orderloom.llm.gray_index import find_hamming_links
from orderloom.operators.graphs import connected_components
from orderloom.operators.joins import broadcast_if_small, hint_shuffle_join, skew_join
from orderloom.operators.ranking import first_within
from orderloom.sources.storage import checkpoint

HASH_SEED = 42

# Number of shingles hashed at a time, small enough for the per-bit counts to fit in 16 bits.
SHINGLES_PER_STEP = 2**15


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, SHINGLES_PER_STEP)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(digests) // 8
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    packed = b"".join(
        _compute_fingerprint(text, shingle_words) for text in texts.to_pylist()
    )
    return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of the full text as a long: the bits set in the XXH64 of over half its shingles.

    Only A-Z are lowercased, and words are split on ASCII whitespace only. A text with fewer than `shingle_words`
    words forms a single shingle. Null and blank texts have fingerprint 0.
    """
    return map_text_batches(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", text
    )


def group_near_copies(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = 2048,
) -> DataFrame:
    """Cluster near-duplicate `documents` (doc_id, text), returning (doc_id, fingerprint, component_id) per row.

    Documents share an edge if their fingerprints are within Hamming distance `max_distance`; no edge is missed.
    `component_id` is the lowest doc_id in the connected component. Fingerprints are deduplicated before indexing, so
    exact duplicates cost no more than other documents.

    Null and blank texts have fingerprint 0 and are matched normally. Duplicate rows get identical results. Rows with
    a null doc_id are excluded from matching and get a null component. Other columns are ignored. Empty input
    produces empty output.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints_df = checkpoint(
        documents.select(col("doc_id").cast("long"), fingerprint)
    )
    distinct_df = checkpoint(
        fingerprints_df.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    )
    components_df = connected_components(
        find_hamming_links(distinct_df, max_distance, block_rows)
    )
    clustered_df = distinct_df.join(
        hint_shuffle_join(components_df.withColumnRenamed("node", "id")), "id", "left"
    )
    return skew_join(
        fingerprints_df, hint_shuffle_join(clustered_df), "fingerprint", "left"
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "if(doc_id IS NULL, NULL, coalesce(component, id)) AS component_id",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate `documents`, keeping the lowest doc_id of each `group_near_copies` cluster with all its columns.

    At most one row is kept per doc_id, the first when ordered by text. All rows with a null doc_id are kept.
    """
    ids = (
        group_near_copies(documents, shingle_words, max_distance)
        .dropna()
        .groupBy("doc_id")
    )
    ids = ids.agg(
        expr("bool_or(doc_id = component_id) AS leads"), count("*").alias("occurrences")
    )
    duplicates_df = checkpoint(
        ids.filter("NOT leads OR occurrences > 1").select("doc_id", "leads")
    )
    num_duplicate_ids, num_tied_ids = duplicates_df.agg(
        count("*"), count_if("leads")
    ).first()
    wrapped_df = wrap_row(documents, doc_id=col("doc_id"))
    deduplicated_df = wrapped_df.join(
        broadcast_if_small(duplicates_df, num_duplicate_ids), "doc_id", "left_anti"
    )
    if num_tied_ids:
        tied_df = wrapped_df.join(
            broadcast_if_small(duplicates_df.filter("leads"), num_tied_ids),
            "doc_id",
            "left_semi",
        )
        deduplicated_df = deduplicated_df.union(
            first_within(tied_df, ["doc_id"], ["row.text", to_json("row")])
        )
    return unwrap_row(deduplicated_df)
