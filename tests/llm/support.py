"""Helpers for small test corpora. All texts, conversations, names and credentials in these tests are synthetic."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row key score guess draw size copies rate node shard slot place before amount hash_range entities number parts"
    " fingerprint id vector cell group ranking key_hash ids queue copy features trusted position a.b"
).split()

SYLLABLES = {
    "aa": "ka ti mo ra ne su ko".split(),
    "bb": "sch ung ein ber ach lö ge".split(),
    "cc": "жи ло ва ни ст ко ры".split(),
}


def prose(n_words: int, seed: object = 0, lang: str = "aa") -> str:
    """Generate deterministic sentences in a synthetic language."""
    rng = random.Random(f"{seed} {lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "aa",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or 0,
    }


def documents(spark, rows: list[dict]):
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENT_SCHEMA))


def embeddings(spark, rows: list[tuple]):
    ids, vectors = zip(*rows) if rows else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    return spark.createDataFrame(pa.table(columns))


def make_invalid_vectors(dim: int) -> list:
    ones = [1.0] * (dim - 1)
    return [
        None,
        [],
        [0.0] * dim,
        [None, *ones],
        [np.nan, *ones],
        [np.inf, *ones],
        [-np.inf, *ones],
    ]


def with_conflicting_columns(df):
    return df.select(
        "*",
        *[
            lit("mine").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ],
    )


def find_connected_components(ids, edges) -> dict:
    """Map each id to the minimum id in its connected component."""
    component_ids, edges = {node: node for node in ids}, list(edges)
    while unmerged_edges := [
        (src, dst) for src, dst in edges if component_ids[src] != component_ids[dst]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids
