"""Queries that run each corpus operator on a data directory with its production settings.

The directory holds these Parquet tables: documents (doc_id, text, lang, source, n_chars), labels (doc_id, quality),
embeddings (vec_id, embedding, label), conversations (conv_id, turn, role, text) and pages (page_id, url, html).
"""

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    struct,
    try_sum,
)

from orderloom.llm.chat import ChatTemplate, format_conversations
from orderloom.llm.embedding_dedup import group_near_duplicates
from orderloom.llm.extraction import (
    extract_main_text,
    generate_synthetic_pages,
    train_extraction_model,
    pseudo_label_pages,
)
from orderloom.llm.infilling import SentinelTokens, fill_in_middle
from orderloom.llm.language import identify_languages, train_language_model
from orderloom.llm.mixing import plan_mixture
from orderloom.llm.multi_index import find_neighbours
from orderloom.llm.packing import pack_documents
from orderloom.llm.quality import score_quality
from orderloom.llm.sharding import assign_shards, shard_of
from orderloom.llm.simhash import group_near_copies
from orderloom.llm.surrogates import pseudonymise
from orderloom.llm.vector_codes import encode_vectors, train_codebooks
from orderloom.operators.joins import broadcast_if_small, skew_join
from orderloom.sources.storage import checkpoint

log = logging.getLogger(__name__)

SHARDS = 8
SIMHASH = {"shingle_words": 4, "max_distance": 4}
MIXTURE = {"weights": (5, 2, 1), "volume": 1.5, "max_copies": 2}
PACKING = {"length": 1024, "end_id": 0}
TOKENIZER_FILE = "byte_bpe_50k.json"
KEY_SETTING = "spark.orderloom.surrogates.secret"
TRIAL_KEY = "for trials only"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(directory: str | None = None) -> str:
    """Return the tokenizer's URI in `directory`, which defaults to TOKENIZER_DIR. A path without a scheme is local."""
    directory = directory or os.environ["TOKENIZER_DIR"]
    return f"{directory if '://' in directory else f'file://{Path(directory).resolve()}'}/{TOKENIZER_FILE}"


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret pseudonymisation key. If it is unset, warn and fall back to a non-secret default."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can check a guess against the surrogates",
            KEY_SETTING,
        )
    return key or TRIAL_KEY


def _is_held_out() -> Column:
    """Flag the 25% holdout split, whose labels must not be used for training."""
    return (
        (crc32(col("doc_id").cast("string").cast("binary")) % 4)
        .eqNullSafe(2)
        .alias("held_out")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents.select("doc_id", "text"),
        train_language_model(documents.filter(~_is_held_out())),
    )
    return predictions.select("doc_id", _is_held_out(), "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Positive labels outside the holdout are trusted; negative labels are unused."""
    trusted = read_table(spark, data_dir, "labels").filter(
        (col("quality") == 1) & ~_is_held_out()
    )
    scored = score_quality(
        read_table(spark, data_dir, "documents"), trusted, threshold=0.7
    )
    return scored.select("doc_id", _is_held_out(), "score", "predicted")


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns parsed back from each one and the text under its loss mask."""
    template = ChatTemplate()
    formatted = col("formatted")
    loss_text = array_join(template.under_mask(formatted, col("loss_spans")), "")
    parsed = format_conversations(turns, template).withColumns(
        {"turns": template.parse(formatted), "loss": loss_text}
    )
    return parsed.selectExpr(
        "tree_id AS conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
        "formatted",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and the shard it would be assigned if one more shard were added."""
    doc_sizes = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
    )
    assignments = assign_shards(doc_sizes.withColumn("law", lit("key")), SHARDS)
    return assignments.withColumn("grown_shard", shard_of("doc_id", SHARDS + 1))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth vector."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), count=20)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and its near-duplicate group."""
    groups = group_near_copies(read_table(spark, data_dir, "documents"), **SIMHASH)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def piece_digests(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each packed piece's document and sequence positions, a checksum of its token ids, and `extra_cols`."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences that each preserve the corpus-wide source proportions."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(), **PACKING
    )
    return piece_digests(pieces, "source")


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with PII replaced by surrogates, the entity count, and entity types and positions as JSON."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymise(documents, get_surrogate_key(spark)).selectExpr(
        "doc_id",
        "text",
        "bigint(size(entities)) AS n_entities",
        "to_json(entities) AS entities",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that each document contributes to the mixture."""
    plan = plan_mixture(read_table(spark, data_dir, "documents"), **MIXTURE)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether it is the group's representative."""
    return group_near_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete vector's hex-encoded code, its quantisation error, and the total error for its label."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codebooks = train_codebooks(embeddings, parts=16, size=64, rounds=2, scale=256)
    codes = encode_vectors(embeddings, codebooks)
    codes = checkpoint(
        codes.select("vec_id", "code", "error", struct("label").alias("label"))
    )
    label_errors = checkpoint(
        codes.groupBy("label").agg(try_sum("error").alias("label_error"))
    )
    return skew_join(
        codes, broadcast_if_small(label_errors, label_errors.count()), "label"
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.digest()).alias("codebooks_sha256"),
    )


def infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split and format, with hashes of the output and the restored text."""
    sentinels = SentinelTokens()
    examples = fill_in_middle(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        markers=sentinels,
    )
    return examples.select(
        *["doc_id", "n", "form", "prefix_chars", "middle_chars"],
        sha2("output", 256).alias("output_sha256"),
        sha2(sentinels.restore(col("output"), col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text. With no manual labels, the model trains on synthetic and pseudo-labelled pages."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    model = train_extraction_model(
        checkpoint(generate_synthetic_pages(spark).union(pseudo_label_pages(pages)))
    )
    return extract_main_text(pages, model).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )
