"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED --conf spark.orderloom.surrogates.secret=KEY \\
        corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage processes the full output of the previous stage, without truncating texts. All stages except the last
preserve their input columns, including arbitrary extra columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from orderloom.llm import queries
from orderloom.llm.frames import wrap_row, unwrap_row
from orderloom.llm.language import filter_by_language_fit, train_language_model
from orderloom.llm.mixing import apply_mixture, plan_mixture
from orderloom.llm.packing import pack_documents
from orderloom.llm.simhash import drop_near_duplicates
from orderloom.llm.surrogates import pseudonymise
from orderloom.session import build_session
from orderloom.sources.storage import new_folder, own_checkpoints, scratch_folder, store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language learned from the labelled documents.

    A missing `lang` is inferred, with ties broken alphabetically. Duplicate rows are kept or dropped together. If no
    document is labelled, all texts containing a letter are kept.
    """
    return filter_by_language_fit(docs, train_language_model(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical and near-identical texts, keeping the row with the lowest doc_id in each group.

    Null and blank texts form one group. Duplicate rows are reduced to one, but rows with a null doc_id are always kept.
    """
    return drop_near_duplicates(docs, **queries.SIMHASH)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates and recompute `n_chars` for modified texts. No rows are dropped.

    Null and empty texts are unchanged, and duplicate rows produce identical output.
    """
    pseudonymised = pseudonymise(
        wrap_row(docs, text=col("text")), queries.get_surrogate_key(spark)
    )
    n_chars = when(size("entities") > 0, length("text")).otherwise(col("row.n_chars"))
    return unwrap_row(pseudonymised.withColumn("n_chars", n_chars), "text", "n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target weight. Copies keep their doc_id.

    Null and empty texts have zero weight. Rows sharing a source and doc_id (null-safe) are sampled equally often.
    """
    return apply_mixture(docs, plan_mixture(docs, **queries.MIXTURE))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into packed sequence pieces with their token ids. `copy` distinguishes duplicate documents.

    A null or empty text yields only the end-of-document token. Null is a valid source and doc_id.
    """
    pieces = pack_documents(docs, queries.get_tokenizer_path(), **queries.PACKING)
    return queries.piece_digests(pieces, "source", "copy", "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("pii_surrogates", replace_personal_data),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in a data folder, materialising each stage as Parquet.

    The final stage is written to the new folder `output`, by default under the shared folder. Intermediate tables
    are deleted when the run succeeds.
    """
    output = output or new_folder(spark, "sequences")
    docs = queries.read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_folder(spark) as scratch_dir:
        for _, stage in intermediate_stages:
            docs = store(stage(spark, docs, sf_dir), scratch_dir)
        result = final_stage(spark, docs, sf_dir)
        result.write.parquet(output)
    return spark.read.schema(result.schema).parquet(output)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    session = build_session()
    if not session.conf.get(queries.KEY_SETTING, None):
        parser.error(
            f"set {queries.KEY_SETTING}: with a public key, anyone could check a guess against the surrogates"
        )
    with own_checkpoints(session):
        run(session, options.data, options.output)
