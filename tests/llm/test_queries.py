"""Tests for the built-in corpus queries on sample data: output schemas and parity with reference SQL."""

import duckdb
import pytest
from pyspark.sql.types import StructType

from orderloom.llm import definitions, queries
from tests.support import collect_sorted_rows

EXPECTED_SCHEMAS = {
    queries.language_id: "doc_id long, held_out boolean, lang_pred string, score double",
    queries.quality_scores: "doc_id long, held_out boolean, score double, predicted int",
    queries.document_shards: (
        "doc_id long, size long, text_crc32 long, law string, shard int, slot long, grown_shard int"
    ),
    queries.nearest_neighbours: "query_id long, rank int, vec_id long, score double",
    queries.simhash_groups: "doc_id long, fingerprint string, component_id long",
    queries.packed_pieces: (
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long,"
        " source string"
    ),
    queries.pseudonymised_texts: "doc_id long, text string, n_entities long, entities string",
    queries.source_mixture: (
        "doc_id long, size long, source_size long, target double, taken long, copies int, source string"
    ),
    queries.embedding_groups: "vec_id long, n_links long, component_id long, kept boolean",
    queries.vector_codes: "vec_id long, code string, error long, label_error long, codebooks_sha256 string",
    queries.infill_examples: (
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string,"
        " restored_sha256 string"
    ),
}
EXPECTED_IDS = {
    queries.nearest_neighbours: range(0, 500, 20),
    queries.embedding_groups: range(500),
    queries.vector_codes: range(500),
}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_query_returns_expected_schema_and_ids(spark, sample_data, query):
    result = query(spark, str(sample_data / "sf0.001"))
    assert (
        result.schema.simpleString()
        == StructType.fromDDL(EXPECTED_SCHEMAS[query]).simpleString()
    )
    assert {row[0] for row in result.collect()} == set(
        EXPECTED_IDS.get(query, range(200))
    )


def test_embedding_groups_match_reference_sql(spark, sample_data, tmp_path):
    with duckdb.connect() as conn:
        conn.sql(
            f"""CREATE TABLE embeddings AS SELECT vec_id, embedding[:7] AS embedding
                FROM '{sample_data}/sf0.001/embeddings.parquet'"""
        )
        conn.table("embeddings").write_parquet(str(tmp_path / "embeddings.parquet"))
        expected = sorted(conn.sql(definitions.EMBEDDING_GROUPS_SQL).fetchall())
    assert collect_sorted_rows(
        queries.embedding_groups(spark, str(tmp_path))
    ) == expected and not all(row[3] for row in expected)


@pytest.mark.parametrize(
    ("query", "table", "definition"),
    [
        (queries.vector_codes, "embeddings", definitions.VECTOR_CODES_SQL),
        (queries.infill_examples, "documents", definitions.INFILL_EXAMPLES_SQL),
    ],
    ids=["vector_codes", "infill_examples"],
)
def test_query_matches_reference_sql(
    spark, sample_data, tmp_path, query, table, definition
):
    nullable_column = {"embeddings": "label", "documents": "text"}[table]
    with duckdb.connect() as conn:
        conn.sql(
            f"""CREATE TABLE {table} AS SELECT * REPLACE (if(#1 % 7 = 0, NULL, {nullable_column}) AS {nullable_column})
                FROM '{sample_data}/sf0.001/{table}.parquet'"""
        )
        conn.table(table).write_parquet(str(tmp_path / f"{table}.parquet"))
        assert collect_sorted_rows(query(spark, str(tmp_path))) == sorted(
            conn.sql(definition).fetchall()
        )
