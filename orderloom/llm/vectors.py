"""Validate, deduplicate and group embeddings by dimension so that they can be compared."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last

from orderloom.llm.batches import to_matrix
from orderloom.llm.frames import bounded_sample
from orderloom.operators.ranking import first_within
from orderloom.sources.storage import checkpoint

_IS_VALID_VECTOR_SQL = "forall(embedding, x -> abs(double(x)) < double('inf')) AND exists(embedding, x -> x <> 0)"


def vectors_by_id(embeddings_df: DataFrame) -> DataFrame:
    """Return one (id, vector) row for each non-null vec_id in `embeddings_df` (vec_id, embedding).

    The vector is set to null if it is all zeros or has a null or non-finite component. For duplicate ids, the valid
    vector that sorts first is kept.
    """
    vectors_df = embeddings_df.selectExpr(
        "bigint(vec_id) AS id", f"if({_IS_VALID_VECTOR_SQL}, embedding, NULL) AS vector"
    )
    return first_within(
        vectors_df.filter("id IS NOT NULL"), ["id"], [asc_nulls_last("vector")]
    )


@dataclass(frozen=True)
class Vectors:
    """A set of `count` materialised `rows`, each with a unique `id` and a `vector` of dimension `width`."""

    rows: DataFrame
    count: int
    width: int

    @classmethod
    def by_width(cls, df: DataFrame) -> dict[int, "Vectors"]:
        """Group the non-null vectors in `df` by dimension, since only vectors of equal dimension can be compared."""
        df, width_col = checkpoint(df.filter("vector IS NOT NULL")), F.size("vector")
        counts = sorted(df.groupBy(width_col).count().collect())
        return {
            width: cls(df.filter(width_col == width), count, width)
            for width, count in counts
        }

    def sample(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Sample up to `size` rows by the hash of their id, and return their ids and vector matrix."""
        sampled = bounded_sample(
            self.rows.select("id", "vector"), "id", size, self.count
        )
        return sampled["id"].to_numpy(), to_matrix(sampled["vector"], self.width)

    def schema_with(self, extra_columns: str) -> str:
        """Return the DDL schema of `rows` with `extra_columns` appended."""
        return ", ".join(
            [
                *(f"{name} {data_type}" for name, data_type in self.rows.dtypes),
                extra_columns,
            ]
        )
