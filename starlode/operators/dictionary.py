"""Dictionary encoding: dense integer codes for ids of any orderable type."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    monotonically_increasing_id,
    posexplode,
    when,
)

from starlode.operators.ranking import number_rows
from starlode.operators.skew import KeyStats, skew_join
from starlode.scratch import materialize
from starlode.session import run_concurrently


@dataclass(frozen=True)
class Dictionary:
    """A lookup ``table`` with an id column and a zero-based code column, in ascending id order."""

    table: DataFrame
    stats: KeyStats | None = None

    @classmethod
    def of(cls, df: DataFrame, id_column: str, code_column: str) -> "Dictionary":
        """Build a dictionary of the non-null ids in ``id_column``, coded as ``code_column``."""
        stats = KeyStats.of(df.dropna(subset=id_column), id_column)
        return cls(
            number_rows(stats.table.select(id_column), [id_column], code_column), stats
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Dictionary":
        """Load a dictionary whose ``table`` was written to ``path`` as Parquet."""
        return cls(spark.read.parquet(path))

    def __len__(self) -> int:
        return self.stats.n_keys if self.stats else self.table.count()

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the code for each row's id, dropping rows whose id is unknown."""
        if self.stats:
            return self.stats.join(df, self.table)
        return skew_join(df, self.table, self.table.columns[0])

    def decode(self, df: DataFrame, **column_mapping: str) -> DataFrame:
        """Add the id for each row's code, dropping rows whose code is unknown.

        Column names default to those in ``table``; pass ``id_column=code_column`` to override them.
        """
        for id_column, code_column in column_mapping.items() or [self.table.columns]:
            df = skew_join(df, self.table.toDF(id_column, code_column), code_column)
        return df

    def decode_lists(
        self, df: DataFrame, codes_column: str, ids_column: str
    ) -> DataFrame:
        """Decode the array ``codes_column`` into a new array ``ids_column``, preserving order.

        A null or unknown code decodes to null; null and empty arrays are preserved. Only positions
        and codes are joined, and a skew join splits up codes that occur in very many arrays.
        """
        indexed_df = materialize(df.withColumn("_row", monotonically_increasing_id()))
        exploded = indexed_df.select(
            "_row", posexplode(codes_column).alias("position", "code")
        )
        id_arrays = (
            skew_join(exploded, self.table.toDF("id", "code"), "code", "left")
            .groupBy("_row")
            .agg(expr("sort_array(collect_list(struct(position, id))).id AS _ids"))
        )
        decoded = when(col(codes_column).isNotNull(), coalesce("_ids", array()))
        return (
            indexed_df.join(id_arrays, "_row", "left")
            .withColumn(ids_column, decoded)
            .drop("_row", "_ids")
        )


def build_dictionaries(df: DataFrame, **code_columns: str) -> list[Dictionary]:
    """Build one dictionary per ``id_column=code_column`` argument, concurrently."""
    builders = [
        lambda columns=columns: Dictionary.of(df, *columns)
        for columns in code_columns.items()
    ]
    return run_concurrently(df.sparkSession, *builders)
