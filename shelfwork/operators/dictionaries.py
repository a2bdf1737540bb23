"""Dictionary-encode codes as integer ids, which are far smaller in shuffles and scratch tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from shelfwork.storage.scratch import materialize


@dataclass(frozen=True)
class Dictionary:
    """An order-preserving mapping from ``_code`` to ``_number``, so tie-breaking is unchanged."""

    entries: DataFrame

    def encode(self, df: DataFrame, *columns: str, how: str = "left") -> DataFrame:
        """Encode ``columns`` as ids. An inner join drops rows with null or unknown codes."""
        return self._swap(df, columns, "_code", "_number", how)

    def decode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Decode ``columns`` back to their original codes."""
        return self._swap(df, columns, "_number", "_code", "left")

    def _swap(
        self, df: DataFrame, columns: tuple, from_col: str, to_col: str, how: str
    ) -> DataFrame:
        for column in columns:
            joined = df.join(
                self.entries.withColumnRenamed(from_col, column), column, how
            )
            df = joined.withColumn(column, col(to_col)).select(df.columns)
        return df


def build_dictionary(codes: DataFrame) -> Dictionary:
    """Assign an id to each distinct value of a single column. Nulls get no id and stay null."""
    sorted_codes = codes.toDF("_code").dropna().distinct().sort("_code")
    return Dictionary(
        materialize(sorted_codes.withColumn("_number", monotonically_increasing_id()))
    )
