"""Join prefiltering, so that rows that cannot match do not have to be shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# Maximum number of rows in the broadcast key bitmap. Each holds a cell index and its bits.
BITMAP_CELLS = 1 << 20


def bitmap_prefilter(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Add a ``may_be_listed`` column that is true for every row whose ``key`` is in ``lookup_df``.

    The flag comes from a hashed bitmap of bounded size. Its false positive rate grows with the
    number of lookup keys, so flagged rows must still be verified with an exact join.
    """
    cell_sql = f"pmod(xxhash64({key}), {BITMAP_CELLS})"
    mask_sql = f"shiftleft(1L, int(xxhash64({key}) >>> 58))"
    bitmap_df = lookup_df.groupBy(expr(f"{cell_sql} AS cell")).agg(
        expr(f"bit_or({mask_sql}) AS bits")
    )
    joined_df = rows.join(broadcast(bitmap_df), expr(f"{cell_sql} = cell"), "left")
    return joined_df.selectExpr(
        *rows.columns, f"ifnull(bits & {mask_sql}, 0) != 0 AS may_be_listed"
    )
