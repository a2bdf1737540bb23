"""A Bloom filter built with Spark and probed with NumPy.

The filter is only an optimization: a false positive just causes a lookup that finds nothing. Its
size is therefore capped. Past the cap, the false positive rate rises but results do not change.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

KEYS_PER_CELL = 6

# Each cell is 64 bits, so the filter uses at most 64 MB.
MAX_CELLS = 1 << 23


def broadcast_bloom_filter(rows: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter of the 64-bit hashes in ``key``. Each sets two bits in one cell."""
    num_cells = min(1 << (rows.count() // KEYS_PER_CELL).bit_length(), MAX_CELLS)
    mask_sql = "shiftleft(1L, int(key >>> 58)) | shiftleft(1L, int((key >>> 52) & 63))"
    nonzero_cells = (
        rows.groupBy(expr(f"int(key & {num_cells - 1}) AS cell"))
        .agg(expr(f"bit_or({mask_sql}) AS bits"))
        .toArrow()
    )
    cells = np.zeros(num_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return rows.sparkSession.sparkContext.broadcast(cells.view(np.uint64))


def might_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is False for keys that are definitely not in the filter."""
    cells = bloom_filter[keys.view(np.int64) & (len(bloom_filter) - 1)]
    first_bit = keys >> np.uint64(58)
    second_bit = (keys >> np.uint64(52)) & np.uint64(63)
    return ((cells >> first_bit) & (cells >> second_bit) & np.uint64(1)).astype(bool)
