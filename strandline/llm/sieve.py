"""A size-bounded Bloom filter for dropping hashes during a scan that an exact join would later discard."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps the filter at 16 MB. A saturated filter has more false positives, which costs time but does not affect results.
MAX_CELLS = 1 << 21

# Offsets of the 6-bit fields in a hash. Each field selects one bit to set in the hash's 64-bit cell.
_BIT_FIELDS = (40, 46, 52)


def build_bloom_filter(hashes: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter from a single column of well-mixed 64-bit hashes. Evaluates `hashes` twice."""
    n_cells = min(1 << (4 * hashes.count()).bit_length(), MAX_CELLS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {offset}) & 63))" for offset in _BIT_FIELDS
    )
    populated_cells = (
        hashes.toDF("hash")
        .groupBy(F.expr(f"hash & {n_cells - 1} AS cell"))
        .agg(F.expr(f"bit_or({bitmask_sql}) AS bits"))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[populated_cells["cell"].to_numpy()] = populated_cells["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(cells.view(np.uint64))


def probe_bloom_filter(sieve: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter `sieve`. There are no false negatives."""
    cells = sieve.value[hashes.view(np.int64) & (len(sieve.value) - 1)]
    for offset in _BIT_FIELDS:
        cells *= (cells >> ((hashes >> offset) & 63)) & 1
    return np.flatnonzero(cells)
