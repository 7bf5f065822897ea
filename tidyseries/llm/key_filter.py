"""A bounded bitmap of keys that lets scans skip rows no join would keep."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyseries.llm.word_hashes import mixed

#: Largest bitmap, 16 MB.  Beyond some 10 million keys it lets more rows pass, never fewer.
MAX_BITS = 1 << 27


def key_bitmap(keys: DataFrame, bits_a_key: int = 16, places: int = 1) -> np.ndarray:
    """Bitmap of a ``bigint`` column of distinct keys; the only thing sent to the driver is the bitmap itself.

    Each key sets ``places`` bits.  Several make other keys pass far less often,
    which counts where a row passes by any one of hundreds of keys.
    """
    count = keys.count()
    bits = min(MAX_BITS, 1 << max(10, (bits_a_key * count).bit_length()))
    key = F.col(keys.columns[0])

    def fill(batches):
        import pyarrow as pa
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            at = np.concatenate([_positions(own, bits, place) for place in range(places)])
            yield pa.RecordBatch.from_arrays([pa.array((at >> 6).astype(np.int64)),
                                              pa.array(np.left_shift(np.uint64(1), (at & 63).astype(np.uint64))
                                                       .view(np.int64))], names=["word", "bit"])

    words = (keys.where(key.isNotNull()).mapInArrow(fill, "word long, bit long")
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    bitmap = np.zeros(bits // 64, np.uint64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bitmap


def _positions(keys: np.ndarray, bits: int, place: int = 0) -> np.ndarray:
    own = keys.astype(np.int64).view(np.uint64) + np.uint64(place * 0x9E3779B97F4A7C15 % (1 << 64))
    return (mixed(own) & np.uint64(bits - 1)).astype(np.int64)


def may_contain(bitmap: np.ndarray, keys: np.ndarray, places: int = 1) -> np.ndarray:
    """True for every key in the bitmap, and for a few others; ``places`` is that of the bitmap."""
    left = np.arange(len(keys))
    for place in range(places):
        at = _positions(keys[left], len(bitmap) * 64, place)
        left = left[(bitmap[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1]
    found = np.zeros(len(keys), bool)
    found[left] = True
    return found
