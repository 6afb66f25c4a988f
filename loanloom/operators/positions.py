"""Positional deletes for Parquet files, so that only key columns need to be shuffled.

Deleted positions are stored as *deletion vectors*: one 64-bit word for each range of 64 rows in a file that contains
a deleted row. Their size doesn't depend on the number or length of the keys. Files are identified by a 64-bit path hash.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.functions.sql import exprs, quoted
from loanloom.operators.incremental import with_keys
from loanloom.operators.joins import spread_join
from loanloom.scratch import measured

# Caps the broadcast deletion vectors (24 bytes per word). Above this, an evenly distributed shuffle join is used.
MAX_BROADCAST_WORDS = 2**22
# Keys are broadcast, directly or as a Bloom filter, only if there are at least this many rows per key.
MIN_ROWS_PER_BROADCAST_KEY = 16

_FILE = "xxhash64(_metadata.file_path) AS _file"
_ROW = "_metadata.row_index AS _row"
_WORD = "shiftright(_row, 6) AS _word"
_BIT = "shiftleft(1L, int(_row & 63))"


def build_deletion_vectors(
    scan_df: DataFrame,
    row_count: int,
    keys: DataFrame,
    key: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Build deletion vectors for the rows whose key is in ``keys``.

    ``scan_df`` must be a direct Parquet scan of ``row_count`` rows.
    """
    keys, key_count = measured(keys.select(*key), "count(*)")
    indexed = scan_df.selectExpr(*map(quoted, key), _FILE, _ROW)
    if not key_count:
        matches = indexed.limit(0)
    elif key_count * MIN_ROWS_PER_BROADCAST_KEY <= row_count:
        matches = with_keys(indexed, keys, key, null_safe)
    else:
        matches = spread_join(
            indexed,
            keys.distinct(),
            key,
            "left_semi",
            null_safe=null_safe,
            may_broadcast=False,
            right_rows=key_count,
        )
    bits = matches.selectExpr("_file", _WORD, f"{_BIT} AS _bit")
    return bits.groupBy("_file", "_word").agg(*exprs("bit_or(_bit) AS _marked"))


def _get_file_paths(scan_df: DataFrame) -> DataFrame:
    return scan_df.filter("_metadata.row_index = 0").selectExpr(
        _FILE, "_metadata.file_path"
    )


def get_affected_paths(scan_df: DataFrame, deletion_vectors: DataFrame) -> DataFrame:
    """Return the ``file_path`` of each file that contains a deleted row."""
    return (
        _get_file_paths(scan_df)
        .join(deletion_vectors.select("_file").distinct(), "_file")
        .select("file_path")
    )


def filter_deletion_vectors(
    scan_df: DataFrame, deletion_vectors: DataFrame
) -> DataFrame:
    """Return the deletion vectors that belong to the scanned files, without reading any data columns."""
    return deletion_vectors.join(_get_file_paths(scan_df), "_file", "left_semi")


def without_marked(
    scan_df: DataFrame, deletion_vectors: DataFrame, max_words: int
) -> DataFrame:
    """Filter out deleted rows in one scan. ``max_words`` is an upper bound on the row count of ``deletion_vectors``."""
    indexed = scan_df.selectExpr("*", _FILE, _ROW).selectExpr("*", _WORD)
    strategy = "broadcast" if max_words <= MAX_BROADCAST_WORDS else "merge"
    joined = indexed.join(deletion_vectors.hint(strategy), ["_file", "_word"], "left")
    return joined.filter(f"(coalesce(_marked, 0) & {_BIT}) = 0").drop(
        "_file", "_word", "_row", "_marked"
    )
