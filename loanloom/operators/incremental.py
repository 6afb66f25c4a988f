"""Incremental load operators: high-watermark filtering and upserts by key."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from loanloom.functions.sql import quoted, timestamp_literal
from loanloom.operators.joins import (
    MAY_MATCH,
    BLOOM_FILTER_WORDS,
    with_bloom_match,
    spread_join,
)
from loanloom.operators.sizing import estimate_size_bytes, fits_broadcast

# Default watermark for a table with no update timestamps yet.
MIN_WATERMARK = datetime(1900, 1, 1)
UPDATE_TIME = "last_updated"
# At about 16 keys per word, the Bloom filter no longer rules out enough rows to justify a second scan.
MAX_BLOOM_KEY_BYTES = 16 * 8 * BLOOM_FILTER_WORDS


def get_high_watermark(stored: DataFrame, column: str = UPDATE_TIME) -> datetime:
    """Return the latest update timestamp, or ``MIN_WATERMARK`` if there is none."""
    return stored.selectExpr(f"max({quoted(column)})").first()[0] or MIN_WATERMARK


def is_after_watermark(watermark: datetime | None, column: str = UPDATE_TIME) -> str:
    """Build a SQL predicate for rows strictly after the watermark. It evaluates to null for a null timestamp."""
    return f"({quoted(column)} > {timestamp_literal(watermark or MIN_WATERMARK)})"


def filter_after_watermark(
    df: DataFrame, watermark: datetime | None, column: str = UPDATE_TIME
) -> DataFrame:
    """Return the rows after the watermark. Rows at the watermark or with a null timestamp are excluded."""
    return df.filter(is_after_watermark(watermark, column))


def narrowed(stored: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Prefilter a large table with a Bloom filter on ``keys`` to reduce a join's shuffle. Non-matches may remain."""
    return (
        stored
        if fits_broadcast(stored)
        else with_bloom_match(stored, keys, key).filter(MAY_MATCH).drop(MAY_MATCH)
    )


def without_keys(
    stored: DataFrame, keys: DataFrame, key: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the stored rows whose key is not in ``keys`` (anti join).

    If the keys are too large to broadcast but fit a Bloom filter, definite non-matches bypass the shuffle.
    """
    keys = keys.select(*key)
    anti_join = partial(spread_join, key=key, how="left_anti", null_safe=null_safe)
    if fits_broadcast(keys):
        return anti_join(stored, keys)
    if estimate_size_bytes(keys) > MAX_BLOOM_KEY_BYTES:
        return anti_join(stored, keys.distinct())
    flagged = with_bloom_match(stored, keys, key)
    unmatched, candidates = (
        flagged.filter(f"{MAY_MATCH} = {flag}").drop(MAY_MATCH)
        for flag in (False, True)
    )
    return unmatched.unionByName(
        anti_join(candidates, keys.distinct(), count_on=stored)
    )


def with_keys(
    stored: DataFrame, keys: DataFrame, key: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the stored rows whose key is in ``keys`` (semi join). Few non-matching rows are shuffled."""
    keys = keys.select(*key)
    semi_join = partial(spread_join, key=key, how="left_semi", null_safe=null_safe)
    if fits_broadcast(keys):
        return semi_join(stored, keys)
    return semi_join(narrowed(stored, keys, key), keys.distinct(), count_on=stored)


def upsert(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Delete the stored rows whose key is in the batch, then insert the whole batch.

    Unlike MERGE, this accepts duplicate keys in the batch and keeps all their rows. A null key replaces nothing.
    """
    return batch.unionByName(without_keys(stored, batch, key))
