"""Slowly changing dimension (SCD) Type 2 operators that determine which versions a load opens and closes."""

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from loanloom.functions.sql import exprs, quoted, timestamp_literal
from loanloom.operators.incremental import narrowed
from loanloom.operators.joins import spread_join
from loanloom.operators.rows import repeat_spread
from loanloom.operators.sizing import fits_broadcast
from loanloom.scratch import materialize, measured

VALIDITY_COLUMNS = ("valid_from", "valid_to", "is_current")


class ChangeSet(NamedTuple):
    """The ``rows`` that a load inserts, and the ``reopened`` keys whose stored rows they replace, if any."""

    rows: DataFrame
    reopened: DataFrame | None


def open_versions(df: DataFrame, load_time: datetime) -> DataFrame:
    """Add validity columns that mark the rows as current, open-ended versions starting at the load time."""
    return df.selectExpr(
        "*",
        f"{timestamp_literal(load_time)} AS valid_from",
        "cast(NULL AS timestamp_ntz) AS valid_to",
        "true AS is_current",
    )


def close_versions(versions: DataFrame, load_time: datetime) -> DataFrame:
    """Expire the versions at the load time."""
    return versions.selectExpr(
        "* EXCEPT (valid_to, is_current)",
        f"{timestamp_literal(load_time)} AS valid_to",
        "false AS is_current",
    )


def build_change_set(
    stored: DataFrame,
    source: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    load_time: datetime,
) -> ChangeSet:
    """Build the rows to upsert into a stored dimension, each labelled with a ``change_type``.

    Either side may have several rows per key, and duplicate source rows count once. A current row and a source row
    with the same key *differ* if a tracked column is non-null in both and unequal. The change types are:

    * 'new': the source rows of keys without a current row;
    * 'reopened': the source rows of keys with a differing pair;
    * 'closed': one expired copy of the current row per differing pair.

    Pairs are counted without a pairwise join, so the cost of a hot key is proportional to its share of the output.
    """
    current = stored.filter("is_current")
    columns = [quoted(column) for column in source.columns]
    if not tracked_cols:
        new_rows = source.join(current, key, "left_anti").distinct()
        return ChangeSet(new_rows.selectExpr(*columns, "'new' AS change_type"), None)

    combined = source.selectExpr("*", "false AS _stored").unionByName(
        current.selectExpr("*", "true AS _stored"), allowMissingColumns=True
    )
    affected_keys, any_changed = measured(
        _find_new_and_changed_keys(combined, key, tracked_cols), "any(_known)"
    )
    if not any_changed:
        new_rows = _filter_by_keys(source, affected_keys, key)
        return ChangeSet(new_rows.selectExpr(*columns, "'new' AS change_type"), None)
    affected_rows = materialize(_filter_by_keys(combined, affected_keys, key))
    opened = affected_rows.filter("NOT _stored").selectExpr(
        *columns, "if(_known, 'reopened', 'new') AS change_type"
    )
    reopened = affected_rows.filter("_known AND NOT _stored")
    diff_counts = _with_differing_count(
        affected_rows.filter("_stored"), reopened, key, tracked_cols
    )
    closed = close_versions(repeat_spread(diff_counts, "_differing"), load_time)
    return ChangeSet(
        opened.union(closed.selectExpr(*columns, "'closed' AS change_type")), reopened
    )


def _filter_by_keys(df: DataFrame, affected_keys: DataFrame, key: str) -> DataFrame:
    """Return the distinct rows of the affected keys with their ``_known`` flag. Few non-matching rows are shuffled."""
    candidates = (
        df if fits_broadcast(affected_keys) else narrowed(df, affected_keys, [key])
    )
    return spread_join(candidates, affected_keys, [key], count_on=df).distinct()


def _find_new_and_changed_keys(
    combined: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return the new and changed keys, with ``_known`` set for those that already have a current row.

    Values are compared by 64-bit hash, because Spark sorts all rows twice to compute the min and max of strings.
    Hashes are only compared within one key and column, so the probability of missing a change is about 5e-20.
    """
    columns = [quoted(column) for column in tracked_cols]
    hashes = (
        f"if({column} IS NULL, NULL, xxhash64({column})) AS {column}"
        for column in columns
    )
    is_changed = " OR ".join(map(_any_pair_differs, columns))
    hashed = combined.selectExpr(quoted(key), "_stored", *hashes)
    key_flags = hashed.groupBy(key).agg(
        *exprs("any(_stored) AS _known", f"({is_changed}) AS _changed")
    )
    return key_flags.filter("_changed OR NOT _known").drop("_changed")


def _any_pair_differs(column: str) -> str:
    """Build an aggregate predicate that is true if both sides have a non-null value and not all values are equal."""
    both_non_null = f"any(_stored AND {column} IS NOT NULL) AND any(NOT _stored AND {column} IS NOT NULL)"
    return f"({both_non_null} AND min({column}) <> max({column}))"


def _with_differing_count(
    current: DataFrame, source: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Add to each current row the number of source rows with the same key that differ from it.

    This is the total minus the matching rows, which are found by an equi-join on wildcard patterns. For each column,
    a source row emits its value ('missing' if null) and 'any'. A current row probes for its value and 'missing' if
    it is non-null, and for 'any' otherwise. Two matching rows join on exactly one pattern.
    """
    pattern_cols = [f"_pattern{index}" for index in range(len(tracked_cols))]
    null_mask = " + ".join(
        f"if({quoted(column)} IS NULL, {2**bit}, 0)"
        for bit, column in enumerate(tracked_cols)
    )

    def with_patterns(
        df: DataFrame, min_choice: int, build_pattern: Callable[[str, str], str]
    ) -> DataFrame:
        """Explode into one row per ``_choice`` bitmask, whose bits select one of two patterns for each column."""
        exploded = df.selectExpr(
            "*",
            f"explode(sequence({min_choice}, {2 ** len(tracked_cols) - 1})) AS _choice",
        )
        values = (
            f"concat('=', cast({quoted(column)} AS string))" for column in tracked_cols
        )
        pattern_exprs = (
            build_pattern(value, f"getbit(_choice, {bit}) = 1")
            for bit, value in enumerate(values)
        )
        return exploded.selectExpr(
            "*",
            *(f"{expr} AS {alias}" for expr, alias in zip(pattern_exprs, pattern_cols)),
        )

    source_patterns = with_patterns(
        source, 0, lambda value, bit: f"if({bit}, coalesce({value}, 'missing'), 'any')"
    )
    # A choice of -1 matches all source rows of the key, which gives the total.
    probe_patterns = with_patterns(
        current,
        -1,
        lambda value, bit: f"if(_choice < 0 OR {value} IS NULL, 'any', if({bit}, {value}, 'missing'))",
    ).filter(f"_choice < 0 OR (_choice & ({null_mask})) = 0")
    pattern_counts = source_patterns.groupBy(key, *pattern_cols).agg(
        *exprs("count(*) AS _offers")
    )
    matched = spread_join(probe_patterns, pattern_counts, [key, *pattern_cols])
    return matched.groupBy(*current.columns).agg(
        *exprs("sum(if(_choice < 0, _offers, -_offers)) AS _differing")
    )


def compute_history_changes(
    stored: DataFrame, snapshot: DataFrame, key: str, load_time: datetime
) -> DataFrame:
    """Return the versions that a load closes and opens in a full-history dimension.

    ``snapshot`` has one open version per existing key. Any difference counts as a change, including null versus
    non-null, and keys missing from the snapshot are closed.
    """
    value_cols = [
        column
        for column in snapshot.columns
        if column != key and column not in VALIDITY_COLUMNS
    ]
    combined = (
        stored.filter("is_current")
        .selectExpr("*", "true AS _stored")
        .unionByName(snapshot.selectExpr("*", "false AS _stored"))
    )
    unmatched = (
        combined.groupBy(key, *value_cols)
        .agg(
            *exprs(
                "min(valid_from) AS valid_from",
                "any(_stored) AS _stored",
                "count(*) AS _sides",
            )
        )
        .filter("_sides = 1")
    )
    return unmatched.selectExpr(
        "* EXCEPT (_stored, _sides)",
        f"if(_stored, {timestamp_literal(load_time)}, NULL) AS valid_to",
        "NOT _stored AS is_current",
    )
