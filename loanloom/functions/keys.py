"""Hash-based surrogate keys and row fingerprints."""

from collections.abc import Sequence

from loanloom.functions.sql import quoted, text

# Placeholder for nulls in a surrogate key. Do not change: existing marts contain keys hashed with this exact string.
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"

FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")


def surrogate_key(*values: str) -> str:
    """Return the lowercase hex MD5 of the values joined by '-'. Deterministic across loads, with no sequence needed."""
    parts = ", ".join(
        f"coalesce(cast({value} AS string), {text(NULL_KEY_PLACEHOLDER)})"
        for value in values
    )
    return f"md5(concat_ws('-', {parts}))"


def row_fingerprint(columns: Sequence[str]) -> list[str]:
    """Return the select expressions for ``FINGERPRINT_COLUMNS``, a 128-bit hash of a row's values.

    The probability of an accidental collision among a trillion distinct rows is about 1e-15.
    """
    # Spark's hash skips nulls, so include a null indicator for each column.
    hash_inputs = [
        *map(quoted, columns),
        *(f"{quoted(column)} IS NULL" for column in columns),
    ]
    return [
        f"xxhash64({text(name)}, {', '.join(hash_inputs)}) AS {name}"
        for name in FINGERPRINT_COLUMNS
    ]
