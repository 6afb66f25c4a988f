"""Document-level quality rules and host-level blocking.

A host whose documents mostly fail the rules is blocked entirely. Its failure rate is first shrunk towards the
mean across hosts using an empirical beta prior, so that two bad pages don't get a small host blocked.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql import exprs, quoted
from loanloom.llm.arrays import (
    IS_SPACE,
    byte_lookup_table,
    count_per_segment,
    to_buffers,
    parent_indices,
    to_struct_array,
    runs,
    substrings,
)
from loanloom.llm.documents import TEXT_BYTES, expand_struct, text_udf
from loanloom.operators.joins import spread_join
from loanloom.scratch import materialize

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW = 3
# Bounds on the prior's strength, in pseudo-documents, regardless of the variance between hosts.
LEAST_PRIOR_STRENGTH = 2.0
MOST_PRIOR_STRENGTH = 1000.0

_IS_SYMBOL = byte_lookup_table(b"#*$%&|<>")
_STARTS_WORD_CHARACTER = ~(IS_SPACE | byte_lookup_table(range(0x80, 0xC0)))


class QualityRules(NamedTuple):
    """Quality thresholds. Short or repetitive documents are dropped; all four rules count towards host failures."""

    least_words: int = 50
    most_repeat_percent: int = 50
    most_symbol_percent: int = 10
    most_duplicate_lines_per_100_words: int = 3
    most_host_failure_rate: float = 0.5

    @property
    def base_failed(self) -> str:
        return f"(n_words < {self.least_words} OR 100 * n_repeat_words > {self.most_repeat_percent} * n_words)"

    @property
    def any_failed(self) -> str:
        symbols_failed = f"100 * n_symbols > {self.most_symbol_percent} * word_chars"
        lines_failed = (
            f"100 * n_dup_lines > {self.most_duplicate_lines_per_100_words} * n_words"
        )
        return f"({self.base_failed} OR {symbols_failed} OR {lines_failed})"


def compute_document_metrics(docs: DataFrame, host_col: str = "source") -> DataFrame:
    """Return ``doc_id``, ``host`` and the ``METRIC_COLUMNS`` for each row. Words are split on ASCII whitespace.

    * ``word_chars``: code points in words;
    * ``n_symbols``: characters among ``#*$%&|<>``;
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words in a trigram that occurs more than once, including its first occurrence.

    All metrics are zero for a null or empty text.
    """
    metrics = text_udf(
        _compute_text_metrics, ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    )(F.expr(TEXT_BYTES))
    return docs.select(
        "doc_id", F.expr(f"{quoted(host_col)} AS host"), expand_struct(metrics)
    )


def evaluate_hosts(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``documents``, ``failures``, smoothed ``host_failure_rate`` and ``host_blocked`` per non-null ``host``."""
    count_exprs = exprs(
        "count(*) AS documents", f"count_if({rules.any_failed}) AS failures"
    )
    host_counts = materialize(
        metrics.filter("host IS NOT NULL").groupBy("host").agg(*count_exprs)
    )
    mean, strength = _fit_beta_prior(host_counts)
    rate_expr = f"(failures + {mean * strength!r}D) / (documents + {strength!r}D)"
    return host_counts.selectExpr(
        "*",
        f"{rate_expr} AS host_failure_rate",
        f"{rate_expr} > {rules.most_host_failure_rate!r}D AS host_blocked",
    )


def evaluate_documents(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the ``METRIC_COLUMNS``, ``base_failed``, ``kept``, ``host`` and ``host_failure_rate`` per row.

    A document is kept unless it is too short, is too repetitive, or comes from a blocked host. Null and empty texts
    count as too short. A row with a null host skips the host check, duplicate rows are each counted, ids are passed
    through unchanged, and other columns are ignored.
    """
    metrics = materialize(compute_document_metrics(docs, host_col))
    return spread_join(
        metrics, evaluate_hosts(metrics, rules), ["host"], "left"
    ).selectExpr(
        "doc_id",
        *METRIC_COLUMNS,
        f"{rules.base_failed} AS base_failed",
        f"NOT ({rules.base_failed} OR host_blocked IS TRUE) AS kept",
        "host",
        "host_failure_rate",
    )


def _fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the mean and strength (alpha + beta) of the beta prior on failure rates by the method of moments.

    Hosts are weighted equally, so a very large one can't dominate the prior. Sampling noise alone contributes a
    variance of mean * (1 - mean) / documents; only the excess reflects real differences between hosts.
    """
    mean, variance, noise = host_counts.selectExpr(
        "avg(failures / documents)",
        "var_pop(failures / documents)",
        "avg(1 / documents)",
    ).first()
    if mean in (None, 0, 1) or noise == 1:
        return mean or 0.0, MOST_PRIOR_STRENGTH
    correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    strength = 1 / correlation - 1 if correlation > 0 else MOST_PRIOR_STRENGTH
    return mean, min(max(strength, LEAST_PRIOR_STRENGTH), MOST_PRIOR_STRENGTH)


def _compute_text_metrics(texts: pa.Array) -> pa.Array:
    data, offsets = to_buffers(texts)
    starts, ends, word_offsets = runs(~IS_SPACE[data], offsets)
    return to_struct_array(
        n_words=np.diff(word_offsets),
        word_chars=count_per_segment(_STARTS_WORD_CHARACTER[data], offsets),
        n_symbols=count_per_segment(_IS_SYMBOL[data], offsets),
        n_dup_lines=_count_duplicate_lines(data, offsets, starts),
        n_repeat_words=_count_repeated_words(
            _factorize(substrings(data, starts, ends)), word_offsets
        ),
    )


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode the values as integer codes below ``len(values)``, one code per distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _count_duplicate_lines(
    data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray
) -> np.ndarray:
    starts, ends, line_offsets = runs(data != ord("\n"), offsets)
    is_duplicate = np.searchsorted(word_starts, starts) < np.searchsorted(
        word_starts, ends
    )
    line_keys = parent_indices(line_offsets) * len(starts) + _factorize(
        substrings(data, starts, ends)
    )
    is_duplicate[np.unique(line_keys, return_index=True)[1]] = False
    return count_per_segment(is_duplicate, line_offsets)


def _count_repeated_words(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    text_indices = parent_indices(offsets)
    starts = np.flatnonzero(
        np.arange(len(word_ids)) + REPEAT_WINDOW <= offsets[text_indices + 1]
    )
    ngram_ids = text_indices[starts]
    for step in range(REPEAT_WINDOW):
        ngram_ids = _factorize(ngram_ids * len(word_ids) + word_ids[starts + step])
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True
    return count_per_segment(is_repeated, offsets)
