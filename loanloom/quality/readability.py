"""Detect raw dates and numbers that staging cannot parse, and infer the formats of date columns."""

from pyspark.sql import DataFrame

from loanloom.functions.parsing import id_to_string, parse_date
from loanloom.functions.sql import exprs, stack, text
from loanloom.models.staging import stage_feed, text_parse_exprs
from loanloom.operators.rows import union_all
from loanloom.quality.profile import value_counts
from loanloom.sources.feeds import Feed, Sources, resolve_feeds

# Candidate formats for date columns. Ties are broken by list order.
DATE_FORMATS = (
    "YYYY-MM-DD",
    "YYYY-DD-MM",
    "MM/DD/YYYY",
    "DD/MM/YYYY",
    "MM-DD-YYYY",
    "DD-MM-YYYY",
)


class UnparseableValueError(ValueError):
    """Raised when a feed contains a date or number that staging cannot parse."""


def _unparseable_conditions(feed: Feed) -> dict[str, str]:
    return {
        column: f"({column} IS NOT NULL AND {expr} IS NULL)"
        for column, expr in text_parse_exprs(feed).items()
    }


def has_unparseable_value(feed: Feed) -> str:
    """Return a SQL predicate, never null, that is true if any non-null value in a raw row would parse to null."""
    return f"({' OR '.join(_unparseable_conditions(feed).values())})"


def stage_parseable(raw: DataFrame, feed: Feed) -> DataFrame:
    """Stage a raw feed, dropping rows in which any non-null value parses to null."""
    non_null_count = " + ".join(
        f"int({column} IS NOT NULL)" for column in text_parse_exprs(feed)
    )
    staged = stage_feed(
        raw.selectExpr("*", f"{non_null_count} AS _raw_values"),
        feed,
        keep=["_raw_values"],
    )
    # Filter with explode: Spark would push a plain filter below the projection and parse every value twice.
    valid = staged.selectExpr(
        "*",
        f"explode(if({non_null_count} = _raw_values, array(true), NULL)) AS _is_readable",
    )
    return valid.drop("_raw_values", "_is_readable")


def find_unparseable_values(sources: Sources) -> DataFrame:
    """Return one row per raw value that staging cannot parse, with its feed, loan and column."""

    def check_feed(feed: Feed, raw: DataFrame) -> DataFrame:
        reasons = {
            column: "bad_date" if column in feed.date_readers else "bad_number"
            for column in raw.columns
        }
        checks = (
            (
                text(column),
                f"if({is_unparseable}, string({column}), NULL)",
                text(reasons[column]),
            )
            for column, is_unparseable in _unparseable_conditions(feed).items()
        )
        return raw.selectExpr(
            f"{text(feed.name)} AS source_system",
            f"{id_to_string('id', raw.schema['id'].dataType)} AS loan_id",
            stack(checks, "column_name", "raw_value", "reason"),
        )

    return union_all(
        check_feed(feed, raw) for feed, raw in resolve_feeds(sources)
    ).filter("raw_value IS NOT NULL")


def raise_if_unparseable(sources: Sources) -> None:
    """Raise ``UnparseableValueError`` for the first value returned by ``find_unparseable_values``, if any."""
    error = find_unparseable_values(sources).first()
    if error:
        raise UnparseableValueError(
            f"feed {error.source_system}, loan {error.loan_id}: can't read {error.raw_value!r} as {error.column_name}"
        )


def count_date_format_matches(sources: Sources) -> DataFrame:
    """Count the values matching each of ``DATE_FORMATS`` per string date column, and flag the best format.

    The time component is ignored. Dates are deduplicated first, so each is parsed once per format.
    """
    date_exprs = {
        feed.name: {
            column: f"substring_index(trim({column}), ' ', 1)"
            for column in feed.date_readers
        }
        for feed, _ in resolve_feeds(sources)
    }
    format_checks = (
        (
            str(position),
            text(date_format),
            f"{parse_date('value', date_format)} IS NOT NULL",
        )
        for position, date_format in enumerate(DATE_FORMATS)
    )
    counts = (
        value_counts(sources, date_exprs)
        .selectExpr("*", stack(format_checks, "position", "layout", "fits"))
        .groupBy("source_system", "column_name", "position", "layout")
        .agg(
            *exprs(
                "sum(if(value IS NULL, 0, copies)) AS value_count",
                "sum(if(fits, copies, 0)) AS match_count",
            )
        )
    )
    rank = "row_number() OVER (PARTITION BY source_system, column_name ORDER BY match_count DESC, position)"
    return counts.selectExpr(
        "* EXCEPT (position)", f"match_count > 0 AND {rank} = 1 AS is_best"
    )
