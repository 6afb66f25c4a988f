"""Staging: cast raw rows from any feed to a common schema. This is only a projection; no rows are merged or dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.functions.parsing import id_to_string, parse_flag, parse_number
from loanloom.functions.sql import quoted, text
from loanloom.operators.rows import union_all
from loanloom.schemas import NUMBER_COLUMNS, RAW_COLUMNS, STAGED_COLUMNS
from loanloom.sources.feeds import Feed, Sources, validate_schema, resolve_feeds

STAGING_TABLE = "stg_loans_union"
LOAN_KEY = ("loan_id",)


def text_parse_exprs(feed: Feed) -> dict[str, str]:
    """Return the SQL parsing expression for each date or numeric column that the feed delivers as a string."""
    return {
        **feed.date_readers,
        **{column: parse_number(column) for column in NUMBER_COLUMNS},
    }


def _staging_select_exprs(raw: DataFrame, feed: Feed) -> list[str]:
    """Build the select expressions for the known columns that are present in ``raw``."""
    column_types = {field.name: field.dataType for field in raw.schema}
    parse_exprs = {
        **{
            column: id_to_string(column, column_types[column])
            for column in ("id", "member_id")
            if column in column_types
        },
        "last_updated": "try_cast(last_updated AS timestamp_ntz)",
        "is_deleted": parse_flag("is_deleted"),
        **text_parse_exprs(feed),
    }
    select_exprs = [
        f"{parse_exprs.get(column, f'cast({column} AS string)')} AS {staged_name}"
        for column, staged_name in zip(RAW_COLUMNS, STAGED_COLUMNS)
        if column in column_types
    ]
    return [*select_exprs, f"{text(feed.name)} AS source_system"]


def stage_feed(raw: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    """Cast raw rows to the staging schema, with ``keep`` columns first. Unparseable dates and numbers become null."""
    validate_schema(raw, feed)
    return raw.selectExpr(*map(quoted, keep), *_staging_select_exprs(raw, feed))


def stage_with_schema_drift(raw: DataFrame, feed: Feed) -> DataFrame:
    """Stage rows while allowing schema drift: missing columns are omitted, and new columns are appended unchanged."""
    new_columns = [
        quoted(column) for column in raw.columns if column not in RAW_COLUMNS
    ]
    return raw.selectExpr(*_staging_select_exprs(raw, feed), *new_columns)


def stage_all(sources: Sources) -> DataFrame:
    """Stage and union all feeds, tagging each row with its ``source_system``."""
    return union_all(stage_feed(raw, feed) for feed, raw in resolve_feeds(sources))


def filter_active(staged: DataFrame) -> DataFrame:
    """Return the rows that aren't soft-deleted."""
    return staged.filter("NOT is_deleted")
