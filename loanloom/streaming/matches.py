"""Streaming job that matches database and API records for the same loan update."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loanloom.functions.sql import exprs, column_list, text, timestamp_literal
from loanloom.models.staging import LOAN_KEY, stage_all
from loanloom.operators.incremental import MIN_WATERMARK, narrowed
from loanloom.operators.joins import many_to_many_join
from loanloom.operators.rows import repeat_spread
from loanloom.scratch import materialize
from loanloom.sources.feeds import API, SQLSERVER
from loanloom.storage.warehouse import Warehouse
from loanloom.streaming.runner import MicroBatch, start

FEED_REPORTS = "stg_feed_reports"
FEED_MATCHES = "feed_matches"
MATCH_HOURS = 72

_COMPARED_COLUMNS = ("loan_status", "member_id", "total_payment")
_REPORT_STRUCT = (
    f"struct(last_updated, {column_list(_COMPARED_COLUMNS)}, copies, batch_no)"
)


def match_feeds(
    warehouse: Warehouse,
    database_rows: DataFrame,
    service_rows: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append each pair of database and API rows for the same loan, at most ``MATCH_HOURS`` apart, to ``FEED_MATCHES``.

    All records are retained in ``FEED_REPORTS`` because a match can arrive at any time. Each batch scans that table
    once and prunes it to the loans in the batch.
    """
    reports_table = warehouse.staging(FEED_REPORTS)
    matches_table = warehouse.mart(FEED_MATCHES)

    def process_batch(batch: MicroBatch) -> None:
        counts_df = batch.rows.groupBy(*batch.rows.columns).agg(
            *exprs("count(*) AS copies")
        )
        batch.append(
            reports_table, counts_df.selectExpr("*", f"{batch.number}L AS batch_no")
        )
        pruned_reports_df = materialize(
            narrowed(reports_table.read(), batch.rows, LOAN_KEY)
        )
        batch.append(
            matches_table, _match_reports_for_batch(batch.number, pruned_reports_df)
        )

    stream_df = (
        stage_all({SQLSERVER.name: database_rows, API.name: service_rows})
        .filter("loan_id IS NOT NULL AND last_updated IS NOT NULL")
        .selectExpr(
            "loan_id",
            f"source_system = {text(API.name)} AS from_service",
            "last_updated",
            *_COMPARED_COLUMNS,
        )
    )
    return start(warehouse, FEED_MATCHES, stream_df, process_batch, every)


def _time_bucket_expr(offset_hours: int) -> str:
    hours_expr = f"timestampdiff(HOUR, {timestamp_literal(MIN_WATERMARK)}, last_updated + INTERVAL {offset_hours} HOURS)"
    return f"floor({hours_expr} / {2 * MATCH_HOURS})"


def _match_reports_for_batch(batch_id: int, reports_df: DataFrame) -> DataFrame:
    """Return the matched pairs whose second record arrived in the given batch.

    The join key includes the loan and a time bucket, so a record isn't compared with the loan's entire history.
    Duplicate records are joined once, and the resulting pair is replicated afterwards.
    """
    incoming_df = reports_df.filter(f"batch_no = {batch_id}").selectExpr(
        "loan_id",
        "NOT from_service AS from_service",
        f"explode(sequence({_time_bucket_expr(-MATCH_HOURS)}, {_time_bucket_expr(MATCH_HOURS)})) AS slot",
        f"{_REPORT_STRUCT} AS arrived",
    )
    candidates_df = reports_df.selectExpr(
        "loan_id",
        "from_service",
        f"{_time_bucket_expr(0)} AS slot",
        f"{_REPORT_STRUCT} AS partner",
    )
    pairs_df = (
        many_to_many_join(
            candidates_df, incoming_df, ["loan_id", "from_service", "slot"]
        )
        .filter(
            f"abs(arrived.last_updated - partner.last_updated) <= INTERVAL {MATCH_HOURS} HOURS"
        )
        # Records from the same batch match in both directions, so keep only one.
        .filter("partner.batch_no < arrived.batch_no OR from_service")
        .selectExpr(
            "loan_id",
            "if(from_service, arrived, partner) AS db",
            "if(from_service, partner, arrived) AS api",
        )
    )
    matches_df = pairs_df.selectExpr(
        "loan_id",
        "db.last_updated AS sqlserver_updated",
        "api.last_updated AS api_updated",
        "db.loan_status AS sqlserver_status",
        "api.loan_status AS api_status",
        f"{' AND '.join(f'db.{column} <=> api.{column}' for column in _COMPARED_COLUMNS)} AS agrees",
        "db.copies * api.copies AS copies",
    )
    return repeat_spread(matches_df, "copies")
