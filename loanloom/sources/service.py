"""JSON API client that distributes page requests across the executors."""

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from loanloom.schemas import RESPONSES_SCHEMA
from loanloom.scratch import materialize
from loanloom.session import create_local_dataframe


def fetch_responses(
    spark: SparkSession, urls: Sequence[str], connections: int = 8, timeout: float = 60
) -> DataFrame:
    """Fetch each URL once and materialize the responses, numbered from 1, in a scratch table.

    A failed request fails its task, which Spark retries. If the retries are exhausted the call fails, because an
    extract with a missing page must not be loaded.
    """

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for response_id, url in batch.itertuples(index=False):
                with urlopen(url, timeout=timeout) as response:
                    body = response.read().decode("utf-8-sig")
                fetched_at = datetime.now(UTC).replace(tzinfo=None)
                yield pd.DataFrame(
                    {
                        "response_id": [response_id],
                        "fetched_at": [fetched_at],
                        "body": [body],
                    }
                )

    urls_df = create_local_dataframe(
        spark, enumerate(urls, start=1), "response_id bigint, url string"
    )
    return materialize(
        urls_df.repartition(connections).mapInPandas(fetch_partition, RESPONSES_SCHEMA)
    )
