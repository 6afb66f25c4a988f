"""Preprocessing pipeline that converts raw documents to token IDs for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus's Parquet tables, and
processes the full output of the previous stage. All stages but the last preserve their input columns, including extra
ones, and empty input produces empty output. The first stage lowers the session's Arrow batch size.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm.bpe import encode_documents
from loanloom.llm.jobs import MIX_WEIGHTS, train_domain_classifier, read_documents
from loanloom.llm.language import fit_language_model, filter_by_language
from loanloom.llm.mixing import mix_documents
from loanloom.llm.repeats import remove_repeats
from loanloom.llm.simhash import drop_near_duplicates
from loanloom.operators.sizing import estimate_size_bytes, compact_small_output
from loanloom.scratch import materialize
from loanloom.session import build_session

# Long texts fill Spark's 64 MB Arrow batches, and an executor holds several copies of each batch off-heap.
ARROW_BATCH_CONFIG = ("spark.sql.execution.arrow.maxBytesPerBatch", "15m")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on rows with a ``lang`` label and drop texts it cannot classify confidently.

    Null texts and texts with no letters are dropped, and the result is empty if no row has a ``lang``. Duplicate rows
    are kept or dropped together. The filter ignores a row's own ``lang``, whether or not it is null.
    """
    spark.conf.set(*ARROW_BATCH_CONFIG)
    return filter_by_language(docs, fit_language_model(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping exactly one row per SimHash group: the one with the smallest ID.

    Null IDs sort last, and all texts with no words form a single group.
    """
    return compact_small_output(drop_near_duplicates(docs), estimate_size_bytes(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated substring of at least 200 bytes and recompute ``n_chars``.

    Documents that become empty, including duplicate rows, are dropped. Null, empty and short texts are unchanged.
    """
    deduplicated_df = remove_repeats(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return compact_small_output(deduplicated_df, estimate_size_bytes(docs))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented domains to get the largest mix that does not reintroduce duplicates.

    A shortage of noisy or toxic text does not reduce the amount of prose. Texts with no tokens are dropped, and
    duplicate rows are kept or dropped together. If no row has a label, all texts with tokens are kept.
    """
    return mix_documents(
        docs,
        train_domain_classifier(docs, sf_dir),
        MIX_WEIGHTS,
        max_rate=1.0,
        may_fall_short=("noisy", "toxic"),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's ``text`` with ``token_ids`` and ``n_tokens``. A null or empty text has no tokens."""
    return (
        encode_documents(docs)
        .withColumn("n_tokens", F.size("token_ids").cast("long"))
        .drop("text")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_domains),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's ``documents``. Each result is stored under ``spark.checkpoint.dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    options = parser.parse_args()
    run(build_session(), options.corpus).write.parquet(options.output)
