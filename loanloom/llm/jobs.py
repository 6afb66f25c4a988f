"""Jobs that run each operator with its production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession

from loanloom.llm.bpe import round_trip
from loanloom.llm.domains import DomainModel, fit_domain_model
from loanloom.llm.language import fit_language_model, identify_languages
from loanloom.llm.license_notices import CORE_NOTICES, LICENSE_NOTICES
from loanloom.llm.licenses import scan_licenses
from loanloom.llm.mixing import plan_mix
from loanloom.llm.quality import evaluate_documents
from loanloom.llm.repeats import find_repeated_spans
from loanloom.llm.simhash import near_duplicate_groups
from loanloom.llm.token_files import read_token_files, write_token_files
from loanloom.llm.top_k import quantize_vectors, top_k_inner_products
from loanloom.llm.urls import classify_urls, find_suspicious_domains
from loanloom.operators.sizing import repartition_if_unsplittable
from loanloom.scratch import new_scratch_path
from loanloom.session import create_local_dataframe

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# Each domain's target share of the training tokens.
MIX_WEIGHTS = {"prose": 0.92, "noisy": 0.07, "toxic": 0.01}
HOLDOUT_CONDITION = "nvl(crc32(string(doc_id)) % 5 = 0, false)"
EOS_TOKEN_ID = 2
VECTOR_SCALE = 256
QUERY_ID_STRIDE = 50
NUM_NEIGHBOURS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning across cores if they are in a single small file."""
    return repartition_if_unsplittable(read_table(spark, data_dir, "documents"))


def train_domain_classifier(docs: DataFrame, data_dir: str) -> DomainModel:
    """Train a classifier for the ``MIX_WEIGHTS`` domains on the documents that have labels in ``data_dir``."""
    domain_expr = "CASE WHEN toxic = 1 THEN 'toxic' WHEN quality = 1 THEN 'prose' WHEN quality = 0 THEN 'noisy' END"
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_domain_model(
        docs, labels.selectExpr("doc_id", f"{domain_expr} AS domain")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a suspicious domain name check if none matches."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(pages, rules, find_suspicious_domains(pages)).drop("url")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the quality filters."""
    return evaluate_documents(read_documents(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% flagged as ``held_out``."""
    docs = read_documents(spark, data_dir).selectExpr(
        "doc_id", "text", "lang", f"{HOLDOUT_CONDITION} AS held_out"
    )
    model = fit_language_model(docs.filter("doc_id IS NOT NULL AND NOT held_out"))
    return identify_languages(docs.drop("lang"), model).drop("text")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses found in each document. The 'base' columns count only verbatim ``CORE_NOTICES`` matches."""
    scanned = scan_licenses(read_documents(spark, data_dir), LICENSE_NOTICES)
    base_expr = f"filter(spans, span -> span.notice < {len(CORE_NOTICES)} AND span.verbatim) AS base"
    return scanned.selectExpr("*", base_expr).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(spans.label)), ',') AS labels",
        "nvl(array_max(spans.coverage), 0D) AS score",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    return round_trip(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "length(token_bytes) div 4 AS n_tokens",
        "sha2(token_bytes, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Simple-8b token files, and read back each document's offset, length and checksum."""
    output_path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), output_path, EOS_TOKEN_ID
    )
    stored = read_token_files(spark, output_path, as_bytes=True)
    return stored.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top-k neighbours by inner product for each embedding whose id is a multiple of ``QUERY_ID_STRIDE``."""
    vectors = quantize_vectors(read_table(spark, data_dir, "embeddings"), VECTOR_SCALE)
    return top_k_inner_products(
        vectors.filter(f"vec_id % {QUERY_ID_STRIDE} = 0"), vectors, NUM_NEIGHBOURS
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copy count for a mix with ``MIX_WEIGHTS``."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    posterior_exprs = (
        f"nvl(posteriors['{domain}'], 0D) AS p_{domain}" for domain in MIX_WEIGHTS
    )
    mix_plan = plan_mix(docs, train_domain_classifier(docs, data_dir), MIX_WEIGHTS)
    return mix_plan.selectExpr(
        "doc_id", "source", "n_tokens", *posterior_exprs, "rate", "copies"
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is in duplicated 200-byte substrings, with a digest of the remaining text."""
    deduplicated = find_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    removed_bytes_expr = (
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    return deduplicated.selectExpr(
        "doc_id",
        f"length(kept) + {removed_bytes_expr} AS n_bytes",
        f"{removed_bytes_expr} AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
