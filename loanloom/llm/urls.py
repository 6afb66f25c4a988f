"""URL allowlist and blocklist filtering, using a Bloom filter cascade instead of a join against the rules."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql import exprs, string_literal_list
from loanloom.llm.bloom import build_cascade, filter_listed_keys
from loanloom.llm.documents import ascii_lower, pack_documents, unpack_documents
from loanloom.scratch import materialize, measured

# Keywords that flag a domain as gambling, adult, pharmacy, spam or advertising.
SUSPICIOUS_WORDS = (
    "casino",
    "bets",
    "poker",
    "adult",
    "porn",
    "xxx",
    "pills",
    "viagra",
    "spam",
    "ads",
)

# Limits a broadcast cascade to about 100 MB. Larger rule sets are applied in multiple passes.
KEYS_PER_CASCADE = 15_000_000

HOST = ascii_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")
PATH = "regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1)"

# A lookup key is one of these prefixes followed by a host and a path.
_ALLOW_RULE = "+"
_BLOCK_RULE = "-"
_BLOCKED_DOMAIN = "*"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_domains: DataFrame | None = None,
    keys_per_cascade: int = KEYS_PER_CASCADE,
) -> DataFrame:
    """Classify each row's ``url``, adding ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_domain``.

    The host runs from the first '://' to '/', '?' or '#' and is ASCII-lowercased; the path follows up to '?' or '#'.
    Both are empty for a null URL or one without '://', and such a page is allowed. Rows are classified independently,
    including duplicates, and input columns named like an output column are overwritten.

    Args:
        rules: ``host``, ``path`` and ``verdict`` ('allow' or 'block'). A rule matches its host and all subdomains if
            its path is a prefix of the URL's path. The longest match wins, and 'block' wins ties. A null path is
            treated as empty; rules without a host or with any other verdict are ignored.
        blocked_domains: a ``domain`` column. When no rule matches, these domains and their subdomains are blocked,
            and all other pages are allowed.
    """
    rule_keys, key_count = measured(
        _build_rule_keys(rules, blocked_domains), "count(*)"
    )
    packed_pages = pack_documents(
        pages, *exprs(f"{HOST} AS host", f"{PATH} AS path")
    ).selectExpr(
        "*",
        f"{_candidate_keys_expr(rule_keys)} AS keys",
        "cast(array() AS array<string>) AS hits",
    )
    candidate_keys = packed_pages.selectExpr("explode(keys) AS key")
    pass_count = ceil(key_count / keys_per_cascade)
    for pass_index in range(pass_count):
        pass_keys = rule_keys.filter(
            f"pmod(xxhash64(key), {pass_count}) = {pass_index}"
        ).select("key")
        cascade = pages.sparkSession.sparkContext.broadcast(
            build_cascade(pass_keys, candidate_keys)
        )
        # Materialize the previous pass so that an executor never needs two cascades at once.
        packed_pages = materialize(packed_pages) if pass_index else packed_pages
        packed_pages = packed_pages.withColumn(
            "hits", F.concat("hits", filter_listed_keys(F.col("keys"), cascade))
        )
    best_match_expr = f"""array_max(transform(hits, hit -> struct(
        left(hit, 1) <> '{_BLOCKED_DOMAIN}' AS is_rule, length(hit) AS length,
        left(hit, 1) <> '{_ALLOW_RULE}' AS blocks, substr(hit, 2) AS name)))"""
    classified = packed_pages.selectExpr(
        "doc", "host", "path", f"{best_match_expr} AS best"
    ).selectExpr(
        "*",
        "if(best.is_rule, best.name, NULL) AS rule",
        "if(best.blocks, 'block', 'allow') AS verdict",
        "if(best.is_rule, NULL, best.name) AS blocked_domain",
    )
    return unpack_documents(
        classified, "host", "path", "rule", "verdict", "blocked_domain"
    )


def find_suspicious_domains(
    pages: DataFrame, words: Sequence[str] = SUSPICIOUS_WORDS
) -> DataFrame:
    """Build a blocklist from the pages' hosts: each ``domain`` whose first label contains one of ``words``.

    Labels are tokenized on hyphens, underscores and digits: 'free-bets.example.com' matches, 'alphabets.example.com'
    does not.
    """
    labels = (
        pages.selectExpr(f"{HOST} AS host")
        .distinct()
        .selectExpr("split(host, '[.]') AS labels")
    )
    match_flags_expr = f"transform(labels, label -> arrays_overlap(split(label, '[-_0-9]+'), array({string_literal_list(words)})))"
    matched_hosts = labels.selectExpr(
        "labels", f"int(array_position(reverse({match_flags_expr}), true)) AS depth"
    ).filter("depth > 0")
    return matched_hosts.selectExpr(
        "array_join(slice(labels, -depth, depth), '.') AS domain"
    ).distinct()


def _build_rule_keys(rules: DataFrame, blocked_domains: DataFrame | None) -> DataFrame:
    """Encode each rule and domain as a ``key`` with its shape: prefix (``mark``), host label count and path length."""
    prefix_expr = f"CASE verdict WHEN 'allow' THEN '{_ALLOW_RULE}' WHEN 'block' THEN '{_BLOCK_RULE}' END"
    entries = rules.selectExpr(
        f"{prefix_expr} AS mark", "host", "coalesce(path, '') AS path"
    )
    if blocked_domains is not None:
        entries = entries.union(
            blocked_domains.selectExpr(f"'{_BLOCKED_DOMAIN}'", "domain", "''")
        )
    return entries.filter(
        "mark IS NOT NULL AND host <> '' AND left(path, 1) IN ('', '/')"
    ).selectExpr(
        f"concat(mark, {ascii_lower('host')}, path) AS key",
        "mark",
        "size(split(host, '[.]')) AS labels",
        "length(path) AS path_length",
    )


def _candidate_keys_expr(rule_keys: DataFrame) -> str:
    """Return a SQL expression for a URL's candidate lookup keys, one per distinct key shape.

    The number of shapes is bounded by the longest rule key.
    """
    shapes = sorted(
        rule_keys.select("mark", "labels", "path_length").distinct().collect()
    )
    structs = ", ".join(
        f"struct('{prefix}', {label_count}, {path_length})"
        for prefix, label_count, path_length in shapes
    )
    return f"""array_distinct(transform(
        cast(array({structs}) AS array<struct<mark: string, labels: int, length: int>>),
        shape -> concat(shape.mark, substring_index(host, '.', -shape.labels), left(path, shape.length))))"""
