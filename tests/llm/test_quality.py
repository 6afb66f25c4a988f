from collections import Counter

import numpy as np
import pytest

from loanloom.llm.jobs import quality_verdicts
from loanloom.llm.quality import METRIC_COLUMNS, evaluate_documents, evaluate_hosts
from loanloom.session import create_local_dataframe
from tests.llm.corpora import row_multiset, documents, generate_text


def reference_quality_metrics(text):
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    trigram_counts = Counter(zip(words, words[1:], words[2:]))
    repeated_positions = {
        i + offset
        for i in range(len(words))
        if trigram_counts[tuple(words[i : i + 3])] > 1
        for offset in range(3)
    }
    return (
        len(words),
        len(b"".join(words).decode()),
        sum(map(data.count, b"#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_job_matches_reference_metrics(any_corpus):
    spark, folder, rows = any_corpus
    expected = Counter(
        (doc_id, *reference_quality_metrics(text), False) for doc_id, text in rows
    )
    assert (
        row_multiset(
            quality_verdicts(spark, folder),
            "doc_id",
            *METRIC_COLUMNS,
            "base_failed",
            "base_failed AND kept",
        )
        == expected
    )


def test_host_filter_drops_low_quality_host_but_keeps_small_sample_host(either_spark):
    counts_by_host = {
        "farm": (10, 30),
        "unlucky": (1, 2),
        None: (1, 20),
        "hot": (300, 30),
    }
    counts_by_host |= {f"site{i}": (18, 2) for i in range(12)}
    doc_specs = [
        (host, n_words)
        for host, (n_good, n_bad) in counts_by_host.items()
        for n_words in [60] * n_good + [5] * n_bad
    ]
    docs = documents(
        either_spark,
        [
            (i, generate_text(i, n_words), "en", host)
            for i, (host, n_words) in enumerate(doc_specs)
        ],
    )
    retained_counts = row_multiset(evaluate_documents(docs).where("kept"), "host")
    assert retained_counts == {
        (host,): n_good
        for host, (n_good, _) in counts_by_host.items()
        if host != "farm"
    }


def test_shrinkage_estimates_have_lower_mse_than_raw_rates(spark):
    rng = np.random.default_rng(1)
    true_rates = rng.beta(3, 9, 1500)
    host_sizes = rng.integers(1, 15, 1500)
    outcomes = [
        (host, rng.random() < true_rates[host])
        for host, size in enumerate(host_sizes)
        for _ in range(size)
    ]
    rows = [(host, 5 if failed else 100, 500, 0, 0, 0) for host, failed in outcomes]
    schema = ", ".join(f"{name} long" for name in ("host", *METRIC_COLUMNS))
    hosts = (
        evaluate_hosts(create_local_dataframe(spark, rows, schema))
        .orderBy("host")
        .toPandas()
    )
    posterior_means = (hosts.failures + 3) / (hosts.documents + 12)
    assert list(hosts.host_failure_rate) == pytest.approx(
        list(posterior_means), abs=0.05
    )
    raw_mse = np.mean((hosts.failures / hosts.documents - true_rates) ** 2)
    assert np.mean((hosts.host_failure_rate - true_rates) ** 2) < raw_mse / 2
