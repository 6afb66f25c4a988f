import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from loanloom.llm.vocabularies import read_byte_bpe
from loanloom.session import create_local_dataframe
from tests.llm.corpora import documents, edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def sample_corpus(sample_exports):
    return sample_exports


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    labels = [
        (14, 1, 0),
        (14, 1, 0),
        (15, 0, 0),
        (51, 1, 1),
        (3, None, None),
        (None, 1, 0),
        (999, 0, 0),
    ]
    return _write_corpus(
        spark, tmp_path_factory.mktemp("odd-corpus"), edge_case_rows(), labels
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return _write_corpus(spark, tmp_path_factory.mktemp("empty-corpus"), [], [])


@pytest.fixture(
    params=[("spark", "sample"), ("spark_at_scale", "odd"), ("spark", "empty")],
    ids=lambda case: case[1],
)
def any_corpus(request):
    """A Spark session, the corpus directory, and a ``(doc_id, text)`` pair for each document."""
    session_fixture, corpus_name = request.param
    corpus_dir = request.getfixturevalue(f"{corpus_name}_corpus")
    table = pq.read_table(corpus_dir / "documents.parquet", columns=["doc_id", "text"])
    return (
        request.getfixturevalue(session_fixture),
        str(corpus_dir),
        list(zip(*table.to_pydict().values())),
    )


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_str(read_byte_bpe())


def _write_corpus(spark, corpus_dir, rows, labels):
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    create_local_dataframe(
        spark, labels, "doc_id long, quality int, toxic int"
    ).write.parquet(str(corpus_dir / "labels.parquet"))
    return corpus_dir
