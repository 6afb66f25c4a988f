import pytest

import corpus_pipeline
from loanloom.llm.jobs import read_table
from loanloom.session import create_local_dataframe
from tests.llm.corpora import row_multiset, documents, generate_text


def test_pipeline_applies_all_stages_and_retains_clean_documents(
    spark, tmp_path, library_tokenizer
):
    clean_texts = {
        i: generate_text(i, 150, lang) for i, lang in enumerate(["en", "de"] * 30)
    }
    long_text = generate_text(100, 3000)
    passage = generate_text(101, 70)
    rows = [(i, text, ["en", "de"][i % 2]) for i, text in clean_texts.items()]
    rows += [
        (100, long_text),
        (101, long_text + " more"),
        (102, clean_texts[0]),
        (103, "12 34 56"),
        (104, None),
    ]
    rows += [
        (105, f"{generate_text(102, 150)}({passage})"),
        (106, f"{generate_text(103, 150)}[{passage}]"),
    ]
    # The toxic texts are synthetic test data.
    rows += [
        (i, f"{generate_text(i, 150)} you clown, you loser") for i in range(200, 240)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(i >= 200)) for i in [*range(30), *range(200, 220)]]
    create_local_dataframe(
        spark, labels, "doc_id long, quality int, toxic int"
    ).write.parquet(str(tmp_path / "labels.parquet"))

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()

    texts = {row.doc_id: library_tokenizer.decode(row.token_ids) for row in result}
    expected = clean_texts | {
        100: long_text,
        105: f"{generate_text(102, 150)}()",
        106: f"{generate_text(103, 150)}[]",
    }
    assert {doc_id: text for doc_id, text in texts.items() if doc_id < 200} == expected
    assert len(result) - len(expected) <= 3
    assert all(
        (row.n_chars, row.n_tokens) == (len(texts[row.doc_id]), len(row.token_ids))
        for row in result
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_handle_edge_case_rows_and_preserve_columns(spark, odd_corpus, stage):
    docs = read_table(spark, str(odd_corpus), "documents")
    result_df = stage(spark, docs, str(odd_corpus))
    assert result_df.dtypes == docs.dtypes
    retained_rows = row_multiset(result_df.drop("text", "n_chars"))
    assert retained_rows and retained_rows <= row_multiset(docs.drop("text", "n_chars"))


def test_tokenize_stage_encodes_all_edge_case_rows(spark, odd_corpus):
    docs = read_table(spark, str(odd_corpus), "documents")
    encoded_df = corpus_pipeline.tokenize(spark, docs, str(odd_corpus))
    assert row_multiset(encoded_df, "doc_id", "n_tokens = 0", "tokens") == row_multiset(
        docs, "doc_id", "nvl(text, '') = ''", "tokens"
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, str(empty_corpus)).collect() == []
