"""Each pipeline stage is applied, and clean documents pass through unchanged. The test credential is fake."""

import corpus_pipeline
from farewind.llm.support.documents import read_table
from tests.llm.corpus import replace_words, generate_text, read_table_rows, write_tables
from tests.support import assert_rows_equal


def test_each_stage_removes_its_injected_bad_data(spark, tmp_path, sentencepiece):
    clean = {doc_id: generate_text(doc_id, 200) for doc_id in range(40)}
    question = generate_text(99, 25)
    low_quality = {
        40 + doc_id: generate_text(50 + doc_id, 200).upper().replace(" ", "!! ")
        for doc_id in range(8)
    }
    text_with_secret = (
        f"{generate_text(62, 100)} password=not-a-real-one {generate_text(63, 100)}"
    )
    texts = (
        clean
        | low_quality
        | {
            50: clean[3],
            51: replace_words(clean[4], 77),
            52: f"{generate_text(60, 150)} {question}",
            53: text_with_secret,
        }
    )
    rows = {
        doc_id: (doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()
    }
    labels = [(doc_id, int(doc_id in clean), 0) for doc_id in range(0, 48, 2)]
    data_dir = write_tables(
        tmp_path,
        {
            "documents": [*rows.values(), rows[5]],
            "labels": labels,
            "benchmark": [(0, question)],
        },
    )

    docs = source_df = read_table(spark, data_dir, "documents")
    ids_per_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == source_df.dtypes
        ids_per_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_per_stage == [
        sorted([*clean, 5, 50, 51, 52, 53]),
        [*clean, 52, 53],
        [*clean, 53],
        [*clean, 53],
    ]

    expected = clean | {
        53: text_with_secret.replace("password=not-a-real-one", "[REDACTED]")
    }
    assert_rows_equal(
        docs.select("doc_id", "text", "n_chars"),
        [(doc_id, text, len(text)) for doc_id, text in expected.items()],
    )
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).select(
        "doc_id", "ids"
    )
    assert_rows_equal(
        encoded_df,
        [(doc_id, sentencepiece.encode(text)) for doc_id, text in expected.items()],
    )


def test_edge_case_documents_are_deduplicated_and_redacted(
    spark, awkward_corpus, sentencepiece
):
    encoded_rows = corpus_pipeline.run(spark, awkward_corpus).collect()
    texts = [sentencepiece.decode(row.ids) for row in encoded_rows]
    # The long runs of "a" and "ab" are detected as hexadecimal keys.
    assert texts.count("[REDACTED]") == 2 and len(set(texts)) == len(texts) - 1
    assert not any("AKIA" in text or not text.strip() for text in texts)
    assert set(range(17, 47)) <= {row.doc_id for row in encoded_rows}
    assert {row.doc_id for row in encoded_rows} <= {
        doc_id for (doc_id,) in read_table_rows(awkward_corpus, "documents", "doc_id")
    }


def test_empty_corpus_produces_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
