"""Tests for each corpus pipeline stage. All texts, including the password, are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from registry_lake.llm import bpe
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    generate_prose,
)
from tests.llm.test_quality import generate_corrupted_text

TEXT_WITH_SECRET = f"{generate_prose(70)} password=hunter22 {generate_prose(71)}"
CLEAN_DOCS = [(n, generate_prose(n, 100 + n), "abc"[n % 3]) for n in range(60)]
LOW_QUALITY_DOCS = [(100 + n, generate_corrupted_text(n), "a") for n in range(21)]
EDGE_CASE_DOCS = [
    (200, TEXT_WITH_SECRET, "c"),
    (201, CLEAN_DOCS[0][1].replace(" ", "  ", 1), "a"),
    *[(202, generate_prose(72, 20_000), None)] * 2,
    (None, generate_prose(73), "b"),
    (203, None, "a"),
    (204, "", None),
]


def corpus(spark, folder, rows):
    labels = [
        (doc_id, int(doc_id < 100)) for doc_id, *_ in CLEAN_DOCS + LOW_QUALITY_DOCS
    ]
    make_documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.coalesce(1).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    folder = corpus(spark, tmp_path, CLEAN_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_DOCS)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stage_outputs = {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        stage_outputs[name] = docs.collect()

    def count_ids(stage_name):
        return Counter(row.doc_id for row in stage_outputs[stage_name])

    assert count_ids("quality") == Counter([*range(60), 200, 201, 202, 202, None])
    assert count_ids("near_dedup") == Counter([*range(60), 200, 202, None])
    expected_texts = {row.doc_id: row.text for row in stage_outputs["near_dedup"]}
    expected_texts[200] = TEXT_WITH_SECRET.replace("hunter22", "<SECRET>")
    assert {row.doc_id: row.text for row in stage_outputs["secrets"]} == expected_texts
    assert all(row.n_chars == len(row.text) for row in stage_outputs["secrets"])
    assert all(
        count_ids("mix")[doc_id] == 3
        for doc_id, _, source in CLEAN_DOCS
        if source == "c"
    )
    assert count_ids("tokenize") == count_ids("mix")
    decoded = bpe.decode(docs, bpe.Tokenizer.from_file()).collect()
    assert all(row.decoded == expected_texts[row.doc_id] for row in decoded)
    assert_extra_columns_preserved(docs)


@pytest.mark.parametrize(
    "stage, kept",
    [
        (corpus_pipeline.drop_near_duplicates, [1, 3]),
        (corpus_pipeline.redact_secrets, [None, 1, 2, 3, 3]),
        (corpus_pipeline.mix_sources, [3, 3]),
        (corpus_pipeline.tokenize, [None, 1, 2, 3, 3]),
    ],
)
def test_downstream_stages_handle_unfiltered_input(spark, tmp_path, stage, kept):
    docs = make_documents(
        spark, [(None, None, None), (1, None), (2, ""), *[(3, "two words", None)] * 2]
    )
    result = stage(spark, docs, str(tmp_path))
    assert Counter(row.doc_id for row in result.collect()) == Counter(kept)


def test_empty_corpus_returns_empty_token_table(spark, tmp_path):
    result = corpus_pipeline.run(spark, corpus(spark, tmp_path, []))
    assert "token_ids" in result.columns and result.isEmpty()
