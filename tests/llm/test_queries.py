"""Check each corpus query on the sample corpus against SQL, a reference implementation or labels."""

import hashlib
import os
import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
import tokenizers

from registry_lake.llm import bpe, queries, sql
from registry_lake.llm.__main__ import main
from tests.llm import brute_force
from tests.support import duck


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table.column(0).to_pylist(), table[column].to_pylist()))


def index_by_key(result):
    rows = result.collect()
    rows_by_key = {row[0]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_by_id(sample_dir, "documents", "text")


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(queries.repeated_passages, sql.REPEATED_PASSAGES, id="passages"),
        pytest.param(
            queries.embedding_duplicates, sql.EMBEDDING_DUPLICATES, id="embeddings"
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    conn = duckdb.connect()
    for name in ("documents", "embeddings"):
        conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    duck.assert_same_rows(
        query(spark, sample_dir), conn.sql(statement).to_arrow_table()
    )


def test_token_round_trip_matches_tokenizers_library(spark, sample_dir, texts):
    path = Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER_FILE)
    tokenizer = tokenizers.Tokenizer.from_file(str(path))
    expected = {}
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected[doc_id] = (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(decoded),
        )
    assert index_by_key(queries.token_round_trip(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    "query, label, fold, folds, threshold, accuracy",
    [
        (queries.quality_scores, "quality", 2, 4, 0.7, 0.97),
        (queries.toxicity_scores, "toxic", 0, 5, 0.5, 0.95),
    ],
)
def test_classifier_meets_held_out_accuracy(
    spark, sample_dir, texts, query, label, fold, folds, threshold, accuracy
):
    actual = index_by_key(query(spark, sample_dir))
    labels = read_column_by_id(sample_dir, "labels", label)
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    correct = [
        actual[doc_id].predicted == value
        for doc_id, value in labels.items()
        if actual[doc_id].held_out
    ]
    assert sum(correct) >= accuracy * len(correct)


def test_source_mix_samples_each_source_close_to_target(spark, sample_dir, texts):
    actual = index_by_key(queries.source_mix(spark, sample_dir))
    sources = read_column_by_id(sample_dir, "documents", "source")
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc_id, text in texts.items():
        assert (
            0
            <= actual[doc_id].taken
            <= 3 * actual[doc_id].size
            == 3 * len(brute_force.words(text))
        )
        source_sizes[sources[doc_id]] += actual[doc_id].size
        sampled_sizes[sources[doc_id]] += actual[doc_id].taken
    targets = brute_force.compute_mix_targets(source_sizes)
    assert sampled_sizes == pytest.approx(targets, rel=0.005)
    for doc_id, source in sources.items():
        assert actual[doc_id].source_size == source_sizes[source]
        assert actual[doc_id].target == pytest.approx(targets[source])


def test_cli_writes_longest_matching_rule_for_each_url(spark, sample_dir, tmp_path):
    main(["url_verdicts", sample_dir, str(tmp_path / "verdicts")], spark)
    actual = index_by_key(spark.read.parquet(str(tmp_path / "verdicts")))
    for page_id, url in read_column_by_id(sample_dir, "pages", "url").items():
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            (len(rule.name), rule.name, rule.verdict)
            for rule in queries.URL_RULES
            if f".{host.lower()}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        ]
        _, *rule_and_verdict = max(matching_rules, default=(0, None, "allow"))
        assert actual.pop(page_id)[:5] == (
            page_id,
            host.lower(),
            path,
            *rule_and_verdict,
        )
    assert not actual


def test_secret_spans_counts_and_includes_pattern_matches(spark, sample_dir, texts):
    actual = index_by_key(queries.secret_spans(spark, sample_dir))
    for doc_id, text in texts.items():
        spans = brute_force.find_pattern_secrets(text, whole_matches=True)
        kind_counts = Counter(span[0] for span in spans)
        formatted_spans = ["%s:%d:%d" % span for span in spans]
        counts = (kind_counts["assign"], kind_counts["access"], kind_counts["hex"])
        assert actual[doc_id][1:5] == (*counts, sha256_hex(",".join(formatted_spans)))
        assert set(formatted_spans) <= set(actual[doc_id].spans.split(","))


def test_simhash_duplicates_match_brute_force(spark, sample_dir, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    component_ids, _ = brute_force.groups(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 2
    )
    expected = {
        doc_id: (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    }
    assert index_by_key(queries.simhash_duplicates(spark, sample_dir)) == expected
