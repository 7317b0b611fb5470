"""Build a deduplicated, redacted, balanced and tokenized training corpus from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All but the
last preserve the input columns, whatever their names. Texts are never truncated. The first stage
drops null and empty texts, but every stage accepts them, as well as null ids and duplicate rows.
Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake import scratch
from registry_lake.llm import mixing, quality, queries, secret_scan, simhash
from registry_lake.llm.frames import unique_column_name
from registry_lake.sources import locations


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that the quality classifier rejects, including texts without words."""
    score_col = unique_column_name(docs, "score")
    scored_df = quality.score(
        docs, queries.train_quality_model(spark, sf_dir), into=score_col
    )
    return scored_df.filter(F.col(score_col) >= quality.THRESHOLD).drop(score_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Identical rows are deduplicated, null ids sort last, and texts without words form one cluster.
    """
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` for the redacted texts.

    No rows are dropped. Rows without credentials, including those with null text, are unchanged.
    """
    original_hash_col = unique_column_name(docs, "digest")
    hashed_df = docs.withColumn(original_hash_col, F.xxhash64("text"))
    redacted_df = secret_scan.redact(hashed_df, secret_scan.calibrate(docs))
    is_changed = F.xxhash64("text") != F.col(original_hash_col)
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).drop(original_hash_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Copies keep their ``doc_id``.

    Null is treated as its own source, duplicate rows count as separate documents, and texts
    without words are dropped.
    """
    return mixing.resample_documents(
        docs, mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids``, token count and round-trip digests.

    No rows are dropped; a null or empty text has no tokens.
    """
    return queries.with_round_trip(docs).drop("text")


STAGES = [
    ("quality", keep_good_quality),
    ("near_dedup", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    The final output stays in the shared scratch directory; intermediate tables are deleted.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    *intermediate_stages, (final_name, final_stage) = STAGES
    with scratch.Workspace(spark, "corpus") as workspace:
        for _, stage in intermediate_stages:
            docs = workspace.stage(stage(spark, docs, sf_dir))
        return locations.save_parquet(
            final_stage(spark, docs, sf_dir),
            scratch.new_scratch_path(spark, final_name),
        )
