"""Queries that apply each operator to a full corpus table, returning a compact row per input row.

A corpus directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url, html), each
stored as ``<name>.parquet``. Texts and token lists are reported as SHA-256 digests so that two runs
can be compared without storing another copy of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.llm import (
    bpe,
    embedding_dedup,
    mixing,
    quality,
    secret_scan,
    simhash,
    spotsigs,
    substring_dedup,
    toxicity,
    url_filter,
)
from registry_lake.llm.boosting import Forest
from registry_lake.llm.training import in_fold
from registry_lake.llm.urls import ALLOW, BLOCK, Rule
from registry_lake.sources import locations

# The fold held out from each classifier's training labels, as (fold index, number of folds).
QUALITY_HOLDOUT = (2, 4)
TOXICITY_HOLDOUT = (0, 5)

# Weights assigned to the sources round-robin.
SOURCE_WEIGHTS = (1, 2, 3)

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(
        locations.literal(locations.join(corpus_dir, f"{table_name}.parquet"))
    )


def train_quality_model(spark: SparkSession, corpus_dir: str) -> Forest:
    """Train the quality classifier on the corpus labels, excluding the holdout fold."""
    train_labels = read_table(spark, corpus_dir, "labels").filter(
        ~in_fold("doc_id", *QUALITY_HOLDOUT)
    )
    return quality.fit(read_table(spark, corpus_dir, "documents"), train_labels)


def with_round_trip(docs: DataFrame) -> DataFrame:
    """Add ``token_ids``, the token count, and digests of the token ids and the decoded text."""
    tokenizer = bpe.Tokenizer.from_file()
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    summary_cols = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(joined_ids, 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return bpe.round_trip(docs, tokenizer).withColumns(summary_cols).drop("decoded")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenized = with_round_trip(read_table(spark, sf_dir, "documents"))
    return tokenized.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = quality.score(
        read_table(spark, sf_dir, "documents"), train_quality_model(spark, sf_dir)
    )
    return _select_predictions(
        scored, in_fold("doc_id", *QUALITY_HOLDOUT), quality.THRESHOLD
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's same-label near-duplicate count, its cluster, and whether it is kept."""
    clusters = embedding_dedup.find_near_duplicates(
        read_table(spark, sf_dir, "embeddings")
    )
    return clusters.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of words removed as duplicates and a digest of the rest."""
    deduplicated = substring_dedup.remove_repeats(
        read_table(spark, sf_dir, "documents")
    )
    kept_digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_digest)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    planned = mixing.with_copies(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return planned.select("doc_id", "mix.*").select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_table(spark, sf_dir, "documents")
    is_holdout = in_fold("doc_id", *TOXICITY_HOLDOUT)
    lexicon = toxicity.fit(
        docs, read_table(spark, sf_dir, "labels").filter(~is_holdout)
    )
    return _select_predictions(
        toxicity.score(docs, lexicon), is_holdout, toxicity.THRESHOLD
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each page is allowed, based on the rules matching its URL or its aliases."""
    pages = read_table(spark, sf_dir, "pages")
    verdicts = url_filter.apply_url_rules(
        pages, URL_RULES, url_filter.extract_aliases(pages)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "alias_rule")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, and count and digest the pattern matches.

    A pattern's span covers the full match, so an assignment's span starts at the variable name.
    """
    docs = read_table(spark, sf_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return secret_scan.scan(
        docs, secret_scan.calibrate(docs), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def spotsig_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SpotSigs near-duplicate cluster, identified by its smallest id."""
    return spotsigs.near_duplicates(read_table(spark, sf_dir, "documents"))


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate cluster."""
    clusters = simhash.near_duplicates(read_table(spark, sf_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _select_predictions(
    scored: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_holdout.alias("held_out"), "score", predicted)
