"""Remove passages that already occur earlier in the corpus, using sharded suffix automata.

Reference text, meaning text that may be duplicated later in the corpus, is split into shards of
bounded size, and each shard is compiled into a suffix automaton. Documents are streamed through the
automata to compute matching statistics, and maximal matches of at least one window are removed.

Matching every document against every shard would take quadratic time. Instead, each document is
reduced to candidate ``passages``, and each passage is routed only to the shards that can match it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.functions.columns import sum_or_zero
from registry_lake.llm.frames import (
    Columns,
    flat_map_batches,
    unique_column_name,
    sanitize_text,
    with_arrow_columns,
)
from registry_lake.llm.passages import find_first_occurrences, find_candidate_passages
from registry_lake.llm.suffix_automaton import (
    BYTES_PER_WORD,
    SuffixAutomaton,
    compile_automaton,
)
from registry_lake.scratch import Workspace, checkpoint
from registry_lake.session import get_parallelism


@dataclass(frozen=True)
class SubstringDedupOptions:
    """Options for substring deduplication.

    ``window`` is the minimum duplicate length in words. The other options only affect performance.

    Each shard indexes at most ``shard_passages`` passages. Passages are matched against it in
    bundles of about ``bundle_passages``, which spreads a hot shard across many tasks. The automata
    are broadcast if an upper bound on their total size is within ``broadcast_bytes``; otherwise each
    one is sent only to its own bundles.
    """

    window: int = 20
    passage_windows: int = 256
    shard_passages: int = 256
    bundle_passages: int = 1024
    broadcast_bytes: int = 64 * 2**20


def remove_repeats(
    docs: DataFrame,
    options: SubstringDedupOptions = SubstringDedupOptions(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed`` and ``kept_text`` to documents with integer ids.

    A word is removed if it falls in a window that also occurs earlier in the input, either under a
    smaller id or at an earlier position under the same id. ``removed`` lists the maximal spans as
    word offsets with exclusive ends. ``kept_text`` joins the remaining words with single spaces.

    Null and empty texts have no words. Duplicate rows count as one document and get the same result.
    Different texts that share an id are ordered by hash. Rows with a null id are excluded from
    matching, so they neither lose words nor cause removals from other rows.
    """

    def remove_batch_spans(texts: pa.Array, spans: pa.Array) -> Columns:
        rows = map(
            _remove_spans, texts.cast(pa.large_binary()).to_pylist(), spans.to_pylist()
        )
        return dict(
            zip(("n_words", "n_removed", "removed", "kept_text"), map(list, zip(*rows)))
        )

    numeric_id = F.col(doc_id).cast("long")
    clean_text = sanitize_text(text)
    texts = docs.filter(numeric_id.isNotNull()).select(
        numeric_id.alias("id"), clean_text.alias("text")
    )
    key_col = unique_column_name(docs, "_key")
    spans_col = unique_column_name(docs, "_spans")
    keyed_docs = docs.withColumn(
        key_col,
        F.struct(numeric_id.alias("id"), F.xxhash64(clean_text).alias("digest")),
    )
    repeated_spans = _find_repeated_spans(texts, options).select(
        F.struct("id", "digest").alias(key_col), F.col("spans").alias(spans_col)
    )
    schema = (
        "n_words long, n_removed long, removed array<struct<start: long, end: long>>,"
        " kept_text string"
    )
    joined = keyed_docs.join(repeated_spans, key_col, "left")
    return with_arrow_columns(
        joined, remove_batch_spans, [clean_text, F.col(spans_col)], schema
    ).drop(key_col, spans_col)


def _find_repeated_spans(texts: DataFrame, options: SubstringDedupOptions) -> DataFrame:
    """Return ``(id, digest, spans)`` for each text with a repeated passage. Spans may overlap."""
    with Workspace(texts.sparkSession, "substrings") as workspace:
        routed = _route_to_shards(texts, options, workspace)
        queries = routed.dropna(subset="bundle")
        references = routed.filter("bundle IS NULL")
        passage_list = F.collect_list(
            F.struct("passage", "id", "digest", "start", "words")
        )
        bundles = queries.groupBy("shard", "bundle").agg(passage_list.alias("passages"))
        bundles_with_automata = _attach_automata(bundles, references, options)
        spans = flat_map_batches(
            bundles_with_automata,
            _match_bundles,
            "id long, digest long, start long, end long",
        )
        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias(
            "spans"
        )
        return checkpoint(spans.groupBy("id", "digest").agg(sorted_spans))


def _route_to_shards(
    texts: DataFrame, options: SubstringDedupOptions, workspace: Workspace
) -> DataFrame:
    """Pair each passage with every ``shard`` that it is matched against or indexed in.

    Query rows have a ``bundle`` number and reference rows have a null ``bundle``. ``bundles`` is the
    shard's bundle count, chosen so that each bundle holds about ``bundle_passages`` passages or fewer.
    """
    with Workspace(texts.sparkSession, "routes") as index_workspace:
        passages = find_candidate_passages(
            texts, options.window, options.passage_windows, index_workspace
        )
        shard = F.expr(f"source div {options.shard_passages:d}")
        occurrences = find_first_occurrences(passages, index_workspace).withColumn(
            "shard", shard
        )
        num_bundles = F.ceil(
            F.count_distinct("passage") / options.bundle_passages
        ).alias("bundles")
        occurrences = occurrences.join(
            index_workspace.stage(occurrences.groupBy("shard").agg(num_bundles)),
            "shard",
        )

        query = F.struct(
            "passage", F.pmod(F.xxhash64("passage"), F.col("bundles")).alias("bundle")
        )
        reference = F.struct(
            F.col("source").alias("passage"), F.lit(None).alias("bundle")
        )
        routes = occurrences.select(
            "shard", "bundles", F.inline(F.array(query, reference))
        ).distinct()
        return workspace.stage(passages.drop("keys").join(routes, "passage"))


def _attach_automata(
    bundles: DataFrame, references: DataFrame, options: SubstringDedupOptions
) -> DataFrame:
    """Compile one ``automaton`` per shard from its references and join it to the shard's bundles."""

    def compile_shard(shard: pa.Table) -> pa.Table:
        words = (text.encode().split() for text in shard["words"].to_pylist())
        data = compile_automaton(
            dict(zip(shard["passage"].to_pylist(), words)), options.window
        )
        return shard.select(["shard", "bundles"])[:1].append_column(
            "automaton", pa.array([data])
        )

    # Set the partition count explicitly; based on input size alone, Spark would use too few tasks.
    automata = (
        references.select("shard", "bundles", "passage", "words")
        .repartition(get_parallelism(references.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(compile_shard, "shard long, bundles long, automaton binary")
    )
    max_bytes = (F.col("size") + 2) * BYTES_PER_WORD + F.octet_length("words")
    if references.agg(sum_or_zero(max_bytes)).first()[0] <= options.broadcast_bytes:
        return bundles.join(F.broadcast(automata), "shard")
    bundle_ids = F.explode(F.sequence(F.lit(0), F.col("bundles") - 1))
    return bundles.join(automata.withColumn("bundle", bundle_ids), ["shard", "bundle"])


def _match_bundles(batch: pa.RecordBatch) -> Iterator[Columns]:
    for serialized, passages in zip(batch["automaton"], batch["passages"]):
        automaton = SuffixAutomaton(serialized.as_py())
        rows = [
            (doc_id, digest, offset + start, offset + end)
            for passage_id, doc_id, digest, offset, words in map(
                dict.values, passages.as_py()
            )
            for start, end in automaton.repeated_spans(
                passage_id, words.encode().split()
            )
        ]
        if rows:
            yield dict(zip(("id", "digest", "start", "end"), map(list, zip(*rows))))


def _remove_spans(
    text: bytes, spans: list[dict] | None
) -> tuple[int, int, list[dict], str]:
    """Return ``(n_words, n_removed, merged spans, kept text)``. Spans must be sorted by start."""
    words = text.split()
    merged_spans = []
    kept_words = []
    cursor = 0
    for span in spans or ():
        if not merged_spans or span["start"] > cursor:
            kept_words += words[cursor : span["start"]]
            merged_spans.append(span)
        cursor = merged_spans[-1]["end"] = max(cursor, span["end"])
    kept_words += words[cursor:]
    return (
        len(words),
        len(words) - len(kept_words),
        merged_spans,
        b" ".join(kept_words).decode(),
    )
