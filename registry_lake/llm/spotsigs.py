"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, SIGIR 2008) using only Spark SQL functions.

A spot signature consists of a stopword (the anchor) and the chain of content words that follows it.
Stopwords are frequent in prose and rare in menus and banners, so a page's signature set represents
its main content rather than its boilerplate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registry_lake.functions.columns import ColumnOrName, as_column, let
from registry_lake.llm.components import least_reachable
from registry_lake.llm.frames import sanitize_text
from registry_lake.operators.graph import connected_components
from registry_lake.operators.skew import salted_lookup_join
from registry_lake.scratch import Workspace, checkpoint

# Articles, conjunctions, prepositions, pronouns and auxiliary verbs, by language.
STOPWORDS = {
    "en": "a an and are as at be by for from has have in is it of on that the this to was with",
    "de": "auf das dem den der die ein eine für im in ist mit nicht sich und von zu",
    "es": "al con de del el en es la las los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les pas pour que qui sur un une",
}

_SIGNATURE_BITS = 48
# Prevents floating-point error from pushing a product such as 0.8 * 35 past an integer.
_TOLERANCE = 1e-9
# Posting lists are compared in tiles of roughly _TILE_SIZE x _TILE_SIZE sets to limit task size.
_TILE_SIZE = 256
_POSTING_KEY_COLUMNS = ["partition", "signature"]


@dataclass(frozen=True)
class SignatureOptions:
    """Options for signature extraction.

    ``chain`` is the number of content words per signature. The start of a text also counts as an
    anchor. After ``max_gap`` words without a stopword, every word acts as an anchor, so lists and
    unsupported languages still produce signatures.
    """

    anchors: tuple[str, ...] = tuple(sorted(set(" ".join(STOPWORDS.values()).split())))
    chain: int = 2
    max_gap: int = 24


def compute_signatures(
    text: ColumnOrName, options: SignatureOptions = SignatureOptions()
) -> Column:
    """Return the sorted, distinct 48-bit signature hashes of the full text.

    Words are lowercased runs of letters and digits. A text that is null or has no words produces no
    signatures; any other text produces at least one. Chains truncated by the end of the text are kept.
    """
    words = F.regexp_extract_all(
        F.lower(sanitize_text(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )

    def split_anchors_and_content(words: Column) -> Column:
        positions = F.transform(
            words, lambda word, i: F.when(word.isin(*options.anchors), i)
        )
        return F.struct(
            words.alias("words"),
            F.array_prepend(F.array_compact(positions), -1).alias("anchors"),
            F.filter(words, lambda word: ~word.isin(*options.anchors)).alias("content"),
        )

    def extract_signatures(parts: Column) -> Column:
        words = parts["words"]
        anchors = parts["anchors"]
        content = parts["content"]

        def hash_chain(anchor: Column, start: Column) -> Column:
            chain = (F.get(content, start + offset) for offset in range(options.chain))
            return F.shiftrightunsigned(
                F.xxhash64(anchor, *chain), 64 - _SIGNATURE_BITS
            )

        # Up to and including `position`, `anchor_index` words are anchors and the rest are content.
        def hash_anchor(position: Column, anchor_index: Column) -> Column:
            return hash_chain(F.get(words, position), position + 1 - anchor_index)

        def hash_gap(position: Column, anchor_index: Column) -> Column:
            first = position + 1 - anchor_index + options.max_gap
            last = (
                F.coalesce(F.get(anchors, anchor_index + 1), F.size(words))
                - anchor_index
            )
            hashes = F.transform(
                F.sequence(first, last), lambda i: hash_chain(content[i - 1], i)
            )
            return F.when(first <= last, hashes)

        gap_signatures = F.flatten(F.array_compact(F.transform(anchors, hash_gap)))
        signatures = F.sort_array(
            F.array_union(F.transform(anchors, hash_anchor), gap_signatures)
        )
        return F.when(F.size(words) > 0, signatures).otherwise(
            F.array().cast("array<bigint>")
        )

    return let(let(words, split_anchors_and_content), extract_signatures)


def fingerprint(signature_set: ColumnOrName) -> Column:
    """Encode a signature set as a string with 12 hex digits per signature."""
    hex_strings = F.transform(
        signature_set, lambda x: F.lpad(F.hex(x), _SIGNATURE_BITS // 4, "0")
    )
    return F.lower(F.array_join(hex_strings, ""))


def length_partition(size: Column, threshold: float) -> Column:
    """Bucket set sizes so that pairs meeting ``threshold`` are in the same or adjacent partitions."""
    return F.floor(
        F.ln(F.greatest(size, F.lit(1))) / (_TOLERANCE - math.log(threshold))
    )


def jaccard_similarity(
    left: ColumnOrName, right: ColumnOrName, threshold: float
) -> Column:
    """Return the Jaccard similarity of two signature sets, or 0 if it is below ``threshold``.

    ``threshold`` must be positive. The intersection is skipped when the length partitions or the set
    sizes rule out a match. Two empty sets have similarity 1.
    """
    left, right = as_column(left), as_column(right)
    min_size = F.least(F.size(left), F.size(right))
    max_size = F.greatest(F.size(left), F.size(right))
    partition_distance = length_partition(max_size, threshold) - length_partition(
        min_size, threshold
    )

    def compute_jaccard(intersection_size: Column) -> Column:
        similarity = intersection_size / (min_size + max_size - intersection_size)
        return F.when(similarity >= threshold, similarity).otherwise(0.0)

    return (
        F.when(max_size == 0, 1.0)
        .when((partition_distance > 1) | (min_size / max_size < threshold), 0.0)
        .otherwise(let(F.size(F.array_intersect(left, right)), compute_jaccard))
    )


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    options: SignatureOptions = SignatureOptions(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each input row's id and ``component_id``, the minimum id in its connected component.

    Identical signature sets are deduplicated first, so duplicate rows share a component, as do all
    texts that are null or have no words. Sets are only compared if they share a length partition
    and a rare signature. The first pass compares each set with one representative of its posting
    list, which merges large near-duplicate clusters in linear time. The second pass only compares
    pairs that are still in different components.
    """
    doc_signatures = docs.select(
        F.col(doc_id).alias("id"), compute_signatures(text, options).alias("set")
    )
    with Workspace(docs.sparkSession, "spotsigs") as workspace:
        members = workspace.stage(
            doc_signatures.withColumn("node", F.md5(fingerprint("set")))
        )
        sets = workspace.stage(
            members.groupBy("node", "set").agg(F.min("id").alias("least"))
        )
        postings = workspace.stage(_build_postings(sets, threshold, workspace))
        representatives = workspace.stage(
            postings.groupBy(_POSTING_KEY_COLUMNS).agg(F.min("node").alias("other"))
        )
        edges = _filter_similar_pairs(
            salted_lookup_join(postings, representatives, _POSTING_KEY_COLUMNS),
            sets,
            threshold,
            workspace,
        )
        labeled_postings = workspace.stage(
            postings.join(connected_components(edges), "node", "left").withColumn(
                "component", F.coalesce("component", "node")
            )
        )
        edges = edges.union(
            _filter_similar_pairs(
                _generate_candidate_pairs(labeled_postings, workspace),
                sets,
                threshold,
                workspace,
            )
        )
        components = workspace.stage(
            least_reachable(sets.drop("set"), edges, workspace)
        )
        result = salted_lookup_join(members.drop("set"), components, ["node"]).select(
            "id", "least"
        )
        return checkpoint(result.toDF(doc_id, "component_id"))


def _build_postings(
    sets: DataFrame, threshold: float, workspace: Workspace
) -> DataFrame:
    """Index each set by its rarest signatures, in its own length partition and the next one.

    This is prefix filtering: a set that shares none of these signatures cannot reach the threshold.
    """
    entries = sets.select(
        "node", F.size("set").alias("size"), F.explode("set").alias("signature")
    )
    shared_signatures = workspace.stage(
        entries.groupBy("signature").count().filter(F.col("count") > 1)
    )
    rarest_first = Window.partitionBy("node").orderBy(
        F.asc_nulls_first("count"), "signature"
    )
    partition = length_partition(F.col("size"), threshold)
    return (
        salted_lookup_join(entries, shared_signatures, ["signature"])
        .withColumn("rank", F.row_number().over(rarest_first))
        .filter(
            F.col("rank")
            <= F.col("size") - F.ceil(threshold * F.col("size") - _TOLERANCE) + 1
        )
        .filter(F.col("count").isNotNull())
        .select(
            "node",
            "signature",
            F.explode(F.array(partition, partition + 1)).alias("partition"),
        )
    )


def _generate_candidate_pairs(postings: DataFrame, workspace: Workspace) -> DataFrame:
    """Pair each set outside a posting list's largest component with the list's other components."""
    posting_stats = workspace.stage(
        postings.groupBy(*_POSTING_KEY_COLUMNS, "component")
        .count()
        .groupBy(_POSTING_KEY_COLUMNS)
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("largest"),
            F.ceil(F.sum("count") / _TILE_SIZE).alias("tiles"),
            F.count("*").alias("groups"),
        )
        .filter(F.col("groups") > 1)
    )
    candidates = salted_lookup_join(
        postings, posting_stats, _POSTING_KEY_COLUMNS, "inner"
    )
    node_tile = F.pmod(F.xxhash64("node"), F.col("tiles"))
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    left = candidates.filter(F.col("component") != F.col("largest")).select(
        *_POSTING_KEY_COLUMNS,
        "node",
        "component",
        node_tile.alias("row"),
        all_tiles.alias("column"),
    )
    other = F.struct("node", "component").alias("other")
    right = candidates.select(
        *_POSTING_KEY_COLUMNS, other, all_tiles.alias("row"), node_tile.alias("column")
    )
    return (
        left.join(right, [*_POSTING_KEY_COLUMNS, "row", "column"])
        .filter(F.col("component") != F.col("other.component"))
        .select("node", F.col("other.node").alias("other"))
    )


def _filter_similar_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: float, workspace: Workspace
) -> DataFrame:
    """Return the distinct ``(node, other)`` pairs whose Jaccard similarity meets the threshold."""
    pairs = workspace.stage(
        pairs.filter(F.col("node") != F.col("other"))
        .select(
            F.greatest("node", "other").alias("node"),
            F.least("node", "other").alias("other"),
        )
        .distinct()
    )
    for side in ("other", "node"):
        set_lookup = sets.select(
            F.col("node").alias(side), F.col("set").alias(f"{side}_set")
        )
        pairs = salted_lookup_join(pairs, set_lookup, [side])
    similar_pairs = pairs.filter(
        jaccard_similarity("node_set", "other_set", threshold) > 0
    )
    return workspace.stage(similar_pairs.select("node", "other"))
