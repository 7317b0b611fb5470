"""Lexicon-based toxicity scoring, normalized by text length.

This is a noisy-OR model: each term occurrence independently may make the text toxic. The score is
``1 - exp(-density)``, where density is the total matched weight per hundred words.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.arrays import sizes_to_offsets, owners
from registry_lake.llm.frames import (
    Columns,
    flat_map_batches,
    sanitize_text,
    with_arrow_columns,
)
from registry_lake.llm.lexicon import (
    EXCEPTION_PHRASES,
    WILDCARD,
    TermMatcher,
    normalize_variants,
)
from registry_lake.llm.near_copies import deduplicate_examples
from registry_lake.llm.training import MAX_TRAINING_ROWS, sample_labelled_texts
from registry_lake.scratch import Workspace

# Documents scoring at or above this threshold are toxic.
THRESHOLD = 0.5

# Added to each text's word count so that a single term cannot give a short text an extreme score.
_SMOOTHING_WORDS = 100
# Word prefix lengths considered as candidate stems.
_STEM_LENGTHS = range(4, 9)
_MIN_WEIGHT = 0.01
# Sums use fixed-point arithmetic so that the weights do not depend on row order.
_FIXED_POINT_UNIT = 2.0**-32
# Id of a background term that occurs once in every text. It absorbs toxicity no word explains.
_BACKGROUND_TERM = -1


@dataclass(frozen=True)
class Lexicon:
    """Weighted words, phrases and stems (e.g. ``idiot*``), plus exceptions that suppress matches.

    One term of weight 1 makes a short text toxic; a long text needs one such term per 140 words.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTION_PHRASES


@dataclass(frozen=True)
class LexiconTrainingOptions:
    """Options for training a lexicon.

    Attributes:
        max_rows: Maximum number of labelled documents to read.
        penalty: L1 penalty on the weights. Prunes terms that other terms explain away.
        steps: Number of expectation-maximization (EM) iterations.
    """

    max_rows: int = MAX_TRAINING_ROWS
    penalty: float = 0.5
    steps: int = 20


def score(
    docs: DataFrame, lexicon: Lexicon, *, text: str = "text", into: str = "score"
) -> DataFrame:
    """Add a toxicity score from 0 to 1, computed over the full text without a shuffle.

    Texts that are null, empty or match no terms score 0. Identical texts get identical scores.
    """
    matcher = TermMatcher(lexicon.weights, lexicon.exceptions)

    def compute_density(doc_text: str) -> float:
        return sum(
            lexicon.weights[term] * rate
            for term, rate in _compute_term_rates(matcher, doc_text)
        )

    def score_batch(texts: pa.Array) -> Columns:
        return {
            into: 1
            - np.exp(-np.fromiter(map(compute_density, texts.to_pylist()), float))
        }

    return with_arrow_columns(
        docs, score_batch, [sanitize_text(text)], f"`{into}` double"
    )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    options: LexiconTrainingOptions = LexiconTrainingOptions(),
    *,
    label: str = "toxic",
    exceptions: Sequence[str] = EXCEPTION_PHRASES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> Lexicon:
    """Train a lexicon of words and stems from labelled documents in any language.

    Null labels are ignored. Duplicate rows, and duplicate or near-duplicate texts with the same
    label, count once. Returns an empty lexicon unless there are both toxic and non-toxic examples.
    """
    with Workspace(docs.sparkSession, "lexicon") as workspace:
        labelled = sample_labelled_texts(
            docs, labels, label, options.max_rows, doc_id, text
        )
        examples = deduplicate_examples(workspace.stage(labelled.distinct()), workspace)
        num_examples, num_toxic = examples.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if not 0 < num_toxic < num_examples:
            return Lexicon({}, exceptions)
        exception_matcher = TermMatcher((), exceptions)
        terms = _select_candidate_terms(
            examples, exception_matcher, num_toxic / num_examples, workspace
        )
        occurrences = workspace.stage(
            _find_term_occurrences(
                examples.filter(F.col("label") == 1), exception_matcher, terms
            )
        )
        weights = _fit_term_weights(
            occurrences, terms, num_examples, options, workspace
        )
        selected_terms = terms.join(
            weights.filter(F.col("weight") >= _MIN_WEIGHT), "number"
        )
        return Lexicon(
            dict(sorted(selected_terms.select("term", "weight").collect())), exceptions
        )


def _compute_term_rates(matcher: TermMatcher, text: str) -> list[tuple[str, float]]:
    """Return each matched term with its smoothed occurrence rate per hundred words."""
    term_counts, num_words = matcher.hits(text)
    return [
        (term, 100 * count / (num_words + _SMOOTHING_WORDS))
        for term, count in term_counts.items()
    ]


def _select_candidate_terms(
    examples: DataFrame,
    exception_matcher: TermMatcher,
    base_rate: float,
    workspace: Workspace,
) -> DataFrame:
    """Return ``(number, term, exposure)`` for terms whose texts are toxic above the base rate.

    A term must occur in at least two toxic texts. Its exposure is the sum of its rates over all
    texts.
    """

    def aggregate_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        labels = batch["label"].to_numpy().astype(np.int64)
        for vocabulary, term_codes, row_indices, rates in _compute_all_term_rates(
            batch["text"], exception_matcher
        ):
            run_starts = _find_run_starts(term_codes)
            yield {
                "term": vocabulary.take(term_codes[run_starts]),
                "texts": np.diff(run_starts, append=len(term_codes)),
                "toxic": np.add.reduceat(labels[row_indices], run_starts),
                "units": np.add.reduceat(
                    np.ceil(rates / _FIXED_POINT_UNIT).astype(np.int64), run_starts
                ),
            }

    candidates = workspace.stage(
        flat_map_batches(
            examples, aggregate_batch, "term string, texts long, toxic long, units long"
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in ("texts", "toxic", "units")))
        .filter((F.col("toxic") > 1) & (F.col("toxic") > base_rate * F.col("texts")))
    )
    term_id = F.monotonically_increasing_id()
    exposure = F.col("units") * _FIXED_POINT_UNIT
    terms = _drop_redundant_stems(candidates)
    return workspace.stage(
        terms.select(term_id.alias("number"), "term", exposure.alias("exposure"))
    )


def _drop_redundant_stems(terms: DataFrame) -> DataFrame:
    """Drop stems that match no more ``toxic`` texts than a longer term with the same prefix."""
    stems = (
        F.concat(F.substring("term", 1, length), F.lit(WILDCARD))
        for length in _STEM_LENGTHS
    )
    shorter_stems = F.array_remove(F.array(*stems), F.col("term"))
    redundant_stems = terms.select(
        F.explode(shorter_stems).alias("term"), "toxic"
    ).distinct()
    return terms.join(redundant_stems, ["term", "toxic"], "left_anti")


def _compute_all_term_rates(
    texts: pa.Array, exception_matcher: TermMatcher
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Vectorized ``_compute_term_rates`` for all words and stems, without building a lexicon.

    Yields ``(vocabulary, term_codes, row_indices, rates)`` for each group of terms, sorted by term
    code. A term that occurs in a text only within exception phrases has rate 0 for that text.
    """
    variants_by_text = [normalize_variants(text) for text in texts.to_pylist()]
    smoothed_lengths = (
        np.array([min(map(len, variants)) for variants in variants_by_text])
        + _SMOOTHING_WORDS
    )
    variant_to_row = owners(
        sizes_to_offsets(np.array([len(variants) for variants in variants_by_text]))
    )
    word_lists = pa.array(
        list(chain.from_iterable(variants_by_text)), pa.list_(pa.string())
    )
    words = word_lists.flatten().dictionary_encode()
    offsets = word_lists.offsets.to_numpy()
    word_codes = words.indices.to_numpy()
    word_to_variant = owners(offsets)
    word_lengths = pc.utf8_length(words.dictionary).to_numpy()[word_codes]
    exempt_lengths = np.zeros(len(word_codes), np.int32)
    for offset, variant in zip(offsets, chain.from_iterable(variants_by_text)):
        for position, exempt_length in exception_matcher.excused(variant).items():
            exempt_lengths[offset + position] = exempt_length
    for stem_length in (0, *_STEM_LENGTHS):
        prefixes = pc.utf8_slice_codeunits(words.dictionary, 0, stem_length)
        terms = (
            pc.binary_join_element_wise(prefixes, WILDCARD, "")
            if stem_length
            else words.dictionary
        )
        encoded_terms = terms.dictionary_encode()
        is_hit = exempt_lengths < (stem_length or word_lengths + 1)
        keys = (
            encoded_terms.indices.to_numpy().astype(np.int64)[word_codes] << 32
            | word_to_variant << 1
            | is_hit
        )
        keys, counts = np.unique(keys[word_lengths >= stem_length], return_counts=True)
        term_codes = keys >> 32
        row_indices = variant_to_row[keys % 2**32 >> 1]
        run_starts = _find_run_starts(term_codes << 32 | row_indices)
        hits = np.maximum.reduceat(counts * (keys & 1), run_starts)
        yield encoded_terms.dictionary, term_codes[run_starts], row_indices[
            run_starts
        ], 100 * hits / smoothed_lengths[row_indices[run_starts]]


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=-1))


def _find_term_occurrences(
    examples: DataFrame, exception_matcher: TermMatcher, terms: DataFrame
) -> DataFrame:
    """Return ``(example, number, rate)`` for each term in an example, plus the background term."""

    def extract_occurrences(batch: pa.RecordBatch) -> Iterator[Columns]:
        for vocabulary, term_codes, row_indices, rates in _compute_all_term_rates(
            batch["text"], exception_matcher
        ):
            yield {
                "example": batch["example"].take(row_indices),
                "term": vocabulary.take(term_codes),
                "rate": rates,
            }

    return (
        flat_map_batches(
            examples, extract_occurrences, "example long, term string, rate double"
        )
        .filter(F.col("rate") > 0)
        .join(terms, "term")
        .select("example", "number", "rate")
        .union(examples.select("example", F.lit(_BACKGROUND_TERM), F.lit(1.0)))
    )


def _fit_term_weights(
    occurrences: DataFrame,
    terms: DataFrame,
    num_examples: int,
    options: LexiconTrainingOptions,
    workspace: Workspace,
) -> DataFrame:
    """Fit term weights by expectation maximization.

    The E-step attributes each toxic label to the text's terms and the background term, by weight.
    The M-step sets each weight to the term's expected count divided by its ``exposure`` over all
    texts.
    """
    background = terms.sparkSession.range(1, numPartitions=1).select(
        F.lit(_BACKGROUND_TERM), F.lit(1 / num_examples), F.lit(num_examples + 1)
    )
    exposure = (F.col("exposure") + options.penalty).alias("exposure")
    weights = terms.select("number", F.lit(1.0).alias("weight"), exposure).union(
        background
    )
    density = F.col("weight") * F.col("rate")
    prior = F.when(F.col("number") == _BACKGROUND_TERM, 0.5).otherwise(0)
    expected_count = _deterministic_sum(density * F.col("surprise")) + prior
    for _ in range(options.steps):
        weighted_occurrences = occurrences.join(weights, "number")
        inverse_probabilities = weighted_occurrences.groupBy("example").agg(
            (-1 / F.expm1(-_deterministic_sum(density))).alias("surprise")
        )
        weights = workspace.stage(
            weighted_occurrences.join(inverse_probabilities, "example")
            .groupBy("number", "exposure")
            .agg((expected_count / F.col("exposure")).alias("weight"))
        )
    return weights


def _deterministic_sum(values: Column) -> Column:
    return F.sum(F.ceil(values / _FIXED_POINT_UNIT)) * _FIXED_POINT_UNIT
