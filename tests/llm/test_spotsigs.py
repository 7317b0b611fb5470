import random
import re
from itertools import product

from pyspark.sql import functions as F

from registry_lake.llm import spotsigs
from tests.llm import brute_force
from tests.llm.corpus import make_documents, generate_prose

SPOTS = spotsigs.SignatureOptions()


def spots(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    content_words = [word for word in words if word not in SPOTS.anchors]
    signatures = {tuple(content_words[: SPOTS.chain])} if words else set()
    offset = 0
    gap = 0
    for word in words:
        offset, gap = (offset, 0) if word in SPOTS.anchors else (offset + 1, gap + 1)
        if not 0 < gap < SPOTS.max_gap:
            signatures.add((word, *content_words[offset : offset + SPOTS.chain]))
    return signatures


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a or b else 1.0


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def test_signatures_and_thresholded_jaccard_match_brute_force(spark):
    item_list = " | ".join(f"item{n}" for n in range(60))
    texts = [
        generate_prose(0),
        apply_random_edits(generate_prose(0), 9, 1),
        generate_prose(0, 70),
        generate_prose(0, 9),
        generate_prose(0, 30_000),
        "The",
    ]
    texts += [item_list, f"{item_list} of {item_list}", "Für ÄÖ", "?!", "", None]
    rows = (
        make_documents(spark, enumerate(texts))
        .select(spotsigs.compute_signatures("text"))
        .collect()
    )
    signatures = [row[0] for row in rows]
    expected_signatures = list(map(spots, texts))
    assert list(map(len, signatures)) == list(map(len, expected_signatures))
    pairs_df = spark.createDataFrame(
        product(signatures, signatures), "a array<bigint>, b array<bigint>"
    )
    similarities = [
        row[0]
        for row in pairs_df.select(spotsigs.jaccard_similarity("a", "b", 0.5)).collect()
    ]
    exact_similarities = [
        jaccard(*pair) for pair in product(expected_signatures, expected_signatures)
    ]
    assert similarities == [
        value if value >= 0.5 else 0 for value in exact_similarities
    ]


def test_fingerprint_ignores_case_punctuation_and_boilerplate(spark):
    article = "The quick fox jumps over a lazy old dog"
    texts = [
        article,
        article.upper() + "!\nHome | Shop | Contact",
        article.replace("lazy", "sly"),
    ]
    fingerprint_col = spotsigs.fingerprint(spotsigs.compute_signatures("text"))
    original, with_boilerplate, edited = (
        make_documents(spark, enumerate(texts)).select(fingerprint_col).collect()
    )
    assert original == with_boilerplate != edited
    assert re.fullmatch("([0-9a-f]{12}){3}", original[0])


def test_groups_match_brute_force(spark, as_at_scale):
    texts = [
        apply_random_edits(generate_prose(n % 4, 100 + 3 * (n % 7)), n % 11, n)
        for n in range(90)
    ]
    texts += [generate_prose(9)] * 40 + [None, "", "..."]
    signatures = dict(enumerate(map(spots, texts)))
    component_ids, _ = brute_force.groups(signatures, lambda a, b: jaccard(a, b) >= 0.8)
    docs = make_documents(
        spark, [*enumerate(texts), (95, texts[95]), (None, texts[95])]
    )
    result_df = spotsigs.near_duplicates(docs)
    assert dict(result_df.collect()) == component_ids | {None: 90}
    assert result_df.filter(F.col("component_id") == 90).count() == 42


def test_handles_empty_input(spark):
    assert spotsigs.near_duplicates(make_documents(spark, [])).collect() == []
