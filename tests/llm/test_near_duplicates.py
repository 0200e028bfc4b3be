"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from quartermill.llm import near_duplicates, queries
from quartermill.llm.minhash import CirculantMinHash, Similarity
from quartermill.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.conftest import make_documents
from tests.support.comparison import collect_sorted_tuples


def group_by_brute_force(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles[doc_id] = {
            b" ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for (a, left), (b, right) in combinations(
        sorted(shingles.items(), key=lambda item: len(item[1])), 2
    ):
        is_candidate = (
            left
            and 100 * len(left) >= threshold_pct * len(right)
            and groups[a] is not groups[b]
        )
        if is_candidate and (100 + threshold_pct) * len(
            left & right
        ) >= threshold_pct * (len(left) + len(right)):
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return sorted(
        (i, len(shingles[i]), min(groups[i]), i == min(groups[i])) for i in texts
    )


def _make_near_duplicate_texts() -> list[str | None]:
    """Build exact duplicates, a large near-threshold cluster, an edit chain, shared boilerplate and boundary pairs."""
    rng = random.Random(5)

    def random_words(count: int) -> list[str]:
        return [f"w{rng.randrange(10**6)}" for _ in range(count)]

    def mutate(original: list[str], num_edits: int) -> list[str]:
        positions = rng.sample(range(len(original)), num_edits)
        return [
            random_words(1)[0] if i in positions else word
            for i, word in enumerate(original)
        ]

    template = random_words(120)
    boilerplate = random_words(80)
    boundary = random_words(102)
    chain = [random_words(80)]
    for _ in range(40):
        chain.append(mutate(chain[-1], 1))
    texts = [
        *chain,
        *[template] * 100,
        *(mutate(template, rng.randrange(1, 6)) for _ in range(200)),
    ]
    texts += [boilerplate + random_words(rng.randrange(4, 40)) for _ in range(120)]
    texts += [boundary, boundary[:87], boundary[-86:]]
    rng.shuffle(texts)
    return [
        *map(" ".join, texts),
        "Two WORDS",
        "two\twords ",
        "É",
        "é",
        "",
        " ",
        None,
        "a a a",
        "a a a a a",
        "a a",
    ]


def test_sample_groups_match_brute_force(spark, sample_dir, sample_texts):
    actual = collect_sorted_tuples(queries.near_duplicate_components(spark, sample_dir))
    assert actual == group_by_brute_force(sample_texts, 3, 85) and not all(
        row[3] for row in actual
    )


def test_groups_match_brute_force_with_skewed_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 16)
    texts = _make_near_duplicate_texts()
    groups_df = near_duplicate_groups(
        make_documents(spark, texts).repartition(3), Similarity(3, 85)
    )
    assert collect_sorted_tuples(groups_df) == group_by_brute_force(
        dict(enumerate(texts)), 3, 85
    )


def test_deduplication_keeps_one_document_per_group_and_all_empty_texts(odd_documents):
    duplicates_df = odd_documents.filter("doc_id IN (1, 8)").withColumn(
        "doc_id", odd_documents.doc_id + 100
    )
    deduplicated_df = drop_near_duplicates(odd_documents.union(duplicates_df))
    assert deduplicated_df.columns == odd_documents.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (None,),
        *((doc_id,) for doc_id in range(9)),
        (101,),
    ]


def test_handles_empty_input(no_documents):
    assert drop_near_duplicates(no_documents).count() == 0


@pytest.mark.parametrize("shared", [0, 300, 850, 1000])
def test_signature_agreement_estimates_jaccard_similarity(shared):
    shingles = np.random.default_rng(shared).integers(2**64, size=1000, dtype=np.uint64)
    unique_per_set = (1000 - shared) // 2
    left, right = CirculantMinHash(1024, seed=0).signatures(
        [shingles[unique_per_set:], shingles[: 1000 - unique_per_set]]
    )
    assert (left == right).mean() == pytest.approx(shared / 1000, abs=0.05)


def test_band_length_is_maximal_for_false_negative_rate():
    assert [Similarity(percent=percent).band_length() for percent in (80, 85, 100)] == [
        6,
        7,
        256,
    ]
