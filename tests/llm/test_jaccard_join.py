"""Tests for the Jaccard similarity join, checked against brute-force comparison of all pairs."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from backpay.errors import SettingsError
from backpay.llm import batches, jaccard_join, jaccard_screen
from backpay.llm.batches import Ragged, sizes_to_offsets, splitmix64
from backpay.llm.jaccard_join import drop_near_duplicates, group_similar, join_similar
from backpay.llm.jaccard_screen import screen_candidates
from backpay.llm.pigeonhole import SegmentedSets, SignatureIndex, Sketches
from backpay.llm.words import hashed_shingle_sets, numbered_shingle_sets
from backpay.operators import joins
from tests.llm.support import (
    documents,
    apply_random_edits,
    random_words,
    with_conflicting_columns,
)
from tests.support import rows


def shingles(text: str | None, width: int = 5) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    }


def find_similar_pairs(sets: list[set], percent: int = 80) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if not a.isdisjoint(b) and 100 * len(a & b) >= percent * len(a | b)
    ]


def brute_force_groups(
    texts: list[str], width: int = 5, percent: int = 80
) -> list[tuple]:
    sets = [shingles(text, width) for text in texts]
    labels = np.arange(len(texts))
    for pair in find_similar_pairs(sets, percent):
        low, high = sorted(labels[list(pair)])
        labels[labels == high] = low
    return list(zip(range(len(texts)), map(len, sets), labels.tolist()))


def make_near_duplicate_texts(
    rng: random.Random, n_chains: int, sizes: tuple[int, ...]
) -> list[str]:
    """Generate chains of successively edited texts with similarities above and below the threshold."""
    texts = []
    for _ in range(n_chains):
        words = random_words(rng, rng.choice(sizes))
        for _ in range(rng.randrange(1, 7)):
            texts.append(" ".join(words))
            words = apply_random_edits(
                rng, words, rng.randrange(2 + len(words) // 25)
            ) + random_words(rng, rng.randrange(2))
    return rng.sample(texts, len(texts))


def spy_on_row_counts(func_name: str, monkeypatch) -> list[int]:
    """Patch a ``jaccard_join`` function and return a list that records the output row count of each call."""
    counts = []
    original = getattr(jaccard_join, func_name)

    def spy(*args):
        result = original(*args)
        counts.append(result.count())
        return result

    monkeypatch.setattr(jaccard_join, func_name, spy)
    return counts


@pytest.mark.parametrize("make_sets", [hashed_shingle_sets, numbered_shingle_sets])
def test_shingle_set_sizes_match_reference(make_sets):
    texts = [
        None,
        "",
        " \n",
        "One",
        "one  TWO",
        "É é",
        "a\xa0b\x1cc",
        "a b c d e",
        "a b c d e a b c d e f",
    ]
    assert make_sets(pa.array(texts), 5).sizes.tolist() == [
        len(shingles(text)) for text in texts
    ]


@pytest.mark.parametrize("percent", [40, 65, 80, 95, 100])
def test_probes_find_all_similar_pairs(percent):
    rng = random.Random(percent)
    sets = [
        set(rng.sample(range(size + size // 4 + 1), size))
        for size in range(1, 70)
        for _ in range(5)
    ]
    tokens = Ragged(
        splitmix64(np.concatenate([list(s) for s in sets])),
        sizes_to_offsets(list(map(len, sets))),
    )
    index = SignatureIndex(SegmentedSets(tokens, percent))
    postings = index.postings()
    candidate_pairs = {
        (set_id, candidate_id)
        for set_id, signature in zip(*index.probes())
        for candidate_id in postings.row(signature)
    }
    similar_pairs = find_similar_pairs(sets, percent)
    assert similar_pairs and all(
        (larger, smaller) in candidate_pairs for smaller, larger in similar_pairs
    )
    sketches = Sketches.of(tokens)
    assert all(
        len(sketches.near(larger, np.array([smaller]), percent))
        for smaller, larger in similar_pairs
    )


def test_probes_skip_tokens_common_to_all_sets():
    sets = [
        np.concatenate([np.arange(60), 1_000 * i + np.arange(40)]) for i in range(1, 50)
    ]
    index = SignatureIndex(
        SegmentedSets(
            Ragged(splitmix64(np.concatenate(sets)), sizes_to_offsets([100] * 49)), 80
        )
    )
    assert len(index.probes()[0]) == 0


def test_screening_keeps_near_duplicates_and_prunes_dissimilar_documents(spark):
    rng = random.Random(2)
    shared_prefix = random_words(rng, 40)
    original = random_words(rng, 200)
    texts = [
        original,
        apply_random_edits(rng, original, 2),
        *(shared_prefix + random_words(rng, 200) for _ in range(100)),
    ]
    candidates = screen_candidates(
        documents(spark, list(map(" ".join, texts))).coalesce(2), 25_000, 5, 80
    )
    assert set(rows(candidates)) == {(0, None), (1, 0)}


def test_join_kernel_is_deterministic_regardless_of_row_order():
    rng = random.Random(5)
    tile = [
        {
            "doc_id": doc_id,
            "group": doc_id,
            "probing": True,
            "indexed": True,
            "text": text,
        }
        for doc_id, text in enumerate(make_near_duplicate_texts(rng, 30, (150,)))
    ]
    first_run, second_run = (
        jaccard_join._JoinKernel(5, 80).links(
            pa.Table.from_pylist(rng.sample(tile, len(tile)))
        )
        for _ in range(2)
    )
    assert first_run.num_rows > 20 and first_run == second_run


def test_handles_edge_case_rows_and_inclusive_threshold(spark):
    eight_words = "a b c d e f g h"
    long_text = random_words(random.Random(3), 150_000)
    texts = [
        (1, f"{eight_words} i"),
        (2, eight_words.upper()),
        (3, "a b c d e f g"),
        (4, None),
        (5, None),
        (6, " "),
    ]
    texts += [
        (7, "x y"),
        (7, "x y"),
        (7, "p q"),
        (8, "P\nQ"),
        (None, "x y"),
        (-9, "x y"),
    ]
    texts += [(10, " ".join(long_text)), (11, " ".join(long_text[20_000:]))]
    docs = with_conflicting_columns(
        documents(spark, texts), "digest", "family", "component_id", "row"
    )
    assert rows(group_similar(docs)) == [
        (None, 1, None),
        (-9, 1, -9),
        (1, 5, 1),
        (2, 4, 1),
        (3, 3, 3),
        (4, 0, 4),
        (5, 0, 5),
        (6, 0, 6),
        (7, 1, -9),
        (7, 1, -9),
        (7, 1, -9),
        (8, 1, -9),
        (10, 149_996, 10),
        (11, 129_996, 10),
    ]


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, ["a b", "A B", "c", (None, "c")]), "component_id", "row"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id", "component_id") == [
        (None, "mine"),
        (0, "mine"),
        (2, "mine"),
    ]


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert group_similar(documents(spark, [])).collect() == []
    with pytest.raises(SettingsError):
        group_similar(documents(spark, []), percent=0)


class TestInSmallBlocks:
    @pytest.fixture(autouse=True)
    def small_blocks(self, monkeypatch):
        monkeypatch.setattr(jaccard_join, "BLOCK_BYTES", 12_000)
        monkeypatch.setattr(jaccard_screen, "SHINGLES_PER_BUCKET", 5_000)
        monkeypatch.setattr(batches, "SLICE_SIZE", 60_000)

    @pytest.mark.parametrize("width, percent", [(5, 80), (2, 60)])
    def test_groups_of_varying_sizes_match_brute_force(self, spark, width, percent):
        rng = random.Random(width)
        template = random_words(rng, 120)
        passage = random_words(rng, 30)
        texts = make_near_duplicate_texts(rng, 70, (3, 9, 14, 20, 37, 70, 135, 260))
        texts += [
            " ".join(apply_random_edits(rng, template, rng.randrange(60 // width)))
            for _ in range(250)
        ]
        texts += [
            " ".join(passage + random_words(rng, rng.randrange(25))) for _ in range(60)
        ]
        grouped = group_similar(documents(spark, texts).coalesce(2), width, percent)
        assert rows(grouped) == brute_force_groups(texts, width, percent)

    def test_join_finds_all_similar_pairs_of_distinct_texts(self, spark):
        rng = random.Random(6)
        template = random_words(rng, 120)
        texts = (
            make_near_duplicate_texts(rng, 40, (9, 37, 135))
            + [" ".join(apply_random_edits(rng, template, 3)) for _ in range(100)]
            + [None]
        )
        sets = list(map(shingles, texts))
        canonical_ids = [
            sets.index(shingle_set) if shingle_set else None for shingle_set in sets
        ]
        pairs, membership = join_similar(documents(spark, texts))
        assert rows(membership) == list(
            zip(range(len(texts)), map(len, sets), canonical_ids)
        )
        assert rows(pairs) == [
            (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
            for a, b in find_similar_pairs(sets)
            if (canonical_ids[a], canonical_ids[b]) == (a, b)
        ]

    def test_large_near_duplicate_group_needs_no_cross_block_probes(
        self, spark, monkeypatch
    ):
        monkeypatch.setattr(jaccard_join, "BLOCK_BYTES", 60_000)
        rng = random.Random(4)
        probe_counts = spy_on_row_counts("_visits", monkeypatch)
        words = random_words(rng, 150)
        texts = [
            " ".join(apply_random_edits(rng, words, 1) + [f"v{i}"])
            for i in range(1_500)
        ]
        assert set(rows(group_similar(documents(spark, texts)), "component_id")) == {
            (0,)
        }
        assert probe_counts == [0]

    def test_near_misses_use_salted_signatures_and_shuffle_few_texts(
        self, spark, monkeypatch
    ):
        monkeypatch.setattr(jaccard_join, "SAMPLING_STRIDE", 2)
        monkeypatch.setattr(joins, "HOT_ROWS", 12)
        hot_signature_counts, planned_probe_counts, filtered_probe_counts = (
            spy_on_row_counts(func_name, monkeypatch)
            for func_name in ("_common_signatures", "_visits", "_promising_visits")
        )
        rng = random.Random(9)
        template = random_words(rng, 150)
        texts = [
            " ".join(template + random_words(rng, 12 if i < 8 else 30))
            for i in range(240)
        ]
        expected = brute_force_groups(texts)
        assert rows(group_similar(documents(spark, texts))) == expected
        assert len({component for *_, component in expected}) == 240 - 7
        assert (
            hot_signature_counts[0] > 0
            and 0 < filtered_probe_counts[0] < planned_probe_counts[0] / 20
        )


def test_subset_matches_are_bounded_and_independent_of_bucket_count(spark):
    rng = random.Random(8)
    originals = [random_words(rng, 300) for _ in range(40)]
    docs = documents(
        spark,
        [
            " ".join(apply_random_edits(rng, words, 3))
            for words in originals
            for _ in range(3)
        ],
    )
    single_bucket_matches, multi_bucket_matches = (
        rows(jaccard_screen.find_subset_matches(docs, n_buckets, 5, 80))
        for n_buckets in (1, 50)
    )
    hint_counts = Counter(
        match[:2] for match in multi_bucket_matches if match[2] is not None
    )
    assert (
        single_bucket_matches == multi_bucket_matches
        and 0 < max(hint_counts.values()) <= 12
    )
