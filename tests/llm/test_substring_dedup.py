import random
import re
from collections import Counter
from itertools import groupby

import pytest

from backpay.errors import SettingsError
from backpay.llm import batches, parcels, substring_dedup
from backpay.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    documents,
    apply_random_edits,
    random_words,
    with_conflicting_columns,
)
from tests.support import rows


def reference_substring_dedup(texts: list[str | None], window: int) -> list[tuple]:
    """Remove repeated passages by brute force, counting every n-gram of `window` words in every text."""
    tokenized = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    ngrams = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    results = []
    for doc_id, (words, doc_ngrams) in enumerate(zip(tokenized, ngrams)):
        removed_indices = {
            i + offset
            for i, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        spans = [
            list(group)
            for is_removed, group in groupby(
                range(len(words)), removed_indices.__contains__
            )
            if is_removed
        ]
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results.append(
            (
                doc_id,
                len(words),
                len(removed_indices),
                kept_text,
                [(span[0], span[-1] + 1) for span in spans],
            )
        )
    return results


def run_substring_dedup(spark, texts: list[str | None], window: int) -> list[tuple]:
    deduped_df = remove_repeated_passages(
        documents(spark, texts).repartition(3), window, keep_spacing=False
    )
    return sorted(
        (r.doc_id, r.n_words, r.n_removed, r.kept_text, list(map(tuple, r.repeats)))
        for r in deduped_df.collect()
    )


def make_corpus(rng: random.Random, window: int) -> list[str | None]:
    """Generate roughly window-sized passages at every alignment, duplicates, near-duplicates and periodic texts."""
    passages = [
        random_words(rng, length)
        for length in (window - 1, window, window + 1, window // 2 + 1, 3 * window)
    ]
    texts = [
        random_words(rng, n)
        + rng.choice(passages)
        + random_words(rng, rng.randrange(window))
        for n in range(2 * window + 30)
    ]
    original = random_words(rng, 8 * window)
    texts += [original] * 3 + [apply_random_edits(rng, original, 4) for _ in range(6)]
    texts += [random_words(rng, 5 * window) for _ in range(10)] + [
        random_words(rng, 4 * window, 2) for _ in range(4)
    ]
    repeated_passage = random_words(rng, window)
    texts += [
        repeated_passage + ["x"] + repeated_passage,
        ["a"] * window,
        ["b"] * (window + 1),
        ["c", "d", "e"] * window,
    ]
    return [rng.choice([" ", "\n", "\t \r"]).join(words) for words in texts] + [
        None,
        "",
        " \n",
    ]


@pytest.fixture
def many_tasks(monkeypatch):
    """Lower the limits so a small corpus needs many tiles, shuffle relays and batches, and most anchors count as frequent."""
    monkeypatch.setattr(substring_dedup, "TILE_BYTES", 2_000)
    monkeypatch.setattr(substring_dedup, "COMMON_HITS", 5)
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    monkeypatch.setattr(batches, "SLICE_SIZE", 300)


@pytest.mark.parametrize("window", [1, 2, 8, 35])
def test_dedup_matches_brute_force(spark, window):
    texts = make_corpus(random.Random(window), window)
    assert run_substring_dedup(spark, texts, window) == reference_substring_dedup(
        texts, window
    )


@pytest.mark.parametrize("window", [7, 35])
def test_large_data_code_paths_match_brute_force(spark, many_tasks, window):
    texts = make_corpus(random.Random(window), window)
    assert run_substring_dedup(spark, texts, window) == reference_substring_dedup(
        texts, window
    )


def test_detects_duplicate_passages_at_every_pair_of_offsets(spark):
    rng, texts = random.Random(1), []
    for first_offset in range(18):
        for second_offset in range(18):
            passage = random_words(rng, 35)
            texts += [
                " ".join(random_words(rng, offset) + passage + random_words(rng, 2))
                for offset in (first_offset, second_offset)
            ]
    actual = run_substring_dedup(spark, texts, 35)
    assert actual == reference_substring_dedup(texts, 35) and all(
        row[2] >= 35 for row in actual
    )


def test_windows_do_not_cross_documents_and_words_match_exactly(spark):
    texts = ["a b", "c a b c d", "A b c", "é ü ß ø", "é ü ß ø"]
    assert [row[2] for row in run_substring_dedup(spark, texts, 3)] == [0, 0, 0, 0, 0]


def test_preserves_whitespace_outside_removed_spans(spark):
    texts = ["  one\ttwo x y\nz three\n\nfour ", "x  y z", " x y z \n", "ü\n", None]
    deduped_df = remove_repeated_passages(documents(spark, texts), 3)
    assert [kept_text for _, kept_text in rows(deduped_df, "doc_id", "kept_text")] == [
        "  one\ttwo three\n\nfour ",
        "",
        " ",
        "ü\n",
        "",
    ]


def test_detects_duplicate_at_end_of_long_text(spark):
    words = [f"w{n}" for n in range(400_000)]
    actual = run_substring_dedup(spark, [" ".join(words), " ".join(words[-35:])], 35)
    assert [(row[2], row[4]) for row in actual] == [
        (35, [(399_965, 400_000)]),
        (35, [(0, 35)]),
    ]


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    docs = documents(spark, [(1, "a b c"), (1, "a b c"), (None, "a b d"), (None, None)])
    deduped_df = remove_repeated_passages(
        with_conflicting_columns(docs, "tile", "c0", "route", "start", "n_removed"), 3
    )
    assert deduped_df.columns[:7] == [
        "doc_id",
        "text",
        "tile",
        "c0",
        "route",
        "start",
        "odd.name",
    ]
    assert rows(deduped_df, "doc_id", "text", "n_removed", "tile", "c0") == [
        (None, None, 0, "mine", "mine"),
        (None, "a b d", 0, "mine", "mine"),
        *[(1, "a b c", 3, "mine", "mine")] * 2,
    ]
    assert deduped_df.first()["odd.name"] == {1: 2}


def test_handles_empty_input_and_rejects_zero_window(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
    with pytest.raises(SettingsError):
        remove_repeated_passages(documents(spark, ["a"]), 0)


def test_texts_are_shuffled_once(spark, small_data_dir, many_tasks, monkeypatch):
    monkeypatch.setattr(substring_dedup, "TILE_BYTES", 100_000)
    deduped_df = remove_repeated_passages(
        spark.read.parquet(f"{small_data_dir}/documents.parquet")
    )
    deduped_df.collect()
    final_plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1 and "ENSURE_REQUIREMENTS" not in final_plan
