"""Tests for benchmark contamination detection. All benchmark items are synthetic."""

import random
import re

import pytest

from backpay.llm import decontamination
from backpay.llm.decontamination import mark_contamination
from backpay.sources.storage import materialize
from tests.llm.support import documents, random_words, with_conflicting_columns
from tests.support import make_df, get_physical_plan, rows

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


@pytest.fixture
def no_automatic_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def make_benchmark_df(spark, items):
    return make_df(spark, items, "item_id bigint, text string")


def test_finds_and_removes_spans_ignoring_case_and_punctuation(spark):
    items = [(10, "one two three four"), (9, "Two, three: four!"), (3, "café")]
    text = "(Start) ONE-two\nthree, four. Middle CAFÉ; two three. Café"
    (row,) = mark_contamination(
        documents(spark, [text]), make_benchmark_df(spark, items), window=3
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids) == (10, 5, ["10", "3", "9"])
    assert list(map(tuple, row.spans)) == [(1, 5), (9, 10)]
    assert row.clean_text == "(Start) Middle CAFÉ; two three. "


def test_five_percent_threshold_is_inclusive(spark):
    docs = documents(spark, ["leak" + " word" * 19, "leak" + " word" * 20])
    marked = mark_contamination(docs, make_benchmark_df(spark, [(1, "leak")]))
    assert rows(marked, "doc_id", "contaminated") == [(0, True), (1, False)]


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    items = [(1, "a b"), (1, "a b"), (None, "c"), (2, None), (3, "..."), (4, "")]
    texts = [(1, "a b"), (1, "a b"), (1, "x"), (2, None), (3, ""), (None, "c x")]
    conflicting_names = ("row", "given_text", "words", "hit", "passage", "n_words")
    marked = mark_contamination(
        with_conflicting_columns(documents(spark, texts), *conflicting_names),
        with_conflicting_columns(make_benchmark_df(spark, items), *conflicting_names),
    )
    assert rows(marked, *RESULT_COLUMNS, "clean_text", "hit") == [
        (None, 2, 1, [], True, "x", "mine"),
        (1, 1, 0, [], False, "x", "mine"),
        (1, 2, 2, ["1"], True, "", "mine"),
        (1, 2, 2, ["1"], True, "", "mine"),
        (2, 0, 0, [], False, None, "mine"),
        (3, 0, 0, [], False, "", "mine"),
    ]


def test_handles_empty_inputs(spark):
    assert rows(
        mark_contamination(documents(spark, ["a"]), make_benchmark_df(spark, [])),
        *RESULT_COLUMNS,
    ) == [(0, 1, 0, [], False)]
    assert (
        mark_contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    characters = [*map(chr, range(256)), "\u2003", "\U0001f600"]
    docs = materialize(
        documents(spark, [f"a{character}b" for character in characters]), "documents"
    )
    marked = mark_contamination(docs, make_benchmark_df(spark, [(1, "a b")])).select(
        "doc_id", "n_words", "n_hit"
    )
    delimiter_flags = [
        character.isascii() and not character.isalnum() for character in characters
    ]
    assert rows(marked) == [
        (n, 2, 2) if is_delimiter else (n, 1, 0)
        for n, is_delimiter in enumerate(delimiter_flags)
    ]
    (character_class,) = set(re.findall(r"\[\^[^]]*]", get_physical_plan(marked)))
    assert "-" not in character_class


def test_hashes_prefix_at_each_offset_but_requires_full_match(spark, monkeypatch):
    plans = {}

    def capture_plan(df, label):
        plans[label] = get_physical_plan(df)
        return materialize(df, label)

    monkeypatch.setattr(decontamination, "materialize", capture_plan)
    items = [(1, "a b c d e f"), (2, "a b c d e g h"), (3, "a b c d x y")]
    texts = [
        (1, "a b c d"),
        (1, "a b c d e g"),
        (2, "z a b c d e g h"),
        (None, "a b c d a b c d x y"),
        (3, None),
    ]
    assert rows(
        mark_contamination(documents(spark, texts), make_benchmark_df(spark, items)),
        *RESULT_COLUMNS,
    ) == [
        (None, 10, 6, ["3"], True),
        (1, 4, 0, [], False),
        (1, 6, 0, [], False),
        (2, 8, 7, ["2"], True),
        (3, 0, 0, [], False),
    ]
    assert re.search(
        r"xxhash64\(slice\(words#\d+, \(offset#\d+ \+ 1\), 4\)", plans["windows"]
    )


class TestWithALargeBenchmark:
    def test_long_texts_match_brute_force(self, spark, tiny_limits, monkeypatch):
        monkeypatch.setattr(decontamination, "HASHES_PER_BROADCAST", 20)
        monkeypatch.setattr(decontamination, "STRETCH_WORDS", 7)
        rng = random.Random(1)
        items = [
            random_words(rng, rng.randrange(3, 9), vocabulary=6) for _ in range(20)
        ]
        texts = [random_words(rng, size, vocabulary=6) for size in (*range(40), 30_000)]
        expected = []
        for doc_id, words in enumerate(texts):
            hit_positions, matched_ids = set(), set()
            for item_id, item in enumerate(items):
                width = min(5, len(item))
                ngrams = [item[i : i + width] for i in range(len(item) - width + 1)]
                for start in (
                    i for i in range(len(words)) if words[i : i + width] in ngrams
                ):
                    hit_positions.update(range(start, start + width))
                    matched_ids.add(str(item_id))
            clean_text = "".join(
                f"{word} " for i, word in enumerate(words) if i not in hit_positions
            )
            expected.append(
                (
                    doc_id,
                    len(words),
                    len(hit_positions),
                    sorted(matched_ids),
                    0 < len(hit_positions) >= len(words) / 20,
                    clean_text,
                )
            )
        docs = documents(
            spark, ["".join(f"{word} " for word in words) for words in texts]
        )
        marked = mark_contamination(
            docs,
            make_benchmark_df(spark, list(enumerate(map(" ".join, items)))),
            window=5,
        )
        assert rows(marked, *RESULT_COLUMNS, "clean_text") == expected

    def test_selecting_only_result_columns_does_not_shuffle_text(
        self, spark, tiny_limits, no_automatic_broadcasts, capsys
    ):
        docs = materialize(
            documents(spark, [f"leak {i}" for i in range(5)]), "documents"
        )
        mark_contamination(docs, make_benchmark_df(spark, [(1, "leak")])).select(
            *RESULT_COLUMNS
        ).explain("formatted")
        shuffle_inputs = re.findall(r"Exchange\nInput .*", capsys.readouterr().out)
        assert shuffle_inputs and not re.search(
            r"(\b|_)(row|text)#", "".join(shuffle_inputs)
        )

    def test_dropping_contaminated_documents_does_not_retokenize(self, spark):
        docs = materialize(documents(spark, ["a leak", "clean"]), "documents")
        clean_df = (
            mark_contamination(docs, make_benchmark_df(spark, [(1, "leak")]))
            .where("NOT contaminated")
            .select("text")
        )
        assert rows(clean_df) == [("clean",)] and "regexp" not in get_physical_plan(
            clean_df
        )
