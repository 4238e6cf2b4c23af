"""Tests for line-level deduplication across documents."""

import random
from collections import defaultdict

from backpay.llm.line_dedup import drop_repeated_lines
from tests.llm.support import documents, with_conflicting_columns
from tests.support import assert_same_rows, rows

RESULT_COLUMNS = ("doc_id", "n_lines", "n_dropped", "kept_text")


def test_dedup_key_ignores_only_ascii_case_and_surrounding_ascii_whitespace(spark):
    texts = [
        "Menu\nfirst\n\nÉté",
        " \tMENU\r\nsecond\n\néTé",
        "third\nmenu\nmenu\xa0\nMenu",
    ]
    assert rows(
        drop_repeated_lines(documents(spark, texts), min_documents=2), *RESULT_COLUMNS
    ) == [
        (0, 4, 1, "first\n\nÉté"),
        (1, 4, 1, "second\n\néTé"),
        (2, 4, 2, "third\nmenu\xa0"),
    ]


def test_handles_nulls_duplicate_ids_and_conflicting_columns(spark):
    texts = [
        (1, "a\nb"),
        (1, "a\nb"),
        (1, "b\nc"),
        (2, None),
        (3, ""),
        (None, "a"),
        (None, "d"),
        (None, "d"),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts),
        "row",
        "row_key",
        "lines",
        "dropped",
        "count",
        "N_LINES",
    )
    result = drop_repeated_lines(docs, min_documents=2)
    assert result.columns == [
        name for name in docs.columns if name != "N_LINES"
    ] + list(RESULT_COLUMNS[1:])
    assert rows(result, *RESULT_COLUMNS, "lines") == [
        (None, 1, 0, "d", "mine"),
        (None, 1, 0, "d", "mine"),
        (None, 1, 1, "", "mine"),
        (1, 2, 0, "b\nc", "mine"),
        (1, 2, 1, "b", "mine"),
        (1, 2, 1, "b", "mine"),
        (2, 1, 0, "", "mine"),
        (3, 1, 0, "", "mine"),
    ]


def test_handles_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []


class TestWithoutBroadcasts:
    def test_skewed_lines_and_long_text_match_brute_force(self, spark, tiny_limits):
        rng = random.Random(0)
        texts = [
            [f"line {int(rng.paretovariate(0.5))}" for _ in range(8)]
            for _ in range(200)
        ]
        texts.append([f"line {i}" for i in range(100_000)])
        doc_ids_by_line = defaultdict(set)
        for doc_id, lines in enumerate(texts):
            for line in lines:
                doc_ids_by_line[line].add(doc_id)
        kept_lines = [
            [line for line in lines if len(doc_ids_by_line[line]) < 10 or len(line) < 6]
            for lines in texts
        ]
        expected = [
            (i, len(before), len(before) - len(after), "\n".join(after))
            for i, (before, after) in enumerate(zip(texts, kept_lines))
        ]
        docs = with_conflicting_columns(
            documents(spark, list(map("\n".join, texts))), "_left_salt", "_copied"
        )
        result = drop_repeated_lines(docs, min_length=6).where(
            "kept_text <> 'a filter must stay linear too'"
        )
        assert_same_rows(rows(result, *RESULT_COLUMNS), expected)
