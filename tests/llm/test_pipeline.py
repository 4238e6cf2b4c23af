"""Tests for the corpus pipeline, from raw documents to token IDs, using synthetic documents."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from backpay.llm.jobs import read_piece_model
from tests.llm.support import apply_random_edits, random_words, with_conflicting_columns
from tests.support import make_df, rows

DOC_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def run(spark, tmp_path):
    def write_and_run(docs, benchmark_items):
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        make_df(spark, benchmark_items, "item_id bigint, text string").write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        return corpus_pipeline.run(spark, str(tmp_path))

    return write_and_run


def test_applies_every_stage_and_keeps_clean_documents(spark, run):
    rng = random.Random(0)
    clean_texts = {
        doc_id: " ".join(random_words(rng, 150)) for doc_id in (*range(12), None)
    }
    benchmark_text = " ".join(random_words(rng, 20))
    clean_texts[12] = f"{benchmark_text} {' '.join(random_words(rng, 30_000))}"
    texts = {
        doc_id: f"{text}\nAccept our cookies" for doc_id, text in clean_texts.items()
    }
    texts |= {
        20: None,
        21: "",
        22: "123 456",
        23: clean_texts[0],
        24: " ".join(apply_random_edits(rng, clean_texts[1].split(), 1)),
    }
    texts |= {25: f"{benchmark_text} and a few words more", 26: "Accept our cookies\n "}
    values = [
        (doc_id, text, "w" if doc_id else None, None, text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    docs = with_conflicting_columns(
        make_df(spark, values + values[5:6], DOC_SCHEMA),
        "score",
        "n_words",
        "document",
        "kept_text",
    )

    result = run(docs, [(1, benchmark_text)])
    processor = SentencePieceProcessor(model_proto=read_piece_model())
    assert result.columns == [*docs.columns, "ids", "offsets", "n_tokens", "lossless"]
    assert rows(
        result, "doc_id", "text", "n_chars", "ids", "lossless", "score", "kept_text"
    ) == [
        (
            doc_id,
            clean_texts[doc_id],
            len(clean_texts[doc_id]),
            processor.encode(clean_texts[doc_id]),
            True,
            "mine",
            "mine",
        )
        for doc_id in (None, *sorted([*range(13), 5]))
    ]


def test_handles_empty_input(spark, run):
    assert run(make_df(spark, [], DOC_SCHEMA), []).collect() == []


# IDs of the edge-case rows below that each stage should keep.
EXPECTED_IDS_BY_STAGE = {
    "language_id": [None, 3, 3, 4, 5, 6],
    "line_dedup": [None, 1, 2, 3, 3, 4, 5, 6, 7],
    "near_duplicates": [None, 1, 2, 3, 3, 5, 6, 7],
    "decontamination": [None, 1, 2, 3, 3, 4, 5, 7],
    "sentence_pieces": [None, 1, 2, 3, 3, 4, 5, 6, 7],
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, stage):
    rng = random.Random(1)
    duplicate_text = " ".join(random_words(rng, 50))
    benchmark_words = random_words(rng, 13)
    texts = [
        (1, None),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (4, duplicate_text),
        (None, duplicate_text),
    ]
    texts += [
        (5, " ".join(random_words(rng, 100_000))),
        (6, " ".join(benchmark_words + random_words(rng, 19 * 13))),
    ]
    values = [(doc_id, text, "w", None, None) for doc_id, text in texts] + [
        (7, "совсем другой язык", None, None, 0)
    ]
    conflicting_columns = (
        "aside",
        "score",
        "is_foreign",
        "n_dropped",
        "component_id",
        "contaminated",
        "decoded",
    )
    docs = with_conflicting_columns(
        make_df(spark, values, DOC_SCHEMA), *conflicting_columns
    )
    make_df(
        spark, [(1, " ".join(benchmark_words))], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")

    result = stage(spark, docs, str(tmp_path))
    assert result.columns[: len(docs.columns)] == docs.columns
    assert rows(result, "doc_id", "text", *conflicting_columns) == [
        (
            doc_id,
            dict(row[:2] for row in values)[doc_id],
            *["mine"] * len(conflicting_columns),
        )
        for doc_id in EXPECTED_IDS_BY_STAGE[name]
    ]
