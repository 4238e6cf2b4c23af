"""Integration tests that check each job on the sample tables against SQL or another independent reference."""

import hashlib
import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from backpay.llm import jobs
from backpay.llm.__main__ import main
from backpay.llm.corpus import read_corpus
from backpay.llm.language_id import fit_language_model, identify_languages
from backpay.llm.resampling import HashedNgramFeatures
from backpay.statements import render_sql_query
from tests.llm.support import documents
from tests.llm.test_clustering import reference_kmeans
from tests.llm.test_resampling import reference_resampling
from tests.support import assert_matches_sql, assert_same_rows, connect_duckdb, rows

SQL_JOBS = [
    "line_dedup",
    "benchmark_contamination",
    "near_duplicate_groups",
    "url_verdicts",
    "nearest_vectors",
    "importance_sample",
    "embedding_clusters",
    "repeated_passages",
]


@pytest.fixture(scope="module")
def docs(data_dir) -> list[dict]:
    return pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def assign_fold(doc: dict, n_folds: int) -> int:
    return zlib.crc32(str(doc["doc_id"]).encode()) % n_folds


@pytest.mark.parametrize("job", SQL_JOBS)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(
        getattr(jobs, job)(spark, data_dir), data_dir, render_sql_query(job)
    )


def test_unigram_scores_match_sql_and_mixer_outperforms_baseline(spark, data_dir, docs):
    scored = jobs.lm_scores(spark, data_dir).collect()
    db = connect_duckdb(data_dir)
    db.register(
        "folds",
        pa.Table.from_pylist(
            [{"doc_id": d["doc_id"], "held_out": not assign_fold(d, 10)} for d in docs]
        ),
    )
    assert_same_rows(
        [row[:6] for row in scored],
        db.sql(render_sql_query("unigram_scores")).fetchall(),
    )
    held_out = [row for row in scored if row.held_out]
    # This holds even though the unigram model applies a fixed penalty to an out-of-vocabulary word,
    # while the mixer has to predict its full spelling.
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_tokenization_matches_sentencepiece(spark, data_dir, docs):
    tokenizer = SentencePieceProcessor(model_proto=jobs.read_piece_model())
    expected = [
        (
            d["doc_id"],
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(tokenizer.decode(ids)),
            len(d["text"].encode()),
        )
        for d, ids in zip(docs, tokenizer.encode([doc["text"] for doc in docs]))
    ]
    assert rows(jobs.piece_round_trip(spark, data_dir)) == expected


def test_license_detection_matches_regex_search(spark, data_dir, docs):
    expected = [
        (doc["doc_id"],)
        for doc in docs
        if re.search(r"(?i)under\W+(the|cc)\b|rights\W+reserved", doc["text"])
    ]
    assert (
        rows(jobs.document_licenses(spark, data_dir).where("n_matches > 0"), "doc_id")
        == expected
        != []
    )


def test_language_id_is_accurate_on_held_out_documents(spark, data_dir, docs):
    predicted = rows(jobs.document_languages(spark, data_dir))
    assert [row[:2] for row in predicted] == [
        (doc["doc_id"], assign_fold(doc, 3) == 1) for doc in docs
    ]
    is_correct = [
        doc["lang"] == lang
        for doc, (_, held_out, lang, *_) in zip(docs, predicted)
        if held_out
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_flags_unseen_languages_as_foreign_with_few_false_positives(spark, data_dir):
    # Synthetic sentences in Russian, Arabic, Finnish and Korean, plus random letters.
    foreign_texts = [
        "Работодатель не выплатил зарплату вовремя, и работники подали жалобу в инспекцию труда.",
        "لم يدفع صاحب العمل الأجور في موعدها فقدم العمال شكوى إلى مكتب العمل",
        "Työnantaja ei maksanut palkkoja ajallaan, joten työntekijät tekivät valituksen työsuojeluviranomaiselle.",
        "고용주가 임금을 제때 지급하지 않아 노동자들이 노동청에 진정을 제기했다.",
        "xkq wzjvb hgtpf qqzmx lwkrt vbnxz jjkwp ghzqv mxcvb wqpzk tfgjh",
    ]
    corpus = read_corpus(spark, data_dir, "documents")
    model = fit_language_model(corpus)
    assert rows(
        identify_languages(documents(spark, foreign_texts), model), "is_foreign"
    ) == [(True,)] * len(foreign_texts)
    high_quality_docs = corpus.join(
        read_corpus(spark, data_dir, "labels").where("quality = 1"), "doc_id", "semi"
    )
    assert (
        identify_languages(high_quality_docs, model).where("is_foreign").count()
        <= 0.01 * high_quality_docs.count()
    )


def test_importance_sample_matches_full_sort_reference(spark, data_dir, docs):
    target = pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist()
    expected = reference_resampling(
        [(d["doc_id"], d["text"]) for d in docs],
        target,
        HashedNgramFeatures(1, 10_000),
        10,
        20,
    )
    assert rows(jobs.importance_sample(spark, data_dir)) == expected


def test_embedding_clusters_match_reference_kmeans(spark, data_dir):
    embeddings = pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    centroids, members = reference_kmeans(
        [(row["vec_id"], row["embedding"]) for row in embeddings], 16, 3, 64
    )
    expected = [
        (*row, sha256_hex(",".join(map(str, centroids[row[1]])))) for row in members
    ]
    assert rows(jobs.embedding_clusters(spark, data_dir)) == expected


def test_cli_writes_result_to_parquet(spark, small_data_dir, tmp_path):
    main(["formatted_conversations", "--data", small_data_dir, "--out", str(tmp_path)])
    output_df = spark.read.parquet(str(tmp_path / "formatted_conversations/result"))
    turn_counts = connect_duckdb(small_data_dir).sql(
        "SELECT conv_id, count(*) FROM conversations GROUP BY 1 ORDER BY 1"
    )
    assert rows(output_df, "conv_id", "n_turns") == turn_counts.fetchall()
