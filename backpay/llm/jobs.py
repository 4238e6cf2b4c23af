"""Jobs that apply each corpus operator, with production settings, to a full table in a data directory.

Document jobs return a result for every row and replace text and array outputs with digests, so
that two runs are cheap to compare. Call the operators directly to get the full outputs.
"""

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    element_at,
    get,
    lit,
    sha2,
    size,
)

from backpay.llm.chat_format import format_conversations
from backpay.llm.clustering import cluster_vectors
from backpay.llm.corpus import read_corpus, repartition_if_small
from backpay.llm.decontamination import mark_contamination
from backpay.llm.impact_search import quantize, top_k
from backpay.llm.jaccard_join import group_similar
from backpay.llm.language_id import fit_language_model, identify_languages
from backpay.llm.license_scan import scan_licenses
from backpay.llm.line_dedup import drop_repeated_lines
from backpay.llm.lm_scoring import score_documents
from backpay.llm.resampling import HashedNgramFeatures, fit_importance, resample
from backpay.llm.sentence_pieces import encode_pieces
from backpay.llm.substring_dedup import remove_repeated_passages
from backpay.llm.url_filter import classify_urls
from backpay.sources.tables import create_literal_df

URL_RULES = (
    {"verdict": "allow", "host": "com", "path": "/"},
    {"verdict": "block", "host": "example.com", "path": "/en/"},
    {"verdict": "allow", "host": "www.example.com", "path": "/en/"},
    {"verdict": "block", "host": "net", "path": "/es/"},
    {"verdict": "block", "host": "net", "path": "/fr/"},
)


def read_piece_model(path: str | None = None) -> bytes:
    """Read a SentencePiece model file, defaulting to the one in ``TOKENIZER_DIR``."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ).read_bytes()


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents").select("doc_id", "text")


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(_read_documents(spark, data_dir))


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _list_digest(name: str) -> Column:
    return sha2(array_join(col(name).cast("array<string>"), ","), 256)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents; return line counts and a digest of the remaining text."""
    return drop_repeated_lines(
        _read_repartitioned_documents(spark, data_dir), min_documents=10, min_length=1
    ).select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's 13-gram overlap with the benchmark and report the matching items."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return mark_contamination(
        _read_repartitioned_documents(spark, data_dir),
        benchmark,
        window=13,
        min_percent=5,
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _list_digest("item_ids").alias("items_sha256"),
        "contaminated",
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under language models trained on 90% of the corpus."""
    return score_documents(
        _read_repartitioned_documents(spark, data_dir), training=_fold_id(10) != 0
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity threshold of 0.8 on 5-word shingles."""
    return group_similar(
        _read_repartitioned_documents(spark, data_dir), width=5, percent=80
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and matching rule from ``URL_RULES``. Unmatched pages are allowed."""
    rules = create_literal_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return classify_urls(
        read_corpus(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece; return token counts, digests and source bytes spanned."""
    encoded = encode_pieces(
        _read_repartitioned_documents(spark, data_dir),
        read_piece_model(model_path),
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _list_digest("ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        (element_at("offsets", -1) - element_at("offsets", 1))
        .cast("long")
        .alias("spanned_bytes"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the details of the first match."""
    first_match = get("matches", 0)
    return scan_licenses(_read_repartitioned_documents(spark, data_dir)).select(
        "doc_id",
        size("matches").cast("long").alias("n_matches"),
        array_join("licenses", ",").alias("licenses"),
        *(
            first_match[name].alias(f"first_{name}")
            for name in ("license", "containment", "start", "end")
        ),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML, with its loss mask and a flag for valid turn order."""
    return format_conversations(read_corpus(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained on two thirds of the documents."""
    held_out = (_fold_id(3) == 1).alias("held_out")
    docs = read_corpus(spark, data_dir, "documents").select(
        "doc_id", held_out, "text", "lang"
    )
    model = fit_language_model(docs.where(~col("held_out")))
    return identify_languages(repartition_if_small(docs.drop("lang")), model).drop(
        "text"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbors by inner product for every twentieth embedding, quantized at scale 64."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    queries = vectors.where(col("vec_id") % 20 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_k(queries, vectors, k=20)


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram importance weight against the benchmark, and its rank if in the 10% sample."""
    docs = _read_repartitioned_documents(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    importance = fit_importance(
        docs, benchmark, HashedNgramFeatures(max_words=1, n_buckets=10_000)
    )
    return resample(docs, importance, percent=10, min_words=20, seed=2024)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster and distance to its centroid after three iterations with 16 centroids."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    centroids, assignments = cluster_vectors(
        embeddings, k=16, rounds=3, width=64, scale=64, seed=1
    )
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    return assignments.withColumn(
        "centroid_sha256", get(lit(digests).cast("array<string>"), col("cluster"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 35-word passages; return word counts and a digest of the remaining text."""
    return remove_repeated_passages(
        _read_documents(spark, data_dir), window=35, keep_spacing=False
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2("kept_text", 256).alias("kept_sha256"),
        size("repeats").cast("long").alias("n_repeats"),
    )


JOBS = (
    line_dedup,
    benchmark_contamination,
    lm_scores,
    near_duplicate_groups,
    url_verdicts,
    piece_round_trip,
    document_licenses,
    formatted_conversations,
    document_languages,
    nearest_vectors,
    importance_sample,
    embedding_clusters,
    repeated_passages,
)
