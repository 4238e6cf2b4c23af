"""Pipeline that turns raw documents into token ids for training.

Each stage takes a Spark session, the output of the previous stage, and the table directory.
All stages except the last preserve the input columns, regardless of their names. Every stage
processes texts of any length without truncation and returns an empty result for empty input.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from backpay.llm.corpus import read_corpus, repartition_if_small
from backpay.llm.decontamination import mark_contamination
from backpay.llm.jaccard_join import drop_near_duplicates
from backpay.llm.jobs import read_piece_model
from backpay.llm.language_id import fit_language_model, identify_languages
from backpay.llm.line_dedup import drop_repeated_lines
from backpay.llm.sentence_pieces import encode_pieces
from backpay.sources.storage import materialize_and_clean_up
from backpay.sources.tables import named

# Low enough that bilingual texts still pass.
MIN_LANGUAGE_SCORE = 0.4


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, packing non-text columns into a struct so operators cannot overwrite them."""
    passthrough = struct(*(named(name) for name in docs.columns if name != "text"))
    return repartition_if_small(docs).select(
        "doc_id", "text", passthrough.alias("aside")
    )


def _unpack_passthrough_columns(docs: DataFrame, **overrides: Column) -> list[Column]:
    """Return columns that restore the schema of ``docs`` after ``_pack_passthrough_columns``, applying overrides."""
    top_level = {"text": col("text"), **overrides}
    return [
        top_level.get(f.name, col("aside")[f.name]).cast(f.dataType).alias(f.name)
        for f in docs.schema
    ]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages learned from the labels.

    Null and empty texts count as having no letters. Duplicate rows and documents without a label or id
    are classified like any other. Documents tied between two languages are kept. If no document has a
    label, no model can be trained and the input is returned unchanged.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    identified = identify_languages(_pack_passthrough_columns(docs), model)
    return identified.where(
        (col("score") >= MIN_LANGUAGE_SCORE) & ~col("is_foreign")
    ).select(_unpack_passthrough_columns(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in ten or more documents and update ``n_chars``.

    Documents consisting only of such lines are dropped. Documents with no lines removed are unchanged,
    even if their text is null or empty. Rows sharing an id (including null) count as one document but
    are not deduplicated.
    """
    is_unchanged = col("n_dropped") == 0
    kept_text = col("kept_text")
    text = when(is_unchanged, col("text")).otherwise(kept_text)
    n_chars = when(is_unchanged, col("aside.n_chars")).otherwise(length(kept_text))
    remaining = drop_repeated_lines(_pack_passthrough_columns(docs)).where(
        is_unchanged | kept_text.rlike(r"\S")
    )
    return remaining.select(
        _unpack_passthrough_columns(docs, text=text, n_chars=n_chars)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact or near duplicates.

    Rows with a null text, no words or a null id are always kept. If several rows share the smallest id,
    all of them are kept.
    """
    return drop_near_duplicates(repartition_if_small(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages.

    The threshold is inclusive. Null and empty texts are kept, and each row is evaluated on its own text,
    regardless of its id.
    """
    marked = mark_contamination(
        _pack_passthrough_columns(docs), read_corpus(spark, sf_dir, "benchmark")
    )
    return marked.where(~col("contaminated")).select(_unpack_passthrough_columns(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece ``ids``, their source ``offsets``, ``n_tokens``, and a ``lossless`` round-trip flag.

    These four overwrite existing columns with the same names; all other columns are preserved. Null and
    empty texts have no tokens and count as lossless. Duplicate rows are each encoded.
    """
    encoded = encode_pieces(
        _pack_passthrough_columns(docs), read_piece_model(), round_trip=True
    )
    token_columns = {
        "ids": col("ids"),
        "offsets": col("offsets"),
        "n_tokens": size("ids").cast("long"),
        "lossless": col("decoded") == coalesce("text", lit("")),
    }
    return encoded.select(
        *_unpack_passthrough_columns(docs.drop(*token_columns)),
        *(column.alias(name) for name, column in token_columns.items())
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_clean_up(partial(stage, spark, docs, sf_dir), name)
    return docs
