"""Line-level deduplication: remove boilerplate shared by many documents, such as menus and cookie notices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    md5,
    posexplode,
    size,
    split,
    unhex,
)

from backpay.llm.corpus import ascii_lower, pack_rows, unpack_rows, remove_positions
from backpay.operators.joins import HotKeys, join_materialized
from backpay.sources.storage import materialize

_WHITESPACE = " \t\n\v\f\r"


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove every line whose normalized form occurs in at least ``min_documents`` documents.

    Texts are split on line feeds. Lines are normalized by trimming ASCII whitespace and lowercasing
    ASCII letters; those shorter than ``min_length`` code points after normalization are always kept. Adds
    ``n_lines``, ``n_dropped`` and ``kept_text``, which holds the remaining lines unchanged and in order.

    A null or empty text counts as one empty line, and a text with every line removed becomes empty. Rows
    with the same ``doc_id`` (including null) count as one document, but each gets its own result. The
    output columns overwrite existing columns of the same name. Empty input produces empty output.

    Lines are shuffled as 128-bit hashes and positions. The full text is shuffled only once, to join
    it with the line positions to drop.
    """
    packed_df = pack_rows(docs)
    hashes_df = materialize(_hash_lines(packed_df, min_length), "line-hashes")
    doc_counts_df = (
        hashes_df.select("line_hash", "doc_id").distinct().groupBy("line_hash").count()
    )
    repeated_df = materialize(
        doc_counts_df.where(col("count") >= min_documents), "repeated-lines"
    )
    drop_positions_df = (
        join_materialized(hashes_df.drop("doc_id"), repeated_df, ["line_hash"])
        .dropna(subset="count")
        .groupBy("row_key")
        .agg(collect_set("position").alias("dropped"))
    )
    # A roughly constant fraction of documents has lines to drop, so this side is never small enough to broadcast.
    joined_df = HotKeys(["row_key"], packed_df).join(
        packed_df.drop("doc_id", "text"), drop_positions_df.hint("shuffle_hash")
    )
    lines = split(coalesce("given_text", lit("")), "\n")
    lines_df = joined_df.withColumns(
        {"lines": lines, "dropped": coalesce("dropped", array())}
    )
    return unpack_rows(
        lines_df,
        {
            "n_lines": size("lines").cast("long"),
            "n_dropped": size("dropped").cast("long"),
            "kept_text": array_join(
                remove_positions(col("lines"), col("dropped")), "\n"
            ),
        },
    )


def _hash_lines(df: DataFrame, min_length: int) -> DataFrame:
    line_hash = unhex(md5(ascii_lower(col("line"))))
    return (
        df.select(
            "doc_id",
            "row_key",
            posexplode(split("text", "\n")).alias("position", "line"),
        )
        .withColumn("line", btrim("line", lit(_WHITESPACE)))
        .where(length("line") >= min_length)
        .select("doc_id", "row_key", "position", line_hash.alias("line_hash"))
    )
