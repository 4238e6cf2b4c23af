"""Formatting of conversations as training text with a loss mask, and parsing of that text back into turns."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    flatten,
    get,
    isnull,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    to_json,
    transform,
    when,
)

from backpay.llm.chat_template import CHATML, ChatTemplate
from backpay.operators.joins import join_materialized
from backpay.operators.ordered import number_sorted
from backpay.sources.storage import materialize

_TURN_ORDER = ("unnumbered", "turn", "role", "text")


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = CHATML, turns_per_part: int = 1_024
) -> DataFrame:
    """Run the template's state machine over ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row per conversation. Longer conversations are split into one row per
    ``turns_per_part`` turns, so that no task has to hold a huge conversation. The output columns are:

    - ``conv_id``, the zero-based ``part``, the conversation's ``n_parts``, and the part's ``n_turns``;
    - ``segments``: structs of zero-based turn ``position``, ``kind``, ``text`` and ``loss`` flag;
    - ``formatted``: the concatenated segment texts;
    - ``out_of_turn``: the positions of turns with an invalid role transition;
    - ``valid``: true if ``out_of_turn`` is empty and, for the last part, the final role is a closing role.

    Invalid conversations are still formatted in full: after an invalid transition, the state machine
    continues from that turn's role. A null role or text is treated as an empty string. Null turn
    numbers sort last, ties are broken by role and then text, and duplicate rows are kept as separate
    turns. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty
    input produces empty output.
    """
    normalized_df = turns_df.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    parts_df = (
        _split_into_parts(normalized_df, turns_per_part)
        .groupBy("conv_id", "part", "n_parts")
        .agg(
            sort_array(collect_list("entry")).alias("turns"),
            F.max("state").alias("state"),
        )
    )
    turns = col("turns")
    first_position = col("part") * turns_per_part

    def get_invalid_position(turn: Column, index: Column) -> Column:
        state = coalesce(get(turns, index - 1)["role"], "state")
        return when(~template.allows(state, turn["role"]), first_position + index)

    def build_segments(turn: Column, index: Column) -> Column:
        position = (first_position + index).alias("position")
        return array(
            *(
                struct(
                    position,
                    lit(kind).alias("kind"),
                    text.alias("text"),
                    loss.alias("loss"),
                )
                for kind, text, loss in template.segments(turn["role"], turn["text"])
            )
        )

    has_next_part = col("part") + 1 < col("n_parts")
    has_valid_ending = has_next_part | element_at(turns, -1)["role"].isin(
        *template.closing_roles
    )
    segmented_df = parts_df.withColumns(
        {
            "segments": flatten(transform(turns, build_segments)),
            "out_of_turn": array_compact(transform(turns, get_invalid_position)),
        }
    )
    return segmented_df.select(
        "conv_id",
        "part",
        "n_parts",
        size(turns).cast("long").alias("n_turns"),
        "segments",
        array_join("segments.text", "").alias("formatted"),
        "out_of_turn",
        ((size("out_of_turn") == 0) & has_valid_ending).alias("valid"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = CHATML) -> Column:
    """Parse a formatted conversation back into the original ``role`` and ``text`` of each turn."""
    start, role_end, end = map(
        re.escape, (template.turn_start, template.role_end, template.turn_end)
    )

    def parse_turn(body: Column) -> Column:
        role_and_text = split(body, role_end, 2)
        role = template.unescape(role_and_text[0])
        text = template.unescape(role_and_text[1])
        return struct(role.alias("role"), text.alias("text"))

    return transform(
        regexp_extract_all(formatted, lit(f"(?s){start}(.*?){end}"), 1), parse_turn
    )


def extract_trained_text(segments: Column, template: ChatTemplate = CHATML) -> Column:
    """Concatenate and unescape the text of all segments whose ``loss`` flag is set."""
    return template.unescape(
        array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )


def _split_into_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Return each turn as an ``entry`` struct with its ``part`` and its conversation's ``n_parts``.

    Only conversations longer than ``turns_per_part`` need a distributed sort. For those, an extra row
    carries the last role of each part over to the next part as its initial ``state``.
    """
    keyed_df = turns_df.withColumn("key", to_json(struct("conv_id")))
    lengths_df = keyed_df.groupBy("key").agg(count("*").alias("length"))
    long_convs_df = materialize(
        lengths_df.where(col("length") > turns_per_part), "long-conversations"
    )
    entry = struct(*_TURN_ORDER).alias("entry")
    null_state = lit(None).cast("string").alias("state")
    first_part = lit(0).cast("long").alias("part")
    one_part = lit(1).cast("long").alias("n_parts")
    single_part_cols = ("conv_id", first_part, one_part, entry, null_state)
    if long_convs_df.isEmpty():
        return turns_df.select(*single_part_cols)

    with_length_df = join_materialized(keyed_df, long_convs_df, ["key"])
    # Include the input partition ID in the sort key so a run of identical rows can be split across tasks.
    long_turns_df = with_length_df.dropna(subset="length").withColumn(
        "source", spark_partition_id()
    )
    numbered_df = number_sorted(
        long_turns_df, ["key"], [*_TURN_ORDER, "source"], "position"
    )
    part = call_function("div", col("position"), lit(turns_per_part))
    is_last = col("position") + 1 == col("length")
    n_parts = ceil(col("length") / turns_per_part).alias("n_parts")
    entries_df = numbered_df.select(
        "conv_id", part.alias("part"), n_parts, entry, null_state
    )
    initial_states_df = numbered_df.where(
        ((col("position") + 1) % turns_per_part == 0) & ~is_last
    ).select("conv_id", (part + 1).alias("part"), n_parts, col("role").alias("state"))
    single_part_df = with_length_df.where(isnull("length")).select(*single_part_cols)
    return single_part_df.union(entries_df).unionByName(
        initial_states_df, allowMissingColumns=True
    )
