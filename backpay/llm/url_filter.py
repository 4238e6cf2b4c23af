"""Allow or block web pages using host and path rules."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    from_json,
    left,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
)

from backpay.errors import SettingsError
from backpay.llm.bloom_cascade import BloomCascade, BloomFilter, CascadeTooLargeError
from backpay.llm.corpus import ascii_lower, prefix_input_columns, unpack_rows
from backpay.operators.joins import join_materialized
from backpay.sources.storage import materialize

VERDICTS = ("allow", "block")
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HOST_FALSE_POSITIVE_RATE = 1 / 256


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = "allow",
    max_filter_bytes: int = 16 << 20,
) -> DataFrame:
    """Classify each page's ``url`` using the rules in ``rules_df`` (``verdict``, ``host``, ``path``).

    A rule matches its host and all subdomains if its path is a prefix of the page's path. The longest
    rule wins, with ties broken by the longer host and then in favor of ``block``. Adds the page's ``host``
    (ASCII-lowercased, including any port) and ``path``, the winning ``rule`` as host plus path, and its
    ``verdict``. If no rule matches, ``rule`` is null and ``verdict`` is ``default``.

    A null URL, or one without ``://``, has an empty host and path. A rule with a null or empty path
    covers its whole host, one without a host or verdict is ignored, and duplicate rules count once.
    The added columns overwrite any with the same name. Empty input gives empty output.

    Pages are neither joined nor shuffled. Each page generates its candidate rules, and a Bloom filter
    cascade built over all candidates determines which exist. ``pages_df`` is therefore read more than
    once and must return the same URLs each time. If the cascade would exceed ``max_filter_bytes``,
    which takes millions of rules, this falls back to salted joins that give the same verdicts.
    """
    rules_df = _filter_usable_rules(rules_df)
    url = coalesce("url", lit(""))
    parsed_df = pages_df.select(
        *prefix_input_columns(pages_df),
        ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    ).withColumn("candidates", _candidate_rules(rules_df, default, max_filter_bytes))
    rule_keys_df = rules_df.select(
        _rule_key(col("verdict"), concat("host", "path")).alias("key")
    )
    try:
        classified_df = _match_rules_by_cascade(
            parsed_df, rule_keys_df, max_filter_bytes
        )
    except CascadeTooLargeError:
        classified_df = _match_rules_by_join(parsed_df, rule_keys_df)
    return unpack_rows(
        classified_df,
        {
            "host": col("host"),
            "path": col("path"),
            "rule": col("winner.rule"),
            "verdict": coalesce("winner.verdict", lit(default)),
        },
    )


def _match_rules_by_cascade(
    parsed_df: DataFrame, rule_keys_df: DataFrame, max_bytes: int
) -> DataFrame:
    cascade = BloomCascade(
        rule_keys_df,
        parsed_df.select(explode("candidates.key").alias("key")),
        max_bytes,
    )
    matches = F.filter(
        "candidates", lambda candidate: cascade.contains(candidate["key"])
    )
    return parsed_df.withColumn("winner", array_max(matches))


def _match_rules_by_join(parsed_df: DataFrame, rule_keys_df: DataFrame) -> DataFrame:
    rule_keys_df = materialize(
        rule_keys_df.distinct().withColumn("is_listed", lit(True)), "listed-keys"
    )
    candidates_df = parsed_df.select(
        "host", "path", explode("candidates").alias("candidate")
    )
    matches_df = join_materialized(
        candidates_df.withColumn("key", col("candidate.key")), rule_keys_df, ["key"]
    ).where("is_listed")
    best_matches_df = matches_df.groupBy("host", "path").agg(
        F.max("candidate").alias("winner")
    )
    return join_materialized(
        parsed_df.drop("candidates"),
        materialize(best_matches_df, "winners"),
        ["host", "path"],
    )


def _rule_key(verdict: Column, rule: Column) -> Column:
    return concat(verdict, lit(" "), rule)


def _filter_usable_rules(rules_df: DataFrame) -> DataFrame:
    """Normalize the rules and drop those that are incomplete or can never match a URL."""
    normalized_df = rules_df.dropna(subset=["verdict", "host"]).select(
        "verdict",
        ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    return normalized_df.where(
        col("host").rlike(r"\A[^/]+\z") & col("path").rlike(r"\A(/|\z)")
    )


def _candidate_rules(rules_df: DataFrame, default: str, max_bytes: int) -> Column:
    """Build an array of the rules that would match the page if they existed, as structs that sort by precedence.

    Only host suffixes that may appear in a rule are combined with path prefixes. The label counts and path
    lengths collected to the driver grow at most with the square root of the rules' size in bytes.
    """
    verdict = col("verdict")
    verdicts, unknown_verdict, label_counts, path_lengths, n_rules = rules_df.agg(
        collect_set(when(verdict.isin(*VERDICTS), verdict)),
        F.min(when(~verdict.isin(*VERDICTS), verdict)),
        collect_set(size(split("host", r"\."))),
        collect_set(F.length("path")),
        count("*"),
    ).first()
    if unknown_verdict is not None or default not in VERDICTS:
        raise SettingsError(
            f"unknown verdict: {default if unknown_verdict is None else unknown_verdict}"
        )
    host_filter = BloomFilter.within(
        rules_df.select(col("host").alias("key")),
        n_rules,
        _HOST_FALSE_POSITIVE_RATE,
        max_bytes,
    )

    def array_literal(values: list, element_type: str) -> Column:
        return from_json(lit(json.dumps(sorted(values))), f"array<{element_type}>")

    def host_suffix(n_labels: Column) -> Column:
        return call_function("substring_index", col("host"), lit("."), -n_labels)

    def expand_verdicts(host: Column, rule: Column) -> Column:
        return transform(
            array_literal(verdicts, "string"),
            lambda verdict: struct(
                F.length(rule).alias("length"),
                F.length(host).alias("host_length"),
                verdict.alias("verdict"),
                rule.alias("rule"),
                _rule_key(verdict, rule).alias("key"),
            ),
        )

    def expand_path_prefixes(host: Column) -> Column:
        lengths = F.filter(
            array_literal(path_lengths, "int"),
            lambda length: length <= F.length("path"),
        )
        return flatten(
            transform(
                lengths,
                lambda n: expand_verdicts(host, concat(host, left(col("path"), n))),
            )
        )

    suffixes = array_distinct(
        transform(array_literal(label_counts, "int"), host_suffix)
    )
    return flatten(
        transform(
            F.filter(suffixes, lambda host: host_filter.might_contain(host)),
            expand_path_prefixes,
        )
    )
