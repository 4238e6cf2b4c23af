"""Employer-level analysis across cases and states."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_distinct, explode

from backpay.analysis.cohorts import won
from backpay.functions.numbers import total
from backpay.functions.text import WHITESPACE, name_key
from backpay.operators.components import connected_components
from backpay.operators.joins import join_materialized
from backpay.schema import OWED_COLUMN
from backpay.sources.storage import materialize


def find_repeat_offenders(cases: DataFrame) -> DataFrame:
    """Find employers that lost two or more cases, with their total amounts owed and paid."""
    return (
        won(cases)
        .where(col("employer_name").rlike(f"[^{WHITESPACE}]"))
        .groupBy(name_key(col("employer_name")).alias("employer_key"))
        .agg(
            count("*").alias("won_cases"),
            count_distinct("state_name").alias("n_states"),
            total(col(OWED_COLUMN)).alias("total_amount"),
            total(col("amount_paid")).alias("total_paid"),
            F.min("date_opened").alias("first_opened"),
            F.max("date_opened").alias("last_opened"),
        )
        .where(col("won_cases") >= 2)
    )


def group_aliases(violations: DataFrame) -> DataFrame:
    """Group linked legal and trade names into connected components, returning one row per name."""
    legal_name = name_key(col("employer_name"))
    trade_name = name_key(col("employer_dba_name"))
    edges = materialize(
        violations.select("case_uuid", legal_name.alias("a"), trade_name.alias("b")),
        "names",
    )
    components = connected_components(edges).toDF("name", "component")
    names = edges.select(explode(array("a", "b")).alias("name")).dropna().distinct()
    # A name with no edges is its own component.
    component = coalesce("component", "name").alias("component")
    members = materialize(
        names.join(components, "name", "left").select("name", component), "members"
    )
    group_sizes = members.groupBy("component").agg(
        F.min("name").alias("group_name"), count("*").alias("group_size")
    )
    # Both names in a row belong to the same component, so either works as the join key.
    case_names = edges.select(coalesce("a", "b").alias("name"), "case_uuid").dropna(
        subset="name"
    )
    case_counts = (
        join_materialized(case_names, components, ["name"])
        .groupBy(component)
        .agg(count_distinct("case_uuid").alias("group_cases"))
    )
    groups = materialize(group_sizes.join(case_counts, "component"), "groups")
    return join_materialized(members, groups, ["component"]).drop("component")
