"""Jobs that generate leads for manual review: related employers, suggested labels and predicted outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from backpay.analysis import employers
from backpay.models import status_labels, win_chance
from backpay.plans.inputs import load_cases, load_cases_with_reasons
from backpay.session import run_concurrently
from backpay.sources.outputs import Outputs
from backpay.sources.tables import read_table


def repeat_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employers that lost two or more cases, with their amounts owed and paid."""
    return employers.find_repeat_offenders(load_cases(spark, data_dir))


def link_employer_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group transitively linked legal and trade names into connected components."""
    return employers.group_aliases(read_table(spark, data_dir, "violations"))


def suggest_status_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Suggest a canonical status for every unmapped label. The value maps are not modified."""
    known_labels = status_labels.get_known_labels(
        read_table(spark, data_dir, "value_maps")
    )
    unmapped_labels = status_labels.find_unmapped_labels(
        read_table(spark, data_dir, "claim_rows"), known_labels
    )
    out = Outputs(spark, "suggest_status_labels", out_dir)
    suggestions = out.table(
        "suggestions", status_labels.suggest_labels(known_labels, unmapped_labels)
    )
    to_confirm = suggestions.where(isnull("known_label")).drop("known_label")
    run_concurrently(
        spark,
        [
            lambda: out.csv("to_confirm", to_confirm),
            lambda: out.csv("accuracy", status_labels.held_out_accuracy(suggestions)),
        ],
    )
    return suggestions


def predict_undetermined_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on decided cases and predict the win probability where a state reports insufficient data."""
    out = Outputs(spark, "predict_undetermined_outcomes", out_dir)
    predictions = out.table(
        "estimates", win_chance.predict(load_cases_with_reasons(spark, data_dir))
    )
    out.csv("quality", win_chance.held_out_metrics(predictions))
    return predictions
