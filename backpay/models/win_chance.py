"""Estimate the win probability of a claim from the information available at filing time.

Each feature of a case (claim size, violation category, year, words in the employer name) shifts the
log-odds of a win by its weight of evidence. Cases are split into folds and scored using out-of-fold
counts only.

Word weights are looked up once per distinct name, for all folds together. Each case therefore stays a
single row and is shuffled once, for the join on name, regardless of how many words the name has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count_if,
    exp,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log2,
    lower,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    rint,
    split,
    try_divide,
    when,
    xxhash64,
    year,
)

from backpay.operators.joins import HotKeys, LookupTable
from backpay.schema import REASON_COLUMN, WON_COLUMN
from backpay.sources.storage import materialize

N_FOLDS = 5

# Pseudo-count used to smooth each feature's win rate toward the overall win rate.
_SMOOTHING = 40
# Weights are summed as integer millionths, so the result is exact and independent of order.
_FIXED_POINT_SCALE = 1e6

_UNINFORMATIVE_REASONS = ("source_all_decided", "unknown_status")
_CATEGORICAL_FEATURES = ("claim", "category", "year")


def _extract_features(cases: DataFrame) -> DataFrame:
    """Return each case with its non-null categorical features, its fold and the distinct words of its ``name``."""
    claim_bucket = rint(log2(greatest("amount_claimed", lit(1.0))) * 2)
    values = (
        when(isnotnull("amount_claimed"), claim_bucket),
        col("violation_category"),
        year("date_opened"),
    )
    features = (
        concat_ws("", lit(f"{feature}="), value).alias(feature)
        for feature, value in zip(_CATEGORICAL_FEATURES, values)
    )
    name = lower(coalesce("employer_name", lit("")))
    words = array_distinct(regexp_extract_all(name, lit(r"\p{L}+"), 0))
    # Assign folds by feature hash so that duplicate cases share a fold and cannot leak their label.
    fold = pmod(xxhash64(*_CATEGORICAL_FEATURES, "words"), lit(N_FOLDS)).cast("int")
    return (
        cases.select(
            "case_uuid",
            "state_name",
            col(WON_COLUMN).alias("won"),
            *features,
            words.alias("words"),
        )
        .withColumns({"fold": fold, "name": array_join("words", " ")})
        .drop("words")
    )


def _explode_words() -> Column:
    return explode(array_remove(split("name", " "), "")).alias("word")


def _log_odds(probability: Column) -> Column:
    return log(probability / (1 - probability))


def _out_of_fold_counts(fold: int) -> tuple[Column, Column]:
    """Return aggregate expressions that count the labeled cases outside ``fold`` and the wins among them."""
    is_out_of_fold = col("fold") != fold
    return count_if(is_out_of_fold), count_if(is_out_of_fold & col("won"))


def _get_fold_value(values_by_fold: Column) -> Column:
    return coalesce(get(values_by_fold, "fold"), lit(0))


def _fold_priors(labeled: DataFrame) -> list[Column]:
    """Return the overall out-of-fold win rate for each fold."""
    rates = (
        (wins + 1) / (n + 2) for n, wins in map(_out_of_fold_counts, range(N_FOLDS))
    )
    return [lit(rate) for rate in labeled.agg(*rates).first()]


def _weights(labeled: DataFrame, feature: str, priors: Sequence[Column]) -> DataFrame:
    """Return the per-fold ``weights`` of each feature value, omitting values whose weights are all zero."""

    def fold_weight(fold: int) -> Column:
        (n, wins), prior = _out_of_fold_counts(fold), priors[fold]
        evidence = _log_odds(
            (wins + _SMOOTHING * prior) / (n + _SMOOTHING)
        ) - _log_odds(prior)
        return (
            when(n > 1, floor(evidence * _FIXED_POINT_SCALE)).otherwise(0).cast("int")
        )

    weights = labeled.groupBy(feature).agg(
        array(*map(fold_weight, range(N_FOLDS))).alias("weights")
    )
    return weights.where(col("weights") != lit([0] * N_FOLDS))


def _name_weights(case_features: DataFrame, word_weights: DataFrame) -> DataFrame:
    """Return the per-fold ``weights`` of each name that contains at least one weighted word."""
    # Use a surrogate key so that a long name is not copied once per exploded word.
    names_with_id = (
        case_features.select("name")
        .distinct()
        .withColumn("name_no", monotonically_increasing_id())
    )
    names = materialize(names_with_id, "names")
    name_words = names.select("name_no", _explode_words())

    def fold_weight(fold: int) -> Column:
        # Words in a name are highly correlated, so use only the strongest positive and negative weights.
        word_weight = col("weights")[fold]
        zero = lit(0)
        return greatest(F.max(word_weight), zero) + least(F.min(word_weight), zero)

    return (
        HotKeys(["word"], name_words)
        .join(name_words, word_weights)
        .dropna(subset="weights")
        .groupBy("name_no")
        .agg(array(*map(fold_weight, range(N_FOLDS))).alias("weights"))
        .join(names, "name_no")
        .drop("name_no")
    )


def predict(cases: DataFrame) -> DataFrame:
    """Predict ``win_probability`` for each case that was decided on its merits or could not be decided."""
    informative = cases.where(~col(REASON_COLUMN).isin(*_UNINFORMATIVE_REASONS))
    case_features = materialize(_extract_features(informative), "case-features")
    labeled = case_features.dropna(subset="won")
    priors = _fold_priors(labeled)

    shift = col("shift") + _get_fold_value(col("weights"))
    scored = case_features.withColumn("shift", lit(0).cast("bigint"))
    for feature in _CATEGORICAL_FEATURES:
        weights = LookupTable(_weights(labeled, feature, priors), [feature])
        scored = (
            weights.attach_to(scored)
            .withColumn("shift", shift)
            .drop(feature, "weights")
        )

    word_weights = _weights(
        labeled.select("fold", "won", _explode_words()), "word", priors
    )
    scored = HotKeys(["name"], case_features).join(
        scored, _name_weights(case_features, word_weights)
    )
    probability = 1 / (
        1
        + exp(-_log_odds(_get_fold_value(array(*priors))) - shift / _FIXED_POINT_SCALE)
    )
    return scored.select(
        "case_uuid", "state_name", "won", probability.alias("win_probability")
    )


def held_out_metrics(predictions: DataFrame) -> DataFrame:
    """Return a single row with the count, win rate, mean predicted probability and ROC AUC of the
    labeled cases. The AUC is approximated using 1,000 probability bins."""
    bins = (
        predictions.dropna(subset="won")
        .groupBy(floor(col("win_probability") * 1000).alias("step"))
        .agg(
            count_if("won").cast("double").alias("wins"),
            count_if(~col("won")).alias("losses"),
            F.sum("win_probability").alias("expected"),
        )
    )
    losses_below = F.sum("losses").over(Window.orderBy("step")) - col("losses") / 2
    wins, losses = F.sum("wins"), F.sum("losses")
    return bins.withColumn("right_pairs", col("wins") * losses_below).agg(
        (wins + losses).cast("bigint").alias("n_labeled"),
        try_divide(wins, wins + losses).alias("win_share"),
        try_divide(F.sum("expected"), wins + losses).alias("mean_probability"),
        try_divide(F.sum("right_pairs"), wins * losses).alias("auc"),
    )
