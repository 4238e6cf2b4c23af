"""Tests that win probabilities match a reference implementation and cases are not exploded per employer name token."""

import math
import random
import re
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from backpay.models import win_chance
from backpay.schema import REASON_COLUMN, WON_COLUMN
from tests.support import assert_same_rows, make_df, rows

_CASE_SCHEMA = (
    f"case_uuid string, state_name string, {WON_COLUMN} boolean, {REASON_COLUMN} string, amount_claimed double, "
    "violation_category string, date_opened timestamp_ntz, employer_name string"
)


def sample_cases() -> list[tuple]:
    # All cases and employer names are synthetic.
    rng = random.Random(1)
    tokens = [
        "Inc",
        "INC.",
        "Café",
        "year",
        *(consonant + vowel for consonant in "bcdfghjk" for vowel in "aeiouy"),
    ]
    employer_names = [
        None,
        "",
        "24/7",
        " ".join(tokens),
        *(" ".join(rng.choices(tokens, k=3)) for _ in range(40)),
    ]
    return [
        (
            f"c{n}",
            "Ohio",
            won := rng.choice([True, False, None]),
            "undeterminable" if won is None else "final_status",
            rng.choice([None, -1.0, 50.0, 900.0]),
            rng.choice([None, "", "overtime", "benefits"]),
            rng.choice([None, datetime(2019, 5, 1), datetime(2020, 5, 1)]),
            rng.choice(employer_names) if n else "Unheard Of",
        )
        for n in range(200)
    ]


def features(amount, category, date_opened, employer_name) -> list[str]:
    amount_bucket = (
        "" if amount is None else float(round(math.log2(max(amount, 1)) * 2))
    )
    tokens = dict.fromkeys(re.findall(r"[^\W\d_]+", (employer_name or "").lower()))
    return [
        f"claim={amount_bucket}",
        f"category={category or ''}",
        f"year={date_opened.year if date_opened else ''}",
        *tokens,
    ]


def log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def reference_win_probabilities(spark, cases: list[tuple]) -> list[tuple]:
    """Compute out-of-fold win probabilities in plain Python, using Spark only to hash features into folds."""
    features_by_case = {case[0]: features(*case[4:]) for case in cases}
    features_df = make_df(
        spark, list(features_by_case.items()), "id string, features array<string>"
    )
    fold_by_case = dict(
        rows(
            features_df.select(
                "id", pmod(xxhash64("features"), lit(win_chance.N_FOLDS))
            )
        )
    )
    predictions = []
    for case_id, state, won, *_ in cases:
        outcomes_by_feature = defaultdict(list)
        for other_id, _, outcome, *_ in cases:
            if outcome is not None and fold_by_case[other_id] != fold_by_case[case_id]:
                for feature in (None, *features_by_case[other_id]):
                    outcomes_by_feature[feature].append(outcome)
        prior = (sum(outcomes_by_feature[None]) + 1) / (
            len(outcomes_by_feature[None]) + 2
        )
        weights = []
        for outcomes in (
            outcomes_by_feature[feature] for feature in features_by_case[case_id]
        ):
            log_odds_ratio = log_odds(
                (sum(outcomes) + 40 * prior) / (len(outcomes) + 40)
            ) - log_odds(prior)
            weights.append(math.floor(log_odds_ratio * 1e6) if len(outcomes) > 1 else 0)
        total_weight = (
            sum(weights[:3]) + max([0, *weights[3:]]) + min([0, *weights[3:]])
        )
        predictions.append(
            (
                case_id,
                state,
                won,
                1 / (1 + math.exp(-log_odds(prior) - total_weight / 1e6)),
            )
        )
    return predictions


def assert_matches_reference(spark) -> None:
    cases = sample_cases()
    assert_same_rows(
        rows(win_chance.predict(make_df(spark, cases, _CASE_SCHEMA))),
        reference_win_probabilities(spark, cases),
    )


@pytest.fixture
def no_automatic_broadcasts(spark):
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "-1")
    yield
    spark.conf.set(conf_key, original_value)


def test_probabilities_match_reference_implementation(spark):
    assert_matches_reference(spark)


@pytest.mark.usefixtures("tiny_limits", "no_automatic_broadcasts")
class TestWeightsTooManyToBroadcast:
    def test_probabilities_match_reference_implementation(self, spark):
        assert_matches_reference(spark)

    def test_cases_are_shuffled_once_without_exploding_tokens(self, spark, capsys):
        name_only_cases = [
            (*case[:4], None, None, None, case[-1]) for case in sample_cases()
        ]
        win_chance.predict(make_df(spark, name_only_cases, _CASE_SCHEMA)).explain(
            "formatted"
        )
        exchanges = re.findall(
            r"^\(\d+\) Exchange\nInput .*", capsys.readouterr().out, re.MULTILINE
        )
        case_exchanges = [exchange for exchange in exchanges if "case_uuid" in exchange]
        assert len(case_exchanges) == 1 and not re.search(
            "word|feature", case_exchanges[0]
        )
