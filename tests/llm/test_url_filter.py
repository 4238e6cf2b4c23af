"""Tests for URL rule matching and the underlying Bloom filter cascade. All URLs are synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql.functions import col, format_string

from backpay.errors import SettingsError
from backpay.llm.bloom_cascade import BloomCascade
from backpay.llm.jobs import URL_RULES
from backpay.llm.url_filter import classify_urls
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, rows

RULES = [tuple(rule.values()) for rule in URL_RULES]
parametrize_cascade_and_join = pytest.mark.parametrize(
    "room", [1 << 20, 0], ids=["cascade", "join"]
)


def run_url_filter(spark, urls, rules=RULES, **settings):
    pages = with_conflicting_columns(
        make_df(spark, list(enumerate(urls)), "page_id bigint, url string"),
        "host",
        "winner",
    )
    rules = with_conflicting_columns(
        make_df(spark, rules, "verdict string, host string, path string"), "key"
    )
    return classify_urls(pages, rules, **settings)


def keys(spark, *range_args):
    return spark.range(*range_args).select(col("id").cast("string").alias("key"))


def test_multilevel_cascade_is_exact_within_universe(spark):
    universe = keys(spark, 20_000)
    cascade = BloomCascade(keys(spark, 0, 30_000, 10), universe, first_error_rate=0.5)
    assert len(cascade.levels) > 3
    assert rows(universe.where(cascade.contains(col("key")))) == rows(
        keys(spark, 0, 20_000, 10)
    )


def test_cascade_exceeding_max_bytes_raises(spark):
    with pytest.raises(SettingsError, match="more than 100 bytes"):
        BloomCascade(keys(spark, 1_000), keys(spark, 2_000), max_bytes=100)


@parametrize_cascade_and_join
def test_longest_matching_rule_takes_precedence(spark, room):
    cases = {
        "https://WWW.Example.com/en/a?x=/b": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/#top": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=http://a.net/es/": ("example.com", "", None, "allow"),
        "x://net/fr/\n://b": ("net", "/fr/\n://b", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        f"http://{'a.' * 50_000}net/es/": (
            f"{'a.' * 50_000}net",
            "/es/",
            "net/es/",
            "block",
        ),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = run_url_filter(spark, list(cases), max_filter_bytes=room)
    result = rows(classified_df, "page_id", "host", "path", "rule", "verdict")
    assert [row[1:] for row in result] == list(cases.values())


@parametrize_cascade_and_join
def test_handles_ties_duplicates_and_incomplete_rules(spark, room):
    rules = [
        ("allow", "A.org", None),
        ("block", "a.org", ""),
        ("block", "a.org", ""),
        ("block", "org", "/x"),
    ]
    rules += [
        ("allow", "b.org", ""),
        (None, "c.org", "/"),
        ("allow", None, "/"),
        ("allow", "c.or", "g/"),
    ]
    urls = ["h://a.org", "h://a.org", "h://b.org/x", "h://c.org/"]
    classified_df = run_url_filter(
        spark, urls, rules, default="block", max_filter_bytes=room
    )
    assert rows(classified_df, "page_id", "rule", "verdict", "winner") == [
        (0, "a.org", "block", "mine"),
        (1, "a.org", "block", "mine"),
        (2, "b.org", "allow", "mine"),
        (3, None, "block", "mine"),
    ]


def test_accepts_empty_inputs_and_rejects_unknown_verdicts(spark):
    assert run_url_filter(spark, []).collect() == []
    assert rows(run_url_filter(spark, ["h://a.net/es/"], []), "rule", "verdict") == [
        (None, "allow")
    ]
    with pytest.raises(SettingsError, match="deny"):
        run_url_filter(spark, [], [("deny", "a.org", "/")])


def test_classification_plan_has_no_join_or_shuffle(spark, capsys):
    pages = spark.range(9).select(format_string("h://%d.net/es/", "id").alias("url"))
    classify_urls(
        pages, make_df(spark, RULES, "verdict string, host string, path string")
    ).explain()
    plan = capsys.readouterr().out
    assert "Range" in plan and "Join" not in plan and "Exchange" not in plan


@parametrize_cascade_and_join
def test_large_rule_set_matches_reference_implementation(spark, room):
    rng = random.Random(0)

    def random_host_and_path(n_labels: int, path_length: int) -> tuple[str, str]:
        return ".".join(rng.choices("ab", k=n_labels)), "/" + "".join(
            rng.choices("xxxxxxxy", k=path_length)
        )

    rule_specs = product(("allow", "block"), range(1, 26), range(100))
    rules = [
        (verdict, *random_host_and_path(n_labels, path_length))
        for verdict, n_labels, path_length in rule_specs
    ]
    pages = [
        random_host_and_path(rng.randint(1, 6), rng.randrange(12)) for _ in range(200)
    ]
    pages += [(f"www.{host}", f"{path}z") for _, host, path in rng.sample(rules, 20)]

    def reference_classify(host: str, path: str) -> tuple:
        matches = [
            (v, h, p)
            for v, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(
            [(len(h + p), len(h), v, h + p) for v, h, p in matches],
            default=(0, 0, "allow", None),
        )[2:]

    classified_df = run_url_filter(
        spark,
        [f"https://{host}{path}" for host, path in pages],
        rules,
        max_filter_bytes=room,
    )
    assert [row[1:] for row in rows(classified_df, "page_id", "verdict", "rule")] == [
        reference_classify(*page) for page in pages
    ]
