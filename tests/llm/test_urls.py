"""URL filtering tests. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.llm.queries import URL_RULES
from ridelake.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    filter_urls,
    fit_url_model,
)
from tests.builders import collect_sorted
from tests.llm.corpus import generate_text, create_df, with_conflicting_columns

PARSE_CASES = [
    (None, "", "", None, None),
    ("example.net/en/", "", "", None, None),
    ("http://net/", "net", "/", "net/", BLOCK),
    ("http://a.net", "a.net", "", None, None),
    ("http://a.net?x=/", "a.net", "", None, None),
    ("http://planet/x", "planet", "/x", None, None),
    (
        "HTTP://É.Example.NET/en/a\nb?c#d",
        "É.example.net",
        "/en/a\nb",
        "example.net/en/",
        ALLOW,
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, None),
    ("://a.org/fr/x://b.net/#", "a.org", "/fr/x://b.net/", "org/fr/", ALLOW),
]
RULES = [Rule(ALLOW, "a.example", "/"), Rule(BLOCK, "b.example", "/")]


def make_synthetic_urls(
    seed: int, allowed_host: str, blocked_host: str, count_per_class: int
) -> list[tuple]:
    """Generate URLs to allow (even IDs) and block (odd IDs), using a different path language for each class."""
    rng = random.Random(seed)
    url_specs = [(allowed_host, "north"), (blocked_host, "south")] * count_per_class
    return [
        (n, f"https://{host}.example/{generate_text(rng, 3, lang)}")
        for n, (host, lang) in enumerate(url_specs)
    ]


@pytest.fixture(scope="module")
def examples(spark):
    return apply_rules(
        with_conflicting_columns(
            create_df(spark, "pages", make_synthetic_urls(1, "a", "b", 300))
        ),
        RULES,
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_url_model(examples, order=3)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    pages_df = with_conflicting_columns(
        create_df(spark, "pages", [(n, case[0]) for n, case in enumerate(PARSE_CASES)])
    )
    actual = collect_sorted(
        apply_rules(pages_df, URL_RULES),
        "page_id",
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert [row[1:] for row in actual] == PARSE_CASES


@pytest.mark.parametrize("max_grams", [10**6, 500])
def test_unmatched_urls_are_classified_by_character_ngram_model(
    spark, examples, max_grams
):
    model = fit_url_model(examples, max_grams=max_grams)
    classified_df = filter_urls(
        create_df(spark, "pages", make_synthetic_urls(2, "c", "c", 100)), RULES, model
    )
    assert collect_sorted(classified_df, "page_id", "rule", "verdict") == [
        (n, None, [ALLOW, BLOCK][n % 2]) for n in range(200)
    ]
    assert len(model.accepted.grams) + len(model.rejected.grams) <= max_grams


def test_log_ratio_matches_witten_bell_reference(spark, examples, model):
    def extract_ngrams(url):
        symbols = [None] * 3 + list((url or "").encode().lower()) + [None]
        return [(tuple(symbols[n - 3 : n]), symbols[n]) for n in range(3, len(symbols))]

    ngram_counts = defaultdict(Counter)
    for url, verdict in collect_sorted(
        examples.where(F.xxhash64("url") % 5 != 0), "url", "verdict"
    ):
        for context, symbol in extract_ngrams(url):
            for skip in range(4):
                ngram_counts[verdict, context[skip:]][symbol] += 1

    def log_prob(verdict, context, symbol):
        prob = 1 / 257
        for counts in (ngram_counts[verdict, context[skip:]] for skip in (3, 2, 1, 0)):
            if counts.total() > 1:
                prob = (counts[symbol] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        return math.log(prob)

    urls = [
        None,
        "",
        "HTTPS://b.example/Ñalu",
        "https://c.example/" + "skavin" * 5000,
        "x",
        "x",
    ]
    expected = [
        np.mean(
            [
                log_prob(BLOCK, *ngram) - log_prob(ALLOW, *ngram)
                for ngram in extract_ngrams(url)
            ]
        )
        for url in urls
    ]
    classified_df = filter_urls(create_df(spark, "pages", enumerate(urls)), [], model)
    assert [
        ratio for _, ratio in collect_sorted(classified_df, "page_id", "log_ratio")
    ] == pytest.approx(expected)


def test_rule_overrides_model(spark, model):
    page_df = create_df(
        spark, "pages", [(None, make_synthetic_urls(3, "a", "a", 1)[1][1] * 3)]
    )
    (row,) = filter_urls(page_df, RULES, model).collect()
    assert row.block_chance > 0.5 and row.verdict == ALLOW


def test_calibration_returns_base_rate_for_uninformative_urls(spark):
    verdict_col = F.when(F.col("id") % 4 == 0, BLOCK).otherwise(ALLOW).alias("verdict")
    noise_df = spark.range(4000).select(
        F.md5(F.col("id").cast("string")).alias("url"), verdict_col
    )
    classified_df = filter_urls(
        noise_df.select(F.reverse("url").alias("url")),
        [],
        fit_url_model(noise_df, order=2),
    )
    assert np.quantile(
        classified_df.toPandas().block_chance, [0.05, 0.95]
    ) == pytest.approx(0.25, abs=0.08)


def test_model_trained_on_single_class_blocks_nothing(spark, examples):
    model = fit_url_model(examples.where(F.col("verdict") == BLOCK))
    assert set(
        collect_sorted(filter_urls(examples, [], model), "verdict", "block_chance")
    ) == {(ALLOW, 0.5)}
