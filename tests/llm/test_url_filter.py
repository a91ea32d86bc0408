"""Tests for URL rules and the n-gram model, using reference results and synthetic held-out URLs."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from cabcarbon.llm.queries import URL_RULES
from cabcarbon.llm.url_filter import UrlRule, classify_urls
from cabcarbon.llm.url_model import train_url_model
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    create_pages_df,
    generate_text,
    create_df,
    with_conflicting_columns,
)

EXAMPLE_SCHEMA = "url string, rejected boolean"


def url_of(number):
    topics = (
        ["casino", "pills", "win-big"]
        if number % 4 == 0
        else ["news", "docs", "library"]
    )
    host = generate_text(number, 1)
    topic = random.Random(number).choice(topics)
    return f"https://{host}-{topic}.example.org/{topic}/{number}"


def reference_log_likelihood(url, examples, order):
    def iter_ngrams(text):
        padded = "$" * order + text + "$"
        for i in range(order, len(padded)):
            yield [
                (padded[i - context_len : i], padded[i])
                for context_len in range(order + 1)
            ]

    counts = Counter(
        ngram for text in examples for ngrams in iter_ngrams(text) for ngram in ngrams
    )
    total = 0
    for ngrams in iter_ngrams(url):
        prob = 1 / 0x110001
        for context, symbol in ngrams:
            next_counts = [
                count for (prefix, _), count in counts.items() if prefix == context
            ]
            if next_counts:
                prob = (counts[context, symbol] + len(next_counts) * prob) / (
                    sum(next_counts) + len(next_counts)
                )
        total += math.log(prob)
    return total / (len(url) + 1)


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "http://example.com/en/": ("example.com", "/en/", "example.com/en/"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://example.com/EN/\nx": ("example.com", "/EN/\nx", "com/"),
        "http://example.com?to=http://a.net/es/": ("example.com", "", None),
        "ftp://É.example.net/fr/#top": ("É.example.net", "/fr/", "net/fr/"),
        "http://example.net:80/fr/": ("example.net:80", "/fr/", None),
        "example.com/en/": ("", "", None),
        f"://a.com/{'x' * 200_000}": ("a.com", f"/{'x' * 200_000}", "com/"),
        "": ("", "", None),
        None: ("", "", None),
    }
    rows = [(None, url, None) for url in expected] * 2
    classified = classify_urls(
        with_conflicting_columns(create_pages_df(spark, rows), "verdict"), URL_RULES
    ).collect()
    assert_same_rows([row[1:4] for row in classified], list(expected.values()) * 2)
    verdicts = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    for row in classified:
        assert row.verdict == verdicts.get(
            row.rule, "block" if row.block_score >= 0.5 else "allow"
        )
    assert classify_urls(create_pages_df(spark, []), URL_RULES).collect() == []


def test_block_wins_ties_and_single_class_training_defaults_to_allow(spark):
    pages_df = create_pages_df(
        spark, [(1, "http://a.example/x", None), (2, "http://b.example/x", None)]
    )
    rules = [UrlRule("allow", "a.example"), UrlRule("block", "a.example")]
    verdicts_df = classify_urls(pages_df, rules).select("page_id", "verdict")
    assert dict(verdicts_df.collect()) == {1: "block", 2: "allow"}


def test_log_likelihood_ratio_matches_smoothed_reference(spark):
    allowed = [url_of(number) for number in (1, 2, 3, 5)]
    blocked = [url_of(0), url_of(4)]
    rows = [
        *((url, False) for url in allowed),
        *((url, True) for url in blocked * 2),
        ("ignored", None),
    ]
    model = train_url_model(create_df(spark, rows, EXAMPLE_SCHEMA), max_order=3)
    urls = [url_of(8), url_of(9), "", "語"]
    expected = [
        reference_log_likelihood(x, blocked, 3)
        - reference_log_likelihood(x, allowed, 3)
        for x in urls
    ]
    assert model.ratio(pa.array(urls)).to_pylist() == pytest.approx(expected)


@pytest.mark.parametrize("max_grams", [600, 100_000])
def test_probabilities_are_calibrated_on_held_out_urls(spark, max_grams):
    # One in eleven labels is flipped, so no probability should be near 0 or 1.
    held_out_ids = [number for number in range(4000) if number % 28 < 4]
    train_ids = sorted(set(range(4000)) - set(held_out_ids))
    rows = [
        (url_of(number), (number % 4 == 0) != (number % 11 == 0))
        for number in train_ids
    ]
    model = train_url_model(create_df(spark, rows, EXAMPLE_SCHEMA), max_grams=max_grams)
    probs = model.rejection_chance(pa.array(map(url_of, held_out_ids))).to_numpy()
    assert (
        (probs >= 0.5) == [number % 4 == 0 for number in held_out_ids]
    ).mean() > 0.97
    assert probs[::4].mean() == pytest.approx(10 / 11, abs=0.07)
    assert probs[1::4].mean() == pytest.approx(1 / 11, abs=0.07)


def test_model_exceeding_memory_limit_keeps_all_ngrams(spark):
    allowed = [url_of(number) for number in (1, 2, 3, 5)]
    blocked = [url_of(0), url_of(4)]
    rows = [*((url, False) for url in allowed), *((url, True) for url in blocked)]
    model = train_url_model(
        create_df(spark, rows, EXAMPLE_SCHEMA), max_order=3, max_grams=10
    )
    urls = [url_of(8), url_of(9), url_of(9), "", "語"]
    expected = [
        reference_log_likelihood(x, blocked, 3)
        - reference_log_likelihood(x, allowed, 3)
        for x in urls
    ]
    assert model.ratio(pa.array(urls)).to_pylist() == pytest.approx(expected)


def test_in_memory_and_distributed_models_return_same_verdicts(spark):
    train_df = create_df(
        spark, [(url_of(i), i % 4 == 0) for i in range(300)], EXAMPLE_SCHEMA
    )
    urls = [*map(url_of, range(5000)), url_of(1), None, None, "", "語"]
    pages_df = create_pages_df(spark, [(i, url, None) for i, url in enumerate(urls)])
    in_memory_model = train_url_model(train_df)
    distributed_model = train_url_model(train_df, max_grams=10)
    expected = sorted(classify_urls(pages_df, URL_RULES, in_memory_model).collect())
    assert (
        sorted(classify_urls(pages_df, URL_RULES, distributed_model).collect())
        == expected
    )
    assert (
        classify_urls(
            create_pages_df(spark, []), URL_RULES, distributed_model
        ).collect()
        == []
    )
