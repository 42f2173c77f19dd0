"""All URLs in this module are synthetic test data."""

import pytest
from pyspark.sql.functions import col

from hoopledger.llm import queries
from hoopledger.llm.url_examples import generate_training_examples
from hoopledger.llm.urls import UrlFilter
from tests.helpers import physical_plan, collect_sorted_rows
from tests.llm.helpers import documents, with_conflicting_columns


def create_pages_df(spark, urls):
    return documents(spark, enumerate(urls), "page_id long, url string")


@pytest.fixture(scope="module")
def model(spark):
    return UrlFilter.fit(generate_training_examples(spark))


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, model):
    cases = {
        "https://WWW.Example.com/en/1?q=/x#y": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/casino": ("example.com", "/EN/casino", "com/", "allow"),
        "http://net/fr/?u=http://b.com/": ("net", "/fr/", "net/fr/", "block"),
        "http://É.com?/en/": ("É.com", "", None, "allow"),
        "http://lucky-casino.test/de/7": ("lucky-casino.test", "/de/7", None, "block"),
        "http://harbour-choir.test/de/7": (
            "harbour-choir.test",
            "/de/7",
            None,
            "allow",
        ),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified = model.judge(
        with_conflicting_columns(
            create_pages_df(spark, [*cases, *cases]), "host", "Verdict"
        ),
        queries.URL_RULES,
    )
    rows = collect_sorted_rows(classified, "page_id", "host", "path", "rule", "verdict")
    assert [row[1:] for row in rows] == [
        *cases.values()
    ] * 2 and "Exchange" not in physical_plan(classified)


def test_unseen_urls_are_classified_accurately(spark, model):
    classified = model.judge(generate_training_examples(spark, rows=1000, seed=1))
    assert (
        classified.filter(col("blocked") == (col("verdict") == "block")).count() >= 960
    )


def test_blocks_url_with_keyword_after_long_padding(spark, model):
    padded = create_pages_df(spark, ["http://a.test/" + "0" * 1_000_000 + "/poker"])
    assert collect_sorted_rows(model.judge(padded), "verdict") == [("block",)]


def test_untrained_filter_defaults_to_allow(spark):
    untrained = UrlFilter.fit(
        documents(
            spark,
            [(None, True), ("http://a.test", None)],
            "url string, blocked boolean",
        )
    )
    assert collect_sorted_rows(
        untrained.judge(create_pages_df(spark, ["http://casino.test"])),
        "verdict",
        "score",
    ) == [("allow", 0.5)]
    assert untrained.judge(create_pages_df(spark, [])).collect() == []


def test_every_sample_page_gets_a_verdict(spark, sample_dir):
    classified = queries.url_verdicts(spark, sample_dir)
    assert collect_sorted_rows(classified, "page_id") == collect_sorted_rows(
        queries.read(spark, sample_dir, "pages"), "page_id"
    )
    assert set(collect_sorted_rows(classified.filter("rule IS NULL"), "verdict")) == {
        ("allow",),
        ("block",),
    }
