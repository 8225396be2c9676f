"""Tests for URL filtering. All hosts and their outcomes are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col, nvl2

from cartlens.llm import queries, url_filter
from cartlens.llm.page_outcomes import page_outcomes
from cartlens.llm.url_filter import Rule, beta_lower_bound, classify_urls
from cartlens.plain_sql import build_statement
from tests.llm.corpus import run_corpus_sql
from tests.support import assert_same_rows, make_df, get_executed_plan, tuples

OUTCOME_SCHEMA = "url string, bad boolean"


def test_beta_lower_bound_approximates_true_quantile(spark):
    shapes = [
        (1.0, 1.0),
        (2.0, 9.0),
        (30.0, 4.0),
        (500.0, 700.0),
        (0.1, 20.0),
        (40.0, 0.6),
    ]
    lower_bound = beta_lower_bound(col("a"), col("b"), 0.95)
    for a, b, actual in tuples(
        make_df(spark, shapes, "a double, b double").select("*", lower_bound)
    ):
        samples = np.random.default_rng(0).beta(a, b, 200_000)
        assert actual == pytest.approx(
            np.quantile(samples, 0.05), abs=0.011 if a == b == 1 else 0.005
        )


def test_recovers_prior_strength(spark):
    np_rng = np.random.default_rng(0)
    page_counts = np_rng.integers(5, 200, 2_000)
    bad_counts = np_rng.binomial(
        page_counts, np_rng.beta(0.3 * 20, 0.7 * 20, len(page_counts))
    )
    rows = zip(
        [str(n % 4) for n in range(len(page_counts))],
        map(float, page_counts),
        map(float, bad_counts),
    )
    hosts = make_df(spark, rows, "domain string, n double, bad double")
    assert url_filter._prior_strength(hosts, "domain") == pytest.approx(20, rel=0.15)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_hosts_inherit_domain_reputation_until_enough_observations(spark):
    counts = {f"h{n}.good{n % 5}.co.uk": (2, 30) for n in range(20)}
    counts |= {f"h{n}.spam.co.uk": (28, 30) for n in range(8)}
    counts |= {
        "unlucky.good0.co.uk": (2, 2),
        "hacked.good1.co.uk": (5_000, 5_000),
        "honest.spam.co.uk": (1, 60),
    }
    outcomes = [
        (f"http://{host}/", n < n_bad)
        for host, (n_bad, total) in counts.items()
        for n in range(total)
    ]
    expected = {
        "unlucky.good0.co.uk": "allow",
        "hacked.good1.co.uk": "block",
        "me@hacked.good1.co.uk.:8080": "block",
        "unseen.good1.co.uk": "allow",
        "honest.spam.co.uk": "allow",
        "h1.spam.co.uk": "block",
        "unseen.spam.co.uk": "block",
        "unseen.example": "allow",
        "192.0.2.1": "allow",
    }
    pages = make_df(spark, [(f"https://{host}/x",) for host in expected], "url string")
    result = classify_urls(
        pages, make_df(spark, outcomes, OUTCOME_SCHEMA), confidence=0.7
    )
    assert dict(tuples(result.select("host", "verdict"))) == expected


def test_rule_matching_and_url_edge_cases(spark):
    long_path = "/en/" + "x" * 100_000
    expected = [
        (None, "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        (
            "http://A.Example.COM/en/a?b/c#d",
            "a.example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        (
            "x://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/\n", "example.com", "/EN/\n", "com/", "allow"),
        ("://É.net?u=http://b.net/es/", "É.net", "", None, "allow"),
        (
            f"http://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        *[("http://net/fr/", "net", "/fr/", "net/fr/", "block")] * 2,
    ]
    rows = [(url, 1, 2, 3) for url, *_ in expected]
    pages = make_df(spark, rows, "url string, site int, page int, rule int")
    outcomes = make_df(spark, [(None, True), ("http://net/", None)], OUTCOME_SCHEMA)
    result = classify_urls(
        pages, outcomes, [Rule("allow", "net", "/fr/"), *queries.URL_RULES]
    )
    assert_same_rows(
        tuples(result.select("url", "host", "path", "rule", "verdict")), expected
    )
    assert tuples(result.select("site", "page").distinct()) == [(1, 2)]


def test_joins_labels_to_pages_by_text(spark):
    docs = [
        (1, 'a & "b"\nc'),
        (2, "fine"),
        (3, "fine"),
        (4, "good"),
        (5, None),
        (6, "unlabelled"),
    ]
    labels = [
        (1, 1, 1),
        (2, 1, 0),
        (3, 0, None),
        (4, None, 0),
        (5, 0, 1),
        (6, None, None),
    ]
    pages = [
        ("toxic", "<h1>a</h1><p><b>a &amp; &quot;b&quot;<br><p>c</p>"),
        ("copied", "<p class=x>fine</p>"),
        ("good", "<p>good"),
        ("unlabelled", "<p>unlabelled</p>"),
        ("empty", None),
    ]
    result = page_outcomes(
        make_df(spark, pages, "url string, html string"),
        make_df(spark, docs, "doc_id int, text string"),
        make_df(spark, labels, "doc_id int, quality int, toxic int"),
    )
    assert dict(tuples(result)) == {"toxic": True, "copied": True, "good": False}


def test_label_join_ignores_inline_and_surrounding_markup(spark):
    # These pages are synthetic, and some are deliberately malformed.
    matching_pages = {
        "link": '<p>one <a href="/x" title="a > b">two</a> three</p><p>four</p>',
        "emphasis": "<P>one <EM>t<b>w</b>o</EM> three<br/>four</P>",
        "footer": "<p>one two three</p><p>four</p><footer><p>imprint</p></footer>",
        "banner": "<p>sale</p><article><p>one two three<p>four</article><div><p>imprint</div>",
        "sidebar": "<article><p>one two three<aside><p>more</p></aside>share<p>four",
        "unclosed": "<p>one two three<div>advert</div><p>four<h2>related</h2>",
        "unseen": '<script>s="<p>x"</script><p>one <!-- <p>y -->two three</p><p>four</p>',
        "nested": "<article><article><p>one two three</p></article><p>four</p></article>",
        "long": "<article><p>" + "<i>word</i> " * 50_000,
    }
    non_matching_pages = {"goes on": "<p>one two three</p><p>four<b> five</b></p>"}
    docs = [(1, "one two three\nfour"), (2, "word " * 50_000)]
    result = page_outcomes(
        make_df(
            spark,
            (matching_pages | non_matching_pages).items(),
            "url string, html string",
        ),
        make_df(spark, docs, "doc_id int, text string"),
        make_df(spark, [(1, 1, 1), (2, 0, 0)], "doc_id int, quality int, toxic int"),
    )
    assert dict(tuples(result)) == dict.fromkeys(matching_pages, True)


def test_rule_verdicts_match_reference_sql_without_python_udfs(spark, sample_dir):
    result = queries.url_verdicts(spark, sample_dir)
    rule_matches = result.select(
        "page_id", "host", "path", "rule", nvl2("rule", "verdict", "rule")
    )
    assert_same_rows(
        tuples(rule_matches),
        run_corpus_sql(sample_dir, build_statement("url_rule_matches")),
    )
    assert not any(
        keyword in get_executed_plan(result)
        for keyword in ("Python", "Arrow", "Pandas")
    )
