"""Filter URLs by explicit rules, falling back to host reputation when no rule matches.

The share of bad pages follows a hierarchical beta model: a host's share is drawn around that of
its registered domain, the domain's around that of its public suffix, and the suffix's around the
global share. The prior strength at each level is estimated from the data (empirical Bayes). Hosts
with few labelled pages are therefore shrunk towards their parent, while hosts with many rely on
their own data. Everything is implemented with DataFrame expressions.
"""

from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from cartlens.functions.conditions import first_match
from cartlens.llm.joins import skew_safe_join
from cartlens.sources.workspace import materialize

# Common two-label public suffixes. Any other host uses its last label as its suffix.
COMMON_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "gov.uk",
    "ne.jp",
    "net.au",
    "org.au",
    "org.uk",
)

_LEVELS = ("site", "domain", "suffix", "web")
# Prior strength is a pseudo-count of 2 to 1,000 pages, or 10 if no node has a labelled sibling.
_WEAKEST_PRIOR = 2.0
_USUAL_PRIOR = 10.0
_STRONGEST_PRIOR = 1000.0
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Assign each row of ``pages`` a ``verdict`` of ``allow`` or ``block`` based on its ``url``.

    The longest matching ``rule`` applies, and ``block`` wins ties. If none matches, a page is
    blocked when its host's share of bad pages exceeds ``max_bad_share`` at the given
    ``confidence``. ``outcomes`` holds the ``url`` and ``bad`` flag of labelled pages.

    Adds ``host``, ``path``, ``rule``, ``verdict``, the posterior mean ``bad_share`` and its lower
    bound ``bad_share_bound``, replacing existing columns with these names. URLs that are null or
    lack ``://`` get an empty host and path and share one reputation. Duplicate pages are kept,
    duplicate outcomes are all counted, and null outcomes are ignored. With no outcomes the prior
    is uniform, and with no pages the result is empty.
    """
    reputation = host_reputation(pages, outcomes, suffixes).select(
        "site",
        (col("alpha") / (col("alpha") + col("beta"))).alias("bad_share"),
        beta_lower_bound(col("alpha"), col("beta"), confidence).alias(
            "bad_share_bound"
        ),
    )
    added_columns = ("host", "path", "rule", "verdict", "bad_share", "bad_share_bound")
    parsed = pages.drop(*added_columns).select(
        struct("*").alias("page"),
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    )
    rule = _longest_matching_rule(col("host"), col("path"), rules)
    fallback_verdict = when(col("bad_share_bound") > max_bad_share, "block").otherwise(
        "allow"
    )
    return (
        skew_safe_join(
            parsed.withColumn("site", _normalize_host(col("host"))),
            reputation,
            ["site"],
        )
        .withColumns(
            {
                "rule": rule["rule"],
                "verdict": coalesce(rule["verdict"], fallback_verdict),
            }
        )
        .select("page.*", *added_columns)
    )


def extract_host(url: Column | str) -> Column:
    """Extract the host from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing only A-Z."""
    host = coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit(""))
    return translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def extract_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def host_reputation(
    pages: DataFrame, outcomes: DataFrame, suffixes: Sequence[str] = COMMON_SUFFIXES
) -> DataFrame:
    """Compute the Beta(``alpha``, ``beta``) posterior of the share of bad pages for each ``site``.

    A site is a host with its user info, port and trailing dot removed.
    """
    urls = pages.select("url").unionByName(outcomes.select("url", "bad"), True)
    sites = urls.groupBy(_normalize_host(extract_host("url")).alias("site")).agg(
        count("bad").cast("double").alias("n"),
        count_if("bad").cast("double").alias("bad"),
    )
    return _posteriors(_with_ancestors(sites, suffixes), _LEVELS)


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate the ``1 - confidence`` quantile of a beta distribution (Paulson, 1942).

    A beta variable is X / (X + Y) for gamma variables whose cube roots are approximately normal,
    so the quantile is the root of a quadratic. Returns 0 if alpha is too small for a solution. The
    error is 0.01 for the uniform distribution and falls quickly as the shape parameters grow.
    """
    z = NormalDist().inv_cdf(confidence)
    var_x = 1 / (9 * alpha)
    var_y = 1 / (9 * greatest(beta, lit(0.5)))
    mean_x, mean_y = 1 - var_x, 1 - var_y
    margin = mean_x**2 - z**2 * var_x
    root = margin / (mean_x * mean_y + z * sqrt(var_y * margin + var_x * mean_y**2))
    x = alpha * root**3
    return when(mean_x > abs(z) * sqrt(var_x), x / (x + 1 / (9 * var_y))).otherwise(0.0)


def _normalize_host(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*+)?\z", "")


def _longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict must be 'allow' or 'block'")
    cases = []
    dotted_host = concat(lit("."), host)
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r), reverse=True):
        is_match = dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path)
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        cases.append((is_match, struct(name.alias("rule"), verdict.alias("verdict"))))
    return (
        first_match(cases)
        if cases
        else lit(None).cast("struct<rule:string,verdict:string>")
    )


def _with_ancestors(sites: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add ``domain``, ``suffix`` and ``web``. An IP is its own domain, with an empty suffix."""
    host_suffixes = [
        substring_index("site", ".", -n_labels) for n_labels in range(1, 6)
    ]
    suffix, domain = host_suffixes[:2]
    for candidate_suffix, candidate_domain in zip(host_suffixes[1:], host_suffixes[2:]):
        suffix = when(candidate_suffix.isin(*suffixes), candidate_suffix).otherwise(
            suffix
        )
        domain = when(candidate_suffix.isin(*suffixes), candidate_domain).otherwise(
            domain
        )
    is_ip_address = col("site").rlike(r"^(\[|[\d.]++\z)")
    return sites.withColumns(
        {
            "domain": when(is_ip_address, col("site")).otherwise(domain),
            "suffix": when(is_ip_address, "").otherwise(suffix),
            "web": lit(""),
        }
    )


def _posteriors(nodes: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Compute ``alpha`` and ``beta`` for each ``levels[0]`` node from its ``bad`` and ``n`` counts.

    The upward pass discounts each node's counts for within-node correlation, so one large host
    cannot dominate its domain. The downward pass takes each node's prior mean from its parent's
    posterior, excluding the node's own contribution.
    """
    level, *ancestors = levels
    n, bad = col("n"), col("bad")
    if not ancestors:
        return nodes.select(
            level, (1 + bad).alias("alpha"), (1 + n - bad).alias("beta")
        )

    nodes = materialize(nodes, f"{level}-outcomes")
    strength = _prior_strength(nodes, ancestors[0])
    weight = (strength + 1) / (strength + n)
    parents = nodes.groupBy(*ancestors).agg(
        F.sum(weight * n).alias("n"), F.sum(weight * bad).alias("bad")
    )
    prior_mean = (col("alpha") - weight * bad) / (
        col("alpha") + col("beta") - weight * n
    )
    return skew_safe_join(nodes, _posteriors(parents, ancestors), ancestors[:1]).select(
        level,
        (strength * prior_mean + bad).alias("alpha"),
        (strength * (1 - prior_mean) + n - bad).alias("beta"),
    )


def _prior_strength(nodes: DataFrame, parent_level: str) -> float:
    """Estimate a level's prior strength, as a pseudo-count of pages, by the method of moments.

    The prior is strong when siblings differ by no more than binomial noise.
    """
    n, bad = col("n"), col("bad")
    sibling_stats = (
        nodes.filter(n > 0)
        .groupBy(parent_level)
        .agg(
            (count("*") - 1).alias("freedom"),
            (F.sum(bad) / F.sum(n)).alias("share"),
            (F.sum(bad * bad / n) - F.sum(bad) ** 2 / F.sum(n)).alias("spread"),
            (F.sum(n) - F.sum(n * n) / F.sum(n)).alias("weight"),
        )
        .filter("freedom > 0")
    )
    binomial_var = col("share") * (1 - col("share"))
    excess_var, max_excess_var = sibling_stats.agg(
        F.sum(col("spread") - binomial_var * col("freedom")),
        F.sum(binomial_var * (col("weight") - col("freedom"))),
    ).first()
    if max_excess_var is None or max_excess_var < 1e-9:
        return _USUAL_PRIOR
    correlation = max(excess_var / max_excess_var, 1 / (1 + _STRONGEST_PRIOR))
    return max(1 / correlation - 1, _WEAKEST_PRIOR)
