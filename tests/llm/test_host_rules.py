"""Test text metrics, priors and host filtering against reference implementations. All hosts are synthetic."""

import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import compress

import numpy as np
import pytest

from musterbook.llm.documents import doc_id
from musterbook.llm.host_rules import (
    RULES,
    BetaPrior,
    QualityRule,
    extract_domain,
    apply_host_rules,
)
from musterbook.llm.text_measures import compute_text_metrics
from musterbook.operators import joins
from tests.llm.support import (
    make_documents_df,
    junk,
    make_edge_case_rows,
    reference_words,
    prose,
)
from tests.support import values


def reference_metrics(text):
    words = reference_words(text)
    lines = [line for line in (text or "").split("\n") if reference_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def reference_failures(text):
    n_words, n_chars, n_symbols, n_lines, n_dup_lines, n_repeated = reference_metrics(
        text
    )
    base = [n_words < 50, 2 * n_repeated > n_words]
    extra = [
        not 3 * n_words <= n_chars <= 10 * n_words,
        10 * n_symbols > n_words,
        10 * n_dup_lines > 3 * n_lines,
    ]
    return [*base, *extra, any(base + extra)]


def reference_posteriors(outcomes):
    """Return the posterior failure rate for each host and the prior mean."""
    rates = [statistics.fmean(failed) for failed in outcomes.values()]
    mean = statistics.fmean(rates)
    mean_inv_n = statistics.fmean(1 / len(failed) for failed in outcomes.values())
    correlation = (
        (statistics.variance(rates) / (mean * (1 - mean)) - mean_inv_n)
        / (1 - mean_inv_n)
        if 0 < mean < 1
        else 0
    )
    weight = max(2, 1 / correlation - 1) if correlation > 0 else 1e30
    alpha, beta = mean * weight, (1 - mean) * weight
    return {
        host: (alpha + sum(failed)) / (alpha + beta + len(failed))
        for host, failed in outcomes.items()
    }, mean


def test_text_metrics_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    parts = [
        "a",
        "b",
        "é",
        "#",
        "<|>",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\v",
        "\f",
        "\x1c",
        "\x85",
        "\xa0",
        "𝒳",
    ]
    rows = [
        *make_edge_case_rows(),
        (1, "a b"),
        (2, "c a b c"),
        (3, "a a a a"),
        (4, "x\n \n \nx\nx \n\n"),
    ]
    rows += [
        (row_id, "".join(rng.choices(parts, k=row_id))) for row_id in range(10, 300)
    ]
    expected = Counter((row_id, *reference_metrics(text)) for row_id, text in rows)
    assert (
        values(compute_text_metrics(make_documents_df(spark, rows), [doc_id()]))
        == expected
    )


def test_extracts_domain_from_urls_and_source_names(spark):
    expected = {
        "HTTPS://WWW.Example.org:8080/a?b": "example.org",
        "http://user@shop.example.org#x": "shop.example.org",
        "example.net/page": "example.net",
        "books": "books",
        "": None,
        "file:///tmp": None,
        None: None,
    }
    origins_df = spark.createDataFrame(
        [(origin,) for origin in expected], "origin string"
    )
    assert (
        dict(origins_df.select("origin", extract_domain("origin")).collect())
        == expected
    )


def test_beta_prior_recovers_true_parameters():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 40, 50_000)

    def fit_prior(true_rates):
        rates = rng.binomial(sizes, true_rates) / sizes
        return BetaPrior.from_moments(
            len(sizes), rates.sum(), (rates**2).sum(), (1 / sizes).sum()
        )

    prior = fit_prior(rng.beta(2, 8, len(sizes)))
    assert (prior.mean, prior.weight) == pytest.approx((0.2, 10), rel=0.05)
    assert fit_prior(0.2).weight > 200
    assert BetaPrior.from_moments(0, 0, 0, 0) == BetaPrior(0, math.inf)
    assert BetaPrior.from_moments(2, 1, 1, 2) == BetaPrior(0.5, math.inf)


@pytest.mark.parametrize("broadcast_bytes", [joins.SMALL_TABLE_BYTES, 0])
def test_high_failure_rate_rejects_large_host_but_not_small_host(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", broadcast_bytes)
    good_bad_counts = {
        "hot": (180, 20),
        "spam": (4, 36),
        "unlucky": (1, 2),
        None: (2, 30),
    }
    good_bad_counts |= {f"host{i}": (9 - i % 3, i % 3) for i in range(36)}
    specs = [
        (host, make_text)
        for host, (good, bad) in good_bad_counts.items()
        for make_text in [prose] * good + [junk] * bad
    ]
    rows = [
        (i, make_text(3 * i + 2 * (i % 2), 90), host)
        for i, (host, make_text) in enumerate(specs)
    ]
    rows += [(*row, "hot") for row in make_edge_case_rows()]

    failures, rejected_hosts = [reference_failures(text) for _, text, _ in rows], set()
    for rule_failures in zip(*failures, strict=True):
        outcomes = defaultdict(list)
        for (_, _, host), failed in zip(rows, rule_failures, strict=True):
            outcomes[host].append(failed)
        del outcomes[None]
        rates, prior_mean = reference_posteriors(outcomes)
        rejected_hosts |= {
            host for host, rate in rates.items() if 1 - rate < (1 - prior_mean) / 2
        }
    assert rejected_hosts == {"spam"}

    result_df = apply_host_rules(make_documents_df(spark, rows))
    assert values(result_df, "doc_id", "base_failed", "kept") == Counter(
        (row_id, any(failed[:2]), not any(failed[:2]) and host not in rejected_hosts)
        for (row_id, _, host), failed in zip(rows, failures, strict=True)
    )
    assert dict(values(result_df, "domain", "host_rate").keys()) == pytest.approx(
        {**rates, None: None}
    )
    failed_rules = (
        ",".join(rule.name for rule in compress(RULES, failed)) for failed in failures
    )
    assert values(result_df, "failed_rules") == Counter(
        names or None for names in failed_rules
    )


def test_thresholds_are_exact_and_single_host_is_not_rejected(spark):
    def make_text(n_words, n_repeated):
        return " ".join(
            ["again"] * n_repeated + [f"word{i}" for i in range(n_words - n_repeated)]
        )

    rows = [
        (1, make_text(49, 0)),
        (2, make_text(50, 0)),
        (3, make_text(50, 25)),
        (4, make_text(50, 26)),
        *[(5, None)] * 20,
    ]
    result_df = apply_host_rules(
        make_documents_df(spark, [(*row, "only") for row in rows])
    )
    assert values(result_df.filter("kept"), "doc_id") == {2: 1, 3: 1}


def test_custom_rules_are_applied_and_require_unique_names(spark):
    docs = make_documents_df(spark, [(1, "a b", "x"), (2, "a # b", "x")])
    result_df = apply_host_rules(
        docs, rules=[QualityRule("marked", "n_symbols > 0", base=True)]
    )
    assert values(result_df, "doc_id", "failed_rules", "kept") == {
        (1, None, True): 1,
        (2, "marked", False): 1,
    }
    with pytest.raises(ValueError, match="name of its own"):
        apply_host_rules(
            docs, rules=[QualityRule("twice", "true"), QualityRule("twice", "false")]
        )
