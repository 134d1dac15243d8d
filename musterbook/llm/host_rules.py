"""Quality rules that filter documents on their own text and on their domain's failure rates.

Rule failures are counted per domain. Raw rates are noisy for domains with few documents, so each is shrunk towards a
beta prior fitted on the rates of all domains (empirical Bayes). The fewer documents a domain has, and the lower the
variance between domains, the closer its rate stays to the prior mean.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
)

from musterbook.functions.logic import any_of, as_column, null_to_false
from musterbook.llm.documents import doc_id
from musterbook.llm.text_measures import compute_text_metrics
from musterbook.operators.compare import matched_condition_names
from musterbook.operators.joins import lookup_join
from musterbook.sources.scratch import materialize


@dataclass(frozen=True)
class QualityRule:
    """A rule that a document fails when ``fails``, a SQL predicate on the ``compute_text_metrics`` columns, is true.

    Failing a ``base`` rule rejects the document. Failing any rule counts against its domain.
    """

    name: str
    fails: str
    base: bool = False


# The last three thresholds come from Rae et al., "Scaling Language Models" (2021).
RULES = (
    QualityRule("too_short", "n_words < 50", base=True),
    QualityRule("repetitive", "100 * n_repeat_words > 50 * n_words", base=True),
    QualityRule(
        "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
    ),
    QualityRule("many_symbols", "100 * n_symbols > 10 * n_words"),
    QualityRule("duplicate_lines", "100 * n_dup_lines > 30 * n_lines"),
)
ANY_RULE = "any_rule"
MIN_PASS_RATE = 0.5

_MIN_PRIOR_STRENGTH = 2.0  # The strength of a uniform prior. Prevents a single document from getting its domain rejected.
_DOMAIN_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?)?(?:www\.)?([^/?#]*?)(?::\d+)?(?:[/?#]|\z)"
)


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a domain's failure rate, with the given ``mean`` and an effective sample size of ``weight``."""

    mean: float
    weight: float

    @classmethod
    def from_moments(
        cls,
        num_domains: int,
        sum_rates: float,
        sum_squared_rates: float,
        sum_inverse_sizes: float,
    ) -> "BetaPrior":
        """Fit by the method of moments (Kleinman, 1973) from sums over domains, weighting all domains equally.

        Sampling noise inflates the variance of small domains' rates; only variance beyond that weakens the prior.
        """
        mean = sum_rates / num_domains if num_domains else 0.0
        if num_domains < 2 or not 0 < mean < 1 or sum_inverse_sizes == num_domains:
            return cls(mean, math.inf)
        dispersion = (
            (sum_squared_rates - mean * sum_rates)
            / (num_domains - 1)
            / (mean - mean**2)
        )
        sampling_noise = sum_inverse_sizes / num_domains
        correlation = (dispersion - sampling_noise) / (1 - sampling_noise)
        return cls(
            mean,
            (
                max(1 / correlation - 1, _MIN_PRIOR_STRENGTH)
                if correlation > 0
                else math.inf
            ),
        )

    def shrink(self, num_failures: Column, num_docs: Column) -> Column:
        """Return the posterior mean of a domain's failure rate."""
        return self.mean + (num_failures - num_docs * self.mean) / (
            num_docs + self.weight
        )


def extract_domain(url_col: Column | str) -> Column:
    """Extract the lowercase host from a URL or bare host name, without ``www.`` or a port; null if it is empty."""
    return nullif(
        regexp_extract(lower(as_column(url_col).cast("string")), _DOMAIN_PATTERN, 1),
        lit(""),
    )


def apply_host_rules(
    docs: DataFrame,
    url_col: Column | str = "source",
    rules: Sequence[QualityRule] = RULES,
    min_pass_ratio: float = MIN_PASS_RATE,
) -> DataFrame:
    """Apply ``rules`` to every document and attach its domain's verdict; see ``compute_host_verdicts``.

    ``url_col`` holds a URL or a host name. Returns per row: ``doc_id``, ``domain``, the text metrics,
    ``failed_rules`` (names; null if none), ``base_failed``, the domain's ``host_rate`` and ``host_failed_rules``,
    and ``kept`` (neither the document nor its domain is rejected).

    A null or empty text has no words, and long texts are measured in full. A document without a domain is evaluated on
    its text alone. Duplicate rows and rows with a null id each count towards their domain's rates and get a result.
    Other columns are ignored, and empty input gives empty output. Texts are never shuffled.
    """
    failure_conditions = _failure_conditions(rules)
    metrics_df = materialize(
        compute_text_metrics(docs, [doc_id(), extract_domain(url_col).alias("domain")]),
        "text_measures",
    )
    verdicts = compute_host_verdicts(metrics_df, rules, min_pass_ratio).select(
        "domain", "host_rate", "host_failed_rules"
    )
    base_failed = any_of(
        [lit(False), *(failure_conditions[rule.name] for rule in rules if rule.base)]
    )
    return lookup_join(
        metrics_df, materialize(verdicts, "host_verdicts"), ["domain"]
    ).withColumns(
        {
            "failed_rules": matched_condition_names(failure_conditions),
            "base_failed": base_failed,
            "kept": ~base_failed & isnull("host_failed_rules"),
        }
    )


def compute_host_verdicts(
    metrics_df: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_pass_ratio: float = MIN_PASS_RATE,
) -> DataFrame:
    """Compute the document count, smoothed failure ``rates`` by rule, and verdict for each ``domain``.

    ``host_rate`` is the smoothed failure rate for ``ANY_RULE``. A domain fails a rule, including ``ANY_RULE``, if its
    smoothed pass rate is strictly below ``min_pass_ratio`` times the prior pass rate. ``host_failed_rules`` lists
    those rules, or is null. The threshold is relative, so a domain is never rejected if it is the only one.
    """
    failure_conditions = _failure_conditions(rules)
    failure_conditions[ANY_RULE] = any_of(failure_conditions.values())
    failure_counts = struct(
        *(
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        )
    )
    by_domain = metrics_df.dropna(subset="domain").groupBy("domain")
    host_stats = materialize(
        by_domain.agg(count("*").alias("documents"), failure_counts.alias("failures")),
        "host_failures",
    )

    priors = _fit_priors(host_stats, list(failure_conditions))
    rates = {
        name: prior.shrink(col("failures")[name], col("documents"))
        for name, prior in priors.items()
    }
    reject_conditions = {
        name: 1 - rates[name] < min_pass_ratio * (1 - prior.mean)
        for name, prior in priors.items()
    }
    return host_stats.withColumns(
        {
            "rates": struct(*(rate.alias(name) for name, rate in rates.items())),
            "host_rate": rates[ANY_RULE],
            "host_failed_rules": matched_condition_names(reject_conditions),
        }
    )


def _failure_conditions(rules: Sequence[QualityRule]) -> dict[str, Column]:
    if not 0 < len(rules) == len({rule.name for rule in rules} - {ANY_RULE}):
        raise ValueError(
            f"Give at least one rule, each with a name of its own other than {ANY_RULE}."
        )
    return {rule.name: null_to_false(expr(rule.fails)) for rule in rules}


def _fit_priors(
    host_stats: DataFrame, rule_names: Sequence[str]
) -> dict[str, BetaPrior]:
    """Fit one prior per rule from a single aggregation over all domains."""

    def deterministic_sum(value: Column) -> Column:
        decimal_sum = F.sum(
            value.cast("decimal(38,18)")
        )  # Decimal sums do not depend on row order.
        return coalesce(decimal_sum.cast("double"), lit(0.0))

    def moment_sums(name: str) -> Column:
        rate = col("failures")[name] / col("documents")
        return struct(
            count("*"),
            deterministic_sum(rate),
            deterministic_sum(rate * rate),
            deterministic_sum(1 / col("documents")),
        )

    sums = host_stats.agg(*map(moment_sums, rule_names)).first()
    return {
        name: BetaPrior.from_moments(*rule_sums)
        for name, rule_sums in zip(rule_names, sums, strict=True)
    }
