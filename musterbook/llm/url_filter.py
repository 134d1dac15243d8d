"""Classify URLs against any number of allow and block rules, using only built-in Spark functions.

Each URL is expanded into *expressions*: every host suffix combined with every path prefix. A rule is one such
expression, so matching is an equi-join. The join key is a prefix of the expression's SHA-256 digest, which keeps
the lookup table small; the few candidate matches are then verified against the full digest.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    isnotnull,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
)

from musterbook.operators.joins import lookup_join
from musterbook.sources.scratch import materialize

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_VERDICTS = ("allow", "block")


def build_rules_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a DataFrame of ``verdict`` and ``rule`` from a short list such as ``[("block", "example.org/ads/")]``."""
    rows = array(*(struct(lit(verdict), lit(rule)) for verdict, rule in rules))
    return spark.range(0, 1, 1, 1).select(
        inline(rows.cast("array<struct<verdict: string, rule: string>>"))
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return each ``page_id`` with the ``host`` and ``path`` of its ``url``, the matched ``rule`` and its ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased; the path runs from
    there to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Duplicate rows are preserved.
    Other columns are ignored, and empty input produces empty output.

    ``rules`` has columns ``verdict`` (allow or block) and ``rule`` (a host followed by a path). A rule matches its host
    and all subdomains if its path is a prefix of the URL's. Precedence goes to the longest rule, then the longest
    host, then block over allow. Unmatched URLs get a null rule and the ``default`` verdict. Null rules are ignored.
    """
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    )
    urls = pages.select("page_id", _ascii_lower(host).alias("host"), path.alias("path"))
    hashed_rules = materialize(_hash_rules(rules, prefix_bytes), "url_rules")

    # Only host label counts and path lengths used by a rule can match, so truncate and deduplicate before expanding.
    rule_stats = hashed_rules.agg(
        collect_set("host_labels"), collect_set("path_length"), collect_set("known")
    ).first()
    host_label_counts = rule_stats[0] or [1]
    path_lengths = rule_stats[1] or [0]
    verdict_validity = rule_stats[2]
    if not all(verdict_validity) or default not in _VERDICTS:
        raise ValueError(f"A verdict is one of {_VERDICTS}.")
    join_keys = {
        "host_end": substring_index("host", ".", -max(host_label_counts)),
        "path_start": substring("path", 1, max(path_lengths)),
    }
    urls = urls.withColumns(join_keys)
    host_suffixes = array(
        *(substring_index("host_end", ".", -n_labels) for n_labels in host_label_counts)
    )
    path_prefixes = transform(
        lit(path_lengths), lambda length: left("path_start", length)
    )
    expressions = (
        urls.select(*join_keys)
        .distinct()
        .withColumn("host", explode(array_distinct(host_suffixes)))
        .withColumn("path", explode(array_distinct(path_prefixes)))
        .select(*join_keys, *_hash_columns(prefix_bytes))
    )

    hash_prefixes = materialize(
        hashed_rules.select("prefix").distinct(), "url_prefixes"
    )
    candidates = lookup_join(expressions, hash_prefixes, ["prefix"], "left_semi")
    matches = lookup_join(
        candidates, hashed_rules.select("digest", "precedence"), ["digest"], "inner"
    )
    best_matches = materialize(
        matches.groupBy(*join_keys).agg(F.max("precedence").alias("winner")),
        "url_winners",
    )
    return lookup_join(urls, best_matches, list(join_keys)).select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Deduplicate rules by expression and hash them, keeping the highest ``precedence`` for each expression."""
    host = _ascii_lower(substring_index("rule", "/", 1))
    path = regexp_extract("rule", r"(?s)/.*", 0)
    precedence_cols = (
        F.length("rule").alias("length"),
        F.length(host).alias("host_length"),
        "verdict",
        "rule",
    )
    deduplicated_rules = (
        rules.filter(isnotnull("rule"))
        .groupBy(host.alias("host"), path.alias("path"))
        .agg(
            F.max(struct(*precedence_cols)).alias("precedence"),
            bool_and(coalesce(col("verdict").isin(*_VERDICTS), lit(False))).alias(
                "known"
            ),
        )
    )
    length_cols = (
        size(split("host", r"\.")).alias("host_labels"),
        F.length("path").alias("path_length"),
    )
    return deduplicated_rules.select(
        *_hash_columns(prefix_bytes), *length_cols, "precedence", "known"
    )


def _hash_columns(prefix_bytes: int) -> tuple[Column, Column]:
    digest = unhex(sha2(concat("host", "path"), 256))
    return substring(digest, 1, prefix_bytes).alias("prefix"), digest.alias("digest")


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
