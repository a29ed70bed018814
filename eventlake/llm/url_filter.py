"""Allow or block pages by URL pattern rules, using only built-in Spark functions.

A rule is a (host, path, verdict) row. It matches URLs on its host or any subdomain whose path
starts with the rule's path. ``*`` matches any sequence of characters. Each rule is indexed by its
literal token that occurs in the fewest URLs. A URL is therefore only tested against the regular
expressions of the few rules indexed by its own tokens, regardless of the size of the rule list.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    format_string,
    inline,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
    translate,
)

from eventlake.llm.frames import packed, unpack_rows
from eventlake.operators.joins import broadcast_if_small
from eventlake.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_TOKEN_PATTERN = "[A-Za-z0-9]+"
# Exclude tokens adjacent to a wildcard, since they may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]+(?![A-Za-z0-9*])"
# Added to every URL so that rules with no literal token still have a join key.
_MATCH_ALL_TOKEN = ""


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return _ascii_lower(_null_to_empty(regexp_extract(url, "://([^/?#]*)", 1)))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _null_to_empty(regexp_extract(url, "://[^/?#]*([^?#]*)", 1))


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few (host, path, verdict) tuples. Prefer files for long lists."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<host: string, path: string, verdict: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rules))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add each page's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The longest matching rule applies. Ties prefer ``block``, then the rule that sorts last. If no
    rule matches, ``rule`` is null and the verdict is ``default``. A URL that is null or has no
    ``://`` gets an empty host and path. All rows are returned, including duplicates.

    A rule without a host matches all hosts, and a rule without a path matches all paths. Rules
    with a verdict other than ``allow`` or ``block`` are ignored.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(
            f"the default verdict must be {ALLOW} or {BLOCK}, not {default!r}"
        )
    parsed = packed(pages, host=url_host("url"), path=url_path("url"))
    parsed = parsed.withColumn("address", concat("host", "path"))
    addresses = materialize(parsed.groupBy("address").agg(count("*").alias("urls")))

    rule_index = broadcast_if_small(build_rule_index(rules, addresses))
    candidates = _explode_tokens(addresses).join(rule_index, "token")
    matches = candidates.filter(regexp_like("address", "pattern"))
    best_match = F.max(struct(length("rule"), "verdict", "rule")).alias("best")
    verdicts = (
        matches.groupBy("address")
        .agg(best_match)
        .select("address", "best.rule", "best.verdict")
    )

    classified = parsed.join(broadcast_if_small(verdicts), "address", "left")
    return unpack_rows(
        classified.fillna({"verdict": default}), "host", "path", "rule", "verdict"
    )


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return the pages that ``classify_urls`` allows, with their columns unchanged."""
    classified = classify_urls(packed(pages, url=col("url")), rules, default)
    return classified.filter(col("verdict") == ALLOW).select("row.*")


def build_rule_index(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return each ``rule`` with its ``verdict``, regex ``pattern`` and ``token`` join key.

    ``addresses`` holds the number of ``urls`` for each ``address`` (host followed by path).
    """
    host = coalesce(nullif(_ascii_lower(col("host")), lit("")), lit("*"))
    path = _null_to_empty(col("path"))
    pattern = format_string(
        r"(?s)^(?:[^/]*\.)?%s(?=/|\z)%s",
        _wildcard_to_regex(host, "[^/]*"),
        _wildcard_to_regex(path, ".*"),
    )
    literals = regexp_extract_all(
        format_string("%s/%s*", host, path), lit(_WHOLE_TOKEN_PATTERN), 0
    )
    rule_tokens = rules.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        concat(host, path).alias("rule"),
        "verdict",
        pattern.alias("pattern"),
        explode(array_append(literals, _MATCH_ALL_TOKEN)).alias("token"),
    )

    distinct_tokens = broadcast_if_small(rule_tokens.select("token").distinct())
    matched_tokens = _explode_tokens(addresses).join(
        distinct_tokens, "token", "left_semi"
    )
    frequencies = matched_tokens.groupBy("token").agg(F.sum("urls").alias("urls"))
    rarest = F.min(struct(coalesce("urls", lit(0)), -length("token"), "token"))["token"]
    with_frequencies = rule_tokens.join(
        broadcast_if_small(frequencies), "token", "left"
    )
    return with_frequencies.groupBy("rule", "verdict", "pattern").agg(
        rarest.alias("token")
    )


def _explode_tokens(addresses: DataFrame) -> DataFrame:
    tokens = array_distinct(regexp_extract_all("address", lit(_TOKEN_PATTERN), 0))
    return addresses.withColumn(
        "token", explode(array_append(tokens, _MATCH_ALL_TOKEN))
    )


def _wildcard_to_regex(text: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(text, r"[\p{Punct}&&[^*]]", r"\\$0")
    return regexp_replace(escaped, r"\*+", wildcard_regex)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _null_to_empty(text: Column) -> Column:
    return coalesce(text, lit(""))
