"""Allow or block URLs using pattern rules indexed by their rarest literal token.

Each URL is split into tokens (runs of ASCII letters and digits), which are equi-joined to the index
to find candidate rules. Only the candidates' regular expressions are evaluated, so the cost per URL
is nearly independent of the number of rules.

A pattern is matched against a URL's host, path and query:

    example.org        that host and its subdomains
    example.org/en/1   the same, if the path starts with /en/1
    *                  any sequence of characters; a leading * removes the host anchor
    ^                  a token boundary, so *^bets^ matches free-bets.com but not alphabets.com

Hosts are matched case-insensitively (ASCII only); everything else is case-sensitive.
"""

import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm.tiles import salted_join
from closebell.operators.skew import Groups
from closebell.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Broadcast threshold for the rule index. A larger index is joined with skewed tokens salted.
MAX_BROADCAST_BYTES = 64 << 20

# Added to every URL, so rules without a complete literal token are checked against all URLs.
_WILDCARD_TOKEN = ""
_TOKEN_BOUNDARY_PATTERN = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
_BYTES_PER_INDEX_ROW = 96


class Rule(NamedTuple):
    action: str
    pattern: str
    priority: int = 0


# URLs that rarely lead to prose: gambling, adult, spam and ad sites, and technical endpoints.
LOW_VALUE_RULES = tuple(
    Rule(BLOCK, pattern)
    for pattern in (
        "*^bets^",
        "*^casino^",
        "*^porn^",
        "*^xxx^",
        "*^spam^",
        "*^ads^",
        "*^adserver^",
        "*/wp-login.php",
        "*/cgi-bin/",
        "*?*^sessionid=",
    )
)


def create_rules_df(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    return spark.createDataFrame(
        list(rules), "action string, pattern string, priority int"
    )


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = ALLOW,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the ``host``, ``path`` and ``verdict`` for each distinct (``page_id``, ``url``).

    ``rules_df`` has ``action``, ``pattern`` and ``priority`` columns. Among matching rules, the
    highest priority wins, with ties broken by longest pattern, then in favour of ``block``. The
    winning ``pattern`` and ``priority`` are returned. If no rule matches, both are null and the
    verdict is ``default``. A URL that is null or lacks ``://`` has an empty host and path. Rules
    without a pattern or a known action are ignored, as are other columns.
    """
    urls_df = pages_df.select(
        "page_id", "url", _url_match_target(F.col("url")).alias("subject")
    )
    tokens = F.regexp_extract_all(_ascii_lower(F.col("subject")), F.lit("[a-z0-9]+"), 0)
    tokens_df = urls_df.withColumn(
        "token", F.explode(F.array_union(tokens, F.array(F.lit(_WILDCARD_TOKEN))))
    )
    index_df = materialize(index_rules(rules_df, tokens_df))
    row_bytes = (
        F.octet_length(F.concat("token", "regex", "rule.pattern"))
        + _BYTES_PER_INDEX_ROW
    )
    if (index_df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_broadcast_bytes:
        candidates_df = tokens_df.join(F.broadcast(index_df), "token", "left")
    else:
        token_groups = Groups.measure(tokens_df, ["token"])
        candidates_df = token_groups.join(
            tokens_df, index_df, ["page_id", "url"], "left"
        )
    matched_rule = F.when(F.regexp_like("subject", "regex"), F.col("rule"))
    best_match_df = (
        candidates_df.filter(
            F.col("regex").isNotNull() | (F.col("token") == _WILDCARD_TOKEN)
        )
        .groupBy("page_id", "url")
        .agg(F.max(matched_rule).alias("rule"))
    )
    return best_match_df.select(
        "page_id",
        "url",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        "rule.pattern",
        "rule.priority",
        F.coalesce("rule.action", F.lit(default)).alias("verdict"),
    )


def drop_blocked(
    pages_df: DataFrame, rules_df: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Drop the pages blocked by ``classify_urls``, preserving all columns and duplicate rows.

    Null ids and URLs are classified like any other value. The blocked URLs are materialized first,
    so Spark knows their size and can broadcast a small set to avoid shuffling the pages.
    """
    verdicts_df = classify_urls(pages_df, rules_df, default).filter(
        F.col("verdict") == BLOCK
    )
    blocked_df = materialize(verdicts_df.select("page_id", "url"))
    join_condition = [
        pages_df[key].eqNullSafe(blocked_df[key]) for key in blocked_df.columns
    ]
    return pages_df.join(blocked_df, join_condition, "left_anti")


def index_rules(rules_df: DataFrame, tokens_df: DataFrame) -> DataFrame:
    """Index each ``rule`` and its ``regex`` by the rule's least frequent ``token`` in the URLs.

    Only tokens delimited on both sides are eligible, because ``/en/1`` also matches ``/en/17``.
    """
    raw_pattern = F.col("pattern")
    host = F.regexp_extract(raw_pattern, r"\A[^/?*]*", 0)
    pattern = F.concat(_ascii_lower(host), F.substr(raw_pattern, F.length(host) + 1))
    host_only = host == raw_pattern
    normalised = _ascii_lower(
        F.when(host_only, pattern).otherwise(F.concat(pattern, F.lit("*")))
    )
    complete_tokens = F.regexp_extract_all(
        normalised, F.lit("(?<![a-z0-9*])[a-z0-9]++(?![*])"), 0
    )
    priority = F.coalesce("priority", F.lit(0)).alias("priority")
    entries_df = rules_df.filter(
        F.col("action").isin(ALLOW, BLOCK) & (raw_pattern != "")
    ).select(
        F.struct(
            priority, F.length(raw_pattern).alias("length"), "action", "pattern"
        ).alias("rule"),
        _as_regex(pattern, host_only).alias("regex"),
        F.explode_outer(complete_tokens).alias("token"),
    )
    entries_df = entries_df.fillna(_WILDCARD_TOKEN, "token")
    counts_df = (
        tokens_df.groupBy("token")
        .count()
        .join(entries_df.select("token").distinct(), "token")
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    joined_df = salted_join(entries_df, counts_df, ["token"], "regex", "left")
    return joined_df.groupBy("rule", "regex").agg(
        F.min_by("token", sort_key).alias("token")
    )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(_extract_url_part(url, "://([^/?#]*)"))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, "://[^/?#]*([^?#]*)")


def _url_match_target(url: Column) -> Column:
    return F.concat(url_host(url), _extract_url_part(url, "://[^/?#]*([^#]*)"))


def _extract_url_part(url: Column, regex: str) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), regex, 1)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _as_regex(pattern: Column, host_only: Column) -> Column:
    escaped = F.regexp_replace(
        F.btrim(pattern, F.lit("*")), r"[\p{Punct}&&[^*^]]", r"\\$0"
    )
    body = F.regexp_replace(
        F.replace(escaped, F.lit("^"), F.lit(_TOKEN_BOUNDARY_PATTERN)), r"\*+", ".*?"
    )
    prefix = F.when(pattern.startswith("*"), "(?s)").otherwise(r"(?s)\A(?:[^/?]*\.)?")
    return F.concat(prefix, body, F.when(host_only, "(?![^/?])").otherwise(""))
