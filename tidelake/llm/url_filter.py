"""URL filtering with allow and block patterns. No Python runs on the executors.

A list may have millions of rules, too many to test against every URL. Each rule is indexed by
whichever of its literal tokens occurs in the fewest URLs. Joining on a URL's tokens gives its
candidate rules, and only their regular expressions are evaluated.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.functions.rows import quoted
from tidelake.operators.joins import join_lookup
from tidelake.scratch import SizedFrame, Scratch

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_TOKEN = r"[A-Za-z0-9]+"
# A token next to a wildcard or at a pattern's unanchored end may match only part of a URL token.
_WHOLE_TOKEN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"
# Added to every URL's tokens. Rules with no whole token use it as their index key.
_WILDCARD_TOKEN = ""


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Add the `host` and `path` of each `url`, the applied `rule` (or null) and a `verdict`.

    The host runs from the first `://` to a `/`, `?` or `#`, with ASCII letters lowercased. The path
    runs from there to a `?` or `#`. Both are empty if the URL is null or has no `://`.

    Each of the `rules` has a `verdict` and a `pattern`, which is a host followed by a path prefix.
    It matches that host and its subdomains, or any host if none is given. `*` matches any sequence
    of characters, and a trailing `$` anchors the end of the path. The longest pattern takes
    precedence, with ties going to block rules and then to the last pattern alphabetically. If no
    rule matches, the verdict is `default`. Rules with a null pattern or verdict are ignored.
    """
    host = _lower_ascii(F.regexp_extract(F.ifnull("url", F.lit("")), _HOST_AND_PATH, 1))
    path = F.regexp_extract(F.ifnull("url", F.lit("")), _HOST_AND_PATH, 2)
    with Scratch(pages.sparkSession, "url-filter") as scratch:
        addresses = scratch.save(
            pages.select(F.concat(host, path).alias("address")).distinct()
        )
        tokens = F.array_append(_extract_tokens("address", _TOKEN), _WILDCARD_TOKEN)
        url_tokens = addresses.rows.select("address", F.explode(tokens).alias("token"))
        precedence = F.struct(
            F.length("pattern"), F.col("verdict") == BLOCK, "pattern", "verdict"
        )
        verdicts = scratch.keep(
            join_lookup(url_tokens, _index(rules, url_tokens, scratch), ["token"])
            .filter(F.regexp_like("address", "expression"))
            .groupBy("address")
            .agg(F.max(precedence).alias("winner"))
            .select("address", "winner.pattern", "winner.verdict")
        )

    other_cols = map(quoted, pages.drop("host", "path", "rule", "verdict").columns)
    parsed = pages.select(
        F.struct(*other_cols).alias("page"), host.alias("host"), path.alias("path")
    )
    with_address = parsed.withColumn("address", F.concat("host", "path"))
    return join_lookup(with_address, verdicts, ["address"], "left").select(
        "page.*",
        "host",
        "path",
        F.col("pattern").alias("rule"),
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_tokens(text: Column | str, token_regex: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(token_regex), 0))


def _index(rules: DataFrame, url_tokens: DataFrame, scratch: Scratch) -> SizedFrame:
    """Index each distinct rule and its regex (`expression`) by its least frequent `token`."""
    host = _lower_ascii(F.substring_index("pattern", "/", 1))
    path = F.substring("pattern", F.length(host) + 1, F.length("pattern"))
    tokens = _extract_tokens(F.concat(host, F.lit("/"), path), _WHOLE_TOKEN)
    rule_tokens = scratch.save(
        rules.select("pattern", "verdict")
        .dropna()
        .distinct()
        .withColumn("expression", _build_rule_regex(host, path))
        .withColumn("token", F.explode_outer(tokens))
        .fillna({"token": _WILDCARD_TOKEN})
    )
    distinct_tokens = rule_tokens.reduced_to(
        rule_tokens.rows.select("token").distinct()
    )
    counts = (
        join_lookup(url_tokens, distinct_tokens, ["token"], "semi")
        .groupBy("token")
        .count()
    )
    sort_key = F.struct(F.zeroifnull("count"), -F.length("token"), "token")
    return scratch.save(
        join_lookup(rule_tokens.rows, rule_tokens.reduced_to(counts), ["token"], "left")
        .groupBy("pattern", "verdict", "expression")
        .agg(F.min(sort_key)["token"].alias("token"))
    )


def _build_rule_regex(host: Column, path: Column) -> Column:
    """Build a rule's regex, to be matched against a URL's concatenated host and path."""

    def glob_to_regex(pattern: Column, wildcard_regex: str) -> Column:
        escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
        return F.regexp_replace(escaped, r"\*+", wildcard_regex)

    host_regex = glob_to_regex(F.when(host == "", "*").otherwise(host), "[^/]*")
    path_regex = F.regexp_replace(glob_to_regex(path, ".*"), r"\\\$\z", r"\\z")
    return F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"), host_regex, F.lit(r"(?=/|\z)"), path_regex
    )
