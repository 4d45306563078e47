"""Evaluate URL allow and block rules with an inverted token index, using only Spark SQL.

Each rule is indexed by whichever of its literal tokens occurs in the fewest URLs. A URL's tokens are
looked up in the index and only those candidate rules are evaluated as regular expressions, so cost
scales with the number of candidates rather than the size of the rule list.

A small index is inlined into the query plan as a literal, which avoids shuffling pages. A large
index is joined with the distinct addresses, and the verdicts are then joined back to the pages.
"""

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    flatten,
    from_json,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    struct,
    transform,
    try_element_at,
    when,
)

from formbook.llm.frames import ColumnPassthrough, lower_ascii, select_and_cast
from formbook.operators.skew import prepare_lookup_table
from formbook.session import materialize

ALLOW, BLOCK = "allow", "block"

# Spark scans a map literal linearly, so inlining only outperforms a join for small maps.
MAX_INLINE_RULES = 256

_HOST_PATTERN = r"://([^/?#]*)"
_PATH_PATTERN = r"://[^/?#]*([^?#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# A rule token is guaranteed to be a complete URL token unless it is adjacent to a wildcard.
_COMPLETE_TOKEN_PATTERN = f"(?<![A-Za-z0-9*]){_TOKEN_PATTERN}(?![A-Za-z0-9*])"
# Looked up for every URL. Rules without a complete token are indexed under this key.
_CATCH_ALL_TOKEN = ""
_RULE_ENTRY_TYPE = "struct<rule string, action string, pattern string>"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_inline_rules: int = MAX_INLINE_RULES,
) -> DataFrame:
    """Add each `url`'s `host`, `path`, highest-precedence matching `rule` and `verdict`.

    `rules` has `action` (allow or block), `host` and `path`. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. `*` matches any characters within the host
    or path, and an empty or null host or path matches everything. Hosts are ASCII case-insensitive;
    paths are case-sensitive. The longest rule (host plus path) takes precedence; ties prefer block,
    then the lexicographically last rule. Rules with other actions are ignored. If no rule matches,
    the verdict is `default`.

    A URL that is null or lacks `://` has an empty host and path. Every row is returned, including
    duplicates. Columns with the output names are overwritten; others pass through. With up to
    `max_inline_rules` rules, pages are not shuffled; the limit affects only the query plan.
    """
    passthrough = ColumnPassthrough(pages, url="string")
    url = coalesce("url", lit(""))
    parsed = passthrough.rows.withColumns(
        {
            "host": lower_ascii(regexp_extract(url, _HOST_PATTERN, 1)),
            "path": regexp_extract(url, _PATH_PATTERN, 1),
        }
    ).withColumn("address", concat("host", "path"))
    index = build_rule_index(
        rules, parsed.select(explode(_tokenize_address()).alias("token"))
    )
    index_rows = index.take(max_inline_rules + 1)
    if len(index_rows) <= max_inline_rules:
        matched = parsed.withColumn("winner", _match_rules_inline(index_rows))
    else:
        matched = parsed.join(
            _match_rules_by_join(parsed.select("address"), index), "address", "left"
        )
    result = matched.withColumns(
        {"rule": col("winner.rule"), "verdict": coalesce("winner.action", lit(default))}
    )
    return passthrough.restore(result, "host", "path", "rule", "verdict")


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each `rule`, `action` and `pattern`, keyed by its rarest `token` in `url_tokens`."""
    host = lower_ascii(coalesce("host", lit("")))
    path = coalesce("path", lit(""))
    host_pattern = when(host == "", "[^/]*").otherwise(
        concat(lit(r"(?:[^/]*\.)?"), _wildcard_to_regex(host, "[^/]*"))
    )
    complete_tokens = regexp_extract_all(
        concat(host, lit("/"), path, lit("*")), lit(_COMPLETE_TOKEN_PATTERN), 0
    )
    rule_tokens = materialize(
        select_and_cast(rules, action="string", host="string", path="string")
        .filter(col("action").isin(ALLOW, BLOCK))
        .select(
            concat(host, path).alias("rule"),
            "action",
            concat(
                lit("(?s)^"),
                host_pattern,
                lit("(?![^/])"),
                _wildcard_to_regex(path, ".*"),
            ).alias("pattern"),
            explode_outer(complete_tokens).alias("token"),
        )
        .fillna({"token": _CATCH_ALL_TOKEN})
    )
    matched_tokens = url_tokens.join(
        prepare_lookup_table(rule_tokens.select("token").distinct()),
        "token",
        "left_semi",
    )
    frequency_order = struct(coalesce("count", lit(0)), -length("token"), "token")
    return prepare_lookup_table(
        rule_tokens.join(matched_tokens.groupBy("token").count(), "token", "left")
        .groupBy("rule", "action", "pattern")
        .agg(min_by("token", frequency_order).alias("token"))
    )


def _match_rules_inline(index_rows: list[Row]) -> Column:
    """Return the highest-precedence rule matching each row's `address`, or null if none matches."""
    rules_by_token = defaultdict(list)
    for entry in index_rows:
        rules_by_token[entry.token].append(entry.asDict())
    rule_map = from_json(
        lit(json.dumps(rules_by_token)), f"map<string, array<{_RULE_ENTRY_TYPE}>>"
    )
    candidate_lists = transform(
        _tokenize_address(), lambda token: try_element_at(rule_map, token)
    )
    candidates = flatten(array_compact(candidate_lists))
    return array_max(transform(F.filter(candidates, _matches_rule), _rule_precedence))


def _match_rules_by_join(addresses: DataFrame, index: DataFrame) -> DataFrame:
    """Return the highest-precedence rule as `winner` for each distinct `address` with a match."""
    tokens = addresses.distinct().withColumn("token", explode(_tokenize_address()))
    entry = struct("rule", "action", "pattern")
    matches = tokens.join(index, "token").filter(_matches_rule(entry))
    return materialize(
        matches.groupBy("address").agg(F.max(_rule_precedence(entry)).alias("winner"))
    )


def _tokenize_address() -> Column:
    tokens = array_distinct(regexp_extract_all("address", lit(_TOKEN_PATTERN), 0))
    return array_append(tokens, _CATCH_ALL_TOKEN)


def _matches_rule(entry: Column) -> Column:
    return regexp_instr("address", entry["pattern"]) > 0


def _rule_precedence(entry: Column) -> Column:
    tiebreakers = (entry[name].alias(name) for name in ("action", "rule"))
    return struct(length(entry["rule"]).alias("length"), *tiebreakers)


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return regexp_replace(escaped, r"\*+", wildcard_regex)
