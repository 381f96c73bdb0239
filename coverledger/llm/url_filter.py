"""Allow or block web pages by host and path, without joining pages to rules."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    from_json,
    greatest,
    isnotnull,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    to_json,
    transform,
    when,
    xxhash64,
)

from coverledger.errors import InputError
from coverledger.llm.bloom_cascade import BloomCascade
from coverledger.llm.expressions import lower_ascii, record
from coverledger.llm.rows import pack_rows, unpack_rows
from coverledger.storage import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_pass: int = 1_000_000,
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and
    all subdomains if its path, which must be empty or start with a slash, is a prefix of the page's
    path. The longest rule takes precedence, with ties broken by longer host and then block over
    allow. If no rule matches, ``rule`` is null and the verdict is ``default``.

    Each URL is expanded into candidate rules that could match it. The candidates from all pages
    form the universe of a Bloom filter cascade, which gives an exact membership test for them. The
    cascade is embedded in the query plan, so pages are never shuffled. It takes a few megabytes for
    ``rules_per_pass`` rules, and larger rule sets are applied in several passes with the same
    result.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. A URL that is null or has no ``://`` gets an empty host and path and the default
    verdict. Rows are classified independently, with no length limit, and other columns pass
    through. Duplicate rules are allowed. Rules without a host or verdict are ignored, and a null
    path is treated as empty.
    """
    if default not in (ALLOW, BLOCK):
        raise InputError(f"The default verdict must be {ALLOW} or {BLOCK}")
    rules = _normalize_rules(rules)
    url = coalesce(col("url"), lit(""))
    classified = pack_rows(
        pages,
        host=lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1)),
        path=regexp_extract(url, _HOST_AND_PATH, 2),
        best=when(lit(False), _ranked_rule(url, url, url)),
    )

    num_passes = math.ceil(rules.count() / rules_per_pass)
    page_count = pages.count()
    for pass_index in range(num_passes):
        rule_batch = rules.filter(
            pmod(xxhash64("host", "path"), num_passes) == pass_index
        )
        classified = _apply_rules(
            materialize(classified) if pass_index else classified,
            rule_batch,
            page_count,
        )
    verdict = coalesce("best.verdict", lit(default))
    return unpack_rows(
        classified, host="host", path="path", rule="best.rule", verdict=verdict
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    path = coalesce("path", lit(""))
    normalized = rules.filter((col("host") != "") & isnotnull("verdict")).select(
        lower_ascii(col("host")).alias("host"), path.alias("path"), "verdict"
    )
    is_valid = (
        col("verdict").isin(ALLOW, BLOCK)
        & ~col("host").contains("/")
        & left("path", lit(1)).isin("", "/")
    )
    if invalid_rule := normalized.filter(~is_valid).first():
        raise InputError(f"Not a usable rule: {invalid_rule.asDict()}")
    return normalized


def _apply_rules(pages: DataFrame, rules: DataFrame, page_count: int) -> DataFrame:
    """Update each page's ``best`` rule if ``rules`` contains a match with higher precedence."""
    # Collect only the distinct rule shapes: host label count, path length and verdict.
    shape = record(
        labels=size(split("host", r"\.")), length=length("path"), verdict=col("verdict")
    )
    shapes = rules.agg(collect_set(shape).alias("shapes"))
    shape_count, shapes_json = shapes.select(size("shapes"), to_json("shapes")).first()
    candidates = transform(
        from_json(lit(shapes_json), shapes.schema["shapes"].dataType),
        lambda shape: _ranked_rule(
            call_function("substring_index", col("host"), lit("."), -shape["labels"]),
            left("path", shape["length"]),
            shape["verdict"],
        ),
    )

    configured_rule = _ranked_rule(col("host"), col("path"), col("verdict"))
    cascade = BloomCascade.of(
        rules.select(_rule_key(configured_rule).alias("key")),
        pages.select(explode(transform(candidates, _rule_key)).alias("key")),
        page_count * shape_count,
    )
    matching_rules = F.filter(
        candidates, lambda rule: cascade.contains(_rule_key(rule))
    )
    return pages.withColumn("best", greatest("best", array_max(matching_rules)))


def _ranked_rule(host: Column, path: Column, verdict: Column) -> Column:
    """Build a rule struct whose field order makes it sort by precedence."""
    rule = concat(host, path)
    return record(
        length=length(rule), host_length=length(host), verdict=verdict, rule=rule
    )


def _rule_key(rule: Column) -> Column:
    return concat_ws(" ", rule["verdict"], rule["rule"])
