"""Allow or block pages using host and path rules, without joining the pages to the rules.

A URL has one lookup *key* per rule shape: a suffix of its host labels plus a prefix of its path. The keys of all URLs
in the corpus form a closed universe. Over that universe, a Bloom filter cascade determines exactly which keys are
rules, and a second cascade, built over the rules, determines which of those block. Both are literals in a column
expression, so filtering is a single scan with built-in functions and no shuffle, and is unaffected by host skew.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matside.llm.bloom import build_cascade, estimate_cascade_bytes
from matside.llm.corpus import workspace
from matside.operators.skew import salted_join
from matside.sources.scratch import materialize
from matside.sources.tables import single_row_df

ALLOW, BLOCK = "allow", "block"

# Limits the rule shapes collected to the driver. A shape is a distinct (host label count, path length) pair.
MAX_SHAPES = 2**18

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of ``(verdict, host, path)`` tuples."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return single_row_df(spark).select(
        F.inline(
            rule_array.cast(
                "array<struct<verdict: string, host: string, path: string>>"
            )
        )
    )


def _validate_rules(rules: DataFrame) -> DataFrame:
    """Return one row per rule ``key`` with its shape and a ``blocks`` flag. A malformed rule fails the job."""
    host = F.translate("host", _UPPER, _LOWER)
    path = F.coalesce("path", F.lit(""))
    label_count = F.size(F.split(host, r"\."))
    is_valid = (
        F.col("verdict").isin(ALLOW, BLOCK)
        & host.rlike("^[^/?#]+$")
        & path.rlike("^(/[^?#]*)?$")
    )
    validation_error = F.raise_error(
        F.concat_ws(" ", F.lit("malformed URL rule:"), "verdict", "host", "path")
    )
    key = F.when(is_valid, F.concat(host, path)).otherwise(validation_error)
    by_key = rules.groupBy(
        key.alias("key"),
        label_count.alias("labels"),
        F.length(path).alias("path_length"),
    )
    return by_key.agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocks"))


def _keys(rules: DataFrame) -> Column:
    """Return the candidate rule keys for each row's ``host`` and ``path``."""
    shapes = rules.select("labels", "path_length").distinct().take(MAX_SHAPES + 1)
    if len(shapes) > MAX_SHAPES:
        raise ValueError(f"the rules have more than {MAX_SHAPES} shapes")
    shapes_sql = ", ".join(
        f"({label_count}, {path_length})" for label_count, path_length in shapes
    )
    return F.expr(
        f"""array_distinct(transform(
            filter(cast(array({shapes_sql}) AS array<struct<labels: int, n: int>>), shape -> shape.n <= length(path)),
            shape -> concat(substring_index(host, '.', -shape.labels), left(path, shape.n))))"""
    )


def _rule_priority(key: Column, is_blocking: Column) -> Column:
    return F.struct(
        F.length(key).alias("length"), is_blocking.alias("blocks"), key.alias("key")
    )


def _match_rules_by_join(urls: DataFrame, keys: Column, rules: DataFrame) -> DataFrame:
    """Match URLs to rules with joins, for rule sets whose cascades would be too large to send with every task."""
    url_columns = ["host", "path"]
    candidates = materialize(
        urls.select(*url_columns).distinct().withColumn("key", F.explode(keys)),
        "url-keys",
    )
    matches = salted_join(candidates, rules, ["key"], spread_by=url_columns)
    best_matches = matches.groupBy(*url_columns).agg(
        F.max(_rule_priority(F.col("key"), F.col("blocks"))).alias("best")
    )
    return salted_join(urls, best_matches, url_columns, "left", spread_by=["page_id"])


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_cascade_bytes: int = 8 * 2**20,
    by_join: bool = False,
) -> DataFrame:
    """Evaluate each page's ``url`` against ``rules``, which has the columns ``verdict``, ``host`` and ``path``.

    The host runs from after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased, and the path runs from
    there up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path; an empty or null rule path matches every path. The longest
    rule takes precedence, and block rules win ties. If no rule matches, the verdict is ``default``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every input row, including duplicates. The
    cascades are exact only for these pages, which must not change before the result is read. Other columns are ignored
    and URLs may have any length. Empty input returns no rows, and with no rules every verdict is the default.

    The cascades are sent with every task, so a rule set that needs more than ``max_cascade_bytes`` (about two million
    rules by default) raises ``ValueError``. Increase the limit or set ``by_join``, which shuffles the URLs and gives
    the same result.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW} or {BLOCK}")
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    urls = pages.select(
        "page_id", F.translate(host, _UPPER, _LOWER).alias("host"), path.alias("path")
    )

    with workspace(pages.sparkSession) as persist_result:
        rules = materialize(_validate_rules(rules), "rules")
        rule_count, block_count = rules.select(
            F.count("*"), F.count_if("blocks")
        ).first()
        keys = _keys(rules)
        if by_join:
            evaluated_df = persist_result(
                _match_rules_by_join(urls, keys, rules), "judged-urls"
            )
        else:
            universe = urls.select(F.explode(keys).alias("key"))
            key_count = universe.count()
            cascade_bytes = estimate_cascade_bytes(
                rule_count, key_count
            ) + estimate_cascade_bytes(block_count, rule_count)
            if cascade_bytes > max_cascade_bytes:
                raise ValueError(
                    f"the cascades need {cascade_bytes} bytes; raise max_cascade_bytes or choose by_join"
                )
            rule_cascade = build_cascade(
                rules.select("key"), rule_count, universe, key_count
            )
            block_cascade = build_cascade(
                rules.filter("blocks").select("key"),
                block_count,
                rules.select("key"),
                rule_count,
            )
            matches = F.transform(
                F.filter(keys, rule_cascade.holds),
                lambda key: _rule_priority(key, block_cascade.holds(key)),
            )
            evaluated_df = urls.withColumn("best", F.array_max(matches))

    verdict = (
        F.when(F.col("best").isNull(), default)
        .when(F.col("best.blocks"), BLOCK)
        .otherwise(ALLOW)
    )
    return evaluated_df.select(
        "page_id",
        "host",
        "path",
        F.col("best.key").alias("rule"),
        verdict.alias("verdict"),
    )
