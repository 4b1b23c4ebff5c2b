"""Classify URLs by allowlist and blocklist rules, falling back to rules mined from labelled URLs.

FP-growth finds the itemsets of URL tokens associated with a verdict. As in classification by
association (Liu, Hsu and Ma, KDD 1998), the matching rule with the highest confidence is applied.
"""

from __future__ import annotations

import math
import string
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    bit_xor,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    startswith,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from vicinage.llm.columns import working_columns
from vicinage.llm.storage import scratch_folder, materialize
from vicinage.operators.joins import null_safe_join
from vicinage.sources.small import create_local_table

ALLOW, BLOCK = "allow", "block"
LISTED_RULES_SCHEMA = "host string, path string, verdict string"
MINED_RULES_SCHEMA = "tokens array<string>, verdict string, support bigint, confidence double, key string"
SUPPORTS_SCHEMA = "tokens array<string>, verdict string, support bigint"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
URL_WORD_PATTERN = r"\p{L}[\p{L}\p{N}]*"


def extract_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return translate(
        _extract_url_part(url, HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, HOST_AND_PATH_PATTERN, 2)


def url_tokens(url: Column | str) -> Column:
    """Return the distinct words of the host, path and query, each prefixed with its component."""

    def tokenize(component: Column, prefix: str) -> Column:
        words = regexp_extract_all(lower(component), lit(URL_WORD_PATTERN), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    query = _extract_url_part(url, rf"{HOST_AND_PATH_PATTERN}([^#]*)", 3)
    token_arrays = (
        tokenize(extract_host(url), "host"),
        tokenize(extract_path(url), "path"),
        tokenize(query, "query"),
    )
    return array_distinct(concat(*token_arrays))


def mine_url_rules(
    labelled_urls: DataFrame,
    *,
    min_support: float = 0.001,
    min_count: int = 5,
    min_confidence: float = 0.8,
    tree_depth: int = 10,
) -> DataFrame:
    """Mine rules from ``url, verdict`` rows and return ``tokens, verdict, support, confidence, key``.

    A rule must be supported by at least ``min_count`` URLs and a ``min_support`` fraction of all
    URLs, and must have higher confidence than each rule formed by dropping one of its tokens. Its
    ``key`` is its rarest token.

    Rules may have any number of tokens. FP-growth enumerates every frequent subset of a URL's
    tokens, including redundant ones, so URLs with more than ``tree_depth`` frequent tokens are
    excluded from the FP-trees and generate only the itemsets that can lead to a rule.
    ``tree_depth`` does not affect the result. Rows are deduplicated, verdicts other than allow or
    block are ignored, and empty input produces no rules.
    """
    examples = labelled_urls.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        "url", "verdict"
    )
    examples = materialize(
        examples.distinct().withColumn("tokens", url_tokens("url")), "examples"
    )
    n_examples = examples.count()
    support_threshold = max(min_count, min_support * n_examples)
    if n_examples < max(support_threshold, 1):
        return create_local_table(labelled_urls.sparkSession, [], MINED_RULES_SCHEMA)

    occurrences = examples.select("url", "verdict", explode("tokens").alias("token"))
    url_set_hash = bit_xor(xxhash64("url", "verdict")).alias("users")
    frequent_tokens = occurrences.groupBy("token").agg(
        count("*").alias("uses"), url_set_hash
    )
    frequent_tokens = materialize(
        frequent_tokens.filter(col("uses") >= support_threshold), "tokens"
    )
    items = sort_array(collect_list(struct("users", "token"))).alias("items")
    baskets = (
        occurrences.join(frequent_tokens, "token").groupBy("url", "verdict").agg(items)
    )
    baskets = materialize(baskets.drop("url"), "baskets")

    is_long = size("items") > tree_depth
    if baskets.filter(is_long).isEmpty():
        supports = _run_fp_growth(baskets, support_threshold)
    else:
        # An itemset either occurs in a long basket or gets all its support from short baskets.
        fp_itemsets = _run_fp_growth(baskets.filter(~is_long), support_threshold)
        candidates = _generate_candidate_itemsets(
            baskets.withColumn("is_long", is_long), support_threshold
        )
        supports = _count_supports(
            _with_rarest_token_key(
                candidates.union(fp_itemsets.select("tokens")), frequent_tokens
            ),
            baskets,
        )
    rules = materialize(
        _derive_rules(supports).filter(col("support") >= support_threshold), "rules"
    )
    rules = _drop_redundant_rules(rules.filter(col("confidence") >= min_confidence))
    return materialize(_with_rarest_token_key(rules, frequent_tokens), "rules")


def apply_listed_rules(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """Return ``url, rule, verdict`` for each distinct URL matching a ``host, path, verdict`` rule.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest
    rule takes precedence, with ties resolved to block. A rule without a path matches every path.
    """
    listed = listed.select(
        col("host").alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    max_labels = listed.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    n_labels = size(split(extract_host("url"), r"\."))
    urls = pages.select("url").distinct()
    urls = urls.withColumn(
        "n", explode(sequence(lit(1), least(n_labels, lit(max_labels))))
    )
    domain = call_function("substring_index", extract_host("url"), lit("."), -col("n"))
    matches = urls.withColumn("domain", domain).join(listed.dropna(), "domain")
    rule = concat("domain", "prefix")
    best_match = F.max(
        struct(length(rule), col("verdict") == BLOCK, rule.alias("rule"), "verdict")
    )
    matches = matches.filter(startswith(extract_path("url"), "prefix"))
    return (
        matches.groupBy("url")
        .agg(best_match.alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def apply_mined_rules(pages: DataFrame, mined: DataFrame) -> DataFrame:
    """Return ``url, tokens, confidence, verdict`` of the best mined rule per distinct matched URL.

    Rule keys form an inverted index, so a URL is tested only against rules keyed by one of its
    tokens. Confidence ties are broken by higher support, then fewer tokens, then an allow verdict.
    """
    matches = _look_up(
        pages.select("url").distinct().withColumn("own", url_tokens("url")), mined
    )
    ranking_keys = ("confidence", "support", -size("tokens"), col("verdict") == ALLOW)
    best_matches = matches.groupBy("url").agg(
        F.max(struct(*ranking_keys, "tokens", "verdict")).alias("best")
    )
    return best_matches.select("url", "best.tokens", "best.confidence", "best.verdict")


@working_columns("_decision", "value_hash", "joined_value")
def classify_urls(pages: DataFrame, listed: DataFrame, mined: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``verdict`` and the applied ``rule`` or fallback ``mined_rule``.

    Unmatched URLs are allowed. A URL that is null or has no ``://`` has an empty host and path, and
    no tokens. All rows are preserved, and duplicates get the same result.
    Long URLs are not truncated, empty input gives empty output, and added columns overwrite
    existing columns of the same name.
    """
    listed_matches = apply_listed_rules(pages, listed)
    mined_matches = apply_mined_rules(pages, mined)
    all_matches = listed_matches.unionByName(mined_matches, allowMissingColumns=True)
    decision = F.max(struct("rule", "tokens", "confidence", "verdict")).alias(
        "_decision"
    )
    classified = null_safe_join(
        pages, all_matches.groupBy("url").agg(decision), ["url"], "left"
    )
    output_columns = {
        "host": extract_host("url"),
        "path": extract_path("url"),
        "rule": col("_decision.rule"),
        "verdict": coalesce("_decision.verdict", lit(ALLOW)),
        "mined_rule": array_join("_decision.tokens", " "),
        "confidence": col("_decision.confidence"),
    }
    return classified.withColumns(output_columns).drop("_decision")


def _extract_url_part(url: Column | str, pattern: str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), pattern, group)


def _run_fp_growth(baskets: DataFrame, support_threshold: float) -> DataFrame:
    """Run FP-growth and return ``tokens, verdict, support``. A null verdict counts both verdicts."""
    if (n_baskets := baskets.count()) < max(support_threshold, 1):
        return create_local_table(baskets.sparkSession, [], SUPPORTS_SCHEMA)
    baskets = baskets.select(array_append("items.token", col("verdict")).alias("items"))
    itemsets = (
        FPGrowth(minSupport=max(math.ceil(support_threshold) - 0.5, 0) / n_baskets)
        .fit(baskets)
        .freqItemsets
    )
    verdicts = lit([ALLOW, BLOCK])
    return itemsets.select(
        sort_array(array_except("items", verdicts)).alias("tokens"),
        get(array_intersect("items", verdicts), 0).alias("verdict"),
        col("freq").alias("support"),
    ).filter(size("tokens") > 0)


def _generate_candidate_itemsets(
    baskets: DataFrame, support_threshold: float
) -> DataFrame:
    """Return the ``tokens`` itemsets in long baskets that may form a rule, and all their subsets.

    Itemsets are extended level-wise, one token at a time, until no candidates remain. Support is
    counted over all baskets. An itemset whose URLs all have the same verdict cannot gain
    confidence, so it is not extended.

    Tokens with the same ``users`` hash occur in the same URLs, so either makes the other redundant
    in a rule. They are never combined, which keeps long shared paths and queries cheap to process.
    """
    basket_columns = ["basket", "verdict", "is_long", "count"]
    distinct_baskets = baskets.groupBy("items", "verdict", "is_long").count()
    distinct_baskets = distinct_baskets.withColumn(
        "basket", monotonically_increasing_id()
    )
    prefix = F.slice("items", 1, size("items") - 1).alias("stem")
    last_items = collect_list(element_at("items", -1)).alias("ends")
    extensions = F.filter("ends", lambda item: item.users > col("end.users"))
    with scratch_folder(baskets.sparkSession) as scratch_dir:
        occurrences = materialize(distinct_baskets, "baskets", scratch_dir).withColumn(
            "end", explode("items")
        )
        occurrences = occurrences.select(*basket_columns, array("end").alias("items"))
        levels = [
            materialize(
                _frequent_in_long_baskets(occurrences, support_threshold),
                "combinations",
            )
        ]
        while not (
            impure_itemsets := levels[-1].filter(least(ALLOW, BLOCK) > 0)
        ).isEmpty():
            prefix_groups = (
                occurrences.join(impure_itemsets, "items", "left_semi")
                .groupBy(*basket_columns, prefix)
                .agg(last_items)
            )
            occurrences = materialize(prefix_groups, "stems", scratch_dir).withColumn(
                "end", explode("ends")
            )
            occurrences = occurrences.withColumn("next", explode(extensions))
            occurrences = occurrences.select(
                *basket_columns, concat("stem", array("end", "next")).alias("items")
            )
            level = _prune_unproductive_itemsets(
                _frequent_in_long_baskets(occurrences, support_threshold),
                impure_itemsets,
                support_threshold,
            )
            levels.append(materialize(level, "combinations"))
    return reduce(DataFrame.union, levels).select(
        sort_array("items.token").alias("tokens")
    )


def _frequent_in_long_baskets(
    occurrences: DataFrame, support_threshold: float
) -> DataFrame:
    """Count URLs per verdict for itemsets that occur in a long basket.

    Only itemsets that reach ``support_threshold`` for at least one verdict are returned.
    """
    verdict_counts = [
        F.sum(when(col("verdict") == verdict, col("count")).otherwise(0)).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    ]
    totals = occurrences.groupBy("items").agg(
        *verdict_counts, bool_or("is_long").alias("is_long")
    )
    return totals.filter(
        col("is_long") & (greatest(ALLOW, BLOCK) >= support_threshold)
    ).drop("is_long")


def _prune_unproductive_itemsets(
    itemsets: DataFrame, parent_itemsets: DataFrame, support_threshold: float
) -> DataFrame:
    """Keep itemsets in which every token excludes at least one URL with the opposite verdict.

    A token that excludes none cannot improve the confidence of the itemset or any superset.
    Every subset formed by dropping one token must be in ``parent_itemsets``.
    """
    subsets = transform("items", lambda item: array_except("items", array(item)))
    parent_counts = parent_itemsets.toDF("subset", "allowed", "blocked")
    pairs = itemsets.withColumn("subset", explode(subsets)).join(
        parent_counts, "subset"
    )
    can_improve_allow = (col(ALLOW) >= support_threshold) & (
        col(BLOCK) < F.min("blocked")
    )
    can_improve_block = (col(BLOCK) >= support_threshold) & (
        col(ALLOW) < F.min("allowed")
    )
    is_productive = (
        (count("*") == size("items")) & (can_improve_allow | can_improve_block)
    ).alias("useful")
    return (
        pairs.groupBy(itemsets.columns)
        .agg(is_productive)
        .filter("useful")
        .drop("useful")
    )


def _count_supports(itemsets: DataFrame, baskets: DataFrame) -> DataFrame:
    """Count support for the given itemsets, in the same format as ``_run_fp_growth``.

    Duplicate baskets are looked up only once.
    """
    distinct_baskets = baskets.groupBy(
        col("items.token").alias("own"), "verdict"
    ).count()
    verdict_rollup = explode(array("verdict", lit(None)))
    matches = _look_up(distinct_baskets, itemsets).withColumn("verdict", verdict_rollup)
    return matches.groupBy("tokens", "verdict").agg(F.sum("count").alias("support"))


def _with_rarest_token_key(rules: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Deduplicate rules and add each rule's rarest token as ``key``."""
    rarest_token = F.min(struct("uses", "token")).token.alias("key")
    rule_tokens = rules.withColumn("token", explode("tokens")).join(
        frequent_tokens, "token"
    )
    return rule_tokens.groupBy(rules.columns).agg(rarest_token)


def _look_up(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each URL to every rule whose tokens are a subset of the URL's ``own`` column."""
    inverted_index = rules.groupBy("key").agg(
        collect_list(struct(*rules.columns)).alias("postings")
    )
    hits = urls.withColumn("key", explode("own")).join(
        materialize(inverted_index, "index"), "key"
    )
    candidates = hits.select(*urls.columns, inline("postings"))
    return candidates.filter(size(array_except("tokens", "own")) == 0)


def _derive_rules(supports: DataFrame) -> DataFrame:
    """Derive rules, with confidence as an itemset's support for a verdict over its total support."""
    outcomes = collect_list(struct("verdict", "support")).alias("outcomes")
    grouped = supports.groupBy("tokens").agg(outcomes, F.max("support").alias("uses"))
    rules = grouped.select("tokens", inline("outcomes"), "uses").dropna()
    return rules.withColumn("confidence", col("support") / col("uses")).drop("uses")


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    subsets = transform("tokens", lambda token: array_except("tokens", array(token)))
    parent_rules = rules.selectExpr(
        "tokens AS shorter", "verdict", "confidence AS enough"
    )
    pairs = rules.withColumn("shorter", explode(subsets)).join(
        parent_rules, ["shorter", "verdict"]
    )
    return rules.join(
        pairs.filter("enough >= confidence"), ["tokens", "verdict"], "left_anti"
    )
