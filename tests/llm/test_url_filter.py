import random
import re
from collections import Counter
from functools import cache
from itertools import combinations, product

import pytest

from tests.llm.corpus import read_parquet_rows, with_conflicting_columns
from tests.support import assert_same_rows
from vicinage.llm import jobs
from vicinage.llm.url_filter import (
    LISTED_RULES_SCHEMA,
    MINED_RULES_SCHEMA,
    classify_urls,
    mine_url_rules,
)
from vicinage.sources.small import create_local_table


def tokens(url):
    parts = re.search(r"://([^/?#]*)([^?#]*)([^#]*)", url or "") or [""] * 4
    components = enumerate(("host", "path", "query"), start=1)
    return {
        f"{p}:{w}"
        for n, p in components
        for w in re.findall("[a-z][a-z0-9]*", parts[n].lower())
    }


def leave_one_out_subsets(itemset):
    return combinations(itemset, len(itemset) - 1)


def match_listed_rule(url):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "") or [""] * 3
    host = re.sub("[A-Z]", lambda match: match[0].lower(), parts[1])
    path = parts[2]
    matching_rules = [
        (domain + prefix, verdict)
        for domain, prefix, verdict in jobs.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def make_labelled_urls(count, seed):
    """Yield synthetic URLs, blocked when "free" and "win" co-occur, with 3% label noise."""
    rng = random.Random(seed)
    for i in range(count):
        host = rng.choice(["free", "news", "shop"])
        page = rng.choice(["win", "read", "buy"])
        blocked = ((host, page) == ("free", "win")) != (rng.random() < 0.03)
        url = f"https://{host}.test/{page}/{i}{rng.choice(['', '?ref=ad'])}"
        yield url, "block" if blocked else "allow"


def brute_force_rules(labelled_urls, min_count):
    transactions = [(tokens(url), verdict) for url, verdict in labelled_urls]
    vocabulary = sorted(set().union(*(items for items, _ in transactions)))

    @cache
    def counts(itemset):
        return Counter(
            verdict for items, verdict in transactions if items.issuperset(itemset)
        )

    def confidence(itemset, verdict):
        return counts(itemset)[verdict] / counts(itemset).total() if itemset else 0

    itemsets = [(token,) for token in vocabulary]
    for itemset in itemsets:
        # Prune tokens that do not reduce support: they are redundant here and in every superset.
        candidates = ((*itemset, token) for token in vocabulary if token > itemset[-1])
        itemsets += [
            s
            for s in candidates
            if min_count <= counts(s).total() < counts(itemset).total()
        ]
    return [
        (list(itemset), verdict, support, confidence(itemset, verdict))
        for itemset in itemsets
        for verdict, support in counts(itemset).items()
        if support >= min_count and confidence(itemset, verdict) >= 0.8
        if confidence(itemset, verdict)
        > max(confidence(s, verdict) for s in leave_one_out_subsets(itemset))
    ]


def run_url_filter(spark, urls, listed_rules, mined_rules):
    pages = create_local_table(spark, enumerate(urls), "page_id bigint, url string")
    pages = with_conflicting_columns(pages, "host", "verdict", "tokens", "key")
    return classify_urls(
        pages, create_local_table(spark, listed_rules, LISTED_RULES_SCHEMA), mined_rules
    ).orderBy("page_id")


@pytest.fixture(scope="module")
def mined(spark):
    rows = [*make_labelled_urls(900, 1), ("https://free.test/win/", None)]
    return mine_url_rules(
        create_local_table(spark, rows * 2, "url string, verdict string"), min_count=20
    )


def test_mined_rules_match_brute_force(mined):
    expected = brute_force_rules(make_labelled_urls(900, 1), 20)
    assert_same_rows(mined.drop("key").collect(), expected)
    assert ["host:free", "path:win"] in [
        rule[0] for rule in expected if rule[1] == "block"
    ]


@pytest.mark.parametrize("tree_depth", [0, 3, 10])
def test_mining_uses_all_tokens_of_long_urls(spark, tree_depth):
    rng = random.Random(3)
    shared_path = "/".join(f"s{n}" for n in range(12))
    rows = list(make_labelled_urls(200, 3))
    for url, verdict in make_labelled_urls(60, 4):
        random_path = "/".join(f"w{n}" for n in range(14) if rng.random() < 0.6)
        rows.append(
            (url.replace(".test/", f".test/{shared_path}/{random_path}/"), verdict)
        )
    labelled_df = create_local_table(spark, rows, "url string, verdict string")
    rules = mine_url_rules(labelled_df, min_count=15, tree_depth=tree_depth)
    assert_same_rows(rules.drop("key").collect(), brute_force_rules(rows, 15))


@pytest.mark.parametrize("tree_depth", [0, 7, 10])
def test_mines_rule_requiring_five_tokens(spark, tree_depth):
    # Synthetic URLs that are blocked only when all five path segments end in 1.
    paths = [
        "/".join(segments)
        for segments in product(*((f"{x}0", f"{x}1") for x in "abcde"))
    ]
    rows = [
        (
            f"http://x.test/{path}/{n}{'?ref' * (n % 2)}",
            "allow" if "0" in path else "block",
        )
        for path in paths
        for n in range(6)
    ]
    labelled_df = create_local_table(spark, rows, "url string, verdict string")
    rules = mine_url_rules(labelled_df, tree_depth=tree_depth)
    assert_same_rows(rules.drop("key").collect(), brute_force_rules(rows, 5))
    [row] = run_url_filter(
        spark, ["http://y.test/a1/b1/c1/d1/e1/"], [], rules
    ).collect()
    assert (row.verdict, row.mined_rule) == (
        "block",
        "path:a1 path:b1 path:c1 path:d1 path:e1",
    )


def test_index_finds_highest_confidence_rule(spark, mined):
    rules = mined.collect()
    holdout = list(make_labelled_urls(300, 2))
    rows = run_url_filter(spark, [url for url, _ in holdout], [], mined).collect()
    for row in rows:
        confidences = [
            rule.confidence for rule in rules if set(rule.tokens) <= tokens(row.url)
        ]
        assert row.confidence == max(confidences, default=None)
    assert sum(row.verdict == verdict for row, (_, verdict) in zip(rows, holdout)) > 280


def test_listed_rules_take_precedence_over_mined_rules(spark, mined):
    listed_rules = [
        ("free.test", "/win/1", "allow"),
        ("x", "/", "allow"),
        ("x", "/", "block"),
    ]
    urls = ["https://free.test/win/1", "https://free.test/win/2", "http://x/"]
    rows = run_url_filter(
        spark, urls, [*listed_rules, (None, None, None)], mined
    ).collect()
    assert [(row.rule, row.verdict, row.mined_rule is None) for row in rows] == [
        ("free.test/win/1", "allow", True),
        (None, "block", False),
        ("x/", "block", True),
    ]


def test_edge_case_and_duplicate_urls(spark):
    urls = [
        *(
            None,
            "",
            "example.net/en/",
            "://",
            "http://a.net",
            "http://net/",
            "http://planet/",
        ),
        *["HTTP://WWW.Example.NET/en/x?u=http://b.org/fr/#z"] * 2,
        *("http://example.net/EN/", "http://myexample.net/en/"),
        *("http://a.net:80/", "x://É.ORG/fr/\n"),
        *(
            "http://a.org?/fr/",
            "http://" + "a." * 20_000 + "example.com/de/" + "b/" * 20_000,
        ),
    ]
    rows = run_url_filter(
        spark, urls, jobs.URL_RULES, create_local_table(spark, [], MINED_RULES_SCHEMA)
    ).collect()
    actual = [(row.host, row.path, row.rule, row.verdict) for row in rows]
    assert actual == [match_listed_rule(url) for url in urls]


def test_many_shared_tokens_no_tokens_and_empty_input(spark):
    def mine_rules(urls):
        rows = [(url, "block") for url in urls]
        return mine_url_rules(
            create_local_table(spark, rows, "url string, verdict string"), min_count=1
        )

    deep_path = "/".join(f"d{n}" for n in range(600))
    assert mine_rules(f"http://a.test/{deep_path}/{n}" for n in range(9)).count() == 602
    assert mine_rules([None, "123"]).collect() == []
    assert run_url_filter(spark, [], jobs.URL_RULES, mine_rules([])).collect() == []


def test_job_applies_listed_rules(spark, samples):
    rows = {row.page_id: row for row in jobs.url_verdicts(spark, samples).collect()}
    for page in read_parquet_rows(samples, "pages"):
        row, (host, path, rule, verdict) = rows[page["page_id"]], match_listed_rule(
            page["url"]
        )
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict or rule is None and row.mined_rule
