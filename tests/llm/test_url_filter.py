"""Tests for URL filtering. All sites and pages are synthetic test data."""

import random

from pyspark.sql.functions import lit

from tests.llm.corpus import make_documents_df, has_same_rows
from voxelmill.llm import jobs, url_filter

PAGE_SCHEMA = "page_id long, url string, html string"


def rules(spark):
    allowlist = ["com/", "www.example.com/en/", "tie.test/"]
    return url_filter.build_rule_table(
        spark,
        allowlist,
        ["example.com/en/", "net/es/", "BAD.test", "tie.test/", "net/es/"],
    )


def make_canonical_html(target: str) -> str:
    return f'<head><link href="{target}" rel="canonical"></head>'


def test_longest_matching_rule_takes_precedence(spark, either_plan):
    cases = [
        (
            "https://A.Example.COM/en/x?q=/es/#top",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?to=http://x.net/es/", "example.com", "", None, "allow"),
        ("http://example.net:80/es/", "example.net:80", "/es/", None, "allow"),
        ("://net/es/" + "x" * 50_000, "net", "/es/" + "x" * 50_000, "net/es/", "block"),
        ("ftp://É.bad.test", "É.bad.test", "", "bad.test", "block"),
        ("http://tie.test/", "tie.test", "/", "tie.test/", "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[0])]
    pages_df = make_documents_df(
        spark, [(i, case[0], None) for i, case in cases_with_ids], PAGE_SCHEMA
    )
    classified_df = url_filter.classify_pages(
        pages_df.withColumns({"host": lit(1), "tag": lit(2)}), rules(spark)
    )
    assert has_same_rows(
        classified_df, [(i, *case[1:], None) for i, case in cases_with_ids]
    )


def test_blocks_propagate_to_aliases_unless_one_is_allowlisted(
    spark, either_plan, monkeypatch
):
    monkeypatch.setattr(url_filter, "MAX_EDGES_PER_TASK", 12)
    cases = [
        (
            "http://mirror.org/a",
            make_canonical_html("https://bad.test/a"),
            "block",
            "bad.test",
        ),
        (
            "http://mirror.org/b",
            "<META content='0; URL=a#x' http-equiv=Refresh>",
            "block",
            "bad.test",
        ),
        ("https://MIRROR.org/b#part", "", "block", "bad.test"),
        ("http://mirror.org/b?page=2", "", "allow", None),
        ("http://hop.org/0", "", "block", "net/es/"),
        ("http://both.org/", make_canonical_html("//shop.com/"), "allow", "com/"),
        ("http://bad.test/z", make_canonical_html("http://both.org/"), "block", None),
        ("http://good.com/", make_canonical_html("http://bad.test/y"), "allow", None),
        (
            "http://quiet.org/1",
            f"<!-- {make_canonical_html('http://bad.test/a')} -->",
            "allow",
            None,
        ),
        (
            "http://quiet.org/2",
            f"<script>'{make_canonical_html('http://bad.test/a')}'</script>",
            "allow",
            None,
        ),
        (
            "http://quiet.org/3",
            '<link rel="stylesheet" href="http://bad.test/a">' + "<link " * 50_000,
            "allow",
            None,
        ),
        (
            "http://quiet.org/4",
            make_canonical_html("http://[broken") + make_canonical_html("/4"),
            "allow",
            None,
        ),
        (None, make_canonical_html("http://bad.test/a"), "allow", None),
    ]
    redirects = [(f"http://hop.org/{i}", f"http://hop.org/{i + 1}") for i in range(20)]
    redirects += [
        ("http://hop.org/20", "http://x.net/es/"),
        ("http://hop.org/9", "http://hop.org/2"),
    ]
    redirects += [(None, "http://both.org/")]
    pages_df = make_documents_df(
        spark, [(i, *case[:2]) for i, case in enumerate(cases)], PAGE_SCHEMA
    )
    classified_df = url_filter.classify_pages(
        pages_df,
        rules(spark),
        make_documents_df(spark, redirects, "source string, target string"),
    )
    expected = [(i, *case[2:]) for i, case in enumerate(cases)]
    assert has_same_rows(
        classified_df.select("page_id", "verdict", "alias_rule"), expected
    )


def test_random_graph_with_cycles_hub_and_url_variants_matches_bfs(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MAX_EDGES_PER_TASK", 100)
    rng = random.Random(3)
    hosts = [
        f"site{i}.{rng.choice(['org'] * 12 + ['bad.test'] * 2 + ['com'])}"
        for i in range(400)
    ]
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(130)] + [
        (i, 0) for i in range(1, 400, 10)
    ]
    edges += [(7, 8), (8, 9), (9, 7)]

    def make_url_variant(host_index: int) -> str:
        templates = (
            "http://{}",
            "http://{}:80/",
            "HTTPS://{}:443#top",
            "https://{}/",
            "http://{}:/",
        )
        return rng.choice(templates).format(hosts[host_index])

    def get_expected_verdict(host_index: int) -> str:
        visited = [host_index]
        for node in visited if hosts[host_index].endswith("org") else ():
            visited += {a + b - node for a, b in edges if node in (a, b)} - set(visited)
        tlds = {hosts[node].rsplit(".", 1)[1] for node in visited}
        return "block" if "test" in tlds and "com" not in tlds else "allow"

    pages_df = make_documents_df(
        spark,
        [(i, f"http://{host}/", None) for i, host in enumerate(hosts)],
        PAGE_SCHEMA,
    )
    redirects_df = make_documents_df(
        spark,
        [(make_url_variant(a), make_url_variant(b)) for a, b in edges],
        "source string, target string",
    )
    classified_df = url_filter.classify_pages(pages_df, rules(spark), redirects_df)
    assert (
        sum(
            get_expected_verdict(i) == "block"
            for i, host in enumerate(hosts)
            if host.endswith("org")
        )
        > 10
    )
    assert has_same_rows(
        classified_df.select("page_id", "verdict"),
        [(i, get_expected_verdict(i)) for i in range(400)],
    )


def test_job_uses_optional_redirects_table(spark, out):
    make_documents_df(
        spark, [(1, "http://mirror.org", None)], PAGE_SCHEMA
    ).write.parquet(f"{out}/pages.parquet")
    redirect = "http://mirror.org/", "http://example.com/en/a"
    make_documents_df(spark, [redirect], "source string, target string").write.parquet(
        f"{out}/hops.parquet"
    )
    assert [
        jobs.filter_urls(spark, out, table_name).first().verdict
        for table_name in (None, "hops")
    ] == ["allow", "block"]


def test_handles_empty_pages_and_empty_rules(spark):
    assert (
        url_filter.classify_pages(
            make_documents_df(spark, [], PAGE_SCHEMA), rules(spark)
        ).count()
        == 0
    )
    classified_df = url_filter.classify_pages(
        make_documents_df(spark, [(1, "http://a.b/c", "")], PAGE_SCHEMA),
        url_filter.build_rule_table(spark),
    )
    assert has_same_rows(classified_df, [(1, "a.b", "/c", None, "allow", None)])
