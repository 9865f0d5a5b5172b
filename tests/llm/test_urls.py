"""Test URL rules against hand-computed cases, and path templates on synthetic sites."""

from lensmood.llm.queries import URL_RULES
from lensmood.llm.urls import classify_urls, label_by_content
from tests.builders import make_df, to_sorted_tuples
from tests.llm.corpora import generate_text, with_colliding_columns

PAGE_SCHEMA = "page_id long, url string, bad boolean"


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.com/en/1?x=/y": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/#a": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://counterexample.com/en/": (
            "counterexample.com",
            "/en/",
            "com/",
            "allow",
        ),
        "http://Émile.com?to=http://a.net/es/": ("Émile.com", "", None, "allow"),
        "://net/fr/a\nb": ("net", "/fr/a\nb", "net/fr/", "block"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "a.net/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = make_df(spark, PAGE_SCHEMA, [(i, url, None) for i, url in enumerate(cases)])
    assert [
        row[1:5] for row in classify_urls(pages, URL_RULES).orderBy("page_id").collect()
    ] == list(cases.values())


def test_templates_propagate_labels_to_unlabelled_pages(spark):
    def make_slug(n: int) -> str:
        return "".join(chr(ord("g") + int(digit)) for digit in str(n))

    def make_noisy_label(n: int, bad: bool) -> bool | None:
        return None if n % 3 == 0 else bad != (n == 1)

    sections = {"news": False, "help": False, "tag": True, "search": True}
    rows = [
        (f"shop.test/{name}/{make_slug(n)}", make_noisy_label(n, bad))
        for name, bad in sections.items()
        for n in range(60)
    ]
    for n in range(60):
        rows += [
            (f"blog.test/{make_slug(n)}/print", make_noisy_label(n, True)),
            (f"blog.test/{make_slug(n)}/{n}.html", make_noisy_label(n, False)),
        ]
    rows += [(f"shop.test/unseen/{n:032x}", None) for n in range(12)] + [
        ("tiny.test/tag/a", True)
    ]
    result = classify_urls(
        make_df(
            spark,
            PAGE_SCHEMA,
            [(i, f"https://{url}", bad) for i, (url, bad) in enumerate(rows)],
        )
    )
    assert to_sorted_tuples(result.groupBy("host", "template", "verdict").count()) == [
        ("blog.test", "/*/print", "block", 60),
        ("blog.test", "/*/{n}.html", "allow", 60),
        ("shop.test", "/unseen/{id}", "allow", 12),
        ("shop.test", "/{help..news}/*", "allow", 120),
        ("shop.test", "/{search..tag}/*", "block", 120),
        ("tiny.test", "/tag/a", "allow", 1),
    ]


def test_content_labels_use_only_visible_text(spark):
    words = generate_text(0, 30)
    htmls = [
        f"<p>{words}</p>",
        f"<nav>{words}</nav><script>'</p>{words}",
        "<p>buy now " * 20,
        "",
        None,
    ]
    pages = make_df(
        spark,
        "page_id long, url string, html string",
        [(i, None, html) for i, html in enumerate(htmls)],
    )
    labelled = label_by_content(with_colliding_columns(pages))
    assert to_sorted_tuples(labelled, "page_id", "bad") == [
        (0, False),
        (1, True),
        (2, True),
        (3, True),
        (4, None),
    ]


def test_handles_edge_cases_and_column_collisions(spark):
    deep_path = "/deep" * 20_000
    rows = [
        (None, None, None),
        (1, "", True),
        (2, f"http://a.test{deep_path}", False),
        *[(3, "http://b.test//", True)] * 9,
    ]
    result = classify_urls(
        with_colliding_columns(
            make_df(spark, PAGE_SCHEMA, rows + [(4, "http://c.test", False)] * 20)
        )
    )
    assert to_sorted_tuples(result.groupBy("page_id", "path", "verdict").count()) == [
        (1, "", "allow", 1),
        (2, deep_path, "allow", 1),
        (3, "//", "block", 9),
        (4, "", "allow", 20),
        (None, "", "allow", 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(make_df(spark, PAGE_SCHEMA, []), URL_RULES).isEmpty()
