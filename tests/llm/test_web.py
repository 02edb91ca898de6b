"""Tests for extracting text, declared language, host and path from synthetic web pages."""

from chaintally.llm.web import extract_page_documents
from tests.llm.corpus import create_partitioned_df
from tests.support import assert_same_rows


def test_extracts_text_language_host_and_path(spark):
    article = """<HTML class=x LANG='de-AT'><title>t</title><script>let p = "</p>";</script>
        <nav>menu</nav><!-- <p>ad -->
        <p>Eins &amp;lt; <b>zwei</b></p><p>1 < 2</p><footer>never closed"""
    pages = [
        (1, "https://user@WWW.Example.de:8080/blog/2020/a?x=/y/", article),
        (
            2,
            "http://example.org./page?next=/a/",
            '<html><meta content="fr" http-equiv="Content-Language">un',
        ),
        (3, "//example.org", "<html lang=''>" + "<script " * 20_000),
        (4, "no address", ""),
        (None, None, None),
    ]
    expected = [
        (1, "Eins &lt; zwei\n1 < 2\nnever closed", "de", "www.example.de", "/blog/"),
        (2, "un", "fr", "example.org", "/"),
        (3, "", None, "example.org", "/"),
        (4, "", None, None, None),
        (None,) * 5,
    ]
    assert_same_rows(
        extract_page_documents(
            create_partitioned_df(
                spark, "page_id bigint, url string, html string", pages
            )
        ),
        expected,
    )


def test_boilerplate_removal_requires_closing_tag_and_exact_tag_name(spark):
    cases = [
        *(
            (f"<{tag} id=a>menu<p>story", "menu\nstory")
            for tag in ("nav", "aside", "footer", "title")
        ),
        *(
            (f"<{tag}-bar>menu</{tag}-bar><p>story", "menu\nstory")
            for tag in ("nav", "title", "script", "style")
        ),
        ("<nav>menu<p>story</p><NAV>links</nav >end", "menu\nstory\nend"),
        ("<aside>a<aside>b<aside>c</aside>d</aside>e</aside>story", "story"),
        ("<nav><script>'</nav>'</script>menu</nav>story", "story"),
        ("<nav>" + "<a>link</a>" * 50_000 + "</nav>story", "story"),
        ("<nav><title>" * 50_000 + "story", "story"),
    ]
    pages = [(page_id, None, html) for page_id, (html, _) in enumerate(cases)]
    actual_df = extract_page_documents(
        create_partitioned_df(spark, "page_id bigint, url string, html string", pages)
    ).select("page_id", "text")
    assert_same_rows(
        actual_df, [(page_id, text) for page_id, (_, text) in enumerate(cases)]
    )
