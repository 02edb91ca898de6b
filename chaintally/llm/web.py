"""Extract text, URL components and the declared language from crawled pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches an element through its closing tag. Stopping at the next tag of the same name keeps matching linear-time.
_CLOSED_ELEMENT_TEMPLATE = (
    r"<(?<name>{})(?=[\s/>])(?:[^<]++|<(?!/?\k<name>[\s/>]))*+</\k<name>\s*>"
)
# An unclosed comment, script or style extends to the end of the page, as it does in a browser.
_NON_CONTENT_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style)(?![^\s/>]).*?(?:</\1\s*>|\z)|"
    + _CLOSED_ELEMENT_TEMPLATE.format("title")
)
_BOILERPLATE_TAGS = "nav|aside|footer"
_LINE_BREAK_PATTERN = r"(?i)</?(?:p|br|div|li|tr|h[1-6]|article|section)\b[^<>]*+>"
_TAG_PATTERN = r"<[a-zA-Z/!?][^<>]*+>"
# Essential HTML entities. The ampersand must come last to avoid double unescaping.
_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&amp;": "&",
}
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = (
    r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]*[^/?#:\s.])"
)
_FIRST_PATH_SEGMENT_PATTERN = r"^[^/?#]*//[^/?#]*(/[^/?#]*/|/?)"


def extract_page_documents(pages: DataFrame) -> DataFrame:
    """Return each page's `page_id`, the `text` and `declared` language of its `html`, and its URL's `host` and `path`.

    The path is the first directory in `url`, or `/`. Missing values are null. Title, nav, aside and footer elements
    are excluded from the text; if one is unclosed, only its tag is removed.
    """
    content = _strip_boilerplate(F.regexp_replace("html", _NON_CONTENT_PATTERN, ""))
    text = F.regexp_replace(
        F.regexp_replace(content, _LINE_BREAK_PATTERN, "\n"), _TAG_PATTERN, ""
    )
    for entity, character in _ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return pages.select(
        "page_id",
        F.btrim(F.regexp_replace(text, r"\n\s+", "\n"), F.lit(" \n")).alias("text"),
        F.lower(
            F.coalesce(
                *(
                    _extract_or_null("html", pattern)
                    for pattern in _LANGUAGE_DECLARATION_PATTERNS
                )
            )
        ).alias("declared"),
        F.lower(_extract_or_null("url", _HOST_PATTERN)).alias("host"),
        F.when(
            _extract_or_null("url", _HOST_PATTERN).isNotNull(),
            F.coalesce(
                _extract_or_null("url", _FIRST_PATH_SEGMENT_PATTERN), F.lit("/")
            ),
        ).alias("path"),
    )


def normalize_source_documents(docs: DataFrame) -> DataFrame:
    """Project documents with no URL or markup to the same layout as pages, using `source` as the host."""
    return docs.selectExpr(
        "doc_id",
        "text",
        "string(NULL) AS declared",
        "source AS host",
        "string(NULL) AS path",
    )


def _strip_boilerplate(html: Column) -> Column:
    """Remove closed `_BOILERPLATE_TAGS` elements. Each pass strips the innermost, so only nesting needs more passes."""

    def strip_innermost(markup: Column) -> Column:
        return F.regexp_replace(
            markup, "(?i)" + _CLOSED_ELEMENT_TEMPLATE.format(_BOILERPLATE_TAGS), ""
        )

    def strip_remaining(markup: Column) -> Column:
        num_passes = F.least(
            *(
                F.regexp_count(
                    markup, F.lit(rf"(?i){prefix}({_BOILERPLATE_TAGS})[\s/>]")
                )
                for prefix in ("<", "</")
            )
        )
        return F.aggregate(
            F.array_repeat(F.lit(0), num_passes),
            markup,
            lambda acc, _: strip_innermost(acc),
        )

    return F.transform(F.array(strip_innermost(html)), strip_remaining)[0]


def _extract_or_null(column: str, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(column, pattern, 1), F.lit(""))
