"""Propagate document labels to the pages that contain those documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    xxhash64,
)

from cartlens.llm.joins import skew_safe_join

# Entities produced by HTML escaping. The ampersand must be unescaped last.
_ESCAPES = (
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#x27;", "'"),
    ("&amp;", "&"),
)
# Matches the rest of a tag after its name. Quoted attributes may contain angle brackets.
_TAG_END = r"""(?=[\s/>])(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^<>])*+>"""
_TAG = rf"(?i)</?[a-z][\w:-]*+{_TAG_END}"
_HIDDEN_MARKUP = rf"(?is)<!--.*?(?:-->|\z)|<(script|style){_TAG_END}.*?(?:</\1\s*+>|\z)"
_BOILERPLATE = rf"(?is)<(nav|aside|footer){_TAG_END}.*?(?:</\1\s*+>|\z)"
# Captures from the first <article> to the last </article>, falling back to the whole page.
_ARTICLE = rf"(?is)\A(?:.*?<article{_TAG_END})?(.*</article\s*+>|.*)"
# The </p> tag is optional: any block-level start or end tag implicitly closes a paragraph.
_BLOCKS = (
    "p|div|h[1-6]|hr|ul|ol|li|dl|dt|dd|table|tr|td|th|pre|blockquote|figure|figcaption|address|"
    "details|fieldset|form|menu|section|article|main|header|body|html"
)
_PARAGRAPH = rf"(?i)<p{_TAG_END}((?:[^<]++|<(?!/?(?:{_BLOCKS})[\s/>]))*+)"


def page_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``url`` and a ``bad`` flag for each page that matches a labelled document.

    Pages and documents share no ID, so the join key is a hash of the paragraph or document text
    with newlines removed. A text is bad if it or any duplicate is labelled toxic or low quality.
    Null and empty texts never match, and null labels are ignored.

    Paragraphs are extracted in full with inline tags stripped. They come from the article, or from
    the whole page if it has none, always excluding menus, sidebars and footers. Pages that match
    no labelled document are omitted.
    """
    is_bad = greatest(col("toxic") == 1, col("quality") == 0)
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(is_bad).alias("bad"))
        .filter("bad IS NOT NULL")
    )
    text_labels = (
        docs.filter(col("text") != "")
        .select("doc_id", _fingerprint(col("text")))
        .join(doc_labels, "doc_id")
        .groupBy("fingerprint")
        .agg(F.max("bad").alias("bad"))
    )
    page_hashes = pages.select("url", _fingerprint(_extract_paragraphs(col("html"))))
    return skew_safe_join(page_hashes, text_labels, ["fingerprint"], "inner").select(
        "url", "bad"
    )


def _extract_paragraphs(html: Column) -> Column:
    html = regexp_replace(
        regexp_replace(html, _HIDDEN_MARKUP, ""), _BOILERPLATE, "</p>"
    )
    article = regexp_extract(html, _ARTICLE, 1)
    paragraphs = regexp_extract_all(article, lit(_PARAGRAPH))
    text = regexp_replace(array_join(paragraphs, ""), _TAG, "")
    for entity, character in _ESCAPES:
        text = replace(text, lit(entity), lit(character))
    return text


def _fingerprint(text: Column) -> Column:
    return xxhash64(replace(text, lit("\n"), lit(""))).alias("fingerprint")
