"""Page layouts, column names and file names that are easily mistaken, all made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cabcast.llm.html_text import main_text
from cabcast.llm.licenses import TEMPLATES, scan_licenses
from cabcast.llm.mixture import mix_sources

ARTICLE = "<article{}><h1>Tides</h1><p{}>The sea rises twice a day.</p></article>"
TEXT = "Tides\nThe sea rises twice a day."


@pytest.mark.parametrize("html, text", [
    ('<div class="site has-sidebar">' + ARTICLE.format("", "") + "</div>", TEXT),
    (ARTICLE.format(' class="no-sidebar"', ' id="share-price"'), TEXT),
    (ARTICLE.format(' id="withComments"', ' class="related-work"'), TEXT),
    (ARTICLE.format("", ' class="lead"') + '<div class="site-footer">All rights</div>', TEXT),
    (ARTICLE.format("", ' class="ad-slot"'), "Tides"),
    (ARTICLE.format("", ' id="commentList"'), "Tides"),
    (ARTICLE.format("", ' class="box cookie-notice"'), "Tides"),
])
def test_only_elements_that_are_no_article_are_left_out(spark, html, text):
    pages = spark.createDataFrame([(1, "http://a.example/1", html)] * 2, "page_id long, url string, html string")
    assert [r["text"] for r in main_text(pages).collect()] == [text, text]


def test_pages_of_an_empty_table(spark):
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_mixture_keeps_columns_of_any_name(spark):
    rows = [(i, f"word{i} and more", f"s{i % 2}", i, i, i) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, part long, mix_0 long, whole long")
    mixed = mix_sources(docs, {"source": F.col("source")}, {})
    assert mixed.columns == [*docs.columns, "copies"]
    # Equal weights for equal sources: every document is read once.
    assert sorted(map(tuple, mixed.collect())) == [(*r, 1) for r in rows]


@pytest.mark.parametrize("name", ["LICENSE", "License.txt", "LICENSE-MIT", "copying", "Licence.md"])
def test_licence_files_under_common_names_hand_their_licence_down(spark, name):
    notice = next(iter(TEMPLATES.values()))
    notice = notice if isinstance(notice, str) else notice[0]
    files = spark.createDataFrame([(f"a/{name}", notice), ("a/b/code.txt", "x = 1"), (None, "x")], "path string, text string")
    found = {r["path"]: r["license_from"] for r in scan_licenses(files).collect()}
    assert found == {f"a/{name}": f"a/{name}", "a/b/code.txt": f"a/{name}", None: None}
