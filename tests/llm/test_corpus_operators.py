"""The corpus operators against brute force, round trips and planted cases.

All texts and pages here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabcast.llm import fuzzy_hash, quality, toxicity
from cabcast.llm.decontaminate import find_leaks, without_leaks
from cabcast.llm.html_text import main_text, page_blocks
from cabcast.llm.jaccard_join import similar_groups
from cabcast.llm.licenses import TEMPLATES, common_licenses, scan_licenses
from cabcast.llm.mixture import leaf_budgets, mix_sources
from cabcast.llm.storage import new_folder
from cabcast.llm.url_filter import judge_urls
from cabcast.llm.warc import archived_pages, find_captures, write_archive
from cabcast.llm.words import shingle_set

DOCS = "doc_id long, text string, lang string, source string, n_chars long, region string"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}" if i is not None else None, 0, "x") for i, t in texts], DOCS)


def _prose(rng, n):
    return " ".join(f"w{rng.randrange(400)}" for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(4)
    rows = [(i, _prose(rng, rng.choice([3, 40, 120]))) for i in range(40)]
    for i in range(40, 100):
        words = rows[rng.randrange(12)][1].split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = "edited"
        rows.append((i, " ".join(words)))
    return [*rows, (100, None), (101, ""), (102, " \n\t"), (103, "one"), (104, "ONE"), (105, _prose(rng, 30_000)),
            (3, rows[3][1]), (None, rows[0][1])]


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_similar_groups_equal_brute_force(spark, odd_texts, width, percent):
    sets = {i: set(shingle_set(t, width).tolist()) for i, t in odd_texts if i is not None}
    group = {i: i for i in sets}
    linked = [(a, b) for a, b in combinations(sorted(sets), 2)
              if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    found = similar_groups(_docs(spark, odd_texts), width, percent).collect()
    assert len(found) == len(odd_texts) and len(linked) > 50
    assert all(r["component_id"] == group[r["doc_id"]] and r["n_shingles"] == len(sets[r["doc_id"]])
               for r in found if r["doc_id"] is not None)


def test_leaks_are_found_and_clean_documents_stay(spark, odd_texts):
    rng = random.Random(9)
    items = [(i, _prose(rng, 60)) for i in range(5)] + [(5, None), (6, "")]
    edited = items[1][1].split()
    edited[30] = "changed"
    planted = [(200, f"before {items[0][1].upper()}, after"), (201, "x " * 50 + " ".join(edited)), (202, items[2][1][:100])]
    docs = _docs(spark, odd_texts + planted)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(docs, benchmark).collect()} == {(200, 0), (201, 1)}
    kept = without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(odd_texts) + 1
    assert find_leaks(docs.limit(0), benchmark).isEmpty() and without_leaks(docs, benchmark.limit(0)).count() == docs.count()


def test_article_text_without_page_furniture(spark):
    html = ('<html><head><title>t</title></head><body><nav>menu</nav><div class="cookie-notice">accept</div>'
            '<article><h1>A &amp; B</h1><p>one <b>two</b>\n three<p>four<aside>side</aside><form>send</form>'
            '<script>if (a</b>) {}</script><section id="comments"><p>reply</section><p>five</p></article><footer>f')
    assert [t for zone, t in page_blocks(html) if zone == "main"] == ["A & B", "one two three", "four", "five"]
    menu = "<div>home news sports weather travel contact us</div>"
    pages = [(i, f"http://h.example/{i}", f"{menu}<div>story number {i}</div>") for i in range(3)]
    rows = main_text(spark.createDataFrame([*pages, (7, None, None), (8, "u", ""), (9, "u", html)],
                                           "page_id long, url string, html string")).collect()
    texts = {r["page_id"]: r["text"] for r in rows}
    assert texts == {0: "story number 0", 1: "story number 1", 2: "story number 2", 7: "", 8: "",
                     9: "A & B\none two three\nfour\nfive"}


def test_text_outside_article_elements_is_kept_unless_repeated(spark):
    notice = "<div>All our offices are closed on public holidays</div>"
    page = "<body>{}<div>{}</div><article>Short teaser {}</article></body>"
    bodies = ["The harbour was full of boats that morning and nobody left", "Seven bridges cross the river between the mill and the sea"]
    rows = main_text(spark.createDataFrame([(i, f"http://a.example/{i}", page.format(notice, body, i)) for i, body in enumerate(bodies)],
                                           "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in rows} == {i: f"{body}\nShort teaser {i}" for i, body in enumerate(bodies)}


def test_repeated_words_are_found_on_pages_that_markup_settles(spark):
    # Made up for the test.
    page = "<article>Story {0}</article><aside>Reader {0} writes</aside><footer>All rights reserved by the harbour press {0}</footer>"
    rows = main_text(spark.createDataFrame([(i, f"http://{host}.example/{i}", page.format(i)) for i, host in enumerate("aab")],
                                           "page_id long, url string, html string")).collect()
    assert {r["page_id"]: (r["text"], r["n_repeated"]) for r in rows} == {0: ("Story 0", 7), 1: ("Story 1", 7), 2: ("Story 2", 0)}


def test_archive_round_trip(spark):
    html = ["<p>é</p>", "<p>é</p>", "", None, "x" * 100_000, "<p>é</p>"]
    urls = ["http://a.example/1", "http://b.example/?q=1\r\n", None, "no scheme", "http://a.example/1", "http://a.example/1"]
    pages = spark.createDataFrame(list(zip([5, 2, 3, 4, 1, 9], urls, html)), "page_id long, url string, html string")
    found = {r["page_id"]: r for r in archived_pages(pages).collect()}
    first = {5: 2, 9: 2, 4: 3}
    assert len(found) == 6
    for page_id, url, text in zip([5, 2, 3, 4, 1, 9], urls, html):
        data, row = (text or "").encode(), found[page_id]
        assert (row["url"], row["payload_bytes"], row["refers_to"]) == (url, len(data), first.get(page_id))
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert row["record_type"] == ("revisit" if page_id in first else "response")
        assert page_id in first or bytes(row["payload"]) == data
    assert archived_pages(pages.limit(0)).isEmpty()


def test_captures_of_one_url_spread_over_tasks(spark):
    pages = spark.createDataFrame([(i, "http://a.example/", f"page {i}") for i in range(400)] + [(None, None, "x"), (None, None, "y")],
                                  "page_id long, url string, html string")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        folder = new_folder(spark, "archive")
        files = write_archive(pages, folder)
        assert files.count() > 4
        found = find_captures(files, folder, pages).withColumn("task", F.spark_partition_id()).collect()
        assert len({r["task"] for r in found}) > 4
        assert sorted((r["page_id"] or 0, bytes(r["payload"]).decode()) for r in found if r["url"]) == [(i, f"page {i}") for i in range(400)]
        assert sorted(bytes(r["payload"]) for r in found if r["url"] is None) == [b"x", b"y"]
        assert find_captures(files, folder, pages.select("url")).count() == 402
    finally:
        spark.conf.unset(setting)


def test_url_rules_and_list(spark):
    urls = ["http://EXAMPLE.org/es/1", "https://sub.example.org/en/12?x", "http://a.org/", "http://a.net/x/#f", "http://b.net/x",
            "http://www.a.net/x?y", "plain", None, "http://notexample.org"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id int, url string")
    listed = spark.createDataFrame([("https://a.net/x",), (None,)], "url string")
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1")]
    rows = judge_urls(pages, listed, rules).orderBy("page_id").collect()
    assert [r["verdict"] for r in rows] == ["block", "block", "allow", "block", "allow", "block", "allow", "allow", "allow"]
    assert [r["rule"] for r in rows][:4] == ["example.org/es/", "example.org/en/1", "org/", None]
    assert rows[0]["host"] == "example.org" and rows[7]["host"] == rows[7]["path"] == ""


def test_licences_are_inherited_from_the_nearest_folder(spark):
    files = [("a/LICENSE", TEMPLATES["MIT"]), ("a/b/c/x.py", "code"), ("a/b/COPYING.txt", f"Notice\n{TEMPLATES['GPL-3.0']}"),
             ("a/y.py", None), ("z.py", "code"), ("a/own.py", f"# {TEMPLATES['Apache-2.0']}\ncode and more code"), (None, "code")]
    rows = scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r["path"]: (r["license"], r["license_from"]) for r in rows} == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c/x.py": ("GPL-3.0", "a/b/COPYING.txt"), "a/b/COPYING.txt": ("GPL-3.0", "a/b/COPYING.txt"),
        "a/y.py": ("MIT", "a/LICENSE"), "z.py": (None, None), "a/own.py": ("Apache-2.0", "a/own.py"), None: (None, None)}


def test_real_licence_texts_and_headers_are_known(spark):
    mit = """The MIT License (MIT)

Copyright (c) 2019 Jo Example

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
    gpl = """/* frob.c - frobs a widget
   Copyright (C) 2011 Jo Example

   This program is free software: you can redistribute it and/or modify
   it under the terms of the GNU General Public License as published by
   the Free Software Foundation, either version 3 of the License, or
   (at your option) any later version.

   This program is distributed in the hope that it will be useful,
   but WITHOUT ANY WARRANTY; without even the implied warranty of
   MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
   GNU General Public License for more details.

   You should have received a copy of the GNU General Public License
   along with this program.  If not, see <http://www.gnu.org/licenses/>.  */
#include <stdio.h>
int main(void) { return puts("frob"); }
"""
    wrapped = "# Licensed under the Apache\n# License, Version 2.0.\nimport os\nprint(os.name)\n"
    files = [("m/LICENSE", mit), ("m/src/a.py", "import os"), ("g/frob.c", gpl), ("w.py", wrapped), ("n.py", "# a licence to print money\nx = 1"),
             *((f"t/{name}/COPYING", texts[0]) for name, texts in common_licenses().items())]
    found = {r["path"]: r["license"] for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"m/LICENSE": "MIT", "m/src/a.py": "MIT", "g/frob.c": "GPL-3.0", "w.py": "Apache-2.0", "n.py": None,
                     **{f"t/{name}/COPYING": name for name in common_licenses()}}


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10.0), ("a", "y", 500.0), ("b", "x", 500.0), ("b", "y", 500.0)], "d string, s string, capacity double")
    given = {(r["d"], r["s"]): r["budget"] for r in leaf_budgets(leaves, ["d", "s"], {("b", "x"): 3.0}, 400).collect()}
    assert given == pytest.approx({("a", "x"): 10, ("a", "y"): 190, ("b", "x"): 150, ("b", "y"): 50})


def test_mixture_reads_a_seeded_prefix(spark):
    docs = _docs(spark, [(i, "a b c d") for i in range(3000)] + [(None, None)])
    mixed = mix_sources(docs, {"source": F.col("source")}, {("s0",): 0.0, ("s1",): 3.0}, share=0.5)
    words = {r["source"]: r["w"] for r in mixed.groupBy("source").agg((4 * F.sum("copies")).alias("w")).collect()}
    assert words == pytest.approx({"s1": 4500, "s2": 1500}, abs=4)
    assert mixed.columns == [*docs.columns, "copies"]
    again = mix_sources(docs.repartition(7), {"source": F.col("source")}, {("s0",): 0.0, ("s1",): 3.0}, share=0.5)
    assert mixed.exceptAll(again).isEmpty()
    assert mix_sources(docs.limit(0), {"source": F.col("source")}, {}).isEmpty()


def test_fingerprints_survive_edits():
    rng = random.Random(1)
    text, other = _prose(rng, 900), _prose(rng, 900)
    own = fuzzy_hash.fingerprint(text)
    assert fuzzy_hash.likeness(own, fuzzy_hash.fingerprint(text[:2000] + "an edit" + text[2000:])) > 0.9
    assert fuzzy_hash.likeness(own, fuzzy_hash.fingerprint(other)) < 0.2
    assert fuzzy_hash.likeness(own, fuzzy_hash.fingerprint("")) == 0 and fuzzy_hash.likeness("4::", "4::") == 1


def test_next_document_follows_in_descending_order(spark, odd_texts):
    texts = [(i, t) for i, t in odd_texts[:-2]]
    rows = {r["doc_id"]: r for r in fuzzy_hash.edited_fingerprints(_docs(spark, texts).repartition(9)).collect()}
    order = sorted(((i, t or "") for i, t in texts), reverse=True)
    for k, (i, text) in enumerate(order):
        after, third = order[(k + 1) % len(order)][1], len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i]["edited_fingerprint"] == fuzzy_hash.fingerprint(edited) and rows[i]["n_chars"] == len(text)


def test_disguised_words_are_read(spark):
    docs = _docs(spark, [(1, "the villain said the village is vile and a villain stole the title " * 20), (2, None)])
    restorer = toxicity.Restorer(toxicity.letter_counts(docs))
    assert {"villain", "stole"} <= restorer.words("V1LLA1N!!! $t0le") and "villain" in restorer.words("a v i l l a i n")
    assert "villain" in restorer.words("villlllain")


def test_gaps_and_doubled_letters_are_read(spark):
    # Made up for the test, as are the disguises.
    plain = ["you are an idiot and a fool", "they are good and you are an old friend", "an idiot stole the red hat", "the fool ate an egg"]
    restorer = toxicity.Restorer(toxicity.letter_counts(_docs(spark, list(enumerate(plain * 20)))))
    assert {"you", "are", "an", "idiot"} <= restorer.words("y o u a r e a n i d i o t")
    assert "hat" in restorer.words("the red h a t") and "fool" in restorer.words("f.o.o.l!")
    assert "idiot" in restorer.words("an idiiot") and "idiot" in restorer.words("an id iot") and "idiot" in restorer.words("an i diot")
    assert restorer.words(plain[0]) == set(plain[0].split())


def test_models_on_held_out_labels(spark, sf001):
    from cabcast.llm import queries
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    for job, label, least in ((queries.toxic_documents, "toxic", 0.9), (queries.document_quality, "quality", 0.9)):
        rows = job(spark, sf001).where("held_out").join(labels, "doc_id").toPandas()
        good, bad = (rows.score[rows[label] == v].to_numpy() for v in (1, 0))
        assert ((good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2) > least


def test_scores_of_empty_texts_and_constant_labels():
    assert quality.text_features(None) == quality.text_features(" ") == [0.0] * len(quality.FEATURES)
    x = np.zeros((4, len(quality.FEATURES)))
    assert quality.fit(x, np.ones(4)).score(x) == pytest.approx(0.9)
