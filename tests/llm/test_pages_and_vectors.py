"""Web pages, archives and embeddings on small made-up rows."""

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from cairn.llm import html_text, vector_dedup, warc


def test_main_text(spark):
    page = """<html><head><title>No</title><style>p{}</style><script>var a="</p><p>no";</script></head><body>
      <nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies to make all of this work for you.</div>
      <article><h1>A &amp; B</h1><p>First   line<br>goes <a href="x>y">on</a>.<p>Yes.<!-- <p>no --></p>
      <section class="comments"><p>I disagree with every single word that was written here.</p></section></article>
      <footer>&copy; nobody</footer></body></html>"""
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p>unclosed <b")], "page_id int, html string")
    text = html_text.main_text(html_text.page_blocks(F.col("html")), html_text.article_classifier(spark))
    got = {r.page_id: r.text for r in rows.select("page_id", text.alias("text")).collect()}
    assert got[1] == "A & B\nFirst line goes on.\nYes." and got[2] == got[3] == ""


def test_wrappers_that_only_mention_furniture(spark):
    text = "This paragraph is the article, and it is long enough to be told from a menu by its words alone, whatever surrounds it."
    wrappers = ["div class='has-sidebar'", "div class='content with-sidebar'", "div class=no-sidebar", "div class='layout-no-ads'",
                "div class='post comments-open'", "main class='sidebar'", "article class='post related'"]
    pages = [f"<{w}><p>{text}</p><p>{text}</p><div class='sidebar'><p>{text[:60]}</p></div></{w.split()[0]}>" for w in wrappers]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id int, html string")
    found = html_text.main_text(html_text.page_blocks(F.col("html")), html_text.article_classifier(spark))
    assert {r.page_id: r.text for r in rows.select("page_id", found.alias("text")).collect()} == dict.fromkeys(range(len(pages)), f"{text}\n{text}")


def test_archives_round_trip(spark, tmp_path):
    # Payloads with line ends of all kinds, text that looks like a record, and copies.
    html = ["a\r\n\r\nb\n", "WARC/1.1\r\nWARC-Type: response\r\n\r\n", "", None, "é" * 1000, "a\r\n\r\nb\n", "\r\n", "a\r\n\r\nb\n"]
    spark.createDataFrame([(i, f"http://x/{i}\n", h) for i, h in enumerate(html)], "page_id bigint, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet"))
    got = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    last = {h or "": i for i, h in enumerate(html)}
    for i, payload in enumerate(h or "" for h in html):
        data = payload.encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        original = last[payload]
        assert got[i] == (len(data), digest, "response" if i == original else "revisit", None if i == original else original)


def test_linked_vectors(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 16))
    vectors = [*base, *(base[:10] + rng.normal(size=(10, 16)) * 0.05), *base[:3]]
    rows = [(i, [float(x) for x in v], i % 2 if i < 40 else (i - 40) % 2 if i < 50 else (i - 50) % 2) for i, v in enumerate(vectors)]
    odd = [(90, None, 1), (91, [0.0] * 16, 1), (92, [float("nan")] * 16, 1), (93, rows[0][1], None), (94, [None] * 16, 0), (95, [1.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")
    got = {r.id: (r.n_links, r.component_id) for r in vector_dedup.linked_vectors(table).collect()}
    unit = np.array([v for _, v, _ in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([label for *_, label in rows])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])
    for i in range(len(rows)):
        group = {i}
        while (larger := {int(j) for k in group for j in np.flatnonzero(linked[k])}) != group:
            group = larger
        assert got[i] == (linked[i].sum() - 1, min(group))
    assert all(got[i] == (0, i) for i, *_ in odd)
    assert vector_dedup.linked_vectors(table.limit(0)).count() == 0
