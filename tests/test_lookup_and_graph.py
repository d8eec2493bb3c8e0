"""Call-sign lookups, contact exports, means, URL hosts and link ranking on small built rows."""

import datetime as dt
import glob
import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cairn.functions.urls import has_host, host_bucket, java_string_hash, url_host
from cairn.operators.aggregates import finish_mean_state, mean_of, mean_state, merge_mean_states
from cairn.operators.graph import LinkLayout, page_rank, page_rank_converged
from cairn.operators.joins import exact_lookup, parse_lookup_lines, range_lookup
from cairn.plans import contacts, links
from cairn.session import scratch_path, scratch_root, session_settings
from oracle import data_dir, duckdb_rows


def lookup(spark, pairs):
    lines = [(i + 1, f"{k}, {v}") for i, (k, v) in enumerate(pairs)]
    return parse_lookup_lines(spark.createDataFrame(lines, "line_no int, line string"))


def test_lookup_lines_parse(spark):
    lines = [(1, "AAZ, North"), (2, "no comma here"), (3, "  BBZ ,\tSouth\t, extra"), (4, "AAZ, Later"),
             (5, ""), (6, "CCZ,East"), (7, "DDZ, Tab\tInside  ")]
    dim = parse_lookup_lines(spark.createDataFrame(lines, "line_no int, line string"))
    assert {r.key: r.label for r in dim.collect()} == {"AAZ": "North", "BBZ": "South", "CCZ": "East",
                                                       "DDZ": "Tab\tInside"}


def test_exact_lookup_totals(spark):
    dim = lookup(spark, [("AAZ", "North"), ("AAZ", "South")])
    facts = spark.createDataFrame([("AAZ", 2), ("AAZ1", 3), ("aaz", 4), (None, None)], "sign string, count int")
    got = {r.country: (r.total, r.contacts)
           for r in contacts.totals_by_country(exact_lookup(facts, "sign", dim, "country")).collect()}
    assert got == {"North": (2, 1), "": (7, 3)}


def test_range_lookup(spark):
    # The lookup's last line has an empty key, which no sign may match.
    dim = lookup(spark, [("AFZ", "North"), ("AMZ", "South"), ("CZZ", "East"), ("", "West")])
    facts = spark.createDataFrame([(1, "AB1X"), (2, "AFZ"), (3, "AG2"), (4, "B1A"), (5, None), (6, ""), (7, "A"),
                                   (8, "AB1X")], "contact_id long, sign string")
    got = {r.contact_id: r.country for r in range_lookup(facts, "sign", dim, "country").collect()}
    assert got == {1: "North", 2: "North", 3: "South", 4: "", 5: "", 6: "", 7: "North", 8: "North"}


def test_lookups_without_broadcast_match_table_results(spark):
    folder = data_dir("sf0.01")
    contacts_df = spark.read.parquet(f"{folder}/contacts.parquet").select("contact_id", "sign")
    dim = parse_lookup_lines(spark.read.parquet(f"{folder}/callsign_lines.parquet"))
    for op in (exact_lookup, range_lookup):
        small = {r.contact_id: r.country for r in op(contacts_df, "sign", dim, "country").collect()}
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            large = {r.contact_id: r.country for r in op(contacts_df, "sign", dim, "country").collect()}
        assert small == large and len(small) == contacts_df.count()


def test_contact_export_line(spark):
    ts = dt.datetime(2026, 3, 2, 0, 0, 0, 123456, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(1, "ABZ", 5, ts), (2, None, None, ts), (3, 'q"\\é', None, ts)],
                               "contact_id long, sign string, count int, logged_at timestamp")
    got = {r.contact_id: r.line for r in contacts.contact_json_lines(df).collect()}
    assert got[1] == '1772409600123\t{"sign":"ABZ","count":5}'
    assert got[2] == "1772409600123\t{}"
    assert got[3] == '1772409600123\t{"sign":"q\\"\\\\é"}'


@pytest.mark.parametrize("values,expected", [([2, 3, 5, 7], 4.25), ([2147483647, 2147483647], 2147483647.0),
                                             ([], None), ([None, 4], 4.0)])
def test_mean_of(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "x int")
    row = mean_of(df, "x").first()
    assert row.mean == expected


def test_mean_states_merge(spark):
    df = spark.createDataFrame([(k, v) for k, v in [("a", 1), ("a", 2), ("a", 3), ("a", 4), ("b", None)]],
                               "k string, v int")
    direct = {r.k: (r.total, r.num, r.mean) for r in finish_mean_state(mean_state(df, ["k"], "v")).collect()}
    assert direct == {"a": (10, 4, 2.5), "b": (0, 0, None)}
    parts = mean_state(df.filter("v <= 2 or v is null"), ["k"], "v").union(mean_state(df.filter("v > 2"), ["k"], "v"))
    merged = {r.k: (r.total, r.num, r.mean) for r in finish_mean_state(merge_mean_states(parts, ["k"])).collect()}
    assert merged == direct


def jhash(s):
    h = 0
    units = s.encode("utf-16-be")
    for i in range(0, len(units), 2):
        h = (31 * h + int.from_bytes(units[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def test_host_hash_and_bucket(spark):
    hosts = ["example.com", "www.example.com", "", "my_host.test", "Ünïcode.test", "emoji😀.test", None]
    df = spark.createDataFrame([(h,) for h in hosts], "h string")
    got = df.select("h", java_string_hash(F.col("h")).alias("x"), host_bucket(F.col("h"), 100).alias("b")).collect()
    for r in got:
        if r.h is None:
            assert r.x is None and r.b == 0
        else:
            assert r.x == jhash(r.h) and r.b == jhash(r.h) % 100
    assert jhash("example.com") == -1944013059 and jhash("www.example.com") == -1878290138


def test_url_host(spark):
    urls = {"https://Example.COM:8080/a?b": "Example.COM", "http://user:pw@h_1.test/p": "h_1.test",
            "HTTPS://x.test#frag": "x.test", "ftp://x.test/": None, "x.test/p": None, "https:///path": "",
            "https://a page with spaces/x": "a page with spaces"}
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    assert {r.u: r.h for r in df.select("u", url_host(F.col("u")).alias("h")).collect()} == urls


def edges(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def test_page_rank_rules(spark):
    g = edges(spark, [("A", "B"), ("A", "C"), ("B", "C"), ("C", "A"), ("D", "C"), ("A", "B")])
    one = {r.page: r.rank for r in page_rank(g.distinct(), iterations=1).collect()}
    assert one == pytest.approx({"A": 1.0, "B": 0.575, "C": 2.275})
    two = {r.page: r.rank for r in page_rank(g.distinct(), iterations=2).collect()}
    assert two == pytest.approx({"A": 2.08375, "B": 0.575, "C": 1.06375})
    chain = edges(spark, [("A", "B"), ("B", "C")])
    assert {r.page for r in page_rank(chain, iterations=1).collect()} == {"B", "C"}
    assert {r.page for r in page_rank(chain, iterations=2).collect()} == {"C"}
    assert page_rank(chain, iterations=3).count() == 0
    kept = {r.page: r.rank for r in page_rank(chain, iterations=3, keep_all=True).collect()}
    assert set(kept) == {"A", "B", "C"} and min(kept.values()) >= 0.15


def test_page_rank_salts_hot_sources(spark):
    # One source holds most edges; salting must not change the ranks.
    pairs = [("hub", f"p{i}") for i in range(300)] + [(f"p{i}", "hub") for i in range(0, 300, 7)] + [("p1", "p2")]
    g = edges(spark, pairs)
    plain = {r.page: r.rank for r in page_rank(g, iterations=4, num_partitions=1).collect()}
    salted = {r.page: r.rank for r in page_rank(g, iterations=4, num_partitions=8).collect()}
    assert salted == pytest.approx(plain, rel=1e-12)


def test_hot_sources_are_replicated_as_often_as_they_need(spark):
    # Seven hot pages among many small ones: less than two rank rows per partition are added, and nothing is left behind.
    pairs = [(f"hub{h}", f"p{i}") for h in range(7) for i in range(100)] + [(f"p{i}", "hub0") for i in range(100)]
    def files():
        return {f for f in glob.glob(f"{scratch_root(spark)}/**/*", recursive=True) if os.path.isfile(f)}

    before = files()
    graph = LinkLayout(edges(spark, pairs), 16)
    sources = graph.sources()
    added = graph.spread_ranks(sources.select(F.col("page").alias("src"))).count() - sources.count()
    assert 7 <= added < 2 * 16
    graph.release()
    assert files() <= before


def test_unsettled_ranks_are_an_error(spark):
    g = edges(spark, [("A", "B"), ("B", "A"), ("B", "C"), ("C", "A")])
    with pytest.raises(RuntimeError, match="not settled"):
        page_rank_converged(g, tolerance=1e-9, max_iterations=5)


def test_page_depth(spark, tmp_path):
    rows = [("https://a/", "x"), ("x", "y"), ("z", "y"), ("z", "z"), ("x", "y"), ("y", "https://b:80/"), ("https://b:80/", "w")]
    spark.createDataFrame(rows, "src_url string, dst_url string").write.parquet(str(tmp_path / "page_links.parquet"))
    got = {r.url: (r.depth, r.crawled, r.linking_pages) for r in links.page_depth(spark, str(tmp_path)).collect()}
    assert got == {"https://a/": (0, True, 0), "x": (1, True, 1), "y": (2, True, 2), "z": (None, True, 0),
                   "https://b:80/": (0, True, 1), "w": (1, False, 1)}


def test_converged_ranks_satisfy_rule(spark):
    g = edges(spark, [("A", "B"), ("A", "C"), ("B", "C"), ("C", "A"), ("D", "C"), ("C", "C"), ("B", "E")])
    ranks = {r.page: r.rank for r in page_rank_converged(g, tolerance=1e-6).collect()}
    out = {}
    for s, d in [("A", "B"), ("A", "C"), ("B", "C"), ("C", "A"), ("D", "C"), ("C", "C"), ("B", "E")]:
        out.setdefault(s, []).append(d)
    for p in ranks:
        received = sum(ranks[s] / len(ds) for s, ds in out.items() for d in ds if d == p)
        assert ranks[p] == pytest.approx(0.15 + 0.85 * received, rel=1e-6)
    assert set(ranks) == {"A", "B", "C", "D", "E"}


def test_extrapolation_halves_the_rounds(spark):
    """Ranks of a crawled graph settle at the stated accuracy in at most half the rounds that plain iteration needs."""
    _, pairs = duckdb_rows("SELECT DISTINCT src_url, dst_url FROM page_links", data_dir("sf0.01"), ["page_links"])
    pages = {page: i for i, page in enumerate(sorted({p for pair in pairs for p in pair}))}
    src, dst = np.array([[pages[s], pages[d]] for s, d in pairs]).T
    share = 0.85 / np.bincount(src, minlength=len(pages))[src]
    exact, rounds = np.ones(len(pages)), None
    for k in range(1, 400):
        after = 0.15 + np.bincount(dst, share * exact[src], len(pages))
        if rounds is None and abs(after - exact).max() <= 0.15e-6:
            rounds = k
        exact = after
    ranks = page_rank_converged(edges(spark, pairs), max_iterations=rounds // 2 + 1).collect()
    assert len(ranks) == len(pages)
    assert all(r.rank == pytest.approx(exact[pages[r.page]], rel=1e-6) for r in ranks)


def test_partition_by_host_layout(spark):
    folder = data_dir("sf0.001")
    df = links.partition_by_host(spark, folder)
    src = pq.read_table(f"{folder}/page_links.parquet").num_rows
    assert df.count() == src
    root = df.inputFiles()[0].split("/bucket=")[0].replace("file://", "").replace("file:", "")
    for bucket_dir in glob.glob(os.path.join(root, "bucket=*")):
        assert len([f for f in os.listdir(bucket_dir) if f.endswith(".parquet")]) == 1
    buckets = {r.url: r.bucket for r in links.url_host_buckets(spark, folder).collect()}
    assert all(buckets[r.src_url] == r.bucket for r in df.select("src_url", "bucket").collect())


def test_scratch_paths_are_unique(spark):
    assert scratch_path(spark, "x") != scratch_path(spark, "x")


def py_host(url):
    m = re.match(r"(?i:https?)://([^/?#]*)", url)
    if not m:
        return None
    return re.sub(r":[0-9]*$", "", re.sub(r"^.*@", "", m.group(1)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_url_host_buckets_table(spark, scale):
    folder = data_dir(scale)
    rows = pq.read_table(f"{folder}/page_links.parquet").to_pylist()
    urls = {r["src_url"] for r in rows} | {r["dst_url"] for r in rows}
    want = {}
    for u in urls:
        h = py_host(u)
        want[u] = (h, 0 if h is None else jhash(h) % 100)
    got = {r.url: (r.host, r.bucket) for r in links.url_host_buckets(spark, folder).collect()}
    assert got == want


def test_converged_host_ranks_satisfy_rule(spark):
    folder = data_dir("sf0.001")
    _, host_edges = duckdb_rows(links.HOST_EDGES_SQL, folder, ["page_links"])
    out = {}
    for s, d in host_edges:
        out.setdefault(s, []).append(d)
    ranks = {r.host: r.rank for r in links.host_rank_until_converged(spark, folder).collect()}
    assert set(ranks) == {h for e in host_edges for h in e}
    received = {h: 0.0 for h in ranks}
    for s, ds in out.items():
        for d in ds:
            received[d] += ranks[s] / len(ds)
    for h, rank in ranks.items():
        assert rank == pytest.approx(0.15 + 0.85 * received[h], rel=1e-6)


def test_has_host_matches_url_host(spark):
    urls = [None, "", "http://a.com/x", "HTTPS://B.org", "https://", "ftp://c.net/", "http:/d.com", " http://e.com",
            "http://user@f.com:80/p", "mailto:x@y.z", "https://g.io?q=1#h"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    rows = df.select((F.coalesce(has_host(F.col("u")), F.lit(False))
                      == url_host(F.col("u")).isNotNull()).alias("same")).collect()
    assert all(r.same for r in rows)
