"""Link-graph jobs over crawled hyperlinks (``page_links``): ranks, host buckets, host totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.urls import has_host, host_bucket, url_host
from cairn.operators.graph import distinct_edges, link_depths, out_degrees, page_rank, page_rank_converged
from cairn.operators.groups import mutual_groups
from cairn.operators.layout import write_by_bucket
from cairn.session import materialize, scratch_path
from cairn.sources.tables import read_table

HOST_BUCKETS = 100

# scheme://host/ and nothing more.
FRONT_PAGE = "^[^/]+://[^/]+/$"


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_links")


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_edges(_links(spark, data_dir), "src_url", "dst_url")


def page_rank_ten_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rounds; unnormalised ranks, pages receiving nothing drop out."""
    return page_rank(_edges(spark, data_dir), iterations=10)


def page_rank_keep_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rounds in which every page (source or target) keeps a rank."""
    return page_rank(_edges(spark, data_dir), iterations=10, keep_all=True)


def page_rank_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep-all ranking iterated to its fixed point (relative error 1e-6)."""
    return page_rank_converged(_edges(spark, data_dir), tolerance=1e-6)


def page_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: links from the nearest front page (null if none leads there), whether it was crawled, pages linking to it."""
    edges = materialize(_edges(spark, data_dir), "edges")
    pages = (edges.select(F.col("src").alias("page"), F.lit(1).alias("crawled"), F.lit(0).alias("linked"))
             .unionByName(edges.select(F.col("dst").alias("page"), F.lit(0).alias("crawled"),
                                       (F.col("src") != F.col("dst")).cast("int").alias("linked")))
             .groupBy("page").agg((F.max("crawled") == 1).alias("crawled"), F.sum("linked").alias("linking_pages")))
    depths = link_depths(edges, pages.filter(F.col("page").rlike(FRONT_PAGE)))
    return pages.join(depths, "page", "left").select(F.col("page").alias("url"), "depth", "crawled", "linking_pages")


def page_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: the smallest URL among the pages that it can reach and that can reach it, and how many they are."""
    return mutual_groups(_edges(spark, data_dir)).toDF("url", "group_url", "pages")


def adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per linking page: its number of distinct out-links (self-links included).

    A grouped count, combined map-side, so a page with a huge number of links
    is never one task's work.
    """
    return _edges(spark, data_dir).groupBy(F.col("src").alias("page")).agg(F.count("*").alias("out_links"))


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each page receives in the first ranking round: the sum over its in-links of 1 / out-degree."""
    weighted = out_degrees(_edges(spark, data_dir))
    return (weighted.groupBy(F.col("dst").alias("page"))
            .agg(F.sum(F.lit(1.0) / F.col("deg")).alias("received")))


def _host_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (source host, target host) links, self-links included; URLs without a host are left out."""
    links = (_links(spark, data_dir).filter(has_host(F.col("src_url")) & has_host(F.col("dst_url")))
             .select(url_host(F.col("src_url")).alias("s"), url_host(F.col("dst_url")).alias("d")))
    return distinct_edges(links, "s", "d")


def host_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-round ranking of the graph of links between hosts."""
    return page_rank(_host_edges(spark, data_dir), iterations=10).withColumnRenamed("page", "host")


def host_rank_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep-all ranking of the host graph iterated to its fixed point (relative error 1e-6).

    Every host that links or is linked to keeps a rank; unlike ten rounds, the
    result no longer depends on how many rounds were run.
    """
    return page_rank_converged(_host_edges(spark, data_dir), tolerance=1e-6).withColumnRenamed("page", "host")


def url_host_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct URL with its host and host bucket (100 buckets)."""
    links = _links(spark, data_dir)
    urls = links.select(F.col("src_url").alias("url")).union(links.select(F.col("dst_url").alias("url"))).distinct()
    host = url_host(F.col("url"))
    return urls.select("url", host.alias("host"), host_bucket(host, HOST_BUCKETS).alias("bucket"))


def partition_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the links one folder per source-host bucket, one partition per bucket; return them."""
    links = _links(spark, data_dir)
    tagged = links.withColumn("bucket", host_bucket(url_host(F.col("src_url")), HOST_BUCKETS))
    path = scratch_path(spark, "links-by-host")
    write_by_bucket(tagged, "bucket", HOST_BUCKETS, path)
    return spark.read.parquet(path).select("src_url", "dst_url", "crawled_at", "bucket")


def links_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: crawled pages, distinct outgoing links and distinct incoming links."""
    edges = _edges(spark, data_dir).select("src", "dst", url_host(F.col("src")).alias("sh"),
                                          url_host(F.col("dst")).alias("dh"))
    out = (edges.filter(has_host(F.col("src"))).groupBy(F.col("sh").alias("host"))
           .agg(F.count_distinct("src").alias("pages"), F.count("*").alias("out_links")))
    into = edges.filter(has_host(F.col("dst"))).groupBy(F.col("dh").alias("host")).agg(F.count("*").alias("in_links"))
    return (out.join(into, "host", "full")
            .select("host", F.coalesce("pages", F.lit(0)).alias("pages"),
                    F.coalesce("out_links", F.lit(0)).alias("out_links"),
                    F.coalesce("in_links", F.lit(0)).alias("in_links")))


_HOST_SQL = r"""CASE WHEN regexp_matches({u}, '^(?i)https?://')
  THEN regexp_replace(regexp_replace(regexp_extract({u}, '^(?i)https?://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '')
  END"""

LINKS_PER_HOST_SQL = f"""
WITH e AS (SELECT DISTINCT src_url, dst_url FROM page_links),
h AS (SELECT src_url, dst_url, {_HOST_SQL.format(u='src_url')} AS sh, {_HOST_SQL.format(u='dst_url')} AS dh FROM e),
o AS (SELECT sh AS host, count(DISTINCT src_url) AS pages, count(*) AS out_links FROM h WHERE sh IS NOT NULL GROUP BY sh),
i AS (SELECT dh AS host, count(*) AS in_links FROM h WHERE dh IS NOT NULL GROUP BY dh)
SELECT coalesce(o.host, i.host) AS host, coalesce(pages, 0) AS pages, coalesce(out_links, 0) AS out_links,
       coalesce(in_links, 0) AS in_links
FROM o FULL JOIN i ON o.host = i.host
"""

ADJACENCY_SQL = """
SELECT src_url AS page, count(DISTINCT dst_url) AS out_links FROM page_links GROUP BY src_url
"""

PAGE_GROUPS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT src_url AS s, dst_url AS d FROM page_links),
p AS (SELECT s AS url FROM e UNION SELECT d FROM e),
r AS (SELECT url AS a, url AS b FROM p UNION SELECT r.a, e.d FROM r JOIN e ON r.b = e.s)
SELECT x.a AS url, min(x.b) AS group_url, count(*) AS pages
FROM r x JOIN r y ON x.a = y.b AND x.b = y.a GROUP BY x.a
"""

RANK_CONTRIBUTIONS_SQL = """
WITH e AS (SELECT DISTINCT src_url AS src, dst_url AS dst FROM page_links),
deg AS (SELECT src, count(*) AS d FROM e GROUP BY src)
SELECT e.dst AS page, sum(1.0 / deg.d) AS received FROM e JOIN deg USING (src) GROUP BY e.dst
"""


def _rank_sql(edges: str, rounds: int, keep_all: bool, node: str = "page") -> str:
    """Unrolled rounds of the ranking rules as chained CTEs over an edge CTE ``e(src, dst)``."""
    parts = [f"{edges}", "deg AS (SELECT src, count(*)::DOUBLE AS d FROM e GROUP BY src)"]
    if keep_all:
        parts.append("pages AS (SELECT src AS page FROM e UNION SELECT dst FROM e)")
        parts.append("r0 AS (SELECT page, 1.0::DOUBLE AS rank FROM pages)")
    else:
        parts.append("r0 AS (SELECT DISTINCT src AS page, 1.0::DOUBLE AS rank FROM e)")
    for k in range(1, rounds + 1):
        got = (f"SELECT e.dst AS page, sum(r.rank / deg.d) AS s FROM e JOIN deg ON e.src = deg.src "
               f"JOIN r{k-1} r ON r.page = e.src GROUP BY e.dst")
        if keep_all:
            parts.append(f"g{k} AS ({got})")
            parts.append(f"r{k} AS (SELECT p.page, 0.15 + 0.85 * coalesce(g.s, 0) AS rank "
                         f"FROM pages p LEFT JOIN g{k} g ON p.page = g.page)")
        else:
            parts.append(f"r{k} AS (SELECT page, 0.15 + 0.85 * s AS rank FROM ({got}))")
    return "WITH " + ",\n".join(parts) + f"\nSELECT page AS {node}, rank FROM r{rounds}"


_URL_EDGES = "e AS (SELECT DISTINCT src_url AS src, dst_url AS dst FROM page_links)"
# Distinct links between hosts, the graph that host ranking runs on.
HOST_EDGES_SQL = (f"SELECT DISTINCT * FROM (SELECT {_HOST_SQL.format(u='src_url')} AS src, "
                  f"{_HOST_SQL.format(u='dst_url')} AS dst FROM page_links) WHERE src IS NOT NULL AND dst IS NOT NULL")
_HOST_EDGES = f"e AS ({HOST_EDGES_SQL})"

PAGE_RANK_SQL = _rank_sql(_URL_EDGES, 10, keep_all=False)
PAGE_RANK_KEEP_ALL_SQL = _rank_sql(_URL_EDGES, 10, keep_all=True)
HOST_RANK_SQL = _rank_sql(_HOST_EDGES, 10, keep_all=False, node="host")
