"""Physical-plan properties: lookups broadcast, ranking rounds leave the edge table in place,
scans read only the needed columns."""

from pyspark.sql import functions as F

from cairn.operators.graph import LinkLayout, _next
from cairn.operators.joins import exact_lookup
from cairn.operators.layout import partition_by_key
from cairn.plans import activity, contacts, people
from cairn.session import folder_names, scratch_root, session_settings
from cairn.sources.json_lines import parse_statuses
from cairn.sources.tables import read_table
from oracle import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_broadcasts(spark):
    folder = data_dir("sf0.001")
    facts = read_table(spark, folder, "contacts").select("sign", "count")
    text = plan(exact_lookup(facts, "sign", contacts.call_signs(spark, folder), "country"))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_rank_round_moves_only_ranks(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = [(f"p{i}", f"p{(i * 7 + k) % 50}") for i in range(50) for k in range(3)]
        edges = spark.createDataFrame(pairs, "src string, dst string")
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        graph = LinkLayout(edges, n, keep_all=True)
        ranks = partition_by_key(graph.sources(), n, "page").withColumn("rank", F.lit(1.0))
        text = plan(_next(graph, ranks.withColumn("r0", F.col("rank")), 0.85, ["r0"]))
        # One exchange: the contributions aggregated by receiving page.
        assert text.count("Exchange hashpartitioning") == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_scan_prunes_columns(spark):
    text = plan(activity.off_topic_visits(spark, data_dir("sf0.001")))
    visits_scan = [line for line in text.splitlines() if "visits.parquet" in line][0]
    assert "ReadSchema: struct<visit_id:bigint,user_id:string,topic:string>" in visits_scan
    assert "isnotnull(user_id" in visits_scan.replace("IsNotNull(user_id", "isnotnull(user_id")


def test_reports_stay_on_the_jvm(spark):
    folder = data_dir("sf0.001")
    for fn in (activity.off_topic_by_window, activity.off_topic_pairs, activity.topic_visit_totals):
        text = plan(fn(spark, folder))
        assert "Python" not in text and "ArrowEval" not in text and "MapInPandas" not in text


def test_json_filters_stay_above_the_parse(spark):
    # A filter pushed below the parse would inline the parse into its condition and parse each line again.
    folder = data_dir("sf0.001")
    lovers = people.pandas_lovers(read_table(spark, folder, "people_lines"))
    assert lovers._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 2
    status = parse_statuses(read_table(spark, folder, "status_lines"))
    assert status._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 2


def test_stored_profiles_stay_in_place(spark, tmp_path):
    # The first run stores the profiles by user, the second finds them; joins move visits only, with equal results.
    folder = data_dir("sf0.001")
    visits, profiles = read_table(spark, folder, "visits"), read_table(spark, folder, "profiles")
    store = str(tmp_path / "profiles")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        first = activity.off_topic_arrivals(visits, activity.stored_profiles(spark, profiles, store))
        rows = sorted(first.collect())
        for table in [t.name for t in spark.catalog.listTables() if t.name.startswith("profiles_")]:
            spark.sql(f"DROP TABLE {table}")
        again = activity.off_topic_arrivals(visits, activity.stored_profiles(spark, profiles.limit(0), store))
        assert sorted(again.collect()) == rows
        text = plan(again)
        profile_side = text[text.index("Bucketed: true") - 900:text.index("Bucketed: true")]
        assert "Exchange" not in profile_side.split("FileScan")[0].rsplit("+- Sort", 1)[-1]


def test_profiles_are_laid_out_again_only_after_a_change(spark, tmp_path):
    for name in ("visits", "profiles"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))

    def stores():
        return {name for name in folder_names(spark, scratch_root(spark)) if name.startswith("profile-store-")}

    before = stores()
    rows = activity.stored_profile_report(spark, str(tmp_path)).count()
    first = stores()
    assert activity.stored_profile_report(spark, str(tmp_path)).count() == rows and stores() == first
    assert len(first - before) == 1
    # Made-up profile of a user who never visits.
    spark.createDataFrame([("nobody", ["none"])], "user_id string, topics array<string>").write.mode("append").parquet(
        str(tmp_path / "profiles.parquet"))
    assert activity.stored_profile_report(spark, str(tmp_path)).count() == rows and len(stores() - first) == 1
