"""Exact copies, periodic runs and the filter audit against plain versions of their rules, on small made-up texts."""

import random
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from cairn.llm import exact_dedup, filter_audit, periodic_runs
from oracle import assert_same, data_dir

DOCS = "doc_id bigint, text string, id string, recipe int, runs int, chunk int"


def table(spark, texts):
    """Documents with extra columns whose names clash with those used inside the operators."""
    return spark.createDataFrame([(i, text, "x", 1, 2, 3) for i, text in texts], DOCS)


LONG = "A sentence that comes back. " * 3000
ODD = [(1, None), (2, ""), (3, "\n \n"), (4, "word"), (None, "no id"), (None, "no id"), (6, "twice"), (6, "twice"), (7, LONG), (8, LONG), (9, LONG + " ")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_copies_equal_sql(spark, folder):
    found = exact_dedup.document_copies(spark, data_dir(folder)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert_same(found, exact_dedup.DOCUMENT_COPIES_SQL, data_dir(folder), ["documents"])


def test_copies_of_odd_texts(spark):
    rows = sorted(tuple(r)[:4] for r in exact_dedup.exact_duplicate_groups(table(spark, ODD)).filter("id IS NOT NULL").collect())
    assert rows == [(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 4, 1, True), (6, 6, 2, True), (6, 6, 2, True),
                    (7, 8, 2, False), (8, 8, 2, True), (9, 9, 1, True)]
    assert exact_dedup.exact_duplicate_groups(table(spark, [])).count() == 0
    upper = exact_dedup.exact_duplicate_groups(table(spark, [(1, "a"), (2, "A")]), normalize=F.upper).filter("kept").collect()
    assert [r.id for r in upper] == [2]


def test_chunks_make_up_the_text(spark):
    texts = [(1, LONG), (2, "x" * 20_000), (3, "短い文。" * 4000), (4, "line\r\n" * 3000), (5, "ends here.")]
    chunked = table(spark, texts).select("text", exact_dedup.text_chunks(F.col("text")).alias("chunks"))
    for row in chunked.collect():
        assert "".join(row.chunks) == row.text and max(map(len, row.chunks)) <= exact_dedup.CHUNK_CHARS[1]


def test_shared_identifiers_are_noticed(spark, monkeypatch):
    """With identifiers that say only how long a chunk is, different texts look alike until the next attempt."""
    proper, attempts = exact_dedup.chunk_identifier, []

    def identifier(chunk, attempt):
        attempts.append(attempt)
        return [F.char_length(chunk).cast("bigint")] * 2 if attempt == 0 else proper(chunk, attempt)

    monkeypatch.setattr(exact_dedup, "chunk_identifier", identifier)
    groups = exact_dedup.exact_duplicate_groups(table(spark, [(1, "one"), (2, "two"), (3, "one")]))
    assert sorted((r.id, r.keep_id) for r in groups.collect()) == [(1, 3), (2, 2), (3, 3)]
    assert max(attempts) == 1


def plain_runs(words, min_words=periodic_runs.MIN_WORDS, min_repeats=periodic_runs.MIN_REPEATS):
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        end = 0
        while end + period < len(words):
            start = end
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = any(words[start:start + length - p] == words[start + p:start + length] for p in range(1, period))
            if length >= max(min_words, min_repeats * period) and not smaller:
                found.append((start, length, period))
            end += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_plain_search():
    rng = random.Random(1)
    for _ in range(400):
        texts = []
        for _ in range(rng.randint(1, 5)):
            words = [rng.choice("abcde"[:rng.choice([1, 2, 3, 5])]).encode() for _ in range(rng.randint(0, 60))]
            start, period = rng.randint(0, len(words)), rng.randint(1, 12)
            texts.append([word if i < start or rng.random() < 0.01 else words[start + (i - start) % period] for i, word in enumerate(words)])
        assert periodic_runs.find_runs(texts) == [plain_runs(words) for words in texts]
        assert periodic_runs.find_runs(texts, 3, 2) == [plain_runs(words, 3, 2) for words in texts]


def test_collapsed_texts(spark):
    texts = [*ODD, (10, "x a b\ta b a b a b y y"), (11, "no " * 50_000)]
    rows = {r.id: r for r in periodic_runs.collapse_runs(table(spark, texts)).collect() if r.id is not None}
    assert rows[10].text == "x a b y y" and [tuple(run) for run in rows[10].runs] == [(1, 8, 2)]
    assert rows[11].text == "no" and [tuple(run) for run in rows[11].runs] == [(0, 50_000, 1)]
    assert rows[7].text == "A sentence that comes back." and rows[7].n_words == 15_000
    assert [(rows[i].n_words, rows[i].runs, rows[i].text) for i in (1, 2, 3, 4)] == [(0, [], ""), (0, [], ""), (0, [], ""), (1, [], "word")]
    assert periodic_runs.collapse_runs(table(spark, [])).count() == 0
    best = {r.id: tuple(r)[1:6] for r in periodic_runs.run_digests(periodic_runs.collapse_runs(table(spark, texts))).collect()}
    assert best[10] == (1, 1, 8, 2, 4000) and best[4] == (0, None, None, None, None)


def test_the_last_text_of_a_batch_may_fill_a_search(spark):
    """Nothing is left to search for after it."""
    long = "la " * periodic_runs.WORDS_AT_ONCE
    rows = periodic_runs.collapse_runs(table(spark, [(1, "a b c"), (2, long)]).coalesce(1)).collect()
    assert [(r.n_words, r.text) for r in rows] == [(3, "a b c"), (periodic_runs.WORDS_AT_ONCE, "la")]


def plain_interactions(docs, labels):
    """All counts by going through every order for every document."""
    counts = {}
    for place, (id_, text, source) in enumerate(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        failed = {name for name, fails in zip("ABCDE", [
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text or "")) > 2 * len(text or ""),
            re.search(r"[#$%&*|]", text or ""), any((other or "") == (text or "") and i < id_ for i, other, _ in docs)]) if fails}
        good, toxic = labels.get(id_, (0, 0))
        for order in permutations("ABCDE"):
            gone = False
            for step, name in enumerate(order, 1):
                row = counts.setdefault((source or "", "".join(order), step), [0] * 6)
                removed = name in failed and not gone
                gone = gone or removed
                for i, value in enumerate([not gone, removed, name in failed and not removed, failed == {name}, removed and good == 1, removed and toxic == 1]):
                    row[i] += bool(value)
    shapley = {}
    for (part, order, step), row in counts.items():
        shapley[part, order[step - 1]] = shapley.get((part, order[step - 1]), 0) + row[1]
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in counts.items()}


def test_filter_audit_takes_back_earlier_verdicts(spark, tmp_path):
    """Files arrive in any order of ids, some after a restart."""
    rng = random.Random(5)
    pool = [None, "", "short", "A#", "a & b " * 150, "Many Capitals Here " * 90, " ".join(f"w{i}" for i in range(250)), " ".join(f"v{i}" for i in range(250)) + " $"]
    docs = [(i, rng.choice(pool), rng.choice(["a", "b", "", None])) for i in range(120)]
    rng.shuffle(docs)
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 120, 3)}
    label_table = spark.createDataFrame([(i, *marks) for i, marks in labels.items()], "doc_id bigint, quality int, toxic int")
    files = str(tmp_path / "documents")

    def audit():
        return filter_audit.failure_counters(spark, files, label_table, str(tmp_path / "out"), str(tmp_path / "ck"), slices=4, max_files_per_trigger=1)

    for part in range(0, 120, 30):
        rows = spark.createDataFrame(docs[part:part + 30], "doc_id bigint, text string, source string")
        rows.coalesce(1).write.mode("append").parquet(files)
        if part in (60, 90):
            counters = audit()
    found = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.filter_interactions(counters).collect()}
    assert found == plain_interactions(docs, labels)


def test_filter_audit_of_an_empty_table(spark, tmp_path):
    files = str(tmp_path / "documents")
    spark.createDataFrame([], "doc_id bigint, text string, source string").write.parquet(files)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    counters = filter_audit.failure_counters(spark, files, labels, str(tmp_path / "out"), str(tmp_path / "ck"), slices=4)
    assert filter_audit.filter_interactions(counters).count() == 0
