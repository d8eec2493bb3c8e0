"""Operators on documents, compared with plain-Python versions of their rules on small made-up texts."""

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.llm import decontamination, language_id, license_scan, near_dedup, passage_dedup, sentence_pieces
from cairn.llm.line_dedup import remove_repeated_runs
from cairn.llm.words import label_occurrences, text_shingles
from oracle import data_dir

DOCS = "doc_id bigint, text string, id string, lines int"


def table(spark, texts):
    """Documents with extra columns whose names clash with those used inside the operators."""
    return spark.createDataFrame([(i, text, "x", 1) for i, text in texts], DOCS)


ODD = [(1, None), (2, ""), (3, "\n \n"), (4, "word"), (None, "no id at all"), (5, "same\nlines\nhere"), (6, "same\nlines\nhere"),
       (6, "same\nlines\nhere"), (7, "long " * 30_000)]


@pytest.mark.parametrize("rows", [ODD, []])
def test_odd_and_empty_tables(spark, rows):
    docs = table(spark, rows)
    ids = {i for i, _ in rows if i is not None}
    cut = remove_repeated_runs(docs)
    assert cut.columns == [*docs.columns, "lines_removed"] and cut.count() == len(rows)
    assert {r.id for r in near_dedup.near_duplicate_classes(docs).collect()} == ids
    passages = passage_dedup.remove_repeated_passages(docs).collect()
    assert len(passages) == len(rows) and all(r.n_removed == 0 for r in passages)
    assert license_scan.license_mentions(docs).count() == 0
    tokens = sentence_pieces.tokenize(docs).collect()
    assert len(tokens) == len(rows) and all(r.exact for r in tokens)
    items = spark.createDataFrame([(1, None), (None, "x" * 50), (2, "short")], "item_id bigint, text string")
    assert decontamination.benchmark_matches(docs, items).count() == 0
    assert decontamination.without_benchmark_items(docs, items).count() == len(rows)
    languages = docs.select(language_id.predict_language(None, F.col("text"))["lang"].alias("lang")).collect()
    assert all(r.lang == "und" for r in languages)


def test_held_out_documents_get_their_language(spark):
    folder = data_dir("sf0.01")
    found = language_id.document_languages(spark, folder).filter("held_out")
    labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right, total = found.join(labels, "doc_id").agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right / total > 0.97


def test_learning_languages_unpacks_few_texts_at_once(spark):
    """The n-gram bins of 1,600 made-up texts would take 200 MB as full rows."""
    rng = random.Random(5)
    letters = {"ww": "abcdefg", "xx": "hijklmn", "yy": "opqrstu", "zz": "vwxyzäö"}
    texts = [(i, "".join(rng.choices(letters[lang] + " ", k=80)), lang) for i, lang in enumerate([*letters] * 400)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, lang string")
    tracemalloc.start()
    try:
        model = language_id.fit_language_model(docs)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 80e6
    found = docs.select("lang", language_id.predict_language(model, F.col("text"))["lang"].alias("found"))
    assert found.filter("lang = found").count() == len(texts)


def test_repeated_line_runs(spark):
    rng = random.Random(1)
    texts = [(i, "\n".join(rng.choice(["a", "b ", " c", "d", "", "e"]) for _ in range(rng.randint(0, 9)))) for i in range(60)]
    seen, expected = set(), {}
    for i, text in texts:
        lines = text.split("\n")
        full = [n for n, line in enumerate(lines) if line.strip()]
        gone = set()
        for pair in zip(full, full[1:]):
            key = tuple(lines[n].strip() for n in pair)
            gone |= set(pair) if key in seen else set()
            seen.add(key)
        expected[i] = "\n".join(line for n, line in enumerate(lines) if n not in gone)
    got = {r.doc_id: r.text for r in remove_repeated_runs(table(spark, texts)).collect()}
    assert got == expected


def test_repeated_single_lines(spark):
    long, common = "a line that is long enough to be evidence all by itself", "Read more"
    texts = [(i, f"{common}\nown {i}\n}}\nalso {i}") for i in range(100)]
    texts += [(200, f"x\n{long}\ny"), (201, f"z\n {long}\nshort"), (202, long), (203, "short")]
    got = {r.doc_id: (r.lines_removed, r.text) for r in remove_repeated_runs(table(spark, texts)).collect()}
    assert got[0] == (0, texts[0][1]) and all(got[i] == (1, f"own {i}\n}}\nalso {i}") for i in range(1, 100))
    assert [got[i] for i in range(200, 204)] == [(0, texts[100][1]), (1, "z\nshort"), (1, ""), (0, "short")]


def test_repeated_passages(spark):
    rng = random.Random(2)
    shared = [" ".join(rng.choice("abcdefgh") for _ in range(30)) for _ in range(3)]
    texts = [(i, " ".join(rng.choice([rng.choice("abcdefgh"), *[s[a:a + 40] for s in shared for a in (0, 10)]])
                          for _ in range(12)).replace("a b", "a \tb")) for i in range(50)] + [(99, shared[0]), (100, shared[0])]
    first, expected = {}, {}
    for i, text in texts:
        words = re.findall("[^\x20\x09-\x0d]+", text)
        gone = [False] * len(words)
        for start in range(len(words) - 12):
            if first.setdefault(tuple(words[start:start + 13]), i) < i:
                gone[start:start + 13] = [True] * 13
        kept = " ".join(word for word, covered in zip(words, gone) if not covered)
        expected[i] = (len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    got = {r.id: (r.n_words, r.n_removed, r.sha256) for r in passage_dedup.remove_repeated_passages(table(spark, texts)).collect()}
    assert got == expected


def test_near_duplicates(spark):
    rng = random.Random(3)
    fresh = lambda n: [f"w{rng.randint(0, 10**6)}" for _ in range(n)]
    base, other = fresh(200), fresh(200)
    edited = [*base[:90], "changed", *base[91:]]
    texts = [(1, " ".join(base)), (2, " ".join(edited)), (3, " ".join(base).upper() + "!"), (4, " ".join(other)),
             (5, " ".join(base[100:] + other[:100])), (6, " ".join(base[:100][::-1] + base[100:]))]
    got = {r.id: r.class_id for r in near_dedup.near_duplicate_classes(table(spark, texts)).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6}


def test_no_near_duplicate_is_left_alone(spark):
    """Copies of copies, each with a few changed words: nearly all groups are those that comparing all pairs gives."""
    rng = random.Random(6)
    texts = [[f"w{rng.randint(0, 9999)}" for _ in range(150)]]
    for i in range(200):
        text = list(rng.choice(texts))
        for _ in range(rng.randint(1, 4)):
            text[rng.randrange(len(text))] = f"x{i}"
        texts.append(text)
    shingles = [label_occurrences(text_shingles(" ".join(text))) for text in texts]
    expected = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if expected[a] != expected[b] and near_dedup.aligned_similarity(shingles[a], shingles[b]):
                low, high = sorted((expected[a], expected[b]))
                expected = [low if group == high else group for group in expected]
    got = {r.id: r.class_id for r in near_dedup.near_duplicate_classes(table(spark, [(i, " ".join(t)) for i, t in enumerate(texts)])).collect()}
    assert all(expected[i] == expected[group] for i, group in got.items())
    assert len(set(got.values())) <= len(set(expected)) * 1.05


def test_copies_follow_an_original_of_any_id(spark, monkeypatch):
    """Copies that resemble the original more than each other, and the original has an id in the middle."""
    rng = random.Random(8)
    original = [f"w{i}" for i in range(150)]
    texts = [list(original) for _ in range(250)]
    for i, text in enumerate(texts):
        for _ in range(rng.choice([2, 3]) if i != 120 else 0):
            text[rng.randrange(len(text))] = f"x{i}"
    docs = table(spark, [(i, " ".join(text)) for i, text in enumerate(texts)])
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 60)
    assert {r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()} == {0}


def test_edit_distance_and_leaks(spark, monkeypatch):
    rng = random.Random(4)
    for _ in range(200):
        pattern, text = ("".join(rng.choice("abc") for _ in range(rng.randint(1, n))) for n in (9, 20))
        row = [0] * (len(text) + 1)
        for char in pattern:
            following = [row[0] + 1]
            for j, other in enumerate(text, 1):
                following.append(min(row[j] + 1, following[-1] + 1, row[j - 1] + (char != other)))
            row = following
        assert decontamination.best_substring_distance(pattern, text)[0] == min(row)
    item = "the quick brown fox jumps over the lazy dog while nobody at all is watching it"
    # Two texts under one id: both count.
    items = spark.createDataFrame([(7, item), (7, item[::-1])], "item_id bigint, text string")
    texts = [(1, "before " + item + " after"), (2, item.replace("quick", "quack").upper()), (3, item[:40]), (4, item.replace("o", "0")), (5, item[::-1]), (6, None)]
    for block_chars in (decontamination.BLOCK_CHARS, 100):
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
        found = decontamination.benchmark_matches(table(spark, texts), items).collect()
        assert sorted(tuple(r) for r in found) == [(1, 7, 0, 7), (2, 7, 1, 0), (5, 7, 0, 0)]
        clean = decontamination.without_benchmark_items(table(spark, texts), items).collect()
        assert sorted(r.doc_id for r in clean) == [3, 4, 6]


def test_items_cut_off_at_the_start_of_a_text():
    item = "the quick brown fox jumps over the lazy dog while nobody at all is watching it"
    finder = decontamination.ItemFinder([(7, item)])
    for missing in range(4):
        assert finder.find(item[missing:] + " and more") == [{"item_id": 7, "distance": missing, "start": 0}]
    assert finder.find(item[4:] + " and more") == []


def test_pieces_by_table_equal_pieces_by_word(spark):
    pieces = sentence_pieces.Pieces.load(sentence_pieces.default_model())
    words = [" the", " Überraschung", " 漢字x", "\n", "   indented", " a▁b", " zzzzqqq***"]
    got = {r.word: r.ids for r in sentence_pieces.encode_words(spark.createDataFrame([(w,) for w in words], "word string"), pieces).collect()}
    assert got == {word: pieces.encode_word(word) for word in words}


def test_license_notices(spark):
    notice = license_scan.LICENSE_TEXTS["MIT"]
    texts = [(1, "x " * 70 + "Licensed under CC BY-NC 4.0. and more"), (2, "one two " + notice.upper().replace("SELL", "trade")),
             (3, "licensed under nothing in particular")]
    found = {(r.id, r.license) for r in license_scan.license_mentions(table(spark, texts)).collect()}
    assert found == {(1, "CC-BY-NC-4.0"), (2, "MIT")}


def test_outlines_never_rule_out_similar_texts(spark):
    rng, rows = np.random.default_rng(3), []
    for i in range(600):
        a = np.unique(rng.integers(0, 2**64, rng.integers(1, 300), dtype=np.uint64))
        b = np.concatenate([a[rng.random(len(a)) > rng.choice([0, 0.05, 0.1, 0.3])], rng.integers(0, 2**64, len(a) // 10 * (i % 3), dtype=np.uint64)])
        outlines = [(len(x), *near_dedup.outline(x).tolist()) for x in (a, b)]
        rows.append((*outlines, near_dedup.aligned_similarity(a, b) > 0))
    text = "struct<shingles:int," + ",".join(f"{bits}:bigint" for bits in near_dedup.BITS) + ">"
    table = spark.createDataFrame(rows, f"x {text}, y {text}, similar boolean")
    counts = {tuple(r)[:2]: r["count"] for r in table.groupBy("similar", near_dedup.may_be_similar(F.col("x"), F.col("y"))).count().collect()}
    assert (True, False) not in counts and {(True, True), (False, False)} <= counts.keys()
