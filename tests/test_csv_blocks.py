"""Long CSV files read in blocks give the records of the whole file."""

import random

import pytest
from pyspark.sql import functions as F

from cairn.plans import animals
from cairn.plans.animals import repair_long_files, repaired
from cairn.sources import csv_files
from cairn.sources.csv_blocks import block_records, read_blocks, split_blocks
from cairn.sources.csv_files import csv_records, parse_csv_text, repair_records
from oracle import data_dir


def made_up_csv(rng: random.Random, pieces: int) -> str:
    """Any order of quotes, commas and line breaks, most of it not proper CSV."""
    return "".join(rng.choice(['"', '""', ",", "\n", "\r\n", "\r", "a", "b c", 'x,"y\nz"\n', '"q""\n",1\n']) for _ in range(pieces))


def rows(records):
    return sorted((r.path, r.record_no, r.fields) for r in records.collect())


def test_blocks_give_the_records_of_the_whole(spark):
    rng = random.Random(4)
    texts = [(f"f{i}", made_up_csv(rng, rng.randint(0, 60))) for i in range(300)]
    files = spark.createDataFrame(texts, "path string, content string")
    expected = sorted((path, i, fields) for path, text in texts for i, fields in enumerate(parse_csv_text(text)))
    for chars in (1, 7, 40):
        assert rows(block_records(split_blocks(files, chars))) == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_table_files_in_blocks(spark, scale, monkeypatch):
    files = spark.read.parquet(f"{data_dir(scale)}/animal_files.parquet").dropDuplicates(["path"])
    in_blocks = block_records(split_blocks(files, 100))
    assert rows(in_blocks) == rows(csv_records(files))
    monkeypatch.setattr(csv_files, "RECORDS_PER_CHUNK", 3)
    assert sorted(map(tuple, repair_records(in_blocks, chunked=True).collect())) == sorted(map(tuple, repaired(files).collect()))


def test_one_long_file_is_read_by_many_tasks(spark, tmp_path, monkeypatch):
    rng = random.Random(9)
    record = lambda i: rng.choice([f"n{i},cat\n", f'n{i},"a\nb ""{i}"""\n', "owl\n", "\n", f'"n\n\n{i}",dog\r\n'])
    text = "".join(record(i) for i in range(20_000))
    file = tmp_path / "long.csv"
    file.write_text(text, newline="")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", len(text) // 100)
    try:
        blocks = read_blocks(spark, str(file))
        assert blocks.count() >= 100 and blocks.select(F.spark_partition_id()).distinct().count() >= 100
        monkeypatch.setattr(csv_files, "RECORDS_PER_CHUNK", 1000)
        found = repair_long_files(spark, str(file)).drop("path").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    whole = repaired(spark.createDataFrame([("x", text)], "path string, content string")).drop("path").collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, whole))


def test_short_files_share_a_task(spark, tmp_path, monkeypatch):
    for i in range(60):
        (tmp_path / f"f{i}.csv").write_text(f"name{i},cat\n")
    tables = []
    monkeypatch.setattr(animals, "block_records", lambda blocks: tables.append(blocks) or block_records(blocks))
    found = repair_long_files(spark, str(tmp_path), block_bytes=64 << 10).collect()
    assert sorted((r.record_no, r.name, r.favorite_animal) for r in found) == sorted((0, f"name{i}", "cat") for i in range(60))
    assert len(tables[0].inputFiles()) <= 20
