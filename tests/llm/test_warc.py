from __future__ import annotations

import hashlib
import os
import random

from pyspark.sql import functions as F

from driftwatch.llm import warc


def test_round_trip(spark, scratch_dir):
    long = "<p>Grüße</p>" * 20
    rows = [(i, f"http://x/{i}", f"<p>{i}</p>" * 30) for i in range(300, 0, -1)]
    rows += [(900, None, None), (901, "http://a\nb", ""), (902, "u", "short"), (903, "u", "short"), (None, "u", long), (0, "u", long), (905, "u", long), (905, "u", long), (906, "u", "z" * 300_000)]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, shard int")
    names = []
    for parts in (5, 2):
        folder = f"{scratch_dir}/archive{parts}"
        manifest = warc.write_archive(pages.repartition(parts), folder, file_bytes=9_000, shard_bytes=60_000)
        names.append(sorted((r.file, r.records, r.sha256) for r in manifest.collect()))
        assert {f for f in os.listdir(folder) if f.endswith(".gz")} == {n for n, *_ in names[-1]}
        assert not os.path.exists(f"{folder}/parts")
    assert names[0] == names[1] and len(names[0]) > 3
    read = warc.read_archive(spark, folder)
    assert read.select(F.spark_partition_id()).distinct().count() > 1
    out = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in read.collect()]
    expected = []
    for page, _, html in rows:
        data = (html or "").encode()
        again = html == long and page == 905
        expected.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", 0 if again else None))
    assert sorted(out, key=str) == sorted(expected, key=str)


def test_files_roll_at_the_default_sizes(spark, scratch_dir):
    """Incompressible pages of 40 MB in all: one shard, three files."""
    rnd = random.Random(3)
    rows = [(i, "u", rnd.randbytes(500_000).hex()) for i in range(40)]
    manifest = warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(8), f"{scratch_dir}/rolled").collect()
    assert sorted(r.file for r in manifest) == [f"pages-000000-{i:04d}.warc.gz" for i in range(len(manifest))] and len(manifest) > 1
    assert warc.read_archive(spark, f"{scratch_dir}/rolled").count() == 40


def test_shards_keep_their_size_without_ids(spark, scratch_dir):
    """Pages without an id are dealt to several shards, too."""
    rows = [(i if i % 3 else None, f"u{i}", f"{i:06d}" * 200) for i in range(600)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifest = warc.write_archive(pages, f"{scratch_dir}/dealt", shard_bytes=60_000)
    records = {r.file: r.records for r in manifest.collect()}
    assert len(records) >= 12 and sum(records.values()) == 600 and max(records.values()) < 100
    assert warc.read_archive(spark, f"{scratch_dir}/dealt").where("page_id is null").count() == 200


def test_no_rows(spark, scratch_dir):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.write_archive(pages, f"{scratch_dir}/none").count() == 0
    assert warc.read_archive(spark, f"{scratch_dir}/none").count() == 0
