"""Shards of a tree: shares, movement and gapless slots."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from venuelake.llm import queries
from venuelake.llm.shard_tree import Shard, even_tree, number_rows, shard_documents, shard_of


@pytest.fixture(scope="module")
def keys(spark):
    return spark.range(40000).withColumnRenamed("id", "doc_id").cache()


def shares(keys, shards):
    placed = keys.select("doc_id", shard_of(F.col("doc_id"), shards).alias("shard"))
    return {r["doc_id"]: r["shard"] for r in placed.collect()}


def test_rows_follow_the_weights(keys):
    shards = [Shard(0, "a", "x", 1), Shard(1, "a", "y", 3), Shard(2, "b", "x", 2), Shard(3, "b", "x", 2), Shard(4, "c", "z", 0)]
    found = Counter(shares(keys, shards).values())
    assert set(found) == {0, 1, 2, 3}
    for shard in shards[:4]:
        assert found[shard.number] == pytest.approx(40000 * shard.weight / 8, rel=0.06)


def test_a_changed_weight_moves_rows_only_into_its_subtree(keys):
    before = [Shard(s, region, rack) for s, (region, rack) in enumerate(["ax", "ay", "bx", "by", "cx", "cy"])]
    after = [shard._replace(weight=2) if shard.number == 2 else shard for shard in before]
    old, new = shares(keys, before), shares(keys, after)
    moved = [(old[k], new[k]) for k in old if old[k] != new[k]]
    assert 0 < len(moved) < 40000 * 0.3
    assert {to for _, to in moved} <= {2, 3}
    assert all(to == 2 for start, to in moved if start in (2, 3))


def test_a_new_region_takes_rows_only_into_itself(keys):
    old, new = shares(keys, even_tree(8)), shares(keys, even_tree(9))
    assert {new[k] for k in old if old[k] != new[k]} == {8}
    assert Counter(new.values())[8] == pytest.approx(40000 / 9, rel=0.06)


def test_no_weight_is_refused():
    with pytest.raises(ValueError):
        shard_of(F.lit(1), [Shard(0, "a", "b", 0)])


def check_slots(rows):
    for shard in {r["shard"] for r in rows}:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))


def test_sizes_digests_and_slots(spark, odd):
    texts = {r["doc_id"]: r["text"] or "" for r in queries.read(spark, odd, "documents").collect()}
    rows = queries.document_shards(spark, odd).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for row in rows:
        data = texts[row["doc_id"]].encode()
        assert (row["size"], row["text_crc32"], row["law"]) == (len(data) + 1, zlib.crc32(data), "key")
        assert row["grown_shard"] in (row["shard"], 8)
    check_slots(rows)


def test_repeated_and_missing_ids(spark):
    rows = [(None, "a"), (None, None), (1, "x"), (1, "x"), (1, "")] * 50
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"shard": F.lit(1), "slot": F.lit("s")})
    found = shard_documents(docs.repartition(7), even_tree(8), even_tree(9)).collect()
    assert len(found) == 250
    assert len({(r["doc_id"], r["shard"]) for r in found}) == 2
    check_slots(found)
    assert shard_documents(docs.where("false"), even_tree(8), even_tree(9)).collect() == []


def test_numbering_keeps_other_columns(spark):
    rows = spark.range(1000).selectExpr("id", "id % 3 as team", "'x' as task").repartition(6)
    found = number_rows(rows, group="team", name="place")
    assert set(found.columns) == {"team", "id", "task", "place"}
    places = Counter((r["team"], r["place"]) for r in found.collect())
    assert len(places) == 1000 and max(place for _, place in places) == 333
