"""Every stage of the corpus pipeline on rows with repeated and missing ids.

The texts and labels are made up for the test.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from venuelake.llm.mixing import key_range
from venuelake.llm.similarity_join import jaccard_join

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, _copies int"


def text(draw, n=60):
    return " ".join(f"{draw.choice(['stone', 'river', 'lamp', 'grass'])}{draw.randrange(400)}" for _ in range(n))


def frame(spark, rows):
    full = [(k, t, "en", source, len(t or ""), "own", 1) for k, t, source in rows]
    return spark.createDataFrame(full, COLUMNS).repartition(3)


def texts(docs):
    return Counter(r["text"] for r in docs.collect())


@pytest.fixture(scope="module")
def rows():
    """Unrelated texts of which a third share one id and some have none, then copies and near copies."""
    draw = random.Random(11)
    unrelated = [(7 if k % 3 == 0 else None if k % 10 == 1 else 1000 + k, text(draw), f"s{k % 3}") for k in range(150)]
    copies = [(2000 + k, t, s) for k, (_, t, s) in enumerate(unrelated[:20])]
    near = [(None, f"{t} more", s) for _, t, s in unrelated[20:30]]
    repeated = [unrelated[40]] * 5
    return unrelated, copies + near + repeated


def test_one_document_of_each_group_stays(spark, rows, tmp_path):
    unrelated, others = rows
    docs = frame(spark, unrelated + others)
    kept = pipeline.keep_one_of_each(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    found = texts(kept)
    assert sum(found.values()) == 150 and set(found.values()) == {1}
    groups = Counter(t.removesuffix(" more") for t in found)
    assert set(groups) == {t for _, t, _ in unrelated} and set(groups.values()) == {1}


def test_texts_without_words_stay(spark, tmp_path):
    docs = frame(spark, [(1, "", "a"), (2, None, "a"), (2, " ", "a"), (None, None, None), (None, None, None)])
    assert pipeline.keep_one_of_each(spark, docs, str(tmp_path)).count() == 4


def test_mixing_takes_rows_as_often_as_decided(spark, rows, tmp_path):
    unrelated, others = rows
    docs = frame(spark, unrelated + others)
    taken = pipeline.mix(spark, docs, str(tmp_path))
    assert taken.columns == docs.columns
    words = {s: sum(len(t.split()) for _, t, source in unrelated + others if source == s) for s in ("s0", "s1", "s2")}
    shares = {"s0": 5 / 8, "s1": 2 / 8, "s2": 1 / 8}
    mixed = Counter()
    for row in taken.collect():
        mixed[row["source"]] += len(row["text"].split())
    for source, share in shares.items():
        assert mixed[source] == pytest.approx(share * sum(words.values()), abs=65)
    assert set(texts(taken)) <= {t for _, t, _ in unrelated + others}


def test_quality_keeps_a_column_named_score(spark, tmp_path):
    draw = random.Random(2)
    good = [(k, text(draw), "a") for k in range(60)]
    poor = [(k, "##$$ 12 34 %% " * 9 + str(k), "a") for k in range(60, 120)]
    spark.createDataFrame([(k, int(k < 60)) for k in range(120)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = frame(spark, good + poor)
    kept = pipeline.keep_good(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {(r["doc_id"], r["score"]) for r in kept.collect()} == {(k, "own") for k in range(60)}


def test_every_stage_takes_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = frame(spark, [(1, "x", "a")]).where(F.lit(False))
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0


@pytest.mark.parametrize("weight", [0.01, 0.3, 1.0])
def test_no_range_of_keys_is_crowded(spark, weight):
    keys = spark.range(20000).select((-F.log((F.col("id") + 0.5) / 20000) / weight).alias("key"))
    assert keys.groupBy(key_range(F.col("key"))).count().agg(F.max("count")).first()[0] <= 20


def test_only_equal_sets_link_at_all_of_their_shingles(spark):
    rows = [(1, "a b c d"), (2, "a b c d"), (3, "a b c e"), (4, "A b  c d"), (5, None)]
    found = jaccard_join(spark.createDataFrame(rows, "doc_id long, text string"), size=2, percent=100).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {1: 1, 2: 1, 3: 3, 4: 1, 5: 5}
