"""Fingerprints of short texts, texts without blanks and unevenly spread ids, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from venuelake.llm import syncmers
from venuelake.llm.syncmers import compare_fingerprints, with_range

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def words(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices(LETTERS, k=draw.randrange(3, 9))) for _ in range(n))


def expected_edits(rows: list[tuple]) -> dict:
    """SHA-256 of each edited text, by plain Python."""
    rows = sorted(((k, t or "") for k, t in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    out = {}
    for (key, text), (_, after) in zip(rows, rows[1:] + rows[:1], strict=True):
        half = len(text) // 2
        out[key] = hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
    return out


@pytest.fixture
def small_ranges(monkeypatch):
    monkeypatch.setattr(syncmers, "RANGE_DOCUMENTS", 10)


def test_short_texts_keep_anchors(spark):
    draw = random.Random(1)
    signs = "".join(chr(0x4E00 + k) for k in range(500))
    texts = [words(draw, 5 + k % 30) for k in range(200)] + ["".join(draw.choices(signs, k=200)) for _ in range(20)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in compare_fingerprints(frame).collect()}
    assert sum(r["near_edited"] == 0 for r in found.values()) <= 2
    assert sum(r["near_edited"] for r in found.values()) > 0.4 * len(found)
    assert sum(r["near_next"] for r in found.values()) < 0.02 * len(found)


def test_edited_copies_follow_the_ids(spark, small_ranges):
    draw = random.Random(2)
    far = [-(2**63), 2**63 - 1, 10**15, None]
    clusters = [shard * 2**32 + k for shard in range(5) for k in range(60)]
    rows = [(k, words(draw, draw.randrange(0, 50)) + "é\U0001f600") for k in far + clusters]
    rows += [(7 * 2**40, None), (7 * 2**40 + 1, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["edited_sha256"] for r in compare_fingerprints(frame).collect()}
    assert found == expected_edits(rows)


def test_far_off_ids_do_not_crowd_a_range(spark, small_ranges):
    rows = [(k, "") for k in [*range(1000), 2**62]]
    placed = with_range(spark.createDataFrame(rows, "doc_id long, text string"))
    sizes = placed.groupBy("bucket").count().collect()
    assert max(r["count"] for r in sizes) <= 2 * syncmers.RANGE_DOCUMENTS
    ordered = [r["doc_id"] for r in placed.orderBy("bucket", "doc_id").collect()]
    assert ordered == sorted(ordered)


def test_equal_ids_and_no_rows(spark):
    frame = spark.createDataFrame([(1, "b c"), (1, "a b"), (1, None)], "doc_id long, text string")
    assert compare_fingerprints(frame).count() == 3
    assert compare_fingerprints(frame.where("doc_id = 0")).count() == 0
