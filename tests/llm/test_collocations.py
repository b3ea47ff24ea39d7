"""Phrase mining against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from venuelake.llm import collocations, queries

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain_phrases(rows, least=30, contained=80, top=2000):
    """All phrases by the written rule, one text at a time."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            found = counts.setdefault(lang, Counter())
            for size in range(1, 5):
                found.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        dropped = set()
        for phrase, a in candidates.items():
            inner = {phrase[i : i + s] for s in range(2, len(phrase)) for i in range(len(phrase) - s + 1)}
            dropped |= {p for p in inner if 100 * a >= contained * found[p]}
        scored = []
        for phrase, a in candidates.items():
            if phrase not in dropped:
                cuts = [(2000000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def rows_of(frame):
    assert frame.columns == COLUMNS
    return sorted(tuple(r) for r in frame.collect())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_phrases_of_given_documents_match_a_plain_count(spark, request, folder):
    data_dir = request.getfixturevalue("odd" if folder == "odd" else "sf001")
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["lang", "text"])
    expected = plain_phrases(zip(table["lang"].to_pylist(), table["text"].to_pylist(), strict=True))
    assert rows_of(queries.phrases(spark, data_dir)) == expected
    assert expected


@pytest.fixture(scope="module")
def made_up():
    """Random words, separators of every kind, odd texts; made up for the test."""
    pick = random.Random(3)
    words = ["Ein", "zwei", "drei", "vier", "ça", "É", " ", "x\x00y", "a-b", "'"]
    gaps = [" ", "  ", "\t", ". ", ",", "\n", "\r\n", " ! ? ", "\x0b"]
    texts = [
        "".join(pick.choice(words) + pick.choices(gaps, [9, 1, 1, 1, 1, 1, 1, 1, 1])[0] for _ in range(pick.randrange(200)))
        for _ in range(60)
    ]
    odd = [None, "", " ", "\n", "one", "x " * 3000, ", ".join(["ein zwei"] * 40)]
    return [(pick.choice(["de", "fr", None, "und", ""]), text) for text in texts + odd + odd]


def test_odd_texts_and_languages(spark, made_up):
    docs = spark.createDataFrame(made_up, "lang string, text string").withColumns({"n": F.lit(1), "word": F.lit("w")})
    mined = collocations.mine_phrases(docs.repartition(5), least=5, contained=60, top=25)
    assert rows_of(mined) == plain_phrases(made_up, 5, 60, 25)


def test_small_blocks_parts_and_buffers_change_nothing(spark, made_up, monkeypatch):
    docs = spark.createDataFrame(made_up, "lang string, text string")
    frequent = collocations.count_words(docs).where("n >= 5")
    expected = None
    for block_bytes in (1 << 20, 100):
        encoded, vocabulary = collocations.encode_words(docs, frequent, block_bytes)
        ngrams = collocations.frequent_ngrams(encoded, vocabulary.count(), 5)
        for name in collocations.IDS:
            word = F.concat_ws("/", "lang", "word").alias(f"{name}_word")
            ngrams = ngrams.join(vocabulary.select(F.col("id").alias(name), word), name, "left")
        found = sorted(map(str, ngrams.select([f"{name}_word" for name in collocations.IDS] + ["a"]).collect()))
        assert expected in (None, found)
        expected = found
        monkeypatch.setattr(collocations, "GATHERED", 100)
        monkeypatch.setattr(collocations, "PART_NGRAMS", 50)
        monkeypatch.setattr(collocations, "CHUNK_BYTES", 300)
    assert len(expected) > 50


def test_no_documents_and_no_frequent_phrase(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert rows_of(collocations.mine_phrases(empty)) == []
    rare = spark.createDataFrame([("en", "one two three"), (None, None)], "lang string, text string")
    assert rows_of(collocations.mine_phrases(rare)) == []
