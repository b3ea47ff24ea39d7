"""Each operator against a plain version of the same rule, on small made-up rows.

All texts, links, vectors and labels here are invented for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from venuelake.llm.elias_fano import EliasFano
from venuelake.llm.license_templates import TEXTS, license_templates
from venuelake.llm.licenses import scan_licenses
from venuelake.llm.mixing import mix_sources
from venuelake.llm.near_vectors import cells_to_visit, near_vectors, spherical_kmeans
from venuelake.llm.quality import KEEP_FROM, learn_quality, score_quality
from venuelake.llm.similarity_join import jaccard_join, linked_sets
from venuelake.llm.syncmers import compare_fingerprints
from venuelake.llm.token_spans import count_section_tokens
from venuelake.llm.url_rules import filter_urls
from venuelake.llm.word_bpe import encode_documents
from venuelake.llm.word_model import score_texts, train

WORDS = ["stone", "river", "Cloud", "lamp", "of", "the", "winter", "grass", "été", "über", "copper", "sail"]


def sentence(draw: random.Random, n: int) -> str:
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with copies, near copies, an odd row of each kind and columns named as results are."""
    draw = random.Random(5)
    texts = [sentence(draw, draw.randrange(5, 90)) for _ in range(60)]
    texts += texts[:6] + [t + " end" for t in texts[10:30]] + [None, "", "  \n\t", "one", "\x1c odd", "a" * 5000]
    rows = [(k, t, f"s{k % 3}" if k % 7 else None, 0.5, 1) for k, t in enumerate(texts)] + [(None, "no id", "s1", 0.5, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double, component_id int")


def components(n: int, links: list[tuple[int, int]]) -> list[int]:
    label = list(range(n))
    for _ in range(n):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_jaccard_join_matches_all_pairs(docs):
    rows = [r for r in docs.select("doc_id", "text").collect() if r["doc_id"] is not None]
    sets = []
    for row in rows:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), row["text"] or ""))
        n = min(3, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    links = [
        (a, b)
        for a in range(len(sets))
        for b in range(a)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])
    ]
    degree = Counter(x for link in links for x in link)
    expected = {k: (len(sets[k]), c, degree[k]) for k, c in enumerate(components(len(sets), links))}
    found = jaccard_join(docs, 3, 90, block_shingles=200).where("doc_id is not null").collect()
    assert links and {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"]) for r in found} == expected


def test_occurrence_search_finds_every_pair():
    draw = np.random.default_rng(1)
    base = np.arange(60)
    sets = [np.unique(np.where(draw.random(60) < 0.1, draw.integers(100, 130, 60), base)) for _ in range(80)]
    found = {frozenset((i, int(j))) for i, others in linked_sets(sets, 80) for j in others}
    expected = set()
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            same = len(np.intersect1d(a, b))
            if 100 * same >= 80 * (len(a) + len(b) - same):
                expected.add(frozenset((i, j)))
    assert expected and found == expected


def test_bpe_matches_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in encode_documents(docs.withColumn("kept", F.col("text")), path, decoded=True).collect():
        ids = library.encode(row["kept"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["n_tokens"] == len(ids)
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_elias_fano_finds_what_it_stores():
    draw = np.random.default_rng(2)
    for top in (50, 10**6, 2**63):
        values = np.unique(draw.integers(0, top, 3000, dtype=np.uint64))
        coded = EliasFano(EliasFano.encode(values))
        assert (coded[np.arange(len(values))] == values).all()
        assert (coded.all() == values).all()
        wanted = np.concatenate([values, draw.integers(0, top, 500, dtype=np.uint64)])
        at = np.searchsorted(values, wanted)
        expected = np.where(values[np.minimum(at, len(values) - 1)] == wanted, at, -1)
        assert (coded.find(wanted) == expected).all()


def test_word_model_scores(docs, tmp_path):
    rows = {r["doc_id"]: r for r in score_texts(docs, train(docs, str(tmp_path))).collect()}
    tokens = []
    for row in docs.collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), row["text"] or "")
        tokens.append((row["doc_id"], [*re.findall("[^\x20\x09-\x0d]+", text), "\n"]))
    counts = Counter(t for _, own in tokens for t in own)
    total = sum(counts.values())
    for doc_id, own in tokens:
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert rows[doc_id]["base_score"] == pytest.approx(base) and rows[doc_id]["n_tokens"] == len(own)
        assert rows[doc_id]["score"] <= 0
    assert sum(r["score"] for r in rows.values()) > sum(r["base_score"] for r in rows.values())


def test_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(40, 8))
    vectors = np.concatenate([base, base + draw.normal(size=base.shape) * 0.15, base[:5]]).astype(np.float32)
    rows = [(k, v.tolist(), k % 2 if k < 80 else k - 80 & 1) for k, v in enumerate(vectors)]
    odd = [(90, None, 1), (91, [0.0] * 8, 1), (92, [math.nan] * 8, 1), (93, vectors[0].tolist(), None)]
    found = near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    label = [r[2] for r in rows]
    near = unit @ unit.T >= 0.93
    links = [(a, b) for a in range(85) for b in range(a) if near[a, b] and label[a] == label[b]]
    degree = Counter(x for link in links for x in link)
    expected = {k: (degree[k], c) for k, c in enumerate(components(85, links))} | {k: (0, k) for k in range(90, 94)}
    assert links and {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == expected


def test_vectors_visit_every_cell_with_a_neighbour():
    """The vectors vary mostly along a few directions, which also separate the cells."""
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(3000, 4)) @ draw.normal(size=(4, 256)) + draw.normal(size=(3000, 256)) * 0.1
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    home, visits = cells_to_visit(vectors, spherical_kmeans(vectors, 8), 0.93)
    a, b = np.nonzero(vectors @ vectors.T >= 0.93)
    assert (home[a] != home[b]).any() and visits[a, home[b]].all()


def test_url_rules(spark):
    urls = ["http://A.x.com/en/1?q", "https://x.com", "ftp://y.net/fr/", "nothing", None, "http://xx.com/en/", "h://b.x.com/en/a/b#c"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rules = [("block", "x.com", "/en/"), ("allow", "b.x.com", "/en/a/"), ("allow", "x.com", "/en/"), ("allow", "com", "/")]
    found = filter_urls(pages, spark.createDataFrame(rules, "verdict string, host string, path string")).collect()
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in found} == {
        0: ("x.com/en/", "block"), 1: (None, "allow"), 2: (None, "allow"), 3: (None, "allow"), 4: (None, "allow"),
        5: ("com/", "allow"), 6: ("b.x.com/en/a/", "allow"),
    }


def test_mixture_meets_targets(docs):
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(r["taken"] <= 3 * r["size"] for r in rows)
    taken = Counter()
    for row in rows:
        taken[row["source"]] += row["taken"]
    for row in rows:
        assert abs(taken[row["source"]] - row["target"]) <= 90
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs).collect()))


def test_fingerprints_of_edited_copies(docs):
    rows = {r["doc_id"]: r for r in compare_fingerprints(docs).collect()}
    assert len(rows) == docs.count()
    assert rows[0]["fingerprint"] == rows[60]["fingerprint"] != rows[1]["fingerprint"]
    long = [r for r in rows.values() if r["n_chars"] > 300 and r["doc_id"] is not None and r["doc_id"] < 55]
    assert np.mean([r["near_edited"] for r in long]) > 0.3 > np.mean([r["near_next"] for r in long])


def test_every_token_belongs_to_one_section(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    totals = []
    for rule in ("start", "middle", "split"):
        rows = count_section_tokens(docs, path, rule=rule).groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()
        totals.append({r["doc_id"]: round(r["n"], 6) for r in rows})
    assert totals[0] == totals[1] == totals[2] and len(totals[0]) == docs.count()


def test_licenses_are_inherited_from_the_nearest_directory(spark):
    mit, gpl = "Released under the MIT License.", "Licensed under the GNU General Public License, version 3."
    files = [("LICENSE", mit), ("a/x.c", "int x;"), ("a/b/COPYING", gpl), ("a/b/c/y.c", ""), ("a/b/z.c", f"code\n{mit}\n"), (None, None)]
    templates = spark.createDataFrame([("MIT", mit), ("GPL-3.0", gpl)], "license string, text string")
    found = scan_licenses(spark.createDataFrame(files, "path string, text string"), templates).collect()
    assert {r["path"]: (r["license"], r["found_in"]) for r in found} == {
        "LICENSE": ("MIT", "LICENSE"), "a/x.c": ("MIT", ""), "a/b/COPYING": ("GPL-3.0", "a/b/COPYING"),
        "a/b/c/y.c": ("GPL-3.0", "a/b"), "a/b/z.c": ("MIT", "a/b/z.c"), None: (None, None),
    }


def test_each_notice_is_compared_on_its_own(spark):
    """The files are made up for the test."""
    names = {"MIT": "Released under the MIT License.", "Apache-2.0": "Licensed under the Apache License, Version 2.0."}
    apache = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#     http://www.apache.org/licenses/LICENSE-2.0
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""
    files = {
        "a.py": (apache, "Apache-2.0"),
        "b.py": ("# Copyright 2020 The Lamp Authors\n# Released under the MIT License.\n", "MIT"),
        "c.md": ("Released under the MIT License.\nAsk the warden for permission to enter the winter garden.", "MIT"),
        "d.c": ("/* SPDX-License-Identifier: MIT */", "MIT"),
        "e.c": ("// SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0\n", "GPL-2.0-only WITH Classpath-exception-2.0"),
        "f.md": ("Ask the warden for permission to enter the winter garden.", None),
    }
    rows = spark.createDataFrame([(path, text) for path, (text, _) in files.items()], "path string, text string")
    found = scan_licenses(rows, spark.createDataFrame(list(names.items()), "license string, text string")).collect()
    assert {r["path"]: r["license"] for r in found} == {path: license for path, (_, license) in files.items()}


def test_common_licenses_are_told_apart(spark):
    """The short notices are made up for the test."""
    header = """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU {} as published by the Free Software Foundation; either
 * version {} of the License, or (at your option) any later version.
 *
 * This library is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""
    files = {
        "a": ("GNU Lesser General Public License, version 2.1", "LGPL-2.1-only"),
        "b": (header.format("Lesser General Public License", "2.1"), "LGPL-2.1-or-later"),
        "c": (header.format("General Public License", "3"), "GPL-3.0-or-later"),
        "d": ("Licensed under the 3-Clause BSD License.", "BSD-3-Clause"),
        "e": ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.", "MPL-2.0"),
        "f": ("The lamp library is released under the ISC license.", "ISC"),
        "g": ("Licensed under GPLv2+.", "GPL-2.0-or-later"),
        "h": ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
        "i": ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        "j": ("int main() {}\n" * 30 + (TEXTS / "MIT.txt").read_text(), "MIT"),
        "k": ("Copyright 2021 The Lamp Authors. All rights reserved.", None),
    }
    files |= {f"{path.stem}/LICENSE": ("Copyright 2021 The Lamp Authors\n" + path.read_text(), path.stem) for path in TEXTS.glob("*.txt")}
    rows = spark.createDataFrame([(path, text) for path, (text, _) in files.items()], "path string, text string")
    found = scan_licenses(rows, spark.createDataFrame(license_templates(), "license string, text string")).collect()
    assert {r["path"]: r["license"] for r in found} == {path: license for path, (_, license) in files.items()}


def test_files_of_a_hot_directory_are_shared_out(spark, monkeypatch):
    monkeypatch.setattr("venuelake.llm.licenses.HOT_FILES", 10)
    mit = "Released under the MIT License."
    files = [("a/LICENSE", mit)] + [(f"a/{k}.c", "int x;") for k in range(60)] + [(f"b/{k}.c", "int x;") for k in range(30)]
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        templates = spark.createDataFrame([("MIT", mit)], "license string, text string")
        found = scan_licenses(spark.createDataFrame(files, "path string, text string"), templates)
        found = found.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert max(Counter(r["task"] for r in found).values()) < 50
    assert Counter((r["license"], r["found_in"]) for r in found) == {("MIT", "a"): 60, ("MIT", "a/LICENSE"): 1, (None, None): 30}


def test_quality_is_learnt(spark):
    draw = random.Random(8)
    good = [sentence(draw, 60) for _ in range(60)]
    texts = good + [t.upper().replace(" ", "!! ") for t in good]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 60).cast("int").alias("quality"))
    scores = score_quality(docs, learn_quality(docs, labels.where("doc_id % 3 > 0"))).where("doc_id % 3 = 0").collect()
    assert all((r["score"] >= KEEP_FROM) == (r["doc_id"] < 60) for r in scores)
    empty = score_quality(docs.limit(0), learn_quality(docs.limit(0), labels.limit(0)))
    assert empty.count() == 0
