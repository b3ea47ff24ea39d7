"""The language model against plain counts of words, pairs and triples."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from venuelake.llm.word_model import END as END_HASH
from venuelake.llm.word_model import DISCOUNT_CONTEXTS, LOG_STEP, UNKNOWN_SHARE, USUAL_DISCOUNT, score_texts, train
from venuelake.llm.words import word_hashes

END = ""


def sequences(texts):
    return [[END, *(text or "").lower().split(), END] for text in texts]


def shares(grams, usual):
    """Share of each successor after its context, and what the context leaves to shorter ones.

    Contexts in ``usual`` are spread over several shards and have the usual discount.
    """
    after = defaultdict(Counter)
    for *context, word in grams:
        after[tuple(context)][word] += 1
    seen, left = {}, {}
    for context, words in after.items():
        once, twice = (sum(n == k for n in words.values()) for k in (1, 2))
        discount = (once + USUAL_DISCOUNT * DISCOUNT_CONTEXTS) / (once + 2 * twice + DISCOUNT_CONTEXTS)
        discount = USUAL_DISCOUNT if context in usual else discount
        total = sum(words.values())
        seen |= {(*context, word): (n - discount) / total for word, n in words.items()}
        left[context] = discount * len(words) / total
    return seen, left


def spread_contexts(trie, words):
    """Words and pairs whose successors the model keeps in more than one shard, or may."""
    hashes = {END: int(END_HASH)} | {w: int(next(word_hashes(pa.array([w])))[2][0]) for w in words}
    ordered = sorted(hashes, key=hashes.get)
    pairs = [divmod(key, len(ordered)) for key in trie.crowded[0].tolist()]
    return {(ordered[k],) for k in trie.split[0].tolist()} | {(ordered[a], ordered[b]) for a, b in pairs}


def expected_scores(training, texts, usual=()):
    runs = sequences(training)
    words = Counter(w for run in runs for w in run[1:])
    total, distinct = sum(words.values()), len(words)
    pairs, pairs_left = shares([(a, b) for run in runs for a, b in zip(run, run[1:])], usual)
    triples, triples_left = shares([t for run in runs for t in zip(run, run[1:], run[2:])], usual)
    for run in sequences(texts):
        score = 0.0
        for k in range(1, len(run)):
            word = run[k]
            chance = (words[word] - UNKNOWN_SHARE if word in words else UNKNOWN_SHARE * distinct) / total
            chance = pairs.get((run[k - 1], word), 0) + pairs_left.get((run[k - 1],), 1) * chance
            if k > 1:
                chance = triples.get((*run[k - 2 : k], word), 0) + triples_left.get(tuple(run[k - 2 : k]), 1) * chance
            score += math.log10(chance)
        yield score, len(run) - 1


@pytest.mark.parametrize("shard_tokens", [1 << 21, 300])
def test_scores_match_plain_counts(spark, tmp_path, shard_tokens):
    """Small shards split words over several of them, and pairs met more than 300 times."""
    draw = random.Random(5)
    vocabulary = [f"w{k}" for k in range(40)]
    training = [" ".join(draw.choices(vocabulary, [1 / (k + 1) ** 1.5 for k in range(40)], k=draw.randrange(60))) for _ in range(150)]
    training += ["A b c", "a b c", None, "", "a  b\nd"]
    texts = [*training[:40], "a b c", "b c a", "unseen words only", "w0 unseen w0 w1", None, "w0 " * 50]
    trie = train(spark.createDataFrame([(t,) for t in training], "text string").repartition(3), str(tmp_path), shard_tokens)
    assert (trie.crowded.size > 0) == (shard_tokens == 300)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in score_texts(rows, trie).collect()}
    usual = spread_contexts(trie, {w for run in sequences(training) for w in run if w != END})
    for k, (score, size) in enumerate(expected_scores(training, texts, usual)):
        assert found[k]["n_tokens"] == size
        # Stored shares are rounded down by up to a step, once for each longer context.
        assert score - 2 * size * LOG_STEP - 1e-6 <= found[k]["score"] <= score + 1e-6, texts[k]


def test_longer_contexts_tell_texts_apart(spark, tmp_path):
    """Both texts have known pairs only; one has a triple that was never met."""
    training = spark.createDataFrame([("red green blue",), ("pink green grey",)] * 50, "text string")
    texts = spark.createDataFrame([(1, "red green blue"), (2, "red green grey")], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in score_texts(texts, train(training, str(tmp_path))).collect()}
    assert scores[1] > scores[2] + 0.5


def test_no_training_texts(spark, tmp_path):
    trie = train(spark.createDataFrame([], "text string"), str(tmp_path))
    rows = score_texts(spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string"), trie).collect()
    assert [(r["n_tokens"], r["n_known"], r["train_tokens"]) for r in rows] == [(3, 0, 0), (1, 0, 0)]
