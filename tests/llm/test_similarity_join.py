"""Which texts the similarity join compares: all alike ones, and few others."""

from __future__ import annotations

import numpy as np
import pytest

from venuelake.llm.similarity_join import marks, share_clusters


@pytest.mark.parametrize("percent", [30, 50, 67, 80, 90, 95])
def test_alike_sets_share_a_mark(percent):
    draw = np.random.default_rng(percent)
    for _ in range(500):
        union = np.unique(draw.integers(0, 2**63, draw.integers(2, 60), dtype=np.uint64))
        rarity = draw.permutation(len(union))
        differ = draw.permutation(len(union))[: len(union) * (100 - percent) // 100]
        if draw.random() < 0.5:  # the rarest ones differ
            differ = np.argsort(rarity)[: len(differ)]
        first = draw.random(len(differ)) < draw.random()
        one, two = np.setdiff1d(np.arange(len(union)), differ[first]), np.setdiff1d(np.arange(len(union)), differ[~first])
        if len(differ) and len(one) and len(two):
            assert np.intersect1d(marks(union[one], rarity[one], percent), marks(union[two], rarity[two], percent)).size


def test_a_common_passage_does_not_join_unlike_texts(spark):
    """Each text (made up here) has common words in its own order, and a rare passage that the next one has too."""
    draw = np.random.default_rng(6)
    own = [" ".join(f"word{i}" for i in draw.integers(0, 60, 300)) for _ in range(40)]
    texts = [f"rare{k} passage{k} here{k} {text} rare{k + 1} passage{k + 1} here{k + 1}" for k, text in enumerate(own)]
    texts.append(texts[7] + " end")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clusters = [row["component"] for row in share_clusters(docs, 3, 80).collect()]
    assert len(clusters) == 2 and len(set(clusters)) == 1
