"""From raw documents to encoded training text, in four stages.

1. ``quality``: documents that the quality model rejects go.
2. ``near_duplicates``: one document of each group of near copies stays.
3. ``mixture``: documents are taken as often as the mixture of sources says.
4. ``encode``: every remaining text becomes token ids.

Each stage takes the session, the documents that the stage before it kept and
the folder of the tables; its result is written as Parquet and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelake.llm.mixing import mix_sources
from venuelake.llm.quality import KEEP_FROM, learn_quality, score_quality
from venuelake.llm.similarity_join import jaccard_join
from venuelake.llm.storage import stored
from venuelake.llm.word_bpe import encode_documents
from venuelake.sources.tables import table_path

#: Columns that the stages add and drop again.
_KEY, _CHOSEN = "_row_key", "_row_chosen"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key made of the id and a 128-bit digest of the row, in the column ``_KEY``.

    Only equal rows share a key, so a decision by key never falls on another document,
    also where ids repeat or are missing. Keys are ordered by id, null first.
    """
    row = [F.col(name) for name in docs.columns]
    return docs.withColumn(_KEY, F.struct("doc_id", F.xxhash64(*row).alias("one"), F.xxhash64(F.lit(1), *row).alias("two")))


def _by_key(keyed: DataFrame, *columns: str) -> DataFrame:
    """What an operator needs, with the key in place of the id."""
    return keyed.select(F.col(_KEY).alias("doc_id"), *columns)


def _select(keyed: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of ``keyed``, each as often as the ``copies`` of its key in ``chosen`` say.

    ``chosen`` has a key once, with the number ``rows`` of equal rows that share it and copies for
    all of them together. Only such repeated rows are shuffled once more, to leave one of each.
    """
    chosen = chosen.select(F.col("doc_id").alias(_KEY), F.struct("copies", "rows").alias(_CHOSEN))
    found = keyed.join(chosen, _KEY)
    single, repeated = found.where(f"{_CHOSEN}.rows = 1"), found.where(f"{_CHOSEN}.rows > 1").dropDuplicates([_KEY])
    taken = single.unionByName(repeated)
    taken = taken.withColumn(_CHOSEN, F.explode(F.sequence(F.lit(1), F.col(f"{_CHOSEN}.copies").cast("int"))))
    return taken.drop(_KEY, _CHOSEN)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the threshold of the quality model."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    own = {name: f"_own_{name}" for name in docs.columns if name == "score"}
    scored = score_quality(docs.withColumnsRenamed(own), learn_quality(docs, labels), keep_rows=True)
    kept = scored.where(F.col("score") >= KEEP_FROM).drop("score")
    return kept.withColumnsRenamed({new: old for old, new in own.items()}).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its five-word shingles.

    Texts without words are in no group and stay, but of equal rows only one does.
    """
    keyed = _keyed(docs)
    groups = jaccard_join(_by_key(keyed, "text"), size=5, percent=80)
    first = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("rows"))
    return _select(keyed, first.withColumn("copies", F.lit(1)))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    keyed = _keyed(docs)
    taken = mix_sources(_by_key(keyed, "source", "text")).groupBy("doc_id")
    taken = taken.agg(F.sum("copies").alias("copies"), F.count("*").alias("rows"))
    return _select(keyed, taken.where("copies > 0"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with the other columns of the documents."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("quality", keep_good), ("near_duplicates", keep_one_of_each), ("mixture", mix), ("encode", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
