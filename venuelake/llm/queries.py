"""The operators applied to whole tables with production settings.

Each function takes the session and the folder that holds the tables
(``<name>.parquet``). Most return one row per row of their table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelake.llm.collocations import mine_phrases
from venuelake.llm.mixing import mix_sources
from venuelake.llm.near_vectors import near_vectors
from venuelake.llm.quality import KEEP_FROM, fold, learn_quality, score_quality
from venuelake.llm.shard_tree import even_tree, shard_documents
from venuelake.llm.similarity_join import jaccard_join
from venuelake.llm.syncmers import compare_fingerprints
from venuelake.llm.token_spans import count_section_tokens
from venuelake.llm.url_rules import filter_urls
from venuelake.llm.whitening import whiten_vectors
from venuelake.llm.word_bpe import encode_documents
from venuelake.llm.word_model import score_texts, train
from venuelake.sources.tables import table_path

#: Rules for web pages: verdict, host and start of the path.
PAGE_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labelled ones."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = learn_quality(docs, labels.where(fold(F.col("doc_id"), 5) != 0))
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted")
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of 0.93 or more."""
    return near_vectors(read(spark, data_dir, "embeddings"), least_cosine=0.93)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join(read(spark, data_dir, "documents"), size=3, percent=90)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, of an edited copy, and how alike they are."""
    return compare_fingerprints(read(spark, data_dir, "documents"))


def section_tokens(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Tokens of every line of every document; ``ranks`` is a byte-level BPE rank file."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_section_tokens(read(spark, data_dir, "documents"), ranks)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's tokens and of the text that they decode to."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = encode_documents(read(spark, data_dir, "documents").select("doc_id", "text"), tokenizer, decoded=True)
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return rows.select("doc_id", "n_tokens", *digests)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a model learnt from nine tenths of them."""
    docs = read(spark, data_dir, "documents")
    part = fold(F.col("doc_id"), 10)
    scores = score_texts(docs, train(docs.where(part != 0)))
    return scores.withColumn("held_out", F.coalesce(part == 0, F.lit(False)))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its address."""
    rules = spark.createDataFrame(PAGE_RULES, "verdict string, host string, path string")
    return filter_urls(read(spark, data_dir, "pages"), rules)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mixture of all sources."""
    return mix_sources(read(spark, data_dir, "documents"))


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 firmest phrases of each language."""
    return mine_phrases(read(spark, data_dir, "documents"), least=30, contained=80, top=2000)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight even shards of the documents, and where each would go if there were nine."""
    return shard_documents(read(spark, data_dir, "documents"), even_tree(8), even_tree(9))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on its 16 strongest components, each with variance 1."""
    return whiten_vectors(read(spark, data_dir, "embeddings"), components=16)
