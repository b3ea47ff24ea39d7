"""Token counts of fields or sections, from one encoding of the whole document.

A tokenizer may join characters across the end of a section, so sections
encoded on their own have other tokens than the document that holds them.
Here each document is encoded once; the tokens' spans are then joined with
the sections' spans as sorted intervals, and a token that crosses a boundary
is allocated by a stated rule.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

#: How text is cut before tokens are formed.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Sections written to one Arrow batch.
BATCH_SECTIONS = 50_000


def lines(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each line, its line feed included; one empty line for an empty text."""
    start = 0
    while (end := text.find("\n", start) + 1) > 0:
        yield start, end
        start = end
    if start < len(text) or not text:
        yield start, len(text)


def allocate(edges: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section; token ``k`` covers the bytes from ``edges[k]`` to ``edges[k + 1]``.

    ``start``: a token belongs where its first byte is; ``middle``: where its
    middle byte is; ``split``: to each section in proportion to its bytes. By
    every rule, sections that cover a text have all its tokens in total.
    """
    if rule == "split":
        upto = np.interp(np.stack([starts, ends]), edges, np.arange(len(edges)))
        return upto[1] - upto[0]
    if rule not in ("start", "middle"):
        raise ValueError(f"unknown rule: {rule}")
    at = edges[:-1] if rule == "start" else (edges[:-1] + edges[1:] - 1) // 2
    return (np.searchsorted(at, ends) - np.searchsorted(at, starts)).astype(float)


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings of tokens and their ranks, from a file with one base64 token and rank per line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def count_section_tokens(
    docs: DataFrame,
    ranks_path: str,
    sections: Callable[[str], Iterator[tuple[int, int]]] = lines,
    rule: str = "middle",
) -> DataFrame:
    """``(doc_id, section, start, end, n_tokens)`` for every section of every document.

    ``sections`` gives the ascending character spans of a text's sections,
    which are numbered from 0. A null text counts as empty. Text outside all
    sections is encoded too but counted nowhere.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))  # as large as the rank file

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = vocabulary.value
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        sizes = np.zeros(max(ranks.values(), default=0) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            sizes[rank] = len(token)
        for batch in batches:
            rows, parts, n = [], [], 0

            def table() -> pa.RecordBatch:
                taken = np.repeat([r for r, _ in rows], [k for _, k in rows])
                number = np.concatenate([np.arange(k) for _, k in rows])
                spans = np.concatenate([p[0] for p in parts], axis=1)
                tokens = np.concatenate([p[1] for p in parts])
                columns = [batch.column(0).take(pa.array(taken)), pa.array(number), *map(pa.array, spans), pa.array(tokens)]
                return pa.RecordBatch.from_arrays(columns, ["doc_id", "section", "start", "end", "n_tokens"])

            for row, value in enumerate(batch.column(1)):
                text = value.as_py() or ""
                tokens = np.array(encoding.encode_ordinary(text), dtype=np.int64)
                edges = np.concatenate([[0], np.cumsum(sizes[tokens])])
                spans = np.array(list(sections(text)), dtype=np.int64).reshape(-1, 2).T
                inner = spans
                if len(text) != edges[-1]:  # characters of several bytes: where each begins
                    data = np.frombuffer(text.encode(), dtype=np.uint8)
                    inner = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))[spans]
                parts.append((spans, allocate(edges, *inner, rule)))
                rows.append((row, spans.shape[1]))
                n += spans.shape[1]
                if n >= BATCH_SECTIONS:
                    yield table()
                    rows, parts, n = [], [], 0
            if n:
                yield table()

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, section long, start long, end long, n_tokens double"
    return docs.select("doc_id", "text").mapInArrow(count, schema)
