"""Token counts of whole texts under a byte-level BPE vocabulary, without a shuffle.

A byte-level BPE tokenizer first splits a text into pre-tokens and encodes each on
its own, so a text's length is the sum of the lengths of its pieces, as long as no
pre-token crosses from one piece into the next.  A word with its leading space is such
a piece.  Two tiers give the lengths of pieces inside the scan task:

* a broadcast table of frequent pieces: the entries of the vocabulary itself, whose
  size bounds the broadcast;
* a cache in each Python worker for all others, filled by the tokenizer and emptied
  when full.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from varejo.llm.common import documents

# Where a run of white space could join pieces: such texts go to the tokenizer whole.
JOINED_SPACE = re.compile(r"\A\s|\s\s|\s\Z")
# Pieces a worker remembers before it starts afresh.
CACHE_ENTRIES = 1_000_000


class _Lengths(dict):
    """Token counts of pieces that follow ``before``; unknown ones are encoded once."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int], before: str):
        super().__init__(frequent)
        self.tokenizer, self.frequent, self.before = tokenizer, frequent, before

    def __missing__(self, piece: str) -> int:
        if len(self) > CACHE_ENTRIES:
            self.clear()
            self.update(self.frequent)
        length = self[piece] = len(self.tokenizer.encode(self.before + piece, add_special_tokens=False))
        return length


class TokenCounter:
    """Counts tokens as the tokenizer's ``encode(text, add_special_tokens=False)`` does."""

    def __init__(self, definition: str, frequent: tuple[dict[str, int], dict[str, int]]):
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self.words = _Lengths(self.tokenizer, frequent[0], " ")
        self.starts = _Lengths(self.tokenizer, frequent[1], "")
        self.line_end = len(self.tokenizer.encode("\n", add_special_tokens=False))

    def count(self, text: str) -> int:
        if JOINED_SPACE.search(text) or any(name in text for name in self.added):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        lines = text.split("\n")
        total = (len(lines) - 1) * self.line_end
        for line in lines:
            first, *words = line.split(" ")
            total += self.starts[first] + sum(map(self.words.__getitem__, words))
        return total


def frequent_lengths(definition: str) -> tuple[dict[str, int], dict[str, int]]:
    """Token counts of the vocabulary's words: after a space (key without it), and at a line's start."""
    tokenizer = Tokenizer.from_str(definition)
    words = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())], skip_special_tokens=True)
    words = {w for w in words if w.strip() and "\ufffd" not in w and not JOINED_SPACE.search(w.removeprefix(" "))}
    counts = {w: len(tokenizer.encode(w, add_special_tokens=False)) for w in words}
    return (
        {w[1:]: n for w, n in counts.items() if w.startswith(" ")},
        {w: n for w, n in counts.items() if not w.startswith(" ")},
    )


_counters: dict[str, TokenCounter] = {}  # one per worker process and vocabulary


def token_counts(
    docs: DataFrame, tokenizer_file: str, limit: int = 1024, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizer_file`` is a ``tokenizers`` definition with a byte-level BPE model.
    Tokens a tokenizer adds by itself are not counted; special strings inside a text
    count as one token each, the tokenizer's default.  NULL text counts as empty.
    Repeated rows give repeated results; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    rules = json.loads(definition)
    splitter = rules["pre_tokenizer"] or {}
    if rules["normalizer"] or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space"):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level tokenizer")
    shared = docs.sparkSession.sparkContext.broadcast((definition, frequent_lengths(definition)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            definition, frequent = shared.value
            if definition not in _counters:
                _counters[definition] = TokenCounter(definition, frequent)
            counts = [_counters[definition].count(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")
    )
    found = rows.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
    return found.withColumn("over_limit", F.col("n_tokens") > limit)


def documents_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents under the 50k byte-level BPE vocabulary.

    The folder of vocabulary files defaults to the ``TOKENIZER_DIR`` setting.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(documents(spark, tables_dir), os.path.join(folder, "byte_bpe_50k.json"))
