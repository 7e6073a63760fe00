"""Byte-level BPE with a compiled lexicon of frequent words.

The words that the corpus uses most, each with its token ids, are compiled into a minimal
acyclic automaton: words share their common endings as well as their beginnings, and the
number of words that sort before the current path names the word's ids.  The arrays go
into one file that Spark copies to every executor, where all Python workers map the same
pages.  Words outside the lexicon are merged exactly by the tokenizer's own merges, so the
ids never depend on what the lexicon holds.

A null text counts as empty.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presslab.llm.tokens import WordTokens, byte_letters, spans
from presslab.session import scratch_path
from presslab.sources.tables import read_table

# White space as Unicode defines it, and the rule by which byte-level BPE cuts text into words.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# A space beside other white space or at an edge belongs to a longer run, which the rule above cuts.
LOOSE_SPACE = re.compile(rf" [{SPACE}]|[{SPACE}] |\A | \Z")
LEXICON_WORDS = 50_000


def compile_lexicon(words: dict[bytes, list[int]]) -> dict[str, np.ndarray]:
    """The minimal acyclic automaton of ``words`` as arrays.

    ``edges`` holds state * 256 + byte in rising order; ``targets`` and ``before`` give
    the state behind each edge and how many words sort before it.  ``final`` marks states
    where a word ends; word number n has ``ids[starts[n]:starts[n + 1]]``.
    """
    known: dict[tuple, int] = {}
    size: list[int] = []
    edges: list[tuple] = []
    final: list[bool] = []

    def settle(node: list) -> int:
        """The number of a finished node; equal nodes (same ending, same edges) share one."""
        shape = (node[0], *node[1])
        if shape not in known:
            known[shape] = len(size)
            size.append(node[0] + sum(size[target] for _, target in node[1]))
            edges.append(tuple(node[1]))
            final.append(node[0])
        return known[shape]

    ordered = sorted(words)
    path: list[list] = [[False, []]]
    letters: list[int] = []
    for word in [*ordered, b""]:
        shared = len(os.path.commonprefix([bytes(letters), word]))
        while len(letters) > shared:
            done = settle(path.pop())
            path[-1][1].append((letters.pop(), done))
        for letter in word[shared:]:
            letters.append(letter)
            path.append([False, []])
        if word:
            path[-1][0] = True
    root = settle(path[0])
    rows = [(state * 256 + letter, target, final[state] + sum(size[t] for _, t in edges[state][:i]))
            for state in range(len(size)) for i, (letter, target) in enumerate(edges[state])]
    table = np.array(rows, np.int64).reshape(-1, 3)
    lengths = [len(words[w]) for w in ordered]
    return {"edges": table[:, 0].copy(), "targets": table[:, 1].copy(), "before": table[:, 2].copy(),
            "final": np.array(final, np.int64), "root": np.array([root], np.int64),
            "starts": np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64),
            "ids": np.array([i for w in ordered for i in words[w]], np.int64)}


PARTS = ("edges", "targets", "before", "final", "root", "starts", "ids")


def packed_lexicon(lexicon: dict[str, np.ndarray]) -> bytes:
    sizes = np.array([len(lexicon[p]) for p in PARTS], np.int64)
    return np.concatenate([sizes, *[lexicon[p] for p in PARTS]]).tobytes()


def map_lexicon(path: str) -> dict[str, np.ndarray]:
    data = np.memmap(path, np.int64, "r")
    ends = np.cumsum(data[:len(PARTS)]) + len(PARTS)
    return {p: data[end - n:end] for p, n, end in zip(PARTS, data[:len(PARTS)], ends)}


def find(lexicon: dict[str, np.ndarray], words: list[bytes]) -> np.ndarray:
    """The number of each word in the lexicon, -1 for words it does not hold.  All words walk in step."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    text, starts = np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - lengths
    state, number = np.full(len(words), lexicon["root"][0]), np.zeros(len(words), np.int64)
    alive = np.arange(len(words)) if len(lexicon["edges"]) else np.zeros(0, np.int64)
    number[lengths == 0] = -1
    if not len(alive):
        number[:] = -1
    for step in range(int(lengths.max(initial=0))):
        alive = alive[lengths[alive] > step]
        if not len(alive):
            break
        wanted = state[alive] * 256 + text[starts[alive] + step]
        place = np.minimum(np.searchsorted(lexicon["edges"], wanted), len(lexicon["edges"]) - 1)
        hit = lexicon["edges"][place] == wanted
        number[alive[~hit]] = -1
        alive, place = alive[hit], place[hit]
        number[alive] += lexicon["before"][place]
        state[alive] = lexicon["targets"][place]
    ended = lexicon["final"][state] == 1
    return np.where(ended, number, -1)


class LexiconTokens(WordTokens):
    """Encodes texts word by word; a word is a space and what follows it up to the next space."""

    separator = " "

    def __init__(self, path: str, lexicon: dict[str, np.ndarray] | None = None):
        super().__init__(path)
        self.lexicon = lexicon
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def word(self, word: str) -> list[int]:
        return [i for piece in WORD.findall(word) for i in self.piece(piece)]

    def words(self, words: list[str]) -> list:
        if self.lexicon is None:
            return [self.word(" " + w) for w in words]
        number = find(self.lexicon, [w.encode() for w in words])
        starts, ids = self.lexicon["starts"], self.lexicon["ids"].tolist()
        first, last = starts[number].tolist(), starts[number + 1 - (number < 0)].tolist()
        return [ids[a:b] if n >= 0 else self.word(" " + w) for w, n, a, b in zip(words, number.tolist(), first, last)]

    def encode_together(self, texts: list[str]) -> Iterator[np.ndarray]:
        plain = [not LOOSE_SPACE.search(t) and not any(s in t for s in self.special) for t in texts]
        heads = [t.partition(" ") if p else (t, "", "") for t, p in zip(texts, plain)]
        rests = super().encode_together([rest for _, _, rest in heads])
        for (head, _, _), rest, p in zip(heads, rests, plain):
            if p:
                yield np.concatenate([np.array(self.word(head), np.uint32), rest])
            elif any(s in head for s in self.special):
                yield np.array(self.tokenizer.encode(head, add_special_tokens=False).ids, np.uint32)
            else:
                yield np.array(self.word(head), np.uint32)


class TokenBytes:
    """Decodes ids to text: the bytes of each token, put together and read as UTF-8."""

    def __init__(self, tokenizer):
        value = {letter: byte for byte, letter in enumerate(byte_letters())}
        vocabulary = tokenizer.get_vocab()
        spelt = [b""] * (max(vocabulary.values()) + 1)
        for piece, i in vocabulary.items():
            spelt[i] = bytes(value[c] for c in piece) if all(c in value for c in piece) else piece.encode()
        self.lengths = np.fromiter(map(len, spelt), np.int64, len(spelt))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(spelt), np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        return self.bytes[spans(self.starts[ids], self.lengths[ids])].tobytes().decode("utf-8", "replace")


def frequent_words(docs: DataFrame, text: str = "text", size: int = LEXICON_WORDS) -> list[str]:
    """Up to ``size`` of the most used words that follow a space, counted over all documents.

    Words used equally often are taken together or not at all, so the driver gets ``size``
    words at most, however many tasks count them.
    """
    words = docs.select(F.explode(F.slice(F.split(text, " "), F.lit(2), F.lit((1 << 31) - 1))).alias("word"))
    stored = scratch_path(docs.sparkSession, "word-counts")
    words.where(~F.col("word").rlike(rf"[{SPACE}]|^$") & (F.length("word") < 64)).groupBy("word").count().write.parquet(stored)
    counts = docs.sparkSession.read.parquet(stored)
    ranks = counts.groupBy("count").agg(F.count(F.lit(1)).alias("words"))  # one row per number of uses
    fitting = ranks.withColumn("total", F.sum("words").over(Window.orderBy(F.desc("count")))).where(F.col("total") <= size)
    least = fitting.agg(F.min("count")).first()[0]
    return [row["word"] for row in counts.where(F.col("count") >= least).select("word").collect()] if least else []


def share_lexicon(spark: SparkSession, words: list[str], tokenizer: str) -> str:
    """Compile ``words`` and have Spark copy the file to every executor; returns its name."""
    encoder = LexiconTokens(tokenizer)
    path = scratch_path(spark, "lexicon")
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    file = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    file.write(bytearray(packed_lexicon(compile_lexicon({w.encode(): encoder.word(" " + w) for w in words}))))
    file.close()
    spark.sparkContext.addFile(path)
    return target.getName()


def token_digests(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: how many ids, a digest of the ids and of the text decoded from them."""
    spark = docs.sparkSession
    name = share_lexicon(spark, frequent_words(docs, text), tokenizer)

    def digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = LexiconTokens(tokenizer, map_lexicon(SparkFiles.get(name)))
        decoder = TokenBytes(encoder.tokenizer)
        for batch in batches:
            rows = [(len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                     hashlib.sha256(decoder.decode(ids).encode()).hexdigest()) for ids in encoder.encode(batch["text"])]
            counts, ids, decoded = zip(*rows) if rows else ((), (), ())
            yield pd.DataFrame({"key": batch["key"], "n_tokens": counts, "ids_sha256": ids, "decoded_sha256": decoded})

    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(
        digested, f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return found.withColumnRenamed("key", key)


def byte_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document encoded to token ids and decoded again."""
    return token_digests(read_table(spark, data_dir, "documents"), byte_tokenizer())
