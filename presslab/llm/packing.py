"""Order-preserving packing of documents into training windows.

Documents stay in their stored order.  Within a block of consecutive documents, dynamic
programming chooses where windows end: at the end of a document, at the end of a
sentence, or, where no such place lies within reach, inside a long sentence.  The cost is
the padding of every window plus a penalty for each document or sentence that a cut
breaks.  The best earlier cut for each place is the smallest entry of a sliding window,
which a queue of rising costs gives in constant time.

Each task packs the rows it reads, block by block, so nothing is shuffled and memory is
bounded by a block or by the longest document.  A null text counts as empty.  Repeated
rows are packed as often as they occur.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslab.llm.tokens import WordTokens
from presslab.sources.tables import read_table

WINDOW = 4096
END_OF_DOCUMENT = 2
SENTENCE_PENALTY, INSIDE_PENALTY = 8, 64
BLOCK_TOKENS = 1 << 21
PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def best_cuts(places: np.ndarray, penalties: np.ndarray, window: int) -> list[int]:
    """Ends of windows among ``places`` (rising, the last one is the end of the text).

    No two neighbouring places, nor 0 and the first, lie more than ``window`` apart.
    A window from a to b costs window - (b - a), plus the penalty of ending at b.
    """
    at, extra = [0, *places.tolist()], [0, *penalties.tolist()]
    cost, back = [0] * len(at), [0] * len(at)
    queue: deque[tuple[int, int]] = deque([(0, 0)])
    for j in range(1, len(at)):
        while at[queue[0][1]] < at[j] - window:
            queue.popleft()
        least, back[j] = queue[0]
        cost[j] = least + window - at[j] + extra[j]
        value = cost[j] + at[j]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    ends, j = [], len(at) - 1
    while j:
        ends.append(at[j])
        j = back[j]
    return ends[::-1]


def candidates(ids: np.ndarray, document_ends: np.ndarray, sentence_end: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a window may end, with their penalties."""
    penalty = np.full(len(ids) + 1, -1, np.int32)
    penalty[np.flatnonzero(sentence_end[ids]) + 1] = SENTENCE_PENALTY
    penalty[document_ends] = 0
    places = np.flatnonzero(penalty[1:] >= 0) + 1
    gaps = np.diff(places, prepend=0)
    step = window // 4
    if (gaps > step).any():  # sentences too long to wait for their end
        long = gaps > step
        count = (gaps[long] - 1) // step
        inner = np.repeat(places[long] - gaps[long], count) + step * (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + 1)
        penalty[inner] = INSIDE_PENALTY
        places = np.flatnonzero(penalty[1:] >= 0) + 1
    return places, penalty[places]


def pack_block(keys: list, texts: list[np.ndarray], sentence_end: np.ndarray, window: int, first_sequence: int) -> tuple[pd.DataFrame, int]:
    """Pieces of one block of documents, and the number of windows used."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ids, ends = np.concatenate(texts), np.cumsum(sizes)
    cuts = np.array(best_cuts(*candidates(ids, ends, sentence_end, window), window), np.int64)
    edges = np.unique(np.concatenate([[0], ends, cuts]))
    start, stop = edges[:-1], edges[1:]
    owner, sequence = np.searchsorted(ends, start, "right"), np.searchsorted(cuts, start, "right")
    opened = np.concatenate([[0], cuts])[sequence]
    raw = ids.astype("<u4")
    return pd.DataFrame({
        "key": [keys[i] for i in owner], "start": start - (ends - sizes)[owner], "length": stop - start,
        "ids_crc32": [zlib.crc32(raw[a:b]) for a, b in zip(start, stop)], "doc_tokens": sizes[owner],
        "sequence_id": first_sequence + sequence, "offset": start - opened}), len(cuts)


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", window: int = WINDOW,
         block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per piece of a document: where it starts, how long it is, and its place in a window.

    ``tokenizer`` is the path of a tokenizers file on every worker.
    """
    kind = docs.schema[key].dataType.simpleString()

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        encoder = WordTokens(tokenizer)
        vocabulary = encoder.tokenizer.get_vocab()
        sentence_end = np.zeros(max(vocabulary.values()) + 1, bool)
        sentence_end[[i for piece, i in vocabulary.items() if piece.removesuffix("</w>")[-1:] in (".", "!", "?")]] = True
        sequence = TaskContext.get().partitionId() << 40
        keys, texts, held = [], [], 0
        for batch in batches:
            for k, ids in zip(batch["key"], encoder.encode(batch["text"])):
                texts.append(np.append(ids, np.uint32(END_OF_DOCUMENT)))
                keys.append(k)
                held += len(texts[-1])
                if held >= block_tokens:
                    pieces, used = pack_block(keys, texts, sentence_end, window, sequence)
                    yield pieces
                    sequence, keys, texts, held = sequence + used, [], [], 0
        if keys:
            yield pack_block(keys, texts, sentence_end, window, sequence)[0]

    pieces = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(packed, f"key {kind}, {PIECES}")
    return pieces.withColumnRenamed("key", key)


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document packed into windows of 4,096 tokens."""
    return pack(read_table(spark, data_dir, "documents"), word_tokenizer())
