"""Cutting files of JSON objects into records, wherever a broken record leaves off.

Files may hold one JSON array, one object per line, or objects with nothing between them,
and may be larger than a task can hold.  Spark reads them in byte ranges, split at every
opening brace.  In a piece that follows a brace, a record begins where

* the record before it is complete, or
* the piece starts with the name of a declared field.  Inside a string this cannot happen,
  since quotes are escaped there, so a record that was cut off anywhere, even within a
  string, ends where the next one begins.  An object inside a record that starts this way
  is told apart by what follows it, the next field or the end of the record, unless it
  holds further objects.

What a range holds before its first record belongs to the last record of the range before,
so these ends are put together in a second, small step.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslab.session import scratch_path

BETWEEN = " \t\r\n,[]\ufeff"
FIELD = re.compile(r'\s*"([^"\\]*)"\s*:')
FOLLOWS = re.compile(r'\s*(\}|,\s*")')
SLICE = 256
STORED = pa.schema([("path", pa.string()), ("start", pa.int64()), ("part", pa.string()), ("record", pa.string())])


def in_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    """The columns of ``SLICE`` rows at a time, so that few texts of a batch are Python objects at once."""
    for batch in batches:
        for first in range(0, batch.num_rows, SLICE):
            yield batch.slice(first, SLICE).to_pydict()


def end_of_object(text: str) -> int:
    """Where the object at the start of the text ends; 0 if it is not complete."""
    try:
        return json.JSONDecoder().raw_decode(text)[1]
    except ValueError:
        return 0


def begins_record(piece: str, names: frozenset[str]) -> bool:
    """Whether a piece starts a record even though the one before it is incomplete."""
    field = FIELD.match(piece)
    if not field or field[1] not in names:
        return False
    end = end_of_object("{" + piece)
    return not (end and FOLLOWS.match(piece, end - 1))


def is_complete(pieces: list[str]) -> bool:
    return pieces[-1].rstrip(BETWEEN).endswith("}") and end_of_object("{" + "{".join(pieces)) > 0


def in_records(pieces: Iterable[str], names: frozenset[str]) -> Iterator[list[str]]:
    """Pieces in order, grouped by the record they belong to; the first one begins a record."""
    current: list[str] = []
    for piece in pieces:
        if current and (begins_record(piece, names) or is_complete(current)):
            yield current
            current = []
        current.append(piece)
    if current:
        yield current


def loose(text: str) -> list[str]:
    """Lines outside of any object."""
    return [line for line in text.strip(BETWEEN).splitlines() if line.strip(BETWEEN)]


def record_texts(pieces: list[str]) -> list[str]:
    """The record that the pieces make up, then whatever stands after it."""
    text = "{" + "{".join(pieces)
    if (short := text.rstrip(BETWEEN)).endswith("}"):
        return [short]
    if end := end_of_object(text):
        return [text[:end], *loose(text[end:])]
    return [re.sub(r"\s*,?\s*$", "", text)]


def split_json_records(text: str, names: Iterable[str]) -> list[str]:
    """The records of one text, broken ones included."""
    before, *pieces = text.split("{")
    return loose(before) + [t for record in in_records(pieces, frozenset(names)) for t in record_texts(record)]


def json_record_texts(spark: SparkSession, path: str, names: Iterable[str]) -> DataFrame:
    """(path, record): the text of every record, whole or broken, of the files at ``path``.

    ``names`` are the fields that records may have.  The texts are stored once below the
    shared checkpoint folder, because whole records, broken ones and the ends of the byte
    ranges are all taken from them.
    """
    known = frozenset(names)

    def split_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, current, opened = None, [], False
        found: list[tuple] = []

        def close() -> None:
            if current:
                found.append((*place, "end" if opened else "start", "{".join(current)))

        def flushed() -> pa.RecordBatch:
            rows = [dict(zip(STORED.names, row)) for row in found]
            found.clear()
            return pa.RecordBatch.from_pylist(rows, STORED)

        for rows in in_slices(batches):
            for path, start, piece in zip(rows["path"], rows["start"], rows["value"]):
                if (path, start) != place:
                    close()
                    place, current, opened = (path, start), [], start == 0
                    if opened:  # what stands before the first brace of a file
                        found.extend((path, start, "record", t) for t in loose(piece))
                        continue
                if begins_record(piece, known) or opened and current and is_complete(current):
                    if opened and current:
                        found.extend((path, start, "record", t) for t in record_texts(current))
                    else:
                        close()
                    current, opened = [], True
                current.append(piece)
            yield flushed()
        close()
        yield flushed()

    def join_ranges(ends: pd.DataFrame) -> pd.DataFrame:
        texts: list[str] = []
        for part, text in ends.sort_values(["start", "part"], ascending=[True, False])[["part", "record"]].itertuples(index=False):
            if part == "end" or not texts:
                texts.append(text)
            else:
                texts[-1] += "{" + text
        records = [t for text in texts for record in in_records(text.split("{"), known) for t in record_texts(record)]
        return pd.DataFrame({"path": ends["path"].iloc[0], "record": records})

    pieces = spark.read.option("lineSep", "{").text(path).select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"))
    stored = scratch_path(spark, "json-records")
    pieces.mapInArrow(split_ranges, "path string, start long, part string, record string").write.parquet(stored)
    parts = spark.read.parquet(stored)
    whole = parts.where("part = 'record'").select("path", "record")
    return whole.unionByName(parts.where("part <> 'record'").groupBy("path").applyInPandas(join_ranges, "path string, record string"))
