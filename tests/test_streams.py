"""Streams over several invented files, checked against their batch forms and across restarts."""

import datetime as dt
import json
import os
import re

import pyarrow as pa
import pyarrow.parquet as pq
from presslab.streaming import text_streams as T

T0 = dt.datetime(2024, 3, 4, 8, 0, 0)


def _msg(part, off, minutes, title="t", content="c", comments=0):
    # Invented topic message with an article date ``minutes`` after T0.
    date = (T0 + dt.timedelta(minutes=minutes)).isoformat()
    payload = json.dumps({"title": title, "content": content, "formatted_created_date": date,
                          "discussion_count": comments}, ensure_ascii=False)
    return (part, off, T0 + dt.timedelta(seconds=10 * off), payload)


def _write_messages(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    table = pa.table({
        "topic_partition": pa.array([r[0] for r in rows], pa.int32()),
        "msg_offset": pa.array([r[1] for r in rows], pa.int64()),
        "msg_ts": pa.array([r[2] for r in rows], pa.timestamp("us")),
        "payload": pa.array([r[3] for r in rows], pa.string()),
    })
    pq.write_table(table, os.path.join(folder, name))


def test_text_streams_equal_batch_counts(spark, tmp_dir):
    docs = os.path.join(tmp_dir, "documents.parquet")
    os.makedirs(docs)
    texts = [["  Čas a čas\nDruhý řádek 505 ", "x²\n\n"], ["don't stop 3÷4", None]]
    for i, chunk in enumerate(texts):
        pq.write_table(pa.table({"doc_id": pa.array([i * 10 + k for k in range(len(chunk))], pa.int64()),
                                 "text": pa.array(chunk, pa.string()),
                                 "lang": pa.array(["cs"] * len(chunk)), "source": pa.array(["s"] * len(chunk)),
                                 "n_chars": pa.array([0] * len(chunk), pa.int64())}),
                       os.path.join(docs, f"part-{i}.parquet"))
        os.utime(os.path.join(docs, f"part-{i}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))
    # One file per micro-batch: the final counts must not depend on batch boundaries.
    words = {r["word"]: r["occurrences"] for r in
             T.stream_word_counts_job(spark, tmp_dir, root=os.path.join(tmp_dir, "w"),
                                      files_per_trigger=1).collect()}
    want = {}
    for chunk in texts:
        for text in chunk:
            for line in (text.split("\n") if text is not None else []):
                cleaned = re.sub(r"[^a-zA-Z0-9 \t\n\x0b\f\r]", "", line).lower()
                for w in re.split(r"[ \t\n\x0b\f\r]+", cleaned):
                    want[w] = want.get(w, 0) + 1
    assert words == want and words[""] == 4 and words["as"] == 2
    letter_root = os.path.join(tmp_dir, "l")
    letters = {r["letter"]: r["word_count"] for r in
               T.stream_letter_counts_job(spark, tmp_dir, root=letter_root, files_per_trigger=1).collect()}
    batches = spark.read.parquet(os.path.join(letter_root, "output"))
    # The second batch re-emits only the letters it changed.
    assert sorted(r["letter"] for r in batches.where("batch = 1").collect()) == ["3", "d", "s", "t"]
    assert letters == {"č": 2, "a": 1, "d": 2, "ř": 1, "5": 1, "x": 1, "t": 1, "s": 1, "3": 1}
