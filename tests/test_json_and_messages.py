"""JSON article files in three layouts, the JSON Lines export, and topic-message decoding."""

import datetime as dt
import json
import os

from pyspark.sql import DataFrame

from presslab.sources import json_records
from presslab.sources.articles_json import export_articles, read_articles_json, read_articles_jsonl, repair_article_store
from presslab.sources.json_records import json_record_texts, split_json_records
from presslab.sources.tables import SCHEMAS

# Invented article records, including nulls, an empty array and non-ASCII text.
ROWS = [
    (1, "Titulek „jedna“", "obsah\nřádek", ["Zprávy", " Domácí"], 2, "1. ledna 2020", dt.datetime(2020, 1, 1), 5),
    (2, None, "", [], None, None, None, None),
    (3, " mezera ", "x² 3÷4 {brace} \"quote\"", ["A"], 0, "2. února 2021 7:05", dt.datetime(2021, 2, 2, 7, 5, 0, 123456), 101),
]


def _as_json(row):
    keys = ["article_id", "title", "content", "category", "img_count", "original_created_date",
            "formatted_created_date", "discussion_count"]
    d = dict(zip(keys, row))
    if d["formatted_created_date"] is not None:
        d["formatted_created_date"] = d["formatted_created_date"].isoformat()
    return d


def test_split_records_handles_layouts():
    objs = [_as_json(r) for r in ROWS]
    array = "[\n" + ",\n".join(json.dumps(o, ensure_ascii=False) for o in objs) + "\n]"
    lines = "\n".join(json.dumps(o) for o in objs) + "\n"
    concat = "".join(json.dumps(o, indent=4, ensure_ascii=False) for o in objs)
    for text in (array, lines, concat):
        assert [json.loads(x) for x in split_json_records(text, objs[0])] == objs
    broken = concat + '{"article_id": 9, "title": "cut'
    pieces = split_json_records(broken, objs[0])
    assert len(pieces) == 4 and pieces[-1].startswith('{"article_id": 9')


def test_read_three_layouts_and_count_malformed(spark, tmp_dir):
    objs = [_as_json(r) for r in ROWS]
    with open(os.path.join(tmp_dir, "a.json"), "w", encoding="utf-8") as f:
        f.write("[" + json.dumps(objs[0], ensure_ascii=False) + ', {"article_id": 7, "title": tru}]')
    with open(os.path.join(tmp_dir, "b.json"), "w", encoding="utf-8") as f:
        f.write(json.dumps(objs[1]) + "\n" + '{"article_id": 8, "img_count": "many"}' + "\n")
    with open(os.path.join(tmp_dir, "c.json"), "w", encoding="utf-8") as f:
        f.write(json.dumps(objs[2], indent=2, ensure_ascii=False) + '{\n  "article_id": 9, "title": "cut')
    records, rejects = read_articles_json(spark, tmp_dir)
    assert sorted(tuple(r) for r in records.collect()) == sorted(ROWS, key=lambda r: r[0])
    assert rejects.count() == 3


def test_a_cut_anywhere_costs_one_record():
    # Records made up for the test: braces, quotes, nested objects and field names inside values.
    rows = [{"article_id": 1, "title": 'a {"title": 1} \\', "category": ["x", "{"]}, {"article_id": 2, "content": "long enough", "meta": {"title": "in"}, "more": [{}, {"k": 1}]},
            {"article_id": 3, "content": "}{ \n,]", "img_count": 3}]
    for indent, before, between, after in ((None, "[", ",\n", "]"), (None, "", "\n", "\n"), (2, "", "", "")):
        texts = [json.dumps(r, indent=indent) for r in rows]
        for victims in ((0,), (1,), (2,), (0, 1), (1, 2)):
            for at in range(20, 40):
                cut = [t[:at] if k in victims else t for k, t in enumerate(texts)]
                found = split_json_records(before + between.join(cut) + after, ["article_id", "title", "content", "category", "img_count"])
                assert len(found) == 3 and [f for k, f in enumerate(found) if k not in victims] == [t for k, t in enumerate(texts) if k not in victims]


def test_text_outside_of_records_is_reported():
    assert split_json_records('ping\n{"a": 1}\npong\n{"a": 2}\n\n{}\n17', ["a"]) == ["ping", '{"a": 1}', "pong", '{"a": 2}', "{}", "17"]
    assert split_json_records("", ["a"]) == split_json_records("[\n]\n", ["a"]) == []


def test_records_across_byte_ranges(spark, tmp_dir):
    rows = [{"x": {"a": i}, "a": "é{" * (i % 40), "b": [i]} if i % 3 else {"a": i, "b": "{}" * 300} for i in range(400)]
    for name, text in (("lines", "\n".join(map(json.dumps, rows))), ("array", json.dumps(rows)), ("joined", "".join(map(json.dumps, rows)))):
        with open(os.path.join(tmp_dir, name), "w", encoding="utf-8") as f:
            f.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = [(r["path"][-5:], r["record"]) for r in json_record_texts(spark, tmp_dir, ["a", "b"]).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(found) == sorted((name, json.dumps(r)) for name in ("lines", "array", "oined") for r in rows)


def test_few_records_are_held_as_python_texts_at_once(spark, tmp_dir, monkeypatch):
    def refused(*_):
        raise AssertionError("a whole batch of texts became Python objects")

    monkeypatch.setattr(DataFrame, "mapInPandas", refused)
    rows = [{"a": i} for i in range(3 * json_records.SLICE + 1)]
    with open(os.path.join(tmp_dir, "lines"), "w", encoding="utf-8") as f:
        f.write("\n".join(map(json.dumps, rows)))
    found = json_record_texts(spark, tmp_dir, ["a"])
    assert sorted(json.loads(r["record"])["a"] for r in found.collect()) == [r["a"] for r in rows]
    sizes = [len(part["record"]) for part in json_records.in_slices(found.select("record").toArrow().to_batches())]
    assert sum(sizes) == len(rows) and max(sizes) <= json_records.SLICE


def test_a_repaired_store_needs_no_repair(spark, tmp_dir):
    texts = [json.dumps(_as_json(r), ensure_ascii=False) for r in ROWS]
    os.mkdir(f"{tmp_dir}/crawl")
    with open(f"{tmp_dir}/crawl/a.json", "w", encoding="utf-8") as f:
        f.write("[" + ",\n".join([texts[0], texts[1][:40], texts[2]]))
    first = repair_article_store(spark, f"{tmp_dir}/crawl", f"{tmp_dir}/one")
    again = repair_article_store(spark, f"{tmp_dir}/one/articles", f"{tmp_dir}/two")
    assert sorted(map(tuple, first.collect())) == [(*ROWS[0], 1), (*ROWS[2], 1)]
    assert sorted(map(tuple, again.collect())) == [(*ROWS[0], 0), (*ROWS[2], 0)]
    assert [r["record"] for r in spark.read.parquet(f"{tmp_dir}/one/rejects").collect()] == [texts[1][:40].rstrip()]


def test_export_round_trip_and_append(spark, tmp_dir):
    df = spark.createDataFrame(ROWS * 5, SCHEMAS["articles"])
    out = os.path.join(tmp_dir, "export")
    back = export_articles(spark, df, out, max_records=4)
    assert sorted(tuple(r) for r in back.collect()) == sorted(ROWS * 5, key=lambda r: r[0])
    files = [f for f in os.listdir(out) if f.endswith(".json")]
    for f in files:
        with open(os.path.join(out, f), encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        assert len(lines) <= 4
        assert any("„jedna“" in x for x in lines) or not any("jedna" in x for x in lines)
    export_articles(spark, df, out, max_records=4)
    assert read_articles_jsonl(spark, out).count() == 30
