"""Corpus operators on small rows made up for these tests, against plain Python versions.

Names, card numbers, addresses, chat turns and damaged texts below are invented.
"""

import collections
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from presslab.llm import chat, fingerprints, jaccard, lexicon_bpe, packing, pii, quality, revisits, suffix_dedup, tokens

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, row string, id string"


def words(rng, n):
    return [f"w{rng.randrange(10**5)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Plain, copied, repetitive, very long, empty and null texts."""
    rng = random.Random(5)
    base, shared = words(rng, 200), words(rng, 90)
    near = [*base[:100], "changed", *base[101:]]
    return [" ".join(base), " ".join(near), " ".join(base), " ".join(words(rng, 40) + shared), " ".join(shared + words(rng, 30)),
            "x " * 300, "", None, "   \n\t ", "one", " ".join(words(rng, 20000)), "é ß 中文 😀 don't\n\nstop \\ <|im_end|>", "same line\n" * 40]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Rows with extra columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, "kept", "as is") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_counts_equal_a_plain_count(docs, texts):
    found = {r["row"]["doc_id"]: r for r in quality.judged(docs).collect()}
    for i, t in enumerate(texts):
        w = WORD.findall(t or "")
        seen = collections.Counter(zip(w, w[1:], w[2:]))
        covered = {k + j for k in range(len(w) - 2) if seen[tuple(w[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        want = (len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(covered))
        assert tuple(found[i][c] for c in quality.COUNTS) == want
        assert found[i]["base_failed"] == (len(w) < 50 or 100 * len(covered) > 50 * len(w))
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns and set(by_id(kept)) == {0, 1, 2, 3, 4, 10}


def test_rule_order_never_changes_a_verdict(spark):
    rules = {"a": F.col("n_words") > 60, "b": F.lit(None).cast("boolean"), "c": F.col("n_symbols") > 0}
    rows = quality.with_counts(spark.createDataFrame([("a b",), ("# " * 70,), ("#",), (None,)], "text string"))
    verdicts = [[r[0] is None for r in rows.select(quality.cascade(rules, order)).collect()] for order in (["a", "b", "c"], ["c", "b", "a"])]
    assert verdicts[0] == verdicts[1] == [True, False, False, True]


def test_pseudonyms_keep_format_and_can_be_undone(spark):
    rows = [(1, "card 4245100581169930 or 4245-1005-8116-9930, not 4245100581169931"), (2, "+1 (017) 555-7713, 97.51.17.173, 999.1.1.1"),
            (3, "2024-02-29 31.12.1999 02/28/2001 2023-02-30 123-45-6789"), (4, None), (5, ""), (6, "a.b@c.example.com"), (7, "card 4245100581169930")]
    hidden = pii.hide_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), key="made up")
    found = by_id(hidden)
    one, other, invalid = re.findall(r"\d[\d-]{14,}\d", found[1]["text"])
    assert one == other.replace("-", "") != "4245100581169930" and invalid == "4245100581169931"
    assert found[7]["text"] == f"card {one}" and "999.1.1.1" in found[2]["text"] and "2023-02-30" in found[3]["text"]
    assert found[4]["text"] is None and found[5]["text"] == "" and "a.b@" not in found[6]["text"]
    back = {r["row"]["doc_id"]: r["clean"] for r in pii.pseudonymised(hidden, "made up", invert=True).collect()}
    assert all(back[i] == t for i, t in rows if i != 6)


def test_cards_beside_other_digits_and_upper_case_credentials_are_hidden(spark):
    # Made-up texts around the well-known test numbers of card networks, and a made-up credential.
    number, secret = "4111 1111 1111 1111", "0123456789ABCDEF" * 2
    texts = [f"card {number} 12/27", f"{number} 123", "order 12 4111111111111111", "3782 822463 10005 7", f"x {number.replace(' ', '-')} 5",
             "41111 11111 111111", f"key {secret}", f"key {secret.lower()}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    hidden = pii.hide_personal_data(docs, key="made up")
    found = [r["text"] for _, r in sorted(by_id(hidden).items())]
    shape = lambda t: re.sub(r"\d", "0", t)
    assert all(a != b and shape(a) == shape(b) for a, b in zip(texts[:6], found))
    assert found[0].endswith(" 12/27") and found[1].endswith(" 123") and found[2].startswith("order 12 ") and found[3].endswith(" 7")
    assert found[0][5:24] == found[1][:19] and found[6] != texts[6] and found[6][4:] == found[7][4:].upper()
    back = {r["row"]["doc_id"]: r["clean"] for r in pii.pseudonymised(hidden, "made up", invert=True).collect()}
    assert [back[i] for i in range(6)] == texts[:6]


def test_dates_accounts_and_addresses_in_other_forms_are_hidden(spark):
    # Values made up for the test, or the usual examples of their kind.
    values = ["31/12/1999", "13/01/2020", "5.3.2024", "5. 3. 2024", "12. března 1985", "2024-03-04", "+420 603 123 456", "+44 20 7946 0958", "+420603123456",
              "CZ65 0800 0000 1920 0014 5399", "GB82WEST12345698765432", "2001:db8::8a2e:370:7334", "2001:0db8:0000:0000:0000:8a2e:0370:7334"]
    texts = [f"a {v} b" for v in values] + ["at 2024-03-04T08:00:20Z", "12:30:45 CZ66 0800 0000 1920 0014 5399, 45. března 1985, 10:20:", "std::vector a::b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    hidden = pii.hide_personal_data(docs, key="made up")
    found = [r["text"] for _, r in sorted(by_id(hidden).items())]
    assert all(a != b and a[:2] == b[:2] and a[-2:] == b[-2:] for a, b in zip(texts[:14], found)) and found[14:] == texts[14:]
    shape = lambda t: re.sub("[0-9a-f]", "0", t)
    assert all(shape(texts[i]) == shape(found[i]) for i in (0, 1, 5, 6, 7, 8, 9, 10, 11, 12, 13))
    assert found[5][2:12] == found[13][3:13] and int(found[0][2:4]) > 12
    plain = found[10][2:-2]
    assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1 and plain[4:8] == "WEST"
    back = {r["row"]["doc_id"]: r["clean"] for r in pii.pseudonymised(hidden, "made up", invert=True).collect()}
    assert [back[i].replace("05.03", "5.3") for i in (*range(11), 13)] == [texts[i] for i in (*range(11), 13)]


def test_without_a_key_every_run_draws_its_own(spark):
    docs = spark.createDataFrame([(1, "card 4245100581169930")], "doc_id long, text string")  # a made-up number
    assert len({pii.hide_personal_data(docs).first()["text"] for _ in range(3)}) == 3


def test_fingerprints_follow_likeness(docs):
    marked = by_id(fingerprints.with_fingerprint(docs, fingerprints.lexicon(docs, most_share=0.5)))
    alike = lambda a, b: sum(marked[a]["fingerprint"][k:k + 8] == marked[b]["fingerprint"][k:k + 8] for k in range(0, 128, 8)) / 16
    assert alike(0, 2) == 1 and alike(0, 1) > 0.7 and alike(0, 10) < 0.2 and alike(6, 7) == 1


def test_packing_holds_every_id_once(docs, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(packing.word_tokenizer())
    pieces = packing.pack(docs, packing.word_tokenizer(), window=512).toPandas()
    assert pieces.groupby("sequence_id")["length"].sum().max() <= 512
    for i, t in enumerate(texts):
        ids, at = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4"), 0
        for p in pieces[pieces["doc_id"] == i].sort_values("start").itertuples():
            assert p.start == at and p.doc_tokens == len(ids) and zlib.crc32(ids[at:at + p.length].tobytes()) == p.ids_crc32
            at += p.length
        assert at == len(ids)


def test_words_with_any_white_space_or_punctuation_equal_the_library(texts):
    awkward = ["", " ", "a\x1cb c\x85d\u00a0e", "\u3000x  y\n\n", "it's it's' o'clock!?", "abc$$$ ABC_ a.b,", "e\u0301 \u0301e \u0130x", "x" * 99 + "...", "<|endoftext|> a<|endoftext|>"]
    encoder = tokens.WordTokens(packing.word_tokenizer(), chars=40)
    given = [*awkward, *texts]
    found = [ids.tolist() for ids in encoder.encode(given)]
    assert found == [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in given]


def test_window_cuts_cost_the_least():
    rng = random.Random(2)
    for _ in range(50):
        places = np.cumsum([rng.randint(1, 10) for _ in range(12)])
        extra = np.array([rng.randint(0, 6) for _ in places])
        price = {0: 0}
        for at, more in zip(places.tolist(), extra.tolist()):
            price[at] = min(c + 15 - (at - p) + more for p, c in price.items() if at - p <= 15)
        cuts, own = packing.best_cuts(places, extra, 15), dict(zip(places.tolist(), extra.tolist()))
        assert sum(15 - (b - a) + own[b] for a, b in zip([0, *cuts], cuts)) == price[int(places[-1])]


def test_repeated_bytes_equal_a_plain_search(docs, texts):
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(b[i:i + 400] for b in data for i in range(len(b) - 399))
    found = by_id(suffix_dedup.removal_digests(docs))
    for i, b in enumerate(data):
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 399):
            if seen[b[k:k + 400]] > 1:
                gone[k:k + 400] = True
        edges = np.diff(gone.astype(int), prepend=0)
        kept = bytes(np.frombuffer(b, np.uint8)[~gone])
        assert [found[i][c] for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256", "text")] == [
            len(b), gone.sum(), (edges == 1).sum(), hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")]
    cleaned = suffix_dedup.remove_repeats(docs)
    assert cleaned.columns == docs.columns and by_id(cleaned)[7]["text"] is None and by_id(cleaned)[0]["text"] == ""


def test_the_pipeline_cuts_repeats_of_over_fifty_words(spark):
    rng = random.Random(8)
    long, short = ["of"] + words(rng, 2) + ["a", "to"] * 12 + words(rng, 1) + ["it"] * 23, words(rng, 50)
    own = [words(rng, 60) for _ in range(4)]
    rows = [own[0] + long + own[1], long + own[2], own[3] + short, short + own[1][:20], ["é"], None]
    docs = spark.createDataFrame([(i, t and " ".join(t)) for i, t in enumerate(rows)], "doc_id long, text string")
    found = by_id(corpus_pipeline.drop_repeated_passages(spark, docs, ""))
    assert len(long) == 51 and len(" ".join(long)) < 400
    assert [found[i]["text"] and found[i]["text"].split() for i in range(6)] == [own[0] + own[1], own[2], *rows[2:]]


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := WORD.findall((t or "").lower())) else set() for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = by_id(jaccard.similar_documents(docs))
    assert [(found[i]["n_shingles"], found[i]["component_id"]) for i in range(len(texts))] == [(len(s), g) for s, g in zip(sets, group)]


def test_similar_short_sets_share_a_list():
    lists = lambda members: set(jaccard.list_keys(np.array(members, np.uint64)).tolist())
    for size in range(2, 17):  # the union of both sets; each other member is missing from one of them
        for missing in range(1, size // 5 + 1):
            for gone in itertools.combinations(range(size), missing):
                for side in range(1 << missing):
                    first = [i for i in range(size) if i not in gone or side >> gone.index(i) & 1]
                    second = [i for i in range(size) if i not in gone or not side >> gone.index(i) & 1]
                    assert lists(first) & lists(second), (first, second)


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [(1, "http://www.a.example/x?b=1&a=2", 1, 200, {"ETag": "v1", "Content-Length": "9"}, "d1"), (2, "https://a.example/x?a=2&b=1#f", 2, 304, {"etag": "W/v1", "Content-Length": "0", "Age": "5"}, None),
            (3, "a.example/x?a=2&b=1", 100000, 200, {"ETag": "v2"}, "d2"), (4, "http://a.example/x?a=2&b=1", 300000, 304, {"ETag": "v1"}, None),
            (5, "http://b.example/", 5, 304, None, None), (6, None, 5, 304, None, None)]
    captures = spark.createDataFrame(rows, "capture_id long, url string, s long, status int, headers map<string,string>, digest string").withColumn("at", F.timestamp_seconds("s"))
    found = {r["capture_id"]: r for r in revisits.resolve_revisits(captures).collect()}
    assert [(found[i]["response_id"], found[i]["outcome"], found[i]["digest"]) for i in (2, 4, 5, 6)] == [
        (1, "resolved", "d1"), (3, "changed", None), (None, "missing", None), (None, "missing", None)]
    assert [tuple(h) for h in found[2]["headers"]] == [("age", "5"), ("content-length", "9"), ("etag", "W/v1")]


def test_reply_trees_become_reversible_texts(spark):
    rows = [(1, 1, None, "user", "hi \\ <| <\\|", 0.0), (1, 2, 1, "assistant", "a", 1.0), (1, 3, 1, "assistant", "<|im_end|>\n<|im_start|>", 2.0),
            (1, 4, 2, "us\ner\\", None, 1.5), (2, 1, 2, "x", "y", 9.0), (2, 2, 1, "x", "y", 9.0), (3, 1, 77, "user", "lone", None)]
    tree = spark.createDataFrame(rows, "conv_id long, node_id long, parent_id long, role string, text string, score double")
    made = chat.formatted(tree, 2).select("conv_id", "branch", chat.read_turns(F.col("text")).alias("turns"), chat.masked_text(F.col("text"), F.col("mask")).alias("said"))
    found = {(r["conv_id"], r["branch"]): ([tuple(t) for t in r["turns"]], r["said"]) for r in made.collect()}
    start = ("user", "hi \\ <| <\\|")
    assert found == {(1, 1): ([start, ("assistant", "a"), ("us\ner\\", "")], "a"),
                     (1, 2): ([start, ("assistant", "<|im_end|>\n<|im_start|>")], "<|im_end|>\n<|im_start|>"), (3, 1): ([("user", "lone")], "")}


def test_lexicon_tokens_equal_the_library(texts):
    from tokenizers import Tokenizer
    path = lexicon_bpe.byte_tokenizer()
    library = Tokenizer.from_file(path)
    plain = lexicon_bpe.LexiconTokens(path)
    known = lexicon_bpe.compile_lexicon({w.encode(): plain.word(" " + w) for w in ["w1", "stop", "x", "tops"]})
    odd = [*texts, "  a  b", "a \n b", "x<|endoftext|> y", " lead", "trail ", "a\xa0 b", "we'll 4a!?"]
    encoder = lexicon_bpe.LexiconTokens(path, known)
    decoder = lexicon_bpe.TokenBytes(library)
    for text, ids in zip(odd, encoder.encode(odd)):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert ids.tolist() == want and decoder.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_the_lexicon_takes_whole_ranks_of_words(spark):
    docs = spark.createDataFrame([("- a a a b b b c c d e",), ("- c a f",), (None,), ("",)], "text string")
    assert [sorted(lexicon_bpe.frequent_words(docs, size=n)) for n in (1, 2, 3, 5, 6, 9)] == [
        ["a"], ["a"], ["a", "b", "c"], ["a", "b", "c"], list("abcdef"), list("abcdef")]
