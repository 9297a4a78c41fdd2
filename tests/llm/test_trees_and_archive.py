"""Ranked search, the conversation tree and the web archive against brute force.

All texts, turns and pages are made up for the tests.
"""

import gzip
import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from rawform.llm import conversation_trie, lexical_search, web_archive

WORDS = "red Blue 7up café naïve GREEN low high x9 über the a of".split()


def _terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in found]


def _ranked(docs, items, k):
    docs = [(i, Counter(_terms(t))) for i, t in docs]
    docs = [(i, c, sum(c.values())) for i, c in docs if c]
    n_docs, length = len(docs), sum(n for *_, n in docs)
    having = Counter(t for _, c, _ in docs for t in c)
    rows = []
    for item, text in set(items):
        scores = []
        for doc_id, counts, n in docs:
            m = 10 + 90 * n * n_docs // length
            scores.append((-sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1)))
                * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                for t in set(_terms(text)) & set(counts)
            ), doc_id is None, doc_id))
        best = sorted(s for s in scores if s[0])[:k]
        rows += [(item, rank, s[2], -s[0]) for rank, s in enumerate(best, 1)]
    return Counter(rows)


@pytest.mark.parametrize("block_terms", [16_000, 3])
def test_ranked_search_equals_scoring_every_pair(spark, block_terms):
    rng = random.Random(3)
    docs = [(i, "-".join(rng.choices(WORDS, k=rng.randint(1, 30)))) for i in range(300)]
    docs += [(7, docs[7][1]), (None, docs[9][1]), (400, None), (401, ""), (402, "?! _"), (403, "low " * 50_000)]
    items = [(i, " ".join(rng.choices(WORDS, k=4))) for i in range(20)]
    items += [items[0], (50, None), (51, "unheard"), (None, "café"), (52, "CAFÉ cafÉ the")]
    found = lexical_search.rank_documents(
        spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score int, rank string").repartition(3),
        spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int"),
        k=10, block_terms=block_terms,
    )
    assert Counter(map(tuple, found.collect())) == _ranked(docs, items, 10)


def test_ranked_search_of_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red")], "item_id long, text string")
    assert lexical_search.rank_documents(docs, items).count() == 0
    assert lexical_search.rank_documents(items.toDF("doc_id", "text"), items.limit(0)).count() == 0


def _tree(conversations):
    """Nodes by walking every beginning of every conversation."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        again = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + again
    rows = set()
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(ids), len(node), parent, len(ids), len(children[node]), leaves[node],
                  saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("columns", [2, 16])
def test_conversation_tree_equals_walking_every_beginning(spark, monkeypatch, columns):
    monkeypatch.setattr(conversation_trie, "COLUMNS_AT_ONCE", columns)
    rng = random.Random(4)
    said = [("user", "hi"), ("assistant", "héllo"), (None, "hi"), ("user", None), ("", "")]
    talks = {c: [rng.choice(said) for _ in range(rng.choice([1, 2, 2, 3, 5, 9]))] for c in range(400)}
    talks |= {c: said[:3] for c in range(400, 700)} | {900: said * 30, 901: said * 30 + said[:1]}
    rows = [(c, place or None, *turn, 0) for c, turns in talks.items() for place, turn in enumerate(turns)]
    rows += [(None, 1, "user", "lost", 0)]
    expected = {c: tuple((r or "", t or "") for r, t in turns) for c, turns in talks.items()}
    expected |= {950: (), 951: ()}
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    everyone = spark.createDataFrame([(c,) for c in expected], "conv_id long")
    found = conversation_trie.prefix_tree(turns.repartition(5), everyone).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == _tree(expected)


def test_conversation_tree_without_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie.prefix_tree(none).count() == 0
    one = conversation_trie.prefix_tree(none, spark.createDataFrame([(5,)], "conv_id long"))
    assert [r[:7] for r in one.collect()] == [(5, 0, None, 1, 0, 1, 0)]


LONG = "<p>é" + "text " * 300
PAGES = [
    (1, "http://a.example/", LONG, "x"), (2, "http://b.example/\r\nX: y", LONG, "x"),
    (3, None, LONG + "\r\n\r\nWARC/1.1\r\n", "x"), (4, "http://d.example/", None, None),
    (5, "http://e.example/", "", "x"), (6, "http://f.example/", "short", "x"),
    (7, "http://g.example/", "short", "x"), (9, "http://i.example/", LONG, "x"),
    (9, "http://i.example/", LONG, "x"), (None, "http://j.example/", LONG, "x"),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("archive") / "pages")
    schema = "page_id long, url string, html string, sha256 string"
    web_archive.archive_pages(spark.createDataFrame(PAGES, schema).repartition(3), path)
    return path


def test_archive_returns_every_page_and_stores_each_payload_once(spark, archive):
    rows = web_archive.read_archive(spark, archive).collect()
    found = Counter((r.page_id, bytes(r.payload), r.record_type, r.refers_to) for r in rows)
    expected = Counter(
        (i, (html or "").encode(), *(("revisit", 9) if html == LONG and i != 9 else ("response", None)))
        for i, _, html, _ in PAGES
    )
    assert found == expected
    assert all(r.payload_digest == hashlib.sha1(r.payload).hexdigest() for r in rows)
    stored = spark.read.parquet(f"{archive}/payloads").collect()
    assert len(stored) == len({html or "" for _, _, html, _ in PAGES})


def test_archive_as_warc_files(spark, archive, tmp_path):
    web_archive.write_warc_files(web_archive.read_archive(spark, archive), str(tmp_path / "warc"))
    records = []
    for file in Path(tmp_path / "warc").glob("*.gz"):
        rest = gzip.decompress(file.read_bytes())
        while rest:
            header, _, rest = rest.partition(b"\r\n\r\n")
            fields = dict(line.split(b": ", 1) for line in header.split(b"\r\n")[1:])
            size = int(fields[b"Content-Length"])
            records.append((fields, rest[:size]))
            assert rest[size : size + 4] == b"\r\n\r\n"
            rest = rest[size + 4 :]
    assert len(records) == len(PAGES)
    responses = {f[b"WARC-Record-ID"] for f, _ in records if f[b"WARC-Type"] == b"response"}
    for fields, block in records:
        payload = block.partition(b"\r\n\r\n")[2]
        if fields[b"WARC-Type"] == b"revisit":
            assert payload == b"" and fields[b"WARC-Refers-To"] in responses
        else:
            digest = hashlib.sha1(payload).hexdigest()
            assert fields[b"WARC-Payload-Digest"] == b"sha1:" + digest.encode()


def test_damaged_archive_fails(spark, archive, tmp_path):
    payloads = spark.read.parquet(f"{archive}/payloads")
    spark.read.parquet(f"{archive}/records").write.parquet(str(tmp_path / "a/records"))
    payloads.selectExpr("sha256", "cast('other' as binary) payload").write.parquet(str(tmp_path / "a/payloads"))
    with pytest.raises(PySparkException, match="damaged payload"):
        web_archive.read_archive(spark, str(tmp_path / "a")).collect()
    payloads.limit(1).write.parquet(str(tmp_path / "b/payloads"))
    spark.read.parquet(f"{archive}/records").write.parquet(str(tmp_path / "b/records"))
    with pytest.raises(PySparkException, match="missing payload"):
        web_archive.read_archive(spark, str(tmp_path / "b")).collect()


def test_archive_of_no_pages(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    web_archive.archive_pages(none, str(tmp_path / "none"))
    assert web_archive.read_archive(spark, str(tmp_path / "none")).count() == 0
