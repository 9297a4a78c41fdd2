"""Text operators against brute force, on small rows made up for the tests."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rawform.llm import (
    code_search, decontamination, packing, page_text, private_data, quality,
    repeats, simhash, toxicity,
)
from rawform.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, score string, row string"
RNG = random.Random(5)
SYLLABLES = "ba co di fu ge ho ji ka lo mu ne pi ra su te".split()


def prose(words: int) -> str:
    return " ".join(
        "".join(RNG.choices(SYLLABLES, k=RNG.randint(1, 4))) for _ in range(words)
    )


BASE = [prose(60) for _ in range(12)]
# Odd rows: null and empty texts, a null id, repeated rows and ids, copies with small
# changes, one very long text and columns whose names the operators also use.
ROWS = (
    [(i, t, "x", "y") for i, t in enumerate(BASE)]
    + [(20, None, None, None), (21, "", "x", None), (None, BASE[0], "x", "y"), (22, " \n\t", "", "")]
    + [(30, BASE[1], "x", "y"), (30, BASE[1], "x", "y"), (3, BASE[2] + " more", "x", "y")]
    + [(31, BASE[4].replace("ba", "co", 1), "x", "y"), (32, prose(9000), "x", "y"), (33, "é" * 70, "", "")]
    + [(34, prose(5) + " " + BASE[5][30:200] + " " + prose(5), "x", "y"), (35, "ba " * 300, "x", "y")]
)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(10, 40)] + [(99, i) for i in range(50, 60)] + [(7, 7), (None, 1)]
    found = connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()
    roots = {r["vertex"]: r["root"] for r in found}
    assert all(roots[i] == 10 for i in range(11, 41))
    assert all(roots[i] == 50 for i in (*range(51, 60), 99))


def test_simhash_groups_match_all_pairs(docs, none):
    found = simhash.near_duplicates(docs, 4, 4).collect()
    assert len(found) == len(ROWS)
    assert simhash.near_duplicates(none).count() == 0
    groups = [{int(r["fingerprint"], 16)} for r in found]
    for a, b in itertools.combinations(range(len(groups)), 2):
        near = any((x ^ y).bit_count() <= 4 for x in groups[a] for y in groups[b])
        if near and groups[a] is not groups[b]:
            union = groups[a] | groups[b]
            groups = [union if g is groups[a] or g is groups[b] else g for g in groups]
    for row, group in zip(found, groups):
        ids = [r["doc_id"] for r, g in zip(found, groups) if g is group and r["doc_id"] is not None]
        assert row["component_id"] == min(ids)


def test_one_document_of_each_near_duplicate_group_stays(spark):
    a, b, c, d = BASE[:4]
    # Unrelated texts without an id, and two groups whose smallest id is the same.
    rows = [(None, a), (None, b), (None, a), (1, c), (1, d), (5, c), (None, d), (0, b), (1, c)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, table, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(None, a), (0, b), (1, c), (1, d)])


def test_simhash_search_finds_every_close_pair(spark):
    values = {RNG.getrandbits(64) for _ in range(150)}
    for value in list(values)[:80]:
        for bits in range(1, 7):
            values.add(value ^ sum(1 << b for b in RNG.sample(range(64), bits)))
    signed = [(int(np.uint64(v).view(np.int64)),) for v in values]
    links = simhash.linked_fingerprints(spark.createDataFrame(signed, "fp bigint"), 4)
    roots = {r["vertex"]: r["root"] for r in connected_components(links).collect()}
    unsigned = np.array([v for v, in signed], np.int64)
    for value in unsigned:
        close = unsigned[np.bitwise_count((unsigned ^ value).view(np.uint64)) <= 4]
        assert len({roots.get(int(c), int(c)) for c in close}) == 1


def test_packing_fills_sequences_without_gaps(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    found = packing.pack_documents(docs, path, capacity=512).collect()
    sums = Counter()
    for row in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == sums[row["sequence_id"]]
        sums[row["sequence_id"]] += row["length"]
    assert max(sums.values()) <= 512
    wanted = Counter()
    for doc_id, text, *_ in ROWS:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        wanted.update(
            (doc_id, at // 512, at, zlib.crc32(ids[at : at + 512].tobytes())) for at in range(0, len(ids), 512)
        )
    assert wanted == Counter((r["doc_id"], r["piece"], r["start"], r["ids_crc32"]) for r in found)
    assert packing.pack_documents(none, path).count() == 0


def test_packing_reads_special_tokens_like_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    # Texts made up for the test.
    texts = ["one <|endoftext|> two", "on<|endoftext|>e <|startoftext|> two<|startoftext|>"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in packing.pack_documents(table, path).collect()}
    assert found[0]["length"] == 4
    for doc_id, text in enumerate(texts):
        ids = [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 1]
        assert found[doc_id]["length"] == len(ids)
        assert found[doc_id]["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())


def test_slot_plan_places_every_piece():
    histogram = {n: RNG.randint(1, 9) for n in RNG.sample(range(1, 101), 40)}
    room = Counter()
    for length, first, after, each, sequence, _ in packing.plan_slots(histogram, 100):
        for rank in range(after - first):
            room[sequence + rank // each] += length
    assert sum(room.values()) == sum(n * c for n, c in histogram.items())
    assert max(room.values()) <= 100


def test_repeats_match_brute_force(docs, none):
    first = {}
    for doc_id, text, *_ in ROWS:
        data = (text or "").encode()
        for at in range(len(data) - 49) if doc_id is not None else ():
            window = data[at : at + 50]
            first[window] = min(first.get(window, doc_id), doc_id)
    wanted = Counter()
    for doc_id, text, *_ in ROWS:
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - 49) if doc_id is not None else ():
            if first[data[at : at + 50]] < doc_id:
                gone.update(range(at, at + 50))
        wanted[doc_id, bytes(b for i, b in enumerate(data) if i not in gone)] += 1
    found = repeats.remove_repeats(docs, 50).collect()
    assert wanted == Counter((r["doc_id"], bytes(r["kept"])) for r in found)
    assert repeats.remove_repeats(none).count() == 0


def test_maximal_repeats_list_all_occurrences():
    strings = [b"xabcdy", b"zabcdw", b"abc", b"qabcd"]
    found = {size: sorted(places) for size, places in repeats.maximal_repeats(strings, 3)}
    assert found == {4: [(0, 1), (1, 1), (3, 1)], 3: [(0, 1), (1, 1), (2, 0), (3, 1)]}


def test_private_data_spans(spark, none):
    # Addresses and numbers made up for the test.
    rows = [
        (1, "é mail a.b@c.example.org, a@b and x@y.z_q@r.st", None),
        (2, "ip 10.0.0.255 not 10.0.0.256; 1.2.3.4.5", None),
        (3, "card 4111 1111 1111 1111 not 4111 1111 1111 1112", None),
        (4, "phone +1 (555) 010-9999. +12", None),
        (5, None, "x"), (None, "", "x"),
    ]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, base string")
    found = {
        r["doc_id"]: (r["spans"], r["hidden"])
        for r in private_data.find_private_data(table)
        .join(table.select("doc_id", "text"), "doc_id")
        .select(
            "doc_id", private_data.spelled(F.col("spans")).alias("spans"),
            private_data.without_private_data(F.col("text"), F.col("spans")).alias("hidden"),
        )
        .collect()
    }
    assert found[1] == ("email:7:24,email:34:39,email:39:46", "é mail [EMAIL], a@b and [EMAIL][EMAIL]")
    assert found[2] == ("ip:3:13,ip:30:37", "ip [IP] not 10.0.0.256; [IP].5")
    assert found[3][0] == "card:5:24"
    assert found[4] == ("phone:6:23", "phone [PHONE]. +12")
    assert found[5] == ("", None)
    assert private_data.find_private_data(none).count() == 0


def test_terms_that_disclose_an_address_are_found(spark):
    # A name that only ever comes with one address gives it away; common words do not.
    rows = [(i, f"{BASE[i]} write to zebediah at z@mail.example soon") for i in range(4)]
    rows += [(10 + i, f"{BASE[i + 4]} write to them at any time soon") for i in range(8)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    kinds = private_data.find_private_data(table).select("doc_id", F.explode("spans").alias("s")).collect()
    terms = {rows[r["doc_id"]][1][r["s"]["start"] : r["s"]["end"]] for r in kinds if r["s"]["kind"] == "term"}
    assert terms == {"zebediah"}


def test_disclosing_terms_are_found_wherever_they_stand(spark):
    # A made-up name far from its address, repeated, and once in a text without the address.
    far = "so it is " * 20
    rows = [(i, f"Zebediah {far} z@mail.example {far} zebediah, {i}") for i in range(30)]
    rows += [(50, f"{far} ask ZEBEDIAH or zebediahs"), (None, f"{far} ask zebediah")]
    rows += [(100 + i, f"{far} {i}") for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = private_data.find_private_data(table).where("size(spans) > 0").collect()
    terms = {
        r["doc_id"]: [(s["start"], s["end"]) for s in r["spans"] if s["kind"] == "term"] for r in found
    }
    assert terms == {
        doc_id: [(m.start(), m.end()) for m in re.finditer(r"\bzebediah\b", text, re.IGNORECASE)]
        for doc_id, text in rows[:32]
    }


def test_leaks_survive_changed_words(spark, docs, none):
    items = [(0, prose(30)), (1, prose(25)), (2, "too short"), (3, None)]
    changed = items[0][1].split()
    changed[7], changed[19] = "other", "words"
    rows = [(1, f"{prose(40)} {' '.join(changed)} {prose(9)}"), (2, items[1][1]), (3, prose(80)), (4, None), (5, "")]
    schema = "doc_id bigint, text string"
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, schema), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["start_word"]) for r in found) == [(1, 0, 40), (2, 1, 0)]
    assert decontamination.find_leaks(docs, benchmark).count() == 0
    assert decontamination.find_leaks(none, benchmark).count() == 0


def test_leaks_match_a_comparison_at_every_place(spark):
    """Copies with a fifth of their words changed, parts of items and short items."""
    items = [(i, prose(n)) for i, n in enumerate([20, 26, 33, 40, 47, 60] * 5 + [4, 5, 6, 9])]
    rows = [(None, items[0][1]), (-1, items[0][1]), (-1, items[1][1])]
    for i, text in items:
        words = text.split()
        changed = list(words)
        for at in RNG.sample(range(len(words)), len(words) // 5):
            changed[at] = "other"
        part = words[len(words) // 3 :][:22]
        rows += [
            (3 * i, f"{prose(30)} {' '.join(changed)} {prose(9)}"),
            (3 * i + 1, f"{' '.join(part)} {prose(50)}"),
            (3 * i + 2, f"{prose(8)} {' '.join(words)}"),
        ]
    wanted = set()
    for doc_id, text in rows:
        words = text.split()
        for item_id, item in items:
            item = item.split()
            length = min(len(item), 20)
            least = length if length < 7 else -(-length * 4 // 5)
            for shift in range(-len(item), len(words)):
                same = [0 <= i + shift < len(words) and words[i + shift] == w for i, w in enumerate(item)]
                if any(sum(same[a : a + length]) >= least for a in range(len(item) - length + 1)):
                    wanted.add((doc_id, item_id))
    found = decontamination.find_leaks(
        spark.createDataFrame(rows, "doc_id bigint, text string"),
        spark.createDataFrame(items, "item_id bigint, text string"),
    )
    found = {(r.doc_id, r.item_id) for r in found.collect()}
    assert found <= wanted and len(found) >= 0.97 * len(wanted)
    assert {(3 * i + 2, i) for i, _ in items} | {(None, 0), (-1, 0), (-1, 1)} <= found


def test_code_search_is_exact(spark):
    codes = [(i, RNG.getrandbits(63)) for i in range(300)] + [(1000 + i, 5) for i in range(30)]
    table = spark.createDataFrame([*codes, codes[0]], "id bigint, code bigint")
    found = code_search.nearest_codes(table, table.where("id % 50 = 0"), k=5).collect()
    for query, code in ((i, c) for i, c in codes if i % 50 == 0):
        wanted = sorted(((code ^ c).bit_count(), i) for i, c in codes if i != query)[:5]
        mine = sorted((r["rank"], r["distance"], r["neighbour_id"]) for r in found if r["query_id"] == query)
        assert [x[1:] for x in mine] == wanted
    assert code_search.nearest_codes(table.limit(0), table.limit(0)).count() == 0


def test_page_text_keeps_the_article():
    page = (
        "<html><title>t</title><nav><a href=x>menu</a></nav><div class='ad'>buy, now</div>"
        "<article><h1>Head &amp; line</h1><p>First,  <b>long</b>\nparagraph, with commas.<br>"
        "<p>Second &eacute; one.<script>var t='</p>'</script></article>"
        "<div id=comments><p>I, for one, disagree with all of this, and more.</p></div><footer>f</footer>"
    )
    assert page_text.main_text(page) == "Head & line\nFirst, long paragraph, with commas.\nSecond é one."
    assert page_text.main_text(None) == page_text.main_text("") == page_text.main_text("<nav>x</nav>") == ""
    assert page_text.main_text("plain words") == "plain words"


LONG = "<p>" + "A long paragraph, with commas, of the article. " * 8 + "</p>"
SHORT = "<h2>Short</h2><p>Few words.</p>"
MENU = '<nav><a href="/">Home</a></nav><div class="sidebar"><p>Beside, beside, beside it all.</p></div>'


@pytest.mark.parametrize(
    "body, missing",
    [
        (f"<article><h1>T</h1><section>{LONG * 3}</section><section>{SHORT}</section></article>", ""),
        (f"<div><h1>T</h1><p>Intro.</p><div>{LONG * 3}</div><p>The end.</p></div>", ""),
        (f'<article><h1>T</h1>{LONG * 3}<div class="related-work">{SHORT}</div></article>', ""),
        (f'<div class="has-sidebar"><h1>T</h1>{LONG}{SHORT}</div>', ""),
        (f'<div class="page no-sidebar"><div class="x">{LONG}{SHORT}</div></div>', ""),
        (f'<form action="/"><div>{LONG}{SHORT}</div></form>', ""),
        (f"<article><header><h1>T</h1><p>By someone.</p></header>{LONG}</article>", "By someone."),
        (f'<article><h1>T</h1>{LONG}</article><div id="comments">{LONG * 4}</div>', "LAST 4"),
        (f'<main><article>{LONG}</article><form><label>Your name</label></form></main>', "Your name"),
        (f'<article>{LONG}<div class="related"><a href="/a">Read this too</a></div></article>', "Read this too"),
    ],
)
def test_page_text_keeps_whole_articles(body, missing):
    wanted = [" ".join(t.split()) for t in re.split("<[^>]*>", body) if t.strip()]
    wanted = wanted[: -int(missing[5:])] if missing.startswith("LAST") else [t for t in wanted if t != missing]
    assert page_text.main_text(f"<html><body>{MENU}{body}<footer>Foot</footer></body></html>") == "\n".join(wanted)


def test_pages_with_odd_rows(spark):
    html = f"<article><h1>&Eacute;t&eacute;</h1>{LONG}</article>"
    rows = [(1, "u", html, "x"), (1, "u", html, "x"), (2, None, None, "x"), (None, "v", "", None), (3, "w", LONG * 3000, "")]
    schema = "page_id bigint, url string, html string, text string"
    found = page_text.extract_pages(spark.createDataFrame(rows, schema)).collect()
    assert Counter((r.page_id, r.url) for r in found) == Counter(r[:2] for r in rows)
    assert all(r.n_chars == len(r.text) for r in found)
    texts = {r.page_id: r.text for r in found}
    assert texts[1].startswith("Été\nA long") and texts[2] == texts[None] == ""
    assert texts[3].count("\n") == 2999
    assert page_text.extract_pages(spark.createDataFrame([], schema)).count() == 0


def test_classifiers_on_held_out_rows(spark, none):
    good = [(i, prose(RNG.randint(30, 80))) for i in range(300)]
    # Junk and insults made up for the test.
    bad = [(1000 + i, " ".join(w + "$$$" for w in prose(50).split())) for i in range(100)]
    rude = [(2000 + i, f"{prose(20)} {RNG.choice(['grumbold', 'grumbolds', 'snivelot'])} {prose(20)}") for i in range(180)]
    texts = spark.createDataFrame([*good, *bad, *rude, (5000, None), (5000, None)], "doc_id bigint, text string")
    labels = texts.where("doc_id % 2 = 0")
    nice = quality.score_quality(texts, labels.selectExpr("doc_id", "int(doc_id not between 1000 and 1999) label"))
    wrong = nice.where("doc_id < 5000 and predicted <> int(doc_id not between 1000 and 1999)")
    assert wrong.count() == 0 and nice.count() == texts.count()
    toxic = toxicity.score_toxicity(texts, labels.selectExpr("doc_id", "int(doc_id between 2000 and 2999) label"))
    assert toxic.where("predicted <> int(doc_id between 2000 and 2999)").count() == 0
    unlabelled = labels.selectExpr("doc_id", "1 label").limit(0)
    assert toxicity.score_toxicity(none, unlabelled).count() == 0
    assert quality.score_quality(texts, unlabelled).where("score <> 0.5").count() == 0


def test_hash_of_kept_text_without_the_text(docs):
    texts = {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_repeats(docs).where("doc_id < 3").collect()}
    for row in repeats.remove_repeats(docs, keep_text=False).where("doc_id < 3").collect():
        assert bytes(row["kept"]) == hashlib.sha256(texts[row["doc_id"]]).digest()
