"""Every stage of the corpus pipeline on odd rows, made up for the tests.

The documents have columns with names that the operators use themselves.
"""

import random
from collections import Counter

import pytest

import corpus_pipeline

RNG = random.Random(8)
SYLLABLES = "ba co di fu ge ho ji ka lo mu ne pi ra su te".split()
SCHEMA = "score string, doc_id long, text string, spans int, row string, row_key int, n_chars long, copy int"


def prose(words):
    return " ".join("".join(RNG.choices(SYLLABLES, k=RNG.randint(1, 4))) for _ in range(words))


def rows(*documents):
    return [(None, i, t, 7, "r", n, len(t) if t is not None else None, 1) for n, (i, t) in enumerate(documents)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labelled documents, of which the toxic ones insult, and one benchmark item."""
    path = str(tmp_path_factory.mktemp("tables"))
    texts = [(i, prose(30) + (" you stupid idiot " if i % 3 == 0 else " ") + prose(9)) for i in range(600)]
    spark.createDataFrame(rows(*texts), SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i % 3 == 0)) for i, _ in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [(1, prose(40)), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def test_near_duplicates_keep_one_row_of_each_group(spark, folder):
    a, b = prose(80), prose(80)
    given = rows((5, a), (3, a), (3, a), (None, a), (None, b), (9, None), (8, ""), (9, " "))
    kept = stage("near_duplicates")(spark, spark.createDataFrame(given, SCHEMA).repartition(4), folder)
    assert kept.columns == [f.split()[0] for f in SCHEMA.split(", ")]
    found = Counter((r.doc_id, r.text) for r in kept.collect())
    assert found == Counter([(3, a), (None, b), (8, "")])


def test_leaks_go_and_all_else_stays(spark, folder):
    item = spark.read.parquet(f"{folder}/benchmark.parquet").where("item_id = 1").first().text
    clean = prose(60)
    given = rows((1, clean), (1, clean), (2, None), (3, ""), (None, clean), (4, prose(20) + " " + item), (5, item))
    kept = stage("decontamination")(spark, spark.createDataFrame(given, SCHEMA), folder)
    assert Counter(map(tuple, kept.collect())) == Counter(given[:5])


def test_private_data_is_hidden_and_all_rows_stay(spark, folder):
    given = rows((1, "write to ann@example.org now"), (1, "no data"), (None, None), (2, ""), (2, ""))
    hidden = stage("private_data")(spark, spark.createDataFrame(given, SCHEMA).repartition(2), folder)
    text = "write to [EMAIL] now"
    expected = [given[0][:2] + (text,) + given[0][3:6] + (len(text),) + given[0][7:], *given[1:]]
    assert Counter(map(tuple, hidden.collect())) == Counter(expected)


def test_stages_of_no_documents(spark, folder):
    none = spark.createDataFrame([], SCHEMA)
    for name, function in corpus_pipeline.STAGES:
        assert function(spark, none, folder).count() == 0, name


def test_whole_pipeline_drops_toxic_documents_and_packs_the_rest(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == {i for i in range(600) if i % 3}


def test_toxic_stage_returns_the_columns_it_was_given(spark, folder):
    given = rows((901, "you stupid idiot " * 3), (902, None), (None, prose(9)), (902, ""), (903, prose(4)), (903, prose(4)))
    labelled = spark.read.parquet(f"{folder}/documents.parquet")
    kept = stage("toxicity")(spark, labelled.union(spark.createDataFrame(given, SCHEMA)), folder)
    found = kept.where("doc_id > 900 or doc_id is null").collect()
    assert kept.columns == labelled.columns
    assert Counter(map(tuple, found)) == Counter(given[1:])
