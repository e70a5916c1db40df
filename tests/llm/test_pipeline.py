"""Every stage of the corpus pipeline on small documents made up for the tests, repeated and missing ids included."""

import numpy as np
import pytest

import corpus_pipeline as pipeline

KIND = "doc_id long, text string, lang string, own string, sha string"


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abdeiklmnorstu"), rng.integers(2, 9))) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "a", "b") for i, t, lang in rows], KIND).repartition(3)


def left(frame):
    assert frame.columns == ["doc_id", "text", "lang", "own", "sha"]
    return sorted(((r.doc_id, r.text, r.lang) for r in frame.collect()), key=str)


@pytest.fixture(scope="module")
def benchmark(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("i1", prose(90, 40))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_language_is_filled_in(spark):
    english, german = "the cat and the dog are in the house with the others", "der Hund und die Katze sind in dem Haus mit den anderen"
    rows = [(i, t * (1 + i % 3), lang) for i in range(9) for t, lang in ((english, "en"), (german, "de"))]
    new = [(1, "die Katze und der Hund", None), (1, "12 34", "en"), (None, "the dog and the cat", None), (20, None, "en"), (21, "", None)]
    found = left(pipeline.known_language(spark, table(spark, rows + new), ""))
    assert found == sorted(rows + [(1, new[0][1], "de"), (None, new[2][1], "en")], key=str)


def test_one_of_equal_texts_stays(spark):
    rows = [(1, "Same text", "a"), (2, "same TEXT", "b"), (2, "other", "a"), (2, "other", "a"), (None, "third", None), (3, None, "a"), (4, "", "a")]
    assert left(pipeline.without_copies(spark, table(spark, rows), "")) == sorted([rows[1], rows[2], rows[4], rows[6]], key=str)


def test_only_the_near_copy_goes(spark):
    text = prose(1, 300)
    rows = [(7, text, "a"), (7, text + " more", "a"), (7, prose(2, 50), "b"), (None, "begin " + text, "a"), (None, prose(3, 50), None), (8, None, "a"), (9, "", "a")]
    found = left(pipeline.without_near_copies(spark, table(spark, rows), ""))
    group = {rows[0], rows[1], rows[3]}
    assert len(group & set(found)) == 1 and set(found) - group == set(rows) - group


def test_only_the_contaminated_text_goes(spark, benchmark):
    rows = [(5, prose(90, 40) + " and more", "a"), (5, prose(4, 60), "a"), (None, "x " + prose(90, 40), "a"), (None, prose(5, 60), None), (6, None, "a")]
    assert left(pipeline.without_benchmark(spark, table(spark, rows), benchmark)) == sorted([rows[1], rows[3], rows[4]], key=str)


def test_whole_run(spark, benchmark):
    text = prose(10, 200)
    rows = [(1, text, "x"), (2, text.upper(), "x"), (3, text + " end", None), (4, "1 2 3", "x"), (5, prose(90, 30), "x"), (6, prose(11, 80), None)]
    table(spark, rows).write.parquet(f"{benchmark}/documents.parquet")
    found = pipeline.run(spark, benchmark).collect()
    assert len(found) == 2 and {r.doc_id for r in found} in ({2, 6}, {3, 6})
    assert all(r.lang == "x" and r.text == dict((i, t) for i, t, _ in rows)[r.doc_id] and len(r.ids) == r.n_tokens for r in found)
