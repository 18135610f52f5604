import random

import pytest
from pyspark.sql import functions as F

from fitserve.llm.language_id import UNKNOWN, fit, identify, keep_known_languages
from fitserve.llm.markup import visible_text
from tests.llm.rows import DOCUMENTS, documents

# Two invented languages: words made of different syllables.
SYLLABLES = {"aa": ["ka", "to", "mi", "re"], "bb": ["sch", "ung", "ver", "el"]}


def invented(language, words, rng):
    return " ".join("".join(rng.choice(SYLLABLES[language]) for _ in range(rng.randint(1, 4)))
                    for _ in range(words))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(6)
    rows = [(number, invented(language, 40, rng), language, language + ".example", 0)
            for number in range(200) for language in [rng.choice(["aa", "bb"])]]
    return spark.createDataFrame(rows, DOCUMENTS)


def test_held_out_texts_are_recognised(spark, labelled):
    rng = random.Random(7)
    rows = [(number, invented(language, rng.randint(3, 60), rng), language, None, 0)
            for number in range(300) for language in [rng.choice(["aa", "bb"])]]
    found = identify(spark.createDataFrame(rows, DOCUMENTS), fit(labelled, per_language=20)).collect()
    assert sum(row.language == row.lang for row in found) >= 297


def test_other_evidence_decides_where_the_text_does_not(spark, labelled):
    rows = [(1000, "12 34", "aa", "new.example", 0), (1001, None, None, "bb.example", 0),
            (1002, "", "bb", None, 0), (1003, "Привет, как твои дела сегодня", None, None, 0)]
    table = labelled.unionByName(spark.createDataFrame(rows, DOCUMENTS))
    found = identify(table, fit(labelled), declared=F.col("lang"), host=F.col("source"))
    languages = {row.doc_id: row.language for row in found.where("doc_id >= 1000").collect()}
    assert languages == {1000: "aa", 1001: "bb", 1002: "bb", 1003: UNKNOWN}


def test_markup_is_not_text(spark, labelled):
    page = "<html><style>sch ung ver</style><script>verelung</script><!-- schung --><p>kato mire toka"
    [row] = identify(documents(spark, [page]), fit(labelled), markup=True).collect()
    assert row.language == "aa"


def test_character_references_are_letters():
    assert visible_text("<p title='a>b'>d&eacute;j&#224;<script>x</script><style>y").split() == ["déjà"]


def test_only_unknown_languages_are_rejected(spark, labelled):
    other = documents(spark, {500: "Привет, как твои дела сегодня вечером", None: "kato"}, "aa")
    kept = keep_known_languages(labelled.unionByName(other))
    assert kept.columns == labelled.columns
    assert {row.doc_id for row in kept.collect()} == {*range(200), None}


def test_an_unlisted_language_in_the_same_letters_is_rejected(spark, labelled):
    # Made up for the test: it shares some syllables with "aa".
    rng = random.Random(8)
    other = [" ".join("".join(rng.choice(["ka", "mi", "zo", "pli", "dra", "nu"]) for _ in range(3))
                      for _ in range(40)) for _ in range(5)]
    table = labelled.unionByName(documents(spark, dict(enumerate(other, 500)), None))
    assert {row.doc_id for row in keep_known_languages(table).collect()} == set(range(200))


def test_a_declared_language_with_few_texts_is_kept(spark, labelled):
    # Made up for the test: one text in a rare language, one in none that is declared.
    rare = documents(spark, {500: "zopli dranu plidra nuzo " * 9}, "cc")
    other = documents(spark, {501: "Привет, как твои дела сегодня вечером"}, "aa")
    kept = keep_known_languages(labelled.unionByName(rare).unionByName(other))
    assert {row.doc_id for row in kept.collect()} == {*range(200), 500}


def test_empty_tables(spark, labelled):
    assert identify(labelled.limit(0), fit(labelled)).count() == 0
    assert keep_known_languages(labelled.limit(0)).count() == 0
