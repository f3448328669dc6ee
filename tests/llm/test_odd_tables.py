"""Every corpus operator on tables with null ids, repeated ids, long texts and clashing columns."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from profilelake.llm import fingerprints, language, licenses, main_text, mixing, web_archives
from profilelake.llm.near_duplicates import near_duplicates
from profilelake.llm.packing import pack_documents
from profilelake.llm.repeats import remove_repeats
from profilelake.llm.top_k import top_k

# Names that operators use for columns of their own.
TAKEN = (
    "marks lone key at hash packed size block shard shards target words source_size copies copy doc "
    "node path cluster piece kept digest refers_to host paths score held labels id print n_words"
).split()

# Invented texts.
LONG = " ".join(f"long{i}" for i in range(60_000))
TEXTS = [
    (1, "the first text of the table is short", "en", "a"),
    (1, "another text has the same number as the first", "en", "a"),
    (None, "a text without a number, of which there are two", "en", None),
    (None, "this is the other text without any number at all", None, "b"),
    (2, None, None, None),
    (3, "", "en", "b"),
    (4, LONG, "en", "a"),
    (5, "a row that stands here twice", "en", "b"),
    (5, "a row that stands here twice", "en", "b"),
]


@pytest.fixture(scope="module")
def docs(spark):
    table = spark.createDataFrame(TEXTS, "doc_id long, text string, lang string, source string")
    return table.withColumns({name: F.lit("clash") for name in TAKEN})


OPERATORS = {
    "repeats": remove_repeats,
    "near duplicates": near_duplicates,
    "packing": lambda docs: pack_documents(docs, capacity=100_000),
    "licences": licenses.scan_licenses,
    "mix report": mixing.mix_report,
    "fingerprints": lambda docs: fingerprints.with_fingerprint(docs, "text", "print"),
    "language": lambda docs: language.predict_language(docs, language.fit_language_model(docs)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_has_a_result(docs, name):
    rows = OPERATORS[name](docs).collect()
    assert sorted(str(row.doc_id) for row in rows) == sorted(str(row[0]) for row in TEXTS)


def test_mixed_documents_keep_their_columns(docs):
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert {row.text for row in mixed.collect()} <= {row[1] for row in TEXTS}


def test_pages_without_ids_and_with_clashing_columns(spark):
    rows = [(None, None, "<p>one"), (None, "http://h/", "<p>one"), (7, "http://h/", "<p>one"), (2**53 + 1, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages = pages.withColumns({name: F.lit("clash") for name in TAKEN})
    records = web_archives.read_archives(web_archives.archive_pages(pages)).collect()
    assert sorted((str(row.page_id), row.record_type, row.payload_bytes) for row in records) == [
        ("7", "response", 6),
        (str(2**53 + 1), "response", 0),
        ("None", "revisit", 6),
        ("None", "revisit", 6),
    ]
    texts = main_text.extract_main_text(pages).collect()
    assert sorted(row.text for row in texts) == ["", "one", "one", "one"]


def test_repeated_vectors_and_null_ids_take_part_once(spark):
    rows = [(1, [1, 2]), (1, [1, 2]), (2, [3, 0]), (None, [9, 9]), (3, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, weights array<long>")
    found = top_k(vectors.withColumns({name: F.lit(0) for name in TAKEN}), F.col("vec_id") > 0).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, 3), (2, 1, 1, 3)]


def test_one_text_of_each_class_is_kept_whatever_its_number(spark, docs):
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    # The null and the empty text are alike, as are the two equal rows; all else is kept.
    assert len(kept) == len(TEXTS) - 2
    assert {row.text or "" for row in kept} == {row[1] or "" for row in TEXTS}


def test_documents_without_any_language_are_kept(spark, docs):
    # Invented texts.
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, "")
    assert kept.columns == docs.columns
    assert sorted(row.text for row in kept.collect()) == sorted(row[1] for row in TEXTS if row[1])
