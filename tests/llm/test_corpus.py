"""Corpus operators against brute-force versions, on small made-up texts with odd rows."""

import base64
import gzip
import hashlib
import html
import io
import os
import random
import zipfile
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from profilelake.llm import fingerprints, licenses, main_text, mixing, near_duplicates, repeats, web_archives
from profilelake.llm.language import UNDETERMINED, fit_language_model, predict_language
from profilelake.llm.packing import pack_documents
from profilelake.llm.repeats import remove_repeats
from profilelake.llm.top_k import scaled_weights, top_k
from profilelake.sources.tables import load

DOCS = "doc_id long, text string, lang string, source string"


def made_up_docs():
    """Invented texts: random words, shared passages, near and exact copies, and odd rows."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    passage = " ".join(rng.choices(words, k=50))
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 160))) for _ in range(60)]
    texts += [f"{text}\n{passage} tail{i}" for i, text in enumerate(texts[:10])]
    for text in texts[10:30]:
        near = text.split()
        near[len(near) // 2] = "changed"
        texts.append(" ".join(near))
    texts += texts[30:34] * 3
    texts += [None, "", "  \t\n", "one", "same " * 90, " naïve 日本語 \U0001f600", " ".join(rng.choices(words, k=9000))]
    return [(i, text, "en", f"s{i % 3}" if i % 7 else None) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def ascii_words(text):
    return (text or "").encode().split()


def test_repeats_match_brute_force(docs, empty):
    texts = {row[0]: ascii_words(row[1]) for row in made_up_docs()}
    seen = {}
    for words in texts.values():
        for start in range(len(words) - 34):
            window = tuple(words[start : start + 35])
            seen[window] = seen.get(window, 0) + 1
    rows = {row.doc_id: row for row in remove_repeats(docs.withColumn("n_words", F.lit("clash"))).collect()}
    assert len(rows) == len(texts)
    for doc_id, words in texts.items():
        gone = [False] * len(words)
        for start in range(len(words) - 34):
            if seen[tuple(words[start : start + 35])] > 1:
                gone[start : start + 35] = [True] * 35
        left = [word for word, out in zip(words, gone, strict=True) if not out]
        row = rows[doc_id]
        assert (row.n_words, row.n_removed) == (len(words), sum(gone))
        assert ascii_words(row.kept) == left
    assert sum(row.n_removed for row in rows.values()) > 500
    assert remove_repeats(empty).count() == 0


def test_equal_rows_repeat_each_other(spark):
    text = " ".join(f"x{i}" for i in range(40))
    rows = remove_repeats(spark.createDataFrame([(1, text, "en", "a")] * 2, DOCS)).collect()
    assert [row.n_removed for row in rows] == [40, 40]


def shingle_set(text):
    words = ascii_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_near_duplicates_match_brute_force(docs, empty):
    sets = {row[0]: shingle_set(row[1]) for row in made_up_docs()}
    linked = {
        a: {b for b in sets if b != a and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets
    }
    classes = {}
    for doc_id in sorted(sets):
        reached, new = {doc_id}, {doc_id}
        while new:
            new = set().union(*(linked[i] for i in new)) - reached
            reached |= new
        classes[doc_id] = min(reached)
    rows = near_duplicates.near_duplicates(docs).collect()
    assert {row.doc_id: (row.class_id, row.n_links) for row in rows} == {
        doc_id: (classes[doc_id], len(linked[doc_id])) for doc_id in sets
    }
    assert len(rows) == len(sets)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_a_large_group_of_near_copies_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_SETS", 8)
    body = " ".join(f"b{i}" for i in range(120))
    rows = [(i, f"{body} end{i}", "en", "s") for i in range(40)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {(row.class_id, row.n_links) for row in found} == {(0, 39)}


def test_fingerprints_estimate_similarity(docs, empty):
    left = fingerprints.with_fingerprint(docs, "text", "print")
    texts = {row[0]: row[1] for row in made_up_docs()}
    pairs = left.alias("a").join(left.alias("b"), F.col("a.doc_id") % 10 == F.col("b.doc_id") % 10)
    likeness = fingerprints.likeness(F.col("a.print"), F.col("b.print"))
    errors = []
    for a, b, estimate in pairs.select("a.doc_id", "b.doc_id", likeness).collect():
        one, other = shingle_set(texts[a]), shingle_set(texts[b])
        errors.append(estimate - len(one & other) / len(one | other))
        if (texts[a] or "") == (texts[b] or ""):
            assert estimate == 1.0
    assert np.abs(errors).max() < 0.15 and abs(np.mean(errors)) < 0.02
    assert {len(row.print) for row in left.select("print").collect()} == {256}
    plan = left._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert fingerprints.with_fingerprint(empty, "text", "print").count() == 0


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("profilelake.llm.top_k.SHARD_ROWS", 60)
    monkeypatch.setattr("profilelake.llm.top_k.QUERY_BLOCK", 10)
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(0, 0.2, 8).round(2).tolist() for i in range(300)}
    vectors |= {i: vectors[3] for i in range(300, 320)}  # ties
    vectors[320] = [0.0] * 8
    odd = [(400, None), (450, [1.0, None]), (500, [float("nan")] * 8), (550, [float("inf")] * 8)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    rows = table.select("vec_id", scaled_weights(F.col("embedding")).alias("weights"))
    found = top_k(rows, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in vectors.items()}
    expected = []
    for query in range(0, 321, 10):
        scores = sorted((-int(whole[query] @ whole[i]), i) for i in whole if i != query)
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert [tuple(row) for row in found] == expected
    assert top_k(rows.limit(0), F.lit(True)).count() == 0


def test_packing_places_every_word_once_without_conflicts(docs, empty):
    rows = pack_documents(docs, capacity=200).collect()
    texts = {row[0]: row for row in made_up_docs()}
    sequences, places = {}, {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append(row)
        places.setdefault(row.doc_id, []).append((row.first_word, row.n_words))
    for doc_id, (_, text, *_) in texts.items():
        at = 0
        for first, n_words in sorted(places[doc_id]):
            assert first == at
            at += n_words
        assert at == len(ascii_words(text))
    for held in sequences.values():
        held.sort(key=lambda row: (row.offset, row.n_words))
        assert all(a.offset + a.n_words == b.offset for a, b in zip(held, held[1:]))
        assert held[-1].offset + held[-1].n_words <= 200
        sources = [texts[row.doc_id][3] for row in held if texts[row.doc_id][3]]
        contents = [texts[row.doc_id][1] for row in held if texts[row.doc_id][1] is not None]
        assert len(sources) == len(set(sources)) and len(contents) == len(set(contents))
    assert pack_documents(empty).count() == 0


def test_source_targets_share_by_weight_up_to_the_limit(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 50), (None, 850)], "source string, source_size long")
    targets = {row.source: row.target for row in mixing.source_targets(sizes).collect()}
    # a stops at 300, c at 150; b (weight 2) and null (weight 5) share the other 1550.
    assert targets == pytest.approx({"a": 300, "c": 150, "b": 1550 * 2 / 7, None: 1550 * 5 / 7})


def test_mix_comes_near_its_targets_and_repeats_itself(spark, empty):
    rng = random.Random(1)
    sizes = [rng.randint(0, 60) for _ in range(900)]
    rows = [(i, " ".join(["w"] * n), "en", ["a", "b", None][i % 3]) for i, n in enumerate(sizes)]
    report = mixing.mix_report(spark.createDataFrame(rows, DOCS)).collect()
    again = mixing.mix_report(spark.createDataFrame(rows[::-1], DOCS).repartition(5)).collect()
    assert sorted(map(tuple, report), key=str) == sorted(map(tuple, again), key=str)
    taken, target = {}, {}
    for row in report:
        source = rows[row.doc_id][3]
        taken[source] = taken.get(source, 0) + row.taken
        target[source] = row.target
        assert row.taken in [row["size"] * times for times in range(4)]
    assert taken == pytest.approx(target, rel=0.01)
    mixed = mixing.mix_documents(spark.createDataFrame(rows, DOCS), shards=4)
    assert mixed.columns == ["doc_id", "text", "lang", "source"]
    n_words = mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert n_words == sum(row.taken for row in report)
    assert mixing.mix_report(empty).count() == 0 and mixing.mix_documents(empty).count() == 0


@pytest.mark.parametrize("target", [9_900, 10_000, 5_100, 25_700, 30_000, 0])
def test_blocks_of_a_source_come_near_its_target(target):
    """Against the nearest sum that any choice of blocks gives; one block holds half of the words."""
    sizes = [5_000, 100, 700, 900, 400, 1_300, 600, 1_000]
    copies = mixing.block_copies(pd.DataFrame({"words": sizes, "target": float(target)}), seed=0)
    sums = {0}
    for size in sizes:
        sums |= {size + other for other in sums}
    best = min(abs(target % 10_000 - words) for words in sums)
    assert copies.max() <= 3 and copies.max() - copies.min() <= 1
    assert abs(copies @ np.array(sizes) - target) <= best + 100


def test_quotas_are_split_exactly():
    quotas = np.array([1000, 0, 37, 500])
    shares = mixing.split_quotas(quotas, 7, seed=3)
    assert (shares.sum(axis=0) == quotas).all()
    assert np.ptp(shares.sum(axis=1)) <= 3


def test_language_model_learns_held_out_texts(spark, empty):
    rng = random.Random(5)
    kinds = {"en": "the of and ing with that".split(), "fr": "été que les une dans ère".split()}
    rows = [(i, " ".join(rng.choices(kinds[lang], k=20)), lang, "s") for i, lang in enumerate(["en", "fr"] * 80)]
    odd = [(900, None, "en", "s"), (901, "", "fr", "s"), (902, "12 %% 3", "en", "s"), (903, "que les une", None, "s")]
    table = spark.createDataFrame(rows + odd, DOCS).withColumn("score", F.lit("clash"))
    model = fit_language_model(table.where("doc_id % 4 != 0"))
    found = {row.doc_id: row for row in predict_language(table, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, _ in rows)
    assert all(0 <= row.score <= 1 for row in found.values())
    assert {found[i].lang_pred for i in (900, 901, 902)} == {UNDETERMINED}
    assert found[903].lang_pred == "fr"
    assert fit_language_model(empty) is None
    assert {row.lang_pred for row in predict_language(table, None).collect()} == {UNDETERMINED}


def test_license_phrases_and_expressions(spark, empty):
    # Made-up notices.
    texts = [
        "Made under CC-BY 4.0.\nAll rights  reserved, all RIGHTS reserved.",
        "// SPDX-License-Identifier: MIT OR (GPL-2.0-only AND Apache-2.0)\ncode",
        "SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0\nand more",
        "GNU General\nPublic License; accby, cc bye",
        None,
        "",
        "SPDX-License-Identifier: ((MIT",
    ]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {row.doc_id: tuple(row)[1:] for row in rows}
    assert found[0] == (12, 3, 2, 9, "cc-by,reserved", "cc-by,reserved", 1.0)
    assert found[1][5:] == ("apache-2.0,gpl-2.0-only,mit", 0.1)
    assert found[2][5:] == ("gpl-2.0-only", pytest.approx(0.6))
    assert found[3] == (7, 1, 1, 1, "gpl", "gpl", 0.7)
    assert found[4] == found[5] == (0, 0, None, None, "", "", 0.0)
    assert found[6][5:] == ("mit", 0.1)
    assert licenses.scan_licenses(empty).count() == 0


PAGE = (
    '<html><head><title>T{0}</title></head><body><header>Site</header><nav><a href="/">Home</a></nav>'
    '<div class="cookie-notice">We use cookies</div><div id="wrap"><div class="c1"><h1>Head {0}</h1>'
    "<p>Some <b>bo</b>ld text {0} &amp; more<br>line</p><ul><li>a{0}<li>b</ul></div>"
    '<div class="comments"><p>nice {0}</p></div></div><script>"</p>"</script><footer>Foot</footer></body></html>'
)


def test_main_text_leaves_the_surroundings_out(spark):
    pages = [(i, f"http://h.example/{i}", PAGE.format(i)) for i in range(5)]
    marked = "<body><div>Top</div><article><h1>A</h1><p>x < 3<p>y<aside>no</aside></article><div>End</div>"
    pages += [(5, "http://g.example/", marked), (6, None, None), (7, "h", ""), (8, "", "<p>plain")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("text", F.lit(1))
    found = {row.page_id: row.text for row in main_text.extract_main_text(table).collect()}
    assert found[2] == "Head 2 Some bold text 2 & more line a2 b"
    assert found[5] == "A x < 3 y"
    assert (found[6], found[7], found[8]) == ("", "", "plain")
    assert main_text.extract_main_text(table.limit(0)).count() == 0


def test_archives_round_trip(spark):
    payloads = ["<p>é</p>", "<p>é</p>", "<p>é</p>", "", None, "x" * 5000, "tiny"]
    pages = [(i, None if i == 1 else f"http://h/ {i}\r\n", html) for i, html in enumerate(payloads)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {row.page_id: row for row in web_archives.read_archives(web_archives.archive_pages(table)).collect()}
    assert len(found) == len(payloads)
    for i, html in enumerate(payloads):
        content = (html or "").encode()
        assert found[i].payload_bytes == len(content)
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(content).digest()).decode()
        assert found[i].payload is None if found[i].refers_to else bytes(found[i].payload) == content
    assert {i: row.refers_to for i, row in found.items() if row.record_type == "revisit"} == {0: 2, 1: 2, 3: 4}
    large_only = web_archives.read_archives(web_archives.archive_pages(table, min_revisit_bytes=1))
    assert large_only.where("record_type = 'revisit'").count() == 2
    assert web_archives.read_archives(web_archives.archive_pages(table.limit(0))).count() == 0


def test_zip64_directory_is_read():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name in ("a.txt", "b.txt"):
            with archive.open(zipfile.ZipInfo(name), "w", force_zip64=True) as member:
                member.write(name.encode() * 3)
        for i in range(70_000):
            archive.writestr(zipfile.ZipInfo(f"n{i}"), b"")
    package = memoryview(out.getvalue())
    members = web_archives.zip_members(package)
    assert len(members) == 70_002
    header, length, method = members["b.txt"]
    start = web_archives.member_start(package, header)
    assert bytes(package[start : start + length]) == b"b.txt" * 3 and method == 0
    with pytest.raises(ValueError, match="not a ZIP"):
        web_archives.zip_members(memoryview(b"text"))


@pytest.mark.parametrize(
    "page",
    [
        '<body class="right-sidebar"><nav>Menu</nav><article>{}</article></body>',
        '<body><div class="has-comments"><article>{}</article><div class="comments"><p>Nice</div></div></body>',
        "<body><form><header>Site</header><div>{}</div><footer>End</footer></form></body>",
        '<main><div class="with-sidebar"><article>{}</article><aside>More</aside></div></main>',
        '<div><div>{}</div><div class="related"><article>Next</article></div></div>',
        '<article>{}<section class="comments"><p>A comment that is much longer than the article</section></article>',
    ],
)
def test_an_element_that_holds_the_article_is_no_surroundings(spark, page):
    # Invented pages.
    table = spark.createDataFrame([("http://h.example/", page.format("<h1>Head</h1><p>Some text"))], "url string, html string")
    assert main_text.extract_main_text(table).first().text == "Head Some text"


def test_every_template_of_a_host_keeps_its_article(spark):
    # Invented pages: a host with marked articles, long plain ones and a short one in a table; then pages without a host.
    pages = [
        ("http://h.example/a", "<article><p>marked</article>", "marked"),
        ("http://h.example/b", f"<div><section><h1>Long</h1><p>{'word ' * 500}</section></div>", f"Long {'word ' * 500}".strip()),
        ("http://h.example/c", "<table><tr><td>short</table>", "short"),
        (None, "<article><p>one site</article>", "one site"),
        ("/relative", "<div>other<br>site</div>", "other site"),
    ]
    table = spark.createDataFrame(pages, "url string, html string, expected string")
    assert [row.text for row in main_text.extract_main_text(table).collect()] == [page[2] for page in pages]


def test_only_the_constant_block_of_a_template_is_dropped(spark):
    # Invented pages; the last one comes in three copies.
    page = "<div><h1>Head {0}</h1><p>Text {0}</p><ul><li>Item {0}</ul><p>Prices include tax.</p></div>"
    copied = "<div><h1>Copied</h1><p>Own text</p><table><tr><td>Cell</table></div>"
    pages = [("http://h.example/", page.format(i)) for i in range(4)] + [("http://h.example/", copied)] * 3
    table = spark.createDataFrame(pages, "url string, html string").repartition(2)
    found = sorted(row.text for row in main_text.extract_main_text(table).collect())
    assert found == ["Copied Own text Cell"] * 3 + [f"Head {i} Text {i} Item {i}" for i in range(4)]


def test_packed_pieces_carry_their_words(spark, docs):
    rows = corpus_pipeline.pack_sequences(spark, docs.unionAll(docs.where("doc_id < 5")), "").collect()
    texts = {row[0]: ascii_words(row[1]) for row in made_up_docs()}
    assert len({row.doc_id for row in rows}) == len(texts)
    assert sum(row.doc_id == 1 for row in rows) == 2
    for row in rows:
        assert ascii_words(row.text) == texts[row.doc_id][row.first_word : row.first_word + row.n_words]


def test_a_source_without_ids_gives_its_share(spark):
    # Invented texts; the last source weighs least, so that its target is below its size.
    rows = [(None if name == "c" else i, f"{name} text {i}", name) for name in "abc" for i in range(200)]
    report = mixing.mix_report(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    taken, target = report.where("doc_id IS NULL").agg(F.sum("taken"), F.max("target")).first()
    assert 0.9 * target < taken <= target < 600


@pytest.mark.parametrize("spread", [1, 1_000])
def test_every_document_is_followed_by_the_next(spark, spread):
    # Invented documents; with spread ids, almost every run of ids holds a single one.
    ids = random.Random(8).sample(range(-900, 900), 700)
    rows = [(i * spread, f"text {i}") for i in ids]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    found = {row.doc_id: row.following.text for row in fingerprints.with_following(table, ["text"]).collect()}
    ordered = sorted(rows)
    assert found == {doc_id: text for (doc_id, _), (_, text) in zip(ordered, ordered[1:] + ordered[:1])}
    odd = spark.createDataFrame([(None, "a"), (None, "b"), (1, "c"), (1, "d"), (2, None)], table.schema)
    followers = [row.following.text for row in fingerprints.with_following(odd, ["text"]).collect()]
    assert sorted(map(str, followers)) == ["None", "a", "b", "c", "d"]
    assert fingerprints.with_following(odd.limit(0), ["text"]).collect() == []


def test_a_hot_passage_is_split_over_tasks(spark):
    # Invented texts: a third of them hold one passage, whose windows all meet at one hash.
    words = lambda i: " ".join(f"w{i}x{j}" for j in range(40))
    passage = " ".join(f"shared{j}" for j in range(50))
    rows = [(i, words(i) + (f" {passage}" if i % 3 == 0 else "")) for i in range(3_000)]
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "60",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    texts = spark.createDataFrame(rows, "key long, text string").repartition(12)
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = repeats.repeated_windows(repeats.half_windows(texts, 35))
        assert joined.count() >= 1_000
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert "skew=true" in plan


def _package(index_name, index, archive="archive/data.warc.gz", method=zipfile.ZIP_STORED):
    """A package made up for the test: two records, and an index of the given name and content."""
    records = [zlib.compress(web_archives.warc_record(str(i), f"http://h/{i}", b"<p>%d" % i, None, "2026-01-01T00:00:00Z"), wbits=31) for i in (1, 2)]
    places = [(0, len(records[0])), (len(records[0]), len(records[1]))]
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.writestr(archive, b"".join(records), method)
        if index_name:
            content = "".join(index(*place) for place in places)
            header = " CDX N b a V g\n" if index is _short_cdx else " CDX N b a m s k r M S V g\n" if index is _cdx else ""
            content = (header + content).encode()
            package.writestr(f"indexes/{index_name}", gzip.compress(content) if index_name.endswith(".gz") else content, zipfile.ZIP_DEFLATED)
    return out.getvalue()


def _cdxj(offset, length):
    return f'h)/ 2026 {{"filename": "data.warc.gz", "offset": "{offset}", "length": "{length}"}}\n'


def _cdx(offset, length):
    return f"h)/ 2026 http://h/ text/html 200 AAAA - - {length} {offset} data.warc.gz\n"


def _short_cdx(offset, length):
    return f"h)/ 2026 http://h/ {offset} data.warc.gz\n"


@pytest.mark.parametrize(
    "name, index",
    [("index.cdxj", _cdxj), ("index.cdx", _cdxj), ("index.cdx", _cdx), ("index.cdx", _short_cdx), ("index.cdx.gz", _cdx), ("index.cdxj.gz", _cdxj)],
)
def test_packages_with_any_index_are_read_from_their_files(spark, tmp_path, name, index):
    (tmp_path / "pages.wacz").write_bytes(_package(name, index))
    files = spark.createDataFrame([(f"file:{tmp_path}/pages.wacz",)], "path string")
    assert sorted((row.page_id, bytes(row.payload)) for row in web_archives.read_archives(files).collect()) == [(1, b"<p>1"), (2, b"<p>2")]


@pytest.mark.parametrize(
    "package, problem",
    [
        (lambda: _package(None, _cdxj), "no index"),
        (lambda: _package("index.cdxj", _cdxj, archive="archive/other.warc.gz"), "not in the package"),
        (lambda: _package("index.cdxj", _cdxj, method=zipfile.ZIP_DEFLATED), "compressed in its package"),
        (lambda: b"no package", "not a ZIP"),
    ],
)
def test_packages_whose_records_cannot_be_found_are_errors(package, problem):
    with pytest.raises(ValueError, match=problem):
        list(web_archives.record_places(memoryview(package())))


def test_wrappers_find_the_article_without_telling_names(spark, data_root):
    # The stored pages mark their articles; without these elements and any attribute, the wrappers have to do.
    pages = load(spark, os.path.join(data_root, "sf0.01"), "pages")
    plain = F.regexp_replace("html", r"<(/?)(?:nav|article|aside|header|footer|main|form)\b[^>]*>", "<$1div>")
    bare = pages.withColumn("html", F.regexp_replace(plain, r"<(div|section|ul|li|p)\s[^>]*>", "<$1>"))
    marked = {row.page_id: row.text for row in main_text.extract_main_text(pages).collect()}
    article = F.regexp_replace(F.regexp_extract("html", r"(?s)<article\b.*</article>", 0), r"(?s)<[^>]*>|\s+", "")
    whole = {row.page_id: html.unescape(row.text) for row in pages.select("page_id", article.alias("text")).collect()}
    assert {page: "".join(text.split()) for page, text in marked.items()} == {page: "".join(text.split()) for page, text in whole.items()}
    found = {row.page_id: row.text for row in main_text.extract_main_text(bare).collect()}
    # Hosts with fewer pages than a wrapper takes are read page by page, and their short pages may go wrong.
    assert sum(found[page] == text for page, text in marked.items()) >= 0.9 * len(marked)
    hosts = pages.select(F.regexp_extract("url", "://([^/]*)", 1).alias("host"), "html")
    assert main_text.host_rules(hosts).count() > 10
