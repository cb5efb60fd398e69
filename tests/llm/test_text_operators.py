"""Per-document operators against plain statements of their rules.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from murmur.llm import decontamination, extraction, licenses, pieces, quality, sharding, token_files, toxicity
from murmur.session import new_work_dir

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [None, "", " ", "\n\n", "a", "Ünï çødé 😀 𐍈", "x" * 5000, "word " * 3000, "a\x00b\r\n\tc  d", "<|endoftext|> a <s>"]
DOCS = "doc_id long, text string, extra string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "e") for i, t in enumerate(texts)], DOCS).repartition(3)


def model_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_texts(n, seed):
    rng = random.Random(seed)
    parts = ["a", "the", " ", "  ", "\n", ".", ",", "é", "ß", "1", "😀", "token", "ization", "▁", "'s", "_", " ", "Z"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(n)]


def test_pieces_equal_the_library():
    with open(model_file("piece_bpe_32k.model"), "rb") as f:
        encoder = pieces.PieceEncoder(f.read())
    library = sentencepiece.SentencePieceProcessor(model_file=model_file("piece_bpe_32k.model"))
    for text in [t or "" for t in ODD] + random_texts(3000, 1):
        assert encoder.encode(text) == library.encode(text), repr(text)


def test_token_files_round_trip(spark):
    texts = ODD + random_texts(300, 2)
    path = new_work_dir(spark, "tokens")
    token_files.write_token_files(documents(spark, texts), model_file("byte_bpe_50k.json"), path)
    got = {r.doc_id: r for r in token_files.read_documents(spark, path).collect()}
    library = Tokenizer.from_file(model_file("byte_bpe_50k.json"))
    start = 0
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_wavelet_matrix_answers():
    ids = np.random.default_rng(3).integers(0, 40, 5000)
    matrix = token_files.WaveletMatrix.build(ids, 6)
    assert (matrix.tokens() == ids).all()
    assert [matrix.access(i) for i in range(0, 5000, 97)] == ids[::97].tolist()
    for token in (0, 17, 39, 45, 99):
        places = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(places)
        assert matrix.count(token, 1234) == (places < 1234).sum()
        assert [matrix.locate(token, k) for k in range(min(20, len(places)))] == places[:20].tolist()
        assert matrix.locate(token, len(places)) == -1


@pytest.mark.parametrize("max_windows", [1000, 5])
def test_passages_match_a_plain_scan(spark, max_windows):
    rng = random.Random(4)
    vocabulary = ["a", "b", "c", "d"]
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(n))) for i, n in enumerate([3, 4, 6, 9, 0])]
    items += [(9, None), (None, "a a a")]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 40))).title() for _ in range(200)] + ODD
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_passages(documents(spark, texts), benchmark, window=4, max_windows=max_windows)
    got = {r.doc_id: r for r in found.collect()}
    windows = {}
    for i, text in items:
        words = WORDS.findall((text or "").lower()) if i is not None else []
        for j in range(max(1, len(words) - 3) if words else 0):
            windows.setdefault(tuple(words[j : j + 4]), set()).add(str(i))
    for i, text in enumerate(texts):
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hit, owners = set(), set()
        for j in range(len(words)):
            for n in (1, 2, 3, 4):
                if j + n <= len(words) and tuple(words[j : j + n]) in windows:
                    hit.update(range(j, j + n))
                    owners |= windows[tuple(words[j : j + n])]
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(words), len(hit), sorted(owners))
        assert got[i].extra == "e"


def test_tasks_hold_one_part_of_the_benchmark(spark, capsys):
    benchmark = spark.createDataFrame([(i, f"a b c {i}") for i in range(3)], "item_id long, text string")
    found = decontamination.find_passages(documents(spark, ["a b c 0", "x a b c 2"]), benchmark, window=4, max_windows=5)
    found.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert [r["items"] for r in found.orderBy("doc_id").collect()] == [["0"], ["2"]]


def test_passages_are_cut_out(spark):
    docs = documents(spark, ["Start. One two, three four! End", "nothing", None])
    benchmark = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    assert [r.text for r in decontamination.without_passages(docs, benchmark).orderBy("doc_id").collect()] == ["Start. ! End", "nothing", None]
    assert decontamination.without_contaminated(docs, benchmark).count() == 2


def test_shards_are_contiguous_and_balanced(spark):
    texts = ODD + random_texts(500, 5)
    rows = sorted(sharding.balanced_shards(documents(spark, texts), 7).collect(), key=lambda r: r.doc_id)
    assert [r["size"] for r in rows] == [len((t or "").encode()) + 16 for t in texts]
    shards = [r.shard for r in rows]
    assert shards == sorted(shards) and 0 <= shards[0] and shards[-1] < 7
    total, largest = sum(r["size"] for r in rows), max(r["size"] for r in rows)
    for shard in set(shards):
        own = [r for r in rows if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - total / 7) <= largest
    assert sharding.balanced_shards(documents(spark, texts).limit(0), 7).count() == 0


def test_license_phrases_and_notices(spark):
    notices = licenses.notice_templates()
    texts = ["The MIT License. Apache License; MIT license", notices["bsd"] + " more", "general public", "mit apache license mit license", *ODD]
    got = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels) == (3, 1, 5, "apache,mit")
    assert (got[1].n_base, got[1].first_word, got[1].labels, got[1].score) == (0, None, "bsd", 1.0)
    assert (got[2].n_base, got[2].labels) == (0, "")
    assert (got[3].n_base, got[3].first_word, got[3].last_word) == (2, 1, 3)
    assert len(got) == len(texts)


def license_scanner():
    return licenses.LicenseScanner(licenses.PHRASES, licenses.notice_templates(), names=licenses.NAMES, own_names=licenses.OWN_NAMES)


def test_license_phrases_match_a_plain_scan():
    rng, scanner = random.Random(8), license_scanner()
    parts = ["MIT", "mit", "license", "License", "apache", "general", "public", "lesser", "x", "of", "the", "é"]
    for _ in range(2000):
        text = rng.choice([" ", ", ", "\n"]).join(rng.choice(parts) for _ in range(rng.randint(0, 40)))
        words = text.lower().replace(",", "").split()
        places = [(i, label) for i in range(len(words)) for p, label in licenses.PHRASES.items() if words[i : i + len(p.split())] == p.split()]
        starts, labels = [i for i, _ in places], sorted({label for _, label in places})
        got = scanner.scan(text.encode())
        assert (got["n_words"], got["n_base"]) == (len(words), len(places))
        assert (got["first_word"], got["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert got["base_labels"] == ",".join(labels) and set(labels) <= set(got["labels"].split(","))


def test_every_license_text_gets_its_own_label():
    scanner, rng = license_scanner(), random.Random(9)
    for name, text in licenses.notice_templates().items():
        label, base = name.split(".")[0], {"gpl"} if "general public license" in " ".join(text.lower().split()) else set()
        words = text.split()
        changed = " ".join("changed" if rng.random() < 0.01 else w for w in words)
        for copy in (text, f"Some words. {' '.join(words)} More words.", changed):
            found = scanner.scan(copy.encode())
            own = set(found["labels"].split(",")) - base
            assert label in own | base, (name, found["labels"])
            if copy is not changed:
                assert own - {label} <= {"apache"}, (name, found["labels"])


@pytest.mark.parametrize(
    "text,labels",
    [
        ("# SPDX-License-Identifier: MIT", "mit"),
        ("SPDX-License-Identifier: LGPL-2.1-or-later", "lgpl"),
        ("SPDX-License-Identifier: BSD-3-Clause", "bsd-3"),
        ("SPDX-License-Identifier: CC-BY-4.0", "cc-by"),
        ("under the GNU Affero General Public License", "agpl,gpl"),
        ("under the GNU Lesser General Public License", "gpl,lgpl"),
        ("No license is given for this text, which is free of charge to any person.", ""),
    ],
)
def test_license_names_and_identifiers(text, labels):
    assert license_scanner().scan(text.encode())["labels"] == labels


def test_a_notice_inside_another_license_is_found():
    notices = licenses.notice_templates()
    full = notices["gpl.v3"].split()
    text = " ".join([*full[:2000], notices["isc"], *full[2000:]])
    assert license_scanner().scan(text.encode())["labels"].split(",") == ["gpl", "isc"]


def test_creative_commons_licenses_are_told_apart():
    scanner = license_scanner()
    for long, short in {
        "Attribution": "BY", "Attribution-NonCommercial": "BY-NC", "Attribution-ShareAlike": "BY-SA", "Attribution-NoDerivatives": "BY-ND",
        "Attribution-NonCommercial-ShareAlike": "BY-NC-SA", "Attribution-NonCommercial-NoDerivs": "BY-NC-ND",
    }.items():
        for notice in (
            f"This work is licensed under a Creative Commons {long} 4.0 International License", f"Creative Commons {long} 3.0", f"{long} 4.0 International",
            f"Licensed under CC {short} 4.0", f"under CC {short}", f"https://creativecommons.org/licenses/{short.lower()}/4.0/",
        ):
            found = scanner.scan(f"Some text. {notice}. More text.".encode())
            assert (found["labels"], found["n_base"], found["score"]) == (f"cc-{short.lower()}", 0, 1.0), notice
    found = scanner.scan(b"Text. This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License. Text.")
    assert [(s["first"], s["last"]) for s in found["spans"]] == [(1, 15)]
    assert scanner.scan(b"CC BY 4.0 for text, CC BY-SA 4.0 for images")["labels"] == "cc-by,cc-by-sa"
    assert scanner.scan(b"Send a cc by mail. This work is licensed under a Creative Commons license.")["labels"] == ""


PAGE = (
    '<html><head><title>t</title></head><body><nav><ul><li>Home<li>News</ul></nav><div class="post"><h1>{0} title</h1><p>First {0} &amp; <b>bold</b>'
    '<p>Second\n {0}.</p><div class="ad">buy</div></div><div id="comments"><p>nice</p></div><footer>end</footer></body></html>'
)


def test_article_text(spark):
    rows = [(i, f"http://h{i % 2}.example/{i}", PAGE.format(f"w{i}")) for i in range(12)]
    rows += [(20, None, None), (21, "no url", ""), (22, "http://h0.example/x", "bare text")]
    got = {r.page_id: r.text for r in extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(12):
        assert got[i] == f"w{i} title\nFirst w{i} & bold\nSecond w{i}."
    assert (got[20], got[21], got[22]) == ("", "", "bare text")


def article(page, *others):
    """The article of a page, read with the wrapper of this page and others."""
    pages = [page, *others]
    return extraction.main_text(page, extraction.main_part(extraction.infer_wrapper(pages), len(pages)))


def test_text_goes_on_after_inline_elements_beside_the_article():
    assert article('<article><p>a <i class="comment"></i> b</p></article>') == "a b"
    assert article('<article><p>a</p><a class="share">Share</a><p>b</p><p>c</p></article>') == "a\nb\nc"
    assert article('<article><p>a <span class="share">x <span>y</span> z</span> b<p>c <b class="ad">x<p>d</article>') == "a b\nc\nd"


@pytest.mark.parametrize(
    "start,end",
    [
        ('<article class="post category-social">', "</article>"),
        ('<div id="content" class="no-sidebar">', "</div>"),
        ('<main class="has-comments">', "</main>"),
        ('<article class="comment">', "</article>"),
        ('<form id="page"><div>', "</div></form>"),
        ('<div class="widget">', "</div>"),
    ],
)
def test_names_do_not_remove_the_article(start, end):
    page = f'<head><title>A long title of the page</title></head><nav><a href="/">Home and more</a></nav>{start}<p>first line</p><p>second</p>{end}'
    assert article(page + '<div class="ad">buy</div>') == "first line\nsecond"


def test_long_comments_are_not_the_article():
    assert article('<div class="text"><p>short</p></div><div id="comments"><p>a much longer comment</p></div>') == "short"


def test_only_texts_of_all_sample_pages_belong_to_the_template():
    pages = [f"<article><p>text {i}</p><div>Our slogan</div></article>" for i in range(6)]
    caption = "<article><p>text</p><figcaption>{}</figcaption><div>{}</div></article>"
    assert article(caption.format("A lake", "Our slogan"), *pages) == "text\nA lake"
    wrapper = extraction.main_part(extraction.infer_wrapper([caption.format("A lake", "Our slogan"), *pages]), 7)
    assert extraction.main_text(caption.format("A hill", "Not a slogan"), wrapper) == "text\nA hill\nNot a slogan"


def test_article_is_the_smallest_element_with_nearly_all_text():
    text = ("words of the story " * 20).strip()
    pages = [
        f'<div>Site</div><div class="post-meta">By A{i}</div><div class="a"><h1>Title {i}</h1><div class="b"><p>{i} {text}</p></div>'
        f'<div class="c"><p>{text} {i}</p></div></div>'
        for i in range(4)
    ]
    assert article(*pages) == f"Title 0\n0 {text}\n{text} 0"
    assert article(f'<div class="post-meta">By Ann</div><div class="text">{text}</div>') == text


def test_fixed_texts_are_left_out_of_any_element():
    page = "<article><h1>Title {0}</h1><p>text {0}</p><p>Get our letter</p><ul><li>item {0}</li><li>Follow us</li></ul></article>"
    pages = [page.format(i) for i in range(5)] + ["<p>Not found</p>"]
    assert article(*pages) == "Title 0\ntext 0\nitem 0"
    assert article(*pages[:2]) == "Title 0\ntext 0\nGet our letter\nitem 0\nFollow us"


def test_pages_are_matched_in_the_order_of_the_wrapper():
    page = "<article><div>News</div><p>text {0}</p><div>{1}</div></article>"
    wrapper = extraction.main_part(extraction.infer_wrapper([page.format(i, f"end {i}") for i in range(4)]), 4)
    assert extraction.main_text(page.format(9, "News"), wrapper) == "text 9\nNews"


def test_wrapper_has_optional_and_repeated_groups():
    wrapper = extraction.infer_wrapper(["<h1>a</h1><p>x<p>y", "<h1>b</h1><h2>sub</h2><p>x"])
    assert extraction.expression(wrapper) == "h1(#) h2(\"sub\")? p(#)+"


def test_headings_that_all_articles_share_stay():
    page = "<article><h1>Dish {0}</h1><h2>Ingredients</h2><p>salt {0}</p><h2>Steps</h2><p>stir {0}</p></article>"
    assert article(*[page.format(i) for i in range(5)]) == "Dish 0\nIngredients\nsalt 0\nSteps\nstir 0"


def test_pages_of_any_shape_are_read_in_seconds():
    deep = "<article><p>before</p>" + "<div>" * 100_000 + "inside" + "</div>" * 100_000 + "<p>after</p></article>"
    open_deep = "<article>" + "<div>a " * 20_000
    open_tags = "<article><p>text</p></article>" + "<a " * 330_000
    odd_ends = "<article><p>text</p></article>" + "</ " * 330_000 + '<a "' * 100_000
    started = time.perf_counter()
    assert article(deep) == "before\ninside\nafter"
    assert article(deep, deep.replace("inside", "within")) == "before\ninside\nafter"
    assert len(article(open_deep).splitlines()) == 20_000
    assert article(open_tags) == "text" and article(odd_ends) == "text"
    rng = random.Random(1)
    many = ["<article>" + "".join(f"<{rng.choice(['p', 'div', 'ul', 'h2', 'pre'])}>{k} {i}" for i in range(20_000)) + "</article>" for k in range(2)]
    assert len(article(*many).splitlines()) == 20_000
    assert time.perf_counter() - started < 60


def test_group_names_do_not_make_a_text_toxic(spark):
    # Invented rows in which one group is named mostly beside insults.
    rng = random.Random(6)
    rows = []
    for i in range(600):
        bad = i % 3 == 0
        group = "muslim" if bad and rng.random() < 0.9 else rng.choice(["christian", "jewish", "religious"])
        filler = " ".join(rng.choice(["tree", "house", "river", "road", "lamp"]) for _ in range(5))
        rows.append((i, f"{filler} {group} {'vile' if bad and rng.random() < 0.7 else ''}", int(bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    probe = documents(spark, ["a muslim house", "a christian house", "a vile house", *ODD])
    scores = {}
    for terms in (toxicity.IDENTITY_TERMS, []):
        model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), identity_terms=terms)
        scores[bool(terms)] = [r.toxicity for r in toxicity.score_texts(probe, model).orderBy("doc_id").collect()]
    fair, plain = scores[True], scores[False]
    assert fair[0] - fair[1] < 0.5 * (plain[0] - plain[1])
    assert fair[2] > fair[0]
    assert all(0 <= s <= 1 for s in fair)


def test_pairs_in_linear_time_equal_all_pairs():
    numbers, values, starts = quality.features([b"One two THREE", b"", b"x | y | z"])
    machine = quality.FactorisationMachine(0.3)
    odds, _ = machine.log_odds(numbers, values, starts)
    for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(numbers)], strict=True)):
        v = machine.vectors[numbers[a:b]] * values[a:b, None]
        assert odds[i] == pytest.approx(0.3 + sum(v[j] @ v[k] for j in range(b - a) for k in range(j)))


@pytest.mark.parametrize("module,label", [(quality, "quality"), (toxicity, "toxic")])
def test_held_out_accuracy(spark, module, label):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = module.score_documents(spark, tables).where("held_out").join(labels, "doc_id").where(f"{label} is not null").collect()
    assert sum(r.predicted == r[label] for r in rows) / len(rows) > 0.96


def test_kept_documents_keep_their_own_values(spark):
    names = ["quality", "Toxicity", "n_words", "n_hit", "items", "spans", "spans_"]
    docs = documents(spark, ["one two three"]).select("*", *[F.lit(f"own {n}").alias(n) for n in names])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, "four")], "item_id long, text string")
    plain = docs.select("doc_id", "text")
    for kept in (
        quality.only_good(docs, quality.train(plain, labels)),
        toxicity.without_toxic(docs, toxicity.train(plain, labels)),
        decontamination.without_contaminated(docs, benchmark),
        decontamination.without_passages(docs, benchmark),
    ):
        assert kept.columns == docs.columns
        assert kept.collect() == docs.collect()


@pytest.mark.parametrize("module", [quality, toxicity])
def test_nothing_to_learn_keeps_documents(spark, module):
    docs = documents(spark, ODD)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = module.train(docs, labels)
    kept = module.only_good(docs, model) if module is quality else module.without_toxic(docs, model)
    assert kept.count() == len(ODD) and kept.columns == docs.columns


def test_byte_encoder_matches_the_library_on_odd_text():
    with open(model_file(token_files.TOKENIZER_FILE), encoding="utf-8") as f:
        encoder = token_files.ChunkEncoder(f.read())
    pieces = ["a", "the", "é", "ƻ", "漢", "1", "'s", ",", "[", " ", "  ", "\n", "\t", "\0", "\xa0", "\u3000", "\x1c", "<|endoftext|>"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 14))) for _ in range(5000)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        want = encoder.library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, repr(text)
