"""Word changes by join, and the lexicon that the comments complete themselves."""

from __future__ import annotations

import pytest

from murmur.functions import cleaning
from murmur.plans import text
from tests.conftest import data_dir

ENDINGS = [("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"), ("ches", "ch"), ("shes", "sh"), ("men", "man"), ("ies", "y")]


def lemma(word, lexicon, vocabulary):
    if word in lexicon:
        return lexicon[word]
    forms = [word[: -len(end)] + new for end, new in ENDINGS if word.endswith(end)]
    return min((f for f in forms if f in vocabulary), key=len, default=word)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_comments_complete_the_lexicon(spark, tables):
    folder = data_dir(tables)
    rows = spark.read.parquet(f"{folder}/raw_comments.parquet").where("source_lang = 'en'").select("source_file", "line_no", "text").collect()
    stop = {r.word for r in spark.read.parquet(f"{folder}/stopwords.parquet").where("lang = 'en'").collect()}
    lexicon = {r.word: r.lemma for r in spark.read.parquet(f"{folder}/lemma_lexicon.parquet").collect()}
    words = [None if r.text is None else [w for w in cleaning.words(r.text.lower()) if w not in stop] for r in rows]
    vocabulary = {w for ws in words if ws for w in ws}
    expected = [(r.source_file, r.line_no, None if ws is None else " ".join(lemma(w, lexicon, vocabulary) for w in ws)) for r, ws in zip(rows, words, strict=True)]
    got = [tuple(r) for r in text.normalize_full_lexicon(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
