"""The whole pipeline over given documents and some that the test adds: copies
of good documents, and good documents with a benchmark passage put into them."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import sentencepiece
import xxhash

import corpus_pipeline
from murmur.llm import pieces, simhash

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def library_digests(texts: dict[int, str | None]) -> dict[int, tuple]:
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    ids = {doc: library.encode(text or "") for doc, text in texts.items()}
    return {doc: (len(x), digest(",".join(map(str, x))), digest(library.decode(x))) for doc, x in ids.items()}


def test_pipeline_drops_what_it_should_and_nothing_else(spark, tmp_path):
    docs = pq.read_table(f"{TABLES}/documents.parquet")
    labels = {r["doc_id"]: r for r in pq.read_table(f"{TABLES}/labels.parquet").to_pylist()}
    passages = [r["text"] for r in pq.read_table(f"{TABLES}/benchmark.parquet").to_pylist() if len((r["text"] or "").split()) >= 12]
    rows = docs.to_pylist()
    once = {t for t in (r["text"] for r in rows) if sum(r["text"] == t for r in rows) == 1}
    good = [r for r in rows if r["text"] in once and (x := labels.get(r["doc_id"])) and x["quality"] == 1 and x["toxic"] == 0]
    long = [r for r in good if len(r["text"].split()) > 80]
    assert len(long) > 40
    copies = [r | {"doc_id": 10_000_000 + i, "text": f"{r['text']} \n"} for i, r in enumerate(long[:20])]
    spoilt = [r | {"doc_id": 20_000_000 + i, "text": f"{r['text']} {passages[i % len(passages)]}"} for i, r in enumerate(long[20:40])]
    pq.write_table(pa.Table.from_pylist(rows + copies + spoilt, docs.schema), tmp_path / "documents.parquet")
    for name in ("labels", "benchmark"):
        os.symlink(f"{TABLES}/{name}.parquet", tmp_path / f"{name}.parquet")

    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id: tuple(r)[1:] for r in found}
    assert len(kept) == len(found)
    assert max(kept) < 10_000_000
    texts = {r["doc_id"]: r["text"] for r in rows}
    assert kept == library_digests({doc: texts[doc] for doc in kept})
    bad = [doc for doc, x in labels.items() if x["quality"] == 0 or x["toxic"] == 1]
    assert sum(doc in kept for doc in bad) < 0.05 * len(bad)
    assert sum(r["doc_id"] in kept for r in good) > 0.8 * len(good)  # some repeat benchmark passages or each other


def test_digests_equal_the_library(spark):
    texts = dict(enumerate([None, "", " ", "two  spaces", "Ünï 😀 𐍈 ▁ <s>", "tab\tand\nline", "word " * 500]))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = pieces.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == library_digests(texts)


def test_fingerprints_of_many_shingles():
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["Some", "words", "É", "x.", "and", "MORE"], k=rng.randint(0, 40))) for _ in range(300)]
    for text, found in zip(texts, simhash.fingerprints([t.encode() for t in texts]), strict=True):
        words = "".join(c.lower() if c.isascii() else c for c in text).split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert found == np.array(bits, np.uint64).view(np.int64)
