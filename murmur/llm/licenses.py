"""Find license texts and license phrases in documents.

All known phrases and notice templates are put into one suffix automaton over
words. A document is streamed through it once: at each word the automaton knows
the longest run of words up to there that stands in any template (the matching
statistics). Phrases are recognised where such a run ends with them. Long runs
are chained to spans of each template that has them, in template order, and a
template counts as found if a span covers enough of it. Licenses share whole
paragraphs, so of the templates for one passage the one that covers most of it
wins. Licenses are also known by their names and by SPDX identifiers, unless
the text of another license mentions them.

The Creative Commons notices differ in a word or two, so most of each is covered
by any other. They are told apart by the license's name, which has to be there.
"""

from __future__ import annotations

import importlib.resources
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from murmur.llm.common import text_slices, words_of
from murmur.sources.tables import read_table

# Phrases that name a license, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
LONG_RUN = 6


def _creative_commons_names() -> dict[str, str]:
    """The names of the Creative Commons licenses, as they are written in notices, and their labels."""
    spelled = {
        "nc": ["noncommercial", "non commercial"],
        "sa": ["sharealike", "share alike"],
        "nd": ["noderivatives", "noderivs", "no derivatives", "no derivs", "no derivative works"],
    }
    names = {n: "cc0" for n in ("cc0", "cc zero", "creative commons zero", "creativecommons org publicdomain zero")}
    for terms in ([], ["nc"], ["sa"], ["nd"], ["nc", "sa"], ["nc", "nd"]):
        short, label = " ".join(["by", *terms]), "-".join(["cc", "by", *terms])
        names[f"creativecommons org licenses {short}"] = label
        for words in product(*(spelled[t] for t in terms)):
            long = " ".join(["attribution", *words])
            names[f"creative commons {long}"] = label
            names |= {f"{long} {version}": label for version in ("4 0 international", "3 0 unported", "2 5 generic", "2 0 generic", "1 0 generic")}
            if terms:
                names[long] = label
        if terms:
            names[f"cc {short}"] = label
    # Without more words, "cc by" can also be about a copied letter.
    plain = ["cc by 4 0", "cc by 3 0", "cc by 2 5", "cc by 2 0", "cc by 1 0", "cc by license", "cc by licence", "under cc by", "under a cc by", "under the cc by"]
    return names | dict.fromkeys(plain, "cc-by")


def _license_names() -> dict[str, str]:
    """Names and SPDX identifiers that are enough to know a license, and its label.
    Of an SPDX expression, the first identifier counts."""
    names = {
        "lesser general public license": "lgpl", "library general public license": "lgpl", "affero general public license": "agpl",
        "mozilla public license": "mpl", "eclipse public license": "epl", "boost software license": "bsl", "zlib license": "zlib", "isc license": "isc",
        "bsd 2 clause": "bsd-2", "bsd 3 clause": "bsd-3",
    }
    identifiers = {i: i for i in ("mit", "apache", "gpl", "lgpl", "agpl", "mpl", "epl", "bsl", "isc", "zlib", "unlicense", "artistic")}
    identifiers |= {"bsd 2 clause": "bsd-2", "bsd 3 clause": "bsd-3"}
    return names | {f"spdx license identifier {i}": label for i, label in identifiers.items()}


COVERED = 0.5
NAMES = _creative_commons_names()
OWN_NAMES = _license_names()

SCAN_SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, spans array<struct<label: string, first: long, last: long, share: double>>"
)
SCAN_ARROW = pa.schema(
    [
        ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
        ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
        ("spans", pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("share", pa.float64())]))),
    ]
)


def notice_templates() -> dict[str, str]:
    """The notices and full license texts that come with this package. What
    stands before the first dot of a name is the license's label."""
    folder = importlib.resources.files("murmur.llm") / "notices"
    return {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in sorted(folder.iterdir(), key=lambda f: f.name) if f.name.endswith(".txt")}


class SuffixAutomaton:
    """All runs of words of several texts, with one place in each text that has them.

    ``step`` lists: ``next`` (transitions by word number), ``link`` (the state
    of the longest proper suffix that is a state of its own), ``length`` (of
    the longest run of a state) and ``ends`` (by text, where one occurrence ends).
    """

    def __init__(self, texts: list[list[bytes]]):
        self.words = {w: i for i, w in enumerate(dict.fromkeys(w for t in texts for w in t), 1)}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]
        for number, text in enumerate(texts):
            last = 0
            for end, word in enumerate(text, 1):
                last = self._extend(last, self.words[word])
                self.ends[last][number] = end
        # What ends with a run also ends with the run's suffixes.
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            if self.link[state]:
                self.ends[self.link[state]].update(self.ends[state])

    def _state(self, length: int, edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for the run of ``state`` and ``word``; made if longer runs share it now."""
        target, length = self.next[state][word], self.length[state] + 1
        if self.length[target] == length:
            return target
        part = self._state(length, dict(self.next[target]), self.link[target])
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:  # an earlier text has this run
            return self._split(last, word)
        new, state = self._state(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new


@dataclass
class Chain:
    """Runs of a document that follow each other in a template."""

    template: int
    end: int  # in the template
    covered: int
    runs: list[tuple[int, int]]


class LicenseScanner:
    """Match documents against phrases and license templates. Templates whose
    label is one of ``names`` are only found together with such a name;
    ``own_names`` label what they name, with or without a template."""

    def __init__(
        self,
        phrases: dict[str, str],
        templates: dict[str, str],
        long_run: int = LONG_RUN,
        covered: float = COVERED,
        names: dict[str, str] | None = None,
        own_names: dict[str, str] | None = None,
    ):
        named = set((names or {}).values())
        self.first_own_name = len(phrases) + len(names or {})
        names = (names or {}) | (own_names or {})
        self.long_run, self.covered = long_run, covered
        self.n_phrases = len(phrases)
        self.labels = [*phrases.values(), *names.values(), *(t.split(".")[0] for t in templates)]
        texts = [words_of(t.encode()) for t in (*phrases, *names, *templates.values())]
        self.sizes = [len(t) for t in texts]
        self.automaton = auto = SuffixAutomaton(texts)
        first = len(phrases) + len(names)
        # By state of a long run: the templates that have it, and whether a named one is among them.
        long = [s for s, length in enumerate(auto.length) if length >= long_run]
        self.sources = {s: [(n, end) for n, end in auto.ends[s].items() if n >= first and self.labels[n] not in named] for s in long}
        self.near_names = {s for s in long if any(self.labels[n] in named for n in auto.ends[s])}
        # By state: the phrases that its runs end with (number, words).
        ends: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for number in range(len(phrases) + len(names)):
            state = 0
            for word in texts[number]:
                state = auto.next[state][auto.words[word]]
            ends[state].append((number, len(texts[number])))
        self.phrases: dict[int, list[tuple[int, int]]] = {}
        for state in sorted(range(len(auto.next)), key=auto.length.__getitem__):
            found = ends.get(state, []) + self.phrases.get(auto.link[state], [])
            if found:
                self.phrases[state] = found

    def scan(self, text: bytes) -> dict:
        """What a text holds: see ``scan_licenses``."""
        auto, phrases = self.automaton, self.phrases
        edges, link, lengths = auto.next, auto.link, auto.length
        numbers = list(map(auto.words.get, words := words_of(text)))
        places: list[tuple[int, int]] = []
        runs: list[tuple[int, int, int]] = []  # state, first word, words
        state = length = 0
        for at, word in enumerate(numbers):
            if word is None:
                if length >= self.long_run:
                    runs.append((state, at - length, length))
                state = length = 0
                continue
            target = edges[state].get(word)
            if target is None:
                if length >= self.long_run:
                    runs.append((state, at - length, length))
                while state and word not in edges[state]:
                    state = link[state]
                    length = lengths[state]
                target = edges[state].get(word, 0)
            state, length = target, length + 1
            if state in phrases:
                places += [(at - size + 1, number) for number, size in phrases[state] if size <= length]
        if length >= self.long_run:
            runs.append((state, len(words) - length, length))

        names = [p for p in places if p[1] >= self.n_phrases]
        places = [p for p in places if p[1] < self.n_phrases]
        base = sorted({self.labels[n] for _, n in places})
        spans, taken = self._chained(runs, len(words))
        names = [(at, n) for at, n in names if n < self.first_own_name or not taken or taken[at] < 2 or taken[at + self.sizes[n] - 1] < 2]
        if names:
            spans = sorted(spans + self._named(names, runs), key=lambda s: (s["first"], s["last"], s["label"]))
        starts = [start for start, _ in places]
        return {
            "n_words": len(words),
            "n_base": len(places),
            "first_word": min(starts, default=None),
            "last_word": max(starts, default=None),
            "base_labels": ",".join(base),
            "labels": ",".join(sorted({*base, *(s["label"] for s in spans if s["share"] >= self.covered)})),
            "score": 1.0 if places else max((s["share"] for s in spans), default=0.0),
            "spans": spans,
        }

    def _named(self, names: list[tuple[int, int]], runs: list[tuple[int, int, int]]) -> list[dict]:
        """The notices around names. Of names that overlap, the one that goes on
        longest says most: a name can begin with that of another license."""
        spans: list[dict] = []
        before = None
        for end, start, number in sorted(((s + self.sizes[n], s, n) for s, n in names), key=lambda x: (-x[0], x[1])):
            if before is not None and end > before:
                continue
            before = start
            around = [(at, at + length) for state, at, length in runs if state in self.near_names and at < end and start < at + length]
            first, last = min([start, *(a for a, _ in around)]), max([end, *(b for _, b in around)])
            spans.append({"label": self.labels[number], "first": first, "last": last, "share": 1.0})
        return spans

    def _chained(self, runs: list[tuple[int, int, int]], n_words: int) -> tuple[list[dict], bytearray]:
        """Join runs that follow each other in the document and in a template, and
        keep the template that covers a passage best. Also returns for each word
        whether it is in a span (1), and in one of a template that counts as found (2)."""
        chains: list[Chain] = []
        near: dict[int, list[Chain]] = defaultdict(list)  # by template: the chains that may go on
        for state, start, length in runs:
            for number, end in self.sources[state]:
                near[number] = own = [c for c in near[number] if start - c.runs[-1][1] <= self.sizes[number]]
                chain = next((c for c in reversed(own) if end - length >= c.end - self.long_run), None)
                if chain is None:
                    own.append(chain := Chain(number, end - length, 0, []))
                    chains.append(chain)
                chain.covered += min(length, end - chain.end)
                chain.end = end
                chain.runs.append((start, start + length))
        share = {id(c): min(1.0, c.covered / self.sizes[c.template]) for c in chains}
        chains.sort(key=lambda c: (share[id(c)] < self.covered, -c.covered, -share[id(c)], c.template))
        taken = bytearray(n_words if chains else 0)
        spans = []
        for c in chains:
            if 2 * sum(taken.count(0, *run) for run in c.runs) < sum(last - first for first, last in c.runs):
                continue
            mark = b"\2" if share[id(c)] >= self.covered else b"\1"
            for first, last in c.runs:
                taken[first:last] = taken[first:last].replace(b"\0", mark)
            spans.append({"label": self.labels[c.template], "first": c.runs[0][0], "last": c.runs[-1][1], "share": share[id(c)]})
        return sorted(spans, key=lambda s: (s["first"], s["last"], s["label"])), taken


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, templates: dict[str, str] | None = None) -> DataFrame:
    """Scan every text for license phrases and notices.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start, null
    without any), ``base_labels`` (of phrases), ``labels`` (also of templates
    that are covered by half, and of named licenses), ``score`` (largest covered share of a phrase or
    template) and ``spans`` (covered word ranges, end excluded). Null texts have
    no words.
    """
    phrases = PHRASES if phrases is None else phrases
    names, own_names = (NAMES, OWN_NAMES) if templates is None else ({}, {})
    templates = notice_templates() if templates is None else templates

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(phrases, templates, names=names, own_names=own_names)
        for rows, texts in text_slices(batches):
            found = [{"doc_id": i, **scanner.scan(t)} for i, t in zip(rows.column(0).to_pylist(), texts, strict=True)]
            yield pa.RecordBatch.from_pylist(found, SCAN_ARROW)

    return docs.select("doc_id", "text").mapInArrow(scan, SCAN_SCHEMA)


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
