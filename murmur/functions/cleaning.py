"""Comment cleaning in plain Python, one text at a time, for Arrow batches.

Spark's regular expressions recurse once per repeated group, so a comment made
of thousands of dotted labels ends the JVM; and NFKD folding and repeat
collapsing need Python anyway. All steps of a comment therefore run here, in
one pass.
"""

from __future__ import annotations

import re
import unicodedata

from murmur.functions import patterns as P
from murmur.functions.repeats import collapse

URL = re.compile(P.PY_URL)
# An e-mail address in parts: the run before the @ (read backwards), where an address can start in it, and the host.
LOCAL_RUN = re.compile(r"[a-z0-9._%+-]+")
LOCAL_START = re.compile(r"\b[a-z0-9._%+-]")
HOST = re.compile(r"[a-z0-9.-]+\.[a-z]{2,}\b")
PUNCTUATION = re.compile(P.PY_PUNCTUATION)
NUMBER = re.compile(P.PY_NUMBER)
# Labels joined by single dots; within them, where a domain can end and start.
DOTTED = re.compile(r"[a-z0-9-]+(?:\.[a-z0-9-]+)+")
LAST_LABEL = re.compile(r"\.[a-z]{2,}\b")
FIRST_LABEL = re.compile(r"\b[a-z0-9-]+\.")


def domain_spans(text: str) -> list[tuple[int, int]]:
    """Where ``patterns.PY_DOMAIN`` matches, in time linear in the text.

    A match runs to the last label of its dotted run that can be a top-level
    domain, so a run holds one match at most.
    """
    spans: list[tuple[int, int]] = []
    if "." not in text or not LAST_LABEL.search(text):
        return spans
    for run in DOTTED.finditer(text):
        ends = [m.span() for m in LAST_LABEL.finditer(text, run.start(), min(len(text), run.end() + 1))]
        first = FIRST_LABEL.search(text, run.start(), ends[-1][0] + 1) if ends else None
        if first:
            spans.append((first.start(), ends[-1][1]))
    return spans


def domains(text: str) -> list[str]:
    """Distinct domain-like strings in order of first occurrence."""
    return list(dict.fromkeys(text[a:b] for a, b in domain_spans(text)))


def strip_emails(text: str) -> str:
    """Delete what ``patterns.PY_EMAIL`` matches, reading outwards from each @."""
    backwards, kept, end = text[::-1], [], 0
    at = text.find("@")
    while at >= 0:
        run = LOCAL_RUN.match(backwards, len(text) - at)
        first = run and LOCAL_START.search(text, max(end, len(text) - run.end()), at)
        host = first and HOST.match(text, at + 1)
        if host:
            kept.append(text[end : first.start()])
            end = host.end()
        at = text.find("@", max(end, at + 1))
    return "".join(kept) + text[end:]


def strip_links(text: str) -> str:
    """Delete URLs, then e-mail addresses, then bare domains."""
    if "http" in text or "www." in text:
        text = URL.sub("", text)
    if "@" in text:
        text = strip_emails(text)
    kept, at = [], 0
    for a, b in domain_spans(text):
        kept.append(text[at:a])
        at = b
    return "".join(kept) + text[at:]


def fold_ascii(text: str) -> str:
    """Decompose characters and drop what isn't ASCII then."""
    return text if text.isascii() else unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")


def words(text: str) -> list[str]:
    """The words of a lower-cased comment after all cleaning steps."""
    text = PUNCTUATION.sub("", fold_ascii(strip_links(text)))
    return collapse(NUMBER.sub("", text)).split()
