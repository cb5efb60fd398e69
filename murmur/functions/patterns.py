"""Regular expressions with Python ``re`` semantics, written for Java's engine.

The cleaning rules are defined in Python ``re`` syntax on Unicode text. Spark
evaluates regular expressions with ``java.util.regex``, whose ``\\b``, ``\\s``
and ``\\d`` mean something else, so each rule is rewritten with explicit
classes that match exactly what Python matches:

* word character: a Unicode letter or number, or ``_`` (Python's ``\\w``);
* whitespace: the 29 code points for which ``str.isspace()`` is true, which
  include U+001C to U+001F and the no-break spaces (Python's ``\\s``);
* digit: Unicode category Nd (Python's ``\\d``).
"""

from __future__ import annotations

# Python's \s: every code point for which str.isspace() is true, that is
# U+0009-U+000D, U+001C-U+0020, U+0085 and the separators (category Z:
# U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000).
WHITESPACE_CLASS = "\\x09-\\x0D\\x1C-\\x20\\x85\\p{Z}"
SPACE = f"[{WHITESPACE_CLASS}]"
NOT_SPACE = f"[^{WHITESPACE_CLASS}]"
WORD_CHAR = "[\\p{L}\\p{N}_]"
DIGIT = "\\p{Nd}"
# Python's \b: between a word character and a non-word character or an edge.
BOUNDARY = f"(?:(?<={WORD_CHAR})(?!{WORD_CHAR})|(?<!{WORD_CHAR})(?={WORD_CHAR}))"

# The cleaning rules in Python syntax, as the normalisation defines them.
PY_DOMAIN = r"\b(?:[a-z0-9-]+\.)+[a-z]{2,}\b"
PY_URL = r"http[s]?://\S+|www\.\S+"
PY_EMAIL = r"\b[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}\b"
PY_PUNCTUATION = r"[^a-zA-Z0-9\s]"
PY_NUMBER = r"\b\d+\b"
PY_REPEAT = r"\b(.+?)(?:\s+\1\b)+"


def to_java(pattern: str) -> str:
    """Rewrite a Python pattern's ``\\b``, ``\\s``, ``\\S`` and ``\\d`` for Java.

    Handles the escapes as they occur in the rules above: outside a character
    class, and ``\\s`` inside one. ``.`` keeps Python's meaning through the
    ``(?d)`` flag (only ``\\n`` ends a line).
    """
    out = []
    i = 0
    in_class = False
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            nxt = pattern[i + 1]
            if nxt == "s":
                out.append(WHITESPACE_CLASS if in_class else SPACE)
            elif nxt == "S" and not in_class:
                out.append(NOT_SPACE)
            elif nxt == "d" and not in_class:
                out.append(DIGIT)
            elif nxt == "b" and not in_class:
                out.append(BOUNDARY)
            else:
                out.append(ch + nxt)
            i += 2
            continue
        if ch == "[" and not in_class:
            in_class = True
        elif ch == "]" and in_class:
            in_class = False
        out.append(ch)
        i += 1
    return "(?d)" + "".join(out)


PUNCTUATION = to_java(PY_PUNCTUATION)
NUMBER = to_java(PY_NUMBER)
WORD = f"{NOT_SPACE}+"
