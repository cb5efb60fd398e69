"""Text cleaning as Column expressions.

Every function takes and returns a ``Column`` and keeps null as null, except
``word_count``, which counts null as zero words. Steps that Java's regular
expressions can't do safely or at all run in Arrow batches (see
``murmur.functions.cleaning``), the others as JVM expressions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from murmur.functions import cleaning, repeats
from murmur.functions import patterns as P

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower(text: ColumnOrName) -> Column:
    """Full Unicode lower-casing."""
    return F.lower(_col(text))


def word_count(text: ColumnOrName) -> Column:
    """Number of maximal runs of non-whitespace characters; null counts 0.

    Whitespace is Python's: every ``str.isspace()`` character, which includes
    no-break spaces and U+001C to U+001F.
    """
    return F.coalesce(F.regexp_count(_col(text), F.lit(P.WORD)), F.lit(0)).cast("int")


@F.pandas_udf(ArrayType(StringType()))
def _domains_series(values: pd.Series) -> pd.Series:
    return values.map(cleaning.domains, na_action="ignore")


@F.pandas_udf(StringType())
def _strip_links_series(values: pd.Series) -> pd.Series:
    return values.map(cleaning.strip_links, na_action="ignore")


@F.pandas_udf(StringType())
def _fold_series(values: pd.Series) -> pd.Series:
    return values.map(cleaning.fold_ascii, na_action="ignore")


def extract_domains(text: ColumnOrName) -> Column:
    """Distinct domain-like strings in order of first occurrence.

    Expects lower-cased text. Matching runs before anything is deleted, so
    e-mail hosts, file names and run-on words such as ``ate.medo`` count.
    """
    return _domains_series(_col(text))


def strip_links(text: ColumnOrName) -> Column:
    """Delete URLs, then e-mail addresses, then bare domains."""
    return _strip_links_series(_col(text))


def fold_ascii(text: ColumnOrName) -> Column:
    """NFKD-decompose, then drop every character above U+007F.

    Characters without an ASCII decomposition (sharp s, emoji, other scripts)
    vanish; compatibility forms may bring capitals back (the trade mark sign
    becomes ``TM``).
    """
    return _fold_series(_col(text))


def strip_punctuation(text: ColumnOrName) -> Column:
    """Delete everything but ASCII letters, digits and whitespace."""
    return F.regexp_replace(_col(text), P.PUNCTUATION, "")


def strip_numbers(text: ColumnOrName) -> Column:
    """Delete stand-alone numbers; digits inside words (``mp3``) stay."""
    return F.regexp_replace(_col(text), P.NUMBER, "")


def collapse_repeats(text: ColumnOrName) -> Column:
    """Reduce an immediately repeated word or phrase to one copy.

    One left-to-right pass; at each position the shortest phrase that repeats
    wins. A phrase cannot span a newline, but the gap between copies can.
    Runs in an Arrow-batched pandas UDF with a token index instead of a
    backtracking regex, whose cost grows with the square of the line length
    (see ``murmur.functions.repeats``).
    """
    return repeats.collapse_repeats(_col(text))


def tokens(text: ColumnOrName) -> Column:
    """Split on whitespace runs, as Python's ``str.split()`` does."""
    return F.filter(F.split(_col(text), P.SPACE + "+"), lambda t: t != F.lit(""))


def join_tokens(words: ColumnOrName) -> Column:
    """Join tokens with single spaces."""
    return F.array_join(_col(words), " ")


def strip_whitespace(text: ColumnOrName) -> Column:
    """Python's ``str.strip()``: trim Unicode whitespace at both ends."""
    return F.regexp_replace(_col(text), f"^{P.SPACE}+|{P.SPACE}+$", "")
