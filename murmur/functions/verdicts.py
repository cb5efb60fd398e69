"""Turn free-text screening replies into a spam flag and a language code.

Both rules read the reply trimmed and lower-cased, with plain substring
tests, so they accept the varied wording a small model produces. A null reply
reads as empty text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from murmur.functions import patterns as P
from murmur.functions.text import strip_whitespace

# Phrases that by themselves mark a reply as a spam verdict.
SPAM_PHRASES = ("final judgment: spam", "contains a scam", "is an advertisement", "spam: yes")

# Language names checked in this order; the first found wins.
LANGUAGE_NAMES = (
    ("en", ("english",)),
    ("pt", ("portuguese", "português")),
    ("es", ("spanish", "español")),
)


def normalized_reply(reply: Column | str) -> Column:
    c = F.col(reply) if isinstance(reply, str) else reply
    return F.lower(strip_whitespace(F.coalesce(c, F.lit(""))))


def spam_verdict(reply: Column | str) -> Column:
    """True when the reply reads as a spam verdict.

    Spam if it names one of the spam phrases; or says ``is spam`` without
    ``is not spam``; or says `` yes`` or ``yes,`` and mentions spam without
    ``not spam``.
    """
    r = normalized_reply(reply)
    phrase = F.lit(False)
    for p in SPAM_PHRASES:
        phrase = phrase | r.contains(p)
    says_is_spam = r.contains("is spam") & ~r.contains("is not spam")
    says_yes = (r.contains(" yes") | r.contains("yes,")) & r.contains("spam") & ~r.contains("not spam")
    return phrase | says_is_spam | says_yes


def language_verdict(reply: Column | str) -> Column:
    """Language code named by the reply.

    ``english`` gives ``en``; ``portuguese``/``português`` ``pt``;
    ``spanish``/``español`` ``es``; otherwise the first two characters of the
    word after ``language:`` (so German gives ``ge``); otherwise ``unknown``.
    """
    r = normalized_reply(reply)
    word = F.regexp_extract(r, f"language:{P.SPACE}*({P.WORD_CHAR}+)", 1)
    out = F.when(word != "", F.substring(word, 1, 2)).otherwise(F.lit("unknown"))
    for code, names in reversed(LANGUAGE_NAMES):
        hit = F.lit(False)
        for n in names:
            hit = hit | r.contains(n)
        out = F.when(hit, F.lit(code)).otherwise(out)
    return out
