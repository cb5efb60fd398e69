"""Prompt rendering for the screening and labelling models.

Prompts are built as columns so that the model step receives ready messages.
The system message comes first and is the same for every row, which lets a
serving engine cache its prefix.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCREENING_SYSTEM_PROMPT = (
    "You review comments posted under online videos. For the comment given, decide two things.\n"
    "SPAM: answer Yes for advertising, scams or automated posting, No for genuine discussion.\n"
    "LANGUAGE: name the main language of the comment (for example English, Portuguese or Spanish)."
)
# The assistant turn is pre-filled with this text, so the reply continues it.
SCREENING_ANSWER_PREFIX = "Analysis:\n- Indicators:"
SCREENING_MAX_CHARS = 400


def screening_user_message(text: Column | str, max_chars: int = SCREENING_MAX_CHARS) -> Column:
    """``Analyze: "<text>"`` with line feeds turned into spaces and the text
    cut to its first ``max_chars`` code points; quotes are not escaped."""
    t = F.col(text) if isinstance(text, str) else text
    body = F.substring(F.replace(t, F.lit("\n"), F.lit(" ")), 1, max_chars)
    return F.concat(F.lit('Analyze: "'), body, F.lit('"'))


def numbered_comments(members: Column | str, text_field: str = "text") -> Column:
    """``Comments:`` then one ``k. "text"`` line per member, k from 1.

    ``members`` is an array of structs in prompt order. Text is used as it
    is, with no escaping or truncation; null text is written as ``None``.
    """
    m = F.col(members) if isinstance(members, str) else members
    lines = F.transform(
        m,
        lambda e, i: F.concat(
            F.lit("\n"), (i + 1).cast("string"), F.lit('. "'), F.coalesce(e[text_field], F.lit("None")), F.lit('"')
        ),
    )
    return F.concat(F.lit("Comments:"), F.array_join(lines, ""))
