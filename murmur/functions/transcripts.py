"""Labels of whole transcripts: reading the model's replies, and merging the
labels of a long transcript's windows."""

from __future__ import annotations

from collections import Counter

from murmur.functions.replies import Number, flag, parse, string_list

SCORES = ("conf_total", "conf_rationale", "conf_classification")
MAX_TOPICS = 3
MAX_KEYWORDS = 10


def score(value: object) -> float | None:
    """A number from 0 to 1, else nothing."""
    number = float(value) if isinstance(value, Number) else -1.0
    return number if 0 <= number <= 1 else None


def read_labels(reply: str | None) -> dict | None:
    """The labels of one reply, or None if it holds no object. The object is
    looked for between the outermost braces, so a fence or prose around it is fine."""
    start, end = ((reply or "").find("{"), (reply or "").rfind("}"))
    kind, value = parse(reply[start : end + 1] if 0 <= start < end else None)
    if kind != "object":
        return None
    summary = value.get("summary")
    labels = {
        "summary": summary if isinstance(summary, str) and not isinstance(summary, Number) else None,
        "topics": string_list(value.get("topics"))[:MAX_TOPICS],
        "keywords": string_list(value.get("keywords"))[:MAX_KEYWORDS],
        "is_ai_related": flag(value.get("is_ai_related")),
    }
    return labels | {name: score(value.get(name)) for name in SCORES}


def _most_named(lists: list[list[str]], n: int) -> list[str]:
    """The values that most windows name; of equals, those named first."""
    return [value for value, _ in Counter(value for values in lists for value in dict.fromkeys(values)).most_common(n)]


def merge(windows: list[tuple[int, dict | None]]) -> dict | None:
    """One set of labels from those of a transcript's windows, given with their
    numbers in any order.

    Summaries follow each other, scores are averaged, and one window that is
    about AI is enough. Windows without usable labels don't count; None if there
    is no other.
    """
    found = [labels for _, labels in sorted(windows, key=lambda w: w[0]) if labels is not None]
    if len(found) <= 1:
        return found[0] if found else None
    scores = {name: [w[name] for w in found if w[name] is not None] for name in SCORES}
    return {
        "summary": " ".join(w["summary"] for w in found if w["summary"]) or None,
        "topics": _most_named([w["topics"] for w in found], MAX_TOPICS),
        "keywords": _most_named([w["keywords"] for w in found], MAX_KEYWORDS),
        "is_ai_related": any(w["is_ai_related"] for w in found),
    } | {name: sum(values) / len(values) if values else None for name, values in scores.items()}
