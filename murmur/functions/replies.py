"""Find and strictly parse the JSON inside a labelling model's reply.

Candidate: the content of the first triple-backtick block (after an optional
``json`` tag), trimmed; a bad block gets no second try. Without a block, the
text from the first ``[`` (the first ``{`` only when there is no ``[``) to,
independently, the last ``]`` (else the last ``}``); with no opener, the whole
reply. An unfenced object that holds arrays is therefore cut wrongly, which is
the intended behaviour.

The candidate is read in Arrow batches by Python's JSON parser, which keeps
numbers as they were written (``2.50``, ``1e2``). ``NaN`` and ``Infinity`` are
no JSON and fail, as does text after the first value.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructType

from murmur.functions import patterns as P
from murmur.functions.text import strip_whitespace

FENCE = "```"


def json_candidate(reply: Column | str) -> Column:
    """The text that should hold the JSON value, trimmed; null for null."""
    t = F.col(reply) if isinstance(reply, str) else reply
    opened = F.instr(t, FENCE)
    inside = F.when(opened > 0, t.substr(opened + len(FENCE), F.length(t)))
    inside = F.when(inside.startswith("json"), inside.substr(F.lit(5), F.length(t))).otherwise(inside)
    closed = F.instr(inside, FENCE)
    fenced = inside.substr(F.lit(1), closed - 1)
    has_fence = F.coalesce(closed > 0, F.lit(False))
    length = F.length(t)
    open_sq = F.instr(t, "[")
    open_br = F.instr(t, "{")
    start = F.when(open_sq > 0, open_sq).otherwise(open_br)  # 1-based, 0 = none
    rev = F.reverse(t)
    close_sq = F.instr(rev, "]")
    close_br = F.instr(rev, "}")
    # Exclusive end as a 0-based index, i.e. the 1-based position of the closer.
    end = (
        F.when(close_sq > 0, length - close_sq + 1)
        .when(close_br > 0, length - close_br + 1)
        .otherwise(F.lit(0))
    )
    cut = F.when(end > start - 1, t.substr(start, end - start + 1)).otherwise(F.lit(""))
    unfenced = F.when(start > 0, cut).otherwise(t)
    return F.when(t.isNull(), F.lit(None).cast("string")).otherwise(
        strip_whitespace(F.when(has_fence, fenced).otherwise(unfenced))
    )


class Number(str):
    """A JSON number as it was written."""


def _no_json(name: str):
    raise ValueError(name)


_decoder = json.JSONDecoder(parse_int=Number, parse_float=Number, parse_constant=_no_json)


def parse(candidate: str | None) -> tuple[str, object]:
    """The kind of JSON value (``list``, ``object``, ``other`` or ``failed``) and the value."""
    if candidate is None:
        return "failed", None
    try:
        value = _decoder.decode(candidate)
    except (ValueError, RecursionError):
        return "failed", None
    return {list: "list", dict: "object"}.get(type(value), "other"), value


def as_text(value: object) -> str:
    """A string as it is, anything else as JSON text."""
    if isinstance(value, str):
        return value.encode("utf-8", "replace").decode()  # half of a surrogate pair is no text
    if isinstance(value, list):
        return "[" + ",".join(map(_inner, value)) + "]"
    if isinstance(value, dict):
        return "{" + ",".join(f"{_inner(k)}:{_inner(v)}" for k, v in value.items()) + "}"
    return json.dumps(value)


def _inner(value: object) -> str:
    if isinstance(value, str) and not isinstance(value, Number):
        return json.dumps(as_text(value), ensure_ascii=False)
    return as_text(value)


def string_list(value: object) -> list[str]:
    return list(map(as_text, value)) if isinstance(value, list) else []


def flag(value: object) -> bool:
    """A JSON boolean, or the strings ``true``/``false``; anything else is false."""
    if isinstance(value, str) and not isinstance(value, Number):
        return value.strip().lower() == "true"
    return value is True


def labels(value: object) -> dict | None:
    """The label fields of a parsed object, with defaults for what it lacks."""
    if not isinstance(value, dict):
        return None
    lists = {name: string_list(value.get(name)) for name in ("keywords", "topics")}
    return lists | {name: flag(value.get(name)) for name in ("is_ai_related", "is_ai_generated_content")}


WORDS = ArrayType(StringType())
LABELS = (
    StructType()
    .add("keywords", WORDS)
    .add("topics", WORDS)
    .add("is_ai_related", BooleanType())
    .add("is_ai_generated_content", BooleanType())
)


@F.pandas_udf(StructType().add("kind", StringType()).add("n_elements", IntegerType()).add("labels", ArrayType(LABELS)))
def read_labels(candidates: pd.Series) -> pd.DataFrame:
    """The kind of each candidate, the length of a list, and the labels of each
    element (of the object itself, if it is one). Elements that aren't objects
    have null labels."""
    read = [parse(c) for c in candidates]
    elements = [v if kind == "list" else [v] if kind == "object" else [] for kind, v in read]
    return pd.DataFrame(
        {
            "kind": [kind for kind, _ in read],
            "n_elements": pd.array([len(v) if kind == "list" else None for kind, v in read], "Int32"),
            "labels": pd.Series([[labels(e) for e in found] for found in elements], dtype=object),
        }
    )
