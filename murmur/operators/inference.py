"""Model calls as a Spark stage.

``generate`` sends one chat prompt per row to a text-generation backend and
returns one reply per row. Rows arrive in Arrow batches, of which only the
prompts are turned into Python objects. The backend is built once per Python
worker, on the first non-empty batch, and reused by later tasks in that worker,
so a model is never loaded for an empty partition or an empty job.

A backend is any object with ``generate(prompts, max_tokens) -> replies``,
where a prompt is a list of ``{"role", "content"}`` messages. It is described
by a ``BackendSpec``: a picklable factory plus a cache key. Serving engines
plug in the same way; the lexicon backends here answer deterministically in
the reply formats the parsers expect, which makes the data flow testable
without a model.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

# Prompts and replies that a worker holds at once.
PROMPTS_AT_ONCE = 1000
_WORKER_BACKENDS: dict[str, object] = {}


@dataclass(frozen=True)
class BackendSpec:
    factory: Callable[[], object]
    key: str
    options: dict = field(default_factory=dict, compare=False, hash=False)


def worker_backend(spec: BackendSpec):
    """The backend of this Python worker, built on first use."""
    backend = _WORKER_BACKENDS.get(spec.key)
    if backend is None:
        backend = spec.factory()
        _WORKER_BACKENDS[spec.key] = backend
    return backend


def generate(
    df: DataFrame,
    spec: BackendSpec,
    system_prompt: str,
    user_col: str,
    id_cols: Sequence[str],
    max_tokens: int,
    answer_prefix: str | None = None,
    reply_col: str = "reply",
    partitions: int | None = None,
) -> DataFrame:
    """One greedy completion per row: (id columns, reply).

    The id columns may be of any type and number. What belongs to a prompt can
    thus pass through the model stage, instead of being joined with the reply.

    Model calls cost far more than moving a prompt, so the prompts are first
    spread round-robin over ``partitions`` tasks (default: the larger of the
    shuffle partition count and the cluster's cores). The model stage then
    keeps its parallelism even when its input comes from a small aggregate
    that adaptive execution would otherwise coalesce into a few tasks.
    """
    ids = list(id_cols)
    spark = df.sparkSession
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    schema = StructType([*[df.schema[c] for c in ids], StructField(reply_col, StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        backend = None
        for batch in (b.slice(at, PROMPTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, PROMPTS_AT_ONCE)):
            if backend is None:
                backend = worker_backend(spec)
            prompts = []
            for user in batch.column(len(ids)).to_pylist():
                messages = [
                    {"role": "system", "content": system_prompt},
                    {"role": "user", "content": user},
                ]
                if answer_prefix is not None:
                    messages.append({"role": "assistant", "content": answer_prefix})
                prompts.append(messages)
            replies = backend.generate(prompts, max_tokens)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(ids)], pa.array(replies, pa.string())], names=schema.names)

    return df.select(*ids, user_col).repartition(n).mapInArrow(run, schema)


# Words that mark a comment as being about AI, in English, Portuguese and Spanish.
AI_TERMS = frozenset(
    "ai ia artificial chatbot chatbots gpt chatgpt llm model models robot robots robo robos deepfake "
    "deepfakes algorithm algorithms machine machines automation automacao inteligencia intelligence "
    "neural openai gemini claude copilot sora midjourney".split()
)
# Words that suggest AI-generated content.
GENERATED_TERMS = frozenset("generated gerado gerada fake fakes deepfake deepfakes voice voz synthetic".split())

# Frequent words of the comments, by the topic that they point to.
COMMENT_TOPIC_TERMS = {
    "scientific progress": "informação information data engines",
    "productivity and workplace efficiency": "assistant assistants boxes tempo drivers",
    "labor displacement": "jobs empregos emprego trabajo drivers nurses lawyers",
    "education and learning": "teachers professor alunos students classes escola",
    "creativity": "songs stories dreams pictures images writers música",
    "regulation and governance": "rules governo leis lei laws rights",
    "AI ethics": "privacy bias safety segurança",
    "existential risk / AGI concerns": "humans humanos scary medo miedo mundo",
    "misinformation and deepfakes": "falso mentira verdade deepfakes",
    "geopolitical competition": "countries china",
    "everyday AI applications": "celular aplicativo chatbot prompts apps",
}
GROUP_TOPIC_TERMS = {
    "war": "knives guerra",
    "robots": "robots robot robô robôs",
    "art/video/audio": "song songs música voz images",
    "programming": "coders programação",
    "devices/softwares": "celular aplicativo iphone glasses computador",
    "jobs": "jobs empregos nurses drivers",
    "AI celebrities or companies": "empresas company",
    "AI models": "modelo models prompts chatbot",
    "games": "players games",
    "fears": "scary medo miedo",
    "regulamentation or laws": "rules leis laws rights",
    "politics": "governo parties countries",
    "environment": "trees leaves wolves",
    "hardware": "chips servers machines",
    "science": "data doctors",
    "investment in AI": "investment crypto signals",
    "business/money": "dinheiro deals promo",
    "religion/spirituality": "churches",
    "tutorial/general use": "tips explicação aula",
}

_MEMBER_LINE = re.compile(r'(?:^|\n)(\d+)\. "')
_WORD = re.compile(r"[^\W_]+(?:['’-][^\W_]+)*")


def split_members(user_message: str) -> list[str]:
    """The comment texts of a ``Comments:`` message, in order."""
    body = user_message.split("Comments:", 1)[-1]
    starts = list(_MEMBER_LINE.finditer(body))
    texts = []
    for i, m in enumerate(starts):
        end = starts[i + 1].start() if i + 1 < len(starts) else len(body)
        chunk = body[m.end() : end]
        texts.append(chunk[:-1] if chunk.endswith('"') else chunk)
    return texts


def lexicon_labels(text: str, topic_terms: dict[str, str], max_keywords: int | None, max_topics: int) -> dict:
    words = [w.lower() for w in _WORD.findall(text)]
    seen = set()
    keywords = []
    for w in words:
        if len(w) >= 4 and w not in seen:
            seen.add(w)
            keywords.append(w)
    keywords = ([w for w in keywords if w in AI_TERMS] + [w for w in keywords if w not in AI_TERMS])[:max_keywords]
    present = set(words)
    topics = [t for t, terms in topic_terms.items() if present & set(terms.split())][:max_topics]
    return {
        "keywords": keywords,
        "is_ai_related": bool(present & AI_TERMS),
        "is_ai_generated_content": bool(present & GENERATED_TERMS),
        "topics": topics,
    }


class LexiconLabeller:
    """Labels each comment of a pack from word lists; replies with a JSON list."""

    def generate(self, prompts: list[list[dict]], max_tokens: int) -> list[str]:
        out = []
        for messages in prompts:
            user = next(m["content"] for m in messages if m["role"] == "user")
            labels = [lexicon_labels(t, COMMENT_TOPIC_TERMS, None, 3) for t in split_members(user)]
            out.append(json.dumps(labels, ensure_ascii=False, indent=2))
        return out


class GroupLexiconLabeller:
    """Labels a whole group of comments; replies with reasoning and a fenced object."""

    def generate(self, prompts: list[list[dict]], max_tokens: int) -> list[str]:
        out = []
        for messages in prompts:
            user = next(m["content"] for m in messages if m["role"] == "user")
            texts = split_members(user)
            labels = lexicon_labels(" ".join(texts), GROUP_TOPIC_TERMS, 10, 3)
            reasoning = f"Reasoning: {len(texts)} comments read; AI terms {'found' if labels['is_ai_related'] else 'not found'}."
            out.append(reasoning + "\n```json\n" + json.dumps(labels, ensure_ascii=False) + "\n```")
        return out


# Words of advertising and scams in comments, and frequent words that tell languages apart.
SPAM_TERMS = frozenset("promo deals cheap gift ganhe clique crypto signals followers whatsapp investment sigo loja limited offer".split())
LANGUAGE_TERMS = {
    "English": frozenset("the this that and you very people what is".split()),
    "Portuguese": frozenset("não você vocês muito uma essa esse isso que".split()),
    "Spanish": frozenset("muy pero gracias todas más una esto".split()),
}


class ScreeningLexicon:
    """Judges a comment from word lists, in the reply format of the screening model."""

    def generate(self, prompts: list[list[dict]], max_tokens: int) -> list[str]:
        out = []
        for messages in prompts:
            words = set(_WORD.findall(next(m["content"] for m in messages if m["role"] == "user").lower()))
            language = max(LANGUAGE_TERMS, key=lambda name: len(words & LANGUAGE_TERMS[name]))
            found = sorted(words & SPAM_TERMS)
            out.append(f" {', '.join(found) or 'none'}\n- SPAM: {'Yes' if found else 'No'}\n- LANGUAGE: {language}")
        return out


def lexicon_labeller() -> LexiconLabeller:
    return LexiconLabeller()


def group_lexicon_labeller() -> GroupLexiconLabeller:
    return GroupLexiconLabeller()


SCREENING_BACKEND = BackendSpec(ScreeningLexicon, "screening-lexicon")
LEXICON_BACKEND = BackendSpec(lexicon_labeller, "lexicon-labeller")
GROUP_LEXICON_BACKEND = BackendSpec(group_lexicon_labeller, "group-lexicon-labeller")
