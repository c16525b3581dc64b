"""Deterministic stubs for hosted models, so that every job can be run and tested offline.

They illustrate the chat and embedding interfaces. None of them is a real language model.
"""

import numpy as np

from dockcast.search.answers import ChatModel
from dockcast.search.embedders import TOKEN, ModelEmbedder
from dockcast.search.prompts import HIT_SEPARATOR

_TRIGRAM_BITS = 8


def _parse_context_and_question(messages: list[dict[str, str]]) -> tuple[str, str]:
    context, _, rest = (
        messages[-1]["content"].partition("CONTEXT:\n")[2].rpartition("\n\nQUESTION: ")
    )
    return context, rest.rpartition("\n\n")[0]


def first_context_line(
    messages: list[dict[str, str]], *, temperature: float, max_tokens: int
) -> str:
    """Return the heading of the top hit, or an empty string if there are no hits."""
    return _parse_context_and_question(messages)[0].partition("\n")[0]


def best_passage(
    messages: list[dict[str, str]], *, temperature: float, max_tokens: int
) -> str:
    """Return the context line with the highest token overlap with the question, prefixed with its hit's heading."""
    context, question = _parse_context_and_question(messages)
    question_tokens = set(TOKEN.findall(question.lower()))
    hits = (hit.split("\n") for hit in context.split(HIT_SEPARATOR))
    passages = [
        (line, heading) for heading, *lines in hits for line in lines if line.strip()
    ]
    if not passages:
        return "The documents do not answer this question."
    line, heading = max(
        passages,
        key=lambda passage: len(
            question_tokens.intersection(TOKEN.findall(passage[0].lower()))
        ),
    )
    return " ".join(f"{heading}: {line}".split()[:max_tokens])


def byte_trigrams(texts: list[str]) -> np.ndarray:
    """Embed texts as square-root-scaled counts of hashed byte trigrams, which are robust to misspellings."""
    vectors = np.zeros((len(texts), 2**_TRIGRAM_BITS))
    for vector, text in zip(vectors, texts):
        text_bytes = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(
            np.uint32
        )
        trigrams = text_bytes[:-2] << 16 | text_bytes[1:-1] << 8 | text_bytes[2:]
        # Knuth's multiplicative hash.
        buckets = trigrams * np.uint32(2654435761) >> (32 - _TRIGRAM_BITS)
        vector += np.sqrt(np.bincount(buckets, minlength=len(vector)))
    return vectors


FIRST_LINE_MODEL = ChatModel("stand-in-first-line", lambda: first_context_line)
PASSAGE_MODEL = ChatModel("stand-in-best-passage", lambda: best_passage)
TRIGRAM_EMBEDDER = ModelEmbedder(
    "stand-in-trigrams", 2**_TRIGRAM_BITS, lambda: byte_trigrams
)
