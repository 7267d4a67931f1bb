"""Synthetic documents and edge-case texts that every operator must handle."""

import random
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words ",
    "\n\nIt's 3.14,  they'll   say!\r\n\r\n\tTabs\x0band\x00nulls \x1c x",
    "Café \u0301 ΟΔΟΣ Α İstanbul STRAßE",
    "wide  spaces  and\u3000 \u0085 more  x ▁ ▁y \ufeff z",
    "你好世界 \U0001f600\U0001f1e9\U0001f1ea \U0001f600",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|>\n<s> c </s>",
    "x" * 20_000,
]


def prose(seed: int, words: int) -> str:
    """Generate seeded random sentences of synthetic words, with varying line lengths."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sha ve dor an is el por".split()
    parts = []
    while words > 0:
        length = min(rng.randint(3, 14), words)
        sentence = (
            (
                rng.choice(["of", "the", "and", "a"])
                if rng.random() < 0.3
                else "".join(rng.choices(syllables, k=rng.randint(1, 4)))
            )
            for _ in range(length)
        )
        parts += [" ".join(sentence).capitalize(), rng.choice([". ", ". ", ".\n"])]
        words -= length
    return "".join(parts).strip()


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()
