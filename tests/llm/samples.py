"""Made-up documents for the tests of the corpus operators, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

ODD_TEXTS = [
    None, "", " ", "\n\n", "  two  spaces \n here ", "a b\nc", "don't stop, it's 'x", "x y　z", "é É Σας ΣΑΣ",
    "İstanbul", "tab\tand\x0bfeed", "日本 語 12 34x", "<|endoftext|> as text", " lead", "trail ", "é é", "\x00 a\x1c b",
    "😀 smile 😀😀", "word", "word word word", "### $$$ %%%", "a" * 3000, "..., ,,, . , word.,", "line\nline\nline\n line",
]


def prose(seed: int, words: int) -> str:
    """Invented words, so that texts with different seeds share few shingles."""
    own = random.Random(seed)
    made = ["".join(own.choice(["th", "on", "er", "an", "re", "st", "ing", "ha"]) for _ in range(own.randint(1, 4))) for _ in range(words)]
    return " ".join(word + own.choice(["", "", "", ",", ".", ".\n"]) for word in made).replace("\n ", "\n").strip()


def documents(spark: SparkSession, texts: list[str | None], **more: str) -> DataFrame:
    """Documents numbered from 0, with the usual columns and ``more`` constant ones."""
    rows = [(i, text, None, "made up", None, *more.values()) for i, text in enumerate(texts)]
    extra = "".join(f", `{name}` string" for name in more)
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long{extra}")
