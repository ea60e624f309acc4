"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re
from collections.abc import Iterable
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from twinprint.sources.tables import create_report_df

# Column names that could collide with the operators' output or intermediate columns.
CLASHING_NAMES = (
    "row",
    "rank",
    "count",
    "id",
    "key",
    "label",
    "score",
    "words",
    "document",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "x",
    "Ärger İß 𝒳 a b \x00 \x01 <|endoftext|>",
    "y" * 70_000,
)


class TextGenerator:
    """Generates synthetic text whose word frequencies follow Zipf's law."""

    def __init__(self, seed: int, syllables: str = "ba ko mi tu re sa lo ne"):
        self.random = random.Random(seed)
        parts = syllables.split()
        self.words = [
            "".join(word) for n in (1, 2, 3, 4) for word in product(parts, repeat=n)
        ]
        self._weights = list(
            accumulate(1 / rank for rank in range(1, len(self.words) + 1))
        )

    def draw(self, num_words: int) -> list[str]:
        return self.random.choices(self.words, cum_weights=self._weights, k=num_words)

    def prose(self, num_words: int, *extra_words: str) -> str:
        words = self.draw(num_words)
        for word in extra_words:
            words.insert(self.random.randint(0, len(words)), word)
        sentences = (" ".join(words[i : i + 11]) for i in range(0, len(words), 11))
        return " ".join(f"{sentence.capitalize()}." for sentence in sentences)

    def edit(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for position in self.random.sample(range(len(words)), num_edits):
            words[position] = f"new{self.random.getrandbits(40)}"
        return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame of ``(doc_id, text, ...)`` plus ``CLASHING_NAMES``."""
    df = create_report_df(
        spark, rows, f"doc_id long, text string{extra_schema}"
    ).repartition(3)
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("mine")))


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_report_df(spark, rows, "doc_id long, label int")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[bytes]:
    """Split text into UTF-8 encoded words, lowercasing ASCII letters only."""
    return (text or "").encode().lower().split()


def uses_python_udf(df: DataFrame, capsys) -> bool:
    df.explain()
    return bool(re.search("Python|Pandas|Arrow", capsys.readouterr().out))
