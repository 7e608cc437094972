"""Small tables with odd rows, made up for the tests."""

import random

from pyspark.sql import SparkSession

#: Columns beside those of a corpus, named like columns the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, fp long, size string, `group` int"


def prose(seed: int, words: int) -> str:
    """Made-up words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ba", "ko", "ri", "tu", "Le", "én"]) for _ in range(draw.randint(1, 4))) for _ in range(words))


def odd_texts() -> list[str | None]:
    shared = prose(1, 3000)
    return [None, "", " ", "\n\t", "a", "A", "a b", "Ä b", "ä b", "Hello World, it's 1 test", "hello world, it's 1 test",
            shared, shared + "x", shared.upper(), prose(2, 80), prose(2, 80), prose(3, 60) + "\n" + prose(3, 60),
            "same line\nsame line\n\n\nother\nsame line", "x " * 70, "### $$$ " * 30, "日本語 テキスト 🎉  two  spaces ",
            "word<|endoftext|>word <|endoftext|> end", "a\r\n\r\nWARC/1.1\r\n\r\nb", prose(4, 30_000), *[prose(5, 120)] * 9]


def documents(spark: SparkSession, texts: list[str | None] | None = None):
    """Odd texts with unique ids, then rows that repeat an id, and rows without one."""
    texts = odd_texts() if texts is None else texts
    rows = [(at, text, "en", [None, "a", "b", "Z", "é"][at % 5], 1, "r", 7, "s", 3) for at, text in enumerate(texts)]
    rows += rows[9:12] + [(None, *row[1:]) for row in rows[13:16]] if texts else []
    return spark.createDataFrame(rows, SCHEMA)
