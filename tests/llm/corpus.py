"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba ce di fo gu ha ji ko lu ma ne pi ro su ta vé wö ña".split()
_STOP_WORDS = "the of and to in".split()
# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "label",
    "fingerprint",
    "spans",
    "rank",
    "ids",
    "length",
    "doc",
    "root",
    "host",
    "_salt",
    "row",
    "_row_number_part",
    "_per_doc_id",
    "admitted",
    "with.dot",
)


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)

    def random_word() -> str:
        return (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )

    sentences = (
        " ".join(random_word() for _ in range(min(10, n_words - start)))
        for start in range(0, n_words, 10)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "One"),
    (5, "ÉCOLE İstanbul\u00a0naïve \x1c 漢字 \U0001f600\x00 it's  \n\n done  "),
    (6, generate_text(6)),
    (6, generate_text(6)),
    (7, generate_text(7)),
    (7, generate_text(70)),
    (None, generate_text(8)),
    (-9, generate_text(9, 30_000)),
    (2**62, "x" * 5_000),
]


def table(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    clashing: bool = True,
) -> DataFrame:
    """Create a documents DataFrame, by default with extra columns that test for name collisions."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string")
    return (
        docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))
        if clashing
        else docs
    )


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return rows as tuples in a null-safe sort order for comparison, preserving duplicates."""
    return sorted(map(tuple, rows), key=repr)
