"""Synthetic documents for testing the corpus operators."""

import random
from itertools import product

from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from blockwatt.session import create_small_dataframe

_SYLLABLES = "ba ke li mo nu ra se ti vo zu fé gä".split()
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_ZIPF_WEIGHTS = [1 / (rank + 3) for rank in range(len(VOCABULARY))]

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "_row key before place count counts features margin position arc lot a.b".split()
)


def generate_words(seed, length: int) -> list[str]:
    """Sample words from a Zipf-like distribution, deterministically for a given seed."""
    return random.Random(seed).choices(VOCABULARY, _ZIPF_WEIGHTS, k=length)


def text(seed, length: int) -> str:
    return " ".join(generate_words(seed, length))


def apply_random_edits(words: list[str], num_edits: int, seed) -> str:
    """Apply random word substitutions, insertions and deletions, and return the resulting text."""
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[i : i + num_removed] = rng.choices(VOCABULARY, k=num_added)
    return " ".join(words)


def table(spark, schema: str, records):
    return create_small_dataframe(
        spark, StructType.fromDDL(schema), list(records)
    ).coalesce(3)


def documents(spark, records):
    """Create a DataFrame from (id, text) pairs, with extra columns to test for name collisions."""
    return with_colliding_columns(table(spark, "doc_id long, text string", records))


def with_colliding_columns(df):
    return df.select("*", *(lit("mine").alias(name) for name in COLLIDING_COLUMNS))


def colliding_columns_preserved(df) -> bool:
    values = (
        df.select(*(f"`{name}`" for name in COLLIDING_COLUMNS)).distinct().collect()
    )
    return [tuple(row) for row in values] == [("mine",) * len(COLLIDING_COLUMNS)]


def as_multiset(rows) -> list[str]:
    """Normalize rows for order-independent comparison."""
    return sorted(map(repr, rows))


def records(df) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def edge_case_documents() -> list[tuple]:
    """Return edge cases: nulls, blanks, duplicate rows and IDs, unusual whitespace, long words and text."""
    shared = text("shared", 40)
    return [
        (-5, None),
        (-4, ""),
        (-3, " \t\r\n\v\f "),
        (-2, "one"),
        (-1, "ONE"),
        (900, shared),
        (900, shared),
        (901, shared.replace(" ", " \t\n")),
        (902, shared.replace(" ", "\xa0")),
        (903, text("same id", 30)),
        (903, f"{text('other', 9)} {shared}"),
        (None, shared),
        (None, text("no id", 30)),
        (904, text("no id", 30)),
        (905, "x" * 300 + " \x00 " + "日本語😀" * 30),
        (906, "x" * 301 + " \x00 " + "日本語😀" * 30),
        (907, "ha " * 200),
        (908, "ha " * 90 + "\x00" * 70),
        (909, f"{text('long', 30_000)} {shared}"),
        (2**62, f"{text('self', 20)} " * 2),
    ]
