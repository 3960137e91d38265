"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# Column names that operators use internally, added to the input to test for name collisions.
CLASHING_COLUMNS = (
    "text_hash",
    "line",
    "key",
    "words",
    "score",
    "spans",
    "n_tokens",
    "count",
    "anchor",
    "size",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ÉCOLE école Straße ΟΔΟΣ İstanbul e\u0301 \u212a",
    "no\xa0break\u2003wide\x1cseparator\x85next\x00nul",
    "漢字とかな 😀👩\u200d👩\u200d👧 \ufeff ½²",
    "it's DON'T  two  spaces !'s <|endoftext|>a<|startoftext|> <|ENDOFTEXT|>  <|endoftext|>\n",
    "a" * 3000,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` random words. Texts from different seeds have no phrases in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuvé", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        pos, (n_removed, n_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[pos : pos + n_removed] = [f"x{rng.getrandbits(40):x}"] * n_added
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return text.encode().lower().decode()


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a (``doc_id``, ``text``) DataFrame coalesced to three partitions, with :data:`CLASHING_COLUMNS` added."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CLASHING_COLUMNS))
