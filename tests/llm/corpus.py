"""Small corpora that are made up for the tests, and plain readings of what operators compute."""

import random
import re

from tests.support import table

SCHEMA = "doc_id LONG, text STRING"

# Edge cases that tokenizers and word splitters often mishandle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "two words",
    "  leading and trailing  \n\n",
    "no\u00a0break\u2003em\u3000wide\x1c\x1f \x85 next \u00a0 \u00a0  end",
    "ÉCOLE École école İ ß 日本語 😀😀 \x00 nul",
    "it's 'll 12ab <|endoftext|> a\r\nb\r\nb\r\n\r\n \n \n",
    "same " * 300,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, vocabulary=5_000):
    """Generate `num_words` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def documents(spark, texts):
    """Create a DataFrame of documents from `texts`, with IDs starting at 0."""
    return table(spark, SCHEMA, list(enumerate(texts)))


def with_conflicting_columns(df, *names):
    """Add the named columns to test for name collisions, plus one whose name needs escaping."""
    extra_columns = [f"'extra' AS `{name}`" for name in names]
    return df.selectExpr("*", *extra_columns, "map('k', array(1)) AS `a.b ``c`")
