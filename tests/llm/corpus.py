"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    *(
        "size",
        "words",
        "lines",
        "kept",
        "text_hash",
        "copies",
        "class_id",
        "row",
        "place",
        "part",
        "piece",
    ),
    *(
        "block",
        "score",
        "target",
        "content",
        "original",
        "position",
        "state",
        "answer",
        "_lookup",
        "_key",
    ),
    *(
        "term",
        "count",
        "value",
        "rank",
        "vector",
        "node",
        "weight",
        "cell",
        "cluster",
        "distance",
        "x",
    ),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


class TextGenerator(random.Random):
    """Generate random text from a vocabulary with a long-tailed word frequency distribution."""

    def __init__(
        self,
        seed: int,
        syllables: str = "ba ko mi tu ren sal ö vi da lun",
        vocabulary: int = 5000,
    ):
        super().__init__(seed)
        self.vocabulary = [
            "".join(self.choices(syllables.split(), k=self.randint(1, 4)))
            for _ in range(vocabulary)
        ]

    def words(self, count: int) -> list[str]:
        return [
            self.vocabulary[int(len(self.vocabulary) ** self.random()) - 1]
            for _ in range(count)
        ]

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, num_edits: int) -> str:
        """Return the text with ``num_edits`` randomly chosen words replaced by new ones."""
        words = text.split(" ")
        for index in self.sample(range(len(words)), num_edits):
            words[index] = f"x{self.getrandbits(40):x}"
        return " ".join(words)


def documents(spark, rows, num_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame.

    Each row is either a text, which gets its index as id, or a tuple of the leading `DOCUMENT_SCHEMA` columns.
    """
    tuples = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return make_df(
        spark, DOCUMENT_SCHEMA, [(*row, None, None)[:4] for row in tuples]
    ).repartition(num_partitions)


def embeddings(spark, rows, element_type: str = "FLOAT") -> DataFrame:
    return make_df(
        spark, f"vec_id BIGINT, embedding ARRAY<{element_type}>", rows
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
