"""Token counts of texts by a SentencePiece model.

No piece of such a model joins a word to the blank after it, so a text's count
is the sum over its blank-led words.  Every task looks words up in a broadcast
table of frequent ones; a word that is not there is encoded once per task and
remembered.  No word is ever shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.words import REMEMBERED_WORDS

BLANK_LED = re.compile(" +[^ ]*")


def split_words(text: str) -> list[str]:
    """Blank-led words of a non-empty text, each without its first blank, as
    the model adds one in front of whatever it encodes."""
    text = text.replace("▁", " ")  # the model's own sign for a blank
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [word[1:] for word in BLANK_LED.findall(" " + text)]
    return text.split(" ")


class Lengths(dict):
    """Tokens per word: the frequent words, and those met since."""

    def __init__(self, frequent: dict[str, int], model_path: str):
        super().__init__(frequent)
        self.frequent = frequent
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)

    def __missing__(self, word: str) -> int:
        if len(self) > len(self.frequent) + REMEMBERED_WORDS:
            self.clear()
            self.update(self.frequent)
        # The model adds no blank to an empty text: a blank that ends a text.
        self[word] = length = len(self.model.encode(word)) if word else 1
        return length


def frequent_lengths(texts: Iterable[str], model_path: str, words: int) -> dict[str, int]:
    """Token counts of the ``words`` most frequent words in some texts."""
    counts: Counter[str] = Counter()
    for text in texts:
        if text:
            counts.update(split_words(text))
    lengths = Lengths({}, model_path)
    return {word: lengths[word] for word, _ in counts.most_common(words)}


def token_count(text: Column, frequent: dict[str, int], model_path: str) -> Column:
    """Tokens of a text column, without begin, end or other added tokens.  NULL
    and empty texts have none.  ``model_path`` is read on every executor;
    ``frequent`` only saves time, the counts are the same without it."""
    shared = SparkSession.active().sparkContext.broadcast(frequent)

    @F.arrow_udf("long")
    def count(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths = Lengths(shared.value, model_path)
        for part in parts:
            yield pa.array([sum(map(lengths.__getitem__, split_words(t))) if t else 0 for t in part.to_pylist()], pa.int64())

    return count(text)


def count_tokens(documents: DataFrame, model_path: str, sample_rows: int = 2_000, frequent_words: int = 50_000) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row.

    The table of frequent words is taken from ``sample_rows`` texts and has at
    most ``frequent_words`` entries, whatever the size of the corpus.
    """
    # take() reads the first files only until it has enough rows.
    chosen = documents.where(F.length("text") <= 50_000).select("text").take(sample_rows)
    frequent = frequent_lengths([row["text"] for row in chosen], model_path, frequent_words)
    return documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), frequent, model_path).alias("n_tokens"),
    )
