"""Packing token sequences into windows of fixed length.

Documents longer than a window are cut into full windows and a rest.  Which
rests share a window is decided on the number of rests of each length alone, so
the plan has the same size for any corpus.  Each step of the plan starts from
the longest length left and finds, by dynamic programming over the sums that the
other lengths can reach (one bit per sum), the fill with the least slack.  That
fill is repeated for as many windows as the lengths left allow.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, pre_tokenizers

from ledgerlens.llm.corpus import stored
from ledgerlens.llm.words import REMEMBERED_WORDS, blocks

# Words of letters, with or without punctuation around them.  Letters never share a
# token with punctuation, except with an apostrophe or before a combining mark.
LATIN = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
SIGNS = r"!-&(-/:;=-@\[-`{-~"
PLAIN = f"^(?P<before>[{SIGNS}]*)(?P<letters>[{LATIN}]+)(?P<after>[{SIGNS}]*)$"
SEPARATORS = re.compile("[\x1c-\x1f]")
# Characters of text whose words are looked up together.
BLOCK_CHARS = 1 << 21
# Rests of one length that a single task numbers.
LOT = 50_000


class WordIds:
    """Token ids of texts, as little-endian 32-bit bytes.

    The vocabulary drops white space, so a text is encoded word by word, and
    every word once.  Letters are encoded apart from the punctuation around
    them and many words at a time: each ends where a token ends a word.  Words
    and ids stay in Arrow arrays, a tenth of their size as Python objects.
    """

    JOINED = 500
    REMEMBERED = 2 * REMEMBERED_WORDS

    def __init__(self, tokenizer_path: str):
        self.model = Tokenizer.from_file(tokenizer_path)
        self.letters = Tokenizer(self.model.model)  # without the steps that lower-case letters do not need
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ])
        vocabulary = self.model.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def encode(self, model: Tokenizer, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in model.encode_batch_fast(texts, add_special_tokens=False)]

    def of_letters(self, words: pa.Array) -> pa.Array:
        """Ids of words that are made of letters."""
        ends = np.append(np.arange(0, len(words), self.JOINED), len(words))
        lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words), pa.scalar(" ", words.type)).to_pylist()
        ids = np.concatenate([np.zeros(0, "<u4"), *self.encode(self.letters, [line.lower() for line in lines])])
        ends = np.append(0, np.flatnonzero(self.ends_word[ids]) + 1)
        if len(ends) != len(words) + 1:
            raise ValueError("the tokenizer does not end every word with a token of its own")
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(4 * ends), pa.py_buffer(ids)])

    def of_others(self, words: pa.Array) -> pa.Array:
        """Ids of any words."""
        return pa.array([ids.tobytes() for ids in self.encode(self.model, words.to_pylist())], pa.large_binary())

    def learn(self, words: pa.Array) -> None:
        """Encode new words."""
        found = pc.extract_regex(words, PLAIN)
        plain = found.drop_null()
        others = words.filter(found.is_null())
        before, letters, after = (pc.struct_field(plain, i).dictionary_encode() for i in range(3))
        ids = pc.binary_join_element_wise(
            self.of_others(before.dictionary).take(before.indices), self.of_letters(letters.dictionary).take(letters.indices),
            self.of_others(after.dictionary).take(after.indices), pa.scalar(b"", pa.large_binary()),
        )
        self.words = pa.concat_arrays([self.words, words.filter(found.is_valid()), others])
        self.ids = pa.concat_arrays([self.ids, ids, self.of_others(others)])

    def of_texts(self, texts: list[str]) -> Iterator[bytes]:
        # Some control characters are white space to Python and Arrow only.
        whole = [bool(SEPARATORS.search(text)) for text in texts]
        split = pc.utf8_split_whitespace(pa.array(["" if odd else text for text, odd in zip(texts, whole)], pa.large_string()))
        coded = split.flatten().dictionary_encode()
        places = pc.index_in(coded.dictionary, self.words)
        if len(self.words) > self.REMEMBERED:  # words of this block are likely to come again
            kept = places.drop_null()
            self.words, self.ids = self.words.take(kept), self.ids.take(kept)
            places = pc.index_in(coded.dictionary, self.words)
        if places.null_count:
            self.learn(coded.dictionary.filter(places.is_null()))
            places = pc.index_in(coded.dictionary, self.words)
        ids = self.ids.take(places.take(coded.indices))
        _, ends, joined = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()].tolist()
        for text, odd, start, end in zip(texts, whole, ends[:-1], ends[1:]):
            yield self.encode(self.model, [text])[0].tobytes() if odd else joined[start:end].to_pybytes()


_word_ids: dict[str, WordIds] = {}  # one per worker process and tokenizer, kept between tasks


def token_pieces(documents: DataFrame, tokenizer_path: str, end_id: int, window: int) -> DataFrame:
    """Pieces of at most ``window`` tokens: ``doc_id``, ``start`` (tokens of the
    document before it), ``length``, ``ids`` (little-endian unsigned 32-bit) and
    ``doc_tokens``.  Every document ends with ``end_id``, so a NULL or empty text
    is one piece of one token."""
    end = np.array([end_id], dtype="<u4").tobytes()
    kind = documents.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("doc_id", kind), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
    ])

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs a task per core already; threads of their own cost every worker time and memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if tokenizer_path not in _word_ids:
            _word_ids[tokenizer_path] = WordIds(tokenizer_path)
        word_ids = _word_ids[tokenizer_path]
        for part in parts:
            first = 0
            for block in blocks((text.as_py() for text in part.column(1)), BLOCK_CHARS):  # not the whole batch at once
                rows, starts, ids, totals = [], [], [], []
                for i, whole in enumerate(word_ids.of_texts(block)):
                    whole += end
                    for start in range(0, len(whole) // 4, window):
                        rows.append(first + i)
                        starts.append(start)
                        ids.append(whole[4 * start : 4 * (start + window)])
                        totals.append(len(whole) // 4)
                first += len(block)
                yield pa.record_batch(
                    [part.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(totals, pa.int64())],
                    names=schema.names,
                )
        word_ids.forget()  # Spark keeps more idle workers than tasks run at once

    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def least_slack(counts: np.ndarray, lengths: list[int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best, taking at most
    ``counts`` of each.  ``lengths`` are tried longest first."""
    reached, steps, mask = 1, [], (1 << room + 1) - 1
    for length in lengths:
        if length > room:
            continue
        left, take = min(int(counts[length]), room // length), 1
        while left > 0:
            take = min(take, left)
            steps.append((reached, length, take))
            reached |= reached << length * take & mask
            left, take = left - take, take * 2
        if reached >> room & 1:
            break
    total, fill = reached.bit_length() - 1, {}
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            fill[length] = fill.get(length, 0) + take
    return fill


@dataclass(frozen=True)
class Plan:
    """Runs of equally long pieces, in order of length and number.  Piece ``i``
    of a run goes to window ``window + i // each``, at ``offset + i % each *
    length``."""

    length: np.ndarray
    first: np.ndarray
    each: np.ndarray
    window: np.ndarray
    offset: np.ndarray


def plan_windows(counts: np.ndarray) -> Plan:
    """Plan for ``counts[length]`` pieces of each length up to the window's,
    which is the last index of ``counts``."""
    counts, used, runs, window = counts.copy(), np.zeros_like(counts), [], 0
    while len(left := np.flatnonzero(counts)):
        lengths = left[::-1].tolist()
        longest = lengths[0]
        counts[longest] -= 1
        fill = least_slack(counts, lengths, len(counts) - 1 - longest)
        counts[longest] += 1
        fill[longest] = fill.get(longest, 0) + 1
        repeats = min(int(counts[length]) // each for length, each in fill.items())
        offset = 0
        for length, each in fill.items():
            runs.append((length, int(used[length]), each, window, offset))
            used[length] += each * repeats
            counts[length] -= each * repeats
            offset += length * each
        window += repeats
    return Plan(*np.array(sorted(runs), dtype=np.int64).reshape(-1, 5).T)


def place(plan: Plan, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Window and offset of pieces given by length and number (from 0)."""
    run = np.searchsorted(plan.length << 44 | plan.first, length << 44 | number, side="right") - 1
    i = number - plan.first[run]
    return plan.window[run] + i // plan.each[run], plan.offset[run] + i % plan.each[run] * length


def pack(pieces: DataFrame, window: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences hold at most
    ``window`` tokens and their pieces lie end to end.

    ``pieces`` has ``doc_id``, ``start`` and ``length`` (1 to ``window``), and
    any other columns but ``sequence_id``, ``offset``, ``lot`` and ``number``.
    Only the count of every length reaches the driver.
    """
    pieces = stored(pieces, "packing")
    found = pieces.groupBy("length").count().collect()  # one row per length, ``window`` at most
    counts = np.zeros(window + 1, np.int64)
    for row in found:
        counts[row["length"]] = row["count"]
    plan = pieces.sparkSession.sparkContext.broadcast(plan_windows(counts))
    # A length that very many pieces share is numbered by several tasks.
    lots = int(counts.max()) // LOT + 1
    dealt = pieces.withColumn("lot", F.pmod(F.xxhash64("doc_id", "start"), F.lit(lots)))
    before = (
        dealt.groupBy("length", "lot").count()
        .withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("lot")) - F.col("count"))
        .drop("count")
    )
    numbered = dealt.withColumn(
        "number", F.row_number().over(Window.partitionBy("length", "lot").orderBy("doc_id", "start")) - 1
    ).join(before, ["length", "lot"])

    @F.arrow_udf("sequence_id long, offset long")
    def placed(length: pa.Array, number: pa.Array) -> pa.Array:
        found = place(plan.value, length.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in found], ["sequence_id", "offset"])

    return (
        numbered.withColumn("placed", placed("length", (F.col("number") + F.col("before")).cast("long")))
        .select(*pieces.columns, "placed.sequence_id", "placed.offset")
    )
