"""Films with similar texts, by the cosine of their weighted words.

The search is exact without comparing all films.  A few likely neighbours of a film
show how similar its ``k`` best ones are at least.  Its lighter words together
cannot reach that any more, so only films sharing one of its heavier words are
compared.  Common words are light: their long lists are hardly ever read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.search import film_text, tokens

DIGITS = 6  # of a similarity
# Likely neighbours come from so many of a film's heaviest words, and stand so
# close to it in the word's list; longer lists are read in lots of about LOT films.
SEED_WORDS, SEED_REACH, LOT = 6, 3, 1_000


def word_vectors(film: DataFrame) -> DataFrame:
    """``film_id`` and ``words``: weight, word and number of films with it, heaviest
    first.  A weight is the word's count times the logarithm of all films over those
    with the word; the squares of a film's weights sum to 1.  Words of every film
    weigh nothing, and films without any weight are left out."""
    words = (
        film_text(film).select("film_id", F.explode(F.concat(tokens(F.col("title")), tokens(F.col("description")))).alias("word"))
        .groupBy("film_id", "word").agg(F.count(F.lit(1)).alias("uses"))
    )
    films = film.select(F.count(F.lit(1))).scalar()
    weights = (
        words.join(words.groupBy("word").agg(F.count(F.lit(1)).alias("films")), "word")
        .withColumn("weight", F.col("uses") * F.log(films / F.col("films")))
        .where("weight > 0")
    )
    norm = F.sqrt(F.aggregate("words", F.lit(0.0), lambda total, w: total + w["weight"] * w["weight"]))
    return (
        weights.groupBy("film_id").agg(F.sort_array(F.collect_list(F.struct("weight", "word", "films")), asc=False).alias("words"))
        .withColumn("norm", norm)
        .select("film_id", F.transform("words", lambda w: w.withField("weight", w["weight"] / F.col("norm"))).alias("words"))
    )


def _postings(vectors: DataFrame) -> DataFrame:
    return vectors.select("film_id", F.posexplode("words").alias("place", "w")).select("film_id", "place", "w.*")


def likely_pairs(vectors: DataFrame) -> DataFrame:
    """Pairs of films that weigh one of their heaviest words about the same."""
    lot = F.pmod(F.xxhash64("film_id"), F.ceil(F.col("films") / LOT))
    near = Window.partitionBy("word", "lot").orderBy("weight", "film_id").rowsBetween(-SEED_REACH, SEED_REACH)
    return (
        _postings(vectors).where((F.col("films") > 1) & (F.col("place") < SEED_WORDS)).withColumn("lot", lot)
        .select("film_id", F.collect_list("film_id").over(near).alias("others"))
        .select("film_id", F.explode("others").alias("other"))
        .transform(_unordered)
    )


def _unordered(pairs: DataFrame) -> DataFrame:
    """Each pair once, as ``a`` < ``b``."""
    return pairs.where("film_id <> other").select(F.least("film_id", "other").alias("a"), F.greatest("film_id", "other").alias("b")).distinct()


def most_similar(pairs: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` best partners of each film among ``pairs``: ``film_id``, ``place``,
    ``similar_film_id`` and ``similarity``; ties go to the smaller id."""
    weights = F.map_from_arrays(F.col("b_words.word"), F.col("b_words.weight"))
    cosine: Column = F.aggregate(
        "a_words", F.lit(0.0), lambda total, w: total + w["weight"] * F.coalesce(F.element_at("b_weights", w["word"]), F.lit(0.0))
    )
    both = F.array(*[F.struct(F.col(x).alias("film_id"), F.col(y).alias("similar_film_id")) for x, y in ("ab", "ba")])
    best = Window.partitionBy("film_id").orderBy(F.desc("similarity"), "similar_film_id")
    return (
        pairs.join(vectors.toDF("a", "a_words"), "a").join(vectors.toDF("b", "b_words").select("b", weights.alias("b_weights")), "b")
        .select("a", "b", F.round(cosine, DIGITS).alias("similarity")).where("similarity > 0")
        .select(F.explode(both).alias("ids"), "similarity").select("ids.*", "similarity")
        .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
        .select("film_id", "place", "similar_film_id", "similarity")
    )


def possible_pairs(vectors: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """All pairs that can be among a film's ``k`` best, given the best ``found`` so far."""
    least = found.where(F.col("place") == k).select("film_id", F.col("similarity").alias("least"))
    # What words from this place on can add to a similarity: the length of that part of the vector.
    rest = F.sqrt(F.aggregate(F.slice("words", F.col("place") + 1, F.size("words")), F.lit(0.0), lambda total, w: total + w["weight"] * w["weight"]))
    heavy = (
        vectors.join(least, "film_id", "left")
        .select("film_id", "words", "least", F.explode(F.sequence(F.lit(0), F.size("words") - 1)).alias("place"))
        .where(F.col("least").isNull() | (rest >= F.col("least") - 10.0**-DIGITS))
        .select("film_id", F.col("words")[F.col("place")]["word"].alias("word"))
    )
    return heavy.join(_postings(vectors).select("word", F.col("film_id").alias("other")), "word").transform(_unordered)
