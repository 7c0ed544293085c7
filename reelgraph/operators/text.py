"""Item texts and their TF-IDF term vectors.

``item_terms`` turns one text per movie into the sparse table
``(movie_id, term, weight)``: lower-cased tokens of two or more letters,
digits or underscores, stop words removed, optional bigrams, an optional
vocabulary cap, smoothed IDF and L2 normalisation.  Everything is a
``groupBy`` on Spark; the catalog size and the vocabulary cut are scalar
subqueries, so no table is collected.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.functions.text import ENGLISH_STOP_WORDS, bigrams, drop_words, tokens

# Text presets: which catalog columns make up an item's text.
TEXT_PRESETS = ("overview", "enhanced", "metadata")


def _top3(col: str) -> Column:
    return F.array_join(F.slice(F.col(col), 1, 3), " ")


def content_text(catalog: DataFrame, preset: str = "overview") -> DataFrame:
    """``(movie_id, text)`` for a text preset.

    * ``overview``: the overview;
    * ``enhanced``: overview, first three genres, director, first three cast;
    * ``metadata``: first three genres, first three cast, director, keywords.
    """
    if preset == "overview":
        text = F.col("overview")
    elif preset == "enhanced":
        text = F.concat_ws(" ", "overview", _top3("genres_list"), "director", _top3("cast_list"))
    elif preset == "metadata":
        text = F.concat_ws(
            " ", _top3("genres_list"), _top3("cast_list"), "director",
            F.array_join("keywords_list", " "),
        )
    else:
        raise ValueError(f"preset must be one of {TEXT_PRESETS}")
    return catalog.select("movie_id", text.alias("text"))


def _underscored(names: Column) -> Column:
    return F.transform(names, lambda n: F.regexp_replace(n, " ", "_"))


def _decade_token(year: Column) -> Column:
    return F.when(year > 0, F.concat(F.lit("decade_"), (F.floor(year / 10) * 10).cast("int")))


def weighted_content_text(catalog: DataFrame) -> DataFrame:
    """The boosted text of the enhanced content model, one row per movie:
    overview twice, ``genre_<g>`` per genre, ``director_<name>``, the
    first three ``actor_<name>`` three times each, ``decade_<d>``."""
    director = F.when(F.col("director") != "", F.concat(F.lit("director_"), F.regexp_replace("director", " ", "_")))
    actors = F.flatten(
        F.transform(F.slice("cast_list", 1, 3), lambda a: F.array_repeat(F.concat(F.lit("actor_"), a), 3))
    )
    parts = F.concat(
        F.array(F.col("overview"), F.col("overview")),
        F.transform("genres_list", lambda g: F.concat(F.lit("genre_"), g)),
        F.array(director),
        actors,
        F.array(_decade_token(F.col("year"))),
    )
    return catalog.select("movie_id", F.array_join(parts, " ").alias("text"))


def classic_content_text(catalog: DataFrame) -> DataFrame:
    """Text of the classic ranker: overview twice, genres with '_' for
    spaces, director, first three cast with '_', the decade token."""
    director = F.when(F.col("director") != "", F.regexp_replace("director", " ", "_"))
    parts = F.concat(
        F.array(F.col("overview"), F.col("overview")),
        _underscored(F.col("genres_list")),
        F.array(director),
        _underscored(F.slice("cast_list", 1, 3)),
        F.array(_decade_token(F.col("year"))),
    )
    return catalog.select("movie_id", F.array_join(parts, " ").alias("text"))


def term_counts(
    texts: DataFrame,
    stop_words: Iterable[str] = ENGLISH_STOP_WORDS,
    ngrams: int = 1,
) -> DataFrame:
    """``(movie_id, term, tf)``: token counts per item after stop words;
    with ``ngrams=2`` bigrams of adjacent remaining tokens count too."""
    words = texts.select("movie_id", drop_words(tokens(F.col("text")), stop_words).alias("words"))
    terms = F.concat("words", bigrams(F.col("words"))) if ngrams >= 2 else F.col("words")
    exploded = words.select("movie_id", F.explode(terms).alias("term"))
    return exploded.groupBy("movie_id", "term").agg(F.count(F.lit(1)).alias("tf"))


def item_terms(
    texts: DataFrame,
    stop_words: Iterable[str] = ENGLISH_STOP_WORDS,
    ngrams: int = 1,
    max_terms: int | None = None,
) -> DataFrame:
    """L2-normalised TF-IDF vectors ``(movie_id, term, weight)``.

    ``weight = tf * (ln((1 + N) / (1 + df)) + 1)`` with ``N`` the number of
    items (those without tokens included), normalised after the optional
    cap to the ``max_terms`` terms of largest total count (ties by term).
    """
    counts = term_counts(texts, stop_words, ngrams)
    n_items = texts.agg(F.count(F.lit(1))).scalar()
    stats = counts.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total")
    )
    if max_terms is not None:
        # The vocabulary: a top-k over the per-term totals (each task keeps
        # its best ``max_terms``, then one merge), so at most ``max_terms``
        # rows come back and the broadcast below has a proven size bound.
        stats = stats.orderBy(F.col("total").desc(), F.col("term")).limit(max_terms)
        stats = F.broadcast(stats)
    weighted = counts.join(stats, "term").select(
        "movie_id", "term",
        (F.col("tf") * (F.log((F.lit(1) + n_items) / (F.col("df") + 1)) + 1)).alias("w"),
    )
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("movie_id")))
    return weighted.select("movie_id", "term", (F.col("w") / norm).alias("weight"))


def as_vectors(terms: DataFrame, key: str = "movie_id") -> DataFrame:
    """Rename a term table to the ``(key, feature, value)`` rows of
    ``similarity.blocked_top_k``."""
    return terms.select(F.col(key).alias("key"), F.col("term").alias("feature"), F.col("weight").alias("value"))
