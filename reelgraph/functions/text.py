"""Tokenisation and stop words for the text features."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark ML's default English stop-word list
# (pyspark.ml.feature.StopWordsRemover.loadDefaultStopWords("english")), in its own order.
ENGLISH_STOP_WORDS: tuple[str, ...] = tuple(
    """
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself
    she her hers herself it its itself they them their theirs themselves what which who whom this
    that these those am is are was were be been being have has had having do does did doing a an
    the and but if or because as until while of at by for with about against between into through
    during before after above below to from up down in out on off over under again further then
    once here there when where why how all any both each few more most other some such no nor not
    only own same so than too very s t can will just don should now i'll you'll he'll she'll we'll
    they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've
    you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't won't
    wouldn't shan't shouldn't mustn't can't couldn't cannot could here's how's let's ought that's
    there's what's when's where's who's why's would
    """.split()
)

# Stop words of the word-frequency view: a short fixed list, not the English list above.
WORD_CLOUD_STOP_WORDS: tuple[str, ...] = ("a", "an", "the", "and", "of", "in", "to", "is", "for", "on")

# A token is a run of two or more letters, digits or underscores (Unicode-aware).
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tokens(text: Column) -> Column:
    """Lower-cased tokens of ``text`` in order; null text gives an empty array."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def drop_words(words: Column, stop_words: Iterable[str]) -> Column:
    """Remove stop words from an array, keeping order and repeats."""
    stop = sorted(set(stop_words))
    return F.filter(words, lambda w: ~w.isin(*stop))


def bigrams(words: Column) -> Column:
    """Adjacent pairs of an array joined by a space.

    The array is shifted against itself: looking up each word's neighbour would compute
    ``words`` anew for every word."""
    following = F.slice(words, F.lit(2), F.size(words))
    pairs = F.zip_with(words, following, lambda w, after: F.when(after.isNotNull(), F.concat_ws(" ", w, after)))
    return F.filter(pairs, lambda b: b.isNotNull())
