"""Unigram and bigram features for vocabulary-based models."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from paxdesk.functions.arrays import bind
from paxdesk.functions.words import words

MIN_WORD_LENGTH = 2

# Maps cleaned text to an array of terms.
TermRule = Callable[[Column], Column]


def term_words(lowered: Column) -> Column:
    """Tokenize lowercase text into words, preserving order and dropping single-character tokens."""
    return F.filter(words(lowered), lambda word: F.length(word) >= MIN_WORD_LENGTH)


def words_and_pairs(lowered: Column) -> Column:
    """Return the unigrams of lowercase text, followed by its space-joined bigrams."""

    def append_bigrams(unigrams: Column) -> Column:
        next_words = F.slice(unigrams, 2, F.size(unigrams))
        bigrams = F.transform(
            next_words,
            lambda next_word, i: F.concat(F.get(unigrams, i), F.lit(" "), next_word),
        )
        return F.concat(unigrams, bigrams)

    return bind(term_words(lowered), append_bigrams)


def sublinear_weight(tf: Column, idf: Column) -> Column:
    """Compute the sublinear TF-IDF weight of a term that occurs ``tf`` times in a text."""
    return (1 + F.ln(tf)) * idf
