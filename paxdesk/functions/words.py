"""Whole-word and phrase matching on lowercase text."""

import re
from collections import Counter
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from paxdesk.functions.arrays import filter_in

# Unicode letters, numbers and the underscore.
WORD_CHARACTERS = r"\p{L}\p{N}_"


def words(lowered: Column, characters: str = WORD_CHARACTERS) -> Column:
    """Split text into maximal runs of ``characters``. Consecutive separators produce empty strings."""
    return F.split(lowered, f"[^{characters}]")


def find_keywords(lowered: Column, keywords: Sequence[str]) -> Column:
    """Return the distinct keywords that appear in the text as whole words.

    The text is tokenized once and each token is looked up in a set, so the cost does not grow with the number of
    keywords. Only hyphenated keywords, which span multiple tokens, are searched for individually.
    """
    single_tokens = {word for word in keywords if re.fullmatch(r"\w+", word)}
    matches = F.array_distinct(filter_in(words(lowered), single_tokens))
    compound_matches = [
        F.when(_contains_word(lowered, word), word)
        for word in sorted(set(keywords) - single_tokens)
    ]
    return (
        F.concat(matches, F.array_compact(F.array(*compound_matches)))
        if compound_matches
        else matches
    )


def count_keyword_matches(matches: Column, keywords: Sequence[str]) -> Column:
    """Count the entries of ``keywords`` that appear in ``matches``. A keyword listed twice counts twice."""
    weights = Counter(keywords)

    def count_above_weight(threshold: int) -> Column:
        return F.size(
            filter_in(matches, [word for word in weights if weights[word] > threshold])
        )

    return reduce(add, map(count_above_weight, range(max(weights.values(), default=1))))


def contains_any(lowered: Column, phrases: Sequence[str]) -> Column:
    """Check whether the text contains any of the phrases as a substring."""
    return (
        F.rlike(lowered, F.lit("|".join(map(re.escape, phrases))))
        if phrases
        else F.lit(False)
    )


def _contains_word(lowered: Column, word: str) -> Column:
    whole_word_pattern = (
        f"(?<![{WORD_CHARACTERS}]){re.escape(word)}(?![{WORD_CHARACTERS}])"
    )
    return F.contains(lowered, F.lit(word)) & F.rlike(
        lowered, F.lit(whole_word_pattern)
    )
