"""Stop word removal for stop lists of any size."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxdesk.functions.arrays import filter_not_in
from paxdesk.operators.skew import join_lookup
from paxdesk.sources.workspace import materialize

# Lists up to this size are inlined in the query plan; larger ones are joined. Both paths return the same rows.
INLINE_WORDS = 10_000


@dataclass(frozen=True)
class StopList:
    """Lowercased stop words, held as a DataFrame (``words``) and, for small lists, also as a set (``inline``)."""

    words: DataFrame
    inline: frozenset[str] | None

    @classmethod
    def of(cls, stop_words: DataFrame) -> "StopList":
        """Build a stop list from the ``word`` column."""
        words_df = stop_words.select(F.lower("word").alias("word")).dropna()
        head_rows = words_df.take(INLINE_WORDS + 1)
        return cls(
            words_df,
            (
                frozenset(word for (word,) in head_rows)
                if len(head_rows) <= INLINE_WORDS
                else None
            ),
        )

    def with_tokens(self, rows: DataFrame, raw_tokens: Column) -> DataFrame:
        """Add ``tokens`` by removing stop words from ``raw_tokens``, preserving order and duplicates."""
        if self.inline is not None:
            return rows.withColumn("tokens", filter_not_in(raw_tokens, self.inline))
        keyed_df = rows.withColumn("_pieces", raw_tokens).withColumn(
            "_digest", F.sha2(F.to_json("_pieces"), 256)
        )
        doc_words_df = materialize(
            keyed_df.select("_digest", F.explode("_pieces").alias("word")).distinct()
        )
        matched_df = join_lookup(
            doc_words_df, self.words, ["word"], "left_semi", ["_digest"]
        )
        doc_stops_df = materialize(
            matched_df.groupBy("_digest").agg(F.collect_list("word").alias("_stops"))
        )
        tokens = F.filter(
            "_pieces",
            lambda token: ~F.coalesce(F.array_contains("_stops", token), F.lit(False)),
        )
        return join_lookup(keyed_df, doc_stops_df, ["_digest"], "left", []).select(
            *rows.columns, tokens.alias("tokens")
        )
