"""Exact token budgets from a histogram of document lengths.

The corpus is tokenized once and aggregated to one row per distinct length. Suffix sums over those rows then give the
totals, any quantile, and the token count after truncation at any context limit, without rescanning the text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxdesk.functions.arrays import literal_array
from paxdesk.llm.frames import stored
from paxdesk.llm.tokens import Vocabulary, count_tokens

# Cumulative sums are computed within bands of this many lengths, then across bands. A text has under 2^31 bytes, so no
# partition of either window can exceed 2^16 rows.
BAND_LENGTHS = 1 << 15


def token_histogram(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Return the ``length_histogram`` of untruncated token counts. Null and empty texts have length 0."""
    return length_histogram(
        count_tokens(docs.select(text_column), vocabulary, text_column)
    )


def length_histogram(docs: DataFrame, length_column: str = "n_tokens") -> DataFrame:
    """Return one row per distinct document length, with cumulative totals.

    Duplicate rows are counted separately, a null length is treated as 0, and empty input gives an empty result.

    - ``n_tokens``, ``n_docs``: the length and its document count.
    - ``docs_at_least``, ``tokens_at_least``: document and token counts for documents of this length or longer.
    - ``total_docs``, ``total_tokens``: document and token counts for the corpus.
    - ``quantile``: the fraction of documents of this length or shorter.
    - ``truncated_tokens``: the tokens remaining when every document is truncated to ``n_tokens``.
    - ``first_limit``: the row covers context limits from this value to ``n_tokens``. Each decrement of the limit from
      ``n_tokens`` reduces ``truncated_tokens`` by ``docs_at_least``.
    """
    length = F.coalesce(F.col(length_column).cast("long"), F.lit(0)).alias("n_tokens")
    counts = stored(docs.groupBy(length).agg(F.count("*").alias("n_docs")))
    counts = counts.selectExpr(
        "*", f"n_tokens DIV {BAND_LENGTHS} AS band", "n_tokens * n_docs AS tokens"
    )

    cross_band_window = Window.orderBy(F.desc("band"))
    global_window = cross_band_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_stats = counts.groupBy("band").agg(
        F.sum("n_docs").alias("docs"),
        F.sum("tokens").alias("tokens"),
        F.max("n_tokens").alias("longest"),
    )
    band_stats = band_stats.select(
        "band",
        (F.sum("docs").over(cross_band_window) - F.col("docs")).alias("docs_above"),
        (F.sum("tokens").over(cross_band_window) - F.col("tokens")).alias(
            "tokens_above"
        ),
        F.lead("longest", default=-1).over(cross_band_window).alias("longest_below"),
        F.sum("docs").over(global_window).alias("total_docs"),
        F.sum("tokens").over(global_window).alias("total_tokens"),
    )

    per_band_window = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
    cumulative_counts = counts.join(band_stats, "band").select(
        "n_tokens",
        "n_docs",
        (F.col("docs_above") + F.sum("n_docs").over(per_band_window)).alias(
            "docs_at_least"
        ),
        (F.col("tokens_above") + F.sum("tokens").over(per_band_window)).alias(
            "tokens_at_least"
        ),
        "total_docs",
        "total_tokens",
        (
            F.coalesce(F.lead("n_tokens").over(per_band_window), "longest_below") + 1
        ).alias("first_limit"),
    )
    quantile = (_count_shorter_docs() + F.col("n_docs")) / F.col("total_docs")
    return cumulative_counts.withColumns(
        {
            "quantile": quantile,
            "truncated_tokens": _tokens_after_truncation(F.col("n_tokens")),
        }
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the truncated documents and the retained and dropped tokens for each non-negative context limit."""
    is_max_length = F.col("docs_at_least") == F.col("n_docs")
    matching_limits = F.filter(
        literal_array(limits, "long"),
        lambda limit: (limit >= F.col("first_limit"))
        & ((limit <= F.col("n_tokens")) | is_max_length),
    )
    limit = F.col("context_limit")
    kept_tokens = _tokens_after_truncation(F.least(limit, "n_tokens"))
    return histogram.withColumn("context_limit", F.explode(matching_limits)).select(
        limit,
        (
            F.col("docs_at_least")
            - F.when(limit >= F.col("n_tokens"), F.col("n_docs")).otherwise(0)
        ).alias("cut_docs"),
        kept_tokens.alias("kept_tokens"),
        (F.col("total_tokens") - kept_tokens).alias("lost_tokens"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability in [0, 1], return the smallest length whose cumulative document fraction reaches it."""

    def is_in_bin(probability: Column) -> Column:
        rank = F.greatest(F.ceil(probability * F.col("total_docs")), F.lit(1))
        return (rank - _count_shorter_docs()).between(1, F.col("n_docs"))

    matching_probabilities = F.filter(
        literal_array(probabilities, "decimal(13,12)"), is_in_bin
    ).cast("array<double>")
    return histogram.select(
        F.explode(matching_probabilities).alias("share"), "n_tokens"
    )


def _count_shorter_docs() -> Column:
    return F.col("total_docs") - F.col("docs_at_least")


def _tokens_after_truncation(limit: Column) -> Column:
    return (
        F.col("total_tokens")
        - F.col("tokens_at_least")
        + limit * F.col("docs_at_least")
    )
