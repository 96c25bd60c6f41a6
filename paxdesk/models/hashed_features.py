"""Feature hashing: maps the tokens of cleaned reviews to a fixed number of buckets, so no vocabulary is needed."""

import math

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxdesk.functions.arrays import literal_array
from paxdesk.models.stop_list import StopList
from paxdesk.operators.shaping import explode_counted

BUCKETS = 5_000


def tokenize(cleaned_df: DataFrame, stop_list: StopList) -> DataFrame:
    """Split ``clean_text`` into ``tokens``, removing stop words, and add ``n_tokens`` and ``n_removed``."""
    return (
        stop_list.with_tokens(
            cleaned_df.withColumn("pieces", F.split("clean_text", " ")), F.col("pieces")
        )
        .withColumns(
            {
                "n_tokens": F.size("tokens"),
                "n_removed": F.size("pieces") - F.size("tokens"),
            }
        )
        .drop("pieces")
    )


def with_term_counts(cleaned_df: DataFrame, stop_list: StopList) -> DataFrame:
    """Add ``term_counts``, the hashed term frequency vector of ``clean_text``."""
    tokens_df = stop_list.with_tokens(
        cleaned_df, F.array_remove(F.split("clean_text", " "), "")
    )
    return _make_hashing_tf("tokens", "term_counts").transform(tokens_df).drop("tokens")


def token_features(tokens_df: DataFrame) -> DataFrame:
    """Return one row per review and distinct token, with its bucket and the bucket's count, IDF and TF-IDF weight.

    The first scan computes document frequencies per bucket; the second computes everything else row by row.
    """
    hashed_df = (
        _make_hashing_tf("tokens", "counts")
        .transform(tokens_df)
        .withColumn("counts", F.unwrap_udt("counts"))
    )
    exploded_df = explode_counted(hashed_df, F.col("tokens"), "token", "token_count")
    token_hash_df = _make_hashing_tf("alone", "own_counts").transform(
        exploded_df.withColumn("alone", F.array("token"))
    )
    bucket_position = F.array_position("counts.indices", F.col("bucket")).cast("int")
    return (
        token_hash_df.withColumn(
            "bucket", F.get(F.unwrap_udt("own_counts")["indices"], 0)
        )
        .select(
            "tweet_id",
            "token",
            "token_count",
            "bucket",
            F.try_element_at("counts.values", bucket_position)
            .cast("int")
            .alias("bucket_count"),
            F.get(
                literal_array(_compute_bucket_idf(hashed_df), "double"), "bucket"
            ).alias("idf"),
        )
        .withColumn("weight", F.col("bucket_count") * F.col("idf"))
    )


def _compute_bucket_idf(hashed_df: DataFrame) -> list[float]:
    """Compute each bucket's IDF, ln((N + 1) / (d + 1)). A sentinel bucket appended to every review counts N."""
    buckets_df = hashed_df.select(
        F.explode(F.array_append("counts.indices", BUCKETS)).alias("bucket")
    )
    doc_freqs = dict(buckets_df.groupBy("bucket").count().collect())
    num_docs = doc_freqs.get(BUCKETS, 0)
    return [
        math.log((num_docs + 1) / (doc_freqs.get(bucket, 0) + 1))
        for bucket in range(BUCKETS)
    ]


def _make_hashing_tf(input_col: str, output_col: str) -> HashingTF:
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=BUCKETS)
