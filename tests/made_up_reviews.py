"""Generate synthetic cleaned reviews for tests."""

from pyspark.sql import DataFrame, SparkSession


def generate_reviews(
    spark: SparkSession, num_reviews: int, num_texts: int
) -> DataFrame:
    """Generate reviews from ``num_texts`` five-word texts, labelling half by their first word and half at random."""
    word_id_exprs = [
        f"int(sqrt(pmod(xxhash64(id % {num_texts}, {position}), 900)))"
        for position in range(5)
    ]
    words_sql = ", ".join(f"'word' || {word_id_expr}" for word_id_expr in word_id_exprs)
    label_expr = (
        f"int(pmod(if(xxhash64(id) > 0, {word_id_exprs[0]}, xxhash64(id, 0)), 3))"
    )
    columns = (
        "id AS tweet_id",
        f"concat_ws(' ', {words_sql}) AS clean_text",
        f"{label_expr} AS label",
    )
    return spark.range(num_reviews).selectExpr(*columns)
