"""Sublinear TF-IDF features over a fitted vocabulary of the most frequent terms."""

from functools import cached_property, partial

import numpy as np
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from paxdesk.functions.arrays import literal_array, array_sum
from paxdesk.functions.terms import TermRule, sublinear_weight, words_and_pairs
from paxdesk.models.term_batches import (
    spark_log_table,
    count_terms,
    term_input_column,
    weigh_terms,
)
from paxdesk.operators.shaping import compute_once, top_n_overall, lane
from paxdesk.sources.shipping import ship_package
from paxdesk.sources.workspace import scratch_folder

VOCABULARY_SIZE = 5_000

# Type code of a sparse vector in MLlib's VectorUDT storage format.
_SPARSE_VECTOR_TYPE = 0

# Small Parquet row groups let the stored vectors split evenly across read tasks.
_ROW_GROUP_BYTES = 8 << 20


def fit_vocabulary(
    cleaned: DataFrame,
    size: int = VOCABULARY_SIZE,
    terms_of: TermRule = words_and_pairs,
) -> DataFrame:
    """Return the ``size`` most frequent terms in ``clean_text``, with counts and ``idf`` = ln(N / ``doc_count``)."""
    ship_package(cleaned.sparkSession)
    term_inputs = cleaned.select(term_input_column(F.col("clean_text"), terms_of))
    per_batch = term_inputs.mapInArrow(
        count_terms, "term string, total_count long, doc_count long"
    )
    counts = per_batch.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in ("total_count", "doc_count")]
    )
    # The empty term is a sentinel that holds the total document count and ranks first.
    ranked = top_n_overall(
        counts, [F.col("term") != "", F.desc("total_count"), "term"], size + 1, "place"
    )
    idf = F.ln(F.first("doc_count").over(Window.orderBy("place")) / F.col("doc_count"))
    rank = (F.col("place") - 1).alias("term_rank")
    return ranked.select(
        "term", rank, "total_count", "doc_count", idf.alias("idf")
    ).filter("term_rank > 0")


class Vocabulary:
    """A fitted vocabulary that computes TF-IDF weights row by row. A term's id is its rank minus 1."""

    def __init__(self, term_stats: DataFrame, terms_of: TermRule = words_and_pairs):
        entries = (
            term_stats.select("term_rank", "term", "idf").toArrow().sort_by("term_rank")
        )
        self.terms: list[str] = entries["term"].to_pylist()
        self.idf: list[float] = entries["idf"].to_pylist()
        self.terms_of = terms_of

    @classmethod
    def fit(
        cls, cleaned: DataFrame, terms_of: TermRule = words_and_pairs
    ) -> "Vocabulary":
        """Fit a vocabulary on ``clean_text``."""
        return cls(fit_vocabulary(cleaned, terms_of=terms_of), terms_of)

    @property
    def width(self) -> int:
        """The feature vector size. MLlib requires at least one feature, even if the vocabulary is empty."""
        return max(1, len(self.terms))

    def feature_rows(self, cleaned: DataFrame) -> DataFrame:
        """Return ``term_count``, ``weight`` and ``unit_weight`` for each vocabulary term found in each review."""
        weight = F.get("_weights", "_at")
        return (
            self._weighed(cleaned)
            .select("*", F.posexplode("_counts.indices").alias("_at", "_term_id"))
            .select(
                "tweet_id",
                F.get(literal_array(self.terms), "_term_id").alias("term"),
                F.get("_counts.values", "_at").cast("int").alias("term_count"),
                weight.alias("weight"),
                (weight * F.col("_scale")).alias("unit_weight"),
            )
        )

    def vectorize(self, cleaned: DataFrame) -> DataFrame:
        """Add the L2-normalized TF-IDF weights as the MLlib vector column ``features``.

        The rows are written to the shared scratch folder. This computes the features once for both fitting and scoring,
        and allows reading them back as vectors, which no Spark expression can build.
        """
        vector = F.struct(
            F.lit(_SPARSE_VECTOR_TYPE).cast("tinyint").alias("type"),
            F.lit(self.width).alias("size"),
            F.col("_indices").alias("indices"),
            F.col("_values").alias("values"),
        )
        spark = cleaned.sparkSession
        ship_package(spark)
        weighted = cleaned.select(
            "*", term_input_column(F.col("clean_text"), self.terms_of)
        ).mapInArrow(
            partial(weigh_terms, self.terms, self.idf, spark_log_table(spark)),
            StructType(
                [
                    *cleaned.schema,
                    *StructType.fromDDL("_indices array<int>, _values array<double>"),
                ]
            ),
        )
        path = f"{scratch_folder(spark)}/features"
        vectorized = weighted.select(*cleaned.columns, vector.alias("features"))
        vectorized.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
        return spark.read.schema(
            StructType([*cleaned.schema, StructField("features", VectorUDT())])
        ).parquet(path)

    def summed_features(
        self, vectorized: DataFrame, key: str, num_groups: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row counts and feature vector sums grouped by ``key``, a column of zero-based group ids."""
        sizes = np.zeros(num_groups)
        sums = np.zeros((num_groups, self.width))
        sum_expr = Summarizer.sum(F.col("features")).alias("features")
        partials = (
            vectorized.withColumn("_lane", lane())
            .groupBy(key, "_lane")
            .agg(F.count("*").alias("n"), sum_expr)
        )
        totals = partials.groupBy(key).agg(F.sum("n"), sum_expr)
        for group_id, size, total in totals.collect():
            sizes[group_id], sums[group_id] = size, total.toArray()
        return sizes, sums

    def _weighed(self, cleaned: DataFrame) -> DataFrame:
        """Add the sparse term ``_counts``, their TF-IDF ``_weights`` and the L2 normalization factor ``_scale``."""
        with_counts = self._counter.transform(
            cleaned.withColumn("_terms", self.terms_of(F.col("clean_text")))
        )
        idf = literal_array(self.idf, "double")
        weights = F.zip_with(
            "_counts.indices",
            "_counts.values",
            lambda idx, tf: sublinear_weight(tf, F.get(idf, idx)),
        )
        l2_norm = F.sqrt(
            F.aggregate(
                "_weights", F.lit(0.0), lambda acc, weight: acc + weight * weight
            )
        )
        return (
            compute_once(with_counts, "_counts", F.unwrap_udt("_vector"))
            .withColumn("_weights", weights)
            .withColumn("_scale", F.zeroifnull(F.try_divide(F.lit(1.0), l2_norm)))
        )

    @cached_property
    def _counter(self) -> CountVectorizerModel:
        return CountVectorizerModel.from_vocabulary(
            self.terms or [""], inputCol="_terms", outputCol="_vector"
        )


def dot_product(dense: Column) -> Column:
    """Compute the dot product of a row's ``features`` and a dense array with one entry per term."""
    features = F.unwrap_udt("features")
    return array_sum(
        F.zip_with(
            features["indices"],
            features["values"],
            lambda idx, value: value * F.get(dense, idx),
        )
    )


def matrix_literal(matrix: np.ndarray) -> Column:
    """Convert a matrix to a literal array of its rows."""
    return literal_array(matrix.tolist(), "array<double>")
