"""Scoring with a deployed linear sentiment model that is stored as a table of terms."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxdesk.domain import SENTIMENTS
from paxdesk.functions.arrays import argmax, literal_array, softmax, array_sum
from paxdesk.functions.sentiment import model_prediction
from paxdesk.functions.terms import sublinear_weight, words_and_pairs
from paxdesk.operators.shaping import compute_once, explode_counted
from paxdesk.operators.skew import fits_broadcast, join_lookup
from paxdesk.sources import schemas
from paxdesk.sources.tables import load_if_present

# Sentinel term whose coefficients are the intercepts.
INTERCEPT_TERM = ""

# Models with up to this many terms are inlined in the query plan; larger ones are joined. Predictions are the same.
INLINE_TERMS = 20_000

_ROW_KEY = ("request_id", "clause_idx")


@dataclass(frozen=True)
class TermModel:
    """Linear model whose ``terms`` table has a row per unigram or bigram, with its ``idf`` and class coefficients."""

    terms: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str | None) -> "TermModel | None":
        """Load the stored model, or return None if it is missing or has no terms."""
        terms_df = load_if_present(spark, path, schemas.MODEL_TERMS) if path else None
        return None if terms_df is None or terms_df.isEmpty() else cls(terms_df)

    def score(self, rows: DataFrame, text: Column) -> DataFrame:
        """Add the struct ``verdict`` with ``known_terms``, the sentiment, its confidence and the class probabilities.

        ``rows`` are requests or their clauses.
        """
        scored_df = (
            self._scores_in_rows(rows, text)
            if self._inline
            else self._scores_by_join(rows, text)
        )
        prediction = model_prediction(F.col("_chances"), argmax("_scores")).withField(
            "known_terms", F.col("_known")
        )
        probabilities_df = compute_once(
            scored_df, "_chances", softmax(F.col("_scores"))
        )
        return probabilities_df.select(*rows.columns, prediction.alias("verdict"))

    @cached_property
    def _inline(self) -> dict[str, list] | None:
        """The collected columns of a small model, or None if its size, nulls or duplicate terms require the join."""
        num_terms = self.terms.count()
        if not 0 < num_terms <= INLINE_TERMS or not fits_broadcast(
            self.terms, num_terms
        ):
            return None
        columns = self.terms.toArrow().sort_by("term").to_pydict()
        has_no_nulls = not any(None in column for column in columns.values())
        return (
            columns if has_no_nulls and len(set(columns["term"])) == num_terms else None
        )

    @cached_property
    def _counter(self) -> CountVectorizerModel:
        return CountVectorizerModel.from_vocabulary(
            self._inline["term"], inputCol="_terms", outputCol="_vector"
        )

    def _scores_in_rows(self, rows: DataFrame, text: Column) -> DataFrame:
        """Add ``_known`` and ``_scores``. Terms are looked up inside each row, so a task holds one text at a time."""
        model = self._inline
        idf = literal_array(model["idf"], "double")
        weights = F.zip_with(
            "_counts.indices",
            "_counts.values",
            lambda i, tf: sublinear_weight(tf, F.get(idf, i)),
        )
        norm = F.sqrt(
            F.aggregate(
                "_weights", F.lit(0.0), lambda acc, weight: acc + weight * weight
            )
        )

        def score_class(coefficients: list[float]) -> Column:
            coef_array = literal_array(coefficients, "double")
            dot = array_sum(
                F.zip_with(
                    "_counts.indices",
                    "_weights",
                    lambda i, weight: weight * F.get(coef_array, i),
                )
            )
            intercept = dict(zip(model["term"], coefficients)).get(INTERCEPT_TERM, 0.0)
            return intercept + F.zeroifnull(F.try_divide(dot, "_length"))

        counts_df = self._counter.transform(
            rows.withColumn("_terms", _extract_terms(text))
        )
        weighted_df = compute_once(
            counts_df, "_counts", F.unwrap_udt("_vector")
        ).withColumn("_weights", weights)
        norms_df = weighted_df.withColumns(
            {"_length": norm, "_known": F.size("_weights")}
        )
        return compute_once(
            norms_df,
            "_scores",
            F.array(*[score_class(model[f"coef_{name}"]) for name in SENTIMENTS]),
        )

    def _scores_by_join(self, rows: DataFrame, text: Column) -> DataFrame:
        """Add ``_known`` and ``_scores`` by joining against a model of any size.

        The intercept term is appended to each text, and its row carries the other columns through the aggregation.
        This preserves texts without known terms and avoids joining back to the input. Terms are repartitioned before
        the sort, so that tasks are sized by the number of terms rather than the much smaller number of texts.
        """
        key_cols = [name for name in _ROW_KEY if name in rows.columns]
        passthrough_cols = [name for name in rows.columns if name not in key_cols]
        is_intercept = F.col("term") == INTERCEPT_TERM
        terms = F.array_append(_extract_terms(text), INTERCEPT_TERM)
        term_counts_df = explode_counted(rows, terms, "term", "_n").select(
            *key_cols,
            "term",
            "_n",
            *[
                F.when(is_intercept, F.col(name)).alias(name)
                for name in passthrough_cols
            ],
        )
        weight = F.col("_weight")
        norm = F.sqrt(F.sum(weight * weight))
        scores = [
            F.zeroifnull(F.sum(F.when(is_intercept, F.col(f"coef_{name}"))))
            + F.zeroifnull(F.try_divide(F.sum(weight * F.col(f"coef_{name}")), norm))
            for name in SENTIMENTS
        ]
        return (
            join_lookup(term_counts_df, self.terms, ["term"], "left", key_cols)
            .filter(is_intercept | F.isnotnull("idf"))
            .withColumn(
                "_weight",
                F.when(~is_intercept, sublinear_weight(F.col("_n"), F.col("idf"))),
            )
            .repartition(*key_cols)
            .groupBy(*key_cols)
            .agg(
                F.count(weight).cast("int").alias("_known"),
                F.array(*scores).alias("_scores"),
                *[
                    F.first(name, ignorenulls=True).alias(name)
                    for name in passthrough_cols
                ],
            )
        )


def _extract_terms(text: Column) -> Column:
    return words_and_pairs(F.lower(F.coalesce(text, F.lit(""))))
