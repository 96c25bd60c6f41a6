"""Training corpus pipeline: language ID, near-deduplication, decontamination, PII masking and tokenization.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory and ``docs`` is the previous stage's
output. All stages but the last preserve their input columns, including extra ones. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxdesk.llm import decontamination, language, near_duplicates, pii, tokens
from paxdesk.llm.frames import stored
from paxdesk.llm.queries import corpus_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and set ``lang`` to the predicted language.

    A document is dropped if its text is null, contains no letters, or scores below chance for every trained language.
    If no document is labelled, there are no known languages and all documents are dropped.
    """
    model = language.train_language_model(docs)
    predictions = language.identify_languages(_pack_columns(docs), model)
    known_df = predictions.filter(
        (F.col("lang_pred") != language.UNDETERMINED)
        & (F.col("score") >= model.chance_score)
    )
    return _unpack_columns(known_df, lang=F.col("lang_pred"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates (five-word shingle similarity >= 0.8), keeping the smallest id in each cluster.

    Duplicate rows count once. Documents without words match nothing and are kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Rows with null text are kept."""
    flagged_df = decontamination.find_contamination(
        _pack_columns(docs), corpus_table(spark, sf_dir, "benchmark")
    )
    return _unpack_columns(flagged_df.filter("NOT contaminated"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each PII span with its type and update ``n_chars``. Rows with no PII or null text are unchanged."""
    pii_df = pii.detect_pii(_pack_columns(docs), pii.train_span_classifier(docs))
    pii_df = pii_df.withColumn("text", pii.masked(F.col("text"), F.col("pii_spans")))
    n_chars = F.when(F.size("pii_spans") > 0, F.length("text")).otherwise(
        F.col("document.n_chars")
    )
    return _unpack_columns(pii_df, text=F.col("text"), n_chars=n_chars)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to its text. Null text is treated as empty."""
    decoded_df = tokens.round_trip(docs, tokens.Vocabulary.read())
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded_df.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        is_lossless.alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions with columns that an operator adds."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def _unpack_columns(df: DataFrame, **overrides) -> DataFrame:
    column_names = df.schema["document"].dataType.names
    return df.select(
        *(
            overrides.get(name, F.col("document")[name]).alias(name)
            for name in column_names
        )
    )
