"""Named queries that apply each corpus operator to a full table in a data directory and report on every row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxdesk.llm import (
    decontamination,
    language,
    neighbours,
    pii,
    repeats,
    token_counts,
    tokens,
    url_filter,
    warc,
)
from paxdesk.llm.frames import stored
from paxdesk.llm.minhash import MinHash
from paxdesk.llm.near_duplicates import near_duplicate_groups
from paxdesk.llm.url_filter import ALLOW, BLOCK, Rule
from paxdesk.sources.tables import repartition_small_file, table_path
from paxdesk.sources.workspace import scratch_folder

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: documents, embeddings, pages or benchmark."""
    path = table_path(data_dir, table_name)
    df = spark.read.parquet(path)
    return repartition_small_file(df, path) if table_name == "documents" else df


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. A quarter, flagged ``held_out``, are excluded from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = language.train_language_model(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return each document's removal counts and remaining-bytes hash."""
    deduplicated_df = repeats.remove_repeats(corpus_table(spark, data_dir, "documents"))
    num_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return deduplicated_df.select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest cosine neighbours of each embedding whose id is divisible by 50, excluding itself."""
    vectors = corpus_table(spark, data_dir, "embeddings")
    neighbours_df = neighbours.nearest_neighbours(
        neighbours.build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )
    return neighbours_df.withColumnRenamed("neighbour_id", "vec_id")


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document token counts, with the derived totals, quantiles and truncated totals."""
    return token_counts.token_histogram(
        corpus_table(spark, data_dir, "documents"), tokens.Vocabulary.read()
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded bytes."""
    return tokens.round_trip(
        corpus_table(spark, data_dir, "documents"), tokens.Vocabulary.read()
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to near-duplicate groups, linking those that share at least 85% of their five-word shingles."""
    return near_duplicate_groups(
        corpus_table(spark, data_dir, "documents"), minhash=MinHash(percent=85)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and hash the ids of the matched items."""
    docs, benchmark = (
        corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's base PII spans, plus a list of all its spans."""

    def serialise_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("pii_spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = corpus_table(spark, data_dir, "documents")
    # Candidate extraction dominates the cost, so materialise it once for both training and inference.
    candidates_df = stored(
        docs.select("doc_id", pii.candidates(F.col("text")).alias("candidates"))
    )
    classifier = pii.train_span_classifier(
        candidates_df, candidates_column="candidates"
    )
    return pii.detect_pii(
        candidates_df, classifier, candidates_column="candidates"
    ).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(
            serialise_spans(F.filter("pii_spans", lambda span: span["base"])), 256
        ).alias("base_sha256"),
        serialise_spans(F.col("pii_spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in a temporary directory and return the records read back."""
    pages = corpus_table(spark, data_dir, "pages")
    archive_dir = scratch_folder(spark)
    warc.write_archives(pages, archive_dir)
    id_type = pages.schema["page_id"].dataType
    return warc.read_archives(spark, archive_dir).select(
        F.col("page_id").cast(id_type),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(id_type),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by ``URL_RULES``, falling back to a model trained on their verdicts."""
    classified_df = url_filter.classify_urls(
        corpus_table(spark, data_dir, "pages"), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "url_score", "reject_probability"
    )
