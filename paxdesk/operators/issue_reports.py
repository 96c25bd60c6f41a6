"""Reports on triaged issues. Unless noted otherwise, the input is the output of ``triage.triage_issues``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxdesk.domain import HIGH, MEDIUM, NEGATIVE, POSITIVE, URGENT
from paxdesk.functions.arrays import filter_not_in
from paxdesk.functions.priority import priority_rank
from paxdesk.functions.rates import net_sentiment
from paxdesk.functions.words import words
from paxdesk.lexicon import AIRLINE_LEXICON, Lexicon
from paxdesk.operators import triage
from paxdesk.operators.shaping import top_n_overall
from paxdesk.sources.workspace import materialize


def compliments(issues: DataFrame) -> DataFrame:
    """Return the positive clauses, flagging those whose request also contains a complaint."""
    compliment = F.struct(
        "clause_idx",
        "airline",
        "department",
        F.col("issue_description").alias("compliment"),
        F.col("sentiment_confidence").alias("confidence"),
        "received_at",
    )
    return (
        issues.filter(F.col("sentiment").isin(NEGATIVE, POSITIVE))
        .groupBy("request_id")
        .agg(
            F.collect_list(F.when(~F.col("is_actionable"), compliment)).alias("praise"),
            F.bool_or("is_actionable").alias("beside_complaint"),
        )
        .select("request_id", F.inline("praise"), "beside_complaint")
    )


def dispatch_matrix(issues: DataFrame) -> DataFrame:
    """Count issues, requests and tickets by department, sentiment and priority."""
    group_cols = ["department", "sentiment", "priority"]
    per_request = issues.groupBy("request_id", *group_cols).agg(
        F.count("*").alias("n_issues"),
        F.count_if(F.col("is_actionable") & F.col("create_tickets")).alias("n_tickets"),
        F.sum("department_confidence").alias("department_confidence"),
        F.sum("sentiment_confidence").alias("sentiment_confidence"),
    )
    return per_request.groupBy(*group_cols).agg(
        F.sum("n_issues").alias("n_issues"),
        F.count("*").alias("n_requests"),
        F.sum("n_tickets").alias("n_tickets"),
        (F.sum("department_confidence") / F.sum("n_issues")).alias(
            "mean_department_confidence"
        ),
        (F.sum("sentiment_confidence") / F.sum("n_issues")).alias(
            "mean_sentiment_confidence"
        ),
    )


def hidden_complaints(
    requests: DataFrame, lexicon: Lexicon = AIRLINE_LEXICON
) -> DataFrame:
    """Return requests that are not negative overall but contain a negative clause, with their most severe issue."""
    non_negative_requests = (
        triage.score_sentiment(triage.valid_requests(requests), "text", lexicon)
        .filter(F.col("sentiment") != NEGATIVE)
        .select(
            "request_id",
            "airline",
            "text",
            F.col("sentiment").alias("overall_sentiment"),
        )
    )
    severity = F.struct(
        priority_rank(F.col("priority")),
        "clause_idx",
        "priority",
        "department",
        "issue_description",
    )
    return (
        triage.find_issues(non_negative_requests, lexicon)
        .filter(F.col("sentiment").isin(NEGATIVE, POSITIVE))
        .groupBy("request_id", "airline", "overall_sentiment")
        .agg(
            F.count_if("is_actionable").cast("int").alias("n_negative"),
            F.count_if(~F.col("is_actionable")).cast("int").alias("n_positive"),
            F.min(severity).alias("worst"),
        )
        .filter("n_negative > 0")
        .select("*", "worst.priority", "worst.department", "worst.issue_description")
        .drop("worst")
    )


def department_pairs(issues: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of departments with complaints in the same request.

    Requests are pre-aggregated by department set, so pairs are generated from a few distinct sets, not per request.
    """
    set_counts = materialize(
        issues.filter("is_actionable")
        .groupBy("request_id")
        .agg(F.sort_array(F.collect_set("department")).alias("blamed"))
        .groupBy("blamed")
        .agg(F.count("*").alias("n"))
    )
    exploded = set_counts.withColumn("department_a", F.explode("blamed"))
    department_counts = exploded.groupBy("department_a").agg(F.sum("n").alias("n_a"))
    n_requests = set_counts.select(F.sum("n")).scalar()
    return (
        exploded.withColumn("department_b", F.explode("blamed"))
        .filter("department_a < department_b")
        .groupBy("department_a", "department_b")
        .agg(F.sum("n").alias("n_both"))
        .join(department_counts, "department_a")
        .join(department_counts.toDF("department_b", "n_b"), "department_b")
        .select("department_a", "department_b", "n_both", "n_a", "n_b")
        .withColumn("lift", F.col("n_both") / F.col("n_a") * n_requests / F.col("n_b"))
    )


def department_scorecard(
    cleaned: DataFrame, lexicon: Lexicon = AIRLINE_LEXICON
) -> DataFrame:
    """Triage the original texts of cleaned reviews and score each airline by department.

    Texts are deduplicated per airline before triage, then weighted by their occurrence count.
    """
    distinct_texts = cleaned.groupBy(
        "airline_clean", F.unhex(F.sha2("text", 256)).alias("digest")
    ).agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    sentiment = F.col("sentiment")
    priority = F.col("priority")
    conditions = {
        "n_clauses": F.lit(True),
        "n_negative": sentiment == NEGATIVE,
        "n_positive": sentiment == POSITIVE,
        "n_urgent": priority == URGENT,
        "n_high": priority == HIGH,
        "n_medium": priority == MEDIUM,
    }
    return (
        triage.find_issues(distinct_texts, lexicon)
        .groupBy("airline_clean", "digest", "copies", "department")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
        .groupBy("airline_clean", "department")
        .agg(
            F.sum("copies").alias("n_reviews"),
            *[F.expr(f"sum(copies * {name}) AS {name}") for name in conditions],
        )
        .withColumn("nss", net_sentiment("n_positive", "n_negative", "n_clauses"))
    )


def unrouted_terms(
    issues: DataFrame,
    stop_words: DataFrame,
    lexicon: Lexicon = AIRLINE_LEXICON,
    limit: int = 100,
    min_length: int = 3,
) -> DataFrame:
    """Return the most frequent words in complaints that match no anchor word, as candidate routing anchors."""
    tokens = F.filter(
        words(F.lower("issue_description"), r"\p{L}"),
        lambda word: F.length(word) >= min_length,
    )
    candidates = F.array_distinct(filter_not_in(tokens, lexicon.sentiment_words))
    counts = (
        issues.filter(F.col("is_actionable") & (F.array_max("department_scores") == 0))
        .select("airline", F.explode(candidates).alias("word"))
        .groupBy("word")
        .agg(
            F.count("*").alias("n_clauses"),
            F.count_distinct("airline").alias("n_airlines"),
        )
        .join(stop_words.select(F.lower("word").alias("word")), "word", "left_anti")
    )
    ranked = top_n_overall(counts, [F.desc("n_clauses"), "word"], limit, "word_rank")
    return ranked.select("word", "word_rank", "n_clauses", "n_airlines")
