"""PII detection and masking using weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

No span is labelled by hand. Regexes generate candidates and the labelers in ``pii_labelers`` vote on them.
Expectation-maximisation (EM) estimates each labeler's reliability from their agreement, which gives every candidate a
probability of being PII. A span classifier is then trained on those soft labels.

All text processing runs as Spark expressions in the JVM, and no text is shuffled. Training needs only the number of
candidates for each combination of kind, votes and traits: at most 10 x 3 x 2^6 x 2^5 = 61,440 counts for any corpus.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxdesk.functions.arrays import bind, literal_array, array_sum
from paxdesk.llm.frames import with_struct_fields
from paxdesk.llm.logistic import fit_logistic, sigmoid
from paxdesk.llm.pii_labelers import (
    CONTEXT_CHARS,
    KINDS,
    LABELERS,
    TRAITS,
    SpanKind,
    extract_numbers,
    traits,
    votes,
)

THRESHOLD = 0.5

# The initial EM estimates also act as priors, with a pseudo-count of _ANCHOR_CANDIDATES. The ranges keep every labeler
# better than chance but never certain, and ensure that a span needs a positive vote to be labelled as PII.
_FIRST_RELIABILITY = 0.9
_RELIABILITY_RANGE = (0.6, 0.98)
_FIRST_SHARE, _SHARE_RANGE = 0.25, (0.15, 0.35)
_ANCHOR_CANDIDATES = 20
_TOLERANCE = 1e-9
_MOST_STEPS = 10_000
_PENALTY = 0.1
_CHUNK_CHARS = 1024


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic span classifier. ``weights`` are ordered kinds, votes, traits; ``reliabilities`` are diagnostic."""

    weights: tuple[float, ...]
    reliabilities: dict[str, float]

    def probability(self, candidate: Column) -> Column:
        """Return the probability that a span from ``candidates`` is PII."""
        kind_weights = literal_array(self.weights[: len(KINDS)], "double")
        feature_weights = literal_array(self.weights[len(KINDS) :], "double")
        terms = F.zip_with(
            F.concat(candidate["votes"], candidate["traits"]),
            feature_weights,
            lambda x, w: x * w,
        )
        return 1 / (
            1 + F.exp(-F.get(kind_weights, candidate["kind"]) - array_sum(terms))
        )


def train_span_classifier(
    docs: DataFrame, text_column: str = "text", candidates_column: str | None = None
) -> SpanClassifier:
    """Train on all candidates in the full texts. With no candidates, the classifier adds nothing to the base spans.

    Pass precomputed ``candidates`` in ``candidates_column`` to avoid reading and scanning the texts again.
    """
    candidates_df = docs.select(
        F.inline(_resolve_candidates(candidates_column, text_column))
    )
    groups = sorted(candidates_df.groupBy("kind", "votes", "traits").count().collect())
    kind_matrix = np.eye(len(KINDS))[[row["kind"] for row in groups]]
    vote_matrix = np.reshape([row["votes"] for row in groups], (-1, len(LABELERS)))
    trait_matrix = np.reshape([row["traits"] for row in groups], (-1, len(TRAITS)))
    counts = np.array([row["count"] for row in groups], float)

    reliabilities, pii_probs = estimate_reliabilities(kind_matrix, vote_matrix, counts)
    weights = fit_logistic(
        np.hstack([kind_matrix, vote_matrix, trait_matrix]), pii_probs, counts, _PENALTY
    )
    return SpanClassifier(
        tuple(weights.tolist()), dict(zip(LABELERS, reliabilities.tolist()))
    )


def estimate_reliabilities(
    kind_matrix: np.ndarray, vote_matrix: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each vote row's PII probability by expectation-maximisation.

    ``kind_matrix`` is the one-hot encoding of each row's kind; every kind has its own PII prior.
    """

    def log_odds(probability: np.ndarray) -> np.ndarray:
        return np.log(probability / (1 - probability))

    def smooth_rate(
        successes: np.ndarray,
        trials: np.ndarray,
        prior: float,
        bounds: tuple[float, float],
    ) -> np.ndarray:
        return np.clip(
            (successes + _ANCHOR_CANDIDATES * prior) / (trials + _ANCHOR_CANDIDATES),
            *bounds,
        )

    reliabilities = np.full(vote_matrix.shape[1], _FIRST_RELIABILITY)
    priors = np.full(kind_matrix.shape[1], _FIRST_SHARE)
    pii_probs = np.zeros(len(counts))
    for _ in range(_MOST_STEPS):
        prev_probs = pii_probs
        pii_probs = sigmoid(
            kind_matrix @ log_odds(priors) + vote_matrix @ log_odds(reliabilities)
        )
        if np.allclose(prev_probs, pii_probs, rtol=0, atol=_TOLERANCE):
            break
        correct_votes = (counts * pii_probs) @ (vote_matrix > 0) + (
            counts * (1 - pii_probs)
        ) @ (vote_matrix < 0)
        reliabilities = smooth_rate(
            correct_votes,
            counts @ (vote_matrix != 0),
            _FIRST_RELIABILITY,
            _RELIABILITY_RANGE,
        )
        priors = smooth_rate(
            (counts * pii_probs) @ kind_matrix,
            counts @ kind_matrix,
            _FIRST_SHARE,
            _SHARE_RANGE,
        )
    return reliabilities, pii_probs


def detect_pii(
    docs: DataFrame,
    classifier: SpanClassifier,
    text_column: str = "text",
    threshold: float = THRESHOLD,
    candidates_column: str | None = None,
) -> DataFrame:
    """Add ``pii_spans``: kind, start, end (code points, exclusive), base and probability, ordered by kind and start.

    Base spans are the well-formed e-mail addresses, IP addresses, card numbers and international phone numbers; they
    are kept regardless of their score. Spans of the other kinds are added if their probability exceeds ``threshold``.
    Spans of different kinds may overlap. A null or empty text has no spans, and duplicate rows each get their own.
    Pass precomputed ``candidates`` in ``candidates_column`` to avoid reading and scanning the texts again.
    """
    names = literal_array([kind.name for kind in KINDS])
    is_base = literal_array([k.base for k in KINDS], "boolean")

    def is_pii(candidate: Column) -> Column:
        is_well_formed = candidate["votes"][LABELERS.index("format")] > 0
        exceeds_threshold = classifier.probability(candidate) > threshold
        return F.when(F.get(is_base, candidate["kind"]), is_well_formed).otherwise(
            exceeds_threshold
        )

    def to_span(candidate: Column) -> Column:
        return F.struct(
            F.get(names, candidate["kind"]).alias("kind"),
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            F.get(is_base, candidate["kind"]).alias("base"),
            classifier.probability(candidate).alias("probability"),
        )

    spans = F.transform(
        F.filter(_resolve_candidates(candidates_column, text_column), is_pii), to_span
    )
    return with_struct_fields(docs, F.struct(spans.alias("pii_spans")))


def masked(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a placeholder for its kind, such as ``<EMAIL>``. Null text returns null.

    Overlapping spans are merged and take the kind of the earliest span; ties go to the longest.
    """
    sorted_spans = F.array_sort(
        F.transform(
            spans,
            lambda span: F.struct(
                span["start"], (-span["end"]).alias("longest"), span["kind"]
            ),
        )
    ).cast("array<struct<start:int,longest:int,kind:string>>")
    # Indexing by code point scans from the start of a string, so split long texts into chunks once.
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    mask_inputs = F.struct(
        sorted_spans.alias("spans"),
        F.array_sort(spans["end"]).alias("ends"),
        chunks.alias("chunks"),
    )

    def build_masked_text(inputs: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            # With starts and ends sorted separately, a span begins a new merged interval if start >= the previous end.
            prev_end = F.coalesce(F.get(inputs["ends"], index - 1), F.lit(0))
            gap_len = span["start"] - prev_end
            gap_chunks = F.slice(
                inputs["chunks"],
                F.floor(prev_end / _CHUNK_CHARS) + 1,
                F.floor(gap_len / _CHUNK_CHARS) + 2,
            )
            gap_text = F.substring(
                F.array_join(gap_chunks, ""), prev_end % _CHUNK_CHARS + 1, gap_len
            )
            return F.when(
                gap_len >= 0,
                F.concat(gap_text, F.lit("<"), F.upper(span["kind"]), F.lit(">")),
            )

        suffix = F.substr(text, F.array_max(inputs["ends"]) + 1)
        return F.concat(
            F.array_join(F.transform(inputs["spans"], build_segment), ""), suffix
        )

    return F.when(F.size(spans) > 0, bind(mask_inputs, build_masked_text)).otherwise(
        text
    )


def candidates(text: Column) -> Column:
    """Return all candidate spans in a text: kind (an index into ``KINDS``), start, end, votes and traits."""

    def find_all_candidates(numbers: Column) -> Column:
        spans_by_kind = [
            F.when(kind.hint(text, numbers), _find_candidates(kind, text))
            for kind in KINDS
        ]
        return F.flatten(F.array_compact(F.array(*spans_by_kind)))

    return bind(extract_numbers(text), find_all_candidates)


def _resolve_candidates(candidates_column: str | None, text_column: str) -> Column:
    return (
        F.col(candidates_column)
        if candidates_column
        else candidates(F.col(text_column))
    )


def _find_candidates(kind: SpanKind, text: Column) -> Column:
    """Find candidates of one kind. Spark reports no match offsets, so they are derived from match and gap lengths."""

    def build_candidate(pair: Column, end: Column) -> Column:
        value = pair["value"]
        return bind(
            F.right(pair["gap"], F.lit(CONTEXT_CHARS)),
            lambda left_context: F.struct(
                F.lit(KINDS.index(kind)).alias("kind"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                votes(kind, value, left_context).alias("votes"),
                traits(value, left_context).alias("traits"),
            ),
        )

    def locate_candidates(pairs: Column) -> Column:
        pair_lengths = F.transform(
            pairs, lambda pair: F.length(pair["gap"]) + F.length(pair["value"])
        )
        return F.zip_with(
            pairs, _prefix_sums(pair_lengths, F.size(pairs)), build_candidate
        )

    def matches_to_candidates(matches: Column) -> Column:
        gaps = F.slice(F.split(text, kind.pattern), 1, F.size(matches))
        pairs = F.zip_with(
            matches,
            gaps,
            lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")),
        )
        return F.when(F.size(matches) > 0, bind(pairs, locate_candidates))

    return bind(
        F.regexp_extract_all(text, F.lit(kind.pattern), 0), matches_to_candidates
    )


def _prefix_sums(values: Column, size: Column) -> Column:
    """Compute prefix sums by recursive doubling. Appending to an array one sum at a time would take quadratic time."""

    def add_shifted(sums: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(
            sums,
            lambda total, index: total
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    return F.aggregate(F.sequence(F.lit(0), F.floor(F.log2(size))), values, add_shifted)
