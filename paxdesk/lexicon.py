"""Word lists for rule-based triage. Pass a custom ``Lexicon`` to triage feedback from another domain."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Lexicon:
    """Lower-case words and phrases. Words match as whole words, phrases as substrings."""

    positive_words: Sequence[str]
    negative_words: Sequence[str]
    anchor_words: Mapping[str, Sequence[str]]
    default_department: str
    urgent_phrases: Sequence[str]
    delay_phrases: Sequence[str]
    long_wait_phrases: Sequence[str]
    operational_departments: Sequence[str]
    serious_phrases: Sequence[str]
    conduct_department: str
    misconduct_phrases: Sequence[str]

    @property
    def departments(self) -> list[str]:
        """Department names in tie-break order."""
        return list(self.anchor_words)

    @property
    def sentiment_words(self) -> list[str]:
        """All positive and negative words."""
        return [*self.positive_words, *self.negative_words]

    @property
    def routing_words(self) -> list[str]:
        """Anchor words across all departments."""
        return [word for words in self.anchor_words.values() for word in words]


AIRLINE_LEXICON = Lexicon(
    # Sentiment keywords that identify compliments and complaints.
    positive_words=(
        "helpful great awesome polite friendly good loved fast thanks thank impressed wonderful amazing kind best"
    ).split(),
    negative_words=(
        "delayed delay lost damaged broken rude cancelled cancel terrible worst unacceptable error nightmare fail "
        "strangled hate stranded sucks"
    ).split(),
    # Routing keywords per department. A word listed twice has double weight; ties go to the department listed first.
    anchor_words={
        "Flight Operations": (
            "flight delays cancellations aircraft maintenance runway tarmac wait times missed connections"
        ).split(),
        "Baggage Services": "lost luggage damaged baggage missing suitcases baggage claim carousel".split(),
        "Reservations & Ticketing": (
            "flight booking issues ticket cancellation double credit card charges refund requests seat changes"
        ).split(),
        "Customer Experience": (
            "flight attendant conduct rude staff unhelpful gate agents customer service quality"
        ).split(),
        "In-flight Services": (
            "in-flight meals food quality seat comfort legroom cabin temperature onboard wifi entertainment screens"
        ).split(),
        "Digital Support": "website crash mobile app errors online check-in bug boarding pass kiosk failure".split(),
    },
    default_department="Customer Experience",
    # A complaint is urgent if it contains an urgent phrase, or both a delay phrase and a long-wait phrase.
    urgent_phrases=(
        "stranded",
        "hotel",
        "missed connection",
        "emergency",
        "cancelled flight",
        "furious",
        "police",
    ),
    delay_phrases=("delay",),
    long_wait_phrases=("5 hour", "6 hour", "7 hour", "8 hour", "overnight"),
    # A complaint routed to an operational department is high priority if it contains a serious phrase.
    operational_departments=(
        "Flight Operations",
        "Baggage Services",
        "Reservations & Ticketing",
    ),
    serious_phrases=(
        "lost luggage",
        "lost bag",
        "damaged bag",
        "broken suitcase",
        "refund",
        "double charge",
        "charged twice",
        "rude",
        "harassed",
    ),
    # A complaint about staff is high priority if it contains a misconduct phrase.
    conduct_department="Customer Experience",
    misconduct_phrases=("rude", "harassed", "unprofessional", "screamed"),
)
