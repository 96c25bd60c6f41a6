"""PII candidate patterns and the regex, gazetteer and context labelers that vote on them, all as Spark expressions.

The patterns use possessive quantifiers and start only at the beginning of a run of their characters. They match the
same text as their plain forms, but in linear time and without deep recursion on very long runs.
"""

from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_letters

from pyspark.sql import Column
from pyspark.sql import functions as F

from paxdesk.functions.arrays import bind

# Common given names and surnames in English, Spanish, French and German.
GIVEN_NAMES = """
    Alice Ana Andreas Andrew Anna Anthony Antonio Barbara Bob Camille Carlos Carmen Charles Christopher Claire Daniel
    David Elizabeth Emily Emma Francisco Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica John José Joseph
    Juan Julia Jürgen Karen Klaus Laura Linda Lisa Louis Lucía Luis Manuel Maria María Marie Mark Mary Matthew Michael
    Michel Monika Nathalie Nicolas Olivia Patricia Paul Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan
    Susan Thomas Ursula William Wolfgang
"""
SURNAMES = """
    Anderson Becker Bernard Brown Clark Davis Doe Dubois Dupont Durand Fernández Fischer Garcia García González Harris
    Hernández Hoffmann Jackson Johnson Jones Laurent Lee Lefebvre Leroy Lewis López Martin Martínez Meyer Miller Moore
    Moreau Müller Pérez Petit Robinson Rodríguez Sánchez Schmidt Schneider Schulz Smith Taylor Thompson Wagner Walker
    Weber White Williams Wilson
"""
# Words that precede a name, and capitalised words that indicate a non-person entity.
TITLES = "Dear Doctor Dr Frau Hello Herr Hi Madame Miss Mme Monsieur Mr Mrs Ms Passenger Prof Señor Señora Sr Sra"
NAME_OPENERS = "Ask Call Contact Email From Meet Thanks The To"
IMPERSONAL_WORDS = """
    Airlines Airport Airways Association Bank City College Commons Company Foundation Hotel Institute International
    License Museum Policy Public Reserved Rights School Service Software States University
"""
STREET_TYPES = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Terrace Way"
# Words indicating that the following number or code is a non-personal identifier.
NEGATIVE_CUES = "build checksum commit flight hash invoice isbn md5 model order release serial sha sha256 sku version"

CONTEXT_CHARS = 40


def any_of(words: str) -> str:
    """Build a regex alternation from a whitespace-separated word list."""
    return f"(?:{'|'.join(words.split())})"


def _whole_word(words: str) -> str:
    return rf"(?<!\p{{L}}){any_of(words)}(?!\p{{L}})"


def _matches(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


def extract_numbers(text: Column) -> Column:
    """Extract all numeric substrings, so that the hints of many span kinds can share one scan of the text.

    Nearby digits are kept in one substring, including the characters between them and the next two characters.
    """
    return F.array_join(
        F.regexp_extract_all(
            text, F.lit("[0-9](?:[^0-9]{0,16}+[0-9])*+[^0-9]{0,2}"), 0
        ),
        "\n",
    )


def _numbers_match(pattern: str) -> Callable[[Column, Column], Column]:
    return lambda text, numbers: numbers.rlike(pattern)


def _may_contain_secret(text: Column, numbers: Column) -> Column:
    """Check for AKIA, or for a digit and a letter that are adjacent or separated only by dashes and underscores."""
    has_digit_near_letter = text.rlike(
        "[0-9](?:[_-]*+[A-Za-z]|(?<=[A-Za-z][0-9]|[A-Za-z_-][_-][0-9]))"
    )
    return text.contains("AKIA") | ((numbers != "") & has_digit_near_letter)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def has_valid_length_and_checksum(digits: Column) -> Column:
        total = F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), luhn_term),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        return F.when(F.length(digits).between(16, 19), total % 10 == 0).otherwise(
            False
        )

    return bind(_digits(value), has_valid_length_and_checksum)


@dataclass(frozen=True)
class SpanKind:
    """A PII entity type. Its candidates are the leftmost, non-overlapping matches of ``pattern``.

    ``hint`` is a cheap prefilter on the text and its ``extract_numbers`` output. It must be true whenever the pattern
    matches, because other texts are skipped. A ``base`` kind is classified by ``well_formed`` alone, but its candidates
    still contribute to the labeler reliability estimates. ``listed``, ``also_listed`` and ``impersonal`` are gazetteer
    patterns matched against the span, and ``cues`` are context words that precede it.
    """

    name: str
    pattern: str
    hint: Callable[[Column, Column], Column]
    base: bool = False
    well_formed: Callable[[Column], Column] | None = None
    listed: str | None = None
    also_listed: str | None = None
    impersonal: str | None = None
    cues: str = ""


# Character classes tested at every position are spelled out, which the JVM matches faster than several ranges.
_MAILBOX = f"[{ascii_letters}0123456789._%+-]"
_KEY_CHARACTER = f"[{ascii_letters}0123456789_-]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
_CAPITALISED = r"\p{Lu}\p{Ll}++(?![\p{L}\p{N}])"
_DATE = "(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})"
_NAME_PREFIX = any_of(f"{TITLES} {NAME_OPENERS}")

KINDS = (
    SpanKind(
        "email",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint=lambda text, numbers: text.contains("@"),
        base=True,
        well_formed=lambda value: F.lit(True),
        listed=r"(?i)@(?:aol|gmail|gmx|hotmail|icloud|mail|outlook|proton|yahoo)[0-9]*\.",
        impersonal="(?i)^(?:admin|contact|help|info|no-?reply|sales|support|webmaster)@",
        cues="contact correo courriel email mail write",
    ),
    SpanKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint=_numbers_match(r"[0-9](?:\.[0-9]++){3}"),
        base=True,
        well_formed=_matches(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        impersonal=r"^(?:0|10|127|192\.168|255)\.",
        cues="address client from host ip login",
    ),
    SpanKind(
        "card",
        "[0-9](?:[ -]?[0-9]){12,}+",
        hint=_numbers_match("[0-9](?:[ -]?[0-9]){12}"),
        base=True,
        well_formed=_is_card_number,
        listed="^(?:4|5[1-5]|35|6011|62|65)",
        cues="amex card carte karte mastercard tarjeta visa",
    ),
    SpanKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=lambda text, numbers: (numbers != "") & text.contains("+"),
        base=True,
        well_formed=lambda value: F.length(_digits(value)).between(8, 15),
        listed=r"^\+(?:1|33|34|39|44|49|52|55|61|81|86|91)",
        cues="call cell fax mobile phone tel telefon teléfono téléphone",
    ),
    SpanKind(
        "local_phone",
        r"(?<![0-9+(.-])(?=[0-9(])(?<!\+[0-9]{1,3} )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        hint=_numbers_match("[0-9]{3}[ .-][0-9]{4}"),
        well_formed=_matches(r"^\(?[2-9][0-9]{2}[) .-]+[2-9]"),
        impersonal=r"^\(?8(?:00|33|44|55|66|77|88)",
        cues="call cell fax mobile phone tel telefon teléfono téléphone",
    ),
    SpanKind(
        "national_id",
        "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        hint=_numbers_match("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        well_formed=_matches("^(?!000|666|9)...-(?!00)..-(?!0000)"),
        cues="insurance security ssn taxpayer",
    ),
    SpanKind(
        "birth_date",
        f"(?<![0-9./-]){_DATE}(?![0-9])",
        hint=_numbers_match(_DATE),
        cues="birth birthday born dob geboren nacida nacido né née",
    ),
    SpanKind(
        "address",
        rf"(?<![\w.-])[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}",
        hint=_numbers_match(r"[0-9] \p{Lu}"),
        listed=_whole_word(STREET_TYPES),
        impersonal=_whole_word(IMPERSONAL_WORDS),
        cues="address adresse deliver dirección live lives resides",
    ),
    SpanKind(
        "secret",
        f"(?<!{_KEY_CHARACTER})(?=[{ascii_letters}_-]*+[0-9]|AKIA)(?=[0-9_-]*+[A-Za-z]){_KEY_CHARACTER}{{8,}}+",
        hint=_may_contain_secret,
        listed="^(?:AKIA[A-Z0-9]{16}$|AIza|gh[ops]_|sk[_-]|xox[abp]-)",
        cues="apikey bearer contraseña key passwd password passwort pwd secret token",
    ),
    SpanKind(
        "name",
        rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?!{_NAME_PREFIX} ){_CAPITALISED}(?: {_CAPITALISED}){{1,2}}",
        hint=lambda text, numbers: text.rlike(r" (?<=\p{Ll} )\p{Lu}")
        & text.rlike(r"\p{Lu}\p{Ll}++ \p{Lu}\p{Ll}"),
        listed=_whole_word(GIVEN_NAMES) + " ",
        also_listed=" " + _whole_word(SURNAMES),
        impersonal=_whole_word(f"{IMPERSONAL_WORDS} {STREET_TYPES}"),
        cues=f"{TITLES} name named regards signed sincerely",
    ),
)

LABELERS = (
    "format",
    "filler",
    "listed",
    "also_listed",
    "impersonal",
    "cue",
    "counter_cue",
)

# Binary features of a span and its left context, used by the classifier alongside the votes: (target, pattern).
TRAITS = {
    "has_digit": ("span", "[0-9]"),
    "has_capital": ("span", r"\p{Lu}"),
    "long": ("span", "^.{16}"),
    "assigned": ("before", r"""[=:]\s*["']?\z"""),
    "opens_sentence": ("before", r"(?:^|[.!?\n])\s*\z"),
}

# Matches a repeated word or a single repeated digit, as in placeholders and machine-generated text.
_FILLER = r"^(\p{L}++) \1(?!\p{L})|^\W*+([0-9])(?:\W*+\2)++$"


def votes(kind: SpanKind, value: Column, left_context: Column) -> Column:
    """Return the vote of each of the ``LABELERS`` on a span: 1 for PII, -1 for not PII, 0 to abstain."""

    def vote_if_match(target: Column, pattern: str | None, label: int) -> Column:
        return (
            F.when(target.rlike(pattern), label).otherwise(0) if pattern else F.lit(0)
        )

    def build_cue_pattern(words: str) -> str:
        return rf"(?iu){_whole_word(words)}(?:\P{{L}}++\p{{L}}{{1,6}}+){{0,2}}[^\p{{L}}\p{{N}}]*+\z"

    return F.array(
        (
            F.when(kind.well_formed(value), 1).otherwise(-1)
            if kind.well_formed
            else F.lit(0)
        ),
        vote_if_match(value, _FILLER, -1),
        vote_if_match(value, kind.listed, 1),
        vote_if_match(value, kind.also_listed, 1),
        vote_if_match(value, kind.impersonal, -1),
        vote_if_match(left_context, build_cue_pattern(kind.cues), 1),
        vote_if_match(left_context, build_cue_pattern(NEGATIVE_CUES), -1),
    )


def traits(value: Column, left_context: Column) -> Column:
    """Return a span's binary features: 1 or 0 for each of the ``TRAITS``."""
    targets = {"span": value, "before": left_context}
    return F.array(
        *(
            targets[target].rlike(pattern).cast("int")
            for target, pattern in TRAITS.values()
        )
    )
