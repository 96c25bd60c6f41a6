"""Classify URLs with allow and block rules, falling back to a character-level language model."""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxdesk.functions.arrays import literal_array
from paxdesk.llm.frames import with_struct_fields
from paxdesk.llm.url_model import UrlModel, train_url_model, score_urls

ALLOW, BLOCK = "allow", "block"
THRESHOLD = 0.5

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """A rule matching URLs on a lowercase ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def apply_rules(
    pages: DataFrame, rules: Sequence[Rule], url_column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the ``rule`` and ``verdict`` of the longest matching rule (null if none matches).

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path runs
    from there to the next ``?`` or ``#``. Both are empty for a null URL or one without ``://``. Ties between rules of
    equal length go to the first one listed.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict must be {ALLOW} or {BLOCK}")
    url = F.coalesce(F.col(url_column), F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    parsed_pages = with_struct_fields(
        pages,
        F.struct(
            host.alias("host"), F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path")
        ),
    )

    def matches_rule(rule: Column) -> Column:
        host_matches = F.endswith(
            F.concat(F.lit("."), "host"), F.concat(F.lit("."), rule["host"])
        )
        return host_matches & F.startswith("path", rule["path"])

    def to_verdict_struct(rule: Column) -> Column:
        return F.struct(
            F.concat(rule["host"], rule["path"]).alias("rule"),
            rule["verdict"].alias("verdict"),
        )

    sorted_rules = [
        rule._asdict()
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    rules_array = literal_array(
        sorted_rules, "struct<verdict:string,host:string,path:string>"
    )
    return with_struct_fields(
        parsed_pages,
        F.get(F.transform(F.filter(rules_array, matches_rule), to_verdict_struct), 0),
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    url_column: str = "url",
    model: UrlModel | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add the columns from ``apply_rules`` and ``score_urls``, with a ``verdict`` for every row, including duplicates.

    A URL that matches no rule is blocked if its reject probability exceeds ``threshold``. If no ``model`` is given, one
    is trained on the rule-labeled URLs in ``pages``. If those all have the same label, or there are none, the model
    predicts a neutral probability of 0.5.
    """
    labeled_pages = apply_rules(pages, rules, url_column)
    if model is None:
        is_rejected = F.col("verdict") == BLOCK
        model = train_url_model(
            labeled_pages.select(
                F.col(url_column).alias("url"), is_rejected.alias("rejected")
            )
        )
    model_verdict = F.when(F.col("reject_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return score_urls(labeled_pages, model, url_column).withColumn(
        "verdict", F.coalesce("verdict", model_verdict)
    )
