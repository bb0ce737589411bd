"""Filter pages by URL rules, falling back to a language model trained on the rule-labelled URLs."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tasks import sanitize_text
from tillhouse.llm.url_model import UrlModel, fit_url_model

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``rejection_chance`` for each ``url``.

    The longest matching rule sets the verdict, with ties going to the first. Unmatched URLs are
    blocked if their rejection probability exceeds ``threshold``. If no ``model`` is given, one is
    fitted on all URLs that match a rule.

    A URL that is null or lacks ``://`` gets an empty host and path, and is classified by the model.
    If no URL matches a rule, the fitted model allows everything. All rows are preserved, including
    duplicates, and existing columns with those five names are replaced.
    """
    host, path = (
        F.regexp_extract(sanitize_text("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    labelled = pages.withColumns({"host": host, "path": path}).withColumns(
        _match_rules(rules)
    )
    if model is None:
        model = fit_url_model(
            labelled.select("url", (F.col("verdict") == BLOCK).alias("rejected"))
        )
    model_verdict = F.when(F.col("rejection_chance") > threshold, BLOCK).otherwise(
        ALLOW
    )
    scored = model.with_rejection_chances(labelled)
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))


def _match_rules(rules: Sequence[UrlRule]) -> dict[str, Column]:
    name = verdict = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        matches = host_matches & F.col("path").startswith(rule.path)
        name = name.when(matches, rule.host + rule.path)
        verdict = verdict.when(matches, rule.verdict)
    return {"rule": name, "verdict": verdict}
