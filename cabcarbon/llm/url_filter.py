"""Allow or block URLs using curated rules, falling back to a model trained on the rule matches."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.frames import limit_arrow_batch_size
from cabcarbon.llm.url_model import UrlModel, train_url_model
from cabcarbon.llm.urls import url_host, url_path


class UrlRule(NamedTuple):
    """A rule matching a lowercase host, including all subdomains, and a path prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` per row.

    The longest matching rule applies, and block rules win ties. If no rule matches, ``rule`` is
    null and the URL is blocked if its score is at least the threshold. If no model is given, one
    is trained on all URLs that match a rule. A null URL, or one without '://', has an empty host
    and path and is classified by the model. Duplicate rows are kept, and other columns are ignored.
    """
    url = F.col(url_column).cast("string")
    parsed = limit_arrow_batch_size(pages).select(
        id_column, url, url_host(url), url_path(url)
    )
    with_rules = parsed.toDF("page_id", "url", "host", "path").withColumn(
        "fit", _longest_matching_rule(rules)
    )
    if model is None:
        model = train_url_model(
            with_rules.withColumn("rejected", F.col("fit.verdict") == "block")
        )
    model_verdict = F.when(F.col("block_score") >= threshold, "block").otherwise(
        "allow"
    )
    verdict = F.coalesce("fit.verdict", model_verdict).alias("verdict")
    scored = model.with_ratio(with_rules).withColumn(
        "block_score", model.chance_at(F.col("ratio"))
    )
    return scored.select("page_id", "host", "path", "fit.rule", verdict, "block_score")


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        rule_struct = F.struct(name.alias("rule"), verdict.alias("verdict"))
        return F.when(host_matches & F.col("path").startswith(rule.path), rule_struct)

    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    return F.coalesce(*map(match_rule, ranked_rules), no_match)
