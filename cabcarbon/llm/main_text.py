"""Extract the main text of web pages using per-host voting on container paths.

Pages on the same host share a few templates. Each page scores its containers and votes for the path
of tags and classes leading to the highest-scoring one. Spark aggregates the votes per host, and a
second pass extracts each page's text using its host's winning paths. This finds a short article
even when another container on the page scores higher.

Votes are pre-aggregated within each task, and pages are shuffled only if the host lookup table is
too large to broadcast. Skewed hosts are then split across tasks. If a host has too many winning
paths to attach to each page, its pages are parsed once more and their container paths are joined
to the winning paths instead.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.arrays import to_strings
from cabcarbon.llm.frames import (
    limit_arrow_batch_size,
    checkpoint_and_cleanup,
    apply_arrow_udf,
)
from cabcarbon.llm.html_blocks import Container, Page
from cabcarbon.llm.urls import url_host
from cabcarbon.operators.joins import join_lookup

MIN_VOTES = 2

# Maximum winning paths attached to each page as an array. Hosts with more use a join on path.
_ATTACHED_PATHS = 8

# Score decay per ancestor level, which favours the innermost container holding the text.
_DECAY = 0.8

# Score multipliers for tags, classes and ids that indicate article content.
_NAME_WEIGHTS = {"article": 2.0, "entry": 2.0, "post": 2.0, "story": 2.0, "main": 1.3}

# Generic tags with no class or id are a weak signal. When several share a path, drop those scoring
# below this fraction of the highest score.
_BARE_STEPS = {"center", "div", "td"}
_SIBLING_SHARE = 0.25


def extract_main_text(
    pages: DataFrame,
    winners: DataFrame | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and its source ``content_path``.

    The text is the article's blocks in document order, joined by spaces, with character references
    decoded. It is empty for a null or empty page. A page with no host, or with none of its host's
    winning paths, falls back to its highest-scoring container. ``winners`` may be the output of
    ``winning_paths`` for an earlier crawl. Pages are parsed in full, duplicate rows are preserved,
    and other columns are ignored.
    """
    if winners is None:
        winners = checkpoint_and_cleanup(
            winning_paths(pages, url_column=url_column, html_column=html_column)
        )
    keyed_pages = limit_arrow_batch_size(pages).select(
        F.col(id_column).alias("page_id"),
        F.col(url_column).alias("url"),
        F.xxhash64(url_host(F.col(url_column))).alias("host"),
        F.col(html_column).cast("string").alias("html"),
    )
    content = apply_arrow_udf(
        _extract, F.struct("html", "paths"), "text string, content_path string"
    )
    return (
        _with_winning_paths(keyed_pages, winners.withColumn("host", F.xxhash64("host")))
        .select("page_id", "url", content.alias("content"))
        .select("page_id", "url", "content.*")
    )


def winning_paths(
    pages: DataFrame,
    min_votes: int = MIN_VOTES,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return one row per winning path, with its ``host``, hashed ``path`` and ``strength``.

    A path wins if it scores highest on at least ``min_votes`` pages and on at least half of the
    pages that contain it. Strength increases with that fraction; ties go to the lower hash.
    """
    host = url_host(F.col(url_column)).alias("host")
    host_pages = limit_arrow_batch_size(pages).select(
        host, F.col(html_column).cast("string").alias("html")
    )
    partial_counts = host_pages.filter("host <> ''").mapInArrow(
        _count_path_votes, "host string, path long, votes long, pages long"
    )
    strength = F.col("votes") / (F.col("pages") + 1)
    return (
        partial_counts.groupBy("host", "path")
        .agg(F.sum("votes").alias("votes"), F.sum("pages").alias("pages"))
        .filter((F.col("votes") >= min_votes) & (2 * F.col("votes") >= F.col("pages")))
        .select("host", "path", strength.alias("strength"))
    )


def _with_winning_paths(rows: DataFrame, winners: DataFrame) -> DataFrame:
    """Add a ``paths`` array, ordered so that a page's first match is its strongest winning path."""
    host_flags = winners.groupBy("host").agg(
        (F.count("*") > _ATTACHED_PATHS).alias("crowded")
    )
    overflow_hosts = checkpoint_and_cleanup(host_flags.filter("crowded"))
    inline_winners = join_lookup(winners, overflow_hosts, ["host"], "left").filter(
        "crowded IS NULL"
    )
    path_lists = inline_winners.groupBy("host").agg(
        F.sort_array(F.collect_list(_rank()))["path"].alias("paths")
    )
    # Hashing hosts and paths bounds the row width, so the row count bounds the broadcast size.
    host_lookup = checkpoint_and_cleanup(
        path_lists.unionByName(overflow_hosts, allowMissingColumns=True)
    )
    with_paths = join_lookup(rows, host_lookup, ["host"], "left").filter(
        "crowded IS NULL"
    )
    if overflow_hosts.isEmpty():
        return with_paths
    return with_paths.unionByName(
        _with_strongest_path(join_lookup(rows, overflow_hosts, ["host"]), winners)
    )


def _with_strongest_path(rows: DataFrame, winners: DataFrame) -> DataFrame:
    """Add ``paths`` containing only the page's strongest winning path, or null if none matches."""
    keyed_pages = rows.withColumn("digest", F.unhex(F.sha2("html", 256)))
    join_keys = ["host", "digest"]
    container_paths = apply_arrow_udf(_container_paths, F.col("html"), "array<long>")
    page_paths = checkpoint_and_cleanup(
        keyed_pages.select(*join_keys, container_paths.alias("own"))
    )
    page_paths = page_paths.select(*join_keys, F.explode("own").alias("path"))
    matches = join_lookup(page_paths, winners, ["host", "path"])
    best_paths = matches.groupBy(*join_keys).agg(
        F.array(F.min(_rank())["path"]).alias("paths")
    )
    return join_lookup(
        keyed_pages, checkpoint_and_cleanup(best_paths), join_keys, "left"
    ).drop("digest")


def _rank() -> Column:
    """Return a sort key that orders winning paths by descending strength, then by hash."""
    return F.struct((-F.col("strength")).alias("weakness"), "path")


def _container_paths(markups: pa.Array) -> pa.Array:
    paths = [
        list({container.path for container in Page(markup).containers})
        for markup in to_strings(markups)
    ]
    return pa.array(paths, pa.list_(pa.int64()))


def _score_containers(page: Page) -> list[float]:
    """Score each container by its amount of plain text, decayed by depth and weighted by name."""
    scores = {id(container): float(container.letters) for container in page.containers}
    for container in reversed(page.containers[1:]):
        scores[id(container.parent)] += _DECAY * scores[id(container)]
    return [
        scores[id(container)] * _weight(container.step) for container in page.containers
    ]


def _weight(step: str) -> float:
    return max(
        _NAME_WEIGHTS.get(name, 1.0) for name in step.replace("#", ".").split(".")
    )


def _count_path_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes, page_counts = Counter(), Counter()
        for host, markup in zip(to_strings(batch["host"]), to_strings(batch["html"])):
            if (page := Page(markup)).blocks:
                scores = _score_containers(page)
                votes[host, page.containers[scores.index(max(scores))].path] += 1
                page_counts.update(
                    {(host, container.path) for container in page.containers}
                )
        if page_counts:
            hosts, paths = zip(*page_counts)
            columns = [
                hosts,
                paths,
                [votes[key] for key in page_counts],
                list(page_counts.values()),
            ]
            yield pa.record_batch(columns, names=["host", "path", "votes", "pages"])


def _extract(rows: pa.Array) -> pa.Array:
    texts, paths = [], []
    for markup, winners in zip(
        to_strings(rows.field("html")), rows.field("paths").to_pylist()
    ):
        page = Page(markup)
        containers = _article_containers(page, winners or [])
        block_groups = (
            page.blocks[container.first_block : container.end_block]
            for container in containers
        )
        texts.append(" ".join(block for group in block_groups for block in group))
        paths.append(_format_path(containers[0]))
    columns = [pa.array(texts, pa.string()), pa.array(paths, pa.string())]
    return pa.StructArray.from_arrays(columns, ["text", "content_path"])


def _article_containers(page: Page, winners: Sequence[int]) -> list[Container]:
    scores = _score_containers(page)
    page_paths = {container.path for container in page.containers}
    fallback_path = page.containers[scores.index(max(scores))].path
    path = next((winner for winner in winners if winner in page_paths), fallback_path)
    matches = [
        (container, score)
        for container, score in zip(page.containers, scores)
        if container.path == path
    ]
    min_score = _SIBLING_SHARE * max(score for _, score in matches)
    return [
        container
        for container, score in matches
        if score >= min_score or container.step not in _BARE_STEPS
    ]


def _format_path(container: Container | None) -> str:
    steps = []
    while container:
        steps.append(container.step)
        container = container.parent
    return " > ".join(reversed(steps))
