"""Main text extraction from web pages using site style trees (Yi, Liu and Li, 2003).

The pages of each host are merged into one tree. Each node records how much its layout and text vary
across pages, and how many novel words it contributes. :mod:`starlode.llm.importance` scores a page's
branches from these statistics, using markup hints as a prior, and low-scoring branches are pruned.

Merging is a count aggregation, so a host of any size is distributed across the cluster. Trees are
stored as a table of nodes, and each page is joined only to its own nodes. Pages are parsed twice,
once for the outline and once for the text, so raw HTML is never shuffled.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lit,
    lower,
    regexp_extract,
    sort_array,
    struct,
    trim,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starlode.llm.dom import Branch, MarkupHints, Page, fingerprint
from starlode.llm.importance import Node, compute_importances
from starlode.llm.tasks import map_in_chunks
from starlode.operators.ranking import top_per_key
from starlode.operators.skew import KeyStats, skew_join
from starlode.scratch import materialize, materialize_with_cleanup

_HOST_PATTERN = r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#]*@)?([^/:?#]+)"

# A block's prefix and suffix are separate features, to catch "Posted by ..." or "... comments".
EDGE_WORDS = 2

# Pages are near-duplicates if their longest blocks match, up to this fraction of their words.
MAIN_CONTENT_SHARE_FOR_FINGERPRINT = 0.8

# Exact duplicates of a page on the same host share a key, so they are scored once.
_PAGE_KEY = ["host", "digest"]
_PASSAGES_SCHEMA = "page_id long, url string, host string, digest long, paths array<long>, passages array<string>"
_BRANCH_TYPE = pa.struct(
    {
        "place": pa.int32(),
        "path": pa.int64(),
        "parent": pa.int32(),
        "prior": pa.float64(),
        "is_article": pa.bool_(),
        "is_aside": pa.bool_(),
        "has_headline": pa.bool_(),
        "style": pa.int64(),
        "n_words": pa.int64(),
        "n_linked": pa.int64(),
    }
)
_FEATURE_TYPE = pa.struct(
    {"path": pa.int64(), "feature": pa.int64(), "weight": pa.int64()}
)
_OUTLINES_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "digest": pa.int64(),
        "story": pa.int64(),
        "branches": pa.list_(_BRANCH_TYPE),
        "features": pa.list_(_FEATURE_TYPE),
    }
)


@dataclass(frozen=True)
class PruningSettings:
    """Settings for pruning branches that score below ``min_importance``.

    The tree contains the nodes that occur on at least ``min_pages`` pages, regardless of host size.
    If ``use_markup`` is false, no markup prior is applied and scores depend on the tree only.
    """

    min_importance: float = 0.45
    min_pages: int = 3
    use_markup: bool = True


def extract_main_text(
    pages: DataFrame, settings: PruningSettings = PruningSettings()
) -> DataFrame:
    """Return ``page_id, url, text`` for each ``page_id, url, html`` row; empty input is allowed.

    The text is the page's unpruned blocks in document order, with character references decoded and
    whitespace collapsed to single spaces. Null or empty HTML gives an empty text. A page is scored
    without the site tree if it has no host, or if the tree would prune all of its text. Duplicate
    rows get the same text. Pages are never split, so memory use is proportional to page size.
    """
    pages_with_hosts = _with_hosts(pages)

    def compute_pruned_paths() -> DataFrame:
        outlines = _build_outlines(pages_with_hosts, settings)
        nodes = materialize(_merge_outlines(outlines, settings)).drop("n_pages")
        page_branches = outlines.select(*_PAGE_KEY, inline("branches")).drop("style")
        joined = skew_join(
            materialize(page_branches.distinct()), nodes, ["host", "path"], "left"
        )
        branch = struct("place", *joined.drop("place", *_PAGE_KEY).columns)
        by_page = joined.groupBy(*_PAGE_KEY).agg(
            sort_array(collect_list(branch)).alias("branches")
        )
        find_paths = partial(_find_pruned_paths, settings)
        return map_in_chunks(
            by_page, find_paths, "host string, digest long, cuts array<long>", by="host"
        )

    # Nearly every page has pruned paths, so this table grows with the input; never broadcast it.
    pruned_paths = materialize_with_cleanup(
        pages.sparkSession, compute_pruned_paths
    ).hint("shuffle_hash")
    digest_stats = KeyStats.of(pages_with_hosts, "digest", min_size=2)
    passages = digest_stats.join(
        map_in_chunks(pages_with_hosts, _extract_passages, _PASSAGES_SCHEMA, by="html"),
        pruned_paths,
        "left",
        ["host"],
    )
    filter_expr = (
        "filter(passages, (text, at) -> array_contains(cuts, paths[at]) IS NOT TRUE)"
    )
    return passages.selectExpr(
        "page_id", "url", f"array_join({filter_expr}, ' ') AS text"
    )


def build_site_style_trees(
    pages: DataFrame, settings: PruningSettings = PruningSettings()
) -> DataFrame:
    """Return ``host, path, n_pages, n_styles, presentation, content, information`` per tree node.

    Near-duplicate pages count once. ``presentation`` is the entropy of a node's styles. ``content``
    is the fraction of its words that are novel on a page, based on feature entropy across its pages
    and discounted by up to half for link density. ``information`` is its number of novel, non-link
    words per page.
    """
    return _merge_outlines(_build_outlines(_with_hosts(pages), settings), settings)


def _with_hosts(pages: DataFrame) -> DataFrame:
    host = lower(regexp_extract(coalesce(trim("url"), lit("")), _HOST_PATTERN, 1))
    html = coalesce("html", lit(""))
    derived_columns = (
        host.alias("host"),
        html.alias("html"),
        xxhash64(html).alias("digest"),
    )
    return pages.select(col("page_id").cast("long"), "url", *derived_columns)


def _build_outlines(
    pages_with_hosts: DataFrame, settings: PruningSettings
) -> DataFrame:
    outline_batch = partial(_outline_pages, settings)
    schema = from_arrow_schema(_OUTLINES_SCHEMA)
    return materialize(
        map_in_chunks(
            pages_with_hosts.select(*_PAGE_KEY, "html"),
            outline_batch,
            schema,
            by="html",
        )
    )


def _merge_outlines(outlines: DataFrame, settings: PruningSettings) -> DataFrame:
    node_key = ["host", "path"]
    deduplicated = top_per_key(
        outlines.where("host != ''"), ["host", "story"], ["digest"], 1
    )
    layout_stats = (
        deduplicated.select("host", inline("branches"))
        .groupBy(*node_key, "style")
        .agg(
            expr("count(*) AS n"),
            *(F.sum(name).alias(name) for name in ("n_words", "n_linked")),
        )
        .groupBy(*node_key)
        .agg(
            expr("sum(n) AS n_pages"),
            expr("count(*) AS n_styles"),
            expr("sum(n * ln(n)) / sum(n) AS style_spread"),
            expr("sum(n_words - n_linked) / sum(n) AS n_plain"),
            expr(
                "coalesce(try_divide(sum(n_linked), sum(n_words)), 0) AS linked_share"
            ),
        )
        .where(f"n_pages >= {max(settings.min_pages, 2)}")
    )
    text_stats = (
        deduplicated.select("host", inline("features"))
        .groupBy(*node_key, "feature", "weight")
        .count()
        .groupBy(*node_key)
        .agg(expr("sum(weight * ln(count)) / sum(weight) AS text_spread"))
    )
    novelty_expr = "(1 - coalesce(text_spread, 0) / ln(n_pages))"
    return layout_stats.join(text_stats, node_key, "left").selectExpr(
        *node_key,
        "n_pages",
        "n_styles",
        "round(1 - style_spread / ln(n_pages), 9) AS presentation",
        f"round({novelty_expr} * (1 - linked_share / 2), 9) AS content",
        f"round({novelty_expr} * n_plain, 9) AS information",
    )


def _outline_pages(
    settings: PruningSettings, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield one outline row per page, with its structure and hashed features but no text."""
    content_fingerprints = []
    outlines = []
    features = []
    for html in batch["html"].to_pylist():
        branches = Page(html).branches
        index_by_branch = {branch: index for index, branch in enumerate(branches)}
        outlines.append([])
        features.append([])
        block_weights = Counter()
        cumulative_priors = {None: 1.0}
        for index, b in enumerate(branches):
            hints = b.declared if settings.use_markup else MarkupHints()
            cumulative_priors[b] = cumulative_priors[b.parent] * hints.prior
            branch_features, n_words = _extract_branch_features(
                b, block_weights, cumulative_priors[b]
            )
            features[-1] += [
                (b.path, feature, weight) for feature, weight in branch_features
            ]
            has_headline = b.tag in ("h1", "h2") or "h1" in b.style or "h2" in b.style
            style_and_counts = (
                fingerprint(",".join(b.style)),
                n_words,
                min(b.n_linked, n_words),
            )
            parent_index = index_by_branch.get(b.parent, 0)
            outlines[-1].append(
                (index, b.path, parent_index, *hints, has_headline, *style_and_counts)
            )
        content_fingerprints.append(_content_fingerprint(block_weights))
    columns = [batch["host"], batch["digest"], content_fingerprints, outlines, features]
    yield pa.record_batch(columns, schema=_OUTLINES_SCHEMA)


def _extract_branch_features(
    branch: Branch, block_weights: Counter, prior: float
) -> tuple[set[tuple[int, int]], int]:
    """Return a branch's ``(feature hash, word count)`` pairs and total word count, ignoring digits.

    Also adds each block to ``block_weights`` in place, weighted by its word count times ``prior``.
    """
    features, n_words = set(), 0
    for text in branch.texts:
        block = text.encode().translate(None, b"0123456789")
        words = block.split(b" ")
        block_hash = fingerprint(block)
        block_weights[block_hash] += prior * len(words)
        n_words += len(words)
        if len(words) > 2 * EDGE_WORDS:
            edges = [*words[:EDGE_WORDS], b""], [b"", *words[-EDGE_WORDS:]]
            features.update(
                (fingerprint(b" ".join(edge)), EDGE_WORDS) for edge in edges
            )
            features.add((block_hash, len(words) - 2 * EDGE_WORDS))
        else:
            features.add((block_hash, len(words)))
    return features, n_words


def _content_fingerprint(block_weights: Counter) -> int:
    """Hash a page's highest-weighted blocks, so that near-duplicates get the same fingerprint."""
    content_hash = 0
    remaining_weight = MAIN_CONTENT_SHARE_FOR_FINGERPRINT * block_weights.total()
    for weight, block_hash in sorted(
        zip(block_weights.values(), block_weights), reverse=True
    ):
        if remaining_weight <= 0:
            break
        content_hash = content_hash ^ block_hash
        remaining_weight = remaining_weight - weight
    return content_hash


def _find_pruned_paths(
    settings: PruningSettings, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the paths of each page's low-importance text, omitting pages with nothing to prune."""

    def find_low_importance_paths(nodes: list[Node]) -> list[int]:
        scored_nodes = zip(nodes, compute_importances(nodes))
        return [
            node.path
            for node, score in scored_nodes
            if node.has_text and score < settings.min_importance
        ]

    pruned_paths = []
    for outline in batch["branches"]:
        local_nodes, site_nodes = zip(
            *map(_build_local_and_site_nodes, outline.as_py())
        )
        paths = find_low_importance_paths(site_nodes)
        prunes_all_text = len(paths) == sum(node.has_text for node in local_nodes)
        pruned_paths.append(
            (find_low_importance_paths(local_nodes) if prunes_all_text else paths)
            or None
        )
    column = pa.array(pruned_paths, pa.list_(pa.int64()))
    yield batch.select(_PAGE_KEY).append_column("cuts", column).filter(
        column.is_valid()
    )


def _build_local_and_site_nodes(branch: dict) -> tuple[Node, Node]:
    """Return a branch's node with page-level statistics, and with site-level ones if available."""
    n_words = branch["n_words"]
    n_linked = branch["n_linked"]
    local_node = Node(
        *(
            branch[name]
            for name in ("path", "parent", "prior", "is_article", "is_aside")
        ),
        has_text=n_words > 0,
        has_headline=branch["has_headline"],
        n_styles=None,
        presentation=None,
        content=1 - n_linked / max(n_words, 1) / 2,
        information=n_words - n_linked,
    )
    site_stats = {
        name: branch[name]
        for name in ("n_styles", "presentation", "content", "information")
    }
    return local_node, (
        replace(local_node, **site_stats) if site_stats["n_styles"] else local_node
    )


def _extract_passages(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split each page's text into passages at branch boundaries, recording each passage's path."""
    paths, passages = [], []
    for html in batch["html"].to_pylist():
        runs = groupby(Page(html).blocks, lambda block: block[0].path)
        page_passages = [
            (path, " ".join(text for _, text in run)) for path, run in runs
        ]
        paths.append([path for path, _ in page_passages])
        passages.append([text for _, text in page_passages])
    batch_with_paths = batch.drop_columns("html").append_column(
        "paths", pa.array(paths, pa.list_(pa.int64()))
    )
    yield batch_with_paths.append_column(
        "passages", pa.array(passages, pa.list_(pa.string()))
    )
