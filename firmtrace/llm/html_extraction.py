"""Extract the main text of web pages using site style trees.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003). All pages from a
host are merged into one tree. Template boilerplate has the same style and text on every page, so a branch's
importance is scored by how much its content and presentation vary across pages.

The tree is a DataFrame with one row per host and branch, built with aggregations so that no task has to hold
an entire site in memory. Pages with the same branches share a layout, and each layout is pruned once.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    get,
    inline,
    length,
    lit,
    log,
    log1p,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from firmtrace.llm.batches import map_text_batches
from firmtrace.llm.page_outline import (
    ARTICLE,
    ARTICLE_LABEL,
    FURNITURE,
    FURNITURE_LABEL,
    OUTLINE_SCHEMA,
    outline,
)
from firmtrace.llm.shuffles import stored

_HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?+(?:[^/?#@]*+@)?+([^/?#:]*+)"
# Maximum fraction of the gap between a branch's content score and 1 that varied presentation can make up.
_PRESENTATION_WEIGHT = 0.25


class Branch(NamedTuple):
    """A layout branch with its site-level statistics. ``chars`` is the length of its direct text per page."""

    index: int
    parent: int
    mark: int
    has_title: bool
    chars: float
    content: float
    presentation: float


def extract_main_text(pages: DataFrame, min_importance: float = 0.4) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's ``html``, one block per line.

    Character references are decoded and whitespace within a block is collapsed. A branch is pruned if its
    importance is below ``min_importance`` times that of the page's highest-weighted text. Links and elements
    marked up as boilerplate start with zero importance, because ads and user comments vary as much as
    articles do, and a single-page site has no other pages to compare against.

    Pages are parsed in full, even if long, deeply nested or malformed. Null or empty HTML produces empty text,
    and a page without a host is treated as its own site. Duplicate rows and null ids are preserved. Empty input
    produces an empty result. Extra columns are ignored regardless of their names.
    """
    host = nullif(lower(regexp_extract("url", _HOST, 1)), lit(""))
    outlines = map_text_batches(
        lambda: lambda texts: list(map(outline, texts.to_pylist())),
        OUTLINE_SCHEMA,
        "html",
    )
    parsed_pages = pages.select(
        "page_id",
        "url",
        xxhash64(coalesce(host, "html")).alias("site"),
        outlines.alias("page"),
    )
    parsed_pages = stored(
        parsed_pages.select(
            "page_id",
            "url",
            "site",
            "page.*",
            xxhash64("page.branches").alias("layout"),
        )
    )

    @arrow_udf("array<boolean>")
    def compute_keep_masks(layouts: pa.Array) -> pa.Array:
        trees = ([Branch(**branch) for branch in layout.as_py()] for layout in layouts)
        return pa.array(
            [flag_main_content(tree, min_importance) for tree in trees],
            pa.list_(pa.bool_()),
        )

    keep_masks = (
        parsed_pages.select("site", "layout", "branches")
        .dropDuplicates(["site", "layout"])
        .select("site", "layout", posexplode("branches").alias("index", "branch"))
        .select("site", "layout", "index", "branch.*")
        .join(stored(_build_style_tree(parsed_pages)), ["site", "path"])
        .groupBy("site", "layout")
        .agg(sort_array(collect_list(struct(*Branch._fields))).alias("tree"))
        .select("site", "layout", compute_keep_masks("tree").alias("kept"))
    )
    content_blocks = F.filter("blocks", lambda block: get("kept", block["branch"]))
    return parsed_pages.join(stored(keep_masks), ["site", "layout"]).select(
        "page_id", "url", concat_ws("\n", content_blocks["text"]).alias("text")
    )


def _build_style_tree(parsed_pages: DataFrame) -> DataFrame:
    """Compute direct ``chars`` per page and ``content`` and ``presentation`` scores for each ``site`` and ``path``.

    The presentation score is the entropy of a branch's styles. The content score is one minus the length-weighted
    mean entropy of its blocks across pages. The log base is the page count plus one, to discount small samples.
    """
    style_stats = (
        parsed_pages.select(
            "site", col("branches.path").alias("path"), col("styles").alias("style")
        )
        .select("site", inline(arrays_zip("path", "style")))
        .groupBy("site", "path", "style")
        .count()
        .groupBy("site", "path")
        .agg(
            F.sum("count").alias("pages"),
            F.sum(col("count") * log("count")).alias("sameness"),
        )
    )
    features = transform(
        "blocks",
        lambda block: struct(
            get("branches", block["branch"])["path"].alias("path"),
            xxhash64(block["text"]).alias("feature"),
            length(block["text"]).alias("chars"),
            block["link_chars"].alias("link_chars"),
        ),
    )
    sorted_features = parsed_pages.select(
        "site", sort_array(features).alias("features")
    )
    distinct_page_features = F.filter(
        "features", lambda feature, i: ~feature.eqNullSafe(get("features", i - 1))
    )
    content_stats = (
        sorted_features.select("site", inline(distinct_page_features))
        .groupBy("site", "path", "feature")
        .agg(
            log(count("*")).alias("entropy"),
            F.sum("chars").alias("chars"),
            F.sum(col("chars") - col("link_chars")).alias("prose"),
        )
        .groupBy("site", "path")
        .agg(
            F.sum("chars").alias("chars"),
            F.sum("prose").alias("prose"),
            F.sum(col("prose") * col("entropy")).alias("repeated"),
        )
    )
    n_pages = col("pages")
    entropy_normalizer = log1p("pages")
    tree = style_stats.join(content_stats, ["site", "path"], "left").select(
        "site",
        "path",
        (col("chars") / n_pages).alias("chars"),
        ((col("prose") - col("repeated") / entropy_normalizer) / col("chars")).alias(
            "content"
        ),
        ((log(n_pages) - col("sameness") / n_pages) / entropy_normalizer).alias(
            "presentation"
        ),
    )
    return tree.fillna(0.0, ["chars", "content"])


def flag_main_content(tree: Sequence[Branch], min_importance: float) -> list[bool]:
    """Flag each branch whose direct text is part of the main content."""
    is_boilerplate = _flag_boilerplate(tree)
    char_counts = [
        0.0 if is_boilerplate[branch.index] else branch.chars for branch in tree
    ]
    weights = [n_chars * branch.content for n_chars, branch in zip(char_counts, tree)]
    contains_title = _propagate_to_ancestors(
        tree, [branch.has_title and not is_boilerplate[branch.index] for branch in tree]
    )
    in_article = _propagate_to_descendants(
        tree,
        [branch.mark == ARTICLE and contains_title[branch.index] for branch in tree],
    )
    main_branch = max(
        tree, key=lambda branch: (in_article[branch.index], weights[branch.index])
    )
    threshold = min_importance * main_branch.content

    importance = [0.0] * len(tree)
    for branch in reversed(tree[1:]):
        subtree_score = (
            weights[branch.index] / char_counts[branch.index]
            if char_counts[branch.index]
            else 0.0
        )
        importance[branch.index] = (
            subtree_score
            + _PRESENTATION_WEIGHT * branch.presentation * (1 - subtree_score)
        )
        char_counts[branch.parent] += char_counts[branch.index]
        weights[branch.parent] += char_counts[branch.index] * importance[branch.index]

    article_root = _find_article_branch(tree, main_branch, contains_title)
    main_path = {branch.index for branch in _path_to_root(tree, main_branch)}
    is_retained = [False] * len(tree)
    for branch in tree:
        is_important = (
            branch.index in main_path or importance[branch.index] >= threshold
        )
        is_retained[branch.index] = branch is article_root or (
            is_retained[branch.parent] and is_important
        )
    return [
        is_retained[branch.index]
        and not is_boilerplate[branch.index]
        and branch.content >= threshold
        for branch in tree
    ]


def _flag_boilerplate(tree: Sequence[Branch]) -> list[bool]:
    """Flag branches within boilerplate. A form or labelled element around the only title is exempt as a wrapper."""
    is_marked = [branch.mark in (FURNITURE, FURNITURE_LABEL) for branch in tree]
    in_boilerplate = _propagate_to_descendants(tree, is_marked)
    in_boilerplate_tag = _propagate_to_descendants(
        tree, [branch.mark == FURNITURE for branch in tree]
    )
    title_branches = [
        branch
        for branch in tree
        if branch.has_title and not in_boilerplate_tag[branch.index]
    ]
    article_branches = [
        branch for branch in tree if branch.has_title or branch.mark == ARTICLE
    ]
    if not title_branches or not all(
        in_boilerplate[branch.index] for branch in article_branches
    ):
        return in_boilerplate
    main_branch = max(
        tree,
        key=lambda branch: (
            0 if in_boilerplate_tag[branch.index] else branch.chars * branch.content
        ),
    )
    wrappers = set(_path_to_root(tree, title_branches[0])) & set(
        _path_to_root(tree, main_branch)
    )
    return _propagate_to_descendants(
        tree, [is_marked[branch.index] and branch not in wrappers for branch in tree]
    )


def _find_article_branch(
    tree: Sequence[Branch], main_branch: Branch, contains_title: Sequence[bool]
) -> Branch:
    """Return the nearest branch at or above ``main_branch`` that contains a title or is tagged as an article.

    Fall back to the outermost one labelled as an article, then to the root.
    """
    ancestors = _path_to_root(tree, main_branch)
    candidates = [
        branch
        for branch in ancestors
        if branch.mark == ARTICLE or contains_title[branch.index]
    ]
    fallbacks = [
        branch for branch in reversed(ancestors) if branch.mark == ARTICLE_LABEL
    ]
    return [*candidates, *fallbacks, tree[0]][0]


def _propagate_to_descendants(
    tree: Sequence[Branch], flags: Sequence[bool]
) -> list[bool]:
    """Return whether each branch or any of its ancestors is set in ``flags``."""
    propagated = list(flags)
    for branch in tree[1:]:
        propagated[branch.index] |= propagated[branch.parent]
    return propagated


def _propagate_to_ancestors(
    tree: Sequence[Branch], flags: Sequence[bool]
) -> list[bool]:
    """Return whether each branch or any of its descendants is set in ``flags``."""
    propagated = list(flags)
    for branch in reversed(tree[1:]):
        propagated[branch.parent] |= propagated[branch.index]
    return propagated


def _path_to_root(tree: Sequence[Branch], branch: Branch) -> list[Branch]:
    """Return ``branch`` and its ancestors, nearest first."""
    path = [branch]
    while path[-1].parent >= 0:
        path.append(tree[path[-1].parent])
    return path
