"""Pure-Python reference implementation of site style tree construction and pruning."""

import math
import re
from collections import Counter, defaultdict
from types import SimpleNamespace
from urllib.parse import urlsplit

from starlode.llm.dom import FURNITURE_PRIOR, MarkupHints, Page


def reference_extract_texts(rows, settings):
    sites, texts = defaultdict(dict), {}
    for page_id, url, html in rows:
        sites[urlsplit(url).hostname][page_id] = page = Page(html)
        for branch in page.branches:
            branch.declared = branch.declared if settings.use_markup else MarkupHints()
    for pages in sites.values():
        by_path = defaultdict(list)
        for page in {story(page): page for page in pages.values()}.values():
            for branch in page.branches:
                by_path[branch.path].append(branch)
        tree = {
            path: merge(group)
            for path, group in by_path.items()
            if len(group) >= settings.min_pages
        }
        for page_id, page in pages.items():
            texts[page_id] = prune_page(page, tree, settings) or prune_page(
                page, {}, settings
            )
    return texts


def blocks(branch):
    return [tuple(re.sub("[0-9]", "", text).split(" ")) for text in branch.texts]


def path_from_root(branch):
    return [*path_from_root(branch.parent), branch] if branch else []


def prior(branches):
    return math.prod(branch.declared.prior for branch in branches)


def story(page):
    weights, top_blocks = Counter(), []
    for branch in page.branches:
        for block in blocks(branch):
            weights[block] += len(block) * prior(path_from_root(branch))
    for block, _ in weights.most_common():
        if sum(weights[selected] for selected in top_blocks) < 0.8 * weights.total():
            top_blocks.append(block)
    return frozenset(top_blocks)


def features(block):
    if len(block) <= 4:
        return {("all", block, len(block))}
    return {
        ("first", block[:2], 2),
        ("last", block[-2:], 2),
        ("all", block, len(block) - 4),
    }


def merge(branches):
    def entropy(counts):
        return -sum(n / sum(counts) * math.log(n / sum(counts), base) for n in counts)

    base = max(len(branches), 2)
    styles = Counter(tuple(branch.style) for branch in branches)
    page_counts = Counter(
        x for b in branches for x in set().union(*map(features, blocks(b)))
    )
    weighted_entropy = sum(
        feature[2] * entropy([1] * n) for feature, n in page_counts.items()
    )
    novelty = 1 - weighted_entropy / max(sum(feature[2] for feature in page_counts), 1)
    n_words = sum(len(block) for branch in branches for block in blocks(branch))
    n_linked = sum(branch.n_linked for branch in branches)
    return SimpleNamespace(
        inherited=0.9 ** len(styles) if len(branches) > 1 else 1,
        presentation=entropy(styles.values()),
        content=novelty * (1 - n_linked / max(n_words, 1) / 2),
        information=round(novelty * (n_words - n_linked) / len(branches), 9),
    )


def prune_page(page, tree, settings):
    nodes = {
        branch: tree.get(branch.path) or merge([branch]) for branch in page.branches
    }

    def children(branch):
        return [child for child in page.branches if child.parent is branch]

    def subtree_info(branch):
        return nodes[branch].information + sum(
            prior([x]) * subtree_info(x) for x in children(branch)
        )

    def composite_scores(branch):
        """Return the branch's composite importance, then its subtree's scores; empty if no text."""
        node = nodes[branch]
        child_scores = list(filter(None, map(composite_scores, children(branch))))
        parts = [scores[0] for scores in child_scores] + [node.content] * bool(
            branch.texts
        )
        if not child_scores:
            return parts
        score = (
            node.inherited * sum(parts) / len(parts)
            + (1 - node.inherited) * node.presentation
        )
        return [score, *parts, *map(max, child_scores)]

    def article_score(branch):
        return subtree_info(branch) * prior(
            x for x in path_from_root(branch) if x.declared.is_aside
        )

    weighted_info = {
        branch: prior(path_from_root(branch)) * subtree_info(branch)
        for branch in page.branches
    }
    total = weighted_info[root := page.branches[0]]
    articles = [
        x
        for x in weighted_info
        if x.declared.is_article and 0 < article_score(x) >= total - weighted_info[x]
    ]
    dominant_branches = [
        branch for branch, info in weighted_info.items() if info > 2 / 3 * total
    ]
    main = (
        max(articles, key=article_score) if articles else [root, *dominant_branches][-1]
    )

    def importance(branch):
        side_path = [x for x in path_from_root(branch) if x not in path_from_root(main)]
        weight = prior(side_path if articles else path_from_root(branch)) * max(
            composite_scores(branch)
        )
        if main in path_from_root(branch):
            return weight
        if articles:
            return weight * FURNITURE_PRIOR
        if branch.path not in tree or {"h1", "h2"} & {branch.tag, *branch.style}:
            return weight
        information = (
            subtree_info(side_path[0]) if side_path else nodes[branch].information
        )
        return weight * min(1, information / min(40, 0.6 * subtree_info(main)))

    return " ".join(
        text for x, text in page.blocks if importance(x) >= settings.min_importance
    )
