"""Score the branches of a page using its site style tree, with markup hints as a prior.

A branch's importance is the product of three factors between 0 and 1:

* Its *composite importance* in the style tree: how much its layout and text vary across pages.
* Its *relevance*. The main branch holds most of the page's *information*, meaning non-link words
  that are new on each page. A branch outside it needs information of its own to score.
* The markup priors on its path from the root. Priors above the article are ignored regardless of
  element names, and a declared article is trusted only if it outweighs the rest of the page.
"""

from dataclasses import dataclass
from statistics import fmean

from starlode.llm.dom import FURNITURE_PRIOR

# Controls how quickly a node's own layout outweighs its descendants as its style count grows.
ATTENUATION = 0.9

# Without a declared article, the main branch is the deepest one with this share of the information.
MAIN_CONTENT_SHARE = 2 / 3

# A branch outside the main branch is fully relevant once it has this many words of information,
# or this share of the main branch's information.
FULL_WORDS, FULL_SHARE = 40, 0.6


@dataclass(slots=True)
class Node:
    """A branch with the style tree statistics for its path. Nodes are listed after their ``parent``.

    If the path is not in the style tree, ``n_styles`` is null, and the words come from the page
    itself and all count as new.
    """

    path: int
    parent: int
    prior: float
    is_article: bool
    is_aside: bool
    has_text: bool
    has_headline: bool
    n_styles: int | None
    presentation: float | None
    content: float
    information: float


def compute_importances(nodes: list[Node]) -> list[float]:
    """Return the importance of every branch of a page."""
    subtree_info = [node.information for node in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        subtree_info[nodes[i].parent] += nodes[i].prior * subtree_info[i]
    article_idx = _find_dominant_article(nodes, subtree_info)
    main_idx = (
        _find_main_branch(nodes, subtree_info) if article_idx is None else article_idx
    )
    main_path, i = {0}, main_idx
    while i:
        main_path.add(i)
        i = nodes[i].parent

    def compute_relevance(node: Node, info: float) -> float:
        if article_idx is not None:
            return FURNITURE_PRIOR
        threshold = min(FULL_WORDS, FULL_SHARE * subtree_info[main_idx])
        return (
            1
            if node.n_styles is None or node.has_headline or info >= threshold
            else info / threshold
        )

    # Outside the main branch, a node uses the information of the whole side subtree it belongs to.
    priors, side_info, weights = [], [], []
    for i, node in enumerate(nodes):
        if i in main_path:
            priors.append(
                1
                if article_idx is not None or not i
                else priors[node.parent] * node.prior
            )
            side_info.append(None if i == main_idx else node.information)
        else:
            priors.append(priors[node.parent] * node.prior)
            is_side_root = node.parent in main_path and node.parent != main_idx
            side_info.append(
                subtree_info[i] if is_side_root else side_info[node.parent]
            )
        weights.append(
            priors[i]
            * (1 if side_info[i] is None else compute_relevance(node, side_info[i]))
        )
    return [
        weight * max_score
        for weight, max_score in zip(weights, _max_subtree_importances(nodes))
    ]


def _find_dominant_article(nodes: list[Node], subtree_info: list[float]) -> int | None:
    """Return the index of the top-scoring declared article that outweighs the rest of the page.

    Ties go to the first article. Returns ``None`` if no article qualifies.
    """
    aside_priors = [1.0]
    best_idx = None
    best_score = 0.0
    for i, (node, path_prior) in enumerate(zip(nodes[1:], _reaches(nodes)[1:]), 1):
        aside_priors.append(
            aside_priors[node.parent] * (node.prior if node.is_aside else 1)
        )
        score = aside_priors[i] * subtree_info[i]
        if (
            node.is_article
            and score > best_score
            and score + path_prior * subtree_info[i] >= subtree_info[0]
        ):
            best_idx, best_score = i, score
    return best_idx


def _find_main_branch(nodes: list[Node], subtree_info: list[float]) -> int:
    weighted_info = (
        path_prior * info for path_prior, info in zip(_reaches(nodes), subtree_info)
    )
    return max(
        (
            i
            for i, info in enumerate(weighted_info)
            if info > MAIN_CONTENT_SHARE * subtree_info[0]
        ),
        default=0,
    )


def _reaches(nodes: list[Node]) -> list[float]:
    """Return the cumulative product of priors on the path from the root to each branch."""
    path_priors = [1.0]
    for node in nodes[1:]:
        path_priors.append(path_priors[node.parent] * node.prior)
    return path_priors


def _max_subtree_importances(nodes: list[Node]) -> list[float]:
    """Return the maximum composite importance in each branch's subtree, computed bottom-up.

    Composite importance is a weighted average of a node's presentation importance and the mean
    importance of its text and children.
    """
    max_scores = [0.0] * len(nodes)
    child_scores = [[] for _ in nodes]
    for i, node in reversed(list(enumerate(nodes))):
        scores = child_scores[i] + [node.content] * node.has_text
        if not scores:
            continue
        composite = fmean(scores)
        if node.n_styles and child_scores[i]:
            child_weight = ATTENUATION**node.n_styles
            composite = (
                child_weight * composite + (1 - child_weight) * node.presentation
            )
        max_scores[i] = max(max_scores[i], composite, *scores)
        if i:
            max_scores[node.parent] = max(max_scores[node.parent], max_scores[i])
            child_scores[node.parent].append(composite)
    return max_scores
