"""Extract numeric features for each DOM node from its content, position and neighbours."""

import numpy as np

from tallyhouse.llm.dom import CUES, KINDS, Nodes


class Forest:
    """Vectorized, non-recursive aggregations over the DOM trees of multiple pages."""

    def __init__(self, nodes: Nodes):
        self.parents = np.array(nodes.parents, int)
        self.ends = np.array(nodes.ends, int)
        self.own = np.arange(len(self.parents))
        self.is_root = self.parents == self.own
        self.roots = self.nearest(self.is_root)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its descendants."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values, len(values) + 1)[:-1])

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over all preceding nodes in the same page."""
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self.roots]

    def of_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parents, values * ~self.is_root, len(values))

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in `mask`, falling back to the root."""
        ancestors = np.where(mask, self.own, self.parents)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors

    def best(self, values: np.ndarray) -> np.ndarray:
        """Return the argmax of `values` within each node's page. Ties go to the last node."""
        page_starts = np.flatnonzero(self.is_root)
        page_idx = np.cumsum(self.is_root) - 1
        is_max = values == np.maximum.reduceat(values, page_starts)[page_idx]
        return np.maximum.reduceat(self.own * is_max, page_starts)[page_idx]

    def holds(self, outer: np.ndarray, inner: np.ndarray) -> np.ndarray:
        return (outer <= inner) & (inner < self.ends[outer])


def extract_features(nodes: Nodes) -> np.ndarray:
    """Return a feature matrix of shape (n_features, n_nodes)."""
    tree = Forest(nodes)
    kinds = np.array(nodes.kinds)
    cues = np.array(nodes.cues)

    def is_kind(*names: str) -> np.ndarray:
        return np.isin(kinds, [KINDS.index(name) for name in names])

    def has_cue(*names: str) -> np.ndarray:
        return cues & sum(1 << CUES.index(name) for name in names) > 0

    def ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    node_chars = np.fromiter(map(len, map(str.strip, nodes.texts)), int, len(kinds))
    node_link_chars = np.minimum(nodes.link_chars, node_chars)
    chars = tree.below(node_chars)
    link_chars = tree.below(node_link_chars)
    subtree_size = tree.ends - tree.own
    page_share = ratio(chars, chars[tree.roots])
    link_density = ratio(link_chars, chars)
    n_titles = tree.below(is_kind("title"))
    n_landmarks = tree.below(is_kind("article", "main"))
    depth = tree.above(np.ones(len(kinds)))
    n_children = tree.of_children(np.ones(len(kinds)))
    parents = tree.parents
    grandparents = tree.parents[tree.parents]
    n_controls = tree.below(is_kind("control"))

    is_non_content = is_kind("furniture", "control", "unrendered") | has_cue("hidden")
    likely_boilerplate = (
        is_non_content
        | is_kind("header", "form")
        | has_cue(*CUES[1:]) & ~is_kind("page", "main")
    )
    likely_content = is_kind("article", "main") | has_cue("content")
    boilerplate_ancestor = tree.nearest(likely_boilerplate)
    content_ancestor = tree.nearest(likely_content)
    # A wrapper around the headline may have a name like "with-sidebar" without being boilerplate.
    n_excluded_ancestors = tree.above(
        is_non_content
        | likely_boilerplate & (n_titles == 0) & (tree.below(is_kind("main")) == 0)
    )

    # A page's top content candidate is the element with the most non-link text in its paragraphs.
    text_score = tree.of_children(
        (node_chars - node_link_chars) * np.where(n_excluded_ancestors > 0, 0.01, 1)
    )
    is_text_block = is_kind("paragraph", "title", "heading")
    content_score = text_score * ~is_text_block + tree.of_children(
        text_score * is_text_block
    )
    top_candidate = tree.best(content_score)
    is_content = likely_content & (n_excluded_ancestors == 0)
    has_title = (
        tree.of_children(
            is_kind("title") & (n_excluded_ancestors == 0) & (link_density < 0.5)
        )
        > 0
    )

    density = [
        chars,
        page_share,
        link_density,
        chars / subtree_size,
        subtree_size,
        n_children,
        n_controls,
        n_titles,
    ]
    density += [
        n_landmarks,
        tree.below(is_kind("paragraph")),
        ratio(content_score, content_score[top_candidate]),
    ]
    attributes = [*map(is_kind, KINDS), *map(has_cue, CUES)]
    ancestry = [
        depth,
        n_excluded_ancestors,
        tree.above(is_non_content),
        tree.above(likely_boilerplate),
        tree.above(is_content),
    ]
    ancestry += [
        tree.above(is_kind(kind))
        for kind in ("article", "main", "form", "title", "item")
    ]
    ancestry += [
        tree.above(has_cue("comment")),
        tree.above(has_title),
        tree.above(is_text_block),
    ]
    ancestry += [
        page_share[boilerplate_ancestor],
        n_titles[boilerplate_ancestor],
        n_landmarks[boilerplate_ancestor],
    ]
    ancestry += [
        depth[content_ancestor] - depth[boilerplate_ancestor],
        tree.holds(boilerplate_ancestor, top_candidate),
    ]
    ancestry += [
        tree.above(is_kind("article") & is_content),
        tree.holds(content_ancestor, top_candidate),
    ]
    siblings = [
        n_children[parents],
        ratio(chars, chars[parents]),
        ratio(chars, n_children)[parents],
    ]
    siblings += [link_density[parents], link_density[grandparents], chars[grandparents]]
    siblings += [n_controls[parents], n_controls[grandparents], tree.own == parents + 1]
    siblings += [
        tree.ends == tree.ends[parents],
        tree.of_children(is_text_block)[parents],
    ]
    position = [
        ratio(tree.before(node_chars), chars[tree.roots]),
        tree.before(is_kind("title")),
    ]
    position += [
        tree.holds(top_candidate, tree.own),
        tree.holds(tree.own, top_candidate),
        tree.own < top_candidate,
    ]
    position += [
        tree.holds(parents[top_candidate], tree.own),
        depth - depth[top_candidate],
        n_titles[tree.roots],
    ]
    position += [tree.below(is_content), tree.below(is_content)[tree.roots]]
    position += [tree.below(is_kind("article") & is_content)[tree.roots]]
    return np.array(
        [*density, *attributes, *ancestry, *siblings, *position], np.float32
    )


def has_main_text(nodes: Nodes) -> np.ndarray:
    """For labelled pages, return whether each node's subtree has text labelled as main content."""
    tree = Forest(nodes)
    labels = np.full(len(tree.own), -1)
    labels[list(nodes.labels)] = list(nodes.labels.values())
    is_text = np.array(nodes.kinds) == KINDS.index("text")
    return tree.below(is_text & (labels[tree.nearest(labels >= 0)] == 1)) > 0
