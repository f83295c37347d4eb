"""Compute model features for each DOM node from its subtree, attributes, ancestors and siblings."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tallystar.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    to_utf8_bytes,
)
from tallystar.llm.pages.dom import HINT_FLAGS, KIND_IDS, Node

ARTICLE_HINTS = HINT_FLAGS["article"] | HINT_FLAGS["content"]

_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;!?")).astype(np.int32)
# Minimum number of non-link characters for a text run to count as prose.
_PROSE_CHARS = 40


class Forest:
    """Columnar DOM nodes for a batch of pages, with aggregations over subtrees and ancestor paths."""

    def __init__(self, pages: Sequence[Sequence[Node]]):
        self.nodes = [node for page in pages for node in page]
        self.offsets = lengths_to_offsets(np.array([len(page) for page in pages]))
        self.root = self.offsets[offsets_to_row_indices(self.offsets)]
        self.parent = np.maximum(self.column("parent"), 0) + self.root
        self.kind, self.hints = self.column("kind"), self.column("hints")
        depths = []
        for node, parent in enumerate(self.parent.tolist()):
            depths.append(0 if parent == node else depths[parent] + 1)
        self.depth = np.array(depths)
        self.levels = np.split(
            np.argsort(self.depth, kind="stable"),
            np.cumsum(np.bincount(self.depth))[:-1],
        )[1:]
        self.is_run = self.kind == KIND_IDS["run"]
        self.own_chars = np.array([len(node.text) for node in self.nodes])
        self.chars = self.below(self.own_chars)

    def column(self, name: str) -> np.ndarray:
        return np.array([getattr(node, name) for node in self.nodes])

    def is_kind(self, *names: str) -> np.ndarray:
        return np.isin(self.kind, [KIND_IDS[name] for name in names])

    def below(self, values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Aggregate ``values`` over each node's subtree."""
        values = values.astype(float)
        for level in reversed(self.levels):
            combine.at(values, self.parent[level], values[level])
        return values

    def above(self, values: np.ndarray, combine: np.ufunc = np.maximum) -> np.ndarray:
        """Aggregate ``values`` over each node and its ancestors."""
        values = values.astype(float)
        for level in self.levels:
            values[level] = combine(values[level], values[self.parent[level]])
        return values


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _sibling_features(forest: Forest, link_density: np.ndarray) -> list[np.ndarray]:
    """Over siblings with text, return the total and same-``look`` counts and each neighbour's size and link density."""
    node_indices = np.flatnonzero((forest.chars > 0) & (forest.depth > 0))
    node_indices = node_indices[np.argsort(forest.parent[node_indices], kind="stable")]
    parents = forest.parent[node_indices]
    signature_ids = (
        pa.array([forest.nodes[node].look for node in node_indices], pa.string())
        .dictionary_encode()
        .indices.to_numpy()
    )
    _, group_ids, group_sizes = np.unique(
        parents << 32 | signature_ids, return_inverse=True, return_counts=True
    )
    is_first = run_start_mask(parents)
    values = [np.bincount(parents)[parents], group_sizes[group_ids]]
    for feature in (forest.chars[node_indices], link_density[node_indices]):
        values += [
            np.where(is_first, -1, np.roll(feature, 1)),
            np.where(np.roll(is_first, -1), -1, np.roll(feature, -1)),
        ]
    columns = np.zeros((len(values), len(forest.nodes)))
    columns[:, node_indices] = values
    return list(columns)


def node_features(forest: Forest) -> np.ndarray:
    """Build a feature matrix with one row per feature and one column per node."""
    parent = forest.parent
    root = forest.root
    chars = forest.chars
    own_link_chars = forest.column("linked")
    text_bytes, offsets = to_utf8_bytes(
        pa.array([node.text for node in forest.nodes], pa.large_string())
    )
    non_link_chars = forest.own_chars - own_link_chars
    own_prose = non_link_chars * (non_link_chars >= _PROSE_CHARS)
    runs = forest.below(forest.is_run)
    prose = forest.below(own_prose)
    char_share = _ratio(chars, chars[root])
    prose_share = _ratio(prose, prose[root])
    link_density = _ratio(forest.below(own_link_chars), chars)
    fields = forest.below(forest.column("fields"))
    titles = forest.below(forest.is_kind("title") & (link_density < 0.5) & (chars > 0))
    punctuation_density = _ratio(
        forest.below(row_sums(_IS_PUNCTUATION[text_bytes], offsets)), chars
    )
    text_density = _ratio(chars, forest.below(forest.column("tags") + 1))
    sibling_features = _sibling_features(forest, link_density)

    # Containers exclude paragraphs, lists and table rows. Text is attributed to its innermost container.
    index = np.arange(len(chars))
    is_container = forest.is_kind(
        "article", "main", "header", "aside", "form", "division"
    )
    is_container |= forest.is_kind("cell") & (runs > 1)
    container = forest.above(index * is_container).astype(int)
    container_prose = np.bincount(container, own_prose, len(chars))
    relative_prose = _ratio(
        container_prose, forest.below(container_prose, np.maximum)[root]
    )
    outer_container = container[parent[container]]

    def get_nearest_value(mask: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the value of each node's nearest ancestor-or-self in ``mask``, or -1 if there is none."""
        ancestors = forest.above(np.where(mask, index, -1)).astype(int)
        return np.where(ancestors >= 0, values[ancestors], -1)

    def sum_preceding(values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values.astype(np.int64))
        return prefix_sums[:-1] - prefix_sums[root]

    is_article = forest.is_kind("article") | (forest.hints & HINT_FLAGS["article"] > 0)
    is_content = (
        is_article | forest.is_kind("main") | (forest.hints & ARTICLE_HINTS > 0)
    )
    is_frame = forest.is_kind("header") | (forest.hints & HINT_FLAGS["frame"] > 0)
    is_boilerplate = forest.is_kind("aside", "form") | (
        forest.hints & ~(ARTICLE_HINTS | HINT_FLAGS["frame"]) > 0
    )
    is_record = (
        (sibling_features[1] > 1)
        & (runs > 1)
        & forest.is_kind("division", "article", "item")
    )
    articles = forest.below(is_article)
    in_boilerplate = forest.above(is_boilerplate & (titles == 0))
    clean_prose = forest.below(own_prose * (1 - in_boilerplate))
    columns = [
        *(forest.kind == kind for kind in KIND_IDS.values()),
        *(forest.hints & hint > 0 for hint in HINT_FLAGS.values()),
        *sibling_features,
        *(
            forest.kind[parent],
            forest.kind[container],
            forest.depth,
            forest.depth - forest.depth[container],
            is_boilerplate,
            in_boilerplate,
        ),
        *(
            chars,
            runs,
            char_share,
            prose_share,
            link_density,
            fields,
            titles,
            punctuation_density,
            text_density,
            articles,
        ),
        *(
            _ratio(chars, runs),
            _ratio(chars, chars[parent]),
            _ratio(clean_prose, clean_prose[root]),
            link_density[parent],
        ),
        *(
            forest.below(relative_prose, np.maximum),
            forest.above(relative_prose),
            relative_prose[container],
            relative_prose[outer_container],
            articles[root],
            titles[root],
        ),
        *(
            feature[indices]
            for indices in (container, outer_container)
            for feature in (prose_share, link_density, runs, fields, titles)
        ),
        *(
            _ratio(forest.below(own_prose > 0), runs)[container],
            forest.below(forest.is_kind("heading"))[container],
        ),
        *(
            get_nearest_value(mask, prose_share)
            for mask in (is_article, is_content, is_frame, is_boilerplate, is_record)
        ),
        *(
            get_nearest_value(is_article, titles),
            get_nearest_value(forest.is_kind("article"), titles),
        ),
        forest.above(forest.is_kind("aside")),
        *(
            get_nearest_value(titles > 0, prose_share),
            get_nearest_value(titles > 0, link_density),
            get_nearest_value(titles > 0, relative_prose),
        ),
        forest.depth[container] - get_nearest_value(titles > 0, forest.depth),
        forest.above(np.where(is_article, index, -1))
        > forest.above(np.where(is_boilerplate, index, -1)),
        _ratio(sum_preceding(own_prose), prose[root]),
        sum_preceding(forest.is_kind("title") & (titles > 0)),
    ]
    return np.array(columns, np.float32)
