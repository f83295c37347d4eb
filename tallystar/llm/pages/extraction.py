"""Extract the main text of web pages using gradient-boosted trees over DOM nodes.

The model predicts the log odds that each node contains main text. Decoding then selects the most likely node set
under two constraints: a selected node's parent must be selected, and a selected element must have a selected child.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import unpack_binary_array
from tallystar.llm.columns import apply_arrow_kernel, named, text_of, with_struct_fields
from tallystar.llm.pages.boosting import BoostedTrees, fit_boosted_trees
from tallystar.llm.pages.dom import HINT_FLAGS, parse
from tallystar.llm.pages.features import ARTICLE_HINTS, Forest, node_features
from tallystar.llm.pages.layouts import practice_page


def decode(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask of the node set that maximises total log odds under the parent and child constraints."""
    gains = np.where(forest.chars > 0, log_odds, -np.inf)
    best_child_gain = np.full(len(gains), -np.inf)
    for level in [*reversed(forest.levels), forest.offsets[:-1]]:
        elements = level[~forest.is_run[level]]
        gains[elements] += np.minimum(best_child_gain[elements], 0)
        children = level[forest.depth[level] > 0]
        np.add.at(gains, forest.parent[children], np.maximum(gains[children], 0))
        np.maximum.at(best_child_gain, forest.parent[children], gains[children])
    is_candidate = (gains > 0) | (forest.depth > 0) & (
        gains == best_child_gain[forest.parent]
    )
    return forest.above(is_candidate, np.minimum) > 0


def predict_main_texts(pages: Sequence[str], model: BoostedTrees) -> list[str]:
    forest = Forest([parse(page) for page in pages])
    runs = np.flatnonzero(
        decode(forest, model.log_odds(node_features(forest))) & forest.is_run
    )
    runs_by_page = np.split(runs, np.searchsorted(runs, forest.offsets[1:-1]))
    return [
        "\n".join(forest.nodes[run].text for run in page_runs.tolist())
        for page_runs in runs_by_page
    ]


def _main_text_runs_from_markup(forest: Forest) -> np.ndarray | None:
    """Return a mask of non-boilerplate runs in the page's ``article``, or None unless it is unique and has a title."""
    is_article = forest.is_kind("article")
    title_counts = forest.below(forest.is_kind("title"))
    if is_article.sum() != 1 or not title_counts[is_article].all():
        return None
    is_boilerplate = forest.is_kind("aside", "form") | (
        forest.hints & ~(ARTICLE_HINTS | HINT_FLAGS["frame"]) > 0
    )
    is_boilerplate |= forest.is_kind("list", "division") & (
        2 * forest.below(forest.column("linked")) > forest.chars
    )
    return forest.is_run & (
        forest.above(is_article) > forest.above(is_boilerplate & (title_counts == 0))
    )


def sample_labelled_nodes(
    html: str, main_text: str | None, max_nodes: int
) -> np.ndarray | None:
    """Return up to ``max_nodes`` feature rows with the label last, or None if the page cannot be labelled."""
    forest = Forest([parse(html)])
    lines = set((main_text or "").split("\n"))
    is_main_text = (
        _main_text_runs_from_markup(forest)
        if main_text is None
        else np.array([node.text in lines for node in forest.nodes])
    )
    if is_main_text is None:
        return None
    labels = forest.below(is_main_text & forest.is_run, np.maximum)
    sampled_indices = np.random.default_rng(0).permutation(
        np.flatnonzero(forest.chars)
    )[:max_nodes]
    return np.vstack([node_features(forest), labels], dtype=np.float32).T[
        sampled_indices
    ]


def fit_extractor(
    pages: DataFrame,
    html: str = "html",
    main_text: str | None = None,
    sample_pages: int = 300,
    practice_pages: int = 2000,
    max_nodes_per_page: int = 80,
    trees: int = 150,
    depth: int = 6,
) -> BoostedTrees:
    """Train the extractor on a bounded set of pages, using at most ``max_nodes_per_page`` labelled nodes from each.

    The training set has ``practice_pages`` synthetic pages and up to ``sample_pages`` distinct pages sampled by hash.
    Sampled pages are labelled from the ``main_text`` column where available, falling back to their ``article`` element
    if present. The synthetic pages ensure that an empty or unlabelled table still produces a working model.
    """
    main_text_col = named(main_text) if main_text else F.lit(None)
    candidates = pages.select(
        text_of(html).alias("html"), main_text_col.cast("string").alias("main_text")
    )
    candidates = candidates.withColumn("draw", F.xxhash64("html", "main_text"))
    sample_fraction = (2 * sample_pages + 10) / max(pages.count(), 1)
    sampled = (
        candidates.filter(F.col("draw") / 2.0**64 + 0.5 <= sample_fraction)
        .distinct()
        .orderBy("draw")
        .limit(sample_pages)
    )
    seeds = pages.sparkSession.range(practice_pages).toDF("draw")

    def label_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            page = (
                practice_page(row["draw"])
                if row["html"] is None
                else (row["html"], row["main_text"])
            )
            nodes = sample_labelled_nodes(*page, max_nodes_per_page)
            if nodes is not None:
                yield pa.record_batch(
                    {
                        "draw": [row["draw"]],
                        "rows": [len(nodes)],
                        "nodes": [nodes.tobytes()],
                    }
                )

    examples = sampled.unionByName(seeds, allowMissingColumns=True)
    examples = (
        examples.mapInArrow(label_pages, "draw bigint, rows bigint, nodes binary")
        .toArrow()
        .sort_by("draw")
    )
    num_nodes = sum(examples["rows"].to_pylist())
    if not num_nodes:
        raise ValueError(
            "there are neither practice pages nor labelled pages to learn from"
        )
    columns = np.ascontiguousarray(
        unpack_binary_array(examples["nodes"], np.float32).reshape(num_nodes, -1).T
    )
    return fit_boosted_trees(columns[:-1], columns[-1], trees, depth)


def extract_main_text(
    pages: DataFrame, model: BoostedTrees, html: str = "html", text: str = "text"
) -> DataFrame:
    """Add or replace ``text`` with the whole page's main text blocks, in order, one per line. Requires no shuffle.

    Character references are decoded, and whitespace within a block is collapsed to one space. Null or empty pages, and
    pages without main text, produce an empty string. Rows are processed independently, and any markup is accepted.
    """
    result_col = apply_arrow_kernel(
        lambda batch: [predict_main_texts(batch.to_pylist(), model)],
        f"`{text}` string",
        text_of(html),
    )
    return with_struct_fields(pages, result_col)
