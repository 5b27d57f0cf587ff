"""Extract the main text of web pages with boosted trees over DOM nodes.

The model predicts the log odds that each node contains main content. Classifying nodes
independently could keep a paragraph inside a dropped sidebar, so each page is decoded jointly:
exact inference finds the most likely labelling in which every kept node's parent is also kept.

Each page is read once and processed independently, with no shuffle.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from tallyhouse.llm import dom
from tallyhouse.llm.boosting import BoostedTrees, BoostingSettings
from tallyhouse.llm.node_features import extract_features, has_main_text
from tallyhouse.llm.words import iter_chunks

CHUNK_BYTES = 2 << 20


def train_extractor(
    labelled_df: DataFrame,
    max_pages: int = 2000,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Fit the model on up to `max_pages` of the `html` values in `labelled_df`, sampled by hash.

    Training pages must mark main content with `data-main="1"` and any boilerplate nested inside
    it with `data-main="0"`.
    """
    sample_df = (
        labelled_df.select("html").dropna().orderBy(xxhash64("html")).limit(max_pages)
    )
    nodes = dom.parse([page for (page,) in sample_df.collect()])
    if not any(nodes.labels.values()):
        raise ValueError(
            f'no labelled page has an element with {dom.LABEL_ATTRIBUTE}="1"'
        )
    return BoostedTrees.fit(extract_features(nodes), has_main_text(nodes), settings)


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add or replace the `text` column with the main text extracted from `html`.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space
    in document order. Pages that are null, empty or have no main content yield an empty string.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        texts = []
        for chunk in filter(len, iter_chunks(html_batch, CHUNK_BYTES)):
            nodes = dom.parse([chunk.text(index) for index in range(len(chunk))])
            texts += page_texts(
                nodes, decode(nodes.parents, model.log_odds(extract_features(nodes)))
            )
        return pa.array(texts, pa.string())

    return pages.withColumn("text", arrow_udf(extract_batch, "string")("html"))


def decode(parents: list[int], log_odds: np.ndarray) -> list[bool]:
    """Return the keep mask that maximizes total log odds and includes each kept node's ancestors."""
    gains = log_odds.tolist()
    for node in reversed(range(len(gains))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    keep_mask = []
    for node, (parent, gain) in enumerate(zip(parents, gains)):
        keep_mask.append(gain > 0 and (parent == node or keep_mask[parent]))
    return keep_mask


def page_texts(nodes: dom.Nodes, keep_mask: list[bool]) -> Iterator[str]:
    """Yield each page's text, built from the leaf nodes selected by `keep_mask`."""
    roots = [node for node, parent in enumerate(nodes.parents) if node == parent]
    for root, end in pairwise([*roots, len(keep_mask)]):
        parts, current_block = [], None
        for node in range(root, end):
            if keep_mask[node] and nodes.texts[node]:
                parts += " " * (nodes.blocks[node] != current_block), nodes.texts[node]
                current_block = nodes.blocks[node]
        yield " ".join("".join(parts).split())
