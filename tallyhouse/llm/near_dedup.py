"""Cluster near-duplicate documents using MinHash LSH, exact verification and connected components.

1. Compute a MinHash signature for each text. Deduplicate identical shingle sets into one node.
2. Bucket nodes by signature band. Merge buckets that have the same minimum node id (the hub), so
   near duplicates are compared once rather than once per band.
3. Split merged buckets into blocks of bounded size. Find edges within each block and to the hub,
   then compute connected components with large-star and small-star steps. This work is linear.
4. A multi-block bucket may still contain several components. Prune nodes with too many unique
   shingles to meet the threshold, which empties buckets caused by shared boilerplate. Compare the
   remaining nodes outside the largest component with all others, two blocks at a time, so no
   candidate edge is missed.

Candidate pairs are never materialized: a task returns at most one edge per input node.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from tallyhouse.llm.documents import document_key, pack_rows, unpack_rows
from tallyhouse.llm.minhash import MinHashSettings, ShingleSets, link_tile
from tallyhouse.llm.words import iter_chunks
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.frames import estimate_partition_count
from tallyhouse.operators.joins import flag_matches, lookup_join
from tallyhouse.sources.scratch import checkpoint_iteration, materialize, release

_TILE = ("hub", "low_block", "high_block")
_SEVERAL = -1


def find_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the minimum id in its component.

    `kept` is true when `component_id` is the row's own id. Null texts and texts without words match
    nothing. Rows with a null id are matched normally, but `component_id` is null only if no member
    has an id. Rows with the same id are distinguished by their text.
    """
    sketches = _sketch(docs, settings)
    nodes = _deduplicate_shingle_sets(sketches)
    buckets = _build_bucket_memberships(nodes, settings)
    representatives = _find_representatives(
        docs.select(document_key(), "text"), nodes, buckets, settings
    )
    release(nodes, buckets)
    clustered = lookup_join(
        sketches.drop("signature"), representatives, ["digest"], "left"
    )
    doc_id = col("document.doc_id")
    component_id = coalesce("leader", "document")["doc_id"]
    return clustered.select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep the row with the minimum id in each component, plus all rows without words.

    Ties between rows with the same id and text go to the lowest row hash. The corpus is shuffled
    once to isolate rows that have a duplicate or share a bucket. Only those rows are joined again.
    """
    sketches = _sketch(docs, settings)
    nodes = _deduplicate_shingle_sets(sketches)
    buckets = _build_bucket_memberships(nodes, settings)
    candidate_sketches = lookup_join(
        sketches, _filter_candidate_nodes(nodes, buckets), ["digest"], "semi"
    )
    flagged = flag_matches(
        pack_rows(docs, document_key()),
        candidate_sketches,
        {"document": "document"},
        "doubt",
    )
    rows = materialize(flagged, partition_by="doubt")
    release(sketches)

    candidates = rows.filter("doubt")
    representatives = _find_representatives(
        candidates.select("document", "row.text"), nodes, buckets, settings
    )
    release(nodes, buckets)
    representative_rows = lookup_join(
        candidates,
        representatives.select("leader").distinct(),
        {"document": "leader"},
        "semi",
    )
    row_hash = xxhash64(to_json("row"))
    deduplicated = representative_rows.groupBy("document").agg(
        min_by("row", row_hash).alias("row")
    )
    return unpack_rows(
        rows.filter("NOT doubt").select("row").union(deduplicated.select("row"))
    )


def _sketch(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    sketch_udf = arrow_udf(
        lambda texts: _sketch_texts(texts, settings),
        "n_shingles long, digest binary, signature binary",
    )
    sketches = docs.select(document_key(), sketch_udf("text").alias("sketch"))
    return materialize(sketches.select("document", "sketch.*"))


def _sketch_texts(texts: pa.Array, settings: MinHashSettings) -> pa.Array:
    sizes, digests, signatures = [], [], []
    for chunk in iter_chunks(texts):
        shingle_sets = ShingleSets.of([chunk], settings.shingle_words)
        sizes += shingle_sets.sizes.tolist()
        digests += map(np.ndarray.tobytes, shingle_sets.digests())
        signatures += map(np.ndarray.tobytes, shingle_sets.signatures(settings))
    return pa.StructArray.from_arrays(
        [
            pa.array(sizes, pa.int64()),
            *(pa.array(b, pa.binary()) for b in (digests, signatures)),
        ],
        ["n_shingles", "digest", "signature"],
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Materialize one `node` per shingle set, with its minimum document key and `copies` count."""
    first = F.min(struct("document", "n_shingles", "signature")).alias("first")
    # Materializing makes the generated node ids stable. Which set gets which id does not matter.
    return materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(first, count("*").alias("copies"))
        .select(
            "digest", "first.*", "copies", monotonically_increasing_id().alias("node")
        )
    )


def _filter_candidate_nodes(nodes: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return the nodes that represent multiple rows or share a bucket with another node."""
    projected = nodes.select("node", "digest", "document", "copies")
    return flag_matches(projected, buckets, {"node": "node"}, "in_cell").filter(
        "in_cell OR copies > 1"
    )


def _find_representatives(
    texts: DataFrame, nodes: DataFrame, buckets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Materialize each candidate `digest` with `leader`, its component's minimum document key."""
    candidates = materialize(
        _with_texts(lookup_join(nodes, buckets, ["node"], "semi"), texts)
    )
    roots = _find_connected_components(buckets, candidates, settings)
    members = _with_groups(_filter_candidate_nodes(nodes, buckets), roots)
    min_documents = members.groupBy("group").agg(F.min("document").alias("leader"))
    assignments = lookup_join(members, min_documents, ["group"]).select(
        "digest", "leader"
    )
    representatives = materialize(assignments.coalesce(estimate_partition_count(nodes)))
    release(candidates, roots)
    return representatives


def _build_bucket_memberships(nodes: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Materialize the distinct (`hub`, `node`) pairs of all LSH buckets with multiple nodes."""
    band_bytes = 2 * settings.rows
    band_hashes = (
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(settings.bands)
    )
    bucketed = nodes.select("node", explode(array(*band_hashes)).alias("bucket"))
    shared_buckets = (
        bucketed.groupBy("bucket")
        .agg(F.min("node").alias("hub"), count("*").alias("n"))
        .filter("n > 1")
    )
    memberships = (
        lookup_join(bucketed, shared_buckets, ["bucket"])
        .select("hub", "node")
        .distinct()
    )
    return materialize(memberships.coalesce(estimate_partition_count(nodes)))


def _with_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the `text` of each node's document, and its length `n_bytes`."""
    joined = lookup_join(texts, nodes, ["document"])
    return joined.dropDuplicates(["node"]).withColumn("n_bytes", octet_length("text"))


def _with_groups(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add `group`, the minimum node id known to be connected to each row's `node`."""
    joined = lookup_join(rows, roots, ["node"], "left")
    return joined.withColumn("group", coalesce("root", "node")).drop("root")


def _find_connected_components(
    buckets: DataFrame, candidates: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return each connected `node` with the `root` of its component."""
    with_sizes = lookup_join(buckets, candidates.select("node", "n_bytes"), ["node"])
    block_counts = with_sizes.groupBy("hub").agg(
        _required_block_count(col("n_bytes"), settings).alias("n_blocks")
    )
    n_partitions = estimate_partition_count(buckets)
    members = materialize(
        lookup_join(with_sizes, block_counts, ["hub"]).coalesce(n_partitions)
    )
    roots = connected_components(
        _links(_build_single_block_tiles(members), candidates, settings)
    )

    multi_block_members = members.filter("n_blocks > 1").select(
        "hub", "node", "n_bytes"
    )
    if not multi_block_members.isEmpty():
        texts = lookup_join(candidates, multi_block_members, ["node"], "semi")
        size_bounds = materialize(
            _compute_size_bounds(texts, settings).coalesce(n_partitions)
        )
        eligible = _with_groups(
            _filter_by_size_bounds(multi_block_members, size_bounds), roots
        )
        grouped = checkpoint_iteration(size_bounds, eligible.coalesce(n_partitions))
        tiles = checkpoint_iteration(grouped, _pairs_of_blocks(grouped, settings))
        new_edges = checkpoint_iteration(tiles, _links(tiles, candidates, settings))
        if not new_edges.isEmpty():
            previous_roots = roots
            roots = connected_components(roots.unionByName(new_edges))
            release(previous_roots)
        release(new_edges)
    release(members)
    return roots


def _required_block_count(n_bytes: Column, settings: MinHashSettings) -> Column:
    n_docs = count(n_bytes)
    min_blocks = greatest(
        n_docs / settings.block_documents, F.sum(n_bytes) / settings.block_bytes
    )
    return least(ceil(min_blocks), n_docs)


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("hub", "node"), n_blocks)


def _build_single_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating each hub across its bucket's tiles to connect them."""
    all_blocks = sequence(lit(0).cast("bigint"), col("n_blocks") - 1)
    assigned_block = array(_assign_block(col("n_blocks")))
    blocks = when(col("node") == col("hub"), all_blocks).otherwise(assigned_block)
    assignments = members.select("hub", "node", explode(blocks).alias("block"))
    return assignments.selectExpr(
        "*", "node AS `group`", "block AS low_block", "block AS high_block"
    )


def _compute_size_bounds(nodes: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return each `node`, its `size` and `reach`, the maximum set size it could match in `nodes`.

    Sets of sizes a and b have Jaccard similarity t only if they share (a + b) * t / (1 + t)
    shingles. A set's overlap is bounded by how many of its shingles also occur in another node.
    """

    def map_shingles_to_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node_ids = batch["node"].to_numpy()
            for chunk in iter_chunks(batch["text"], settings.block_bytes):
                shingle_sets = ShingleSets.of([chunk], settings.shingle_words)
                chunk_node_ids, node_ids = np.split(node_ids, [len(chunk)])
                shingles, first_idx, counts = np.unique(
                    shingle_sets.values, True, return_counts=True
                )
                owner_ids = np.where(
                    counts == 1,
                    np.repeat(chunk_node_ids, shingle_sets.sizes)[first_idx],
                    _SEVERAL,
                )
                yield pa.record_batch(
                    {"shingle": shingles.view(np.int64), "node": owner_ids}
                )

    unique_counts = (
        nodes.select("node", "text")
        .mapInArrow(map_shingles_to_nodes, "shingle long, node long")
        .groupBy("shingle")
        .agg(when(count("*") == 1, F.min("node")).alias("node"))
        .groupBy("node")
        .count()
    )
    percent = settings.min_percent
    max_size_expr = f"(n_shingles - coalesce(count, 0)) * {100 + percent} DIV {percent} - n_shingles"
    with_counts = lookup_join(
        nodes.select("node", "n_shingles"), unique_counts, ["node"], "left"
    )
    return with_counts.selectExpr(
        "node", "n_shingles AS size", f"{max_size_expr} AS reach"
    )


def _filter_by_size_bounds(members: DataFrame, size_bounds: DataFrame) -> DataFrame:
    """Keep members whose bucket has a compatible node: each `size` is within the other's `reach`.

    Rows are pre-aggregated, so the window processes one row per set size rather than per member.
    """
    with_bounds = lookup_join(members, size_bounds, ["node"])
    running_window = Window.partitionBy("hub").orderBy("bound")
    running_max = (
        with_bounds.selectExpr(
            "hub", "stack(2, size, reach, reach, NULL) AS (bound, offered)"
        )
        .groupBy("hub", "bound")
        .agg(F.max(F.max("offered")).over(running_window).alias("furthest"))
    )
    joined = lookup_join(with_bounds, running_max, {"hub": "hub", "reach": "bound"})
    return joined.filter("furthest >= size").select(members.columns)


def _pairs_of_blocks(members: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Build tiles comparing a bucket's minor components with each other and with its largest one.

    Within a bucket, blocks of the minor components are numbered before those of the largest.
    """
    largest_components = (
        members.groupBy("hub", "group")
        .count()
        .groupBy("hub")
        .agg(F.max(struct("count", "group"))["group"].alias("largest"))
    )
    is_minor = col("group") != col("largest")
    n_bytes = col("n_bytes")
    with_largest = lookup_join(members, largest_components, ["hub"])
    block_counts = with_largest.groupBy("hub").agg(
        _required_block_count(when(is_minor, n_bytes), settings).alias("stray_blocks"),
        _required_block_count(when(~is_minor, n_bytes), settings).alias("main_blocks"),
    )
    n_minor_blocks = col("stray_blocks")
    n_main_blocks = col("main_blocks")
    block = when(is_minor, _assign_block(n_minor_blocks)).otherwise(
        n_minor_blocks + _assign_block(n_main_blocks)
    )
    paired_blocks = sequence(
        lit(0).cast("bigint"),
        n_minor_blocks + when(is_minor, n_main_blocks).otherwise(0) - 1,
    )
    return (
        lookup_join(with_largest, block_counts.filter(n_minor_blocks > 0), ["hub"])
        .select(
            "hub",
            "node",
            "group",
            block.alias("block"),
            explode(paired_blocks).alias("partner"),
        )
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
        .drop("partner")
    )


def _links(
    tiles: DataFrame, candidates: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return (`node`, `root`) edges between groups, forming a spanning forest for each tile."""

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        shingle_sets = ShingleSets.of(
            [*iter_chunks(tile["text"].combine_chunks())], settings.shingle_words
        )
        signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), "<u2")
        groups = tile["group"].to_numpy()
        blocks = tile["block"].to_numpy()
        roots = link_tile(
            shingle_sets, signatures.reshape(len(tile), -1), groups, blocks, settings
        )
        edges = np.unique(np.column_stack([groups, roots])[groups != roots], axis=0)
        return pa.table({"node": edges[:, 0], "root": edges[:, 1]})

    joined = lookup_join(
        tiles, candidates.select("node", "signature", "text"), ["node"]
    )
    return joined.groupBy(*_TILE).applyInArrow(
        find_spanning_edges, "node long, root long"
    )
