"""Near-duplicate detection using bottom-k sketches, with every match verified on the full shingle sets.

1. Texts with identical word sequences are deduplicated into a single node.
2. Sketch values form an inverted index. Near duplicates share many values, so prefix filtering can drop
   a node's most frequent ones without losing a pair. Boilerplate alone therefore generates no candidates.
3. Each node is assigned to a bucket (`home`), keyed by the smallest node it shares a posting list with.
   Buckets are split into blocks of bounded size. Within a block, pairs are filtered by the union-sketch
   estimate and verified by exact Jaccard similarity. A few probe nodes (`scouts`) are replicated to all
   blocks of their bucket, which connects a very large cluster in linear time.
4. Posting lists whose nodes are still disconnected are searched tile by tile, using sketches only. A node
   with a candidate match in another block is sent to that block for verification.
5. Blocks emit spanning forests rather than pairs, and the clusters are their connected components.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from turnstile.llm.batches import map_groups, map_texts
from turnstile.llm.components import connected_components
from turnstile.llm.documents import document_key, to_keyed_rows
from turnstile.llm.sketches import SKETCH_SCHEMA, EMPTY_SLOT, ShingleSets, Similarity
from turnstile.operators.keyed import join_lookup, get_top_n_per_key
from turnstile.sources.scratch import materialize, materialized

BLOCK_SIZE = 256
# Texts with more shingles than this count as more than one slot toward the block size.
SHINGLES_PER_SLOT = 1000
NUM_PROBES = 4
# A pair is compared in its rarest shared posting list, as far as this many rarer values per node can determine.
NUM_RARER_VALUES = 4
# One match merges a candidate's whole cluster, so verification batches start at size one and grow by this factor.
BATCH_GROWTH_FACTOR = 32
UNION_FIND_SCHEMA = "label long, leader long, resident boolean"


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the cluster) and `kept` for each row.

    Null texts and texts without words have no shingles and match nothing. Duplicate rows get the
    same result. A row with a null id is kept only if every id in its cluster is null. `block_size`
    limits how much one task compares and does not affect the result.
    """
    return _assign_components(docs, similarity, block_size).select(
        "doc.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest id in each near-duplicate cluster."""
    duplicates = materialize(
        _assign_components(docs, similarity, BLOCK_SIZE)
        .filter("doc != first")
        .select("doc"),
        "near-copies",
    )
    return (
        get_top_n_per_key(to_keyed_rows(docs), ["doc"], ["doc"], 1)
        .join(duplicates, "doc", "left_anti")
        .select("row.*")
    )


def _assign_components(
    docs: DataFrame, similarity: Similarity, block_size: int
) -> DataFrame:
    texts = docs.select(document_key().alias("doc"), "text")
    summaries = texts.select(
        "doc", _compute_sketch(similarity).alias("summary")
    ).select("doc", "summary.*")
    with materialized(summaries, "sketches") as doc_sketches:
        doc_digests = materialize(doc_sketches.drop("sketch"), "members")
        unique_docs = (
            doc_digests.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(F.min("doc").alias("doc"))
        )
        nodes = materialize(
            unique_docs.withColumn("node", monotonically_increasing_id()), "nodes"
        )
        sketches = (
            doc_sketches.select("doc", "sketch")
            .join(nodes, "doc")
            .dropDuplicates(["doc"])
        )
        with materialized(
            sketches.select("node", "n_shingles", "sketch"), "node-sketches"
        ) as sketches:
            inverted_index = materialize(
                _build_inverted_index(sketches, similarity), "lists"
            )

    cluster_block = partial(_cluster_block, similarity=similarity)
    # Candidates grow with the corpus, so never broadcast them. A shuffle hash join also avoids sorting the texts.
    block_assignments = _assign_home_blocks(inverted_index, nodes, block_size).hint(
        "shuffle_hash"
    )
    candidate_texts = (
        block_assignments.join(texts, "doc").dropDuplicates(["doc"]).drop("doc")
    )
    with materialized(
        candidate_texts.withColumn("sketch", _compute_sketch(similarity)["sketch"]),
        "candidates",
    ) as candidates:
        home_edges = materialize(
            map_groups(
                _build_home_block_visits(candidates),
                ["block"],
                cluster_block,
                UNION_FIND_SCHEMA,
            ),
            "home-links",
        )
        labelled = candidates.join(
            home_edges.filter("resident")
            .select("label", "leader")
            .toDF("node", "label"),
            "node",
        )
        candidate_blocks = materialize(
            _visits(inverted_index, labelled, similarity, block_size), "visits"
        )
        comparisons = _schedule_block_comparisons(
            labelled, candidate_blocks, block_size
        ).join(candidates.select("node", "sketch", "text"), "node")
        cross_block_edges = map_groups(
            comparisons, ["block", "shift"], cluster_block, UNION_FIND_SCHEMA
        )
        roots = connected_components(
            materialize(
                home_edges.union(cross_block_edges).select("label", "leader"), "forests"
            )
        )

    node_roots = nodes.join(roots, "node", "left").select(
        "digest", "doc", coalesce("root", "node").alias("root")
    )
    canonical_docs = join_lookup(
        node_roots.drop("doc"),
        node_roots.groupBy("root").agg(F.min("doc").alias("first")),
        "root",
    )
    clustered = doc_digests.join(canonical_docs, "digest", "left").withColumn(
        "first", coalesce("first", "doc")
    )
    component_id = col("first.doc_id")
    return clustered.withColumns(
        {
            "component_id": component_id,
            "kept": component_id.eqNullSafe(col("doc.doc_id")),
        }
    )


def _compute_sketch(similarity: Similarity) -> Column:
    return map_texts(col("text"), similarity.summarise, SKETCH_SCHEMA)


def _build_inverted_index(sketches: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the prefix-filtered postings: `value`, `node` and the node's next `rarer` values.

    If two sketches share n values, the rarest of those has at least n - 1 more frequent values in
    both, so each node's n - 1 most frequent values need not be indexed.
    """
    size_based_overlap = floor((col("n_shingles") * similarity.percent + 99) / 100)
    is_small = 100 * col("n_shingles") < similarity.percent * similarity.sketch_size
    min_overlap = when(is_small, size_based_overlap).otherwise(
        similarity.least_shared()
    )
    postings = sketches.select(
        "node", min_overlap.alias("overlap"), explode("sketch").alias("value")
    )
    frequencies = postings.groupBy("value").count().filter("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "value")
    rarer_values = collect_list("value").over(
        frequency_window.rowsBetween(1, NUM_RARER_VALUES)
    )
    return (
        postings.join(frequencies.hint("rebalance").hint("shuffle_hash"), "value")
        .withColumns(
            {"place": row_number().over(frequency_window), "rarer": rarer_values}
        )
        .filter("place >= overlap")
        .select("value", "node", "rarer")
    )


def _required_partition_count(block_size: int) -> Column:
    return ceil(
        F.sum(greatest("n_shingles", lit(SHINGLES_PER_SLOT)))
        / (block_size * SHINGLES_PER_SLOT)
    )


def _hash_partition_id(parts: Column | str, by: str = "node") -> Column:
    return pmod(xxhash64(by), parts)


def _all_partition_ids(parts: str) -> Column:
    return sequence(lit(0), col(parts) - 1)


def _assign_home_blocks(
    lists: DataFrame, nodes: DataFrame, block_size: int
) -> DataFrame:
    anchors = (
        lists.groupBy("value")
        .agg(F.min("node").alias("anchor"), count("*").alias("size"))
        .filter("size > 1")
    )
    node_buckets = (
        join_lookup(lists, anchors, "value", "inner")
        .groupBy("node")
        .agg(F.min("anchor").alias("home"))
    )
    node_buckets = materialize(node_buckets.join(nodes.drop("digest"), "node"), "homes")
    probes = array(
        *(min_by("node", xxhash64("node", lit(seed))) for seed in range(NUM_PROBES))
    )
    bucket_plans = node_buckets.groupBy("home").agg(
        _required_partition_count(block_size).alias("parts"), probes.alias("scouts")
    )
    block_columns = {
        "block": xxhash64("home", _hash_partition_id("parts")),
        "is_scout": array_contains("scouts", col("node")),
    }
    return (
        join_lookup(node_buckets, bucket_plans, "home", "inner")
        .withColumns(block_columns)
        .drop("scouts")
    )


def _build_home_block_visits(candidates: DataFrame) -> DataFrame:
    bucket_blocks = transform(
        _all_partition_ids("parts"), lambda partition_id: xxhash64("home", partition_id)
    )
    target_blocks = when(col("is_scout"), bucket_blocks).otherwise(array("block"))
    return candidates.withColumn("visited", explode(target_blocks)).select(
        col("visited").alias("block"),
        col("node").alias("label"),
        (col("visited") == col("block")).alias("resident"),
        lit(True).alias("seeks"),
        col("is_scout").alias("leads"),
        "sketch",
        "text",
    )


def _visits(
    lists: DataFrame, labelled: DataFrame, similarity: Similarity, block_size: int
) -> DataFrame:
    """Return (`node`, `block`) pairs where the block holds a candidate match not yet connected to the node.

    Nodes that share a cluster, a block or their next rarer value need no comparison here. The largest
    such group (`circle`) in each posting list is therefore only searched against, and only the
    outliers (`stray_parts`) act as queries.
    """
    group_keys = array(
        xxhash64("label", lit("linked")),
        "block",
        coalesce(get("rarer", 0), xxhash64("node")),
    )
    postings = lists.join(labelled.select("node", "label", "block"), "node").withColumn(
        "circles", group_keys
    )
    grouped = postings.select(
        "value", posexplode("circles").alias("kind", "circle")
    ).groupBy("value", "kind", "circle")
    list_size = F.sum(when(col("kind") == 0, col("count")))
    max_group_size = F.max("count")
    list_plans = (
        grouped.count()
        .groupBy("value")
        .agg(
            F.max(struct("count", "circle"))["circle"].alias("main"),
            ceil((list_size - max_group_size) / block_size).alias("stray_parts"),
            ceil(max_group_size / block_size).alias("main_parts"),
        )
    )
    num_outlier_parts = col("stray_parts")
    part = col("part")
    # Partition by block so that a query node is compared against each block in a single tile.
    main_part = num_outlier_parts + _hash_partition_id("main_parts", by="block")
    assigned_part = when(array_contains("circles", col("main")), main_part).otherwise(
        _hash_partition_id(num_outlier_parts, by="block")
    )
    tiles = (
        join_lookup(postings, list_plans.filter("stray_parts > 0"), "value", "inner")
        .join(labelled.select("node", "sketch"), "node")
        .withColumn("part", assigned_part)
        .withColumn(
            "partners",
            when(
                part < num_outlier_parts, num_outlier_parts + col("main_parts")
            ).otherwise(num_outlier_parts),
        )
        .withColumn("partner", explode(_all_partition_ids("partners")))
        .withColumns(
            {"down": least(part, "partner"), "across": greatest(part, "partner")}
        )
        .select(
            "value",
            "down",
            "across",
            "part",
            "node",
            "label",
            "block",
            "rarer",
            "sketch",
        )
    )
    search_tile = partial(_find_candidate_blocks, similarity=similarity)
    return map_groups(
        tiles, ["value", "down", "across"], search_tile, "node long, block long"
    ).distinct()


def _schedule_block_comparisons(
    labelled: DataFrame, candidate_blocks: DataFrame, block_size: int
) -> DataFrame:
    """Split each block's incoming queries into block-sized batches (`shift`) and replicate its own nodes to each."""
    queries = labelled.drop("block").join(candidate_blocks, "node")
    batch_counts = (
        queries.groupBy("block")
        .agg(_required_partition_count(block_size).alias("shifts"))
        .hint("rebalance")
    )
    columns = ["node", "label", "block"]
    batch_id = pmod(xxhash64("node", "block"), "shifts").alias("shift")
    query_rows = queries.join(batch_counts, "block").select(
        *columns, batch_id, lit(True).alias("seeks")
    )
    target_rows = labelled.join(batch_counts, "block").select(
        *columns, explode(_all_partition_ids("shifts")), lit(False)
    )
    return query_rows.union(target_rows).withColumns(
        {"resident": ~col("seeks"), "leads": col("seeks")}
    )


def _find_candidate_blocks(tile: pa.Table, *, similarity: Similarity) -> pa.Table:
    part, node, label, block = (
        tile[name].to_numpy() for name in ("part", "node", "label", "block")
    )
    rarer_values = similarity.stack(tile["rarer"])[:, :NUM_RARER_VALUES]
    sketches = similarity.stack(tile["sketch"])
    min_overlap = similarity.least_shared()
    row_part = tile["down"][0].as_py()
    column_part = tile["across"][0].as_py()
    candidate_blocks = []
    for query in np.flatnonzero(part == row_part):
        is_target = (
            node < node[query] if row_part == column_part else part == column_part
        )
        targets = np.flatnonzero(
            is_target & (label != label[query]) & (block != block[query])
        )
        targets = targets[
            ~(
                rarer_values[targets, :, None]
                == rarer_values[query, rarer_values[query] != EMPTY_SLOT]
            ).any(axis=(1, 2))
        ]
        if len(targets):
            candidates = targets[
                similarity.plausible(sketches[query], sketches[targets], min_overlap)
            ]
            candidate_blocks += [
                (node[query], block_id) for block_id in set(block[candidates].tolist())
            ]
    return pa.table(
        dict(
            zip(
                ("node", "block"), np.array(candidate_blocks, np.int64).reshape(-1, 2).T
            )
        )
    )


def _cluster_block(block: pa.Table, *, similarity: Similarity) -> pa.Table:
    """Compare each query row (`seeks`) with the rows outside its cluster and return every row's root (`leader`)."""
    block = block.sort_by([("leads", "descending"), ("label", "ascending")])
    label = block["label"].to_numpy()
    shingle_sets = ShingleSets(block["text"], similarity)
    sketches = similarity.stack(block["sketch"])
    min_overlap = similarity.least_shared()
    _, first_rows, inverse = np.unique(label, return_index=True, return_inverse=True)
    roots = first_rows[inverse]
    for query in np.flatnonzero(block["seeks"].to_numpy()).tolist():
        targets = query + np.flatnonzero(roots[query:] != roots[query])
        if not len(targets):
            continue
        pending = targets[
            similarity.plausible(sketches[query], sketches[targets], min_overlap)
        ]
        batch_size = 1
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = batch_size * BATCH_GROWTH_FACTOR
            if len(matches := batch[shingle_sets.links(query, batch)]):
                merged_roots = np.append(roots[matches], roots[query])
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
                pending = pending[roots[pending] != roots[query]]
    return pa.table(
        {"label": label, "leader": label[roots], "resident": block["resident"]}
    )
