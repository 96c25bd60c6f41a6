"""Group near-duplicate documents with MinHash LSH.

LSH bands generate candidate pairs, b-bit signatures filter them, and exact Jaccard similarity verifies them.

Documents with the same words are first deduplicated into one *node*. Pairs are never materialised as rows. The members
of a bucket are compared in *tiles* of bounded size: first by signature, to find those with a candidate match, and then,
for those only, by full text. A tile skips pairs that are already connected, so it emits fewer edges than it has members.

A bucket too large for one tile is split into blocks, and the first pass compares members only within a block. That is
enough to connect a large group of near duplicates at linear cost. A second pass covers the remaining pairs: in each
oversized bucket, the members outside its largest component are compared with all others. If there are very many of
these, as when unrelated documents share a passage, counting shared shingles first prunes those that cannot reach the
threshold.
"""

import hashlib
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxdesk.llm.components import connected_components, map_to_components
from paxdesk.llm.frames import (
    row_key,
    stored,
    unused_column_name,
    utf8,
    with_struct_fields,
)
from paxdesk.llm.minhash import MinHash, words_of
from paxdesk.llm.tasks import make_batch_udf, map_groups, to_matrix, run_bounds

# Target number of members per block. To bound memory, a long text counts as one member per _SHINGLES_PER_MEMBER shingles.
BLOCK_MEMBERS = 256
_SHINGLES_PER_MEMBER = 1_000

# Replicating a signature to this many tiles costs about as much as counting a text's shingles across the cluster.
WIDE_BUCKET_BLOCKS = 32


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    minhash: MinHash = MinHash(),
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Return one row per document with its id, ``n_shingles``, ``component_id`` and ``kept``. Other columns are dropped.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` is true if the document has
    that id. A null text or one without words has no shingles and no edges. Duplicate input rows produce identical output
    rows. Null ids sort last. ``block_members`` affects how the work is partitioned, not the result.
    """
    return _with_representatives(
        docs, id_column, text_column, minhash, block_members
    ).select(
        F.col("own.id").alias(id_column),
        "n_shingles",
        F.col("leader.id").alias("component_id"),
        F.col("own.id").eqNullSafe(F.col("leader.id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each of the ``near_duplicate_groups``. Columns are unchanged.

    Rows with the same id and text are deduplicated even if they have no words.
    """
    key_column = unused_column_name(docs)
    assignments = _with_representatives(
        docs, id_column, text_column, minhash, BLOCK_MEMBERS
    )
    duplicate_keys = stored(
        assignments.filter("own.row != leader.row")
        .select(F.col("own.row").alias(key_column))
        .distinct()
    )
    distinct_docs = docs.withColumn(
        key_column, row_key(id_column, text_column)
    ).dropDuplicates([key_column])
    return distinct_docs.join(duplicate_keys, key_column, "left_anti").drop(key_column)


def _with_representatives(
    docs: DataFrame, id_column: str, text_column: str, minhash: MinHash, block: int
) -> DataFrame:
    """Return each document's ``n_shingles``, its id and row key (``own``), and its group representative's (``leader``)."""
    doc_key = F.struct(
        F.col(id_column).isNull().alias("nameless"),
        F.col(id_column).alias("id"),
        row_key(id_column, text_column).alias("row"),
    )
    texts = docs.select(doc_key.alias("own"), utf8(text_column).alias("data"))
    schema = "words binary, n_shingles long, buckets array<long>, signature binary"
    sketch_udf = make_batch_udf(
        docs.sparkSession, partial(_compute_sketches, minhash), schema
    )
    sketches = stored(with_struct_fields(texts, sketch_udf("data")).drop("data"))

    agg_exprs = [
        F.first(name).alias(name) for name in ("n_shingles", "buckets", "signature")
    ]
    nodes = (
        sketches.filter("n_shingles > 0")
        .groupBy("words")
        .agg(F.min("own").alias("first"), *agg_exprs)
    )
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()))

    components = _find_components(nodes, texts, minhash, block)
    labelled_nodes = stored(
        map_to_components(
            nodes.selectExpr("words", "first", "node AS component"),
            "component",
            components,
        )
    )
    representatives = stored(
        labelled_nodes.groupBy("component").agg(F.min("first").alias("leader"))
    )
    assignments = sketches.join(
        labelled_nodes.join(representatives, "component").select("words", "leader"),
        "words",
        "left",
    )
    return assignments.select(
        "own", "n_shingles", F.coalesce("leader", "own").alias("leader")
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, minhash: MinHash, block: int
) -> DataFrame:
    """Return the connected component of every node that has at least one edge."""
    members = _bucket_members(nodes, block)
    multi_block_members = members.filter("blocks > 1")

    def filter_by_signature(tiles: DataFrame) -> DataFrame:
        tile_sketches = tiles.join(
            nodes.select("node", "n_shingles", "buckets", "signature"), "node"
        )
        return stored(
            map_groups(
                tile_sketches,
                "tile",
                partial(_filter_candidates, minhash),
                tile_sketches.schema.toDDL(),
            )
        )

    def verify_and_cluster(candidates: DataFrame) -> DataFrame:
        edges = map_groups(
            candidates.join(node_texts, "node"),
            "tile",
            partial(_verify_candidates, minhash),
            "a long, b long",
        )
        return connected_components(stored(edges))

    block_candidates = filter_by_signature(_tiles_within_blocks(members))
    candidate_nodes = nodes.join(
        block_candidates.select("node").union(multi_block_members.select("node")),
        "node",
        "left_semi",
    )
    candidate_texts = texts.select("own.row", "data").join(
        candidate_nodes.select("first.row", "node"), "row"
    )
    node_texts = stored(candidate_texts.select("node", "data").dropDuplicates(["node"]))
    components = verify_and_cluster(block_candidates)
    if multi_block_members.isEmpty():
        return components

    labelled = stored(
        map_to_components(
            multi_block_members.withColumn("component", F.col("node")),
            "component",
            components,
        )
    )
    layout = _plan_bucket_blocks(labelled, block)
    wide_buckets = layout.filter(F.col("outer") > WIDE_BUCKET_BLOCKS)
    if not wide_buckets.isEmpty():
        linkable_members = _filter_linkable_members(
            labelled.join(wide_buckets, "bucket", "left_semi"), node_texts, minhash
        )
        labelled = stored(
            labelled.join(wide_buckets, "bucket", "left_anti").unionByName(
                linkable_members
            )
        )
        layout = _plan_bucket_blocks(labelled, block)
    cross_block_candidates = filter_by_signature(_tiles_across_blocks(labelled, layout))
    if cross_block_candidates.isEmpty():
        return components
    merged = verify_and_cluster(cross_block_candidates)
    return stored(
        map_to_components(components, "component", merged).union(
            merged.join(components, "node", "left_anti")
        )
    )


def _bucket_members(nodes: DataFrame, block: int) -> DataFrame:
    """Return one row per member of each non-singleton bucket, with the number of blocks that the bucket needs."""
    weight = F.least(
        F.ceil(F.col("n_shingles") / _SHINGLES_PER_MEMBER), F.lit(max(1, block // 2))
    )
    members = nodes.select(
        "node", weight.alias("weight"), F.posexplode("buckets").alias("band", "bucket")
    )
    bucket_sizes = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.sum("weight").alias("weight")
    )
    block_counts = bucket_sizes.filter("size > 1").select(
        "bucket", F.ceil(F.col("weight") / block).alias("blocks")
    )
    return stored(members.join(stored(block_counts), "bucket"))


def _assign_block(block_count_column: str) -> Column:
    return F.pmod(F.xxhash64("node", "bucket"), F.col(block_count_column))


def _tiles_within_blocks(members: DataFrame) -> DataFrame:
    tile_id = F.xxhash64("bucket", _assign_block("blocks"))
    return members.select(
        tile_id.alias("tile"),
        F.lit(0).alias("side"),
        "band",
        "node",
        F.col("node").alias("component"),
    )


def _filter_linkable_members(
    members: DataFrame, node_texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep the members that share enough shingles with other components. The rest cannot gain an edge."""
    hash_udf = make_batch_udf(
        members.sparkSession, partial(_shingle_hashes, minhash), "array<long>"
    )
    texts = members.select("node", "component").distinct().join(node_texts, "node")
    shingle_sets = stored(
        texts.select("node", "component", hash_udf("data").alias("hashes"))
    )
    shingles = shingle_sets.select(
        "node", "component", F.explode("hashes").alias("shingle")
    )
    overlap = shingles.groupBy("shingle").agg(
        (F.min("component") != F.max("component")).alias("shared")
    )
    is_linkable = 100 * F.count("shared") >= minhash.percent * F.count("*")
    node_flags = (
        shingles.join(stored(overlap.filter("shared")), "shingle", "left")
        .groupBy("node")
        .agg(is_linkable.alias("able"))
    )
    return members.join(node_flags.filter("able"), "node", "left_semi")


def _plan_bucket_blocks(members: DataFrame, block: int) -> DataFrame:
    """Return each multi-component bucket's ``largest`` component and block counts: ``inner`` for it, ``outer`` for the rest."""
    weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    layout = weights.groupBy("bucket").agg(
        F.max_by("component", "weight").alias("largest"),
        F.ceil(F.max("weight") / block).alias("inner"),
        F.ceil((F.sum("weight") - F.max("weight")) / block).alias("outer"),
    )
    return stored(layout.filter(F.col("outer") > 0))


def _tiles_across_blocks(members: DataFrame, layout: DataFrame) -> DataFrame:
    """Pair each outer block with every block in its bucket. Inner blocks are never paired with each other."""
    in_largest = F.col("component") == F.col("largest")
    num_inner = F.col("inner")
    num_outer = F.col("outer")
    block_id = F.when(in_largest, num_outer + _assign_block("inner")).otherwise(
        _assign_block("outer")
    )
    other_block_ids = F.sequence(
        F.lit(0), F.when(in_largest, num_outer).otherwise(num_outer + num_inner) - 1
    )
    block_pairs = members.join(layout, "bucket").withColumn(
        "other", F.explode(other_block_ids)
    )
    return block_pairs.select(
        F.xxhash64(
            "bucket", F.least(block_id, "other"), F.greatest(block_id, "other")
        ).alias("tile"),
        F.signum(block_id - F.col("other")).cast("int").alias("side"),
        "band",
        "node",
        "component",
    )


def _compute_sketches(minhash: MinHash, texts: pa.Array) -> Iterator[tuple]:
    for words in map(words_of, texts.to_pylist()):
        digest = hashlib.sha256(b" ".join(words)).digest()[:16]
        yield (digest, *minhash.sketch(words)) if words else (None, 0, None, None)


def _shingle_hashes(minhash: MinHash, texts: pa.Array) -> Iterator[np.ndarray]:
    return (
        minhash.shingle_hashes(words_of(data)).view(np.int64)
        for data in texts.to_pylist()
    )


def _candidate_pairs(
    minhash: MinHash, tiles: pa.Table, component_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of pairs in each tile whose estimated similarity qualifies them for exact comparison.

    The caller may merge components during iteration. Side -1 is compared with side 1, and side 0 with itself. A pair is
    emitted only for the first band in which it shares a bucket.
    """
    tile_ids, side, band, size = (
        tiles[name].to_numpy() for name in ("tile", "side", "band", "n_shingles")
    )
    buckets = to_matrix(tiles["buckets"], np.int64)
    signatures = to_matrix(tiles["signature"], np.uint64)
    predicates = (
        lambda a, b: (side[a] == -side[b]) & (component_ids[a] != component_ids[b]),
        lambda a, b: 100 * np.minimum(size[a], size[b])
        >= minhash.percent * np.maximum(size[a], size[b]),
        lambda a, b: minhash.estimate(signatures[a], signatures[b])
        >= minhash.least_estimate,
        lambda a, b: (buckets[a] == buckets[b]).argmax(axis=1) == band[a],
    )
    tile_end = np.searchsorted(tile_ids, tile_ids, "right")
    row_indices, offset = np.arange(len(tile_ids)), 1
    while len(row_indices := row_indices[row_indices + offset < tile_end[row_indices]]):
        candidates = row_indices
        for predicate in predicates:
            if not len(
                candidates := candidates[predicate(candidates, candidates + offset)]
            ):
                break
        else:
            yield candidates, candidates + offset
        offset += 1


def _filter_candidates(minhash: MinHash, tiles: pa.Table) -> Iterator:
    """Yield the members that have a candidate match in their tile."""
    has_candidate = np.zeros(len(tiles), bool)
    for left, right in _candidate_pairs(minhash, tiles, tiles["component"].to_numpy()):
        has_candidate[left] = has_candidate[right] = True
    yield tiles.filter(has_candidate).columns


def _verify_candidates(minhash: MinHash, tiles: pa.Table) -> Iterator:
    bounds = run_bounds(tiles["tile"].to_numpy())
    edges = [
        edge
        for start, stop in zip(bounds, bounds[1:])
        for edge in _spanning_links(minhash, tiles[start:stop])
    ]
    if edges:
        yield np.array(edges).T


def _spanning_links(minhash: MinHash, tile: pa.Table) -> Iterator[tuple[int, int]]:
    """Yield spanning edges between the components of one tile, each verified by exact Jaccard similarity."""
    component_ids = tile["component"].to_numpy().copy()
    shingle_ids = {}

    @cache
    def get_shingle_set(row_index: int) -> set[int]:
        shingles = minhash.shingles(words_of(tile["data"][row_index].as_py()))
        return {
            shingle_ids.setdefault(shingle, len(shingle_ids)) for shingle in shingles
        }

    for left, right in _candidate_pairs(minhash, tile, component_ids):
        for a, b in zip(left.tolist(), right.tolist()):
            if component_ids[a] != component_ids[b] and minhash.linked(
                get_shingle_set(a), get_shingle_set(b)
            ):
                yield component_ids[a], component_ids[b]
                component_ids[component_ids == component_ids[b]] = component_ids[a]
