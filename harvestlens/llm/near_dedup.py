"""Cluster near-duplicate documents with HyperMinHash LSH, verifying every edge by exact Jaccard similarity.

1. Documents with identical shingle sets are deduplicated into one node.
2. Nodes whose registers match across an entire band share an LSH bucket.
3. Each node is compared with one hub, the best-connected node in any of its buckets. This resolves a cluster of
   nearly identical documents, however large, with one comparison per member.
4. Nodes that share a bucket but are not yet connected are filtered by estimated similarity, in tiles of bounded
   size. The remaining candidates are joined to their texts, and each tile emits only edges that merge groups.

Bucket sizes are not capped, and a bucket's pairs are never materialized as rows. Large buckets and groups use
salted joins to handle skew.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    row_number,
    sequence,
    signum,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from harvestlens.llm import frames
from harvestlens.llm.components import find_connected_components
from harvestlens.llm.frames import ROW_KEY, ROW_KEY_SCHEMA, Store
from harvestlens.llm.kernels import hyperminhash, ragged
from harvestlens.llm.kernels.batches import chunk_slices
from harvestlens.llm.kernels.hyperminhash import BUCKETS, REGISTER_DTYPE
from harvestlens.llm.lanes import Lanes

# Minimum weight of a node, in shingles. This also bounds the number of pairs in a tile.
_NODE_WEIGHT = 2_000
_SCREEN_BATCH_PAIRS = 1 << 15
# Number of standard errors an estimate may fall below the threshold and still be verified exactly.
_ESTIMATE_MARGIN = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings: two documents match when their word shingles have Jaccard similarity >= `threshold`.

    LSH banding misses a pair exactly at the threshold with probability below `miss_rate`, and more similar pairs
    far less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle has at least one word, and the threshold lies above 0 and up to 1"
            )

    @property
    def band_width(self) -> int:
        """The largest number of registers per band that satisfies `miss_rate`."""
        widths = range(1, BUCKETS + 1)
        return max(
            (
                w
                for w in widths
                if (1 - self.threshold**w) ** (BUCKETS // w) <= self.miss_rate
            ),
            default=1,
        )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that a pair exactly at the threshold matches."""
        return Fraction(str(self.threshold)).as_integer_ratio()

    def plausible(
        self, match_counts: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        std_error = (self.threshold * (1 - self.threshold) / BUCKETS) ** 0.5
        min_estimate = self.threshold - _ESTIMATE_MARGIN * std_error - 1 / BUCKETS
        return (
            hyperminhash.estimate_jaccard(match_counts, sizes, other_sizes)
            >= min_estimate
        )


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = 1_000_000,
) -> DataFrame:
    """Give each document the smallest id among those that it can reach through links, its own included.

    Words are separated by ASCII white space, with A to Z in lower case. A text with fewer words than a shingle is
    one shingle; one without words, or null, is linked with nothing. Repeated rows get the same result. A null id
    ranks last, so a group's id is null only if all its ids are. `block_shingles` bounds the sets that a task
    compares at once, and does not change the result.

    Returns `doc_id`, `n_shingles`, `component_id` and `kept` (whether the document has that id).
    """
    return _cluster_documents(docs, similarity, block_shingles).drop(
        "text_key", "component_key"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = 1_000_000,
) -> DataFrame:
    """Keep one row of each group, with all its columns: that with the smallest id. Repeated rows stay once."""
    clusters = _cluster_documents(docs, similarity, block_shingles)
    duplicates = clusters.filter("NOT kept OR text_key != component_key")
    representatives = frames.anti_join_on_row_key(
        docs, frames.stored(duplicates.select(*ROW_KEY))
    )
    if clusters.filter("kept").groupBy(*ROW_KEY).count().filter("count > 1").isEmpty():
        return representatives
    dedup_window = Window.partitionBy("row.doc_id", "row.text").orderBy(to_json("row"))
    ranked = representatives.select(struct("*").alias("row")).withColumn(
        "copy", row_number().over(dedup_window)
    )
    return ranked.filter("copy = 1").select("row.*")


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    texts = frames.select_keyed_texts(docs)
    with frames.scratch(docs.sparkSession) as store:
        schema = f"{ROW_KEY_SCHEMA}, n_shingles long, digest binary, registers binary"
        sketches = store(
            frames.map_chunks(texts, partial(_sketch_chunk, similarity), schema)
        )
        nodes = store(_deduplicate_sketches(sketches))
        members, bucket_lanes = _find_candidate_buckets(nodes, similarity, store)
        connectivity = members.groupBy("node").agg(F.sum("bucket_size").alias("reach"))
        candidate_nodes = nodes.drop("digest", "copies").join(connectivity, "node")
        candidates = store(
            frames.join_on_row_key(texts, candidate_nodes).drop(*ROW_KEY)
        )

        hub_edges = store(
            _find_hub_edges(members, bucket_lanes, candidates, similarity, store)
        )
        tiles = _build_tiles(members, bucket_lanes, hub_edges, block_shingles, store)
        roots = find_connected_components(
            hub_edges.unionByName(_find_tile_edges(tiles, candidates, similarity)),
            store,
        )
        return frames.stored(_assign_components(sketches, nodes, roots, store))


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    first_doc = F.min(
        struct(isnull("doc_id").alias("unnamed"), *ROW_KEY, "n_shingles", "registers")
    ).alias("first")
    distinct = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(first_doc, count("*").alias("copies"))
    )
    return distinct.select(
        monotonically_increasing_id().alias("node"), "digest", "copies", "first.*"
    ).drop("unnamed")


def _find_candidate_buckets(
    nodes: DataFrame, similarity: SimilarityConfig, store: Store
) -> tuple[DataFrame, Lanes]:
    """Return the members of LSH buckets with more than one node, and the `Lanes` for salted joins on `bucket`."""
    band_bytes = similarity.band_width * REGISTER_DTYPE.itemsize
    bands = explode(sequence(lit(0), lit(BUCKETS // similarity.band_width - 1))).alias(
        "band"
    )
    bucket = xxhash64(
        "band", substring("registers", col("band") * band_bytes + 1, band_bytes)
    ).alias("bucket")
    weight = greatest("n_shingles", lit(_NODE_WEIGHT)).alias("weight")
    members = nodes.select("node", weight, "registers", bands).select(
        "node", "weight", "band", bucket
    )
    bucket_sizes = store(
        members.groupBy("bucket")
        .agg(count("*").alias("bucket_size"))
        .filter("bucket_size > 1")
    )
    bucket_lanes = Lanes(bucket_sizes, "bucket", "bucket_size")
    return store(bucket_lanes.join(members, bucket_sizes, "node")), bucket_lanes


def _find_hub_edges(
    members: DataFrame,
    bucket_lanes: Lanes,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    store: Store,
) -> DataFrame:
    """Return the verified edges from each `node` to its hub (`other`)."""
    scored = members.join(candidates.select("node", "reach"), "node")
    bucket_hubs = scored.groupBy("bucket").agg(
        F.max(struct("reach", "node")).alias("hub")
    )
    node_hubs = (
        bucket_lanes.join(members, bucket_hubs, "node")
        .groupBy("node")
        .agg(F.max("hub")["node"].alias("other"))
    )
    hub_pairs = store(node_hubs.filter("node != other"))
    node_docs = candidates.select("node", "n_shingles", "registers", "text")
    hub_docs = node_docs.toDF(
        "other", "other_n_shingles", "other_registers", "other_text"
    )
    pairs = Lanes.counted(hub_pairs, "other").join(
        hub_pairs.join(node_docs, "node"), hub_docs, "node"
    )
    size_cols = "n_shingles", "other_n_shingles"
    numerator, denominator = similarity.ratio
    size_filtered = pairs.filter(
        denominator * least(*size_cols) >= numerator * greatest(*size_cols)
    )
    return frames.map_chunks(
        size_filtered, partial(_verify_pairs, similarity), "node long, other long"
    )


def _build_tiles(
    members: DataFrame,
    bucket_lanes: Lanes,
    hub_edges: DataFrame,
    block_shingles: int,
    store: Store,
) -> DataFrame:
    """Partition buckets that contain multiple groups into blocks, and build a tile for each pair of blocks.

    When a bucket exceeds one block, its largest group by weight gets dedicated blocks, which are never paired
    with each other.
    """
    grouped = store(
        members.join(hub_edges, "node", "left").withColumn(
            "group", coalesce("other", "node")
        )
    )
    group_weights = grouped.groupBy("bucket", "group").agg(
        F.sum("weight").alias("weight")
    )
    bucket_stats = group_weights.groupBy("bucket").agg(
        F.sum("weight").alias("total"),
        F.max(struct("weight", "group")).alias("heaviest"),
    )
    dedicated_weight = when(
        col("total") > block_shingles, col("heaviest.weight")
    ).otherwise(0)
    layouts = bucket_stats.filter("total > heaviest.weight").select(
        "bucket",
        when(dedicated_weight > 0, col("heaviest.group")).alias("apart"),
        ceil((col("total") - dedicated_weight) / block_shingles).alias("mixed_blocks"),
        ceil(dedicated_weight / block_shingles).alias("own_blocks"),
    )

    is_dedicated = col("group") == col("apart")
    n_mixed = col("mixed_blocks")
    n_dedicated = col("own_blocks")
    node_hash = xxhash64("node")
    block = col("block")
    other_block = col("partner")
    assignments = bucket_lanes.join(grouped, layouts, "node").select(
        "bucket",
        "band",
        "node",
        "group",
        when(is_dedicated, n_mixed + pmod(node_hash, n_dedicated))
        .otherwise(pmod(node_hash, n_mixed))
        .alias("block"),
        explode(
            sequence(
                lit(0), when(is_dedicated, n_mixed).otherwise(n_mixed + n_dedicated) - 1
            )
        ).alias("partner"),
    )
    tile = xxhash64(
        "bucket", least(block, other_block), greatest(block, other_block)
    ).alias("tile")
    return assignments.select(
        tile,
        signum(block - other_block).cast("int").alias("side"),
        "band",
        "node",
        "group",
    )


def _find_tile_edges(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    with_sketches = tiles.join(
        candidates.select("node", "n_shingles", "registers"), "node"
    )
    schema = "tile long, node long, group long, partners array<long>"
    tile_candidates = frames.map_groups(
        with_sketches,
        "tile",
        partial(_find_tile_candidates, similarity),
        schema,
        sized_by="registers",
    )
    with_texts = tile_candidates.join(candidates.select("node", "text"), "node")
    return frames.map_groups(
        with_texts, "tile", partial(_verify_tiles, similarity), "node long, other long"
    )


def _assign_components(
    sketches: DataFrame, nodes: DataFrame, roots: DataFrame, store: Store
) -> DataFrame:
    node_roots = store(
        nodes.join(roots, "node", "left").select(
            *ROW_KEY, "digest", nvl("root", "node").alias("root")
        )
    )
    representatives = node_roots.groupBy("root").agg(
        F.min(struct(isnull("doc_id"), *ROW_KEY)).alias("first")
    )
    digest_labels = (
        Lanes.counted(roots, "root")
        .join(node_roots, representatives, "digest")
        .select("digest", "first")
    )
    nonempty_docs = Lanes(nodes, "digest", "copies").join(
        sketches.filter("n_shingles > 0"), digest_labels, *ROW_KEY
    )
    all_docs = nonempty_docs.unionByName(
        sketches.filter("n_shingles = 0"), allowMissingColumns=True
    )
    component_id = coalesce("first.doc_id", "doc_id")
    return all_docs.select(
        *ROW_KEY,
        "n_shingles",
        component_id.alias("component_id"),
        coalesce("first.text_key", "text_key").alias("component_key"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _sketch_chunk(
    similarity: SimilarityConfig, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    shingle_sets = hyperminhash.build_shingle_sets(
        chunk["text"], similarity.shingle_words
    )
    return pa.record_batch(
        {
            **{name: chunk[name] for name in ROW_KEY},
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
            ],
            "registers": [
                registers.tobytes()
                for registers in hyperminhash.build_sketches(shingle_sets)
            ],
        }
    )


def _meets_jaccard_threshold(
    shingles: np.ndarray, other_shingles: np.ndarray, numerator: int, denominator: int
) -> bool:
    overlap = hyperminhash.intersection_size(shingles, other_shingles)
    return denominator * overlap >= numerator * (
        len(shingles) + len(other_shingles) - overlap
    )


def _verify_pairs(
    similarity: SimilarityConfig, pairs: pa.RecordBatch
) -> pa.RecordBatch:
    register_matches = hyperminhash.decode_registers(
        pairs["registers"]
    ) == hyperminhash.decode_registers(pairs["other_registers"])
    sizes = pairs["n_shingles"].to_numpy(), pairs["other_n_shingles"].to_numpy()
    pairs = pairs.filter(similarity.plausible(register_matches.sum(axis=1), *sizes))
    shingle_sets = (
        hyperminhash.build_shingle_sets(pairs[name], similarity.shingle_words)
        for name in ("text", "other_text")
    )
    ratio = similarity.ratio
    is_match = [
        _meets_jaccard_threshold(left, right, *ratio)
        for left, right in zip(*shingle_sets)
    ]
    return pairs.select(["node", "other"]).filter(pa.array(is_match, pa.bool_()))


def _find_tile_candidates(
    similarity: SimilarityConfig, rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the rows in candidate pairs, with their `partners`. A pair is emitted only for its first matching band."""
    columns = "tile", "side", "band", "node", "group", "n_shingles"
    tile, side, band, node, group, size = (rows[name].to_numpy() for name in columns)
    registers = hyperminhash.decode_registers(rows["registers"])
    band_width = similarity.band_width
    (numerator, denominator), n_bands = similarity.ratio, BUCKETS // band_width
    row_idx = np.arange(len(rows))
    pair_counts = np.searchsorted(tile, tile, "right") - row_idx - 1

    candidate_pairs = []
    for batch in ragged.slice_by_size(pair_counts, _SCREEN_BATCH_PAIRS):
        a, b = pairs = np.stack(
            [
                np.repeat(row_idx[batch], pair_counts[batch]),
                ragged.concat_ranges(row_idx[batch] + 1, pair_counts[batch]),
            ]
        )
        size_mask = denominator * np.minimum(
            size[a], size[b]
        ) >= numerator * np.maximum(size[a], size[b])
        a, b = pairs = pairs[
            :, (side[a] == -side[b]) & (group[a] != group[b]) & size_mask
        ]
        register_matches = registers[a] == registers[b]
        is_candidate = similarity.plausible(
            register_matches.sum(axis=1, dtype=np.int16), size[a], size[b]
        )
        first_band = (
            register_matches[is_candidate, : n_bands * band_width]
            .reshape(-1, n_bands, band_width)
            .all(axis=2)
            .argmax(axis=1)
        )
        candidate_pairs.append(
            pairs[:, is_candidate][:, first_band == band[a[is_candidate]]]
        )

    a, b = pairs = np.concatenate(candidate_pairs, axis=1)
    partners = ragged.list_array(np.bincount(a, minlength=len(rows)), node[b])
    return (
        rows.select(["tile", "node", "group"])
        .append_column("partners", partners)
        .take(np.unique(pairs))
    )


def _verify_tiles(similarity: SimilarityConfig, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Return verified edges between groups, using union-find to skip pairs already connected in this batch."""
    nodes = rows["node"].to_pylist()
    texts = rows["text"]
    ratio = similarity.ratio
    shingle_sets = (
        s
        for batch in chunk_slices(texts)
        for s in hyperminhash.build_shingle_sets(texts[batch], similarity.shingle_words)
    )
    shingles = dict(zip(nodes, shingle_sets))
    groups = dict(zip(nodes, rows["group"].to_pylist()))
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while groups[node] in parents:
            groups[node] = parents[groups[node]]
        return groups[node]

    for node, partners in zip(nodes, rows["partners"]):
        for partner in partners.values.to_numpy().tolist():
            if find_root(node) != find_root(partner) and _meets_jaccard_threshold(
                shingles[node], shingles[partner], *ratio
            ):
                parents[find_root(partner)] = find_root(node)
    edges = np.array(list(parents.items()), np.int64).reshape(-1, 2)
    return pa.record_batch({"node": edges[:, 0], "other": edges[:, 1]})
