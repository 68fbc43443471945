"""Group near-duplicate documents with an exact Jaccard self-join on word shingles, using count-vector R-trees.

A single R-tree over the corpus could be neither shared nor searched in linear time, so the join is partitioned first:

1. Shingle frequencies are counted over the corpus, and each set is sorted rarest first. Two similar sets must share one
   of their first few shingles (the prefix filter of Chaudhuri et al., 2006). Most documents have only unique shingles
   in their prefix and are pruned. Identical sets are deduplicated into one node.
2. Nodes with the same prefix shingle are hash-partitioned into cells of bounded size. R-trees over their count vectors
   generate candidate pairs (see `count_tree`), which are then verified against the actual sets.
3. A near-duplicate group only needs enough edges to be connected. Each node therefore verifies just a few candidates
   at first, and later passes search only across the components found so far, with an increasing candidate limit. The
   final pass verifies every remaining candidate, so no edge that would merge two groups is missed.

`jaccard_join` returns every similar pair instead, so it verifies all candidates in a single pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    first,
    isnull,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareloom.llm.bundles import (
    BUNDLE_BYTES,
    REQUEST_SCHEMA,
    Bundles,
    BundleKeys,
    reply_with_totals,
)
from fareloom.llm.components import MAX_LOCAL_EDGES, connected_components, relabel
from fareloom.llm.count_tree import (
    N_COUNT_GROUPS,
    BoundingBoxes,
    CountTree,
    count_vector,
)
from fareloom.llm.ragged import RaggedArray, count_common, mark_run_starts
from fareloom.llm.tasks import select_id_and_text, rebatch_by_key
from fareloom.llm.words import WHITESPACE_SPLIT_TABLE, mix64, hash_shingles, hash_words
from fareloom.operators.joins import join_lookup
from fareloom.operators.ordering import top_n_per_group
from fareloom.runtime import materialize, materialize_result, get_shuffle_partitions

_PROFILE_SCHEMA = (
    "bundle long, row long, doc_id long, size long, digest binary, "
    "shared binary, prefix array<long>, counts binary, excess long"
)
_INITIAL_CANDIDATE_LIMIT = 3
_EXTRA_CANDIDATE_LIMIT = 16
_CELLS_PER_PARTITION = 4
# Maps nodes, their partners and their similarity bounds to rows of `node`, `partner` and `preference`.
_PairSelector = Callable[[np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch]


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if the Jaccard similarity of their distinct `width`-word shingles is at least `threshold`.

    The other settings only limit the work per task: cells hold about `first_cell` nodes in the first pass, and from
    that many up to about `cell` nodes per side in later passes.
    """

    width: int = 5
    threshold: Fraction = Fraction(4, 5)
    first_cell: int = 16
    cell: int = 512
    bundle_bytes: int = BUNDLE_BYTES
    finish_edges: int = MAX_LOCAL_EDGES

    def __post_init__(self):
        if (
            self.width < 1
            or not isinstance(self.threshold, Fraction)
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "the width must be positive, and the threshold a Fraction above 0 and at most 1"
            )


@dataclass(frozen=True)
class JaccardJoin:
    """All similar pairs in a corpus. Identical sets form one equivalence class and are never expanded into pairs.

    `members` has `doc_id`, `n_shingles`, `class_id` (the smallest id in the class) and `digest` for every row. The
    digest identifies a class even when ids are null or duplicated, and is null for rows that cannot have a match.
    `pairs` has one row per pair of matching classes: `class_id` and `digest`, `partner_id` and `partner_digest`,
    `n_shared` and `jaccard`. Within a pair, the smaller id comes first and nulls sort last.
    """

    members: DataFrame
    pairs: DataFrame

    def link_counts(self) -> DataFrame:
        """Return each row's `doc_id`, `class_id` and number of other matching rows (`n_links`), duplicates included."""
        class_members = self.members.where("digest IS NOT NULL")
        class_sizes = materialize(
            class_members.groupBy("digest").agg(count("*").alias("n"))
        )
        both_directions = "inline(array(struct(digest, partner_digest AS own), struct(partner_digest AS digest, digest AS own)))"
        partner_sizes = join_lookup(
            self.pairs.selectExpr(both_directions), class_sizes, ["digest"]
        ).selectExpr("own AS digest", "n")
        totals = (
            partner_sizes.union(class_sizes.selectExpr("digest", "n - 1"))
            .groupBy("digest")
            .agg(F.sum("n").alias("n_links"))
        )
        match_counts = join_lookup(
            class_members, materialize(totals), ["digest"]
        ).select("doc_id", "class_id", "n_links")
        return match_counts.union(
            self.members.where("digest IS NULL").selectExpr("doc_id", "class_id", "0L")
        )


def jaccard_join(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> JaccardJoin:
    """Return every similar pair with its exact Jaccard similarity.

    Shingling and edge cases are handled as in `find_near_duplicate_groups`. The number of pairs is quadratic in the
    number of distinct near-duplicates in a group, so prefer that function when group membership is enough.
    """
    spark = docs.sparkSession
    profiles = materialize_result(
        spark,
        lambda: _build_profiles(
            Bundles.of(select_id_and_text(docs), settings.bundle_bytes), settings
        ),
    )
    nodes = _nodes(profiles)

    def build_pairs() -> DataFrame:
        # Two sets with the same preceding prefix shingle are already covered by that shingle's posting list.
        entries = _build_prefix_entries(
            nodes,
            settings.threshold,
            component="if(place = 0, node, prefix[place - 1])",
        )
        candidates = _search_cells(
            _assign_grid_cells(entries, settings),
            nodes,
            settings.threshold,
            _select_all_pairs,
        )
        edges = materialize(
            _verified(
                materialize(_deduplicate_pairs(candidates)), nodes, settings.threshold
            )
        )
        representatives = nodes.select("node", "leader")
        joined = join_lookup(edges, representatives, ["node"])
        joined = join_lookup(
            joined,
            representatives.toDF("partner", "other"),
            ["partner"],
            key_source=edges,
        )
        return joined.selectExpr(
            "*", "least(leader, other) AS low", "greatest(leader, other) AS high"
        ).selectExpr(
            "low.doc_id AS class_id",
            "low.digest",
            "high.doc_id AS partner_id",
            "high.digest AS partner_digest",
            "n_shared",
            "n_shared / n_either AS jaccard",
        )

    members = _join_equivalence_classes(
        profiles, nodes.select("digest", "leader")
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(leader.doc_id, doc_id) AS class_id",
        "digest",
    )
    return JaccardJoin(members, materialize_result(spark, build_pairs))


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Text is split on ASCII whitespace, A-Z are lowercased, and shingles are identified by a 64-bit hash. A text with
    fewer than `width` words is one shingle. Null texts and texts without words have no shingles and never match.
    Unmatched rows keep their own id. Duplicate rows match like any identical documents. Rows with a null id also
    match, and a group with only null ids has a null `component_id`.
    """

    def build_groups() -> DataFrame:
        assignments = _assign_group_representatives(
            Bundles.of(select_id_and_text(docs), settings.bundle_bytes), settings
        )
        return assignments.selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(leader.doc_id, doc_id) AS component_id",
        )

    return materialize_result(docs.sparkSession, build_groups)


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep exactly one row with the smallest id per `find_near_duplicate_groups` group. All columns are preserved."""
    column_names = [
        name if name in ("doc_id", "text") else f"other_{index}"
        for index, name in enumerate(docs.columns)
    ]
    renamed_df = docs.toDF(*column_names)
    bundles = Bundles.of(renamed_df, settings.bundle_bytes)

    def find_duplicate_rows() -> DataFrame:
        assignments = _assign_group_representatives(bundles, settings)
        return assignments.where("leader.bundle != bundle OR leader.row != row").select(
            "bundle", "row"
        )

    def drop_rows(
        _: int, rows: pa.Table, duplicates: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        yield from rows.filter(
            np.isin(np.arange(len(rows)), duplicates["row"].to_numpy(), invert=True)
        ).to_batches()

    return bundles.meet(
        materialize_result(docs.sparkSession, find_duplicate_rows),
        drop_rows,
        renamed_df.schema,
    ).toDF(*docs.columns)


def _assign_group_representatives(
    bundles: Bundles, settings: SimilaritySettings
) -> DataFrame:
    """Return each row's `bundle`, `row`, `doc_id` and `size`, with its group representative as `leader` if matched."""
    profiles = materialize_result(
        bundles.table.sparkSession, lambda: _build_profiles(bundles, settings)
    )
    nodes = _nodes(profiles)
    members = relabel(
        nodes.selectExpr("digest", "leader", "node AS component"),
        "component",
        _cluster_similar_nodes(nodes, settings),
    )
    members = materialize(members)
    representatives = members.groupBy("component").agg(F.min("leader").alias("leader"))
    return _join_equivalence_classes(
        profiles,
        join_lookup(members.drop("leader"), representatives, ["component"]).drop(
            "component"
        ),
    )


def _nodes(profiles: DataFrame) -> DataFrame:
    """Assign a `node` id to each distinct shingle set that may have a match, with its first row as `leader`."""
    representative = F.min(
        struct(isnull("doc_id").alias("nameless"), "doc_id", "digest", "bundle", "row")
    ).alias("leader")
    profile_aggs = [
        first(name, True).alias(name)
        for name in ("size", "shared", "prefix", "counts", "excess")
    ]
    distinct_sets = (
        profiles.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(representative, *profile_aggs)
    )
    return materialize(distinct_sets.withColumn("node", monotonically_increasing_id()))


def _join_equivalence_classes(
    profiles: DataFrame, class_lookup: DataFrame
) -> DataFrame:
    """Join each row to `class_lookup` on `digest`. Rows with a null digest, usually the majority, skip the shuffle."""
    rows = profiles.select("bundle", "row", "doc_id", "size", "digest")
    joined = join_lookup(rows.where("digest IS NOT NULL"), class_lookup, ["digest"])
    return joined.unionByName(rows.where("digest IS NULL"), allowMissingColumns=True)


def _build_profiles(bundles: Bundles, settings: SimilaritySettings) -> DataFrame:
    """Build one profile row per document.

    Documents that may have a match get the `digest` of their shingle set. The first row per digest in each bundle also
    holds the set's non-unique shingles (`shared`), their count vector, and those that fall in the set's `prefix`.
    """
    schema = StructType.fromDDL(_PROFILE_SCHEMA)
    n_slices = bundles.n_slices
    arrow_schema = to_arrow_schema(schema)

    def build_shingle_sets(rows: pa.Table) -> RaggedArray:
        words = hash_words(RaggedArray.from_arrow(rows["text"]), WHITESPACE_SPLIT_TABLE)
        return hash_shingles(words, settings.width).tally()[0]

    def request_frequencies(bundle_id: int, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        # Truncated keys may collide, but that only overestimates a shingle's frequency, consistently across all sets.
        yield BundleKeys(build_shingle_sets(rows).values, n_slices).request(
            bundle_id, sent=np.uint32
        )

    def profile_bundle(
        bundle_id: int, rows: pa.Table, replies: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        shingle_sets = build_shingle_sets(rows)
        frequency_buckets = shingle_sets.with_values(
            BundleKeys(shingle_sets.values, n_slices).answers(replies, np.uint8)
        )
        profiles, seen_digests = [], set()
        for row, (doc_id, shingles, buckets) in enumerate(
            zip(rows["doc_id"].to_pylist(), shingle_sets, frequency_buckets)
        ):
            profiles.append(
                profile := {
                    "bundle": bundle_id,
                    "row": row,
                    "doc_id": doc_id,
                    "size": len(shingles),
                }
            )
            n_prefix = (
                np.count_nonzero(buckets)
                - math.ceil(settings.threshold * len(shingles))
                + 1
            )
            if len(shingles) and n_prefix > 0:
                profile["digest"] = digest = xxhash.xxh3_128_digest(shingles)
                if digest not in seen_digests:
                    seen_digests.add(digest)
                    profile |= _summarize_shared_shingles(
                        shingles[buckets > 0], buckets[buckets > 0], n_prefix
                    )
        yield pa.RecordBatch.from_pylist(profiles, arrow_schema)

    def bucket_frequencies(totals: np.ndarray) -> np.ndarray:
        """Map frequencies to log-scale buckets: zero for a unique shingle, then four buckets per doubling."""
        return np.ceil(4 * np.log2(totals)).astype(np.uint8)

    return bundles.meet(
        materialize(
            reply_with_totals(
                bundles.map(request_frequencies, REQUEST_SCHEMA),
                bucket_frequencies,
                np.uint32,
            )
        ),
        profile_bundle,
        schema,
    )


def _summarize_shared_shingles(
    shared: np.ndarray, frequency_buckets: np.ndarray, n_prefix: int
) -> dict:
    prefix = shared[np.argsort(frequency_buckets, kind="stable")[:n_prefix]].view(
        np.int64
    )
    counts, excess = count_vector(shared)
    return {
        "shared": shared.tobytes(),
        "prefix": prefix,
        "counts": counts.tobytes(),
        "excess": excess,
    }


def _cluster_similar_nodes(nodes: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return `node` and its connected `component` for every node with at least one edge."""
    spark = nodes.sparkSession
    entries = _build_prefix_entries(nodes, settings.threshold, component="node")
    limit = _INITIAL_CANDIDATE_LIMIT
    pairs = materialize(
        _find_top_candidates(
            _assign_initial_cells(entries, settings.first_cell),
            nodes,
            settings.threshold,
            limit,
        )
    )
    edges = materialize(_verified(pairs, nodes, settings.threshold))
    all_verified = False
    while True:
        labels = connected_components(edges, settings.finish_edges)
        if all_verified:
            return labels
        unlabelled = entries.selectExpr(
            "shingle", "node", "node AS component", "size", "cap", "reach"
        )
        entries = materialize_result(
            spark,
            lambda: _filter_unresolved_entries(
                materialize(relabel(unlabelled, "component", labels))
            ),
        )
        if entries.isEmpty():
            return labels
        limit *= _EXTRA_CANDIDATE_LIMIT
        pairs = materialize(
            _find_top_candidates(
                _assign_grid_cells(entries, settings), nodes, settings.threshold, limit
            )
        )
        max_rank = pairs.agg(F.max("rank")).first()[0]
        if max_rank is None:
            return labels
        edges = edges.union(materialize(_verified(pairs, nodes, settings.threshold)))
        all_verified = max_rank < limit


def _build_prefix_entries(
    nodes: DataFrame, threshold: Fraction, component: str
) -> DataFrame:
    """Build an inverted index from prefix shingles to nodes, pruned by `_filter_unresolved_entries`.

    Entries with the same value of the `component` SQL expression are never compared.
    """
    numerator, denominator = threshold.as_integer_ratio()
    # If a shingle is the first that two sets share, their overlap is at most the number of shingles either has from
    # that position on. This upper bound (`cap`) in turn gives the maximum partner size (`reach`).
    prefixes = nodes.selectExpr(
        "node", "size", "octet_length(shared) DIV 8 AS n_shared", "prefix"
    )
    exploded = prefixes.selectExpr("*", "posexplode(prefix) AS (place, shingle)")
    with_overlap_bound = exploded.selectExpr(
        "shingle",
        "node",
        f"{component} AS component",
        "size",
        "n_shared - place AS cap",
    )
    with_size_bound = with_overlap_bound.selectExpr(
        "*", f"cap * {numerator + denominator} DIV {numerator} - size AS reach"
    )
    return materialize_result(
        nodes.sparkSession, lambda: _filter_unresolved_entries(with_size_bound)
    )


def _filter_unresolved_entries(entries: DataFrame) -> DataFrame:
    """Keep entries that may still connect two components, adding their shingle's `n_nodes` and `largest` component."""
    size_bounds = [F.min("size").alias("size"), F.max("reach").alias("reach")]
    component_stats = entries.groupBy("shingle", "component").agg(
        count("*").alias("n"), *size_bounds
    )
    largest = F.max(struct("n", "component")).alias("largest")
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.sum("n").alias("n_nodes"), largest, struct(*size_bounds).alias("extremes")
    )
    # Materialize first, because Spark only splits a skewed join if no aggregation shares its stage.
    unresolved_shingles = materialize(
        shingle_stats.where("n_nodes > largest.n AND extremes.size <= extremes.reach")
    )
    return join_lookup(entries, unresolved_shingles, ["shingle"]).where(
        "extremes.size <= reach AND size <= extremes.reach"
    )


def _assign_initial_cells(entries: DataFrame, size: int) -> DataFrame:
    """Hash each entry into one small cell. The hash is salted with the shingle, which helps connect large groups."""
    cell_expr = f"xxhash64(shingle, pmod(xxhash64(node, shingle), ceil(n_nodes / {size}))) AS cell"
    return entries.selectExpr(
        cell_expr, "node", "component", "cap", "true AS asks", "true AS indexed"
    )


def _assign_grid_cells(entries: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Build a grid of cells per shingle that pairs each node outside the largest component with every other node.

    Larger cells replicate nodes less, so the cell size is reduced only enough to give each partition a few cells.
    """
    n_comparisons = (
        entries.where("component != largest.component")
        .selectExpr("sum(double(n_nodes))")
        .first()[0]
        or 0
    )
    balanced_size = math.ceil(
        math.sqrt(
            n_comparisons
            / (_CELLS_PER_PARTITION * get_shuffle_partitions(entries.sparkSession))
        )
    )
    size = min(max(balanced_size, settings.first_cell), settings.cell)
    with_grid_shape = entries.selectExpr(
        "*",
        f"ceil((n_nodes - largest.n) / {size}) AS n_rows",
        f"ceil(n_nodes / {size}) AS n_columns",
    )
    probe_side = with_grid_shape.where("component != largest.component").selectExpr(
        "*",
        "pmod(xxhash64(node), n_rows) AS row",
        "explode(sequence(0, n_columns - 1)) AS column",
        "true AS asks",
    )
    build_side = with_grid_shape.selectExpr(
        "*",
        "explode(sequence(0, n_rows - 1)) AS row",
        "pmod(xxhash64(node), n_columns) AS column",
        "false AS asks",
    )
    return probe_side.union(build_side).selectExpr(
        "xxhash64(shingle, row, column) AS cell",
        "node",
        "component",
        "cap",
        "asks",
        "NOT asks AS indexed",
    )


def _find_top_candidates(
    cells: DataFrame, nodes: DataFrame, threshold: Fraction, limit: int
) -> DataFrame:
    """Return up to `limit` candidate `partner`s per `node` from the R-tree search, with their `rank`."""
    candidates = _search_cells(
        cells, nodes, threshold, partial(_select_preferred_pairs, limit=limit)
    )
    return top_n_per_group(
        candidates.distinct(), ["node"], [desc("preference"), "partner"], limit, "rank"
    )


def _search_cells(
    cells: DataFrame, nodes: DataFrame, threshold: Fraction, keep: _PairSelector
) -> DataFrame:
    """Search each cell's R-tree and return the candidate pairs selected by `keep`."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "cell"):
            probe_side = table.filter(table["asks"])
            build_side = table.filter(table["indexed"])
            probe_nodes = probe_side["node"].to_numpy()
            partners = build_side["node"].to_numpy()
            for probes, hits, bounds in CountTree(
                _build_bounding_boxes(build_side)
            ).search(_build_bounding_boxes(probe_side), threshold):
                yield keep(probe_nodes[probes], partners[hits], bounds)

    points = cells.join(nodes.select("node", "size", "counts", "excess"), "node")
    by_cell = points.repartition("cell").sortWithinPartitions("cell")
    return by_cell.mapInArrow(
        search_partition, "node long, partner long, preference double"
    )


def _build_bounding_boxes(points: pa.Table) -> BoundingBoxes:
    counts = RaggedArray.from_arrow(points["counts"]).values.reshape(-1, N_COUNT_GROUPS)
    return BoundingBoxes.of_sets(
        counts,
        *(
            points[name].to_numpy()
            for name in ("excess", "cap", "cell", "component", "size")
        ),
    )


def _select_all_pairs(
    nodes: np.ndarray, partners: np.ndarray, bounds: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch({"node": nodes, "partner": partners, "preference": bounds})


def _select_preferred_pairs(
    nodes: np.ndarray, partners: np.ndarray, bounds: np.ndarray, limit: int
) -> pa.RecordBatch:
    """Select up to `limit` distinct partners per node.

    Half of the nodes prefer the highest similarity bounds. The rest rank partners pseudo-randomly, which connects the
    dense subclusters within a group.
    """
    node_hashes = mix64(nodes.view(np.uint64))
    preference = np.where(
        node_hashes % 2 == 0,
        bounds,
        mix64(node_hashes + partners.view(np.uint64)) / 2.0**64,
    )
    order = np.lexsort([partners, -preference, nodes])
    order = order[mark_run_starts(nodes[order]) | mark_run_starts(partners[order])]
    order = order[
        np.arange(len(order)) - nodes[order].searchsorted(nodes[order]) < limit
    ]
    return pa.record_batch(
        {
            "node": nodes[order],
            "partner": partners[order],
            "preference": preference[order],
        }
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "least(node, partner) AS node", "greatest(node, partner) AS partner"
    ).distinct()


def _verified(pairs: DataFrame, nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs that meet the threshold, with their intersection (`n_shared`) and union (`n_either`) sizes.

    The comparison uses exact integer arithmetic.
    """

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            set_pairs = zip(
                *(
                    RaggedArray.from_arrow(batch[name], np.uint64)
                    for name in ("shared", "partner_shared")
                )
            )
            n_shared = np.array([count_common(*pair) for pair in set_pairs], np.int64)
            n_union = batch["both_sizes"].to_numpy() - n_shared
            columns = {
                "node": batch["node"],
                "partner": batch["partner"],
                "n_shared": n_shared,
                "n_either": n_union,
            }
            yield pa.record_batch(columns).filter(
                n_shared * threshold.denominator >= n_union * threshold.numerator
            )

    distinct_pairs = _deduplicate_pairs(pairs)
    node_sets = nodes.select("node", "size", "shared")
    partner_sets = node_sets.toDF("partner", "partner_size", "partner_shared")
    joined = join_lookup(
        join_lookup(distinct_pairs, node_sets, ["node"]),
        partner_sets,
        ["partner"],
        key_source=distinct_pairs,
    )
    joined = joined.selectExpr(
        "node",
        "partner",
        "shared",
        "partner_shared",
        "size + partner_size AS both_sizes",
    )
    return joined.mapInArrow(
        verify_pairs, "node long, partner long, n_shared long, n_either long"
    )
