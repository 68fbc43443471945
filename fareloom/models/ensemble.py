"""A gradient-boosted tree ensemble and its node table representation."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fareloom.runtime import create_local_dataframe
from fareloom.schemas import MODEL_NODES

# Models are serialized to every task, so cap the number of nodes loaded. 100 trees of depth 6 have at most 12,700.
MAX_NODES = 500_000


class Node(NamedTuple):
    """A split or leaf node. A row goes left if its value is <= `threshold`, or is missing and `missing_left` is set."""

    tree_id: int
    node_id: int
    tree_weight: float
    feature: str = ""
    threshold: float = 0.0
    left_id: int = -1
    right_id: int = -1
    missing_left: bool = False
    leaf_value: float = 0.0
    cover: int = 1

    @property
    def is_leaf(self) -> bool:
        return self.left_id < 0


@dataclass(frozen=True)
class TreeEnsemble:
    """Ordered feature names and tree nodes. The prediction is the sum of `tree_weight * leaf_value` over all trees."""

    features: tuple[str, ...]
    nodes: tuple[Node, ...]

    @classmethod
    def of(cls, features: Sequence[str], nodes: Iterable[Node]) -> TreeEnsemble:
        """Build an ensemble from nodes given in any order."""
        return cls(tuple(features), tuple(sorted(nodes)))

    @property
    def n_trees(self) -> int:
        return self.nodes[-1].tree_id + 1

    def is_whole(self) -> bool:
        """Return whether trees exist, their IDs are contiguous, and each split has its children and a known feature."""
        node_keys = {(node.tree_id, node.node_id) for node in self.nodes}
        splits = [node for node in self.nodes if not node.is_leaf]
        child_keys = {
            (split.tree_id, child)
            for split in splits
            for child in (split.left_id, split.right_id)
        }
        return (
            bool(node_keys)
            and node_keys
            == child_keys | {(tree_id, 0) for tree_id in range(self.n_trees)}
            and all(split.feature in self.features for split in splits)
        )

    def followed_by(self, other: TreeEnsemble) -> TreeEnsemble:
        """Return an ensemble that sums both models' predictions. `other` must not use additional features."""
        renumbered_nodes = [
            node._replace(tree_id=node.tree_id + self.n_trees) for node in other.nodes
        ]
        return TreeEnsemble.of(self.features, [*self.nodes, *renumbered_nodes])

    def paths(self) -> Iterator[tuple[Node, ...]]:
        """Yield every root-to-leaf path, ordered by tree and then left to right."""
        nodes_by_key = {(node.tree_id, node.node_id): node for node in self.nodes}
        stack = [(node,) for node in reversed(self.nodes) if node.node_id == 0]
        while stack:
            path = stack.pop()
            last = path[-1]
            if last.is_leaf:
                yield path
            else:
                stack += [
                    (*path, nodes_by_key[last.tree_id, child])
                    for child in (last.right_id, last.left_id)
                ]

    def node_table(self, spark: SparkSession, run_id: str) -> DataFrame:
        """Return the nodes with the `MODEL_NODES` schema, in a single partition so they are written as one file."""
        return create_local_dataframe(
            spark, [(run_id, *node) for node in self.nodes], MODEL_NODES
        ).coalesce(1)


def collect_nodes(nodes_df: DataFrame) -> dict[str, list[Node]]:
    """Collect tree nodes to the driver, grouped by run ID. Raises `ValueError` if there are more than `MAX_NODES`."""
    columns = (
        nodes_df.select("run_id", *Node._fields)
        .limit(MAX_NODES + 1)
        .toArrow()
        .to_pydict()
    )
    if len(columns["run_id"]) > MAX_NODES:
        raise ValueError(f"refusing to load more than {MAX_NODES} tree nodes at once")
    nodes_by_run: dict[str, list[Node]] = {}
    for run_id, *fields in zip(*columns.values()):
        nodes_by_run.setdefault(run_id, []).append(Node(*fields))
    return nodes_by_run
