"""Decision tree inference as a column expression."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from prodrome.functions.constants import typed_literal

# Sentinels that end a tree traversal. Any other position is the index of a split node.
_NO_VOTE, _VOTE = -1, -2


class Node(NamedTuple):
    """A decision tree node: either a leaf with a ``vote``, or a split on a feature threshold.

    The root is node 1. From node n, values <= threshold go to the left child 2n, and greater values to 2n + 1.
    """

    tree_id: int
    node_no: int
    feature_index: int | None = None
    threshold: float | None = None
    vote: int | None = None


def forest_votes(nodes: Sequence[Node], indices: Column, values: Column) -> Column:
    """Count the trees that predict class 1 for a sparse vector. A missing node contributes no vote.

    The splits are stored in array literals that each row traverses by index. Nested ``CASE``
    expressions would grow the generated code with every node.
    """
    splits = [node for node in nodes if node.vote is None]
    node_positions = {
        (node.tree_id, node.node_no): pos for pos, node in enumerate(splits)
    }
    node_positions |= {
        (node.tree_id, node.node_no): _VOTE for node in nodes if node.vote == 1
    }

    def get_children(offset: int) -> Column:
        child_positions = [
            node_positions.get((node.tree_id, 2 * node.node_no + offset), _NO_VOTE)
            for node in splits
        ]
        return typed_literal(child_positions, "array<int>")

    feature_indices = typed_literal(
        [node.feature_index for node in splits], "array<int>"
    )
    thresholds = typed_literal([node.threshold for node in splits], "array<double>")
    roots = typed_literal(
        [pos for (_, node_no), pos in node_positions.items() if node_no == 1],
        "array<int>",
    )
    levels = F.array_repeat(
        F.lit(0), max((node.node_no.bit_length() for node in splits), default=0)
    )

    def count_votes(feature_map: Column) -> Column:
        def descend(pos: Column, _level: Column) -> Column:
            goes_left = (
                F.coalesce(feature_map[feature_indices[pos]], F.lit(0.0))
                <= thresholds[pos]
            )
            return (
                F.when(pos < 0, pos)
                .when(goes_left, get_children(0)[pos])
                .otherwise(get_children(1)[pos])
            )

        return F.size(
            F.filter(roots, lambda root: F.aggregate(levels, root, descend) == _VOTE)
        )

    # Pass the map as a lambda argument so it is built once per row instead of at every traversal step.
    return F.transform(F.array(F.map_from_arrays(indices, values)), count_votes)[0]
