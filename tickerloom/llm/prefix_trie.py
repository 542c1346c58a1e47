"""Build a prefix trie over conversation turns to find shared prefixes and the tokens saved by reusing them.

Conversations are sorted by their turn digests, so those with a common prefix are adjacent. Each
adjacent pair is linked by an edge whose depth is the length of their longest common prefix. Running
union-find over the edges, deepest first, builds the trie bottom-up: each merge is a node at which
conversations branch or end.

The sorted list is partitioned into blocks of bounded size, each overlapping the previous block by
one conversation. Each block builds and contracts a local tree. Only nodes on the paths to its first
and last conversation can be shared with other blocks, and these boundary nodes carry their subtree
totals. A single aggregation merges them, so the algorithm tolerates any amount of skew from a common
first turn or duplicate conversations.

Long conversations are split into segments to handle skew in conversation length. Segments preceded
by the same turns share an ``entry`` key and form a separate tree, rooted at the node where the
preceding segments end. These trees are built first, and their totals are propagated upwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate, batched, groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    asc,
    coalesce,
    col,
    collect_list,
    concat_ws,
    conv,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom.llm.frames import integer_id, null_to_empty, stage
from tickerloom.operators.columns import require_columns
from tickerloom.operators.joins import skew_join
from tickerloom.operators.ranking import running_sums

NODE_KEY = ["conv_id", "depth"]

_DIGEST_BYTES = 16
_BATCH_ROWS = 10_000
_VIRTUAL_ROOT_DEPTH = -1
_METRIC_COLUMNS = ["n_tokens", "n_convs", "n_children", "n_leaves", "saved_tokens"]
_DESCENDANT_TOTAL_COLUMNS = ["more_children", "more_leaves", "more_saved"]
_FRAGMENTS_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "parent_key": pa.binary(),
        **dict.fromkeys(
            ["block", *NODE_KEY, "parent_conv_id", *_METRIC_COLUMNS], pa.int64()
        ),
        "conv_ids": pa.list_(pa.int64()),
    }
)
_DIGESTS_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()}
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct turn prefix, keyed by ``depth`` and the minimum member ``conv_id``.

    A node's members are the conversations that start with its prefix. ``nodes`` holds its
    ``parent_conv_id`` (null for the root at depth 0), the ``n_tokens`` of its last turn, and its
    ``n_convs`` and ``n_children``. Two metrics cover the node and its descendants: ``n_leaves`` counts
    leaf nodes, and ``saved_tokens`` counts the tokens saved by processing each node only once.
    ``endings`` lists the ``conv_ids`` that end at each node in ascending order, split into pages of
    bounded size ordered by ``page``.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_ending_digests(self) -> DataFrame:
        """Return nodes with ``ends_sha256``, a hash of the comma-joined IDs ending at each node. Pages are streamed."""

        def hash_endings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pages = (
                page for batch in batches for page in zip(*batch.to_pydict().values())
            )
            rows = (
                (*key, _sha256(page[2] for page in group))
                for key, group in groupby(pages, lambda page: page[:2])
            )
            return (
                pa.record_batch(list(zip(*chunk)), schema=_DIGESTS_SCHEMA)
                for chunk in batched(rows, _BATCH_ROWS)
            )

        sorted_endings = self.endings.repartition(*NODE_KEY).sortWithinPartitions(
            *NODE_KEY, "page"
        )
        serialized = sorted_endings.select(
            *NODE_KEY, array_join(col("conv_ids").cast("array<string>"), ",")
        )
        digests = serialized.mapInArrow(
            hash_endings, from_arrow_schema(_DIGESTS_SCHEMA)
        )
        return self.nodes.join(digests.hint("merge"), NODE_KEY, "left").fillna(
            {"ends_sha256": _sha256([])}
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    block_turns: int = 50_000,
    segment_turns: int = 4_096,
) -> PrefixTrie:
    """Build a prefix trie from ``turns``, with columns ``conv_id`` (integer), ``turn``, ``role`` and ``text``.

    Turns are compared by a SHA-256 of role and full text, truncated to 128 bits, with nulls treated as
    empty strings. They are ordered by ``turn``, nulls first, with ties broken by digest. Duplicate
    rows count as separate turns, rows with a null ``conv_id`` are dropped, and extra columns are
    ignored. ``conversations`` may supply additional ``conv_id`` values with no turns, which end at
    the root. If there are no conversations, the trie has no nodes.

    ``tokens`` is the cost of a turn and defaults to its text length in UTF-8 bytes. Text is never
    shuffled: each turn is encoded as 24 bytes, in rows of at most ``segment_turns`` turns. Each task
    holds about ``block_turns`` turns at a time. Neither setting affects the result.
    """
    require_columns(turns, "conv_id", "turn", "role", "text")
    if min(block_turns, segment_turns) < 1:
        raise ValueError("block_turns and segment_turns must be at least 1")
    steps = stage(_build_steps(turns, conversations, tokens))
    turn_counts = steps.groupBy("conv_id").agg(count("step.cost").alias("n_turns"))
    long_convs = stage(turn_counts.where(col("n_turns") >= segment_turns))
    short_conv_steps = skew_join(steps, long_convs, ["conv_id"], ["step"], "left_anti")
    segments = _build_segments(
        short_conv_steps.withColumn("place", lit(0).cast("bigint")), segment_turns
    )
    if not long_convs.isEmpty():
        long_segments = stage(
            _with_entry_keys(
                _build_segments(_assign_positions(steps, long_convs), segment_turns)
            )
        )
        segments = segments.unionByName(
            _with_descendant_totals(long_segments, block_turns, segment_turns)
        )
    forest = _build_forest(segments, block_turns)
    return PrefixTrie(
        forest.nodes.where(isnotnull("parent_conv_id") | (col("depth") == 0)),
        forest.endings,
    )


def _build_steps(
    turns: DataFrame, conversations: DataFrame | None, tokens: Column | None
) -> DataFrame:
    """Encode each turn as a ``step`` of (turn, digest, cost). A null step only records that a conversation exists."""
    conv_id = integer_id(turns, "conv_id")
    role = null_to_empty("role")
    text = null_to_empty("text")
    digest = substring(
        unhex(sha2(concat_ws(":", octet_length(role), role, text), 256)),
        1,
        _DIGEST_BYTES,
    )
    cost = coalesce(octet_length(text) if tokens is None else tokens, lit(0)).cast(
        "bigint"
    )
    steps = turns.select(
        conv_id,
        struct("turn", digest.alias("digest"), cost.alias("cost")).alias("step"),
    )
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(conv_id).distinct(), allowMissingColumns=True
        )
    return steps.dropna(subset="conv_id")


def _assign_positions(steps: DataFrame, long_convs: DataFrame) -> DataFrame:
    """Assign zero-based positions (``place``) to each long conversation's steps and append a trailing null step."""
    long_steps = skew_join(
        steps.where(isnotnull("step")), long_convs, ["conv_id"], ["step"], "left_semi"
    )
    indexed = running_sums(
        long_steps, ["conv_id"], [asc("step")], place=lit(1)
    ).withColumn("place", col("place") - 1)
    return indexed.unionByName(
        long_convs.withColumnRenamed("n_turns", "place"), allowMissingColumns=True
    )


def _build_segments(indexed_steps: DataFrame, segment_turns: int) -> DataFrame:
    """Group steps into segments of ``offset``, digest ``path`` and ``costs``. Only a final segment is partial."""
    offset = (col("place") - col("place") % segment_turns).alias("offset")
    grouped = indexed_steps.groupBy("conv_id", offset).agg(
        sort_array(collect_list("step")).alias("step")
    )
    return grouped.select(
        "conv_id",
        "offset",
        lit(b"").alias("entry"),
        unhex(array_join(transform("step.digest", F.hex), "")).alias("path"),
        col("step.cost").alias("costs"),
        (size("step") == segment_turns).alias("goes_on"),
        *[lit(0).cast("bigint").alias(name) for name in _DESCENDANT_TOTAL_COLUMNS],
    )


def _with_entry_keys(segments: DataFrame) -> DataFrame:
    """Set each segment's ``entry`` key by summing 128-bit digests of the preceding segments' offsets and paths."""
    digest = sha2(concat_ws(":", "offset", sha2("path", 256)), 256)
    digest_halves = {
        name: conv(substring(digest, start, 16), 16, 10).cast("decimal(20,0)")
        for name, start in (("high", 1), ("low", 17))
    }
    sums = running_sums(segments, ["conv_id"], [asc("offset")], **digest_halves)
    entry = concat_ws(
        ":", *[col(name) - half for name, half in digest_halves.items()]
    ).cast("binary")
    return sums.withColumn(
        "entry", when(col("offset") > 0, entry).otherwise(col("entry"))
    ).drop(*digest_halves)


def _with_descendant_totals(
    segments: DataFrame, block_turns: int, segment_turns: int
) -> DataFrame:
    """Add the totals of the subtree below each segment's last node.

    Each tree's totals are attributed to its minimum ``conv_id``, and its leaves replace the leaf it extends.
    A node's descendant totals are then the sum over its members' later segments, at any nesting depth.
    """
    roots = _build_forest(segments.where(col("offset") > 0), block_turns).nodes.where(
        isnull("parent_conv_id")
    )
    subtree_totals = roots.select(
        "conv_id",
        (col("depth") - segment_turns).alias("offset"),
        col("n_children").alias("more_children"),
        (col("n_leaves") - 1).alias("leaves"),
        col("saved_tokens").alias("saved"),
    )
    joined = (
        segments.drop(*_DESCENDANT_TOTAL_COLUMNS)
        .join(subtree_totals, ["conv_id", "offset"], "left")
        .fillna(0)
    )
    sum_columns = {"more_leaves": col("leaves"), "more_saved": col("saved")}
    return running_sums(joined, ["conv_id"], [desc("offset")], **sum_columns).select(
        *segments.columns
    )


def _build_forest(segments: DataFrame, block_turns: int) -> PrefixTrie:
    """Build one tree per ``entry`` key. Each root has a null parent."""
    blocks = _assign_overlapping_blocks(segments, block_turns)
    fragments = stage(
        blocks.groupBy("block").applyInArrow(
            _contracted_forest, from_arrow_schema(_FRAGMENTS_SCHEMA)
        )
    )
    boundary_nodes = fragments.where(isnotnull("key"))
    # Adjacent blocks overlap by one conversation, so avoid double-counting it as a member or a leaf.
    merged = boundary_nodes.groupBy("key", "parent_key", "depth").agg(
        *[
            F.min(name).alias(name)
            for name in ("block", "conv_id", "parent_conv_id", "n_tokens")
        ],
        *[(1 + F.sum(col(name) - 1)).alias(name) for name in ("n_convs", "n_leaves")],
        *[F.sum(name).alias(name) for name in ("n_children", "saved_tokens")],
    )
    min_conv_ids = boundary_nodes.groupBy("key").agg(F.min("conv_id").alias("smallest"))
    id_lookup = stage(boundary_nodes.select("block", "key").join(min_conv_ids, "key"))

    def resolve_ids(df: DataFrame, key_col: str, id_col: str) -> DataFrame:
        """Map boundary nodes to their global minimum ID. Joining per block avoids skew from the root's children."""
        joined = df.join(
            id_lookup.withColumnRenamed("key", key_col), ["block", key_col], "left"
        )
        return joined.withColumn(id_col, coalesce("smallest", id_col))

    nodes = fragments.where(isnull("key")).drop("conv_ids").unionByName(merged)
    endings = resolve_ids(fragments.where(size("conv_ids") > 0), "key", "conv_id")
    return PrefixTrie(
        resolve_ids(nodes, "parent_key", "parent_conv_id").select(
            *NODE_KEY, "parent_conv_id", *_METRIC_COLUMNS
        ),
        endings.select(*NODE_KEY, col("block").alias("page"), "conv_ids"),
    )


def _assign_overlapping_blocks(segments: DataFrame, block_turns: int) -> DataFrame:
    """Assign sorted segments to blocks by cumulative turn count, copying each block's last segment into the next."""
    weight = size("costs") + 1
    cumulative = running_sums(
        segments, [], [asc("entry"), asc("path"), asc("conv_id")], reach=weight
    )
    start_block = floor((col("reach") - weight) / block_turns)
    end_block = floor(col("reach") / block_turns)
    assigned = cumulative.withColumn(
        "block", explode(array_distinct(array(start_block, end_block)))
    )
    return assigned.withColumn("is_guest", col("block") != start_block)


@dataclass(slots=True)
class _Node:
    """A block-local trie node covering segments ``first`` to ``last``, with ``depth`` relative to its own root."""

    depth: int
    first: int
    last: int
    conv_id: int
    children: list[_Node] = field(default_factory=list)
    ending: list[int] = field(default_factory=list)
    n_leaves: int = 1
    saved_tokens: int = 0

    def ancestor_at(self, depth: int) -> _Node:
        """Create a chain of single-child ancestors up to ``depth`` and return the topmost node."""
        node = self
        while node.depth > depth:
            node = _Node(node.depth - 1, node.first, node.last, node.conv_id, [node])
        return node

    def absorb(self, other: _Node) -> None:
        """Merge in the node that represents the same prefix for the next conversations in sort order."""
        self.last, self.conv_id = other.last, min(self.conv_id, other.conv_id)
        self.children += other.children
        self.ending += other.ending


def _union_neighbours(subtrees: list[_Node], edge_depths: list[int]) -> list[_Node]:
    """Merge adjacent sorted segments with union-find, deepest edge first, and return the tree roots."""
    parents = list(range(len(subtrees)))

    def find(member: int) -> int:
        while parents[member] != member:
            parents[member] = parents[parents[member]]
            member = parents[member]
        return member

    for edge in sorted(range(len(edge_depths)), key=lambda edge: -edge_depths[edge]):
        left, right = find(edge), find(edge + 1)
        subtrees[left], parents[right] = (
            subtrees[left].ancestor_at(edge_depths[edge]),
            left,
        )
        subtrees[left].absorb(subtrees[right].ancestor_at(edge_depths[edge]))
    return subtrees[0].ancestor_at(_VIRTUAL_ROOT_DEPTH).children


def _contracted_forest(block: pa.Table) -> pa.Table:
    """Build a block's nodes with subtree totals. Boundary nodes, which other blocks may share, get a ``key``."""
    columns = block.sort_by("reach").to_pydict()
    paths = [
        [path[i : i + _DIGEST_BYTES] for i in range(0, len(path), _DIGEST_BYTES)]
        for path in columns["path"]
    ]
    entry_keys = columns["entry"]
    is_overlap = columns["is_guest"]
    terminal_nodes = [
        _Node(
            len(path),
            i,
            i,
            conv_id,
            ending=[] if is_overlap[i] or has_next else [conv_id],
        )
        for i, (path, conv_id, has_next) in enumerate(
            zip(paths, columns["conv_id"], columns["goes_on"])
        )
    ]
    edge_depths = [
        (
            _common_prefix_length(*path_pair)
            if entry_keys[edge] == entry_keys[edge + 1]
            else _VIRTUAL_ROOT_DEPTH
        )
        for edge, path_pair in enumerate(pairwise(paths))
    ]
    roots = _union_neighbours(terminal_nodes, edge_depths)
    first_keys = _prefix_keys(entry_keys[0], paths[0])
    last_keys = _prefix_keys(entry_keys[-1], paths[-1])

    def sum_descendants(node: _Node, metric: str) -> int:
        """Sum a descendant metric over the segments ending at a leaf. Overlap rows count in their original block."""
        return (
            0
            if node.children
            else sum(
                columns[metric][node.first + is_overlap[node.first] : node.last + 1]
            )
        )

    def get_boundary_key(node: _Node) -> bytes | None:
        if node.first == 0:
            return first_keys[node.depth]
        return last_keys[node.depth] if node.last == len(paths) - 1 else None

    bfs_order = [(root, None, None) for root in roots]
    fragments = []
    for node, _, _ in bfs_order:
        bfs_order += [
            (child, get_boundary_key(node), node.conv_id) for child in node.children
        ]
    for node, parent_key, parent_conv_id in reversed(bfs_order):
        n_tokens = columns["costs"][node.first][node.depth - 1] if node.depth else 0
        n_convs = node.last - node.first + 1
        node.n_leaves = sum(
            child.n_leaves for child in node.children
        ) or 1 + sum_descendants(node, "more_leaves")
        descendant_savings = sum(
            child.saved_tokens for child in node.children
        ) + sum_descendants(node, "more_saved")
        node.saved_tokens = (n_convs - 1) * n_tokens + descendant_savings
        n_new_children = sum(
            not is_overlap[child.first] for child in node.children
        ) + sum_descendants(node, "more_children")
        depth = columns["offset"][node.first] + node.depth
        id_fields = (
            get_boundary_key(node),
            parent_key,
            columns["block"][0],
            node.conv_id,
            depth,
            parent_conv_id,
        )
        fragments.append(
            (
                *id_fields,
                n_tokens,
                n_convs,
                n_new_children,
                node.n_leaves,
                node.saved_tokens,
                node.ending,
            )
        )
    return pa.table(list(zip(*fragments)), schema=_FRAGMENTS_SCHEMA)


def _common_prefix_length(left: list[bytes], right: list[bytes]) -> int:
    mismatches = (depth for depth, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def _prefix_keys(entry_key: bytes, path: list[bytes]) -> list[bytes]:
    """Return a chained hash key for each prefix of ``path``. Keys are consistent across blocks."""
    return list(
        accumulate(
            path,
            lambda key, turn: hashlib.sha256(key + turn).digest(),
            initial=entry_key,
        )
    )


def _sha256(pages: Iterable[str]) -> str:
    digest, separator = hashlib.sha256(), ""
    for page in pages:
        digest.update((separator + page).encode())
        separator = ","
    return digest.hexdigest()
