"""Format reply trees as training conversations using only Spark SQL.

Messages have the columns `tree_id, message_id, parent_id, role, text, score`. Self-joins find each
message's ancestor 1, 2, 4, ... levels up (binary lifting), so building root-to-leaf paths takes
O(log depth) joins. These joins carry only ids. Message text is joined once, after the paths have
been selected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfold.operators.ranking import with_group_row_number, top_k_per_group
from wayfold.operators.skew import lookup
from wayfold.scratch import MaterialisedFrame, store, store_result

_MESSAGE = ["tree", "node"]
_BRANCH = ["tree", "leaf"]


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that formats each turn as `opener`, role, `separator`, text, `closer`.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of any delimiter or `reserved` string. This is reversible and prevents text from
    injecting a turn or a special token.
    """

    opener: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closer: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    loss_role: str = "assistant"

    def __post_init__(self):
        if any(len(token) < 2 or "\\" in token for token in self._control_strings):
            raise ValueError(
                "control strings need two characters or more, and no backslash"
            )

    def escape(self, text: Column) -> Column:
        control_pattern = "|".join(map(re.escape, self._control_strings))
        escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        return F.regexp_replace(escaped, f"(?s)(?={control_pattern})(.)", r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of `role, text` structs."""

        def parse_turn(turn: Column) -> Column:
            body = F.substring_index(turn, self.closer, 1)
            role, text = (
                F.substring_index(body, self.separator, side) for side in (1, -1)
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = F.filter(
            F.split(formatted, re.escape(self.opener)), lambda _, index: index > 0
        )
        return F.transform(turns, parse_turn)

    def masked_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Return an array with the unescaped text of each loss span."""

        def extract_spans(data: Column) -> Column:
            def extract_text(span: Column) -> Column:
                length = span["byte_end"] - span["byte_start"]
                return self.unescape(
                    F.substr(data, span["byte_start"] + 1, length).cast("string")
                )

            return F.transform(loss_spans, extract_text)

        # Wrap the bytes in an array so that the cast is evaluated once rather than once per span.
        return F.transform(F.array(formatted.cast("binary")), extract_spans)[0]

    @property
    def _control_strings(self) -> tuple[str, ...]:
        return self.opener, self.separator, self.closer, *self.reserved


def to_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert `conv_id, turn, role, text` rows to messages, each replying to the previous one.

    Rows are ordered by turn (nulls last), role and text. Duplicate rows are kept as separate turns.
    All rows with a null `conv_id` form one conversation.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    return turns.withColumn("place", F.row_number().over(turn_window)).selectExpr(
        "conv_id AS tree_id",
        "place AS message_id",
        "nullif(place - 1, 0) AS parent_id",
        "role",
        "text",
        "double(NULL) AS score",
    )


def format_reply_trees(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    branches: int | None = 1,
) -> DataFrame:
    """Format the top `branches` branches of each tree (all if None) as one conversation each.

    Returns `tree_id, leaf_id, rank, score, n_turns, formatted, loss_spans`. A branch's score is the
    mean of its non-null message scores. Unscored branches rank last, and ties go to the smaller
    leaf id. Loss spans cover the text of the template's `loss_role` turns, as `start, end` in code
    points and `byte_start, byte_end` in UTF-8 bytes, with exclusive ends. Trees can be any size,
    but each formatted branch must fit in a single string.

    A message with a null or missing parent is a root. Null roles and texts become empty strings,
    and a null `tree_id` is treated as a regular key. Messages with a null id, or unreachable from a
    root because of a cycle, are dropped. Duplicate ids are resolved by keeping the smallest
    `(parent_id, score, role, text)`. Other columns are ignored, and empty input gives empty output.
    """
    content = F.min(F.struct("parent_id", "score", "role", "text")).alias("content")
    deduped = (
        messages.where("message_id IS NOT NULL")
        .groupBy("tree_id", "message_id")
        .agg(content)
    )
    # Wrap `tree_id` in a struct to make the join key null-safe.
    keyed = deduped.selectExpr(
        "struct(tree_id) AS tree", "message_id AS node", "content.*"
    )
    nodes = store(keyed, "messages")

    top_paths = store_result(
        messages.sparkSession, "steps", lambda: _select_top_paths(nodes, branches)
    )
    turns = lookup(top_paths.frame, nodes.select(*_MESSAGE, "role", "text"), _MESSAGE)
    return _render_conversations(turns, template)


def _select_top_paths(nodes: MaterialisedFrame, branches: int | None) -> DataFrame:
    """Return `tree, leaf, rank, score, node, height` for each message in the top branches."""
    paths = _build_ancestor_paths(nodes)
    scored = lookup(paths, nodes.select(*_MESSAGE, "score"), _MESSAGE)
    # Round so that floating-point summation order does not affect tie-breaking.
    branch_scores = scored.groupBy(*_BRANCH).agg(
        F.round(F.avg("score"), 9).alias("score")
    )
    order = [F.desc_nulls_last("score"), "leaf"]
    if branches is None:
        ranked = with_group_row_number(branch_scores, ["tree"], order, "place")
        ranked = ranked.withColumn("place", F.col("place") + 1)
    else:
        ranked = top_k_per_group(branch_scores, ["tree"], order, branches)
    top_branches = ranked.select(
        *_BRANCH, F.col("place").cast("long").alias("rank"), "score"
    )
    return paths.join(top_branches, _BRANCH)


def _build_ancestor_paths(nodes: MaterialisedFrame) -> DataFrame:
    """Pair each leaf with itself and all its ancestors, returning `tree, leaf, node, height`."""
    replies = nodes.frame.selectExpr("tree", "node AS reply", "parent_id AS node")
    replies = lookup(replies, nodes.select(*_MESSAGE), _MESSAGE, "left_semi")
    jumps = [
        store(replies.selectExpr("tree", "reply AS node", "node AS ancestor"), "jumps")
    ]
    # In a forest, the jump table shrinks each time the distance doubles. If it stops shrinking,
    # the remaining messages are in a cycle or descend from one.
    while jumps[-1].rows and (len(jumps) == 1 or jumps[-1].rows < jumps[-2].rows):
        midpoints = jumps[-1].frame.selectExpr(
            "tree", "node AS start", "ancestor AS node"
        )
        next_jump = lookup(midpoints, jumps[-1], _MESSAGE)
        jumps.append(
            store(next_jump.selectExpr("tree", "start AS node", "ancestor"), "jumps")
        )

    parents = jumps[0].frame.selectExpr("tree", "ancestor AS node")
    excluded_nodes = parents.union(jumps.pop().frame.select(*_MESSAGE)).distinct()
    leaves = nodes.frame.select(*_MESSAGE).join(excluded_nodes, _MESSAGE, "left_anti")
    paths = leaves.selectExpr("tree", "node AS leaf", "node", "0L AS height")
    # Apply the longest jumps first to keep intermediate results small until the last iterations.
    for level, jump in reversed(list(enumerate(jumps))):
        stack_expr = (
            f"stack(2, node, height, ancestor, height + {2**level}) AS (node, height)"
        )
        expanded = lookup(paths, jump, _MESSAGE, "left").selectExpr(
            *_BRANCH, stack_expr
        )
        paths = expanded.where("node IS NOT NULL")
        if not level or not jumps[level - 1].fits_broadcast:
            paths = store(paths, "paths").frame
    return paths


def _render_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    role, text = (
        template.escape(F.coalesce(name, F.lit(""))) for name in ("role", "text")
    )
    header = F.concat(F.lit(template.opener), role, F.lit(template.separator))
    closer = F.lit(template.closer)
    rendered = turns.withColumn("text", text).withColumn(
        "piece", F.concat(header, "text", closer)
    )

    branch_window = Window.partitionBy(*_BRANCH).orderBy(F.desc("height"))
    cumulative_window = branch_window.rowsBetween(Window.unboundedPreceding, 0)
    bounds = []
    for prefix, length_fn in (("", F.length), ("byte_", F.octet_length)):
        end = (
            F.sum(length_fn("piece")).over(cumulative_window) - length_fn(closer)
        ).cast("int")
        rendered = rendered.withColumn(f"{prefix}length", length_fn("text"))
        bounds += [
            (end - F.col(f"{prefix}length")).alias(f"{prefix}start"),
            end.alias(f"{prefix}end"),
        ]
    span = F.when(F.col("role") == template.loss_role, F.struct(*bounds))

    sorted_turns = F.sort_array(
        F.collect_list(F.struct("height", "piece", "span")), asc=False
    )
    grouped = rendered.withColumn("span", span).groupBy(*_BRANCH, "rank", "score")
    return grouped.agg(sorted_turns.alias("turns")).selectExpr(
        "tree.tree_id",
        "leaf AS leaf_id",
        "rank",
        "score",
        "bigint(size(turns)) AS n_turns",
        "array_join(turns.piece, '') AS formatted",
        "array_compact(turns.span) AS loss_spans",
    )
