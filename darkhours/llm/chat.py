"""Convert reply trees into training conversations using only Spark SQL functions.

Pointer-doubling self-joins find each leaf's root and the score of the path between them. The best
leaves are selected and their paths are reconstructed from the same jump tables, longest jump first.
The number of joins is logarithmic in the tree depth, and none of them carries message text.

A turn is serialized as ``<turn>role<text>text</turn>`` plus a newline. If a role or text contains
one of the three tags, it is escaped with a backslash after its ``<``, even if backslashes are
already there. Nothing else is changed, and parsing removes one backslash.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    inline,
    lag,
    lit,
    nanvl,
    octet_length,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from darkhours.llm.columns import let
from darkhours.llm.runtime import checkpoint_and_release
from darkhours.operators.ordering import with_running_aggregates

OPEN = "<turn>"
SEPARATOR = "<text>"
CLOSE = "</turn>\n"
TRAINED_ROLE = "assistant"

_TAG_SUFFIX_PATTERN = r"(\\*+(?:/?turn|text)>)"
_MESSAGE_KEY = ["conv_id", "message_id"]
_BRANCH_KEY = ["conv_id", "branch"]
_MAX_TURN_ID = 2**63 - 1
# Up to this rank limit, Spark keeps only the top-k rows of each group before the shuffle.
_SMALL_BRANCH_LIMIT = 1000


def escape_tags(text: Column) -> Column:
    return regexp_replace(text, f"<{_TAG_SUFFIX_PATTERN}", r"<\\$1")


def unescape_tags(text: Column) -> Column:
    return regexp_replace(text, rf"<\\{_TAG_SUFFIX_PATTERN}", "<$1")


def _turn_id() -> Column:
    return coalesce(col("turn").cast("bigint"), lit(_MAX_TURN_ID)).alias("message_id")


def build_message_trees(turns: DataFrame) -> DataFrame:
    """Build reply trees, without text, from a flat log. Each turn's parent is the previous turn."""
    parent_id = lag("message_id").over(
        Window.partitionBy("conv_id").orderBy("message_id")
    )
    messages = turns.select("conv_id", _turn_id()).distinct()
    return messages.withColumns({"parent_id": parent_id, "score": lit(0.0)})


def _build_parent_links(messages: DataFrame) -> DataFrame:
    """Return each message's parent (``above``) and the path ``length`` and ``score`` excluding it."""
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    return (
        messages.filter(col("message_id").isNotNull())
        .groupBy(*_MESSAGE_KEY)
        .agg(F.min("parent_id").alias("above"), F.max(score).alias("score"))
        .withColumn("length", lit(1).cast("bigint"))
    )


def _join_on_message(
    df: DataFrame, id_col: str, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join on conversation and ``id_col``, adding the matching lookup row as the struct ``found``."""
    entries = lookup_df.select(
        col("conv_id").alias("in_conv"),
        col("message_id").alias("entry"),
        struct(*lookup_df.drop(*_MESSAGE_KEY).columns).alias("found"),
    )
    join_condition = col("conv_id").eqNullSafe(col("in_conv")) & (
        col(id_col) == col("entry")
    )
    return df.join(entries, join_condition, how).drop("in_conv", "entry")


def _resolve_root_paths(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return message-to-root paths and the ancestor jump tables for distances 1, 2, 4, ...

    In a forest, every iteration resolves at least one message. If none is resolved, the remaining
    messages are in or below a cycle.
    """
    links = checkpoint_and_release(_build_parent_links(messages))
    jump_tables = []
    n_pending = None
    while True:
        pending = links.filter("above IS NOT NULL")
        resolved = links.filter("above IS NULL")
        prev_n_pending = n_pending
        n_pending = pending.count()
        if n_pending in (0, prev_n_pending):
            return resolved, jump_tables or [pending]
        jump_tables.append(pending)
        doubled = _join_on_message(pending, "above", links).select(
            *_MESSAGE_KEY,
            "found.above",
            *(
                (col(name) + coalesce(f"found.{name}", lit(0))).alias(name)
                for name in ("score", "length")
            ),
        )
        links = checkpoint_and_release(resolved.unionByName(doubled))


def _rank_leaves(leaves: DataFrame, max_branches: int | None) -> DataFrame:
    """Return the top ``leaves`` with their rank as ``branch``, spreading large trees over tasks."""
    order = [desc("branch_score"), desc("depth"), "message_id"]
    if max_branches is not None and max_branches <= _SMALL_BRANCH_LIMIT:
        candidates = leaves
        rank = row_number().over(Window.partitionBy("conv_id").orderBy(*order))
    else:
        candidates = with_running_aggregates(
            leaves.withColumn("n", lit(1)), ["conv_id"], order, {"n": F.sum}
        )
        rank = coalesce("n_before", lit(0)).cast("int") + 1
    ranked = candidates.select(*leaves.columns, rank.alias("branch"))
    return (
        ranked if max_branches is None else ranked.filter(col("branch") <= max_branches)
    )


def select_best_paths(messages: DataFrame, max_branches: int | None = 1) -> DataFrame:
    """Return one row per message on each conversation's top ``max_branches`` paths (all if None).

    Root-to-leaf paths are ranked by mean score, then by length, then by lowest leaf id.
    Returns ``conv_id``, ``branch`` (the rank), ``branch_score``, ``depth`` and ``message_id``.
    """
    paths, jump_tables = _resolve_root_paths(messages)
    parents = (
        jump_tables[0]
        .select("conv_id", col("above").alias("message_id"), "length")
        .distinct()
    )
    leaves = _join_on_message(paths, "message_id", parents, "left_anti").select(
        *_MESSAGE_KEY,
        (col("score") / col("length")).alias("branch_score"),
        col("length").alias("depth"),
    )
    path_nodes = _rank_leaves(leaves, max_branches)
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        ancestor = struct(
            col("found.above").alias("message_id"),
            (col("depth") - 2**level).alias("depth"),
        )
        node_and_ancestor = inline(array(struct("message_id", "depth"), ancestor))
        path_nodes = (
            _join_on_message(
                path_nodes, "message_id", jump_table.select(*_MESSAGE_KEY, "above")
            )
            .select(*_BRANCH_KEY, "branch_score", node_and_ancestor)
            .filter(col("depth") > 0)
        )
    return path_nodes


def _path_window() -> WindowSpec:
    tiebreakers = map(asc_nulls_last, ("found.role", "found.text"))
    return Window.partitionBy(*_BRANCH_KEY).orderBy("depth", *tiebreakers)


def _apply_chat_template(turns: DataFrame) -> DataFrame:
    """Render each path's ``found`` roles and texts with the chat template and compute loss spans."""
    role, body = (
        escape_tags(coalesce(f"found.{name}", lit(""))) for name in ("role", "text")
    )
    header = concat(lit(OPEN), role, lit(SEPARATOR))
    size = octet_length("body")
    running_window = _path_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    start = (
        F.sum(octet_length("head") + size + len(CLOSE)).over(running_window)
        - size
        - len(CLOSE)
    )
    span = when(col("found.role") == TRAINED_ROLE, struct("start", size.alias("size")))
    turn = struct("start", concat("head", "body", lit(CLOSE)).alias("written"))
    return (
        turns.withColumns({"head": header, "body": body})
        .withColumn("start", start)
        .groupBy(*_BRANCH_KEY)
        .agg(
            F.max("branch_score").alias("branch_score"),
            array_join(sort_array(collect_list(turn))["written"], "").alias(
                "formatted"
            ),
            sort_array(collect_list(span)).alias("loss_spans"),
        )
    )


def format_conversations(
    messages: DataFrame, max_branches: int | None = 1
) -> DataFrame:
    """Return one formatted conversation for each path from ``select_best_paths``.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``score``, ``role`` and ``text``;
    other columns are ignored. Returns ``conv_id``, ``branch``, ``branch_score``, ``formatted`` and
    ``loss_spans``: the ``start`` and ``size``, in UTF-8 bytes, of each assistant text.

    A message whose parent is null or missing is a root. A null role or text is treated as empty, a
    null score as 0, and a null ``conv_id`` as a regular id. Messages without an id, and those in or
    below a cycle, are excluded. Rows with the same id are deduplicated, keeping the lowest parent
    id, the highest score, and the first role and text in sort order. Empty input gives no rows.
    """
    contents = messages.select(*_MESSAGE_KEY, "role", "text")
    turns = _join_on_message(
        select_best_paths(messages, max_branches), "message_id", contents, "inner"
    )
    is_first = col("depth") != lag("depth", default=0).over(_path_window())
    return _apply_chat_template(
        turns.withColumn("is_first", is_first).filter("is_first")
    )


def format_log(turns: DataFrame) -> DataFrame:
    """Format a flat log of ``conv_id``, ``turn``, ``role`` and ``text`` like ``format_conversations``.

    Turn numbers may have gaps. All rows of a turn are kept, including duplicates, and are ordered by
    role and text. Nulls sort last, and rows with a null ``conv_id`` form one conversation.

    Paths are computed from turn numbers alone. All of a conversation's texts end up in one row, so
    they are shuffled only once, by ``conv_id``, and matched to path positions within the partition.
    """
    contents = turns.select(
        "conv_id", _turn_id(), struct("role", "text").alias("found")
    )
    positions = select_best_paths(build_message_trees(turns)).select(
        *_MESSAGE_KEY, struct("branch", "branch_score", "depth").alias("place")
    )
    return _apply_chat_template(
        contents.unionByName(positions, allowMissingColumns=True)
        .repartition("conv_id")
        .withColumn("place", F.max("place").over(Window.partitionBy(*_MESSAGE_KEY)))
        .dropna(subset=["found", "place"])
        .select("conv_id", "place.*", "found")
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into each turn's original ``role`` and ``text``."""

    def parse_turn(serialized: Column) -> Column:
        content = substr(serialized, lit(len(OPEN) + 1))
        return struct(
            unescape_tags(substring_index(content, SEPARATOR, 1)).alias("role"),
            unescape_tags(substring_index(content, SEPARATOR, -1)).alias("text"),
        )

    return transform(array_remove(split(formatted, CLOSE), ""), parse_turn)


def extract_loss_span_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span in ``loss_spans``."""

    def extract_text(content: Column, span: Column) -> Column:
        return unescape_tags(
            substring(content, span["start"] + 1, span["size"]).cast("string")
        )

    return let(
        formatted.cast("binary"),
        lambda content: transform(loss_spans, lambda span: extract_text(content, span)),
    )
