"""Reconstruct conversation threads from quoted replies, using only DataFrame functions.

Messages have a `role`, a `text`, a `turn` that increases with send time, and a `conv_id` that
identifies where they were posted, such as a mailing list or a ticket. Reply relationships are inferred
solely from quotes: lines prefixed with one `>` per nesting level.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.llm.tables import stored
from auditlens.scaling.joins import lookup_join
from auditlens.scaling.ordered import with_previous_non_null

# Matches a quoted line and its optional attribution line, such as "On Monday, Ann wrote:".
_QUOTED_LINE_PATTERN = r"(?md)^(?:[^\n]* wrote:\s*\n)?[ \t]*>[^\n]*\n?"
_SENTENCE_OR_PARAGRAPH_BREAK = r" (?:(?<=[.!?] ) *| +)"
_WHITESPACE = " \t\r\n"
_MESSAGE_ORDER_COLUMNS = ["turn", "tie"]


def thread_messages(messages: DataFrame) -> DataFrame:
    """Return each message with its quotes stripped and its position in the thread inferred from them.

    Quoted passages (lines and sentences) are lower-cased, whitespace-normalised and hashed so that partial
    and rewrapped quotes match. Each is joined to the latest earlier message with the same `conv_id` that
    contains it unquoted. `parent_turn` identifies the message with the most matched text at the shallowest
    matching level, reported as `quote_level`, so a reply to a missing message attaches to the nearest
    quoted ancestor. Ties go to the later message.

    A message without a parent is the root of a thread, identified by `conv_id`, `root_turn` and `root_hash`.
    `position` is the zero-based index in a depth-first, pre-order traversal of the reply tree.
    `depth` is the distance from the root.

    Duplicate rows are removed. Null text is treated as empty, null is a valid `conv_id` or `role`, and
    null turns sort first. Messages with the same turn cannot reply to each other. Other columns are
    ignored.
    """
    deduplicated = messages.select(
        "conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text")
    ).distinct()
    with_lines = deduplicated.withColumn("lines", _parse_lines(F.col("text")))
    parsed = stored(
        with_lines.select(
            "conv_id",
            "turn",
            "role",
            F.btrim(
                F.regexp_replace("text", _QUOTED_LINE_PATTERN, ""), F.lit(_WHITESPACE)
            ).alias("text"),
            F.xxhash64("role", "text").alias("tie"),
            _extract_passages(F.col("lines")).alias("passages"),
            F.monotonically_increasing_id().alias("node"),
        )
    )
    replies = stored(_find_reply_parents(parsed))
    positions = _compute_reply_order(
        parsed.select("node", *_MESSAGE_ORDER_COLUMNS), replies
    )
    parent_links = replies.select("node", "parent_turn", "quote_level")
    threaded = parsed.join(positions, "node").join(parent_links, "node", "left")
    return threaded.select(
        "conv_id",
        "root_turn",
        "root_hash",
        "position",
        "depth",
        "turn",
        "parent_turn",
        "quote_level",
        "role",
        "text",
    )


def format_chats(threaded: DataFrame, max_messages: int = 64) -> DataFrame:
    """Format the output of `thread_messages` as ChatML `chat` text, with `turns` and `parent_turns` arrays.

    Long threads are split across rows, numbered by `part`, to bound row size. A null role is
    written as `unknown`. Text that looks like a ChatML marker is escaped by inserting a space.
    """
    message = F.struct(
        "position",
        "turn",
        "parent_turn",
        _format_chatml_message("role", "text").alias("markup"),
    )
    part = F.floor(F.col("position") / max_messages).alias("part")
    grouped = threaded.groupBy("conv_id", "root_turn", "root_hash", part)
    return grouped.agg(F.sort_array(F.collect_list(message)).alias("messages")).select(
        "conv_id",
        "root_turn",
        "root_hash",
        "part",
        F.col("messages.turn").alias("turns"),
        F.col("messages.parent_turn").alias("parent_turns"),
        F.array_join("messages.markup", "").alias("chat"),
    )


def _parse_lines(text: Column) -> Column:
    """Split text into normalised lines, each with its quote `level` and its `body` without the quote prefix."""

    def count_quote_markers(line: Column) -> Column:
        return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(">")))

    def parse_line(line: Column) -> Column:
        body = F.rtrim(F.ltrim(line, F.lit("> ")))
        return F.struct(
            (count_quote_markers(line) - count_quote_markers(body)).alias("level"),
            body.alias("body"),
        )

    return F.transform(
        F.split(F.regexp_replace(F.lower(text), r"[\h\r]{2,}|[\t\r\xA0]", " "), "\n"),
        parse_line,
    )


def _extract_passages(lines: Column) -> Column:
    """Return the distinct lines and sentences at each quote level as a `passage` hash and a `weight` (length)."""

    def extract_at_level(level: Column) -> Column:
        bodies = F.transform(
            lines, lambda line: F.when(line.level == level, line.body).otherwise("")
        )
        sentences = F.split(
            F.trim(F.array_join(bodies, " ")), _SENTENCE_OR_PARAGRAPH_BREAK
        )
        return F.transform(
            F.array_remove(F.array_union(bodies, sentences), ""),
            lambda text: hash_passage(level, text),
        )

    def hash_passage(level: Column, text: Column) -> Column:
        return F.struct(
            level.alias("level"),
            F.xxhash64(text).alias("passage"),
            F.length(text).alias("weight"),
        )

    return F.flatten(F.transform(F.array_distinct(lines["level"]), extract_at_level))


def _find_reply_parents(parsed: DataFrame) -> DataFrame:
    """Find the `parent` of each message that quotes another message in the input.

    Quotes are matched to originals with an as-of lookup, so common passages do not cause a join explosion.
    """
    passages = parsed.select(
        "conv_id", *_MESSAGE_ORDER_COLUMNS, "node", F.inline("passages")
    )
    passages = passages.withColumn("is_original", F.col("level") == 0)
    original = F.when(F.col("is_original"), F.struct(*_MESSAGE_ORDER_COLUMNS, "node"))
    quotes = with_previous_non_null(
        passages,
        ["conv_id", "passage"],
        ["turn", "is_original", "tie"],
        original,
        "original",
    )
    quotes = quotes.filter(~F.col("is_original") & F.col("original").isNotNull())
    candidates = quotes.groupBy(
        "node", *_MESSAGE_ORDER_COLUMNS, "level", "original"
    ).agg(F.sum("weight").alias("weight"))
    best_match = F.max(
        F.struct((-F.col("level")).alias("nearness"), "weight", "original")
    )
    return candidates.groupBy("node", *_MESSAGE_ORDER_COLUMNS).agg(
        best_match["original"]["node"].alias("parent"),
        best_match["original"]["turn"].alias("parent_turn"),
        (-best_match["nearness"]).alias("quote_level"),
    )


def _compute_reply_order(nodes: DataFrame, replies: DataFrame) -> DataFrame:
    """Compute each message's root, depth-first position and depth by list ranking the reply tree's Euler tour.

    The tour enters a message (step 2n), visits its replies and exits it (step 2n + 1). Each step's `back`
    column points to its predecessor, and pointer doubling computes prefix sums from the root. This takes
    a logarithmic number of joins, all on unique keys, regardless of a thread's depth or fan-out.
    """
    node, parent, prev_sibling, last_child = map(
        F.col, ("node", "parent", "elder", "youngest")
    )
    siblings = with_previous_non_null(
        replies, ["parent"], _MESSAGE_ORDER_COLUMNS, node, "elder"
    ).select("node", "parent", "elder")
    last_replies = (
        replies.groupBy(parent)
        .agg(F.max_by(node, F.struct(*_MESSAGE_ORDER_COLUMNS)))
        .toDF("node", "youngest")
    )
    tree = lookup_join(nodes.join(siblings, "node", "left"), last_replies, ["node"])

    def build_step(
        step_id: Column,
        prev_step_id: Column,
        position: Column,
        depth: Column,
        is_start: Column,
    ) -> Column:
        root = F.when(
            is_start,
            F.struct(F.col("turn").alias("root_turn"), F.col("tie").alias("root_hash")),
        )
        increments = position.cast("long").alias("position"), depth.cast("long").alias(
            "depth"
        )
        return F.struct(
            step_id.alias("step"),
            prev_step_id.alias("back"),
            *increments,
            root.alias("root"),
        )

    is_reply = parent.isNotNull()
    entry_step = build_step(
        2 * node,
        F.coalesce(2 * prev_sibling + 1, 2 * parent),
        is_reply,
        is_reply,
        ~is_reply,
    )
    exit_step = build_step(
        2 * node + 1,
        F.coalesce(2 * last_child + 1, 2 * node),
        F.lit(0),
        F.lit(-1),
        F.lit(False),
    )
    steps = stored(tree.select(F.inline(F.array(entry_step, exit_step))))
    is_entry = F.col("step") % 2 == 0
    is_ranked = F.col("root").isNotNull()
    while not steps.filter(is_entry & ~is_ranked).isEmpty():
        predecessors = steps.select(
            F.col("step").alias("back"), F.struct("*").alias("earlier")
        )
        sums = [
            F.col(name) + F.col(f"earlier.{name}") for name in ("position", "depth")
        ]
        doubled = (
            steps.filter(~is_ranked)
            .join(predecessors, "back")
            .select("step", "earlier.back", *sums, "earlier.root")
        )
        steps = stored(steps.filter(is_ranked).union(doubled))
    return steps.filter(is_entry).select(
        F.shiftright("step", 1).alias("node"), "root.*", "position", "depth"
    )


def _format_chatml_message(role_col: str, text_col: str) -> Column:
    content = F.concat(F.coalesce(role_col, F.lit("unknown")), F.lit("\n"), text_col)
    return F.concat(
        F.lit("<|im_start|>"),
        F.replace(content, F.lit("<|im_"), F.lit("< |im_")),
        F.lit("<|im_end|>\n"),
    )
