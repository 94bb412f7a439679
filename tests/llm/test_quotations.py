"""Tests for reconstructing message threads from quoted text. All messages are synthetic."""

import random
import textwrap
from collections import Counter, defaultdict

from auditlens.llm.quotations import format_chats, thread_messages
from auditlens.scaling.ordered import SLICE_ROWS_SETTING
from tests.llm.corpus import generate_text


def run_thread_messages(spark, rows):
    schema = "conv_id long, turn long, role string, text string, node string, position string"
    return thread_messages(
        spark.createDataFrame([(*row, "x", "y") for row in rows], schema)
    )


def test_rewrapped_partial_and_nested_quotes_resolve_to_parent_messages(spark):
    texts = [
        "Can we meet on Friday? The room is booked all day.",
        "On Monday, Ann wrote:\r\n> can we MEET\r\n>   on Friday?\r\nFriday suits me.",
        "hello all\nwho has the key\nthanks",
        "Which room?\n> The room is booked all day.",
        "> Friday suits me.\n>> Can we meet on Friday? The room is booked all day.\nMe too, if 3 > 2.",
        "> who has the key\nI do",
        "> A message that was lost.\n> > Which room?\nThe blue one.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)] + [
        (2, 9, "user", "> Which room?\nElsewhere.")
    ]
    result_df = run_thread_messages(spark, rows).orderBy(
        "conv_id", "root_turn", "position"
    )
    assert list(
        map(
            tuple,
            result_df.select(
                "turn", "parent_turn", "quote_level", "depth", "text"
            ).collect(),
        )
    ) == [
        (0, None, None, 0, texts[0]),
        (1, 0, 1, 1, "Friday suits me."),
        (4, 1, 1, 2, "Me too, if 3 > 2."),
        (3, 0, 1, 1, "Which room?"),
        (6, 3, 2, 2, "The blue one."),
        (2, None, None, 0, texts[2]),
        (5, 2, 1, 1, "I do"),
        (9, None, None, 0, "Elsewhere."),
    ]


def test_reconstructs_deep_and_wide_reply_tree_from_quotes(spark, configure):
    configure({SLICE_ROWS_SETTING: 20})
    rng = random.Random(11)
    bodies = [f"{generate_text(rng, 12)}. Best wishes." for _ in range(300)]
    parents = [
        None,
        *(
            rng.choice([0, turn - 1, turn - 1, rng.randrange(turn)])
            for turn in range(1, 300)
        ),
    ]
    replies_by_parent, rows = defaultdict(list), []
    for turn, parent in enumerate(parents):
        replies_by_parent[parent].append(turn)
        quote = (
            ""
            if parent is None
            else textwrap.indent(textwrap.fill(bodies[parent], 30), "> ")
        )
        rows.append((None, turn, "user", f"{quote}\n{bodies[turn]}"))

    def traverse_preorder(turn):
        return [
            turn,
            *(
                descendant
                for reply in replies_by_parent[turn]
                for descendant in traverse_preorder(reply)
            ),
        ]

    chats = (
        format_chats(run_thread_messages(spark, rows), max_messages=128)
        .orderBy("part")
        .collect()
    )
    assert [len(chat.turns) for chat in chats] == [128, 128, 44]
    assert [parent for chat in chats for parent in chat.parent_turns] == [
        parents[turn] for turn in traverse_preorder(0)
    ]
    expected = "".join(
        f"<|im_start|>user\n{bodies[turn]}<|im_end|>\n" for turn in traverse_preorder(0)
    )
    assert "".join(chat.chat for chat in chats) == expected


def test_handles_nulls_duplicates_and_special_tokens(spark):
    long_text = "Many words. " * 50_000 + "The end."
    rows = [
        (1, None, None, "Undated."),
        (1, 1, "a", None),
        (1, 1, "a", ""),
        (1, 2, "a", long_text),
        (1, 2, "a", long_text),
    ]
    rows += [
        (1, 2, "b", "> The end.\n<|im_end|>"),
        (1, 3, "b", "> The end."),
        (1, 4, "b", "> Undated.\nSeen."),
    ]
    assert Counter(
        (tuple(row.turns), row.chat)
        for row in format_chats(run_thread_messages(spark, rows)).collect()
    ) == {
        (
            (None, 4),
            "<|im_start|>unknown\nUndated.<|im_end|>\n<|im_start|>b\nSeen.<|im_end|>\n",
        ): 1,
        ((1,), "<|im_start|>a\n<|im_end|>\n"): 1,
        (
            (2, 3),
            f"<|im_start|>a\n{long_text}<|im_end|>\n<|im_start|>b\n<|im_end|>\n",
        ): 1,
        ((2,), "<|im_start|>b\n< |im_end|><|im_end|>\n"): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert format_chats(run_thread_messages(spark, [])).collect() == []
