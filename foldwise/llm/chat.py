"""Format conversations for training and parse them back, using only DataFrame operations.

A formatted conversation looks like ``<s>[SYS]Be brief.[/SYS][INST]Hi[/INST][REPLY]Hello</s>``.
Markers in message text are escaped by inserting a backslash after their first character, even if
backslashes are already there. This prevents turn injection and keeps the escaping reversible.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    get,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from foldwise.llm.reply_trees import select_best_branches
from foldwise.llm.spans import evaluate_once


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that delimit conversation turns.

    ``roles`` lists each known role with its opening and closing marker. ``other`` is the fallback
    for unknown roles: the markers before the role name, between name and text, and after the text.
    A marker starts with ``<`` or ``[`` and ends with ``>`` or ``]``, with no such brackets or
    backslashes in between.
    """

    begin: str = "<s>"
    roles: tuple[tuple[str, str, str], ...] = (
        ("system", "[SYS]", "[/SYS]"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "[REPLY]", "</s>"),
    )
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"[<\[][^<>\[\]\\]+[>\]]", marker) for marker in self.markers
        ):
            raise ValueError(
                f"Not all of these are well-formed markers: {self.markers}"
            )
        openers = [
            self.begin,
            *self.other[:2],
            *(opener for _, opener, _ in self.roles),
        ]
        if len(set(openers) - set(self._closers)) < len(openers):
            raise ValueError("Only closing markers may be used more than once")

    @property
    def markers(self) -> list[str]:
        return [
            self.begin,
            *self.other,
            *(marker for role in self.roles for marker in role[1:]),
        ]

    @property
    def _closers(self) -> list[str]:
        return [self.other[2], *(closer for _, _, closer in self.roles)]

    def escape(self, text: Column) -> Column:
        """Escape any template markers in ``text``."""
        return regexp_replace(text, rf"([<\[])(?=\\*(?:{self._tails()}))", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Undo :meth:`escape`."""
        return regexp_replace(text, rf"([<\[])\\(?=\\*(?:{self._tails()}))", "$1")

    def opening(self, role: Column) -> Column:
        """Return the turn prefix for ``role``."""
        fallback = concat(lit(self.other[0]), self.escape(role), lit(self.other[1]))
        return coalesce(
            *(when(role == name, tag) for name, tag, _ in self.roles), fallback
        )

    def closing(self, role: Column) -> Column:
        """Return the turn suffix for ``role``."""
        role_cases = (when(role == name, tag) for name, _, tag in self.roles)
        return coalesce(*role_cases, lit(self.other[2]))

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of ``(role, text)`` structs."""

        def parse_turn(raw: Column) -> Column:
            fields = split(raw, _build_alternation_pattern(self.markers))
            role_cases = (
                when(raw.startswith(tag), name) for name, tag, _ in self.roles
            )
            role = coalesce(*role_cases, self.unescape(get(fields, 1)))
            text = self.unescape(element_at(fields, -1))
            return struct(role.alias("role"), text.alias("text"))

        body = substr(formatted, lit(len(self.begin) + 1))
        turns = F.filter(
            split(body, _build_alternation_pattern(self._closers)),
            lambda raw: raw != "",
        )
        return transform(turns, parse_turn)

    def masked_text(self, formatted: Column, loss_mask: Column) -> Column:
        """Extract, unescape and concatenate the text spans selected by a loss mask."""

        def extract_spans(data: Column) -> Column:
            # Slice by byte offset; code point offsets would rescan from the start for each span.
            slices = transform(
                loss_mask, lambda s: data.substr(s.start_byte + 1, s.n_bytes)
            )
            return transform(slices, lambda text: self.unescape(text.cast("string")))

        return array_join(evaluate_once(formatted.cast("binary"), extract_spans), "")

    def _tails(self) -> str:
        return _build_alternation_pattern([marker[1:] for marker in self.markers])


def format_conversations(
    messages: DataFrame, template: ChatTemplate = ChatTemplate(), max_branches: int = 1
) -> DataFrame:
    """Format the top ``max_branches`` paths of every reply tree, each as one conversation.

    Returns ``conv_id``, ``branch``, ``leaf_id``, ``score``, ``formatted`` and ``loss_mask``. The
    mask has one span per message from the trained role: zero-based ``start`` and ``length`` in
    code points, and ``start_byte`` and ``n_bytes`` in UTF-8.

    Null roles and texts become empty strings, unknown roles are written out by name, and texts are
    never truncated. See :func:`foldwise.llm.reply_trees.select_best_branches` for the input schema
    and the handling of ties, duplicates, missing ids, extra columns and empty tables.
    """
    keys = ["conv_id", "branch", "leaf_id", "score"]
    role = col("role")
    turns = select_best_branches(messages, max_branches).select(
        *keys,
        "position",
        (role == template.trained_role).alias("trained"),
        template.opening(role).alias("opening"),
        template.escape(col("text")).alias("text"),
        template.closing(role).alias("closing"),
    )
    formatted_turn = concat("opening", "text", "closing")
    window = (
        Window.partitionBy(*keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def get_span(
        size: Callable[[Column], Column], start_col: str, length_col: str
    ) -> list[Column]:
        text_len = size(col("text")).cast("long")
        closing_len = size(col("closing"))
        end = (
            size(lit(template.begin))
            + F.sum(size(formatted_turn)).over(window)
            - closing_len
        )
        return [(end - text_len).alias(start_col), text_len.alias(length_col)]

    cols = get_span(length, "start", "length") + get_span(
        octet_length, "start_byte", "n_bytes"
    )
    span = when(col("trained"), struct(*cols))
    sorted_turns = sort_array(collect_list(struct("position", "turn")))["turn"]
    return (
        turns.select(
            *keys, "position", formatted_turn.alias("turn"), span.alias("span")
        )
        .groupBy(*keys)
        .agg(
            concat(lit(template.begin), array_join(sorted_turns, "")).alias(
                "formatted"
            ),
            sort_array(collect_list("span")).alias("loss_mask"),
        )
    )


def audit_conversations(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute sizes and checksums of their content.

    ``turns_sha256`` covers each turn's role and text, both followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text selected by the loss mask.
    """
    formatted = col("formatted")
    parsed = chats.select(
        "conv_id",
        template.parse(formatted).alias("turns"),
        template.masked_text(formatted, col("loss_mask")).alias("trained"),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = transform("turns", lambda t: concat(t.role, lit("\n"), t.text, lit("\n")))
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _build_alternation_pattern(strings: list[str]) -> str:
    return "|".join(map(re.escape, dict.fromkeys(strings)))
