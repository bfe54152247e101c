"""Format conversations as training text with a loss mask, using only native Spark expressions.

A turn is rendered as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Consecutive messages with the
same role are merged into one turn, separated by ``<|im_next|>``. Control strings in roles and texts
are escaped to prevent marker injection. :func:`parse_chat` reverses all of these steps.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    get,
    isnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from riskstream.llm.columns import let, record, with_struct_fields
from riskstream.operators.lookups import broadcast_if_small

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TEXT_SEPARATOR = "<|im_next|>"
TURN_END = "<|im_end|>"

TURNS_PER_PART = 512

# Control strings of this template and other common ones (<s>, [INST], <<SYS>>). Maps the regex for
# the first character to the regex for the remainder.
_CONTROL_STRINGS = {"<": r"\||/?s>|/?SYS>>", r"\[": r"/?INST\]"}


def escape(text: Column) -> Column:
    r"""Escape each control string with a backslash: ``</s>`` becomes ``<\/s>``.

    Strings that already look escaped get an extra backslash, so escaping is always reversible.
    """
    return regexp_replace(text, _control_prefix_pattern(r"\\*+"), r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, _control_prefix_pattern(r"\\++") + r"\\", "$1")


def format_chats(
    messages: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` as ``conv_id, part, formatted, loss_spans``.

    ``loss_spans`` are the half-open code point ranges of ``formatted`` that hold the escaped texts
    of ``trained_role``. A ``part`` covers ``turns_per_part`` turn numbers. Typical conversations
    fit in one part, while very long ones are split across tasks; each part is a well-formed chat.

    Messages are ordered by turn, then role, then text; those with a null turn come last, in a null
    part. A null role or text is treated as empty, duplicate rows are kept as repeated messages, and
    rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    message = record(
        turn=col("turn"),
        role=coalesce("role", lit("")),
        text=coalesce("text", lit("")),
    )
    part = expr(f"turn DIV {turns_per_part:d}").alias("part")
    grouped = messages.groupBy("conv_id", part).agg(
        collect_list(message).alias("messages")
    )
    escaped = transform(
        sort_array("messages"),
        lambda msg: record(role=escape(msg.role), text=escape(msg.text)),
    )
    rendered = let(
        let(escaped, _merge_turns), lambda turns: _render_turns(turns, trained_role)
    )
    return with_struct_fields(grouped, rendered).drop("messages")


def parse_chat(formatted: Column) -> Column:
    """Parse a formatted chat into individual messages with unescaped ``role`` and ``text``."""

    def parse_turn(role_and_body: Column) -> Column:
        return transform(
            split(role_and_body[1], re.escape(TEXT_SEPARATOR)),
            lambda text: record(role=unescape(role_and_body[0]), text=unescape(text)),
        )

    turn_pattern = f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}"
    turns = regexp_extract_all(formatted, lit(turn_pattern), 1)
    split_turns = transform(turns, lambda turn: split(turn, re.escape(ROLE_END), 2))
    return flatten(transform(split_turns, parse_turn))


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, without a separator."""
    texts = transform(
        loss_spans,
        lambda span: unescape(formatted.substr(span.start + 1, span.end - span.start)),
    )
    return array_join(texts, "")


def audit_chats(parts: DataFrame) -> DataFrame:
    """Parse formatted chats and compute digests for reconciling them with their source.

    Returns per ``conv_id``: ``n_turns`` (message count), ``turns_sha256`` (over each message's
    role, newline, text and newline), ``loss_chars`` and ``loss_sha256`` (over the loss span text),
    and ``formatted_chars``. A digest needs its whole input in one row, so this is the only step
    that reassembles multi-part conversations.
    """
    formatted = col("formatted")
    parsed = with_struct_fields(parts, record(messages=parse_chat(formatted))).select(
        struct("conv_id").alias("key"),
        record(
            is_last=isnull("part"),
            part=col("part"),
            n_turns=size("messages"),
            transcript=array_join(transform("messages", _transcript_entry), ""),
            loss=extract_loss_text(formatted, col("loss_spans")),
            n_chars=F.length(formatted),
        ).alias("piece"),
    )
    split_keys = broadcast_if_small(
        parts.groupBy(struct("conv_id").alias("key")).count().filter("count > 1")
    )
    unsplit = parsed.join(split_keys, "key", "anti").select(
        "key", array("piece").alias("pieces")
    )
    reassembled = (
        parsed.join(split_keys, "key", "semi")
        .groupBy("key")
        .agg(sort_array(collect_list("piece")).alias("pieces"))
    )
    loss_text = array_join("pieces.loss", "")
    return unsplit.unionByName(reassembled).select(
        "key.conv_id",
        _array_sum("pieces.n_turns").alias("n_turns"),
        sha2(array_join("pieces.transcript", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        _array_sum("pieces.n_chars").alias("formatted_chars"),
    )


def _control_prefix_pattern(backslashes: str) -> str:
    patterns = (
        f"{first}(?={backslashes}(?:{rest}))"
        for first, rest in _CONTROL_STRINGS.items()
    )
    return f"({'|'.join(patterns)})"


def _merge_turns(messages: Column) -> Column:
    """Merge consecutive messages with the same role into structs of ``role`` and ``texts``."""

    def is_turn_start(index: Column) -> Column:
        return ~messages[index].role.eqNullSafe(get(messages, index - 1).role)

    def build_turn(start: Column, next_start: Column) -> Column:
        length = coalesce(next_start, size(messages)) - start
        return record(
            role=messages[start].role, texts=F.slice(messages, start + 1, length).text
        )

    return let(
        F.filter(sequence(lit(0), size(messages) - 1), is_turn_start),
        lambda starts: zip_with(starts, F.slice(starts, 2, size(starts)), build_turn),
    )


def _render_turns(turns: Column, trained_role: str) -> Column:
    def render_turn(turn: Column) -> Column:
        body = array_join(turn.texts, TEXT_SEPARATOR)
        return concat(lit(TURN_START), turn.role, lit(ROLE_END), body, lit(TURN_END))

    def scan_turn(cursor: Column, turn: Column) -> Column:
        def scan_text(acc: Column, text: Column) -> Column:
            span = record(start=acc.at, end=acc.at + F.length(text))
            new_spans = when(turn.role == escape(lit(trained_role)), array(span))
            spans = coalesce(concat(acc.spans, new_spans), acc.spans)
            return record(at=span.end + len(TEXT_SEPARATOR), spans=spans)

        def finish(acc: Column) -> Column:
            return record(
                at=acc.at + len(TURN_END) - len(TEXT_SEPARATOR), spans=acc.spans
            )

        body_start = cursor.at + len(TURN_START) + F.length(turn.role) + len(ROLE_END)
        return aggregate(
            turn.texts, record(at=body_start, spans=cursor.spans), scan_text, finish
        )

    initial_cursor = record(
        at=lit(0), spans=array().cast("array<struct<start:int,end:int>>")
    )
    return record(
        formatted=array_join(transform(turns, render_turn), ""),
        loss_spans=aggregate(turns, initial_cursor, scan_turn).spans,
    )


def _transcript_entry(message: Column) -> Column:
    return concat(message.role, lit("\n"), message.text, lit("\n"))


def _array_sum(column: str) -> Column:
    return aggregate(column, lit(0).cast("long"), lambda acc, x: acc + x)
