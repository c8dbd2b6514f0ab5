"""Format chat turns as loss-masked training strings and parse them back, using only DataFrames."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURNS_PER_PART = 256
ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``opening``, role, ``separator``, text and ``closing``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of any control token in ``controls``. This prevents control token injection and is
    reversible. The loss mask covers the texts of ``learned_roles``, and also their closing token
    if ``learn_closing`` is set.
    """

    opening: str = "<s>[INST]"
    separator: str = "[/INST]"
    closing: str = "</s>"
    controls: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_closing: bool = False

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        other_chars = {char for control in self.controls for char in control[1:]}
        if (
            first_chars & other_chars
            or ESCAPE in first_chars | other_chars
            or min(map(len, self.controls)) < 2
        ):
            raise ValueError(
                "Controls must start with a character that none has later on."
            )
        if not {self.separator, self.closing} <= set(self.controls):
            raise ValueError("The separator and the closing must be control strings.")
        if (
            self.separator in self.opening + self.closing
            or self.closing in self.opening
        ):
            raise ValueError("The separator and the closing must occur once in a turn.")

    def escape(self, text: Column) -> Column:
        text = F.replace(text, F.lit(ESCAPE), F.lit(2 * ESCAPE))
        for control in self.controls:
            text = F.replace(
                text, F.lit(control), F.lit(control[0] + ESCAPE + control[1:])
            )
        return text

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, f"(?s){re.escape(ESCAPE)}(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted string back into the original ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            header, text = (
                F.substring_index(turn, self.separator, count) for count in (1, -1)
            )
            role = F.substr(header, F.lit(len(self.opening) + 1))
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = F.split(formatted, re.escape(self.closing))
        return F.transform(F.filter(turns, lambda turn: turn != ""), parse_turn)

    def read_loss(self, formatted: Column, spans: Column) -> Column:
        """Return the text covered by the loss mask, concatenated and unescaped."""

        def extract_span(span: Column) -> Column:
            return F.substr(formatted, span["start"] + 1, span["end"] - span["start"])

        return self.unescape(F.array_join(F.transform(spans, extract_span), ""))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Format canonical turns into ``conv_id``, ``part``, ``formatted`` and ``loss_spans`` rows.

    Span offsets are in code points, end exclusive. Each part holds ``part_turns`` consecutive turn
    numbers, so a very long conversation is spread across tasks. Concatenating its parts in order
    gives the full string.

    Turns are ordered by turn number (nulls last), then by role and text, and duplicates are kept.
    Null roles and texts are treated as empty, and turns with a null ``conv_id`` form a single
    conversation.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    turns_df = turns.select(
        "conv_id", turn_number.alias("turn"), role.alias("role"), text.alias("text")
    )
    turns_df = turns_df.withColumn(
        "part", F.expr(f"turn div {part_turns}")
    ).repartition("conv_id", "part")

    header = F.concat(
        F.lit(template.opening), template.escape(role), F.lit(template.separator)
    )
    body = F.concat(template.escape(text), F.lit(template.closing))
    turn_window = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    cumulative_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    offsets_df = turns_df.withColumns({"head": header, "body": body}).withColumn(
        "through",
        F.sum(F.length("head") + F.length("body")).over(cumulative_window).cast("int"),
    )
    excluded_suffix_length = 0 if template.learn_closing else len(template.closing)
    loss_span = F.struct(
        (F.col("through") - F.length("body")).alias("start"),
        (F.col("through") - excluded_suffix_length).alias("end"),
    )
    formatted_turns = F.collect_list(
        F.struct("through", F.concat("head", "body").alias("string"))
    )
    loss_spans = F.collect_list(
        F.when(F.col("role").isin(*template.learned_roles), loss_span)
    )
    return offsets_df.groupBy("conv_id", "part").agg(
        F.array_join(F.sort_array(formatted_turns)["string"], "").alias("formatted"),
        F.sort_array(loss_spans).alias("loss_spans"),
    )


def audit_conversations(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the formatted parts and return counts and checksums for each conversation.

    ``turns_sha256`` covers the role and text of each turn, each followed by a newline, and
    ``loss_sha256`` covers the text under the loss mask. Spark cannot hash incrementally, so each
    conversation is aggregated into a single value here.
    """

    def serialize_turn(turn: Column) -> Column:
        return F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))

    formatted = F.col("formatted")
    part_struct = F.struct(
        "part",
        F.array_join(F.transform("turns", serialize_turn), "").alias("spoken"),
        template.read_loss(formatted, F.col("loss_spans")).alias("learned"),
    )
    parsed_df = parts.withColumn("turns", template.read_turns(formatted))
    conversations_df = parsed_df.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sum(F.length(formatted)).alias("formatted_chars"),
        F.sort_array(F.collect_list(part_struct)).alias("parts"),
    )
    turns_text, loss_text = (
        F.array_join(F.col("parts")[name], "") for name in ("spoken", "learned")
    )
    return conversations_df.select(
        "conv_id",
        "n_turns",
        F.sha2(turns_text, 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
