"""Normalize chat records of various layouts to canonical turns, using only DataFrame functions.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].role``. It selects
a declarative ``ChatLayout``, which maps the record's fields to turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

_TURNS_SCHEMA = "array<struct<turn: long, role: string, text: string>>"


@dataclass(frozen=True)
class FixedRoleTurn:
    """A single turn with a fixed role, whose text is its non-empty fields joined by a blank line.

    An ``optional`` turn is omitted when it has no text. For other turns the first field must exist.
    """

    role: str
    fields: tuple[str, ...]
    optional: bool = False


@dataclass(frozen=True)
class TurnList:
    """Turns whose role is read from a field: one per array element, or one per flat record."""

    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class ChatLayout:
    """A mapping from record fields to turns, with an optional field for the first turn number."""

    name: str
    parts: tuple[FixedRoleTurn | TurnList, ...]
    first_turn: str | None = None

    @property
    def required(self) -> frozenset[str]:
        """The field paths a record must have to match this layout."""
        turn_list_paths = [
            (part.role, part.text) for part in self.parts if isinstance(part, TurnList)
        ]
        required_turns = [
            part
            for part in self.parts
            if isinstance(part, FixedRoleTurn) and not part.optional
        ]
        paths = {self.first_turn, *(part.fields[0] for part in required_turns)}.union(
            *turn_list_paths
        )
        return frozenset(paths - {None})

    @property
    def paths(self) -> frozenset[str]:
        return self.required.union(
            *(part.fields for part in self.parts if isinstance(part, FixedRoleTurn))
        )


_SYSTEM_TURN = FixedRoleTurn("system", ("system", "system_prompt"), optional=True)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


def _prompt_response_layout(
    name: str, prompt_fields: tuple[str, ...], response_field: str
) -> ChatLayout:
    return ChatLayout(
        name,
        (
            _SYSTEM_TURN,
            FixedRoleTurn("user", prompt_fields),
            FixedRoleTurn("assistant", (response_field,)),
        ),
    )


# Common layouts of public chat datasets. If a record matches several, the first takes precedence.
LAYOUTS = (
    ChatLayout("turn_rows", (TurnList("role", "text"),), first_turn="turn"),
    ChatLayout(
        "messages",
        (
            _SYSTEM_TURN,
            TurnList("messages[].role", "messages[].content", _ROLE_ALIASES),
        ),
    ),
    ChatLayout(
        "speakers",
        (
            _SYSTEM_TURN,
            TurnList("conversations[].from", "conversations[].value", _ROLE_ALIASES),
        ),
    ),
    ChatLayout(
        "request_log",
        (
            TurnList("request.messages[].role", "request.messages[].content"),
            FixedRoleTurn("assistant", ("response.message.content",)),
        ),
    ),
    _prompt_response_layout("instruction_output", ("instruction", "input"), "output"),
    _prompt_response_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _prompt_response_layout("prompt_completion", ("prompt",), "completion"),
    _prompt_response_layout("prompt_response", ("prompt",), "response"),
    _prompt_response_layout("question_answer", ("question",), "answer"),
)


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def field_paths(data_type: DataType, path: str = "") -> Iterator[str]:
    """Yield the path of each leaf field in a data type, marking arrays with ``[]``."""
    if isinstance(data_type, StructType):
        for child in data_type.fields:
            yield from field_paths(
                child.dataType, f"{path}.{child.name}" if path else child.name
            )
    elif isinstance(data_type, ArrayType):
        yield from field_paths(data_type.elementType, f"{path}[]")
    else:
        yield path


def select_layout(
    paths: Iterable[str], layouts: Sequence[ChatLayout] = LAYOUTS
) -> ChatLayout | None:
    """Look up a layout by the fingerprint of ``paths``, ignoring paths that no layout requires.

    If fields of several layouts are mixed, use the first layout with all required paths present.
    """
    identifying_paths = set(paths) & set().union(
        *(layout.required for layout in layouts)
    )
    registry = {fingerprint(layout.required): layout for layout in reversed(layouts)}
    matching_layouts = (
        layout for layout in layouts if layout.required <= identifying_paths
    )
    return registry.get(fingerprint(identifying_paths)) or next(matching_layouts, None)


def normalize_turns(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Normalize records of a single layout to ``conv_id``, ``turn``, ``role`` and ``text`` rows.

    The input must have a ``conv_id`` column. Null roles and texts become empty strings, a null
    array yields no turns, and duplicate records yield duplicate turns. Raises ``ValueError`` if no
    layout matches the schema.
    """
    paths = set(field_paths(records.schema))
    layout = select_layout(paths, layouts)
    if layout is None:
        raise ValueError(f"No chat layout fits the fields {sorted(paths)}.")
    values = {path: _at(None, path) for path in layout.paths & paths}
    return records.select("conv_id", F.inline(_build_turns(layout, values)))


def parse_json_turns(
    records: DataFrame, column: str, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Parse a JSON column of mixed layouts into canonical turns, each tagged with its ``layout``.

    A field is present if it is not null. A record that is malformed, matches no layout or has no
    turns yields one row with null turn, role and text, so it can be quarantined rather than lost.
    Only the distinct combinations of required paths are collected to the driver, where a layout is
    selected once per combination.
    """
    known_paths = sorted(set().union(*(layout.paths for layout in layouts)))
    identifying_paths = sorted(set().union(*(layout.required for layout in layouts)))
    top_level_fields = F.from_json(column, "map<string, string>").alias("fields")
    parsed_df = records.select("conv_id", top_level_fields).select(
        "conv_id",
        *(
            _extract_json_field(path).alias(f"value_{i}")
            for i, path in enumerate(known_paths)
        ),
    )
    values = {path: F.col(f"value_{i}") for i, path in enumerate(known_paths)}

    def path_if_present(path: str) -> Column:
        is_present = (
            F.exists(values[path], F.isnotnull)
            if "[]" in path
            else values[path].isNotNull()
        )
        return F.when(is_present, path)

    present_paths = F.array_compact(F.array(*map(path_if_present, identifying_paths)))
    fingerprints_by_layout: dict[str, list[str]] = {}
    for (paths,) in parsed_df.select(present_paths).distinct().collect():
        if layout := select_layout(paths, layouts):
            fingerprints_by_layout.setdefault(layout.name, []).append(
                fingerprint(paths)
            )

    layout_name = F.lit(None).cast("string")
    turns = F.lit(None).cast(_TURNS_SCHEMA)
    for layout in (
        layout for layout in layouts if layout.name in fingerprints_by_layout
    ):
        matches_layout = F.col("fingerprint").isin(fingerprints_by_layout[layout.name])
        layout_name = F.when(matches_layout, layout.name).otherwise(layout_name)
        turns = F.when(matches_layout, _build_turns(layout, values)).otherwise(turns)
    fingerprinted_df = parsed_df.withColumn(
        "fingerprint", F.sha2(F.array_join(present_paths, "\n"), 256)
    )
    return fingerprinted_df.select(
        "conv_id", F.inline_outer(turns), layout_name.alias("layout")
    )


def _at(parent: Column | None, path: str) -> Column:
    """Return the nested field at ``path``, as an array of values if the path crosses an array."""
    for field_name in path.replace("[]", "").split("."):
        parent = F.col(field_name) if parent is None else parent[field_name]
    return parent


def _extract_json_field(path: str) -> Column:
    root, *nested_fields = path.split(".")
    value = F.try_element_at("fields", F.lit(root.removesuffix("[]")))
    if not nested_fields:
        return value
    schema = StringType()
    for parent, child in reversed(list(zip([root, *nested_fields], nested_fields))):
        schema = StructType().add(child.removesuffix("[]"), schema)
        schema = ArrayType(schema) if parent.endswith("[]") else schema
    return _at(F.from_json(value, schema), ".".join(nested_fields))


def _build_turns(layout: ChatLayout, values: Mapping[str, Column]) -> Column:
    turn_arrays = [
        (
            _build_fixed_role_turn
            if isinstance(part, FixedRoleTurn)
            else _build_turn_list
        )(part, values)
        for part in layout.parts
    ]
    first_turn = (
        values[layout.first_turn].try_cast("long") if layout.first_turn else F.lit(0)
    )

    def add_turn_number(turn: Column, index: Column) -> Column:
        return F.struct((first_turn + index).alias("turn"), turn["role"], turn["text"])

    return F.transform(F.concat(*turn_arrays), add_turn_number).cast(_TURNS_SCHEMA)


def _build_fixed_role_turn(part: FixedRoleTurn, values: Mapping[str, Column]) -> Column:
    fields = [values[path].cast("string") for path in part.fields if path in values]
    text = F.concat_ws("\n\n", *(F.when(value != "", value) for value in fields))
    turns = F.array(_turn_struct(F.lit(part.role), text))
    return F.filter(turns, lambda turn: turn["text"] != "") if part.optional else turns


def _build_turn_list(part: TurnList, values: Mapping[str, Column]) -> Column:
    def build_turn(raw_role: Column, text: Column) -> Column:
        role = raw_role = raw_role.cast("string")
        for alias, canonical_role in part.role_names.items():
            role = F.when(raw_role == alias, canonical_role).otherwise(role)
        return _turn_struct(role, text)

    if "[]" not in part.role:
        return F.array(build_turn(values[part.role], values[part.text]))
    return F.coalesce(
        F.zip_with(values[part.role], values[part.text], build_turn), F.array()
    )


def _turn_struct(role: Column, text: Column) -> Column:
    role, text = (F.coalesce(value.cast("string"), F.lit("")) for value in (role, text))
    return F.struct(role.alias("role"), text.alias("text"))
