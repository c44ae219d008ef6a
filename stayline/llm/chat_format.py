"""Format conversations as training text with a per-segment loss mask, validating role order with a state machine."""

import hashlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    length,
    lit,
    make_valid_utf8,
    printf,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stayline.llm.texts import sanitized_text
from stayline.operators.skew import Lookup, number_rows
from stayline.session import materialize

PART_TURNS = 256
ESCAPE_CHAR = "\\"
_TURN_ORDER = ("unnumbered", "turn", "role", "text")
_TOTAL_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_out_of_order")
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_out_of_order": pa.int64(),
        "state": pa.string(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format defining the allowed role order, the turn delimiters and the roles that contribute to the loss.

    ``transitions`` maps a state and a role to the next state. Any other turn is out of order and leaves the state
    unchanged. A turn is rendered as ``turn_start``, role, ``text_start``, text, ``turn_end``.
    """

    transitions: Mapping[str, Mapping[str, str]]
    start: str
    accepting: tuple[str, ...]
    trained_roles: tuple[str, ...] = ("assistant",)
    train_turn_end: bool = False
    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"

    def __post_init__(self) -> None:
        target_states = {
            state for by_role in self.transitions.values() for state in by_role.values()
        }
        if not {self.start, *self.accepting, *target_states} <= self.transitions.keys():
            raise ValueError("every state needs an entry in transitions")
        if any(len(marker) < 2 or ESCAPE_CHAR in marker for marker in self.markers):
            raise ValueError(
                "a marker needs two characters, and none may be the escape character"
            )
        for (index, marker), (other_index, other) in product(
            enumerate(self.markers), repeat=2
        ):
            overlaps = any(
                other.startswith(marker[offset:]) for offset in range(1, len(marker))
            )
            if overlaps or (index != other_index and marker in other):
                raise ValueError(
                    f"the markers {marker!r} and {other!r} overlap, so text could forge one"
                )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The marker strings that delimit a turn and its text."""
        return self.turn_start, self.text_start, self.turn_end

    def escaped(self, text: Column) -> Column:
        """Escape text by doubling backslashes and inserting a backslash after the first character of each marker."""
        marker_pattern = "|".join(map(_quote_regex, self.markers))
        return regexp_replace(text, rf"(?s)(?=\\|{marker_pattern})(.)", r"$1\\")

    def unescaped(self, text: Column) -> Column:
        """Reverse the escaping applied by ``escaped``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def segments(self, role: Column, text: Column) -> Column:
        """Build the header, text and end segments of one turn."""
        is_trained_role = role.isin(list(self.trained_roles))
        contents = {
            "header": (
                concat(lit(self.turn_start), self.escaped(role), lit(self.text_start)),
                lit(False),
            ),
            "text": (self.escaped(text), is_trained_role),
            "end": (lit(self.turn_end), is_trained_role & lit(self.train_turn_end)),
        }
        return array(
            *(
                struct(
                    lit(kind).alias("kind"), content.alias("text"), loss.alias("loss")
                )
                for kind, (content, loss) in contents.items()
            )
        )

    def run(self, state: Column, roles: Column) -> Column:
        """Run the state machine over ``roles`` and return the final ``state`` and an ``in_order`` flag per turn."""

        def apply_transition(acc: Column, role: Column) -> Column:
            cases = (
                when(
                    (acc["state"] == source_state) & (role == allowed_role),
                    lit(target_state),
                )
                for source_state, by_role in self.transitions.items()
                for allowed_role, target_state in by_role.items()
            )
            next_state = coalesce(*cases, lit(None).cast("string"))
            in_order = array_append(acc["in_order"], next_state.isNotNull())
            return struct(
                coalesce(next_state, acc["state"]).alias("state"),
                in_order.alias("in_order"),
            )

        initial = struct(
            state.alias("state"), array().cast("array<boolean>").alias("in_order")
        )
        return aggregate(roles, initial, apply_transition)

    def parsed(self, formatted: Column) -> Column:
        """Parse formatted text back into the ``role`` and ``text`` of each turn."""

        def parse_turn(formatted_turn: Column) -> Column:
            role, text = (
                split_part(formatted_turn, lit(self.text_start), lit(index))
                for index in (1, 2)
            )
            role = substr(role, lit(len(self.turn_start) + 1))
            return struct(
                self.unescaped(role).alias("role"), self.unescaped(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, _quote_regex(self.turn_end)), ""), parse_turn
        )


DEFAULT_TEMPLATE = ChatTemplate(
    transitions={
        "opening": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    start="opening",
    accepting=("answered",),
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    turns_per_part: int = PART_TURNS,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into parts of at most ``turns_per_part`` turns.

    Returns ``conv_id``, a zero-based ``part``, ``n_parts``, the ``segments`` (kind, text, loss), an ``in_order`` flag
    per turn, and the ``state`` after the part. Out-of-order turns are flagged but still formatted.

    Turns are sorted by number with nulls last, then by role and text. A null role or text is treated as empty,
    duplicate rows remain separate turns, and rows with a null id form one conversation. Row numbering for a long
    conversation is distributed across tasks, and each part's entry state is derived from summaries of earlier parts.
    """
    normalized = turns.select(
        struct(col("conv_id").cast("bigint").alias("conv_id")).alias("key"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        make_valid_utf8(coalesce("role", lit(""))).alias("role"),
        sanitized_text().alias("text"),
    )
    long_conv_keys = Lookup.of(
        normalized.groupBy("key")
        .count()
        .where(col("count") > turns_per_part)
        .select("key")
    )
    short_convs = normalized.join(
        long_conv_keys.hinted(), "key", "left_anti"
    ).selectExpr("*", "0L AS part", "1L AS n_parts")
    parts = _collect_turns(short_convs).withColumn("entry", lit(template.start))
    if long_conv_keys.n_bytes:
        long_convs = number_rows(
            normalized.join(long_conv_keys.hinted(), "key", "left_semi"),
            ["key"],
            _TURN_ORDER,
            "place",
            "size",
        )
        chunked = long_convs.selectExpr(
            "*",
            f"(place - 1) DIV {turns_per_part} AS part",
            f"ceil(size / {turns_per_part}) AS n_parts",
        )
        parts = parts.unionByName(
            _with_entry_states(materialize(_collect_turns(chunked)), template)
        )
    segments = flatten(
        transform("turns", lambda turn: template.segments(turn["role"], turn["text"]))
    )
    evaluated = parts.withColumn("ran", template.run(col("entry"), col("turns.role")))
    return evaluated.select(
        "key.conv_id",
        "part",
        "n_parts",
        segments.alias("segments"),
        "ran.in_order",
        "ran.state",
    )


def compute_conversation_digests(
    parts: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute per-conversation counts and digests of the formatted parts, for verifying an export.

    ``turns_sha256`` covers each parsed role and text, both newline-terminated, and ``loss_sha256`` covers the
    unescaped text included in the loss. A conversation is ``valid`` if all its turns are in order and it ends in an
    accepting state. SHA-256 is sequential, so the parts of a long conversation stream through one task.
    """
    formatted = array_join("segments.text", "")
    lines = transform(
        template.parsed(formatted),
        lambda turn: printf(lit("%s\n%s\n"), turn.role, turn.text),
    )
    loss_text = template.unescaped(
        expr("array_join(filter(segments, segment -> segment.loss).text, '')")
    )
    parsed_parts = parts.select(
        *("conv_id", "part", "n_parts", "state"),
        lines.alias("lines"),
        loss_text.alias("learned"),
        length(formatted).alias("formatted_chars"),
        size(array_remove("in_order", True)).alias("n_out_of_order"),
    ).withColumns(
        {
            "n_turns": size("lines"),
            "loss_chars": length("learned"),
            "lines": array_join("lines", ""),
        }
    )
    sorted_parts = (
        parsed_parts.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    multi_part = sorted_parts.mapInArrow(
        _stream_digests, from_arrow_schema(_DIGESTS_SCHEMA)
    )
    digest_columns = {
        "turns_sha256": sha2("lines", 256),
        "loss_sha256": sha2("learned", 256),
    }
    single_part = (
        parsed_parts.where("n_parts = 1")
        .withColumns(digest_columns)
        .select(*multi_part.columns)
    )
    is_valid = (col("n_out_of_order") == 0) & col("state").isin(
        list(template.accepting)
    )
    return multi_part.union(single_part).withColumn("valid", is_valid).drop("state")


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"


def _collect_turns(df: DataFrame) -> DataFrame:
    turns = sort_array(collect_list(struct(*_TURN_ORDER)))
    return df.groupBy("key", "part", "n_parts").agg(turns.alias("turns"))


def _with_entry_states(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add each part's entry state by chaining small per-part tables of the exit state for every possible entry."""
    states = list(template.transitions)
    start = template.start

    def resolve_entry_states(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by("part")
        preceding_exits = summaries["exits"].to_pylist()[:-1]
        entry_states = accumulate(
            preceding_exits,
            lambda state, exit_states: exit_states[states.index(state)],
            initial=start,
        )
        return summaries.drop_columns("exits").append_column(
            "entry", pa.array(list(entry_states))
        )

    exit_states = transform(
        lit(states), lambda state: template.run(state, col("turns.role"))["state"]
    )
    summaries = parts.select("key.conv_id", "part", exit_states.alias("exits"))
    entry_states = summaries.groupBy("conv_id").applyInArrow(
        resolve_entry_states, "conv_id bigint, part bigint, entry string"
    )
    return parts.join(
        entry_states.select(struct("conv_id").alias("key"), "part", "entry"),
        ["key", "part"],
    )


def _stream_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index in range(batch.num_rows):
            (part,) = batch.slice(index, 1).to_pylist()
            if part["part"] == 0:
                totals, turns_hash, loss_hash = (
                    dict.fromkeys(_TOTAL_COLUMNS, 0),
                    hashlib.sha256(),
                    hashlib.sha256(),
                )
            totals = {name: total + part[name] for name, total in totals.items()}
            turns_hash.update(part["lines"].encode())
            loss_hash.update(part["learned"].encode())
            if part["part"] == part["n_parts"] - 1:
                row = (
                    part
                    | totals
                    | {
                        "turns_sha256": turns_hash.hexdigest(),
                        "loss_sha256": loss_hash.hexdigest(),
                    }
                )
                yield pa.RecordBatch.from_pylist([row], _DIGESTS_SCHEMA)
