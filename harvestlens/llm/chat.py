"""Format conversations for training from a declarative template, with built-in expressions only.

A template is a finite-state machine over roles, and the markers that each role's text stands between. Running the
machine over a conversation tells whether its turns come in a valid order, and each turn gives three segments:
its opening, its text and its closing, each with a flag that says whether the training loss covers it.

A backslash is put after each backslash in a text, and after the first character of each marker in it. So no text
can forge a turn, and dropping each backslash in favour of the character after it restores the text.

A conversation too long for one row is sorted across tasks and cut into parts. The machine runs over each part from
every state, and only these outcomes are chained, so no task gathers more than one part's texts.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain, product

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
    create_map,
    expr,
    flatten,
    isnull,
    lit,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from harvestlens.llm.frames import let, stored
from harvestlens.operators.lookups import Lookup, attach
from harvestlens.operators.ordering import with_group_position


@dataclass(frozen=True)
class RoleFormat:
    opening: str
    closing: str
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """`transitions` gives the next state for a state and a role; a conversation must lead from `start` to a `final`.

    A role without a format is written out between `other_role`'s first two markers, and the third ends its turn.
    """

    roles: Mapping[str, RoleFormat]
    transitions: Mapping[str, Mapping[str, str]]
    start: str
    final: tuple[str, ...]
    preamble: str
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")

    def __post_init__(self) -> None:
        if any(len(marker) < 2 or "\\" in marker for marker in self.markers):
            raise ValueError("a marker needs two characters or more, and no backslash")
        if len(
            {role.opening for role in self.roles.values()}
            - {self.preamble, *self.other_role}
        ) < len(self.roles):
            raise ValueError("each role needs an opening of its own")
        for marker, other in product(self.markers, repeat=2):
            endings = tuple(marker[cut:] for cut in range(1, len(marker)))
            if (marker != other and marker in other) or other.startswith(endings):
                raise ValueError(f"the markers {marker} and {other} can overlap")

    @property
    def markers(self) -> list[str]:
        own = chain.from_iterable(
            (role.opening, role.closing) for role in self.roles.values()
        )
        return sorted({self.preamble, *own, *self.other_role})

    def escape(self, text: Column) -> Column:
        first_characters = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self.markers
        )
        return regexp_replace(text, "|".join([r"\\", *first_characters]), r"$0\\")


INSTRUCT = ChatTemplate(
    roles={
        "system": RoleFormat("<<SYS>>", "<</SYS>>"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("[ANSWER]", "</s>", loss_on_text=True),
    },
    transitions={
        "opened": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    start="opened",
    final=("answered",),
    preamble="<s>",
)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT, part_turns: int = 4096
) -> DataFrame:
    """Make one training example of the rows with each `conv_id`, which have a `turn`, a `role` and a `text`.

    Turns are ordered by `turn`, nulls last, and ties by role and text. A repeated row is a turn of its own, a null
    role or text is empty, and the rows without an id form one conversation. Other columns are ignored.
    A conversation in an invalid order is formatted all the same, and flagged. One of more than `part_turns` turns
    comes as several rows of that many, which joined in order are its example. An empty table gives no rows.

    Returns `conv_id`, `part` (from 0), `n_parts`, the whole conversation's `valid` and `invalid_at` (the place,
    from 0, of the first turn that is out of order or missing), and the part's `segments` (each a `text` with its
    `loss` flag) and `formatted`, their texts joined.
    """
    if part_turns < 1:
        raise ValueError("a part has at least one turn")
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    # Inside a struct, a null id joins like any other.
    rows = turns.select(
        struct("conv_id").alias("chat"),
        struct(isnull("turn"), "turn", role, text).alias("said"),
    )
    too_long = Lookup(
        rows.groupBy("chat").count().filter(col("count") > part_turns), ["chat"]
    )
    if too_long.row_count:
        cut = _aggregate_conversation_parts(
            too_long.attach(rows, "left_semi"), template, part_turns
        )
        parts = _aggregate_conversations(
            too_long.attach(rows, "left_anti"), template
        ).unionByName(cut)
    else:
        parts = _aggregate_conversations(rows, template)

    preamble = when(
        col("part") == 0, array(_build_segment(template.preamble))
    ).otherwise(array())
    emitted = flatten(
        transform(
            "turns", lambda turn: _format_turn(turn["role"], turn["text"], template)
        )
    )
    return parts.withColumn("segments", concat(preamble, emitted)).select(
        "chat.conv_id",
        "part",
        "n_parts",
        isnull("invalid_at").alias("valid"),
        "invalid_at",
        "segments",
        array_join(col("segments.text"), "").alias("formatted"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """The `role` and `text` of each turn, recovered from a formatted conversation alone."""
    names = create_map(
        *(
            lit(part)
            for name, role in template.roles.items()
            for part in (role.opening, name)
        )
    )
    before_name, after_name, other_closing = map(re.escape, template.other_role)
    openings = "|".join(re.escape(role.opening) for role in template.roles.values())
    closings = "|".join(re.escape(role.closing) for role in template.roles.values())
    turn = lit(
        f"(?s)(?:({openings})|{before_name}(.*?){after_name})(.*?)(?:{closings}|{other_closing})"
    )
    opening, name, text = (
        regexp_extract_all(formatted, turn, group) for group in (1, 2, 3)
    )
    roles = zip_with(
        opening,
        name,
        lambda marker, own: coalesce(try_element_at(names, marker), unescape(own)),
    )
    return zip_with(
        roles,
        text,
        lambda role, body: struct(role.alias("role"), unescape(body).alias("text")),
    )


def extract_loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return unescape(
        array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _aggregate_conversations(rows: DataFrame, template: ChatTemplate) -> DataFrame:
    invalid_at = _first_violation(
        _run_state_machine(col("turns.role"), template.start, template), template
    )
    gathered = rows.groupBy("chat").agg(sort_array(collect_list("said")).alias("turns"))
    return gathered.withColumns(
        {"part": expr("0L"), "n_parts": expr("1L"), "invalid_at": invalid_at}
    )


def _aggregate_conversation_parts(
    rows: DataFrame, template: ChatTemplate, part_turns: int
) -> DataFrame:
    placed = with_group_position(rows, ["chat"], ["said"], "place")
    by_part = placed.groupBy("chat", expr(f"place DIV {part_turns}").alias("part"))
    parts = stored(by_part.agg(sort_array(collect_list("said")).alias("turns")))
    states = list(template.transitions)
    runs = array(
        *(_run_state_machine(col("turns.role"), state, template) for state in states)
    ).alias("runs")

    def follow(run: Column, part: Column) -> Column:
        further = try_element_at(
            map_from_arrays(lit(states), part["runs"]), run["state"]
        )
        return _state_struct(
            further["state"], run["accepted"] + coalesce(further["accepted"], lit(0))
        )

    outcomes = parts.groupBy("chat").agg(
        sort_array(collect_list(struct("part", runs))).alias("outcomes")
    )
    chained = aggregate("outcomes", _state_struct(lit(template.start), lit(0)), follow)
    verdict = size("outcomes").cast("long").alias("n_parts"), _first_violation(
        chained, template
    ).alias("invalid_at")
    return attach(parts, outcomes.select("chat", *verdict), ["chat"])


def _state_struct(state: Column, accepted: Column) -> Column:
    """The cast makes `state` nullable: a fold has the type of its first value, in which the state is a literal."""
    return struct(state, accepted).cast("struct<state: string, accepted: long>")


def _run_state_machine(roles: Column, start: str, template: ChatTemplate) -> Column:
    """The machine's last `state`, which is null from the first role without a transition, and the turns `accepted`."""
    states = template.transitions
    moves = {
        state: create_map(*map(lit, chain.from_iterable(states[state].items())))
        for state in states
    }
    table = create_map(*map(lit, chain.from_iterable(moves.items())))

    def advance(run: Column, role: Column) -> Column:
        state = try_element_at(try_element_at(table, run["state"]), role)
        return _state_struct(state, run["accepted"] + state.isNotNull().cast("int"))

    return aggregate(roles, _state_struct(lit(start), lit(0)), advance)


def _first_violation(run: Column, template: ChatTemplate) -> Column:
    return let(
        run,
        lambda ended: when(ended["state"].isin(*template.final), None).otherwise(
            ended["accepted"]
        ),
    )


def _build_segment(text: Column | str, loss: bool = False) -> Column:
    return struct(lit(text).alias("text"), lit(loss).alias("loss"))


def _format_turn(role: Column, text: Column, template: ChatTemplate) -> Column:
    def framed(opening: Column | str, form: RoleFormat) -> Column:
        body = _build_segment(template.escape(text), form.loss_on_text)
        return array(
            _build_segment(opening),
            body,
            _build_segment(form.closing, form.loss_on_closing),
        )

    before_name, after_name, closing = template.other_role
    other = framed(
        concat(lit(before_name), template.escape(role), lit(after_name)),
        RoleFormat("", closing),
    )
    known = (
        when(role == name, framed(form.opening, form))
        for name, form in template.roles.items()
    )
    return coalesce(*known, other)
