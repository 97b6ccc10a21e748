r"""Render conversations as round-trip-validated training text, using only DataFrame functions.

    conversation := turn*
    turn         := "<|im_start|>" role "\n" text "<|im_end|>\n"

The parser reads ``<\|`` as ``<|``, ``<\\`` as ``<\``, and ``<\n`` as a line feed. Each turn is
first rendered unescaped, parsed back and compared with its source. The escape level increases only
until the round trip succeeds, so ordinary text is never altered.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    forall,
    instr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from orderloom.llm.columns import let
from orderloom.operators.joins import lookup, union_by_name
from orderloom.operators.sequences import Sequences
from orderloom.session import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_ESCAPE = "<\\"
# Escape levels: no escaping, turn delimiters only, or every sequence the parser treats as special.
_NOTHING, _CONTROL_STRINGS, _EVERYTHING = range(3)


def format_conversations(
    turns: DataFrame,
    loss_role: str = "assistant",
    whole_bytes: int = 16 << 20,
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``, ordered by ``turn``.

    Returns ``conv_id``, ``part``, the ``formatted`` text and its ``loss_mask``: the UTF-8 byte
    ranges (``start``, ``end``) of the ``loss_role`` messages. A conversation of up to
    ``whole_bytes`` produces one row with a null ``part``. A longer one is never aggregated whole:
    it is split at turn boundaries into rows of about ``part_bytes``, ordered by ``part``.

    A null text or role is treated as empty. Null turns sort last, ties are broken by role and then
    text, and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. Empty
    input produces empty output.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    turn_bytes = (
        octet_length(role) + octet_length(text) + len(f"{TURN_START}\n{TURN_END}\n")
    )
    sizes = turns.groupBy("conv_id").agg(F.sum(turn_bytes).alias("size"))
    oversized = materialize(sizes.filter(col("size") > whole_bytes))
    rendered = render_turn(role, text).alias("rendered")
    turns = turns.select("conv_id", "turn", role.alias("role"), rendered)
    unsplit = turns.withColumn("part", lit(None).cast("long"))
    if oversized.isEmpty():
        return _concat_turns(unsplit, loss_role)
    parts = _assign_parts(
        lookup(turns, oversized, ["conv_id"], "left_semi"), part_bytes
    )
    return _concat_turns(
        union_by_name([lookup(unsplit, oversized, ["conv_id"], "left_anti"), parts]),
        loss_role,
    )


def render_turn(role: Column, text: Column) -> Column:
    """Render a turn at the lowest escape level that parses back to the same role and text."""
    expected = array(struct(role.alias("role"), text.alias("text")))

    def try_render(level: int) -> Column:
        header = _escape(role, level)
        if level == _EVERYTHING:
            header = _replaced(header, {"\n": f"{_ESCAPE}n"})
        rendered = concat(
            lit(TURN_START),
            header,
            lit("\n"),
            _escape(text, level),
            lit(f"{TURN_END}\n"),
        )
        return let(rendered, lambda turn: when(parse_turns(turn) == expected, turn))

    attempts = map(try_render, (_NOTHING, _CONTROL_STRINGS, _EVERYTHING))
    return coalesce(*attempts, raise_error("A turn does not survive the round trip"))


def parse_turns(formatted: Column) -> Column:
    """Parse the unescaped ``role`` and ``text`` of each turn; return null for malformed input."""

    def parse_turn(turn: Column) -> Column:
        content = substring_index(turn, TURN_END, 1)
        header_end = instr(content, "\n")
        return when(
            (turn == concat(content, lit(f"{TURN_END}\n"))) & (header_end > 0),
            struct(
                unescape(substring_index(turn, "\n", 1)).alias("role"),
                unescape(substr(content, header_end + 1)).alias("text"),
            ),
        )

    def parse_segments(segments: Column) -> Column:
        return let(
            transform(F.slice(segments, 2, size(segments)), parse_turn),
            lambda turns: when((segments[0] == "") & forall(turns, isnotnull), turns),
        )

    return let(split(formatted, rf"\Q{TURN_START}\E"), parse_segments)


def extract_masked_text(formatted: Column, loss_mask: Column) -> Column:
    """Unescape and concatenate the spans selected by the loss mask, in order."""

    def extract_spans(data: Column) -> Column:
        def extract_span(span: Column) -> Column:
            return unescape(
                substr(data, span.start + 1, span.end - span.start).cast("string")
            )

        return array_join(transform(loss_mask, extract_span), "")

    return let(formatted.cast("binary"), extract_spans)


def unescape(text: Column) -> Column:
    return _replaced(
        text, {f"{_ESCAPE}n": "\n", f"{_ESCAPE}|": "<|", f"{_ESCAPE}\\": _ESCAPE}
    )


def _turn_sort_keys() -> dict[str, Column]:
    return {
        "unnumbered": isnull("turn"),
        "turn": col("turn"),
        "role": col("role"),
        "content": substring_index("rendered", TURN_END, 1),
    }


def _assign_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Assign each rendered turn a ``part`` by its start offset, even with many duplicate turns."""
    sort_keys = _turn_sort_keys() | {"copy": monotonically_increasing_id()}
    ordered = Sequences.of(
        materialize(turns.withColumns(sort_keys)), ["conv_id"], list(sort_keys)
    )
    turn_bytes = octet_length("rendered")
    part = floor((col("turn_end") - turn_bytes) / part_bytes).alias("part")
    return ordered.running_sum(turn_end=turn_bytes).rows.select(*turns.columns, part)


def _concat_turns(turns: DataFrame, loss_role: str) -> DataFrame:
    """Concatenate the rendered turns per ``conv_id`` and ``part``, and build the loss mask."""
    group_keys = "conv_id", "part"
    ordered = Window.partitionBy(*group_keys).orderBy(*_turn_sort_keys().values())
    running_window = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_offsets = turns.withColumn(
        "turn_end", F.sum(octet_length("rendered")).over(running_window)
    )
    header_bytes = octet_length(substring_index("rendered", "\n", 1)) + 1
    text_span = struct(
        (col("turn_end") - octet_length("rendered") + header_bytes).alias("start"),
        (col("turn_end") - len(f"{TURN_END}\n")).alias("end"),
    )
    ordered = sort_array(collect_list(struct("turn_end", "rendered")))["rendered"]
    return with_offsets.groupBy(*group_keys).agg(
        array_join(ordered, "").alias("formatted"),
        sort_array(collect_list(when(col("role") == loss_role, text_span))).alias(
            "loss_mask"
        ),
    )


def _escape(text: Column, level: int) -> Column:
    if level >= _EVERYTHING:
        text = _replaced(text, {_ESCAPE: f"{_ESCAPE}\\"})
    if level >= _CONTROL_STRINGS:
        text = _replaced(
            text, {token: _ESCAPE + token[1:] for token in (TURN_START, TURN_END)}
        )
    return text


def _replaced(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text
