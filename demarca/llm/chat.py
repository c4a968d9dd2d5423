"""Chat formatting with round-trip validation, using only Spark expressions.

A conversation is the template's ``begin`` string followed by its turns, each wrapped in its role's
opening and closing markers. Text that contains markers could inject fake turns, so each turn is
rendered, parsed back and compared with its source, with progressively stricter escaping until they
match. Text that does not conflict with the template is left unchanged.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demarca.llm.prefix_sums import with_prefix_sums

PART_BYTES = 4 * 2**20

_ESCAPE = "&"
_TURN_ORDER = ["lacks_turn", "turn", "role", "body"]


def _default_role_markers() -> dict[str, tuple[str, str]]:
    return {
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[ANS]", "</s>"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format: ``begin`` and an opening and closing marker per role.

    Roles not in ``marks`` fall back to ``other``, with the role name on the first line. The model
    is trained to produce the text of ``loss_roles``. Characters are escaped as numeric character
    references, such as ``&#91;`` for ``[``.
    """

    begin: str = "<s>"
    marks: Mapping[str, tuple[str, str]] = field(default_factory=_default_role_markers)
    other: tuple[str, str] = ("[ROLE]", "[/ROLE]")
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        openers = [opener for opener, _ in self._pairs]
        if any(
            sum(other.startswith(opener) for other in openers) > 1 for opener in openers
        ):
            raise ValueError("No opening mark may be the start of another.")
        if any(not re.match(r"[^\w&#;%+.*\s-]", control) for control in self._controls):
            raise ValueError(
                "A control string has to start with a sign such as [ or <."
            )

    @property
    def _pairs(self) -> list[tuple[str, str]]:
        return [*self.marks.values(), self.other]

    @property
    def _controls(self) -> list[str]:
        markers = {marker for pair in self._pairs for marker in pair}
        return sorted(markers | {self.begin} if self.begin else markers)

    @property
    def _leads(self) -> list[str]:
        """The distinct first characters of the control strings."""
        return sorted({control[0] for control in self._controls})

    @property
    def _any_control(self) -> str:
        return "|".join(map(_escape_regex, self._controls))

    def escapes(self, text: Column) -> list[Column]:
        """Return variants of ``text`` from unescaped to fully escaped. The last is always safe."""
        controls_escaped = text
        fully_escaped = _replace(text, _ESCAPE, _to_char_reference(_ESCAPE))
        for char in self._leads:
            control_start = f"(?={self._any_control}){_escape_regex(char)}"
            controls_escaped = F.regexp_replace(
                controls_escaped, control_start, _to_char_reference(char)
            )
            fully_escaped = _replace(fully_escaped, char, _to_char_reference(char))
        return [text, controls_escaped, fully_escaped]

    def unescape(self, body: Column) -> Column:
        for char in [*self._leads, _ESCAPE]:
            body = _replace(body, _to_char_reference(char), char)
        return body

    def opening(self, role: Column) -> Column:
        fallback = F.concat(F.lit(self.other[0]), F.url_encode(role), F.lit("\n"))
        role_cases = (
            F.when(role == name, opener) for name, (opener, _) in self.marks.items()
        )
        return F.coalesce(*role_cases, fallback)

    def closing(self, role: Column) -> Column:
        role_cases = (
            F.when(role == name, closer) for name, (_, closer) in self.marks.items()
        )
        return F.coalesce(*role_cases, F.lit(self.other[1]))

    def parse(self, formatted: Column) -> Column:
        """Parse a conversation into (``role``, ``text``) structs, or null if it is malformed.

        A body ends at the first control string, which must be the turn's closing marker. The regex
        does not backtrack, so parsing is unambiguous and runs in linear time.
        """
        first_chars = "".join(map(_escape_regex, self._leads))
        body_pattern = (
            f"(?:[^{first_chars}]++|(?!{self._any_control})[{first_chars}])*+"
        )
        turn_pattern = "|".join(
            _escape_regex(opener) + body_pattern + _escape_regex(closer)
            for opener, closer in self._pairs
        )

        def parse_matches(matches: Column) -> Column:
            is_full_match = (
                F.concat(F.lit(self.begin), F.array_join(matches, "")) == formatted
            )
            return F.when(is_full_match, F.transform(matches, self._parse_turn))

        return _evaluate_once(
            F.regexp_extract_all(formatted, F.lit(turn_pattern), 0), parse_matches
        )

    def _parse_turn(self, turn: Column) -> Column:
        def strip_markers(opener: str, closer: str) -> Column:
            return F.substring(
                turn, len(opener) + 1, F.length(turn) - len(opener + closer)
            )

        def build_turn(role: Column, body: Column) -> Column:
            return F.struct(role.alias("role"), self.unescape(body).alias("text"))

        role_cases = (
            F.when(
                turn.startswith(opener),
                build_turn(F.lit(role), strip_markers(opener, closer)),
            )
            for role, (opener, closer) in self.marks.items()
        )
        lines = F.split(strip_markers(*self.other), "\n", 2)
        return F.coalesce(
            *role_cases, build_turn(F.try_url_decode(lines[0]), F.get(lines, 1))
        )


def render_turns(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add ``opening``, ``body`` and ``closing``, using the least escaping that round-trips.

    No shuffle is needed, so the turns of a very large conversation stay spread across tasks.
    """
    normalised_df = turns_df.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )
    role, text = F.col("role"), F.col("text")

    def keep_if_round_trips(body: Column) -> Column:
        rendered = F.concat(F.lit(template.begin), "opening", body, "closing")
        return F.when(
            _evaluate_once(rendered, template.parse) == F.array(F.struct(role, text)),
            body,
        )

    marker_cols = {"opening": template.opening(role), "closing": template.closing(role)}
    body = F.coalesce(
        *(
            _evaluate_once(escaped, keep_if_round_trips)
            for escaped in template.escapes(text)
        ),
        F.raise_error("No escape lets the template recover this turn."),
    )
    return normalised_df.withColumns(marker_cols).withColumn("body", body)


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one string per conversation.

    Returns ``conv_id``, ``formatted`` and ``loss_mask``. The mask holds the zero-based ``start``
    and the ``length``, in UTF-8 bytes, of each text from a loss role. A conversation must fit in
    one row; use ``format_conversation_parts`` for longer ones.

    A null text or role is treated as empty. Turns are ordered by ``turn`` (nulls last), then by
    role and rendered text. Duplicate rows produce duplicate turns. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored, and empty input produces empty output.
    """
    return _aggregate_turns(
        _render_sortable_turns(turns_df, template), ["conv_id"], template
    )


def format_conversation_parts(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format conversations as one row per ``part``, so no task holds a huge conversation in full.

    Distributed prefix sums give each turn's byte offset in its conversation, and part n contains
    the turns that start in the n-th range of ``part_bytes`` bytes. Turns are never split, so a part
    exceeds that size by at most one turn, and part numbers can have gaps after a very long turn.
    Each part parses independently and has its own loss mask. Nulls and duplicates are handled as in
    ``format_conversations``.
    """
    if part_bytes < 1:
        raise ValueError("A part has to hold at least one byte.")
    # Wrap the nullable id in a struct so the grouping key is never null.
    keyed_df = _render_sortable_turns(turns_df, template).withColumn(
        "conversation", F.struct("conv_id")
    )
    sizes = {"before": F.octet_length(_concat_turn())}
    offsets_df = with_prefix_sums(keyed_df, _TURN_ORDER, sizes, ["conversation"])
    parts_df = offsets_df.withColumn("part", F.expr(f"before DIV {part_bytes}"))
    return _aggregate_turns(parts_df, ["conv_id", "part"], template)


def _render_sortable_turns(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    return (
        render_turns(turns_df, template)
        .drop("text")
        .withColumn("lacks_turn", F.isnull("turn"))
    )


def _concat_turn() -> Column:
    return F.concat("opening", "body", "closing")


def _aggregate_turns(
    rendered_df: DataFrame, keys: list[str], template: ChatTemplate
) -> DataFrame:
    """Group rendered turns by ``keys`` and build the ``formatted`` text and ``loss_mask``."""
    turn_window = Window.partitionBy(*keys).orderBy(*_TURN_ORDER)
    preceding_window = turn_window.rowsBetween(Window.unboundedPreceding, -1)
    turn_text = _concat_turn()
    offset = F.coalesce(
        F.sum(F.octet_length(turn_text)).over(preceding_window), F.lit(0)
    )
    offsets_df = rendered_df.select(
        *keys,
        (offset + len(template.begin.encode()) + F.octet_length("opening")).alias(
            "start"
        ),
        F.octet_length("body").alias("length"),
        turn_text.alias("piece"),
        F.col("role").isin(*template.loss_roles).alias("has_loss"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("start", "piece")))["piece"]
    loss_spans = F.collect_list(F.when(F.col("has_loss"), F.struct("start", "length")))
    return offsets_df.groupBy(*keys).agg(
        F.concat(F.lit(template.begin), F.array_join(sorted_turns, "")).alias(
            "formatted"
        ),
        F.sort_array(loss_spans).alias("loss_mask"),
    )


def extract_masked_texts(
    formatted: Column, loss_mask: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of each span in the loss mask, in order."""

    def extract_spans(encoded: Column) -> Column:
        def decode_span(span: Column) -> Column:
            body = F.substring(encoded, span["start"] + 1, span["length"])
            return template.unescape(body.cast("string"))

        return F.transform(loss_mask, decode_span)

    return _evaluate_once(formatted.cast("binary"), extract_spans)


def summarise_conversations(
    conversations_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and return their sizes and hashes for auditing.

    ``turns_sha256`` hashes the role and text of each turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the loss mask spans, concatenated without a separator.
    """
    formatted = F.col("formatted")
    parsed_df = conversations_df.select(
        "conv_id",
        template.parse(formatted).alias("turns"),
        F.array_join(
            extract_masked_texts(formatted, F.col("loss_mask"), template), ""
        ).alias("learned"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _escape_regex(literal: str) -> str:
    """Escape a string for literal matching in a regex, including inside a character class."""
    return "".join(f"\\x{{{ord(char):x}}}" for char in literal)


def _to_char_reference(char: str) -> str:
    return f"{_ESCAPE}#{ord(char)};"


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))
