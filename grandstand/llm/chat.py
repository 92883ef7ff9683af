"""Render conversations as training texts with a loss mask, using only native Spark expressions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    get,
    isnotnull,
    isnull,
    lag,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from grandstand.functions.columns import let, offsets
from grandstand.llm.columns import null_to_empty, span, substrings
from grandstand.operators.groups import with_cumulative
from grandstand.operators.joins import lookup_join
from grandstand.sources.workspace import materialize

SAMPLE_BYTES = 4 * 2**20
# Per-turn storage overhead, excluding the role and text.
_TURN_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``start``, the role, ``body``, the turns separated by ``joint``, and ``end``.

    Within a role or text, these markers and the ``reserved`` strings are escaped with a backslash
    after their first character, and backslashes are doubled. This prevents turn injection.
    """

    start: str = "<|im_start|>"
    body: str = "<|im_sep|>"
    joint: str = "<|im_next|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        controls = self.controls
        first_chars = {control[:1] for control in controls}
        for control in controls:
            prefix_count = sum(other.startswith(control) for other in controls)
            if (
                len(control) < 2
                or "\\" in control
                or first_chars & set(control[1:])
                or prefix_count > 1
            ):
                raise ValueError(
                    f"{control!r} cannot be told apart from other text once escaped"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that must be escaped in a role or text."""
        return (self.start, self.body, self.joint, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape all control strings and backslashes in the text."""
        patterns = (f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.controls)
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Restore the original text from the output of ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    sample_bytes: int = SAMPLE_BYTES,
) -> DataFrame:
    """Build a training ``text`` per ``conv_id`` from rows of ``turn``, ``role`` and ``text``.

    Consecutive turns with the same role are merged into one message; ``n_messages`` counts the
    messages. ``loss_spans`` has one span per ``loss_role`` turn, covering its text but no markers.

    A conversation larger than ``sample_bytes`` is flagged as ``cut`` and split at turn boundaries
    into samples, which are formatted by separate tasks and ordered by ``sample``. This limits each
    row to ``sample_bytes`` plus one turn, regardless of turn numbering, without dropping any turns.
    Unsplit conversations have ``sample`` 0.

    Concatenating the samples reproduces the unsplit text. A message that spans a split resumes with
    the ``joint`` marker, and the later sample records its role in ``continued_role`` (otherwise
    null). The message is counted only in the sample where it starts.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and then text, and duplicate rows are preserved. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored.
    """
    role = null_to_empty("role")
    text = null_to_empty("text")
    keyed_turns = turns.select(
        # Wrap the ID in a struct to make the join key null-safe.
        struct("conv_id").alias("key"),
        struct(
            isnull("turn").alias("last"), "turn", role.alias("role"), text.alias("text")
        ).alias("turn"),
        (
            octet_length(text).cast("long") + octet_length(role) + _TURN_OVERHEAD_BYTES
        ).alias("bytes"),
    )
    sizes = keyed_turns.groupBy("key").agg(F.sum("bytes").alias("bytes"))
    oversized_keys = materialize(
        sizes.filter(col("bytes") > sample_bytes).select("key")
    )
    unsplit_turns = lookup_join(
        keyed_turns, oversized_keys, ["key"], "left_anti"
    ).withColumn("sample", lit(0))
    continuation_defaults = {
        "continued_role": lit(None).cast("string"),
        "goes_on": lit(False),
    }
    unsplit_messages = _collect_messages(unsplit_turns, template).withColumns(
        continuation_defaults
    )
    samples = _format_samples(unsplit_messages, template, loss_role).withColumn(
        "cut", lit(False)
    )
    if oversized_keys.isEmpty():
        return samples
    split_turns = _with_sample_index(
        lookup_join(keyed_turns, oversized_keys, ["key"], "left_semi"), sample_bytes
    )
    split_messages = _collect_messages(split_turns, template).join(
        _find_message_continuations(split_turns), ["key", "sample"]
    )
    return samples.union(
        _format_samples(split_messages, template, loss_role).withColumn(
            "cut", lit(True)
        )
    )


def parse_turns(
    text: Column,
    template: ChatTemplate = ChatTemplate(),
    continued_role: Column | None = None,
) -> Column:
    """Parse formatted text into the ``role`` and ``text`` of each turn, splitting merged turns.

    Turns that continue a message from an earlier sample get ``continued_role``, or null if omitted.
    """

    def parse_message(segments: Column) -> Column:
        has_header = size(segments) > 1
        header_role = template.unescape(
            substr(segments[0], lit(len(template.start) + 1))
        )
        role = when(has_header, header_role).otherwise(continued_role)
        continued_body = substr(segments[0], lit(len(template.joint) + 1))
        return transform(
            split(
                when(has_header, segments[1]).otherwise(continued_body),
                re.escape(template.joint),
            ),
            lambda part: struct(
                role.alias("role"), template.unescape(part).alias("text")
            ),
        )

    messages = array_remove(split(text, re.escape(template.end)), "")
    message_segments = transform(
        messages, lambda message: split(message, re.escape(template.body), 2)
    )
    return flatten(transform(message_segments, parse_message))


def extract_loss_texts(
    text: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract and unescape the text of each span in the loss mask."""
    return transform(substrings(text, loss_spans), template.unescape)


def _with_sample_index(turns: DataFrame, sample_bytes: int) -> DataFrame:
    """Add ``sample``: the turn's byte offset in its conversation, floor-divided by ``sample_bytes``."""
    # Materialize a unique ID as a tiebreaker so that even duplicate rows can spread across ranges.
    turns_with_ids = materialize(
        turns.withColumn("copy", monotonically_increasing_id())
    )
    running_totals = with_cumulative(
        turns_with_ids, ["key"], struct("turn", "copy"), col("bytes")
    )
    return running_totals.withColumn(
        "sample", floor((col("running") - col("bytes")) / sample_bytes)
    )


def _find_message_continuations(turns: DataFrame) -> DataFrame:
    """Return each sample's ``continued_role`` and whether its last message continues (``goes_on``)."""
    first_role = col("first")
    last_role = col("last")
    boundary_roles = turns.groupBy("key", "sample").agg(
        F.min("turn")["role"].alias("first"), F.max("turn")["role"].alias("last")
    )
    window = Window.partitionBy("key").orderBy("sample")
    return boundary_roles.select(
        "key",
        "sample",
        when(lag(last_role).over(window) == first_role, first_role).alias(
            "continued_role"
        ),
        lead(first_role).over(window).eqNullSafe(last_role).alias("goes_on"),
    )


def _collect_messages(df: DataFrame, template: ChatTemplate) -> DataFrame:
    messages = let(
        sort_array(collect_list("turn")), lambda turns: _merge_turns(turns, template)
    )
    return df.groupBy("key", "sample").agg(messages.alias("messages"))


def _format_samples(
    samples: DataFrame, template: ChatTemplate, loss_role: str
) -> DataFrame:
    messages = col("messages")
    is_continuation = isnotnull("continued_role")

    def with_markers(message: Column, index: Column) -> Column:
        header = concat(lit(template.start), message["role"], lit(template.body))
        prefix = when(is_continuation & (index == 0), template.joint).otherwise(header)
        suffix = when(col("goes_on") & (index == size(messages) - 1), "").otherwise(
            template.end
        )
        return message.withField("head", prefix).withField("end", suffix)

    delimited = samples.withColumn("messages", transform(messages, with_markers))
    rendered = delimited.withColumn(
        "texts", transform(messages, lambda m: _render(m, template))
    )
    message_offsets = offsets(transform("texts", lambda text: length(text)))
    spans = zip_with(
        messages,
        message_offsets,
        lambda m, offset: _loss_spans(m, offset, template, loss_role),
    )
    return rendered.select(
        "key.conv_id",
        col("sample").cast("long"),
        array_join("texts", "").alias("text"),
        flatten(spans).alias("loss_spans"),
        (size(messages) - is_continuation.cast("long")).alias("n_messages"),
        "continued_role",
    )


def _merge_turns(turns: Column, template: ChatTemplate) -> Column:
    """Merge consecutive turns with the same role into structs of escaped ``role`` and ``parts``."""

    def merge_run(start: Column, next_start: Column) -> Column:
        run = F.slice(turns, start + 1, coalesce(next_start, size(turns)) - start)
        parts = transform(run, lambda turn: template.escape(turn["text"]))
        return struct(
            template.escape(turns[start]["role"]).alias("role"), parts.alias("parts")
        )

    run_starts = F.filter(
        sequence(lit(0), size(turns) - 1),
        lambda index: ~turns[index]["role"].eqNullSafe(get(turns, index - 1)["role"]),
    )
    return let(
        run_starts,
        lambda starts: zip_with(starts, F.slice(starts, 2, size(starts)), merge_run),
    )


def _render(message: Column, template: ChatTemplate) -> Column:
    return concat(
        message["head"], array_join(message["parts"], template.joint), message["end"]
    )


def _loss_spans(
    message: Column, start: Column, template: ChatTemplate, loss_role: str
) -> Column:
    is_loss_role = message["role"] == template.escape(lit(loss_role))
    parts = when(is_loss_role, message["parts"]).otherwise(array())
    body_start = start + length(message["head"])
    part_offsets = offsets(
        transform(parts, lambda part: length(part) + len(template.joint))
    )
    return zip_with(
        parts,
        part_offsets,
        lambda part, offset: span(
            body_start + offset, body_start + offset + length(part)
        ),
    )
