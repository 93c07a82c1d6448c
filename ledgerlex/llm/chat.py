"""Format conversations as ChatML training text with a loss mask, and parse them back.

A turn is serialized as ``<|im_start|>role\\ntext<|im_end|>\\n``. Every special token begins with
``<|``, so wherever a role or text contains ``<``, zero or more backslashes and ``|``, a backslash
is inserted before the pipe. This prevents content from being read as a special token, and parsing
removes the backslash again. Backslashes and newlines in roles are also escaped.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlex.llm import columnar

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 1024

_FORMATTED_SCHEMA = "conv_id bigint, part bigint, text string, loss_spans array<struct<start: bigint, end: bigint>>"


def format_conversations(
    turns_df: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ChatML conversations.

    Returns ``conv_id``, ``part``, ``text`` and ``loss_spans``. Each span is the code point range
    ``[start, end)`` of the content of a turn whose role is in ``loss_roles``. ``part`` is the turn
    number floor-divided by ``turns_per_part``, so a typical conversation is one row and a very long
    one is split across tasks. Concatenating the parts in order gives the full text.

    A null role or text is treated as empty, and turns with a null ``conv_id`` form one
    conversation. Turns with a null turn number come last, in a null part. Ties on turn number are
    broken by role and text, and duplicate rows are kept. Other columns are ignored, and empty input
    returns no rows.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    parts_df = turns_df.groupBy(
        F.col("conv_id").cast("bigint").alias("conv_id"), part
    ).agg(F.sort_array(F.collect_list(F.struct("turn", role, text))).alias("turns"))

    def escape_turn(turn: Column) -> Column:
        single_line_role = F.regexp_replace(
            F.regexp_replace(turn["role"], r"\\", r"\\b"), "\n", r"\\n"
        )
        return F.struct(
            _escape(single_line_role).alias("role"),
            _escape(turn["text"]).alias("text"),
            turn["role"].isin(*loss_roles).alias("is_learned"),
        )

    return parts_df.withColumn("turns", F.transform("turns", escape_turn)).mapInArrow(
        _format_batches, _FORMATTED_SCHEMA
    )


def parse_turns(text: Column) -> Column:
    """Parse ChatML text into the original ``role`` and ``text`` of each turn."""

    def parse_turn(raw_turn: Column) -> Column:
        role, content = (F.split(raw_turn, "\n", 2)[field] for field in (0, 1))
        role = F.regexp_replace(
            F.regexp_replace(_unescape(role), r"\\n", "\n"), r"\\b", r"\\"
        )
        return F.struct(role.alias("role"), _unescape(content).alias("text"))

    pattern = F.lit(rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E")
    return F.transform(F.regexp_extract_all(text, pattern, 1), parse_turn)


def extract_loss_span_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped content of each loss span in a ChatML text."""

    @F.arrow_udf("array<string>")
    def extract_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        span_texts = [
            [full_text[span["start"] : span["end"]] for span in spans or []]
            for full_text, spans in zip(texts.to_pylist(), span_lists.to_pylist())
        ]
        return pa.array(span_texts, pa.list_(pa.string()))

    return F.transform(extract_spans_udf(text, loss_spans), _unescape)


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"(<\\*+)\|", r"$1\\|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def _format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in columnar.slice_batches(batches, "turns", TURNS_PER_PART):
        turns, turn_offsets = columnar.flatten_lists(batch["turns"])
        delimiters = TURN_START, "\n", TURN_END
        start_tokens, newlines, end_tokens = (
            pa.repeat(delimiter, len(turns)) for delimiter in delimiters
        )
        segments = [
            start_tokens,
            turns.field("role"),
            newlines,
            turns.field("text"),
            end_tokens,
        ]

        buffer, byte_offsets = _interleave(segments)
        texts = columnar.binary_array(
            buffer, byte_offsets[turn_offsets * len(segments)]
        )

        lengths = np.column_stack([pc.utf8_length(segment) for segment in segments])
        starts = columnar.lengths_to_offsets(lengths.ravel())[:-1].reshape(
            lengths.shape
        )
        starts = (
            starts
            - starts[turn_offsets[columnar.offsets_to_parent_indices(turn_offsets)], :1]
        )
        loss_mask = turns.field("is_learned").to_numpy(zero_copy_only=False)
        *_, text_starts, text_ends = starts[loss_mask].T
        spans = pa.StructArray.from_arrays([text_starts, text_ends], ["start", "end"])
        yield pa.record_batch(
            {
                "conv_id": batch["conv_id"],
                "part": batch["part"],
                "text": texts.view(pa.string()),
                "loss_spans": columnar.list_array(
                    spans, columnar.lengths_to_offsets(loss_mask)[turn_offsets]
                ),
            }
        )


def _interleave(segments: list[pa.Array]) -> tuple[pa.Buffer, np.ndarray]:
    """Interleave the segment columns turn by turn and return the buffer and segment offsets.

    Destination offsets depend only on the lengths, so each column is copied in a single scatter.
    """
    sources = [columnar.flatten_bytes(segment) for segment in segments]
    lengths = np.column_stack([np.diff(offsets) for _, offsets in sources])
    offsets = columnar.lengths_to_offsets(lengths.ravel())
    starts = offsets[:-1].reshape(lengths.shape)
    buffer = pa.allocate_buffer(offsets[-1])
    target = np.frombuffer(buffer, np.uint8)
    for column_idx, (data, _) in enumerate(sources):
        target[
            columnar.expand_ranges(starts[:, column_idx], lengths[:, column_idx])
        ] = data
    return buffer, offsets
