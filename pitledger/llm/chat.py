"""Format conversations for fine-tuning, with loss masks aligned by character offsets.

Each conversation is rendered in full and tokenized once. Token offsets and turn spans are both
sorted, so binary search finds each turn's tokens. Turns are never tokenized separately, because
that could produce different tokens from those the model will see.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitledger.llm import documents, tasks
from pitledger.llm.ragged import Ragged, span_mask
from pitledger.llm.tokens import Encoder, load_encoder, vocabulary_path
from pitledger.operators.joins import lookup_join
from pitledger.operators.running import add_running_total
from pitledger.storage.scratch import materialise_with_metrics

# Approximate number of characters rendered and encoded per batch.
BATCH_CHARS = 1 << 21

# Threshold for splitting a conversation, set well above a model's context length.
PART_CHARS = 1 << 20

# Approximate marker overhead per turn. Also limits the number of empty turns in a part.
_MARKER_CHARS = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    Each marker is one special token. Within roles and texts, markers and ``reserved`` strings are
    escaped with a backslash after their first character, and backslashes are doubled. This
    prevents content from injecting turn boundaries, and unescaping restores it exactly.
    """

    turn_start: str = "<|im_start|>"
    text_start: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    # Control strings used by other common templates and vocabularies.
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)
    trains_turn_end: bool = False

    def __post_init__(self):
        if any(
            len(control) < 2 or "\\" in control
            for control in (*self.markers, *self.reserved)
        ):
            raise ValueError(
                "a control string needs two characters, and must hold no backslash"
            )

    @property
    def markers(self) -> tuple[str, ...]:
        """The special tokens that delimit roles and turns."""
        return self.turn_start, self.text_start, self.turn_end

    def escape(self, text: str) -> str:
        """Escape control strings and backslashes in ``text``."""
        return self._needs_backslash.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Restore text escaped by :meth:`escape`."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered conversation and the character spans included in the loss."""
        parts, spans, offset = [], [], 0
        for role, text in turns:
            header = self.turn_start + self.escape(role) + self.text_start
            body = self.escape(text)
            parts += header, body, self.turn_end
            start = offset + len(header)
            offset = start + len(body) + len(self.turn_end)
            if role in self.trained_roles:
                spans.append(
                    (start, offset if self.trains_turn_end else start + len(body))
                )
        return "".join(parts), spans

    def parse(self, rendered: str) -> list[tuple[str, ...]]:
        """Parse a rendered conversation into (role, text) pairs."""
        turns = (
            turn.removeprefix(self.turn_start)
            for turn in rendered.split(self.turn_end)[:-1]
        )
        return [
            tuple(map(self.unescape, turn.split(self.text_start))) for turn in turns
        ]

    @cached_property
    def _needs_backslash(self) -> re.Pattern:
        controls = (*self.markers, *self.reserved)
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in controls
        )
        return re.compile("|".join([r"\\", *patterns]))


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns_df: DataFrame,
    vocabulary: str | None = None,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Return the rendered ``text``, ``input_ids`` and ``loss_mask`` for each ``conv_id``.

    Rows are ordered by ``turn`` (nulls last), with ties broken by ``role`` and ``text``. Duplicate
    rows count as separate turns. A null role or text is treated as empty, and rows with a null
    ``conv_id`` form one conversation. Other columns are ignored; empty input gives empty output.

    Nothing is truncated. Conversations longer than ``part_chars`` characters are split at turn
    boundaries into rows with ascending ``part``; otherwise ``part`` is null. Markers are standalone
    tokens, so concatenating the parts gives exactly the ids and mask of the unsplit conversation.
    """
    path = vocabulary_path(vocabulary)
    job_id = uuid4().hex

    def encode_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(path, job_id, template.markers)
        for sub_batch in tasks.split_batch_by_size(batch, batch["size"], BATCH_CHARS):
            yield _format_batch(sub_batch, template, encoder)

    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", "role", "text"))
    )
    grouped = _split_into_parts(turns_df, part_chars).groupBy("conv_id", "part")
    parts_df = grouped.agg(
        sorted_turns.alias("turns"), F.sum(_turn_size()).alias("size")
    )
    schema = f"""
        conv_id {documents.get_column_type(turns_df, "conv_id")}, part bigint, text string,
        input_ids array<int>, loss_mask array<boolean>
    """
    conversations_df = parts_df.select(
        "conv_id", "part", "size", "turns.role", "turns.text"
    )
    return tasks.map_batches(conversations_df, encode_batch, schema)


def loss_mask(token_spans: ArrayLike, loss_spans: list[tuple[int, int]]) -> np.ndarray:
    """Flag tokens that overlap a loss span. Both inputs must be sorted (start, end) pairs."""
    token_starts, token_ends = np.asarray(token_spans, np.int64).reshape(-1, 2).T
    starts, ends = (
        np.array([span for span in loss_spans if span[0] < span[1]]).reshape(-1, 2).T
    )
    first = np.searchsorted(token_ends, starts, "right")
    stop = np.searchsorted(token_starts, ends)
    return span_mask(first, stop, len(token_spans))


def _format_batch(
    batch: pa.RecordBatch, template: ChatTemplate, encoder: Encoder
) -> pa.RecordBatch:
    """Render and encode a batch. Spans are batch-relative, so one search covers all rows."""
    rendered, loss_spans, offset = [], [], 0
    for roles, contents in zip(batch["role"].to_pylist(), batch["text"].to_pylist()):
        text, spans = template.render(zip(roles, contents))
        rendered.append(text)
        loss_spans += [(offset + start, offset + end) for start, end in spans]
        offset += len(text)
    texts = pa.array(rendered, pa.string())
    ids, token_spans = encoder.encode_with_offsets(texts)
    return pa.record_batch(
        {
            "conv_id": batch["conv_id"],
            "part": batch["part"],
            "text": texts,
            "input_ids": Ragged(ids.values.astype(np.int32), ids.offsets).to_list(),
            "loss_mask": Ragged(
                loss_mask(token_spans, loss_spans), ids.offsets
            ).to_list(),
        }
    )


def _turn_size() -> Column:
    return F.length("role") + F.length("text") + _MARKER_CHARS


def _split_into_parts(turns_df: DataFrame, part_chars: int) -> DataFrame:
    """Assign parts by range-partitioned running totals, so no task needs a whole conversation."""
    text_columns = [
        F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
        for name in ("role", "text")
    ]
    turns_df = turns_df.select(
        "conv_id", "turn", *text_columns, F.lit(None).cast("bigint").alias("part")
    )
    size = _turn_size()
    sizes_df = turns_df.groupBy("conv_id").agg(F.sum(size).alias("size"))
    oversized_df, metrics = materialise_with_metrics(
        sizes_df.where(F.col("size") > part_chars), F.count("*").alias("conversations")
    )
    if not metrics["conversations"]:
        return turns_df
    order_by = [F.asc_nulls_last("turn"), "role", "text"]
    running_df = add_running_total(
        lookup_join(turns_df, oversized_df, ["conv_id"], "left_semi"),
        ["conv_id"],
        order_by,
        size,
    )
    split_df = running_df.withColumn(
        "part", F.floor((F.col("running") - size) / part_chars)
    )
    return lookup_join(turns_df, oversized_df, ["conv_id"], "left_anti").union(
        split_df.select(turns_df.columns)
    )
