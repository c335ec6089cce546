"""Audit formatted conversations using only their token ids, which are what the model sees."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from pitledger.llm import documents, tasks, tokens
from pitledger.llm.chat import DEFAULT_TEMPLATE, ChatTemplate
from pitledger.llm.ragged import Ragged
from pitledger.storage.scratch import materialise

# Batch sizes for decoding token ids and for emitting the digests of split conversations.
BATCH_TOKENS = 1 << 19
BATCH_CONVERSATIONS = 256

_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_COLUMNS = ("turns_sha256", "loss_sha256")


def decode_conversations(
    formatted_df: DataFrame,
    vocabulary: str | None = None,
    template: ChatTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Decode each row returned by :func:`pitledger.llm.chat.format_conversations`.

    Output rows contain the parsed ``turns``, the unescaped ``loss_text`` selected by the mask, and
    the full text length as ``formatted_chars``. The vocabulary must be lossless (e.g. byte-level).
    """
    path = tokens.vocabulary_path(vocabulary)
    key_columns = ("conv_id", "part")

    def decode_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokenizer = tokens.load_tokenizer(path, template.markers)
        for sub_batch in tasks.split_batch_by_size(
            batch, batch["input_ids"].value_lengths(), BATCH_TOKENS
        ):
            ids = Ragged.from_list(sub_batch["input_ids"])
            mask = sub_batch["loss_mask"].flatten().to_numpy(zero_copy_only=False)
            full_texts, loss_texts = (
                tokens.decode(tokenizer, token_ids)
                for token_ids in (ids, ids.where(mask))
            )
            decoded = {
                "turns": pa.array(map(template.parse, full_texts), _TURNS_TYPE),
                "loss_text": list(map(template.unescape, loss_texts)),
                "formatted_chars": list(map(len, full_texts)),
            }
            yield pa.record_batch(
                {name: sub_batch[name] for name in key_columns} | decoded
            )

    schema = f"""
        conv_id {documents.get_column_type(formatted_df, "conv_id")}, part bigint,
        turns array<struct<role: string, text: string>>, loss_text string, formatted_chars bigint
    """
    return tasks.map_batches(
        formatted_df.select(*key_columns, "input_ids", "loss_mask"),
        decode_batch,
        schema,
    )


def compute_digests(decoded_df: DataFrame) -> DataFrame:
    """Summarise :func:`decode_conversations` output per conversation to reconcile with the source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a line feed.
    ``loss_sha256`` hashes the ``loss_chars`` characters selected by the mask. Parts of a split
    conversation are hashed incrementally in order, so splitting does not change the digests.
    """

    def hash_if_unsplit(text: Column) -> Column:
        return F.when(F.isnull("part"), F.sha2(text, 256)).otherwise(text)

    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    summary_df = materialise(
        decoded_df.select(
            "conv_id",
            "part",
            F.size("turns").cast("bigint").alias("n_turns"),
            hash_if_unsplit(F.array_join(lines, "")).alias("turns_sha256"),
            F.length("loss_text").cast("bigint").alias("loss_chars"),
            hash_if_unsplit(F.col("loss_text")).alias("loss_sha256"),
            "formatted_chars",
        )
    )
    unsplit_df = summary_df.where("part IS NULL").drop("part")
    schema = to_arrow_schema(unsplit_df.schema)

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        summaries = (_total(*group) for group in groupby(rows, itemgetter("conv_id")))
        for summary_batch in batched(summaries, BATCH_CONVERSATIONS):
            yield pa.RecordBatch.from_pylist(list(summary_batch), schema)

    tasks.ship_package(decoded_df.sparkSession)
    parts_df = summary_df.where("part IS NOT NULL").repartition("conv_id")
    sorted_parts_df = parts_df.sortWithinPartitions("conv_id", "part")
    return unsplit_df.union(sorted_parts_df.mapInArrow(merge_parts, unsplit_df.schema))


def _total(conv_id, parts: Iterator[dict]) -> dict:
    counts = dict.fromkeys(_COUNT_COLUMNS, 0)
    hashes = {name: hashlib.sha256() for name in _DIGEST_COLUMNS}
    for part in parts:
        for name in _COUNT_COLUMNS:
            counts[name] += part[name]
        for name in _DIGEST_COLUMNS:
            hashes[name].update(part[name].encode())
    return (
        {"conv_id": conv_id}
        | counts
        | {name: hashes[name].hexdigest() for name in _DIGEST_COLUMNS}
    )
