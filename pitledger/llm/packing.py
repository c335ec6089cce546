"""Pack tokenised documents into training sequences of several context sizes.

Documents are hash-partitioned into pools of bounded size, which also randomises their order for
training. That is the only shuffle: each pool is tokenised and packed by :mod:`pitledger.llm.tiers`
in one task, so token ids never cross the network. The result is independent of the input
partitioning and deterministic across task retries.
"""

from collections.abc import Callable, Sequence
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitledger.llm import documents, tasks
from pitledger.llm.ragged import Ragged
from pitledger.llm.tiers import balance_steps, pack_tiers
from pitledger.llm.tokens import Encoder, load_encoder, vocabulary_path

TIERS = (128, 512, 2048)
STEP_TOKENS = 16_384
END_ID = 1

# Each pool leaves at most one partially filled sequence: about one in a thousand at this size.
POOL_BYTES = 4 << 20
POOLS_PER_TASK = 128

# Fixed per-document overhead, which bounds the row count of a pool of empty texts.
_DOCUMENT_BYTES = 64

_NUMERIC_COLUMNS = (
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "tier",
    "step_id",
)


def pack(
    docs: DataFrame,
    vocabulary: str | None = None,
    tiers: Sequence[int] = TIERS,
    step_tokens: int = STEP_TOKENS,
    end_id: int = END_ID,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenise and pack documents into sequences, returning one row per document piece.

    Each ``text`` is tokenised and terminated with ``end_id``. A piece is a slice of ``length``
    tokens, beginning at ``start``, out of the ``doc_tokens`` tokens of document ``doc_id``; ``ids``
    stores them as little-endian uint32 values. It is placed at ``offset`` in sequence
    ``sequence_id``, whose context size is ``tier``. Sequences that share a ``step_id`` have the
    same tier and similar attention cost, and total ``step_tokens`` tokens, except in the last step
    of each tier in a pool.

    Every token belongs to exactly one piece. A null or empty text yields only the end token, and a
    long text spans multiple sequences. Every row is packed, even if its ``doc_id`` is null or
    duplicated. Other columns are ignored, and empty input produces empty output.
    """
    if not tiers or min(tiers) < 1:
        raise ValueError(
            "packing needs at least one tier, and every tier must hold a token"
        )
    kernel = partial(
        _pack_pool,
        encoder=partial(load_encoder, vocabulary_path(vocabulary), uuid4().hex),
        tiers=tuple(tiers),
        step_tokens=step_tokens,
        end_id=end_id,
    )
    numeric_fields = ", ".join(f"{name} bigint" for name in _NUMERIC_COLUMNS)
    schema = f"doc_id {documents.get_column_type(docs, 'doc_id')}, {numeric_fields}, ids binary"
    texts_df = docs.select("doc_id", documents.utf8("text").alias("text"))
    return tasks.map_groups(_assign_pools(texts_df, pool_bytes), "pool", kernel, schema)


def assemble(pieces_df: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``tier`` and its piece ``lengths``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    pad_length = (F.col("tier") - F.sum("length")).cast("int")
    sequences_df = pieces_df.groupBy("step_id", "sequence_id", "tier").agg(
        sorted_pieces.alias("pieces"), pad_length.alias("gap")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), "gap"))
    columns = {"lengths": F.col("pieces.length"), "ids": F.concat(ids, padding)}
    return sequences_df.withColumns(columns).drop("pieces", "gap")


def _assign_pools(df: DataFrame, pool_bytes: int) -> DataFrame:
    """Assign rows to pools by hash, salting duplicate rows if they would overflow a pool."""
    row_hash = F.xxhash64("doc_id", "text")
    row_bytes = F.length("text") + _DOCUMENT_BYTES
    sizes_df = df.groupBy(row_hash).agg(
        F.sum(row_bytes).alias("all"), F.max(row_bytes).alias("one")
    )
    total_bytes, max_dup_bytes = sizes_df.agg(
        F.sum("all"), F.max(F.col("all") - F.col("one"))
    ).first()
    if (max_dup_bytes or 0) > pool_bytes:
        counts_df = df.groupBy("doc_id", "text").count()
        df = counts_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
        row_hash = F.xxhash64("doc_id", "text", "copy")
    n_pools = (total_bytes or 0) // pool_bytes + 1
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pooled_df = df.select(
        "doc_id", "text", F.pmod(row_hash, F.lit(n_pools)).cast("int").alias("pool")
    )
    # Pools are equally sized, so round-robin assignment avoids the skew of hash partitioning.
    return pooled_df.repartitionById(
        min(n_pools, max(n_partitions, n_pools // POOLS_PER_TASK)), "pool"
    )


def _pack_pool(
    pool: pa.Table,
    encoder: Callable[[], Encoder],
    tiers: tuple[int, ...],
    step_tokens: int,
    end_id: int,
) -> pa.Table:
    pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    ids = encoder().encode(Ragged.from_binary(pool["text"]))
    ids = Ragged.of_lengths(
        np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
    )
    doc_tokens = ids.lengths.tolist()

    placements = []
    step_id = sequence_id = pool["pool"][0].as_py() << 32
    for tier, sequences in pack_tiers(doc_tokens, tiers).items():
        for step in balance_steps(sequences, max(step_tokens // tier, 1)):
            for sequence in step:
                offset = 0
                for length, row, start in sequence:
                    metadata = (
                        start,
                        length,
                        doc_tokens[row],
                        sequence_id,
                        offset,
                        tier,
                        step_id,
                    )
                    placements.append((row, *metadata))
                    offset += length
                sequence_id += 1
            step_id += 1

    rows, *columns = np.array(placements, np.int64).T
    metadata = dict(zip(_NUMERIC_COLUMNS, columns))
    token_bytes = ids.slices(
        ids.offsets[rows] + metadata["start"], metadata["length"]
    ).to_binary()
    return pa.table(
        {"doc_id": pool["doc_id"].take(rows), **metadata, "ids": token_bytes}
    )
