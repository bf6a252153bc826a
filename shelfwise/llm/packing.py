"""Packing token sequences: documents are cut into pieces that fill sequences of one length.

A document's ids are cut at every multiple of the sequence length. The pieces are dealt at random
into groups of bounded size, and each group is packed on its own by first-fit decreasing. The open
sequences of a group are the leaves of a tournament tree over their free space, which finds the
first sequence with enough room in logarithmic time.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from shelfwise.llm.chunks import each_text
from shelfwise.llm.tokenizer_files import tokenizer_file
from shelfwise.session import materialize

GROUP_SIZE = 20_000


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of every piece; pieces may not exceed `capacity`."""
    count = len(lengths)
    leaves = 1 << max(0, count - 1).bit_length()
    room = [capacity] * (2 * leaves)
    sequence, offset = np.zeros(count, np.int64), np.zeros(count, np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[piece])
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        sequence[piece], offset[piece] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node >>= 1
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return sequence, offset


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of every document: `key`, start, length, ids (little-endian unsigned 32-bit) and
    doc_tokens. A document's ids are those of its whole text, then `end_id`; a null text is empty.
    """
    end = struct.pack("<I", end_id)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encode_one = tokenizer_file(tokenizer_path).encode
        return pa.array([encode_one(t) + end for t in each_text(texts)], pa.binary())

    encoded = docs.select(F.col(key), encode(F.col(text)).alias("_ids")).withColumn(
        "doc_tokens", (F.octet_length("_ids") / 4).cast("long"))
    starts = F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(capacity).cast("long"))
    return encoded.withColumn("start", F.explode(starts)).select(
        key, "start",
        F.least(F.col("doc_tokens") - F.col("start"), F.lit(capacity)).alias("length"),
        F.substring("_ids", (F.col("start") * 4 + 1).cast("int"), F.lit(4 * capacity)).alias("ids"),
        "doc_tokens")


def pack_pieces(pieces: DataFrame, capacity: int, key: str = "doc_id",
                group_size: int = GROUP_SIZE) -> DataFrame:
    """Add sequence_id and offset (gapless from 0) to every piece.

    `pieces` has `key`, start and length, and any other columns, which are kept, except that the two
    added ones replace any of their names. They are stored
    once in the shared folder, so that groups keep their pieces when an executor is lost. Pieces
    that repeat are packed each on its own, and dealt by their stored row, so a common key fills no
    group.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    groups = max(1, -(-pieces.count() // group_size))
    schema = StructType([*pieces.schema.fields]).add("sequence_id", LongType()).add(
        "offset", LongType())

    def pack(group: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.drop_columns(["_group"])
        sequence, offset = first_fit_decreasing(table["length"].to_numpy(), capacity)
        return table.append_column("sequence_id", pa.array(sequence + (group[0].as_py() << 32))
                                   ).append_column("offset", pa.array(offset))

    dealt = F.pmod(F.xxhash64(F.lit("packing"), F.monotonically_increasing_id()), F.lit(groups))
    return pieces.withColumn("_group", dealt).groupBy("_group").applyInArrow(pack, schema)
