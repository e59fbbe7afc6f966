"""Byte-level BPE as columns: texts to token ids, and token ids back to bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from stratus.llm.arrays import filled, gather_runs, list_array, offsets, slices
from stratus.llm.tokens import TextEncoder, byte_characters, read_vocabulary, shared_encoder


def byte_table(encoder: TextEncoder) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens in one array, and each id's start and length in it.

    This reverses the mapping from bytes to characters.  A token may hold part
    of a character only, so tokens are joined as bytes, never as text.
    """
    byte_of = {shown: byte for byte, shown in enumerate(byte_characters())}
    names = {i: name for name, i in encoder.tokenizer.get_vocab(with_added_tokens=False).items()}
    tokens = [bytes(byte_of[c] for c in names.get(i, "")) for i in range(max(names) + 1)]
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    return np.frombuffer(b"".join(tokens), np.uint8), offsets(lengths)[:-1], lengths


def character_starts(texts: pa.Array, ids: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each id, the index of the character of its text in which the token begins.

    Tokens that split one character share its index.
    """
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    edges = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    opens = np.zeros(edges[-1] - edges[0] + 1, np.int64)
    np.cumsum((data[edges[0]:edges[-1]] & 0xC0) != 0x80, out=opens[1:])
    at = offsets(sizes[ids])[:-1]
    inside = np.append((data[edges[0]:edges[-1]] & 0xC0) == 0x80, False)[at]
    return opens[at] - inside - np.repeat(opens[edges[:-1] - edges[0]], np.diff(ends))


def encode_column(spark: SparkSession, text: Column | str, vocabulary: str, with_starts: bool = False) -> Column:
    """Token ids of a text column as ``array<int>``; an empty array for a null or empty text.

    ``with_starts`` gives ``struct<ids, starts>`` instead, where ``starts``
    holds the character of the text in which each token begins.
    """
    encoder = shared_encoder(spark, vocabulary)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        run = encoder()
        sizes = byte_table(run)[2] if with_starts else None
        for batch in batches:
            out = []
            for texts in slices(filled(batch)):
                ids, ends = run(texts)
                found = list_array(ids.astype(np.int32), ends, pa.int32())
                if with_starts:
                    starts = list_array(character_starts(texts, ids, ends, sizes).astype(np.int32), ends, pa.int32())
                    found = pa.StructArray.from_arrays([found, starts], names=["ids", "starts"])
                out.append(found)
            kind = pa.list_(pa.int32())
            yield pa.concat_arrays(out) if out else pa.array([], pa.struct([("ids", kind), ("starts", kind)]) if with_starts else kind)

    encode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    kind = "struct<ids array<int>, starts array<int>>" if with_starts else "array<int>"
    return F.arrow_udf(encode, kind).asNondeterministic()(text)


def spelled(ids: np.ndarray, ends: np.ndarray, table: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.Array:
    """The bytes that each run ``ids[ends[i]:ends[i + 1]]`` stands for."""
    data, starts, lengths = table
    pieces = [pa.array([], pa.binary())]
    for low in range(0, len(ends) - 1, 512):  # the work arrays of one step stay small
        own = ends[low:low + 513]
        part = ids[own[0]:own[-1]]
        sizes = lengths[part]
        edges = offsets(sizes)[own - own[0]]
        out = gather_runs(data, starts[part], sizes)
        pieces.append(pa.Array.from_buffers(pa.binary(), len(own) - 1, [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(out)]))
    return pa.concat_arrays(pieces)


def decode_column(spark: SparkSession, ids: Column | str, vocabulary: str) -> Column:
    """The bytes that a column of token ids stands for; empty for null."""
    table = spark.sparkContext.broadcast(byte_table(TextEncoder(read_vocabulary(vocabulary))))  # under a MB

    def decode(ids: pa.Array) -> pa.Array:
        return spelled(ids.flatten().to_numpy(), offsets(np.diff(ids.offsets.to_numpy())), table.value)

    decode.__annotations__ = {"ids": pa.Array, "return": pa.Array}
    return F.arrow_udf(decode, "binary")(F.coalesce(ids, F.array().cast("array<int>")))


def round_trip_column(spark: SparkSession, text: Column | str, vocabulary: str) -> Column:
    """``struct<ids, decoded>``: the token ids of a text column and the bytes that these ids decode to.

    Both steps run in the same Python workers, so the ids of a batch are held once.
    """
    encoder, table = shared_encoder(spark, vocabulary), spark.sparkContext.broadcast(byte_table(TextEncoder(read_vocabulary(vocabulary))))

    def round_trip(texts: pa.Array) -> pa.Array:
        parts = []
        for own in slices(filled(texts)):
            ids, ends = encoder()(own)
            parts.append(pa.StructArray.from_arrays([list_array(ids.astype(np.int32), ends, pa.int32()), spelled(ids, ends, table.value)], names=["ids", "decoded"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.binary())]))

    round_trip.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(round_trip, "struct<ids array<int>, decoded binary>").asNondeterministic()(text)
