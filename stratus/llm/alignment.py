"""How the tokens of two tokenizers line up in the same texts.

A text is cut where neither tokenizer has a token across (before a space that
stands alone), and the distinct pieces of a block of documents are laid end to
end, so that both tokenizers' tokens cover one row of bytes.  There every token
points to the farthest token to its right that it overlaps.  Following these
pointers twice as far in each step leads all tokens of a group to its last one,
where both tokenizers end a token.

How many documents hold a pair of overlapping ids is counted over the whole
corpus.  A block keeps each of its pairs once, so the counts travel to blocks,
not to documents or tokens.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.arrays import filled, gather_runs, offsets, run_sums, slices
from stratus.llm.byte_bpe import byte_table
from stratus.llm.tokens import LONE_SPACE, SPACE_BESIDE_SPACE, TextEncoder, read_vocabulary
from stratus.session import LARGE_ROWS, materialize

BLOCK_BYTES = 3 << 20
NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]
BLOCK_SCHEMA = ("block long, doc_ids array<long>, numbers binary, digests array<string>, codes binary, ends binary, "
                "links binary, link_ends binary, pairs array<long>, docs array<int>")
RESULT_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class Aligned(NamedTuple):
    """Groups and links of pieces; everything is in the order of the bytes."""

    numbers: np.ndarray  # per piece: tokens of both tokenizers, groups and links
    pairs: np.ndarray  # per link: both ids in one number
    groups: list[bytes]  # per piece: "a1,a2|b1;" for each group


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of each tokenizer the byte at which its group ends.

    Both cover the same bytes; ``a_ends`` and ``b_ends`` hold where tokens end.
    """
    n = len(a_ends)
    over = np.searchsorted(b_ends, a_ends)  # the token of the other one that holds the last byte
    succ = np.concatenate([np.where(b_ends[over] > a_ends, n + over, np.arange(n)), np.searchsorted(a_ends, b_ends)])
    while not np.array_equal(farther := succ[succ], succ):
        succ = farther
    last = a_ends[succ]
    return last[:n], last[n:]


class Aligner:
    """Aligns pieces of text; holds both tokenizers."""

    def __init__(self, definition: str, model: bytes):
        self.first = TextEncoder(definition)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_sizes = byte_table(self.first)[2]
        ids = range(self.second.get_piece_size())
        shown = [bytes([int(self.second.id_to_piece(i)[3:5], 16)]) if self.second.is_byte(i)
                 else self.second.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        self.b_sizes = np.fromiter(map(len, shown), np.int64, len(shown))
        self.b_bytes, self.b_starts = np.frombuffer(b"".join(shown), np.uint8), offsets(self.b_sizes)
        digits = [b"%d," % i for i in range(max(len(self.a_sizes), len(shown)))]  # the last byte is set later
        self.digits, self.digit_ends = np.frombuffer(b"".join(digits), np.uint8), offsets(np.fromiter(map(len, digits), np.int64, len(digits)))

    def __call__(self, pieces: list[str]) -> tuple[Aligned, np.ndarray]:
        """The alignment of ``pieces``, each with a space before it, and which of them the second tokenizer renders exactly.

        The others get no tokens.
        """
        texts = [(" " + piece).encode() for piece in pieces]
        b_lists = self.second.encode(pieces, num_threads=1)
        b_counts = np.fromiter(map(len, b_lists), np.int64, len(pieces))
        b_ids = np.fromiter((i for ids in b_lists for i in ids), np.int64, int(b_counts.sum()))
        spelled = gather_runs(self.b_bytes, self.b_starts[b_ids], self.b_sizes[b_ids]).tobytes()
        edges = offsets(self.b_sizes[b_ids])[offsets(b_counts)].tolist()
        exact = np.fromiter((spelled[a:b] == text for a, b, text in zip(edges, edges[1:], texts)), bool, len(texts))
        b_ids, b_counts = b_ids[np.repeat(exact, b_counts)], b_counts * exact

        a_found = [self.first.ids_of(" " + piece) if ok else b"" for piece, ok in zip(pieces, exact.tolist())]
        self.first.forget_rare()
        a_counts = np.fromiter(map(len, a_found), np.int64, len(pieces)) // 4
        a_ids = np.frombuffer(b"".join(a_found), np.uint32).astype(np.int64)

        a_ends, b_ends = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
        piece_ends = np.append(0, a_ends)[offsets(a_counts)[1:]]
        a_group, b_group = group_ends(a_ends, b_ends)
        cuts = np.union1d(a_ends, b_ends)  # between two cuts lies the overlap of one token with one token
        pairs = a_ids[np.searchsorted(a_ends, cuts)] << 32 | b_ids[np.searchsorted(b_ends, cuts)]
        per_piece = lambda ends: np.diff(np.searchsorted(ends, piece_ends, side="right"), prepend=0)
        numbers = np.stack([a_counts, b_counts, per_piece(np.unique(a_group)), per_piece(cuts)], axis=1)

        # Ids in the order they are written: by group, the first tokenizer's before the second's.
        group, second = np.concatenate([a_group, b_group]), np.repeat([0, 1], [len(a_ids), len(b_ids)])
        order = np.argsort(group * 2 + second, kind="stable")
        ids, group, second = np.concatenate([a_ids, b_ids])[order], group[order], second[order]
        starts = self.digit_ends[ids]
        sizes = self.digit_ends[ids + 1] - starts
        written, ends = gather_runs(self.digits, starts, sizes), offsets(sizes)
        new_group, new_side = np.diff(group, append=-1) != 0, np.diff(second, append=0) != 0
        written[ends[1:] - 1] = np.where(new_group, ord(";"), np.where(new_side, ord("|"), ord(",")))
        edges = ends[offsets(a_counts + b_counts)].tolist()
        written = written.tobytes()
        return Aligned(numbers, pairs, [written[a:b] for a, b in zip(edges, edges[1:])]), exact


def cut_texts(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.ListArray]]:
    """Rows of ``texts`` and their pieces; texts with runs of white space, or a space at an end, come apart from the others."""
    runs = pc.match_substring_regex(texts, SPACE_BESIDE_SPACE + "|^ | $").to_numpy(zero_copy_only=False)
    if not runs.all():
        rows = np.flatnonzero(~runs)
        yield rows, pc.split_pattern(texts.take(pa.array(rows)), " ")
    if runs.any():
        rows = np.flatnonzero(runs)
        yield rows, pa.array([LONE_SPACE.split(text) for text in texts.take(pa.array(rows)).to_pylist()], pa.list_(pa.string()))


def written_groups(groups: list[bytes], codes: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    """The groups of each document, whose pieces are ``codes``."""
    listed = codes.tolist()
    for start, stop in zip(ends.tolist(), ends[1:].tolist()):
        yield b"".join([groups[code] for code in listed[start:stop]])[:-1]


def documents_with(pairs_of: np.ndarray, pair_ends: np.ndarray, codes: np.ndarray, ends: np.ndarray, n_pairs: int) -> np.ndarray:
    """In how many documents each pair occurs; ``codes`` are the pieces of the documents."""
    n_pieces = len(pair_ends) - 1
    used = np.unique(np.repeat(np.arange(len(ends) - 1), np.diff(ends)) * n_pieces + codes)
    doc, piece = np.divmod(used, max(n_pieces, 1))
    sizes = np.diff(pair_ends)[piece]
    held = np.unique(np.repeat(doc, sizes) * n_pairs + gather_runs(pairs_of, pair_ends[piece], sizes))
    return np.bincount(held % max(n_pairs, 1), minlength=n_pairs)


def align_pieces(aligner: Aligner, pieces: pa.ListArray) -> tuple[Aligned, np.ndarray, np.ndarray]:
    """The alignment of all distinct pieces of some documents, the documents' pieces, and where each document's begin."""
    ends = pieces.offsets.to_numpy().astype(np.int64)
    coded = pieces.flatten().dictionary_encode()
    codes, ends = coded.indices.to_numpy(), ends - ends[0]
    found, exact = aligner(coded.dictionary.to_pylist())
    whole = run_sums((~exact).astype(np.int64)[codes], ends) == 0
    keep = np.repeat(whole, np.diff(ends))  # a document that isn't rendered exactly has no tokens
    return found, codes[keep], offsets(np.diff(ends) * whole)


def align_block(aligner: Aligner, doc_ids: pa.Array, pieces: pa.ListArray) -> dict[str, object]:
    """Everything about a block of documents that needs no counts of other blocks."""
    found, codes, ends = align_pieces(aligner, pieces)
    digests = [hashlib.sha256(text).hexdigest() if text else "" for text in written_groups(found.groups, codes, ends)]
    pairs, pairs_of = np.unique(found.pairs, return_inverse=True)
    link_ends = offsets(found.numbers[:, 3])
    return {"doc_ids": doc_ids.to_pylist(), "numbers": run_sums(found.numbers[codes], ends).astype(np.int64).tobytes(),
            "digests": digests, "codes": codes.astype(np.int32).tobytes(), "ends": ends.tobytes(),
            "links": pairs_of.astype(np.int32).tobytes(), "link_ends": link_ends.tobytes(), "pairs": pairs,
            "docs": documents_with(pairs_of, link_ends, codes, ends, len(pairs)).astype(np.int32)}


def finish_block(scores: pa.Table, blocks: pa.Table) -> pa.Table:
    """The results of a block's documents, given the corpus-wide count of each of its pairs."""
    block = {name: blocks.column(name)[0] for name in blocks.column_names}
    read = lambda name, kind: np.frombuffer(block[name].as_buffer(), kind)
    codes, ends, links, link_ends = read("codes", np.int32), read("ends", np.int64), read("links", np.int32), read("link_ends", np.int64)
    of_pair = np.zeros((len(block["pairs"].values), 2), np.int64)
    of_pair[scores.column("at").to_numpy()] = np.stack([scores.column("best").to_numpy(), scores.column("n").to_numpy()], axis=1)
    total = np.zeros((len(links) + 1, 2), np.int64)
    np.cumsum(of_pair[links], axis=0, out=total[1:])
    of_piece = np.diff(total[link_ends], axis=0)
    total = np.zeros((len(codes) + 1, 2), np.int64)
    np.cumsum(of_piece[codes], axis=0, out=total[1:])
    columns = [*read("numbers", np.int64).reshape(-1, 4).T, *np.diff(total[ends], axis=0).T]
    return pa.table([block["doc_ids"].values, *[pa.array(column) for column in columns], block["digests"].values],
                    names=["doc_id", *NUMBERS, "n_best", "count_sum", "groups_sha256"])


def read_tokenizers(spark: SparkSession, vocabulary: str, model: str) -> Broadcast:
    """Both definitions for the tasks; a few MB, whatever the data."""
    with open(model, "rb") as file:
        return spark.sparkContext.broadcast((read_vocabulary(vocabulary), file.read()))


def token_groups(docs: DataFrame, vocabulary: str, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``groups`` of every whole text: the ids that cover the same bytes, written ``a1,a2|b1;a3|b2``."""
    tokenizers = read_tokenizers(docs.sparkSession, vocabulary, model)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*tokenizers.value)
        for batch in batches:
            row = 0
            for texts in slices(filled(batch.column("text")), BLOCK_BYTES):
                own = batch.column("id").slice(row, len(texts))
                row += len(texts)
                for rows, pieces in cut_texts(texts):
                    found, codes, ends = align_pieces(aligner, pieces)
                    groups = pa.array([text.decode() for text in written_groups(found.groups, codes, ends)], pa.string())
                    yield pa.RecordBatch.from_arrays([own.take(pa.array(rows)), groups], names=["doc_id", "groups"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(write, "doc_id long, groups string")


def align_tokens(docs: DataFrame, vocabulary: str, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align the tokens of every whole text under a byte-level BPE ``vocabulary`` and a SentencePiece ``model``.

    Texts are read with one space before them, as the second tokenizer adds
    one.  Per document: ``n_a`` and ``n_b`` tokens, ``n_groups`` smallest
    groups in which both end together, ``n_links`` overlapping pairs of tokens,
    ``n_best`` of them whose ids overlap in as many documents as any pair with
    the same first id, ``count_sum`` of these numbers of documents over all
    links, and a digest of the groups as :func:`token_groups` writes them.

    Null and empty texts, and texts that the second tokenizer doesn't render
    exactly, have no tokens: zeros and an empty digest.  Repeated and null ids
    give a row each; other columns are left out.
    """
    tokenizers = read_tokenizers(docs.sparkSession, vocabulary, model)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = Aligner(*tokenizers.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            row = 0
            for texts in slices(filled(batch.column("text")), BLOCK_BYTES):
                own = batch.column("id").slice(row, len(texts))
                row += len(texts)
                for rows, pieces in cut_texts(texts):
                    found = {"block": block, **align_block(aligner, own.take(pa.array(rows)), pieces)}
                    block += 1
                    yield pa.RecordBatch.from_arrays([pa.array([found[field.name]], field.type) for field in schema], schema=schema)

    schema = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("numbers", pa.binary()), ("digests", pa.list_(pa.string())),
                        ("codes", pa.binary()), ("ends", pa.binary()), ("links", pa.binary()), ("link_ends", pa.binary()),
                        ("pairs", pa.list_(pa.int64())), ("docs", pa.list_(pa.int32()))])
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    blocks = materialize(rows.mapInArrow(align, BLOCK_SCHEMA), "aligned-blocks", LARGE_ROWS)

    held = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "docs")).alias("at", "pair"))
    counts = held.groupBy(F.col("pair.pairs").alias("pair")).agg(F.sum("pair.docs").alias("n"))
    counts = materialize(counts.withColumn("a", F.shiftright("pair", 32)), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    counts = counts.join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).cast("long").alias("best"))
    scores = held.select(F.col("block").alias("of"), "at", F.col("pair.pairs").alias("pair")).join(counts, "pair").select("of", "at", "n", "best")
    return scores.groupBy("of").cogroup(blocks.groupBy("block")).applyInArrow(finish_block, RESULT_SCHEMA)
