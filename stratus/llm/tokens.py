"""Token ids of whole columns of text, by the BPE models of the ``tokenizers`` library.

A corpus repeats its words, so a text is cut where no token can cross (before a
space that stands alone between two words), each distinct piece is tokenized
once, and the ids of the texts are put together with array operations.  The
result equals the library's encoding of each whole text.
"""

from __future__ import annotations

import base64
import functools
import json
import os
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer

from stratus.llm.arrays import gather_runs, offsets

# The split pattern of byte-level BPE vocabularies: contractions, words, numbers, other signs, white space.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_BESIDE_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}] | [\s\x0b\x1c-\x1f\x{85}\p{Z}]"
LONE_SPACE = regex.compile(r"(?<![\s\x0b\x1c-\x1f\x85\p{Z}]) (?![\s\x0b\x1c-\x1f\x85\p{Z}])(?!$)(?<!^ )")
STOPS = (".", ",")  # signs that end many words and always form tokens of their own after a letter
KEPT_PIECES = 150_000  # in each of two generations
LONGEST_KEPT = 100  # characters


def packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> str:
    """A tokenizer definition as JSON text, from a ``tokenizers`` file or a ``.tiktoken`` rank file."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    return json.dumps(ranks_to_definition(text)) if path.endswith(".tiktoken") else text


def ranks_to_definition(text: str) -> dict:
    """Byte-level BPE definition from lines of ``base64(token) rank``.

    The merge that forms a token joins the two parts which lower ranks leave of it.
    """
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, text.splitlines())}
    shown = byte_characters()
    name = lambda token: "".join(shown[b] for b in token)
    merges = []
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            joined = [ranks.get(a + b, rank) for a, b in zip(parts, parts[1:])]
            best = min(range(len(joined)), key=joined.__getitem__)
            if joined[best] >= rank:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        if len(parts) == 2:
            merges.append([name(parts[0]), name(parts[1])])
    model = {"type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None,
             "end_of_word_suffix": None, "fuse_unk": False, "byte_fallback": False, "ignore_merges": False,
             "vocab": {name(token): rank for token, rank in ranks.items()}, "merges": merges}
    return {"version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None,
            "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True},
            "post_processor": None, "model": model,
            "decoder": {"type": "ByteLevel", "add_prefix_space": True, "trim_offsets": True, "use_regex": True}}


def split_pattern(definition: dict) -> str:
    """The pattern whose matches are tokenized separately."""
    parts = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
    return next((part["pattern"]["Regex"] for part in parts if part["type"] == "Split"), BYTE_LEVEL_SPLIT)


class TextEncoder:
    """Encodes arrays of texts; keeps the ids of pieces that occur often.

    The kept pieces form two generations.  A full young one becomes the old one
    and what is used again moves on to the next, so rare pieces go, frequent
    ones stay and memory has a bound.
    """

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenize = self.tokenizer.model.tokenize
        self.normalizer: Normalizer | None = self.tokenizer.normalizer
        self.findall = regex.compile(split_pattern(parsed)).findall
        self.keeps_spaces = " " in "".join(self.findall("a b"))
        self.shown = dict(enumerate(byte_characters()))
        self.space = self.shown[ord(" ")]
        self.stops = {stop: packed(self.encode(stop)) for stop in STOPS}
        self.newline = packed(self.encode("\n"))
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def encode(self, text: str) -> list[int]:
        word = text[1:] if self.keeps_spaces and text[:1] == " " else text
        if word.isalpha() and (word.isascii() or max(word) <= "\xff"):  # one match, and nothing but case to normalize
            shown = word.lower() if self.normalizer else word
            if not word.isascii():
                shown = shown.encode().decode("latin-1").translate(self.shown)
            return [token.id for token in self.tokenize(shown if word is text else self.space + shown)]
        if self.normalizer:
            text = text.lower() if text.isascii() else self.normalizer.normalize_str(text)
        return [token.id for match in self.findall(text)
                for token in self.tokenize(match.encode().decode("latin-1").translate(self.shown))]

    def ids_of(self, piece: str) -> bytes:
        """The ids of one piece, little-endian."""
        found = self.young.get(piece)
        if found is None:
            found = self.old.get(piece)
            if found is None:
                found = self.make(piece)
            if len(piece) <= LONGEST_KEPT:
                self.young[piece] = found
        return found

    def make(self, piece: str) -> bytes:
        if piece[-1:] in self.stops and piece[-2:-1].isalpha():
            return self.ids_of(piece[:-1]) + self.stops[piece[-1]]
        if "\n" in piece:
            lines = piece.split("\n")  # a line break alone between two signs is a token of its own, or none
            if not any(line == "" or line[0].isspace() and line is not lines[0] or line[-1].isspace() for line in lines):
                return self.newline.join(map(self.ids_of, lines))
        return packed(self.encode(piece))

    def forget_rare(self) -> None:
        if len(self.young) > KEPT_PIECES:
            self.old, self.young = self.young, {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in order, and where each text's ids begin (last: the total)."""
        if not self.keeps_spaces:  # white space only parts words, and ASCII letters lose their case first
            return self.encode_pieces(pc.ascii_lower(pc.replace_substring(texts, "\n", " ")))
        whole = pc.match_substring_regex(texts, SPACE_BESIDE_SPACE).to_numpy(zero_copy_only=False)
        edges = np.flatnonzero(np.diff(whole)) + 1
        parts, ends = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
        for start, stop in zip([0, *edges], [*edges, len(texts)]):
            if start < stop:
                run = texts.slice(start, stop - start)
                ids, own = self.encode_texts(run) if whole[start] else self.encode_pieces(run)
                parts.append(ids)
                ends.append(own[1:] + ends[-1][-1])
        return np.concatenate(parts), np.concatenate(ends)

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts in which spaces stand beside other white space."""
        found = []
        for text in texts.to_pylist():
            first, *others = LONE_SPACE.split(text)
            found.append(b"".join([self.ids_of(first), *map(self.ids_of, [" " + piece for piece in others])]))
        self.forget_rare()
        return np.frombuffer(b"".join(found), np.uint32), offsets(np.fromiter(map(len, found), np.int64, len(found)) // 4)

    def encode_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces = pc.split_pattern(texts, " ")
        ends = pieces.offsets.to_numpy().astype(np.int64)
        ends -= ends[0]
        coded = pieces.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        codes = coded.indices.to_numpy()
        if self.keeps_spaces:  # every piece but a text's first carries the space before it
            first = ends[:-1]
            openings = pc.take(coded.dictionary, pa.array(codes[first])).to_pylist()
            codes = codes.copy()
            codes[first] = len(words) + np.arange(len(first))
            words = [" " + word for word in words] + openings
        known = self.young.get
        found = [known(word) or self.ids_of(word) for word in words]
        self.forget_rare()
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        lengths = sizes[codes]
        ids = gather_runs(np.frombuffer(b"".join(found), np.uint32), offsets(sizes)[codes], lengths)
        return ids, offsets(lengths)[ends]


@functools.lru_cache(maxsize=2)
def encoder_for(definition: str) -> TextEncoder:
    """One encoder for each definition and Python worker."""
    return TextEncoder(definition)


def shared_encoder(spark: SparkSession, path: str) -> Callable[[], TextEncoder]:
    """A function for tasks that gives the encoder of the vocabulary at ``path``.

    The definition (a few MB, whatever the data) is broadcast, so executors need no copy of the file.
    """
    definition = spark.sparkContext.broadcast(read_vocabulary(path))
    return lambda: encoder_for(definition.value)
