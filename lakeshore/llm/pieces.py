"""SentencePiece encoding and decoding with forward states shared between words.

A text is cut into marked words, and distinct words are encoded in sorted
order, which walks the trie of their prefixes depth first.  The state of a
prefix is the last piece of its encoding, so that a word only needs work from
where it leaves the word before it.

The model merges pieces instead of adding up scores, so a prefix has one right
last piece: the one that, next to the piece before it, merging leaves as it is.
"""

from __future__ import annotations

import os
import re
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import RememberedWords, map_texts
from lakeshore.workspace import read_source

MARK = "▁"  # stands for a space in the model's pieces
# letters, or other characters, after their spaces; no piece of the model may reach from one to the next
MARKED_WORDS = re.compile(r" *(?:[^\W\d_¹²³]+|(?:[^ \n\w]|[\d_¹²³])+)| +|\n").findall
MOST_PAIRS = 100_000   # pairs of pieces and
MOST_WORDS = 200_000   # words that a worker remembers


class PieceModel:
    """A merging SentencePiece model whose pieces don't reach across words."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        byte_ids = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        piece_ids = {model.id_to_piece(i).replace(MARK, " "): i for i in ids if i not in special and not model.is_byte(i)}
        self.byte_ids, self.ids = ({piece: i.to_bytes(4, "little") for piece, i in known.items()} for known in (byte_ids, piece_ids))
        if any(len(p) > 1 and MARKED_WORDS(p) != [p] for p in self.ids):
            raise ValueError(f"{path} has pieces that reach across words")
        self.scores = {piece: model.get_score(i) for piece, i in piece_ids.items()}
        self.longest = max(map(len, self.ids))
        self.bytes = [b""] * len(ids)
        for piece, i in piece_ids.items():
            self.bytes[i] = piece.encode()
        for byte, i in byte_ids.items():
            self.bytes[i] = bytes([byte])
        self.stays: dict[tuple[str, str], bool] = {}
        self.words = RememberedWords(self.encode_words, MOST_WORDS)

    def merge(self, word: str) -> list[str]:
        """Join the neighbours that make the best piece, the first of equals, until none make one."""
        parts = list(word)
        while True:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            if not scores or (best := max(scores)) == -np.inf:
                return parts
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def apart(self, before: str, piece: str) -> bool:
        """Whether merging leaves two neighbours as they are; ``before`` is empty at the start of a word."""
        if len(self.stays) > MOST_PAIRS:
            self.stays.clear()
        found = self.stays[before, piece] = self.merge(before + piece) == [p for p in (before, piece) if p]
        return found

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each of the sorted ``words`` as little-endian 32-bit integers."""
        encoded, previous, last = [], "", [""]
        ids, stays = self.ids, self.stays
        for word in words:
            shared = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                # mostly the last piece extends the one before or is one character
                for start in chain((end - 1 - len(last[end - 1]), end - 1), range(max(0, end - self.longest), end - 1)):
                    piece = word[start:end]
                    if piece in ids or end - start == 1:
                        apart = stays.get((last[start], piece))
                        if apart or apart is None and self.apart(last[start], piece):
                            last.append(piece)
                            break
            previous, pieces, end = word, [], len(word)
            while end:
                pieces.append(ids.get(last[end]) or self.byte_pieces(last[end]))
                end -= len(last[end])
            encoded.append(b"".join(reversed(pieces)))
        return encoded

    def byte_pieces(self, character: str) -> bytes:
        """The ids of the bytes of a character that the model lacks."""
        return b"".join(self.byte_ids[b] for b in character.encode())

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        marked = [MARKED_WORDS(f" {text}".replace(MARK, " ")) if text else [] for text in texts]
        return [np.frombuffer(ids, "<i4") for ids in self.words(marked)]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


@cache
def piece_model(path: str) -> PieceModel:
    """A worker's copy of a model."""
    return PieceModel(path)


def decode_pieces(ids: Column, model: str) -> Column:
    """The text that piece ids stand for; spaces come back exactly, and the mark itself as a space."""
    def decode(arrays: pd.Series) -> pd.Series:
        return arrays.map(lambda found: None if found is None else piece_model(model).decode(found))

    return F.pandas_udf(decode, "string")(ids)


def default_model() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_pieces, ids, restored): every whole text's piece ids, and whether they decode to the text again.

    NULL and an empty text have no ids.
    """
    def encode(texts: list[str]) -> list:
        coder = piece_model(model)
        found = coder.encode(texts)
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return [np.diff(ends), pa.ListArray.from_arrays(ends, np.concatenate(found)),
                [coder.decode(ids) == value for ids, value in zip(found, texts)]]

    return map_texts(docs.select(key, text), text, encode, {"n_pieces": "long", "ids": "array<int>", "restored": "boolean"})


def encode_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's piece ids, decoded again to show that nothing is lost."""
    return encode_documents(read_source(spark, data_dir, "documents"), default_model())
