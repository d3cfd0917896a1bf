"""Token id files with a shared compression dictionary and an index for single documents.

A file holds documents in ascending key order.  Every document is a zstandard
frame of its own over its ids as little-endian unsigned 32-bit integers, and
each frame ends with a newline.  One dictionary, trained on a sample of
serialized id arrays, serves all files, so that short documents compress well
and can still be read alone.  The file ends with its index:

    keys, frame ends (both signed 64-bit), ids per document (unsigned 32-bit)
    SHA-256 of the dictionary, number of documents and the index's offset (unsigned 64-bit), newline

``documents/`` below the target folder holds these files and ``dictionary/`` the dictionary.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lakeshore.llm.common import WORD, RememberedWords, bounded_sample, byte_alphabet, words_of
from lakeshore.workspace import cut_lineage, new_run_dir, read_source

END_ID = 1
DICTIONARY_BYTES = 64 * 1024
SAMPLE_DOCS = 1000        # documents that the dictionary is trained on,
SAMPLE_IDS = 4096         # with so many ids of each
END = END_ID.to_bytes(4, "little")
TAIL = "<32sQQ"
NO_KEY = -2 ** 63         # in the index, for a document without a key
MOST_WORDS = 300_000      # that a worker remembers
# words, or the letters and the marks behind them
before_marks = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[,.;:!?])|" + WORD).findall
BYTE_CHARACTERS = {byte: character for character, byte in byte_alphabet().items()}
only_letters = re.compile("[a-zß-öø-ÿ]+").fullmatch


class WordEncoder:
    """A worker's encoder of texts to ids and the end id, as little-endian unsigned 32-bit integers.

    The tokenizer must not join characters across white space; a text's ids
    are then those of its words in a row.  Where it ignores case and keeps
    punctuation apart, so does this, since fewer words are then new.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        same = [self.encode(["Some"]) == self.encode(["some"]), self.encode(["so,"]) == [b"".join(self.encode(["so", ","]))]]
        self.ignores_case, self.split = same[0], before_marks if same[1] else words_of
        # letters need no preparation before the model itself splits them into tokens
        self.plain = self.ignores_case and self.encode_letters("für") == self.encode(["für"])[0]
        self.words = RememberedWords(self.encode_words, MOST_WORDS)

    def encode(self, words: list[str]) -> list[bytes]:
        return [np.array(found.ids, "<u4").tobytes() for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def encode_letters(self, word: str) -> bytes:
        word = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return b"".join([token.id.to_bytes(4, "little") for token in self.tokenizer.model.tokenize(word)])

    def encode_words(self, words: list[str]) -> list[bytes]:
        letters = {word: self.encode_letters(word) for word in words if only_letters(word)} if self.plain else {}
        others = [word for word in words if word not in letters]
        found = letters | dict(zip(others, self.encode(others)))
        return [found[word] for word in words]

    def lowered(self, text: str) -> str:
        """The text in lower case, unless that could matter: other alphabets have rules of their own, and added tokens have a case."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return text
        low = text.lower()
        return text if any(token in low for token in self.added) else low

    def __call__(self, texts: list[str]) -> list[bytes]:
        texts = map(self.lowered, texts) if self.ignores_case else texts
        return [ids + END for ids in self.words([self.split(text) for text in texts])]


@cache
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _some(batch: pd.DataFrame, rows: int = 200) -> Iterator[pd.DataFrame]:
    return (batch.iloc[i:i + rows] for i in range(0, len(batch), rows))


def train_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A dictionary from about ``SAMPLE_DOCS`` documents; empty if they are too few to train one."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for some in _some(batch):
                yield pd.DataFrame({"ids": [ids[:4 * SAMPLE_IDS] for ids in encoder(tokenizer)(list(some["text"]))]})

    sample = bounded_sample(docs, "key", SAMPLE_DOCS).orderBy("key").select("text").mapInPandas(encode, "ids binary")
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [bytes(row.ids) for row in sample.collect()]).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_token_files(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of every whole text, each document ended by the end id, below the new folder ``path``.

    A NULL text is an empty one.  Rows that share a key are all written, in
    the order of their text, and those without a key come first.  A file is as
    large as a shuffle partition.
    """
    docs = docs.select(F.coalesce(key, F.lit(NO_KEY)).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    dictionary = train_dictionary(docs, tokenizer)
    digest = sha256(dictionary).digest()

    def serialize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compress = _codec(zstandard.ZstdCompressor, dictionary).compress
        keys, ends, counts, end = [], [], [], 0
        for some in chain.from_iterable(map(_some, batches)):
            encoded = encoder(tokenizer)(list(some["text"]))
            frames = list(map(compress, encoded))
            keys += some["key"].tolist()
            counts += [len(ids) // 4 for ids in encoded]
            for frame in frames:
                ends.append(end + len(frame))
                end += len(frame) + 1
            yield pd.DataFrame({"value": frames})
        if keys:
            index = np.array(keys, "<i8").tobytes() + np.array(ends, "<i8").tobytes() + np.array(counts, "<u4").tobytes()
            yield pd.DataFrame({"value": [index + struct.pack(TAIL, digest, len(keys), end)]})

    _write_lines(docs.repartitionByRange("key").sortWithinPartitions("key", "text").mapInPandas(serialize, "value binary"),
                 f"{path}/documents")
    _write_lines(docs.sparkSession.createDataFrame([(bytearray(dictionary),)], "value binary").coalesce(1), f"{path}/dictionary")


def _codec(kind: type, dictionary: bytes):
    return kind(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else kind()


def _write_lines(values: DataFrame, path: str) -> None:
    """Write binary values as they are, a newline after each."""
    values.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 0).text(path)


def read_index(content: bytes) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """A file's dictionary digest and its documents' keys, frame ends and id counts."""
    digest, n, at = struct.unpack(TAIL, content[-1 - struct.calcsize(TAIL):-1])
    return (digest, np.frombuffer(content, "<i8", n, at), np.frombuffer(content, "<i8", n, at + 8 * n),
            np.frombuffer(content, "<u4", n, at + 16 * n))


def read_documents(content: bytes, dictionary: bytes, which: Iterator[int] | None = None) -> Iterator[bytes]:
    """The ids of a file's documents, or only of those at the positions ``which``."""
    digest, keys, ends, _ = read_index(content)
    if digest != sha256(dictionary).digest():
        raise ValueError("the file was written with another dictionary")
    decompress = _codec(zstandard.ZstdDecompressor, dictionary).decompress
    for i in range(len(keys)) if which is None else which:
        yield decompress(content[ends[i - 1] + 1 if i else 0:ends[i]])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(file, place, key, n_tokens, ids) for every document of the files below ``path``; ``ids`` are bytes."""
    files = spark.read.format("binaryFile").load
    dictionary = bytes(files(f"{path}/dictionary/*.txt").where("length > 0").first().content)[:-1]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                _, keys, _, counts = read_index(content)
                documents = read_documents(content, dictionary)
                for i in range(0, len(keys), 1000):
                    part = slice(i, i + 1000)
                    yield pd.DataFrame({"file": name, "place": np.arange(len(keys))[part], "key": keys[part],
                                        "n_tokens": counts[part], "ids": [next(documents) for _ in keys[part]]})

    return (files(f"{path}/documents/*.txt").where("length > 0").select("path", "content")
            .mapInPandas(parse, "file string, place long, key long, n_tokens long, ids binary")
            .withColumn("key", F.nullif("key", F.lit(NO_KEY))))


def token_layout(stored: DataFrame) -> DataFrame:
    """(key, start, n_tokens, ids_crc32) of stored documents; ``start`` counts the ids of all documents before."""
    docs = cut_lineage(stored.select("file", "place", "key", "n_tokens", F.crc32("ids").alias("ids_crc32")))
    # files hold ascending ranges of keys, so that only their totals need an order over everything
    files = docs.groupBy("file").agg(F.min(F.coalesce("key", F.lit(NO_KEY))).alias("first"), F.sum("n_tokens").alias("ids"))
    files = files.select("file", (F.sum("ids").over(W.orderBy("first")) - F.col("ids")).alias("before"))
    within = F.sum("n_tokens").over(W.partitionBy("file").orderBy("place")) - F.col("n_tokens")
    return docs.withColumn("within", within).join(files, "file").select(
        "key", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def token_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's ids lie among all ids, as read back from the files written for all documents."""
    path = new_run_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_source(spark, data_dir, "documents"), path, tokenizer)
    return token_layout(read_token_files(spark, path)).withColumnRenamed("key", "doc_id")
