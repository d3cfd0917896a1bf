"""Small pieces that several of the corpus operators share."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# a word: a run of characters other than ASCII white space
WORD = r"[^\x20\x09-\x0D]+"
words_of = re.compile(WORD).findall


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves and the other bytes, in
    order, for the characters from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


def uniform(*cols: str, seed: int = 0) -> Column:
    """A number strictly between 0 and 1 that depends only on the columns' values and ``seed``."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 12)
    return (bits + F.lit(0.5)) / F.lit(float(2 ** 52))


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows chosen by a hash of ``key``, or all rows if there are no more than that."""
    return df.where(uniform(key, seed=17) * F.lit(df.count()) < F.lit(rows))


def map_texts(docs: DataFrame, text: str, function: Callable[[list[str]], list], columns: dict[str, str], some: int = 200) -> DataFrame:
    """``docs`` with new ``columns`` (name: type) in place of its text.

    ``function`` gives the values of each new column for a list of texts, NULL
    being an empty one.  It gets ``some`` texts at a time, so that a worker's
    memory doesn't grow with the batches that Spark sends.
    """
    others = [name for name in docs.columns if name != text]
    new = T.StructType([T.StructField(name, T.DataType.fromDDL(kind)) for name, kind in columns.items()])
    schema = T.StructType(docs.select(others).schema.fields + new.fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), some):
                *kept, texts = batch.slice(start, some).columns
                found = function([value or "" for value in texts.to_pylist()])
                made = [v if isinstance(v, pa.Array) else pa.array(v, kind) for v, kind in zip(found, arrow.types[len(kept):])]
                yield pa.RecordBatch.from_arrays(kept + made, arrow.names)

    return docs.select(*others, text).mapInArrow(run, schema)


class RememberedWords:
    """Encodes texts word by word, each word only when it is new.

    ``encode`` turns distinct sorted words into bytes.  What it gave for the
    first ``most`` words, which the most frequent are among, is kept for later texts.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], most: int = 1_000_000) -> None:
        self.encode, self.most = encode, most
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: list[list[str]]) -> list[bytes]:
        """The words' bytes joined for each text, which is given as the list of its words."""
        distinct = set(chain.from_iterable(texts))
        new = sorted(distinct - self.known.keys())
        found = dict(zip(new, self.encode(new)))
        if len(self.known) < self.most:
            self.known.update(found)
            found = self.known
        else:
            old = distinct - found.keys()
            found.update(zip(old, map(self.known.__getitem__, old)))
        return [b"".join(map(found.__getitem__, words)) for words in texts]
