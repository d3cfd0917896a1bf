"""Aligning the tokens that two tokenizers give the same texts.

Both tokenizers cut the bytes of a text, one of them by merges over bytes and
the other into pieces.  Where tokens of both end at the same byte, the text is
cut into groups, and every token of a group is linked with all tokens that the
other tokenizer has there.  The tokenizers' own offsets say where tokens end;
only in words with multibyte characters, whose bytes a token can split, are the
ends counted in the bytes that the tokens stand for.

Neither tokenizer joins a character to a space behind it, nor a letter to a
mark, so that words and the marks behind them are aligned one by one, each only
when it is new to a worker.
"""

from __future__ import annotations

import os
import re
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lakeshore.llm.common import byte_alphabet, map_texts
from lakeshore.llm.pieces import MARK, default_model
from lakeshore.workspace import cut_lineage, new_run_dir, read_source

SPACES = r"(?<=[\w!-~])(?= [\w!-~])"                 # before a single space between visible characters
MARKS = r"(?<=[A-Za-zÀ-ÖØ-öø-ÿ])(?=[,.;:!?])"        # between a letter and a mark
# the same letters in UTF-8, or a part of one
across_marks = re.compile(rb"(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF]|^[\x80-\xBF])[,.;:!?]").search
only_letters = re.compile(" [A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
LETTER = "x"                                         # stands before marks, which the model would put a space before
MOST_WORDS = 200_000    # that a worker remembers,
LONGEST_WORD = 100      # none of them longer than this
BLOCK_DOCS = 512        # documents that look up their links' counts together
MANY_LINKS = 10_000     # a document with more distinct links looks them up alone

CHARACTER_OF = {byte: character for character, byte in byte_alphabet().items()}

ALIGNED = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups": "string",
           "pairs": "array<long>", "times": "array<long>"}


class Side:
    """One tokenizer's tokens: their bytes, and their ids as text with what follows them in a group's text."""

    def __init__(self, tokens: list[bytes], behind: str) -> None:
        self.bytes, self.sizes = tokens, np.array([len(token) for token in tokens])
        # another id of the side follows, or what comes ``behind`` its last one
        self.names = [f"{i}{mark}" for mark in (",", behind) for i in range(len(tokens))]

    def keeps(self, ids: np.ndarray, counts: np.ndarray, words: list[bytes]) -> bool:
        """Whether each word's tokens, ``counts`` of ``ids``, stand for its bytes."""
        ends = np.concatenate(([0], np.cumsum(self.sizes[ids])))[np.cumsum(counts)]
        return (np.array_equal(ends, np.cumsum([len(word) for word in words]))
                and b"".join(map(self.bytes.__getitem__, ids.tolist())) == b"".join(words))


def ends_of(side: Side, ids: np.ndarray, cuts: np.ndarray, word: np.ndarray, starts: np.ndarray, plain: np.ndarray) -> np.ndarray:
    """The byte at which every token ends.

    ``cuts`` are ends in characters from the start of the token's ``word``.
    They are bytes in plain words; elsewhere the tokens' bytes are counted.
    """
    return np.where(plain[word], starts[word] + cuts, np.cumsum(side.sizes[ids]))


def links_between(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, linked ids and number of links for every distinct pair of ids within each group."""
    left, n = np.unique(a_group << 32 | a, return_counts=True)
    right, m = np.unique(b_group << 32 | b, return_counts=True)
    group, of_group = left >> 32, np.bincount(right >> 32)
    repeats, first = of_group[group], np.cumsum(of_group) - of_group
    at = np.repeat(np.arange(len(left)), repeats)
    other = np.arange(len(at)) + np.repeat(first[group] - (np.cumsum(repeats) - repeats), repeats)
    return group[at], left[at] << 32 | right[other] & 0xFFFFFFFF, n[at] * m[other]


class Aligner:
    """Aligns texts between a byte-level tokenizer (A) and a SentencePiece model (B)."""

    def __init__(self, tokenizer: str, model: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self.a, self.b = Tokenizer.from_file(tokenizer), SentencePieceProcessor(model_file=model)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        byte_of = byte_alphabet()
        tokens = sorted(self.a.get_vocab(with_added_tokens=False).items(), key=lambda item: item[1])
        self.a_side = Side([bytes(byte_of[c] for c in token if c in byte_of) for token, _ in tokens], "|")
        self.b_side = Side([bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace(MARK, " ").encode()
                            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.vocab_size())))], ";")
        self.names = self.a_side.names + self.b_side.names
        joined = any(map(across_marks, self.a_side.bytes + self.b_side.bytes))
        self.split = re.compile(SPACES if joined else f"{SPACES}|{MARKS}").split
        # letters need no preparation before the model itself splits them into tokens
        self.plain = self.split_letters(" something")[0] == self.a.encode(" something", add_special_tokens=False).ids
        self.known: dict[str, tuple | None] = {}

    def split_letters(self, word: str) -> tuple[list[int], list[int]]:
        """A's ids for a space and letters, and where their tokens end; only the space's character takes two bytes for one in ASCII."""
        tokens = self.a.model.tokenize(word.encode().decode("latin-1").translate(CHARACTER_OF))
        return [token.id for token in tokens], [token.offsets[1] - 1 for token in tokens]

    def split_a(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """A's ids for each word, and the characters at which its tokens end."""
        found = {word: self.split_letters(word) for word in words if self.plain and only_letters(word)}
        others = [word for word in words if word not in found]
        for word, encoded in zip(others, self.a.encode_batch(others, add_special_tokens=False)):
            found[word] = encoded.ids, [end for _, end in encoded.offsets]
        return [found[word][0] for word in words], [found[word][1] for word in words]

    def split_b(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The same for B, which puts a space before every text; marks get a letter, whose piece is then dropped."""
        spaced = [word[0] == " " for word in words]
        spans = self.b.encode([word[1:] if space else LETTER + word for word, space in zip(words, spaced)],
                              return_type="offset_mapping", num_threads=1)
        return ([span["ids"][not space:] for span, space in zip(spans, spaced)],
                [[end + (1 if space else -1) for _, end in span["offsets"][not space:]] for span, space in zip(spans, spaced)])

    def align_words(self, words: list[str]) -> dict[str, tuple | None]:
        """Each word's counts, groups and links; None if a tokenizer doesn't keep its bytes.

        Words start with a space, unless they are marks behind a letter.
        """
        if not words:
            return {}
        data = [word.encode() for word in words]
        sides = []
        for side, (ids, cuts) in ((self.a_side, self.split_a(words)), (self.b_side, self.split_b(words))):
            count = np.array([len(found) for found in ids])
            flat = np.fromiter(chain.from_iterable(ids), np.int64, count.sum())
            if not side.keeps(flat, count, data):
                kept = [word for word, found, own in zip(words, ids, data) if b"".join([side.bytes[i] for i in found]) == own]
                return self.align_words(kept) | dict.fromkeys(set(words) - set(kept))
            ends = np.fromiter(chain.from_iterable(cuts), np.int64, len(flat))
            sides.append((side, flat, ends, count))

        sizes = np.array([len(own) for own in data])
        starts, plain = np.cumsum(sizes) - sizes, sizes == np.array([len(word) for word in words])
        number = np.arange(len(words))
        (a, a_ends), (b, b_ends) = ((ids, ends_of(side, ids, cuts, np.repeat(number, count), starts, plain))
                                    for side, ids, cuts, count in sides)
        common = np.intersect1d(a_ends, b_ends)  # the ends of words are among them
        a_group, b_group = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
        groups_to = np.searchsorted(common, starts + sizes) + 1

        # the tokens of both sides, group by group, each with the mark that follows it
        last = [np.append(np.diff(group) != 0, True) for group in (a_group, b_group)]
        order = np.argsort(np.concatenate((2 * a_group, 2 * b_group + 1)), kind="stable")
        names = np.concatenate((a + last[0] * len(self.a_side.bytes), b + last[1] * len(self.b_side.bytes) + len(self.a_side.names)))
        texts = list(map(self.names.__getitem__, names[order].tolist()))
        tokens_to = np.cumsum(sides[0][3] + sides[1][3]).tolist()

        group, pairs, times = links_between(a, b, a_group, b_group)
        links = np.column_stack((pairs, times))
        links_to = np.searchsorted(group, groups_to)
        all_links = np.concatenate(([0], np.cumsum(times)))[links_to]
        counts = np.column_stack((sides[0][3], sides[1][3], np.diff(groups_to, prepend=0), np.diff(all_links, prepend=0)))
        made, token, link = {}, 0, 0
        for i, (word, next_token, next_link) in enumerate(zip(words, tokens_to, links_to.tolist())):
            made[word] = counts[i].tobytes(), "".join(texts[token:next_token]), links[link:next_link].tobytes()
            token, link = next_token, next_link
        return made

    def align(self, texts: list[str]) -> list:
        """The columns of ``ALIGNED`` for each text."""
        split = [self.split(f" {text}") if text else [] for text in texts]
        distinct = list(set(chain.from_iterable(split)))
        found = self.align_words([word for word in distinct if word not in self.known])
        known = [found[word] if word in found else self.known[word] for word in distinct]
        if len(self.known) < MOST_WORDS:
            self.known.update((word, made) for word, made in found.items() if len(word) <= LONGEST_WORD)
        lost = {word for word, made in zip(distinct, known) if made is None}
        if lost:
            split = [[] if lost.intersection(words) else words for words in split]
        known = [made or (bytes(32), "", b"") for made in known]

        number = dict(zip(distinct, range(len(distinct))))
        sizes = np.array([len(words) for words in split])
        words = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64, sizes.sum())
        doc, ends = np.repeat(np.arange(len(texts)), sizes), np.concatenate(([0], np.cumsum(sizes)))
        counts = np.frombuffer(b"".join([made[0] for made in known]), np.int64).reshape(-1, 4)
        counts = np.diff(np.vstack((np.zeros(4, np.int64), np.cumsum(counts[words], axis=0)))[ends], axis=0)
        parts = list(map([made[1] for made in known].__getitem__, words.tolist()))
        groups = ["".join(parts[start:end])[:-1] for start, end in zip(ends.tolist(), ends[1:].tolist())]

        # links of each document's distinct words, as often as the words are there
        links = np.frombuffer(b"".join([made[2] for made in known]), np.int64).reshape(-1, 2)
        many = np.array([len(made[2]) // 16 for made in known], np.int64)
        both, repeats = np.unique(doc * len(distinct) + words, return_counts=True)
        doc, words = both // max(1, len(distinct)), both % max(1, len(distinct))
        own = many[words]
        at = np.arange(own.sum()) + np.repeat((np.cumsum(many) - many)[words] - (np.cumsum(own) - own), own)
        doc, pair, times = np.repeat(doc, own), links[at, 0], links[at, 1] * np.repeat(repeats, own)
        order = np.lexsort((pair, doc))
        doc, pair = doc[order], pair[order]
        first = np.flatnonzero(np.append(True, (np.diff(doc) != 0) | (np.diff(pair) != 0))[:len(doc)])
        times = np.add.reduceat(times[order], first) if len(first) else times
        offsets = np.searchsorted(doc[first], np.arange(len(texts) + 1)).astype(np.int32)
        return [*counts.T, groups, *[pa.ListArray.from_arrays(offsets, some) for some in (pair[first], times)]]


@cache
def aligner(tokenizer: str, model: str) -> Aligner:
    """A worker's copy of both tokenizers."""
    return Aligner(tokenizer, model)


def align_documents(docs: DataFrame, tokenizer: str, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_a, n_b, n_groups, n_links, groups, pairs, times) for every whole text.

    ``groups`` names the ids of each group, as in ``a1,a2|b1;a3|b2,b3``.
    ``pairs`` are the distinct linked ids, A's in the upper 32 bits and B's in
    the lower, and ``times`` how often each is linked.  A text that is NULL,
    empty or changed by a tokenizer has no tokens: zeros, and nothing in the
    other columns.  Rows that repeat a key, or lack one, are aligned each on its own.
    """
    return map_texts(docs.select(key, text), text, lambda texts: aligner(tokenizer, model).align(texts), ALIGNED)


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of its ``pairs`` and ``times``.

    A pair's count is the number of documents that hold it linked.
    ``count_sum`` adds up the counts of a document's links, and ``n_best`` is the
    number of links whose count is the highest that their A id has anywhere.
    Blocks of documents look up their distinct pairs together, so that far
    fewer rows are moved than there are links.
    """
    spark = aligned.sparkSession
    path = new_run_dir(spark, "alignment")
    row = F.monotonically_increasing_id()
    aligned.write.parquet(path)
    stored = spark.read.parquet(path).withColumn("row", row).withColumn(
        "block", F.when(F.size("pairs") > MANY_LINKS, -F.col("row") - 1).otherwise(F.floor(F.col("row") / BLOCK_DOCS)))
    held = cut_lineage(stored.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("docs")))
    counts = held.groupBy("pair").agg(F.sum("docs").alias("count"))
    # an A id has at most as many pairs as B has ids
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(W.partitionBy(F.shiftright("pair", 32))))
    answers = held.join(counts, "pair").select("block", "pair", "count", "best")

    names = [name for name in aligned.columns if name not in ("pairs", "times")]
    schema = aligned.select(*names, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum")).schema

    def score(docs: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("pair")
        pairs, times = (docs[name].combine_chunks() for name in ("pairs", "times"))
        at = np.searchsorted(found["pair"].to_numpy(), pairs.flatten().to_numpy())
        times, sizes = times.flatten().to_numpy(), pairs.value_lengths().to_numpy()
        ends = np.cumsum(sizes)
        result = docs.select(names)
        for name, column in (("n_best", "best"), ("count_sum", "count")):
            total = np.concatenate(([0], np.cumsum(times * found[column].to_numpy()[at])))
            result = result.append_column(name, pa.array((total[ends] - total[ends - sizes]).astype(np.int64)))
        return result

    return stored.drop("row").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)


def align_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer align in every document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    aligned = align_documents(read_source(spark, data_dir, "documents"), tokenizer, default_model())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return score_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
