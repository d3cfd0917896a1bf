"""Token alignment against whole texts encoded by both tokenizers and compared byte by byte."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from lakeshore.llm import alignment
from lakeshore.llm.common import byte_alphabet
from lakeshore.llm.pieces import default_model

TEXTS = ["The tokens of both, aligned.", None, "", " ", "naïve 日本語 𐍈 😀 ok", "a ▁ mark", "<|endoftext|> and <s>", "\x00 \t\n\n x", "don't   stop",
         "=" * 300 + " \n" * 50, "The tokens of both, aligned.", "word " * 20_000, "é" * 3000]


def whole_text(text, a, b):
    """Groups of ids between common ends; none if a tokenizer doesn't keep the text's bytes."""
    if not text:
        return []
    byte_of = byte_alphabet()
    first, second = a.encode(f" {text}", add_special_tokens=False), b.encode(text)
    sides = [(first.ids, [bytes(byte_of[c] for c in token) for token in first.tokens]),
             (second, [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in second])]
    if any(b"".join(parts) != f" {text}".encode() for _, parts in sides):
        return []
    ends = []
    for _, parts in sides:
        ends.append([])
        for part in parts:
            ends[-1].append(len(part) + (ends[-1][-1] if ends[-1] else 0))
    groups = [([], []) for _ in range(len(set(ends[0]) & set(ends[1])))]
    common = sorted(set(ends[0]) & set(ends[1]))
    for side in (0, 1):
        group = 0
        for i, end in zip(sides[side][0], ends[side]):
            groups[group][side].append(i)
            group += end == common[group]
    return groups


@pytest.fixture(scope="module")
def files():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), default_model()


def test_alignment_equals_whole_texts(spark, files):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    docs = spark.createDataFrame([(i if i < 10 else None, text, 1) for i, text in enumerate(TEXTS)], "doc_id long, text string, n_a int")
    found = alignment.score_links(alignment.align_documents(docs, *files)).collect()

    groups = [whole_text(text, a, b) for text in TEXTS]
    links = [Counter((x, y) for left, right in found for x in left for y in right) for found in groups]
    counts = Counter(pair for some in links for pair in some)
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(n, best.get(x, 0))
    expected = [(i if i < 10 else None, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), some.total(),
                 ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g),
                 sum(n for pair, n in some.items() if counts[pair] == best[pair[0]]), sum(n * counts[pair] for pair, n in some.items()))
                for i, (g, some) in enumerate(zip(groups, links))]
    assert Counter(map(tuple, found)) == Counter(expected)
    assert groups[5] == [] != groups[4]  # the mark itself doesn't survive


def test_alignment_of_nothing(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.score_links(alignment.align_documents(docs, *files)).isEmpty()
