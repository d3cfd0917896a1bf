"""Language identification with rank-order n-gram profiles.

A language's profile is its most frequent n-grams in order of frequency.  A
document's own most frequent n-grams are ranked the same way, and the language
whose profile places them with the smallest total displacement wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lakeshore.llm.common import map_texts, uniform
from lakeshore.workspace import read_source

PROFILE_SIZE = 400
DOCS_PER_LANGUAGE = 2000
UNKNOWN = "und"
SPACE = 1  # stands for every run of characters that aren't letters


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 1- to 3-grams of a text's lower-cased words, with their counts.

    An n-gram is one number with 21 bits for each character.  Words are padded
    with a space on both sides.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    codes = np.concatenate(([SPACE], np.where(_letters()[codes], codes, SPACE), [SPACE]))
    codes = codes[np.concatenate(([True], (codes[1:] != SPACE) | (codes[:-1] != SPACE)))]
    if len(codes) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    pairs = codes[:-1] << 21 | codes[1:]
    triples = pairs[:-1] << 21 | codes[2:]
    return np.unique(np.concatenate((codes[codes != SPACE], pairs, triples[codes[1:-1] != SPACE])), return_counts=True)


def learn_profiles(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                   per_language: int = DOCS_PER_LANGUAGE, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each language, most frequent first.

    Learns from about ``per_language`` documents of every language, chosen by
    a hash of their key; rows without a language or a text teach nothing.
    """
    known = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")
                        ).where("lang is not null and text is not null")
    sizes = known.groupBy("lang").count().collect()
    # a literal map keeps the texts where they are, which a join by language would gather by language
    docs_of = F.create_map(*[F.lit(value) for row in sizes for value in row])
    sample = known.where(uniform("key", seed=1) * docs_of[F.col("lang")] < per_language) if sizes else known

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                for i in range(0, len(texts), 50):
                    grams, counts = ngrams("\n".join(texts.iloc[i:i + 50]))
                    yield pd.DataFrame({"lang": name, "gram": grams, "n": counts})

    order = W.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (sample.select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
           .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size))
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.select("lang", "rank", "gram").collect()):
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]], text: str = "text", size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` with the predicted language ``lang_pred`` and a ``score`` from 0 (nothing in place) to 1 (all in place).

    A text that is NULL or has no letter, and any text when no language was
    learned, gives ``und`` with score 0; equal distances go to the language
    whose name sorts first.  Columns of the two names are replaced.
    """
    names = sorted(profiles)
    grams = np.unique(np.array([g for name in names for g in profiles[name]], np.int64))
    places = np.full((len(names), len(grams) + 1), -1, np.int64)
    for i, name in enumerate(names):
        places[i, np.searchsorted(grams, profiles[name])] = np.arange(len(profiles[name]))

    def identify(value: str) -> tuple[str, float]:
        found, counts = ngrams(value)
        if not len(found) or not names:
            return UNKNOWN, 0.0
        top = found[np.argsort(-counts, kind="stable")[:size]]
        at = np.searchsorted(grams, top)
        at[grams[np.minimum(at, len(grams) - 1)] != top] = len(grams)
        there = places[:, at]
        moved = np.where(there < 0, size, np.abs(there - np.arange(len(top)))).sum(axis=1)
        best = int(moved.argmin())
        return names[best], 1 - moved[best] / (size * len(top))

    def predict(texts: list[str]) -> list:
        return list(zip(*map(identify, texts)))

    return map_texts(docs.drop("lang_pred", "score").withColumn("_text", F.col(text)), "_text", predict,
                     {"lang_pred": "string", "score": "double"})


def predict_languages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from the three quarters of them that aren't held out."""
    docs = read_source(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    profiles = learn_profiles(docs.where(~F.col("held_out")))
    return identify_languages(docs.drop("lang"), profiles).drop("text")
