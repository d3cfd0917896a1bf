"""Toxicity scores from a convolutional text classifier.

Words are hashed to embeddings.  Filters over one, two and three neighbouring
words look for what toxic texts have in common, and a text is judged by the
strongest answer that each filter gives anywhere in it.

Training begins with some rounds over a bounded number of labelled documents.
Every labelled document is then learned in parallel tasks, which all go on from
that network, and what they change is averaged.  Before a task learns a
document that is new to the network, it notes the network's result, and all
these results give the threshold of each language, which is told from the text:
scores are shifted so that ``TOXIC_FROM`` parts toxic and clean texts in every
language.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import map_texts, uniform
from lakeshore.llm.language import identify_languages, learn_profiles
from lakeshore.workspace import read_source

BUCKETS = 1 << 15
BEGINNING = 5              # letters of a word that have an embedding of their own, shared by words that begin alike
EMBEDDING = 16
WIDTHS = (1, 2, 3)
FILTERS = 16               # of each width
DOCS_PER_LABEL = 3000      # labelled documents that training begins with, about, with either label
LONGEST_FIRST = 20_000     # words of such a document
KEPT_BACK = 5              # one in so many of them is left for later, so that few documents also give thresholds
DOCS_PER_TASK = 5000       # labelled documents, about, that a task goes on with
OVERALL_COUNTS = 50        # as many toxic documents of a language: the threshold of all, in its own threshold
EMPTY_SHARE = 50           # for so many documents an empty text is learned too
ROUNDS = 12
TOXIC_FROM = 0.3
CLEAN_COUNTS = 4.0         # times as much as toxic: a share of clean documents that a threshold gets wrong
MOST_WORDS = 200_000       # that a worker remembers

find_words = re.compile(r"\w+").findall


class Buckets(dict):
    """The numbers of the embeddings that a word and its beginning are hashed to."""

    def __missing__(self, word: str) -> int:
        found = crc32(word.encode()) % BUCKETS << 32 | crc32(b"^" + word[:BEGINNING].encode()) % BUCKETS
        if len(self) < MOST_WORDS:
            self[word] = found
        return found


_buckets = Buckets()


def hashed_words(text: str) -> np.ndarray:
    """A row of two embedding numbers for each word, then as many empty words as the widest filter reaches beyond."""
    words = find_words(text.lower())
    both = np.fromiter(map(_buckets.__getitem__, words), np.int64, len(words))
    found = np.full((max(1, len(words)) + WIDTHS[-1] - 1, 2), BUCKETS, np.int32)
    found[:len(words), 0], found[:len(words), 1] = both >> 32, both & 0xFFFFFFFF
    return found


class Network:
    """Embeddings, filters of several widths with their biases, and what each filter's strongest answer adds to the result."""

    def __init__(self, seed: int = 13) -> None:
        rng = np.random.default_rng(seed)
        self.weights = {"words": rng.normal(0, 0.1, (BUCKETS + 1, EMBEDDING)), "out": rng.normal(0, 0.1, len(WIDTHS) * FILTERS),
                        "bias": np.zeros(len(WIDTHS) * FILTERS), "prior": np.zeros(1)}
        self.weights |= {f"filter{w}": rng.normal(0, (w * EMBEDDING) ** -0.5, (w, EMBEDDING, FILTERS)) for w in WIDTHS}
        self.weights = {name: values.astype(np.float32) for name, values in self.weights.items()}
        self.weights["words"][BUCKETS] = 0  # an empty word
        self.steps = {name: np.full_like(values, 1e-6) for name, values in self.weights.items()}

    def strongest(self, doc: np.ndarray, some: int = 4096) -> tuple[np.ndarray, np.ndarray]:
        """Where in a text each filter answers strongest, and these answers; a row for each width."""
        n, words = len(doc) - WIDTHS[-1] + 1, self.weights["words"]
        places, best = np.zeros((len(WIDTHS), FILTERS), np.int64), np.full((len(WIDTHS), FILTERS), -np.inf, np.float32)
        for start in range(0, n, some):
            part = doc[start:start + some + WIDTHS[-1] - 1]
            x, size = words[part[:, 0]] + words[part[:, 1]], len(part) - WIDTHS[-1] + 1
            for i, w in enumerate(WIDTHS):
                answers = sum(x[k:k + size] @ self.weights[f"filter{w}"][k] for k in range(w))
                at = answers.argmax(axis=0)
                found = answers[at, np.arange(FILTERS)]
                places[i] = np.where(found > best[i], start + at, places[i])
                best[i] = np.maximum(found, best[i])
        return places, best

    def learn(self, docs: list[np.ndarray], toxic: np.ndarray, rate: float = 0.05) -> np.ndarray:
        """One step against the logistic loss of some documents; gives the results for them before it.

        Only the filters' strongest answers pass the loss on.
        """
        at, weights = self.weights, self.weights["words"]
        places, answers = map(np.array, zip(*map(self.strongest, docs)))
        pooled = answers.reshape(len(docs), -1) + at["bias"]
        active = np.maximum(pooled, 0)
        results = active @ at["out"] + at["prior"]
        wrong = (1 / (1 + np.exp(-results)) - toxic).astype(np.float32) / len(docs)
        back = np.outer(wrong, at["out"]) * (pooled > 0)
        slopes = {"out": wrong @ active, "bias": back.sum(axis=0), "prior": wrong.sum(keepdims=True)}
        rows, row_slopes = [], []
        for i, w in enumerate(WIDTHS):
            filters, part = at[f"filter{w}"], back[:, i * FILTERS:(i + 1) * FILTERS]
            slope = np.zeros_like(filters)
            of, used = np.nonzero(part)  # documents, and filters that pass something on to them
            for k in range(w):
                seen = np.array([docs[d][place + k] for d, place in zip(of, places[of, i, used])], np.int32).reshape(-1, 2)
                loss = part[of, used, None]
                np.add.at(slope[k].T, used, (weights[seen[:, 0]] + weights[seen[:, 1]]) * loss)
                change = filters[k].T[used] * loss
                rows += [seen[:, 0], seen[:, 1]]
                row_slopes += [change, change]
            slopes[f"filter{w}"] = slope
        for name, slope in slopes.items():
            self.steps[name] += slope ** 2
            at[name] -= rate * slope / np.sqrt(self.steps[name])
        touched, where = np.unique(np.concatenate(rows), return_inverse=True)
        slope = np.zeros((len(touched), EMBEDDING), np.float32)
        np.add.at(slope, where, np.concatenate(row_slopes))
        slope[touched == BUCKETS] = 0
        self.steps["words"][touched] += slope ** 2
        weights[touched] -= rate * slope / np.sqrt(self.steps["words"][touched])
        return results

    def fit(self, docs: list[np.ndarray], toxic: np.ndarray, rounds: int = ROUNDS, some: int = 32, seed: int = 7) -> Network:
        rng = np.random.default_rng(seed)
        for _ in range(rounds if len(docs) else 0):
            for part in np.array_split(rng.permutation(len(docs)), -(-len(docs) // some)):
                self.learn([docs[i] for i in part], toxic[part])
        return self


class Scorer:
    """A trained network whose filters have been applied to all embeddings, so that a text only needs to add up rows."""

    def __init__(self, weights: dict[str, np.ndarray]) -> None:
        self.bias, self.out, self.prior = weights["bias"], weights["out"], weights["prior"]
        # all answers of an embedding side by side: first those of every filter's first word, then of its second and third
        self.answers = np.hstack([weights["words"] @ weights[f"filter{w}"][k] for k in range(WIDTHS[-1]) for w in WIDTHS if k < w])

    def __call__(self, words: np.ndarray, some: int = 1024) -> float:
        """The network's result for a whole text; above 0 it is likelier toxic than not."""
        n = len(words) - WIDTHS[-1] + 1
        best = np.full(len(self.bias), -np.inf, np.float32)
        for start in range(0, n, some):
            part = words[start:start + some + WIDTHS[-1] - 1]
            each = self.answers.take(part[:, 0], axis=0)
            each += self.answers.take(part[:, 1], axis=0)
            size, at = len(part) - WIDTHS[-1] + 1, len(self.bias)
            found = each[:size, :at]
            for k in range(1, WIDTHS[-1]):
                wide = at, FILTERS * sum(k < w for w in WIDTHS)
                found[:, -wide[1]:] += each[k:k + size, wide[0]:sum(wide)]
                at += wide[1]
            best = np.maximum(best, found.max(axis=0))
        return float(np.maximum(best + self.bias, 0) @ self.out + self.prior[0])


def threshold(results: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The middle of where the shares of toxic texts below and clean ones above, weighted, are least together.

    ``toxic`` and ``clean`` are how many texts have each of the distinct ``results``.
    """
    order = np.argsort(results)
    results, toxic, clean = results[order], toxic[order], clean[order]
    missed = np.concatenate(([0], np.cumsum(toxic))) / max(1, toxic.sum())
    cleared = np.concatenate(([0], np.cumsum(clean))) / max(1, clean.sum())
    wrong = missed + CLEAN_COUNTS * (1 - cleared)
    best = np.flatnonzero(np.isclose(wrong, wrong.min()))
    edges = np.concatenate(([results[0] - 1], results, [results[-1] + 1]))
    return float((edges[best[0]] + edges[best[-1] + 1]) / 2)


def find_thresholds(judged: pd.DataFrame) -> dict[str | None, float]:
    """The threshold of every language, and that of all under None, from ``n`` texts with each ``lang_pred``, ``toxic`` and ``result``."""
    def counts(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        of = rows.pivot_table(index="result", columns="toxic", values="n", aggfunc="sum", fill_value=0).reindex(columns=[1, 0], fill_value=0)
        return of.index.to_numpy(float), of[1].to_numpy(), of[0].to_numpy()

    def both(rows: pd.DataFrame) -> bool:
        return rows["toxic"].nunique() == 2

    thresholds: dict[str | None, float] = {None: threshold(*counts(judged)) if both(judged) else 0.0}
    for language, own in judged.groupby("lang_pred"):
        if both(own):
            n = int(own.loc[own["toxic"] == 1, "n"].sum())
            thresholds[str(language)] = (n * threshold(*counts(own)) + OVERALL_COUNTS * thresholds[None]) / (n + OVERALL_COUNTS)
    return thresholds


def in_rows(weights: dict[str, np.ndarray]) -> np.ndarray:
    """All of a network's numbers in rows as long as an embedding, zeros filling up the last one of each kind."""
    return np.vstack([np.pad(values.ravel(), (0, -values.size % EMBEDDING)).reshape(-1, EMBEDDING) for values in weights.values()])


def from_rows(rows: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The numbers that ``in_rows`` has put in rows, in the shapes of another network's."""
    ends = np.cumsum([-(-values.size // EMBEDDING) for values in like.values()])
    return {name: part.ravel()[:values.size].reshape(values.shape)
            for (name, values), part in zip(like.items(), np.split(rows, ends[:-1]))}


def learn_all(docs: DataFrame, network: Network) -> tuple[dict[str, np.ndarray], pd.DataFrame]:
    """The network's weights after every one of ``docs(text, toxic, lang_pred, known)``, and its results for those not ``known`` to it.

    Each partition goes on from ``network`` by itself.  A row of weights
    changes by the mean of what the partitions that changed it made of it.
    """
    names = [f"w{i}" for i in range(EMBEDDING)]
    schema = "place int, lang_pred string, toxic int, result double, n long, " + ", ".join(f"{name} float" for name in names)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Network()
        own.weights, own.steps = ({name: values.copy() for name, values in part.items()} for part in (network.weights, network.steps))
        judged: Counter = Counter()
        for batch in batches:
            for start in range(0, len(batch), EMPTY_SHARE):
                part = batch.iloc[start:start + EMPTY_SHARE]
                words = [hashed_words(text or "") for text in part["text"]]
                results = own.learn([*words, hashed_words("")], np.append(part["toxic"].to_numpy(), 0))
                new = [not known or len(found) > LONGEST_FIRST for known, found in zip(part["known"], words)]
                judged.update(row[:3] for row in zip(part["lang_pred"], part["toxic"], results.round(2).tolist(), new) if row[3])
        before, after = in_rows(network.weights), in_rows(own.weights)
        places = np.flatnonzero((before != after).any(axis=1))
        yield pd.DataFrame(after[places] - before[places], columns=names).assign(place=places, lang_pred=None, toxic=None, result=None, n=1)
        yield pd.DataFrame([(*row, n) for row, n in judged.items()], columns=["lang_pred", "toxic", "result", "n"]
                           ).assign(place=None, **dict.fromkeys(names))

    found = (docs.mapInPandas(learn, schema).groupBy("place", "lang_pred", "toxic", "result")
             .agg(F.sum("n").alias("n"), *[F.avg(name).alias(name) for name in names]).toPandas())
    changed = found[found["place"].notna()]
    rows = in_rows(network.weights)
    rows[changed["place"].to_numpy(int)] += changed[names].to_numpy(np.float32)
    return from_rows(rows, network.weights), found.loc[found["place"].isna(), ["lang_pred", "toxic", "result", "n"]]


def learn_toxicity(docs: DataFrame, labels: DataFrame, profiles: dict[str, list[int]], key: str = "doc_id", text: str = "text",
                   label: str = "toxic") -> tuple[dict[str, np.ndarray], dict[str | None, float]]:
    """A trained network's weights, and the threshold of every language, that of all under None.

    Learns from every document with a label.  About ``DOCS_PER_LABEL`` of
    either label, chosen by a hash of their key, are what training begins with.
    Rows without a key or label teach nothing.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic")).where("key is not null and toxic in (0, 1)")
    many = dict(map(tuple, known.groupBy("toxic").count().collect()))
    share = F.when(F.col("toxic") == 1, DOCS_PER_LABEL / many.get(1, 1)).otherwise(DOCS_PER_LABEL / many.get(0, 1))
    left = F.floor(F.crc32(F.col("key").cast("string")) / 4) % KEPT_BACK == 0
    known = known.withColumn("known", (uniform("key", seed=13) < share) & ~left)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def encode(values: list[str]) -> list:
        words = [hashed_words(value) for value in values]
        return [[found.tobytes() if len(found) <= LONGEST_FIRST else None for found in words]]

    first = texts.join(F.broadcast(known.where("known")), "key")  # bounded, as is what is joined and collected
    rows = map_texts(first, "text", encode, {"words": "binary"}).where("words is not null").orderBy("key", "toxic", "words").collect()
    empty = len(rows) // EMPTY_SHARE  # texts without words are clean
    network = Network().fit([np.frombuffer(row.words, np.int32).reshape(-1, 2) for row in rows] + [hashed_words("")] * empty,
                            np.array([row.toxic for row in rows] + [0] * empty, np.int64))

    tasks = -(-sum(many.values()) // DOCS_PER_TASK) or 1
    every = texts.repartition(tasks, "key").join(known.repartition(tasks, "key").hint("merge"), "key").sortWithinPartitions("key", "toxic", "text")
    weights, judged = learn_all(identify_languages(every, profiles).select("text", "toxic", "lang_pred", "known"), network)
    return weights, find_thresholds(judged)


@cache
def _scorer(model: bytes) -> Scorer:
    """A worker's copy of a network."""
    from pickle import loads
    return Scorer(loads(model))


def score_toxicity(docs: DataFrame, weights: dict[str, np.ndarray], thresholds: dict[str | None, float],
                   profiles: dict[str, list[int]], text: str = "text") -> DataFrame:
    """``docs`` without their text, and with a ``score`` from 0 to 1 and whether it is ``predicted`` toxic, 1 or 0.

    Only the whole text counts.  NULL is an empty text, which is scored as a
    text without words.  Columns of the two names are replaced, and so is ``lang_pred``.
    """
    from pickle import dumps
    model = dumps(weights)

    def judge(texts: list[str]) -> list:
        scorer = _scorer(model)
        return [[scorer(hashed_words(value)) for value in texts]]

    found = map_texts(identify_languages(docs.drop("predicted"), profiles).drop("score"), text, judge, {"_result": "double"})
    cut = F.lit(thresholds[None])
    for language, own in thresholds.items():
        if language is not None:
            cut = F.when(F.col("lang_pred") == language, own).otherwise(cut)
    score = 1 / (1 + F.exp(cut - F.col("_result") - F.lit(float(np.log(TOXIC_FROM / (1 - TOXIC_FROM))))))
    return (found.withColumn("score", score).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
            .drop("_result", "lang_pred"))


def score_toxicity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from labels of the three quarters of documents that aren't held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_source(spark, data_dir, "documents").select("doc_id", "text", "lang")
    labels = read_source(spark, data_dir, "labels").where(~held_out)
    profiles = learn_profiles(docs.where(~held_out))
    weights, thresholds = learn_toxicity(docs, labels, profiles)
    return score_toxicity(docs.select("doc_id", "text", held_out.alias("held_out")), weights, thresholds, profiles)
