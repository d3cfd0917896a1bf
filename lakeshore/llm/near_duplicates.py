"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of partial keys, each of three minhashes, stand for all
the tables that combining one key from each gives: 2 x 20 partial keys make 400
tables of six minhashes from only 120 minhash functions.  Documents meet on a
partial key of the first collection, and inside such a group a key of the
second must agree as well.  Pairs that pass are confirmed on their full shingle
sets.  A pair at the threshold misses all tables less than once in 25,000 times.

A large group is first dealt into parts at random, differently for every key,
and only members of the same part are compared.  That connects nearly all of a
group of copies.  The few members that aren't connected with most of their
group are then compared with all of it, so that work grows with the group and
no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from lakeshore.llm.common import map_texts
from lakeshore.operators.components import connected_components
from lakeshore.workspace import cut_lineage, read_source

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
KEYS = 20          # partial keys in each collection
KEY_HASHES = 3     # minhashes in a partial key
HASHES = 2 * KEYS * KEY_HASHES
LEAST_AGREEING = round(0.58 * HASHES)  # over four deviations below what a similar pair shares
GROUP_ROWS = 1000

_random = np.random.default_rng(6)
MULTIPLIERS = _random.integers(0, 2 ** 63, HASHES, dtype=np.uint64) * 2 + 1
KEY_MIX = _random.integers(0, 2 ** 63, KEY_HASHES, dtype=np.uint64) * 2 + 1
KEY_SALTS = _random.integers(0, 2 ** 63, KEYS, dtype=np.uint64)


def shingles(text: str) -> np.ndarray:
    """Hashes of a text's distinct word shingles, with A-Z lower-cased.

    Words are separated by ASCII white space.  A text with fewer words than a
    shingle has one shingle of them all; one without words has none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(np.array([xxh3_64_intdigest(b" ".join(words[i:i + SHINGLE_WORDS]))
                               for i in range(max(1, len(words) - SHINGLE_WORDS + 1))], np.uint64))


def minhashes(found: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over at least one shingle."""
    lows = [np.multiply.outer(MULTIPLIERS, found[i:i + 4096]).min(axis=1) for i in range(0, len(found), 4096)]
    return np.minimum.reduce(lows)


def _signatures(texts: list[str]) -> list:
    """Of each text the number of shingles, a digest of their set and the first collection's partial keys."""
    sets = [shingles(text) for text in texts]
    keys = [minhashes(found)[:KEYS * KEY_HASHES].reshape(KEYS, KEY_HASHES) @ KEY_MIX + KEY_SALTS if len(found) else found
            for found in sets]
    return [[len(found) for found in sets], [xxh3_128_digest(found.tobytes()) for found in sets],
            [found.view(np.int64) for found in keys]]


def _contents(texts: list[str]) -> list:
    """Of each text the last byte of every minhash, and all shingles."""
    sets = [shingles(text) for text in texts]
    return [[minhashes(found).astype(np.uint8).tobytes() for found in sets],
            [found.tobytes() for found in sets]]


def similar(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether two sets' intersection is at least the threshold's share of their union."""
    both = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * both >= SIMILAR_PERCENT * (len(one) + len(other) - both)


def links_in_group(sketches: np.ndarray, sets: list[np.ndarray], part: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of similar members that join all the group's members that similar pairs connect.

    Members of equal ``part`` are connected already.  Every member is held
    against all earlier ones that aren't connected with it yet, the most alike first.
    """
    sizes = np.array([len(s) for s in sets])
    for i in range(1, len(sets)):
        others = np.flatnonzero((part[:i] != part[i]) & (
            100 * np.minimum(sizes[:i], sizes[i]) >= SIMILAR_PERCENT * np.maximum(sizes[:i], sizes[i])))
        agree = sketches[others] == sketches[i]
        count = agree.sum(axis=1)
        near = np.flatnonzero(count >= LEAST_AGREEING)
        near = near[agree[near, KEYS * KEY_HASHES:].reshape(-1, KEYS, KEY_HASHES).all(axis=2).any(axis=1)]
        for j in others[near[np.argsort(-count[near], kind="stable")]]:
            if part[i] != part[j] and similar(sets[i], sets[j]):
                yield i, int(j)
                part[part == part[i]] = part[j]


def _links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within each run of rows of equal key and cell."""
    rest = None
    for batch in batches:
        rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        starts = np.flatnonzero((rest[["key", "cell"]].diff() != 0).any(axis=1))
        yield _links_of_runs(rest, starts)
        rest = rest.iloc[starts[-1]:] if len(starts) else None  # the last run may go on
    if rest is not None and len(rest):
        yield _links_of_runs(rest, np.array([0, len(rest)]))


def _links_of_runs(rows: pd.DataFrame, bounds: np.ndarray) -> pd.DataFrame:
    pairs = []
    nodes, parts, sketches, sets = (rows[c].to_numpy() for c in ("node", "part", "sketch", "shingles"))
    for start, end in zip(bounds, bounds[1:]):
        if end - start > 1:
            sketch = np.frombuffer(b"".join(sketches[start:end]), np.uint8).reshape(-1, HASHES)
            full = [np.frombuffer(s, np.uint64) for s in sets[start:end]]
            pairs += [(nodes[start + i], nodes[start + j]) for i, j in links_in_group(sketch, full, parts[start:end].copy())]
    return pd.DataFrame(pairs, columns=["src", "dst"])


def with_keys(docs: DataFrame, key: str, name: str) -> DataFrame:
    """``docs`` with a column ``name`` of its keys, which are whole numbers; a row without one gets a number of its own.

    Such numbers follow the largest key, or precede the smallest if there is
    no room.  The rows that get one are stored, so that they keep it.
    """
    low, high, missing = docs.agg(F.min(key), F.max(key), F.count_if(F.col(key).isNull())).first()
    if not missing:
        return docs.withColumn(name, F.col(key))
    rows = cut_lineage(docs.where(F.col(key).isNull()).withColumn(name, F.monotonically_increasing_id()))
    part, at = F.shiftright(name, 33), F.col(name).bitwiseAND(2 ** 33 - 1)  # partition of a row, and place in it
    parts, longest = rows.agg(F.max(part) + 1, F.max(at) + 1).first()
    number, high = at * parts + part, -1 if high is None else high
    free = F.lit(high + 1) + number if high + parts * longest < 2 ** 63 else F.lit(low - 1) - number
    return docs.where(F.col(key).isNotNull()).withColumn(name, F.col(key).cast("long")).unionByName(rows.withColumn(name, free))


def cells_of_rest(groups: DataFrame, joined: DataFrame) -> DataFrame:
    """(node, part, key, cell): where members meet that may still be linked, after ``joined(node, component)``.

    A group's main part is the component that most of its members are in.
    Blocks of the other members meet all blocks, and those of the main part
    meet only blocks of the others.
    """
    members = groups.join(joined, "node", "left").select("key", "node", F.coalesce("component", "node").alias("part"))
    counts = members.groupBy("key", "part").agg(F.count(F.lit(1)).alias("n"))
    main = (counts.groupBy("key").agg(F.max(F.struct("n", "part")).alias("main"), F.sum("n").alias("members"))
            .where(F.col("members") > F.col("main.n")))
    in_main = F.col("part") == F.col("main.part")
    others = F.ceil((F.col("members") - F.col("main.n")) / GROUP_ROWS)
    blocks = others + F.ceil(F.col("main.n") / GROUP_ROWS)
    place = F.xxhash64("node", "key")
    own = F.when(in_main, others + F.pmod(place, blocks - others)).otherwise(F.pmod(place, others))
    meets = F.sequence(F.lit(0).cast("long"), F.when(in_main, others).otherwise(blocks) - 1)
    cells = F.transform(meets, lambda other: F.least(own, other) * blocks + F.greatest(own, other))
    return members.join(main, "key").select("node", "part", "key", F.explode(cells).alias("cell"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id, kept, text_hash, leads) for every row of ``docs``.

    Two documents are linked if they share at least three quarters of their
    distinct five-word shingles; a component is all that links connect, named
    by its smallest key, and only the row of that key is kept.  A NULL or
    blank text has no shingles and is linked with nothing.  Rows that repeat a
    key are documents of their own, so that several may be kept; of each
    component's rows one text ``leads``, which its ``text_hash`` tells from
    others of that key.  A row with a NULL key counts as having a key that no
    other row has.
    """
    docs = (with_keys(docs.select(F.col(key).alias("given"), F.col(text).alias("text")), "given", "id")
            .withColumn("text_hash", F.xxhash64("text")))
    signed = cut_lineage(map_texts(docs, "text", _signatures, {"n_shingles": "long", "class": "binary", "keys": "array<long>"}))

    # equal sets are similar without a comparison, so that one document stands for each class
    classes = cut_lineage(signed.where("n_shingles > 0").groupBy("class")
                          .agg(F.min(F.struct("id", "text_hash")).alias("lead"), F.first("keys").alias("keys"))
                          .withColumn("node", F.monotonically_increasing_id()))
    bands = classes.select("node", F.explode("keys").alias("key"))
    # keys that the same documents share make one group
    marks = [F.bit_xor(F.xxhash64(F.lit(i), "node")).alias(f"mark{i}") for i in range(2)]
    shared = (bands.groupBy("key").agg(F.count(F.lit(1)).alias("members"), *marks).where("members > 1")
              .groupBy("members", "mark0", "mark1").agg(F.min("key").alias("key")))
    meeting = cut_lineage(bands.join(shared.select("key", "members"), "key"))

    wanted = classes.join(meeting.select("node").distinct(), "node").select("node", "lead.*")
    contents = map_texts(docs.join(wanted, ["id", "text_hash"]).select("node", "text").dropDuplicates(["node"]),
                         "text", _contents, {"sketch": "binary", "shingles": "binary"})
    large = meeting.where(F.col("members") > GROUP_ROWS)
    split = not large.isEmpty()
    if split:
        contents = cut_lineage(contents)

    def links(cells: DataFrame) -> DataFrame:
        return (cells.join(contents, "node").repartition("key", "cell").sortWithinPartitions("key", "cell")
                .mapInPandas(_links, "src long, dst long"))

    cell = F.pmod(F.xxhash64("node", "key"), F.ceil(F.col("members") / GROUP_ROWS))
    found = links(meeting.select("node", F.col("node").alias("part"), "key", cell.alias("cell")))
    if split:
        found = cut_lineage(found)
        found = found.unionByName(links(cells_of_rest(large, connected_components(found))))

    joined = connected_components(found).join(classes.select("node", "class", "lead"), "node")
    leads = joined.groupBy("component").agg(F.min("lead").alias("first"))
    named = cut_lineage(classes.select("class", "lead").join(joined.join(leads, "component").select("class", "first"), "class", "left")
                        .select("class", F.coalesce("first", "lead").alias("first")))
    component = F.coalesce("first.id", "id")
    return (signed.join(named, (F.col("n_shingles") > 0) & (signed["class"] == named["class"]), "left")
            .select(F.col("given").alias(key), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept"),
                    "text_hash", F.coalesce(F.col("first") == F.struct("id", "text_hash"), F.lit(True)).alias("leads")))


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's component of near copies, and whether it is the one to keep."""
    return near_duplicates(read_source(spark, data_dir, "documents"))
