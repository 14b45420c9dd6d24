"""Group near-duplicate documents: MinHash bands, odd sketches, full sets.

Documents are sets of five-word shingles.  Equal sets are one class from the
start, so a text copied a million times is compared once.  Classes that share
a MinHash band are candidates.  An odd sketch (the parities of hashed MinHash
samples) rules out most false candidates by the population count of an XOR, and
the rest are confirmed on their full shingle sets.

Within a band's bucket, classes are first compared with the bucket's smallest
member only.  What this joins needs no further comparison; only buckets that
still hold separate groups are looked at again, across those groups.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstats.llm.components import star_forest
from panelstats.llm.hashing import WORD_GAP, blocks, mixed, run_hashes, text_hashes, words
from panelstats.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
#: Links need 100 * shared >= PERCENT * united.
PERCENT = 75
#: A pair at the threshold misses all bands with a chance of (1 - 0.75^4)^32, 5 in a million.
BANDS, ROWS = 32, 4
#: Bits of an odd sketch, as 64-bit words.
SKETCH_WORDS = 4
#: Differing sketch bits that a pair at the threshold exceeds with a chance below one in a million.
MOST_BITS = 86

_RANDOM = np.random.default_rng(7)
_FLIPS, _FACTORS = _RANDOM.integers(0, 1 << 63, (2, BANDS * ROWS), dtype=np.uint64)
_FACTORS |= np.uint64(1)
_MIXERS = _RANDOM.integers(0, 1 << 63, ROWS, dtype=np.uint64) | np.uint64(1)

SIGNATURES = "id bigint, n_shingles bigint, class binary, bands array<bigint>, sketch array<bigint>"


def shingle_sets(texts: Sequence[bytes | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z taken as a-z.

    With fewer than five words the whole sequence is one shingle; without
    words the set is empty.
    """
    for _, data, origins, ends in blocks(texts, WORD_GAP):
        starts, stops = words(data)
        hashes = text_hashes(data, starts, stops, lower=True)
        runs = run_hashes(hashes, SHINGLE_WORDS)
        edges = np.searchsorted(starts, np.append(origins, len(data) + 1))
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            if high - low >= SHINGLE_WORDS:
                yield np.unique(runs[low : high - SHINGLE_WORDS + 1])
            else:
                yield mixed(run_hashes(hashes[low:high], high - low) + np.uint64(high - low)) if high > low else runs[:0]


def samples(shingles: np.ndarray) -> np.ndarray:
    """The MinHash samples of a set: the least value under each hash function."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, ((shingles[i : i + 4096, None] ^ _FLIPS) * _FACTORS).min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    return mixed((least.reshape(BANDS, ROWS) * _MIXERS).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def odd_sketch(least: np.ndarray) -> np.ndarray:
    """Parity, for each bit, of how many samples hash to it."""
    bits = mixed(least + np.arange(len(least), dtype=np.uint64)) % np.uint64(64 * SKETCH_WORDS)
    parity = np.bincount(bits.astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.int64)


def signatures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per document: size and digest of its shingle set, band keys and odd sketch."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, classes, bands, sketches = [], [], [], []
            for found in shingle_sets(batch["text"].cast(pa.binary()).to_pylist()):
                least = samples(found)
                sizes.append(len(found))
                classes.append(blake2b(found.tobytes(), digest_size=16).digest())
                bands.append(band_keys(least).view(np.int64))
                sketches.append(odd_sketch(least))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))], names=["id", "n_shingles", "class", "bands", "sketch"])

    return docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).mapInArrow(signed, SIGNATURES)


def differing_bits(a: str, b: str) -> Column:
    """Population count of the XOR of two odd sketches."""
    return sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(SKETCH_WORDS)), F.lit(0))


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            other, place = np.unique(batch["b"].to_numpy(), return_inverse=True)
            rows = np.zeros(len(other), np.int64)
            rows[place] = np.arange(len(place))
            centers = list(shingle_sets(batch["text_b"].take(pa.array(rows)).cast(pa.binary()).to_pylist()))
            linked = np.zeros(len(place), bool)
            for i, found in enumerate(shingle_sets(batch["text_a"].cast(pa.binary()).to_pylist())):
                center = centers[place[i]]
                both = len(np.intersect1d(found, center, assume_unique=True))
                linked[i] = 100 * both >= PERCENT * (len(found) + len(center) - both)
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    own, other = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    return pairs.join(own, "a").join(other, "b").select("a", "b", "text_a", "text_b").mapInArrow(similar, "a bigint, b bigint")


def with_partners(group: pa.Table) -> pa.Table:
    """Members of a bucket whose odd sketch is close to that of a member of another component.

    Rows have bucket, low, high, id, component and sketch.  Only these members'
    texts need to be fetched, and there is at most one row for each of them.
    """
    _, label, sizes = np.unique(group["component"].to_numpy(), return_inverse=True, return_counts=True)
    sketch = np.array(group["sketch"].to_pylist(), np.int64).view(np.uint64)
    close = np.zeros(len(label), bool)
    for i in np.flatnonzero(label != sizes.argmax()):
        near = (np.bitwise_count(sketch ^ sketch[i]).sum(axis=1) <= MOST_BITS) & (label != label[i])
        close |= near
        close[i] |= near.any()
    return group.filter(pa.array(close))


def links_across(group: pa.Table) -> pa.Table:
    """Links that join separate groups of one bucket, at most one fewer than its members.

    Rows have id, component, sketch and text.  Members outside the largest
    component are compared with all others: by odd sketch first, then on full
    sets, counting shared shingles through an index of the bucket.
    """
    ids = group["id"].to_numpy()
    _, label, sizes = np.unique(group["component"].to_numpy(), return_inverse=True, return_counts=True)
    sketch = np.array(group["sketch"].to_pylist(), np.int64).view(np.uint64)
    sets = list(shingle_sets(group["text"].cast(pa.binary()).to_pylist()))
    lengths = np.array([len(s) for s in sets])
    holders = np.repeat(np.arange(len(sets)), lengths)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles, holders = shingles[order], holders[order]
    found: list[tuple[int, int]] = []
    for i in np.flatnonzero(label != sizes.argmax()):
        near = (np.bitwise_count(sketch ^ sketch[i]).sum(axis=1) <= MOST_BITS) & (label != label[i])
        if not near.any():
            continue
        low, high = np.searchsorted(shingles, sets[i]), np.searchsorted(shingles, sets[i], "right")
        both = np.bincount(np.concatenate([holders[a:b] for a, b in zip(low, high, strict=True)]), minlength=len(sets))
        near &= 100 * both >= PERCENT * (lengths + lengths[i] - both)
        joined, first = np.unique(label[near], return_index=True)
        found += [(ids[i], other) for other in ids[near][first]]
        label[np.isin(label, joined)] = label[i]
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The near-duplicate group of every document.

    Returns one row per document: id, ``n_shingles`` (its distinct shingles),
    ``component_id`` (the smallest id reachable over links, its own included)
    and ``kept`` (whether it is that smallest one).

    Words are runs of characters other than space and \\x09-\\x0D, compared with
    A-Z as a-z.  A NULL text or one without words has an empty set, is linked
    with nothing and kept.  Rows with the same id count as one document, linked
    if any of their texts is.  A row without an id is linked with nothing and
    kept.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    signed = signatures(docs, id_col, text_col).checkpoint()
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    classes = signed.where("n_shingles > 0 AND id IS NOT NULL").groupBy("class").agg(F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")).checkpoint()
    sketches = classes.select("id", "sketch")
    members = classes.select(F.explode("bands").alias("bucket"), "id")

    centers = members.groupBy("bucket").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    stars = members.join(centers, "bucket").where("id != b").select(F.col("id").alias("a"), "b").distinct()
    stars = stars.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
    links = confirmed(stars.where(differing_bits("sketch_a", "sketch_b") <= MOST_BITS).select("a", "b"), texts)
    forest = star_forest(links)

    links = forest.toDF("a", "b").unionByName(_links_in_open_buckets(members, forest, sketches, texts))
    forest = star_forest(links)
    of_class = classes.join(forest.withColumnRenamed("node", "id"), "id", "left").select("class", F.coalesce("component", "id").alias("component"))
    own = F.col("n_shingles") > 0
    found = signed.select("id", "n_shingles", F.when(own & F.col("id").isNotNull(), F.col("class")).alias("class")).join(of_class, "class", "left")
    component = F.coalesce("component", "id")
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


#: Members of a bucket that are compared in one task; larger buckets are compared in blocks of this size.
BLOCK_MEMBERS = 2000


def _links_in_open_buckets(members: DataFrame, forest: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between the separate components that buckets still hold."""
    labelled = members.join(forest.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    opened = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("same"))
    # a pair was compared already; of buckets with the same members one is enough
    opened = opened.where("low != high AND n > 2").groupBy("same", "n").agg(F.min("bucket").alias("bucket"))
    blocks = F.ceil(F.col("n") / BLOCK_MEMBERS).cast("int")
    dealt = labelled.join(opened, "bucket").withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "component")
    place = ["bucket", "low", "high"]
    close = dealt.join(sketches, "id").groupBy(place).applyInArrow(with_partners, "bucket bigint, low int, high int, id bigint, component bigint, sketch array<bigint>")
    return close.join(texts, "id").groupBy(place).applyInArrow(links_across, "a bigint, b bigint")


def rows_once(docs: DataFrame) -> DataFrame:
    """Documents without repeated rows; only rows whose id repeats are compared."""
    repeated = docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("__repeated"))
    if repeated.isEmpty():
        return docs
    same = F.col("doc_id").eqNullSafe(F.col("__repeated"))
    copies = docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(repeated, same, "left_anti").unionByName(copies)
