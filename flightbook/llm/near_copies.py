"""Near-copy groups: an exact n-gram Jaccard join over parity sketches.

A document is the set of its distinct word shingles.  Two sets link when 100 * |A & B| >= percent * |A | B|, so they
differ in at most (|A| + |B|) * (100 - percent) / (100 + percent) shingles.

* **Sketches.**  Each shingle toggles one bit (XOR) of a bit sketch, so the Hamming distance of two sketches never
  exceeds the number of shingles in which the sets differ.
* **Pigeonhole join.**  Sizes are cut into bands.  A band's sketch is cut into more words than its sets may differ in,
  so linked sets agree in some word: equal (band, place, word) keys give the candidates.  Words no shingle touched
  say nothing and are left out, unless a set has more of them than the spare words make up for.
* **Verification.**  Pairs that pass the Hamming bound are compared on the shingles of the whole texts.

Groups are linked by spanning edges instead of all pairs: the first pass verifies a forest of candidates, the second
verifies the candidates that still lie in different groups.  No link between different texts is lost.  Equal sets are
one node from the start, so thousands of copies cost as much as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightbook.llm.tables import connected_components, saved
from flightbook.llm.word_hashes import mix, shingle_hashes, text_steps, word_hashes

# Each size band ends at this many times its start.
BAND_RATIO = 1.2
# Least bits of a set's own sketch; sets with more shingles get the next power of two.
SKETCH_BITS = 1024
# Members of one key compared in one task; larger groups are compared tile by tile.
TILE_ROWS = 2000
# Bits of the filter that picks the texts to verify; it only decides how many texts are read in vain.
FILTER_BITS = 1 << 26


@lru_cache(maxsize=4)
def _bands(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First size of each band, its number of words, and how many of these are spare."""
    edges = [(100 + percent) // (100 - percent) // 2 + 1]
    while edges[-1] < 10**9:
        edges.append(max(edges[-1] + 1, int(edges[-1] * BAND_RATIO)))
    edges = np.array(edges)
    differ = 2 * (edges[1:] - 1) * (100 - percent) // (100 + percent)
    spare = 1 + differ // 16
    return edges, differ + 1 + spare, spare


def distinct_shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and each text's first one (n + 1 long)."""
    hashes, first = shingle_hashes(*word_hashes(data, offsets), width)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        hashes[a:b].sort()
    new = np.ones(len(hashes) + 1, bool)
    new[1:-1] = hashes[1:] != hashes[:-1]
    new[first] = True
    return hashes[new[:-1]], np.concatenate([[0], np.cumsum(new[:-1])])[first]


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def _set_ids(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 63-bit id per distinct set."""
    return (mix(_sums(mix(hashes + np.uint64(1)), first) + np.diff(first).astype(np.uint64)) >> np.uint64(1)
            ).astype(np.int64)


def _own_sketches(hashes: np.ndarray, first: np.ndarray) -> list[bytes]:
    n = np.diff(first)
    size = np.maximum(SKETCH_BITS, 1 << np.ceil(np.log2(np.maximum(n, 1))).astype(np.int64))
    start = np.concatenate([[0], np.cumsum(size // 64)])
    place = mix(hashes) & np.repeat((size - 1).astype(np.uint64), n)
    words = np.zeros(start[-1], np.uint64)
    np.bitwise_xor.at(words, np.repeat(start[:-1], n) + (place >> np.uint64(6)).astype(np.int64),
                      np.uint64(1) << (place & np.uint64(63)))
    raw = words.tobytes()
    return [raw[8 * a:8 * b] for a, b in zip(start[:-1].tolist(), start[1:].tolist(), strict=True)]


def _band_keys(hashes: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, key) for every sketch word of every band in which a text can have a partner."""
    edges, words_of, spare_of = _bands(percent)
    n = np.diff(first)
    low = np.maximum(np.searchsorted(edges, n, "right") - 1, 0)
    high = np.where(n > 0, np.searchsorted(edges, n * 100 // percent, "right") - 1, -1)
    text = np.repeat(np.arange(len(n)), np.maximum(high - low + 1, 0))
    if not len(text):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    band = low[text] + np.arange(len(text)) - np.searchsorted(text, text)
    k, size = words_of[band], n[text]
    word_start = np.concatenate([[0], np.cumsum(k)])
    token_start = np.concatenate([[0], np.cumsum(size)])
    token = hashes[np.repeat(first[text] - token_start[:-1], size) + np.arange(token_start[-1])]
    place = (mix(token ^ np.uint64(0x5DEECE66D)) % np.repeat(k.astype(np.uint64), size)).astype(np.int64)
    words = np.zeros(word_start[-1], np.uint64)
    # A word stands for a sparse run of 2**64 bits: XOR of the toggled bits' codes.
    np.bitwise_xor.at(words, np.repeat(word_start[:-1], size) + place, mix(token))
    row = np.repeat(np.arange(len(text)), k)
    untouched = words == 0
    keep = ~untouched | (np.bincount(row, untouched, len(text)) > spare_of[band])[row]
    label = (band[row] * (1 << 32) + np.arange(len(words)) - word_start[row]).astype(np.uint64)
    return text[row[keep]], mix(words + mix(label + np.uint64(1)))[keep]


def _sketch_rows(width: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in text_steps(batch.column("text")):
                hashes, first = distinct_shingles(data, offsets, width)
                yield pa.record_batch([batch.column("id").slice(i, j - i), _set_ids(hashes, first), np.diff(first),
                                       pa.array(_own_sketches(hashes, first), pa.binary())],
                                      names=["id", "set_id", "n", "bits"])
    return rows


def _key_rows(width: int, percent: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_steps(batch.column("text")):
                hashes, first = distinct_shingles(data, offsets, width)
                sets = _set_ids(hashes, first)
                text, key = _band_keys(hashes, first, percent)
                once = np.zeros(len(sets), bool)
                once[np.unique(sets, return_index=True)[1]] = True
                text, key = text[once[text]], key[once[text]]
                yield pa.record_batch([key.view(np.int64), sets[text]], names=["key", "set_id"])
    return rows


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by (key, set_id), the distinct ones whose key belongs to two or more sets."""
    key, sets, before = np.zeros(0, np.int64), np.zeros(0, np.int64), False
    for batch in batches:
        key = np.concatenate([key, batch.column("key").to_numpy()])
        sets = np.concatenate([sets, batch.column("set_id").to_numpy()])
        if not len(key):
            continue
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (sets[1:] != sets[:-1])
        key, sets = key[new], sets[new]
        same = key[1:] == key[:-1]
        shared = np.concatenate([[before], same])
        shared[:-1] |= same
        yield pa.record_batch([key[:-1][shared[:-1]], sets[:-1][shared[:-1]]], names=["key", "set_id"])
        before = bool(shared[-1])
        key, sets = key[-1:], sets[-1:]
    if before:
        yield pa.record_batch([key, sets], names=["key", "set_id"])


def _unpack(bits: list[bytes]) -> np.ndarray:
    """Sketches as rows of 64-bit words, folded by XOR to the shortest one's length."""
    length = min(map(len, bits)) // 8
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(x, np.uint64).reshape(-1, length), axis=0) for x in bits])


def _may_link(words: np.ndarray, n: np.ndarray, one: np.ndarray, one_n: np.ndarray, percent: int) -> np.ndarray:
    """Sizes and Hamming distance leave a link possible."""
    small, large = np.minimum(n, one_n), np.maximum(n, one_n)
    distance = np.bitwise_count(words ^ one).sum(axis=-1, dtype=np.int64)
    return (100 * small >= percent * large) & (distance * (100 + percent) <= (n + one_n) * (100 - percent))


def _group_pairs(percent: int, forest: bool):
    """Candidate pairs inside one key's group: a spanning forest of them, or all between different components."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def pairs(group: pa.Table) -> pa.Table:
        ids, n = group["set_id"].to_numpy(), group["n"].to_numpy()
        parts = group["component"].to_numpy().copy()
        words, out = _unpack(group["bits"].to_pylist()), []
        for i in range(1, len(ids)):
            near = np.flatnonzero((parts[:i] != parts[i]) & _may_link(words[:i], n[:i], words[i], n[i], percent))
            if forest and len(near):
                joined, at = np.unique(parts[near], return_index=True)
                near = near[at]
                parts[np.isin(parts, joined)] = parts[i]
            if len(near):
                out.append((ids[near], np.full(len(near), ids[i])))
        if not out:
            return schema.empty_table()
        a, b = (np.concatenate(x) for x in zip(*out, strict=True))
        return pa.table([np.minimum(a, b), np.maximum(a, b)], schema=schema)
    return pairs


def _passing_pairs(percent: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, m = batch.column("n").to_numpy(), batch.column("m").to_numpy()
            ok = np.zeros(len(n), bool)
            for i, (x, y) in enumerate(zip(batch.column("bits").to_pylist(), batch.column("more").to_pylist(),
                                           strict=True)):
                one, two = _unpack([x, y])
                ok[i] = _may_link(one, n[i], two, m[i], percent)
            yield batch.select(["a", "b"]).filter(pa.array(ok))
    return rows


def _linked_pairs(width: int, percent: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ok = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                both = pa.concat_arrays([batch.column(c).slice(i, 1) for c in ("text", "other")])
                sets = []
                for _, _, data, offsets in text_steps(both):
                    hashes, first = distinct_shingles(data, offsets, width)
                    sets += [hashes[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
                common = len(np.intersect1d(*sets, assume_unique=True))
                ok[i] = 100 * common >= percent * (len(sets[0]) + len(sets[1]) - common)
            yield batch.select(["a", "b"]).filter(pa.array(ok))
    return rows


def _texts_of(texts: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """set_id and text where the id may be in ``ids``, picked by a bitmap of hashed ids of at most FILTER_BITS bits."""
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_BITS))
    maps = (ids.select((place("id") + 1).alias("p"))  # these functions count from one
            .groupBy(F.bitmap_bucket_number("p").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits")).collect())
    bitmap = np.zeros(FILTER_BITS // 8 + 4096, np.uint8)
    for row in maps:
        start = (row["bucket"] - 1) * 4096
        bitmap[start:start + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = batch.column("place").to_numpy()
            chosen = batch.column("text").filter(pa.array((shared.value[p >> 3] >> (p & 7)) & 1 == 1))
            for i, j, data, offsets in text_steps(chosen):
                yield pa.record_batch([_set_ids(*distinct_shingles(data, offsets, width)), chosen.slice(i, j - i)],
                                      names=["set_id", "text"])

    return texts.withColumn("place", place("id")).mapInArrow(rows, "set_id bigint, text string")


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                     percent: int = 80) -> DataFrame:
    """Group documents by links between near copies: doc_id, n_shingles, component_id, one row per document.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased; a text of fewer than ``width``
    words has its whole sequence as its only shingle.  ``component_id`` is the smallest id reachable by links.  A null
    or blank text has no shingle and stands alone.  Rows with a null id are left out; a repeated row gives a repeated
    result; an id with several texts belongs to all their groups, joined.  Other columns play no part.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    rows = saved(texts.mapInArrow(_sketch_rows(width), "id bigint, set_id bigint, n bigint, bits binary"), "sketches")
    sets = rows.where("n > 0").groupBy("set_id").agg(F.min(F.struct("id", "n", "bits")).alias("s"))
    sets = saved(sets.select("set_id", "s.id", "s.n", "s.bits"), "sketch-sets")

    keys = texts.mapInArrow(_key_rows(width, percent), "key bigint, set_id bigint")
    shared = saved(keys.repartition("key").sortWithinPartitions("key", "set_id")
                   .mapInArrow(_shared_keys, "key bigint, set_id bigint"), "shared-keys")
    groups = shared.groupBy("key").agg(F.count("*").alias("size"), F.min("set_id").alias("a"),
                                       F.max("set_id").alias("b"), F.bit_xor(F.xxhash64("set_id")).alias("members"))
    # Keys with the same members give the same pairs: one of them stands for all.
    groups = saved(groups.groupBy("size", "a", "b", "members").agg(F.min("key").alias("key")), "key-groups")

    def passing(pairs: DataFrame) -> DataFrame:
        one = sets.select(F.col("set_id").alias("a"), "n", "bits")
        two = sets.select(F.col("set_id").alias("b"), F.col("n").alias("m"), F.col("bits").alias("more"))
        return pairs.join(one, "a").join(two, "b").select("a", "b", "n", "m", "bits", "more").mapInArrow(
            _passing_pairs(percent), "a bigint, b bigint")

    def linked(pairs: DataFrame) -> DataFrame:
        a, b = (sets.select(F.col("set_id").alias(c), F.col("id").alias(f"{c}_id")) for c in "ab")
        pairs = saved(pairs.join(a, "a").join(b, "b"), "candidate-pairs")
        ends = pairs.select(F.col("a_id").alias("id")).union(pairs.select("b_id"))
        # By set, not by id: an id may have several texts.
        needed = saved(_texts_of(texts, ends, width), "candidate-texts").dropDuplicates(["set_id"])
        pairs = (pairs.join(needed.withColumnRenamed("set_id", "a"), "a")
                 .join(needed.select(F.col("set_id").alias("b"), F.col("text").alias("other")), "b"))
        return saved(pairs.select("a", "b", "text", "other").mapInArrow(
            _linked_pairs(width, percent), "a bigint, b bigint"), "linked-pairs")

    # Members of keys with three sets or more; large groups are cut into tiles that together hold every pair.
    larger = groups.where("size > 2").select("key", F.ceil(F.col("size") / TILE_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own"))))
    members = (shared.join(larger, "key").withColumn("own", own).withColumn("other", other)
               .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set_id")
               .join(sets.select("set_id", "n", "bits"), "set_id"))

    def candidates(rows: DataFrame, forest: bool) -> DataFrame:
        return rows.groupBy("key", "i", "j").applyInArrow(_group_pairs(percent, forest), "a bigint, b bigint")

    alone = members.withColumn("component", F.col("set_id"))
    first = passing(groups.where("size = 2").select("a", "b")).union(candidates(alone, True)).distinct()
    links = linked(first)
    parts = saved(connected_components(links), "components")
    labelled = members.join(parts.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    second = candidates(labelled, False).distinct().join(first, ["a", "b"], "left_anti")
    # The first pass's groups are stars already, so the last contraction starts from them.
    links = parts.select(F.col("node").alias("a"), F.col("component").alias("b")).union(linked(second))

    # Texts under one id belong together too.
    several = rows.where("n > 0").groupBy("id").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b"))
    several = rows.where("n > 0").join(several.where("a < b"), "id").select(F.col("set_id").alias("a"), "a")
    parts = connected_components(links.union(several.toDF("a", "b")))
    labelled = rows.join(parts.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.when(F.col("n") > 0, F.coalesce("component", "set_id")))
    smallest = labelled.where("n > 0").groupBy("component").agg(F.min("id").alias("component_id"))
    return labelled.join(smallest, "component", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
