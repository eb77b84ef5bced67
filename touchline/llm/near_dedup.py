"""Near-duplicate documents: MinHash bands propose, odd sketches sift, full shingle sets decide.

1. Each document becomes a fingerprint of its shingle set, ``SAMPLES`` MinHash values and an odd sketch:
   a bitmap in which each value flips one bit. The population count of the XOR of two sketches tells how
   many values differ, and so the similarity, from 64 bytes a document.
2. Documents with equal sets are represented by the smallest id.
3. MinHash values are cut into bands. Documents that agree on a band are compared with one leader of the
   band, and linked if the sketches allow a similarity of ``SIFT`` or more. Similarity obeys the triangle
   inequality: what is alike at 0.8 to a document that is alike to the leader at 0.8 is alike to the leader at
   0.6 at least, and linked with it too. So documents alike to the leader at ``SETTLED`` need no other
   partner in the band; all others of the band are compared with each other, by their sketches.
4. Within each loose cluster the full shingle sets are compared, and links at the wanted similarity make
   the final components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import smallest_reachable, stored
from touchline.llm.words import LOWER, Words, grams, joined, mix, slices, split_words

#: 30 bands of 5 values: documents alike at 0.8 share no band in 1 of 150,000 cases.
BANDS, BAND_ROWS = 30, 5
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 512
#: Least similarity, by the sketches, of a loose link.
SIFT = 0.5
#: Least similarity, by the sketches, to the leader of a band that spares a document the comparison with the others.
SETTLED = 0.8
#: Documents compared in one task; larger clusters are compared in pairs of blocks of this size.
BLOCK = 4096
#: Documents of a band up to which all pairs alike are listed; of more, only links that connect them.
FEW = 32

_SEEDS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_SIGNED = "id long, n_shingles long, set_a long, set_b long, sketch binary, bands array<long>"


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, one text after another, and where each text's begin.

    A text with fewer words than ``length`` has one shingle, its whole word sequence; one without words has none.
    """
    n = np.diff(words.bounds)
    shingles = grams(words.hashes, length)
    begins = np.flatnonzero(words.windows(length))
    owner = np.repeat(np.arange(len(n)), n)
    texts, values = owner[begins], shingles[begins]
    short = np.flatnonzero((n > 0) & (n < length))
    whole = words.hashes[words.bounds[:-1][short]] if len(short) else values[:0]
    for k in range(1, length):
        more = n[short] > k
        whole[more] = joined(whole[more], words.hashes[words.bounds[:-1][short[more]] + k])
    texts, values = np.concatenate([texts, short]), np.concatenate([values, whole])
    order = np.lexsort((values, texts))
    texts, values = texts[order], values[order]
    new = np.ones(len(texts), bool)
    new[1:] = (texts[1:] != texts[:-1]) | (values[1:] != values[:-1])
    return values[new], np.searchsorted(texts[new], np.arange(len(n) + 1))


def min_hashes(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``SAMPLES`` MinHash values of each nonempty set, a row for each."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((len(starts), SAMPLES), np.uint64)
    for k, seed in enumerate(_SEEDS if len(starts) else []):
        scattered = values * seed
        out[:, k] = np.minimum.reduceat(scattered ^ (scattered >> np.uint64(29)), starts)
    return out


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Fold MinHash values into parity bitmaps, a row of ``SKETCH_BITS`` / 64 words for each set."""
    bits = (mix(samples + _SEEDS) % np.uint64(SKETCH_BITS)).astype(np.int64)
    flips = np.bincount((bits + np.arange(len(samples))[:, None] * SKETCH_BITS).ravel(), minlength=len(samples) * SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8).reshape(len(samples), SKETCH_BITS), axis=1).view(np.uint64)


def sketch_similarity(odd: np.ndarray) -> np.ndarray:
    """Similarity from the share of bits in which two odd sketches differ.

    m values that differ flip 2m bits at random, which leaves (1 - exp(-4m / bits)) / 2 of the bits odd.
    """
    share = np.minimum(odd / SKETCH_BITS, 0.499)
    return 1 + SKETCH_BITS / (4 * SAMPLES) * np.log(1 - 2 * share)


def _signed(length: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values, bounds = shingle_sets(split_words(part["text"], LOWER), length)
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                samples = min_hashes(values, bounds)
                bands = samples[:, ::BAND_ROWS].copy()
                for k in range(1, BAND_ROWS):
                    bands = joined(bands, samples[:, k::BAND_ROWS])
                bands = joined(bands, np.broadcast_to(_SEEDS[:BANDS], bands.shape))
                sets = [np.zeros(len(part), np.uint64) for _ in range(2)]
                for out, spread in zip(sets, (mix(values), mix(values + _SEEDS[0])), strict=True):
                    out[full] = np.add.reduceat(spread, bounds[:-1][full]) if len(full) else 0
                sketches: list = [None] * len(part)
                rows: list = [None] * len(part)
                for at, sketch, band in zip(full, odd_sketches(samples), bands.view(np.int64), strict=True):
                    sketches[at], rows[at] = sketch.tobytes(), band
                yield pa.record_batch(
                    [part["id"], pa.array(sizes, pa.int64()), *(pa.array(s.view(np.int64)) for s in sets), pa.array(sketches, pa.binary()), pa.array(rows, pa.list_(pa.int64()))],
                    names=["id", "n_shingles", "set_a", "set_b", "sketch", "bands"],
                )

    return sign


def _sketches(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1)


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether each document ``a`` is linked with the leader ``b``, and whether that settles it."""
    for batch in batches:
        if len(batch):
            odd = np.bitwise_count(_sketches(batch["sketch_a"]) ^ _sketches(batch["sketch_b"])).sum(axis=1)
            alike = sketch_similarity(odd)
            yield pa.record_batch([batch["a"], batch["b"], batch["bands"], pa.array(alike >= SIFT), pa.array(alike >= SETTLED)], names=["a", "b", "bands", "linked", "settled"])


def _connected(table: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
    """Links that connect the documents of each comparison whose sketches allow a similarity of SIFT."""
    ids, sketches, sizes = table["id"].to_numpy(), _sketches(table["sketch"]), np.diff(bounds)
    links = [np.zeros((2, 0), np.int64)]

    def near(some: np.ndarray, other: np.ndarray) -> np.ndarray:
        return sketch_similarity(np.bitwise_count(sketches[some] ^ sketches[other]).sum(axis=-1)) >= SIFT

    small = sizes <= FEW  # all of these at once: each document with the next one, the one after that, and so on
    last = np.repeat(np.where(small, bounds[1:], 0), sizes)
    for step in range(1, sizes[small].max(initial=0)):
        some = np.flatnonzero(np.arange(len(ids)) + step < last)
        some = some[near(some, some + step)]
        links.append(np.stack([ids[some], ids[some + step]]))
    for k in np.flatnonzero(~small):
        waiting, reached = np.arange(bounds[k], bounds[k + 1]), []
        while len(waiting):
            if not reached:
                reached, waiting = [waiting[0]], waiting[1:]
            doc = reached.pop()
            alike = near(waiting, doc)
            found, waiting = waiting[alike], waiting[~alike]
            reached.extend(found)
            links.append(np.stack([ids[found], np.full(len(found), ids[doc])]))
    return pa.record_batch([pa.array(end) for end in np.concatenate(links, axis=1)], names=["a", "b"])


def _sifted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each comparison; the rows of one follow each other, but may be spread over batches."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        keys = np.stack([table[c].to_numpy() for c in ("cluster", "one", "two")])
        bounds = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])) if len(table) else np.zeros(1, int)
        if bounds[-1]:
            yield _connected(table.slice(0, bounds[-1]), bounds)
        held = table.slice(bounds[-1])
    if held is not None and len(held):
        yield _connected(held, np.array([0, len(held)]))


def _linked(length: int, percent: int):
    """Links of one comparison: its documents are connected step by step, each compared with those not reached yet."""

    def link(table: pa.Table) -> pa.Table:
        values, bounds = shingle_sets(split_words(table["text"], LOWER), length)
        ids, sizes = table["id"].to_numpy(), np.diff(bounds)
        _, shingle = np.unique(values, return_inverse=True)
        order = np.argsort(shingle, kind="stable")  # for each shingle, the documents that have it
        holders = np.repeat(np.arange(len(ids)), sizes)[order]
        at = np.searchsorted(shingle[order], np.arange(shingle.max() + 2 if len(shingle) else 1))
        waiting, links = np.ones(len(ids), bool), []
        for seed in range(len(ids)):
            if not waiting[seed]:
                continue
            waiting[seed], reached = False, [seed]
            while reached and waiting.any():
                doc = reached.pop()
                own = shingle[bounds[doc] : bounds[doc + 1]]
                both = np.bincount(np.concatenate([holders[at[s] : at[s + 1]] for s in own]), minlength=len(ids)) if len(own) else np.zeros(len(ids), int)
                found = np.flatnonzero(waiting & (both > 0) & (100 * both >= percent * (sizes + sizes[doc] - both)))
                waiting[found] = False
                reached.extend(found.tolist())
                links.extend((ids[doc], ids[other]) for other in found)
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return link


def _comparisons(clusters: DataFrame) -> DataFrame:
    """(id, cluster, one, two): the comparisons each document takes part in.

    A cluster of up to BLOCK documents is one comparison. A larger one is dealt into blocks, and each pair
    of blocks is a comparison, so any two documents meet and no task holds more than two blocks.
    """
    sizes = clusters.groupBy(F.col("root").alias("cluster")).agg(F.count("*").alias("n")).where("n > 1")
    sizes = sizes.select("cluster", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    dealt = clusters.join(sizes, F.col("root") == F.col("cluster")).select(F.col("node").alias("id"), "cluster", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return dealt.withColumn("other", other).select("id", "cluster", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets are alike: 100 * intersection >= ``percent`` * union.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (distinct shingles of ``shingle_words``
    words, A-Z folded), ``component_id`` (the smallest id reachable over links) and ``kept`` (whether the row
    is the one that stands for its component). A text with fewer words is one shingle; a null text or one
    without words has none, is linked with nothing and is kept. Ids are integers; rows that share an id count
    as one document in the links, and a row without an id is linked with nothing. ``percent`` must be 75 or more, for
    which the bands are made.
    """
    if percent < 75:
        raise ValueError("bands and sketches are made for similarities of 75 percent or more")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = stored(texts.mapInArrow(_signed(shingle_words), _SIGNED), "signatures")
    full = signed.where("n_shingles > 0 and id is not null")
    same = full.groupBy("n_shingles", "set_a", "set_b").agg(F.min("id").alias("leader"), F.min_by("bands", "id").alias("bands"), F.count("*").alias("copies"))
    banded = same.select(F.col("leader").alias("id"), F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min_by("id", F.xxhash64("band", "id")).alias("b"), F.count("*").alias("members")).where("members > 1").drop("members")
    loose = banded.join(leaders, "band").where("id <> b").groupBy(F.col("id").alias("a"), "b").agg(F.collect_list("band").alias("bands"))
    sketches = full.select("id", "sketch").dropDuplicates(["id"])
    loose = loose.join(sketches.select(F.col("id").alias("a"), F.col("sketch").alias("sketch_a")), "a")
    loose = loose.join(sketches.select(F.col("id").alias("b"), F.col("sketch").alias("sketch_b")), "b")
    judged = stored(loose.mapInArrow(_judged, "a long, b long, bands array<long>, linked boolean, settled boolean"), "judged")
    others = _comparisons(judged.where("not settled").select(F.col("a").alias("node"), F.explode("bands").alias("root")))
    keys = ["cluster", "one", "two"]
    sifted = others.join(sketches, "id").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_sifted, "a long, b long")
    links = judged.where("linked").select("a", "b").unionByName(sifted)
    clusters = stored(_comparisons(smallest_reachable(links)), "clusters")
    compared = clusters.join(texts.where("text is not null"), "id").groupBy("cluster", "one", "two").applyInArrow(_linked(shingle_words, percent), "a long, b long")
    equal = full.join(same.where("copies > 1").drop("bands"), ["n_shingles", "set_a", "set_b"]).select(F.col("id").alias("a"), F.col("leader").alias("b"))
    roots = smallest_reachable(compared.unionByName(equal))
    found = signed.select("id", "n_shingles").join(roots.withColumnRenamed("node", "id"), "id", "left")
    component = F.coalesce("root", "id")
    return found.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
