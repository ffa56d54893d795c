"""Near duplicates: HyperMinHash registers find candidates, full sets confirm them.

A document is the set of its five-word shingles. For each of 128 hash functions
its register keeps the least hash as a count of leading zeros and ten bits of what
follows. Bands of four registers are buckets: two documents that share three
quarters of their shingles miss each other in all 32 with probability 5e-6.

Documents with equal sets count as one from the start. The others are linked in
two steps, so that large groups of near copies cost no pair-by-pair comparison:
each is compared with the least document of its buckets, which joins nearly all
there is to join; then those outside the largest component of a cluster are
compared with all of the cluster, in blocks. Registers give an estimate first, and
only pairs that can be links by it are verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huella.llm.components import connected_components
from huella.llm.sequences import mix, window_ids, word_bounds, word_ids
from huella.llm.tables import documents, map_tasks, stored

SHINGLE, REGISTERS, BAND = 5, 128, 4
_MANTISSA = 10
#: Two documents of a link have a Jaccard similarity of at least this, in percent.
SIMILARITY = 75
#: Five standard errors of the estimate at that similarity: sets whose estimate is
#: lower still are not compared.
DOUBT = 0.19
#: Documents of a cluster that are compared with one another at once.
BLOCK = 512
_MULTIPLIERS = np.random.Generator(np.random.PCG64(42)).integers(
    0, 2**63, REGISTERS, dtype=np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingles(text: bytes) -> np.ndarray:
    """Sorted identifiers of the distinct shingles; a shorter text is one shingle."""
    data = _LOWER[np.frombuffer(text, dtype=np.uint8)]
    words = word_ids(data, *word_bounds(data))
    return np.unique(window_ids(words, min(SHINGLE, len(words)))) if len(words) else words


def registers(items: np.ndarray) -> np.ndarray:
    """The 16-bit HyperMinHash registers of a set."""
    least = np.full(REGISTERS, 2**64 - 1, dtype=np.uint64)
    for start in range(0, len(items), 1024):
        np.minimum(least, (items[start:start + 1024] * _MULTIPLIERS).min(axis=1), out=least)
    fraction, exponent = np.frexp(least.astype(float) + 1)
    zeros = (65 - exponent).astype(np.uint16)
    return (zeros << _MANTISSA) | ((fraction * 2 - 1) * (1 << _MANTISSA)).astype(np.uint16)


def estimated_similarity(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the registers of sets, less the share that agree by
    chance: registers of unrelated sets have the same zeros for one in three, and
    then the same mantissa for one in 2^10."""
    chance = 1 / 3 / (1 << _MANTISSA)
    return ((first == second).mean(axis=-1) - chance) / (1 - chance)


def _sketch(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text in rows:
        items = shingles(text)
        spread = mix(items)
        yield (doc_id, len(items), spread.sum().astype(np.int64).item(),
               np.bitwise_xor.reduce(spread * items).astype(np.int64).item(),
               registers(items).tobytes() if len(items) else None)


def _sets(rows: Iterator[tuple]) -> Iterator[tuple]:
    for node, text in rows:
        items = shingles(text)
        yield node, items.tobytes(), registers(items).tobytes()


def _buckets(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(bucket, node) for each band of (node, registers) rows."""
    number = np.arange(REGISTERS // BAND, dtype=np.uint64)
    for node, packed in rows:
        bands = mix(mix(np.frombuffer(packed, dtype=np.uint64)) + number).astype(np.int64)
        yield from ((bucket, node) for bucket in bands.tolist())


def _compare(rows: list[tuple]) -> Iterator[tuple]:
    """Links between the leading rows of a group and all others of another label.

    Rows are (leads, node, label, shingles, registers). A leading row whose
    registers agree with nobody's closely enough is done; for others the shared
    shingles are counted over an index of the whole group.
    """
    nodes = np.array([row[1] for row in rows])
    labels = np.array([row[2] for row in rows])
    sets = [np.frombuffer(row[3], dtype=np.uint64) for row in rows]
    sizes = np.array([len(s) for s in sets])
    sketches = np.array([np.frombuffer(row[4], dtype=np.uint16) for row in rows])
    items = np.concatenate(sets)
    order = np.argsort(items, kind="stable")
    owners = np.repeat(np.arange(len(rows)), sizes)[order]
    items = items[order]
    for lead in np.flatnonzero([row[0] for row in rows]):
        near = estimated_similarity(sketches, sketches[lead]) >= SIMILARITY / 100 - DOUBT
        if not (near & (labels != labels[lead])).any():
            continue
        start = np.searchsorted(items, sets[lead], "left")
        length = np.searchsorted(items, sets[lead], "right") - start
        skip = np.repeat(start - np.concatenate(([0], np.cumsum(length)[:-1])), length)
        shared = np.bincount(owners[skip + np.arange(length.sum())], minlength=len(rows))
        linked = near & ((100 * shared >= SIMILARITY * (sizes + sizes[lead] - shared))
                         & (labels != labels[lead]))
        _, one = np.unique(labels[linked], return_index=True)  # one link joins two labels
        for other in nodes[linked][one].tolist():
            yield nodes[lead].item(), other


def _links(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``a, b`` found in ``groups`` (``part, chunk, leads, node, label``)."""
    import pyarrow as pa

    def compare(table: pa.Table) -> pa.Table:
        names = ("leads", "node", "label", "items", "registers")
        found = list(_compare(list(zip(*(table[n].to_pylist() for n in names), strict=True))))
        return pa.table({name: pa.array([pair[i] for pair in found], pa.int64())
                         for i, name in enumerate("ab")})

    return stored(groups.join(sets, "node").groupBy("part", "chunk").applyInArrow(
        compare, "a long, b long"), "confirmed-links")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """The group of near duplicates of every document:
    ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest id that can be reached over links. Texts of
    fewer than five words are one shingle; null and blank texts have none and are
    linked with nothing. Rows without an id are left out; rows that repeat an id are
    one document, the least of theirs.
    """
    texts = documents(docs, id_column, text_column)
    content = ["n_shingles", "content", "content2"]
    sketches = stored(map_tasks(texts, _sketch, "doc_id long, n_shingles long, content long, "
                                                "content2 long, registers binary"), "sketches")
    nodes = stored(sketches.filter("n_shingles > 0").groupBy(*content).agg(
        F.min(F.struct("doc_id", "registers")).alias("least"))
        .select(*content, F.col("least.doc_id").alias("node"), "least.registers"), "nodes")

    buckets = map_tasks(nodes.select("node", "registers"), _buckets, "bucket long, node long")
    pivots = stored(buckets.groupBy("bucket").agg(F.min("node").alias("pivot"),
                                                  F.count("*").alias("size"))
                    .filter("size > 1").drop("size"), "pivots")
    candidates = stored(buckets.join(pivots, "bucket").filter("node != pivot")
                        .select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct(),
                        "candidates")
    clusters = stored(connected_components(candidates), "clusters")
    sets = stored(map_tasks(
        texts.join(clusters.select(F.col("node").alias("doc_id")), "doc_id"),
        _sets, "node long, items binary, registers binary"), "shingle-sets")

    # First step: a group is a least document and up to about BLOCK others.
    sizes = candidates.groupBy("b").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("chunks"))
    led = stored(sizes, "pivot-chunks")
    others = candidates.join(led, "b").select(
        F.col("b").alias("part"), F.pmod(F.hash("a"), F.col("chunks")).alias("chunk"),
        F.lit(False).alias("leads"), F.col("a").alias("node"), F.col("a").alias("label"))
    leads = led.select(
        F.col("b").alias("part"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"),
        F.lit(True).alias("leads"), F.col("b").alias("node"), F.col("b").alias("label"))
    first = _links(leads.union(others), sets)
    joined = stored(connected_components(first), "joined")

    # Second step: all outside a cluster's largest component against its whole.
    labelled = stored(clusters.join(joined.withColumnRenamed("component", "label"), "node", "left")
                      .withColumn("label", F.coalesce("label", "node")), "labelled")
    main = labelled.groupBy("component", "label").agg(F.count("*").alias("size")).groupBy(
        "component").agg(F.max(F.struct("size", "label"))["label"].alias("main"),
                         F.sum("size").alias("all"),
                         (F.sum("size") - F.max("size")).alias("outside")).filter("outside > 0")
    split = labelled.join(stored(main, "split-clusters"), "component").withColumns({
        "rows": F.ceil(F.col("outside") / BLOCK).cast("int"),
        "columns": F.ceil(F.col("all") / BLOCK).cast("int")})

    def chunk(row, column):
        return row * F.col("columns") + column

    def every(name):
        return F.explode(F.sequence(F.lit(0), F.col(name) - 1))

    across = split.filter("label != main").withColumn("other", every("columns")).select(
        F.col("component").alias("part"),
        chunk(F.pmod(F.hash("node"), F.col("rows")), F.col("other")).alias("chunk"),
        F.lit(True).alias("leads"), "node", "label")
    down = split.withColumn("other", every("rows")).select(
        F.col("component").alias("part"),
        chunk(F.col("other"), F.pmod(F.hash("node"), F.col("columns"))).alias("chunk"),
        F.lit(False).alias("leads"), "node", "label")
    second = _links(across.union(down), sets)

    groups = stored(connected_components(first.union(second)), "groups")
    named = stored(nodes.drop("registers").join(groups, "node", "left").select(
        *content, F.coalesce("component", "node").alias("component_id")), "named-sets")
    return sketches.drop("registers").join(named, content, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
