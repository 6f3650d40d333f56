"""Near-duplicate documents by SuperMinHash signatures, banding, verification on the
full shingle sets and grouping of the confirmed links.

Documents with equal shingle sets collapse into one class first, so copies cost one
aggregate. A class gets a SuperMinHash signature: every shingle visits the signature's
slots in its own random order, its rank in that order being the whole part of the value
it leaves there, and stops once no slot can improve. Classes that agree on a whole band
meet in a bucket.

A bucket is never compared all with all. Its most central member is compared with the
others, which joins most groups of copies at once. Classes left outside the main group of
their neighbourhood are then compared with all of it, block by block, inside tasks that
return the links and not the pairs. So no link between members of a bucket is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.components import connected_components
from tablekit.llm.text_arrays import chunks, mix, shingles, signed, words_of
from tablekit.sources.tables import read_table
from tablekit.workspace import scratch_path

BANDS, ROWS = 32, 5
"""At similarity 0.8 two classes miss each other in all bands about once in 300,000."""

BLOCK_SHINGLES = 1_000_000
"""Shingles of a neighbourhood that one task holds at once, about."""

_PIECE = 32_768
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def superminhash(owner: np.ndarray, elements: np.ndarray, owners: int, slots: int) -> np.ndarray:
    """Signatures (owners x slots) of the element sets; repeated elements change nothing.

    Step j gives every element of an unfinished set its next slot of a random order (a
    Fisher-Yates shuffle taken one swap at a time) and the value j + fraction, here as a
    fixed-point integer. Later steps only give larger values, so a set is finished once
    all its slots hold a value.
    """
    none = np.uint64(0xFFFFFFFFFFFFFFFF)
    table = np.full(owners * slots, none, dtype=np.uint64)
    order = np.tile(np.arange(slots, dtype=np.uint8 if slots <= 256 else np.uint16), (len(elements), 1))
    rows = np.arange(len(elements))
    for step in range(slots):
        if not len(rows):
            break
        random = mix(elements[rows] + np.uint64((step + 1) * int(_GOLDEN) % 2**64))
        pick = step + (((random & np.uint64(0xFFFFFFFF)) * np.uint64(slots - step)) >> np.uint64(32)).astype(np.int64)
        slot = order[rows, pick]
        order[rows, pick] = order[rows, step]
        value = (np.uint64(step) << np.uint64(32)) | (random >> np.uint64(32))
        np.minimum.at(table, owner[rows] * slots + slot, value)
        full = ~(table.reshape(owners, slots) == none).any(axis=1)
        rows = rows[~full[owner[rows]]]
    return table.reshape(owners, slots)


def _signatures(doc: np.ndarray, values: np.ndarray, docs: int, slots: int) -> np.ndarray:
    """Signatures of many documents in bounded memory: long sets are cut into pieces whose
    signatures are merged by their minimum."""
    out = np.full((docs, slots), np.uint64(0xFFFFFFFFFFFFFFFF))
    for at in range(0, len(values), _PIECE):
        part = doc[at : at + _PIECE]
        low, high = part[0], part[-1] + 1
        found = superminhash(part - low, values[at : at + _PIECE], high - low, slots)
        np.minimum(out[low:high], found, out=out[low:high])
    return out


def _describe(shingle_words: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = mix(np.arange(1, bands + 1, dtype=np.uint64))
        for batch in batches:
            for first, end, texts in chunks(batch.column("text")):
                doc, value = shingles(words_of(texts), shingle_words)
                cuts = np.searchsorted(doc, np.arange(len(texts) + 1))
                sizes, digests = [], []
                for a, b in zip(cuts[:-1], cuts[1:]):
                    members = np.unique(value[a:b])
                    sizes.append(len(members))
                    digests.append(hashlib.blake2b(members.tobytes(), digest_size=16).digest())
                table = _signatures(doc, value, len(texts), bands * rows).reshape(-1, bands, rows)
                key = np.broadcast_to(salt, table.shape[:2]).copy()
                for row in range(rows):
                    key = mix((key ^ table[:, :, row]) + _GOLDEN)
                keys = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(texts) + 1, dtype=np.int32) * bands), pa.array(signed(key.ravel()))
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c)[first:end] for c in ("doc_id", "text_hash")),
                        pa.array(sizes, pa.int64()),
                        pa.array(digests, pa.binary()),
                        keys,
                    ],
                    names=["doc_id", "text_hash", "n_shingles", "set_digest", "bands"],
                )

    return run


def _full_sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in chunks(batch.column("text")):
                doc, value = shingles(words_of(texts), shingle_words)
                cuts = np.searchsorted(doc, np.arange(len(texts) + 1))
                sets = [np.unique(signed(value[a:b])) for a, b in zip(cuts[:-1], cuts[1:])]
                at = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                members = pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate(sets)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[first:end], members], names=["doc_id", "members"])

    return run


def near_duplicate_groups(
    docs: DataFrame,
    similarity_percent: int = 80,
    shingle_words: int = 2,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of at least
    ``similarity_percent`` / 100, directly or through other documents.

    Returns doc_id, n_shingles (size of the set), component_id (smallest doc_id reachable,
    itself included), kept (doc_id = component_id). Null, empty and blank texts have an
    empty set and link with nothing; a text of fewer than ``shingle_words`` words has its
    whole word sequence as its only shingle. Rows without a doc_id take no part; rows that
    repeat a doc_id come back as often as they came. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).where("doc_id is not null")

    def stored(df: DataFrame, kind: str) -> DataFrame:
        path = scratch_path(spark, f"near-duplicates-{kind}")
        df.write.parquet(path)
        return spark.read.parquet(path)

    described = stored(
        texts.mapInArrow(
            _describe(shingle_words, bands, rows),
            "doc_id long, text_hash long, n_shingles long, set_digest binary, bands array<long>",
        ),
        "signatures",
    )
    classes = stored(
        described.where("n_shingles > 0").groupBy("set_digest").agg(F.min("doc_id").alias("class_id")), "classes"
    )
    # Two different sets reach the threshold only from this size on (4 at 80 %).
    smallest = -(-similarity_percent // (100 - similarity_percent)) if similarity_percent < 100 else 2**62
    # A doc_id may come with several texts, so sets are linked by a hash of their own.
    set_id = F.xxhash64("set_digest").alias("id")
    large = described.where(F.col("n_shingles") >= smallest)
    holders = large.groupBy("set_digest").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    holders = stored(holders.select(set_id, "first.*"), "holders")
    signed_up = large.join(holders, ["doc_id", "text_hash"]).dropDuplicates(["id"])
    members = signed_up.select("id", F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(members.join(shared, "bucket"), "buckets")
    holders = holders.join(members.select("id").distinct(), "id", "left_semi")
    held = texts.join(holders, ["doc_id", "text_hash"]).dropDuplicates(["id"]).select(F.col("id").alias("doc_id"), "text")
    links = _confirmed_links(held, members, similarity_percent, shingle_words, stored)
    groups = connected_components(links).join(classes.select(set_id, "class_id"), "id")
    smallest_ids = groups.groupBy("component").agg(F.min("class_id").alias("smallest_id"))
    groups = groups.join(smallest_ids, "component").select("id", F.col("smallest_id").alias("component"))

    found = (
        described.select("doc_id", "n_shingles", "set_digest")
        .join(classes, "set_digest", "left")
        .withColumn("id", set_id)
        .join(groups, "id", "left")
    )
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.coalesce("component", "class_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id")
    )


def _confirmed_links(texts, members, similarity_percent, shingle_words, stored) -> DataFrame:
    """Links (a, b) that join every group which all pairs inside the buckets would join."""
    sets = stored(
        texts.mapInArrow(_full_sets(shingle_words), "doc_id long, members array<long>"),
        "sets",
    ).select(F.col("doc_id").alias("id"), "members")

    # A text close to many others shares many full buckets.
    weight = members.groupBy("id").agg(F.sum("size").alias("weight"))
    hubs = members.join(weight, "id").groupBy("bucket").agg(F.max(F.struct("weight", "id")).alias("top"))
    pairs = members.join(hubs, "bucket").where("id <> top.id").select("id", F.col("top.id").alias("hub")).distinct()
    pairs = pairs.join(sets, "id").join(sets.select(F.col("id").alias("hub"), F.col("members").alias("others")), "hub")
    both = F.size(F.array_intersect("members", "others"))
    near = both * 100 >= (F.size("members") + F.size("others") - both) * similarity_percent
    pairs = stored(pairs.select(F.col("hub").alias("a"), F.col("id").alias("b"), near.alias("linked")), "hub-pairs")
    links = pairs.where("linked").select("a", "b")

    # A neighbourhood is what the compared pairs hold together, linked or not.
    groups = connected_components(links).withColumnRenamed("component", "found")
    around = connected_components(pairs.select("a", "b")).withColumnRenamed("component", "area")
    placed = around.join(groups, "id", "left").withColumn("group", F.coalesce("found", "id")).drop("found")
    placed = placed.join(sets.select("id", F.size("members").alias("n")), "id")
    by_group = placed.groupBy("area", "group").agg(F.count(F.lit(1)).alias("texts"), F.sum("n").alias("n"))
    areas = by_group.groupBy("area").agg(
        F.sum("texts").alias("texts"),
        F.max(F.struct("texts", "group")).alias("main"),
        F.expr(f"sum(n) div {BLOCK_SHINGLES} + 1").alias("blocks"),
    )
    areas = areas.where("texts > 2 and texts > main.texts").select("area", "main", "blocks")
    open_areas = placed.join(areas, "area").select("id", "area", "group", "main", "blocks")
    open_areas = stored(open_areas.join(sets, "id"), "open-areas")
    own, every = F.expr("pmod(xxhash64(id), blocks)"), F.expr("explode(sequence(0L, blocks - 1))")
    whole = open_areas.withColumn("x", own).withColumn("y", every).select("area", "x", "y", "id", "group", "members")
    outside = open_areas.where("group <> main.group").withColumn("y", own).withColumn("x", every)
    outside = outside.select("area", "x", "y", "id", "group", "members")
    keys = ["area", "x", "y"]
    more = outside.groupBy(keys).cogroup(whole.groupBy(keys)).applyInArrow(_block_links(similarity_percent), "a long, b long")
    return stored(links.union(more), "links")


def _block_links(similarity_percent: int):
    def run(outside: pa.Table, whole: pa.Table) -> pa.Table:
        """Links between the two blocks, one for each outside text and group at most."""
        found = []
        if outside.num_rows and whole.num_rows:
            sets = whole["members"].combine_chunks()
            size = sets.value_lengths().to_numpy()
            values = sets.flatten().to_numpy()
            order = np.argsort(values, kind="stable")
            holder, values = np.repeat(np.arange(len(size)), size)[order], values[order]
            ids, group = whole["id"].to_numpy(), whole["group"].to_numpy()
            for own, its_group, members in zip(outside["id"].to_numpy(), outside["group"].to_numpy(), outside["members"]):
                mine = members.values.to_numpy()
                low, high = np.searchsorted(values, mine, "left"), np.searchsorted(values, mine, "right")
                count = high - low
                at = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
                both = np.bincount(holder[at], minlength=len(size))
                near = np.flatnonzero((100 * both >= similarity_percent * (len(mine) + size - both)) & (group != its_group))
                _, one = np.unique(group[near], return_index=True)
                found.append(np.stack([np.full(len(one), own), ids[near[one]]]))
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.table({"a": pa.array(a), "b": pa.array(b)})

    return run


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table: two-word shingles, similarity 0.8."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
