"""Near duplicates: documents linked by the Jaccard similarity of their shingles.

The join is exact and works through a token-group matrix. Documents that share
a much-held shingle form a group, and the matrix says which shingles occur in
each group. A document's overlap with a group's union bounds its overlap with
every member, so only groups that reach the bound are opened. Links of most
documents are known before that from comparing each shingle's documents with one
of them, and only documents that are still apart are compared.

Three facts keep the matrix small. Documents with equal sets are one. In an
order common to all documents, two similar sets must share one of their first
shingles, so only a fifth of each set is entered. And the order puts frequent
shingles last, so passages that many documents share hardly ever enter it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from obsmart.llm.tables import filter_by_ids, read, use_small_batches
from obsmart.llm.text_features import in_slices, lower_ascii, mix, text_bytes, word_hashes
from obsmart.session import materialize

SHINGLE = 5
#: Two documents link when 100 x intersection >= PERCENT x union.
PERCENT = 80
#: Rounds in which each shingle's documents are compared with one of them, before
#: groups are compared with each other.
LEADER_ROUNDS = 2
#: Shingles of a group that are held at once.
PART_SHINGLES = 1 << 20
#: Least and greatest size of the frequency table, as a power of two.
TABLE_BITS = (18, 24)


def shingle_set(data: np.ndarray) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's five-word shingles.

    A text of fewer words is one shingle; one without words has none.
    """
    words = word_hashes(lower_ascii(data))
    if not len(words):
        return words
    width = min(SHINGLE, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(total)])
    return np.unique(total)


def _profiles(bits: int):
    """Per document the size and two digests of its set; per task the frequencies of all shingles."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << bits, np.int64)
        for batch in in_slices(batches):
            sets = [shingle_set(data) for data in text_bytes(batch["text"])]
            every = np.concatenate([np.empty(0, np.uint64), *sets]) >> np.uint64(64 - bits)
            table += np.bincount(every.astype(np.int64), minlength=1 << bits)
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array([len(one) for one in sets], pa.int64()),
                "digest_a": pa.array(np.array([one.sum(dtype=np.uint64) for one in sets], np.uint64).view(np.int64)),
                "digest_b": pa.array(np.array([mix(one).sum(dtype=np.uint64) for one in sets], np.uint64).view(np.int64)),
                "bucket": pa.nulls(len(sets), pa.int32()),
                "frequency": pa.nulls(len(sets), pa.int64()),
            })
        present = np.flatnonzero(table)
        for start in range(0, len(present), 1 << 16):
            part = present[start : start + (1 << 16)]
            yield pa.record_batch({
                "doc_id": pa.nulls(len(part), pa.int64()),
                **{name: pa.nulls(len(part), pa.int64()) for name in ("n_shingles", "digest_a", "digest_b")},
                "bucket": pa.array(part.astype(np.int32)),
                "frequency": pa.array(table[part]),
            })

    return run


def _first_shingles(frequencies):
    """The rarest shingles of each set, as many as must include one in common with a similar set."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = frequencies.value
        shift = np.uint64(64 - int(len(table)).bit_length() + 1)
        for batch in in_slices(batches):
            firsts, sizes = [], []
            for data in text_bytes(batch["text"]):
                one = shingle_set(data)
                keep = len(one) - (PERCENT * len(one) + 99) // 100 + 1 if len(one) else 0
                firsts.append(one[np.argsort(table[one >> shift], kind="stable")[:keep]])
                sizes.append(len(one))
            counts = [len(one) for one in firsts]
            yield pa.record_batch({
                "shingle": pa.array(np.concatenate([np.empty(0, np.uint64), *firsts]).view(np.int64)),
                "doc_id": pa.array(np.repeat(batch["doc_id"].to_numpy(zero_copy_only=False), counts).astype(np.int64)),
                "n": pa.array(np.repeat(np.array(sizes, np.int32), counts)),
            })

    return run


def _whole_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        sets = [shingle_set(data).view(np.int64) for data in text_bytes(batch["text"])]
        ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
        values = np.concatenate([np.empty(0, np.int64), *sets])
        yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": pa.ListArray.from_arrays(ends, values)})


def whole_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``shingles`` of the documents in ``ids``, which alone are hashed and stored."""
    chosen = filter_by_ids(docs, ids.select("doc_id").distinct(), "doc_id", keep=True)
    return materialize(chosen.mapInArrow(_whole_sets, "doc_id bigint, shingles array<bigint>"), name="shingle-sets")


def similar_pairs(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets reach the similarity."""
    pairs = materialize(pairs, name="pairs")
    sets = whole_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b"
    )
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("total")).where(
        f"100 * common >= {PERCENT} * (total - common)"
    ).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``component`` (its smallest reachable id) of every linked document.

    Alternates two steps, each of which links a document's neighbours to the
    smallest of them, until every component is a star.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links, before = materialize(links, name="links"), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            least.select("a", F.col("root").alias("b"))
        )
        links = materialize(small.where("a != b").distinct(), name="links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("doc_id"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("doc_id"), F.col("b").alias("component")).distinct()
            )
        before = state


def _needed(n: Column, other: Column) -> Column:
    """How many first shingles two similar sets of these sizes share at least."""
    overlap = F.ceil(PERCENT * (n + other) / (100.0 + PERCENT) - 1e-9)
    return F.greatest(F.lit(1), overlap - F.ceil(PERCENT * F.greatest(n, other) / 100.0) + 1)


def _sizes_fit(n: Column, other: Column) -> Column:
    return (100 * F.least(n, other) >= PERCENT * F.greatest(n, other))


def label_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``, the
    smallest id reachable by links, itself included.

    Null, empty and blank texts have no shingles and link with nothing. Ids are
    whole numbers; a row without one gets no component. Other columns are not read.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    docs = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    bits = min(max(math.ceil(math.log2(docs.count() + 1)), TABLE_BITS[0]), TABLE_BITS[1])
    profiled = materialize(
        docs.mapInArrow(
            _profiles(bits),
            "doc_id bigint, n_shingles bigint, digest_a bigint, digest_b bigint, bucket int, frequency bigint",
        ),
        name="shingle-profiles",
    )
    profiles = profiled.where("bucket IS NULL").drop("bucket", "frequency")
    counted = profiled.where("bucket IS NOT NULL").groupBy("bucket").agg(F.sum("frequency").alias("frequency")).toArrow()
    table = np.zeros(1 << bits, np.int64)
    table[counted["bucket"].to_numpy()] = counted["frequency"].to_numpy()
    frequencies = spark.sparkContext.broadcast(table)

    same_set = ["digest_a", "digest_b", "n_shingles"]
    first = profiles.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("first_id"))
    classes = materialize(
        profiles.join(first, same_set, "left").select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")),
        name="equal-sets",
    )
    others = classes.where("n_shingles = 0 OR doc_id != first_id").select("doc_id")
    distinct = filter_by_ids(docs.where("doc_id IS NOT NULL"), others, "doc_id", keep=False)

    # Shingles of one document only can't link anything.
    of_shingle = Window.partitionBy("shingle")
    entries = materialize(
        distinct.mapInArrow(_first_shingles(frequencies), "shingle bigint, doc_id bigint, n int")
        .withColumn("holders", F.count("*").over(of_shingle))
        .where("holders > 1")
        .drop("holders"),
        name="first-shingles",
    )

    links = linked = None
    for turn in range(LEADER_ROUNDS):
        known = _with_components(entries, linked)
        leader = F.min(F.struct(F.xxhash64(F.lit(turn), "doc_id").alias("draw"), "doc_id", "n", "component"))
        pairs = (
            known.withColumn("leader", leader.over(of_shingle))
            .where((F.col("component") != F.col("leader.component")) & _sizes_fit(F.col("n"), F.col("leader.n")))
            .groupBy(F.col("doc_id").alias("a"), F.col("leader.doc_id").alias("b"), "n", F.col("leader.n").alias("n_b"))
            .agg(F.count("*").alias("shared"))
            # Others may lead some of the shared shingles, so half of them will do.
            .where(2 * F.col("shared") >= _needed(F.col("n"), F.col("n_b")))
            .select("a", "b")
        )
        found = similar_pairs(pairs, docs)
        links = materialize(found if links is None else links.unionByName(found), name="links")
        linked = components(links)

    links = links.unionByName(links_between_components(_with_components(entries, linked), docs))
    linked = components(links)
    return (
        classes.join(linked.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id")))
        .select(F.col("doc_id").alias(id_column), "n_shingles", "component_id")
    )


def _with_components(entries: DataFrame, linked: DataFrame | None) -> DataFrame:
    if linked is None:
        return entries.withColumn("component", F.col("doc_id"))
    return entries.join(linked, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))


def links_between_components(entries: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar documents of different components.

    ``entries`` are the first shingles of each document with its ``component``.
    A document's group is named by the one of them that most documents hold.
    Of two components the smaller one's documents ask the groups of the other's,
    first about their first shingles, then, where enough are shared, about all.
    """
    of_shingle = Window.partitionBy("shingle")
    entries = materialize(
        entries.withColumn("mixed", F.min("component").over(of_shingle) != F.max("component").over(of_shingle))
        .withColumn("holders", F.count("*").over(of_shingle))
        .where("mixed"),
        name="open-shingles",
    )
    members = entries.groupBy("doc_id", "n", "component").agg(F.max(F.struct("holders", "shingle"))["shingle"].alias("group_id"))
    sizes = members.groupBy("component").agg(F.count("*").alias("rank"))
    members = materialize(members.join(sizes, "component"), name="groups")
    rank = F.struct("rank", "component")

    held = entries.select("shingle", "doc_id").join(members, "doc_id")
    matrix = held.groupBy("shingle", F.col("group_id").alias("asked")).agg(
        F.min("n").alias("least_n"), F.max("n").alias("most_n"), F.max(rank).alias("greatest")
    )
    # A group is bounded by its least demanding size, less one for rounding.
    low = F.greatest(F.col("least_n"), F.ceil(PERCENT * F.col("n") / 100.0))
    high = F.least(F.col("most_n"), F.floor(100.0 * F.col("n") / PERCENT))
    asked = materialize(
        held.join(matrix, "shingle")
        .where(rank < F.col("greatest"))
        .groupBy("doc_id", "n", "component", "rank", "asked")
        .agg(F.count("*").alias("shared"), F.min("least_n").alias("least_n"), F.max("most_n").alias("most_n"))
        .where((low <= high) & (F.col("shared") >= F.least(_needed(F.col("n"), low), _needed(F.col("n"), high)) - 1))
        .select("doc_id", "n", "component", "rank", F.col("asked").alias("group_id")),
        name="asked-groups",
    )

    # A large group is dealt into parts, each of which hears every question.
    parts = members.groupBy("group_id").agg(F.ceil(F.sum("n") / PART_SHINGLES).cast("int").alias("parts"))
    parts = parts.join(asked.select("group_id").distinct(), "group_id")
    answering = members.join(parts, "group_id").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
    asking = asked.join(parts, "group_id").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    columns = ["group_id", "part", "asks", "doc_id", "n", "component", "rank"]
    rows = answering.withColumn("asks", F.lit(False)).select(*columns).unionByName(
        asking.withColumn("asks", F.lit(True)).select(*columns)
    )

    def gathered(rows: DataFrame, sets: DataFrame) -> DataFrame:
        return rows.join(sets, "doc_id").repartition("group_id", "part").sortWithinPartitions("group_id", "part", "asks")

    firsts = entries.groupBy("doc_id").agg(F.sort_array(F.collect_list("shingle")).alias("shingles"))
    open_rows = materialize(
        gathered(rows, firsts).mapInArrow(
            _still_open, "group_id bigint, part int, asks boolean, doc_id bigint, n int, component bigint, rank bigint"
        ),
        name="open-groups",
    )
    return gathered(open_rows, whole_sets(docs, open_rows)).mapInArrow(_links, "a bigint, b bigint")


class _Group:
    """The sets of a part of a group, as places in their union."""

    def __init__(self, rows: list[tuple], sets: list[np.ndarray], whole: bool):
        self.rows, self.whole = rows, whole
        self.ids, self.sizes, self.components, self.ranks = np.array([row[3:] for row in rows], np.int64).T
        self.union, self.places = np.unique(np.concatenate(sets), return_inverse=True)
        lengths = [len(one) for one in sets]
        self.starts = np.cumsum(lengths) - lengths
        self.marked = np.zeros(len(self.union), np.int32)
        self.found = np.zeros(len(rows), bool)

    def similar(self, size: int, component: int, rank: int, shingles: np.ndarray) -> np.ndarray:
        """Places of the documents that may be similar, or are if the sets are whole, and
        whose components rank above the asking document's."""
        least = -(-PERCENT * (size + self.sizes) // (100 + PERCENT))
        greatest = np.maximum(size, self.sizes)
        if not self.whole:
            least = np.maximum(least + PERCENT * -greatest // 100 + 1, 1)
        at = np.searchsorted(self.union, shingles)
        at = at[self.union[np.minimum(at, len(self.union) - 1)] == shingles]
        if len(at) < least.min():
            return np.empty(0, np.int64)
        self.marked[at] = 1
        common = np.add.reduceat(self.marked[self.places], self.starts)
        self.marked[at] = 0
        above = (self.ranks > rank) | ((self.ranks == rank) & (self.components > component))
        fitting = 100 * np.minimum(size, self.sizes) >= PERCENT * greatest
        return np.flatnonzero(above & fitting & (common >= least))


def _questions(batches: Iterable[pa.RecordBatch], whole: bool) -> Iterator[tuple[_Group, tuple, np.ndarray]]:
    """Each asking row with the part of a group that it asks and the places found there.

    Rows come sorted: a part's own documents, then those that ask it, so that
    only the part is held.
    """
    place, rows, sets, group = None, [], [], None
    for batch in in_slices(batches):
        shingles = batch["shingles"]
        ends, values = shingles.offsets.to_numpy(), shingles.values.to_numpy()
        names = ("group_id", "part", "asks", "doc_id", "n", "component", "rank")
        for at, row in enumerate(zip(*(batch[name].to_pylist() for name in names), strict=True)):
            if place != row[:2]:
                place, rows, sets, group = row[:2], [], [], None
            own = values[ends[at] : ends[at + 1]]
            if not row[2]:
                rows.append(row)
                sets.append(own.copy())
            elif rows:  # none may be left in a part
                group = group or _Group(rows, sets, whole)
                yield group, row, group.similar(*row[4:], own)


def _still_open(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that may be similar to one on the other side, judged by first shingles."""
    names = ("group_id", "part", "asks", "doc_id", "n", "component", "rank")
    types = (pa.int64(), pa.int32(), pa.bool_(), pa.int64(), pa.int32(), pa.int64(), pa.int64())

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(types)], names=names)

    rows = []
    for group, row, places in _questions(batches, whole=False):
        if len(places):
            rows.append(row)
            rows += [group.rows[k] for k in places[~group.found[places]]]
            group.found[places] = True
        if len(rows) >= 10_000:
            yield batch(rows)
            rows = []
    yield batch(rows)


def _links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each asking row one similar document of each component."""
    for group, row, places in _questions(batches, whole=True):
        if len(places):
            linked = group.ids[places[np.unique(group.components[places], return_index=True)[1]]]
            yield pa.record_batch({"a": pa.array(np.full(len(linked), row[3], np.int64)), "b": pa.array(linked)})


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each component.

    Ids must be unique; rows without one stay.
    """
    labels = label_near_duplicates(docs, id_column, text_column)
    dropped = materialize(labels.where(F.col(id_column) != F.col("component_id")).select(id_column), name="dropped")
    return filter_by_ids(docs, dropped, id_column, keep=False)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its component of near duplicates."""
    return label_near_duplicates(read(spark, tables_dir, "documents"))
