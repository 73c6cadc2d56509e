"""Exact Jaccard self-join of documents on word shingles, as linked groups.

Equal sets are one set from the start.  Every set lists its rarest shingles, so
many that two sets which link share at least one.  The index has a list for each
shingle, cut into blocks by set size; each entry knows its position.  Sizes and
positions bound the overlap, so blocks and pairs that cannot link are skipped
unread.

Each list first compares all its sets with a few leaders, those that list the
shingle earliest: of many copies of a text they have the fewest shingles of
their own, so they link with the most others.  What remains are
pairs of sets that are not yet in the same group.  If both were compared with
the same leader, their overlaps with it bound their own overlap and often decide
the pair; only the rest is compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalscope.llm.batches import returns_memory
from goalscope.llm.tables import read_table
from goalscope.session import materialize, shared_output_dir

SHINGLE_WORDS = 5
#: Sets link from this many hundredths of common shingles on.
PERCENT = 80
#: Shingles known to be frequent go last in every set.  They are found by
#: counting within tasks; the table of them has at most so many.
FREQUENT_SHINGLES = 1 << 20
FREQUENT_FROM = 16
#: Shingles counted at once in a task.
COUNTED_SHINGLES = 4_000_000
LEADERS = 3

#: Bits of the filter that says which documents are compared.
FILTER_BITS = 1 << 25

#: Texts are hashed together until they have so many bytes.
HASHED_BYTES = 1 << 20
#: Longer words are hashed one by one.
LONG_WORD = 64

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_IN_WORD = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
#: The first 0 to 8 bytes of a number.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
SETS_DDL = "doc_id long, set_id long, size long, rare array<long>"


def _mix(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ (hashes >> np.uint64(32))


def _word_hashes(data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of joined texts, and where each text's words start.

    Words are read eight bytes at a time, all words at once.
    """
    size = len(data)
    data = data.translate(_LOWER) + bytes(8)
    goes_on = np.zeros(size + 1, bool)
    goes_on[:size] = inside = np.frombuffer(data.translate(_IN_WORD), bool)[:size]
    goes_on[offsets] = False
    last = np.flatnonzero(inside & ~goes_on[1:])
    goes_on[1:] = inside
    goes_on[offsets] = False
    first = np.flatnonzero(inside & ~goes_on[:-1])
    lengths = last + 1 - first

    eight_from = np.ndarray(size + 1, "<u8", data, strides=(1,))
    hashes = lengths.astype(np.uint64)
    longer = np.arange(len(first))
    for done in range(0, LONG_WORD, 8):
        longer = longer[lengths[longer] > done]
        part = eight_from[first[longer] + done] & _FIRST_BYTES[np.minimum(lengths[longer] - done, 8)]
        hashes[longer] = _mix(hashes[longer] ^ part)
    for i in np.flatnonzero(lengths > LONG_WORD):
        hashes[i] = xxhash.xxh3_64_intdigest(data[first[i]: last[i] + 1])
    return _mix(hashes), np.searchsorted(first, offsets)


def _run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words."""
    mixed = np.full(max(0, len(words) - length + 1), length, np.uint64)
    for i in range(length):
        mixed = _mix(mixed ^ words[i: i + len(mixed)])
    return mixed


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes.

    A text with fewer words than a shingle is one shingle; a null text is empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:][:len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + HASHED_BYTES, "right")) - 1)
        joined = data[offsets[start]: offsets[end]].to_pybytes() if data else b""
        words, bounds = _word_hashes(joined, offsets[start: end + 1] - offsets[start])
        runs = _run_hashes(words, length)
        for low, high in pairwise(bounds.tolist()):
            if high - low >= length:
                own = np.sort(runs[low: high - length + 1])
                yield own[np.append(True, own[1:] != own[:-1])]
            else:
                yield _run_hashes(words[low:high], high - low) if high > low else words[:0]
        start = end


def _frequent(docs: DataFrame, length: int) -> DataFrame:
    """Shingles that occur often within tasks: ``shingle``, ``n``."""

    @returns_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0

        def repeated() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(parts) if parts else np.zeros(0, np.uint64), return_counts=True)
            often = counts > 1
            return pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])

        for batch in batches:
            for own in shingle_sets(batch["text"], length):
                parts.append(own)
                size += len(own)
                if size >= COUNTED_SHINGLES:
                    yield repeated()
                    parts, size = [], 0
        yield repeated()

    counts = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= FREQUENT_FROM).orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES)


def _write_sets(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Each document's set with its rarest shingles, enough to meet every set that links.

    Within a task only the first document with a set lists them.
    """
    frequent = _frequent(docs, length).toArrow()
    names, counts = np.array(frequent["shingle"], np.int64).view(np.uint64), np.array(frequent["n"], np.int64)
    order = np.argsort(names)
    # One class for each power of two, so small errors of the counts don't matter.
    shared = docs.sparkSession.sparkContext.broadcast((names[order], np.log2(np.maximum(counts[order], 1)).astype(np.uint8)))

    @returns_memory
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (often, classes), seen = shared.value, set()
        for batch in batches:
            rows = []
            for own in shingle_sets(batch["text"], length):
                set_id = xxhash.xxh3_64_intdigest(own.tobytes())
                if set_id in seen:
                    rows.append((np.uint64(set_id).view(np.int64), len(own), None))
                    continue
                seen.add(set_id)
                first = len(own) - -(-percent * len(own) // 100) + 1 if len(own) else 0
                at = np.minimum(np.searchsorted(often, own), max(0, len(often) - 1))
                known = np.where(often[at] == own, classes[at], 0) if len(often) else np.zeros(len(own), np.uint8)
                rare = own[np.argsort(known, kind="stable")[:first]]
                rows.append((np.uint64(set_id).view(np.int64), len(own), rare.view(np.int64)))
            ids, sizes, rare = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(rare, pa.list_(pa.int64()))], ["doc_id", "set_id", "size", "rare"])

    path = shared_output_dir(docs.sparkSession, "shingle-sets")
    docs.mapInArrow(sets, SETS_DDL).write.parquet(path)
    return docs.sparkSession.read.schema(SETS_DDL).parquet(path)


def _shared_entries(entries: DataFrame) -> DataFrame:
    """Entries (``shingle``, ``doc_id``, ``place``) of lists that have more than one, in order.

    Long lists may span partitions, so each partition's first and last entry stay too.
    """

    @returns_memory
    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, follows = [], True
        for batch in batches:
            if not batch.num_rows:
                continue
            # The last entry waits for the one after it.
            batch = pa.Table.from_batches([*held, batch]).combine_chunks().to_batches()[0]
            names = np.array(batch["shingle"], np.int64)
            same = np.append(follows, names[1:] == names[:-1])
            yield batch.slice(0, len(names) - 1).filter(pa.array(same[:-1] | same[1:]))
            held, follows = [batch.slice(len(names) - 1)], same[-1]
        yield from held

    # Ranges of all columns also split a list that holds a large share of all entries.
    order = ["shingle", "place", "doc_id"]
    ordered = entries.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.mapInArrow(repeated, entries.schema)


def _with_leaders(index: DataFrame) -> DataFrame:
    """Pairs of each list's first documents with all its others: ``a``, ``b``, ``size_a``, ``size_b``.

    A list that spans partitions has leaders in each.
    """

    @returns_memory
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        led = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            if not batch.num_rows:
                continue
            names, ids, sizes = (np.append(old, np.array(batch[c], np.int64)) for old, c in zip(led, ("shingle", "doc_id", "size")))
            here = np.arange(len(names))
            starts = np.maximum.accumulate(np.where(np.append(True, names[1:] != names[:-1]), here, 0))
            for i in range(LEADERS):
                b = here[starts + i < here]
                a = starts[b] + i
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[a], ids[b], sizes[a], sizes[b])], ["a", "b", "size_a", "size_b"])
            # The last list may go on in the next batch.
            led = [x[starts[-1]: starts[-1] + LEADERS] for x in (names, ids, sizes)]

    return index.select("shingle", "doc_id", "size").mapInArrow(pairs, "a long, b long, size_a long, size_b long")


def _needed(left: Column, right: Column, percent: int) -> Column:
    """The smallest overlap with which sets of these sizes link."""
    return F.ceil(F.lit(percent) * (left + right) / F.lit(100.0 + percent) - F.lit(1e-9))


def _size_block(size: Column, percent: int) -> Column:
    """Sets that link are in the same or in neighbouring blocks."""
    return F.floor(F.log(size.cast("double")) / F.log(F.lit(100.0 / percent)) + F.lit(1e-9))


def _reachable(met: Column, left: Column, right: Column, percent: int) -> Column:
    """Whether two sets can link that have ``met`` of their listed shingles in common.

    The set whose list ends first in the common order has met all partners of its
    listed shingles there, so only those it doesn't list can add to the overlap.
    """
    unlisted = lambda size: F.ceil(F.lit(percent) * size / F.lit(100.0) - F.lit(1e-9)) - 1
    return met + F.greatest(unlisted(left), unlisted(right)) >= _needed(left, right, percent)


def _likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents whose listed shingles leave a link possible."""
    # Halves of the hashes do: two that fall together can only let a pair pass, as those lost within a set are added again.
    short = sets.where("rare is not null").select("doc_id", F.transform("rare", lambda h: h.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")).alias("rare"))
    short = short.withColumn("lost", F.size("rare") - F.size(F.array_distinct("rare")))
    left, right = (short.select(F.col("doc_id").alias(c), F.col("rare").alias(f"rare_{c}"), F.col("lost").alias(f"lost_{c}")) for c in "ab")
    met = F.size(F.array_intersect("rare_a", "rare_b")) + F.col("lost_a")
    return pairs.join(left, "a").join(right, "b").where(_reachable(met, F.col("size_a"), F.col("size_b"), percent)).select(pairs.columns)


def connected(links: DataFrame) -> DataFrame:
    """The smallest id that each id reaches: ``id``, ``smallest``, for the ids in ``links`` (``a``, ``b``).

    Every round points neighbours at the smallest id around them, first those
    with larger and then those with smaller ids, until nothing changes.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    figures = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = None
    while (now := figures(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
        edges = materialize(small.where("a <> b").distinct())
    ids = edges.select(F.col("a").alias("id"), F.col("b").alias("smallest"))
    return ids.unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("smallest")).distinct())


def _overlaps(pairs: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """Adds ``common``, the exact overlap, to pairs of documents ``a``, ``b``."""
    pairs = materialize(pairs)
    # A filter of fixed size picks the texts to read, so they aren't shuffled; it may let others pass.
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(F.pmod("id", F.lit(FILTER_BITS)).alias("bit"))
    marked = ids.groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[np.array(marked["word"], np.int64)] = np.array(marked["bits"], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(np.unpackbits(bits.view(np.uint8), bitorder="little").astype(bool) if len(marked) else np.zeros(FILTER_BITS, bool))

    @returns_memory
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for batch in batches:
            batch = batch.filter(pa.array(wanted[np.array(batch["doc_id"], np.int64) % FILTER_BITS]))
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                sets = [own.tobytes() for own in shingle_sets(part["text"], length)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    sets = materialize(docs.mapInArrow(full, "doc_id long, shingles binary"))
    left, right = (sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"of_{c}")) for c in "ab")

    @returns_memory
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            take = lambda name: (np.frombuffer(x.as_py(), np.uint64) for x in batch[name])
            common = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(take("of_a"), take("of_b"))]
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], batch["size_a"], batch["size_b"], pa.array(common, pa.int64())], ["a", "b", "size_a", "size_b", "common"])

    return materialize(pairs.join(left, "a").join(right, "b").mapInArrow(compare, "a long, b long, size_a long, size_b long, common long"))


def linked_groups(docs: DataFrame, length: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Which documents are linked by similar texts: ``doc_id``, ``n_shingles``, ``component_id``.

    Two documents link if at least ``percent`` hundredths of the distinct
    shingles in either are in both.  ``component_id`` is the smallest ``doc_id``
    reachable by links.  A text with fewer words than a shingle is one shingle;
    null and empty texts have none and link with nothing.  ``doc_id`` must be
    unique and not null; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = _write_sets(docs, length, percent)
    filled = sets.where("size > 0")

    # Two numbers in one keep these rows, the most by far, short.  Lists of one entry go first.
    place = (F.shiftleft(F.col("at").cast("long"), 32) + F.col("size")).alias("place")
    entries = filled.select("doc_id", "size", F.posexplode("rare").alias("at", "shingle")).select("shingle", "doc_id", place)
    shared = materialize(_shared_entries(entries))
    index = shared.select("shingle", "doc_id", F.shiftright("place", 32).alias("at"), F.col("place").bitwiseAND(F.lit((1 << 32) - 1)).alias("size"))

    fits = lambda x, y: F.least(x, y) * 100 >= F.greatest(x, y) * percent
    led = _with_leaders(index).where(fits(F.col("size_a"), F.col("size_b"))).distinct()
    compared = _overlaps(_likely(led, sets, percent), docs, length)
    link = F.col("common") >= _needed(F.col("size_a"), F.col("size_b"), percent)
    links = compared.where(link).select("a", "b")
    groups = materialize(connected(links))

    # Lists in which documents of different groups still meet.
    grouped = index.join(groups, F.col("doc_id") == F.col("id"), "left").select("shingle", "doc_id", "size", "at", F.coalesce("smallest", "doc_id").alias("group"))
    open_lists = grouped.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("shingle")
    left = materialize(grouped.join(open_lists, "shingle").withColumn("block", _size_block(F.col("size"), percent)))
    # Two sets that link have one of their first shingles in common, the more alike they must be the earlier.
    # A set meets others of its size or smaller, which rules out most of its list before any pair is made.
    early = lambda size, at, other: at <= size - _needed(size, other, percent)
    right = left.where(early(F.col("size"), F.col("at"), F.col("size"))).select("shingle", "block", *[F.col(c).alias(f"{c}_b") for c in ("doc_id", "size", "at", "group")])
    smallest = lambda block: F.floor(F.pow(F.lit(100.0 / percent), block))
    blocks = F.filter(F.array(F.col("block"), F.col("block") - 1), lambda block: early(F.col("size"), F.col("at"), smallest(block)))
    left = left.withColumn("block", F.explode(blocks))
    larger = (F.col("size") > F.col("size_b")) | ((F.col("size") == F.col("size_b")) & (F.col("doc_id") > F.col("doc_id_b")))
    reach = 1 + F.least(F.col("size") - F.col("at") - 1, F.col("size_b") - F.col("at_b") - 1) + F.least("at", "at_b")
    met = left.join(right, ["shingle", "block"]).where((F.col("group") != F.col("group_b")) & larger & fits(F.col("size"), F.col("size_b")))
    met = met.where(early(F.col("size"), F.col("at"), F.col("size_b")) & early(F.col("size_b"), F.col("at_b"), F.col("size")))
    met = met.where(reach >= _needed(F.col("size"), F.col("size_b"), percent))
    pair = [F.col("doc_id").alias("a"), F.col("doc_id_b").alias("b"), F.col("size").alias("size_a"), F.col("size_b").alias("size_b")]
    # These joins meet only part of what two sets list in common, so whole lists are compared next.
    met = met.select(*pair).distinct()
    known = compared.select("a", "b").unionByName(compared.select(F.col("b").alias("a"), F.col("a").alias("b")))
    met = materialize(_likely(met.join(known, ["a", "b"], "left_anti"), sets, percent))

    # Overlaps with a common leader bound the overlap of two sets.
    answers = compared.select(F.col("a").alias("leader"), F.col("b").alias("doc_id"), F.col("size_a").alias("leader_size"), "common")
    first = answers.select("leader", "leader_size", F.col("doc_id").alias("a"), F.col("common").alias("with_a"))
    second = answers.select("leader", F.col("doc_id").alias("b"), F.col("common").alias("with_b"))
    least = F.col("with_a") + F.col("with_b") - F.col("leader_size")
    most = F.least("with_a", "with_b") + F.least(F.col("size_a") - F.col("with_a"), F.col("size_b") - F.col("with_b"))
    bounds = met.join(first, "a").join(second, ["leader", "b"]).groupBy("a", "b").agg(F.max(least).alias("least"), F.min(most).alias("most"))
    derived = materialize(met.join(bounds, ["a", "b"], "left").withColumn("needed", _needed(F.col("size_a"), F.col("size_b"), percent)))
    unsure = derived.where("least is null or (least < needed and most >= needed)").select("a", "b", "size_a", "size_b")
    more = _overlaps(unsure, docs, length).where(link).select("a", "b")

    firsts = filled.groupBy("set_id", "size").agg(F.min("doc_id").alias("a"))
    copies = filled.join(firsts, ["set_id", "size"]).where("doc_id <> a").select("a", F.col("doc_id").alias("b"))
    # What each group found so far stands for its links.
    found = groups.select(F.col("smallest").alias("a"), F.col("id").alias("b"))
    reached = connected(found.unionByName(derived.where("least >= needed").select("a", "b")).unionByName(more).unionByName(copies))
    return sets.join(reached, F.col("doc_id") == F.col("id"), "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id"))


def keep_first_of_group(docs: DataFrame, **options) -> DataFrame:
    """Documents without those that are linked to one with a smaller ``doc_id``.

    Rows may share a ``doc_id`` or have none: each is a document of its own, and
    of equal ones any stays, but one with an id before one without.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        groups = linked_groups(docs, **options)
        return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = linked_groups(rows.select(F.col("_row").alias("doc_id"), "text"), **options).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = rows.select("doc_id", "_row").join(groups, "_row").groupBy("component_id").agg(F.min_by("_row", order).alias("_row"))
    return rows.join(first.select("_row"), "_row", "left_semi").select(docs.columns)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups all documents by shared five-word shingles."""
    return linked_groups(read_table(spark, data_dir, "documents"))
