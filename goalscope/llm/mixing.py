"""Mixing sources to target weights.

Each source's documents are laid end to end and cut into blocks of equal word
count.  The mix is a number of output shards with a fixed number of slots, one
block each.  Every shard draws how many of its slots each source fills from a
multinomial distribution over the targets.  A source's slots are then mapped
through pseudorandom permutations of its block numbers, one permutation for each
pass over the source, and blocks are joined by number.

Draws scatter around the targets.  Slots that a source drew beyond its quota go
to sources that drew too few, so totals are right to a block and no block is
used more often than the repeat limit allows.  All random choices are hashes of
positions and a seed, so a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goalscope.llm.tables import DOCUMENT_COLUMNS, read_table
from goalscope.llm.text import SPACE, word_count
from goalscope.session import materialize

BLOCK_WORDS = 128
SHARD_SLOTS = 16_384
#: How often a source may be passed over at most.
MOST_REPEATS = 3
#: Weights by place among the source names, repeating.
WEIGHT_CYCLE = (1, 2, 3)
#: A source's documents are summed up in this many groups, so a very large source is many tasks' work.
CHUNKS = 4096
#: Cells that the unit interval is cut into to look up the source of a draw.
DRAW_CELLS = 4096
PERMUTATION_ROUNDS = 16


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHT_CYCLE, repeats: int = MOST_REPEATS) -> DataFrame:
    """Target words for each source: ``source``, ``rank``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``size`` for each document.  Sources in code
    point order, null last, weigh ``weights`` in turn and share all words.  No
    target is above ``repeats`` times its source's size; what that leaves over is
    shared by the others by weight.  The windows see one row for each source.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("rank", F.row_number().over(in_order)).withColumn("weight", turn)
    sources = sources.withColumn("most", F.col("source_size") * F.lit(float(repeats)))
    # In order of the share at which they are full, the words a unit of weight gets
    # if exactly the sources before this one are full.  It peaks where that is true.
    fill = Window.orderBy(F.col("most") / F.col("weight"), "rank")
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = sources.withColumn("level", left / weight_left).withColumn("level", F.max("level").over(everything))
    return level.select("source", "rank", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def permuted(position: Column, size: Column, *seed: Column) -> Column:
    """A pseudorandom permutation of 0 to ``size`` - 1.

    In each round a position and its mirror image around a random point either
    swap or stay, decided by a hash that both share.
    """

    def swap(at: Column, turn: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(turn, *seed), size) - at, size)
        heads = F.pmod(F.xxhash64(F.greatest(at, mirror), turn, *seed), F.lit(2)) == 1
        return F.when(heads, mirror).otherwise(at)

    rounds = F.array(*[F.lit(i).cast("long") for i in range(PERMUTATION_ROUNDS)])
    return F.aggregate(rounds, position.cast("long"), swap)


def _blocks(sized: DataFrame, block_words: int) -> DataFrame:
    """The piece of each document in each block: ``rank``, ``block``, ``doc_id``, ``copy``, ``first_word``, ``n_words``."""
    chunked = sized.where("size > 0").withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(CHUNKS)))
    before = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    chunks = chunked.groupBy("rank", "chunk").agg(F.sum("size").alias("size"))
    chunks = chunks.select("rank", "chunk", before(Window.partitionBy("rank").orderBy("chunk")).alias("chunk_start"))
    placed = chunked.withColumn("start", before(Window.partitionBy("rank", "chunk").orderBy("doc_id", "copy"))).join(chunks, ["rank", "chunk"])
    placed = placed.withColumn("start", F.col("start") + F.col("chunk_start"))
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    pieces = placed.withColumn("block", F.explode(F.sequence(first, last)))
    begin = F.greatest(F.col("start"), F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    return pieces.select("rank", "block", "doc_id", "copy", (begin - F.col("start")).alias("first_word"), (end - begin).alias("n_words"))


def _slots(sources: DataFrame, shard_slots: int, seed: int) -> DataFrame:
    """Which block fills each slot: ``shard``, ``rank``, ``pass``, ``block``.  ``sources`` has ``blocks`` and ``quota``."""
    everything = Window.partitionBy()
    upto = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    shares = sources.where("quota > 0").withColumn("high", F.sum("quota").over(upto)).withColumn("all", F.sum("quota").over(everything))
    shares = shares.withColumn("low", F.col("high") - F.col("quota"))
    shards = shares.groupBy().agg(F.max("all").alias("all")).where("all > 0").select(
        "all", F.explode(F.sequence(F.lit(0), F.floor((F.col("all") - 1) / shard_slots))).alias("shard")
    )
    slots = shards.repartition("shard").withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.least(F.lit(shard_slots), F.col("all") - F.col("shard") * shard_slots) - 1))
    )
    drawn = slots.withColumn("draw", F.pmod(F.xxhash64("shard", "slot", F.lit(seed)), F.col("all")))
    cell = lambda c: F.floor(c * F.lit(float(DRAW_CELLS)) / F.col("all"))
    cells = shares.withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high") - 1)))).select("cell", "rank", "low", "high")
    # Spark takes rows made from a few for few, so it is told which side of a join to send around.
    counts = (
        drawn.withColumn("cell", cell(F.col("draw"))).join(F.broadcast(cells), "cell").where("draw >= low and draw < high")
        .groupBy("shard", "rank").agg(F.count("*").alias("n"))
    )
    counts = materialize(counts)

    # A source's slots are numbered shard by shard; numbers from its quota on are surplus.
    running = Window.partitionBy("rank").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
    drawn_totals = sources.join(counts.groupBy("rank").agg(F.sum("n").alias("drawn")), "rank", "left").fillna(0, ["drawn"])
    over, short = F.greatest(F.col("drawn") - F.col("quota"), F.lit(0)), F.greatest(F.col("quota") - F.col("drawn"), F.lit(0))
    totals = drawn_totals.withColumn("over_start", F.sum(over).over(upto) - over).withColumn("short_start", F.sum(short).over(upto) - short)
    totals = materialize(totals)
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = counts.withColumn("end", F.sum("n").over(running)).withColumn("first", F.col("end") - F.col("n"))
    ranges = ranges.join(totals.select("rank", "quota", "blocks", "over_start"), "rank").repartition(tasks, "shard", "rank")
    own = ranges.where("first < quota").select("shard", "rank", "blocks", F.explode(F.sequence("first", F.least("end", "quota") - 1)).alias("number"))
    spare = ranges.where("end > quota").select(
        "shard", F.explode(F.sequence(F.greatest("first", "quota") - F.col("quota"), F.col("end") - F.col("quota") - 1)).alias("surplus"), "over_start"
    ).select("shard", (F.col("over_start") + F.col("surplus")).alias("spare"))
    gaps = totals.where(short > 0).select("rank", "blocks", "drawn", "short_start", F.explode(F.sequence(F.lit(0), short - 1)).alias("gap")).select(
        "rank", "blocks", (F.col("drawn") + F.col("gap")).alias("number"), (F.col("short_start") + F.col("gap")).alias("spare")
    )
    filled = own.unionByName(spare.hint("merge").join(gaps, "spare").select("shard", "rank", "blocks", "number"))
    ready = filled.withColumn("pass", F.floor(F.col("number") / F.col("blocks")))
    block = permuted(F.col("number") % F.col("blocks"), F.col("blocks"), F.col("rank"), F.col("pass"), F.lit(seed))
    return ready.select("shard", "rank", "pass", block.alias("block"))


def _number_copies(rows: DataFrame) -> DataFrame:
    """Adds ``copy``, which numbers the rows that share ``doc_id`` and ``source`` from 0, by ``text_hash``."""
    alike = Window.partitionBy("doc_id", "source").orderBy("text_hash", "size")
    return rows.withColumn("copy", F.row_number().over(alike) - 1)


def _mix(sizes: DataFrame, weights: tuple[int, ...] = WEIGHT_CYCLE, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """As ``mix_sources``, from materialized ``doc_id``, ``source``, ``copy`` and ``size``; both tables have ``copy`` too."""
    targets = materialize(source_targets(sizes, weights))
    blocks = F.ceil(F.col("source_size") / block_words)
    quota = F.least(F.round(F.col("target") * blocks / F.greatest("source_size", F.lit(1))).cast("long"), blocks * MOST_REPEATS)
    sources = targets.select("rank", blocks.alias("blocks"), quota.alias("quota"))
    named = targets.withColumnRenamed("source", "name")
    sized = sizes.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    # Slots and blocks grow with the words, so neither side may go to the driver.
    spans = _slots(sources, shard_slots, seed).hint("merge").join(_blocks(sized, block_words), ["rank", "block"])
    return sized.drop("rank"), spans.join(targets.select("rank", "source"), "rank").drop("rank")


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHT_CYCLE, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes with their source's target, and the mix as spans of words.

    The first table has ``doc_id``, ``source``, ``size``, ``source_size`` and
    ``target``; the second ``shard``, ``pass``, ``block``, ``source``, ``doc_id``,
    ``first_word`` and ``n_words``, one row for each piece of a document in a slot.
    Rows that share a ``doc_id`` and ``source`` count as one document of their
    joint size.  Null and empty texts have no words and are never drawn, an empty
    table gives an empty mix, a null source is a source, other columns are ignored.
    """
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sizes = materialize(sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size")).withColumn("copy", F.lit(0)))
    sized, spans = _mix(sizes, weights, block_words, shard_slots, seed)
    return sized.drop("copy"), spans.drop("copy")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: a row for each pass that took words of a document.

    A pass that took all of a document has its text unchanged; otherwise its text
    is the blocks taken, in their order.  ``doc_id`` repeats for each pass.
    Each row is a document of its own here, also if its ``doc_id`` is null or repeats.
    """
    rows = docs.select(DOCUMENT_COLUMNS).withColumns({"size": word_count(F.col("text")), "text_hash": F.xxhash64("text")})
    sizes = materialize(_number_copies(rows.select("doc_id", "source", "size", "text_hash")).drop("text_hash"))
    # Whole texts are only numbered, and so dealt out once more, if there is anything to tell apart.
    rows = rows.withColumn("copy", F.lit(0)) if sizes.where("copy > 0").isEmpty() else _number_copies(rows)
    _, spans = _mix(sizes, **options)
    taken = spans.groupBy("doc_id", "source", "copy", "pass").agg(
        F.sum("n_words").alias("taken"), F.array_sort(F.collect_list(F.struct("first_word", "n_words"))).alias("spans")
    )
    taken = taken.groupBy(F.col("doc_id").alias("from_id"), F.col("source").alias("from"), F.col("copy").alias("from_copy")).agg(F.collect_list(F.struct("taken", "spans")).alias("passes"))
    same = F.col("doc_id").eqNullSafe(F.col("from_id")) & F.col("source").eqNullSafe(F.col("from")) & (F.col("copy") == F.col("from_copy"))
    joined = rows.join(taken, same).withColumn("one", F.explode("passes"))
    # Each word with the white space behind it; white space before the first word is a piece of its own.
    pieces = F.split("text", f"(?<=[{SPACE}])(?=[^{SPACE}])")
    lead = F.when(F.col("text").rlike(f"^[{SPACE}]"), 1).otherwise(0)

    def cut(words: Column) -> Column:
        return F.array_join(F.flatten(F.transform("one.spans", lambda s: F.slice(words, (s["first_word"] + 1 + lead).cast("int"), s["n_words"].cast("int")))), "")

    text = F.when(F.col("one.taken") == F.col("size"), F.col("text")).otherwise(F.element_at(F.transform(F.array(pieces), cut), 1))
    return joined.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(DOCUMENT_COLUMNS)


def mixture_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all documents takes, beside its source's target."""
    sizes, spans = mix_sources(read_table(spark, data_dir, "documents"))
    taken = spans.groupBy("doc_id", F.col("source").alias("from")).agg(F.sum("n_words").alias("taken"))
    joined = sizes.join(taken, (sizes["doc_id"] == taken["doc_id"]) & sizes["source"].eqNullSafe(taken["from"]), "left")
    return joined.select(sizes["doc_id"], "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source")
