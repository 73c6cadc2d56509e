"""Near matches without comparing all pairs: misspelt owner names, and titles that share most of their words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalscope.functions.text import clean_or_null, present, utrim
from goalscope.functions.unicode import bare_letters, nfc
from goalscope.session import materialize

#: A word is a longest run of letters, combining marks and decimal digits.
WORD = r"([\p{L}\p{M}\p{Nd}]+)"
#: A word's titles are dealt out to so many groups, so a frequent word is many tasks' work.
WORD_PARTS = 32


def _shortened(text: Column, deletions: int) -> Column:
    """All texts left after deleting up to ``deletions`` characters."""
    once = lambda t: F.transform(F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))), lambda i: F.concat(F.left(t, i - 1), F.substring(t, i + 1, F.length(t))))
    found = F.array(text)
    for _ in range(deletions):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, once))))
    return found


def owner_typos(latest: DataFrame, roster: DataFrame, edits: int = 2) -> DataFrame:
    """Owners that the roster doesn't know and the roster names at most ``edits`` typing errors away.

    Names are compared without accents, white space and case.  Two names so
    many edits apart become equal after deleting that many characters from
    each at most.  An equi-join on the shortened names finds all candidates, and the exact distance decides.
    """
    people = roster.where(F.col("team").isNotNull()).select(utrim("name").alias("roster_name")).distinct()
    people = materialize(people.withColumn("_bare", bare_letters("roster_name")))
    owners = latest.where(present("owner")).groupBy(utrim("owner").alias("owner")).agg(F.count_distinct(utrim("goal_key")).alias("goals"))
    unknown = materialize(owners.withColumn("_bare", bare_letters("owner")).join(people.select("_bare"), "_bare", "left_anti"))
    keys = lambda names, name: names.select("_bare").distinct().select(F.col("_bare").alias(name), F.explode(_shortened(F.col("_bare"), edits)).alias("_key"))
    near = keys(unknown, "_theirs").join(keys(people, "_ours"), "_key").select("_theirs", "_ours").distinct()
    near = near.withColumn("edits", F.levenshtein("_theirs", "_ours").cast("bigint")).where(F.col("edits") <= edits)
    return unknown.withColumnRenamed("_bare", "_theirs").join(near, "_theirs").join(people.withColumnRenamed("_bare", "_ours"), "_ours").select(
        "owner", "roster_name", "edits", "goals"
    )


def titles_tracked_twice(latest: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of titles that share at least ``threshold`` of their different words, and titles that several goals carry.

    A title's words are ordered by how many titles have them.  Two titles that
    are similar enough share one of their rarest words, so only those few are
    joined.  However many goals carry a title, it is compared once.  A pair
    counts where it meets at the first word of both, so pairs needn't be gathered to tell them apart.
    """
    rows = latest.select(utrim("goal_key").alias("goal_key"), clean_or_null("name").alias("_name")).where("_name is not null").distinct()
    names = rows.select("_name").distinct().withColumn("title", F.lower(nfc("_name")))
    titles = rows.join(names, "_name").groupBy("title").agg(F.count_distinct("goal_key").alias("goals"))
    titles = materialize(titles.withColumn("_words", F.array_distinct(F.regexp_extract_all("title", F.lit(WORD)))).where(F.size("_words") > 0))

    words = titles.select("title", F.explode("_words").alias("_word"))
    common = words.groupBy("_word").agg(F.count(F.lit(1)).alias("_n"))
    ordered = words.join(common, "_word").groupBy("title").agg(F.array_sort(F.collect_list(F.struct("_n", "_word"))).alias("_order"))
    size = F.size("_order")
    # Rounding must not shorten the prefix, so the product is lowered a little first.
    rarest = F.slice("_order", 1, (size - F.ceil(F.lit(threshold) * size - 1e-9) + 1).cast("int"))
    keys = ordered.join(titles.select("title", "goals"), "title").select(
        "title", "goals", size.alias("_size"), F.col("_order._word").alias("_words"), F.posexplode(rarest).alias("_at", "_key")
    )
    # Few short rows make many pairs, so they are dealt out to all tasks.
    tasks = int(latest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = materialize(keys.withColumn("_word", F.col("_key._word")).drop("_key"))
    a, b = (keys.select("_word", *[F.col(c).alias(f"{c.removeprefix('_')}_{x}") for c in ("title", "goals", "_size", "_words", "_at")]) for x in "ab")
    fits = F.least("size_a", "size_b") >= F.lit(threshold) * F.greatest("size_a", "size_b") - 1e-9
    a = a.withColumn("_part", F.pmod(F.xxhash64("title_a"), F.lit(WORD_PARTS))).repartition(tasks, "_word", "_part")
    b = b.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(WORD_PARTS - 1).cast("bigint"))))
    pairs = a.join(b, ["_word", "_part"]).where((F.col("title_a") < F.col("title_b")) & fits)
    # No word before the first common one is shared, which rules most pairs out before their words are compared.
    most = F.least(F.col("size_a") - F.col("at_a"), F.col("size_b") - F.col("at_b"))
    pairs = pairs.where(most * (1 + F.lit(threshold)) >= F.lit(threshold) * (F.col("size_a") + F.col("size_b")) - 1e-9)
    pairs = pairs.withColumn("_shared", F.array_intersect("words_a", "words_b")).where(F.get("_shared", F.lit(0)) == F.col("_word"))
    shared = F.size("_shared")
    pairs = pairs.withColumn("similarity", shared / (F.col("size_a") + F.col("size_b") - shared)).where(F.col("similarity") >= threshold)
    repeated = titles.where("goals > 1").select(
        F.col("title").alias("title_a"), F.col("title").alias("title_b"), F.lit(1.0).alias("similarity"), F.col("goals").alias("goals_a"), F.col("goals").alias("goals_b")
    )
    return pairs.select(repeated.columns).unionByName(repeated)
