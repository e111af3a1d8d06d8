"""Exact distinct partner counts for overlapping groups, avoiding pair explosion in large groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.text import holds
from tenderlens.operators.joins import join_lookup
from tenderlens.storage.workspace import materialize

# Pairs are enumerated for groups up to this size; larger groups are counted with bitmaps.
MAX_SMALL_GROUP_SIZE = 32

# Members of more than this many large groups fall back to pair enumeration, which bounds the
# size of each collected array of groups.
MAX_LARGE_GROUPS = 256

# Target number of join output rows per block when salting a group.
BLOCK_ROWS = 200_000


def partner_counts(
    members: DataFrame,
    max_small_size: int = MAX_SMALL_GROUP_SIZE,
    max_large_groups: int = MAX_LARGE_GROUPS,
) -> DataFrame:
    """Count distinct `partners` per `member` that has any, given distinct (`group`, `member`) rows.

    The thresholds only select pair enumeration or bitmap counting; the result is always exact.
    """
    sizes = (
        members.groupBy("group")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    members = materialize(join_lookup(members, sizes, "group"))
    is_large = F.col("size") > max_small_size
    if members.filter(is_large).isEmpty():
        pairs = _enumerate_pairs(members.withColumn("counted", F.lit(False)))
        return pairs.groupBy("member").agg(F.count("*").alias("partners"))

    counts = members.groupBy("member").agg(F.count_if(is_large).alias("large_groups"))
    use_bitmap = is_large & (F.col("large_groups") <= max_large_groups)
    members = materialize(
        join_lookup(members, counts, "member").withColumn("counted", use_bitmap)
    )
    groups = F.sort_array(F.collect_list(F.struct("size", "group")), asc=False)["group"]
    member_groups = materialize(
        members.filter("counted").groupBy("member").agg(groups.alias("own"))
    )
    non_bitmap_pairs = (
        _enumerate_pairs(members)
        .transform(join_lookup, member_groups, "member", "left")
        .transform(
            join_lookup, member_groups.toDF("partner", "theirs"), "partner", "left"
        )
        .filter(~holds(F.arrays_overlap("own", "theirs")))
    )
    return (
        _compute_union_sizes(member_groups)
        .select("member", (F.col("reach") - 1).alias("partners"))
        .union(non_bitmap_pairs.select("member", F.lit(1)))
        .groupBy("member")
        .agg(F.sum("partners").alias("partners"))
    )


def _enumerate_pairs(members: DataFrame) -> DataFrame:
    """Return distinct (`member`, `partner`) pairs sharing a group where either is not `counted`."""
    partners = members.filter(~F.col("counted")).select(
        "group", F.col("member").alias("partner")
    )
    pairs = members.join(partners, "group").filter(F.col("member") != F.col("partner"))
    reversed_pairs = pairs.filter("counted").select("partner", "member")
    return pairs.select("member", "partner").union(reversed_pairs).distinct()


def _compute_union_sizes(members: DataFrame) -> DataFrame:
    """Compute the size of the union of each member's large groups (`own`, sorted largest first).

    Members with the same groups form an equivalence class and get adjacent bit indexes (`seat`).
    Each group is a sparse bitmap of non-zero 64-bit words. A class's union size is the cardinality
    of its largest group, computed once per group, plus the additional bits set by its other groups.
    """
    index = F.col("seat")
    word = F.shiftright("seat", 6).alias("word")
    bits = F.col("bits")
    ordered = members.repartitionByRange("own", "member").sortWithinPartitions(
        "own", "member"
    )
    indexed = materialize(ordered.withColumn("seat", F.monotonically_increasing_id()))
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (index % 64).cast("int")
    )
    memberships = indexed.withColumn("group", F.explode("own"))
    bitmaps = materialize(
        memberships.groupBy("group", word).agg(F.bit_or(bitmask).alias("bits"))
    )
    classes = materialize(indexed.groupBy("own").agg(F.min(index).alias("class")))

    largest = F.col("own")[0].alias("largest")
    other_groups = classes.select(
        "class", largest, F.explode(F.slice("own", 2, F.size("own")))
    )
    base_bitmaps = bitmaps.toDF("largest", "word", "taken")
    extra_counts = (
        _join_in_blocks(other_groups.withColumnRenamed("col", "group"), bitmaps)
        .groupBy("class", "largest", "word")
        .agg(F.bit_or(bits).alias("bits"))
        .join(base_bitmaps, ["largest", "word"], "left")
        .select(
            "class", F.bit_count(bits.bitwiseAND(F.bitwise_not(F.zeroifnull("taken"))))
        )
    )
    sizes = base_bitmaps.groupBy("largest").agg(
        F.sum(F.bit_count("taken")).alias("seats")
    )
    base = join_lookup(classes.select("class", largest), sizes, "largest").select(
        "class", "seats"
    )
    union_sizes = (
        base.union(extra_counts).groupBy("class").agg(F.sum("seats").alias("reach"))
    )
    return join_lookup(members, classes.join(union_sizes, "class"), "own")


def _join_in_blocks(classes: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Run a salted join on `group`, sizing partitions by output rows, which Spark can't predict."""
    counts, words = (df.groupBy("group").count() for df in (classes, bitmaps))
    blocks = F.least(
        "count", F.ceil(F.col("count") * F.col("words") / BLOCK_ROWS)
    ).alias("blocks")
    sizes = materialize(
        counts.join(words.toDF("group", "words"), "group").select("group", blocks)
    )
    num_partitions = sizes.agg(F.sum(F.col("blocks") - 1)).first()[0] or 0
    num_partitions += int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    class_salt = F.pmod(F.xxhash64("class"), "blocks") + 1
    all_salts = F.explode(F.sequence(F.lit(1), "blocks"))
    left, right = (
        join_lookup(df, sizes, "group").withColumn("block", salt).drop("blocks")
        for df, salt in ((classes, class_salt), (bitmaps, all_salts))
    )
    key = ["group", "block"]
    return left.repartition(num_partitions, *key).join(
        right.repartition(num_partitions, *key), key
    )
