"""Mixing sources to target weights, by DataFrame operations only.

Each source is one long run of words, cut into blocks of fixed length. Output shards have a
fixed number of slots; one pseudorandom permutation deals the slots of all sources to the
shards, so a shard's counts by source are a multinomial draw whose totals come out exactly.
A second permutation, one for each source and pass, says which block fills which slot.
Permutations are arithmetic on indexes: nothing is sorted, and reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.session import materialize

SPACE = r"[ \t-\r]"
WEIGHTS = (3, 1, 2)
BLOCK = 512
SLOTS = 1024
_CHUNK = 4096


def n_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def permuted(i: Column, n: Column, *salt: Column) -> Column:
    """Where index ``i`` of 0..n-1 goes in a pseudorandom permutation chosen by ``salt``; ``n`` is below 2**40.

    Each round mixes the bits of the indexes below the largest power of two in ``n``, a
    one-to-one map of these among themselves, and then turns the whole range by an offset.
    """
    bits = F.length(F.bin(n)) - 1
    low = F.expr("1L") * F.pow(F.lit(2.0), bits).cast("long")
    key = lambda r, part, size: F.pmod(F.xxhash64(*salt, r, F.lit(part)), F.lit(size))

    def turn(x: Column, r: Column) -> Column:
        spread = F.pmod(x * (key(r, 0, 1 << 20) * 2 + 1) + key(r, 1, 1 << 40), low)
        folded = spread.bitwiseXOR((spread / F.pow(F.lit(2.0), F.floor(bits / 2) + 1)).cast("long"))
        return F.pmod(F.when(x < low, folded).otherwise(x) + F.pmod(key(r, 2, 1 << 40), n), n)

    return F.aggregate(F.array(*(F.lit(r) for r in range(5))), i.cast("long"), turn)


def source_targets(sized: DataFrame, share: float, cap: float, weights=WEIGHTS) -> DataFrame:
    """A row for each source of ``sized`` (source, size): rank, source_size and target.

    Sources in code point order, null last, weigh ``weights``, repeating. Together they get
    ``share`` times all words by weight, but none more than ``cap`` times its own; what that
    leaves over goes to the others by weight. One row for each source is all this works on.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    sources = (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("rank", F.row_number().over(named) - 1)
        .withColumn("_weight", weight)
        .withColumn("_full", cap * F.col("source_size"))
    )
    # Those that fill up first come first; the level is what a unit of weight gets after them.
    filling = Window.orderBy(F.col("_full") / F.col("_weight"), "rank")
    every = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.coalesce(F.sum("_full").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (share * F.sum("source_size").over(every) - full) / F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumn("_level", level)
        .withColumn("_level", F.min(F.when(F.col("_level") <= F.col("_full") / F.col("_weight"), F.struct(F.col("_full") / F.col("_weight"), "rank", "_level"))).over(every)["_level"])
        .select("source", "rank", "source_size", F.least("_full", F.coalesce(F.col("_level") * F.col("_weight"), "_full")).alias("target"))
    )


def plan_mixture(documents: DataFrame, share: float = 1.5, cap: float = 2.0, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """(pieces, targets): which words of which document fill which slot of the mix, and the plan by source.

    ``documents`` has doc_id, text and source. Pieces have doc_id, size, source_size, target,
    shard, slot, first (offset of the piece in the document) and words; a document of which
    nothing is taken has one row with null slots and 0 words. Repeated rows of one doc_id are
    separate documents. An empty table gives empty results.
    """
    sized = materialize(documents.select("doc_id", "source", n_words(F.col("text")).alias("size"), F.xxhash64("text").alias("_tie")))
    targets = materialize(source_targets(sized, share, cap))

    # Offsets of the documents within their source: sums within buckets, then over bucket totals.
    n_buckets = int(4 * sized.count() ** 0.5) + 1
    sized = sized.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "_tie"), F.lit(n_buckets)))
    before = Window.orderBy("_bucket").partitionBy("source").rowsBetween(Window.unboundedPreceding, -1)
    totals = sized.groupBy("source", "_bucket").agg(F.sum("size").alias("_total"))
    totals = totals.withColumn("_base", F.coalesce(F.sum("_total").over(before), F.lit(0)))
    known = totals.alias("t").join(targets.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source"))).select(
        F.col("t.source").alias("_source"), F.col("_bucket").alias("_b"), "_base", "rank", "source_size", "target"
    )
    within = Window.partitionBy("_bucket", "source").orderBy("doc_id", "_tie").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.repartition("_bucket")
        .withColumn("_start", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(known, (F.col("_bucket") == F.col("_b")) & F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_start", F.col("_start") + F.col("_base"))
    )
    touched = F.when(F.col("size") > 0, F.expr(f"sequence(_start div {BLOCK}, (_start + size - 1) div {BLOCK})"))
    offset = F.col("block") * BLOCK
    pieces = placed.select("doc_id", "_tie", "rank", "size", "source_size", "target", "_start", F.explode_outer(touched).alias("block")).select(
        "doc_id", "_tie", "rank", "size", "source_size", "target", "_start", "block",
        (F.greatest("_start", offset) - offset).alias("_from"), (F.least(F.col("_start") + F.col("size"), offset + BLOCK) - offset).alias("_to"),
    )
    filled = _slots(targets, seed).withColumnsRenamed({"rank": "_r", "block": "_k"})
    # A few rows unfold into all slots, which Spark doesn't foresee: without the hint it would broadcast them.
    joined = pieces.join(filled.hint("merge"), (F.col("rank") == F.col("_r")) & (F.col("block") == F.col("_k")), "left")
    words = F.greatest(F.least("_to", F.coalesce("_take", F.lit(0))) - F.col("_from"), F.lit(0))
    return joined.select(
        "doc_id", "_tie", "size", "source_size", "target", "shard", "slot",
        (F.col("block") * BLOCK + F.col("_from") - F.col("_start")).alias("first"), words.alias("words"),
    ), targets


def _slots(targets: DataFrame, seed: int) -> DataFrame:
    """The slots of the mix: rank and block of the source, words to take from the block's start, shard and slot.

    A source goes through its blocks again and again, in another order each time and with the
    shorter last block at the end, until its target is met; the last block taken is cut.
    """
    want = F.round("target").cast("long")
    a_pass = F.ceil(F.col("source_size") / BLOCK)
    rest = want % F.greatest("source_size", F.lit(1))
    count = F.when(F.col("source_size") > 0, F.floor(want / F.col("source_size")) * a_pass + F.ceil(rest / BLOCK)).otherwise(0)
    order = Window.orderBy("rank")
    plan = targets.select("rank", "source_size", want.alias("_want"), a_pass.alias("_blocks"), count.cast("long").alias("_slots"))
    plan = plan.withColumn("_first", F.sum("_slots").over(order) - F.col("_slots")).withColumn("_all", F.sum("_slots").over(Window.partitionBy()))
    chunks = plan.where("_slots > 0").withColumn("_chunk", F.explode(F.expr(f"sequence(0L, _slots - 1, {_CHUNK}L)")))
    parts = 1 + int((targets.agg(F.sum("target")).first()[0] or 0) // (BLOCK * _CHUNK * 8))
    each = chunks.repartition(parts, "rank", "_chunk").withColumn("_i", F.explode(F.expr(f"sequence(_chunk, least(_chunk + {_CHUNK}, _slots) - 1)")))
    turn, at = F.floor(F.col("_i") / F.col("_blocks")), F.col("_i") % F.col("_blocks")
    whole = F.floor(F.col("source_size") / BLOCK)
    block = F.when(at < whole, permuted(at, F.greatest(whole, F.lit(1)), F.col("rank"), turn, F.lit(seed))).otherwise(at)
    place = permuted(F.col("_first") + F.col("_i"), F.col("_all"), F.lit(seed), F.lit("shards"))
    left = F.col("_want") - turn * F.col("source_size") - at * BLOCK
    return each.select(
        "rank", block.alias("block"), F.least(left, F.lit(BLOCK)).alias("_take"), F.floor(place / SLOTS).alias("shard"), (place % SLOTS).alias("slot")
    )


def mixture_texts(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: doc_id, source, shard, slot, first, words and the text of each piece.

    Joined by shard, slot and first within a source's block, pieces give the training
    stream. A piece keeps the white space that follows its words.
    """
    pieces, _ = plan_mixture(documents, **options)
    taken = pieces.where("words > 0").select(F.col("doc_id").alias("_id"), "_tie", "shard", "slot", "first", "words")
    texts = documents.select("doc_id", "source", "text", F.xxhash64("text").alias("_digest"))
    parts = F.split(F.regexp_replace("text", rf"^{SPACE}+", ""), r"(?<=[ \t-\r])(?=[^ \t-\r])")
    return (
        texts.join(taken.groupBy("_id", "_tie").agg(F.collect_list(F.struct("shard", "slot", "first", "words")).alias("_taken")), (F.col("doc_id") == F.col("_id")) & (F.col("_digest") == F.col("_tie")))
        .select("doc_id", "source", parts.alias("_parts"), "_taken")
        .select("doc_id", "source", F.explode(F.expr(
            "transform(_taken, t -> struct(t.shard, t.slot, t.first, t.words, array_join(slice(_parts, int(t.first + 1), int(t.words)), '') AS text))"
        )).alias("_piece"))
        .select("doc_id", "source", "_piece.*")
    )
