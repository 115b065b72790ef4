"""Find benchmark items inside documents, also where words were changed.

Windows as long as an item are compared with it by SimHash: similar word shingles give
fingerprints that differ in few bits. Split into one block more than bits may differ, two such
fingerprints agree in a whole block, so a join on blocks finds every pair within the radius. The
exact weighted similarity of the shingles then decides.

A window can only be similar to an item if they share a shingle. So windows are laid where a
shared shingle puts them, and text without any is passed over after one lookup per word.

A text shorter than an item is one window as a whole. It has other shingles than the item by its
length alone, so its fingerprint says less. It is compared with each item that shares one of its
first shingles in hash order: as many as two similar texts cannot all differ in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.words import kept

RADIUS = 20
BITS = 64
BROADCAST_SHINGLES = 2_000_000


def word_hashes(text: Column) -> Column:
    """A hash of each word, a run of letters and digits in lower case."""
    return F.transform(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != ""), lambda w: F.xxhash64(w))


def shingles(hashes: Column, size: int) -> Column:
    """A hash of each ``size`` consecutive words; none where there are fewer words."""
    places = F.sequence(F.lit(0), F.size(hashes) - size)
    each = F.transform(places, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(size)]))
    return F.when(F.size(hashes) >= size, each).otherwise(F.array().cast("array<bigint>"))


def simhash(values: Column) -> list[Column]:
    """Sixteen sums that each count four bits over an array of hashes, in 16-bit lanes."""
    lane = F.lit(0x0001000100010001)

    def count(bit: int) -> Column:
        return F.aggregate(values, F.lit(0).cast("bigint"), lambda n, v: n + F.shiftrightunsigned(v, bit).bitwiseAND(lane))

    return [count(b).alias(f"lane{b}") for b in range(16)]


def with_simhash(df: DataFrame, values: str) -> DataFrame:
    """Add ``simhash``: a bit is set in over half of the array's hashes (up to 65,535 of them)."""
    counted = df.select("*", *simhash(F.col(values)))
    bits = F.lit(0).cast("bigint")
    for i in range(BITS):
        count = F.shiftrightunsigned(f"lane{i % 16}", i // 16 * 16).bitwiseAND(F.lit(0xFFFF))
        bit = 1 << i if i < 63 else -(1 << 63)
        bits = bits.bitwiseOR(F.when(count * 2 > F.size(values), F.lit(bit).cast("bigint")).otherwise(F.lit(0).cast("bigint")))
    return counted.withColumn("simhash", bits).drop(*[f"lane{b}" for b in range(16)])


def blocks(simhash: Column, radius: int) -> Column:
    """The fingerprint cut into ``radius`` + 1 blocks: (block, bits)."""
    edges = [round(i * BITS / (radius + 1)) for i in range(radius + 2)]
    return F.array(*[F.struct(F.lit(i).alias("block"),
                              F.shiftrightunsigned(simhash, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("bits"))
                     for i, (a, b) in enumerate(zip(edges, edges[1:]))])


def leading(values: Column, min_similarity: float) -> Column:
    """The least hashes of an array, so many that any array at least so similar has one of them among its own."""
    most = F.size(values) - F.floor(F.size(values) * F.lit(min_similarity)).cast("int") + 1
    return F.array_distinct(F.slice(F.array_sort(values), F.lit(1), most))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared shingles over all, each as often as it occurs."""
    count = lambda values, v: F.size(F.filter(values, lambda x: x == v))
    shared = F.aggregate(F.array_distinct(a), F.lit(0), lambda n, v: n + F.least(count(a, v), count(b, v)))
    return shared / (F.size(a) + F.size(b) - shared)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, min_similarity: float = 0.8,
                      radius: int = RADIUS) -> DataFrame:
    """Per document and benchmark item found in it: doc_id, item_id, similarity (of the best window),
    first_word (where that window starts) and windows (how many match).

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Items of fewer than ``shingle_words`` words
    are found as a whole. A text shorter than an item is compared with it as a whole. Null and empty texts match nothing. Documents with the same id and text count
    once; an item listed twice is found as both. Windows of an item's length at SimHash distance over ``radius`` are not
    compared: at similarity 0.8 that is one pair in thousands, and no exact copy.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("hashes")).where(F.size("hashes") > 0)
    items = items.select("item_id", F.least(F.size("hashes"), F.lit(shingle_words)).alias("k"), F.size("hashes").alias("n_words"), "hashes")
    sizes = [r["k"] for r in items.select("k").distinct().orderBy("k").collect()]
    if not sizes:
        return spark.createDataFrame([], "doc_id bigint, item_id bigint, similarity double, first_word int, windows bigint")
    cut = items.where(F.col("k") == sizes[0]).withColumn("shingles", shingles(F.col("hashes"), sizes[0]))
    for k in sizes[1:]:
        cut = cut.union(items.where(F.col("k") == k).withColumn("shingles", shingles(F.col("hashes"), k)))
    items = spark.read.parquet(kept(with_simhash(cut.drop("hashes"), "shingles"), "benchmark-items"))
    seeds = (items.select("k", "n_words", F.posexplode("shingles").alias("place", "shingle"))
             .groupBy("k", "shingle", "n_words", "place").agg(F.count(F.lit(1)).alias("items")).drop("items"))
    if seeds.count() <= BROADCAST_SHINGLES:
        seeds = F.broadcast(seeds)

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    key = F.xxhash64("text").alias("text_key")
    hashed = texts.select("doc_id", key, word_hashes(F.col("text")).alias("hashes"))
    found = None
    for k in sizes:
        each = hashed.select("doc_id", "text_key", F.size("hashes").alias("words"), F.posexplode(shingles(F.col("hashes"), k)).alias("at", "shingle"))
        hits = each.join(seeds.where(F.col("k") == k), "shingle").select(
            "doc_id", "text_key", "k", "n_words",
            # A window that would leave the text is moved inside it.
            F.greatest(F.lit(0), F.least(F.col("at") - F.col("place"), F.col("words") - F.col("n_words"))).alias("first_word"), "words")
        # A shorter text has too few shingles for some items, even if the item has them all.
        enough = (F.col("words") - (k - 1)) / (F.col("n_words") - (k - 1)) >= min_similarity
        hits = hits.where(enough).drop("words").distinct()
        found = hits if found is None else found.union(hits)
    places = found.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("k", "n_words", "first_word")).alias("places"))
    places = spark.read.parquet(kept(places, "windows"))
    there = places.withColumnsRenamed({"doc_id": "d", "text_key": "t"})
    with_text = (texts.withColumn("text_key", F.xxhash64("text"))
                 .join(there, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("t")))
                 .select("doc_id", "text_key", "places", word_hashes(F.col("text")).alias("hashes")))
    windows = None
    for k in sizes:
        own = with_text.select("doc_id", "text_key", "places", shingles(F.col("hashes"), k).alias("all"))
        cut = F.transform(F.filter("places", lambda p: p["k"] == k), lambda p: F.struct(
            p["n_words"].alias("n_words"), p["first_word"].alias("first_word"),
            F.slice(F.col("all"), p["first_word"] + 1, p["n_words"] - k + 1).alias("shingles")))
        own = own.select("doc_id", "text_key", F.explode(cut).alias("w")).select("doc_id", "text_key", F.lit(k).alias("k"), "w.*")
        windows = own if windows is None else windows.union(own)
    # Block -1 stands for a leading shingle.
    first = F.transform(leading(F.col("shingles"), min_similarity), lambda v: F.struct(F.lit(-1).alias("block"), v.alias("bits")))
    short = F.size("shingles") < F.col("n_words") - F.col("k") + 1
    windows = with_simhash(windows, "shingles").withColumn(
        "b", F.explode(F.when(short, first).otherwise(blocks(F.col("simhash"), radius))))
    known = items.select("item_id", F.col("n_words").alias("item_words"), F.col("shingles").alias("item_shingles"),
                         F.col("simhash").alias("item_simhash"),
                         F.explode(F.concat(blocks(F.col("simhash"), radius), first)).alias("ib"))
    apart = F.col("simhash").bitwiseXOR(F.col("item_simhash"))
    agree = F.transform(F.arrays_zip(blocks(F.col("simhash"), radius).alias("a"), blocks(F.col("item_simhash"), radius).alias("c")),
                        lambda z: z["a"]["bits"] == z["c"]["bits"])
    pairs = windows.join(known, (F.col("n_words") == F.col("item_words")) & (F.col("b") == F.col("ib"))).where(
        (F.col("b.block") == -1) | (F.bit_count(apart) <= radius) & (F.array_position(agree, True) == F.col("b.block") + 1))
    return (pairs.withColumn("similarity", weighted_similarity(F.col("shingles"), F.col("item_shingles")))
            .where(F.col("similarity") >= min_similarity)
            .groupBy("doc_id", "item_id")
            .agg(F.max("similarity").alias("similarity"), F.max_by("first_word", F.struct("similarity", -F.col("first_word"))).alias("first_word"),
                 F.countDistinct("first_word").alias("windows")))
