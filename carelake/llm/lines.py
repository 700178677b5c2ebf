"""Fuzzy line de-duplication over the whole corpus, by DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.components import components
from carelake.session import scratch_path

#: Of so many words of a line, the longest ones, its blocks are made. Chosen by recall, as the tests state it.
WORDS = 12
#: Letters (bytes) in the words of a block, below which one of the line's two longest words belongs to it too.
LETTERS = 12
#: Characters of the pieces in which very long lines are compared first.
PIECE = 100
#: Lines that share a block, above which they are first compared with some of them: LEADS times the square root of their number.
CROWD, LEADS = 16, 0.25
#: Least edit similarity of two linked lines: 1 - edits / length of the longer one.
SIMILARITY = 0.8


def normal(line: Column) -> Column:
    """Lower case, every digit as 0, and one space for all that is neither letter nor digit."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), "[1-9]", "0"), r"[^a-z\p{L}\p{N}]+", " "))


def stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def with_words(lines: DataFrame) -> DataFrame:
    """``lines`` with their ``size`` in characters and the features of their longest ``words``, the longest first: a word's length, then bits of its hash."""
    feature = lambda w: F.shiftleft(F.octet_length(w).cast("long"), 50).bitwiseOR(F.shiftrightunsigned(F.xxhash64(w), 14))
    return lines.withColumns({"size": F.length("text"), "words": F.slice(F.sort_array(F.array_distinct(F.transform(F.split("text", " "), feature)), False), 1, WORDS)})


def blocks() -> Column:
    """The blocks of a SimHash fingerprint of ``words``, of which alike lines share some.

    In their order, and from the last on to the first, every three features make a block, the SimHash of these three: the
    bits that most of them have. An edit changes only the few blocks beside the words that it touches, so others stay equal. Long
    words are rare, so few unlike lines share a block. Lines of up to nine words have blocks of two features. Very many lines
    have the same few short words, so a block of these becomes two, told apart by the line's two longest words.
    """
    at = lambda i: F.get("words", i % F.size("words"))
    letters = lambda *features: sum((F.shiftrightunsigned(f, 50) for f in features[1:]), F.shiftrightunsigned(features[0], 50))
    rare = lambda block, *features: F.when(letters(*features) < LETTERS, F.array(*[block.bitwiseXOR(at(F.lit(k))) for k in (0, 1)])).otherwise(F.array(block))
    two = F.transform("words", lambda a, i: rare(a.bitwiseAND(at(i + 1)), a, at(i + 1)))
    three = F.transform("words", lambda a, i: rare(a.bitwiseAND(at(i + 1).bitwiseOR(at(i + 2))).bitwiseOR(at(i + 1).bitwiseAND(at(i + 2))), a, at(i + 1), at(i + 2)))
    return F.array_distinct(F.flatten(F.when(F.size("words") < 10, two).otherwise(three)))


def near(a: str, b: str) -> Column:
    """Whether two lines can be alike, by their lengths and by the words that they share."""
    size = F.least(f"{a}.size", f"{b}.size") >= SIMILARITY * F.greatest(f"{a}.size", f"{b}.size") - 1e-9
    return size & (3 * F.size(F.array_intersect(f"{a}.words", f"{b}.words")) > F.least(F.size(f"{a}.words"), F.size(f"{b}.words")))


def without_common_start(pairs: DataFrame) -> DataFrame:
    """``pairs`` whose ``words_a`` and ``words_b`` lack the words with which both begin."""
    least = F.least(F.size("words_a"), F.size("words_b"))
    same = F.zip_with(F.slice("words_a", 1, least), F.slice("words_b", 1, least), lambda x, y: x == y)
    first = F.array_position(same, False).cast("int")
    return pairs.withColumn("start", F.when(first > 0, first).otherwise(least + 1)) \
        .withColumns({c: F.slice(c, F.col("start"), F.size(c)) for c in ("words_a", "words_b")}).drop("start")


def differing(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the words in which their ``texts`` (line, text) differ, and the length of the longer text.

    Words with which both lines begin or end need no edits, so only what lies between is left.
    """
    text = texts.select("line", "text")
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few bytes, but much to compute
    both = pairs.distinct().join(text.toDF("a", "text_a"), "a").repartition(tasks, "b").join(text.toDF("b", "text_b"), "b")
    both = both.select("a", "b", F.greatest(F.length("text_a"), F.length("text_b")).alias("longest"),
                       F.split("text_a", " ").alias("words_a"), F.split("text_b", " ").alias("words_b"))
    for _ in range(2):
        both = without_common_start(both).withColumns({c: F.reverse(c) for c in ("words_a", "words_b")})
    rest = lambda words: F.concat(F.array_join(words, " "), F.when(F.size(words) > 0, " ").otherwise(""))
    parts = F.struct("a", "b", "longest", F.floor((1 - SIMILARITY) * F.col("longest") + 1e-9).cast("int").alias("allowed"), "words_a", "words_b",
                     rest("words_a").alias("text_a"), rest("words_b").alias("text_b"))
    return both.select(F.inline(F.array(parts)))  # so that no later filter moves below and computes all this again for each of its uses


def alike(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose ``texts`` (line, text) have the least edit similarity.

    The edits between the parts of two lines, word by word or piece by piece, are at least those between the lines: if they
    are few enough, the lines needn't be compared as a whole.
    """
    both = differing(pairs, texts)
    by_word = F.aggregate(F.zip_with("words_a", "words_b", lambda x, y: F.levenshtein(x, y)), F.lit(0), lambda total, edits: total + edits)  # NULL unless both have as many words
    both = both.select("a", "b", "longest", "allowed", by_word.alias("by_word"), "text_a", "text_b")
    many = F.ceil(F.col("longest") / PIECE).cast("int")
    piece = lambda t, k: F.substring(t, (F.length(t) * k / many).cast("int") + 1, (F.length(t) * (k + 1) / many).cast("int") - (F.length(t) * k / many).cast("int"))
    by_piece = F.aggregate(F.sequence(F.lit(0), many - 1), F.lit(0), lambda total, k: total + F.levenshtein(piece(F.col("text_a"), k), piece(F.col("text_b"), k)))
    few = F.coalesce(F.col("by_word") <= F.col("allowed"), F.lit(False)) | ((F.col("longest") > 10 * PIECE) & (by_piece <= F.col("allowed")))
    # Most alike lines differ in few edits, which are counted faster with less room.
    return both.filter(few | F.expr("levenshtein(text_a, text_b, allowed div 5) >= 0") | F.expr("levenshtein(text_a, text_b, allowed) >= 0")).select("a", "b")


def links(lines: DataFrame, cut) -> DataFrame:
    """Pairs (a, b) of alike lines among distinct ``lines`` (line, size, words); ``cut`` gives the texts of lines.

    Lines that share a block are compared, however many they are, unless they are linked already over others: a group of
    copies with small edits isn't paired out. So all lines of a block are first compared with one of them, then, where very
    many share a block, with some more, the leads, and last with each other.
    """
    place = Window.partitionBy("key")
    met = lines.select("line", F.explode(blocks()).alias("key")).withColumn("n", F.count("*").over(place)).filter("n > 1")
    met = stored(met.join(lines, "line").select("key", "n", F.struct("line", "size", "words").alias("x")), "lines-met")
    apart = F.expr("`group` <> other OR `group` IS NULL OR other IS NULL")

    def compared(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs.filter(near("x", "y")).select(F.least("x.line", "y.line").alias("a"), F.greatest("x.line", "y.line").alias("b")).distinct(), "lines-near")
        return stored(alike(pairs, stored(cut(pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()), "line-texts")), "lines-alike")

    def grouped(found: DataFrame) -> DataFrame:
        """``met`` with the group of lines linked so far."""
        linked = components(found).withColumnRenamed("component", "group")
        return stored(met.join(linked, F.col("x.line") == F.col("node"), "left").select("key", "n", "x", "group"), "lines-grouped")

    first = met.filter("n > 2").groupBy("key").agg(F.min("x").alias("y"))
    found = compared(met.join(first, "key").filter("x.line <> y.line"))
    rest = grouped(found)
    crowded = rest.filter(F.col("n") > CROWD)
    leads = crowded.withColumn("rank", F.row_number().over(place.orderBy("x.line"))).filter((F.col("rank") > 1) & (F.col("rank") <= F.ceil(LEADS * F.sqrt("n"))))
    led = compared(crowded.join(leads.select("key", F.col("x").alias("y"), F.col("group").alias("other")), "key").filter("x.line <> y.line").filter(apart))
    if not led.isEmpty():
        found = found.union(led)
        rest = grouped(found)
    others = rest.select("key", F.col("x").alias("y"), F.col("group").alias("other"))
    return found.union(compared(rest.join(others, "key").filter("x.line < y.line").filter(apart)))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, text, n_lines and n_removed of every row: of each group of alike lines only one occurrence stays.

    Lines are alike if their normal forms are equal, or if they share enough words to meet and
    their edit similarity is at least 0.8, also over a chain of such lines. The occurrence with the smallest key and
    place stays. Lines without letter and digit always stay, a null text stays null, and a row
    without a key keeps its text.
    """
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    # Normalised before the explode, since a filter on normalised lines would move below it and normalise each line twice.
    every = texts.filter("doc IS NOT NULL").select("doc", F.posexplode_outer(F.transform(F.split("text", "\n"), normal)).alias("at", "text")).filter("text <> ''")
    # Two digests stand for a line, so that unlike ones aren't taken for equal in a large corpus.
    seen = stored(with_words(every).select("doc", "at", F.xxhash64("text").alias("line"), F.hash("text").alias("check"), "size", "words"), "lines")
    lines = stored(seen.groupBy("line").agg(F.min(F.struct("doc", "at", "check", "size", "words")).alias("first"), F.count("*").alias("n")), "distinct-lines")

    def cut(some: DataFrame) -> DataFrame:
        """The texts of some lines, from the documents where they occur first."""
        asked = lines.join(some, "line").groupBy("first.doc").agg(F.collect_list(F.struct("line", "first.at")).alias("asked"))
        return texts.join(asked, "doc").select(F.split("text", "\n").alias("all"), F.explode("asked").alias("x")) \
            .select("x.line", normal(F.element_at("all", F.col("x.at") + 1)).alias("text"))

    group = components(links(lines.select("line", "first.size", "first.words"), cut))
    grouped = lines.join(group, lines["line"] == group["node"], "left").select("line", "first", "n", "component").filter("n > 1 OR component IS NOT NULL")
    stays = grouped.groupBy(F.coalesce("component", "line").alias("component")).agg(F.min("first").alias("stays"))
    rule = grouped.withColumn("component", F.coalesce("component", "line")).join(stays, "component").select("line", "first.check", "stays")
    gone = seen.select("doc", "at", "line", "check").join(rule, ["line", "check"]).filter(F.struct("doc", "at") != F.struct("stays.doc", "stays.at")) \
        .groupBy("doc").agg(F.collect_list("at").alias("gone"))
    rows = texts.join(gone, "doc", "left").withColumn("all", F.split("text", "\n"))
    left = F.array_join(F.filter(F.arrays_zip("all", F.sequence(F.lit(0), F.size("all") - 1).alias("at")), lambda x: ~F.array_contains("gone", x["at"]))["all"], "\n")
    return rows.select(F.col("doc").alias(key), F.when(F.col("gone").isNull(), F.col("text")).otherwise(left).alias("text"),
                       F.coalesce(F.size("all"), F.lit(0)).alias("n_lines"), F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_removed"))


def deduplicate_document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that also occur, alike, earlier in the corpus."""
    return drop_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
