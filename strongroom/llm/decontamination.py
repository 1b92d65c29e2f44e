"""Finds benchmark passages in documents: a prefix-filtered join with exact checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.llm.words import NON_ALNUM, ascii_lower, bind, split_words
from strongroom.plans.stored import stored

WINDOW_WORDS = 13
#: Postings, of about 100 bytes each, up to which every task gets them all; beyond, the documents' words go to them.
SENT_POSTINGS = 500_000


def _postings(items: DataFrame, uses: DataFrame, window: int) -> DataFrame:
    """The rarest word of every window of every item, with what must stand beside it.

    A document that holds a window holds its rarest word, so these words are the
    whole prefix a candidate search needs. Ties go to the longer word; words that no
    document has are rarest, and lead nowhere. Returns `word`, `item`, `place`, the
    `following` word (or the one `before`, if the window ends there), the item's length
    `n` and the windows meant, which begin between `low` and `high`.
    """
    placed = items.select("item", "n", F.posexplode("item_words").alias("place", "word"))
    counted = placed.join(uses, "word", "left").withColumn("uses", F.coalesce("uses", F.lit(0)))
    in_order = Window.partitionBy("item").orderBy("place")
    beside = counted.withColumns({"before": F.lag("word").over(in_order), "following": F.lead("word").over(in_order)})
    rarest = F.min(F.struct("uses", (-F.length("word")).alias("shorter"), "word", "place", "before", "following")).over(in_order.rowsBetween(0, window - 1))
    windows = beside.select("item", "place", "n", rarest.alias("rarest")).where(F.col("place") <= F.greatest(F.col("n") - window, F.lit(0)))
    last = F.col("rarest.place") == F.least(F.col("place") + window, F.col("n")) - 1
    return (windows.select("item", "n", "rarest.word", F.col("place").alias("start"), F.col("rarest.place").alias("place"),
                           F.when(last & (F.col("rarest.place") > F.col("place")), F.col("rarest.before")).alias("before"),
                           F.when(~last, F.col("rarest.following")).alias("following"))
            .groupBy("item", "n", "word", "place", "before", "following").agg(F.min("start").alias("low"), F.max("start").alias("high")))


def _matched(words: Column, alignment: Column, window: int) -> Column:
    """Starts in the document of the item's windows that stand at this alignment."""
    item, shift = alignment["item_words"], alignment["shift"]
    length = F.least(F.size(item), F.lit(window))
    equal = F.transform(item, lambda w, i: F.coalesce(F.get(words, i + shift) == w, F.lit(False)))
    return bind(equal, lambda same: F.transform(
        F.filter(F.sequence(F.lit(0), F.size(item) - length),
                 lambda i: F.forall(F.sequence(i, i + length - 1), lambda k: F.get(same, k))),
        lambda i: i + shift))


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id",
                       text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
                       carried: tuple[str, ...] = ()) -> DataFrame:
    """How far each document repeats benchmark items, word for word.

    Words are runs of letters, digits and non-ASCII characters with A-Z lower-cased. A
    window is `window` consecutive words of an item, or a shorter item as a whole.
    Returns per document the id, `n_words`, `n_hit` (words inside any occurrence of a
    window), `n_items`, `item_ids`, `items_sha256` (of the sorted, comma-joined item
    ids) and `contaminated` (hits make up 5 % of the words or more), then the `carried`
    columns as they are.

    NULL or empty texts have no words and are clean; items without words or without an
    id are ignored. Repeated documents are judged alike, repeated items count once.
    Other columns are ignored. Candidates are alignments of a document with an item: the
    rarest word of a window and its neighbour agree, and the document is long enough for
    the window there. Every one is checked on the whole texts.
    """
    words_of = lambda text: split_words(ascii_lower(text), NON_ALNUM)
    items = stored(items.where(F.col(item_id_col).isNotNull())
                   .select(F.col(item_id_col).cast("string").alias("item_id"), words_of(F.col(item_text_col)).alias("item_words"))
                   .where(F.size("item_words") > 0).distinct()
                   .select("*", F.size("item_words").alias("n"), F.xxhash64("item_id", "item_words").alias("item")),
                   "benchmark-items")
    known = stored(items.select(F.explode("item_words").alias("word")).distinct(), "benchmark-words")
    split = docs.select(F.col(id_col).alias("doc"), words_of(F.col(text_col)).alias("words"))
    uses = split.select(F.explode("words").alias("word")).join(known, "word", "left_semi").groupBy("word").agg(F.count("*").alias("uses"))
    postings = stored(_postings(items, uses, window), "benchmark-postings")
    if postings.count() <= SENT_POSTINGS:
        postings = F.broadcast(postings)

    beside = F.transform("words", lambda w, i: F.struct(w.alias("word"), F.get("words", i - 1).alias("prior"), F.get("words", i + 1).alias("next")))
    placed = split.select("doc", F.size("words").alias("n_words"), F.posexplode(beside).alias("at", "here")).select("doc", "n_words", "at", "here.*")
    shift = F.col("at") - F.col("place")
    agree = lambda told, seen: F.col(told).isNull() | (F.col(told) == F.col(seen))
    room = F.greatest("low", -shift) <= F.least(F.col("high"), F.col("n_words") - F.least(F.col("n"), F.lit(window)) - shift)
    found = (placed.join(postings, "word").where(agree("before", "prior") & agree("following", "next") & room)
             .select("doc", "item", shift.alias("shift")).distinct())
    aligned = stored(found.join(items.select("item", "item_id", "item_words"), "item")
                     .groupBy("doc").agg(F.collect_list(F.struct("item_id", "item_words", "shift")).alias("alignments")),
                     "benchmark-alignments").withColumnRenamed("doc", "aligned_doc")

    # Texts are smaller than their words, so they are split after the join; a shuffle join at every size.
    length = lambda a: F.least(F.size(a["item_words"]), F.lit(window))
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"), F.struct(F.lit(0), *carried).alias("carried"))
    checked = (texts.join(aligned.hint("merge"), F.col("doc").eqNullSafe(F.col("aligned_doc")), "left")
               .select("doc", "carried", "alignments", words_of(F.col("text")).alias("words"))
               .select("doc", "carried", F.size("words").cast("long").alias("n_words"), F.when(
                   F.col("alignments").isNotNull(),
                   bind(F.col("words"), lambda words: F.filter(
                       F.transform("alignments", lambda a: F.struct(
                           a["item_id"].alias("item_id"), length(a).alias("length"), _matched(words, a, window).alias("starts"))),
                       lambda m: F.size(m["starts"]) > 0))).alias("matches")))
    hit = F.array_distinct(F.flatten(F.transform("matches", lambda m: F.flatten(
        F.transform(m["starts"], lambda i: F.sequence(i, i + m["length"] - 1))))))
    item_ids = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    none = F.array().cast("array<string>")
    counted = checked.select(
        F.col("doc").alias(id_col), "n_words", "carried",
        F.when(F.col("matches").isNull(), 0).otherwise(F.size(hit)).cast("long").alias("n_hit"),
        F.coalesce(item_ids, none).alias("item_ids"))
    return counted.select(
        id_col, "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), "item_ids",
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        *[F.col("carried")[c].alias(c) for c in carried])
