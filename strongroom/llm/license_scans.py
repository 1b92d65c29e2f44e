"""Finds licence statements in documents through a positional index of rare words."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.llm.words import NON_ALNUM, ascii_lower, bind, split_words

#: Names whose every mention counts, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label, a passage of the licence or its notice, and a phrase that must also be present.
TEMPLATES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    ("apache", "licensed under the apache license version 2 0 you may not use this file except in compliance with the license", "apache license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "general public license"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee is hereby granted"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    ("cc-by", "licensed under cc by 4 0", "cc by"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
)

RARE_WORDS = 8
LEAST_SHARE = 0.75


def _places(words: Column, phrase: str) -> Column:
    """Where the phrase's words stand consecutively."""
    parts = phrase.split()
    at = lambda i: reduce(lambda a, b: a & b, (F.coalesce(F.get(words, i + k) == p, F.lit(False)) for k, p in enumerate(parts)))
    return F.filter(F.transform(words, lambda _, i: i), at)


def _template_labels(docs: DataFrame, templates, rare_words: int, least_share: float) -> DataFrame:
    """`(doc, label, share)` of the templates that documents hold."""
    spark = docs.sparkSession
    rows = [(k, label, key, place, word) for k, (label, passage, key) in enumerate(templates) for place, word in enumerate(passage.split())]
    index = spark.createDataFrame(rows, "template int, label string, key string, place int, word string")

    text = F.coalesce(F.col("text"), F.lit(""))
    seen = (docs.select(F.explode(F.array_distinct(split_words(ascii_lower(text), NON_ALNUM))).alias("word"))
            .join(F.broadcast(index.select("word").distinct()), "word").groupBy("word").agg(F.count("*").alias("docs")))
    # One row for each distinct word of the templates, however many documents there are.
    frequency = {r.word: r.docs for r in seen.collect()}
    rare = []
    for k in range(len(templates)):
        own = {r[4] for r in rows if r[0] == k}
        best = sorted(own, key=lambda w: (frequency.get(w, 0), w))[:rare_words]
        rare += [(*r, len(best)) for r in rows if r[0] == k and r[4] in best]
    postings = spark.createDataFrame(rare, "template int, label string, key string, place int, word string, n_rare int")

    # A key phrase is mandatory, so a text without any key's longest word has no licence.
    stems = sorted({max(key.split(), key=len) for _, _, key in templates})
    likely = docs.where(text.rlike(r"(?i)" + "|".join(stems)))
    keyed = likely.select("doc", split_words(ascii_lower(text), NON_ALNUM).alias("words")).select(
        "doc", "words", F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias("joined"))
    keys = F.array(*(F.when(F.contains("joined", F.lit(f" {k} ")), k) for k in sorted({t[2] for t in templates})))
    placed = keyed.select("doc", F.array_compact(keys).alias("keys"), "words").where(F.size("keys") > 0).select(
        "doc", "keys", F.posexplode("words").alias("at", "word"))
    agreeing = (placed.join(F.broadcast(postings), "word").where(F.array_contains("keys", F.col("key")))
                .groupBy("doc", "template", "label", "n_rare", (F.col("at") - F.col("place")).alias("shift"))
                .agg(F.count_distinct("word").alias("n_found")))
    share = F.col("n_found") / F.col("n_rare")
    return agreeing.where(share >= least_share).groupBy("doc", "label").agg(F.max(share).alias("share"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates=TEMPLATES, rare_words: int = RARE_WORDS,
                  least_share: float = LEAST_SHARE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence labels per document, from name mentions and from licence passages.

    Returns the id, `n_words`, `n_base` (mentions of `phrases`), `first_word` and
    `last_word` (word positions of the first and last mention, else NULL),
    `base_labels` and `labels` (sorted, comma-joined) and `score`: 1 for a mention, else
    the largest share of a template's rare words that stand in the template's order and
    spacing. A template counts from `least_share` and only beside its key phrase.

    Words are runs of letters, digits and non-ASCII characters with A-Z lower-cased.
    NULL and empty texts have no words and no labels. Rows that repeat an id share the
    labels found in any of them; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    labels = (_template_labels(docs, templates, rare_words, least_share)
              .groupBy("doc").agg(F.collect_list("label").alias("found"), F.max("share").alias("share"))
              .withColumnRenamed("doc", "labelled_doc"))

    text = F.coalesce(F.col("text"), F.lit(""))
    last_words = "|".join(sorted({p.split()[-1] for p in phrases}))
    mentions = lambda words: F.array(*(F.struct(F.lit(label).alias("label"), _places(words, p).alias("places")) for p, label in sorted(phrases.items())))
    nothing = F.array().cast("array<struct<label:string,places:array<int>>>")
    based = docs.select(
        "doc", F.size(split_words(text, NON_ALNUM)).cast("long").alias("n_words"),
        F.when(text.rlike(f"(?i){last_words}"), bind(split_words(ascii_lower(text), NON_ALNUM), mentions))
        .otherwise(nothing).alias("mentions"))
    places = F.flatten(F.transform("mentions", lambda m: m["places"]))
    named = F.transform(F.filter("mentions", lambda m: F.size(m["places"]) > 0), lambda m: m["label"])
    counted = based.select("doc", "n_words", places.alias("places"), F.array_sort(F.array_distinct(named)).alias("named"))
    return (counted.join(labels, F.col("doc").eqNullSafe(F.col("labelled_doc")), "left").select(
        F.col("doc").alias(id_col), "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join("named", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("named", F.coalesce("found", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score")))
