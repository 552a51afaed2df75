"""License notices in texts, found by voting of matching word pairs on diagonals.

Every pair of neighbouring words of a text is joined to the places where the
pair stands in a phrase.  The difference of the two positions is a diagonal:
all pairs of one occurrence of a phrase vote for the same one, and for
neighbouring ones where words were added or left out.  Neighbouring diagonals
form a span, which is verified by how much of the phrase its best stretch of a
few diagonals covers.

The scan uses DataFrame functions only.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # in lower-cased text, what stands between words of letters, digits and all beyond ASCII

# Phrases that count at every place where they stand word for word, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Notices that may differ in a few words, with the labels they add.
NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this work is licensed under the gnu general public license": "gpl",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under a creative commons attribution": "cc-by",
    "subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "public-domain",
}

GAP = 3          # words a diagonal may be shifted by and still belong to a span
COVERED = 0.8    # share of a notice's word pairs that 2 * GAP neighbouring diagonals of a span must hold


def _pairs(spark: SparkSession) -> DataFrame:
    """Every word pair of every phrase with its place.

    One row without a phrase stands for the end of a text, an empty word that
    nothing follows.
    """
    rows = [(None, "", None, 0, 1, False)]
    for exact, phrases in ((True, PHRASES), (False, NOTICES)):
        for phrase in phrases:
            words = phrase.split()
            rows += [(phrase, *words[i:i + 2], i, len(words) - 1, exact) for i in range(len(words) - 1)]
    table = spark.createDataFrame(rows, "phrase string, first string, second string, place int, n_pairs int, exact boolean")
    return table.withColumn("pair", F.xxhash64("first", "second"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per document: n_words, n_base, first_word, last_word, base_labels, labels and score.

    ``n_base`` counts the places of PHRASES, first_word and last_word are the
    smallest and largest of their starts.  ``labels`` adds those of NOTICES
    found nearly whole; ``score`` is the best share of any phrase that was
    found.  A null text has no words.  Rows that share a doc_id, or have none,
    are judged each on its own.
    """
    row = ["doc_id", "text_hash"]
    found = F.array_remove(F.split(F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase), BETWEEN), "")
    # The empty word at the end meets the row without a phrase and so carries every document through the join.
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.concat(found, F.array(F.lit(""))).alias("words"))
    following = F.slice("words", F.lit(2), F.size("words"))
    places = (words.select(*row, (F.size("words") - 1).alias("n_words"), F.posexplode(F.arrays_zip(
        F.col("words").alias("word"), following.alias("next"))).alias("at", "both"))
        .select(*row, "n_words", "at", F.col("both.word").alias("word"), F.col("both.next").alias("next"))
        .withColumn("pair", F.xxhash64("word", "next")))
    votes = (places.join(F.broadcast(_pairs(docs.sparkSession)), "pair")
             .where((F.col("word") == F.col("first")) & F.col("next").eqNullSafe(F.col("second")))
             .select(*row, "phrase", "exact", "n_pairs", "place", (F.col("at") - F.col("place")).alias("diagonal"), "n_words"))
    diagonals = votes.groupBy(*row, "phrase", "exact", "n_pairs", "diagonal").agg(
        F.bit_or(F.expr("shiftleft(1L, place)")).alias("found"), F.max("n_words").alias("n_words"), F.count(F.lit(1)).alias("votes"))

    order = Window.partitionBy(*row).orderBy("phrase", "diagonal")
    apart = (F.col("exact") | ~F.lag("phrase").over(order).eqNullSafe(F.col("phrase"))
             | (F.col("diagonal") - F.lag("diagonal").over(order) > GAP))
    stretch = Window.partitionBy(*row, "span").orderBy("diagonal").rangeBetween(0, 2 * GAP)
    spans = (diagonals.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("covered", F.bit_count(F.bit_or("found").over(stretch)) / F.col("n_pairs"))
             .groupBy(*row, "span").agg(
                 F.first("phrase").alias("phrase"), F.first("exact").alias("exact"), F.min("diagonal").alias("start"),
                 F.max("n_words").alias("n_words"), F.max("votes").alias("votes"), F.max("covered").alias("covered")))

    labels = F.create_map(*[F.lit(x) for item in (PHRASES | NOTICES).items() for x in item])
    whole = F.col("exact") & (F.col("covered") == 1)
    notice = ~F.col("exact") & (F.col("covered") >= COVERED)
    label = F.element_at(labels, F.col("phrase"))
    judged = spans.groupBy(*row).agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.count(F.when(whole & F.col("phrase").isNotNull(), 1)).alias("n_base"),
        F.min(F.when(whole, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(whole, F.col("start"))).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(whole, label))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set(F.when(whole | notice, label))), ",").alias("labels"),
        F.coalesce(F.max(F.when(F.col("phrase").isNotNull(), F.col("covered"))), F.lit(0.0)).alias("score"),
        F.max(F.when(F.col("phrase").isNull(), F.col("votes"))).cast("int").alias("rows"))
    # Every row's end has one vote, so the votes for it tell how many equal rows there are.
    return judged.withColumn("rows", F.explode(F.array_repeat(F.lit(1), F.col("rows")))).drop("text_hash", "rows")
