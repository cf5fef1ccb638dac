"""Licence detection with a positional index of rare words.

Every licence template is posted under the rarest word of its mandatory
phrases, with its position.  Where a text has this word, the template's other
words are looked up at the same relative positions, and its mandatory phrases
must stand there exactly, so no match is without the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.columns import alnum_words

#: Phrases that name a licence wherever they stand, with its label.
NAMED = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Opening words of licence texts and notices, with the label and the phrases that must be there.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files", ["hereby granted free of charge", "any person obtaining a copy"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met", ["redistribution and use in source and binary forms"]),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
            "hereby granted", ["distribute this software for any purpose"]),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the "
                 "license at http www apache org licenses license 2 0", ["apache org licenses license 2"]),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license", ["under the terms of the gnu general public license"]),
    ("gpl", "gnu general public license", ["gnu general public license"]),
    ("lgpl", "gnu lesser general public license", ["gnu lesser general public license"]),
    ("agpl", "gnu affero general public license", ["gnu affero general public license"]),
    ("mpl-2", "subject to the terms of the mozilla public license", ["mozilla public license"]),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     ["free and unencumbered software"]),
    ("cc-by-sa", "creative commons attribution sharealike", ["creative commons attribution sharealike"]),
]
#: The share of a template's words that must be in place.
MIN_AGREEMENT = 0.8


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Find licence names and notices in every text.

    Takes ``doc_id`` and ``text``.  Returns ``doc_id``, ``n_words`` and
    ``places``, an array with the ``start`` (a word position from 0),
    ``label``, ``agreement`` (share of the template's words in place) and
    ``named`` (a phrase of ``NAMED``, which must match whole) of each find.
    One row for each row; a NULL text has no words and no places.

    One pass counts in how many documents each template word occurs; only
    those counts, fixed in number by the templates, reach the driver.
    """
    worded = documents.select("doc_id", alnum_words("text").alias("words"))
    templates = [(label, phrase.split(), [phrase.split()], True) for phrase, label in NAMED.items()]
    templates += [(label, text.split(), [k.split() for k in keys], False) for label, text, keys in NOTICES]
    vocabulary = sorted({w for _, words, _, _ in templates for w in words})
    known = F.array_intersect("words", F.array(*map(F.lit, vocabulary)))
    seen = dict(worded.select(F.explode(known).alias("word")).groupBy("word").count().collect())
    postings = []
    for label, words, keys, named in templates:
        required = [(_place(words, k), k) for k in keys]
        rarest = min((at + i for at, k in required for i in range(len(k))), key=lambda i: (seen.get(words[i], 0), words[i], i))
        postings.append((words[rarest], rarest, label, named, words, required))
    return worded.select("doc_id", F.size("words").cast("long").alias("n_words"), _places(F.col("words"), postings).alias("places"))


def _place(words: list[str], phrase: list[str]) -> int:
    return next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)


def _places(words: Column, postings: list[tuple]) -> Column:
    index = F.array(*(F.struct(
        F.lit(word).alias("word"), F.lit(at).alias("at"), F.lit(label).alias("label"), F.lit(named).alias("named"),
        F.array(*map(F.lit, text)).alias("text"),
        F.array(*(F.struct(F.lit(place).alias("at"), F.array(*map(F.lit, key)).alias("key")) for place, key in required)).alias("required"),
    ) for word, at, label, named, text, required in postings))
    in_place = lambda start, text: F.size(F.filter(
        F.transform(text, lambda w, k: F.coalesce(F.get(words, start + k) == w, F.lit(False))), lambda same: same))
    is_there = lambda start, key: in_place(start, key) == F.size(key)
    rare = F.filter(F.transform(words, lambda w, i: F.when(w.isin(sorted({p[0] for p in postings})), i)), lambda i: i.isNotNull())
    found = F.flatten(F.transform(rare, lambda i: F.transform(
        F.filter(index, lambda p: (p.word == F.get(words, i)) & F.forall(p.required, lambda r: is_there(i - p.at + r.at, r.key))),
        lambda p: F.struct((i - p.at).alias("start"), p.label.alias("label"), p.named.alias("named"),
                           (in_place(i - p.at, p.text) / F.size(p.text)).alias("agreement")))))
    return F.array_distinct(F.filter(found, lambda f: f.agreement >= MIN_AGREEMENT))


def license_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence labels of every document of a folder, and where licences are named."""
    found = scan_licenses(spark.read.parquet(f"{source_dir}/documents.parquet"))
    named = F.filter("places", lambda p: p.named)
    starts = F.transform("named", lambda p: p.start.cast("long"))
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p.label))), ",")
    return found.withColumn("named", named).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined("named").alias("base_labels"), joined("places").alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p.agreement)), F.lit(0.0)).alias("score"))
