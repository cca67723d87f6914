"""License notices in documents, by an exact set-similarity join of their word windows with templates.

A document matches a template if a window of about the template's length, across line breaks, holds at least a given
share of the template's distinct words, and all that name the license.  Only words of the templates can matter, so one
pass reduces each document to the places of those.  The words are then ordered by how many documents hold them: a match
must share one of a template's rarest words (its prefix), which makes the join an equality join on rare words, and size
and position bounds drop most pairs before the windows are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.words import spaced, word_count
from clickweave.sources.store import Workspace

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Words that tell licenses apart where the rest of a notice is the same.
NAMES = ["mit", "apache", "gnu", "lesser", "affero", "mozilla", "eclipse", "boost", "creative", "commons"]

#: Opening or naming passages of common licenses, by label.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("mit", "Released under the MIT License"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("gpl", "Licensed under the GNU General Public License, version 3"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("boost", "Distributed under the Boost Software License, Version 1.0"),
    ("zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
]


def _places(padded: Column) -> dict[str, Column]:
    """Number, first and last word position, and labels of the phrases in a text with a space around each word."""
    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in PHRASES.items():
        inner = f" {phrase} "
        there = F.contains(padded, F.lit(inner))
        # Two phrases in a row share a space, so the spaces are doubled before counting.
        doubled = F.replace(padded, F.lit(" "), F.lit("  "))
        found = (F.length(doubled) - F.length(F.replace(doubled, F.lit(f" {phrase.replace(' ', '  ')} "), F.lit("")))) / (len(phrase.replace(" ", "  ")) + 2)
        counts.append(F.when(there, found.cast("long")).otherwise(0))
        firsts.append(F.when(there, word_count(F.trim(F.substring_index(padded, inner, 1)))))
        words = len(phrase.split())
        lasts.append(F.when(there, word_count(F.trim(padded)) - word_count(F.trim(F.substring_index(padded, inner, -1))) - words))
        labels.append(F.when(there, F.lit(label)))
    return {
        "n_base": sum(counts[1:], counts[0]),
        "first_word": F.least(*firsts),
        "last_word": F.greatest(*lasts),
        "base": F.array_compact(F.array(*labels)),
    }


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, containment: float = 0.8) -> DataFrame:
    """Licenses named or quoted in each document.

    Returns doc_id, n_words, the places where a license is named (n_base, first_word, last_word, base_labels), labels
    that also hold those of matching templates, and score: the largest share of a matching template found in a window, or
    1 where a license is named.  A window has at least ``containment`` times the template's distinct words, and at most
    the template's words divided by it.  A NULL or empty text has no words and no labels.  Rows that share an id, or have
    none, are judged one by one.  Only doc_id and text of ``docs`` are read.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "licenses")
    texts = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, label string, text string")
    sets = texts.select("template", "label", F.array_distinct(F.split(spaced(F.col("text")), " ")).alias("words"), F.floor(word_count(spaced(F.col("text"))) / F.lit(containment)).cast("int").alias("span"))
    vocabulary = sorted({w for row in sets.collect() for w in row["words"]})  # of the given templates only

    read = docs.select("doc_id", F.concat(F.lit(" "), spaced(F.col("text")), F.lit(" ")).alias("padded"))
    known = F.array_compact(F.transform(F.split(F.trim("padded"), " "), lambda w, i: F.when(w.isin(vocabulary), F.struct(i.alias("at"), w.alias("word")))))
    once = read.select("doc_id", F.monotonically_increasing_id().alias("row"), word_count(F.trim("padded")).alias("n_words"), *(c.alias(n) for n, c in _places(F.col("padded")).items()), known.alias("known"))
    found = space.save(once.withColumn("have", F.array_distinct("known.word")), "words")

    counts = found.select(F.explode("have").alias("word")).groupBy("word").count()
    # Words no document has are the rarest.
    ranked = sets.select("template", "label", "span", F.size("words").alias("size"), "words", F.explode("words").alias("word")).join(F.broadcast(counts), "word", "left")
    order = F.array_sort(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "word")))
    need = F.ceil(F.col("size") * F.lit(containment)).cast("int")
    ordered = ranked.groupBy("template", "label", "span", "size", "words").agg(order["word"].alias("ordered")).withColumn("need", need)
    names = F.array_intersect("words", F.array(*map(F.lit, NAMES))).alias("names")
    prefix = ordered.select("template", "label", "span", "size", "words", "need", names, "ordered", F.posexplode(F.slice("ordered", F.lit(1), F.col("size") - F.col("need") + 1)).alias("position", "word"))
    prefix = prefix.withColumn("rarer", F.slice("ordered", F.lit(1), F.col("position"))).drop("ordered")

    rare = found.select("row", "known", "have", F.explode("have").alias("word")).join(F.broadcast(prefix), "word")  # as large as the templates
    # Each document meets a template once, by the rarest word they share.
    possible = rare.where((F.size("have") >= F.col("need")) & (F.col("size") - F.col("position") >= F.col("need")) & ~F.arrays_overlap("have", "rarer"))
    possible = possible.where((F.size(F.array_intersect("have", "words")) >= F.col("need")) & (F.size(F.array_except("names", "have")) == 0))
    own = possible.select("row", "label", "span", "size", "need", "names", F.filter("known", lambda k: F.array_contains("words", k["word"])).alias("own"))

    def held(first: Column, i: Column) -> Column:
        """Distinct words of the template in the window that starts with its word number ``i``; 0 without the names."""
        window = F.filter(F.slice("own", i + 1, F.col("span")), lambda k: k["at"] < first["at"] + F.col("span"))
        words = F.array_distinct(F.transform(window, lambda k: k["word"]))
        return F.when(F.size(F.array_except("names", words)) == 0, F.size(words)).otherwise(0)

    most = own.select("row", "label", "size", "need", F.array_max(F.transform("own", held)).alias("most"))
    match = F.col("most") >= F.col("need")
    matches = most.groupBy("row").agg(F.collect_set(F.when(match, F.col("label"))).alias("quoted"), F.max(F.when(match, F.col("most") / F.col("size"))).alias("share"))

    both = found.drop("known", "have").join(matches, "row", "left")
    none = F.array().cast("array<string>")
    labels = F.array_sort(F.array_union("base", F.coalesce("quoted", none)))
    return both.select(
        "doc_id", "n_words", "n_base", F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        F.array_join(F.array_sort(F.array_distinct("base")), ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
