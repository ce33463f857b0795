"""Find licence notices in documents by comparing normalised text with templates.

A line or paragraph is reduced to lower-case words and compared with each template by the Dice
coefficient of their word pairs. Sizes alone rule most templates out: with a similarity of at least ``t``,
the sizes of two sets lie within a factor of ``(2 - t) / t``. A longer line or paragraph, such as a whole licence
or a notice between other sentences, is compared window by window, each with as many words as the template.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIMILARITY = 0.8
#: Public notices and opening clauses by which licences are declared: SPDX identifier and text.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)


def _words(text: F.Column) -> F.Column:
    """Lower-case words; everything but letters and digits separates them."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _pairs(words: F.Column) -> F.Column:
    """Pairs of neighbouring words in their order; none for a single word."""
    places = F.when(F.size(words) > 1, F.sequence(F.lit(0), F.size(words) - 2)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat_ws(" ", F.get(words, i), F.get(words, i + 1)))


def _dice(own: F.Column, pairs: F.Column, size: int) -> F.Column:
    """Dice coefficient of two sets of pairs, the second of ``size``."""
    return 2.0 * F.size(F.array_intersect(own, pairs)) / (F.size(F.array_distinct(own)) + size)


def _best_window(own: F.Column, pairs: F.Column, size: int, length: int) -> F.Column:
    """The highest coefficient of any ``length`` pairs in a row.

    Only windows that begin with one of the template's pairs are tried: moving any other on to the next such
    pair loses nothing that is shared.
    """
    starts = F.filter(F.sequence(F.lit(1), F.size(own)), lambda i: F.array_contains(pairs, F.get(own, i - 1)))
    return F.array_max(F.transform(starts, lambda i: _dice(F.slice(own, i, F.lit(length)), pairs, size)))


def telling_words(pairs: list[str], similarity: float) -> set[str]:
    """Words of which a text must have one to be as similar to the template as asked.

    Such a text has at least ``t / (2 - t)`` of the template's pairs, so it can't lack all of any larger choice
    than the rest. Pairs with long words are chosen, as those are rare.
    """
    most_missing = int(len(pairs) * (1 - similarity / (2 - similarity)) + 1e-9)
    chosen = sorted(pairs, key=lambda pair: (-max(map(len, pair.split())), pair))[: most_missing + 1]
    return {max(pair.split(), key=len) for pair in chosen}


def licence_notices(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, licence, similarity)``: each licence declared in a document, with its best match.

    Reads every line and every paragraph of ``docs(doc_id, text)``, and every run of words in them. Documents without a notice, null and
    empty ones included, have no row. Rows that repeat an id are taken together. Templates of fewer than
    two words match nothing.
    """
    spark, factor = docs.sparkSession, (2 - similarity) / similarity
    known = spark.createDataFrame(list(templates), "licence string, text string").select("licence", F.explode(F.array(_words(F.col("text")))).alias("words"))
    known = known.select("licence", _pairs(F.col("words")).alias("pairs"))
    known = [(r.licence, list(dict.fromkeys(r.pairs)), len(r.pairs)) for r in known.collect() if r.pairs]
    if not known:
        return docs.select("doc_id", F.lit("").alias("licence"), F.lit(0.0).alias("similarity")).limit(0)
    sizes = [len(pairs) for _, pairs, _ in known]
    words = sorted(set().union(*(telling_words(pairs, similarity) for _, pairs, _ in known)))

    def telling(rows: DataFrame, column: str) -> DataFrame:
        lowered = rows.withColumn("lowered", F.explode(F.array(F.lower(column))))
        return lowered.where(reduce(or_, [F.col("lowered").contains(word) for word in words])).drop("lowered")

    possible = telling(docs.select("doc_id", "text"), "text")
    # A paragraph is worth a look of its own only if it has several lines.
    paragraphs = F.filter(F.split("text", r"\n[ \t\r]*\n"), lambda part: part.contains("\n"))
    units = possible.select("doc_id", F.explode(F.concat(F.split("text", "\n"), paragraphs)).alias("unit"))
    units = telling(units, "unit")
    # Repeated pairs count once, so only the lower bound on sizes holds for the number of words too.
    count = F.regexp_count("unit", F.lit(r"[\p{L}\p{N}]+"))
    # One-row generators keep the words and the pairs from being built again wherever they are used.
    split = units.where(count > min(sizes) / factor).select("doc_id", F.explode(F.array(_words(F.col("unit")))).alias("words"))
    paired = split.select("doc_id", F.explode(F.array(_pairs(F.col("words")))).alias("own"))
    scores = []
    for licence, pairs, length in known:
        size, template = len(pairs), F.array(*map(F.lit, pairs))
        # Whatever is similar enough shares this many pairs, and so does any longer text around it.
        possible = (F.size("own") >= size / factor) & (F.size(F.array_intersect("own", template)) >= size / factor)
        whole = F.when(F.size(F.array_distinct("own")) <= size * factor, _dice(F.col("own"), template, size))
        window = F.when(F.size("own") > length, _best_window(F.col("own"), template, size, length))
        scores.append(F.when(possible, F.struct(F.lit(licence).alias("licence"), F.greatest(whole, window).alias("similarity"))))
    found = paired.select("doc_id", F.explode(F.array_compact(F.array(*scores))).alias("found")).select("doc_id", "found.*")
    return found.where(F.col("similarity") >= similarity).groupBy("doc_id", "licence").agg(F.max("similarity").alias("similarity"))
