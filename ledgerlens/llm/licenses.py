"""License notices inside documents.

Overlapping windows of a text's word shingles are hashed by MinHash, with one row per band. A
window that holds a template has a known least similarity to it, and the number of bands follows
from that, so that a notice is missed with a chance below MISSED_SHARE. What the bands retrieve is
then verified by exact containment of the template's shingles. The templates meet the windows by
broadcast, so only windows that hold one are ever shuffled.

Everything here is built-in Spark SQL functions; no Python runs on the executors.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Notices as their licenses ask for them or as they are commonly written.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                         "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "BSD conditions": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                      "that the following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0 header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                      "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                      "option) any later version.",
    "MIT": "Released under the MIT License.",
    "MIT permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                      'documentation files (the "Software"), to deal in the Software without restriction',
    "GPL-2.0 header": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                      "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                      "option) any later version.",
    "LGPL-2.1 header": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                       "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
                       "(at your option) any later version.",
    "LGPL-3.0 header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
                       "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
                       "(at your option) any later version.",
    "AGPL-3.0 header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
                       "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
                       "(at your option) any later version.",
    "MPL-2.0 header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                      "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "EPL-2.0 header": "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
                      "2.0 which is available at https://www.eclipse.org/legal/epl-2.0",
    "EPL-1.0 header": "All rights reserved. This program and the accompanying materials are made available under the terms of the "
                      "Eclipse Public License v1.0 which accompanies this distribution, and is available at "
                      "http://www.eclipse.org/legal/epl-v10.html",
    "ISC permission": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                      "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "Unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
                 "use, compile, sell, or distribute this software",
    "BSL-1.0 header": "Distributed under the Boost Software License, Version 1.0.",
    "Zlib permission": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
                       "to alter it and redistribute it freely, subject to the following restrictions",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
}

# How short notices name each license, and how they begin. Every beginning goes with every name.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License", "GNU AGPL v3", "AGPL-3.0 license"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license", "Apache-2.0 license"],
    "BSD": ["BSD license", "BSD 2-Clause License", "BSD 3-Clause License", "3-clause BSD license", "2-clause BSD license", "New BSD License"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0", "CC BY 4.0"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0", "CC BY-NC 4.0"],
    "CC-BY-NC-ND-4.0": ["Creative Commons Attribution-NonCommercial-NoDerivatives 4.0", "CC BY-NC-ND 4.0"],
    "CC-BY-NC-SA-4.0": ["Creative Commons Attribution-NonCommercial-ShareAlike 4.0", "CC BY-NC-SA 4.0"],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0", "CC BY-ND 4.0"],
    "CC-BY-SA-3.0": ["Creative Commons Attribution-ShareAlike 3.0", "CC BY-SA 3.0"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0", "CC BY-SA 4.0"],
    "EPL": ["Eclipse Public License"],
    "GPL": ["GNU General Public License", "GNU GPL", "GPL license"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2", "GPLv2 license"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3", "GPLv3 license"],
    "ISC": ["ISC license"],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL", "LGPL license"],
    "MIT": ["MIT license"],
    "MPL-2.0": ["Mozilla Public License", "MPL 2.0 license"],
}
# Identifiers of the tags that mark a file's license for tools.
TAGS = ["0BSD", "AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0", "GPL-2.0",
        "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0", "Unlicense", "Zlib"]
# What license texts and files are headed.
HEADINGS = {"Apache": ["Apache License"], "BSD": ["BSD License"], "GPL": ["GNU General Public License"], "ISC": ["ISC License"], "MIT": ["MIT License"]}
BEGINNINGS = ["licensed under", "released under", "distributed under", "available under", "published under", "under the terms of"]


def short_notices() -> dict[str, list[str]]:
    """Usual wordings per license. Creative Commons licenses also go by "a" or without an article."""
    return {name: [f"{begin} {article}{called}" for called in names for begin in BEGINNINGS
                   for article in (["the ", "a ", ""] if name.startswith("CC") else ["the "])] for name, names in NAMES.items()}


def all_notices() -> dict[str, list[str]]:
    """Every wording in TEMPLATES, short_notices, TAGS and HEADINGS, by license."""
    notices = {name: [notice] for name, notice in TEMPLATES.items()}
    for more in (short_notices(), {tag: [f"SPDX-License-Identifier: {tag}"] for tag in TAGS}, HEADINGS):
        for name, own in more.items():
            notices.setdefault(name, []).extend(own)
    return notices


# Words in a shingle. A notice with fewer words is a single shingle of all its words.
SHINGLE_WORDS = 5
MISSED_SHARE = 1e-4
# Rows of the templates' hashes up to which they are broadcast: some 50 MB.
BROADCAST_ROWS = 1_000_000


def _words(text: Column) -> Column:
    return F.split(F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _once(value: Column, make) -> Column:
    """make(value), with value worked out once per row even where Spark moves the expression into a filter."""
    return F.get(F.transform(F.array(value), make), 0)


def _shingle_hashes(words: str, length: int) -> Column:
    none = F.array().cast("array<bigint>")
    return _once(F.col(words), lambda w: F.when(F.size(w) >= length, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - length, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(length)]))).otherwise(none))


def _shingles(words: str, length: str) -> Column:
    """The shingles themselves, of as many words as the column `length` says; words has that many at least."""
    return F.transform(F.sequence(F.lit(1), F.size(words) - F.col(length) + 1), lambda i: F.array_join(F.slice(words, i, F.col(length)), " "))


def _least_hashes(hashes: str | Column, bands: int) -> Column:
    """The least hash of a set under each band's own hash function."""
    return F.transform(F.sequence(F.lit(1), F.lit(bands)), lambda band: F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, band))))


def _windows(length: int, size: int) -> Column:
    """Windows of twice `size` shingles, each half overlapping the next, so that any `size` in a row are in one.
    Only windows with a template's shingle count."""
    windows = _once(F.struct(F.col(f"hashes{length}").alias("hashes"), "words", F.col(f"ours{length}").alias("ours")), lambda own: F.filter(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(own["hashes"]) - 1, F.lit(0)), F.lit(size)), lambda at: F.struct(
            F.lit(length).alias("length"), F.lit(size).alias("class"), at.alias("first_word"), F.slice(own["hashes"], at + 1, 2 * size).alias("hashes"),
            F.slice(own["words"], at + 1, 2 * size + length - 1).alias("words"))), lambda window: F.arrays_overlap(window["hashes"], own["ours"])))
    return F.when(F.size(f"ours{length}") > 0, windows)


def bands_for(containment: float) -> int:
    """Bands of one row each, so that a template contained this much is retrieved but for MISSED_SHARE.

    A template has more than half as many shingles as its size class, and a window twice as many as the class.
    """
    least = 0.5 * containment / (2 + 0.5 * (1 - containment))
    return math.ceil(math.log(MISSED_SHARE) / math.log(1 - least))


def _measured_templates(spark: SparkSession, templates: dict[str, str | list[str]], bands: int) -> DataFrame:
    notices = [(name, notice) for name, own in templates.items() for notice in ([own] if isinstance(own, str) else own)]
    df = spark.createDataFrame(notices, "license string, notice string").withColumn("words", _words(F.col("notice")))
    df = df.where("notice rlike '[\\\\p{L}\\\\p{N}]'").withColumn("length", F.least(F.size("words"), F.lit(SHINGLE_WORDS)))
    by_length = [F.when(F.col("length") == k, _shingle_hashes("words", k)) for k in range(1, SHINGLE_WORDS + 1)]
    df = df.withColumn("hashes", F.array_distinct(F.coalesce(*by_length))).withColumn("shingles", F.array_distinct(_shingles("words", "length")))
    df = df.withColumn("class", F.pow(F.lit(2), F.ceil(F.log2(F.size("hashes").cast("double")))).cast("int"))
    return df.select("license", "length", "class", "hashes", "shingles", _least_hashes("hashes", bands).alias("least"))


def scan_licenses(docs: DataFrame, *, templates: dict[str, str | list[str]] | None = None, containment: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, license, containment, first_word) for each id and template of which a window of the text holds at least
    the given share of shingles of five words. first_word is where the first such window begins. A template may have
    several wordings, of which the best counts; all_notices() if none are given. One of fewer than five words must be
    there in full.

    Case and punctuation don't count. Null and empty texts match nothing, nor do templates without a word; repeated
    rows with one id give one row per license. Nothing but matching windows is shuffled.
    """
    spark, bands = docs.sparkSession, bands_for(containment)
    known = _measured_templates(spark, all_notices() if templates is None else templates, bands).collect()  # as many rows as the dictionary has
    lengths = sorted({t["length"] for t in known})
    # Equal least hashes mean a shared shingle, so only texts and windows with one of the templates' shingles can match.
    ours = {k: F.array(*[F.lit(h) for h in sorted({h for t in known if t["length"] == k for h in t["hashes"]})]).cast("array<bigint>") for k in lengths}
    df = docs.select(docs[id_col].alias("id"), _words(docs[text_col]).alias("words")).where("words is not null")
    df = df.withColumns({f"hashes{k}": _shingle_hashes("words", k) for k in lengths})
    df = df.where(reduce(Column.__or__, [F.arrays_overlap(f"hashes{k}", ours[k]) for k in lengths], F.lit(False)))
    df = df.withColumns({f"ours{k}": F.array_intersect(f"hashes{k}", ours[k]) for k in lengths})  # few, so that each window is quickly compared with them
    none = F.expr("cast(array() as array<struct<length int, class int, first_word int, hashes array<bigint>, words array<string>>>)")
    windows = [F.coalesce(_windows(*kind), none) for kind in sorted({(t["length"], t["class"]) for t in known})]
    df = df.select("id", F.explode(F.flatten(F.array(none, *windows))).alias("window")).select("id", "window.*")
    df = df.select("id", "length", "class", "first_word", "words", F.posexplode(_least_hashes("hashes", bands)).alias("band", "least"))
    banded = spark.createDataFrame([(i, t["length"], t["class"], band, least) for i, t in enumerate(known) for band, least in enumerate(t["least"])],
                                   "notice int, length int, class int, band int, least long")
    notices = spark.createDataFrame([(i, t["license"], t["shingles"]) for i, t in enumerate(known)], "notice int, license string, shingles array<string>")
    if len(known) * bands <= BROADCAST_ROWS:
        banded, notices = F.broadcast(banded), F.broadcast(notices)
    found = df.join(banded, ["length", "class", "band", "least"]).select("id", "length", "first_word", "words", "notice").distinct().join(notices, "notice")
    share = F.size(F.array_intersect(_shingles("words", "length"), "shingles")) / F.size("shingles")
    found = found.withColumn("containment", share).where(F.col("containment") >= containment)
    return found.groupBy("id", "license").agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word")
                                              ).withColumnRenamed("id", id_col)
