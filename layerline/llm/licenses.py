"""Find license notices in texts, with DataFrame functions only.

Texts are cut into overlapping windows as long as the notices looked for. MinHash
signatures of the windows' five-word shingles, in bands, retrieve the notices
that a window may hold; the share of a notice's shingles that stand there
decides. Windows with too few shingles of notices are left out first, which
loses nothing. Notices of other versions or licenses can share most of their words,
so a notice counts only where words stand that tell it from each of them. Of
notices at one place, the one with the most shingles there is reported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerline.session import stored

SHINGLE = 5
#: A window that holds 80% of a notice, an eighth of its length off, has a similarity of 0.5 with it
#: at least. 32 bands of 2 rows find it with a probability of 0.9999.
BANDS, ROWS = 32, 2
#: Texts are looked through in parts of as many shingles, so that the time per notice doesn't grow with the text.
PART = 512

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met")
_BSD_CLAUSES = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution.",
    "All advertising materials mentioning features or use of this software must display the following acknowledgement: This product "
    "includes software developed by the organization.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission.",
)
_MIT = ('Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
        'documentation files (the "Software"), to deal in the Software without restriction')
_MIT_RIGHTS = (", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
               "copies of the Software, and to permit persons to whom the Software is furnished to do so")


def _bsd_notices() -> Iterator[tuple[str, str]]:
    for name, numbers in (("BSD-2-Clause", (0, 1)), ("BSD-3-Clause", (0, 1, 3)), ("BSD-4-Clause", (0, 1, 2, 3))):
        clauses = [_BSD_CLAUSES[i] for i in numbers]
        yield name, " ".join([_BSD, *clauses])
        yield name, " ".join([_BSD, *[f"{i}. {clause}" for i, clause in enumerate(clauses, 1)]])


def _gnu_notices() -> Iterator[tuple[str, str]]:
    for name, kind, version in (("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.0", "Library ", "2"), ("LGPL-2.1", "Lesser ", "2.1"),
                                ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3")):
        gnu = f"GNU {kind}General Public License"
        terms = f"you can redistribute it and/or modify it under the terms of the {gnu}"
        publisher = "as published by the Free Software Foundation"
        yield f"{name}-only", f"This work is licensed under the {gnu}, version {version}."
        yield f"{name}-only", f"{terms} {publisher}, version {version} of the License."
        yield f"{name}-only", f"{terms} version {version} {publisher}."
        yield f"{name}-or-later", f"{terms} {publisher}, either version {version} of the License, or (at your option) any later version."
        for later in ("or later", "or any later version", "or (at your option) any later version"):
            yield f"{name}-or-later", f"This work is licensed under the {gnu}, version {version} {later}."


def _creative_commons_notices() -> Iterator[tuple[str, str]]:
    for version, reach in (("4.0", "International"), ("3.0", "Unported")):
        for code, name in (("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-NC", "-NonCommercial"), ("BY-ND", "-NoDerivatives"),
                           ("BY-NC-SA", "-NonCommercial-ShareAlike"), ("BY-NC-ND", "-NonCommercial-NoDerivatives")):
            yield f"CC-{code}-{version}", f"Licensed under CC {code} {version}."
            yield f"CC-{code}-{version}", f"This work is licensed under a Creative Commons Attribution{name} {version} {reach} License."


_IN_SHORT = (
    ("MIT", "Licensed under the MIT license."), ("MIT", "Licensed under the terms of the MIT license."),
    ("Apache-2.0", "Licensed under the Apache License 2.0."), ("Apache-2.0", "Licensed under the Apache 2.0 license."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."), ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("MPL-2.0", "Licensed under the Mozilla Public License 2.0."), ("ISC", "Licensed under the ISC license."),
)


def _tags(notices: Sequence[tuple[str, str]]) -> tuple[tuple[str, str], ...]:
    """``notices`` and the machine-readable tag of each license in them."""
    names = dict.fromkeys(name for name, _ in notices if not name.startswith("LicenseRef-"))
    return (*notices, *((name, f"SPDX-License-Identifier: {name}") for name in names))


#: SPDX identifiers and the notices that stand for them. A notice that leaves the version open has a ``LicenseRef``.
NOTICES = _tags(tuple(dict.fromkeys((
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at"),
    ("LicenseRef-BSD", _BSD),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
                         "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "Released under the MIT License."),
    ("MIT", _MIT),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MIT", f"{_MIT}{_MIT_RIGHTS}, subject to the following conditions: The above copyright notice and this permission notice"),
    ("MIT-0", f"{_MIT}{_MIT_RIGHTS}. The software is provided as is, without warranty of any kind"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("MPL-1.1", 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License")'),
    ("CDDL-1.0", "The contents of this file are subject to the terms of the Common Development and Distribution License"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Artistic-2.0", "Licensed under the Artistic License 2.0."),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
             "for any damages arising from the use of this software."),
    *_IN_SHORT, *_bsd_notices(), *_gnu_notices(), *_creative_commons_notices(),
))))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def shingle_hashes(text: Column) -> Column:
    """Hashes of all five-word shingles in order. Words are runs of letters and digits, in lower case.

    The name of a license tag counts as four words, so that it makes a shingle with a license of one word.
    """
    tagged = F.replace(F.lower(text), F.lit("spdx-license-identifier"), F.lit("spdx license identifier tag"))
    words = F.array_remove(F.split(tagged, r"[^\p{L}\p{N}]+"), "")
    first_ones = lambda w: F.sequence(F.lit(1), F.size(w) - SHINGLE + 1)
    return _let(words, lambda w: F.when(F.size(w) >= SHINGLE, F.transform(first_ones(w), lambda i: F.xxhash64(F.slice(w, i, SHINGLE)))))


def band_keys(shingles: Column) -> Column:
    """The bands of the MinHash signature of an array of hashes."""
    def least(function: Column) -> Column:
        return F.array_min(F.transform(shingles, lambda x: F.xxhash64(x, function)))

    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda band: F.xxhash64(band, *[least(band * ROWS + row) for row in range(ROWS)]))


def scan_notices(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, containment: float = 0.8,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The notices that texts hold: ``id_col``, ``license``, ``containment`` and ``word`` (where it begins, about).

    One row per document and license, with the best match. Where several notices
    match one place, only the one with the most shingles there counts. ``notices`` has
    names and texts of five words or more; a name may have several texts.
    ``containment`` is the least share of a notice's distinct shingles.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame([(i, *n) for i, n in enumerate(notices)], "notice int, license string, notice_text string")
    known = known.select("notice", "license", shingle_hashes(F.col("notice_text")).alias("own")).where("own is not null")
    rows = known.collect()  # as many as there are notices
    sets = {row.notice: set(row.own) for row in rows}
    every = F.array(*[F.lit(x) for x in sorted(set().union(*sets.values()))]).cast("array<long>")
    # What tells a notice from each of another license that shares half of its shingles; one that has them all is told by its length.
    telling = [(a.notice, [sorted(rest) for b in rows if a.license != b.license and (rest := sets[a.notice] - sets[b.notice])
                           and len(rest) <= len(sets[a.notice]) / 2]) for a in rows]
    known = known.join(spark.createDataFrame(telling, "notice int, telling array<array<long>>"), "notice")
    least: dict[tuple[int, int], float] = {}  # by shingle and length of notice: how many shingles a place must have
    for row in rows:
        for x in sets[row.notice]:
            key = x, len(row.own)
            least[key] = min(least.get(key, len(row.own)), containment * len(sets[row.notice]))
    widths = spark.createDataFrame([(*key, n) for key, n in least.items()], "shingle long, width int, least double")

    hashed = docs.select(F.col(id_col).alias("id"), shingle_hashes(F.col(text_col)).alias("shingles"))
    some = stored(hashed.where(F.arrays_overlap("shingles", every)), "notice-texts")
    reach = 2 * max((len(row.own) for row in rows), default=1)  # no notice at a hit needs more text on either side
    low = lambda first: F.greatest(F.lit(0), first - reach)
    parts = F.transform(F.sequence(F.lit(0), F.size("shingles") - 1, F.lit(PART)), lambda first: F.struct(
        first.alias("first"), low(first).alias("low"), F.slice("shingles", low(first) + 1, PART + 2 * reach).alias("shingles")))
    parts = some.select("id", F.explode(parts).alias("part")).select("id", "part.*")
    shingle = lambda i: F.element_at("shingles", i - F.col("low") + 1)
    at = F.sequence(F.col("first"), F.least(F.col("first") + PART, F.col("low") + F.size("shingles")) - 1)
    hits = _let(F.array_intersect("shingles", every), lambda common: F.filter(at, lambda i: F.array_contains(common, shingle(i))))
    hits = parts.select("id", "low", "shingles", F.explode(hits).alias("at")).withColumn("shingle", shingle(F.col("at")))
    # Windows begin at every quarter of their length; those that hold the hit are looked at, with some text around them.
    width, start = F.col("width"), F.col("start")
    step = F.greatest(F.lit(1), F.floor(width / 4).cast("int"))
    lowest = (F.greatest(F.lit(0), F.ceil((F.col("at") - width + 1) / step)) * step).cast("int")
    starts = F.sequence(lowest, F.greatest(lowest, (F.floor(F.col("at") / step) * step).cast("int")), step)
    before = F.least(start, step)
    windows = hits.join(F.broadcast(widths), "shingle").select("id", "low", "shingles", "width", "least", F.explode(starts).alias("start")).select(
        "id", "width", "least", "start", before.alias("before"),
        F.slice("shingles", start - before - F.col("low") + 1, width + before + step).alias("region"))
    windows = windows.where(F.size(F.array_intersect("region", every)) >= F.col("least")).drop("least")
    windows = stored(windows.distinct(), "notice-windows")
    banded = windows.select("*", F.explode(_let(F.slice("region", F.col("before") + 1, width), band_keys)).alias("band"))
    wanted = known.select("notice", "license", "own", "telling", F.size("own").alias("width"), F.explode(band_keys(F.col("own"))).alias("band"))
    found = banded.join(F.broadcast(wanted), ["width", "band"])  # a few rows per notice
    found = found.dropDuplicates(["id", "notice", "start"])
    # Shingles count near their place in the notice only, so the end of one notice and the beginning of the next don't make another.
    near = lambda x, i: F.array_contains(F.slice("region", F.greatest(F.lit(1), i - step + 1), F.col("before") + 3 * step + 1), x)
    found = found.withColumn("held", F.array_distinct(F.filter("own", near)))
    there = F.size("held")
    told = F.forall("telling", lambda some: F.arrays_overlap(some, F.col("held")))
    places = F.filter(F.sequence(F.lit(0), F.size("region") - 1), lambda i: F.array_contains("held", F.element_at("region", i + 1)))
    found = found.select("id", "license", "start", there.alias("there"), (there / F.size(F.array_distinct("own"))).alias("share"), told.alias("told"),
                         (start - F.col("before")).alias("from"), places.alias("places")).where(F.col("told") & (F.col("share") >= containment))
    match = F.struct("license", "there", "share", "start", (F.col("from") + F.array_min("places")).alias("first"),
                     (F.col("from") + F.array_max("places")).alias("last"))
    better = lambda a, b: (a["license"] != b["license"]) & (a["there"] > b["there"]) & ((b["first"] + b["last"]) / 2).between(a["first"], a["last"])
    # A match meets those that reach into the stretch of text where its middle lies.
    stretch = lambda place: F.floor(place / reach)
    met = found.select("id", match.alias("match")).select(
        "id", "match", F.explode(F.sequence(stretch(F.col("match.first")), stretch(F.col("match.last")))).alias("stretch"))
    matches = met.groupBy("id", "stretch").agg(F.collect_set("match").alias("all"))
    best_there = lambda b: (stretch((b["first"] + b["last"]) / 2) == F.col("stretch")) & ~F.exists("all", lambda a: better(a, b))
    matches = matches.select("id", F.explode(F.filter("all", best_there)).alias("match"))
    best = F.max(F.struct("match.share", (-F.col("match.start")).alias("start"))).alias("best")
    return matches.groupBy("id", "match.license").agg(best).select(
        F.col("id").alias(id_col), "license", F.col("best.share").alias("containment"), (-F.col("best.start")).alias("word"))
