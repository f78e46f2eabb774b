"""Licence notices in texts, found by the likeness of word pairs to templates."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.words import MARKS, whole_texts
from paylens.sources.tables import read_table

#: Wordings of common licence notices.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    # The versions of this licence begin alike.
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide. This software is distributed without any warranty."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
]

#: The notice that the GNU licences ask programs to carry, with its second and third paragraph.
PROGRAM = "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
REST = " This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details. You should have received a copy of the GNU {1} along with this {0}. If not, see <https://www.gnu.org/licenses/>."
GNU = [
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.0", "Library General Public License", "2"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
]

#: Section 13 of the AGPL, which is the GPL under another name but for this.
REMOTE = "13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently offer all users interacting with it remotely through a computer network (if your version supports such interaction) an opportunity to receive the Corresponding Source of your version by providing access to the Corresponding Source from a network server at no charge, through some standard or customary means of facilitating copying of software."


def _templates() -> list[tuple[str, str]]:
    """Notices, identifier lines and the full texts of ``licence_texts``."""
    folder = files("paylens.llm") / "licence_texts"
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}
    before, _, after = texts["GPL-3.0"].partition("  13. Use with")
    texts["AGPL-3.0"] = (before + "{}" + after[after.index("  14. Revised") :]).replace("GNU General", "GNU Affero General").replace("{}", REMOTE)
    found = [*NOTICES, *texts.items()]
    for name, licence, version in GNU:
        for what in ("program", "library"):
            first = PROGRAM.format(what, licence, version)
            found += [(name, first), (name, first + REST.format(what, licence))]
    return found + [(name, f"SPDX-License-Identifier: {name}") for name in sorted({n for n, _ in found} - {"BSD"})]


TEMPLATES = _templates()

MATCH = "id {}, licence string, likeness double, first_word bigint, n_words bigint"


def _pairs(words: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return words[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ words[1:]


def _words(text: str) -> np.ndarray:
    return next(whole_texts(pa.array([text]), MARKS))[1]


def _windows(place: np.ndarray, pair: np.ndarray, counts: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
    """(start, shared pairs) of the best window in each stretch of windows that are like enough to a template.

    Windows have the template's size.  ``place`` and ``pair`` tell where known word pairs stand and which they are, ``counts``
    how often the template has each.  An occurrence counts for the windows that hold it, but not as many earlier ones as
    the template has, so adding up where these windows begin and end gives every window's shared pairs at once.
    """
    size, own = int(counts.sum()), counts[pair]
    order = np.flatnonzero(own)
    if len(order) < least * size:
        return
    order = order[np.argsort(pair[order], kind="stable")]
    at, which = place[order], pair[order]
    back = np.arange(len(order)) - own[order]
    earlier = np.where((back >= 0) & (which[back] == which), at[back], -1)
    starts, change = np.unique(np.concatenate([np.maximum(earlier, at - size) + 1, at + 1]), return_inverse=True)
    shared = np.cumsum(np.bincount(change, np.repeat([1, -1], len(at)))).round().astype(int)
    enough = np.flatnonzero(shared >= least * size)
    for stretch in np.split(enough, np.flatnonzero(np.diff(enough) > 1) + 1) if len(enough) else ():
        best = stretch[np.argmax(shared[stretch])]
        yield int(starts[best]), int(shared[best])


def _scan(texts: pa.Array, names: list[str], templates: list[Counter], least: float) -> Iterator[tuple[int, str, float, int, int]]:
    sizes = np.array([t.total() for t in templates])
    known = np.unique(np.array([p for t in templates for p in t], np.uint64))
    counts = np.zeros((len(templates), len(known)), int)
    for t, template in enumerate(templates):
        counts[t, np.searchsorted(known, np.array(list(template), np.uint64))] = list(template.values())
    for row, words, line in whole_texts(texts, MARKS):
        if len(words) < 2:
            continue
        pairs = _pairs(words)
        which = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
        hit = known[which] == pairs
        hit &= row[1:] == row[:-1]
        begins = np.searchsorted(row, row)
        gap = np.diff(line, prepend=-1)
        taken: dict[tuple[int, str], tuple[float, int, int]] = {}
        explained = np.zeros(len(row), int)  # per word, the most pairs shared by a match that covers it
        # A notice is a line, a paragraph, or the whole text.
        for new in (gap > 0, gap > 1, np.zeros(len(row), bool)):
            unit = np.cumsum(new | (np.diff(row, prepend=-1) != 0)) - 1
            hits = np.bincount(unit[1:][hit & (unit[1:] == unit[:-1])], minlength=unit[-1] + 1)
            size = np.bincount(unit) - 1
            starts = np.searchsorted(unit, np.arange(unit[-1] + 1))
            for u in np.flatnonzero(2 * hits >= least * (size + sizes.min())):
                a, n = int(starts[u]), int(size[u])
                own = Counter(pairs[a : a + n].tolist())
                # Even a template that holds all the pairs of the smaller side is not like enough outside these sizes.
                possible = np.flatnonzero(2 * np.minimum(sizes, n) >= least * (sizes + n))
                both = [(own & templates[t]).total() for t in possible]
                alike = [(2 * k / (n + int(sizes[t])), names[t], k) for k, t in zip(both, possible, strict=True)]
                likeness, name, shared = max(alike, default=(0.0, "", 0))
                key = int(row[a]), name
                if likeness >= least:
                    explained[a : a + n + 1] = np.maximum(explained[a : a + n + 1], shared)
                    if likeness > taken.get(key, (0.0,))[0]:
                        taken[key] = likeness, a - int(begins[a]), n + 1
        # Or it stands among other words.  The texts are set apart, so that no window reaches into two.
        place = np.arange(len(row)) + (row + 1) * int(sizes.max())
        spots = place[:-1][hit], which[hit]
        within = [(n, n / int(sizes[t]), names[t], start, int(sizes[t])) for t in range(len(names)) for start, n in _windows(*spots, counts[t], least)]
        for shared, likeness, name, start, n in sorted(within, reverse=True):
            a = int(np.searchsorted(place, start))
            b = min(a + n + 1, int(np.searchsorted(row, row[a], "right")))
            if explained[a:b].max() >= shared:
                continue
            explained[a:b] = shared
            key = int(row[a]), name
            if likeness > taken.get(key, (0.0,))[0]:
                taken[key] = likeness, a - int(begins[a]), b - a
        for (at, name), found in sorted(taken.items()):
            yield at, name, *found


def scan(texts: DataFrame, least: float = 0.8, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Licences that lines, paragraphs, whole texts or passages within a line of ``texts`` (id, text) name.

    Each of these counts for the template that it is most like; a passage has
    the template's length, and counts where no other match shares as many word pairs.  One row for
    each text and licence, with its best match: the likeness
    (twice the shared word pairs over all word pairs of both, repeats
    included), where it begins, and its length in words.  Words are compared
    in lower case without punctuation.  Null and empty texts match nothing.
    """
    names = [name for name, _ in templates]
    counted = [Counter(_pairs(_words(text)).tolist()) for _, text in templates]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_scan(batch.column(1), names, counted, least))
            if found:
                at, *columns = zip(*found, strict=True)
                yield pa.record_batch([batch.column(0).take(pa.array(at)), *map(pa.array, columns)], ["id", "licence", "likeness", "first_word", "n_words"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(run, MATCH.format(kind))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document."""
    documents = read_table(spark, root, "documents")
    return scan(documents.select(F.col("doc_id").alias("id"), "text")).withColumnRenamed("id", "doc_id")
