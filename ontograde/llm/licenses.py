"""License scans: find the license notices that documents carry.

Notices vary in length, so templates are grouped by size, and every group cuts the documents into
overlapping windows that are a quarter larger than its templates: each place where a template could
stand lies within one window. A window and a template that stands in it share most of their shingles,
so that each MinHash value agrees with a probability of at least 0.3. `BANDS` bands of one value each
retrieve a template with a probability above 0.99999. Retrieved templates are then compared with the
window, shingle by shingle. Templates of a single shingle are looked up directly.

Only letters and digits count, in templates and documents alike: punctuation varies, and in source
files comment marks stand between the words of a notice.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontograde.llm.shingles import WORD, mix, shingle_hashes, slices, without_marks, words_of

BANDS = 32
_FACTORS = mix(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)

#: Notices of common licenses as they are written in files and at the end of texts, by SPDX name.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
     "file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
     'and associated documentation files (the "Software"), to deal in the Software without restriction'),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the "
     "terms of the GNU General Public License as published by the Free Software Foundation, either version "
     "3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are "
     "permitted provided that the following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the "
     "terms of the GNU General Public License as published by the Free Software Foundation; either version "
     "2 of the License, or (at your option) any later version."),
    ("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the "
     "terms of the GNU Affero General Public License as published by the Free Software Foundation, either "
     "version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the "
     "terms of the GNU Lesser General Public License as published by the Free Software Foundation, either "
     "version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under the "
     "terms of the GNU Lesser General Public License as published by the Free Software Foundation; either "
     "version 2.1 of the License, or (at your option) any later version."),
]
FIELDS = "license string, template int, first_word long, n_shingles long, n_found long"


class TemplateIndex:
    """Templates by shingle length and size group with their MinHash values. Templates with fewer words
    than a shingle are one shingle of their own length."""

    def __init__(self, texts: list[str], shingle_words: int, threshold: float):
        self.threshold = threshold
        plain = without_marks(pa.array(texts, pa.string()))
        rows, hashes = shingle_hashes(plain, shingle_words)
        self.shingles = [np.unique(hashes[rows == i]) for i in range(len(texts))]
        self.groups: dict[int, dict[int, list[dict[int, list[int]]]]] = {}
        self.single: dict[int, dict[int, list[int]]] = {}
        for template, held in enumerate(self.shingles):
            size = min(shingle_words, len(words_of(plain[template].as_py())))
            if len(held) == 1:
                self.single.setdefault(size, defaultdict(list))[int(held[0])].append(template)
            elif len(held):
                span = 1 << (len(held) - 1).bit_length()
                bands = self.groups.setdefault(size, {}).setdefault(span, [defaultdict(list) for _ in range(BANDS)])
                for band, value in zip(bands, (held[:, None] * _FACTORS).min(0).tolist(), strict=True):
                    band[value].append(template)

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """(row, template, first word, shingles found) for the best place of each template that a
        text column without nulls contains; of equally good places, the first."""
        plain = without_marks(texts)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for size in self.groups.keys() | self.single.keys():
            rows, hashes = shingle_hashes(plain, size)
            opening = np.searchsorted(rows, np.arange(len(texts)))
            for row, template, start, found in self._places(rows, hashes, size):
                place = (-found, start - int(opening[row]))
                best[row, template] = min(place, best.get((row, template), place))
        worded: tuple[int, list[int]] = (-1, [])
        for row, template, place, found in self._clearest(best):
            if worded[0] != row:
                words = without_marks(pa.array(WORD.findall(texts[row].as_py()), pa.string()))
                worded = row, np.flatnonzero(pc.binary_length(words).to_numpy(zero_copy_only=False)).tolist()
            yield row, template, worded[1][place], found

    def _places(self, rows: np.ndarray, hashes: np.ndarray, size: int) -> Iterator[tuple[int, int, int, int]]:
        """(row, template, first shingle, shingles found) of the places where templates of one shingle
        length stand."""
        single = self.single.get(size, {})
        for at in np.flatnonzero(np.isin(hashes, np.fromiter(single, np.uint64, len(single)))).tolist():
            for template in single[int(hashes[at])]:
                yield int(rows[at]), template, at, 1
        for span, bands in self.groups.get(size, {}).items():
            step = span // 4 or 1
            width = span + step
            for template, start in self._retrieved(hashes, bands, step, width):
                # The row is that of the first match; a window may reach into the next text.
                window, held = slice(start, start + width), self.shingles[template]
                met = np.isin(hashes[window], held)
                for row in np.unique(rows[window][met]).tolist():
                    own = np.flatnonzero(met & (rows[window] == row))
                    found = len(np.unique(hashes[window][own]))
                    if found >= self.threshold * len(held) - 1e-9:
                        yield row, template, start + int(own[0]), found

    def _clearest(self, best: dict) -> Iterator[tuple[int, int, int, int]]:
        """(row, template, place, found) without the templates that overlap a better match, or
        an equally good one of a longer template."""
        taken: dict[int, list[tuple[int, int, tuple[float, int]]]] = defaultdict(list)
        sizes = [len(held) for held in self.shingles]
        rank = {key: (-found / sizes[key[1]], sizes[key[1]]) for key, (found, _) in best.items()}
        for key in sorted(best, key=lambda key: (key[0], -rank[key][0], -rank[key][1], key[1])):
            (row, template), (found, place) = key, best[key]
            end = place + sizes[template]
            if not any(place < b and a < end and rank[key] < other for a, b, other in taken[row]):
                taken[row].append((place, end, rank[key]))
                yield row, template, place, -found

    @staticmethod
    def _retrieved(hashes: np.ndarray, bands: list, step: int, width: int) -> set[tuple[int, int]]:
        """(template, start of window) that agree in a band."""
        found: set[tuple[int, int]] = set()
        if not len(hashes):
            return found
        starts = np.arange(0, len(hashes), step)
        for factor, band in zip(_FACTORS, bands, strict=True):
            lows = np.minimum.reduceat(hashes * factor, starts)
            low = lows.copy()
            for ahead in range(1, -(-width // step)):
                np.minimum(low[:-ahead], lows[ahead:], out=low[:-ahead])
            for at in np.flatnonzero(np.isin(low, np.fromiter(band, np.uint64, len(band)))).tolist():
                found.update((template, int(starts[at])) for template in band[int(low[at])])
        return found


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    notices: list[tuple[str, str]] | None = None, shingle_words: int = 5,
                    threshold: float = 0.8) -> DataFrame:
    """One row per document and template that it contains: the id, `license`, `template` (its place
    in `notices`), `first_word` (where it begins, counted from 0), `n_shingles` of the template,
    `n_found` of them, and `containment`. Where notices overlap, only the best match counts, so that
    versions of one notice are told apart. Null or blank texts contain nothing."""
    notices = NOTICES if notices is None else notices
    index = TemplateIndex([text for _, text in notices], shingle_words, threshold)
    names = [name for name, _ in notices]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                found = list(index.search(texts))
                ids = batch.column(0).take(pa.array([start + f[0] for f in found], pa.int64()))
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array([names[f[1]] for f in found], pa.string()),
                    pa.array([f[1] for f in found], pa.int32()), pa.array([f[2] for f in found], pa.int64()),
                    pa.array([len(index.shingles[f[1]]) for f in found], pa.int64()),
                    pa.array([f[3] for f in found], pa.int64()),
                ], names=[id_col, "license", "template", "first_word", "n_shingles", "n_found"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").cast("string"))
    return rows.mapInArrow(scan, f"`{id_col}` {kind}, {FIELDS}").withColumn(
        "containment", F.col("n_found") / F.col("n_shingles"))
