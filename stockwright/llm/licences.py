"""Search for licence notices in documents.

Winnowed fingerprints of the notices (the least of every few neighbouring 3-word
hashes) form an inverted index. A document's hits in it pick notices and places;
there a banded alignment matches the words of both in order, so that a notice is
found with words changed, added or left out, and reported with its span. The words
that tell licences apart must agree, and of notices that share words the best stays.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.words import LETTERS, Words, run_hashes, slices

GRAM, WINNOW = 3, 2
#: How many words an alignment may drift, besides one for every so many words of the notice, and the share of a notice that must be found.
BAND, DRIFT, COVERAGE = 6, 20, 0.8
#: A place is aligned if it has a fingerprint for every so many words of the notice. With 80% of the words found in order, about a quarter of all words start one.
SPARSE = 10
_ALPHABET = LETTERS.copy()
_ALPHABET[0x30:0x3A] = True
#: Words that make another licence of one with the same name: a place may have no more of them than the notice.
VARIANTS = "lesser affero nc sa nd noncommercial commercial sharealike alike noderivatives noderivs derivatives derivs"
#: Words of names and versions: a notice of up to SHORT words needs all of its own, besides those of the name it is listed under.
NAMES = f"{VARIANTS} apache mit isc bsd gnu library mozilla eclipse boost cc cc0 creative commons attribution 1 2 3 4 5 6 7 8 9"
SHORT = 60

_CC_KINDS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_GNU = {
    "GPL-2.0": ("GNU General Public License", "2"), "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"), "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"), "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_GNU_GRANT = "This program is free software: you can redistribute it and/or modify it under the terms of the {0} as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version."

#: Public texts of common notices: one-line references, the grants that files carry, and whole licences ("text").
NOTICES = {
    "Reserved": "All rights reserved.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 notice": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    "MIT": "Released under the MIT License",
    "MIT notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    **{name: f"This work is licensed under the {title}, version {version}" for name, (title, version) in _GNU.items()},
    **{f"{name} notice": _GNU_GRANT.format(*licence) for name, licence in _GNU.items()},
    "AGPL-3.0 preamble": "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, specifically designed to ensure cooperation with the community in the case of network server software.",
    "MPL-2.0": "Licensed under the Mozilla Public License, Version 2.0",
    "MPL-2.0 notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "EPL-2.0 notice": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0",
    "BSD": "Released under the BSD License",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0",
    "Apache-2.0 OR MIT": "Licensed under either of Apache License, Version 2.0 or MIT license at your option",
    "CC0-1.0": "Licensed under CC0 1.0",
    "CC0-1.0 notice": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    "BSD notice": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "ISC notice": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    **{f"CC-{kind}-{version}": f"Licensed under CC {kind} {version}" for kind in _CC_KINDS for version in ("2.0", "2.5", "3.0", "4.0")},
    **{f"CC-{kind}-4.0 notice": f"This work is licensed under a Creative Commons {title} 4.0 International License" for kind, title in _CC_KINDS.items()},
    **{f"CC-{kind}-3.0 notice": f"This work is licensed under a Creative Commons {title} 3.0 Unported License" for kind, title in _CC_KINDS.items()},
    **{f"{file.stem} text": file.read_text("utf-8") for file in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))},
}


def _hashes(text: str) -> np.ndarray:
    return Words(pa.array([text]), _ALPHABET).hashes(fold_case=True)


class Index:
    """The notices' word hashes, and their winnowed fingerprints with the notice and place of each."""

    def __init__(self, notices: dict[str, str]):
        self.names = list(notices)
        words = Words(pa.array(list(notices.values()), pa.string()), _ALPHABET)
        self.words = np.split(words.hashes(fold_case=True), words.first[1:-1])
        self.variants = _hashes(VARIANTS)
        self.needed = []
        for name, own in zip(self.names, self.words):
            telling = np.setdiff1d(_hashes(f"{NAMES} {name.split(' ')[0]}"), _hashes("0 by")) if len(own) <= SHORT else self.variants
            self.needed.append(np.intersect1d(own, telling))
        found = []
        for notice, own in enumerate(self.words):
            starts = np.arange(max(len(own) - GRAM + 1, 1))
            grams = run_hashes(own, starts, np.minimum(starts + GRAM, len(own)))
            if len(grams) > WINNOW:
                near = np.lib.stride_tricks.sliding_window_view(grams, WINNOW)
                starts = np.unique(near.argmin(1) + np.arange(len(near)))
            found += [(grams[k], notice, k) for k in starts]
        found.sort()
        self.grams = np.array([f[0] for f in found], np.uint64)
        self.notices, self.places = (np.array([f[k] for f in found], np.int64) for k in (1, 2))

    def agrees(self, notice: int, span: np.ndarray) -> bool:
        """Whether a span of text has the words that tell this notice's licence from others."""
        own = self.words[notice]
        return bool(np.isin(self.needed[notice], span).all()) and all((span == word).sum() <= (own == word).sum() for word in self.variants)

    def hits(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a gram's number and an index entry with the same hash."""
        low, high = np.searchsorted(self.grams, grams), np.searchsorted(self.grams, grams, side="right")
        some = np.flatnonzero(high > low)
        counts = (high - low)[some]
        at = np.repeat(some, counts)
        return at, np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts) + low[at]


def align(notice: np.ndarray, text: np.ndarray, band: int) -> tuple[int, int, int]:
    """The most words of a notice found in order in a text, no further than the band from the diagonal: count, first, last.

    The text starts a band before the notice. Of equal counts the shortest span
    wins, and of equal spans the one that ends nearest to the diagonal.
    """
    width = 2 * band + 1
    text = np.concatenate([text, np.zeros(max(len(notice) + width - 1 - len(text), 0), np.uint64)])
    one, low = 1 << 32, (1 << 32) - 1
    best = np.zeros(width, np.int64)  # by how far the text is ahead: the count, and in the low half the first matched word
    top, found = -1, (0, -1, -1)
    for i, word in enumerate(notice):
        shifts = np.flatnonzero(text[i : i + width] == word)
        after = np.append(best[1:], best[-1])
        if len(shifts):
            before = best[shifts]
            matched = np.where(before > 0, before, shifts + i) + one
            after[shifts] = np.maximum(after[shifts], matched)
            after = np.maximum.accumulate(after)
            rank = ((matched >> 32) << 40) - ((shifts + i - (matched & low)) << 16) - np.abs(shifts - band)
            k = rank.argmax()
            if rank[k] > top:
                top, found = rank[k], (int(matched[k] >> 32), int(matched[k] & low), int(shifts[k]) + i)
        best = after
    return found


def find_notices(docs: DataFrame, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Find licence notices in whole texts.

    docs needs doc_id and text; notices has the text to look for by name. Returns doc_id, licence, coverage (the share of
    the notice's words found, 0.8 or more), start and end (characters of the
    text), one row for each place, with the notice that fits it best. Case, signs and spacing don't matter. Texts
    that are null, empty or without a notice give no row; a row that occurs twice
    is reported twice.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Index(notices))

    def scan(batches):
        index = shared.value
        for part in slices(batches):
            words = Words(part.column("text"), _ALPHABET)
            hashes = words.hashes(fold_case=True)
            starts, texts = words.windows(GRAM)
            at, entry = index.hits(run_hashes(hashes, starts, starts + GRAM))
            # Hits on nearly the same diagonal belong to one place, unless a repeat of the notice could start there.
            begin, group = starts[at] - index.places[entry], texts[at] * len(index.words) + index.notices[entry]
            order = np.lexsort((begin, group))
            begin, group = begin[order], group[order]
            sizes = np.array([len(own) for own in index.words])[group % len(index.words)]
            bands = BAND + sizes // DRIFT
            line = group * (1 << 32) + begin + (1 << 31)
            near = np.searchsorted(line, line + bands, side="right") - np.arange(len(line))
            matches, end = [], -1
            for k in np.flatnonzero(near >= sizes // SPARSE):
                if line[k] <= end:
                    continue
                end = line[k] + min(bands[k], sizes[k] - 1)
                text, notice = divmod(int(group[k]), len(index.words))
                low, high = words.first[text], words.first[text + 1]
                own, band = index.words[notice], int(bands[k])
                place = begin[k] - band
                around = hashes[max(place, low) : min(begin[k] + len(own) + band, high)]
                around = np.concatenate([np.zeros(max(low - place, 0), np.uint64), around])
                count, first, last = align(own, around, band)
                if count >= COVERAGE * len(own) and index.agrees(notice, hashes[place + first : place + last + 1]):
                    matches.append((text, notice, count, place + first, place + last))
            # The notice with the most words found, less those missing, takes its words from the others.
            matches.sort(key=lambda m: (len(index.words[m[1]]) - 2 * m[2], m))
            taken, kept = np.zeros(len(hashes), bool), []
            for match in matches:
                span = slice(match[3], match[4] + 1)
                if not taken[span].any():
                    taken[span] = True
                    kept.append(match)
            if kept:
                # Characters before each byte: those that continue a character don't count.
                chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
                text, notice, count, first, last = np.array(kept).T
                base = chars[words.offsets[text]]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").take(pa.array(text)),
                    pa.array([index.names[k] for k in notice], pa.string()),
                    pa.array(count / np.array([len(index.words[k]) for k in notice])),
                    pa.array(chars[words.starts[first]] - base),
                    pa.array(chars[words.ends[last]] - base),
                ], ["doc_id", "licence", "coverage", "start", "end"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, licence string, coverage double, start long, end long")


def licence_notices(spark, sf_dir: str) -> DataFrame:
    """The licence notices in each document, with coverage and span."""
    return find_notices(spark.read.parquet(f"{sf_dir}/documents.parquet"))
