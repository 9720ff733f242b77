"""License notices against plain shingle containment."""

from __future__ import annotations

import random
import re

from ledgerlens.llm.licenses import TEMPLATES, bands_for, scan_licenses


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_finds_whole_and_edited_notices(spark):
    chance = random.Random(2)
    filler = lambda: " ".join(chance.choice("abcdefg") * 3 for _ in range(chance.randrange(60)))
    docs = []
    for i, (name, notice) in enumerate([*TEMPLATES.items()] * 4):
        words = notice.split()
        if len(words) > 30 and i % 2:
            words[0] = "edited"
        docs.append((i, name, f"{filler()}\n{' '.join(words).upper() if i % 3 else ' '.join(words)}\n{filler()}"))
    docs += [(900, None, "The license of this work is under review by the public."), (901, None, None), (902, None, ""),
             (0, docs[0][1], docs[0][2])]
    df = spark.createDataFrame([(i, t, "own") for i, _, t in docs], "doc_id long, text string, license string")
    found = {(r["doc_id"], r["license"]): r for r in scan_licenses(df, templates=TEMPLATES).collect()}
    expected = {(i, name) for i, _, text in docs for name, notice in TEMPLATES.items()
                if len(shingles(notice) & shingles(text)) >= 0.8 * len(shingles(notice))}
    assert {*found} == expected
    assert {(i, name) for i, name, _ in docs if name} <= expected


def test_enough_bands():
    assert (1 - 0.5 * 0.8 / 2.1) ** bands_for(0.8) <= 1e-4


def test_empty_tables_and_no_templates(spark):
    docs = spark.createDataFrame([(1, "Released under the MIT License.")], "doc_id long, text string")
    assert scan_licenses(docs.limit(0)).count() == 0
    assert scan_licenses(docs, templates={}).count() == 0
    assert scan_licenses(docs, templates={"wordless": "...", "other": "BSD License"}).count() == 0


def test_short_notices(spark):
    texts = ["// SPDX-License-Identifier: MIT\nint main() {}", "# SPDX-License-Identifier: GPL-2.0-only", "MIT License\n\nCopyright", "license", "MIT, licensed"]
    found = {(r["doc_id"], r["license"]) for r in scan_licenses(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    assert found == {(0, "MIT"), (1, "GPL-2.0"), (2, "MIT")}


def test_usual_wordings_of_common_licenses(spark):
    notices = {
        "This project is licensed under the MIT License - see the LICENSE file": "MIT",
        "The code is distributed under the GNU Lesser General Public License.": "LGPL",
        "Text is available under the Creative Commons Attribution-ShareAlike 4.0 License": "CC-BY-SA-4.0",
        "You may use it under the terms of the Apache License 2.0 only": "Apache-2.0",
        "/* This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/. */": "MPL-2.0 header",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies.": "ISC permission",
        "He was released under the terms of an agreement.": None,
    }
    found = scan_licenses(spark.createDataFrame([*enumerate(notices)], "doc_id long, text string")).collect()
    pairs = {(r["doc_id"], r["license"]) for r in found}
    assert {(i, name) for i, name in enumerate(notices.values()) if name} <= pairs
    assert len(notices) - 1 not in {i for i, _ in pairs}
