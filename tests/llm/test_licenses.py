"""Notices, inheritance from the nearest directory, and odd rows."""

import math
import re
from collections import Counter

from ledgerflow.llm.licenses import LEAST_SIMILARITY, TEMPLATES, TERM, scan_licenses


def test_notices_and_nearest_directory(spark):
    files = [
        ("LICENSE", "Released under the MIT License."), ("a/x.py", "code"), ("a/b/LICENSE.txt", "preamble\nLicensed under the Apache License, Version 2.0."),
        ("a/b/c/y.py", None), ("a/b/c/z.py", "text\nThis work is licensed under the GNU General Public License, version 3.\n"),
        ("a/b/c/w.py", "a driving license is required to rent this car today"), ("top.py", ""), (None, "x"), ("top.py", ""),
    ]
    got = [tuple(r) for r in scan_licenses(spark.createDataFrame([(*f, 1) for f in files], "path string, text string, license int")).select("path", "license", "license_from").collect()]
    assert sorted(got, key=str) == sorted([
        ("LICENSE", "MIT", "file"), ("a/x.py", "MIT", ""), ("a/b/LICENSE.txt", "Apache-2.0", "file"), ("a/b/c/y.py", "Apache-2.0", "a/b"),
        ("a/b/c/z.py", "GPL-3.0", "file"), ("a/b/c/w.py", "Apache-2.0", "a/b"), ("top.py", "MIT", ""), ("top.py", "MIT", ""), (None, None, None),
    ], key=str)


def test_every_template_finds_itself(spark):
    rows = [(name, f"{wording}.") for name, wordings in TEMPLATES.items() for wording in wordings]
    files = spark.createDataFrame(rows, "path string, text string")
    assert all(r.license == r.path and r.similarity > 0.99 for r in scan_licenses(files).collect())
    assert scan_licenses(files.limit(0)).count() == 0


# Made-up files with the usual notices in the places where they are found.
FILES = {
    "// SPDX-License-Identifier: MIT\nint x;": "MIT",
    "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
    "BSD 3-Clause License\n\nCopyright (c) 2020, Someone\nAll rights reserved.": "BSD-3-Clause",
    "/*\n * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n"
    " * the Free Software Foundation; either version 2 of the License, or\n * (at your option) any later version.\n */\nint y;": "GPL-2.0",
    "                    GNU AFFERO GENERAL PUBLIC LICENSE\n                       Version 3, 19 November 2007\n\nPreamble": "AGPL-3.0",
    "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999": "LGPL-2.1",
    "A tool for many things that nobody asked for. Released under the MIT License. It runs on every known machine.": "MIT",
    "word " * 200000 + "\nLicensed under the Apache License, Version 2.0.\n" + "word " * 200000: "Apache-2.0",
    "Copyright 2020 Someone. All rights reserved.": None,
    "no notice": None,
}


def test_usual_notices_are_told_apart(spark):
    rows = [(f"d{n}/f", text) for n, text in enumerate(FILES)]
    got = {r.path: r.license for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {f"d{n}/f": license for n, license in enumerate(FILES.values())}


def test_similarity_equals_a_plain_cosine(spark):
    words = lambda text: Counter(re.findall(TERM, text.lower()))
    holders = Counter(term for wordings in TEMPLATES.values() for term in {t for w in wordings for t in words(w)})
    weigh = lambda text: {t: n * (math.log((len(TEMPLATES) + 1) / holders.get(t, 1)) + 0.1) for t, n in words(text).items()}
    size = lambda v: math.sqrt(sum(x * x for x in v.values()))

    def best(notice):
        a, found = weigh(notice), []
        for name, wordings in TEMPLATES.items():
            for b in map(weigh, wordings):
                found.append((round(sum(x * b.get(t, 0) for t, x in a.items()) / (size(a) * size(b)), 6), name))
        return max(found)

    notices = ["licensed under the license of apache 2.0", "the mozilla license version 2.0 or mit", "gnu license version 3", "copyright of isc"]
    got = scan_licenses(spark.createDataFrame([(f"{n}/f", t) for n, t in enumerate(notices)], "path string, text string")).collect()
    for row in got:
        similarity, name = best(notices[int(row.path[0])])
        assert (row.license, row.similarity and round(row.similarity, 6)) == ((name, similarity) if similarity >= LEAST_SIMILARITY else (None, None))
