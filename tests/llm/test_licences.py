from runcast.llm.licences import TEXTS, scan_licences


def test_headers_and_folders(spark):
    """Files made up for the test."""
    rows = [
        ("a/LICENSE", "Licensed under the Apache License, Version 2.0."),
        ("a/b/c/x.py", "some code\nmore of it"),
        ("a/b/y.py", "# released under the MIT license\ncode"),
        ("a/b/d/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."),
        ("a/b/d/e/z.py", None),
        ("top.py", "we issue a driving licence to everyone who passes"),
        ("ab/x.py", ""),
        ("a/b/c/x.py", "some code\nmore of it"),
        (None, "Released under the MIT License."),
        ("long.txt", "words " * 100_000 + "\nLicensed under CC BY-NC 4.0."),
    ]
    files = spark.createDataFrame([(p, t, "x") for p, t in rows], "path string, text string, licence string")
    found = {r.path: (r.licence, r.origin) for r in scan_licences(files).collect()}
    assert found == {
        "a/LICENSE": ("Apache-2.0", "header"), "a/b/c/x.py": ("Apache-2.0", "a"), "a/b/y.py": ("MIT", "header"),
        "a/b/d/COPYING.txt": ("GPL-3.0-only", "header"), "a/b/d/e/z.py": ("GPL-3.0-only", "a/b/d"),
        "top.py": (None, None), "ab/x.py": (None, None), "long.txt": ("CC-BY-NC-4.0", "header"),
    }
    assert scan_licences(files.limit(0)).count() == 0


def test_full_texts_and_passages(spark):
    """Files made up for the test, around the texts of real licences."""
    mit = "MIT License\n\nCopyright (c) 2020 Some Body\n\n" + TEXTS["MIT"][0].split("\n\n", 1)[1]
    comment = lambda text: "".join(f"# {line}\n" for line in text.split("\n")) + "\ncode"
    gnu = "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation; either version 2 of the License, or\n(at your option) any later version."
    rows = {
        "m/LICENSE": (mit, "MIT"), "m/src/x.py": ("code", "MIT"), "g/COPYING": (TEXTS["GPL-2.0-only"][0], "GPL-2.0-only"),
        "h/COPYING": (TEXTS["GPL-3.0-only"][0], "GPL-3.0-only"), "b/LICENSE": (TEXTS["BSD-2-Clause"][0], "BSD-2-Clause"),
        "spdx.c": ("// SPDX-License-Identifier: MIT\nint x;", "MIT"), "title.txt": ("Mozilla Public License Version 2.0", "MPL-2.0"),
        "commented.py": (comment(mit), "MIT"), "later.py": (comment(gnu), "GPL-2.0-or-later"),
        "long.txt": ("Many words stand before it in this line. Released under the MIT License. And many more words follow after it.", "MIT"),
        "open.txt": ("GNU GENERAL PUBLIC LICENSE", None), "other.txt": ("All rights reserved. Copyright by nobody.", None),
    }
    files = spark.createDataFrame([(p, t) for p, (t, _) in rows.items()], "path string, text string")
    assert {r.path: r.licence for r in scan_licences(files).collect()} == {p: want for p, (_, want) in rows.items()}
