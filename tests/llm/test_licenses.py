"""Licence notices and their inheritance along made-up source trees."""

from churnscope.llm.licenses import NOTICES, TEXTS, file_licenses

SCHEMA = "doc_id long, path string, text string, license string"


def test_notices_and_inheritance(spark):
    rows = [
        (1, "a/LICENSE", "Some words\nReleased under the MIT License.", ""),
        (2, "a/b/c/code.py", "no notice", ""),
        (3, "a/b/COPYING.txt", "This work is licensed under the GNU General Public License, version 3.", ""),
        (4, "a/x.py", "# Licensed under the Apache License, Version 2.0.\ncode", ""),
        (5, "a/b", None, ""), (6, "other/y.py", "we talk about a license to fish in many lakes here", ""), (7, None, "Released under the MIT License", ""),
        (8, None, "", ""), (2, "a/b/c/code.py", "no notice", ""), (9, "top.py", "", ""),
    ]
    found = [tuple(r)[:1] + (r.license, r.inherited_from) for r in file_licenses(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(found) == [
        (1, "MIT", None), (2, "GPL-3.0", "a/b/COPYING.txt"), (2, "GPL-3.0", "a/b/COPYING.txt"), (3, "GPL-3.0", None), (4, "Apache-2.0", None),
        (5, "MIT", "a/LICENSE"), (6, None, None), (7, "MIT", None), (8, None, None), (9, None, None)]


def test_every_known_notice_is_its_own_licence(spark):
    rows = [(k, None, f"// {notice}.", "") for k, (_, notice) in enumerate(NOTICES)]
    found = {r.doc_id: r.license for r in file_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {k: name for k, (name, _) in enumerate(NOTICES)}


def test_headers_identifiers_and_full_texts(spark):
    """Made-up files around the real headers and texts of known licences."""
    holder, wanted, rows = "Copyright (c) 2021 Some Body and others", {}, []

    def add(name, text, path=None):
        wanted[len(rows)] = name
        rows.append((len(rows), path or f"src{len(rows)}/file", text, ""))

    for path in sorted(TEXTS.glob("*.txt")):
        add(path.stem, f"{holder}\n\n{path.read_text()}", f"{path.stem}/LICENSE")
        add(path.stem, "no notice", f"{path.stem}/src/lib/code.c")
    for path in sorted((TEXTS / "headers").glob("*.txt")):
        lines = [holder, "", *path.read_text().splitlines()]
        add(path.stem, "\n".join(lines))
        code = "\n\nint fish(int lake) { return lake + 1; }  // counts every carp, pike and perch\n" * 3
        add(path.stem, "/*\n" + "\n".join(f" * {line}" for line in lines) + "\n */" + code)
        add(path.stem, "#!/bin/sh\n" + "\n".join(f"# {line}" for line in lines) + code)
    for name, written in [("MIT", "MIT"), ("Apache-2.0", "Apache-2.0"), ("GPL-2.0", "GPL-2.0-only"), ("LGPL-3.0", "LGPL-3.0-or-later"), ("MIT OR GPL-2.0", "MIT OR GPL-2.0+")]:
        add(name, f"// SPDX-License-Identifier: {written}\nint x;")
    found = {r.doc_id: r.license for r in file_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == wanted


def test_empty_table(spark):
    assert file_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
