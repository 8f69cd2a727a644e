import textwrap

from sluice.llm.licenses import ISC, MIT, TEXTS, known_licenses, scan_licenses


def test_texts_and_lines_are_found_whatever_their_spelling(spark):
    shouted = "Copyright (c) 2020 A. Person\nAll rights reserved.\n\n" + MIT.upper().replace(",", " ,").replace("\n", "\r\n")
    rows = [
        (1, shouted),
        (2, "Some prose.\nReleased under the  MIT licence!\nMore prose."),
        (3, MIT.replace("free of charge", "for a small fee")),
        (4, "licensed under the GNU General Public Licence (version 3)"),
        (5, None),
        (6, ""),
        (7, "Copyright 1999 Nobody"),
        (8, ISC),
        (8, ISC),
        (9, "Licensed under the Apache License, Version 2.1."),
        (10, "We discuss texts released under the MIT License."),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, license string")
    found = sorted(tuple(r) for r in scan_licenses(docs, known_licenses(spark)).collect())
    assert found == [(1, 0, "MIT"), (2, 2, "MIT"), (4, 0, "GPL-3.0"), (4, 1, "GPL-3.0"), (8, 0, "ISC"), (8, 0, "ISC")]
    assert scan_licenses(docs.limit(0), known_licenses(spark)).count() == 0


def test_whole_texts_and_runs_of_lines_are_found(spark):
    names = ["Apache-2.0", "GPL-3.0", "BSD-3-Clause", "BSD-2-Clause", "LGPL-2.1", "MPL-2.0"]
    rows = [(i, (TEXTS / f"{name}.txt").read_text()) for i, name in enumerate(names)]
    rows.append((10, "About this program\n\n" + textwrap.fill(MIT, 50) + "\nMore prose."))
    rows.append((11, "About this program\n" + MIT + " More prose."))
    found = {tuple(r) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known_licenses(spark)).collect()}
    assert {(i, name) for i, line, name in found if line == 0} == set(enumerate(names))
    assert {r for r in found if r[0] >= 10} == {(10, 3, "MIT")}


def test_long_runs_without_words_and_many_lines(spark):
    # made-up texts: 50,000 characters that are no word, and 20,000 lines
    notice = "Released under the MIT License."
    rows = [(1, f"{notice}\n{'-. ' * 17_000}"), (2, f"a{' ' * 50_000}b\n{notice}"), (3, "one of many lines\n" * 20_000 + notice)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known_licenses(spark)).collect()
    assert {tuple(r) for r in found} == {(1, 0, "MIT"), (1, 1, "MIT"), (2, 2, "MIT"), (3, 20_001, "MIT")}
