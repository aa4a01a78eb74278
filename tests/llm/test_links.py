"""Licence scans and quotation linking. All files and messages are made up for the tests."""

from pathlib import Path

from storelens.llm import licenses
from storelens.llm.licenses import scan_licences
from storelens.llm.quotations import conversations_from_quotes


def test_licences_from_headers_files_and_directories(spark):
    files = [
        ("a/LICENSE", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
        ("a/x.py", "code\n# Licensed under the Apache License, Version 2.0\nmore code"),
        ("a/b/y.py", "plain code"),
        ("a/b/c/COPYING.txt", "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"),
        ("a/b/c/d/z.py", None),
        ("top.py", "a driving licence is no permission to copy this long line about something else entirely"),
        ("ab/q.py", "plain"),
        (None, "Released under the MIT License"),
        ("a/b/y.py", "plain code"),
    ]
    docs = spark.createDataFrame([(*f, "x") for f in files], "path string, text string, licence string")
    got = sorted(((r.path, r.licence, r.inherited_from) for r in scan_licences(docs).collect()), key=str)
    assert got == sorted(
        [
            ("a/LICENSE", "MIT", None),
            ("a/x.py", "Apache-2.0", None),
            ("a/b/y.py", "MIT", "a"),
            ("a/b/y.py", "MIT", "a"),
            ("a/b/c/COPYING.txt", "GPL-3.0", None),
            ("a/b/c/d/z.py", "GPL-3.0", "a/b/c"),
            ("top.py", None, None),
            ("ab/q.py", None, None),
            (None, "MIT", None),
        ],
        key=str,
    )
    assert scan_licences(docs.limit(0)).count() == 0


def test_versions_whole_texts_and_unknown_licences(spark):
    texts = Path(licenses.__file__).parent / "licence_texts"
    gpl = "# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation; either version 2 of the License, or\n# (at your option) any later version."
    bsd = "".join(f"// {s}\n" for s in (texts / "BSD-2-Clause.txt").read_text().split("\n")) + "int main() {}"
    own = {
        "gpl2": ("licensed under the GNU General Public License, version 2", "GPL-2.0"),
        "header": (f"# This program is free software; you can redistribute it and/or modify\n{gpl}\nimport os", "GPL-2.0"),
        "sa": ("CC BY-SA 4.0", "CC-BY-SA-4.0"),
        "sa-long": ("# Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
        "isc": ("Licensed under the ISC License", "ISC"),
        "lgpl": ("// SPDX-License-Identifier: LGPL-2.1-or-later", "LGPL-2.1"),
        "agpl": ("Licensed under the GNU Affero General Public License v3.0", "AGPL-3.0"),
        "bsd2": (bsd, "BSD-2-Clause"),
        "unknown": ("# Licensed under the Example Company Terms of 1999\ncode", None),
        "later": ("Licensed under the Mozilla Public License, version 7.0", None),
        "hint": ("# Copyright 2020 Example\n# See the LICENSE file for details", "MIT"),
        "plain": ("file permission bits", "MIT"),
    }
    files = [("r/LICENSE", (texts / "MIT.txt").read_text())] + [(f"r/{name}", text) for name, (text, _) in own.items()]
    files += [(f"{p.stem}/COPYING", p.read_text()) for p in texts.glob("*.txt")]
    files += [("r/own/LICENSE", "Licensed under the Example Company Terms of 1999"), ("r/own/x", "code")]
    wanted = {f"r/{name}": licence for name, (_, licence) in own.items()} | {f"{p.stem}/COPYING": p.stem for p in texts.glob("*.txt")}
    wanted |= {"r/LICENSE": "MIT", "r/own/LICENSE": None, "r/own/x": None}
    got = {r.path: r.licence for r in scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert {k: (v, wanted[k]) for k, v in got.items() if v != wanted[k]} == {} and len(got) == len(wanted)


def test_conversations_follow_quotes(spark):
    messages = [
        (1, "Shall we meet?\nTuesday works."),
        (2, "> Shall we meet?\n> Tuesday works.\n\nYes."),
        (3, "> > Shall we meet?\n> > Tuesday works.\n>\n> Yes.\nFine, see you."),
        (4, ">> shall we  MEET? tuesday works.\n> yes.\nMe too!"),
        (5, "> Never written by anyone\nHello?"),
        (6, None),
        (7, ""),
        (8, "> Me too!\n> \n> Hello?\nBoth."),
        (9, "Yes."),
        (10, "> Yes.\n" + "long " * 20_000),
    ]
    docs = spark.createDataFrame([(*m, 0) for m in messages], "message_id long, text string, depth int").repartition(3)
    got = {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.text) for r in conversations_from_quotes(docs).collect()}
    assert {i: v[:3] for i, v in got.items()} == {
        1: (1, 0, None), 2: (1, 1, 1), 3: (1, 2, 2), 4: (1, 2, 2), 5: (5, 0, None), 6: (6, 0, None),
        7: (7, 0, None), 8: (5, 1, 5), 9: (9, 0, None), 10: (9, 1, 9),
    }
    assert [got[i][3] for i in (2, 3, 6, 7, 8)] == ["Yes.", "Fine, see you.", None, "", "Both."]
    assert conversations_from_quotes(docs.limit(0)).count() == 0


def test_equal_messages_stay_in_their_conversations(spark):
    # Made up: two conversations that say the same from the second message on, and a copy of the first one.
    messages = [
        (1, "Is the shop open?"),
        (2, "Is it raining?"),
        (3, "> Is the shop open?\nYes."),
        (4, "> Is it raining?\nYes."),
        (5, "> > Is the shop open?\n> Yes.\nThanks."),
        (6, "> > Is it raining?\n> Yes.\nThanks."),
        (7, "> > Yes.\n> Thanks.\nBye."),
        (8, "> > > Is the shop open?\n> > Yes.\n> Thanks.\nBye."),
        (11, "Is the shop open?"),
        (12, "> Is the shop open?\nYes."),
        (13, "> > Is the shop open?\n> Yes.\nThanks."),
        (14, "> Yes.\nGood."),
        (15, "> > Is it raining?\n> Yes.\nAgain?"),
    ]
    docs = spark.createDataFrame(messages, "message_id long, text string").repartition(3)
    got = {r.message_id: r.parent_id for r in conversations_from_quotes(docs).collect()}
    assert got == {1: None, 2: None, 3: 1, 4: 2, 5: 3, 6: 4, 7: 6, 8: 5, 11: None, 12: 11, 13: 12, 14: 12, 15: 4}
