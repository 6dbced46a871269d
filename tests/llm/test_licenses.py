import textwrap

from boardfeed.llm.licenses import scan_licences


def test_headers_files_and_inheritance(spark):
    rows = [
        ("LICENSE", "Released under the MIT License."),
        ("a/LICENSE.txt", "intro\nLicensed under the Apache License, Version 2.0."),
        ("a/b/c/code.py", "no licence here at all in this line of text"),
        ("a/own.py", "text\n# This work is licensed under the GNU General Public License, version 3.\nmore"),
        ("a/LICENSED/x.py", None),
        ("z/file.py", ""),
        ("z/ab.py", "licensed under CC BY-NC 4.0"),
        ("top.py", "many words about a driving licence and the permission of my aunt to use her car on a sunny day"),
        (None, "Released under the MIT License."),
        ("z/ab.py", "licensed under CC BY-NC 4.0"),
    ]
    got = [tuple(r) for r in scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()]
    assert len(got) == len(rows)
    assert {(p, licence, at) for p, licence, _, at in got} == {
        ("LICENSE", "MIT", "LICENSE"), ("a/LICENSE.txt", "Apache-2.0", "a/LICENSE.txt"), ("a/b/c/code.py", "Apache-2.0", "a"),
        ("a/own.py", "GPL-3.0", "a/own.py"), ("a/LICENSED/x.py", "Apache-2.0", "a"), ("z/file.py", "MIT", ""),
        ("z/ab.py", "CC-BY-NC-4.0", "z/ab.py"), ("top.py", "MIT", ""), (None, None, None),
    }


def test_empty_table(spark):
    assert scan_licences(spark.createDataFrame([], "path string, text string")).collect() == []


GNU = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
NOTICES = [
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction'),
    ("GPL-2.0", GNU.format("General", 2)), ("GPL-3.0", GNU.format("General", 3)), ("LGPL-2.1", GNU.format("Lesser General", 2.1)), ("AGPL-3.0", GNU.format("Affero General", 3)),
    ("BSD-2-Clause", BSD), ("BSD-3-Clause", BSD + " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
]
LINES = [
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"), ("MIT OR Apache-2.0", "// SPDX-License-Identifier: MIT OR Apache-2.0"),
    ("GPL-2.0", "Licensed under the GNU General Public License version 2."), ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."), ("CC-BY-4.0", "Licensed under CC BY 4.0."), ("GPL-3.0", "Licensed under the GPLv3"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nEveryone is permitted to copy"), ("GPL", "Licensed under the GNU General Public License."),
]


def test_wrapped_notices_and_versions(spark):
    rows = [(f"{i}/{width}.c", want, "#!/bin/tool\n#\n" + textwrap.indent(textwrap.fill(text, width), " * ") + "\n\nint main() {}\n")
            for i, (want, text) in enumerate(NOTICES) for width in (45, 60, 72, 90, 400)]
    rows += [(f"line/{i}.c", want, f"int a;\n{text}\nint b;") for i, (want, text) in enumerate(LINES)]
    got = {r.path: r.licence for r in scan_licences(spark.createDataFrame([(p, t) for p, _, t in rows], "path string, text string")).collect()}
    assert {(p, want, got[p]) for p, want, _ in rows if got[p] != want} == set()
