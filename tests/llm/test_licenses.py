import pytest

from ratingkit.llm import licenses

MIT = """Copyright (c) 2020 Someone

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files, to deal in the Software.

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.
"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice.
2. Redistributions in binary form must reproduce the above copyright notice.
"""
CASES = {
    "Released under the MIT License.": ["MIT"],
    "Some text.\nLicensed under the Apache License, Version 2.0.\nMore text.": ["Apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
    "x\nLicensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Licensed under CC BY-NC-SA 4.0. Released under the MIT license!": ["CC-BY-NC-SA-4.0", "MIT"],
    MIT: ["MIT"],
    BSD: ["BSD-2-Clause"],
    BSD + "3. Neither the name of X nor the names of its contributors may be used to endorse or promote products.":
        ["BSD-3-Clause"],
    "The above copyright notice and this permission notice shall be included in all copies.": ["unknown"],
    "He lost his driving licence. A licence to kill? Copyright is a law.": [],
    "": [], None: [],
}

APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS."""
GPL_2 = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
GPL_3 = GPL_2.replace("software;", "software:").replace("Foundation; either version 2", "Foundation, either version 3")
LGPL = GPL_2.replace("program", "library").replace("GNU General", "GNU Lesser General").replace("version 2", "version 2.1")
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES."""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
HEADERS = {
    "MIT": MIT.replace("a copy\nof this software and associated", "a copy\nof this software and\nassociated"),
    "BSD-2-Clause": BSD, "Apache-2.0": APACHE, "GPL-2.0-or-later": GPL_2, "GPL-3.0-or-later": GPL_3,
    "LGPL-2.1-or-later": LGPL, "ISC": ISC, "MPL-2.0": MPL,
    "GPL-2.0": "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU "
               "General Public License version 2 as\npublished by the Free Software Foundation.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License.",
}
SPDX = {"MIT": ["MIT"], "GPL-2.0-only WITH Linux-syscall-note": ["GPL-2.0"], "GPL-2.0+": ["GPL-2.0-or-later"],
        "(MIT OR Apache-2.0)": ["MIT", "Apache-2.0"], "Zlib": ["Zlib"]}


def found(text: str) -> list[str]:
    return [l for l, _, _ in licenses.stated_licences(licenses.known_sentences(text))]


@pytest.mark.parametrize("sign", ["", "# ", "// ", " * ", "-- "])
@pytest.mark.parametrize("licence", HEADERS)
def test_standard_headers_plain_and_commented(licence, sign):
    header = "\n".join((sign + line).rstrip() for line in HEADERS[licence].strip().split("\n"))
    for text in (header, f"{header}\nimport os\n", f"/*\n{header}\n */\nint x;" if "*" in sign else f"first line\n\n{header}"):
        assert found(text) == [licence]


@pytest.mark.parametrize("names", SPDX)
def test_spdx_lines(names):
    for line in ("// SPDX-License-Identifier: {}\n#include <x.h>", "/* SPDX-License-Identifier: {} */\nint x;",
                 "# SPDX-License-Identifier: {}\nimport os", "<!-- SPDX-License-Identifier: {} -->"):
        assert found(line.format(names)) == SPDX[names]


@pytest.mark.parametrize("text", CASES)
def test_licences_of_a_text(text):
    assert [l for l, _, _ in licenses.stated_licences(licenses.known_sentences(text))] == CASES[text]


def test_all_licence_lines_of_the_documents_are_found(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = licenses.documents(spark, folder)
    want = docs.filter("text rlike '(?m)^(Licensed|Released|This work is licensed) under '").select("doc_id").distinct()
    found = licenses.document_licences(spark, folder)
    assert found.filter("licence = 'unknown'").count() == 0
    assert {r[0] for r in found.select("doc_id").collect()} == {r[0] for r in want.collect()}


def test_odd_rows(spark):
    rows = [(None, "Released under the MIT License."), (1, None), (2, "word " * 60_000 + ". Released under the MIT License."),
            (2, "Released under the MIT License."), (2, "Released under the MIT License.")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, licence int")
    assert sorted(str(r["doc_id"]) for r in licenses.scan(docs).collect()) == ["2", "2", "2", "None"]
    assert licenses.scan(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text, want", [
    ("This project is licensed under the MIT License - see the LICENSE file for details.", ["MIT"]),
    ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
    ("                                 Apache License\n                           Version 2.0, January 2004\n"
     "                        http://www.apache.org/licenses/\n\n   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION\n", ["Apache-2.0"]),
    ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n"
     " Everyone is permitted to copy and distribute verbatim copies\n of this license document, but changing it is not allowed.\n", ["GPL-3.0"]),
    ("Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]),
    ("Boost Software License - Version 1.0 - August 17th, 2003\n\nPermission is hereby granted, free of charge, to any person or organization\n"
     "obtaining a copy of the software and accompanying documentation covered by\nthis license (the \"Software\") to use it.\n\n"
     "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND.", ["BSL-1.0"]),
    ("This software is provided 'as-is', without any express or implied\nwarranty. In no event will the authors be held liable.\n\n"
     "Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter it and redistribute it\n"
     "freely, subject to the following restrictions:\n", ["Zlib"]),
    ("This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy it.\n\n"
     "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND.", ["Unlicense"]),
    ("The MIT License is shorter than the Apache License, Version 2.0. We asked a lawyer about licensing, and the song was released in 2004.", []),
    ("She read the GNU General Public License and saw the LICENSE file for details.", []),
])
def test_common_licence_lines(text, want):
    assert [licence for licence, *_ in licenses.stated_licences(licenses.known_sentences(text))] == want
