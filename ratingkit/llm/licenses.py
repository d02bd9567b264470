"""Licences stated in texts, recognised sentence by sentence.

Comment signs are taken off and wrapped lines joined. Known licence sentences are
then looked up from the start of each sentence on. The identifiers found, in
order, are matched against rules: sequences of identifiers that together state a
licence. The first rule that fits at a place wins, so longer ones stand before
their own beginnings. SPDX lines name their licences themselves.

Colons, semicolons and lines that start with a capital may end a sentence or lie
within one. Known sentences may begin and end there, and may also run across.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratingkit.llm.texts import chunks, documents

#: How texts name a licence, and its SPDX identifier.
NAMES = {
    r"apache (?:software )?licen[cs]e (?:version |v)?2(?:\.0)?": "Apache-2.0",
    r"(?:mit|expat) licen[cs]e": "MIT",
    r"isc licen[cs]e": "ISC",
    r"(?:bsd 2-clause|simplified bsd) licen[cs]e": "BSD-2-Clause",
    r"(?:bsd 3-clause|new bsd|modified bsd) licen[cs]e": "BSD-3-Clause",
    r"(?:gnu general public licen[cs]e (?:version |v)?|gpl ?v?)2(?:\.0)?": "GPL-2.0",
    r"(?:gnu general public licen[cs]e (?:version |v)?|gpl ?v?)3(?:\.0)?": "GPL-3.0",
    r"(?:gnu lesser general public licen[cs]e (?:version |v)?|lgpl ?v?)2\.1": "LGPL-2.1",
    r"(?:gnu lesser general public licen[cs]e (?:version |v)?|lgpl ?v?)3(?:\.0)?": "LGPL-3.0",
    r"(?:gnu affero general public licen[cs]e (?:version |v)?|agpl ?v?)3(?:\.0)?": "AGPL-3.0",
    r"boost software licen[cs]e (?:version |v)?1(?:\.0)?": "BSL-1.0",
    r"mozilla public licen[cs]e (?:version |v\.? ?)?2(?:\.0)?": "MPL-2.0",
    r"(?:cc0|creative commons zero)(?: 1\.0)?(?: universal)?": "CC0-1.0",
    r"(?:cc(?: |-)by|creative commons attribution)(?: |-)4\.0": "CC-BY-4.0",
    r"(?:cc(?: |-)by-sa|creative commons attribution-sharealike)(?: |-)4\.0": "CC-BY-SA-4.0",
    r"(?:cc(?: |-)by-nd|creative commons attribution-noderivatives)(?: |-)4\.0": "CC-BY-ND-4.0",
    r"(?:cc(?: |-)by-nc|creative commons attribution-noncommercial)(?: |-)4\.0": "CC-BY-NC-4.0",
    r"(?:cc(?: |-)by-nc-sa|creative commons attribution-noncommercial-sharealike)(?: |-)4\.0": "CC-BY-NC-SA-4.0",
    r"(?:cc(?: |-)by-nc-nd|creative commons attribution-noncommercial-noderivatives)(?: |-)4\.0": "CC-BY-NC-ND-4.0",
}
REFERENCE = (r"(?:this [\w-]+ is |it is |all \w+ (?:is|are) |the asf )?(?:dual-)?"
             r"(?:licen[cs]ed|licenses this file|released|distributed|published|available|provided|made available|"
             r"subject) (?:to you )?(?:under|to) (?:the |an? )?(?:terms of )?(?:the |an? )?(?:{})"
             r"(?: licen[cs]e| international)*(?: the licen[cs]e)?(?:(?: -+)? (?:see|as found|which can be found) .*)?")
ANY_NAME = "|".join(NAMES)
SEVERAL = rf"(?:either |both )?(?:of )?(?:the )?(?:{ANY_NAME})(?: (?:and|or|and/or) (?:the )?(?:{ANY_NAME}))+(?: at your option)?"
FREE_SOFTWARE = r"(?:[\w.-]+ ){{1,6}}is free software you can redistribute it.* gnu {} licen[cs]e.* version {}"
GNU = {"GPL-2.0": ("general public", r"2(?:\.0)?"), "GPL-3.0": ("general public", r"3(?:\.0)?"),
       "LGPL-2.1": ("lesser general public", r"2\.1"), "LGPL-3.0": ("lesser general public", r"3(?:\.0)?"),
       "AGPL-3.0": ("affero general public", r"3(?:\.0)?")}

#: Sentences of licence texts and notices, normalised, as patterns.
SENTENCES = {
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software.*",
    "mit-notice": r"the above copyright notice and this permission notice.* shall be included in all copies.*",
    "as-is": r"(?:the|this) software is provided as is.*",
    "isc-grant": r"permission to use copy modify and(?:/or)? distribute this software for any purpose.* is hereby granted.*",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted.*",
    "bsd-source": r"(?:\d )?redistributions of source code must retain the above copyright notice.*",
    "bsd-binary": r"(?:\d )?redistributions in binary form must reproduce the above copyright notice.*",
    "bsd-endorse": r"(?:\d )?neither the name of .* may be used to endorse or promote products.*",
    "boost-title": r"boost software licen[cs]e - version 1\.0 - august 17th 2003",
    "boost-grant": r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software.*",
    "zlib-as-is": r"this software is provided as-is without any express or implied warranty",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose.* redistribute it freely.*",
    "unlicense": r"this is free and unencumbered software released into the public domain",
    "title Apache-2.0": r"apache licen[cs]e version 2\.0 january 2004(?: http.*)?",
    "title GPL-2.0": r"gnu general public licen[cs]e version 2 june 1991",
    "title GPL-3.0": r"gnu general public licen[cs]e version 3 29 june 2007",
    "title LGPL-2.1": r"gnu lesser general public licen[cs]e version 2\.1 february 1999",
    "title LGPL-3.0": r"gnu lesser general public licen[cs]e version 3 29 june 2007",
    "title AGPL-3.0": r"gnu affero general public licen[cs]e version 3 19 november 2007",
    "apache-comply": r"you may not use this file except in compliance with the licen[cs]e",
    "apache-copy": r"you may obtain a copy of the licen[cs]e at.*",
    "mpl": r"this source code form is subject to the terms of the mozilla public licen[cs]e v(?:ersion|\.)? ?2\.0",
    "cc0-waiver": r"to the extent possible under law.* waived all copyright.*",
    "public-domain": r"this (?:\w+ )?(?:is|has been) (?:released |placed |dedicated )?(?:in|into|to) the public domain",
} | {f"later {spdx}": FREE_SOFTWARE.format(*gnu) + r" .*any later version.*" for spdx, gnu in GNU.items()
} | {f"only {spdx}": FREE_SOFTWARE.format(*gnu) + r"(?: .*)?" for spdx, gnu in GNU.items()
} | {"several": REFERENCE.format(SEVERAL)} | {f"named {spdx}": REFERENCE.format(name) for name, spdx in NAMES.items()}

#: Licences in the order in which their rules are tried; a rule is a sequence of identifiers.
RULES = [
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("ISC", ("isc-grant", "as-is")),
    ("BSL-1.0", ("boost-title", "boost-grant", "as-is")),
    ("BSL-1.0", ("boost-grant", "as-is")),
    ("BSL-1.0", ("boost-title",)),
    ("Zlib", ("zlib-as-is", "zlib-grant")),
    ("Zlib", ("zlib-grant",)),
    ("Unlicense", ("unlicense", "as-is")),
    ("Unlicense", ("unlicense",)),
    ("Apache-2.0", ("named Apache-2.0", "apache-comply", "apache-copy")),
    ("MPL-2.0", ("mpl",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("public domain", ("public-domain",)),
] + [(f"{spdx}-or-later", (f"later {spdx}",)) for spdx in GNU] + [(spdx, (f"only {spdx}",)) for spdx in GNU
] + [(spdx, (f"named {spdx}",)) for spdx in NAMES.values()
] + [(i.removeprefix("title "), (i,)) for i in SENTENCES if i.startswith("title ")]
INCOMPLETE = "unknown"
MENTIONS = ("licen", "copyright", "(c)", "©", "permission", "redistribut", "public domain", "as is", "gpl",
            "free software", "cc by", "cc-by", "cc0", "creative commons")

FULL, PART = "\x01", "\x02"  # after a sentence, and where one may end or go on
_COMMENT = re.compile(r"[ \t]*(#+|//+|--+|;+|%+|/\*+|\*+/|<!--|\*)(?=\s|$)[ \t]*")
_COMMENT_END = re.compile(r"[ \t]*(?:\*+/|-->)[ \t]*$")
_SENTENCE_END = re.compile(r"(?P<full>(?<!\bv)(?<!\bV)[.!?]+(?=\s|$)|\n\s*\n)|[:;]+(?=\s|$)"
                           r"|\n(?=\s*(?:[-*#/]|\d+\.)\s)|\n(?=[^a-z]*[A-Z])")
_NOISE = re.compile(r"[\"'`“”‘’,#*|()\[\]{}<>]+|//+")
_EDGES = re.compile(rf"(?:(?<=[{FULL}{PART}])|\A)[^\w{FULL}{PART}]+|[\s.]+(?=[{FULL}{PART}]|\Z)")
_WORDED = [p.replace(".*", f"[^{FULL}]*?").replace(" ", f"[ {PART}]+") for p in SENTENCES.values()]
_SPDX_ID = r"[a-z0-9][a-z0-9.+-]*"
_KNOWN = re.compile(rf"(?:(?<=[{FULL}{PART}])|\A)(?:{'|'.join(f'(?P<s{i}>{p})' for i, p in enumerate(_WORDED))})"
                    rf"(?=[{FULL}{PART}]|\Z)|spdx-license-identifier[ {PART}]+"
                    rf"(?P<spdx>{_SPDX_ID}(?: (?:and|or|with) {_SPDX_ID})*)", re.IGNORECASE)
_IDS = [*SENTENCES]
_LISTED = {spdx.lower(): spdx for spdx in [*NAMES.values(), *(licence for licence, _ in RULES)]}


def uncommented(text: str) -> str:
    """The text without comment signs; a blank line parts comments from what is around them."""
    lines, before = [], None
    for line in text.split("\n"):
        found = _COMMENT.match(line)
        sign = found[1][0].replace("/", "*" if "*" in found[1] else "/") if found else None
        if sign != before and lines:
            lines.append("")
        lines.append(_COMMENT_END.sub("", line[found.end():] if found else line))
        before = sign
    return "\n".join(lines)


def normalise(text: str) -> str:
    """Sentences with marks between them: single spaces, no quotes, commas, brackets or comment signs."""
    marked = _SENTENCE_END.sub(lambda end: FULL if end["full"] else PART, uncommented(text))
    return _EDGES.sub("", " ".join(_NOISE.sub(" ", marked).split()))


def spdx_licences(expression: str) -> list[str]:
    """The licences of an SPDX expression, without exceptions to them."""
    names = re.sub(r" with [^ ]+", "", expression, flags=re.IGNORECASE)
    names = [re.sub(r"-only$", "", re.sub(r"\+$", "-or-later", n), flags=re.IGNORECASE)
             for n in re.split(r" (?:and|or) ", names, flags=re.IGNORECASE)]
    return [_LISTED.get(n.lower(), n) for n in names]


def known_sentences(text: str | None) -> list[tuple[int, int, str]]:
    """(first, last, identifier) for the known licence sentences of a whole text; sentences are numbered."""
    low = (text or "").lower()
    if not any(word in low for word in MENTIONS):
        return []
    found, plain, number, place = [], normalise(text), 0, 0
    marks = lambda start, end: plain.count(FULL, start, end) + plain.count(PART, start, end)
    for match in _KNOWN.finditer(plain):
        first = number + marks(place, match.start())
        number, place = first + marks(*match.span()), match.end()
        if match["spdx"]:
            ids = [f"spdx {licence}" for licence in spdx_licences(match["spdx"])]
        else:
            ids = [_IDS[int(match.lastgroup[1:])]]
            if ids == ["several"]:
                words = re.sub(f"[ {PART}]+", " ", match[0].lower())
                at = sorted((name.start(), f"named {NAMES[p]}") for p in NAMES for name in re.finditer(rf"\b(?:{p})(?![\w-])", words))
                ids = [i for _, i in at]
        found += [(first, number, i) for i in ids]
    return found


def stated_licences(sentences: list[tuple[int, int, str]]) -> list[tuple[str, int, int]]:
    """(licence, first sentence, last sentence) by the rules; what no rule takes in is ``unknown``."""
    ids, found, place = [s[2] for s in sentences], [], 0
    while place < len(ids):
        licence, rule = next(((l, r) for l, r in RULES if tuple(ids[place:place + len(r)]) == r),
                             (INCOMPLETE, ids[place:place + 1]))
        if ids[place].startswith("spdx "):
            licence = ids[place].removeprefix("spdx ")
        found.append((licence, sentences[place][0], sentences[place + len(rule) - 1][1]))
        place += len(rule)
    return found


def scan(docs: DataFrame) -> DataFrame:
    """(doc_id, licence, first_sentence, last_sentence), one row per licence statement of a text.

    Texts without one, null texts too, have no row. Repeated rows of
    ``docs`` are scanned each. There is no shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            rows = [(i, *found) for i, text in enumerate(chunk["text"].to_pylist())
                    for found in stated_licences(known_sentences(text))]
            if rows:
                at, licences, first, last = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [chunk["doc_id"].take(pa.array(at)), pa.array(licences), pa.array(first), pa.array(last)],
                    names=["doc_id", "licence", "first_sentence", "last_sentence"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, licence string, first_sentence long, last_sentence long")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence statement of every document."""
    return scan(documents(spark, data_dir))
