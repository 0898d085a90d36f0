"""License notices in documents, as Spark expressions only.

Every sentence is brought to a plain form and looked up among known sentences of
license notices.  A document then is a row of sentence names, and each license has
a rule that says which names must follow one another, in order, with any other
sentences between them.  Sentences that release something under a license by its name,
and SPDX lines, state it on their own.
"""

from __future__ import annotations

import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.sources.tables import read_table

# Sentences of public license texts and of the notices that refer to them.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-as-is": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "mit-named": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-work": "This project is licensed under the MIT License.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "apache-named": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-as-is": "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    "gpl3-named": "This work is licensed under the GNU General Public License, version 3.",
    "gpl3-licensed": "Licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl2-free": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "lgpl21-free": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "lgpl3-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "agpl3-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl2-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "gpl3-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl21-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "lgpl3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "agpl3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "apache-title": "Apache License Version 2.0, January 2004",
    "mpl-title": "Mozilla Public License Version 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "gpl-useful": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by-named": "Licensed under CC BY 4.0.",
    "cc-by-sa-named": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-named": "Licensed under CC BY-NC 4.0.",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-work": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nc-work": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "reserved": "All rights reserved.",
}
# License, and the sentences that state it in this order.  Several rules may lead to
# one license.
RULES = [
    ("MIT", ["mit-grant", "mit-notice", "mit-as-is"]), ("MIT", ["mit-named"]),
    ("MIT", ["mit-licensed"]), ("MIT", ["mit-work"]),
    ("ISC", ["isc-grant"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-named"]), ("Apache-2.0", ["apache-grant", "apache-copy", "apache-as-is"]),
    ("GPL-3.0", ["gpl3-named"]), ("GPL-3.0", ["gpl3-licensed"]), ("GPL-3.0", ["gpl-free", "gpl-useful"]),
    ("GPL-2.0", ["gpl2-free", "gpl-useful"]),
    ("LGPL-2.1", ["lgpl21-free", "gpl-useful"]), ("LGPL-3.0", ["lgpl3-free", "gpl-useful"]),
    ("AGPL-3.0", ["agpl3-free", "gpl-useful"]),
    ("GPL-2.0", ["gpl2-title"]), ("GPL-3.0", ["gpl3-title"]), ("LGPL-2.1", ["lgpl21-title"]),
    ("LGPL-3.0", ["lgpl3-title"]), ("AGPL-3.0", ["agpl3-title"]), ("Apache-2.0", ["apache-title"]),
    ("MPL-2.0", ["mpl-notice"]), ("MPL-2.0", ["mpl-title"]),
    ("Unlicense", ["unlicense"]), ("Zlib", ["zlib-grant"]),
    ("CC-BY-4.0", ["cc-by-named"]), ("CC-BY-4.0", ["cc-by-work"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-named"]), ("CC-BY-SA-4.0", ["cc-by-sa-work"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-named"]), ("CC-BY-NC-4.0", ["cc-by-nc-work"]),
    ("All-Rights-Reserved", ["reserved"]),
]
# Licenses whose notice contains those of others in full, and so hides them.
HIDES = {"BSD-4-Clause": ["BSD-3-Clause", "BSD-2-Clause"], "BSD-3-Clause": ["BSD-2-Clause"]}
# How a sentence in plain form may name a license.
_VERSION = "(?: version| v)? ?"
NAMES = {
    "MIT": "(?:mit|expat)", "ISC": "isc",
    "BSD-2-Clause": "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD-3-Clause": "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "Apache-2.0": f"apache(?: software)?(?: licen[sc]e)?{_VERSION}2(?: 0)?",
    "GPL-2.0": f"(?:gnu )?(?:general public licen[sc]e|gpl){_VERSION}2(?: 0)?",
    "GPL-3.0": f"(?:gnu )?(?:general public licen[sc]e|gpl){_VERSION}3(?: 0)?",
    "LGPL-2.1": f"(?:gnu )?(?:lesser general public licen[sc]e|lgpl){_VERSION}2 1",
    "LGPL-3.0": f"(?:gnu )?(?:lesser general public licen[sc]e|lgpl){_VERSION}3(?: 0)?",
    "AGPL-3.0": f"(?:gnu )?(?:affero general public licen[sc]e|agpl){_VERSION}3(?: 0)?",
    "MPL-2.0": f"(?:mozilla public licen[sc]e|mpl){_VERSION}2(?: 0)?",
    "EPL-2.0": f"(?:eclipse public licen[sc]e|epl){_VERSION}2(?: 0)?",
    "BSL-1.0": f"boost software licen[sc]e{_VERSION}1(?: 0)?",
    "CC0-1.0": "(?:creative commons )?(?:cc0|zero)(?: 1 0)?",
    "CC-BY-4.0": "(?:cc by|creative commons attribution)(?: licen[sc]e)? 4 0",
    "CC-BY-SA-4.0": "(?:cc by sa|creative commons attribution share ?alike)(?: licen[sc]e)? 4 0",
    "CC-BY-NC-4.0": "(?:cc by nc|creative commons attribution non ?commercial)(?: licen[sc]e)? 4 0",
}
# Words that release something, and what may stand between them and the license's name.
_RELEASED = (r"\b(?:licen[sc]ed|released|distributed|redistribute|modify|available|provided|published|shared|covered)\b.{0,80}?"
             r"\bunder (?:either )?(?:of )?")
_ARTICLE = r"(?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?"
_NAMED = f"{_ARTICLE}(?:{'|'.join(NAMES.values())})(?: licen[sc]e)?"
NAMED = rf"{_RELEASED}({_NAMED}(?: (?:and|or|and or) {_NAMED})*)\b"
# An SPDX line with its expression, and the licenses in it: not operators, nor exceptions after WITH.
_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*"
SPDX = rf"SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)"
SPDX_ID = r"(?<![A-Za-z0-9.+-])(?<!WITH )(?!(?:AND|OR|WITH)\b)[A-Za-z0-9][A-Za-z0-9.+-]*"
# Every known sentence has one of these, so a text without them has no notice.
MARKS = ["licen", "permission", "redistribut", "copyright", "software", "rights reserved", "under "]
# Parts of known sentences that differ from notice to notice, in plain form.
OWNERS = [
    (r"^neither the names? of .{1,200}? nor the names? of (?:its|their|the|any) ?contributors",
     "neither the name of the copyright holder nor the names of its contributors"),
    (r"^.{1,100}? is free software you can redistribute it", "this program is free software you can redistribute it"),
    (r"^\d{1,2} (?=\p{L})", ""),
]


_LETTERS = r"[^\p{L}\p{N}]+"
# A full stop, colon or the like before white space ends a sentence, but not in "Some Org, Inc. nor ..." and
# "free software: you can redistribute it", which others write with a semicolon.
_END = r"(?<=[.!?:])[^\p{L}\p{N}\s]*\s++(?!nor\b|you can redistribute\b)"
_EMPTY_LINE = r"\n\s*\n"
# A link is a sentence of its own, as notices set it apart or not; its scheme doesn't count.
_LINK = r"\s<?https?://(\S+)"


def sentences(text: Column, lines: bool) -> Column:
    """The sentences of a text: lower-case letters and digits, everything else one
    space.  Empty lines end a sentence; with ``lines`` every line does, as in lists
    of short notices, and without it long notices may be wrapped and commented."""
    if not lines:
        text = F.regexp_replace(text, r"\n[ \t]*(?:[#*;]+|//+|--+)", "\n")
    parts = F.split(F.regexp_replace(text, _LINK, "\n\n$1\n\n"), _END + "|" + (r"\n" if lines else _EMPTY_LINE))

    def plain(s: Column) -> Column:
        s = F.trim(F.regexp_replace(F.lower(s), _LETTERS, " "))
        for pattern, usual in reversed(OWNERS):
            s = F.regexp_replace(s, pattern, usual)
        return s
    return F.transform(parts, plain)


def cut(notice: str) -> list[str]:
    """A known notice in the sentences that ``sentences`` makes of it."""
    parts = regex.split(_END + "|" + _EMPTY_LINE, regex.sub(_LINK, r"\n\n\1\n\n", notice))
    return [s for s in (regex.sub(_LETTERS, " ", p.lower()).strip() for p in parts) if s]


def named(sentence: Column) -> Column:
    """``<named LICENSE>`` for every license that a sentence releases something under; else null."""
    stated = F.regexp_extract(sentence, NAMED, 1)
    found = [F.when(stated.rlike(rf"(?<!lesser )(?<!affero )\b{name}\b"), F.lit(f"<named {license_}>")).otherwise("")
             for license_, name in NAMES.items()]
    return F.when(stated != "", F.concat(*found))


def names(sentences_: Column, known: dict[str, str]) -> Column:
    """A text's sentences as one string: ``<name>`` for a known one, ``.`` for others.

    A known one that the splitter cuts is found by all its parts, one after another."""
    parts = {name: cut(sentence) for name, sentence in known.items()}
    marks = {p[0]: f"<{name}>" for name, p in parts.items() if len(p) == 1}
    for part in (x for p in parts.values() if len(p) > 1 for x in p):
        marks.setdefault(part, f"{{{len(marks)}}}")
    table = F.create_map(*[F.lit(x) for pair in marks.items() for x in pair])
    found = F.array_join(F.transform(F.filter(sentences_, lambda s: s != ""),
                                     lambda s: F.coalesce(F.try_element_at(table, s), named(s), F.lit("."))), "")
    for name, p in parts.items():
        if len(p) > 1:
            found = F.replace(found, F.lit("".join(marks[x] for x in p)), F.lit(f"<{name}>"))
    return F.regexp_replace(found, r"\{\d+\}", ".")


def licenses(df: DataFrame, text: str = "text", known: dict[str, str] = SENTENCES,
             rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """Add ``notices`` (names of the known sentences found, in order) and ``licenses``
    (those whose rule they satisfy, in the order of the rules, then those that a sentence
    names, then those of SPDX lines).

    Null and empty texts have none.  Existing columns of these names, and one named
    ``_names``, are replaced."""
    marked = F.lower(F.col(text)).rlike("|".join(MARKS))
    found = df.withColumn("_names", F.when(marked, F.concat(
        names(sentences(F.col(text), True), known), F.lit("|"), names(sentences(F.col(text), False), known)))
        .otherwise("|"))
    match = [F.when(F.col("_names").rlike("[^|]*?".join(f"<{n}>" for n in order)), F.lit(license_))
             for license_, order in rules]
    spdx = F.flatten(F.transform(F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(SPDX)),
                                 lambda line: F.regexp_extract_all(line, F.lit(SPDX_ID), F.lit(0))))
    spdx = F.transform(spdx, lambda i: F.regexp_replace(i, r"(?:-only|-or-later|\+)$", ""))
    stated = F.concat(F.array_compact(F.array(*match)), F.regexp_extract_all("_names", F.lit("<named ([^>]*)>")), spdx)
    found = found.withColumn("licenses", F.array_distinct(stated))
    for wide, narrow in HIDES.items():
        found = found.withColumn("licenses", F.when(F.array_contains("licenses", wide), F.array_except("licenses", F.array(*map(F.lit, narrow))))
                                 .otherwise(F.col("licenses")))
    notices = F.array_distinct(F.regexp_extract_all("_names", F.lit("<([^>]*)>")))
    return found.withColumn("notices", notices).drop("_names")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document states, none for most."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return licenses(documents).select("doc_id", "licenses", "notices")
