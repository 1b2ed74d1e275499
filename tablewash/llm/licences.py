"""Recognise licences in texts by their sentences.

Known sentences of licences and notices have identifiers. A text's sentences
are normalised and looked up; the identifiers found, in order, are matched
against rules. A rule names a licence and the sentences that state it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.textstats import let
from tablewash.sources.tables import read_table

# Sentences of public licences and of the notices that apply them.
SENTENCES = {
    "mit-title": "MIT License",
    "mit-title-2": "The MIT License (MIT)",
    "mit-title-3": "The MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
                 "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
                 "subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial "
                  "portions of the Software.",
    "isc-title": "ISC License",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                 "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-2": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
                   "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                  "hereby granted.",
    "apache-title": "Apache License Version 2.0, January 2004",
    "apache-title-2": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "apache-name-2": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-use": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met:",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                   "promote products derived from this software without specific prior written permission.",
    "bsd-endorse-2": "The name of the author may not be used to endorse or promote products derived from this software without "
                     "specific prior written permission.",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
                  "alter it and redistribute it freely, subject to the following restrictions:",
    "reserved": "All rights reserved",
}
# Licence, whether it allows reuse in a training corpus without conditions on the result, and its sentences in order.
RULES = [
    ("Apache-2.0", True, ["apache-title"]),
    ("Apache-2.0", True, ["apache-title-2"]),
    ("Apache-2.0", True, ["apache-name-2"]),
    ("MIT", True, ["mit-grant", "mit-notice"]),
    ("MIT", True, ["mit-title"]),
    ("MIT", True, ["mit-title-2"]),
    ("MIT", True, ["mit-title-3"]),
    ("ISC", True, ["isc-title"]),
    ("ISC", True, ["isc-grant"]),
    ("ISC", True, ["isc-grant-2"]),
    ("0BSD", True, ["0bsd-grant"]),
    ("BSD-3-Clause", True, ["bsd-grant", "bsd-endorse"]),
    ("BSD-3-Clause", True, ["bsd-grant", "bsd-endorse-2"]),
    ("BSD-2-Clause", True, ["bsd-grant"]),
    ("MPL-2.0", False, ["mpl"]),
    ("CC0-1.0", True, ["cc0"]),
    ("Unlicense", True, ["unlicense"]),
    ("Zlib", True, ["zlib-grant"]),
    ("proprietary", False, ["reserved"]),
]
# What notices such as "Released under the ..." call each licence, without the words of ``FILLERS``.
NAMES = {
    ("MIT", True): ["mit", "expat", "mit expat"],
    ("ISC", True): ["isc"],
    ("Apache-2.0", True): ["apache 2 0", "apache 2", "apache software 2 0", "apache software 2"],
    ("BSD-2-Clause", True): ["bsd 2 clause", "2 clause bsd", "simplified bsd"],
    ("BSD-3-Clause", True): ["bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd"],
    ("MPL-2.0", False): ["mozilla public 2 0", "mozilla public 2", "mpl 2 0", "mpl 2"],
    ("CC0-1.0", True): ["cc0", "cc0 1 0", "creative commons zero 1 0", "cc0 1 0 universal"],
    ("Unlicense", True): ["unlicense"],
    ("0BSD", True): ["0bsd", "bsd zero clause", "zero clause bsd"],
    ("MIT-0", True): ["mit 0", "mit no attribution"],
    ("MPL-1.1", False): ["mozilla public 1 1", "mpl 1 1"],
    ("EPL-1.0", False): ["eclipse public 1 0", "epl 1 0"],
    ("EPL-2.0", False): ["eclipse public 2 0", "eclipse public 2", "epl 2 0"],
    ("EUPL-1.2", False): ["european union public 1 2", "eupl 1 2"],
    ("BSL-1.0", True): ["boost software 1 0", "boost software", "boost 1 0", "bsl 1 0"],
    ("Zlib", True): ["zlib"],
    ("PostgreSQL", True): ["postgresql"],
    ("Artistic-2.0", True): ["artistic 2 0", "perl artistic 2 0"],
    ("OFL-1.1", False): ["sil open font 1 1", "open font 1 1", "ofl 1 1"],
}
# Headings of licence texts.
TITLES = {
    "GPL-1.0": "GNU General Public License Version 1, February 1989",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "EPL-1.0": "Eclipse Public License - v 1.0",
    "EPL-2.0": "Eclipse Public License - v 2.0",
    "EUPL-1.2": "European Union Public Licence v. 1.2",
    "BSL-1.0": "Boost Software License - Version 1.0 - August 17th, 2003",
    "PostgreSQL": "PostgreSQL License",
    "Zlib": "zlib License",
    "Artistic-2.0": "The Artistic License 2.0",
    "OFL-1.1": "SIL Open Font License Version 1.1 - 26 February 2007",
}
for _kind, _words, _free in [("BY", "attribution", True), ("BY-SA", "attribution sharealike", False),
                             ("BY-NC", "attribution noncommercial", False), ("BY-ND", "attribution noderivatives", False),
                             ("BY-NC-SA", "attribution noncommercial sharealike", False),
                             ("BY-NC-ND", "attribution noncommercial noderivatives", False)]:
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _end = _version.replace(".", " ")
        NAMES[f"CC-{_kind}-{_version}", _free] = [f"{x} {_end}" for x in (
            "cc " + _kind.lower().replace("-", " "), "creative commons " + _words)]
for _short, _words, _versions in [("GPL", "general public", ["1.0", "2.0", "3.0"]), ("AGPL", "affero general public", ["3.0"]),
                                  ("LGPL", "lesser general public", ["2.1", "3.0"]), ("LGPL", "library general public", ["2.0"])]:
    for _version in _versions:
        _ends = {_version.replace(".", " "), _version.removesuffix(".0").replace(".", " ")}
        _all = [f"{x} {e}" for x in (_short.lower(), f"gnu {_short.lower()}", f"gnu {_words}") for e in sorted(_ends)]
        NAMES[f"{_short}-{_version}", False] = [*_all, *[f"{x} only" for x in _all]]
        NAMES[f"{_short}-{_version}-or-later", False] = [
            f"{x} {later}" for x in _all for later in ("or later", "or any later", "or at your option any later")]
RULES[-1:-1] = [(licence, free, [f"under-{licence}"]) for licence, free in NAMES]

# Marks that start a line of a comment, and the end of a run of such lines.
LINE_MARK = r"(?:#+|//+!?|--+|;+|%+|(?i:rem|dnl)\b)"
COMMENT_END = rf"(?m)^([ \t]*{LINE_MARK}.*)\n(?![ \t]*{LINE_MARK})"
COMMENT_MARK = rf"(?m)^[ \t]*(?:{LINE_MARK}|/?\*+(?!/)|>+)[ \t]*"
# Known sentences with a name in them, and the same with the name that ``SENTENCES`` gives.
NAMED = {
    r"(?i)neither\s+the\s+names?\s+of\s[^;]{1,300}?\s(?:nor|or)\s+the\s+names\s+of\s+(?:its|their|any|other)\s+contributors\s+may":
        "Neither the name of the copyright holder nor the names of its contributors may",
    r"(?i)the\s+names?\s+of\s[^.;]{1,300}?\smay\s+not\s+be\s+used\s+to\s+endorse": "The name of the author may not be used to endorse",
}
# In a line with an SPDX expression: "or" and "and" between licences, an exception, and the mark for later versions.
_IN_SPDX = r"(?<=SPDX-License-Identifier:[^\n]{0,300})"
SPDX_PARTS = {rf"[ \t)]{{1,4}}(?:OR|AND)[ \t(]+{_IN_SPDX}": "\n\nSPDX-License-Identifier: ",
              rf"[ \t]{{1,4}}WITH[ \t]+[\w.-]+{_IN_SPDX}": "", rf"(?<=[0-9])\+{_IN_SPDX}": " or later"}
# A line that gives nothing but the identifier of a licence.
SPDX_LINE = r"(SPDX-License-Identifier):[ \t]*([^\n]*)"
# Sentences end at a stop before white space, at an empty line, at the end of a comment, and where a notice starts on a
# line of its own. The stops inside the notices of the GNU and Mozilla licences don't count.
SENTENCE_END = (r"(?<=[.;:!?])(?<!\bv\.)\s++(?!you can redistribute|either version)|\n\s*\n|\*+/|-->|\"{3}|'{3}"
                r"|\n\s*(?=Copyright|Licensed|Released|All rights|Permission|Redistribution|This )"
                r"|[\s,(\u2013\u2014-]{1,5}(?=(?i:see (?:the )?(?:file )?[\[`'\"]*(?:licen[sc]e|copying)))")
# The start of a notice that names a licence, in plain words, and the words that its names go without.
NOTICE = (r"^(?:(?:this|the) (?:[a-z]+ ){1,4}(?:is|are) |it is )?(?:(?:dual )?licen[sc]ed|released|distributed|published|"
          r"available|made available|provided) under (?:the )?(?:terms (?:and conditions )?of )?|^spdx license identifier "
          r"|^this program is free software you can redistribute it and or modify it under the terms (?:and conditions )?of "
          r"|^this library is free software you can redistribute it and or modify it under the terms (?:and conditions )?of ")
FILLERS = (r" as published by the free software foundation| of the license\b| either\b|\b(?:the|an?|licen[sc]e|version|"
           r"international|unported|generic)\b|\bv(?= ?[0-9])|(?<=gpl)v?(?=[0-9])")


def sentence_text(sentence: str) -> str:
    """A sentence without case, punctuation and line breaks."""
    return " ".join(re.findall(r"[a-z0-9]+", sentence.lower()))


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order.

    "All rights reserved" right before a licence belongs to the copyright line
    of that licence and is left out.
    """
    known = {f"under {name}": f"under-{licence}" for (licence, _), names in NAMES.items() for name in names}
    known |= {sentence_text(title): f"under-{licence}" for licence, title in TITLES.items()}
    known |= {sentence_text(s): name for name, s in SENTENCES.items()}
    reserved = sentence_text(SENTENCES["reserved"])
    spaced = lambda s, pattern: F.btrim(F.regexp_replace(s, pattern, F.lit(" ")))

    def plain(sentence: Column) -> Column:
        named = lambda s: F.concat(F.lit("under "), spaced(spaced(F.regexp_replace(s, NOTICE, F.lit("")), FILLERS), " +"))
        return let(spaced(F.lower(sentence), r"[^a-z0-9]+"), lambda s: F.when(~s.isin(*known) & s.rlike(NOTICE), named(s)).otherwise(s))

    bare = F.regexp_replace(F.regexp_replace(F.coalesce(text, F.lit("")), COMMENT_END, F.lit("$1\n\n")), COMMENT_MARK, F.lit(""))
    for pattern, plainer in (NAMED | SPDX_PARTS).items():
        bare = F.regexp_replace(bare, pattern, F.lit(plainer))
    bare = F.regexp_replace(bare, SPDX_LINE, F.lit("\n\n$1 $2\n\n"))
    parts = F.filter(F.transform(F.split(bare, SENTENCE_END), plain), lambda s: s != "")
    licence = [s for s in known if s != reserved]
    found = let(parts, lambda ps: F.filter(ps, lambda s, i: s.isin(*known) & ~(
        (s == reserved) & F.coalesce(F.get(ps, i + 1).isin(*licence), F.lit(False)))))
    names = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    return F.transform(found, lambda s: F.element_at(names, s))


def match_rules(ids: Column) -> Column:
    """The rules whose sentences follow each other in ``ids``, longer rules first.

    A rule whose sentences all belong to a longer rule that matched is left out.
    """
    joined = F.concat(F.lit("|"), F.array_join(ids, "|"), F.lit("|"))

    def matches(text: Column) -> Column:
        hits = []
        for licence, free, names in RULES:
            longer = [r for r in RULES if len(r[2]) > len(names) and set(names) <= set(r[2])]
            hit = text.contains("|" + "|".join(names) + "|")
            for _, _, others in longer:
                hit = hit & ~text.contains("|" + "|".join(others) + "|")
            hits.append(F.when(hit, F.struct(F.lit(licence).alias("licence"), F.lit(free).alias("free"))))
        return F.array_distinct(F.array_compact(F.array(*hits)))

    return let(joined, matches)


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``sentences``, ``licences``, ``n_licences`` and ``free_to_use`` of every text, next to its id.

    ``free_to_use`` is true if all licences found allow reuse, false if one
    doesn't, and NULL if none is found, as in NULL and empty texts. Repeated
    rows get equal results; other columns are left aside.
    """
    found = docs.select(F.col(id_col), sentence_ids(F.col(text_col)).alias("sentences"))
    matched = found.withColumn("m", F.when(F.size("sentences") > 0, match_rules(F.col("sentences"))).otherwise(
        F.array().cast("array<struct<licence:string,free:boolean>>")))
    return matched.select(id_col, "sentences", F.col("m.licence").alias("licences"), F.size("m").alias("n_licences"),
                          F.when(F.size("m") > 0, F.forall("m.free", lambda x: x)).alias("free_to_use"))


def document_licences_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document states."""
    return scan_licences(read_table(spark, tables_dir, "documents"))
