"""Recognise licences in texts from their sentences.

Known licence sentences are found wherever one begins and ends a sentence of the
text; layout, case and punctuation do not matter.  A licence is found where the
identifiers that its rule lists follow each other in order.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FREE = "[This program|This library|This software|This package|This file] is free software: you can redistribute it and/or modify it under the terms of the GNU "
LATER = " as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
GRANTED = "[Released|Licensed|Distributed|[This|The] [work|project|software|program|library|package|file|code] is [released|licensed|distributed]] under [the |]"

# Licences as notices name them.
NAMES = {
    "MIT": "MIT License",
    "Apache-2.0": "Apache License[|,] [Version |v|]2.0",
    "GPL-2.0-only": "GNU General Public License[|,] [version |v]2[.0|]",
    "GPL-3.0-only": "GNU General Public License[|,] [version |v]3[.0|]",
    "LGPL-2.1-only": "GNU Lesser General Public License[|,] [version |v]2.1",
    "LGPL-3.0-only": "GNU Lesser General Public License[|,] [version |v]3[.0|]",
    "AGPL-3.0-only": "GNU Affero General Public License[|,] [version |v]3[.0|]",
    "MPL-2.0": "Mozilla Public License[|,] [version |v. |v|]2.0",
    "EPL-1.0": "Eclipse Public License[| -] [version |v. |v|]1.0",
    "EPL-2.0": "Eclipse Public License[| -] [version |v. |v|]2.0",
    "ISC": "ISC License",
    "BSD-2-Clause": "[BSD 2-Clause|2-Clause BSD|Simplified BSD] License",
    "BSD-3-Clause": "[BSD 3-Clause|3-Clause BSD|New BSD|Modified BSD] License",
    "BSL-1.0": "Boost Software License[|,] [Version |]1.0",
    "Zlib": "zlib License",
    "Unlicense": "Unlicense",
    "CC-BY-4.0": "Creative Commons Attribution 4.0 [International |][License|]",
    "CC-BY-SA-4.0": "[CC BY-SA 4.0|Creative Commons Attribution-ShareAlike 4.0 [International |][License|]]",
    "CC-BY-NC-4.0": "Creative Commons Attribution-NonCommercial 4.0 [International |][License|]",
    "CC-BY-ND-4.0": "[CC BY-ND 4.0|Creative Commons Attribution-NoDerivatives 4.0 [International |][License|]]",
    "CC-BY-NC-SA-4.0": "[CC BY-NC-SA 4.0|Creative Commons Attribution-NonCommercial-ShareAlike 4.0 [International |][License|]]",
    "CC-BY-NC-ND-4.0": "[CC BY-NC-ND 4.0|Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 [International |][License|]]",
}

# Sentences of public licences and of the notices that name them, by identifier.
# [a|b] stands for either of two wordings, <holder> for any words.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-as-is": "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": FREE + "General Public License" + LATER.format("3"),
    "gpl-hope": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-name": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-holder": "Neither the name[|s] of <holder> nor the names of [its|their|any|other] contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-author": "The name[|s] of <holder> may not be used to endorse or promote products derived from this software without specific prior written permission.",
    "gpl2-free": FREE + "General Public License" + LATER.format("2"),
    "gpl2-only": FREE + "General Public License [version 2 as published by the Free Software Foundation|as published by the Free Software Foundation; version 2 of the License|as published by the Free Software Foundation; version 2].",
    "lgpl2-free": FREE + "[Lesser|Library] General Public License" + LATER.format("2"),
    "lgpl21-free": FREE + "Lesser General Public License" + LATER.format("2.1"),
    "lgpl3-free": FREE + "Lesser General Public License" + LATER.format("3"),
    "agpl3-free": FREE + "Affero General Public License" + LATER.format("3"),
    "mpl-form": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "isc-grant": "Permission to use, copy, modify, [and/or |and |]distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "epl1-terms": "This program and the accompanying materials are made available under the terms of the Eclipse Public License [v|version |]1.0 which <place>",
    "epl2-terms": "This program and the accompanying materials are made available under the terms of the Eclipse Public License [v|version |]2.0 which <place>",
    "unlicense-free": "This is free and unencumbered software released into the public domain.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0.",
    "cc0-notice": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    **{f"{licence.lower()}-named": GRANTED + name for licence, name in NAMES.items()},
}

# Licence, and the sentences that must follow each other for it; other sentences may stand between them.
# A rule that holds another rule's sentences and more comes before it.
RULES = [
    ("MIT", ["mit-grant", "mit-condition"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-licensed"]),
    ("Apache-2.0", ["apache-header", "apache-copy", "apache-as-is"]),
    ("Apache-2.0", ["apache-header"]),
    ("Apache-2.0", ["apache-notice"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-hope"]),
    ("GPL-3.0-or-later", ["gpl-free"]),
    ("GPL-3.0-only", ["gpl3-notice"]),
    ("GPL-2.0-or-later", ["gpl2-free"]),
    ("GPL-2.0-only", ["gpl2-only"]),
    ("LGPL-2.0-or-later", ["lgpl2-free"]),
    ("LGPL-2.1-or-later", ["lgpl21-free"]),
    ("LGPL-3.0-or-later", ["lgpl3-free"]),
    ("AGPL-3.0-or-later", ["agpl3-free"]),
    ("MPL-2.0", ["mpl-form"]),
    ("ISC", ["isc-grant"]),
    ("EPL-1.0", ["epl1-terms"]),
    ("EPL-2.0", ["epl2-terms"]),
    ("Unlicense", ["unlicense-free"]),
    ("Zlib", ["zlib-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-name"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-holder"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-author"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("CC0-1.0", ["cc0-notice"]),
    *((licence, [f"{licence.lower()}-named"]) for licence in NAMES),
]


GAP = r"[^\p{L}\p{N}]*+"
# A sentence begins with the text, with a line or after an end mark.
BEGIN = r"(?:\A|[.:;!?\n])[^\p{L}\p{N}.:;!?\n]*+"
# It ends with the text, with an end mark or before a line without letters and digits.
END = r"(?=[^\p{L}\p{N}.:;!?\n]*+(?:\z|[.:;!?][^\p{L}\p{N}\s]*+(?:\s|\z)|\n[^\p{L}\p{N}\n]*+(?:\n|\z)))"


def squeezed(text: Column) -> Column:
    """Lower-case letters and digits only, so that layout, quotes and punctuation do not matter."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", "")


def expression(sentence: str, gap: str = "") -> str:
    """A regular expression for a known sentence in lower case, with ``gap`` before each letter or digit but the first."""
    out, first, opened = [], True, []
    for part in re.findall(r"<[^>]*>|[\[\]|]|[^\W_]", sentence.lower()):
        if part[0] == "<":
            out.append(".{1,300}?")
        elif part in "[]|":
            out.append({"[": "(?:", "]": ")", "|": "|"}[part])
            if part == "[":
                opened.append(first)
            elif part == "|":
                first = opened[-1]
            else:
                opened.pop()
        else:
            out.append(part if first else gap + part)
            first = False
    return "".join(out)


def known_sentences(text: Column, sentences: Mapping[str, str] = SENTENCES) -> Column:
    """Identifiers of a text's known licence sentences, in order.

    A sentence may be wrapped over several lines, or begin on a new line after
    one without an end mark.
    """
    known = "|".join(expression(x, GAP) for x in sentences.values())
    found = F.regexp_extract_all(F.lower(text), F.lit(f"(?s){BEGIN}(?:{known}){END}"), F.lit(0))
    ids = F.transform(F.transform(found, squeezed), lambda x: F.coalesce(
        *(F.when(x.rlike(rf"\A(?:{expression(sentence)})\z"), F.lit(name)) for name, sentence in sentences.items())))
    return F.coalesce(F.array_compact(ids), F.array().cast("array<string>"))


def matching_licences(ids: Column, rules: Sequence[tuple[str, Sequence[str]]] = RULES) -> Column:
    """Licences whose rules find their sentences in ``ids`` in order, in the order of the rules.

    A rule does not count where an earlier one with the same sentences and more has matched.
    """
    marked = F.concat(F.lit("|"), F.array_join(ids, "||"), F.lit("|"))
    hits = [marked.like("%" + "%".join(f"|{name}|" for name in wanted) + "%") for _, wanted in rules]
    found = []
    for i, (licence, wanted) in enumerate(rules):
        hit = hits[i]
        for (_, others), other in zip(rules[:i], hits):
            if set(wanted) < set(others):
                hit = hit & ~other
        found.append(F.when(hit, F.lit(licence)))
    return F.array_distinct(F.array_compact(F.array(*found)))


def scan(docs: DataFrame, sentences: Mapping[str, str] = SENTENCES,
         rules: Sequence[tuple[str, Sequence[str]]] = RULES) -> DataFrame:
    """Add ``licence_sentences`` and ``licences`` to ``docs`` (text).

    Texts without a known sentence, empty and null ones get empty arrays.
    Columns with these names are replaced; each row is judged for itself.
    """
    return (docs.withColumn("licence_sentences", known_sentences(F.col("text"), sentences))
            .withColumn("licences", matching_licences(F.col("licence_sentences"), rules)))
