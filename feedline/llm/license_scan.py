"""Licence notices in texts, found through their rarest words.

Every notice is a template: words at known places. The words of all templates
are weighed by how many texts of the corpus have them, and each template is
indexed by the two rarest words of its key phrase. A text's words are looked up in that index; a
hit says where the notice would start, the second word must stand where the
template has it from there, and so must the template's key phrase. The share of
template words in their places is the score. Everything is built-in functions
of Spark. Templates and index are constants of the query, not parts of its plan, so
hundreds of templates plan as fast as one.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words: ASCII characters other than digits and letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A licence notice; all words of ``key`` must be there, in a row. ``exact`` ones are all key.

    The key tells the licence by itself, unless other licences have it too. Then ``sure``
    is a longer part of the notice that does; without it, most words must be in place.
    """

    label: str
    text: str
    key: str = ""
    sure: str = ""
    words: tuple[str, ...] = field(init=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "words", tuple(self.text.split()))

    def places_of(self, phrase: str) -> range:
        part = tuple(phrase.split())
        at = next(i for i in range(len(self.words)) if self.words[i : i + len(part)] == part)
        return range(at, at + len(part))

    @property
    def key_places(self) -> range:
        return self.places_of(self.key or self.text)

    @property
    def exact(self) -> bool:
        return not self.key


#: Short phrases that name a licence, and the openings of common licence texts and notices.
NOTICES = (
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software"
        " and associated documentation files the software to deal in the software without restriction",
        "permission is hereby granted free of charge",
        # Other licences go on with "person or organization" or "a copy of the font software".
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted"
        " provided that the following conditions are met",
        "redistribution and use in source and binary forms",
    ),
    Notice(
        "gpl-3",
        "this work is licensed under the gnu general public license version 3",
        "gnu general public license version 3",
    ),
    Notice(
        "gpl",
        "you can redistribute it and or modify it under the terms of the gnu general public license",
        "terms of the gnu general public license",
    ),
    Notice(
        "lgpl",
        "under the terms of the gnu lesser general public license as published by the free software foundation",
        "gnu lesser general public license",
    ),
    Notice(
        "agpl",
        "under the terms of the gnu affero general public license as published by the free software foundation",
        "gnu affero general public license",
    ),
    Notice(
        "mpl-2",
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        "mozilla public license v 2 0",
    ),
    Notice(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        "copy modify and or distribute this software for any purpose",
    ),
    Notice(
        "cc-by-sa",
        "licensed under a creative commons attribution sharealike international license",
        "creative commons attribution sharealike",
    ),
    Notice("all-rights-reserved", "all rights reserved"),
    Notice(
        "apache-2",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
        "licensed under the apache license version 2 0",
    ),
    Notice(
        "boost-1",
        "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"
        " and accompanying documentation covered by this license the software to use reproduce display distribute",
        "obtaining a copy of the software and accompanying documentation covered by this license",
    ),
    Notice(
        "zlib",
        "this software is provided as is without any express or implied warranty in no event will the authors"
        " be held liable for any damages arising from the use of this software",
        "in no event will the authors be held liable for any damages arising from the use of this software",
    ),
    Notice(
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        "free and unencumbered software released into the public domain",
    ),
    Notice(
        "epl",
        "this program and the accompanying materials are made available under the terms of the eclipse public license",
        "terms of the eclipse public license",
    ),
    Notice(
        "ofl-1",
        "this font software is licensed under the sil open font license version 1 1",
        "sil open font license",
    ),
    Notice(
        "postgresql",
        "permission to use copy modify and distribute this software and its documentation for any purpose"
        " without fee and without a written agreement is hereby granted",
        "without fee and without a written agreement is hereby granted",
    ),
    Notice(
        "bsd",
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or"
        " promote products derived from this software",
        "nor the names of its contributors may be used to endorse or promote products",
    ),
    Notice("cc0-1", "cc0 1 0 universal public domain dedication", "cc0 1 0 universal"),
    Notice("cc-by-nc", "creative commons attribution noncommercial 4 0 international", "creative commons attribution noncommercial"),
    Notice("cc-by", "creative commons attribution 4 0 international"),
    Notice("odbl-1", "made available under the open database license", "open database license"),
    Notice("artistic-2", "under the terms of the artistic license 2 0", "artistic license 2 0"),
)

#: Identifiers of the SPDX list, which stand behind "SPDX-License-Identifier:", and the labels used here.
IDENTIFIERS = {
    "0BSD": "0bsd",
    "AGPL-3.0": "agpl",
    "Apache-2.0": "apache-2",
    "Artistic-2.0": "artistic-2",
    "BSD-2-Clause": "bsd",
    "BSD-3-Clause": "bsd",
    "BSL-1.0": "boost-1",
    "CC-BY-4.0": "cc-by",
    "CC-BY-NC-4.0": "cc-by-nc",
    "CC-BY-SA-4.0": "cc-by-sa",
    "CC0-1.0": "cc0-1",
    "EPL-1.0": "epl",
    "EPL-2.0": "epl",
    "GPL-2.0": "gpl-2",
    "GPL-3.0": "gpl-3",
    "ISC": "isc",
    "LGPL-2.1": "lgpl",
    "LGPL-3.0": "lgpl",
    "MIT": "mit",
    "MPL-2.0": "mpl-2",
    "ODbL-1.0": "odbl-1",
    "OFL-1.1": "ofl-1",
    "PostgreSQL": "postgresql",
    "Unlicense": "unlicense",
    "Zlib": "zlib",
}
NOTICES += tuple(
    Notice(label, text, text)
    for name, label in IDENTIFIERS.items()
    for text in ["spdx license identifier " + " ".join(name.lower().replace(".", "-").split("-"))]
)

#: The share of a notice's words that must be in place if its key phrase leaves the licence open.
_LEAST_SHARE = 0.6


def words_of(text: Column) -> Column:
    """A text's words with ASCII letters in lower case; an empty string may stand at either end."""
    # Only these two characters have a lower case in ASCII without being ASCII themselves.
    changed = text.contains("K") | text.contains("İ")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.when(changed, F.translate(text, capitals, capitals.lower())).otherwise(F.lower(text))
    return F.split(F.coalesce(lowered, F.lit("")), _BETWEEN, -1)


def rarity(docs: DataFrame, text_col: str = "text", notices: tuple[Notice, ...] = NOTICES) -> dict[str, float]:
    """Inverse document frequency, over all texts, of every word of the notices.

    The driver gets one count per word of the notices, at most.
    """
    names = sorted({word for notice in notices for word in notice.words})
    row = docs.select(F.explode(F.concat(F.array_intersect(F.lit(names), words_of(F.col(text_col))), F.array(F.lit("")))))
    counts = {word: n for word, n in row.groupBy("col").count().collect()}
    total = counts.get("", 0)
    return {word: log((total + 1) / (counts.get(word, 0) + 1)) for word in names}


def _rarest(notice: Notice, rare: dict[str, float]) -> tuple[int, int]:
    """Places of the two rarest words of the key phrase, which every match has; among equals the earlier first."""
    order = sorted(notice.key_places, key=lambda i: (-rare[notice.words[i]], i))
    return order[0], next((i for i in order if notice.words[i] != notice.words[order[0]]), order[0])


_TEMPLATE = (
    "struct<label:string,exact:boolean,words:array<string>,at:int,second:int,"
    "key_at:int,key_size:int,sure_at:int,sure_size:int>"
)


def _index(notices: tuple[Notice, ...], rare: dict[str, float]) -> dict[str, list[dict]]:
    """For each word by which notices are found, their templates."""
    index: dict[str, list[dict]] = {}
    for notice in notices:
        at, second = _rarest(notice, rare)
        key, sure = notice.key_places, notice.places_of(notice.sure) if notice.sure else range(0)
        template = {
            **{"label": notice.label, "exact": notice.exact, "words": notice.words, "at": at, "second": second},
            **{"key_at": key.start, "key_size": len(key), "sure_at": sure.start, "sure_size": len(sure)},
        }
        index.setdefault(notice.words[at], []).append(template)
    return index


def find_licenses(
    docs: DataFrame, text_col: str = "text", prefix: str = "license_", notices: tuple[Notice, ...] = NOTICES
) -> DataFrame:
    """``docs`` with ``license_words`` (how many words a text has) and ``license_matches``.

    A match has its ``label``, the word where the notice starts (from 0; below 0
    if its beginning is cut off), whether the notice is ``exact``, and its ``score`` from 0 to 1. Exact
    phrases are found at every place. Other notices need their key phrase; the score
    is the share of all their words in place. Only where other licences have the same key phrase
    must more of the notice be there. Null and empty texts have no words and no matches. Columns of these names are replaced.
    """
    index = _index(notices, rarity(docs, text_col, notices))
    # Parsed once, when the query is planned.
    templates = F.from_json(F.lit(json.dumps(index)), f"map<string,array<{_TEMPLATE}>>")
    words, first = F.col(f"{prefix}words"), F.when(F.col(f"{prefix}words")[0] == "", 1).otherwise(0)
    hits = F.filter(
        F.transform(words, lambda word, i: F.when(word.isin(*index), F.struct(word.alias("word"), i.alias("place")))),
        lambda hit: hit.isNotNull(),
    )

    def look_up(hit: Column) -> Column:
        def there(template: Column, i: Column) -> Column:
            return F.coalesce(F.get(words, hit["place"] - template["at"] + i) == F.get(template["words"], i), F.lit(False))

        likely = F.filter(F.element_at(templates, hit["word"]), lambda template: there(template, template["second"]))
        return F.transform(likely, lambda template: _match(hit, first, template, there))

    matches = F.filter(F.flatten(F.transform(hits, look_up)), lambda match: match.isNotNull())
    blank_end = F.when((F.size(words) > 1) & (F.element_at(words, -1) == ""), 1).otherwise(0)
    return (
        docs.withColumn(f"{prefix}words", words_of(F.col(text_col)))
        .withColumn(f"{prefix}matches", matches)
        .withColumn(f"{prefix}words", (F.size(words) - first - blank_end).cast("long"))
    )


def _match(hit: Column, first: Column, template: Column, there: Callable[[Column, Column], Column]) -> Column:
    """The match of a template at a hit, or null."""

    def whole(part: str) -> Column:
        places = F.sequence(template[f"{part}_at"], template[f"{part}_at"] + template[f"{part}_size"] - 1)
        return F.forall(places, lambda i: there(template, i))

    places = F.sequence(F.lit(0), F.size(template["words"]) - 1)
    share = F.size(F.filter(places, lambda i: there(template, i))) / F.size(template["words"])
    told = (template["sure_size"] == 0) | (share >= _LEAST_SHARE) | whole("sure")
    return F.when(
        whole("key") & told,
        F.struct(
            template["label"].alias("label"),
            (hit["place"] - template["at"] - first).alias("start"),
            template["exact"].alias("exact"),
            share.alias("score"),
        ),
    )
