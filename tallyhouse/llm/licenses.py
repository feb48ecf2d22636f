"""Licence scan: ordered signature rules over the words of each text, with Spark's own functions only.

Every rule is a regular expression over lower-case words joined by single
spaces, and begins with a literal keyword.  The keyword is the prefilter: a
rule is tried only where its keyword stands, on the few words that follow, so
the work follows the text and not the number of rules.  Overlaps are resolved
afterwards: a detection is dropped if its words lie inside those of another
detection with the same or a better priority.

A null text counts as empty.  Rows are independent of each other: repeated
rows, null ids and other columns don't matter.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most words that a signature spans.
SPAN_WORDS = 16
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that are always reported: words, label.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Licences: label, how its name is written after normalising, as a regular expression without the first word.
NAMES = [
    ("apache-1.1", "apache", r"(?: software)? license(?: version)? 1 1"),
    ("apache-2.0", "apache", r"(?: software)?(?: license)?(?: version| v)? ?2(?: 0)?"),
    ("mit", "mit", r"(?: x11| expat)?"),
    ("mit-0", "mit", r" no attribution"),
    ("bsd-2-clause", "bsd", r" (?:2|two) clause(?: simplified)?"),
    ("bsd-3-clause", "bsd", r" (?:3|three) clause(?: new| revised)?"),
    ("bsd-4-clause", "bsd", r" (?:4|four) clause(?: original)?"),
    ("bsd-2-clause", "simplified", r" bsd"),
    ("bsd-3-clause", "revised", r" bsd"),
    ("0bsd", "zero", r" clause bsd"),
    ("gpl-1.0", "gnu", r" general public license(?: version| v)? 1(?: 0)?"),
    ("gpl-2.0", "gnu", r" general public license(?: version| v)? 2(?: 0)?"),
    ("gpl-3.0", "gnu", r" general public license(?: version| v)? 3(?: 0)?"),
    ("lgpl-2.0", "gnu", r" library general public license(?: version| v)? 2(?: 0)?"),
    ("lgpl-2.1", "gnu", r" lesser general public license(?: version| v)? 2 1"),
    ("lgpl-3.0", "gnu", r" lesser general public license(?: version| v)? 3(?: 0)?"),
    ("agpl-3.0", "gnu", r" affero general public license(?: version| v)? 3(?: 0)?"),
    ("agpl-3.0", "affero", r" general public license(?: version| v)? 3(?: 0)?"),
    ("gfdl-1.3", "gnu", r" free documentation license(?: version| v)? 1 3"),
    ("gpl-2.0", "gpl", r"(?: version| v)? ?2(?: 0)?"),
    ("gpl-3.0", "gpl", r"(?: version| v)? ?3(?: 0)?"),
    ("lgpl-2.1", "lgpl", r"(?: version| v)? ?2 1"),
    ("lgpl-3.0", "lgpl", r"(?: version| v)? ?3(?: 0)?"),
    ("agpl-3.0", "agpl", r"(?: version| v)? ?3(?: 0)?"),
    ("mpl-1.1", "mozilla", r" public license(?: version| v)? 1 1"),
    ("mpl-2.0", "mozilla", r" public license(?: version| v)? 2(?: 0)?"),
    ("mpl-2.0", "mpl", r"(?: version| v)? ?2(?: 0)?"),
    ("epl-1.0", "eclipse", r" public license(?: version| v)? 1(?: 0)?"),
    ("epl-2.0", "eclipse", r" public license(?: version| v)? 2(?: 0)?"),
    ("cddl-1.0", "common", r" development and distribution license(?: version| v)?(?: 1(?: 0)?)?"),
    ("cpl-1.0", "common", r" public license(?: version| v)? 1(?: 0)?"),
    ("eupl-1.2", "european", r" union public licen[cs]e(?: version| v)?(?: 1 2)?"),
    ("artistic-2.0", "artistic", r" license(?: version| v)? 2(?: 0)?"),
    ("artistic-1.0", "artistic", r" license(?: version| v)? 1(?: 0)?"),
    ("boost-1.0", "boost", r" software license(?: version| v)?(?: 1(?: 0)?)?"),
    ("isc", "isc", r""),
    ("zlib", "zlib", r"(?: libpng)?"),
    ("unlicense", "unlicense", r""),
    ("wtfpl", "wtfpl", r""),
    ("wtfpl", "do", r" what the fuck you want to public license"),
    ("python-2.0", "python", r" software foundation license(?: version| v)?(?: 2(?: 0)?)?"),
    ("php-3.01", "php", r" license(?: version| v)? 3 01"),
    ("postgresql", "postgresql", r""),
    ("ofl-1.1", "sil", r" open font license(?: version| v)?(?: 1 1)?"),
    ("openssl", "openssl", r""),
    ("ms-pl", "microsoft", r" public license"),
    ("ms-rl", "microsoft", r" reciprocal license"),
    ("odbl-1.0", "open", r" database license(?: version| v)?(?: 1(?: 0)?)?"),
    ("odc-by-1.0", "open", r" data commons attribution license"),
    ("ogl-3.0", "open", r" government licen[cs]e(?: version| v)?(?: 3(?: 0)?)?"),
    ("openrail", "openrail", r"(?: m)?"),
    ("cc0-1.0", "cc0", r"(?: 1 0)?"),
    ("cc0-1.0", "cc", r" zero(?: 1 0)?"),
    ("cc-by-nc-nd", "cc", r" by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc", r" by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc", "cc", r" by nc(?: [1-4] [05])?"),
    ("cc-by-nd", "cc", r" by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "cc", r" by sa(?: [1-4] [05])?"),
    ("cc-by", "cc", r" by [1-4] [05]"),
    ("cc-by-nc-sa", "creative", r" commons attribution non ?commercial share ?alike(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "creative", r" commons attribution non ?commercial no ?deriv(?:ative)?s?(?: [1-4] [05])?"),
    ("cc-by-nc", "creative", r" commons attribution non ?commercial(?: [1-4] [05])?"),
    ("cc-by-sa", "creative", r" commons attribution share ?alike(?: [1-4] [05])?"),
    ("cc-by", "creative", r" commons attribution(?: [1-4] [05])?"),
    ("public-domain", "dedicated", r" to the public domain"),
]

#: How a text refers to a licence, tried around each name: opening word, further words, closing words, priority.
#: Names of one word ("MIT", "ISC") count only in such a setting; longer ones ("Apache 2.0") also by themselves.
SETTINGS = [
    ("spdx", r" license identifier ", r"(?: or later| only)?", 1),
    ("licensed", r" under (?:the |an? )?(?:terms of the )?", r"(?: license| licence)?", 2),
    ("released", r" under (?:the |an? )?(?:terms of the )?", r"(?: license| licence)?", 2),
    ("distributed", r" under (?:the |an? )?(?:terms of the )?", r"(?: license| licence)?", 2),
    ("available", r" under (?:the |an? )?(?:terms of the )?", r"(?: license| licence)?", 2),
    (None, r"", r" (?:license|licence)", 3),
]

#: Heads, grants and clauses that stand in the text of one licence: label, first word, rest.
CLAUSES = [
    ("apache-2.0", "compliance", r" with the license you may obtain a copy of the license"),
    ("apache-2.0", "applicable", r" law or agreed to in writing software distributed under the license"),
    ("apache-2.0", "perpetual", r" worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("mit", "permission", r" notice shall be included in all copies or substantial portions"),
    ("bsd", "redistributions", r" of source code must retain the above copyright notice"),
    ("bsd", "redistributions", r" in binary form must reproduce the above copyright notice"),
    ("bsd-3-clause", "neither", r" the names? of (?:\S+ ){1,5}nor the names of"),
    ("bsd-4-clause", "advertising", r" materials mentioning features or use of this software"),
    ("isc", "permission", r" to use copy modify and or distribute this software for any purpose"),
    ("boost-1.0", "permission", r" is hereby granted free of charge to any person or organization"),
    ("zlib", "altered", r" source versions must be plainly marked as such"),
    ("zlib", "misrepresented", r" as being the original software"),
    ("gpl", "redistribute", r" it and or modify it under the terms of the gnu general public"),
    ("lgpl", "redistribute", r" it and or modify it under the terms of the gnu (?:lesser|library)"),
    ("agpl-3.0", "redistribute", r" it and or modify it under the terms of the gnu affero"),
    ("gpl", "verbatim", r" copies of this license document but changing it is not allowed"),
    ("gpl", "copyleft", r" license for software and other kinds of works"),
    ("mpl-2.0", "source", r" code form is subject to the terms of the mozilla public license"),
    ("mpl-2.0", "incompatible", r" with secondary licenses as defined by the mozilla public license"),
    ("epl-2.0", "accompanying", r" materials are made available under the terms of the eclipse public license 2 0"),
    ("epl-1.0", "accompanying", r" materials are made available under the terms of the eclipse public license v1 0"),
    ("unlicense", "unencumbered", r" software released into the public domain"),
    ("cc0-1.0", "waived", r" all copyright and related or neighbou?ring rights"),
    ("ofl-1.1", "reserved", r" font name"),
    ("artistic-2.0", "standard", r" version of the package in source form without restriction"),
    ("python-2.0", "psf", r" hereby grants licensee a nonexclusive royalty free world wide license"),
    ("php-3.01", "products", r" derived from this software may not be called php"),
    ("openssl", "product", r" includes software developed by the openssl project"),
    ("postgresql", "permission", r" to use copy modify and distribute this software and its documentation for any purpose"),
]

#: Statements that name no licence: label, first word, rest, priority.
STATEMENTS = [
    ("reserved", "all", r" rights (?:are )?reserved", 4),
    ("copyright", "copyright", r"(?: c)? (?:19|20)[0-9]{2}", 4),
    ("copyright", "copyrighted", r" (?:material|work)s?", 4),
    ("proprietary", "proprietary", r" and confidential", 4),
    ("proprietary", "unauthorized", r" (?:copying|use|reproduction)(?: and distribution)? (?:of this \w+ )?is (?:strictly )?prohibited", 4),
    ("no-redistribution", "may", r" not be (?:reproduced|redistributed|republished)", 4),
    ("no-redistribution", "do", r" not (?:copy|redistribute|distribute)", 4),
    ("permission", "permission", r" is hereby granted free of charge to any person obtaining a copy", 4),
    ("permission", "redistribution", r" and use in source and binary forms", 4),
    ("warranty", "provided", r" as is without warranty", 4),
    ("warranty", "without", r" warrant(?:y|ies) of any kind", 4),
    ("gpl", "general", r" public license", 4),
    ("public-domain", "public", r" domain (?:work|dedication)", 4),
]


def signature_rules() -> list[tuple[str, str, str, int, bool]]:
    """(keyword, pattern, label, priority, always reported), in order; patterns are anchored at the keyword."""
    rules = [(p.split()[0], p, label, 4, True) for p, label in BASE_PHRASES.items()]
    for opening, before, after, priority in SETTINGS:
        for label, first, rest in NAMES:
            if opening:
                rules.append((opening, opening + before + first + rest + after, label, priority, False))
            else:
                by_itself = "" if re.fullmatch(rest, "") else "?"
                rules.append((first, f"{first}{rest}(?:{after}){by_itself}", label, priority, False))
    rules += [(first, first + rest, label, 3, False) for label, first, rest in CLAUSES]
    rules += [(first, first + rest, label, priority, False) for label, first, rest, priority in STATEMENTS]
    return rules


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters as they are."""
    exact = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(exact)


def _rules_by_keyword() -> Column:
    by: dict[str, list[Column]] = {}
    for keyword, pattern, label, priority, base in signature_rules():
        rule = F.struct(
            F.lit(f"^(?:{pattern})(?= )").alias("pattern"),
            F.lit(label).alias("label"),
            F.lit(priority).alias("priority"),
            F.lit(base).alias("base"),
        )
        by.setdefault(keyword, []).append(rule)
    return F.create_map(*(x for k, v in by.items() for x in (F.lit(k), F.array(*v))))


def detect_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words`` and ``found``: the detections of each text by place.

    ``found`` holds structs of ``first`` and ``last`` word (from 0), ``label``,
    ``priority`` (1 is best), ``base`` (an always reported phrase) and ``kept``
    (false where another detection covers it).
    """
    keywords = sorted({r[0] for r in signature_rules()})
    words = F.regexp_extract_all(lower_ascii(F.coalesce(F.col("text"), F.lit(""))), F.lit(WORD), 0)
    with_words = docs.withColumn("_words", words)
    places = F.filter(
        F.transform("_words", lambda w, i: F.when(w.isin(keywords), i)), lambda i: i.isNotNull()
    )

    def at_place(i: Column) -> Column:
        here = F.slice(F.col("_words"), i + 1, F.lit(SPAN_WORDS))
        near = F.concat(F.array_join(here, " "), F.lit(" "))
        hits = F.transform(
            F.element_at(F.col("_rules"), F.element_at(F.col("_words"), i + 1)),
            lambda r: F.struct(
                i.cast("long").alias("first"),
                (i + F.size(F.split(F.regexp_substr(near, r["pattern"]), " ")) - 1).cast("long").alias("last"),
                r["label"].alias("label"),
                r["priority"].alias("priority"),
                r["base"].alias("base"),
            ),
        )
        return F.filter(hits, lambda h: h["last"] >= h["first"])

    found = F.flatten(F.transform(places, at_place))
    with_found = with_words.withColumn("_rules", _rules_by_keyword()).withColumn("_found", found)
    return with_found.select(
        *docs.columns, F.size("_words").cast("long").alias("n_words"), _without_covered(F.col("_found")).alias("found")
    )


def _without_covered(found: Column) -> Column:
    """Marks each detection: kept unless one of the same or a better priority covers it.

    Detections are taken by first word, longest first, so that a covering one
    comes earlier; it is enough to know how far each priority has reached.
    """
    ordered = F.array_sort(
        F.transform(
            found,
            lambda d: F.struct(
                d["first"].alias("first"), (-d["last"]).alias("back"), d["priority"].alias("priority"),
                d["label"].alias("label"), d["base"].alias("base"),
            ),
        )
    )
    row = "struct<first:bigint,last:bigint,label:string,priority:int,base:boolean,kept:boolean>"
    start = F.struct(
        *(F.lit(-1).cast("long").alias(f"p{p}") for p in range(1, 5)),
        F.array().cast(f"array<{row}>").alias("out"),
    )

    def step(acc: Column, d: Column) -> Column:
        last = -d["back"]
        reach = F.lit(-1).cast("long")
        for p in range(4, 0, -1):
            reach = F.when(d["priority"] >= p, F.greatest(acc[f"p{p}"], reach)).otherwise(reach)
        marked = F.struct(
            d["first"].alias("first"), last.alias("last"), d["label"].alias("label"),
            d["priority"].alias("priority"), d["base"].alias("base"), (reach < last).alias("kept"),
        )
        return F.struct(
            *(
                F.when(d["priority"] == p, F.greatest(acc[f"p{p}"], last)).otherwise(acc[f"p{p}"]).alias(f"p{p}")
                for p in range(1, 5)
            ),
            F.concat(acc["out"], F.array(marked)).alias("out"),
        )

    return F.when(F.size(ordered) > 0, F.aggregate(ordered, start, step, lambda acc: acc["out"])).otherwise(
        F.array().cast(f"array<{row}>")
    )


def _names(detections: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")


def license_summary(docs: DataFrame) -> DataFrame:
    """Per document: words, always reported phrases with their places and labels, all labels and a score.

    ``first_word`` and ``last_word`` are the smallest and largest start of a
    phrase, null without one.  ``score`` tells how explicit the best detection
    is: 1 for a licence tag, less for a grant, a name and a mere statement.
    """
    found = detect_licenses(docs.select("doc_id", "text"))
    base = F.filter("found", lambda d: d["base"])
    kept = F.filter("found", lambda d: d["kept"] | d["base"])
    starts = F.transform(base, lambda d: d["first"])
    best = F.array_min(F.transform(kept, lambda d: d["priority"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _names(base).alias("base_labels"),
        _names(kept).alias("labels"),
        F.coalesce(1.0 - 0.2 * (best - 1), F.lit(0.0)).alias("score"),
    )
