"""Scan texts for license notices with ordered signature rules.

A rule is a regular expression over the text's words, with a label and a priority. The
rules come in families: each license has a few names, each way to refer to a license is
a pattern around a name, short names count after an explicit reference, and
characteristic sentences identify license texts that don't name themselves. Texts without any license keyword are not scanned.
In the others, every passage that refers to a license is taken out once, however often
it repeats, and each family is tried on it. A detection that lies inside one of higher
priority is suppressed, so "GNU Lesser General Public License" is not also reported
as the plain GPL.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word of the text: ASCII letters and digits and every non-ASCII character.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Phrases that always count: their words in this order, whatever stands between them.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


#: A text is scanned only if it holds one of these; every rule and phrase needs one.
KEYWORDS = ("licen", "gpl", "cc", "creative", "reserved", "domain", "proprietary", "bsd", "mozilla", "apache",
            "mpl", "epl", "cddl", "hereby", "redistribution", "compliance", "liable", "unencumbered")


@dataclass(frozen=True)
class License:
    """A license's label, its priority, and patterns over lower-case words.

    ``names`` (sentences of its text included) count anywhere, ``short`` names only
    after one of ``GRANTS``.
    """

    label: str
    priority: int
    names: tuple[str, ...]
    short: tuple[str, ...] = ()


LICENSES = (
    License("cc-by-nc-nd", 6, (
        "cc by nc nd", "creative commons attribution non ?commercial no ?deriv(?:s|atives|ative works)")),
    License("cc-by-nc-sa", 6, ("cc by nc sa", "creative commons attribution non ?commercial share ?alike")),
    License("cc-by-nc", 5, ("cc by nc", "creative commons attribution non ?commercial")),
    License("cc-by-nd", 5, ("cc by nd", "creative commons attribution no ?deriv(?:s|atives|ative works)")),
    License("cc-by-sa", 5, ("cc by sa", "creative commons attribution share ?alike")),
    License("cc-by", 4, ("cc by", "creative commons attribution")),
    License("cc0", 4, ("cc0", "cc zero", "creative commons zero")),
    License("lgpl", 4, ("(?:gnu )?(?:lesser|library) general public licen[sc]e", "(?:gnu )?lgpl(?:v?[23])?")),
    License("agpl", 4, ("(?:gnu )?affero general public licen[sc]e", "(?:gnu )?agpl(?:v?3)?")),
    License("gfdl", 4, ("gnu free documentation licen[sc]e", "gfdl 1 [123]"), ("gfdl",)),
    License("gpl", 3, ("(?:gnu )?general public licen[sc]e", "(?:gnu )?gpl(?:v?[123])?")),
    License("apache", 3, ("apache (?:software )?licen[sc]e", "apache 2(?: 0)?",
                          "you may not use this file except in compliance with the licen[sc]e"), ("apache",)),
    License("mit", 3, ("mit licen[sc]e", "mit x11 licen[sc]e", "expat licen[sc]e",
        "permission is hereby granted free of charge(?! to any person (?:or organi[sz]ation|obtaining a copy of the font))"),
        ("mit", "expat", "x11")),
    License("bsd", 3, (
        "(?:new |simplified |modified |revised )?bsd licen[sc]e",
        "(?:[0234]|two|three|four) clause bsd(?: licen[sc]e)?", "bsd (?:[0234]|two|three|four) clause(?: licen[sc]e)?",
        "redistribution and use in source and binary forms"), ("bsd", "0bsd")),
    License("mpl", 3, ("mozilla public licen[sc]e", "mpl [12] [01]"), ("mpl",)),
    License("epl", 3, ("eclipse public licen[sc]e", "epl [12] 0"), ("epl",)),
    License("cddl", 3, ("common development and distribution licen[sc]e", "cddl 1 [01]"), ("cddl",)),
    License("eupl", 3, ("european union public licen[sc]e",), ("eupl",)),
    License("isc", 3, (
        "isc licen[sc]e",
        "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"), ("isc",)),
    License("zlib", 3, (
        "zlib (?:libpng )?licen[sc]e",
        "without any express or implied warranty in no event will the authors be held liable"), ("zlib",)),
    License("boost", 3, (
        "boost software licen[sc]e", "permission is hereby granted free of charge to any person or organi[sz]ation"), ("boost", "bsl 1 0")),
    License("artistic", 3, ("artistic licen[sc]e",), ("artistic",)),
    License("python", 3, ("python software foundation licen[sc]e", "psf licen[sc]e"), ("psf", "python")),
    License("openssl", 3, ("openssl licen[sc]e",), ("openssl",)),
    License("postgresql", 3, (
        "postgresql licen[sc]e",
        "for any purpose without fee and without a written agreement is hereby granted"), ("postgresql",)),
    License("unlicense", 3, ("(?:the )?unlicense", "this is free and unencumbered software released into the public domain")),
    License("ofl", 3, (
        "(?:sil )?open font licen[sc]e",
        "permission is hereby granted free of charge to any person obtaining a copy of the font"), ("ofl",)),
    License("odbl", 3, ("open database licen[sc]e",), ("odbl",)),
    License("public-domain", 2, ("(?:in|into|to) the public domain",)),
    License("proprietary", 2, (
        "proprietary and confidential", "confidential and proprietary", "proprietary licen[sc]e")),
    License("all-rights-reserved", 1, ("all rights reserved",)),
)
#: Words before a name that make the reference explicit.
REFERENCES = (
    "licen[sc]ed under ", "distributed under ", "redistributed under ", "released under ", "available under ",
    "published under ", "dual licen[sc]ed under ", "subject to ", "according to ", "pursuant to ",
    "covered by ", "governed by ", "spdx license identifier ",
)
#: Those after which a short name can only be a license.
GRANTS = tuple(r for r in REFERENCES if r.endswith(" under ") or r.startswith("spdx"))
#: Texts without a keyword are also scanned if they hold one of these and a short name.
GRANT_KEYWORDS = ("distributed", "released", "available", "published")
TERMS = "(?:the )?(?:terms (?:and conditions )?of (?:the )?)?"
VERSION = "(?: v(?:ersion)? ?[0-9]+(?: [0-9]+)?| [0-9]+(?: [0-9]+)?)?(?: or (?:any )?later(?: version)?)?"


def family_pattern(names: Sequence[str], short: Sequence[str] = (), joined: Sequence[str] = ()) -> str:
    """One pattern for every reference to any of the names, tried in the given order.

    Short names need a grant before them. In a list such as "MIT or ISC" it may stand
    before the first; ``joined`` short names after "or" and "and" belong to the match.
    """
    more = f"(?: (?:or|and) (?:the )?(?:{'|'.join(joined)}){VERSION}(?= )(?! licen))*" if joined else ""
    named = f"(?:(?:{'|'.join(REFERENCES)}){TERMS})?(?:{'|'.join(names)}){VERSION}"
    if not short:
        return f"(?<= ){named}(?= )"
    granted = f"(?:{'|'.join(GRANTS)}){TERMS}(?:{'|'.join(short)}){VERSION}"
    start = f"(?:{'|'.join(GRANTS)})"
    return f"(?<= )(?:{named}|{granted})(?= )" if not joined else f"(?<= )(?:(?={start})(?:{named}|{granted})(?= ){more}|{named})(?= )"


def _normal(text: Column) -> Column:
    """The words in lower case with one space before, between and after them."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.concat(F.lit(" "), F.array_join(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)), " "), F.lit(" "))


def _count_words(normal: Column) -> Column:
    return F.length(normal) - F.length(F.replace(normal, F.lit(" "), F.lit(""))) - 1


def _phrase_places(normal: Column, n_words: Column, phrase: str) -> Column:
    """``struct(n, first, last)``: how often the phrase's words stand together, and where."""
    pieces = F.split(normal, f"(?<= ){phrase}(?= )")
    last = n_words - _count_words(F.element_at(pieces, -1)) - len(phrase.split())
    some = F.size(pieces) > 1
    return F.struct((F.size(pieces) - 1).cast("long").alias("n"),
                    F.when(some, _count_words(F.element_at(pieces, 1)).cast("long")).alias("first"),
                    F.when(some, last.cast("long")).alias("last"))


def _detections(passage: Column, licenses: Sequence[License]) -> Column:
    """Labels found in one passage, without those inside a detection of higher priority."""
    def pattern(known: License) -> str:
        listed = f"|(?<= )(?:or|and) (?:the )?(?:{'|'.join(known.short)}){VERSION}(?= )" if known.short else ""
        return family_pattern(known.names, known.short) + listed

    found = F.array(*[
        F.struct(F.lit(known.label).alias("label"), F.lit(known.priority).alias("priority"),
                 F.regexp_instr(passage, F.lit(pattern(known))).alias("start"),
                 F.length(F.regexp_extract(passage, pattern(known), 0)).alias("size"))
        for known in licenses])
    found = F.filter(found, lambda d: d["size"] > 0)

    def inside(d: Column, other: Column) -> Column:
        return ((other["priority"] > d["priority"]) & (other["start"] <= d["start"])
                & (other["start"] + other["size"] >= d["start"] + d["size"]))

    kept = F.filter(found, lambda d: ~F.exists(found, lambda other: inside(d, other)))
    return F.transform(kept, lambda d: d["label"])


def scan_licenses(docs: DataFrame, *, text: str = "text", phrases: dict[str, str] = PHRASES,
                  licenses: Sequence[License] = LICENSES) -> DataFrame:
    """Add license findings to ``docs``.

    Adds ``n_words``, ``phrase_places`` (occurrences of all phrases), ``first_word`` and
    ``last_word`` (smallest and largest start of a phrase, counted in words from 0; null
    without one), ``phrase_labels``, ``labels`` (those of phrases and rules together; both
    sorted and distinct) and ``score``: 0 without a finding and nearer 1 the more there
    are. Null and empty texts have no words and no findings. Columns of ``docs`` with
    these names are replaced.
    """
    added = ("n_words", "phrase_places", "first_word", "last_word", "phrase_labels", "labels", "score")
    rest = [c for c in docs.columns if c not in added]
    value = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(*rest, F.regexp_count(value, F.lit(WORD)).cast("long").alias("n_words"),
                        F.lower(value).alias("_lower"))
    gate = reduce(lambda a, b: a | b, [F.contains("_lower", F.lit(k)) for k in KEYWORDS])
    short = [name for known in licenses for name in known.short]
    if short:
        gate |= (reduce(lambda a, b: a | b, [F.contains("_lower", F.lit(k)) for k in GRANT_KEYWORDS])
                 & reduce(lambda a, b: a | b, [F.contains("_lower", F.lit(name.split()[0])) for name in short]))
    found = found.select(*rest, "n_words", F.when(gate, _normal(value)).alias("_normal"))
    every_name = [name for known in sorted(licenses, key=lambda x: -x.priority) for name in known.names]
    passages = F.array_distinct(F.regexp_extract_all("_normal", F.lit(family_pattern(every_name, short, short)), F.lit(0)))
    found = found.select(*rest, "n_words", passages.alias("_passages"), *[
        F.when(F.contains("_normal", F.lit(f" {phrase} ")), _phrase_places(F.col("_normal"), F.col("n_words"), phrase))
        .alias(f"_phrase{i}") for i, phrase in enumerate(phrases)])
    places = [F.col(f"_phrase{i}") for i in range(len(phrases))]
    by_phrase = F.array_sort(F.array_distinct(F.array_compact(F.array(*[
        F.when(place["n"] > 0, F.lit(label)) for place, label in zip(places, phrases.values())]))))
    by_rule = F.coalesce(F.flatten(F.transform(
        "_passages", lambda p: _detections(F.concat(F.lit(" "), p, F.lit(" ")), licenses))), F.array())
    total = reduce(lambda a, b: a + b, [F.coalesce(place["n"], F.lit(0)) for place in places])
    return found.select(
        *rest, "n_words", total.cast("long").alias("phrase_places"),
        F.array_min(F.array(*[p["first"] for p in places])).alias("first_word"),
        F.array_max(F.array(*[p["last"] for p in places])).alias("last_word"),
        by_phrase.alias("phrase_labels"), F.array_sort(F.array_union(by_phrase, by_rule)).alias("labels"),
        (1 - F.pow(F.lit(0.5), total + F.coalesce(F.size("_passages"), F.lit(0)))).alias("score"))
