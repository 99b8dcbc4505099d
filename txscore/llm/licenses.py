"""License scans with ordered signature rules, in built-in column functions only.

Texts are reduced to words between single spaces.  Three gates keep the work
small: a text must hold a license-like anchor at all, then a rule's keyword,
then match the rule's regular expression.  Overlapping detections are resolved
by priority and containment: a detection inside another of at least its
priority is dropped, so "GNU Lesser General Public License 2.1" is one finding
and not four.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters between words: ASCII other than letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Between a name and its version: "GPLv3", "GPL-3", "GPL v. 3" and "GPL, version 3" are all in use.
BEFORE_VERSION = "(?: version| ver| v)? ?v?"
# Keywords of names that show a license by their version alone, without the word.  Names of software are none of
# them, but for Apache: its full versions mostly mean the license, while "apache2" is the server.
BARE = ("gpl", "lgpl", "agpl", "apache", "mpl", "epl", "eupl", "cddl", "cpl", "artistic", "bsl", "busl", "ofl", "odbl",
        "afl", "osl", "ecl", "zpl", "lppl", "gfdl")
# Every rule and phrase holds one of these, so texts without any need no further look.
ANCHOR = (r"(?i)licen[cs]|gpl| cc by| cc0|creative commons|public domain|all rights reserved| bsd \d clause| clause bsd"
          r"|hereby granted|redistribution and use in|endorse or promote products|advertising materials mentioning"
          r"|unencumbered software|express or implied warranty in no event"
          rf"| (?:{'|'.join(BARE)})(?: software)?{BEFORE_VERSION}\d")

# License families: label, keyword, wording of the name over single-spaced lower-case words, known versions.
FAMILIES = (
    ("mit", "mit", "mit", ()),
    ("mit", "expat", "expat", ()),
    ("apache", "apache", "apache(?: software)?", ("1 0", "1 1", "2 0", "2")),
    ("gpl", "gpl", "(?:gnu )?gpl", ("1", "2", "3", "1 0", "2 0", "3 0")),
    ("gpl", "gnu", "gnu general public", ("1", "2", "3", "1 0", "2 0", "3 0")),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", ("2", "2 1", "3", "2 0", "3 0")),
    ("lgpl", "lesser", "(?:gnu )?lesser general public", ("2", "2 1", "3", "2 0", "3 0")),
    ("lgpl", "library", "(?:gnu )?library general public", ("2", "2 1", "3", "2 0", "3 0")),
    ("agpl", "agpl", "(?:gnu )?agpl", ("1", "3", "3 0")),
    ("agpl", "affero", "(?:gnu )?affero general public", ("1", "3", "3 0")),
    ("gfdl", "documentation", "(?:gnu )?free documentation", ("1 1", "1 2", "1 3")),
    ("gfdl", "gfdl", "gfdl", ("1 1", "1 2", "1 3")),
    ("bsd", "bsd", "(?:new |modified |simplified |original )?bsd(?: style)?", ()),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|2 clause bsd|two clause bsd)", ()),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|three clause bsd)", ()),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|4 clause bsd|four clause bsd)", ()),
    ("mpl", "mozilla", "mozilla public", ("1 0", "1 1", "2 0", "2")),
    ("mpl", "mpl", "mpl", ("1 0", "1 1", "2 0", "2")),
    ("epl", "eclipse", "eclipse public", ("1 0", "2 0")),
    ("epl", "epl", "epl", ("1 0", "2 0")),
    ("eupl", "eupl", "eupl", ("1 0", "1 1", "1 2")),
    ("eupl", "european", "european union public", ("1 0", "1 1", "1 2")),
    ("cddl", "cddl", "cddl", ("1 0", "1 1")),
    ("cddl", "distribution", "common development and distribution", ("1 0", "1 1")),
    ("cpl", "common", "common public", ("1 0",)),
    ("cpl", "cpl", "cpl", ("1 0",)),
    ("artistic", "artistic", "(?:perl )?artistic", ("1 0", "2 0")),
    ("boost", "boost", "boost(?: software)?", ("1 0",)),
    ("busl", "business", "business source", ("1 1",)),
    ("busl", "bsl", "bsl", ("1 1",)),
    ("busl", "busl", "busl", ("1 1",)),
    ("ofl", "font", "(?:sil )?open font", ("1 0", "1 1")),
    ("ofl", "ofl", "ofl", ("1 0", "1 1")),
    ("odbl", "database", "open (?:data commons open )?database", ("1 0",)),
    ("odbl", "odbl", "odbl", ("1 0",)),
    ("afl", "academic", "academic free", ("1 2", "2 0", "2 1", "3 0")),
    ("afl", "afl", "afl", ("1 2", "2 0", "2 1", "3 0")),
    ("osl", "open", "open software", ("1 0", "2 0", "2 1", "3 0")),
    ("osl", "osl", "osl", ("1 0", "2 0", "2 1", "3 0")),
    ("ecl", "educational", "educational community", ("1 0", "2 0")),
    ("ecl", "ecl", "ecl", ("1 0", "2 0")),
    ("python", "python", "python(?: software foundation)?", ("2", "2 0")),
    ("php", "php", "php", ("3 0", "3 01")),
    ("zpl", "zope", "zope public", ("1 1", "2 0", "2 1")),
    ("zpl", "zpl", "zpl", ("1 1", "2 0", "2 1")),
    ("lppl", "latex", "latex project public", ("1 0", "1 2", "1 3")),
    ("lppl", "lppl", "lppl", ("1 0", "1 2", "1 3")),
    ("ms-pl", "microsoft", "microsoft public", ()),
    ("ms-rl", "microsoft", "microsoft reciprocal", ()),
    ("isc", "isc", "isc", ()),
    ("zlib", "zlib", "zlib(?: libpng)?", ()),
    ("wtfpl", "wtfpl", "wtfpl", ()),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa", ()),
    ("postgresql", "postgresql", "postgresql", ()),
    ("openssl", "openssl", "openssl", ()),
    ("x11", "x11", "x11", ()),
    ("w3c", "w3c", "w3c(?: software)?", ()),
    ("unicode", "unicode", "unicode", ()),
    ("ruby", "ruby", "ruby", ()),
)
# Creative Commons: the elements that follow "by", and the words that spell them out.
CC_ELEMENTS = {"": "", "-sa": " share ?alike", "-nc": " non ?commercial", "-nd": " no ?deriv(?:ative)?s?(?: works)?",
               "-nc-sa": " non ?commercial share ?alike", "-nc-nd": " non ?commercial no ?deriv(?:ative)?s?(?: works)?"}
CC_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")
# Characteristic sentences of licenses that are often copied without their name: label, keyword, wording.
SENTENCES = (
    ("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy of this software and"
                          " associated documentation files"),
    ("isc", "permission", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without"
                          " fee is hereby granted"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"
                              " provided that the following conditions are met"),
    ("bsd-3-clause", "endorse", "(?:may|will) be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software must display"),
    ("boost", "permission", "permission is hereby granted free of charge to any person or organization obtaining a copy of the"
                            " software and accompanying documentation covered by this license"),
    ("zlib", "warranty", "without any express or implied warranty in no event will the authors be held liable for any damages"
                         " arising from the use of this software"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
)


PRIORITIES = (1, 2, 3, 4)
# Neighbouring hits that are compared with each other.
COMPARED_HITS = 32


@dataclass(frozen=True)
class SignatureRule:
    """A wording that shows a license; ``priority`` 1 to 4 also orders how sure it is.

    Every text of the wording has a word that begins with ``keyword``.
    """

    label: str
    keyword: str
    wording: str
    priority: int


def _version(words: str) -> str:
    return words.replace(" ", ".").removesuffix(".0")


def signature_rules() -> list[SignatureRule]:
    """The ordered rules: per family a plain name, a grant and an identifier, then the same per version."""
    grant = "(?:licen[cs]ed|released|distributed|available|provided|published|covered|governed) (?:under|by)" \
            "(?: the)?(?: terms of)?(?: the)? "
    rules = []
    for label, keyword, name, versions in FAMILIES:
        own = "" if keyword.endswith("gpl") or "clause" in name else " licen[cs]e"
        rules += [SignatureRule(label, keyword, f"{name}{own}", 1),
                  SignatureRule(label, keyword, f"{grant}{name} licen[cs]e", 2),
                  SignatureRule(label, keyword, f"spdx license identifier {name}", 2)]
        for version in versions:
            exact = f"{label}-{_version(version)}"
            for title in (f"{name} licen[cs]e{BEFORE_VERSION}{version}", f"{name}{BEFORE_VERSION}{version} licen[cs]e"):
                rules += [SignatureRule(exact, keyword, title, 3), SignatureRule(exact, keyword, grant + title, 4)]
            rules.append(SignatureRule(exact, keyword, f"spdx license identifier {name} {version}", 4))
            if keyword in BARE and (keyword != "apache" or " " in version):
                rules.append(SignatureRule(exact, keyword, f"{name}{BEFORE_VERSION}{version}", 3))
    for element, spelled in CC_ELEMENTS.items():
        short = f"cc by{element.replace('-', ' ')}"
        rules += [SignatureRule(f"cc-by{element}", "cc", short, 2),
                  SignatureRule(f"cc-by{element}", "commons", f"creative commons attribution{spelled}", 2)]
        for version in CC_VERSIONS:
            rules += [SignatureRule(f"cc-by{element}-{_version(version)}", "cc", f"{short}{BEFORE_VERSION}{version}", 3),
                      SignatureRule(f"cc-by{element}-{_version(version)}", "commons",
                                    f"creative commons attribution{spelled}{BEFORE_VERSION}{version}", 3)]
    # The Boost license has the first version of an abbreviation that mostly means another one.
    rules += [SignatureRule("boost-1", "bsl", f"bsl(?: licen[cs]e)?{BEFORE_VERSION}1 0", 4)]
    rules += [SignatureRule(label, keyword, wording, 3) for label, keyword, wording in SENTENCES]
    return rules + [
        SignatureRule("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?", 3),
        SignatureRule("public-domain", "domain", "(?:in|into|to) the public domain", 2),
        SignatureRule("unlicense", "unlicense", "(?:the )?unlicense", 2),
        SignatureRule("all-rights-reserved", "reserved", "all rights reserved", 1),
    ]


def _pattern(wording: str) -> str:
    return f" ({wording})(?= )"


def _places(words: Column, pattern: Column) -> Column:
    """Word positions (first, last) of every match of ``pattern`` in single-spaced, space-enclosed text."""
    marked = F.split(F.regexp_replace(words, pattern, F.lit(" \x01$1\x02")), " ")

    def at(hit: Callable[[Column], Column]) -> Column:
        return F.filter(F.transform(marked, lambda w, i: F.when(hit(w), i - 1)), lambda i: i.isNotNull())

    first, last = at(lambda w: w.startswith("\x01")), at(lambda w: w.endswith("\x02"))
    return F.zip_with(first, last, lambda a, b: F.struct(a.alias("first"), b.alias("last")))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is mentioned, also in functions of elements."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _outermost(hits: Column) -> Column:
    """Hits that lie in no other of higher priority, nor in a longer one of the same, in order of their place.

    Hits are put in order of their start, longest and highest first, and cut into short parts.  Of all earlier parts, the hit that
    reaches farthest per priority decides, so only hits of one part are compared with each other.
    """
    ordered = F.transform(F.array_sort(F.transform(hits, lambda h: F.struct(
        h["first"].alias("first"), (-h["last"]).alias("back"), (-h["priority"]).alias("rank"), h["label"].alias("label")))),
        lambda h: F.struct(h["label"].alias("label"), (-h["rank"]).alias("priority"), h["first"].alias("first"),
                           (-h["back"]).alias("last")))
    parts = _let(ordered, lambda every: F.transform(
        F.sequence(F.lit(0), F.ceil(F.size(every) / COMPARED_HITS).cast("int")),
        lambda i: F.slice(every, i * COMPARED_HITS + 1, COMPARED_HITS)))

    def farthest(part: Column) -> Column:
        return F.transform(F.array(*map(F.lit, PRIORITIES)), lambda p: F.array_max(F.transform(
            F.filter(part, lambda h: h["priority"] == p),
            lambda h: F.struct(h["priority"].alias("priority"), h["last"].alias("last"), (-h["first"]).alias("back")))))

    nothing = F.array(*[F.lit(None)] * len(PRIORITIES)).cast("array<struct<priority: int, last: int, back: int>>")

    def before(parts: Column) -> Column:
        return F.aggregate(F.transform(parts, farthest), F.array(nothing), lambda seen, far: F.concat(
            seen, F.array(F.zip_with(F.element_at(seen, -1), far, lambda a, b: F.greatest(a, b)))))

    def outranked(h: Column, by: Column, first: Column) -> Column:
        longer = (by["last"] > h["last"]) | (first < h["first"])
        return F.coalesce((first <= h["first"]) & (by["last"] >= h["last"]) & (
            (by["priority"] > h["priority"]) | ((by["priority"] == h["priority"]) & longer)), F.lit(False))

    return _let(parts, lambda every: F.flatten(F.zip_with(every, before(every), lambda part, far: F.coalesce(
        F.filter(part, lambda h: ~(F.exists(far, lambda g: outranked(h, g, -g["back"]))
                                   | F.exists(part, lambda g: outranked(h, g, g["first"])))), F.array()))))


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str], rules: list[SignatureRule] | None = None, *,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find license statements in whole texts.

    ``phrases`` maps fixed phrases (lower-case words between single spaces) to labels that always
    count; ``rules`` add labels of their own.  A word is a run of ASCII letters, digits and
    non-ASCII characters; A-Z compare as a-z.

    Returns per row: ``id_col``, n_words, ``phrase_hits`` (label, first and last word of every place of
    a phrase), ``detections`` (label, priority, first, last; what suppression left of the rules' hits).
    Both arrays are empty for null and empty texts, which have 0 words.  Repeated rows are scanned alike.
    """
    rules = signature_rules() if rules is None else rules
    if missing := [p for p in phrases if not re.search(ANCHOR, f" {p} ")]:
        raise ValueError(f"phrases without a license anchor: {missing}")

    spaced = F.trim(F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), BETWEEN_WORDS, " "))
    words = docs.select(F.col(id_col), spaced.alias("__words"))
    n_words = F.when(F.col("__words") == "", F.lit(0)).otherwise(
        F.length("__words") - F.length(F.replace(F.col("__words"), F.lit(" "), F.lit(""))) + 1)
    enclosed = F.concat(F.lit(" "), F.col("__words"), F.lit(" "))
    lower = F.translate(enclosed, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    anchored = words.select(id_col, n_words.cast("long").alias("n_words"),
                            F.when(enclosed.rlike(ANCHOR), lower).alias("__text"))

    text = F.col("__text")
    keywords = F.lit(sorted({r.keyword for r in rules})).cast("array<string>")
    present = anchored.withColumn(
        "__present", F.filter(keywords, lambda k: F.contains(text, F.concat(F.lit(" "), k))))
    # One constant: as an expression per field, hundreds of rules take the planner half a minute.
    table = F.from_json(F.lit(json.dumps([{"label": r.label, "keyword": r.keyword, "priority": r.priority,
                                           "pattern": _pattern(r.wording)} for r in rules])),
                        "array<struct<label: string, keyword: string, priority: int, pattern: string>>")
    fixed = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(_pattern(phrase)).alias("pattern"))
                      for phrase, label in phrases.items()]).cast("array<struct<label: string, pattern: string>>")

    def hits(of: Column, extra: tuple[str, ...]) -> Column:
        return F.flatten(F.transform(of, lambda r: F.transform(_places(text, r["pattern"]), lambda p: F.struct(
            r["label"].alias("label"), *[r[c].alias(c) for c in extra], p["first"].alias("first"),
            p["last"].alias("last")))))

    gated = F.filter(table, lambda r: F.array_contains(F.col("__present"), r["keyword"])
                     & F.rlike(text, r["pattern"]))
    none = F.array()
    found = present.select(
        id_col, "n_words",
        F.when(text.isNotNull(), hits(F.filter(fixed, lambda r: F.rlike(text, r["pattern"])), ()))
        .otherwise(none).alias("phrase_hits"),
        F.when(F.size("__present") > 0, hits(gated, ("priority",))).otherwise(none).alias("__all"))

    return found.select(id_col, "n_words", "phrase_hits", _outermost(F.col("__all")).alias("detections"))
