"""Find the licence of each file: from notices in its own text, else from the nearest directory above it.

Notices and whole licence texts are compared with templates by the cosine of
sparse TF-IDF vectors.  Document frequencies are counted over all files, so
words that are common in the corpus say little about a licence.  Similar words
are not enough: the deciding words (name, version, NonCommercial, Lesser,
number of clauses and so on) must be the template's, else no licence is given.

A licence file, by its name, speaks for its directory.  A file without a notice
takes the licence of the nearest directory above it that has one, found by
joining on each of its ancestors.

An SPDX tag is taken at its word.  A null or empty text has no notice.  A null
path has no directory and inherits nothing.  If the licence files of a directory
disagree, the most similar one counts, then the first by name.  Repeated rows are
judged alike.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from importlib import resources
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TERM = re.compile(r"\w+(?:\.\d+)*")
#: A notice has one of these; other passages aren't compared.
SIGNS = re.compile(r"licen[cs]e|spdx|permission|redistribut|copyright|creative commons|public domain|\bcc", re.IGNORECASE)
#: The same signs in lower case, to pass over whole texts quickly: plain words are found faster than alternatives.
PLAIN_SIGNS = ("licence", "license", "spdx", "permission", "redistribut", "copyright", "creative commons", "public domain")
CC_SIGN = re.compile(r"cc(?<=\bcc)")
PASSAGE = re.compile(r"\n\s*\n|(?<=[.!?])\s+(?=[^\W\d_])")
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[A-Za-z0-9][\w.+-]*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)")
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([._-][^/]*)?$"
MIN_SIMILARITY = 0.6
MIN_TEXT_SIMILARITY = 0.8

#: Words that tell licences apart.  "MIT" and "ISC" count in capitals only, since "mit" is a German word.
DECIDING = {name: re.compile(pattern) for name, pattern in {
    "gnu": r"(?i)general public|(?<![a-z])[al]?gpl",
    "lesser": r"(?i)lesser|library general|(?<![a-z])lgpl",
    "affero": r"(?i)affero|(?<![a-z])agpl",
    "documentation": r"(?i)free documentation|(?<![a-z])g?fdl",
    "exception": r"(?i)exception",
    "apache": r"(?i)apache", "mozilla": r"(?i)mozilla|\bmpl", "eclipse": r"(?i)eclipse|\bepl", "boost": r"(?i)boost",
    "mit": r"\bMIT\b|(?i:\bexpat\b)", "isc": r"\bISC\b", "zlib": r"(?i)zlib", "artistic": r"(?i)artistic",
    "unlicense": r"(?i)unlicense", "font": r"(?i)open font|\bofl", "european": r"(?i)european union|\beupl",
    "development": r"(?i)common development|\bcddl", "business": r"(?i)business source|\bbusl", "ncsa": r"\bNCSA\b",
    "bsd": r"(?i)bsd", "no clause": r"(?i)\b0-?bsd|(?:zero|0)[- ]clause", "two clauses": r"(?i)(?:two|2)[- ]clause|simplified|freebsd",
    "three clauses": r"(?i)(?:three|3)[- ]clause|(?:new|revised|modified) bsd", "four clauses": r"(?i)(?:four|4)[- ]clause|original bsd",
    "zero": r"(?i)\bcc[- ]?0|waived all copyright", "by": r"(?i)attribution|\bcc[- ]by\b",
    "nc": r"(?i)non-?\s?commercial|\bcc[- ]by[a-z -]*[- ]nc\b", "nd": r"(?i)no-?\s?deriv|\bcc[- ]by[a-z -]*[- ]nd\b",
    "sa": r"(?i)share-?\s?alike|\bcc[- ]by[a-z -]*[- ]sa\b",
}.items()}
VERSION = re.compile(r"(?i)(?<![\d.,:$/])(?<!\d-)([1-9])(?:\.(\d))?(?:\.0)?(?!\d|[.,/-]\d|[- ]clause|\s+(?:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec))")
#: Licences without a name in their text start with one of these, and these phrases tell them apart.
OPENING = re.compile(r"""(?i)permission\W+is\W+hereby\W+granted,\W+free|permission\W+to\W+use,\W+copy|redistribution\W+and\W+use\W+in
    |this\W+software\W+is\W+provided\W+as\W+is\W+without|this\W+is\W+free\W+and\W+unencumbered""", re.VERBOSE)
PHRASES = ("substantial portions", "except as contained in", "endorse or promote", "advertising materials", "binary form must reproduce",
           "redistributions of source", "appear in all copies", "person or organization", "must display", "patent", "non commercial")


def known_names() -> dict[str, list[str]]:
    """The usual names of common licences, by SPDX identifier."""
    names = {
        "MIT": ["MIT License", "MIT License (MIT)", "MIT", "Expat License"], "ISC": ["ISC License", "ISC"],
        "Zlib": ["zlib License"], "Unlicense": ["Unlicense"], "BSL-1.0": ["Boost Software License", "Boost Software License, Version 1.0"],
        "NCSA": ["University of Illinois/NCSA Open Source License"], "0BSD": ["BSD Zero Clause License", "0BSD"],
        "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License", 'BSD 2-Clause "Simplified" License'],
        "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", 'BSD 3-Clause "New" or "Revised" License'],
        "BSD-4-Clause": ["BSD 4-Clause License", "Original BSD License"],
        "CC0-1.0": ["CC0 1.0 Universal", "CC0", "Creative Commons CC0 1.0 Universal Public Domain Dedication"],
    }
    for short, long, versions in (
            ("GPL", "GNU General Public License", "1.0 2.0 3.0"), ("LGPL", "GNU Lesser General Public License", "2.0 2.1 3.0"),
            ("AGPL", "GNU Affero General Public License", "3.0"), ("GFDL", "GNU Free Documentation License", "1.1 1.2 1.3"),
            ("Apache", "Apache License", "1.0 1.1 2.0"), ("MPL", "Mozilla Public License", "1.0 1.1 2.0"),
            ("EPL", "Eclipse Public License", "1.0 2.0"), ("Artistic", "Artistic License", "1.0 2.0"),
            ("OFL", "SIL Open Font License", "1.0 1.1"), ("EUPL", "European Union Public Licence", "1.0 1.1 1.2"),
            ("CDDL", "Common Development and Distribution License", "1.0 1.1")):
        for version in versions.split():
            v = version.removesuffix(".0")
            names[f"{short}-{version}"] = [f"{long}, Version {v}", f"{long}, Version {version}", f"{long} v{v}", f"{long} {version}",
                                           f"{short} {version}", f"{short}v{v}", f"{short} v{v}", f"{short} version {v}"]
    parts = {"NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
    for kind in ("BY", "BY-NC", "BY-ND", "BY-SA", "BY-NC-ND", "BY-NC-SA"):
        long = "-".join(["Attribution", *(parts[k] for k in kind.split("-")[1:])])
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            names[f"CC-{kind}-{version}"] = [f"CC {kind} {version}", f"CC-{kind}-{version}", f"Creative Commons {long} {version} International License",
                                             f"Creative Commons {long} {version}"]
    return names


def notices() -> Iterator[tuple[str, str]]:
    """Usual notices with the SPDX identifier of their licence."""
    for licence, names in known_names().items():
        for name in names:
            yield from ((licence, form.format(name)) for form in (
                "{}", "The {}", "Licensed under {}.", "Licensed under the {}.", "Released under the {}.", "Distributed under the terms of the {}.",
                "This work is licensed under the {}.", "This work is licensed under a {}."))
        kind, _, version = licence.rpartition("-")
        if kind in ("GPL", "LGPL", "AGPL"):
            yield licence, ("This program is free software: you can redistribute it and/or modify it under the terms of the "
                            f"{names[0].split(',')[0]} as published by the Free Software Foundation, either version "
                            f"{version.removesuffix('.0')} of the License, or (at your option) any later version.")
    yield "GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"
    yield "Apache-2.0", "Apache License Version 2.0, January 2004"
    yield "Apache-2.0", ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                         "compliance with the License.")
    for version in ("1.1", "2.0"):
        yield f"MPL-{version}", f"This Source Code Form is subject to the terms of the Mozilla Public License, v. {version}."
    yield "CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."
    yield "CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."


def terms(text: str) -> Counter:
    return Counter(TERM.findall(text.lower()))


def deciding(text: str) -> frozenset[str]:
    """The words of a notice that tell which licence it means."""
    return frozenset([name for name, word in DECIDING.items() if word.search(text)]
                     + [f"{m[1]}.{m[2] or 0}" for m in VERSION.finditer(text)])


def phrases(words: list[str]) -> frozenset[str]:
    joined = " ".join(words)
    return frozenset(p for p in PHRASES if p in joined)


NOTICES = list(notices())
TEXTS = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8")
         for f in sorted(resources.files(__package__).joinpath("licence_texts").iterdir(), key=lambda f: f.name) if f.name.endswith(".txt")}
VOCABULARY = sorted({t for text in [*TEXTS.values(), *(n for _, n in NOTICES)] for t in terms(text)})


def document_frequencies(files: DataFrame, text_col: str = "text") -> tuple[int, dict[str, int]]:
    """The number of files, and for each template word the number of files that have it."""

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, known, n = Counter(), frozenset(VOCABULARY), 0
        for frame in frames:
            n += len(frame)
            for text in frame.text:
                words.update(known.intersection(TERM.findall(text.lower())))
        yield pd.DataFrame({"word": pd.Series(["", *words], dtype=object), "n": [n, *words.values()]})

    rows = (files.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInPandas(counted, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())  # a row for each template word at most
    found = {r.word: r.n for r in rows}
    return found.pop("", 0), found


class Matcher:
    """TF-IDF vectors of all templates."""

    def __init__(self, n_files: int, frequencies: dict[str, int]):
        self.idf = {w: math.log((1 + n_files) / (1 + frequencies.get(w, 0))) + 1 for w in VOCABULARY}
        self.rare = math.log(1 + n_files) + 1  # of a word that no template has
        self.named: dict[frozenset[str], tuple[str, list[dict[str, float]]]] = {}
        for licence, notice in NOTICES:
            self.named.setdefault(deciding(notice), (licence, []))[1].append(self.vector(terms(notice)))
        self.texts = {licence: self.vector(terms(text)) for licence, text in TEXTS.items()}
        self.unnamed = []  # licence, its number of words, its phrases, its vector
        for licence, text in TEXTS.items():
            if len(text) < 3000 and (start := OPENING.search(text)):
                words = TERM.findall(text[start.start():].lower())
                self.unnamed.append((licence, len(words), phrases(words), self.vector(Counter(words))))
        self.longest_unnamed = max(n for _, n, _, _ in self.unnamed) + 30
        self.known: dict[str, tuple[str | None, float]] = {}

    def vector(self, words: Counter) -> dict[str, float]:
        weights = {w: n * self.idf.get(w, self.rare) for w, n in words.items()}
        norm = math.sqrt(sum(x * x for x in weights.values())) or 1.0
        return {w: x / norm for w, x in weights.items()}

    def notice(self, text: str) -> tuple[str | None, float]:
        """The licence that a short notice names, and the cosine with the most similar template of that licence."""
        if text in self.known:
            return self.known[text]
        found, (licence, templates) = (None, 0.0), self.named.get(deciding(text), (None, []))
        if templates:
            words = self.vector(terms(text))
            cosine = max(similarity(words, t) for t in templates)
            if cosine >= MIN_SIMILARITY:
                found = licence, cosine
        if len(text) < 500 and len(self.known) < 100_000:
            self.known[text] = found
        return found

    def whole(self, text: str) -> tuple[str, float] | None:
        """The licence whose full text this is, by the first name in it that the whole text bears out."""
        lines = [line for line in text.splitlines() if line.strip()]
        words, tried = None, {None}
        for line, after in zip(lines, [*lines[1:], ""], strict=True):
            if not SIGNS.search(line) and not SIGNS.search(after):
                continue
            licence = self.named.get(deciding(f"{line} {after}"), (None,))[0]
            if licence in tried:
                continue
            tried.add(licence)
            words = words or self.vector(terms(text))
            cosine = max(similarity(words, t) for k, t in self.texts.items() if k == licence or licence not in self.texts)
            if cosine >= MIN_TEXT_SIMILARITY:
                return licence, cosine
        return None

    def bodies(self, text: str) -> Iterator[tuple[str, float]]:
        """Licence texts without a name, alone or within a file."""
        for start in OPENING.finditer(text):
            words = [m[0].lower() for m in islice(TERM.finditer(text, start.start()), self.longest_unnamed)]
            for licence, n, has, vector in self.unnamed:
                if phrases(words[:n + 30]) == has:
                    cosine = similarity(self.vector(Counter(words[:n])), vector)
                    if cosine >= MIN_TEXT_SIMILARITY:
                        yield licence, cosine

    def passage(self, text: str) -> Iterator[tuple[str | None, float]]:
        """Notices in a passage: the passage as a whole, else its lines, each also with its neighbours, since notices are wrapped."""
        licence, cosine = self.notice(text)
        lines = text.split("\n")
        if licence:  # a line of it may say the same more closely
            best = max(map(self.notice, lines), key=lambda x: x[1])
            yield best if best[0] == licence and best[1] > cosine else (licence, cosine)
            return
        for k, line in enumerate(lines if len(lines) > 1 else []):
            if SIGNS.search(line):
                alone = self.notice(line)
                pairs = [self.notice("\n".join(lines[i:i + 2])) for i in (k - 1, k) if 0 <= i < len(lines) - 1]
                best = max(pairs, key=lambda x: x[1])
                yield best if best[0] and best[0] != alone[0] else alone

    def text(self, text: str) -> tuple[str | None, float]:
        """The text's most similar notice: licence and cosine."""
        lower = text.lower()
        if not any(sign in lower for sign in PLAIN_SIGNS) and not CC_SIGN.search(lower):
            return None, 0.0
        if tag := TAG.search(text):
            licence = re.sub(r"-only\b|-or-later\b|\+", "", tag[1].rstrip("."))
            return licence, 1.0
        if len(text) >= 3000 and (found := self.whole(text)):
            return found
        found = [*self.bodies(text), *(n for p in PASSAGE.split(text) if SIGNS.search(p) for n in self.passage(p) if n[0])]
        return max(found, key=lambda x: x[1], default=(None, 0.0))


def similarity(a: dict[str, float], b: dict[str, float]) -> float:
    return min(1.0, sum(x * b[w] for w, x in a.items() if w in b))


def ancestors(path: str) -> Column:
    """The directories above a path, from the nearest (rank 1) to the top.

    Each ends in a slash, but for the top of relative paths, which is empty.
    """
    parts = f"split({path}, '/')"
    return F.expr(f"""transform(sequence(1, size({parts}) - if(startswith({path}, '/'), 1, 0)), k -> struct(k as rank,
        if(k < size({parts}), array_join(slice({parts}, 1, size({parts}) - k), '/') || '/', '') as directory))""")


def scan(files: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """Add licence, similarity and licence_from (own, directory or null) to every file, in place of columns of that name.

    The text is left out.
    """
    matcher = Matcher(*document_frequencies(files, text_col))

    @F.pandas_udf("licence string, similarity double")
    def notice(texts: pd.Series) -> pd.DataFrame:
        found = [matcher.text("" if pd.isna(t) else t) for t in texts]
        return pd.DataFrame({"licence": pd.Series([f[0] for f in found], dtype=object), "similarity": [f[1] for f in found]})

    # The file's own columns stay together, so that no name among them can clash with one used here.
    others = F.struct(*[F.col(f"`{c}`") for c in files.columns if c not in (text_col, "licence", "similarity", "licence_from")])
    own = (files.select(others.alias("file"), F.col(path_col).alias("path"), notice(text_col).alias("own"))
           .select("file", "path", "own.licence", "own.similarity").checkpoint())
    nearest = F.element_at(ancestors("path"), 1)["directory"]
    by_directory = (own.where(F.col("licence").isNotNull() & F.col("path").rlike(LICENCE_FILE)).groupBy(nearest.alias("directory"))
                    .agg(F.min(F.struct((-F.col("similarity")).alias("s"), "licence")).alias("of")))
    # A directory's licence is looked up once, not for each of its files.
    directories = own.where(F.col("licence").isNull() & F.col("path").isNotNull()).select(nearest.alias("home")).distinct()
    # The top is above every directory, so its licence is looked up once and not joined: one key would have all rows.
    top = F.col("directory").isin("", "/")
    tops = {r.directory: r.of for r in by_directory.where(top).collect()}  # two rows at most
    inherited = (directories.withColumn("above", F.explode(ancestors("home"))).where(~F.col("above.directory").isin("", "/"))
                 .join(by_directory.where(~top), F.col("above.directory") == F.col("directory"))
                 .groupBy("home").agg(F.min(F.struct("above.rank", "of")).alias("near"))
                 .select("home", F.col("near.of.licence").alias("from_directory"), (-F.col("near.of.s")).alias("s"))
                 .checkpoint())  # read anew, so that Spark can split the files of a large directory in the join
    joined = own.withColumn("home", F.when(F.col("licence").isNull(), nearest)).join(inherited, "home", "left")
    for directory, of in tops.items():
        below = F.col("from_directory").isNull() & (F.col("home").startswith("/") == F.lit(directory == "/"))
        joined = joined.withColumns({"s": F.when(below, F.lit(-of.s)).otherwise(F.col("s")),
                                     "from_directory": F.when(below, F.lit(of.licence)).otherwise(F.col("from_directory"))})
    mine = F.col("licence").isNotNull()
    return joined.select("file", F.coalesce("licence", "from_directory").alias("l"), F.when(mine, F.col("similarity")).otherwise(F.col("s")).alias("s"),
                         F.when(mine, "own").when(F.col("from_directory").isNotNull(), "directory").alias("f")).select(
        "file.*", F.col("l").alias("licence"), F.col("s").alias("similarity"), F.col("f").alias("licence_from"))
