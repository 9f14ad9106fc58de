"""Licence notices in documents: a trained classifier names the family, and templates confirm it.

A sparse logistic regression over word n-grams tells licence notices from other
text, and one more per family tells the families apart. All are trained on
varied copies of usual wordings; held-out predictions set the probability from
which on each of them counts. The likeliest family stands if the notice also
shares enough of the wording of one of that family's templates. Any other
notice is reported as ``unknown``: its licence is none of those known here.

A notice may be a line, or a sentence that runs over several lines, so both are
classified. A first look at all of them adds up positive weights only. What it
passes over cannot be a notice, and the rest is classified word by word.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm.linear import SparseRows, fit_logistic, sigmoid
from searchlens.llm.toxicity import best_cut

# Usual wording of short licence notices, by family.
TEMPLATES = {
    "agpl": ("Licensed under the GNU Affero General Public License, version 3", "Released under the AGPL 3.0",
             "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"),
    "apache": ("Licensed under the Apache License, Version 2.0", "Released under the Apache 2.0 License",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License"),
    "bsd": ("Released under the BSD License", "Use of this source code is governed by a BSD-style license", "Licensed under the BSD 3-Clause License",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    "cc-by": ("Licensed under CC BY 4.0", "CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0", "CC BY-NC 4.0",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "cc-by-nd": ("Licensed under CC BY-ND 4.0", "CC BY-ND 4.0",
                 "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0", "CC BY-SA 4.0",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "cc0": ("Released under CC0 1.0", "CC0 1.0 Universal Public Domain Dedication", "To the extent possible under law, the author has waived all copyright"),
    "gpl": ("This work is licensed under the GNU General Public License, version 3", "Released under the GPL 3.0",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    "isc": ("Released under the ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    "lgpl": ("Licensed under the GNU Lesser General Public License, version 3", "Released under the LGPL 3.0",
             "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    "mit": ("Released under the MIT License", "Licensed under the MIT License", "This project is licensed under the terms of the MIT license",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Licensed under the Mozilla Public License 2.0"),
}
# Notices of licences without a family here; they teach what notices have in common.
OTHERS = (
    "Licensed under the Eclipse Public License 2.0", "Released under the Artistic License 2.0", "Licensed under the European Union Public Licence 1.2",
    "Distributed under the Boost Software License, Version 1.0", "Released under the zlib License", "Licensed under the SIL Open Font License, Version 1.1",
    "This work is licensed under the Open Database License", "Released under the Python Software Foundation License", "Licensed under the Academic Free License 3.0",
    "This program is licensed under the terms of the Common Public License", "Released under the PostgreSQL License",
    "This file is licensed under the terms of the University License", "Licensed under the Community Data License Agreement",
)
# Sentences that speak of licences without being notices.
ORDINARY = (
    "He lost his driving license after the accident", "The license plate of the car was stolen", "A license to kill was released in cinemas",
    "The city raised the licence fee for taxis", "She works under the terms of a new contract", "You need a fishing license to fish in this lake",
    "The court granted permission to use the old building", "The new version was released in May under the name of its author", "The public may use the park free of charge",
    "Copies of the book were distributed to every person in the room", "The software was sold without a license", "Their licence to sell alcohol expired",
    "The album was released under another title in May", "The report was written under the old licence of the firm", "Version 2.0 of the game was released in May",
)
UNKNOWN = "unknown"
WORD = re.compile(r"[^\W_]+")
# Words, ends of sentences, blank lines and other line ends.
TOKEN = re.compile(r"[^\W_]+|[.!?](?=\s|$)|\n(?:[^\S\n]*\n)+|\n")
SENTENCE_END, LINE_END, BLANK_LINE = -1, -2, -3
N_FEATURES = 1 << 18
COPIES = 40
BACKGROUND_DOCS = 400
FOLDS = 3
# Share of a template's word pairs that a notice must have.
LEAST_WORDING = 0.6
# Odd numbers that mix the codes of neighbouring words.
MIXERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))
CACHED_WORDS = 500_000
LONGEST_CACHED = 40


def pairs_of(words: list[str]) -> set[tuple[str, ...]]:
    return set(zip(words, words[1:]))


TEMPLATE_PAIRS = {family: [pairs_of(WORD.findall(t.lower())) for t in texts] for family, texts in TEMPLATES.items()}


def grams(codes: np.ndarray) -> list[np.ndarray]:
    """Feature numbers of the single words, pairs and triples of a text, each numbered by its first word."""
    pairs = codes[:-1] * MIXERS[0] + codes[1:]
    triples = pairs[:-1] * MIXERS[1] + codes[2:]
    return [(g ^ g >> np.uint64(29)) * MIXERS[0] >> np.uint64(65 - N_FEATURES.bit_length()) for g in (codes, pairs, triples)]


def features_of(words: list[str]) -> np.ndarray:
    """Different features of some words."""
    return np.unique(np.concatenate(grams(np.array([zlib.crc32(w.encode()) for w in words], np.uint64)))).astype(np.int64)


@dataclass(frozen=True)
class Classifier:
    """Word weights, intercept, and the probability from which on it says yes."""

    weights: np.ndarray
    intercept: float
    cut: float

    def probability(self, features: np.ndarray) -> float:
        return float(sigmoid(np.array(self.weights[features].sum() + self.intercept)))


@dataclass(frozen=True)
class LicenseModel:
    """Tells notices from other text, and families from each other."""

    notice: Classifier
    families: dict[str, Classifier]

    def classify(self, words: list[str]) -> tuple[str, float, float] | None:
        """Family, its probability and the share of a template's wording; none if the words are no notice."""
        features = features_of(words)
        is_notice = self.notice.probability(features)
        if is_notice <= self.notice.cut:
            return None
        likely = {family: c.probability(features) for family, c in self.families.items()}
        family, own = max(likely, key=likely.get), pairs_of(words)
        wording = max(len(own & pairs) / len(pairs) for pairs in TEMPLATE_PAIRS[family])
        if likely[family] > self.families[family].cut and wording >= LEAST_WORDING:
            return family, likely[family], wording
        # Without this word, a notice of a licence that nobody taught the model is no more than a guess.
        return (UNKNOWN, is_notice, wording) if any(w.startswith(("licens", "licenc")) for w in words) else None


def train_model(background: list[str]) -> LicenseModel:
    """Train on varied copies of the notices against ``background`` lines, which should hold none."""
    random = np.random.default_rng(0)
    samples = [(WORD.findall(line.lower()), "") for line in background]
    for family, texts in [*TEMPLATES.items(), (UNKNOWN, OTHERS), ("", ORDINARY)]:
        for words in (WORD.findall(t.lower()) for t in texts):
            samples.append((words, family))
            for _ in range(COPIES if family != UNKNOWN else COPIES // 4):
                kept = [w for w in words if random.random() > 0.1]
                # A notice may stand within a sentence.
                around = samples[random.integers(len(background))][0][:random.integers(12)] if background and random.random() < 0.5 else []
                samples.append((around + kept if random.random() < 0.5 else kept + around, family))
                # The same words out of order are no notice.
                samples.append((list(random.permutation(words)[:len(words) // 2]), ""))
    rows, truth = SparseRows([features_of(w) for w, _ in samples]), np.array([f for _, f in samples])
    fold, none = random.permutation(len(samples)) % FOLDS, np.zeros((len(samples), 0))

    def fitted(y: np.ndarray) -> Classifier:
        held_out = np.zeros(len(samples))
        for f in range(FOLDS):
            weights, _, intercept = fit_logistic(rows, none, y, fold != f, N_FEATURES)
            held_out[fold == f] = sigmoid(rows.scores(weights) + intercept)[fold == f]
        weights, _, intercept = fit_logistic(rows, none, y, np.ones(len(samples), bool), N_FEATURES)
        # Templates confirm what is likely, so no more than that is asked.
        return Classifier(weights, intercept, min(best_cut(held_out, y), 0.5))

    return LicenseModel(fitted((truth != "").astype(int)), {family: fitted((truth == family).astype(int)) for family in TEMPLATES})


class NoticeFinder:
    """Finds the notices of one text after the other."""

    def __init__(self, model: LicenseModel):
        self.model, self.codes = model, {}
        self.gains = np.maximum(model.notice.weights, 0)
        cut = min(max(model.notice.cut, 1e-12), 1 - 1e-12)
        self.least = np.log(cut / (1 - cut)) - model.notice.intercept

    def code(self, token: str) -> int:
        known = self.codes.get(token)
        if known is None:
            if token[0] == "\n":
                known = LINE_END if len(token) == 1 else BLANK_LINE
            else:
                known = SENTENCE_END if token in ".!?" else zlib.crc32(token.encode())
            if len(token) <= LONGEST_CACHED:
                if len(self.codes) >= CACHED_WORDS:
                    self.codes.clear()
                self.codes[token] = known
        return known

    def notices(self, text: str | None) -> list[dict]:
        """The notices of ``text`` by the line on which they begin; of those that overlap, the best known."""
        tokens = TOKEN.findall((text or "").lower())
        codes = np.fromiter(map(self.code, tokens), np.int64, len(tokens))
        at = np.flatnonzero(codes >= 0)
        if not len(at):
            return []
        features = grams(codes[at].astype(np.uint64))
        found = {}
        for ends in (codes <= LINE_END, (codes == SENTENCE_END) | (codes == BLANK_LINE)):
            unit = np.cumsum(ends)[at]
            gain = np.bincount(unit, self.gains[features[0]])
            for n in (1, 2):
                inside = unit[n:] == unit[:-n]
                gain += np.bincount(unit[:len(inside)][inside], self.gains[features[n]][inside], len(gain))
            for u in np.flatnonzero(gain > self.least):
                first, last = np.searchsorted(unit, [u, u + 1])
                if last > first and (first, last) not in found:
                    found[first, last] = self.model.classify([tokens[i] for i in at[first:last]])
        # Known families come first, and of notices with the same wording the shortest.
        best = sorted((f[0] == UNKNOWN, -f[2], last - first, first, last, f) for (first, last), f in found.items() if f)
        sentence = np.cumsum((codes == SENTENCE_END) | (codes == BLANK_LINE))[at]
        taken, explained, out = np.zeros(len(at), bool), np.zeros(sentence[-1] + 1, bool), []
        for unknown, _, _, first, last, (family, probability, wording) in best:
            # The rest of a sentence with a known licence speaks of that one.
            if not taken[first:last].any() and not (unknown and explained[sentence[first:last]].any()):
                taken[first:last], explained[sentence[first:last]] = True, True
                line = sum(t.count("\n") for t in tokens[:at[first]] if t[0] == "\n")
                out.append({"paragraph": line, "family": family, "probability": probability, "wording": wording})
        return sorted(out, key=lambda n: n["paragraph"])


def scan_licenses(docs: DataFrame, model: LicenseModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``licenses``: line number, family, probability and wording of each notice.

    Whole texts are read, however long. A null or empty text has no notices.
    Repeated rows each keep their row, other columns are ignored, and an empty
    table gives an empty result.
    """
    selected = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = selected.schema["doc_id"].dataType.simpleString()
    # Plain values: executors that lack this package could not read its classes from a broadcast.
    sent = docs.sparkSession.sparkContext.broadcast([(family, c.weights, c.intercept, c.cut) for family, c in [("", model.notice), *model.families.items()]])
    item = pa.struct([("paragraph", pa.int32()), ("family", pa.string()), ("probability", pa.float64()), ("wording", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        families = {family: Classifier(*values) for family, *values in sent.value}
        finder = NoticeFinder(LicenseModel(families.pop(""), families))
        for batch in batches:
            found = pa.array([finder.notices(t) for t in batch.column(1).to_pylist()], pa.list_(item))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "licenses"])

    return selected.mapInArrow(scan, f"doc_id {id_type}, licenses array<struct<paragraph: int, family: string, probability: double, wording: double>>")


def document_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Licence notices of every document, with the families found."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    # A bounded sample, the same in each run, shows what ordinary lines look like.
    sample = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(BACKGROUND_DOCS)
    lines = docs.join(F.broadcast(sample), "doc_id", "left_semi").select(F.explode(F.split("text", "\n")).alias("line")).where(~F.lower("line").rlike("licen[cs]e|cc by|creative commons"))
    background = sorted(row["line"] for row in lines.collect())
    return scan_licenses(docs, train_model(background)).withColumn("families", F.array_join(F.array_sort(F.array_distinct("licenses.family")), ","))
