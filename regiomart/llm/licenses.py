"""Finding licence notices and mentions of licences, also where a notice was changed a little.

Every run of words in a document is looked up among the positions of all
templates. A match votes for a diagonal: the place in the document where the
template would begin. A notice with words added or left out spreads its votes
over neighbouring diagonals, which are merged. Spans with enough votes are then
compared with the template word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiomart.llm.membership import mark_members
from regiomart.llm.storage import stored


@dataclass(frozen=True)
class Template:
    """A text that stands for a licence: a ``phrase`` that only names it must occur whole, a notice may differ a little."""

    label: str
    text: str
    phrase: bool = False


PHRASES = (
    Template("gpl", "gnu general public license", True),
    Template("apache", "apache license", True),
    Template("cc-by", "cc by", True),
    Template("mit", "mit license", True),
)

#: The wording that each licence asks to put into files, or its first sentence.
NOTICES = (
    Template("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Template("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    Template("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    Template("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, "
                    "either version 3 of the License, or (at your option) any later version"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
                    "provided that the above copyright notice and this permission notice appear in all copies"),
    Template("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
                     "either version 2.1 of the License, or (at your option) any later version"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software "
                    "without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"),
    Template("unlicense", "This is free and unencumbered software released into the public domain"),
)

GRAM = 4  # words that are looked up together; phrases of two or three words are found by two
SLIP = 8  # words that a notice may gain or lose at one place
VOTES = 0.4  # of a notice's grams
ALIKE = 0.7
MENTION = 0.5  # what a phrase alone counts, since it names a licence without granting it
KNOWN_WORDS = 500_000
GRAMS_AT_ONCE = 200_000
SPAN = "struct<start bigint, stop bigint, label string, phrase boolean, alike double>"

#: A to Z in lower case, a space for all other ASCII characters but letters and digits.
LETTERS = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(LETTERS).split()


class _Codes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = code = crc32(word)
        return code


def grams(codes: np.ndarray) -> np.ndarray:
    """For each word but the last a number: its upper half tells the two words from there on, its lower half the two after them."""
    pairs = (codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:] * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(32)
    after = np.zeros_like(pairs)
    after[:-2] = pairs[2:]
    return (pairs << np.uint64(32) | after).view(np.int64)


def _grams_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known, held, size = _Codes(), [], 0

    def listed() -> pa.RecordBatch:
        rows, ids, found = zip(*held, strict=True)
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.array(rows), pa.array(ids, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))], ["row", "doc_id", "grams"])

    for batch in batches:
        for row, doc_id, text in zip(batch.column(0), batch.column(1), batch.column(2).cast(pa.binary()), strict=True):
            words = words_of(text.as_py())
            if len(words) > 1:
                held.append((row.as_py(), doc_id.as_py(), grams(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))))
                size += len(words)
            if size > GRAMS_AT_ONCE:
                yield listed()
                held, size = [], 0
            if len(known) > KNOWN_WORDS:
                known.clear()
    if held:
        yield listed()


def _positions(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """Where in the templates each gram stands; ``after`` is null where two words are enough."""
    rows = []
    for number, template in enumerate(templates):
        words = words_of(template.text.encode())
        code = grams(np.array([crc32(w) for w in words], np.uint64)).view(np.uint64)
        last = len(code) if template.phrase else len(code) - GRAM + 2
        rows += [(number, at, int(code[at] >> np.uint64(32)), None if template.phrase else int(code[at] & np.uint64(0xFFFFFFFF)), last, template.phrase) for at in range(last)]
    return spark.createDataFrame(rows, "template int, position int, pair bigint, after bigint, all_votes int, phrase boolean")


def candidates(docs: DataFrame, templates: tuple[Template, ...]) -> DataFrame:
    """``doc_id`` and ``spans`` (template, start, stop) of documents where some template has enough votes."""
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    every = texts.mapInArrow(_grams_of_texts, "row bigint, doc_id bigint, grams array<bigint>").select("row", "doc_id", F.posexplode("grams").alias("at", "gram"))
    every = every.select("row", "doc_id", "at", F.shiftrightunsigned("gram", 32).alias("pair"), F.col("gram").bitwiseAND(F.lit(0xFFFFFFFF)).alias("next"))
    # A few hundred positions, whatever the number of documents.
    hits = every.join(F.broadcast(_positions(docs.sparkSession, templates)), "pair").where("after is null or after = next")
    lines = hits.groupBy("row", "doc_id", "template", "phrase", "all_votes", (F.col("at") - F.col("position")).alias("diagonal")).agg(
        F.count(F.lit(1)).alias("votes"), F.min("at").alias("start"), F.max("at").alias("stop"))
    # Diagonals in the order of their places; a new span begins where the next is too far away.
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("phrase"), 0).otherwise(SLIP), F.lit(True))
    spans = (lines.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(along))
             .groupBy("row", "doc_id", "template", "phrase", "all_votes", "span").agg(F.sum("votes").alias("votes"), F.min("start").alias("start"), F.max("stop").alias("stop")))
    enough = F.col("votes") >= F.col("all_votes") * F.when(F.col("phrase"), 1.0).otherwise(VOTES)
    words = F.when(F.col("phrase"), 2).otherwise(GRAM)
    return spans.where(enough).groupBy("doc_id").agg(F.collect_set(F.struct("template", "start", (F.col("stop") + words).alias("stop"))).alias("spans"))


def _verified(templates: tuple[Template, ...]):
    wordings = [words_of(t.text.encode()) for t in templates]

    def judge(words: list[bytes], spans: list[dict]) -> list[dict]:
        sure, like = [], []
        for span in spans:
            template, wording = templates[span["template"]], wordings[span["template"]]
            start, stop = span["start"], span["stop"]
            if template.phrase:
                if words[start:stop] == wording:
                    sure.append({"start": start, "stop": stop, "label": template.label, "phrase": True, "alike": MENTION})
                continue
            # The ends may lie beyond the outermost votes.
            blocks = SequenceMatcher(None, words[max(0, start - GRAM):stop + GRAM], wording, False).get_matching_blocks()[:-1]
            if blocks:
                begin = max(0, start - GRAM)
                start, stop = begin + blocks[0].a, begin + blocks[-1].a + blocks[-1].size
                alike = 2 * sum(b.size for b in blocks) / (stop - start + len(wording))
                if alike >= ALIKE:
                    like.append({"start": start, "stop": stop, "label": template.label, "phrase": False, "alike": alike})
        # Notices resemble each other: where two lie over each other, the better match counts.
        for span in sorted(like, key=lambda s: (-s["alike"], s["start"], s["label"])):
            if all(s["phrase"] or s["stop"] <= span["start"] or span["stop"] <= s["start"] for s in sure):
                sure.append(span)
        return sorted(sure, key=lambda s: (s["start"], s["stop"], s["label"]))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = [], []
            for row in range(batch.num_rows):
                words = words_of(batch.column(1)[row].cast(pa.binary()).as_py())
                counts.append(len(words))
                spans = batch.column(2)[row].as_py()
                found.append(judge(words, spans) if spans else [])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("label", pa.string()), ("phrase", pa.bool_()), ("alike", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(found, kind)], ["doc_id", "n_words", "licenses"])
    return verify


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words`` and ``licenses``, its spans by start.

    Words are runs of letters and digits, with A to Z in lower case and any
    character outside ASCII as a letter. A span has ``start`` and ``stop``
    (words from 0, the end exclusive), ``label``, ``phrase`` (whether it only
    names the licence) and ``alike``: for a notice the share of words that agree
    with the template in order, at least 0.7, for a phrase 0.5. Templates need
    two words, notices four. A null or empty text has no words, repeated rows
    give a result each, other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    wanted = stored(candidates(texts, templates), "license-candidates")
    # Spans of texts that share an id are tried on each of them; only those that agree with the text stay.
    marked = mark_members(texts, F.col("doc_id"), wanted, F.col("doc_id"), "candidate")
    spans = wanted.select(F.col("doc_id").alias("judged_id"), "spans")
    judged = marked.where("candidate").join(spans, F.col("doc_id").eqNullSafe(F.col("judged_id")), "left").select("doc_id", "text", "spans")
    rest = marked.where("not candidate").select("doc_id", "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))
    return rest.unionByName(judged).mapInArrow(_verified(templates), f"doc_id bigint, n_words bigint, licenses array<{SPAN}>")
