"""Find licence notices in texts by an exact set-similarity join with notice templates.

A text is cut into blocks of twice a template's length that begin every template's length, so any notice lies
whole in one block, however its lines are broken. A block matches if it holds at least a given share of the
template's distinct words. Words are ordered by how often they stand in all texts, the rarest first. A block
that lacks all of a template's first words can't reach the share any more (prefix filter), nor can one that is
too short (length filter) or has too few words after its first matches (position filter). What is left is
counted exactly.

Templates and phrases are values of the call, so they are small, and every task gets all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.llm.words import ALPHANUMERIC, Texts, groups, texts

# Phrases that name a licence, and the licence.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Notices that the licences ask for or commonly go by, and the licence.
TEMPLATES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files, to deal in the Software without restriction, including without limitation the rights to use, "
    "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software": "mit",
    "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License. "
    "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation": "gpl",
    "GNU General Public License, version 2": "gpl-2",
    "GNU General Public License, version 3": "gpl-3",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "This is free and unencumbered software released into the public domain": "unlicense",
}


@dataclass
class Template:
    label: str
    length: int        # words
    words: np.ndarray  # places of its distinct words in the vocabulary, the rarest first


def with_licenses(docs: DataFrame, templates: dict[str, str] | None = None, phrases: dict[str, str] | None = None,
                  containment: float = 0.9, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``n_words``, ``phrases`` and ``blocks``.

    ``phrases`` lists every place (words from 0) where the words of a phrase follow each other, with its label;
    ``blocks`` every block that holds at least ``containment`` of a template's distinct words, with its start,
    length in words, label and that share. Words are runs of letters and digits in any case of A to Z, and of
    characters beyond ASCII. Null and empty texts have no words. Rows with null or repeated ids are treated
    like all others; other columns are ignored. Templates and phrases without words are refused.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    templates, phrases = TEMPLATES if templates is None else templates, PHRASES if phrases is None else phrases
    sought = {text: _hashes(text) for text in [*templates, *phrases]}
    if any(not len(words) for words in sought.values()):
        raise ValueError("templates and phrases need words")
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(sought[t] for t in templates)]))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    frequency = np.zeros(len(vocabulary), dtype=np.int64)
    counted = rows.select("text").mapInArrow(lambda batches: _count_batches(batches, vocabulary), "word int, n long")
    for word, n in counted.groupBy("word").agg(F.sum("n")).collect():  # one row for each word of the templates
        frequency[word] = n
    ordered = []
    for text, label in templates.items():
        words = np.unique(np.searchsorted(vocabulary, sought[text]))
        ordered.append(Template(label, len(sought[text]), words[np.lexsort((words, frequency[words]))]))
    exact = [(sought[text], label) for text, label in phrases.items()]
    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(
        lambda batches: _license_batches(batches, vocabulary, ordered, exact, containment),
        f"id {id_type}, n_words long, phrases array<struct<start:long,label:string>>, "
        "blocks array<struct<start:long,length:long,label:string,containment:double>>",
    ).withColumnRenamed("id", id_col)


def _hashes(text: str) -> np.ndarray:
    return next(texts(pa.array([text]), ALPHANUMERIC)).word_hashes(lower=True)


def _places(part: Texts, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of all words, which of them are in the vocabulary, and where in it."""
    hashes = part.word_hashes(lower=True)
    if not len(vocabulary):
        return hashes, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    near = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[near] == hashes)
    return hashes, known, near[known]


def _count_batches(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    total = np.zeros(len(vocabulary), dtype=np.int64)
    for batch in batches:
        for part in texts(batch.column("text"), ALPHANUMERIC):
            total += np.bincount(_places(part, vocabulary)[2], minlength=len(vocabulary))
    yield pa.record_batch([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["word", "n"])


def _license_batches(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray, templates: list[Template],
                     phrases: list[tuple[np.ndarray, str]], containment: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in texts(batch.column("text"), ALPHANUMERIC):
            hashes, known, places = _places(part, vocabulary)
            said = [(phrase_starts(part, hashes, words), label) for words, label in phrases]
            found = [(*matching_blocks(part, known, places, len(vocabulary), t, containment), t.label) for t in templates]
            yield pa.record_batch([
                batch.column("id").slice(part.first, len(part)), pa.array(np.diff(part.words)),
                _by_text(part, [(at, {"label": label}) for at, label in said]),
                _by_text(part, [(at, {"length": size, "label": label, "containment": share}) for at, size, share, label in found]),
            ], names=["id", "n_words", "phrases", "blocks"])


def _by_text(part: Texts, finds: list[tuple[np.ndarray, dict]]) -> pa.ListArray:
    """Finds of several kinds, each with places in the slice and further columns, as one list for each text."""
    names = list(finds[0][1]) if finds else ["label"]
    at = np.concatenate([np.zeros(0, dtype=np.int64), *(at for at, _ in finds)])
    order = np.argsort(at, kind="stable")
    columns = [np.concatenate([np.broadcast_to(np.asarray(more[name], dtype=object if name == "label" else None), len(at))
                               for at, more in finds] or [np.zeros(0, dtype=object)])[order] for name in names]
    at = at[order]
    text = np.searchsorted(part.words, at, side="right") - 1
    items = pa.StructArray.from_arrays([pa.array(at - part.words[text]), *(
        pa.array(c, pa.string() if name == "label" else None) for name, c in zip(names, columns))], names=["start", *names])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(at, part.words).astype(np.int32)), items)


def phrase_starts(part: Texts, hashes: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """The words at which the phrase starts and ends within one text."""
    at = np.flatnonzero(hashes[:max(len(hashes) - len(phrase) + 1, 0)] == phrase[0])
    for k in range(1, len(phrase)):
        at = at[hashes[at + k] == phrase[k]]
    text = np.searchsorted(part.words, at, side="right") - 1
    return at[at + len(phrase) <= part.words[text + 1]]


def matching_blocks(part: Texts, known: np.ndarray, places: np.ndarray, vocabulary: int, template: Template,
                    containment: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and containment of the blocks that hold enough of the template.

    ``known`` are the words of the slice that are in the vocabulary, ``places`` their places in it.
    """
    size, step = len(template.words), template.length
    need = int(np.ceil(containment * size - 1e-9))
    rank = np.full(vocabulary, -1)
    rank[template.words] = np.arange(size)
    ranks = rank[places]
    prefix = size - need + 1
    first = np.flatnonzero((ranks >= 0) & (ranks < prefix))

    # Prefix filter: each of these words lies in two blocks, the first ones of a text in one.
    at = known[first]
    text = np.searchsorted(part.words, at, side="right") - 1
    block = (at - part.words[text]) // step
    start = np.concatenate([part.words[text] + block * step, (part.words[text] + (block - 1) * step)[block > 0]])
    text = np.concatenate([text, text[block > 0]])
    start, once = np.unique(start, return_index=True)
    length = np.minimum(start + 2 * step, part.words[text[once] + 1]) - start

    # Length filter.
    long = length >= need
    start, length = start[long], length[long]

    # Position filter: matches among the first words of the order, and all that may follow them.
    later = np.concatenate([[0], np.cumsum(ranks >= prefix)])
    lo, hi = np.searchsorted(known, start), np.searchsorted(known, start + length)
    early = np.concatenate([[0], np.cumsum((ranks >= 0) & (ranks < prefix))])
    able = np.minimum(early[hi] - early[lo], prefix) + np.minimum(later[hi] - later[lo], size - prefix) >= need
    start, length, lo, hi = start[able], length[able], lo[able], hi[able]

    words = ranks[groups(lo, hi - lo)]
    of = np.repeat(np.arange(len(start)), hi - lo)
    held = np.unique(of[words >= 0] * size + words[words >= 0])
    share = np.bincount(held // size, minlength=len(start)) / size
    enough = share * size >= need - 0.5
    return start[enough], length[enough], share[enough]
