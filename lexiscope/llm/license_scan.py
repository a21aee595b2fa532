"""Finding licences in files by their likeness to templates, and passing them down directories.

Every line, every whole text and every run of words as long as a template is
compared with licence templates by the cosine of their TF-IDF vectors.  A file
that says nothing about its rights takes the licence of the nearest directory
above it that has a licence file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscope.llm.arrow_text import lines_of, per_row, text_slices, words_of
from lexiscope.sources.storage import reliable_checkpoint

#: (licence, text): notices as they head files, and the opening terms of licence files.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright under CC0 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
#: Licences that begin alike: (licence, words that only the other one has, the other licence).
FURTHER_CLAUSES = (
    ("BSD-2-Clause", r"(?i)\bneither\s+the\s+names?\s+of\b", "BSD-3-Clause"),
    ("0BSD", r"(?i)\bprovided\s+that\s+the\s+above\s+copyright\s+notice\b", "ISC"),
)
#: An identifier of the Software Package Data Exchange, which names the licence for certain; "only" and "or later" are left out.
IDENTIFIER = r"(?i)SPDX-License-Identifier:\s*\(?(?P<id>[a-z0-9.+-]*[a-z0-9+](?:\s+(?-i:OR|AND|WITH)\s+[a-z0-9.+-]*[a-z0-9+])*)"
TERM = r"-(only|or-later)\b|\+"
#: A statement that a licence does not hold, up to the end of the clause.
DENIAL = r"(?i)(?:\b(?:not|never|no\s+longer|neither)|n['’]t)\s+(?:\w+\s+){0,3}?(?:licen[cs]ed|released|distributed|available|covered)\s+(?:under|by)\b[^.;\n]*?(?:\bbut\b|[.;\n]|\z)"
#: Names of files whose licence holds for their directory and all below it.
LICENSE_FILE = r"(?i)^(un)?licen[cs]e|^copying|^notice"
#: The licence of files that reserve all rights and match no template.
RESERVED = "All rights reserved"
RESERVES = r"(?i)\ball\s+rights\s+reserved\b|\balle\s+rechte\s+vorbehalten\b|\btous\s+droits\s+r[ée]serv[ée]s|\btodos\s+los\s+derechos\s+reservados\b"
#: Texts that name a licence, known or not, and texts that leave it to a licence file.
NAMES_LICENSE = r"(?i)\blicen[cs]ed\s+under\b|\bunder\s+(\S+\s+){0,8}licen[cs]e\b|\bspdx-license-identifier:"
NAMES_FILE = r"(?i)\b(licen[cs]e|copying)(\.\w+)?\W?\s+file\b|\bfile\s+\W?(licen[cs]e|copying)\b"


def _terms(distinct: pa.Array) -> pa.Array:
    """Words in lower case without outer punctuation; 2, v2 and 2.0 are the same version."""
    bare = pc.utf8_trim(pc.utf8_lower(distinct), ".,;:()[]{}<>\"'`!?*#/\\|-=_~+%")
    return pc.replace_substring_regex(bare, r"^v?(\d+(?:\.[1-9]\d*)?)(?:\.0)?$", r"\1")


class Matcher:
    """TF-IDF vectors of the templates over their own words; any other word has the weight of an unseen one."""

    def __init__(self, templates: tuple[tuple[str, str], ...]):
        self.names = [name for name, _ in templates]
        words = words_of(pa.array([text for _, text in templates]))
        terms = _terms(words.distinct)
        self.words = pc.unique(terms)
        self.counts = np.zeros((len(self.words), len(templates)))
        np.add.at(self.counts, (pc.index_in(terms, self.words).to_numpy()[words.codes], words.rows), 1)
        self.sizes = self.counts.sum(axis=0).astype(int)
        #: The place of each template's version number, or -1.
        number = pc.match_substring_regex(self.words, r"^\d+(\.\d+)?$").to_numpy(zero_copy_only=False)
        self.versions = [next(iter(np.flatnonzero(number & (c > 0))), -1) for c in self.counts.T]
        self.weigh(0, np.zeros(len(self.words)))

    def weigh(self, documents: int, holding: np.ndarray) -> None:
        """Sets the words' weights from the number of documents that hold each."""
        self.weights = np.log((documents + 1) / (np.append(holding, 0) + 1)) + 1
        vectors = self.counts * self.weights[:-1, None]
        self.vectors = np.vstack([vectors / np.linalg.norm(vectors, axis=0), np.zeros(len(self.names))])

    def places(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(row, place) of each word with more than punctuation; words of no template have the last place."""
        words = words_of(texts)
        terms = _terms(words.distinct)
        places = pc.fill_null(pc.index_in(terms, self.words), len(self.words)).to_numpy()[words.codes]
        spoken = pc.not_equal(terms, "").to_numpy(zero_copy_only=False)[words.codes]
        return words.rows[spoken], places[spoken]

    def best(self, rows: np.ndarray, places: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The most similar template of each row, and the cosine; a template with a version needs a row that names it."""
        wide = len(self.words) + 1
        other = places == wide - 1
        keys, counts = np.unique(rows[~other] * wide + places[~other], return_counts=True)
        row, place = keys // wide, keys % wide
        value = counts * self.weights[place]
        # Words of no template count as different from one another.
        length = np.sqrt(per_row(row, n, value**2) + per_row(rows[other], n) * self.weights[-1] ** 2)
        score = np.stack([per_row(row, n, value * v[place]) for v in self.vectors.T], axis=1) / np.maximum(length, 1e-9)[:, None]
        for version in set(self.versions) - {-1}:
            unnamed = per_row(row[place == version], n) == 0
            score[np.ix_(unnamed, np.equal(self.versions, version))] = 0
        return score.argmax(axis=1), score.max(axis=1, initial=0)

    def best_runs(self, rows: np.ndarray, places: np.ndarray, n: int, least: float) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(rows, templates, cosines) of all runs of words that are as long as a template and may reach ``least`` with it.

        A cosine is at most the length of the template's part in the words that
        the text has, so few texts have to be searched.
        """
        wide = len(self.words) + 1
        keys = np.unique(rows[places < wide - 1] * wide + places[places < wide - 1])
        found = []
        for t, size in enumerate(self.sizes):
            held = per_row(keys // wide, n, self.vectors[keys % wide, t] ** 2) >= least**2 - 1e-9
            among = np.flatnonzero(held[rows]) if held.any() else ()
            if len(among) < size:
                continue
            row, place = rows[among], places[among]
            weight = self.weights[place]
            product, square = (np.r_[0, np.cumsum(x)] for x in (weight * self.vectors[place, t], weight**2))
            near = (product[size:] - product[:-size]) >= least * np.sqrt(square[size:] - square[:-size]) - 1e-6
            start = np.flatnonzero(near & (row[size - 1 :] == row[: len(row) - size + 1]))
            run = place[start[:, None] + np.arange(size)].ravel()
            found.append((row[start], *self.best(np.repeat(np.arange(len(start)), size), run, len(start))))
        return found


def licensed(files: DataFrame, path_col: str, text_col: str, templates=TEMPLATES, least: float = 0.8) -> DataFrame:
    """One row per row of ``files``: ``_path``, ``own`` and ``similarity`` of its likest template, and ``stated``.

    ``own`` is null below a cosine of ``least``, unless the text reserves all
    rights.  An SPDX identifier names the licence by itself, and statements that a
    licence does not hold are passed over.  ``stated`` tells whether the text settles its rights itself, be it by
    a licence of no template.  Words weigh by how few of all files hold them,
    counted in a first pass.
    """
    matcher = Matcher(templates)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held = 0, np.zeros(len(matcher.words) + 1, np.int64)
        for batch in batches:
            for part in text_slices(batch, text_col):
                rows, places = matcher.places(part.column(0))
                total += part.num_rows
                held += np.bincount(np.unique(rows * len(held) + places) % len(held), minlength=len(held))
        held[-1] = total
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(held))), pa.array(held)], ["word", "n"])

    found = files.select(text_col).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).orderBy("word").toArrow()
    held = found["n"].to_numpy() if found.num_rows else np.zeros(len(matcher.words) + 1)
    matcher.weigh(int(held[-1]), held[:-1])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_col):
                texts, n = part.column(text_col), part.num_rows
                claims = pc.replace_substring_regex(texts, DENIAL, "\n")
                lines = lines_of(claims)
                rows, places = matcher.places(lines.distinct)
                line_best, line_score = matcher.best(rows, places, len(lines.distinct))
                words = matcher.places(claims)
                found = [(lines.rows, line_best[lines.codes], line_score[lines.codes]), *matcher.best_runs(*words, n, least), (np.arange(n), *matcher.best(*words, n))]
                row, template, cosine = (np.concatenate(x) for x in zip(*found))
                order = np.argsort(cosine, kind="stable")
                best, score = np.zeros(n, np.int64), np.zeros(n)
                best[row[order]], score[row[order]] = template[order], cosine[order]
                says = lambda pattern: pc.fill_null(pc.match_substring_regex(texts, pattern), False)
                known, reserved = pa.array(score >= least), says(RESERVES)
                alike = pa.array(matcher.names).take(pa.array(best))
                for name, clause, other in FURTHER_CLAUSES:
                    alike = pc.if_else(pc.and_(pc.equal(alike, name), says(clause)), other, alike)
                names = pc.if_else(known, alike, pc.if_else(reserved, RESERVED, pa.scalar(None, pa.string())))
                given = pc.replace_substring_regex(pc.struct_field(pc.extract_regex(texts, IDENTIFIER), "id"), TERM, "")
                names, score = pc.coalesce(given, names), np.where(pc.is_valid(given), 1.0, score)
                stated = pc.or_(pc.or_(pc.is_valid(names), reserved), pc.and_not(says(NAMES_LICENSE), says(NAMES_FILE)))
                yield pa.RecordBatch.from_arrays([part.column(path_col), names, pa.array(score), stated], ["_path", "own", "similarity", "stated"])

    return files.select(path_col, text_col).mapInArrow(match, "_path string, own string, similarity double, stated boolean")


def license_report(files: DataFrame, path_col: str = "path", text_col: str = "text", **options) -> DataFrame:
    """One row per file: ``path``, its ``license``, the ``similarity`` of its own, and the licence file it is ``inherited_from``.

    A directory with several licence files takes the first by name, and one that
    reserves all rights only if there is no other.  Files that settle their rights
    themselves inherit nothing, even if their licence is unknown.  Null paths
    inherit nothing, null texts have no licence of their own, and repeated rows
    are reported as often as they occur.
    """
    found = reliable_checkpoint(licensed(files, path_col, text_col, **options))
    parts = F.split("_path", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    grants = (
        found.filter(F.col("own").isNotNull() & F.element_at(parts, -1).rlike(LICENSE_FILE))
        .groupBy(F.element_at(above, -1).alias("_dir"))
        .agg(F.min(F.struct((F.col("own") == RESERVED).alias("reserved"), "_path", "own")).alias("_grant"))
    )
    # Directories are far fewer than files, so each looks for its nearest licence once.
    nearest = (
        found.filter(~F.col("stated") & F.col("_path").isNotNull())
        .select(F.element_at(above, -1).alias("_of"), above.alias("_above")).distinct()
        .select("_of", F.explode("_above").alias("_dir"))
        .join(grants, "_dir")
        .groupBy("_of")
        .agg(F.max(F.struct(F.length("_dir").alias("depth"), "_grant")).alias("_near"))
        .select("_of", "_near._grant")
    )
    return found.join(nearest, ~F.col("stated") & (F.element_at(above, -1) == F.col("_of")), "left").select(
        F.col("_path").alias("path"), F.coalesce("own", "_grant.own").alias("license"), "similarity", F.col("_grant._path").alias("inherited_from")
    )
