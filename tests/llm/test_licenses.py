"""Licence notices against a brute-force scan.  The documents are made up."""

from __future__ import annotations

import random
import re

from flightstats.llm import licenses


def runs(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]


TEMPLATES = [(name, set(runs(notice))) for name, notice in licenses.NOTICES]


def brute(text):
    own, found = runs(text or ""), {}
    for name, wanted in TEMPLATES:
        size = len(wanted)
        if not wanted.isdisjoint(own):
            share = max(len(wanted.intersection(own[at:at + 2 * size])) for at in range(0, len(own), size)) / size
            if share >= 0.8:
                found[name] = max(found.get(name, 0), share)
    return found


def test_notices_are_found_as_by_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", "Released under", "MIT License", "Released under the MIT License", "x " * 20_000]
    for n in range(120):
        words = [rng.choice(["under", "the", "license", "free", "text", "cc", "by"]) for _ in range(rng.randint(0, 300))]
        for name, notice in rng.sample(licenses.NOTICES, rng.randint(0, 3)):
            at = rng.randint(0, len(words))
            words[at:at] = [notice.upper() if n % 3 else notice.replace(" ", "\n ")]
        texts.append(" ".join(words))
    texts += [notice for _, notice in licenses.NOTICES]
    docs = spark.createDataFrame([(n, t, "") for n, t in enumerate(texts)], "doc_id long, text string, license string")
    found = {(r.doc_id, r.license): r.containment for r in licenses.find_licenses(docs).collect()}
    assert found == {(n, name): share for n, t in enumerate(texts) for name, share in brute(t).items()}
    assert len({name for _, name in found}) == len({name for name, _ in licenses.NOTICES})
    assert licenses.find_licenses(docs.limit(0)).count() == 0


BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the distribution. """


def test_usual_headers_and_wordings_are_told_apart(spark):
    gnu = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public
        License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""
    texts = {
        gnu.format("", 3): {"GPL-3.0"}, gnu.format("", 2): {"GPL-2.0"}, gnu.format("Lesser ", "2.1"): {"LGPL-2.1"},
        gnu.format("Lesser ", 3): {"LGPL-3.0"}, gnu.format("Affero ", 3): {"AGPL-3.0"},
        "This work is licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
        "This project is licensed under the MIT License": {"MIT"}, "It is distributed under the ISC license.": {"ISC"},
        "This is free and unencumbered software released into the public domain.": {"Unlicense"},
        "See https://creativecommons.org/publicdomain/zero/1.0/": {"CC0-1.0"},
        BSD_CONDITIONS + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS": {"BSD", "BSD-2-Clause"},
        BSD_CONDITIONS + "3. Neither the name of the copyright holder nor": {"BSD", "BSD-3-Clause"},
        "The license of this poem is that of a free text": set(),
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.find_licenses(docs).collect()
    assert [{r.license for r in found if r.doc_id == n} for n in range(len(texts))] == list(texts.values())


def test_bands_meet_the_wanted_chance():
    bands = licenses.bands_for(0.8)
    assert (1 - 0.8 / 2.2) ** bands <= licenses.MISSED < (1 - 0.8 / 2.2) ** (bands - 1)
