"""Wordings by which texts state their licence: short lines, addresses, standard headers, passages of the full texts.

Each wording has at least five words.  Where licences differ in one word only,
the wording is cut so that this word changes more than a fifth of its
five-word shingles; so a header of one version is not taken for another's.  ``BSD`` stands for the
opening that all BSD licences share; a whole text has its exact name as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

# Names in running text, with their article where they take one.
NAMES = {
    "MIT": ("the MIT License", "the MIT Licence", "an MIT license", "the Expat License"),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "the Apache-2.0 license",
                   "Apache License 2.0", "Apache License, Version 2.0"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License", "the Modified BSD License"),
    "BSD": ("the BSD License", "a BSD-style license"),
    "ISC": ("the ISC License", "the ISC Licence"),
    "Unlicense": ("the Unlicense license",),
    "MPL-2.0": ("the Mozilla Public License, Version 2.0", "the Mozilla Public License 2.0", "the Mozilla Public License, v. 2.0",
                "the MPL 2.0 license"),
    "CC0-1.0": ("CC0 1.0", "the CC0 1.0", "the CC0 license", "a CC0 license"),
}
# Licence, words of the name, short name, version.
GNU = (("GPL-2.0", "General", "GPL", "2"), ("GPL-3.0", "General", "GPL", "3"), ("LGPL-2.0", "Library General", "", "2"),
       ("LGPL-2.1", "Lesser General", "LGPL", "2.1"), ("LGPL-3.0", "Lesser General", "LGPL", "3"), ("AGPL-3.0", "Affero General", "AGPL", "3"))
VERBS = ("licensed", "licenced", "released", "distributed", "available", "published", "provided")

CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

PASSAGES = (
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("MIT", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("MIT", "https://opensource.org/licenses/MIT"),
    ("MIT", "http://opensource.org/licenses/MIT"),
    ("MIT", "https://opensource.org/license/mit"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, "
                   "irrevocable copyright license to reproduce, prepare Derivative Works of"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    # What follows the second condition tells the BSD licences apart.
    ("BSD-2-Clause", "materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY"),
    ("BSD-3-Clause", "materials provided with the distribution. Neither the name of"),
    ("BSD-3-Clause", "materials provided with the distribution. 3. Neither the name of"),
    ("BSD-3-Clause", "materials provided with the distribution. 4. Neither the name of"),
    ("BSD-3-Clause", "materials provided with the distribution. 3. The name of the author may not"),
    ("BSD-3-Clause", "materials provided with the distribution. The name of the author may not"),
    ("BSD-4-Clause", "All advertising materials mentioning features or use of this software must display the following acknowledgement"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Unlicense", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code "
                  "form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "If a copy of the MPL was not distributed with this file, You can obtain one at"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("CC0-1.0", "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of "
                "Affirmer's Copyright and Related Rights"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-1.0", "GNU General Public License Version 1, February 1989"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June"),
    ("GPL-3.0", "\"This License\" refers to version 3 of the GNU General Public License."),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-3.0", "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU "
                 "General Public License"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("AGPL-3.0", "\"This License\" refers to version 3 of the GNU Affero General Public License."),
)


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text)


def _under(name: str) -> Iterator[str]:
    """Lines that put something under a licence; the verb is spelled out only where the rest is too short."""
    line = f"under {name}"
    if len(_words(line)) >= 5:
        yield line
    else:
        yield from (f"{verb} {line}" if len(_words(line)) == 4 else f"is {verb} {line}" for verb in VERBS)


def _short_lines() -> Iterator[tuple[str, str]]:
    for license, names in NAMES.items():
        for name in names:
            yield from ((license, line) for line in (*_under(name), f"under the terms of {name}"))


def _gnu() -> Iterator[tuple[str, str]]:
    for license, words, short, version in GNU:
        name = f"GNU {words} Public License"
        for number in (f"version {version}", f"v{version}", version):
            for start in ("under the", "of the"):
                # Eight words have four shingles, so one other word at the end is enough to tell versions apart.
                yield license, " ".join(_words(f"{start} {name} {number}")[-8:])
            if short:
                yield from ((license, line) for own in (short, f"GNU {short}") for line in _under(f"the {own} {number}"))
        if short:
            yield from ((license, line) for end in ("", " license") for line in _under(f"the {short}v{version}{end}"))
        for number in (f"either version {version}", f"version {version}"):
            yield license, f"terms of the {name} as published by the Free Software Foundation, {number} of the License, or"
        yield license, f"terms of version {version} of the {name} as published"
        yield license, f"terms of the {name} version {version} as published by"


def _creative_commons() -> Iterator[tuple[str, str]]:
    for kind, name in CREATIVE_COMMONS.items():
        for version in ("2.0", "2.5", "3.0", "4.0"):
            license = f"CC-{kind}-{version}"
            yield from ((license, f"under {article}CC {kind} {version}") for article in ("", "a ", "the "))
            yield license, f"Creative Commons {name} {version}"
            yield license, f"creativecommons.org/licenses/{kind}/{version}"


def _identifiers() -> Iterator[tuple[str, str]]:
    for license in ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "CC0-1.0", *(row[0] for row in GNU)):
        yield license, f"SPDX-License-Identifier: {license}"


# Licence and wording.
NOTICES = tuple(dict.fromkeys((*PASSAGES, *_short_lines(), *_gnu(), *_creative_commons(), *_identifiers())))
