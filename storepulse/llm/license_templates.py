"""Wordings by which texts state a licence, with the SPDX identifier of each.

A template has phrases that a statement must contain word for word. They tell
apart licences whose notices differ in little more than a name or a version.
"""

from __future__ import annotations

import re

#: What precedes a licence's name in a statement.
VERBS = ("licensed", "released", "distributed", "available", "published", "provided")
OPENINGS = tuple(f"{verb} under{article}" for verb in VERBS for article in ("", " the", " a")) + (
    "under the terms of the", "subject to the terms of the", "covered by the", "under the", "license is", "license is the",
)
#: Licences that are often offered together, as in "MIT or Apache-2.0".
CHOICES = (("MIT", "Apache-2.0"), ("MIT", "GPL-2.0"), ("MIT", "GPL-3.0"), ("MPL-2.0", "Apache-2.0"), ("MIT", "BSD-3-Clause"), ("MIT", "Unlicense"))


def gnu_names(name: str, short: str, version: str) -> list[str]:
    """Names of one version of a GNU licence."""
    whole = version.removesuffix(".0")
    versions = dict.fromkeys(f"{mark}{v}" for mark in ("version ", "v", "") for v in (whole, version))
    long = [f"{n} {v}" for n in (f"GNU {name}", f"GNU {short}", short) for v in versions]
    return [*long, f"{short}v{whole}", f"{short}v{version}", f"GNU {short}v{whole}"]


def versioned(names: tuple[str, ...], version: str) -> list[str]:
    return [f"{name} {mark}{version}" for name in names for mark in ("", "version ", "v", "v. ")]


NAMES: dict[str, list[str]] = {
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD", "0BSD License"],
    "AGPL-3.0": gnu_names("Affero General Public License", "AGPL", "3.0"),
    "Apache-1.1": versioned(("Apache License", "Apache Software License", "Apache"), "1.1"),
    "Apache-2.0": [*versioned(("Apache License", "Apache Software License", "Apache"), "2.0"), "Apache 2", "Apache2", "Apache v2"],
    "Artistic-2.0": versioned(("Artistic License",), "2.0"),
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License", "FreeBSD License", "two-clause BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License", "Revised BSD License", "three-clause BSD"],
    "BSD-4-Clause": ["BSD 4-Clause", "4-Clause BSD", "Original BSD License", "four-clause BSD"],
    "BSL-1.0": versioned(("Boost Software License",), "1.0"),
    "CC0-1.0": ["CC0 1.0", "CC0 license", "Creative Commons Zero", "Creative Commons CC0", "CC0 Public Domain Dedication"],
    "CDDL-1.0": versioned(("Common Development and Distribution License", "CDDL"), "1.0"),
    "EPL-1.0": versioned(("Eclipse Public License", "EPL"), "1.0"),
    "EPL-2.0": versioned(("Eclipse Public License", "EPL"), "2.0"),
    "EUPL-1.2": versioned(("European Union Public License", "European Union Public Licence", "EUPL"), "1.2"),
    "GFDL-1.2": gnu_names("Free Documentation License", "GFDL", "1.2"),
    "GFDL-1.3": gnu_names("Free Documentation License", "GFDL", "1.3"),
    "GPL-1.0": gnu_names("General Public License", "GPL", "1.0"),
    "GPL-2.0": gnu_names("General Public License", "GPL", "2.0"),
    "GPL-3.0": gnu_names("General Public License", "GPL", "3.0"),
    "ISC": ["ISC License"],
    "LGPL-2.0": gnu_names("Library General Public License", "LGPL", "2.0"),
    "LGPL-2.1": gnu_names("Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": gnu_names("Lesser General Public License", "LGPL", "3.0"),
    "MIT": ["MIT License", "Expat License", "MIT/Expat License"],
    "MIT-0": ["MIT No Attribution", "MIT-0 License"],
    "MPL-1.1": versioned(("Mozilla Public License", "MPL"), "1.1"),
    "MPL-2.0": versioned(("Mozilla Public License", "MPL"), "2.0"),
    "MS-PL": ["Microsoft Public License"],
    "ODbL-1.0": ["Open Database License", "ODbL 1.0"],
    "OFL-1.1": versioned(("SIL Open Font License", "Open Font License"), "1.1"),
    "PSF-2.0": ["Python Software Foundation License", "PSF License"],
    "Unlicense": ["Unlicense License", "the Unlicense"],
    "WTFPL": ["Do What The Fuck You Want To Public License", "WTFPL License"],
    "Zlib": ["zlib License", "zlib/libpng License"],
}
TERMS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
for _code in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
    _long = "-".join(TERMS[c] for c in _code.split("-"))
    _spellings = {_long, _long.replace("ShareAlike", "Share Alike"), _long.replace("NoDerivatives", "NoDerivs")}
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{_code}-{_version}"] = [f"{n} {_version}" for n in (
            f"CC {_code}", f"Creative Commons {_code}", *(f"Creative Commons {s}" for s in sorted(_spellings)))]

GNU_NOTICE = (
    "you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software "
    "Foundation; either version {version} of the License, or (at your option) any later version."
)
ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
BSD_BINARY = (
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution. "
)
BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
#: Notices and telling passages of full texts: identifier, wording and the phrases it must have.
NOTICES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    *((f"{short}-{version}", GNU_NOTICE.format(name=name, version=v), (f"the gnu {name.lower()} as published", f"version {v} of the license"))
      for short, name, version, v in (
          ("GPL", "General Public License", "1.0", "1"), ("GPL", "General Public License", "2.0", "2"),
          ("GPL", "General Public License", "3.0", "3"), ("AGPL", "Affero General Public License", "3.0", "3"),
          ("LGPL", "Library General Public License", "2.0", "2"), ("LGPL", "Lesser General Public License", "2.1", "2.1"),
          ("LGPL", "Lesser General Public License", "3.0", "3"))),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991", ("gnu general public license version 2 june",)),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", ("gnu general public license version 3 29 june",)),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007", ("affero general public license version 3 19 november",)),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999", ("lesser general public license version 2.1 february",)),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007", ("lesser general public license version 3 29 june",)),
    ("Apache-2.0", "Apache License Version 2.0, January 2004", ("apache license version 2.0 january",)),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions", ("mozilla public license version 2.0 1 definitions",)),
    ("EPL-2.0", "Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED", ("eclipse public license v 2.0 the accompanying",)),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
     "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
     "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
     "is furnished to do so, subject to the following conditions:", ("furnished to do so subject to",)),
    ("MIT-0", "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so. "
     "THE SOFTWARE IS PROVIDED \"AS IS\"", ("furnished to do so the software is provided",)),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
     "accompanying documentation covered by this license", ("any person or organization obtaining",)),
    ("ISC", f"{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.",
     ("hereby granted provided that",)),
    ("0BSD", f"{ISC_GRANT}. THE SOFTWARE IS PROVIDED \"AS IS\"", ("hereby granted the software is provided",)),
    ("BSD-2-Clause", f"{BSD_BINARY}THIS SOFTWARE IS PROVIDED BY", ("with the distribution this software is provided",)),
    *(("BSD-3-Clause", f"{BSD_BINARY}{n}{BSD_NAMES}", (f"with the distribution {n}neither the name",)) for n in ("", "3 ")),
    ("BSD-4-Clause", "All advertising materials mentioning features or use of this software must display the following acknowledgement",
     ("all advertising materials mentioning",)),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
     ("waived all copyright and related",)),
    ("Unlicense", "This is free and unencumbered software released into the public domain.", ("free and unencumbered software",)),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
     "and redistribute it freely, subject to the following restrictions:", ("alter it and redistribute it freely",)),
)


def words_in(text: str) -> list[str]:
    """Lower-case runs of letters and digits; "licence" counts as "license", and a colon after it as "is"."""
    return re.findall(r"[^\W_]+", text.lower().replace("licence", "license").replace("license:", "license is "))


def short_statements(license_id: str) -> list[list[str]]:
    """Statements that name a licence by its identifier alone."""
    name = words_in(license_id)
    together = [a if b == license_id else b for a, b in CHOICES if license_id in (a, b)]
    return [
        ["license", "is", *name], [*name, "licensed"], *([verb, "under", *name] for verb in VERBS),
        *(["under", *words_in(other), *between, *name] for other in together for between in ([], ["and"], ["or"])),
    ]


def all_templates() -> list[tuple[str, list[str], list[str]]]:
    """Identifier, words and required phrases of every template."""
    found = [(name, words_in(text), [" ".join(words_in(p)) for p in phrases]) for name, text, phrases in NOTICES]
    for license_id, names in NAMES.items():
        tag = words_in(f"SPDX-License-Identifier: {license_id}")
        found.append((license_id, tag, [" ".join(tag[2:])]))
        found += [(license_id, words, [" ".join(words)]) for words in short_statements(license_id)]
        for name in {tuple(words_in(n)): None for n in names}:
            for opening in map(words_in, OPENINGS):
                if opening == ["under", "the"] and "license" not in name:
                    continue  # Too little to tell a statement from other text.
                # A name of one word is told from other uses of the word by the one before it.
                phrase = name if len(name) > 1 else (opening[-1], *name)
                found.append((license_id, [*opening, *name], [" ".join(phrase)]))
    return found
