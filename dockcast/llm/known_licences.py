"""Built-in licence reference data: short public licence texts, standard notices and one-line statements."""

from collections.abc import Iterator
from itertools import product

# Licence categories, ordered from least to most restrictive.
TERMS = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

{0} Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

{1} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.

{third}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
{2} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at
"""
_MPL_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_GNU_NOTICE = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""
_UNLICENSE_NOTICE = (
    "This is free and unencumbered software released into the public domain."
)

_GNU_LICENCES = {
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
}
_CREATIVE_COMMONS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("no-derivatives", "Attribution-NoDerivatives"),
    "BY-NC": ("non-commercial", "Attribution-NonCommercial"),
    "BY-NC-SA": ("non-commercial", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("non-commercial", "Attribution-NonCommercial-NoDerivatives"),
}

# One-line statements have the form "<subject> <verb> under <article> <licence name>".
_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
    "Text is",
    "Content is",
)
_VERBS = ("licensed", "released", "distributed", "published", "available")
_ARTICLES = ("", "the", "the terms of the")


def licence_texts() -> Iterator[tuple[str, str, str]]:
    """Yield full texts and standard notices as ``licence, terms, text``, where ``licence`` is the SPDX identifier."""
    for title in ("", "MIT License", "The MIT License", "The MIT License (MIT)"):
        yield "MIT", "permissive", title + _MIT
    for title in ("", "ISC License"):
        yield "ISC", "permissive", title + _ISC.format(condition=_ISC_CONDITION)
    yield "0BSD", "permissive", _ISC.format(condition="")
    for n_clauses, bullets in product((2, 3), (("1.", "2.", "3."), ("*", "*", "*"))):
        text = _BSD.format(
            *bullets, third=_BSD_THIRD_CLAUSE.format(*bullets) if n_clauses == 3 else ""
        )
        for title in ("", f"BSD {n_clauses}-Clause License"):
            yield f"BSD-{n_clauses}-Clause", "permissive", title + text
    for url in ("", "https://www.apache.org/licenses/LICENSE-2.0"):
        yield "Apache-2.0", "permissive", _APACHE_NOTICE + url
    yield "MPL-2.0", "copyleft", _MPL_NOTICE
    for abbr, (name, versions) in _GNU_LICENCES.items():
        for version, work in product(versions, ("program", "library")):
            notice = _GNU_NOTICE.format(
                work=work, name=name, version=version.removesuffix(".0")
            )
            yield f"{abbr}-{version}", "copyleft", notice
    yield "Unlicense", "public-domain", _UNLICENSE_NOTICE
    yield "LicenseRef-All-Rights-Reserved", "proprietary", "All rights reserved."


def statement_prefixes() -> list[str]:
    """Return the prefixes that can precede a licence name in a one-line statement."""
    parts = product(_SUBJECTS, _VERBS, _ARTICLES)
    return [
        "SPDX-License-Identifier:",
        "License:",
        *(f"{subject} {verb} under {article}" for subject, verb, article in parts),
    ]


def licence_names() -> Iterator[tuple[str, str, str]]:
    """Yield the licence name variants used in statements, as ``licence, terms, name``."""
    for licence, terms, aliases in _named_licences():
        for name, suffix in product((licence, *aliases), ("", " License")):
            yield licence, terms, name + suffix


def _named_licences() -> Iterator[tuple[str, str, list[str]]]:
    for licence in ("MIT", "ISC", "0BSD", "Zlib"):
        yield licence, "permissive", []
    for n_clauses in (2, 3):
        yield f"BSD-{n_clauses}-Clause", "permissive", [f"{n_clauses}-Clause BSD"]
    yield "Apache-2.0", "permissive", _versioned_names(
        ["Apache", "Apache License"], "2.0"
    )
    yield "MPL-2.0", "copyleft", _versioned_names(["Mozilla Public License"], "2.0")
    for abbr, (name, versions) in _GNU_LICENCES.items():
        for version in versions:
            spdx_ids = [f"{abbr}-{version}-only", f"{abbr}-{version}-or-later"]
            yield f"{abbr}-{version}", "copyleft", spdx_ids + _versioned_names(
                [abbr, f"GNU {abbr}", name], version
            )
    for abbr, (terms, name) in _CREATIVE_COMMONS.items():
        for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International")):
            full_name = f"Creative Commons {name} {version}"
            yield f"CC-{abbr}-{version}", terms, [
                full_name,
                f"{full_name} {jurisdiction}",
            ]
    yield "CC0-1.0", "public-domain", ["CC0", "CC0 1.0 Universal"]
    yield "Unlicense", "public-domain", []


def _versioned_names(names: list[str], version: str) -> list[str]:
    numbers = dict.fromkeys((version, version.removesuffix(".0")))
    return [
        f"{name} {prefix}{number}"
        for name, prefix, number in product(names, ("", "v", "version "), numbers)
    ]
