"""The default catalog of license texts and notices, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files
from itertools import product

# License families, ordered from least to most restrictive.
FAMILIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")
PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED, PROPRIETARY = FAMILIES

RIGHTS_RESERVED = "all rights reserved"
RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"
# Phrases that mark the start of a license text after a copyright statement.
GRANT_PHRASES = (
    *("permission is hereby granted", "permission to use", "redistribution and use"),
    *(
        "this program is free",
        "this library is free",
        "this file is free",
        "everyone is permitted",
    ),
)

# A one-line notice consists of a subject, a verb, an article and a license title.
NOTICE_SUBJECTS = (
    "",
    "this work is",
    "this file is",
    "this project is",
    "this software is",
)
NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
_ARTICLES = ("", "the", "the terms of the")

# Identifier, family, names and versions of licenses that notices refer to.
_NAMED_LICENSES = (
    ("MIT", PERMISSIVE, ("MIT",), ()),
    ("ISC", PERMISSIVE, ("ISC",), ()),
    (
        "BSD-2-Clause",
        PERMISSIVE,
        ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD"),
        (),
    ),
    ("BSD-3-Clause", PERMISSIVE, ("BSD 3-Clause", "3-Clause BSD", "New BSD"), ()),
    ("Unlicense", PUBLIC_DOMAIN, ("Unlicense",), ()),
    ("CC0", PUBLIC_DOMAIN, ("CC0", "Creative Commons Zero"), ("1.0",)),
    ("Apache", PERMISSIVE, ("Apache", "Apache License"), ("1.1", "2.0")),
    ("MPL", COPYLEFT, ("MPL", "Mozilla Public License"), ("1.1", "2.0")),
    ("GPL", COPYLEFT, ("GPL", "GNU GPL", "GNU General Public License"), ("2.0", "3.0")),
    ("LGPL", COPYLEFT, ("LGPL", "GNU Lesser General Public License"), ("2.1", "3.0")),
    ("AGPL", COPYLEFT, ("AGPL", "GNU Affero General Public License"), ("3.0",)),
)
_CREATIVE_COMMONS = {
    "BY": PERMISSIVE,
    "BY-SA": COPYLEFT,
    "BY-ND": RESTRICTED,
    "BY-NC": RESTRICTED,
    "BY-NC-SA": RESTRICTED,
    "BY-NC-ND": RESTRICTED,
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}

# The standard texts of short licenses and the standard file headers of long ones.
MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear
in all copies"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
_UNLICENSE = """
This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any
and all copyright interest in the software to the public domain. We make this dedication for the
benefit of the public at large and to the detriment of our heirs and successors. We intend this
dedication to be an overt act of relinquishment in perpetuity of all present and future rights to
this software under copyright law.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_UNLICENSE_LINK = "\nFor more information, please refer to <https://unlicense.org/>\n"
FULL_TEXTS = (
    ("MIT", PERMISSIVE, MIT),
    ("ISC", PERMISSIVE, _ISC.format(condition=_ISC_CONDITION)),
    ("0BSD", PUBLIC_DOMAIN, _ISC.format(condition="")),
    ("BSD-2-Clause", PERMISSIVE, _BSD.format(third_clause="")),
    ("BSD-3-Clause", PERMISSIVE, _BSD.format(third_clause=_BSD_THIRD_CLAUSE)),
    ("Apache-2.0", PERMISSIVE, _APACHE_HEADER),
    ("MPL-2.0", COPYLEFT, _MOZILLA_HEADER),
    ("Unlicense", PUBLIC_DOMAIN, _UNLICENSE),
    ("Unlicense", PUBLIC_DOMAIN, _UNLICENSE + _UNLICENSE_LINK),
)

# A GNU file header is a grant, usually followed by a disclaimer and where to obtain the license.
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_GNU_WORKS = ("program", "library", "file")
_GNU_GRANT = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, {versions}.
"""
_GNU_VERSIONS = (
    "either version {} of the License, or (at your option) any later version",
    "either version {}, or (at your option) any later version",
    "version {} of the License",
    "version {}",
)
_GNU_DISCLAIMER = """
This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
{name} for more details.

You should have received a copy of the {name} along with this {work}. If not, {address}.
"""
_GNU_ADDRESSES = (
    "see <https://www.gnu.org/licenses/>",
    "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, "
    "MA 02110-1301 USA",
)
# In long licenses, this line precedes a how-to-apply appendix that copies often omit.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def iter_license_texts() -> Iterator[tuple[str, str, str]]:
    """Yield (license_id, family, text) for every built-in license text and notice."""
    yield RIGHTS_RESERVED_ID, PROPRIETARY, RIGHTS_RESERVED
    for license_id, family, text in FULL_TEXTS:
        for heading in (
            "",
            f"{license_id} License",
            f"The {license_id} License ({license_id})",
        ):
            yield license_id, family, heading + text
    for license_id, header in _iter_gnu_headers():
        yield license_id, COPYLEFT, header
    for license_id, family, titles in _iter_license_titles():
        for text in _read_bundled_texts(license_id):
            yield license_id, family, text
        yield license_id, family, f"SPDX-License-Identifier: {license_id}"
        for words in product(
            NOTICE_SUBJECTS, NOTICE_VERBS, _ARTICLES, titles, ("", "license")
        ):
            yield license_id, family, " ".join(words)


def _iter_gnu_headers() -> Iterator[tuple[str, str]]:
    for (license_id, name, version), work, template in product(
        _GNU_LICENSES, _GNU_WORKS, _GNU_VERSIONS
    ):
        grant = _GNU_GRANT.format(
            work=work, name=name, versions=template.format(version)
        )
        yield license_id, grant
        for address in _GNU_ADDRESSES:
            yield license_id, grant + _GNU_DISCLAIMER.format(
                work=work, name=name, address=address
            )


def _read_bundled_texts(license_id: str) -> Iterator[str]:
    """Yield the license's text from `license_texts`, if present, with and without its appendix."""
    path = files(__package__) / "license_texts" / f"{license_id}.txt"
    if path.is_file():
        terms, end_marker, appendix = path.read_text(encoding="utf-8").partition(
            _END_OF_TERMS
        )
        yield terms + end_marker
        if appendix:
            yield terms + end_marker + appendix


def _iter_license_titles() -> Iterator[tuple[str, str, list[str]]]:
    """Yield (license_id, family, title variants) for each license version."""
    for license_id, family, names, versions in _NAMED_LICENSES:
        if not versions:
            yield license_id, family, list(names)
        for version in versions:
            version_variants = sorted({version, version.removesuffix(".0")})
            titles = [
                " ".join(words)
                for words in product(names, ("", "v", "version"), version_variants)
            ]
            yield f"{license_id}-{version}", family, titles
    for (terms, family), version in product(_CREATIVE_COMMONS.items(), ("3.0", "4.0")):
        expanded_terms = " ".join(
            _CREATIVE_COMMONS_TERMS[term] for term in terms.split("-")
        )
        scopes = ("", "International" if version == "4.0" else "Unported")
        titles = product(
            ("", "a"),
            (f"CC {terms}", f"Creative Commons {expanded_terms}"),
            [version],
            scopes,
        )
        yield f"CC-{terms}-{version}", family, [" ".join(words) for words in titles]
