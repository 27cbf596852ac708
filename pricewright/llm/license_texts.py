"""Built-in licence texts and notices, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Full texts of short licences and standard header notices of long ones, without copyright lines.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so"""
_MIT_CONDITION = """subject to the following conditions: The above copyright notice and this permission notice shall
be included in all copies or substantial portions of the Software."""
_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
_APACHE_DISCLAIMER = """http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""
_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

FULL_TEXTS = {
    "MIT": f"{_MIT_GRANT}, {_MIT_CONDITION}\n\n{_MIT_DISCLAIMER}",
    "MIT-0": f"{_MIT_GRANT}.\n\n{_MIT_DISCLAIMER}",
    "BSD-2-Clause": f"{_BSD_CONDITIONS}\n\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_CONDITIONS}\n{_BSD_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}",
    "ISC": f"{_ISC_GRANT}, {_ISC_CONDITION}\n\n{_ISC_DISCLAIMER}",
    "0BSD": f"{_ISC_GRANT}.\n\n{_ISC_DISCLAIMER}",
    "Apache-2.0": f"{_APACHE_NOTICE}\n\n{_APACHE_DISCLAIMER}",
    "MPL-2.0": _MOZILLA_NOTICE,
}

_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}

# One-line notices are generated from the Cartesian product of subjects, verbs and licence names.
_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
    "Content is",
    "Text is",
)
_NOTICE_VERBS = ("licensed", "released", "distributed", "available")


def _iter_license_names() -> Iterator[tuple[str, str, list[str]]]:
    """Yield the identifier, category and common names of each licence."""
    yield "MIT", "permissive", ["MIT License", "The MIT License (MIT)"]
    yield "MIT-0", "permissive", ["MIT No Attribution"]
    yield "BSD-2-Clause", "permissive", ["BSD 2-Clause License"]
    yield "BSD-3-Clause", "permissive", ["BSD 3-Clause License"]
    yield "ISC", "permissive", ["ISC License"]
    yield "0BSD", "permissive", ["BSD Zero Clause License"]
    yield "Apache-2.0", "permissive", [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ]
    yield "CC0-1.0", "permissive", ["CC0", "CC0 1.0 Universal"]
    yield "MPL-2.0", "copyleft", [
        "Mozilla Public License, Version 2.0",
        "Mozilla Public License 2.0",
    ]
    for short_name, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            names = [
                f"{name}, version {version}",
                f"{name} v{float(version)}",
                f"{short_name}v{version}",
            ]
            yield f"{short_name}-{float(version)}", "copyleft", [
                *names,
                f"GNU {names[-1]}",
            ]
    for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        category = {"BY": "permissive", "BY-SA": "copyleft"}.get(terms, "restricted")
        title = "Creative Commons " + "-".join(
            map(_CREATIVE_COMMONS_TERMS.get, terms.split("-"))
        )
        for version, scope in (("3.0", "Unported"), ("4.0", "International")):
            names = [
                f"CC {terms} {version}",
                f"{title} {version}",
                f"{title} {version} {scope}",
            ]
            yield f"CC-{terms}-{version}", category, [
                f"{name} License" for name in names
            ]


def iter_license_texts() -> Iterator[tuple[str, str, str]]:
    """Yield the identifier, category and text of every built-in licence and notice (a few thousand entries)."""
    yield ALL_RIGHTS_RESERVED, "restricted", "All rights reserved."
    yield "Apache-2.0", "permissive", _APACHE_NOTICE
    for short_name, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            yield f"{short_name}-{float(version)}-or-later", "copyleft", _GNU_NOTICE.format(
                name=name, version=version
            )
            for scope in ("only", "or-later"):
                license_id = f"{short_name}-{float(version)}-{scope}"
                yield license_id, "copyleft", f"SPDX-License-Identifier: {license_id}"
    for license_id, category, names in _iter_license_names():
        texts = [f"SPDX-License-Identifier: {license_id}"]
        if license_id in FULL_TEXTS:
            texts += [f"{title}\n{FULL_TEXTS[license_id]}" for title in ("", *names)]
        aliases = [
            license_id,
            *names,
            *[f"{article} {name}" for article in ("the", "a") for name in names],
        ]
        texts += [
            f"{subject} {verb} under {name}"
            for subject in _NOTICE_SUBJECTS
            for verb in _NOTICE_VERBS
            for name in aliases
        ]
        for text in texts:
            yield license_id, category, text
