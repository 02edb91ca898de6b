"""Templates for license scanning: standard notices and the published text of short licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text template for a license, identified by SPDX id. Phrases in [brackets] must match word for word."""

    license: str
    kind: str
    text: str


# License aliases used in notices such as "released under the ...".
_LICENSE_NAMES = {
    "MIT": ["MIT License", "MIT Licence"],
    "ISC": ["ISC License"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "Unlicense": ["Unlicense"],
}
# GNU licenses as (short name, long name, version).
_GNU_LICENSES = (
    ("GPL", "General Public License", "2"),
    ("GPL", "General Public License", "3"),
    ("LGPL", "Lesser General Public License", "2.1"),
    ("LGPL", "Lesser General Public License", "3"),
    ("AGPL", "Affero General Public License", "3"),
)
# Creative Commons license terms and versions.
_CC_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = ("2.0", "3.0", "4.0")

# Published license texts.
_MIT = """[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software [for any purpose with or without fee] is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE
IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT,
OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION
OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_BSD_CONDITIONS = """[Redistribution and use in source and binary forms], with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
[endorse or promote products] derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
[GNU {name}] as published by the Free Software Foundation, either [version {version}] of the License, or (at your
option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more
details."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE_OPENING = """This is [free and unencumbered software] released into the public domain. Anyone is free to
copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means."""


def standard_templates() -> list[LicenseTemplate]:
    """Return templates for common software and content licenses and the "All rights reserved" notice."""
    templates = [
        LicenseTemplate(
            "LicenseRef-All-Rights-Reserved", "notice", "[All rights reserved]"
        ),
        LicenseTemplate("MIT", "text", _MIT),
        LicenseTemplate("ISC", "text", _ISC),
        LicenseTemplate("BSD-2-Clause", "text", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
        LicenseTemplate(
            "BSD-3-Clause",
            "text",
            f"{_BSD_CONDITIONS} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}",
        ),
        LicenseTemplate("Unlicense", "text", _UNLICENSE_OPENING),
        LicenseTemplate("Apache-2.0", "header", _APACHE_HEADER),
        LicenseTemplate("MPL-2.0", "header", _MPL_HEADER),
    ]
    names = {**_LICENSE_NAMES, "CC0-1.0": ["CC0 1.0"]}
    for acronym, name, version in _GNU_LICENSES:
        license_id = f"{acronym}-{float(version)}"
        names[license_id] = [
            f"GNU {name}, version {version}",
            f"GNU {name} v{version}",
            f"GNU {acronym} v{version}",
        ]
        templates.append(
            LicenseTemplate(
                license_id, "header", _GNU_HEADER.format(name=name, version=version)
            )
        )
    for terms, name in _CC_TERMS.items():
        for version in _CC_VERSIONS:
            names[f"CC-{terms}-{version}"] = [
                f"CC {terms} {version}",
                f"Creative Commons {name} {version}",
            ]
    for license_id, aliases in names.items():
        templates.append(
            LicenseTemplate(
                license_id, "tag", f"[SPDX-License-Identifier: {license_id}]"
            )
        )
        for name in aliases:
            article = "" if name.startswith("CC") else "the "
            templates += [
                LicenseTemplate(license_id, "notice", f"{verb} under {article}[{name}]")
                for verb in ("Licensed", "Released")
            ]
    return templates
