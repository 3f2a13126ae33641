"""Default license text and notice templates for license scanning, labeled by SPDX identifier."""

from __future__ import annotations

from importlib.resources import files
from itertools import product
from typing import NamedTuple

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


class LicenseTemplate(NamedTuple):
    """A license text or notice, with the phrases a match must contain, such as the license name and version."""

    license: str
    text: str
    required: tuple[str, ...] = ()


# Common formats of a one-line license notice.
_NOTICE_FORMATS = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "Available under {}",
    "This work is licensed under {}",
    "Licensed under the terms of {}",
    "This project is licensed under the terms of {}",
)

# Name and version of each GNU license, keyed by SPDX identifier.
_GNU_LICENSES = {
    "GPL-1.0": ("General Public License", "1"),
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.0": ("Library General Public License", "2"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}

# Creative Commons license terms by abbreviation, and the scope suffix of each version.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

# Names used for each license in notices. Text after a "|" is optional in a match.
_LICENSE_NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "Unlicense": ("the Unlicense",),
    "BSD-2-Clause": ("the BSD 2-Clause| License",),
    "BSD-3-Clause": ("the BSD 3-Clause| License",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0| License"),
    "MPL-1.1": ("the Mozilla Public License, version 1.1",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0| Universal"),
    **{
        license_id: (
            f"the GNU {name}, version {version}",
            f"the {license_id.partition('-')[0]}v{version}",
        )
        for license_id, (name, version) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{abbreviation}-{version}": (
            f"CC {abbreviation} {version}",
            f"a Creative Commons {terms} {version}| {scope} License",
        )
        for (abbreviation, terms), (version, scope) in product(
            _CREATIVE_COMMONS_TERMS.items(), _CREATIVE_COMMONS_VERSIONS.items()
        )
    },
}

# Opening title of each license whose full text is bundled in license_texts.
_LICENSE_TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "Artistic-1.0-Perl": 'The "Artistic License" Preamble',
    "CC0-1.0": "CC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "GPL-1.0": "GNU General Public License Version 1, February 1989",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}

# Full text of short licenses and standard headers of long ones.
MIT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD = """\
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.{}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""

_BSD_ADVERTISING_CLAUSE = """
3. All advertising materials mentioning features or use of this software must display the following acknowledgement:
This product includes software developed by the copyright holder."""

_APACHE = """\
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_GNU = """\
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."""

_MOZILLA = """\
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_MIT_GRANT = (
    "Permission is hereby granted",
    "to deal in the Software without restriction",
)
_BSD_GRANT = ("Redistribution and use in source", "Redistributions in binary form")


def load_license_text(license_id: str) -> str:
    """Read the full text of a bundled license."""
    return (
        files(__package__)
        .joinpath("license_texts")
        .joinpath(f"{license_id}.txt")
        .read_text("utf-8")
    )


def _build_notice_template(
    license_id: str, notice_format: str, name: str
) -> LicenseTemplate:
    required_phrase = name.partition("|")[0].removeprefix("a ")
    return LicenseTemplate(
        license_id, notice_format.format(name.replace("|", "")), (required_phrase,)
    )


TEMPLATES: tuple[LicenseTemplate, ...] = (
    LicenseTemplate("MIT", MIT, _MIT_GRANT),
    LicenseTemplate("MIT", MIT.partition("\n\n")[0], _MIT_GRANT),
    LicenseTemplate(
        "ISC", _ISC, ("with or without fee", "permission notice appear in all copies")
    ),
    LicenseTemplate("BSD-2-Clause", _BSD.format(""), _BSD_GRANT),
    LicenseTemplate(
        "BSD-3-Clause",
        _BSD.format(_BSD_THIRD_CLAUSE),
        (*_BSD_GRANT, "endorse or promote"),
    ),
    LicenseTemplate(
        "BSD-4-Clause",
        _BSD.format(_BSD_ADVERTISING_CLAUSE + _BSD_THIRD_CLAUSE.replace("3.", "4.")),
        (*_BSD_GRANT, "All advertising materials"),
    ),
    LicenseTemplate("Apache-2.0", _APACHE, ("Apache License, Version 2.0",)),
    LicenseTemplate("MPL-2.0", _MOZILLA, ("Mozilla Public License, v. 2.0",)),
    LicenseTemplate(
        ALL_RIGHTS_RESERVED, "All rights reserved", ("All rights reserved",)
    ),
    *(
        LicenseTemplate(license_id, load_license_text(license_id), (title,))
        for license_id, title in _LICENSE_TITLES.items()
    ),
    *(
        LicenseTemplate(
            license_id,
            _GNU.format(name=name, version=version),
            (f"either version {version}", f"GNU {name}"),
        )
        for license_id, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        LicenseTemplate(
            license_id,
            f"SPDX-License-Identifier: {license_id}",
            (f"Identifier: {license_id}",),
        )
        for license_id in _LICENSE_NAMES | _LICENSE_TITLES
    ),
    *(
        _build_notice_template(license_id, *variant)
        for license_id, names in _LICENSE_NAMES.items()
        for variant in product(_NOTICE_FORMATS, names)
    ),
)
