"""Templates for license detection: public license texts, file headers, names and clauses.

The `license_texts` directory holds the official texts of long licenses, named by SPDX identifier.
"""

from __future__ import annotations

from importlib.resources import files
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text (`wording`) that identifies `license`. A name matches only within a grant.

    A multi-sentence template of at least 40 words needs a `title`, which is reported in matches.
    """

    license: str
    wording: str
    is_name: bool = False
    title: str = ""


# Maps SPDX identifiers to the license names used in notices.
LICENSE_NAMES = {
    "AGPL-3.0": (
        "GNU Affero General Public License, version 3",
        "GNU AGPL v3",
        "AGPL v3",
    ),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0"),
    "Artistic-2.0": ("Artistic License 2.0",),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD License"),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "CC0-1.0": ("CC0 1.0", "Creative Commons Zero"),
    "EPL-2.0": ("Eclipse Public License 2.0",),
    "GFDL-1.3": ("GNU Free Documentation License, Version 1.3",),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2", "GPL v2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3", "GPL v3"),
    "ISC": ("ISC License",),
    "LGPL-2.1": (
        "GNU Lesser General Public License, version 2.1",
        "GNU LGPL v2.1",
        "LGPL v2.1",
    ),
    "LGPL-3.0": (
        "GNU Lesser General Public License, version 3",
        "GNU LGPL v3",
        "LGPL v3",
    ),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "MPL 2.0"),
    "ODbL-1.0": ("Open Database License",),
    "Unlicense": ("Unlicense",),
}

# Creative Commons license conditions (abbreviation to full name) and versions.
CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
CC_VERSIONS = ("3.0", "4.0")

# The (title, version) used in the standard file header of each GNU license.
GNU_HEADERS = {
    "AGPL-3.0": ("Affero General", "3"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
}
GNU_HEADER = (
    "you can redistribute it and/or modify it under the terms of the GNU {} Public License as"
    " published by the Free Software Foundation, either version {} of the License"
)

# Distinctive clauses that identify full license texts and rights-reserved notices. The first of the
# two BSD clauses appears in every BSD license, so it identifies only the license family.
CLAUSES = {
    "All-Rights-Reserved": "All rights reserved",
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met"
    ),
    "BSD-3-Clause": (
        "may be used to endorse or promote products derived from this software without specific"
        " prior written permission"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies"
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "Zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial"
        " applications, and to alter it and redistribute it freely"
    ),
}

# Full text of the standard file headers.
GNU_DISCLAIMER = (
    "or (at your option) any later version. This program is distributed in the hope that it will be"
    " useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or"
    " FITNESS FOR A PARTICULAR PURPOSE. See the GNU {} Public License for more details."
)
HEADERS = {
    spdx: f"This program is free software: {GNU_HEADER.format(*gnu)}, {GNU_DISCLAIMER.format(*gnu)}"
    for spdx, gnu in GNU_HEADERS.items()
} | {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to"
        ' in writing, software distributed under the License is distributed on an "AS IS" BASIS,'
        " WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License"
        " for the specific language governing permissions and limitations under the License."
    )
}

# Full text of the short licenses, excluding their copyright lines.
BSD_CONDITIONS = (
    f"{CLAUSES['BSD']}: 1. Redistributions of source code must retain the above copyright notice,"
    " this list of conditions and the following disclaimer. 2. Redistributions in binary form must"
    " reproduce the above copyright notice, this list of conditions and the following disclaimer in"
    " the documentation and/or other materials provided with the distribution."
)
BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR'
    " IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY"
    " AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER"
    " OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR"
    " CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR"
    " SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY"
    " THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR"
    " OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE"
    " POSSIBILITY OF SUCH DAMAGE."
)
SHORT_TEXTS = {
    "BSD-2-Clause": f"{BSD_CONDITIONS} {BSD_DISCLAIMER}",
    "BSD-3-Clause": (
        f"{BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its"
        f" contributors {CLAUSES['BSD-3-Clause']}. {BSD_DISCLAIMER}"
    ),
    "ISC": (
        f'{CLAUSES["ISC"]}. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL'
        " WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF"
        " MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,"
        " DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS"
        " OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS"
        " ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
    ),
    "MIT": (
        f"{CLAUSES['MIT']}, and to permit persons to whom the Software is furnished to do so,"
        " subject to the following conditions: The above copyright notice and this permission"
        " notice shall be included in all copies or substantial portions of the Software. THE"
        ' SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING'
        " BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE"
        " AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY"
        " CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,"
        " ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN"
        " THE SOFTWARE."
    ),
}


def license_texts() -> dict[str, str]:
    paths = sorted(files(__package__).joinpath("license_texts").iterdir(), key=str)
    long_texts = {
        path.name.removesuffix(".txt"): path.read_text("utf-8") for path in paths
    }
    return SHORT_TEXTS | long_texts


def build_standard_templates() -> list[LicenseTemplate]:
    names = LICENSE_NAMES | {
        f"CC-{code}-{version}": (
            f"CC {code} {version}",
            f"Creative Commons {full_name} {version}",
        )
        for code, full_name in CC_CONDITIONS.items()
        for version in CC_VERSIONS
    }
    return [
        *(
            LicenseTemplate(spdx, name, is_name=True)
            for spdx, aliases in names.items()
            for name in aliases
        ),
        *(
            LicenseTemplate(spdx, GNU_HEADER.format(*title))
            for spdx, title in GNU_HEADERS.items()
        ),
        *(LicenseTemplate(spdx, clause) for spdx, clause in CLAUSES.items()),
        *(
            LicenseTemplate(spdx, text, title="file header")
            for spdx, text in HEADERS.items()
        ),
        *(
            LicenseTemplate(spdx, text, title="license text")
            for spdx, text in license_texts().items()
        ),
    ]
