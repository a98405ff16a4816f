"""Built-in license templates by SPDX identifier: standard texts, titles, and notices generated from license names."""

from __future__ import annotations

from collections.abc import Iterator

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Versioned license families, each mapped to (full name, short name, versions).
_FAMILIES = {
    "AGPL": ("GNU Affero General Public License", "AGPL", ("3.0",)),
    "Apache": ("Apache License", "Apache License", ("1.0", "1.1", "2.0")),
    "Artistic": ("Artistic License", "Artistic License", ("1.0", "2.0")),
    "BSL": ("Boost Software License", "BSL", ("1.0",)),
    "CDDL": ("Common Development and Distribution License", "CDDL", ("1.0", "1.1")),
    "EPL": ("Eclipse Public License", "EPL", ("1.0", "2.0")),
    "EUPL": ("European Union Public License", "EUPL", ("1.1", "1.2")),
    "GFDL": ("GNU Free Documentation License", "GFDL", ("1.1", "1.2", "1.3")),
    "GPL": ("GNU General Public License", "GPL", ("1.0", "2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", "LGPL", ("2.0", "2.1", "3.0")),
    "MPL": ("Mozilla Public License", "MPL", ("1.0", "1.1", "2.0")),
}

# Creative Commons license conditions, their combinations and their versions.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_COMBINATIONS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# Additional license names used in notices.
_LICENSE_ALIASES = {
    "Apache-2.0": ("Apache 2.0 License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "CC0-1.0": ("CC0 1.0 Universal Public Domain Dedication", "CC0 1.0"),
    "ISC": ("ISC License",),
    "LGPL-2.0": ("GNU Library General Public License, version 2",),
    "MIT": ("MIT License",),
    "Unlicense": ("Unlicense",),
}

# Common notice prefixes, for a license name and for a bare SPDX identifier respectively.
_CITATIONS = (
    "Licensed under the",
    "Released under the",
    "This work is licensed under a",
    "Under the terms of the",
)
_SHORT_CITATIONS = ("License:", "Licensed under")

# Regular expressions for spelling variants of the words that distinguish licenses.
SPELLING_VARIANTS = {
    "license": "licen[sc]ed?",
    "noderivatives": "no.?deriv(?:ative)?s",
    "noncommercial": "non.?commercial",
    "sharealike": "share.?alike",
}

# Terms that distinguish otherwise similar licenses. A passage and its template must contain the same subset.
QUALIFIERS = frozenset(
    {"advertising", "affero", "endorse", "lesser", "library general"}
    | {"nc", "nd", "noderivatives", "noncommercial", "sa", "sharealike"}
)

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {family} Public License as published by the Free Software Foundation, either version {version} of the License,
or (at your option) any later version."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# The published text of the short licenses, and the standard file header of the long ones.
LICENSE_TEXTS = {
    "AGPL-3.0": _GNU_HEADER.format(family="Affero General", version="3"),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.""",
    "BSD-2-Clause": f"{_BSD_CONDITIONS}\n\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_CONDITIONS}\n{_BSD_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}",
    "GPL-1.0": _GNU_HEADER.format(family="General", version="1"),
    "GPL-2.0": _GNU_HEADER.format(family="General", version="2"),
    "GPL-3.0": _GNU_HEADER.format(family="General", version="3"),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
    "LGPL-2.0": _GNU_HEADER.format(family="Library General", version="2"),
    "LGPL-2.1": _GNU_HEADER.format(family="Lesser General", version="2.1"),
    "LGPL-3.0": _GNU_HEADER.format(family="Lesser General", version="3"),
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    RIGHTS_RESERVED: "All rights reserved.",
}

# The title that opens the full text of each long license.
TITLES = (
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    (
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("EPL-1.0", "Eclipse Public License - v 1.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("GFDL-1.2", "GNU Free Documentation License Version 1.2, November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    ("GPL-1.0", "GNU GENERAL PUBLIC LICENSE Version 1, February 1989"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.0", "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("MPL-1.1", "MOZILLA PUBLIC LICENSE Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
)


def _names() -> Iterator[tuple[str, tuple[str, ...]]]:
    for family, (full_name, short_name, versions) in _FAMILIES.items():
        for version in versions:
            yield f"{family}-{version}", (
                f"{full_name}, version {version}",
                f"{short_name} v{version}",
            )
    for combination in _CC_COMBINATIONS:
        condition_names = "-".join(
            _CC_CONDITIONS[condition] for condition in combination.split("-")
        )
        for version in _CC_VERSIONS:
            full_name = f"Creative Commons {condition_names} {version}{' International' * (version == '4.0')} License"
            yield f"CC-{combination}-{version}", (
                full_name,
                f"CC {combination} {version}",
            )
    yield from _LICENSE_ALIASES.items()


TEMPLATES = (
    *LICENSE_TEXTS.items(),
    *(
        (spdx_id, f"{citation} {name}")
        for spdx_id, names in _names()
        for name in names
        for citation in _CITATIONS
    ),
    *(
        (spdx_id, f"{citation} {spdx_id}")
        for spdx_id in dict(_names())
        for citation in _SHORT_CITATIONS
    ),
    *TITLES,
)
