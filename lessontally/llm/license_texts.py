"""Built-in catalogue of public licence texts and common one-line notices, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from importlib import resources

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR
THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""

_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_ISC_DISCLAIMER = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE
FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS
OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING
OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""

_BSD_GRANT = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
   following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
   the following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
   promote products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR
ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED
TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

FULL_TEXTS = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD_GRANT + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_GRANT + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "MIT": _MIT,
    "MPL-2.0": _MOZILLA_HEADER,
}

# Names used for each licence in notices and titles, in addition to its SPDX identifier.
_LICENSE_ALIASES = {
    "0BSD": ["BSD Zero Clause License"],
    "AGPL-3.0-only": [
        "GNU Affero General Public License, version 3",
        "AGPLv3",
        "AGPL-3.0",
    ],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GPLv2", "GPL-2.0"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GPLv3", "GPL-3.0"],
    "ISC": ["ISC License"],
    "LGPL-3.0-only": [
        "GNU Lesser General Public License, version 3",
        "LGPLv3",
        "LGPL-3.0",
    ],
    "MIT": ["MIT License", "MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
}
_SUBJECTS = ("", "This work is", "This project is", "This software is")
_VERBS = ("licensed", "released", "distributed")
_ARTICLES = ("", "a", "the", "the terms of the")
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def catalogue() -> Iterator[tuple[str, str]]:
    """Yield a ``(license_id, text)`` pair for every known variant of each licence."""
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."
    for license_id, text in FULL_TEXTS.items():
        for title in [
            "",
            *_LICENSE_ALIASES[license_id],
            *(f"The {name}" for name in _LICENSE_ALIASES[license_id]),
        ]:
            for rights_notice in ("", "All rights reserved."):
                yield license_id, f"{title}\n{rights_notice}\n{text}"
    yield from _read_license_files()
    for license_id, aliases in _LICENSE_ALIASES.items():
        for name in [license_id, *aliases]:
            yield license_id, f"SPDX-License-Identifier: {name}"
            yield license_id, f"License: {name}"
            for prefix in (
                f"{subject} {verb} under" for subject in _SUBJECTS for verb in _VERBS
            ):
                yield from (
                    (license_id, f"{prefix} {article} {name}.") for article in _ARTICLES
                )


def _read_license_files() -> Iterator[tuple[str, str]]:
    """Yield the long licences from bundled files named by identifier.

    Truncated variants are included because copies often omit everything after the terms.
    """
    for file in sorted(
        (resources.files(__package__) / "whole_licenses").iterdir(), key=str
    ):
        license_id, text = file.name.removesuffix(".txt"), file.read_text(
            encoding="utf-8"
        )
        terms, end_marker, _ = text.partition(_END_OF_TERMS)
        yield from (
            (license_id, variant)
            for variant in dict.fromkeys([text, terms + end_marker, terms])
        )
