"""The built-in catalogue of licences: public licence texts, standard headers and one-line notices, by SPDX id."""

from __future__ import annotations

from collections.abc import Iterator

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

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.

3. This notice may not be removed or altered from any source distribution.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version 3 of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.

You should have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

# Maps each SPDX id to its licence text or header and the optional titles that may precede it.
_TEXTS = {
    "MIT": (_MIT, ("MIT License", "MIT License (MIT)")),
    "ISC": (
        _ISC.format(condition=_ISC_CONDITION),
        ("ISC License", "ISC License (ISC)"),
    ),
    "0BSD": (_ISC.format(condition=""), ("BSD Zero Clause License", "Zero-Clause BSD")),
    "BSD-2-Clause": (
        _BSD.format(third_clause=""),
        ("BSD 2-Clause License", "BSD License"),
    ),
    "BSD-3-Clause": (
        _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
        ("BSD 3-Clause License", "BSD License"),
    ),
    "Zlib": (_ZLIB, ("zlib License",)),
    "Apache-2.0": (_APACHE_HEADER, ()),
    "GPL-3.0-or-later": (_GNU_HEADER.format(name="GNU General Public License"), ()),
    "LGPL-3.0-or-later": (
        _GNU_HEADER.format(name="GNU Lesser General Public License"),
        (),
    ),
    "AGPL-3.0-or-later": (
        _GNU_HEADER.format(name="GNU Affero General Public License"),
        (),
    ),
    "MPL-2.0": (_MOZILLA_HEADER, ()),
}

# Precomputed ``catalogue_digests`` output for published licences too long to embed: id, canonical length,
# prefix and digest. Licences with a "how to apply" appendix are listed twice, without and with it.
_PUBLISHED_DIGESTS = """
Apache-2.0         7428 apachelicensever e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa
Apache-2.0         8273 apachelicensever f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2
Artistic-1.0-Perl  4832 theartisticlicen e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c
CC0-1.0            5589 creativecommonsl f4f76c8c2fd605d5a8b4fa44eb8d0716159bc5d353ab92d6481e930f99f7f38d
GFDL-1.2-only     16243 gnufreedocumenta 7f680bb30ce988da72d9c640b90bd38caa0beddc54d0cf6a194b13ba1514ff1b
GFDL-1.3-only     18258 gnufreedocumenta 400b9f45d5fcf25d60d6e3941e0d1075bdee475eca6d07237e613e4b00438c87
GPL-1.0-only       7753 gnugeneralpublic b22d0014afa3d8206ec00cbd7a0f9e8e23f9791a5f46503216030214cb375911
GPL-1.0-only       9624 gnugeneralpublic 8d7b6513ec44fe18503ceaeebd256daabb73f38e97cbff7b4820175996051597
GPL-2.0-only      11955 gnugeneralpublic 3f4f55ef8c3c9732171ec35fe19de593a34a9657aabe4e69a32242e85e18b370
GPL-2.0-only      14116 gnugeneralpublic 5fc8d1eb79e6808272a01e6e9ae6b8d734050881e58db56a51c96db3926d9367
GPL-3.0-only      25627 gnugeneralpublic 738df34e2c8313007e67a213ce17c5f623a2c4da84f673c2cc306f21c5bfd593
GPL-3.0-only      27620 gnugeneralpublic 3e5c1b3c1d71807cd53cebdb49dc5a8b1338d829bb2d0ca3b6d77ca29778e8d4
LGPL-2.0-only     18379 gnulibrarygenera 8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674
LGPL-2.0-only     19844 gnulibrarygenera e43923c76919f9b75b46bcc51c06a20dee05448dcf544403007b9fcfb282e09f
LGPL-2.1-only     19266 gnulessergeneral 0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9
LGPL-2.1-only     20729 gnulessergeneral 4e1e3e9cd73c69530de9be8b40e9c7cd22f65a2c41687179891e336be3b83495
LGPL-3.0-only      5854 gnulessergeneral a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98
MPL-1.1           18645 mozillapubliclic 53c8158fd9e5836e06dd3720254f8992253d1b60fdcc6326be976d618adef4f3
MPL-2.0           11895 mozillapubliclic 8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d
"""

# Creative Commons licence terms and their valid combinations.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CREATIVE_COMMONS_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

_NOTICE_SUBJECTS = (
    "",
    *(f"This {noun} is " for noun in ("work", "project", "software", "code")),
)
_NOTICE_TEMPLATES = (
    "License: {}",
    *(
        f"{subject}{verb} under {article}{{}}"
        for subject in _NOTICE_SUBJECTS
        for verb in ("licensed", "released", "distributed")
        for article in ("", "a ", "the ", "the terms of the ")
    ),
)


def _license_aliases() -> Iterator[tuple[str, tuple[str, ...]]]:
    """Yield each SPDX id with the aliases used for it in licence notices."""
    for spdx_id in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Zlib"):
        yield spdx_id, (spdx_id, f"{spdx_id} License")
    yield "Unlicense", ("Unlicense",)
    yield "Apache-2.0", (
        "Apache 2.0",
        "Apache 2.0 License",
        "Apache License 2.0",
        "Apache License, Version 2.0",
    )
    yield "MPL-2.0", (
        "MPL 2.0",
        "Mozilla Public License 2.0",
        "Mozilla Public License, Version 2.0",
    )
    for acronym, variant, major in (
        ("GPL", "", 2),
        ("GPL", "", 3),
        ("LGPL", "Lesser", 3),
        ("AGPL", "Affero", 3),
    ):
        titles = [
            f"GNU {variant} General Public License {version}"
            for version in (f"version {major}", f"v{major}.0")
        ]
        yield f"{acronym}-{major}.0-only", (
            f"{acronym} {major}.0",
            f"{acronym}v{major}",
            *titles,
        )
    yield "CC0-1.0", ("CC0", "CC0 1.0", "CC0 1.0 Universal")
    for variant in _CREATIVE_COMMONS_VARIANTS:
        terms = "-".join(_CREATIVE_COMMONS_TERMS[term] for term in variant.split("-"))
        yield f"CC-{variant}-3.0", (f"CC {variant} 3.0",)
        yield f"CC-{variant}-4.0", (
            f"CC {variant} 4.0",
            f"Creative Commons {terms} 4.0 International License",
        )


def known_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(spdx_id, text)`` for every variant of the built-in licence texts, headers and notices."""
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."
    for spdx_id, (text, titles) in _TEXTS.items():
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        for title in ("", *titles, *(f"The {title}" for title in titles)):
            for rights_notice in ("", "All rights reserved."):
                yield spdx_id, f"{title}\n{rights_notice}{text}"
    for spdx_id, aliases in _license_aliases():
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        yield from (
            (spdx_id, template.format(alias))
            for alias in aliases
            for template in _NOTICE_TEMPLATES
        )


def published_digests() -> Iterator[tuple[str, int, str, str]]:
    """Yield the SPDX id, canonical length, prefix and digest of each long licence text."""
    for line in _PUBLISHED_DIGESTS.strip().splitlines():
        spdx_id, length, prefix, digest = line.split()
        yield spdx_id, int(length), prefix, digest
