"""Built-in license templates: full texts, standard headers and one-line notices."""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files
from itertools import product

# License texts and headers as published by their license stewards.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

LICENSE_TEXTS = {
    "MIT": MIT,
    "ISC": ISC,
    "BSD-2-Clause": f"{BSD_CONDITIONS}\n\n{BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{BSD_CONDITIONS}\n\n{BSD_NO_ENDORSEMENT}\n\n{BSD_DISCLAIMER}",
    "Apache-2.0": APACHE_HEADER,
    "GPL-2.0": GPL_HEADER.format(2),
    "GPL-3.0": GPL_HEADER.format(3),
    "MPL-2.0": MPL_HEADER,
}

# Full texts of the longer licenses, each in a file named after its SPDX identifier.
FULL_TEXTS_DIR = files("duewatch.llm") / "full_licenses"
# Copies of a license often end here, omitting the trailing usage instructions.
END_OF_TERMS_PATTERN = re.compile(
    r"END OF TERMS AND CONDITIONS|(?=For more information, please refer to)|\Z"
)

# SPDX identifier -> (license category, name, version).
LICENSES = {
    "MIT": ("permissive", "MIT License", ""),
    "ISC": ("permissive", "ISC License", ""),
    "BSD-2-Clause": ("permissive", "Simplified BSD License", ""),
    "BSD-3-Clause": ("permissive", "New BSD License", ""),
    "Apache-2.0": ("permissive", "Apache License", "2.0"),
    "MPL-2.0": ("copyleft", "Mozilla Public License", "2.0"),
    "GPL-2.0": ("copyleft", "GNU General Public License", "2.0"),
    "GPL-3.0": ("copyleft", "GNU General Public License", "3.0"),
    "LGPL-2.1": ("copyleft", "GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("copyleft", "GNU Lesser General Public License", "3.0"),
    "AGPL-3.0": ("copyleft", "GNU Affero General Public License", "3.0"),
    "Unlicense": ("public_domain", "Unlicense", ""),
    "CC0-1.0": ("public_domain", "Creative Commons Zero", "1.0"),
    "CC-BY-4.0": ("permissive", "Creative Commons Attribution", "4.0"),
    "CC-BY-SA-4.0": ("copyleft", "Creative Commons Attribution-ShareAlike", "4.0"),
    "CC-BY-ND-4.0": ("restricted", "Creative Commons Attribution-NoDerivatives", "4.0"),
    "CC-BY-NC-4.0": ("restricted", "Creative Commons Attribution-NonCommercial", "4.0"),
    "CC-BY-NC-SA-4.0": (
        "restricted",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "4.0",
    ),
    "CC-BY-NC-ND-4.0": (
        "restricted",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        "4.0",
    ),
}

NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
)
NOTICE_VERBS = ("licensed", "released", "distributed")
NOTICE_ARTICLES = ("", "a", "the", "the terms of the")


def iter_built_in_wordings() -> Iterator[tuple[str, str, str]]:
    """Yield (SPDX identifier, license category, text) for every built-in license template."""
    yield "LicenseRef-All-Rights-Reserved", "restricted", "All rights reserved."
    for identifier, (category, name, version) in LICENSES.items():
        aliases = [identifier, f"{identifier} License", f"{name} {version}"]
        if version:
            aliases += [
                f"{name} {prefix} {number}"
                for prefix in ("version", "v")
                for number in (version, version.removesuffix(".0"))
            ]
        if identifier.startswith("CC-"):
            aliases.append(f"{name} {version} International License")
        yield identifier, category, f"SPDX-License-Identifier: {identifier}"
        for subject, verb, article, alias in product(
            NOTICE_SUBJECTS, NOTICE_VERBS, NOTICE_ARTICLES, aliases
        ):
            yield identifier, category, f"{subject} {verb} under {article} {alias}."
        if identifier in LICENSE_TEXTS:
            for title in (
                "",
                f"{identifier} License",
                f"The {name}",
                f"The {name} ({identifier})",
            ):
                yield identifier, category, f"{title}\n\n{LICENSE_TEXTS[identifier]}"
        if (file := FULL_TEXTS_DIR / f"{identifier}.txt").is_file():
            text = file.read_text(encoding="utf-8")
            for variant in dict.fromkeys(
                [
                    text,
                    *[text[:end] for end in END_OF_TERMS_PATTERN.search(text).span()],
                ]
            ):
                yield identifier, category, variant
