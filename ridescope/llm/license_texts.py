"""Licence templates: short notices, standard headers and full texts, by licence identifier."""

from __future__ import annotations

import pkgutil

#: Full names of licences that notices refer to.
NAMES = {
    "MIT": "MIT License",
    "Apache-2.0": "Apache License, Version 2.0",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "MPL-2.0": "Mozilla Public License, version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "ISC": "ISC License",
    "CC0-1.0": "CC0 1.0 Universal",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-ND-4.0": "CC BY-ND 4.0",
    "CC-BY-NC-SA-4.0": "CC BY-NC-SA 4.0",
    "CC-BY-NC-ND-4.0": "CC BY-NC-ND 4.0",
}
#: Other names that notices use.
SHORT_NAMES = {
    "Apache-2.0": ("Apache License 2.0", "Apache 2.0 License", "Apache License v2.0"),
    "GPL-2.0": ("GNU General Public License v2", "GNU General Public License v2.0", "GNU GPL v2", "GNU GPLv2"),
    "GPL-3.0": ("GNU General Public License v3", "GNU General Public License v3.0", "GNU GPL v3", "GNU GPLv3"),
    "LGPL-2.1": ("GNU Lesser General Public License v2.1", "GNU LGPL v2.1", "GNU LGPLv2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License v3", "GNU Lesser General Public License v3.0", "GNU LGPL v3", "GNU LGPLv3"),
    "AGPL-3.0": ("GNU Affero General Public License v3", "GNU Affero General Public License v3.0", "GNU AGPL v3", "GNU AGPLv3"),
    "MPL-2.0": ("Mozilla Public License 2.0", "MPL 2.0"),
}
#: Sentences that put a work under a licence.
NOTICES = ("Licensed under the {}", "Licensed under {}", "Released under the {}", "This work is licensed under the {}")

WITHOUT_WARRANTY = (
    'IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
    "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS "
    "BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF "
    "OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
REDISTRIBUTION = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution. ")
NO_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission. ")
DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT '
    "NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE "
    "COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES "
    "(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
    "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) "
    "ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")

GNU_HEADER = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software "
    "Foundation, either version {} of the License, or (at your option) any later version.")
CC_HEADER = (
    "This work is licensed under the Creative Commons {} 4.0 International License. To view a copy of this license, visit "
    "http://creativecommons.org/licenses/{}/4.0/")
#: Elements of the Creative Commons licences beside attribution.
CC_ELEMENTS = {"SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}


def cc_elements(name: str) -> list[str]:
    return name.split("-")[2:-1]


def cc_title(name: str) -> str:
    return "-".join(["Attribution", *map(CC_ELEMENTS.get, cc_elements(name))])


#: What stands at the head of files under a licence.
HEADERS = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or "
        'agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License."),
    "GPL-2.0": GNU_HEADER.format("program", "General Public License", "2"),
    "GPL-3.0": GNU_HEADER.format("program", "General Public License", "3"),
    "LGPL-2.1": GNU_HEADER.format("library", "Lesser General Public License", "2.1"),
    "LGPL-3.0": GNU_HEADER.format("program", "Lesser General Public License", "3"),
    "AGPL-3.0": GNU_HEADER.format("program", "Affero General Public License", "3"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    "CC0-1.0": (
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this "
        "software to the public domain worldwide. This software is distributed without any warranty."),
    **{name: CC_HEADER.format(cc_title(name), "-".join(["by", *cc_elements(name)]).lower()) for name in NAMES if name.startswith("CC-")},
}


def stored(name: str) -> str:
    """A licence text that is a file of this package, on one line."""
    return " ".join(pkgutil.get_data(__package__, f"license_files/{name}.txt").decode().split())


def edited(text: str, *changes: tuple[str, str]) -> str:
    for old, new in changes:
        if old not in text:
            raise ValueError(f"the licence text has no passage {old!r}")
        text = text.replace(old, new)
    return text


def gnu_terms() -> str:
    """The terms of the GPL 3. Without its preamble they compare equally well with those of the Affero GPL."""
    text = stored("GPL-3.0")
    return text[text.index("TERMS AND CONDITIONS"):text.index("END OF TERMS AND CONDITIONS")]


def affero_terms() -> str:
    """The terms of the Affero GPL, which are those of the GPL 3 but for section 13 and the name."""
    text = gnu_terms()
    start, end = text.index("13. Use with the GNU Affero"), text.index("14. Revised Versions")
    renamed = [part.replace("GNU General Public License", "GNU Affero General Public License") for part in (text[:start], text[end:])]
    return (
        "13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of this License, if "
        "you modify the Program, your modified version must prominently offer all users interacting with it remotely through a computer "
        "network (if your version supports such interaction) an opportunity to receive the Corresponding Source of your version by "
        "providing access to the Corresponding Source from a network server at no charge, through some standard or customary means of "
        "facilitating copying of software. This Corresponding Source shall include the Corresponding Source for any work covered by version "
        "3 of the GNU General Public License that is incorporated pursuant to the following paragraph. Notwithstanding any other provision "
        "of this License, you have permission to link or combine any covered work with a work licensed under version 3 of the GNU General "
        "Public License into a single combined work, and to convey the resulting work. The terms of this License will continue to apply to "
        "the part which is the covered work, but the work with which it is combined will remain governed by version 3 of the GNU General "
        "Public License. ").join(renamed)


def creative_commons(name: str) -> str:
    """A Creative Commons licence: the attribution licence with the clauses that its other elements add."""
    text, elements = stored("CC-BY-4.0"), cc_elements(name)
    if not elements:
        return text
    text = edited(text, ("Creative Commons Attribution 4.0", f"Creative Commons {cc_title(name)} 4.0"))
    if "NC" in elements:
        text = edited(
            text, ("in whole or in part; and", "in whole or in part, for NonCommercial purposes only; and"),
            ("and Share Adapted Material.", "and Share Adapted Material for NonCommercial purposes only."),
            ("right to collect such royalties.",
             "right to collect such royalties, including when the Licensed Material is used other than for NonCommercial purposes."),
            ("portion of the contents of the database;", "portion of the contents of the database for NonCommercial purposes only;"),
            ("i. Share means",
             "i. NonCommercial means not primarily intended for or directed towards commercial advantage or monetary compensation. For "
             "purposes of this Public License, the exchange of the Licensed Material for other material subject to Copyright and Similar "
             "Rights by digital file-sharing or similar means is NonCommercial provided there is no payment of monetary compensation in "
             "connection with the exchange. j. Share means"))
    if "SA" in elements:
        text = edited(
            text, ("e. Exceptions and Limitations means",
                   f"e. {'-'.join(['BY', *elements])} Compatible License means a license listed at creativecommons.org/compatiblelicenses, "
                   "approved by Creative Commons as essentially the equivalent of this Public License. f. License Elements means the license "
                   "attributes listed in the name of a Creative Commons Public License. The License Elements of this Public License are "
                   f"{' and '.join(cc_title(name).split('-'))}. g. Exceptions and Limitations means"),
            ("b. No downstream restrictions.",
             "b. Additional offer from the Licensor -- Adapted Material. Every recipient of Adapted Material from You automatically receives "
             "an offer from the Licensor to exercise the Licensed Rights in the Adapted Material under the conditions of the Adapter's "
             "License You apply. c. No downstream restrictions."),
            ("4. If You Share Adapted Material You produce, the Adapter's License You apply must not prevent recipients of the Adapted "
             "Material from complying with this Public License.",
             "b. ShareAlike. In addition to the conditions in Section 3(a), if You Share Adapted Material You produce, the following conditions "
             "also apply. 1. The Adapter's License You apply must be a Creative Commons license with the same License Elements, this version "
             f"or later, or a {'-'.join(['BY', *elements])} Compatible License. 2. You must include the text of, or the URI or hyperlink to, the "
             "Adapter's License You apply. You may satisfy this condition in any reasonable manner based on the medium, means, and context in "
             "which You Share Adapted Material. 3. You may not offer or impose any additional or different terms or conditions on, or apply any "
             "Effective Technological Measures to, Adapted Material that restrict exercise of the rights granted under the Adapter's License "
             "You apply."))
    if "ND" in elements:
        text = edited(
            text, ("produce, reproduce, and Share Adapted Material", "produce and reproduce, but not Share, Adapted Material"),
            ("b. Adapter's License means the license You apply to Your Copyright and Similar Rights in Your contributions to Adapted Material "
             "in accordance with the terms and conditions of this Public License. ", ""),
            ("If You Share the Licensed Material (including in modified form), You must", "If You Share the Licensed Material, You must"),
            ("hyperlink to, this Public License.",
             "hyperlink to, this Public License. For the avoidance of doubt, You do not have permission under this Public License to Share "
             "Adapted Material."),
            ("4. If You Share Adapted Material You produce, the Adapter's License You apply must not prevent recipients of the Adapted "
             "Material from complying with this Public License. ", ""),
            ("portion of the contents of the database" + (" for NonCommercial purposes only;" if "NC" in elements else ";"),
             "portion of the contents of the database" + (" for NonCommercial purposes only" if "NC" in elements else "")
             + ", provided You do not Share Adapted Material;"))
    return text


FULL_TEXTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice "
        "shall be included in all copies or substantial portions of the Software. THE SOFTWARE " + WITHOUT_WARRANTY),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "
        '"AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF '
        "MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES "
        "OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER "
        "TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."),
    "BSD-2-Clause": REDISTRIBUTION + DISCLAIMER,
    "BSD-3-Clause": REDISTRIBUTION + NO_ENDORSEMENT + DISCLAIMER,
    **{name: stored(name) for name in ("Apache-2.0", "GPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0")},
    "GPL-3.0": gnu_terms(),
    "AGPL-3.0": affero_terms(),
    **{name: creative_commons(name) for name in NAMES if name.startswith("CC-")},
}


def templates() -> list[tuple[str, str]]:
    """All templates as (licence identifier, text)."""
    titles = [(name, title) for name, first in NAMES.items() for title in (first, *SHORT_NAMES.get(name, ()))]
    notices = [(name, notice.format(title)) for name, title in titles for notice in NOTICES]
    notices += [(name, f"Licensed under a Creative Commons {cc_title(name)} 4.0 International License") for name in NAMES if name.startswith("CC-")]
    identifiers = [(name, f"SPDX-License-Identifier: {name}") for name in NAMES]
    return [*notices, *identifiers, *HEADERS.items(), *FULL_TEXTS.items()]
