"""Text templates for detecting common licenses, labeled by SPDX identifier.

Words in braces distinguish a license from similar ones, so all of them are required for a match.
"""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    license: str
    wording: str


# License names as they appear in one-line notices.
_LICENSE_NAMES = {
    "Apache-2.0": "the {Apache} License, Version {2}.0",
    "BSD-2-Clause": "the {BSD 2}-Clause License",
    "BSD-3-Clause": "the {BSD 3}-Clause License",
    "BSL-1.0": "the {Boost} Software License, Version 1.0",
    "CC0-1.0": "{CC0} 1.0",
    "EPL-2.0": "the {Eclipse} Public License, Version {2}.0",
    "ISC": "the {ISC} License",
    "MIT": "the {MIT} License",
    "MPL-2.0": "the {Mozilla} Public License, Version {2}.0",
}
_GNU_LICENSES = {
    "GPL-2.0": ("{GNU General} Public License", "{2}"),
    "GPL-3.0": ("{GNU General} Public License", "{3}"),
    "LGPL-2.1": ("{GNU Lesser} General Public License", "{2.1}"),
    "LGPL-3.0": ("{GNU Lesser} General Public License", "{3}"),
    "AGPL-3.0": ("{GNU Affero} General Public License", "{3}"),
}
_CREATIVE_COMMONS_TERMS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")

# Standard license texts and file headers, as published by the license stewards.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
"""
_BSD_2 = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
{endorse} or promote products derived from this software without specific prior written permission.
"""
_APACHE_HEADER = """
Licensed under the {Apache} License, Version {2}.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the %s as
published by the Free Software Foundation, either version %s of the License, or (at your option)
any later version.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2}.0. If a copy
of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_UNLICENSE = "This is free and {unencumbered} software released into the public domain."


def standard_templates() -> list[Template]:
    """Return templates for common license texts, headers and notices, and "All rights reserved"."""
    names = dict(_LICENSE_NAMES)
    for spdx, (name, version) in _GNU_LICENSES.items():
        names[spdx] = f"the {name}, version {version}"
    for terms in _CREATIVE_COMMONS_TERMS:
        for version in _CREATIVE_COMMONS_VERSIONS:
            names[f"CC-{terms}-{version}"] = f"{{CC {terms} {version}}}"
    return [
        Template("MIT", _MIT),
        Template("ISC", _ISC),
        Template("BSD-2-Clause", _BSD_2),
        Template("BSD-3-Clause", _BSD_2 + _BSD_THIRD_CLAUSE),
        Template("Apache-2.0", _APACHE_HEADER),
        Template("MPL-2.0", _MOZILLA_HEADER),
        Template("Unlicense", _UNLICENSE),
        Template("LicenseRef-All-Rights-Reserved", "{All rights reserved}"),
        *[
            Template(spdx, _GNU_HEADER % format_args)
            for spdx, format_args in _GNU_LICENSES.items()
        ],
        *[
            Template(spdx, f"{verb} under {name}")
            for spdx, name in names.items()
            for verb in ("Licensed", "Released")
        ],
    ]
