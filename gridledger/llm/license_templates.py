"""Default licence templates: short notices, distinctive clauses and full licence texts, keyed by SPDX identifier."""

from importlib.resources import files

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# The names used for each licence in one-line notices.
_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero Public Domain Dedication"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
}

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. {endorsement} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS
OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED."""

_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

# The standard header of each licence, or the grant clauses for licences that are usually quoted in full.
_CLAUSES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE
IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE.""",
    "BSD-2-Clause": _BSD_TERMS.format(endorsement=""),
    "BSD-3-Clause": _BSD_TERMS.format(endorsement=_NO_ENDORSEMENT),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "GPL-2.0": _GNU_HEADER.format(name="GNU General Public License", version="2"),
    "GPL-3.0": _GNU_HEADER.format(name="GNU General Public License", version="3"),
    "LGPL-2.1": _GNU_HEADER.format(
        name="GNU Lesser General Public License", version="2.1"
    ),
    "LGPL-3.0": _GNU_HEADER.format(
        name="GNU Lesser General Public License", version="3"
    ),
    "AGPL-3.0": _GNU_HEADER.format(
        name="GNU Affero General Public License", version="3"
    ),
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means.""",
}

_FULL_TEXTS = {
    licence: (files("gridledger.llm") / "license_texts" / f"{licence}.txt").read_text(
        encoding="utf-8"
    )
    for licence in (
        "Apache-2.0",
        "MPL-2.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "CC0-1.0",
    )
}

_NETWORK_CLAUSE = """13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other
provision of this License, if you modify the Program, your modified version must prominently offer all users
interacting with it remotely through a computer network (if your version supports such interaction) an opportunity to
receive the Corresponding Source of your version by providing access to the Corresponding Source from a network server
at no charge, through some standard or customary means of facilitating copying of software."""

# The AGPL repeats the GPL terms under its own name and adds a clause. Without this it would be misclassified as GPL.
_AFFERO_TERMS = (
    " ".join(_FULL_TEXTS["GPL-3.0"].partition("TERMS AND CONDITIONS")[2].split())
    .replace("GNU General", "GNU Affero General")
    .replace("13. Use with the GNU Affero General Public License.", _NETWORK_CLAUSE)
)

DEFAULT_TEMPLATES = (
    *(
        (licence, f"Licensed under the {name}")
        for licence, names in _NAMES.items()
        for name in names
    ),
    *((licence, f"SPDX-License-Identifier: {licence}") for licence in _NAMES),
    *_FULL_TEXTS.items(),
    ("AGPL-3.0", _AFFERO_TERMS),
    *_CLAUSES.items(),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
)

# Phrases that identify a licence when it is quoted in full without a title.
_KEY_PHRASES = {
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining"],
    "ISC": ["Permission to use, copy, modify"],
    "BSD-2-Clause": ["Redistribution and use in source and binary forms"],
    "BSD-3-Clause": ["endorse or promote"],
    "Unlicense": ["free and unencumbered software"],
}

DEFAULT_NAMES = {
    **{
        licence: (licence, *names, *_KEY_PHRASES.get(licence, ()))
        for licence, names in _NAMES.items()
    },
    ALL_RIGHTS_RESERVED: ("All rights reserved",),
}
