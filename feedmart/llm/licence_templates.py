"""Built-in licence templates: the names, standard notices and full texts of common licences."""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

# Maps each SPDX identifier to the names used for it in notices and title lines.
_LICENCE_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL v3"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International", "CC BY 4.0"],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International",
        "CC BY-NC 4.0",
    ],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
        "CC BY-NC-SA 4.0",
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International",
        "CC BY-ND 4.0",
    ],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International",
        "CC BY-SA 4.0",
    ],
    "CC0-1.0": ["Creative Commons CC0 1.0 Universal"],
    "EPL-2.0": ["Eclipse Public License, version 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL v3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPL v2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL v3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "Unlicense": ["Unlicense"],
}

_BSD_TERMS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution. {endorsement}
    This software is provided by the copyright holders and contributors "as is" and any express or implied
    warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
    particular purpose are disclaimed.
"""
_BSD_ENDORSEMENT_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.
"""
_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the GNU {family}
    General Public License as published by the Free Software Foundation, either version {version} of the License,
    or (at your option) any later version.
"""

# The grant clause or standard header of each licence.
_LICENCE_NOTICES = {
    "AGPL-3.0": _GNU_HEADER.format(family="Affero", version="3"),
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "as is" basis, without warranties or conditions
        of any kind, either express or implied. See the License for the specific language governing permissions and
        limitations under the License.
    """,
    "BSD-2-Clause": _BSD_TERMS.format(endorsement=""),
    "BSD-3-Clause": _BSD_TERMS.format(endorsement=_BSD_ENDORSEMENT_CLAUSE),
    "GPL-2.0": _GNU_HEADER.format(family="", version="2"),
    "GPL-3.0": _GNU_HEADER.format(family="", version="3"),
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
        The software is provided "as is" and the author disclaims all warranties with regard to this software
        including all implied warranties of merchantability and fitness.
    """,
    "LGPL-2.1": _GNU_HEADER.format(family="Lesser", version="2.1"),
    "LGPL-3.0": _GNU_HEADER.format(family="Lesser", version="3"),
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of
        the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software. The software is provided "as is", without warranty of any kind.
    """,
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
    """,
    "Unlicense": """
        This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.
    """,
}

_BSD_DISCLAIMER = """
    In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental, special,
    exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or services;
    loss of use, data, or profits; or business interruption) however caused and on any theory of liability, whether
    in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the use of
    this software, even if advised of the possibility of such damage.
"""

# Appended to the notice to form the full text of a short licence. Long licences are loaded from files named by SPDX id.
_LICENCE_DISCLAIMERS = {
    "BSD-2-Clause": _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_DISCLAIMER,
    "ISC": """
        In no event shall the author be liable for any special, direct, indirect, or consequential damages or any
        damages whatsoever resulting from loss of use, data or profits, whether in an action of contract, negligence
        or other tortious action, arising out of or in connection with the use or performance of this software.
    """,
    "MIT": """
        express or implied, including but not limited to the warranties of merchantability, fitness for a particular
        purpose and noninfringement. In no event shall the authors or copyright holders be liable for any claim,
        damages or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in
        connection with the software or the use or other dealings in the software.
    """,
    "Unlicense": """
        In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all
        copyright interest in the software to the public domain. We make this dedication for the benefit of the
        public at large and to the detriment of our heirs and successors. We intend this dedication to be an overt
        act of relinquishment in perpetuity of all present and future rights to this software under copyright law.
        The software is provided "as is", without warranty of any kind, express or implied, including but not
        limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no
        event shall the authors be liable for any claim, damages or other liability, whether in an action of
        contract, tort or otherwise, arising from, out of or in connection with the software or the use or other
        dealings in the software. For more information, please refer to <https://unlicense.org>
    """,
}
_LICENCE_TEXTS_DIR = Path(__file__).with_name("licence_texts")

# The AGPL shares its other terms with GPL-3.0 and would be misclassified as that without its own full-text template.
_AFFERO_PREAMBLE = """
    GNU Affero General Public License, Version 3, 19 November 2007. The GNU Affero General Public License is a free,
    copyleft license for software and other kinds of works, specifically designed to ensure cooperation with the
    community in the case of network server software.

    A secondary benefit of defending all users' freedom is that improvements made in alternate versions of the
    program, if they receive widespread use, become available for other developers to incorporate. Many developers
    of free software are heartened and encouraged by the resulting cooperation. However, in the case of software
    used on network servers, this result may fail to come about. The GNU General Public License permits making a
    modified version and letting the public access it on a server without ever releasing its source code to the
    public.

    The GNU Affero General Public License is designed specifically to ensure that, in such cases, the modified
    source code becomes available to the community. It requires the operator of a network server to provide the
    source code of the modified version running there to the users of that server. Therefore, public use of a
    modified version, on a publicly accessible server, gives the public access to the source code of the modified
    version.

    An older license, called the Affero General Public License and published by Affero, was designed to accomplish
    similar goals. This is a different license, not a version of the Affero GPL, but Affero has released a new
    version of the Affero GPL which permits relicensing under this license.
"""
_AFFERO_SECTION = """
    13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of
    this License, if you modify the Program, your modified version must prominently offer all users interacting with
    it remotely through a computer network (if your version supports such interaction) an opportunity to receive the
    Corresponding Source of your version by providing access to the Corresponding Source from a network server at no
    charge, through some standard or customary means of facilitating copying of software. This Corresponding Source
    shall include the Corresponding Source for any work covered by version 3 of the GNU General Public License that
    is incorporated pursuant to the following paragraph.
"""

# Label for a notice that grants no rights. Many open licences start with the same words, so any other match wins.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def load_builtin_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as `licence` and `text` rows, with multiple templates per licence."""
    templates = [
        *_LICENCE_NOTICES.items(),
        (ALL_RIGHTS_RESERVED, "Copyright (c). All rights reserved."),
    ]
    templates += _load_full_texts().items()
    for licence, names in _LICENCE_NAMES.items():
        templates.append((licence, f"SPDX-License-Identifier: {licence}"))
        templates += [
            (licence, f"{prefix}{name}")
            for name in names
            for prefix in ("", "Licensed under the ")
        ]
    templates_json = lit(
        json.dumps([{"licence": licence, "text": text} for licence, text in templates])
    )
    return spark.range(1).select(
        inline(
            from_json(templates_json, "array<struct<licence: string, text: string>>")
        )
    )


def _load_full_texts() -> dict[str, str]:
    texts = {
        licence: _LICENCE_NOTICES[licence].rstrip() + disclaimer
        for licence, disclaimer in _LICENCE_DISCLAIMERS.items()
    }
    texts |= {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(_LICENCE_TEXTS_DIR.glob("*.txt"))
    }
    return texts | {"AGPL-3.0": _approximate_agpl_text(texts["GPL-3.0"])}


def _approximate_agpl_text(gpl_text: str) -> str:
    """Derive an approximate AGPL text from the GPL text. It is for matching only and is not the verbatim licence."""
    shared_terms = gpl_text[
        gpl_text.index("The precise terms and conditions") : gpl_text.index(
            "If the program does terminal interaction"
        )
    ]
    agpl_terms = shared_terms.replace("GNU General", "GNU Affero General")
    return _AFFERO_PREAMBLE + agpl_terms.replace(
        "13. Use with the GNU Affero General Public License.", _AFFERO_SECTION
    )
