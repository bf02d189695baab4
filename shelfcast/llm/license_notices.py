"""Text of common license notices, each paired with its license label.

A template of up to seven words matches only if all its bigrams are present, so license names that differ by one word
are kept within that length. Longer templates match approximately, so their close variants must be listed as well.
"""

# Phrases that identify a license unambiguously when their words appear consecutively.
PHRASES = (
    ("mit", "under the MIT license"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)

_LICENSE_NAMES = (
    ("agpl-3", "GNU Affero General Public License, version 3"),
    ("all-rights-reserved", "All rights reserved."),
    ("apache-2", "Apache License, Version 2.0"),
    ("apache-2", "Apache License 2.0"),
    ("cc0", "CC0 1.0"),
    ("lgpl", "GNU Lesser General Public License"),
    ("lgpl", "GNU Library General Public License"),
    ("mit", "terms of the MIT License"),
    ("mpl-2", "Mozilla Public License, version 2.0"),
    *[
        (f"gpl-{n}", f"GNU General Public License {prefix}{n}")
        for n in (1, 2, 3)
        for prefix in ("version ", "v")
    ],
)

# SPDX identifier for each label.
_SPDX_IDENTIFIERS = {
    "agpl-3": "AGPL-3.0",
    "apache-2": "Apache-2.0",
    "bsd-2": "BSD-2-Clause",
    "bsd-3": "BSD-3-Clause",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "isc": "ISC",
    "lgpl": "LGPL",
    "mit": "MIT",
    "mpl-2": "MPL-2.0",
    "unlicense": "Unlicense",
}

# Creative Commons licenses, labelled by short name, and their citation formats.
_CC_LICENSES = {
    "cc-by": "Attribution",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-sa": "Attribution-ShareAlike",
}
_CC_CITATIONS = (
    "Licensed under {short}",
    *[
        f"{name} {suffix}"
        for name in ("{short}", "Creative Commons {long}")
        for suffix in ("license", "2.0", "3.0", "4.0")
    ],
)

# The standard GNU grant sentence and the licenses that use it.
_GNU_GRANT = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as "
    "published by the Free Software Foundation, either version {version} of the License"
)
_GNU_LICENSES = (
    ("agpl-3", "Affero General", "3"),
    ("gpl-1", "General", "1"),
    ("gpl-2", "General", "2"),
    ("gpl-3", "General", "3"),
    ("lgpl", "Lesser General", "2"),
    ("lgpl", "Lesser General", "2.1"),
    ("lgpl", "Lesser General", "3"),
    ("lgpl", "Library General", "2"),
)

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction'
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met"
)
_BSD_TWO_CLAUSES = (
    f"{_BSD_GRANT}: 1. Redistributions of source code must retain the above copyright notice, this list of conditions "
    "and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)

# Standard boilerplate used to apply each license to a work.
_PARAGRAPHS = (
    (
        "apache-2",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    ("bsd", _BSD_GRANT),
    ("bsd-2", f"{_BSD_TWO_CLAUSES} THIS SOFTWARE IS PROVIDED"),
    (
        "bsd-3",
        f"{_BSD_TWO_CLAUSES} 3. Neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written permission. THIS "
        "SOFTWARE IS PROVIDED",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    ("mit", _MIT_GRANT),
    (
        "mit",
        f"{_MIT_GRANT}, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do "
        "so, subject to the following conditions: The above copyright notice and this permission notice shall be "
        "included in all copies or substantial portions of the Software.",
    ),
    (
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = (
    *_LICENSE_NAMES,
    *_PARAGRAPHS,
    *[
        (label, f"SPDX-License-Identifier: {identifier}")
        for label, identifier in _SPDX_IDENTIFIERS.items()
    ],
    *[
        (label, _GNU_GRANT.format(kind=kind, version=version))
        for label, kind, version in _GNU_LICENSES
    ],
    *[
        (short, fmt.format(short=short, long=long))
        for short, long in _CC_LICENSES.items()
        for fmt in _CC_CITATIONS
    ],
    *[
        (short, f"Creative Commons {long}")
        for short, long in _CC_LICENSES.items()
        if short != "cc-by"
    ],
)
