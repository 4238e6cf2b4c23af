"""Text templates for detecting common licenses, labeled with their SPDX identifiers."""

from collections.abc import Iterator
from typing import NamedTuple


class Template(NamedTuple):
    """One variant of a license text or license notice.

    ``required`` lists the phrases that distinguish it from similar licenses and must appear in any match.
    """

    license: str
    text: str
    required: tuple[str, ...] = ()


# Building blocks for one-line notices such as "licensed under <name>".
_NOTICE_VERBS = ("licensed", "released", "distributed", "published", "available")
_LICENSE_NAMES = {
    "MIT": "the MIT License",
    "ISC": "the ISC License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "MPL-2.0": "the Mozilla Public License 2.0",
    "CC0-1.0": "CC0 1.0",
}
_GNU_KINDS = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
_GNU_VERSIONS = {
    "GPL-2.0": "2",
    "GPL-3.0": "3",
    "LGPL-2.1": "2.1",
    "LGPL-3.0": "3",
    "AGPL-3.0": "3",
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("3.0", "4.0")

# Grant clauses from the license texts and their standard file headers.
_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_3 = f"""{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU {} Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version."""
_LICENSE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
    or without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
    this file except in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_2,
    "BSD-3-Clause": _BSD_3,
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
    If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}
# Phrases that distinguish a license from its other versions, or from a variant that omits one condition.
_REQUIRED_PHRASES = {
    "MIT": ("permission notice shall be included",),
    "ISC": ("permission notice appear",),
    "Apache-2.0": ("Version 2.0",),
    "BSD-3-Clause": ("endorse or promote",),
    "MPL-2.0": ("v. 2.0",),
}


def _creative_commons_names() -> list[tuple[str, str]]:
    return [
        (f"CC-{kind}-{version}", f"{name} {version}")
        for kind in _CC_KINDS
        for terms in ["-".join(_CC_TERMS[term] for term in kind.split("-"))]
        for name in (
            f"CC {kind}",
            f"a Creative Commons {terms}",
            f"the Creative Commons {terms}",
        )
        for version in _CC_VERSIONS
    ]


def _gnu_names() -> Iterator[tuple[str, str]]:
    for spdx_id, version in _GNU_VERSIONS.items():
        acronym = spdx_id.partition("-")[0]
        title = f"the GNU {_GNU_KINDS[acronym]} Public License"
        for name in (
            f"{title}, version ",
            f"{title} v",
            f"the GNU {acronym} v",
            f"the {acronym}v",
        ):
            yield spdx_id, f"{name}{version}"
            yield f"{spdx_id}-or-later", f"{name}{version} or later"


def _gnu_headers() -> Iterator[Template]:
    for spdx_id, version in _GNU_VERSIONS.items():
        kind = _GNU_KINDS[spdx_id.partition("-")[0]]
        required = f"GNU {kind}", f"version {version}", "later version"
        yield Template(f"{spdx_id}-or-later", _GNU.format(kind, version), required)


_NOTICE_NAMES = (*_LICENSE_NAMES.items(), *_gnu_names(), *_creative_commons_names())
_SPDX_IDENTIFIERS = (
    *dict(_NOTICE_NAMES),
    *(f"{spdx_id}-only" for spdx_id in _GNU_VERSIONS),
    "Unlicense",
)

COMMON_LICENSES = (
    *(
        Template(spdx_id, text, _REQUIRED_PHRASES.get(spdx_id, ()))
        for spdx_id, text in _LICENSE_TEXTS.items()
    ),
    *_gnu_headers(),
    *(
        Template(spdx_id, f"{verb} under {name}", (name,))
        for spdx_id, name in _NOTICE_NAMES
        for verb in _NOTICE_VERBS
    ),
    *(
        Template(
            spdx_id, f"SPDX-License-Identifier: {spdx_id}", (f"Identifier: {spdx_id}",)
        )
        for spdx_id in _SPDX_IDENTIFIERS
    ),
)
