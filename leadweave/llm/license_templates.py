"""Notices and characteristic clauses of common public licenses, keyed by SPDX identifier."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text used to detect a license. A license may have several templates."""

    license: str
    text: str


_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_GNU = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}
_LICENSE_TEXTS = {
    "LicenseRef-All-Rights-Reserved": ["All rights reserved"],
    "MIT": [
        "under the MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        """Unless required by applicable law or agreed to in writing, software distributed under the
        License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions
        and limitations under the License.""",
    ],
    "BSD-2-Clause": [
        "BSD 2-Clause License",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
    ],
    "BSD-3-Clause": [
        "BSD 3-Clause License",
        """nor the names of its contributors may be used to endorse or promote products derived from
        this software without specific prior written permission""",
    ],
    "ISC": [
        "under the ISC License",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ],
    "MPL-2.0": ["Mozilla Public License Version 2.0", "Mozilla Public License, v. 2.0"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    **{
        f"CC-{code}-4.0": [f"CC {code} 4.0", f"Creative Commons {title} 4.0"]
        for code, title in _CREATIVE_COMMONS.items()
    },
    **{
        spdx_id: [
            f"GNU {kind} Public License, version {version}",
            f"""under the terms of the GNU {kind} Public License as published by the Free Software
            Foundation, either version {version} of the License""",
        ]
        for spdx_id, (kind, version) in _GNU.items()
    },
}

TEMPLATES = tuple(
    Template(spdx_id, text)
    for spdx_id, texts in _LICENSE_TEXTS.items()
    for text in texts
)
