"""Templates for license names and standard license notices."""

from __future__ import annotations

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """License text that maps to ``label``. Phrases in square brackets must match word for word."""

    name: str
    label: str
    text: str

    @property
    def key_phrases(self) -> list[str]:
        """The bracketed phrases required for a match."""
        return re.findall(r"\[(.*?)\]", self.text)


# Name-only mentions of three license families.
MENTIONS = (
    Template("mit-name", "mit", "[MIT License]"),
    Template("apache-name", "apache", "[Apache License]"),
    Template("gpl-name", "gpl", "[General Public License]"),
)

_GNU = {
    "gpl-2.0": ("GNU General Public License", "version 2"),
    "gpl-3.0": ("GNU General Public License", "version 3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "version 2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "version 3"),
    "agpl-3.0": ("GNU Affero General Public License", "version 3"),
}
_CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# Grant clauses and notices, as published by the license stewards.
NOTICES = (
    Template(
        "mit-grant",
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "[without restriction], including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template("apache-2.0-name", "apache-2.0", "[Apache License], Version [2.0]"),
    Template("apache-2.0-short", "apache-2.0", "[Apache License 2.0]"),
    Template(
        "bsd-grant",
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    Template(
        "isc-grant",
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee is hereby granted], provided that the above copyright notice and "
        "this permission notice appear in all copies",
    ),
    Template(
        "mpl-2.0-notice",
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    Template(
        "unlicense-notice",
        "unlicense",
        "This is free and [unencumbered software] released into the [public domain]",
    ),
    Template("cc0-name", "cc0-1.0", "[CC0 1.0]"),
    Template("rights-reserved", "all-rights-reserved", "[All rights reserved]"),
    *(
        Template(f"{label}-name", label, f"[{name}, {version}]")
        for label, (name, version) in _GNU.items()
    ),
    *(
        Template(
            f"{label}-notice",
            label,
            "is free software: you can redistribute it and/or modify it under the terms of the "
            f"[{name}] as published by the Free Software Foundation, either [{version}] of the "
            "License, or (at your option) any later version",
        )
        for label, (name, version) in _GNU.items()
    ),
    *(
        Template(f"{code}-short", f"{code}-4.0", f"[{code} 4.0]")
        for code in _CREATIVE_COMMONS
    ),
    *(
        Template(f"{code}-name", f"{code}-4.0", f"[Creative Commons {terms} 4.0]")
        for code, terms in _CREATIVE_COMMONS.items()
    ),
    *(
        Template(f"{label}-spdx", label, f"[SPDX-License-Identifier: {label}]")
        for label in ("mit", "apache-2.0", "bsd", "isc", "mpl-2.0", "unlicense", *_GNU)
    ),
)

TEMPLATES = MENTIONS + NOTICES
