"""License notice templates used by the license scanner."""

import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

# A word is a run of ASCII letters, digits and non-ASCII characters. Only ASCII is case-folded.
WORD_PATTERN = "[a-zA-Z0-9\x80-\U0010ffff]+"


def split_words(text: str) -> list[str]:
    """Split text into words using the scanner's tokenization rules."""
    return re.findall(
        WORD_PATTERN, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


@dataclass(frozen=True)
class Template:
    """A notice template for the license ``label``. Square brackets mark required phrases."""

    label: str
    text: str

    def __post_init__(self) -> None:
        if not self.phrases or not all(words for _, words in self.phrases):
            raise ValueError(
                f"a template needs key phrases with words in them: {self.text!r}"
            )

    @property
    def words(self) -> list[str]:
        """Return the template's words in order."""
        return split_words(self.text)

    @property
    def phrases(self) -> list[tuple[int, list[str]]]:
        """Return the word offset and the words of each required phrase."""
        return [
            (len(split_words(self.text[: match.start()])), split_words(match[0]))
            for match in re.finditer(r"\[[^]]*]", self.text)
        ]


# The three most common license mentions. Each is a single phrase that must match word for word.
MENTIONS = (
    Template("mit", "[under the MIT license]"),
    Template("apache-2", "[Apache License, Version 2]"),
    Template("cc-by-nc", "[CC BY-NC]"),
)

# The standard wording of well-known license names, grants and file headers.
_GNU_HEADER = (
    "you can redistribute it and/or modify it under the terms of the [GNU {} Public License] as "
    "published by the Free Software Foundation, either [version {}] of the License"
)
_GNU_LICENCES = {
    "gpl-2": ("General", "2"),
    "gpl-3": ("General", "3"),
    "lgpl-2.1": ("Lesser General", "2.1"),
    "lgpl-3": ("Lesser General", "3"),
    "agpl-3": ("Affero General", "3"),
}
_SPDX_NAMES = {
    "mit": "MIT",
    "apache-2": "Apache-2.0",
    "bsd": "BSD",
    "isc": "ISC",
    "mpl-2": "MPL-2.0",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "lgpl-2.1": "LGPL-2.1",
    "lgpl-3": "LGPL-3.0",
    "agpl-3": "AGPL-3.0",
}
NOTICES = (
    *(
        Template(label, _GNU_HEADER.format(*name))
        for label, name in _GNU_LICENCES.items()
    ),
    *(
        Template(label, "the [GNU {} Public License], [version {}]".format(*name))
        for label, name in _GNU_LICENCES.items()
    ),
    *(
        Template(label, f"[SPDX-License-Identifier: {name}]")
        for label, name in _SPDX_NAMES.items()
    ),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "[without restriction]",
    ),
    Template(
        "apache-2",
        "You may obtain a copy of the License at http://www.[apache.org/licenses/LICENSE-2.0]",
    ),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    Template("mpl-2", "the [Mozilla Public License], version [2.0]"),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    Template("cc0", "[CC0 1.0] Universal"),
    Template("cc-by", "[CC BY 4.0]"),
    Template("cc-by", "[Creative Commons Attribution 4.0] International License"),
    Template("cc-by-sa", "[CC BY-SA]"),
    Template("cc-by-sa", "[Creative Commons Attribution-ShareAlike] License"),
    Template("cc-by-nd", "[CC BY-ND]"),
    Template("cc-by-nc", "[Creative Commons Attribution-NonCommercial] License"),
    Template("all-rights-reserved", "[All rights reserved]"),
)

TEMPLATES = MENTIONS + NOTICES
