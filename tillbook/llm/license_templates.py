"""Text templates for detecting licence notices."""

import re
import string
from typing import NamedTuple

# Matches a run of ASCII letters, digits and non-ASCII characters. Assumes A-Z has already been lower-cased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.translate(_LOWER_CASE))


class LicenseTemplate(NamedTuple):
    """A licence notice template. Key phrases in square brackets are all required; the rest may vary."""

    label: str
    wording: str

    @property
    def words(self) -> list[str]:
        return _words(self.wording)

    @property
    def key_phrases(self) -> list[tuple[int, list[str]]]:
        """Return the word offset and the words of each key phrase."""
        matches = re.finditer(r"\[(.*?)\]", self.wording)
        return [
            (len(_words(self.wording[: match.start()])), _words(match[1]))
            for match in matches
        ]


# The three most common one-line statements, each with a single key phrase.
SHORT_STATEMENTS = (
    LicenseTemplate("mit", "Released [under the MIT License]"),
    LicenseTemplate("apache-2", "Licensed under the [Apache License, Version 2].0"),
    LicenseTemplate("cc-by-nc", "Licensed under [CC BY-NC] 4.0"),
)

# Opening text of the official licence notices, plus additional one-line statements.
STANDARD_NOTICES = (
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), [to deal in the Software without restriction]',
    ),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] "
        "provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or [distribute this software for any purpose with or without fee] "
        "is hereby granted",
    ),
    LicenseTemplate(
        "gpl-2", "licensed under the [GNU General Public License, version 2]"
    ),
    LicenseTemplate(
        "gpl-3", "licensed under the [GNU General Public License, version 3]"
    ),
    LicenseTemplate(
        "gpl-2",
        "under the terms of the [GNU General Public License] as published by the Free Software Foundation; "
        "either [version 2 of the License], or (at your option) any later version",
    ),
    LicenseTemplate(
        "gpl-3",
        "under the terms of the [GNU General Public License] as published by the Free Software Foundation, "
        "either [version 3 of the License], or (at your option) any later version",
    ),
    LicenseTemplate(
        "lgpl", "[under the] terms of the [GNU Lesser General Public License]"
    ),
    LicenseTemplate(
        "agpl", "[under the] terms of the [GNU Affero General Public License]"
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    LicenseTemplate(
        "epl", "made available [under the] terms of the [Eclipse Public License]"
    ),
    LicenseTemplate(
        "bsl-1", "Distributed [under the Boost Software License], Version 1.0"
    ),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    LicenseTemplate("cc0", "dedicated to the public domain under [CC0 1.0] Universal"),
    LicenseTemplate("cc-by", "Licensed under [CC BY 4.0]"),
    LicenseTemplate(
        "cc-by",
        "licensed under a [Creative Commons Attribution 4.0] International License",
    ),
    LicenseTemplate("cc-by-sa", "Licensed under [CC BY-SA] 4.0"),
    LicenseTemplate(
        "cc-by-sa",
        "licensed under a [Creative Commons Attribution-ShareAlike] 4.0 International License",
    ),
    LicenseTemplate(
        "cc-by-nc",
        "licensed under a [Creative Commons Attribution-NonCommercial] 4.0 International License",
    ),
    LicenseTemplate("all-rights-reserved", "Copyright. [All rights reserved]"),
)

TEMPLATES = SHORT_STATEMENTS + STANDARD_NOTICES
