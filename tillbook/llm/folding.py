"""Normalize obfuscated spellings of a word to a canonical form."""

import re
import unicodedata

# Cyrillic and Greek homoglyphs and Latin variants, followed by leetspeak digits and symbols.
_HOMOGLYPHS = {
    **dict(zip("АВЕКМНОРСТУХЅІЈ", "abekmhopctyxsij")),
    **dict(zip("авекмнорстухѕіјһԁԛԝ", "abekmhopctyxsijhdqw")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "abezhikmnoptyx")),
    **dict(zip("αεικνορτυχ", "aeikvoptux")),
    **dict(zip("øđıłɡ", "odilg")),
    **dict(zip("0123456789!$@", "oizeasgtbgisa")),
}

# Standalone numbers are not words, and "!" and "@" substitute for letters only inside a word.
_NUMBER_PATTERN = re.compile(r"[0-9](?<![\w$@].)[0-9]*+(?![\w$@])")
_BOUNDARY_SYMBOL_PATTERN = re.compile(r"[!@](?:(?!\w)|(?<!\w.))")


def _fold_character(char: str) -> str:
    category = unicodedata.category(char)
    if category in ("Mn", "Cf"):
        return ""
    folded = _HOMOGLYPHS.get(char) or "".join(
        _HOMOGLYPHS.get(c, c) for c in char.casefold()
    )
    # The digit 1 can substitute for either i or l, so all three must map to the same character.
    return folded.replace("l", "i") if folded.isalnum() or category == "Mc" else " "


class _LazyFoldTable(dict):
    """A ``str.translate`` table that computes and caches each mapping on first lookup."""

    def __missing__(self, codepoint: int) -> str:
        self[codepoint] = "".join(
            map(_fold_character, unicodedata.normalize("NFKD", chr(codepoint)))
        )
        return self[codepoint]


_FOLD_TABLE = _LazyFoldTable()


def fold(text: str) -> str:
    """Normalize case and homoglyphs, strip accents and invisible characters, and join words with single spaces."""
    return " ".join(
        _BOUNDARY_SYMBOL_PATTERN.sub(" ", _NUMBER_PATTERN.sub(" ", text))
        .translate(_FOLD_TABLE)
        .split()
    )
